"""Parse a web page into DOM leaf blocks and extract features for each block."""

import html
import itertools
import re
from collections import Counter
from dataclasses import dataclass, field

# Void elements, and elements whose content is not page text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "script style title textarea noscript template svg iframe annotation".split()
)
# Elements that structure body text, as opposed to page layout.
TEXT_BLOCK_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr th td "
    "figure figcaption".split()
)
# Elements that mark a block boundary. All others, such as formula markup, are treated as inline.
BLOCK_TAGS = TEXT_BLOCK_TAGS | frozenset(
    "html head body main article section nav aside header footer hgroup address div center br hr "
    "menu dir details summary dialog search form fieldset legend button select option optgroup "
    "datalist audio video canvas object frameset noframes marquee".split()
)
# Keywords in tags, classes, ids and roles that identify each page region.
REGION_WORDS = {
    "comments": "comments comment replies reply responses discussion thread feedback reactions",
    "advert": "ad ads advert advertisement advertising adslot sponsor sponsored promo promotion",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog overlay disclaimer",
    "form": "form newsletter subscribe signup login search button select label",
    "sharing": "share sharing social tags toolbar meta byline author",
    "related": "related recommended popular trending teaser teasers more",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs crumbs pagination pager links toc",
    "sidebar": "aside sidebar side widget widgets rail complementary secondary",
    "footer": "footer foot bottom colophon copyright legal contentinfo",
    "header": "header head masthead banner top topbar brand logo tagline",
    "content": "article main content post entry story text prose primary",
}
# Heading keywords that mark the following content as boilerplate.
BOILERPLATE_HEADINGS = frozenset(
    "comments replies reply advertisement sponsored newsletter subscribe popular trending".split()
)

_REGION_BY_WORD = {
    word: region for region, words in REGION_WORDS.items() for word in words.split()
}
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE) for tag in NON_TEXT_TAGS
}
_NAME_ATTRIBUTES = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S*)""", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"""(?i)display\s*:\s*none|^(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden\b"""
)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")
_CLOSED_BY_SIBLING = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
}
_CLOSED_BY_SIBLING |= {"th": ("td", "th"), "tr": ("td", "th", "tr"), "body": ("head",)}
_SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")
_SHORT_BLOCK_LENGTH = 160
_LEAD_BLOCKS = 6


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element that spans ``page.blocks[first:stop]``.

    ``region`` is inferred from its own tag and attributes, and ``named`` is the nearest
    ancestor-or-self with a region. ``inherited`` holds the known tags and regions of the element
    and its ancestors. A section of a longer text assigns its paragraphs to that text's
    ``container``.
    """

    tag: str
    parent: "Element | None" = None
    first: int = 0
    stop: int = 0
    hidden: bool = False
    region: str = ""
    named: "Element | None" = None
    inherited: frozenset[str] = frozenset()
    depth: int = 0
    container: "Element | None" = None
    is_section: bool = False


@dataclass(slots=True)
class Block:
    """Text between two block boundaries; ``linked`` is its link density (fraction inside links)."""

    text: str
    linked: float
    element: Element


@dataclass
class Page:
    title: str = ""
    blocks: list[Block] = field(default_factory=list)


def _decode_entities(raw: str) -> str:
    # Python rejects very long integer strings; they are not valid code points anyway.
    return html.unescape(_OVERLONG_CHAR_REF.sub("\ufffd", raw)) if "&" in raw else raw


class _BlockParser:
    """Parser that tracks element nesting and tolerates missing or unmatched tags."""

    def __init__(self):
        self.page = Page()
        self.elements = [Element("document")]
        self._open = [self.elements[0]]
        self._open_tags = Counter()
        self._texts = []
        self._linked_chars = 0
        self._link_depth = None

    def text(self, raw: str) -> None:
        if not self._open[-1].hidden:
            self._texts.append(_decode_entities(raw))
            if self._link_depth is not None:
                self._linked_chars += len(self._texts[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        hidden = ("hidden" in attributes or "none" in attributes) and _HIDDEN.search(
            attributes
        )
        # Treat custom elements (hyphenated names) as block-level unless they appear in body text.
        is_block = (
            tag in BLOCK_TAGS
            or "-" in tag
            and self._open[-1].tag not in TEXT_BLOCK_TAGS
        )
        if not is_block and (tag in VOID_TAGS or not (hidden or self._open_tags[tag])):
            if tag == "a":
                self._link_depth = len(self._open)
            return
        if is_block:
            self.end_block()
            while self._open[-1].tag in ("p", *_CLOSED_BY_SIBLING.get(tag, ())):
                self._close()
        if tag not in VOID_TAGS:
            self._push(tag, attributes, bool(hidden))

    def end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = None
        if tag in BLOCK_TAGS or "-" in tag and self._open_tags[tag]:
            self.end_block()
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.page.blocks.append(
                    Block(text, self._linked_chars / len(text), self._open[-1])
                )
            self._texts, self._linked_chars = [], 0

    def finish(self) -> Page:
        """Close all open elements, assign each element's text ``container`` and return the page."""
        self.end_block()
        while self._open:
            self._close()
        h1_indices = [element.first for element in self.elements if element.tag == "h1"]
        for element in self.elements:
            num_blocks = element.stop - element.first
            contains_all_h1s = (
                h1_indices
                and element.first <= h1_indices[0] <= h1_indices[-1] < element.stop
            )
            if (
                element.region != "content"
                and contains_all_h1s
                and 2 * num_blocks > len(self.page.blocks)
            ):
                # Page-level wrappers often have misleading names such as "with-sidebar".
                element.region = ""
            element.named = (
                element if element.region else element.parent and element.parent.named
            )
            is_text_level = (
                element.tag in TEXT_BLOCK_TAGS
                and element.tag != "td"
                or num_blocks == 1
            )
            is_paragraph = (
                is_text_level and element.parent and element.region != "content"
            )
            element.is_section = (
                num_blocks > 1 and not is_text_level and self._is_section(element)
            )
            element.container = (
                element.parent.container
                if is_paragraph or element.is_section
                else element
            )
        return self.page

    def _is_section(self, element: Element) -> bool:
        """Check if the element starts with a subheading, spans all text after one, or is a ``section``."""
        parent = element.parent
        first_block = self.page.blocks[element.first]
        if element.tag not in ("div", "section") or element.region not in (
            "",
            "content",
        ):
            return False
        if first_block.element.tag in _SUBHEADINGS:
            boilerplate_words = BOILERPLATE_HEADINGS.intersection(
                first_block.text.lower().split()[:3]
            )
            return (
                not boilerplate_words
                and first_block.linked < 0.9
                and self._is_in_story(parent)
            )
        if parent.is_section and (element.first - 1, element.stop) == (
            parent.first,
            parent.stop,
        ):
            return True
        return element.tag == "section" and (
            parent.is_section or parent.tag == "article"
        )

    def _is_in_story(self, element: Element) -> bool:
        has_headline = self.page.blocks[element.first].element.tag == "h1"
        return has_headline or element.is_section or _region_name(element) == "content"

    def _push(self, tag: str, attributes: str, hidden: bool) -> None:
        parent = self._open[-1]
        element = Element(tag, parent, len(self.page.blocks), depth=parent.depth + 1)
        element.hidden, element.region = hidden or parent.hidden, _classify_region(
            tag, attributes
        )
        known_tag = tag if tag in BLOCK_TAGS else "other"
        element.inherited = parent.inherited | {
            f"in {element.region}",
            f"under {known_tag}",
        }
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self) -> str:
        element = self._open.pop()
        element.stop = len(self.page.blocks)
        self._open_tags[element.tag] -= 1
        if self._link_depth is not None and len(self._open) < self._link_depth:
            self._link_depth = None
        return element.tag


def _classify_region(tag: str, attributes: str) -> str:
    """Return the first region in ``REGION_WORDS`` that matches an element's tag or attributes."""
    if tag in ("html", "head", "body"):
        return ""
    if not attributes:
        return _REGION_BY_WORD.get(tag, "")
    words = _NAME_WORD.findall(" ".join(_NAME_ATTRIBUTES.findall(attributes)))
    regions = {_REGION_BY_WORD.get(word.lower()) for word in (tag, *words)}
    return next((region for region in REGION_WORDS if region in regions), "")


def parse_page(markup: str | None) -> Page:
    """Parse HTML into ordered blocks, decoding character references and collapsing whitespace."""
    markup = markup or ""
    parser = _BlockParser()
    pos = 0
    while match := _MARKUP.search(markup, pos):
        if match.start() > pos:
            parser.text(markup[pos : match.start()])
        pos, (closing, tag, attributes) = match.end(), match.groups("")
        tag = tag.lower()
        if tag in NON_TEXT_TAGS:
            if not closing and not (tag == "svg" and attributes.endswith("/")):
                start = pos
                pos = _END_TAG_PATTERNS[tag].search(markup, pos).start()
                if tag == "title":
                    parser.page.title = " ".join(
                        _decode_entities(markup[start:pos]).split()
                    )
        elif closing:
            parser.end(tag)
        elif tag:
            parser.start(tag, attributes)
    parser.text(markup[pos:])
    return parser.finish()


def _region_name(element: Element) -> str:
    return element.named.region if element.named else ""


def _prose_score(block: Block) -> float:
    """Score how strongly a block indicates that its container is the article."""
    region = _region_name(block.element)
    is_candidate = (
        region in ("", "content") and "in comments" not in block.element.inherited
    )
    weight = (3 if region else 1) if is_candidate else 0.1
    return weight * (len(block.text) * max(1 - block.linked, 0)) ** 0.5


def _find_headline(page: Page, prose_scores: list[float]) -> int:
    """Return the index of the most likely headline block, or -1 if there is none."""

    def score_heading(index: int) -> float:
        block = page.blocks[index]
        next_scores = prose_scores[index + 1 : index + _LEAD_BLOCKS]
        base_score = (1 + sum(itertools.takewhile(bool, next_scores))) * len(
            block.text
        ) ** 0.5
        in_title = block.text in page.title
        is_top_level = block.element.tag == "h1"
        return base_score * (2 if in_title else 1) * (3 if is_top_level else 1)

    heading_indices = (
        i for i, block in enumerate(page.blocks) if block.element.tag in ("h1", "h2")
    )
    return max(heading_indices, key=score_heading, default=-1)


def _find_article_container(
    page: Page, prose_scores: list[float], headline_index: int
) -> Element:
    """Return the container with the highest prose score, boosting the one after the headline."""
    container_scores, lead_container = Counter(), None
    for index, block in enumerate(page.blocks):
        element = block.element
        container = block.element.container
        container_scores[container] += prose_scores[index] * (
            1 if element.tag in TEXT_BLOCK_TAGS else 0.5
        )
        if (
            lead_container is None
            and 0 <= headline_index < index
            and block.linked < 0.5
        ):
            in_headline_region = (
                element.named is page.blocks[headline_index].element.named
            )
            is_candidate = in_headline_region or _region_name(element) in (
                "",
                "content",
            )
            if is_candidate and (element.tag == "p" or container.stop > index + 1):
                lead_container = container
    if lead_container is not None:
        container_scores[lead_container] = 4 * (container_scores[lead_container] + 1)
    return max(container_scores, key=container_scores.get)


def _relation_to_article(index: int, element: Element, article: Element) -> str:
    if index < article.first:
        return "before"
    if index >= article.stop:
        return "after"
    return "paragraph" if element.container is article else "nested"


def _are_siblings(element: Element, other: Element) -> bool:
    return element.parent is other.parent and element.tag == other.tag


def _story(article: Element, headline_index: int) -> Element:
    """Return the lowest common ancestor of the candidate article and its preceding headline."""
    while 0 <= headline_index < article.first:
        article = article.parent
    return article


def _regions_from_headings(page: Page, headline_index: int) -> list[str]:
    """Infer each block's region, if any, from the first words of its container's opening heading."""
    regions = [""] * len(page.blocks)
    for index, block in enumerate(page.blocks):
        section = block.element.container
        is_heading = (
            block.element.tag in _SUBHEADINGS and not block.element.parent.is_section
        )
        if (
            is_heading
            and section.first == index != headline_index
            and not regions[index]
        ):
            candidates = (
                _REGION_BY_WORD.get(word) for word in block.text.lower().split()[:3]
            )
            if region := next(filter(None, candidates), None):
                regions[index : section.stop] = [region] * (section.stop - index)
    return regions


def block_features(page: Page) -> tuple[list[list[str]], list[int]]:
    """Return each block's features and its tie strength (0 to 2) with the previous block."""
    if not page.blocks:
        return [], []
    prose_scores = list(map(_prose_score, page.blocks))
    headline_index = _find_headline(page, prose_scores)
    article = _find_article_container(page, prose_scores, headline_index)
    article_root = _story(article, headline_index)
    heading_regions = _regions_from_headings(page, headline_index)
    paragraph_counts = Counter(
        block.element.container for block in page.blocks if block.element.tag == "p"
    )
    link_counts = Counter(
        block.element.container for block in page.blocks if block.linked > 0.9
    )
    features, ties, previous = [], [], None
    for index, block in enumerate(page.blocks):
        element, text, container = block.element, block.text, block.element.container
        relation = _relation_to_article(index, element, article)
        region = _region_name(element)
        wraps_article = (
            element.named and element.named.first <= article.first < element.named.stop
        )
        if wraps_article and element.named.depth <= article.depth:
            region = "around the article"
        in_boilerplate = region in REGION_WORDS and region != "content"
        is_body_text = (
            element.tag in TEXT_BLOCK_TAGS and not in_boilerplate and block.linked < 0.9
        )
        in_article_root = article_root.first <= index < article_root.stop
        headline_order = (
            (index > headline_index) - (index < headline_index)
            if headline_index >= 0
            else None
        )
        link_bucket = min(int(3 * block.linked + 1.05), 4)
        length_bucket = min(len(text).bit_length(), 10)
        active_features = [
            f"tag {element.tag}",
            f"place {relation}",
            f"region {region}",
            f"marked {in_boilerplate}, headline {headline_order == 0}",
            f"announced {heading_regions[index]}",
            f"{relation}, region {region}",
            f"{relation}, text level {element.tag in TEXT_BLOCK_TAGS}, among p {article in paragraph_counts}",
            f"{relation}, itself {element is article}",
            f"{relation}, sibling {_are_siblings(container, article)}",
            f"{relation}, links beside {container in link_counts}",
            f"paragraphs beside {container is article or min(paragraph_counts[container], 4)}",
            f"{relation}, running text {is_body_text}",
            f"{relation}, running text {is_body_text}, content {_region_name(element) == 'content'}",
            f"{relation}, story {in_article_root}, order {headline_order}",
            f"order {headline_order}",
            f"linked {link_bucket if block.linked else 0}",
            f"size {length_bucket}",
            f"sentence {text[-1] in '.!?'}",
            *element.inherited,
        ]
        # Skip word features for the article's own paragraphs, since they can cover any topic.
        if len(text) <= _SHORT_BLOCK_LENGTH and not (
            is_body_text and container is article
        ):
            active_features.extend(f"word {word}" for word in text.lower().split()[:4])
        features.append(active_features)
        same_group = previous is not None and previous.container is container
        same_group = same_group and previous.named is element.named
        ties.append(same_group + (same_group and previous.tag == element.tag))
        previous = element
    return features, ties

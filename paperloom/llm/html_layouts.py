"""Generate extractor training data for crawls that have no manual labels.

Labels come from two sources. A page with a single text-only ``article`` element is labelled from
its markup. Synthetic pages render the crawl's vocabulary in various markup styles with typical
boilerplate, so the article is known by construction. The synthetic pages cover layouts where the
markup is uninformative or misleading.
"""

import html
import random
from collections.abc import Iterator, Sequence

from paperloom.llm.html_blocks import REGION_WORDS, TEXT_BLOCK_TAGS, Page

# Semantic HTML tags and typical boilerplate phrases, by region.
SEMANTIC_TAGS = {
    "content": "article",
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
}
BOILERPLATE_PHRASES = {
    "notice": (
        "We use cookies to improve this site.",
        "This site uses cookies.",
        "Accept all",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now"),
    "form": (
        "Subscribe to our newsletter",
        "Sign up",
        "Log in",
        "Search",
        "Leave a reply",
    ),
    "sharing": ("Share this article", "Posted by", "Tags:", "Follow us"),
    "related": ("Related articles", "Read more", "See also", "Most popular"),
    "comments": ("Comments", "Reply", "Reader comments"),
    "footer": ("© All rights reserved.", "Copyright", "Privacy policy", "Terms of use"),
}
_STYLES = ("semantic", "named", "mixed", "anonymous", "table")


def self_labelled(page: Page) -> str | None:
    """Return the text of the page's single ``article`` element if it is all body text, else None."""
    article_blocks = [
        block for block in page.blocks if "under article" in block.element.inherited
    ]
    article = article_blocks[0].element.container if article_blocks else None
    is_text_only = article and all(
        block.element.named is article and block.element.tag in TEXT_BLOCK_TAGS
        for block in article_blocks
    )
    return "\n".join(block.text for block in article_blocks) if is_text_only else None


class _PageGenerator:
    """Generates one page in a random markup style and records its article blocks."""

    def __init__(self, words: Sequence[str], rng: random.Random):
        self._words, self._chance = words, rng
        self._style = rng.choice(_STYLES)
        self.article: list[str] = []

    def page(self) -> str:
        site = self._phrase(1, 3)
        headline = self._phrase(1, 10)
        title = self._pick(
            headline, f"{headline} | {site}", f"{site}: {headline}", site
        )
        main_column = self._maybe(0.2, self._links, "menu") + self._maybe(
            0.2, self._advert
        )
        main_column += self._story(headline) + self._maybe(
            0.3, self._teasers, "related"
        )
        main_column += self._maybe(0.5, self._comments) + self._maybe(0.2, self._form)
        columns = [main_column, self._maybe(0.6, self._teasers, "sidebar")]
        self._chance.shuffle(columns)
        if self._style == "table":
            middle = "<table><tr><td>{}</td><td>{}</td></tr></table>".format(*columns)
        else:
            middle = self._wrapped(
                "".join(map(self._wrapped, columns)), misleading=True
            )
        notices = [self._maybe(0.6, self._short_box, "notice"), "", ""]
        self._chance.shuffle(notices)
        top = self._maybe(0.7, self._header, site) + self._maybe(
            0.8, self._links, "menu"
        )
        top += notices[1] + self._maybe(0.4, self._advert)
        bottom = self._maybe(0.2, self._advert) + self._maybe(
            0.9, self._short_box, "footer"
        )
        body = self._wrapped(
            notices[0] + top + middle + bottom + notices[2], misleading=True
        )
        return f"<html><head><title>{title}</title></head><body>{body}</body></html>"

    def _pick(self, *options):
        return self._chance.choice(options)

    def _maybe(self, probability: float, render, *args) -> str:
        return render(*args) if self._chance.random() < probability else ""

    def _several(self, min_count: int, max_count: int, render, *args) -> str:
        return "".join(
            render(*args) for _ in range(self._chance.randint(min_count, max_count))
        )

    def _phrase(self, min_words: int, max_words: int) -> str:
        words = self._chance.choices(
            self._words, k=self._chance.randint(min_words, max_words)
        )
        return html.escape(" ".join(words))

    def _prose(self) -> str:
        return self._phrase(1, self._pick(4, 15, 40, 90)) + self._pick(
            ".", ".", ".", ""
        )

    def _stock(self, region: str) -> str:
        return self._pick(
            self._pick(*BOILERPLATE_PHRASES.get(region, ("More",))), self._phrase(1, 4)
        )

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="#">{self._phrase(1, max_words)}</a>'

    def _paragraph(self) -> str:
        return f"<p>{self._prose()}</p>"

    def _box(self, region: str, content: str) -> str:
        style = self._pick(*_STYLES) if self._style == "mixed" else self._style
        if style == "semantic" and region in SEMANTIC_TAGS:
            return "<{0}>{1}</{0}>".format(SEMANTIC_TAGS[region], content)
        use_region_class = style in ("semantic", "named", "mixed")
        class_name = (
            self._pick(*REGION_WORDS[region].split()) if use_region_class else "x"
        )
        tag = self._pick("div", "div", "section")
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _wrapped(self, content: str, misleading: bool = False) -> str:
        wrappers = ["{}", "{}", "<div>{}</div>"]
        if self._style in ("semantic", "named", "mixed"):
            wrappers += ["<main>{}</main>", '<div id="content">{}</div>']
        if misleading and self._chance.random() < 0.3:
            wrappers += ['<div class="has-sidebar">{}</div>', "<form>{}</form>"]
        return self._pick(*wrappers).format(content)

    def _links(self, region: str) -> str:
        links = [
            self._link(self._pick(2, 8)) for _ in range(self._chance.randint(2, 7))
        ]
        list_html = "<ul>{}</ul>".format("".join(f"<li>{link}</li>" for link in links))
        inline_html = self._maybe(0.3, self._stock, region) + " " + " | ".join(links)
        return self._box(region, self._pick(list_html, inline_html))

    def _header(self, site: str) -> str:
        site_html = self._pick(
            "<h1>{}</h1>", "<div>{}</div>", '<a href="/">{}</a>'
        ).format(site)
        extras = self._maybe(0.4, self._paragraph) + self._maybe(
            0.4, self._links, "menu"
        )
        return self._box("header", site_html + extras)

    def _short_box(self, region: str) -> str:
        text = f"{self._maybe(0.6, self._stock, region)} {self._phrase(2, 25)}."
        content = self._pick("{}", "<p>{}</p>").format(
            f"{text} {self._maybe(0.3, self._link)}"
        )
        content += self._pick("", "", "<button>OK</button>", self._links("menu"))
        return self._box(region, content)

    def _advert(self) -> str:
        content = self._pick(self._prose(), self._paragraph(), self._link(9))
        return self._pick(self._box("advert", content), self._short_box("advert"))

    def _form(self) -> str:
        label = self._stock("form")
        button = self._stock("form")
        fields = f"<label>{label}</label><input><button>{button}</button>"
        return f"<form>{self._maybe(0.5, self._paragraph)}{fields}</form>"

    def _teasers(self, region: str) -> str:
        def render_teaser() -> str:
            return f"<div><h4>{self._link(8)}</h4>{self._paragraph()}</div>"

        options = [self._links(region), self._several(1, 3, render_teaser)]
        options.append(self._several(1, 3, self._paragraph))
        heading = self._pick("", f"<h3>{self._stock(region)}</h3>")
        return self._box(region, heading + self._pick(*options))

    def _comments(self) -> str:
        tag = self._pick("div", "div", "li", "article")
        byline_template = self._pick("<b>{}</b>", "<p>{}</p>", "")
        body_template = self._pick(
            "{}", "{}", "<div>{}</div>", self._box("content", "{}")
        )

        def render_comment() -> str:
            content = byline_template.format(self._phrase(1, 3))
            content += body_template.format(self._several(1, 2, self._paragraph))
            return f"<{tag}>{content}{self._maybe(0.3, self._link)}</{tag}>"

        heading = self._pick("", "<h2>{}</h2>", "<h3>{}</h3>").format(
            self._stock("comments")
        )
        return self._box("comments", heading + self._several(1, 7, render_comment))

    def _said(self, template: str, text: str) -> str:
        """Record and render an article block, occasionally turning its first word into a link."""
        self.article.append(html.unescape(text))
        first_word, space, rest = text.partition(" ")
        if rest and self._chance.random() < 0.2:
            text = f'<a href="#">{first_word}</a>{space}{rest}'
        return template.format(text)

    def _passage(self, paragraph_template: str) -> str:
        def render_item(tag: str) -> str:
            return self._said(
                f"<{tag}>{{}}</{tag}>", self._phrase(1, self._pick(3, 20))
            )

        def render_row() -> str:
            return f"<tr>{render_item('td')}{render_item('td')}</tr>"

        random_value = self._chance.random()
        if random_value < 0.75:
            return self._said(paragraph_template, self._prose())
        if random_value < 0.83:
            return render_item(self._pick("h2", "h3", "pre"))
        if random_value < 0.87:
            return "<{0}>{1}</{0}>".format(
                self._pick("ul", "ol"), self._several(2, 5, render_item, "li")
            )
        if random_value < 0.9:
            quote = self._said(self._pick("{}", "<p>{}</p>"), self._prose())
            return f"<blockquote>{quote}</blockquote>"
        if random_value < 0.92:
            return f"<table>{self._several(1, 3, render_row)}</table>"
        boilerplate = [self._links("related"), self._links("sharing"), self._form()]
        if self._style in ("semantic", "named"):
            boilerplate += [
                self._advert(),
                self._short_box("notice"),
                self._teasers("sidebar"),
            ]
        return self._pick(*boilerplate, self._box("advert", self._prose()))

    def _story(self, headline: str) -> str:
        heading_template = self._pick(
            "<h1>{}</h1>", "<h1>{}</h1>", "<h1>{}</h1>", "<h2>{}</h2>"
        )
        heading = self._maybe(0.9, self._said, heading_template, headline)
        heading += self._maybe(0.2, self._box, "sharing", self._stock("sharing"))
        heading = self._pick(heading, heading, self._box("header", heading))
        paragraph_template = self._pick(*["<p>{}</p>"] * 5, "<div>{}</div>", "{}<br>")
        section_template = self._pick(
            *["{}"] * 6, "<section>{}</section>", "<div>{}</div>"
        )

        def render_section() -> str:
            first_paragraph = self._said(paragraph_template, self._prose())
            rest = self._several(0, self._pick(1, 8), self._passage, paragraph_template)
            return section_template.format(first_paragraph + rest)

        def render_titled_section(tag: str, level: int) -> str:
            body = (
                self._said(f"<h{level}>{{}}</h{level}>", self._phrase(1, 4))
                + render_section()
            )
            if level == 2:
                body += self._maybe(
                    0.25, self._several, 1, 3, render_titled_section, tag, 3
                )
            return f"<{tag}>{body}</{tag}>"

        text = self._maybe(
            0.2,
            self._several,
            2,
            6,
            render_titled_section,
            self._pick("section", "div"),
            2,
        )
        text = text or self._several(1, self._pick(1, 3), render_section)
        footer = self._maybe(0.3, self._links, "sharing") + self._maybe(
            0.15, self._comments
        )
        if self._style in ("semantic", "named"):
            footer += self._maybe(0.2, self._short_box, "footer")
        return self._pick(
            self._box("content", heading + text + footer),
            self._box("content", heading + text + footer),
            self._box("content", heading + self._box("content", text) + footer),
            heading + self._box("content", text) + footer,
        )


def generate_synthetic_pages(
    words: Sequence[str], num_pages: int, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield ``num_pages`` pairs of HTML and article text, generated from ``words``."""
    rng = random.Random(seed)
    for _ in range(num_pages):
        generator = _PageGenerator(words, rng)
        yield generator.page(), "\n".join(generator.article)

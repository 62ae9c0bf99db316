"""Tests for main-text extraction and its linear-chain CRF. The pages defined here are synthetic."""

import html
import itertools
import re

import numpy as np
import pytest

from paperloom.llm.chain_crf import FEATURE_SLOTS, ChainCrf, Chains
from paperloom.llm.html_blocks import parse_page
from paperloom.llm.html_extraction import (
    bootstrap_extractor,
    extract_main_text,
    predict_main_texts,
    train_extractor,
)
from paperloom.llm.html_layouts import generate_synthetic_pages
from paperloom.llm.jobs import read_table
from tests.llm.plain import generate_words

LEAD_PARAGRAPH = "The river rose overnight and the lower town was cleared before dawn."
SECOND_PARAGRAPH = "Engineers expect the dam to hold, although more rain is forecast."
COMMENT_TEXT = "I have lived here for forty years and nobody ever listens to us. " * 9
STORY = (
    f"<h1>Flood</h1><p>{LEAD_PARAGRAPH}</p><h2>Outlook</h2><p>{SECOND_PARAGRAPH}</p>"
)
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a></ul>"
LAYOUTS = [
    f"<header><h1>Daily</h1>{MENU}</header><main><article>{STORY}</article>"
    f"<section id=comments><article><p>{COMMENT_TEXT}</p></article></section></main>"
    f"<aside><p>{COMMENT_TEXT}</p></aside><footer>Imprint</footer>",
    f"<div class=cookie-bar><p>{COMMENT_TEXT}</p></div><div id=mainMenu>{MENU}</div>"
    f"<div class='post hentry'>{STORY}<div class=comment-list><p>{COMMENT_TEXT}</p></div></div>",
    f"<article><header><h1>Flood</h1></header><p>{LEAD_PARAGRAPH}<div class=ad>{COMMENT_TEXT}</div>"
    f"<h2>Outlook</h2><p>{SECOND_PARAGRAPH}<form><p>Write to us.</p><button>Send</button></form></article>",
    f"<div>{MENU}</div><div>{STORY}</div><div><h3>Comments</h3><div><b>Sam</b><p>{COMMENT_TEXT}</p></div>"
    "<div><b>Kim</b><p>So true.</p></div></div><div>&copy; Daily</div>",
    f"<table><tr><td>{MENU}<td>{STORY}</table><div>Copyright Daily</div>",
]


@pytest.fixture(scope="module")
def model(spark, sample):
    return bootstrap_extractor(read_table(spark, sample.path, "pages"), max_pages=50)


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c<br>d&nbsp;&amp;amp;\n e", ["a bc", "d &amp; e"]),
        (
            "<p>A <math><mi>x</mi><annotation>x</annotation></math> <label>y</label> B",
            ["A x y B"],
        ),
        ("<page-top>a</page-top>b<p>c <unit-name>d</unit-name> e", ["a", "b", "c d e"]),
        ("a<P>&lt;i&gt; 1 < 2", ["a", "<i> 1 < 2"]),
        pytest.param(f"&#233;&#{'9' * 5000};", ["é\ufffd"], id="endless reference"),
        ('<script>s="</p>x"</SCRIPT><!-- <p>x --><p title="a>b">y<style>z', ["y"]),
        (
            "<div hidden><p>x</div>a<span style='display:none'>x<span>x</span>x</span>b",
            ["ab"],
        ),
        (
            "</div></p><title>x</title><svg/>a<svg><text>x</text></svg>b<p class='cut",
            ["ab"],
        ),
    ],
)
def test_parses_blocks_from_edge_case_markup(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_main_text_from_handwritten_layouts(model, layout):
    page = (
        f"<html><head><title>Flood - Daily</title></head><body>{layout}</body></html>"
    )
    assert predict_main_texts([page], model) == [
        f"Flood\n{LEAD_PARAGRAPH}\nOutlook\n{SECOND_PARAGRAPH}"
    ]


def section(title: str, inner: str = "", level: int = 2, tag: str = "section") -> str:
    return f"<{tag}><h{level}>{title}</h{level}>{inner or TWO_PARAGRAPHS}</{tag}>"


TITLES = (
    "Introduction",
    "Related work",
    "Side effects",
    "Discussion",
    "Author contributions",
)
TWO_PARAGRAPHS = f"<p>{LEAD_PARAGRAPH}</p><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> hold.</p>"
SECTIONED_PAGES = {
    "siblings": "".join(map(section, TITLES)),
    "divisions": f"<p>{SECOND_PARAGRAPH}</p>"
    + "".join(section(title, tag="div") for title in TITLES),
    "nested": section("Methods", section("Search strategy", level=3) * 2)
    + section("Discussion"),
    "wrapped bodies": "".join(
        section(title, f"<div>{TWO_PARAGRAPHS}</div>") for title in TITLES
    ),
    "abstract apart": section("Abstract")
    + f"<div>{''.join(map(section, TITLES))}</div>",
    "untitled": f"<section>{TWO_PARAGRAPHS}</section>" * 9,
}


@pytest.mark.parametrize("body", SECTIONED_PAGES.values(), ids=SECTIONED_PAGES)
@pytest.mark.parametrize(
    "inside", [False, True], ids=["comments after", "comments inside"]
)
def test_preserves_all_article_sections(model, body, inside):
    comments = f"<section><h2>3 comments</h2><div><b>Sam</b><p>{COMMENT_TEXT}</p></div></section>"
    suffix = f"{comments}</article>" if inside else f"</article>{comments}"
    page = f"<nav>{MENU}</nav><main><article><h1>Flood</h1>{body}{suffix}</main><footer>Imprint"
    lines = [
        re.sub("<[^>]*>", "", text)
        for _, text in re.findall(r"<(p|h\d)>(.*?)</\1>", body)
    ]
    assert predict_main_texts([page], model) == ["\n".join(["Flood", *lines])]


def test_detects_article_ancestor_in_deeply_nested_markup():
    [block] = parse_page(
        "".join(f"<x-{n}>" for n in range(99)) + "<article><p>a"
    ).blocks
    assert (
        "under article" in block.element.inherited and len(block.element.inherited) < 9
    )


def test_precision_and_recall_on_held_out_layouts(model):
    pages, articles = zip(
        *generate_synthetic_pages(generate_words(7, 5_000), 300, seed=7)
    )
    predicted, expected = (
        {
            (page_index, line)
            for page_index, text in enumerate(texts)
            for line in text.split("\n")
        }
        for texts in (predict_main_texts(pages, model), articles)
    )
    # Half of these pages have no semantic region markup, and some are ambiguous even to a human.
    assert len(predicted & expected) >= 0.92 * max(len(predicted), len(expected))


def test_extracts_article_text_from_sample_pages(spark, sample, model):
    for row in extract_main_text(
        read_table(spark, sample.path, "pages"), model
    ).collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert row.text == "\n".join(filter(None, lines))


def test_handles_edge_case_rows(spark, model):
    cases = {
        **dict.fromkeys([None, "", f"<nav>{MENU}</nav>", "<a " * 50_000], ""),
        "<div>" * 20_000 + f"<article><p>😀 {LEAD_PARAGRAPH}": f"😀 {LEAD_PARAGRAPH}",
        "<article>"
        + f"<p>{LEAD_PARAGRAPH}" * 5_000: "\n".join([LEAD_PARAGRAPH] * 5_000),
    }
    rows = [(markup, "clash", None) for markup in [*cases, *cases]]
    pages_df = spark.createDataFrame(rows, "html string, text string, url string")
    actual = extract_main_text(pages_df, model).collect()
    assert [(row.text, row.n_chars) for row in actual] == [
        (t, len(t)) for t in cases.values()
    ] * 2


def test_empty_input_returns_no_rows(spark):
    pages_df = spark.createDataFrame([], "html string")
    assert (
        extract_main_text(pages_df, bootstrap_extractor(pages_df, layouts=5)).collect()
        == []
    )


def test_training_requires_a_labelled_page(spark):
    with pytest.raises(ValueError, match="no labelled page"):
        train_extractor(
            spark.createDataFrame([("<p>a", None)], "html string, main_text string")
        )


@pytest.mark.parametrize("script_chars", [0, 1_000_000])
def test_trains_on_site_specific_labels(spark, script_chars):
    prefix = f"<script>{'x' * script_chars}</script><p>{LEAD_PARAGRAPH}"
    rows = [
        (
            f"{prefix} {n}</p><footer>{SECOND_PARAGRAPH} {n}</footer>",
            f"{SECOND_PARAGRAPH} {n}",
        )
        for n in range(30)
    ]
    labelled_df = spark.createDataFrame(
        [*rows[1:], (None, None)], "html string, main_text string"
    )
    assert predict_main_texts([rows[0][0]], train_extractor(labelled_df)) == [
        rows[0][1]
    ]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=FEATURE_SLOTS), rng.normal(size=(3, 2, 2)))
    chains = Chains.of(
        ([[f"{size} {i}"] for i in range(size)], rng.integers(3, size=size))
        for size in (6, 0, 1, 4, 7)
    )
    emissions, labels, (marginals, _) = (
        crf.label_scores(chains),
        crf.decode(chains),
        crf.marginals(chains),
    )
    for start, stop in itertools.pairwise(chains.offsets):
        positions = np.arange(start, stop)
        paths = np.array(list(itertools.product((0, 1), repeat=len(positions))), int)
        transitions = crf.transitions[
            chains.ties[positions[1:]], paths[:, :-1], paths[:, 1:]
        ]
        path_weights = np.exp(
            emissions[positions, paths].sum(axis=1) + transitions.sum(axis=1)
        )
        assert labels[positions].tolist() == paths[path_weights.argmax()].tolist()
        assert marginals[positions] == pytest.approx(
            path_weights @ paths / path_weights.sum()
        )

"""Extract the main text from web pages.

Each page is parsed into a sequence of leaf blocks (see ``html_blocks``). A conditional random field
(CRF) labels each block as article or boilerplate based on its ancestors' tags and attributes, its
text, and the neighbouring labels.
"""

import itertools
import string
from collections.abc import Callable, Iterable, Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.llm.chain_crf import ChainCrf, Chains, fit_crf
from paperloom.llm.html_blocks import Page, block_features, parse_page
from paperloom.llm.html_layouts import generate_synthetic_pages, self_labelled
from paperloom.llm.ragged import Ragged
from paperloom.llm.tasks import Columns, with_computed_columns
from paperloom.operators.partitioning import repartition_if_small

_EXAMPLE_SCHEMA = "features array<array<int>>, ties array<int>, labels array<int>"
_MAX_WORD_LENGTH = 12


def _label_blocks(page: Page, main_text: str) -> np.ndarray:
    """Align blocks with the lines of ``main_text``, labelling matches 1 and all others 0."""
    labels = np.zeros(len(page.blocks), np.int64)
    texts = [block.text for block in page.blocks]
    matcher = SequenceMatcher(None, texts, main_text.split("\n"), autojunk=False)
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = 1
    return labels


def _build_examples(labelled_pages: Iterable[tuple[Page, str]]) -> dict[str, pa.Array]:
    """Encode pages as CRF training examples: numeric values per block, with no markup or text."""
    labels = []

    def iter_chains() -> Iterator[tuple]:
        for page, main_text in labelled_pages:
            labels.append(_label_blocks(page, main_text))
            yield block_features(page)

    features, ties = Chains.of(iter_chains()).to_lists()
    return {"features": features, "ties": ties, "labels": pa.array(labels, ties.type)}


def _fit(*examples: pa.Table) -> ChainCrf:
    combined = pa.concat_tables(examples, promote_options="permissive")
    features, ties, labels = (
        combined[name].combine_chunks() for name in ("features", "ties", "labels")
    )
    return fit_crf(Chains.of_lists(features, ties), labels.flatten().to_numpy())


def _sample_pages(
    pages_df: DataFrame,
    max_pages: int,
    featurize: Callable[[list[dict]], Columns],
    schema: str,
) -> pa.Table:
    """Hash-sample up to ``max_pages`` distinct rows, ``featurize`` them on executors and collect."""
    row_hash = F.shiftrightunsigned(F.xxhash64(*pages_df.columns), 1)
    sampled_df = pages_df.filter(
        row_hash / 2.0**63 * pages_df.count() < 2 * max_pages
    ).distinct()

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        return (featurize(batch.to_pylist()) for batch in batches)

    features_df = with_computed_columns(
        sampled_df.withColumn("draw", row_hash), F.struct("*"), process_batches, schema
    )
    return (
        features_df.drop(*pages_df.columns).orderBy("draw").limit(max_pages).toArrow()
    )


def train_extractor(labelled_df: DataFrame, max_pages: int = 500) -> ChainCrf:
    """Train an extractor on a sample of up to ``max_pages`` rows of ``html`` and ``main_text``.

    ``main_text`` has one line per article block, and pages may be of any length. Rows with a null
    in either column are dropped; a ValueError is raised if no rows remain.
    """

    def featurize(rows: list[dict]) -> Columns:
        return _build_examples(
            (parse_page(row["html"]), row["main_text"]) for row in rows
        )

    sample = _sample_pages(
        labelled_df.select("html", "main_text").dropna(),
        max_pages,
        featurize,
        _EXAMPLE_SCHEMA,
    )
    if not len(sample):
        raise ValueError("There is no labelled page to learn from.")
    return _fit(sample)


def bootstrap_extractor(
    pages_df: DataFrame, max_pages: int = 200, layouts: int = 1_000, seed: int = 0
) -> ChainCrf:
    """Train an extractor on unlabelled pages; see ``html_layouts`` for how labels are generated.

    Up to ``max_pages`` pages of any length are sampled. Those that can be labelled from their markup
    are used directly, and the sample's vocabulary is used to generate ``layouts`` synthetic pages.
    If the input is empty, the vocabulary consists of single letters.
    """

    def featurize(rows: list[dict]) -> Columns:
        pages = [parse_page(row["html"]) for row in rows]
        labelled_pages = zip(pages, map(self_labelled, pages))
        examples = _build_examples(
            (page, text) if text else (Page(), "") for page, text in labelled_pages
        )
        word_sets = (
            {word for block in page.blocks for word in block.text.split()}
            for page in pages
        )
        return examples | {
            "words": [
                [w for w in words if len(w) <= _MAX_WORD_LENGTH] for words in word_sets
            ]
        }

    sample = _sample_pages(
        pages_df.select("html"),
        max_pages,
        featurize,
        f"{_EXAMPLE_SCHEMA}, words array<string>",
    )
    vocabulary = sample["words"].combine_chunks().flatten().unique().to_pylist()
    synthetic_pages = generate_synthetic_pages(
        sorted(vocabulary) + list(string.ascii_lowercase), layouts, seed
    )
    return _fit(
        sample,
        pa.table(
            _build_examples((parse_page(page), text) for page, text in synthetic_pages)
        ),
    )


def predict_main_texts(html_pages: Iterable[str | None], model: ChainCrf) -> list[str]:
    """Return the predicted article text for each page, with one block per line."""
    pages = list(map(parse_page, html_pages))
    chains = Chains.of(map(block_features, pages))
    labels = Ragged(model.decode(chains), chains.offsets)
    return [
        "\n".join(
            block.text for block in itertools.compress(page.blocks, labels[index])
        )
        for index, page in enumerate(pages)
    ]


def extract_main_text(pages_df: DataFrame, model: ChainCrf) -> DataFrame:
    """Add the main ``text`` extracted from ``html`` and its length in code points, ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines; a ``br`` ends a block. Each row is parsed independently and in full, even if its
    HTML is malformed. Null pages and pages without an article give an empty string, and empty input
    gives empty output. Other columns are preserved unless a new column has the same name.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        for batch in batches:
            texts = predict_main_texts(batch.to_pylist(), model)
            yield {"text": texts, "n_chars": list(map(len, texts))}

    return with_computed_columns(
        repartition_if_small(pages_df),
        "html",
        process_batches,
        "text string, n_chars long",
    )

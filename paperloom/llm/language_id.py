"""Language identification with averaged subword embeddings (Joulin et al., 2017).

The byte n-grams of each word are hashed to rows of an embedding table. A text is represented by the
mean of its embeddings and classified by a linear softmax layer. Both layers are trained with
stochastic gradient descent. Softmax is overconfident on short texts, so its temperature is then
fitted as a function of length on held-out examples. The resulting score is a calibrated probability
that can be thresholded to reject uncertain predictions.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.llm.hashing import (
    uint64_windows,
    mask_low_bytes,
    mix_hash,
    hash_to_range,
)
from paperloom.llm.ragged import Ragged, lengths_to_offsets, ranges
from paperloom.llm.tasks import Columns, rebatch_arrays, with_computed_columns
from paperloom.llm.words import split_words
from paperloom.operators.partitioning import collect_if_small, repartition_if_small

UNDETERMINED = "und"
SUBWORD_BYTES = (2, 3, 4, 5)
TABLE_ROWS = 1 << 18
DIMENSIONS = 16
MAX_LANGUAGES = 2_000

_LEARNING_RATE = 1.0
_LONGEST_CROP = 2_048
_CALIBRATION_SHARE = 5


def _hash_subwords(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return the hashed subword ids of each distinct word and the word ids of each text."""
    words = split_words(texts)
    vocabulary, word_ids = words.distinct()
    lowercased = pc.utf8_lower(vocabulary.cast(pa.string()))
    letters = pc.replace_substring_regex(lowercased, r"^\pM+|[^\pL\pM]+\pM*", "")
    padded = Ragged.of_bytes(pc.binary_join_element_wise("<", letters, ">", ""))
    counts = np.where(padded.lengths > 2, padded.lengths - 1, 0)
    starts = ranges(padded.offsets[:-1], counts)
    windows = uint64_windows(padded.values)[starts]
    remaining = np.repeat(padded.offsets[1:], counts) - starts
    buckets = [
        hash_to_range(
            mix_hash(mask_low_bytes(windows, np.minimum(remaining, size))), TABLE_ROWS
        ).astype(np.int32)
        for size in SUBWORD_BYTES
    ]
    subword_ids = Ragged(
        np.column_stack(buckets).ravel(), lengths_to_offsets(counts * len(buckets))
    )
    return subword_ids, Ragged(word_ids, words.offsets)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier over averaged subword embeddings.

    ``table`` has one column per hashed subword, and ``output`` maps their mean to language logits.
    The logits of a text with ``n`` subwords are scaled by ``sharpness * n / (n + patience)``, and
    ``log_prior`` is added.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    output: np.ndarray
    log_prior: np.ndarray
    sharpness: float = 1.0
    patience: float = 1.0

    def probabilities(
        self, embedding_sums: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return each text's language probabilities from its embedding sum and subword count."""
        scale = self.sharpness / (counts + self.patience)
        return _softmax(embedding_sums @ self.output * scale[:, None] + self.log_prior)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's language, its probability, and whether the text contains a letter."""
        subword_ids, word_ids = _hash_subwords(texts)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return Ragged(word_values[word_ids.values], word_ids.offsets).sums(
                np.float64
            )

        counts = sum_per_text(subword_ids.lengths)
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts)), counts > 0
        embedding_sums = np.column_stack(
            [sum_per_text(_sum_row_weights(row, subword_ids)) for row in self.table]
        )
        probs = self.probabilities(embedding_sums, counts)
        predictions = np.where(
            counts > 0, np.array(self.languages)[probs.argmax(axis=1)], UNDETERMINED
        )
        return predictions, probs.max(axis=1) * (counts > 0), counts > 0


def _sum_row_weights(weights: np.ndarray, indices: Ragged) -> np.ndarray:
    return Ragged(weights[indices.values], indices.offsets).sums(np.float64)


def _stratified_sample(
    labelled: DataFrame, counts: dict[str, int], max_examples: int, max_chars: int
) -> pa.Table:
    """Sample roughly the same number of excerpts per language, selected and ordered by hash."""
    rates = [F.lit(max_examples / len(counts) / count) for count in counts.values()]
    rate = F.map_from_arrays(F.lit(list(counts)), F.array(*rates))[F.col("lang")]
    text_hash = F.xxhash64("text")
    start = (
        F.pmod(text_hash, F.greatest(F.length("text") - max_chars, F.lit(0)) + 1) + 1
    )
    return (
        labelled.filter(F.shiftrightunsigned(text_hash, 32) < rate * 2**32)
        .select("lang", F.substring("text", start.cast("int"), max_chars).alias("text"))
        .distinct()
        .orderBy(F.xxhash64("text", "lang"))
        .limit(max_examples)
        .toArrow()
    )


def _random_crop(example: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a random slice of an example, with a log-uniform length from one short word up."""
    length = int(16 * (_LONGEST_CROP / 16) ** rng.random())
    start = rng.integers(max(len(example) - length, 0) + 1)
    return example[start : start + length]


def _train_sgd(
    examples: list[np.ndarray],
    labels: np.ndarray,
    num_classes: int,
    steps: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Train the embeddings and output weights with SGD, using one random crop per step."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((TABLE_ROWS, DIMENSIONS), np.float32)
    output = (
        rng.normal(size=(DIMENSIONS, num_classes)).astype(np.float32) / DIMENSIONS**0.5
    )
    for step, index in enumerate(rng.integers(len(examples), size=steps).tolist()):
        subword_ids, counts = np.unique(
            _random_crop(examples[index], rng), return_counts=True
        )
        frequencies = (counts / counts.sum()).astype(np.float32)
        vectors = embeddings[subword_ids]
        mean = frequencies @ vectors
        error = _softmax(mean @ output)
        error[labels[index]] -= 1
        error *= _LEARNING_RATE * (1 - step / steps)
        embeddings[subword_ids] = vectors - np.outer(frequencies, output @ error)
        output -= np.outer(mean, error)
    return embeddings, output


def _calibrate_temperature(
    model: LanguageModel, examples: list[np.ndarray], labels: np.ndarray, seed: int
) -> LanguageModel:
    """Return the model whose temperature minimizes log loss on the examples and their crops."""
    rng = np.random.default_rng(seed)
    crops = [*examples, *(_random_crop(example, rng) for example in examples * 2)]
    subword_ids = Ragged(
        np.concatenate(crops), lengths_to_offsets(list(map(len, crops)))
    )
    labels = np.tile(labels, 3)
    embedding_sums = np.column_stack(
        [_sum_row_weights(weights, subword_ids) for weights in model.table]
    )
    # The sample is balanced, so reweight examples to match the corpus language distribution.
    weights = np.exp(model.log_prior[labels]) / np.bincount(labels)[labels]

    def compute_log_loss(candidate: LanguageModel) -> float:
        probs = candidate.probabilities(embedding_sums, subword_ids.lengths)[
            np.arange(len(labels)), labels
        ]
        return -weights @ np.log(probs + 1e-6)

    grid = itertools.product(np.geomspace(1 / 4, 16, 19), np.geomspace(1, 1024, 11))
    return min(
        (replace(model, sharpness=a, patience=b) for a, b in grid), key=compute_log_loss
    )


def train_language_model(
    documents: DataFrame,
    max_examples: int = 6_000,
    max_chars: int = 500,
    steps: int = 20_000,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    The model is fitted on a stratified sample of at most ``max_examples`` documents, balanced
    across languages, using an excerpt of at most ``max_chars`` characters from each. 20% of the
    sample is held out for calibration, unless it is too small. If there are no usable examples, the
    model has no languages.

    Raises ValueError for more than ``MAX_LANGUAGES`` (2,000) distinct labels: such a column is
    unlikely to hold languages, and the sample would have fewer than three examples per label.
    """
    labelled = documents.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    totals = collect_if_small(labelled.groupBy("lang").count(), MAX_LANGUAGES)
    if totals is None:
        raise ValueError(
            f"More than {MAX_LANGUAGES} distinct values are no language labels."
        )
    counts = dict(sorted(zip(*totals.to_pydict().values())))
    sample = (
        _stratified_sample(labelled, counts, max_examples, max_chars)
        if counts
        else labelled.toArrow()
    )

    examples = []
    for subword_ids, word_ids in map(
        _hash_subwords, rebatch_arrays(sample["text"].chunks, 1 << 18)
    ):
        examples.extend(
            subword_ids.take(word_ids[row]).values for row in range(len(word_ids))
        )
    languages = tuple(counts)
    labels = np.array(
        [languages.index(lang) for lang in sample["lang"].to_pylist()], int
    )
    usable_indices = [i for i, example in enumerate(examples) if len(example)]
    if not usable_indices:
        return LanguageModel(
            (), np.empty((0, TABLE_ROWS)), np.empty((0, 0)), np.empty(0)
        )

    num_held_out = (
        len(usable_indices) // _CALIBRATION_SHARE
        if len(usable_indices) >= 20 * len(languages)
        else 0
    )
    train_indices = usable_indices[num_held_out:]
    calibration_indices = usable_indices[:num_held_out] or usable_indices
    steps = min(steps, 200 * len(train_indices))
    train_examples = [examples[i] for i in train_indices]
    table, output = _train_sgd(
        train_examples, labels[train_indices], len(languages), steps, seed
    )
    if len(languages) < DIMENSIONS:
        # Both layers are linear, so with few languages they can be fused into a smaller table.
        table = table @ output
        output = np.eye(len(languages))
    log_prior = np.log(np.array(list(counts.values())) / sum(counts.values()))
    model = LanguageModel(languages, np.ascontiguousarray(table.T), output, log_prior)
    return _calibrate_temperature(
        model,
        [examples[i] for i in calibration_indices],
        labels[calibration_indices],
        seed,
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, min_confidence: float = 0.75
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score``, and a ``rejected`` flag.

    Predictions use the full ``text`` and nothing else, so identical texts get identical results;
    ties go to the language that sorts first. A text is rejected if its score is below
    ``min_confidence``. A text that is null or has no letters is labelled ``und`` with score 0 and
    rejected. A model without languages predicts ``und`` for all texts, but only rejects those that
    are null or have no letters. Existing columns are preserved unless an output column has the same
    name.
    """

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        for languages, scores, has_letter in map(model.predict, batches):
            low_confidence = (scores < min_confidence) & bool(model.languages)
            yield {
                "lang_pred": languages,
                "score": scores,
                "rejected": low_confidence | ~has_letter,
            }

    schema = "lang_pred string, score double, rejected boolean"
    return with_computed_columns(
        repartition_if_small(documents),
        "text",
        predict_batches,
        schema,
        batch_bytes=3 << 20,
    )

"""A linear classifier on character n-grams that are scaled by naive Bayes log-count ratios.

Features indicate which hashed n-grams occur in a text's words, and which of those recur. Each is
scaled by the log ratio of its likelihood in toxic and non-toxic texts, and a logistic regression on
the scaled values learns its weight (Wang and Manning, 2012). Both the counts and the regression use
all labelled texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paperloom.llm.hashing import hash_spans, mix_hash, hash_to_range
from paperloom.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    ranges,
    run_offsets,
    run_starts,
)
from paperloom.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    rebatch_arrays,
    with_computed_columns,
)
from paperloom.llm.words import split_words
from paperloom.operators.partitioning import repartition_if_small
from paperloom.session import session_settings
from paperloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

GRAM_CHARS = (3, 4, 5, 6, 7)
SLOT_BITS = 22
# Long texts contain most n-grams by chance. An n-gram counts as recurring if it occurs at least
# twice in the text's distinct words, and at least once per this many distinct words.
WORDS_PER_RECURRENCE = 128

_SLOTS = 1 << SLOT_BITS
_SLOTS_PER_ROW = 1 << 14

# A Bloom filter on the labelled ids prunes unlabelled texts before the join. Spark caps it at 8 MB,
# so a high creation threshold is safe. Ids are not skewed, so no partition needs splitting.
_LABEL_JOIN_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
}


def _grams(words: pa.Array) -> Ragged:
    """Hash each word's n-grams to slots, treating non-alphanumerics as word boundaries."""
    lowered = pc.binary_join_element_wise(
        " ", pc.utf8_lower(words.cast(pa.string())), ""
    )
    normalized = Ragged.of_bytes(
        pc.replace_substring_regex(lowered, r"[^\pL\pM\pN]+", " ")
    )
    char_offsets = np.append(
        np.flatnonzero(normalized.values & 0xC0 != 0x80), len(normalized.values)
    )
    bounds = np.searchsorted(char_offsets, normalized.offsets)
    remaining_chars = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])
    ngram_counts = np.searchsorted(GRAM_CHARS, remaining_chars, "right")
    starts = np.repeat(np.arange(len(remaining_chars)), ngram_counts)
    stops = starts + np.array(GRAM_CHARS)[ranges(0, ngram_counts)]
    hashes = hash_spans(
        mix_hash(normalized.values), char_offsets[starts], char_offsets[stops]
    )
    return Ragged(
        hash_to_range(hashes, _SLOTS).astype(np.int32),
        lengths_to_offsets(ngram_counts)[bounds],
    )


def _sorted_keys(rows: Ragged) -> np.ndarray:
    """Return sorted keys with the row index in the upper 32 bits and the value in the lower."""
    keys = np.repeat(np.arange(len(rows)) << 32, rows.lengths)
    keys |= rows.values
    keys.sort()
    return keys


def _keys_to_sets(keys: np.ndarray, rows: int) -> Ragged:
    """Unpack the output of ``_sorted_keys`` into each row's distinct values."""
    keys = keys[run_starts(keys)]
    return Ragged(
        keys.astype(np.int32), np.searchsorted(keys, np.arange(rows + 1) << 32)
    )


def _add_recurrence_features(
    keys: np.ndarray, distinct_word_counts: np.ndarray
) -> np.ndarray:
    """Deduplicate the n-gram keys and add the adjacent slot's key for each recurring n-gram."""
    offsets = run_offsets(run_starts(keys))
    counts = np.diff(offsets)
    repeated = np.flatnonzero(counts > 1)
    candidates = keys[offsets[repeated]]
    recurring = candidates[
        counts[repeated] * WORDS_PER_RECURRENCE
        >= distinct_word_counts[candidates >> 32]
    ]
    keys = np.concatenate([keys[offsets[:-1]], recurring ^ 1])
    keys.sort(kind="stable")
    return keys


def extract_features(texts: pa.Array, slot_index: np.ndarray | None = None) -> Ragged:
    """Return each text's active slots, or their non-negative entries in ``slot_index`` if given."""
    words = split_words(texts)
    vocabulary, word_ids = words.distinct()
    ngrams = _grams(vocabulary)
    if slot_index is not None:
        ngrams = ngrams.keep(
            (slot_index[ngrams.values] >= 0) | (slot_index[ngrams.values ^ 1] >= 0)
        )
    word_sets = _keys_to_sets(_sorted_keys(Ragged(word_ids, words.offsets)), len(texts))
    keys = _sorted_keys(ngrams.take(word_sets.values).merged(word_sets.offsets))
    keys = _add_recurrence_features(keys, word_sets.lengths)
    features = _keys_to_sets(keys, len(texts))
    if slot_index is None:
        return features
    feature_indices = slot_index[features.values]
    return Ragged(feature_indices, features.offsets).keep(feature_indices >= 0)


def _labelled_features(
    batches: Batches, slot_index: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, Ragged]]:
    for rows in rebatch_arrays(batch.to_struct_array() for batch in batches):
        yield rows.field("label").to_numpy(), extract_features(
            rows.field("text"), slot_index
        )


def _build_slot_index(slots: np.ndarray) -> np.ndarray:
    slot_index = np.full(_SLOTS, -1, np.int32)
    slot_index[slots] = np.arange(len(slots))
    return slot_index


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose log odds are ``bias`` plus ratio times weight for each active slot."""

    slots: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def _slot_counts(examples: DataFrame) -> np.ndarray:
    """Compute each slot's document frequency per label, pre-aggregating within each task."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(2 * _SLOTS, np.int32)
        for labels, features in _labelled_features(batches):
            label_offsets = np.repeat(labels << SLOT_BITS, features.lengths)
            np.add.at(counts, label_offsets + features.values, np.int32(1))
        for chunk_id, chunk in enumerate(counts.reshape(-1, _SLOTS_PER_ROW)):
            if chunk.any():
                yield {"number": [chunk_id], "counts": [_compress_counts(chunk)]}

    def sum_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            _decompress_counts(packed)
            for batch in batches
            for packed in batch["counts"].to_pylist()
        )
        yield pa.record_batch(
            {"number": pa.array(key), "counts": [_compress_counts(total)]}
        )

    schema = "number int, counts binary"
    totals = (
        map_batches(examples, count_partition, schema)
        .groupBy("number")
        .applyInArrow(sum_counts, schema)
    )
    counts = np.zeros((2 * _SLOTS // _SLOTS_PER_ROW, _SLOTS_PER_ROW), np.int64)
    for row in totals.collect():
        counts[row["number"]] = _decompress_counts(row["counts"])
    return counts.reshape(2, _SLOTS)


def _compress_counts(counts: np.ndarray) -> bytes:
    return pa.compress(counts.astype(np.int64), "zstd", asbytes=True)


def _decompress_counts(packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 8 * _SLOTS_PER_ROW, "zstd"), np.int64)


def select_discriminative_slots(
    counts: np.ndarray, class_counts: np.ndarray, min_evidence: float, min_lift: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots that pass the G-test and lift thresholds, and their log-count ratios.

    Counts are smoothed with two pseudocounts, split in proportion to ``class_counts``.
    """
    slots = np.flatnonzero(counts.any(axis=0))
    doc_freqs = counts[:, slots]
    priors = (class_counts / class_counts.sum())[:, None]
    g_statistic = np.zeros(len(slots))
    for observed in (doc_freqs, class_counts[:, None] - doc_freqs):
        expected = np.maximum(observed.sum(axis=0), 1) * priors
        g_statistic += 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
            axis=0
        )
    clean, toxic = doc_freqs / priors + 2
    ratios = np.log(toxic / clean)
    is_discriminative = (g_statistic >= min_evidence) & (
        abs(ratios) >= np.log(min_lift)
    )
    return slots[is_discriminative], ratios[is_discriminative]


def _fit_logistic_regression(
    examples: DataFrame, slots: np.ndarray, ratios: np.ndarray, penalty: float
) -> ToxicityModel:
    broadcast = examples.sparkSession.sparkContext.broadcast((slots, ratios))

    def vectorize(batches: Batches) -> Batches:
        slot_index = _build_slot_index(broadcast.value[0])
        scales = broadcast.value[1]
        for labels, indices in _labelled_features(batches, slot_index):
            # Match the struct layout of a Spark ML sparse vector.
            vectors = {
                "type": np.zeros(len(indices), np.int8),
                "size": np.full(len(indices), len(scales), np.int32),
                "indices": indices.to_lists(),
                "values": Ragged(scales[indices.values], indices.offsets).to_lists(),
            }
            features = pa.record_batch(vectors).to_struct_array()
            yield pa.record_batch({"label": labels, "features": features})

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    training_data = materialize(examples.mapInArrow(vectorize, schema))
    # Standardising the features would undo their scaling.
    estimator = LogisticRegression(
        regParam=penalty,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=60,
        tol=1e-4,
    )
    model = estimator.fit(training_data)
    weights = model.coefficients.toArray()
    nonzero = weights != 0
    return ToxicityModel(
        slots[nonzero], ratios[nonzero], weights[nonzero], model.intercept
    )


def _deduplicate_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate texts within each label, comparing digests so each text is shuffled only once."""
    text = F.coalesce("text", F.lit(""))
    is_valid_label = F.col("label").isin(0, 1)
    texts = documents.select(
        "doc_id", text.alias("text"), F.xxhash64(text).alias("digest")
    )
    valid_labels = labels.select(
        "doc_id", F.col("toxic").try_cast("int").alias("label")
    ).filter(is_valid_label)
    by_text = (
        texts.drop("text")
        .join(valid_labels.distinct(), "doc_id")
        .groupBy("digest", "label")
    )
    canonical_ids = materialize(by_text.agg(F.min("doc_id").alias("doc_id"))).filter(
        is_valid_label
    )
    # Labels grow with the corpus, so use a sort-merge join instead of broadcasting them.
    return (
        texts.join(canonical_ids.hint("merge"), ["doc_id", "digest"])
        .distinct()
        .select("text", "label")
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    min_evidence: float = 10.83,
    min_lift: float = 3.0,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train on the full ``text`` of every ``doc_id`` whose ``toxic`` value in ``labels`` is 0 or 1.

    An n-gram is selected as a feature if it is at least ``min_lift`` times as frequent in one class
    as in the other, and its G statistic reaches ``min_evidence`` (p = 0.001 by default).
    ``penalty`` is the regularization strength relative to the summed loss.

    Null ids and other labels are ignored, null texts are treated as empty, and texts are
    deduplicated within each label. If a class is missing or no features are selected, the model
    always predicts the smoothed toxic class prior, which is 1/3 for empty input.
    """
    label = F.col("label")
    with scratch_scope(documents.sparkSession):
        deduplicated = _deduplicate_examples(documents, labels)
        with session_settings(documents.sparkSession, _LABEL_JOIN_CONF):
            examples, metrics = materialize_with_metrics(
                deduplicated, clean=F.count_if(label == 0), toxic=F.count_if(label == 1)
            )
        class_counts = np.array([metrics["clean"], metrics["toxic"]])
        if class_counts.all():
            slots, ratios = select_discriminative_slots(
                _slot_counts(examples), class_counts, min_evidence, min_lift
            )
            if len(slots):
                return _fit_logistic_regression(
                    examples, slots, ratios, penalty / class_counts.sum()
                )
    odds = (class_counts[1] + 1) / (class_counts[0] + 2)
    return ToxicityModel(
        np.empty(0, int), np.empty(0), np.empty(0), float(np.log(odds))
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the toxicity probability, and ``predicted``, which is 1 if ``score >= 0.5``.

    Scoring uses only the full ``text`` and needs no shuffle, so identical texts get identical
    scores. Null or empty texts have no features and are scored on the bias alone. Empty input
    produces empty output. Existing columns are preserved unless they share a name with a new one.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(
        (model.slots, model.ratios * model.weights, model.bias)
    )

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        slots, coefficients, bias = broadcast.value
        slot_index = _build_slot_index(slots)
        for texts in batches:
            indices = extract_features(texts, slot_index)
            log_odds = (
                Ragged(coefficients[indices.values], indices.offsets).sums(np.float64)
                + bias
            )
            yield {"score": np.exp(-np.logaddexp(0, -log_odds))}

    scored = with_computed_columns(
        repartition_if_small(documents), "text", score_batches, "score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

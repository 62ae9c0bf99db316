"""Unigram model with additive smoothing, used as the baseline for language-model scores.

A text is tokenized into its ASCII-lowercased words, followed by one end-of-text token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.llm.hashing import hash_strings
from paperloom.llm.ragged import Ragged, find_sorted
from paperloom.llm.tasks import (
    Batches,
    Columns,
    batch_by_size,
    map_batches,
    rebatch_arrays,
    with_computed_columns,
)
from paperloom.llm.words import CACHE_BATCH_BYTES, split_words
from paperloom.operators.partitioning import (
    lookup,
    repartition_if_small,
    unique_column_name,
)
from paperloom.sources.scratch import materialize

SMOOTHING = 0.1
# Maximum number of frequent words shipped in the task closure; the rest are looked up with a join.
MAX_FREQUENT_WORDS = 750_000

_MAX_BUFFERED_WORDS = 750_000


@dataclass(frozen=True)
class WordFrequencies:
    """Materialized ``(word, count)`` rows and corpus totals. Totals include end-of-text tokens.

    ``frequent`` is a count threshold that at most ``MAX_FREQUENT_WORDS`` words meet or exceed.
    """

    counts: DataFrame
    texts: int
    tokens: int
    distinct: int
    frequent: int


def _word_as_text() -> Column:
    return F.col("word").cast("string").alias("word")


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the batch's vocabulary and each text's words as indices into it."""
    words = split_words(texts, lower=True)
    vocab, word_ids = words.distinct()
    return pc.binary_slice(vocab, 0, -1).cast(pa.binary()), Ragged(
        word_ids, words.offsets
    )


def count_words(documents: DataFrame) -> WordFrequencies:
    """Count the words in ``text``. Nulls are treated as empty, and rows are not deduplicated."""

    def count_batch(texts: pa.Array) -> pa.Table:
        vocab, word_ids = _distinct_words(texts)
        return pa.table({"word": vocab, "count": np.bincount(word_ids.values)})

    def count_partition(batches: Batches) -> Iterator[Columns]:
        batch_counts = map(
            count_batch,
            rebatch_arrays((batch["text"] for batch in batches), CACHE_BATCH_BYTES),
        )
        for tables in batch_by_size(batch_counts, _MAX_BUFFERED_WORDS):
            grouped = pa.concat_tables(tables).group_by("word", use_threads=False)
            for sums in grouped.aggregate([("count", "sum")]).to_batches():
                yield {"word": sums["word"], "count": sums["count_sum"]}

    partials = map_batches(
        repartition_if_small(documents.select("text")),
        count_partition,
        "word binary, count long",
    )
    counts = materialize(
        partials.groupBy(_word_as_text()).agg(F.sum("count").alias("count"))
    )
    log2_buckets = (
        counts.groupBy(F.floor(F.log2("count")))
        .agg(
            F.max("count").alias("most"),
            F.count("*").alias("words"),
            F.sum("count").alias("sum"),
        )
        .collect()
    )
    num_texts = documents.count()
    vocab_size = 0
    min_frequent_count = 1
    for bucket in sorted(log2_buckets, key=lambda row: -row["most"]):
        vocab_size += bucket["words"]
        if vocab_size > MAX_FREQUENT_WORDS:
            min_frequent_count = max(min_frequent_count, bucket["most"] + 1)
    num_tokens = num_texts + sum(bucket["sum"] for bucket in log2_buckets)
    return WordFrequencies(
        counts, num_texts, num_tokens, vocab_size + bool(num_texts), min_frequent_count
    )


class _FrequentWordLookup:
    """Word lookup sorted by hash, since searching it is faster than building a hash table."""

    def __init__(self, counts: pa.Table):
        words = counts["word"].combine_chunks().cast(pa.binary())
        hashes = hash_strings(Ragged.of_bytes(words))
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._words = words.take(order)
        self._logs = np.log10(counts["count"].to_numpy()[order] + SMOOTHING)

    def logs(self, words: pa.Array) -> np.ndarray:
        """Return the log10 of each word's smoothed count, or 0 for words not in the lookup."""
        positions = find_sorted(self._hashes, hash_strings(Ragged.of_bytes(words)))
        matches = np.flatnonzero(positions >= 0)
        log_counts = np.zeros(len(words))
        matches = matches[
            np.asarray(
                pc.equal(words.take(matches), self._words.take(positions[matches]))
            )
        ]
        log_counts[matches] = self._logs[positions[matches]]
        return log_counts


def score_by_frequency(documents: DataFrame, corpus: WordFrequencies) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score``.

    The score is the sum over tokens of ``log10((c + 0.1) / (N + 0.1 * (V + 1)))``, where ``c`` is
    the token's corpus count, ``N`` the total token count and ``V`` the vocabulary size. Each row is
    scored independently and without truncation; null text is treated as empty. Other columns are
    preserved unless their names collide with an output column.
    """
    frequent_words = _FrequentWordLookup(
        corpus.counts.filter(F.col("count") >= corpus.frequent).toArrow()
    )
    row_id_col = unique_column_name(documents, "row")
    rare_col = unique_column_name(documents, "rare")

    def score_frequent(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        for vocab, word_ids in map(_distinct_words, batches):
            log_counts = frequent_words.logs(vocab).take(word_ids.values)
            rare_ids = word_ids.keep(log_counts == 0)
            yield {
                "n_tokens": word_ids.lengths + 1,
                "n_known": word_ids.lengths - rare_ids.lengths,
                "base_score": Ragged(log_counts, word_ids.offsets).sums(np.float64),
                rare_col: pa.ListArray.from_arrays(
                    rare_ids.offsets, vocab.take(rare_ids.values)
                ),
            }

    schema = f"n_tokens long, n_known long, base_score double, {rare_col} array<binary>"
    partials = with_computed_columns(
        repartition_if_small(documents),
        "text",
        score_frequent,
        schema,
        CACHE_BATCH_BYTES,
    )
    partials = materialize(
        partials.drop("text").withColumn(row_id_col, F.monotonically_increasing_id())
    )
    rare_words = partials.select(row_id_col, F.explode(rare_col).alias("word")).select(
        row_id_col, _word_as_text()
    )
    rare_log_sum = F.sum(F.log10(F.col("count") + SMOOTHING))
    rare_aggs = F.struct(F.count("*").alias("known"), rare_log_sum.alias("logs"))
    rare_counts = lookup(rare_words, corpus.counts.hint("shuffle_hash"), ["word"])
    rare_scores = rare_counts.groupBy(row_id_col).agg(rare_aggs.alias(rare_col))

    end_log_count = math.log10(corpus.texts + SMOOTHING)
    log_total = math.log10(corpus.tokens + SMOOTHING * (corpus.distinct + 1))
    num_rare_known, rare_log_sum = (
        F.coalesce(F.col(rare_col)[name], F.lit(0)) for name in ("known", "logs")
    )
    oov_log_sum = (
        F.col("n_tokens") - 1 - F.col("n_known") - num_rare_known
    ) * math.log10(SMOOTHING)
    final_cols = {
        "n_known": F.col("n_known") + num_rare_known + min(corpus.texts, 1),
        "base_score": F.col("base_score")
        + rare_log_sum
        + oov_log_sum
        + end_log_count
        - F.col("n_tokens") * log_total,
    }
    return (
        partials.drop(rare_col)
        .join(rare_scores, row_id_col, "left")
        .withColumns(final_cols)
        .drop(row_id_col, rare_col)
    )

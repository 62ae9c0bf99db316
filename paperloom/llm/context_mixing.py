"""Score texts with a logistic context-mixing model (Mahoney, 2005).

Text is predicted bit by bit. Each predictor counts the bits that follow a context of preceding
bytes. The predictions are combined as a weighted sum of logits, with a gate selecting the weight
set based on how often the contexts were observed. An adaptive probability map then refines the
result using the preceding bits of the current byte.

A byte's cost depends only on its *gram*: the byte and the ``ORDER`` bytes before it. Training
therefore counts the grams of the whole corpus once and derives the bit counts from them. The
weights and the map are learned online in a single predict-then-update pass over the grams, using
leave-one-out counts so that each bit is predicted as if it were unseen. Scoring does not update
the model, so a text's score is independent of the other texts being scored.

Each context has its own exact counts, so the model grows with the corpus and is stored in a Spark
table. Grams are sharded by the two bytes before their last, so a shard contains all occurrences of
its contexts of two or more bytes. To limit skew, a fixed number of the highest-cardinality two-byte
contexts are split by a third byte. Only the counts of these split contexts and of shorter contexts
are shipped to every task.

Input is normalised to words with A-Z lowercased, each followed by a space, plus an end marker.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.llm.buckets import (
    BucketPartitioner,
    bucket_count,
    chunk_records,
    joined,
    make_records,
)
from paperloom.llm.hashing import GOLDEN_GAMMA, uint64_windows, mix_hash, hash_to_range
from paperloom.llm.ragged import Ragged, find_sorted, lengths_to_offsets, run_starts
from paperloom.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    cache_per_worker,
    rebatch_arrays,
    with_computed_columns,
)
from paperloom.llm.words import SPACE, split_words
from paperloom.operators.partitioning import (
    lookup,
    repartition_if_small,
    unique_column_name,
)
from paperloom.sources.scratch import materialize, materialize_with_metrics

ORDER = 5
END_MARK = 0x0A
# Costs for at most 2 ** FREQUENT_BITS grams are shipped to every task; the rest are joined.
FREQUENT_BITS = 20
# Approximate number of grams a task holds in memory at once.
SHARD_GRAMS = 1_000_000
# Number of two-byte contexts split across shards. Tasks receive at most 512 counts for each, plus
# 131,584 for all shorter contexts: 19 MB in total, regardless of the corpus.
SPLIT_CONTEXTS = 2_048

# Mixer inputs: one predictor per order from 0 to ORDER, one for the current word, and a bias term.
_INPUTS = ORDER + 3
_LEVELS = 8
_GATE_ORDERS = (ORDER, ORDER - 1)
_GATES = 2 * _LEVELS * _LEVELS
_MAP_STEPS = 24
_PRIOR_COUNT = 0.1
_DAMPING = 10.0
_GRAMS_AT_ONCE = 4_096
_CACHE_BITS = 22
_BATCH_BYTES = 3 << 20
_GRAM_COUNT_DTYPE = np.dtype([("gram", "u8"), ("count", "i8")])

# Lookup tables by byte and bit position (MSB first): the bit, and its prefix with a leading 1.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_PARTIAL_BYTES = (np.arange(256)[:, None] + 256) >> np.arange(8, 0, -1)


def text_grams(texts: pa.Array) -> Ragged:
    """Return one gram per byte of each normalised text, packed with the latest byte highest."""
    text_bytes = split_words(texts, lower=True).by_text()
    padded = np.insert(
        text_bytes.values, np.repeat(text_bytes.offsets, ORDER), END_MARK
    )
    # The first marker after a text terminates it. The rest only pad the next text's context.
    marker_positions = np.repeat(text_bytes.offsets[1:], ORDER)
    is_target = np.insert(
        np.ones(len(text_bytes.values), bool), marker_positions, False
    )
    is_target[text_bytes.offsets[1:] + ORDER * np.arange(len(text_bytes))] = True
    grams = uint64_windows(padded)[: len(is_target)][is_target]
    grams <<= 8 * (7 - ORDER)
    return Ragged(grams, lengths_to_offsets(text_bytes.lengths + 1))


def _word_lengths(grams: np.ndarray) -> np.ndarray:
    """Count the context bytes of each gram that belong to the current word."""
    lengths = np.zeros(len(grams), np.uint64)
    in_word = np.ones(len(grams), bool)
    for lag in range(1, ORDER + 1):
        byte = (grams >> (56 - 8 * lag)).astype(np.uint8)
        in_word &= (byte != SPACE) & (byte != END_MARK)
        lengths += in_word
    return lengths


def _keys(grams: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each predictor's keys, which pack the context length, context bytes and next byte."""
    history, byte = grams << 8, grams >> 56
    for length in (*range(ORDER + 1), _word_lengths(grams)):
        yield (length << 48 | history >> (64 - 8 * length) << 8 | byte).view(np.int64)


def _is_short_context(keys: np.ndarray, is_split: np.ndarray) -> np.ndarray:
    """Return a mask of the keys whose context may span multiple shards."""
    return (keys < 2 << 48) | (keys < 3 << 48) & is_split[(keys >> 8).astype(np.uint16)]


@dataclass(frozen=True)
class _ShortContexts:
    """A mask of split two-byte contexts, and each predictor's short-context keys and counts."""

    is_split: np.ndarray
    counts: list[tuple[np.ndarray, np.ndarray]]


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    order = np.argsort(keys)
    starts = np.flatnonzero(run_starts(keys[order]))
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


class _Predictor:
    """Cumulative counts over sorted ``_keys``, where bytes sharing a bit prefix are contiguous."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self._keys = keys
        self._totals = lengths_to_offsets(counts)

    def _below(self, keys: np.ndarray) -> np.ndarray:
        return self._totals.take(np.searchsorted(self._keys, keys))

    def bit_counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the observed counts of zeros and ones at each key's eight bit positions."""
        keys, inverse = np.unique(keys, return_inverse=True)
        low = self._below(keys & ~0xFF)
        high = self._below((keys | 0xFF) + 1)
        counts = np.empty((2, len(keys), 8))
        for shift in reversed(range(8)):
            middle = self._below((keys >> shift | 1) << shift)
            bit = keys >> shift & 1
            counts[:, :, 7 - shift] = middle - low, high - middle
            low = np.where(bit, middle, low)
            high = np.where(bit, high, middle)
        return counts.take(inverse, axis=1).reshape(2, -1)


def _build_predictors(
    shard: np.ndarray, short_contexts: _ShortContexts
) -> list[_Predictor]:
    """Build predictors with corpus-wide counts for any gram that maps to this shard."""
    predictors = []
    for keys, global_counts in zip(_keys(shard["gram"]), short_contexts.counts):
        is_long = ~_is_short_context(keys, short_contexts.is_split)
        local_counts = _sum_by_key(keys[is_long], shard["count"][is_long])
        positions = np.searchsorted(local_counts[0], global_counts[0])
        merged = (
            np.insert(local, positions, shared)
            for local, shared in zip(local_counts, global_counts)
        )
        predictors.append(_Predictor(*merged))
    return predictors


class _Predictions:
    """Mixer inputs and gate indices for the eight predicted bits of each gram in a batch."""

    def __init__(
        self, grams: np.ndarray, predictors: list[_Predictor], leave_out: bool = False
    ):
        byte = (grams >> 56).view(np.int64)
        self.bits = _BITS[byte].ravel()
        self.partial = _PARTIAL_BYTES[byte].ravel()
        self.inputs = np.ones((_INPUTS, len(self.bits)))
        context_totals = []
        for row, predictor, keys in zip(self.inputs, predictors, _keys(grams)):
            zeros, ones = predictor.bit_counts(keys)
            if leave_out:
                zeros = zeros - (1 - self.bits)
                ones = ones - self.bits
            row[:] = _stretch(zeros, ones)
            context_totals.append(zeros + ones)
        longest_level, shorter_level = (
            _quantize_count(context_totals[order]) for order in _GATE_ORDERS
        )
        in_long_word = np.repeat(_word_lengths(grams) == ORDER, 8)
        self.gates = (longest_level * _LEVELS + shorter_level) * 2 + in_long_word


def _stretch(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))


def _quantize_count(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log1p(2 * counts), _LEVELS - 1).astype(np.uint8)


def _squash(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _mix_logits(
    inputs: np.ndarray, weights: np.ndarray, gates: np.ndarray
) -> np.ndarray:
    return np.einsum("ib,bi->b", inputs, weights.take(gates, axis=0))


def _map_cells(logits: np.ndarray, partial_bytes: np.ndarray) -> np.ndarray:
    return partial_bytes * _MAP_STEPS + (logits + _MAP_STEPS / 2).clip(
        0, _MAP_STEPS - 1
    ).astype(np.int64)


@dataclass(frozen=True)
class ContextCounts:
    """The materialized output of ``count_grams`` and the aggregated counts for short contexts.

    ``grams`` is the number of distinct grams. ``frequent`` is the minimum count for a gram's cost
    to be shipped to every task, chosen to keep that set small.
    """

    counted: DataFrame
    short: _ShortContexts
    grams: int
    frequent: int


@dataclass(frozen=True)
class ContextMixer:
    """A trained model, valid only while the scratch table backing ``slots`` exists."""

    slots: ContextCounts
    weights: np.ndarray
    refinements: np.ndarray

    def cost_table(self, grams: DataFrame) -> DataFrame:
        """Return each distinct ``gram`` and its ``cost``: the bits to encode its last byte."""
        short_contexts = self.slots.short
        weights = self.weights
        refinements = self.refinements
        distinct_df, metrics = materialize_with_metrics(
            grams.select("gram").distinct(), rows=F.count("*")
        )
        parallelism = grams.sparkSession.sparkContext.defaultParallelism
        partitioner = _build_shard_partitioner(
            self.slots.grams + metrics["rows"],
            short_contexts.is_split,
            at_least=parallelism,
        )

        def compute_costs(
            batch: np.ndarray, predictors: list[_Predictor]
        ) -> np.ndarray:
            predictions = _Predictions(batch, predictors)
            logits = _mix_logits(predictions.inputs, weights, predictions.gates)
            logits += refinements.take(_map_cells(logits, predictions.partial))
            error_logits = np.where(predictions.bits, -logits, logits)
            nats = np.maximum(error_logits, 0) + np.log1p(np.exp(-np.abs(error_logits)))
            return (nats.reshape(-1, 8).sum(axis=1) / math.log(2)).astype(np.float32)

        def score_shard(shard: np.ndarray) -> Iterator[Columns]:
            predictors = _build_predictors(shard, short_contexts)
            for batch in _batch_grams(shard["gram"][shard["count"] == 0]):
                yield {
                    "gram": batch.view(np.int64),
                    "cost": compute_costs(batch, predictors),
                }

        def score_partition(batches: Batches) -> Iterator[Columns]:
            for _, chunks in partitioner.read(batches):
                yield from score_shard(joined(chunks))

        # A count of zero flags a gram for scoring without affecting its context counts.
        query_df = distinct_df.select(
            F.array("gram").alias("grams"), F.array(F.lit(0)).alias("counts")
        )
        sharded_df = partitioner.fill(
            self.slots.counted.unionByName(query_df), _iter_gram_counts
        )
        return map_batches(sharded_df, score_partition, "gram long, cost float")

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """Return the costs of an in-memory array of grams, in input order; see ``cost_table``."""
        distinct_grams, inverse = np.unique(grams.view(np.int64), return_inverse=True)
        query_df = self.slots.counted.sparkSession.createDataFrame(
            pa.table({"gram": distinct_grams})
        )
        costs = self.cost_table(query_df).toArrow().sort_by("gram")["cost"].to_numpy()
        return costs.astype(np.float64)[inverse]


class _CostCache:
    """A cost lookup over sorted grams that returns NaN for unknown grams.

    A direct-mapped cache avoids searching for recently used grams. Each gram's slot and tag come
    from a hash of its 48 bits.
    """

    def __init__(self, grams: np.ndarray, costs: np.ndarray):
        self._grams = grams
        self._costs = np.append(costs, np.float32("nan"))
        self._entries = np.zeros(1 << _CACHE_BITS, [("tag", "u4"), ("cost", "f4")])
        # A valid tag starts with the low bits of its slot index, so these initial tags never match.
        self._entries["tag"] = ~(
            np.arange(1 << _CACHE_BITS, dtype=np.uint32) << 48 - _CACHE_BITS
        )

    def costs(self, grams: np.ndarray) -> np.ndarray:
        hashes = grams * GOLDEN_GAMMA
        hashes >>= 16
        tags = hashes.astype(np.uint32)
        slots = (hashes >> 48 - _CACHE_BITS).view(np.int64)
        entries = self._entries.take(slots)
        misses = np.flatnonzero(entries["tag"] != tags)
        encoded = pa.array(grams[misses]).dictionary_encode()
        entries["tag"][misses] = tags[misses]
        positions = find_sorted(
            self._grams, encoded.dictionary.to_numpy().view(np.int64)
        )
        entries["cost"][misses] = self._costs[positions][encoded.indices]
        self._entries[slots[misses]] = entries.take(misses)
        return entries["cost"]


class _OnlineLearner:
    """Updates the mixer weights and map refinements with one Newton step per batch.

    Steps are scaled by the inverse of the curvature accumulated over all batches (Hazan, Agarwal
    and Kale, 2007). Curvature also measures confidence in each parameter, so learners are merged
    with a curvature-weighted mean.
    """

    def __init__(self):
        self.weights = np.zeros((_GATES, _INPUTS))
        self.weights[:, ORDER - 2 : ORDER + 2] = 1 / 4
        self.curvatures = np.tile(_DAMPING * np.eye(_INPUTS), (_GATES, 1, 1))
        self.refinements = np.zeros(256 * _MAP_STEPS)
        self.evidence = np.full(len(self.refinements), _DAMPING)

    def learn(self, gram_counts: np.ndarray, predictors: list[_Predictor]) -> None:
        predictions = _Predictions(gram_counts["gram"], predictors, leave_out=True)
        bits = predictions.bits
        sample_weights = np.repeat(gram_counts["count"], 8)
        inputs = predictions.inputs
        gates = predictions.gates
        logits = _mix_logits(inputs, self.weights, gates)

        def compute_errors_and_hessians(
            probs: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            # A confident but wrong prediction has almost no curvature to limit its step size, so
            # add the squared error.
            errors = bits - probs
            return (
                sample_weights * errors,
                sample_weights * (probs * (1 - probs) + errors**2) / 2,
            )

        errors, hessians = compute_errors_and_hessians(_squash(logits))
        indices_by_gate = Ragged(
            np.argsort(gates, kind="stable"), lengths_to_offsets(np.bincount(gates))
        )
        for gate in np.flatnonzero(indices_by_gate.lengths):
            gate_inputs = inputs.take(indices_by_gate[gate], axis=1)
            self.curvatures[gate] += (
                gate_inputs * hessians[indices_by_gate[gate]] @ gate_inputs.T
            )
            gradient = gate_inputs @ errors[indices_by_gate[gate]]
            self.weights[gate] += np.linalg.solve(self.curvatures[gate], gradient)

        cells = _map_cells(logits, predictions.partial)
        errors, hessians = compute_errors_and_hessians(
            _squash(logits + self.refinements[cells])
        )
        self.evidence += np.bincount(cells, hessians, len(self.evidence))
        self.refinements += (
            np.bincount(cells, errors, len(self.evidence)) / self.evidence
        )

    def knowledge(self) -> np.ndarray:
        """Return a statistics vector that can be summed over learners and passed to ``merged``."""
        scaled_weights = self.curvatures @ self.weights[:, :, None]
        parts = (
            self.evidence,
            self.evidence * self.refinements,
            scaled_weights,
            self.curvatures,
        )
        return np.concatenate(parts, axis=None)

    @staticmethod
    def merged(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = [256 * _MAP_STEPS, 256 * _MAP_STEPS, _GATES * _INPUTS]
        evidence, scaled_refinements, scaled_weights, curvatures = np.split(
            stats, np.cumsum(sizes)
        )
        weights = np.linalg.solve(
            curvatures.reshape(_GATES, _INPUTS, _INPUTS),
            scaled_weights.reshape(_GATES, _INPUTS, 1),
        )
        return weights[:, :, 0].astype(np.float32), (
            scaled_refinements / evidence
        ).astype(np.float32)


def _merge_gram_counts(chunks: Iterable[np.ndarray]) -> np.ndarray:
    """Sum the counts per gram. The result is grouped by context, with contexts in hash order."""
    gram_counts = joined(chunks)
    grams = gram_counts["gram"]
    gram_counts = gram_counts.take(np.argsort(mix_hash(grams << 8) + (grams >> 56)))
    starts = np.flatnonzero(run_starts(gram_counts["gram"]))
    totals = gram_counts.take(starts)
    totals["count"] = np.add.reduceat(gram_counts["count"], starts)
    return totals


def count_grams(documents_df: DataFrame) -> DataFrame:
    """Count the grams across all texts, returning parallel ``grams`` and ``counts`` arrays."""
    texts_df = documents_df.select(F.col("text").cast("string"))
    num_buckets = bucket_count(texts_df)
    partitioner = BucketPartitioner(
        _GRAM_COUNT_DTYPE,
        num_buckets,
        lambda records: hash_to_range(mix_hash(records["gram"] << 8, 1), num_buckets),
    )

    def count_batch(batch: pa.Array) -> np.ndarray:
        grams, counts = np.unique(text_grams(batch).values, return_counts=True)
        return make_records(_GRAM_COUNT_DTYPE, len(grams), gram=grams, count=counts)

    def count_partition(batches: Batches) -> Iterator[np.ndarray]:
        batch_counts = map(
            count_batch,
            rebatch_arrays((batch["text"] for batch in batches), _BATCH_BYTES),
        )
        return (_merge_gram_counts([chunk]) for chunk in chunk_records(batch_counts))

    def aggregate_buckets(batches: Batches) -> Iterator[Columns]:
        for _, chunks in partitioner.read(batches):
            totals = np.empty(0, _GRAM_COUNT_DTYPE)
            for chunk in chunks:
                totals = _merge_gram_counts([totals, chunk])
            offsets = np.append(np.arange(0, len(totals), _GRAMS_AT_ONCE), len(totals))
            yield {
                "grams": Ragged(totals["gram"].astype(np.int64), offsets).to_lists(),
                "counts": Ragged(totals["count"].copy(), offsets).to_lists(),
            }

    bucketed_df = partitioner.fill(repartition_if_small(texts_df), count_partition)
    return map_batches(
        bucketed_df, aggregate_buckets, "grams array<long>, counts array<long>"
    )


def _iter_gram_counts(batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        grams, counts = (
            Ragged.of_lists(batch[name]).values for name in ("grams", "counts")
        )
        yield make_records(_GRAM_COUNT_DTYPE, len(grams), gram=grams, count=counts)


def _batch_grams(grams: np.ndarray) -> Iterator[np.ndarray]:
    return (
        grams[start : start + _GRAMS_AT_ONCE]
        for start in range(0, len(grams), _GRAMS_AT_ONCE)
    )


def _build_shard_partitioner(
    grams: int, is_split: np.ndarray, at_least: int = 1
) -> BucketPartitioner:
    """Build a partitioner sized for ``grams`` grams, keyed on two context bytes, three if split."""
    num_shards = max(at_least, math.ceil(grams / SHARD_GRAMS))
    third_byte_mask = np.where(is_split, 0, 0xFF).astype(np.uint8)

    def assign_shards(gram_counts: np.ndarray) -> np.ndarray:
        context = gram_counts["gram"] << 8 >> 40
        return hash_to_range(
            mix_hash(context | third_byte_mask[context >> 8]), num_shards
        )

    return BucketPartitioner(_GRAM_COUNT_DTYPE, num_shards, assign_shards)


def _find_skewed_contexts(counts_df: DataFrame) -> np.ndarray:
    """Return a mask of the top ``SPLIT_CONTEXTS`` two-byte contexts by number of distinct grams."""
    grams_df = counts_df.select(F.explode("grams").alias("gram"))
    cardinality_df = grams_df.groupBy(
        F.shiftright("gram", 40).bitwiseAND(0xFFFF).alias("context")
    ).count()
    top_contexts = cardinality_df.orderBy(F.desc("count"), "context").take(
        SPLIT_CONTEXTS
    )
    return np.isin(np.arange(1 << 16), [row["context"] for row in top_contexts])


def _collect_short_contexts(counts_df: DataFrame) -> _ShortContexts:
    is_split = _find_skewed_contexts(counts_df)

    def count_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in chunk_records(_iter_gram_counts(batches)):
            for predictor_id, keys in enumerate(_keys(chunk["gram"])):
                is_short = _is_short_context(keys, is_split)
                keys, counts = _sum_by_key(keys[is_short], chunk["count"][is_short])
                yield {
                    "predictor": np.full(len(keys), predictor_id),
                    "key": keys,
                    "count": counts,
                }

    partial_counts_df = map_batches(
        counts_df, count_partition, "predictor long, key long, count long"
    )
    totals = (
        partial_counts_df.groupBy("predictor", "key")
        .sum("count")
        .toArrow()
        .sort_by("key")
    )
    predictor_ids, keys, counts = (column.to_numpy() for column in totals.columns)
    masks = (predictor_ids == i for i in range(_INPUTS - 1))
    return _ShortContexts(is_split, [(keys[mask], counts[mask]) for mask in masks])


def _frequent_gram_threshold(counts_df: DataFrame, max_grams: int) -> int:
    """Return a minimum count threshold that selects at most ``max_grams`` grams."""
    histogram = (
        counts_df.select(F.explode("counts").alias("count"))
        .groupBy(F.floor(F.log2("count")))
        .agg(F.max("count").alias("most"), F.count("*").alias("grams"))
        .collect()
    )
    num_grams = 0
    for bucket in sorted(histogram, key=lambda row: -row["most"]):
        num_grams += bucket["grams"]
        if num_grams > max_grams:
            return bucket["most"] + 1
    return 1


def train_context_mixer(
    documents_df: DataFrame, frequent_bits: int = FREQUENT_BITS
) -> ContextMixer:
    """Train a model on the full ``text`` of every row, with exact counts for every context.

    Null text is treated as empty and rows are not deduplicated. With empty input, every byte costs
    eight bits. One learner is trained per shard in parallel, and their parameters are merged.
    Up to ``2 ** frequent_bits`` grams are scored without a join; this does not affect the scores.
    """
    counts_df, metrics = materialize_with_metrics(
        count_grams(documents_df), grams=F.sum(F.size("grams"))
    )
    num_grams = metrics["grams"] or 0
    short_contexts = _collect_short_contexts(counts_df)
    partitioner = _build_shard_partitioner(num_grams, short_contexts.is_split)

    def train_shard(shard: np.ndarray) -> Columns:
        learner = _OnlineLearner()
        predictors = _build_predictors(shard, short_contexts)
        for batch in _batch_grams(shard):
            learner.learn(batch, predictors)
        shard_stats = learner.knowledge()
        return {"place": np.arange(len(shard_stats)), "number": shard_stats}

    def train_partition(batches: Batches) -> Iterator[Columns]:
        return (
            train_shard(_merge_gram_counts(chunks))
            for _, chunks in partitioner.read(batches)
        )

    sharded_df = partitioner.fill(counts_df, _iter_gram_counts)
    stats_df = (
        map_batches(sharded_df, train_partition, "place long, number double")
        .groupBy("place")
        .sum("number")
    )
    indices, totals = (column.to_numpy() for column in stats_df.toArrow().columns)
    stats = _OnlineLearner().knowledge()
    stats[indices] += totals
    context_counts = ContextCounts(
        counts_df,
        short_contexts,
        num_grams,
        _frequent_gram_threshold(counts_df, 1 << frequent_bits),
    )
    return ContextMixer(context_counts, *_OnlineLearner.merged(stats))


def _collect_frequent_costs(model: ContextMixer) -> tuple[np.ndarray, np.ndarray]:
    counts_df = model.slots.counted.select(F.inline(F.arrays_zip("grams", "counts")))
    frequent_df = counts_df.toDF("gram", "count").filter(
        F.col("count") >= model.slots.frequent
    )
    costs = model.cost_table(frequent_df).toArrow().sort_by("gram")
    return costs["gram"].to_numpy(), costs["cost"].to_numpy()


def score_texts(documents_df: DataFrame, model: ContextMixer) -> DataFrame:
    """Add ``score`` (log10 probability) and ``bits_per_byte`` columns for each ``text``.

    Rows are scored independently and without truncation. Null text is treated as empty, so only the
    end marker is scored. Existing columns are preserved unless they share an output column's name.
    Costs of frequent grams are shipped to every task; those of rare and unseen grams are joined.
    """
    frequent_costs = _collect_frequent_costs(model)
    get_cache = cache_per_worker(
        documents_df.sparkSession, lambda: _CostCache(*frequent_costs)
    )

    def score_frequent_grams(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        for grams in map(text_grams, batches):
            costs = get_cache().costs(grams.values)
            is_rare = np.isnan(costs)
            costs[is_rare] = 0
            yield {
                "bytes": grams.lengths,
                "bits": Ragged(costs, grams.offsets).sums(np.float64),
                "rare": Ragged(grams.values.view(np.int64), grams.offsets)
                .keep(is_rare)
                .to_lists(),
            }

    # Use a digest of the text as the join key to avoid materializing the texts again.
    digest_column = unique_column_name(documents_df, "digest")
    scores_column = unique_column_name(documents_df, "scores")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed_df = documents_df.withColumn(digest_column, F.unhex(F.sha2(text, 256)))
    texts_df = repartition_if_small(keyed_df.select(digest_column, "text"))
    schema = "bytes long, bits double, rare array<long>"
    partial_scores_df = with_computed_columns(
        texts_df, "text", score_frequent_grams, schema, batch_bytes=1 << 18
    )
    partial_scores_df = partial_scores_df.drop("text").dropDuplicates([digest_column])
    partial_scores_df = materialize(
        partial_scores_df.withColumn("row", F.monotonically_increasing_id())
    )

    rare_grams_df = partial_scores_df.select("row", F.explode("rare").alias("gram"))
    rare_costs_df = lookup(rare_grams_df, model.cost_table(rare_grams_df), ["gram"])
    rare_bits_df = rare_costs_df.groupBy("row").agg(F.sum("cost").alias("rare_bits"))
    total_bits = F.col("bits") + F.coalesce("rare_bits", F.lit(0))
    score_exprs = {
        "score": -total_bits * math.log10(2),
        "bits_per_byte": total_bits / F.col("bytes"),
    }
    score_struct = F.struct(*(expr.alias(name) for name, expr in score_exprs.items()))
    scores_df = partial_scores_df.join(rare_bits_df, "row", "left").select(
        digest_column, score_struct.alias(scores_column)
    )
    joined_df = lookup(keyed_df, scores_df, [digest_column], "left")
    return joined_df.withColumns(
        {name: F.col(scores_column)[name] for name in score_exprs}
    ).drop(digest_column, scores_column)

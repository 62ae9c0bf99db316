"""Candidate generation for a Jaccard join using PartEnum (Arasu, Ganti and Kaushik, 2006).

Two shingle sets that meet the threshold have a bounded Hamming distance. For each band of set
sizes, the shingle domain is hashed into partitions of ``PARTS`` parts each. A set has one signature
for every subset of all but one part of a partition: the hash of its shingles in those parts. It
takes two differing shingles to change all signatures of a partition, and the partition count
exceeds half the maximum distance, so similar sets share a signature in the smaller set's band.

Empty and boilerplate signatures would produce a quadratic number of candidate pairs. To avoid this,
extra partitions are allocated, and each set prunes its most frequent signatures as long as missing
all the remaining ones still implies a distance above the maximum. Two similar sets never prune the
rarest signature they share, so there are no false negatives. A mostly unique set retains none.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paperloom.llm.buckets import (
    BucketPartitioner,
    bucket_count,
    deduplicate_texts,
    chunk_records,
    order_deterministically,
    joined,
    make_records,
)
from paperloom.llm.hashing import hash_spans, hash_strings, mix_hash, hash_to_range
from paperloom.llm.ragged import (
    Ragged,
    find_sorted,
    lengths_to_offsets,
    ranges,
    run_offsets,
    run_starts,
)
from paperloom.llm.tasks import Batches, Columns, map_batches
from paperloom.llm.words import split_words

PARTS = 3
SUBSETS = tuple(itertools.combinations(range(PARTS), PARTS - 1))
# A band has this many times the partitions that its largest sets need, and at least the minimum.
SPARE_PARTITIONS = Fraction(5, 4)
MIN_PARTITIONS = 16
# Signature frequencies are capped at this value, so hot keys need not be shuffled to a single task.
COMMON_SIGNATURE_THRESHOLD = 32

# ``key`` packs the signature: its bucket, 29 more hash bits, and a 3-bit shingle count.
_SIGNATURE_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("doc_id", "i8"),
        ("size", "u4"),
        ("partition", "u4"),
        ("band", "u1"),
        ("holders", "u1"),
    ]
)
_FULLNESS = 7


@dataclass(frozen=True)
class SimilarityRule:
    """Two texts are similar if their sets of ``words``-word shingles meet a Jaccard threshold."""

    words: int
    threshold: Fraction

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word or more, and a threshold above 0 and up to 1."
            )

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted, distinct 64-bit hashes of each text's shingles."""
        words = split_words(texts, lower=True)
        widths = np.minimum(words.counts, self.words)
        counts = words.counts - widths + (widths > 0)
        starts = ranges(words.offsets[:-1], counts)
        hashes = hash_spans(
            hash_strings(words.spelled), starts, starts + np.repeat(widths, counts)
        )
        shingles = Ragged(hashes, lengths_to_offsets(counts))
        for row in range(len(shingles)):
            shingles[row].sort()
        return shingles.keep(
            run_starts(hashes, np.repeat(np.arange(len(counts)), counts))
        )

    def holds(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def differences(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return each set's maximum Hamming distance to a similar set matched in the given band."""
        numerator, denominator = self.threshold.as_integer_ratio()
        band_max = _max_size_in_band(bands)
        max_match_size = np.where(
            sizes > band_max, band_max, sizes * denominator // numerator
        )
        return (
            (sizes + max_match_size)
            * (denominator - numerator)
            // (denominator + numerator)
        )

    def partitions(self, bands: np.ndarray) -> np.ndarray:
        required = self.differences(_max_size_in_band(bands), bands) // 2 + 1
        padded = required * SPARE_PARTITIONS.numerator // SPARE_PARTITIONS.denominator
        return np.maximum(padded, MIN_PARTITIONS)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each set size, defined as its bit length."""
    return np.frexp(sizes)[1].astype(np.int64)


def _max_size_in_band(bands: np.ndarray) -> np.ndarray:
    return (1 << bands) - 1


def _keys(
    hashes: np.ndarray, shingle_counts: np.ndarray | int, n_buckets: int
) -> np.ndarray:
    count_bits = np.minimum(shingle_counts, _FULLNESS).astype(np.uint64)
    return (
        hash_to_range(hashes, n_buckets).view(np.uint64) << 32
        | hashes & 0xFFFFFFF8
        | count_bits
    )


def _signatures_in_band(
    doc_ids: np.ndarray,
    sets: Ragged,
    bands: np.ndarray,
    rule: SimilarityRule,
    n_buckets: int,
) -> np.ndarray:
    sizes = sets.lengths
    n_partitions = rule.partitions(bands)
    part_offsets = lengths_to_offsets(n_partitions * PARTS)
    part_ids = hash_to_range(sets.values, np.repeat(n_partitions * PARTS, sizes))
    part_ids += np.repeat(part_offsets[:-1], sizes)
    counts = np.bincount(part_ids, minlength=part_offsets[-1])
    # Hashes are sorted within each set, so each part's hashes are contiguous.
    part_hashes = Ragged(sets.values, lengths_to_offsets(counts)).sums(np.uint64)
    partition = ranges(0, n_partitions)
    band = np.repeat(bands, n_partitions)

    def compute_keys(subset_idx: int, subset: tuple[int, ...]) -> np.ndarray:
        salt = mix_hash(partition << 8 | band, seed=subset_idx)
        hash_sum = sum((part_hashes[part::PARTS] for part in subset), start=salt)
        return _keys(
            mix_hash(hash_sum), sum(counts[part::PARTS] for part in subset), n_buckets
        )

    records = make_records(
        _SIGNATURE_DTYPE,
        len(partition),
        doc_id=np.repeat(doc_ids, n_partitions),
        size=np.repeat(sizes, n_partitions),
        partition=partition,
        band=band,
    ).repeat(len(SUBSETS))
    records["key"] = np.column_stack(
        [compute_keys(*args) for args in enumerate(SUBSETS)]
    ).ravel()
    return records


def _split_common_signatures(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the known common signatures, and the rest plus a marker (size 0) per common key."""
    keys, counts = np.unique(records["key"], return_counts=True)
    common_keys = np.union1d(
        keys[counts >= COMMON_SIGNATURE_THRESHOLD],
        records["key"][records["holders"] == COMMON_SIGNATURE_THRESHOLD],
    )
    is_common = find_sorted(common_keys, records["key"]) >= 0
    common_records = records.compress(is_common & (records["size"] > 0))
    common_records["holders"] = COMMON_SIGNATURE_THRESHOLD
    markers = make_records(
        _SIGNATURE_DTYPE,
        len(common_keys),
        key=common_keys,
        holders=COMMON_SIGNATURE_THRESHOLD,
    )
    return common_records, joined([records.compress(~is_common), markers])


def _find_shared_signatures(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield a bucket's signatures that occur in multiple sets, with their frequency in ``holders``.

    Each rare signature is rekeyed by a hash of its document ids, so all signatures shared by the
    same few sets collapse into one group.
    """
    pending = np.empty(0, _SIGNATURE_DTYPE)
    for chunk in chunks:
        common, pending = _split_common_signatures(joined([pending, chunk]))
        yield common
    order = np.argsort(pending["key"])
    counts = np.diff(run_offsets(run_starts(pending["key"][order])))
    rare = pending.take(order[np.repeat(counts > 1, counts)])
    counts = counts[counts > 1]
    group_keys = Ragged(mix_hash(rare["doc_id"]), lengths_to_offsets(counts)).sums(
        np.uint64
    )
    rare["key"], rare["holders"] = np.repeat(group_keys, counts), np.repeat(
        counts, counts
    )
    yield rare


def _select_rarest_signatures(
    records: np.ndarray, get_budget: Callable[[np.ndarray], np.ndarray]
) -> Columns:
    """Prune each set's most frequent shared signatures and return the rest.

    A partition contributes 2 to the lower bound on Hamming distance if all its signatures are
    retained, and 1 if only some are. ``get_budget`` returns how far pruning may reduce that bound.
    """
    set_keys = mix_hash(mix_hash(records["doc_id"]) + records["size"])
    priority = records["holders"].astype(np.int16) * 8 - (
        records["key"] & _FULLNESS
    ).astype("i2")
    order = np.lexsort([records["key"], -priority, records["band"], set_keys])
    records = records.take(order)
    set_keys = set_keys[order]
    band_offsets = run_offsets(run_starts(set_keys, records["band"]))
    band_starts = np.repeat(band_offsets[:-1], np.diff(band_offsets))

    partition_keys = band_starts << 32 | records["partition"]
    partition_order = np.argsort(partition_keys, kind="stable")
    prune_rank = ranges(
        1, np.diff(run_offsets(run_starts(partition_keys[partition_order])))
    )
    cost = np.empty(len(records), bool)
    cost[partition_order] = (prune_rank == 1) | (prune_rank == len(SUBSETS))
    cumulative_cost = lengths_to_offsets(cost)
    is_required = cumulative_cost[1:] - cumulative_cost[band_starts] > get_budget(
        records
    )

    set_offsets = run_offsets(run_starts(set_keys))
    is_group_end = run_starts(records["key"][::-1], band_starts[::-1])[::-1]
    groups = Ragged(records["key"].astype(np.int64), set_offsets).keep(
        is_required & is_group_end
    )
    candidate_rows = np.flatnonzero(groups.lengths)
    sets = records.take(set_offsets[candidate_rows])
    return {
        "doc_id": sets["doc_id"],
        "n_shingles": sets["size"],
        "groups": groups.take(candidate_rows).to_lists(),
        "typicality": Ragged(is_required & cost, set_offsets).sums()[candidate_rows]
        / sets["size"],
    }


def _select_rarest_shared_signatures(
    texts: DataFrame,
    rule: SimilarityRule,
    build_signatures: Callable[[np.ndarray, Ragged, int], Iterable[np.ndarray]],
    get_budget: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Build and count the signatures of all sets, then apply ``_select_rarest_signatures``."""
    n_buckets = bucket_count(texts)

    def get_set_bucket(records: np.ndarray) -> np.ndarray:
        return hash_to_range(mix_hash(records["doc_id"]), n_buckets)

    def get_signature_bucket(records: np.ndarray) -> np.ndarray:
        is_counted = (records["holders"] == COMMON_SIGNATURE_THRESHOLD) & (
            records["size"] > 0
        )
        return np.where(
            is_counted, get_set_bucket(records), (records["key"] >> 32).view(np.int64)
        )

    by_signature = BucketPartitioner(_SIGNATURE_DTYPE, n_buckets, get_signature_bucket)
    by_set = BucketPartitioner(_SIGNATURE_DTYPE, n_buckets, get_set_bucket)

    def iter_signatures(batches: Batches) -> Iterator[np.ndarray]:
        for doc_ids, batch_texts in deduplicate_texts(batches):
            yield from build_signatures(
                doc_ids, rule.shingle_sets(batch_texts), n_buckets
            )

    def count_in_task(batches: Batches) -> Iterator[np.ndarray]:
        for chunk in chunk_records(iter_signatures(batches)):
            yield joined(_split_common_signatures(chunk))

    def count_in_bucket(batches: Batches) -> Iterator[np.ndarray]:
        for _, chunks in by_signature.read(batches):
            yield from _find_shared_signatures(chunks)

    def prune_signatures(batches: Batches) -> Iterator[Columns]:
        return (
            _select_rarest_signatures(joined(chunks), get_budget)
            for _, chunks in by_set.read(batches)
        )

    shared = by_set.fill(
        by_signature.fill(order_deterministically(texts), count_in_task),
        count_in_bucket,
    )
    schema = "doc_id long, n_shingles long, groups array<long>, typicality double"
    return map_batches(shared, prune_signatures, schema)


def candidate_groups(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the candidate ``groups`` of each ``(doc_id, text)`` row that may have a match.

    Any two similar texts share at least one group. ``typicality`` is higher for a text with less
    unique content, such as the original among its edited copies.
    """

    def build_signatures(
        doc_ids: np.ndarray, sets: Ragged, n_buckets: int
    ) -> Iterator[np.ndarray]:
        bands = _size_band(sets.lengths)
        min_bands = _size_band(rule.smallest_partner(sets.lengths))
        while len(rows := np.flatnonzero(bands >= np.maximum(min_bands, 1))):
            yield _signatures_in_band(
                doc_ids[rows], sets.take(rows), bands[rows], rule, n_buckets
            )
            bands = bands - 1

    def get_budget(records: np.ndarray) -> np.ndarray:
        sizes = records["size"].astype(np.int64)
        bands = records["band"].astype(np.int64)
        return 2 * rule.partitions(bands) - rule.differences(sizes, bands) - 1

    return _select_rarest_shared_signatures(texts, rule, build_signatures, get_budget)


def filter_by_shared_shingles(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the ``doc_id`` of each text whose fraction of shared shingles meets the threshold.

    A shingle is shared if it occurs elsewhere in ``texts``. Excluded texts have no match there.
    """

    def build_signatures(
        doc_ids: np.ndarray, sets: Ragged, n_buckets: int
    ) -> Iterator[np.ndarray]:
        yield make_records(
            _SIGNATURE_DTYPE,
            len(sets.values),
            key=_keys(sets.values, 1, n_buckets),
            doc_id=np.repeat(doc_ids, sets.lengths),
            size=np.repeat(sets.lengths, sets.lengths),
            partition=ranges(0, sets.lengths),
        )

    def get_budget(records: np.ndarray) -> np.ndarray:
        return rule.smallest_partner(records["size"].astype(np.int64)) - 1

    return _select_rarest_shared_signatures(
        texts, rule, build_signatures, get_budget
    ).select("doc_id")

"""Document fingerprinting with Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each k-mer in a text is tagged with its occurrence number, so repeated k-mers are distinct. Each
hash function selects the few tagged k-mers with the smallest hashes, and their tuple is hashed in
text order. Two texts match on a tuple only if they contain its k-mers in the same order. Unlike
plain MinHash, the fraction of matching tuples therefore drops when text is moved or repeated, as
well as when it is replaced, so it tracks edit distance.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.llm.hashing import uint64_windows, mask_low_bytes, mix_hash
from paperloom.llm.ragged import Ragged, run_starts
from paperloom.llm.tasks import Columns, with_computed_columns

_DIGITS_PER_TUPLE = 4
_KMER_BATCH_SIZE = 4_096
_SELECTED_SENTINEL = np.iinfo(np.uint32).max


def _hash_kmers(data: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each k-mer's ``hash << 32 | position`` and a hash of (k-mer, occurrence number)."""
    starts = np.arange(max(len(data) - k + 1, 1), dtype=np.uint64)
    kmers = mix_hash(
        mask_low_bytes(uint64_windows(data)[: len(starts)], k), seed=min(len(data), k)
    )
    packed_kmers = np.sort(kmers << 32 | starts)
    kmers = packed_kmers >> 32
    occurrences = starts - np.maximum.accumulate(starts * run_starts(kmers))
    return packed_kmers, mix_hash(occurrences << 32 | kmers).astype(np.uint32)


def _pop_smallest_indices(ranks: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of each row's smallest values, overwriting the values in place."""
    rows = np.arange(len(ranks))
    columns = np.empty((len(ranks), min(count, ranks.shape[1])), np.intp)
    for column in columns.T:
        column[:] = ranks.argmin(axis=1)
        ranks[rows, column] = _SELECTED_SENTINEL
    return columns


def _signature(data: np.ndarray, k: int, order: int, multipliers: np.ndarray) -> str:
    packed_kmers, hashes = _hash_kmers(data, k)
    batch_min_indices = [
        start
        + _pop_smallest_indices(
            multipliers * hashes[start : start + _KMER_BATCH_SIZE], order
        )
        for start in range(0, len(hashes), _KMER_BATCH_SIZE)
    ]
    indices = np.hstack(batch_min_indices)
    if len(batch_min_indices) > 1:
        global_min_indices = _pop_smallest_indices(multipliers * hashes[indices], order)
        indices = np.take_along_axis(indices, global_min_indices, axis=1)
    selected = packed_kmers[indices]
    ordered_kmers = np.sort(selected << 32 | selected >> 32, axis=1) & 0xFFFFFFFF
    tuples = multipliers[:, 0]
    for kmers in ordered_kmers.T:
        tuples = mix_hash(tuples + kmers)
    return tuples.astype(">u2").tobytes().hex()


def fingerprint(
    documents: DataFrame,
    text: Column | str = "text",
    output_column: str = "fingerprint",
    k: int = 8,
    order: int = 2,
    tuples: int = 64,
) -> DataFrame:
    """Add a fingerprint column: four hex digits for each of ``tuples`` tuples of ``order`` k-mers.

    A k-mer is ``k`` consecutive bytes of the full UTF-8 text. A shorter text produces one k-mer,
    and a null text is treated as empty. The fingerprint depends only on the text. Existing columns
    are preserved, except that ``output_column`` is overwritten. Empty input produces empty output.
    """
    if not 1 <= k <= 8 or order < 1 or tuples < 1:
        raise ValueError(
            "A k-mer has 1 to 8 bytes, and there must be a tuple of at least one."
        )
    # Multiplying by an odd number permutes the hashes; each tuple uses a different permutation.
    multipliers = mix_hash(np.arange(tuples)).astype(np.uint32)[:, None] | 1

    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        for texts in map(Ragged.of_bytes, batches):
            rows = range(len(texts))
            yield {
                output_column: [
                    _signature(texts[row], k, order, multipliers) for row in rows
                ]
            }

    return with_computed_columns(
        documents, text, compute_fingerprints, f"`{output_column}` string"
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching tuples (0 to 1), or null if either fingerprint is null."""

    def matches_at(start: Column) -> Column:
        tuples = [F.substring(side, start, _DIGITS_PER_TUPLE) for side in (left, right)]
        return (tuples[0] == tuples[1]).cast("int")

    starts = F.sequence(F.lit(1), F.octet_length(left), F.lit(_DIGITS_PER_TUPLE))
    num_matches = F.aggregate(
        starts, F.lit(0), lambda acc, start: acc + matches_at(start)
    )
    return num_matches / F.size(starts)

"""Hash bucketing for large numbers of small records, such as one per word of a corpus.

One Spark row per record would shuffle several times the corpus size. Instead, each task packs its
buffered records into one compressed row per bucket, and Spark groups those rows by bucket.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.llm.ragged import run_offsets, run_starts
from paperloom.llm.tasks import (
    Batches,
    Columns,
    batch_by_size,
    iter_groups,
    map_batches,
    rebatch_arrays,
)
from paperloom.operators.partitioning import repartition_if_small, task_count

# Approximate number of records buffered per task, and the target bucket size.
HELD_RECORDS = 500_000
# Above this bucket count, packed rows would hold too few records, so a two-stage shuffle is used.
MAX_FAN_OUT = 32_768

_BYTES_PER_WORD = 6
_PACKED_SCHEMA = "bucket long, records int, packed binary"


def bucket_count(docs: DataFrame) -> int:
    """Estimate the number of buckets needed for one record per word in the ``text`` column."""
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(total_bytes / _BYTES_PER_WORD / HELD_RECORDS), parallelism)


def order_deterministically(docs: DataFrame) -> DataFrame:
    """Sort partitions by ``(doc_id, text)`` so that retried tasks produce identical records."""
    return repartition_if_small(docs, "doc_id").sortWithinPartitions("doc_id", "text")


def deduplicate_texts(batches: Batches) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield the ids and texts of distinct rows from input sorted by ``order_deterministically``."""
    previous_row = None
    for rows in rebatch_arrays(batch.to_struct_array() for batch in batches):
        ids, texts = rows.flatten()
        is_duplicate = pc.and_(
            pc.equal(ids[1:], ids[:-1]), pc.equal(texts[1:], texts[:-1])
        )
        keep_mask = np.append(
            rows[0].as_py() != previous_row, ~np.asarray(is_duplicate, bool)
        )
        previous_row = rows[-1].as_py()
        if keep_mask.any():
            yield ids.to_numpy()[keep_mask], texts.filter(keep_mask)


def make_records(dtype: np.dtype, count: int, /, **fields) -> np.ndarray:
    """Create ``count`` records with the given field values; other fields default to zero."""
    records = np.zeros(count, dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def joined(pieces: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays by copying raw bytes rather than field by field."""
    pieces = list(pieces)
    if len(pieces) == 1:
        return pieces[0]
    return np.concatenate([piece.view(np.uint8) for piece in pieces]).view(
        pieces[0].dtype
    )


def chunk_records(pieces: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Batch the input into arrays of about ``HELD_RECORDS`` records."""
    return map(joined, batch_by_size(filter(len, pieces), HELD_RECORDS))


def _repartition_round_robin(packed: DataFrame) -> DataFrame:
    """Partition buckets round-robin, which balances equal-sized buckets better than hashing."""
    num_partitions = task_count(packed.sparkSession)
    partition_id = (F.col("bucket") % num_partitions).cast("int")
    return packed.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "bucket"
    )


@dataclass(frozen=True)
class BucketPartitioner:
    """Partitions records of ``dtype`` into ``count`` buckets, as assigned by ``bucket_of``."""

    dtype: np.dtype
    count: int
    bucket_of: Callable[[np.ndarray], np.ndarray]

    def fill(
        self, rows: DataFrame, emit: Callable[[Batches], Iterable[np.ndarray]]
    ) -> DataFrame:
        """Apply ``emit`` to each partition and shuffle its records by bucket for ``read``."""
        group_size = 1 if self.count <= MAX_FAN_OUT else math.isqrt(self.count)

        def pack_by_bucket_group(batches: Batches) -> Iterator[Columns]:
            salt = TaskContext.get().partitionId() % group_size
            for records in chunk_records(emit(batches)):
                yield self._pack(
                    records, self.bucket_of(records) // group_size * group_size + salt
                )

        def pack_by_bucket(batches: Batches) -> Iterator[Columns]:
            for _, chunks in self.read(batches):
                yield from (
                    self._pack(records, self.bucket_of(records)) for records in chunks
                )

        for step in (
            (pack_by_bucket_group, pack_by_bucket)
            if group_size > 1
            else (pack_by_bucket_group,)
        ):
            rows = _repartition_round_robin(map_batches(rows, step, _PACKED_SCHEMA))
        return rows

    def read(self, batches: Batches) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
        """Yield each bucket in a partition with its records in chunks of bounded size."""
        for bucket, group in iter_groups(batches, "bucket"):
            yield bucket, chunk_records(
                itertools.chain.from_iterable(map(self._unpack, group))
            )

    def _pack(self, records: np.ndarray, buckets: np.ndarray) -> Columns:
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max())), kind="stable"
        )
        buckets = buckets[order]
        offsets = run_offsets(run_starts(buckets))
        record_bytes = records.take(order).view(np.uint8).reshape(len(records), -1)
        codec = pa.Codec("zstd", 1)
        # Transpose so bytes that rarely vary between records are contiguous and compress well.
        packed = [
            codec.compress(record_bytes[start:stop].T.tobytes(), asbytes=True)
            for start, stop in itertools.pairwise(offsets.tolist())
        ]
        return {
            "bucket": buckets[offsets[:-1]],
            "records": np.diff(offsets),
            "packed": packed,
        }

    def _unpack(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        codec = pa.Codec("zstd")
        record_size = self.dtype.itemsize
        for count, packed in zip(
            batch["records"].to_pylist(), batch["packed"].to_pylist()
        ):
            transposed = np.frombuffer(
                codec.decompress(packed, count * record_size), np.uint8
            )
            yield transposed.reshape(record_size, count).T.flatten().view(self.dtype)

"""Utilities for running NumPy code in Spark tasks on batches of bounded size."""

import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paperloom.llm.ragged import run_offsets, run_starts
from paperloom.operators.partitioning import task_count
from paperloom.session import configure

Columns = Mapping[str, pa.Array | np.ndarray | list]
Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 1 << 20


def batch_by_size(
    items: Iterable, target_size: int, size_fn: Callable[[Any], int] = len
) -> Iterator[list]:
    """Batch consecutive items, yielding each list once its total size reaches ``target_size``."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        total += size_fn(item)
        if total >= target_size:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def rebatch_arrays(
    arrays: Iterable[pa.Array], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Rebatch values into arrays of about ``batch_bytes``, regardless of Spark's batch size."""

    def iter_slices() -> Iterator[pa.Array]:
        for array in arrays:
            step = max(1, len(array) * batch_bytes // (4 * array.nbytes + 1))
            yield from (
                array.slice(start, step) for start in range(0, len(array), step)
            )

    return map(
        pa.concat_arrays,
        batch_by_size(iter_slices(), batch_bytes, lambda array: array.nbytes),
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Any]
) -> Callable[[], Any]:
    """Return a function for tasks that calls ``factory`` once per worker and caches the result.

    The cache is a broadcast value, which a worker retains for as long as its tasks use it.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Any:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def _as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema
    )


def with_computed_columns(
    df: DataFrame,
    source: Column | str,
    compute: Callable[[Iterator[pa.Array]], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, which ``compute`` yields for each batch of ``source``.

    Only ``source`` is serialized to Python. Existing columns with the same names are replaced.
    """
    configure(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(rebatch_arrays(arrays, batch_bytes)):
            yield _as_batch(columns, arrow_schema).to_struct_array()

    # Mark as nondeterministic so the optimizer cannot inline it in a later filter and run it twice.
    udf = F.arrow_udf(run, spark_schema).asNondeterministic()
    temp_col = f"computed_{uuid.uuid4().hex}"
    computed = {name: F.col(temp_col)[name] for name in spark_schema.names}
    return df.withColumn(temp_col, udf(source)).withColumns(computed).drop(temp_col)


def map_batches(
    df: DataFrame, compute: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields mappings of column names to values."""
    configure(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        results = (_as_batch(columns, arrow_schema) for columns in compute(batches))
        for chunk in batch_by_size(
            filter(len, results), BATCH_BYTES, lambda batch: batch.nbytes
        ):
            yield pa.concat_batches(chunk)

    return df.mapInArrow(run, schema)


def partition_and_sort_by_key(
    df: DataFrame, key: str, *sort_cols: Column | str
) -> DataFrame:
    """Repartition by an integer ``key`` and sort within partitions, as ``iter_groups`` requires."""
    return df.repartition(task_count(df.sparkSession), key).sortWithinPartitions(
        key, *sort_cols
    )


def iter_groups(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Yield each key with a stream of its rows. Cheaper than ``applyInArrow`` for small groups."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, stop in itertools.pairwise(
                run_offsets(run_starts(keys)).tolist()
            ):
                yield int(keys[start]), batch.slice(start, stop - start)

    for value, group in itertools.groupby(iter_slices(), itemgetter(0)):
        yield value, map(itemgetter(1), group)

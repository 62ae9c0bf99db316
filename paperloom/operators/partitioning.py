"""Partitioning and join helpers that keep tasks balanced under data skew."""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from paperloom.sources import files
from paperloom.sources.scratch import materialize_with_metrics

TILE_KEYS = ("tile_row", "tile_column")

# ``size_aware_lookup`` broadcasts up to this many rows: about 20 MB for a few short columns.
MAX_BROADCAST_KEYS = 250_000

_MIN_TASK_BYTES = 32 * 1024
_MAX_TASK_BYTES = 64 * 1024 * 1024


def task_count(spark: SparkSession) -> int:
    """Return the number of partitions to use before a step that fans out rows."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition input from a few small files across all cores before expensive per-row work.

    Input that is large enough to be read in parallel is returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = (
        [] if df.isStreaming else files.input_file_sizes(df, max_files=num_cores - 1)
    )
    num_partitions = min(num_cores, math.ceil(sum(file_sizes) / _MIN_TASK_BYTES))
    if (
        num_partitions <= len(file_sizes)
        or sum(file_sizes) > num_cores * _MAX_TASK_BYTES
    ):
        return df
    return df.repartition(num_partitions, *keys)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it."""
    return df.withColumn(name, F.explode(F.array(expr)))


def with_element_counts(
    df: DataFrame,
    output_col: str,
    elements: Column,
    element_field: str,
    count_field: str,
) -> DataFrame:
    """Add ``output_col``, listing the distinct elements of each row's array with their counts."""
    sorted_elements = F.col("_ordered")
    run_ends = F.col("_ends")

    def mark_run_end(element: Column, index: Column) -> Column:
        return F.when(~element.eqNullSafe(F.get(sorted_elements, index + 1)), index)

    def encode_run(end: Column, run_index: Column) -> Column:
        length = end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1))
        return F.struct(
            F.get(sorted_elements, end).alias(element_field), length.alias(count_field)
        )

    sorted_df = with_column_once(df, "_ordered", F.sort_array(elements))
    run_ends_df = with_column_once(
        sorted_df, "_ends", F.array_compact(F.transform(sorted_elements, mark_run_end))
    )
    return with_column_once(
        run_ends_df, output_col, F.transform(run_ends, encode_run)
    ).drop("_ordered", "_ends")


def count_elements(
    df: DataFrame, elements: Column, element_col: str, count_col: str
) -> DataFrame:
    """Explode each row's array into its distinct elements and their counts, without a shuffle."""
    counts_df = with_element_counts(df, "_runs", elements, element_col, count_col)
    return counts_df.select(*df.columns, F.inline("_runs"))


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Return whether ``df`` has at most ``max_rows`` rows, stopping early once it has more."""
    return len(df.select(F.lit(True)).take(max_rows + 1)) <= max_rows


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    head = df.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows else None


def lookup(
    facts: DataFrame, dimension: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension table with few rows per key.

    Adaptive query execution broadcasts the dimension if it turns out small, and otherwise splits
    skewed partitions. It only splits when both sides come directly from a shuffle, which a side
    just aggregated by the key does not. Adding the key's hash as a join key forces that shuffle.
    """
    key_hash = F.xxhash64(*join_keys)
    return (
        facts.withColumn("_route", key_hash)
        .join(dimension.withColumn("_route", key_hash), [*join_keys, "_route"], how)
        .drop("_route")
    )


def size_aware_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    row_count: int,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run ``lookup`` on a narrow table of at most ``row_count`` rows, broadcasting it if small."""
    if row_count <= MAX_BROADCAST_KEYS:
        return facts.join(F.broadcast(dimension), list(join_keys), how)
    return lookup(facts, dimension, join_keys, how)


def flag_matches(facts: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column for whether each fact's key is in ``keys_df``, which must be distinct."""
    joined = lookup(
        facts, keys_df.withColumn(flag_col, F.lit(True)), keys_df.columns, "left"
    )
    return joined.fillna({flag_col: False})


def cogroup_by_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], min_partitions: int = 1
) -> PandasCogroupedOps:
    """Cogroup both sides by ``keys`` at full parallelism, however small the input is."""

    def repartition_and_group(side: DataFrame):
        # Re-aliasing the columns avoids ambiguous references when both sides come from one table.
        aliased = side.toDF(*side.columns)
        return aliased.repartition(
            max(min_partitions, task_count(side.sparkSession)), *keys
        ).groupBy(*keys)

    return repartition_and_group(left).cogroup(repartition_and_group(right))


def replicate_per_block(links: DataFrame, payloads: DataFrame, key: str) -> DataFrame:
    """Replicate each payload exactly once for every ``block`` whose links reference its key."""
    return lookup(links.select("block", key).distinct(), payloads, [key])


def map_blocks(
    links: DataFrame,
    payloads: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    num_blocks: int = 1,
) -> DataFrame:
    """Apply ``func`` to each block's narrow links and its payloads from ``replicate_per_block``.

    Unlike a join, this does not shuffle a copy of a large payload per link. It uses at least
    ``num_blocks`` tasks, if given, so that the data sorted per task does not grow with the input.
    """

    def apply_if_nonempty(block_links: pa.Table, block_payloads: pa.Table) -> pa.Table:
        return (
            func(block_links, block_payloads) if len(block_payloads) else pa.table({})
        )

    return cogroup_by_keys(links, payloads, ["block"], num_blocks).applyInArrow(
        apply_if_nonempty, schema
    )


def tile(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    id_cols: tuple[str, str],
    shape: tuple[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Split the per-key cross product of two sides into tiles of at most about ``shape`` rows.

    Both sides gain the ``TILE_KEYS`` columns. Rows are hashed to tiles by ``id_cols`` and replicated
    so that each left-right pair with the same key occurs in exactly one tile. Large tiles need less
    replication, so their height is reduced only when too few tiles would leave tasks idle. Keys
    missing from either side are dropped. Both sides are read twice and should be cheap to read.
    """

    def count_by_key(side: DataFrame, count_col: str) -> DataFrame:
        return side.groupBy(*join_keys).agg(F.count("*").alias(count_col))

    key_counts, metrics = materialize_with_metrics(
        count_by_key(left, "_left").join(
            count_by_key(right, "_right"), list(join_keys)
        ),
        total=F.sum("_left"),
    )
    rows_per_task = (metrics["total"] or 0) / task_count(left.sparkSession)
    tile_height = min(shape[0], max(rows_per_task, shape[0] / 8))
    num_tile_rows = F.ceil(F.col("_left") / tile_height)
    num_tile_cols = F.ceil(F.col("_right") / shape[1])

    def hash_to_tile(id_col: str, num_tiles: Column) -> Column:
        return F.pmod(F.xxhash64(id_col), num_tiles)

    def explode_tiles(num_tiles: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), num_tiles - 1))

    def assign_tiles(
        side: DataFrame, tile_row: Column, tile_column: Column
    ) -> DataFrame:
        return lookup(side, key_counts, join_keys).select(
            *side.columns, tile_row.alias(TILE_KEYS[0]), tile_column.alias(TILE_KEYS[1])
        )

    return (
        assign_tiles(
            left, hash_to_tile(id_cols[0], num_tile_rows), explode_tiles(num_tile_cols)
        ),
        assign_tiles(
            right, explode_tiles(num_tile_rows), hash_to_tile(id_cols[1], num_tile_cols)
        ),
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    id_cols: tuple[str, str],
    side: int = 256,
) -> DataFrame:
    """Inner join two tables, spreading keys that are skewed on both sides across many tasks."""
    partition_keys = [*join_keys, *TILE_KEYS]
    num_partitions = task_count(left.sparkSession)
    left, right = tile(left, right, join_keys, id_cols, (side, side))
    return (
        left.repartition(num_partitions, *partition_keys)
        .join(
            right.repartition(num_partitions, *partition_keys).hint("merge"),
            partition_keys,
        )
        .drop(*TILE_KEYS)
    )

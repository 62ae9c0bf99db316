"""Skew-resistant rankings and running aggregates that avoid sending a whole group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperloom.operators.partitioning import unique_column_name
from paperloom.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def to_fixed_point(score: Column | str) -> Column:
    """Convert a score to a six-decimal fixed-point integer so float noise cannot break ties."""
    score = F.col(score) if isinstance(score, str) else score
    return F.floor(score * 1e6 + 0.5)


def top_k(df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``.

    Spark limits each partition to its first ``k`` rows per group before the shuffle. It only does
    so up to ``windowGroupLimitThreshold``, so larger ``k`` get an explicit partial top-k pass.
    """

    def limit_per_group(input_df: DataFrame, *group_cols: Column | str) -> DataFrame:
        # Lead with a hash: Spark's sort prefix is the first key's first 8 bytes, which many ids share.
        window = Window.partitionBy(F.xxhash64(*keys), *group_cols).orderBy(*order_by)
        return input_df.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= k
        )

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(1024)))
    return limit_per_group(df, *keys)


def top_scores(
    df: DataFrame, keys: Sequence[str], item_col: str, k: int, score_col: str = "score"
) -> DataFrame:
    """Return each group's top ``k`` items by score with a ``rank``; ties sort by ascending item."""
    ranked = top_k(df, keys, [to_fixed_point(score_col).desc(), item_col], k)
    leading_cols = [*keys, item_col, "rank", score_col]
    return ranked.select(
        *leading_cols, *(name for name in df.columns if name not in leading_cols)
    )


def overall_top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows of the whole table with a 1-based ``rank``."""
    head = (
        df.orderBy(*order_by).limit(k).withColumn("_list", F.spark_partition_id() * 0)
    )
    rank = F.row_number().over(Window.partitionBy("_list").orderBy(*order_by))
    return head.withColumn("rank", rank).drop("_list")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    rank_col = unique_column_name(df, "place")
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
    return (
        df.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def collect_in_rank_order(value: Column | str) -> Column:
    """Collect ``value`` from a group's ``top_k`` rows into an array ordered by ``rank``."""
    ranked = F.struct(
        "rank", (F.col(value) if isinstance(value, str) else value).alias("value")
    )
    return F.sort_array(F.collect_list(ranked))["value"]


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition the rows evenly, so that a large group spans several partitions.

    Only a partition's first and last group can extend into other partitions. Tables with one row
    per such segment are therefore bounded by the number of partitions and safe to broadcast.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    return materialize(partitioned)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    ``order_by`` must define a total order within each group, and keys must not be null.
    """
    partitioned = _range_partition(df, keys, order_by)
    segment_keys = [*keys, "_range"]
    group_window = Window.partitionBy(*keys)
    segment_offsets = (
        partitioned.groupBy(*segment_keys)
        .count()
        .select(
            *segment_keys,
            (
                F.sum("count").over(group_window.orderBy("_range")) - F.col("count")
            ).alias("_before"),
            (F.sum("count").over(group_window) - F.col("count")).alias("_outside"),
        )
        .filter(F.col("_outside") > 0)
    )
    segment_window = Window.partitionBy(*segment_keys)
    return (
        partitioned.join(F.broadcast(segment_offsets), segment_keys, "left")
        .fillna({"_before": 0, "_outside": 0})
        .select(
            *df.columns,
            (
                F.row_number().over(segment_window.orderBy(*order_by))
                + F.col("_before")
            ).alias("position"),
            (F.count("*").over(segment_window) + F.col("_outside")).alias("group_size"),
        )
    )


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value_col: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    partitioned = _range_partition(df, keys, order_by)
    segment_keys = [*keys, "_range"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        partitioned.groupBy(*segment_keys)
        .agg(aggregate(value_col).alias(value_col))
        .select(
            *segment_keys, aggregate(value_col).over(preceding_window).alias("_carried")
        )
        .filter(F.col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*segment_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = combine(aggregate(value_col).over(running_window), F.col("_carried"))
    return partitioned.join(
        F.broadcast(prefix_aggregates), segment_keys, "left"
    ).select(*df.columns, running.alias("running"))


def running_sum(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, value_col: str
) -> DataFrame:
    """Add ``running``, the group's cumulative sum of ``value_col`` including the current row."""

    def add(local_sum: Column, prefix_sum: Column) -> Column:
        return F.coalesce(local_sum, F.lit(0)) + F.coalesce(prefix_sum, F.lit(0))

    return _running_aggregate(df, keys, order_by, value_col, F.sum, add)


def running_max(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, value_col: str
) -> DataFrame:
    """Add ``running``, the group's cumulative max of ``value_col`` including the current row."""
    return _running_aggregate(df, keys, order_by, value_col, F.max, F.greatest)

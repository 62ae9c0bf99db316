"""Key and time-range lookups on tables clustered by hash ``bucket`` or by ``day``.

A join alone would scan the whole table. Here the few buckets or days that can match are pushed
down as a scan predicate, which lets Parquet skip all other row groups.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.operators.partitioning import collect_if_small, lookup

NUM_BUCKETS = 65_536
# With more buckets than this, predicate pushdown skips too few row groups to be worthwhile.
MAX_PUSHED_BUCKETS = 16_384


def bucket_of(key: Column | str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(NUM_BUCKETS)).cast("int").alias("bucket")


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df``, whose first column must be the bucketing key.

    Duplicate keys do not duplicate rows, and null keys never match. ``keys_df`` is read twice.
    """
    buckets = collect_if_small(
        keys_df.select(bucket_of(keys_df.columns[0])).distinct(), MAX_PUSHED_BUCKETS
    )
    if buckets is not None:
        in_list = ", ".join(map(str, buckets["bucket"].to_pylist()))
        df = df.filter(f"bucket IN ({in_list or 'NULL'})")
    return lookup(df, keys_df.distinct(), keys_df.columns, "left_semi")


def filter_by_time_range(
    df: DataFrame, time_col: str, start: datetime, stop: datetime
) -> DataFrame:
    """Return the rows in ``[start, stop)``, excluding those with a null timestamp."""
    timestamp = F.col(time_col)
    day_bounds = (bound.astimezone(UTC).date() for bound in (start, stop))
    return df.filter(
        F.col("day").between(*day_bounds) & (timestamp >= start) & (timestamp < stop)
    )

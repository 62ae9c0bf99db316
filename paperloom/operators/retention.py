"""Time-based row retention."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.dates import utc_day


def _is_unexpired(time_column: str, cutoff: datetime) -> Column:
    return F.col(time_column).isNull() | (F.col(time_column) >= F.lit(cutoff))


def filter_unexpired(df: DataFrame, time_column: str, cutoff: datetime) -> DataFrame:
    """Return rows at or after ``cutoff``. Rows with a null timestamp never expire."""
    return df.filter(_is_unexpired(time_column, cutoff))


def expiry_per_day(df: DataFrame, time_column: str, cutoff: datetime) -> DataFrame:
    """Count retained and expired rows per UTC day."""
    is_retained = _is_unexpired(time_column, cutoff)
    return df.groupBy(utc_day(F.col(time_column)).alias("day")).agg(
        F.count_if(is_retained).alias("kept"), F.count_if(~is_retained).alias("expired")
    )

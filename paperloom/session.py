"""Spark session settings."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Accept JSON objects with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Small Arrow batches of vectors fit in a Python worker's cache and let it reuse memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Use JVM case mappings to avoid slow ICU table initialisation on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Use RocksDB because the activity streams never evict state, which would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's SQL defaults without overriding values already set on the session."""
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("paperloom").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Unlike the default INT96, these timestamps carry statistics for row-group skipping.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())

"""Materialize intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from paperloom.session import session_settings
from paperloom.sources import files

# Shuffle files are never reused after a write completes, so delete them without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_dirs: ContextVar[list[str] | None] = ContextVar("scoped_folders", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paperloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/paperloom-{purpose}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the checkpoint directory, deleted on application exit."""
    temp_dir = new_scratch_path(spark, purpose)
    file_system, path = files.resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return temp_dir


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using ``spark`` if given.

    Like a checkpoint, this truncates the lineage and survives executor loss. Parquet also enables
    column pruning downstream and gives the planner accurate size statistics. The table is deleted
    when the enclosing ``scratch_scope`` exits, or on application exit if there is no scope.
    """
    spark = spark or rows.sparkSession
    scratch_dir = new_scratch_path(spark, "scratch")
    scoped_dirs = _scoped_dirs.get()
    if scoped_dirs is not None:
        scoped_dirs.append(scratch_dir)
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(scratch_dir)
    if scoped_dirs is None:
        file_system, path = files.resolve_hadoop_path(spark, scratch_dir)
        file_system.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with the metrics observed during the write."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(rows.observe(observation, *metric_cols))
    return materialized_df, observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that ``materialize`` created inside the block."""
    scoped_dirs: list[str] = []
    token = _scoped_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for scratch_dir in scoped_dirs:
            file_system, path = files.resolve_hadoop_path(spark, scratch_dir)
            file_system.delete(path, True)

"""Access to the tables that a job reads and writes."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from paperloom.schemas import LANDING_TABLES, TableSpec
from paperloom.session import configure
from paperloom.sources.daily_table import DailyTable
from paperloom.sources.scratch import create_temp_dir
from paperloom.sources.table import Table


class Warehouse:
    """Landing tables in ``data_dir``, overlaid with job output in ``out_dir``.

    ``data_dir`` holds one ``NAME.parquet`` file or directory per landing table. New files may
    arrive at any time, but existing files are immutable. Rows that jobs append to a landing table
    are stored in ``out_dir`` and unioned with the landing data on read, so appends never copy it.
    Without ``out_dir``, writes go to a temporary directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = configure(spark)
        self.data_dir = str(data_dir).rstrip("/")
        self._out_dir = out_dir

    @cached_property
    def out_dir(self) -> str:
        return str(self._out_dir or create_temp_dir(self.spark, "warehouse")).rstrip(
            "/"
        )

    def table(self, spec: TableSpec) -> Table:
        landing_path = (
            f"{self.data_dir}/{spec.name}.parquet" if spec in LANDING_TABLES else None
        )
        table_cls = DailyTable if spec.expires_by else Table
        return table_cls(self.spark, spec, f"{self.out_dir}/{spec.name}", landing_path)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def read_stream(
        self, spec: TableSpec, files_per_batch: int | None = None
    ) -> DataFrame:
        return self.table(spec).read_stream(files_per_batch)

    def checkpoint_path(self, stream_name: str) -> str:
        return f"{self.out_dir}/checkpoints/{stream_name}"

"""Job logging for stage statuses and delivery metrics."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.schemas import DELIVERY_REPORTS, JOB_LOGS
from paperloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _create_single_row_df(warehouse: Warehouse, **values: object) -> DataFrame:
    columns = (F.lit(value).alias(name) for name, value in values.items())
    return warehouse.spark.range(1, numPartitions=1).select(*columns)


def new_job_id() -> str:
    return f"job-{uuid.uuid4()}"


@contextmanager
def logged_stage(warehouse: Warehouse, job_id: str, stage: str) -> Iterator[None]:
    """Log ``running`` on entry, then ``success`` or ``error`` on exit."""

    def log_status(status: str) -> None:
        entry = _create_single_row_df(
            warehouse, spark_job_id=job_id, stage=stage, status=status
        )
        warehouse.table(JOB_LOGS).append(
            entry.withColumn("logged_at", F.current_timestamp())
        )

    log_status("running")
    try:
        yield
    except Exception:
        log_status("error")
        raise
    log_status("success")


def report_delivery(
    warehouse: Warehouse, sender: str, outcome_counts: Mapping[str, int]
) -> None:
    """Log and upsert a sender's counts of sent, failed and skipped articles."""
    counts = {"collected": sum(outcome_counts.values()), **outcome_counts}
    logger.info("%s: %s", sender, counts)
    warehouse.table(DELIVERY_REPORTS).merge(
        _create_single_row_df(warehouse, sender=sender, **counts)
    )

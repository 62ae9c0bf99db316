"""Jobs that run key and time-range lookups against clustered copies of the large tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom import schemas
from paperloom.operators import reports
from paperloom.operators.lookups import filter_by_time_range, filter_by_keys
from paperloom.plans import derived
from paperloom.sources.scratch import materialize
from paperloom.sources.warehouse import Warehouse


def lookup_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: datetime = datetime(2025, 6, 29, 12, tzinfo=UTC),
    stop: datetime = datetime(2025, 6, 30, 12, tzinfo=UTC),
    keys: DataFrame | None = None,
) -> DataFrame:
    """Look up articles by id, interactions by user, user-article pair or time, and job logs by time.

    ``keys`` has nullable ``user_id`` and ``article_id`` columns. It defaults to the users and
    articles in the recommendations logged during ``[start, stop)``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    if keys is None:
        time = F.col("logged_at")
        logs = warehouse.read(schemas.RECOMMENDATION_LOGS)
        article_id = F.explode_outer("results_ids").alias("article_id")
        keys = materialize(
            logs.filter((time >= start) & (time < stop)).select("user_id", article_id)
        )
    articles = derived.clustered_copy(warehouse, schemas.ARTICLES_BY_ID)
    events = derived.clustered_copy(warehouse, schemas.INTERACTIONS_BY_USER)
    job_logs = derived.clustered_copy(warehouse, schemas.JOB_LOGS_BY_TIME)

    def select_output(df: DataFrame, *columns: str) -> DataFrame:
        return df.select(*columns).toDF("row_id", "detail", "row_time")

    ids = keys.select(F.col("article_id").alias("id"))
    pairs = keys.select("user_id", "article_id")
    event_cols = ("id", "action_type", "event_time")
    job_logs_in_range = filter_by_time_range(job_logs, "logged_at", start, stop)
    results = {
        "article": select_output(
            filter_by_keys(articles, ids), "id", "title", "collected_at"
        ),
        "reader": select_output(
            filter_by_keys(events, keys.select("user_id")), *event_cols
        ),
        "reader_article": select_output(filter_by_keys(events, pairs), *event_cols),
        "events": select_output(
            filter_by_time_range(events, "event_time", start, stop), *event_cols
        ),
        "logs": select_output(job_logs_in_range, "spark_job_id", "status", "logged_at"),
    }
    return reports.union_with_label(results, "lookup")

"""Reports on reader activity, recommendation traffic and processing jobs."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.dates import utc_day, utc_month
from paperloom.operators.engagement import filter_engagement_events
from paperloom.settings import JOB_STAGES, JOB_STATUSES

# A sketch keeps 2**14 hashes: counts up to that are exact, larger ones have about 0.8% error.
_SKETCH_BITS = 14
_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
STALL_TIMEOUT = timedelta(hours=1)


def union_with_label(
    tables: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Union tables by name, prepending a source table column. Missing columns become null."""
    labelled = (df.select(F.lit(name).alias(label), "*") for name, df in tables.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def popular_articles(interactions: DataFrame) -> DataFrame:
    """Rank articles by engagement event count, with mean rating and distinct reader count."""
    return (
        filter_engagement_events(interactions)
        .groupBy("article_id")
        .agg(
            F.count("*").alias("nombre_interactions"),
            F.avg("rating").alias("note_moyenne"),
            F.count_distinct("user_id").alias("nombre_utilisateurs"),
        )
        .orderBy(F.desc("nombre_interactions"), "article_id")
    )


def user_stats(users: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return each user's distinct article count, mean rating and last activity over all actions."""
    activity = interactions.groupBy(F.col("user_id").alias("id")).agg(
        F.count_distinct("article_id").alias("articles_lus"),
        F.avg("rating").alias("note_moyenne"),
        F.max("event_time").alias("derniere_activite"),
    )
    return with_activity(users.select("id", "email", "nom"), activity)


def with_activity(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Left join users to their activity summaries, defaulting the article count to zero."""
    return users.join(activity, "id", "left").fillna({"articles_lus": 0})


def audience_stats(interactions: DataFrame) -> DataFrame:
    """Count events and estimate distinct readers and articles per day, per month and overall.

    The table is scanned once to build daily sketches, which are merged for the longer periods.
    """
    sketch_columns = {"readers": "user_id", "articles": "article_id"}
    daily = (
        interactions.filter(F.col("event_time").isNotNull())
        .groupBy(utc_day(F.col("event_time")).alias("day"))
        .agg(
            F.count("*").alias("events"),
            *(
                F.theta_sketch_agg(F.xxhash64(column), _SKETCH_BITS).alias(name)
                for name, column in sketch_columns.items()
            ),
        )
    )
    period_starts = {
        "day": F.col("day"),
        "month": F.trunc("day", "month"),
        "all": F.lit(None),
    }
    periods = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    per_period = daily.select(
        F.explode(periods).alias("period_kind", "period_start"), "*"
    )
    # The overall row must exist even when there are no events.
    default_total = interactions.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("period_kind"), F.lit(0).alias("events")
    )
    return (
        per_period.unionByName(default_total, allowMissingColumns=True)
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("events").alias("events"),
            *(
                F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(
                    name
                )
                for name in sketch_columns
            ),
        )
    )


def latency_percentiles(logs: DataFrame) -> DataFrame:
    """Compute request and empty result counts and latency percentiles per algorithm and month."""
    return (
        logs.groupBy("algorithm", utc_month(F.col("logged_at")).alias("month_start"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.size("results_ids") == 0).alias("empty_lists"),
            F.count("latency_ms").alias("timed"),
            F.percentile_approx("latency_ms", list(_PERCENTILES.values())).alias(
                "latencies"
            ),
        )
        .withColumns(
            {name: F.col("latencies")[i] for i, name in enumerate(_PERCENTILES)}
        )
        .drop("latencies")
    )


def size_and_freshness(df: DataFrame, time_column: str) -> DataFrame:
    return df.agg(
        F.count("*").alias("row_count"), F.max(time_column).alias("newest_at")
    )


def articles_per_source(articles: DataFrame) -> DataFrame:
    """Return the row count and latest collection time per source, treating empty as null."""
    return articles.groupBy(F.nullif("source", F.lit("")).alias("source")).agg(
        F.count("*").alias("row_count"),
        F.max("collected_at").alias("newest_collected_at"),
    )


def _precedence(column: str, values: tuple[str, ...]) -> Column:
    return F.array_position(F.lit(list(values)), F.col(column)).alias(f"{column}_order")


def job_log_summary(logs: DataFrame) -> DataFrame:
    """Summarise deduplicated logs per job and stage: status counts, time span and latest status."""
    status = F.col("status")
    entry = F.struct("logged_at", _precedence("status", JOB_STATUSES), "status")
    valid_entry = F.when(
        F.col("logged_at").isNotNull() & status.isin(*JOB_STATUSES), entry
    )
    return (
        logs.distinct()
        .groupBy("spark_job_id", "stage")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(status == "running").alias("running"),
            F.count_if(status == "success").alias("successes"),
            F.count_if(status == "error").alias("errors"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
            F.max(valid_entry)["status"].alias("last_status"),
        )
    )


def job_states(logs: DataFrame) -> DataFrame:
    """Return each job's stage and status from its latest valid log entry. Supports streaming."""
    entry = F.struct(
        F.col("logged_at").alias("last_at"),
        _precedence("stage", JOB_STAGES),
        _precedence("status", JOB_STATUSES),
        "stage",
        "status",
    )
    return (
        logs.dropna(subset=["spark_job_id", "logged_at"])
        .filter(F.col("stage").isin(*JOB_STAGES) & F.col("status").isin(*JOB_STATUSES))
        .groupBy("spark_job_id")
        .agg(F.max(entry).alias("latest"))
        .select("spark_job_id", "latest.stage", "latest.status", "latest.last_at")
    )


def flag_stalled(states: DataFrame, as_of: datetime) -> DataFrame:
    """Add a ``stalled`` flag for running jobs that have not logged within ``STALL_TIMEOUT``."""
    is_timed_out = F.col("last_at") < F.lit(as_of - STALL_TIMEOUT)
    return states.withColumn("stalled", (F.col("status") == "running") & is_timed_out)

"""Evaluation of recommendations against subsequent reader engagement."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperloom.functions.dates import to_micros
from paperloom.operators.engagement import (
    PAIR_KEYS,
    filter_engagement_events,
    pair_weights,
)
from paperloom.operators.ranking import with_row_number, running_max, running_sum
from paperloom.sources.scratch import materialize

METRICS = ("precision_at_k", "recall_at_k", "ndcg_at_k", "f1_score")
SETTING_COLUMNS = ("algorithm", "embedding_model", "alpha_value")
LIST_LENGTHS = (5, 10, 20)


def hold_out_latest(
    df: DataFrame, time_column: str, test_divisor: int = 5
) -> DataFrame:
    """Add ``split``: ``test`` for each reader's latest ``n // test_divisor`` of ``n`` articles."""
    ordered = with_row_number(
        df, ["user_id"], [F.asc_nulls_first(time_column), "article_id"]
    )
    size = F.col("group_size")
    is_test = F.col("position") > size - F.floor(size / test_divisor)
    return ordered.select(
        *df.columns, F.when(is_test, "test").otherwise("train").alias("split")
    )


def holdout_split(interactions: DataFrame) -> DataFrame:
    """Split all weighted pairs into disjoint train and test sets by first event time."""
    return hold_out_latest(pair_weights(interactions).drop("last_at"), "first_at")


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.filter(F.col("split") == "train"), df.filter(F.col("split") == "test")


def score_lists(ranked_lists: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Compute ``METRICS`` for each recommendation list at each ``k_value``.

    Each row must have ``hits``, the positions of relevant articles, and ``relevant``, the number
    of relevant articles. NDCG follows Jaervelin and Kekaelaeinen, 2002, with binary gains.
    """

    def compute_dcg(positions: Column) -> Column:
        return F.aggregate(
            positions, F.lit(0.0), lambda acc, pos: acc + 1 / F.log2(pos + 1)
        )

    k = F.col("k_value")
    num_relevant = F.col("relevant")
    num_hits = F.size("hits")
    metrics = {
        "precision_at_k": num_hits / k,
        "recall_at_k": num_hits / num_relevant,
        "ndcg_at_k": compute_dcg(F.col("hits"))
        / compute_dcg(F.sequence(F.lit(1), F.least(k, num_relevant))),
        "f1_score": 2 * num_hits / (k + num_relevant),
    }
    return (
        ranked_lists.withColumn("k_value", F.explode(F.lit(list(k_values))))
        .withColumn(
            "hits", F.filter(F.coalesce("hits", F.array()), lambda pos: pos <= k)
        )
        .withColumns(metrics)
    )


def _with_event_micros(df: DataFrame, time_column: str) -> DataFrame:
    """Drop rows with a null user or timestamp and add ``at``, the time in epoch microseconds."""
    return df.dropna(subset=["user_id", time_column]).withColumn(
        "at", F.unix_micros(time_column)
    )


def _relevance_intervals(interactions: DataFrame, horizon_micros: int) -> DataFrame:
    """Return intervals ``start <= t < stop`` where engagement follows ``t`` within the horizon.

    Events are first aggregated to one row per pair and horizon-length ``period``. A pair's
    intervals never overlap, and each lies within its own period and the previous one.
    """
    engagements = (
        _with_event_micros(filter_engagement_events(interactions), "event_time")
        .groupBy(*PAIR_KEYS, _period_start(horizon_micros).alias("period"))
        .agg(F.min("at").alias("first"), F.max("at").alias("stop"))
    )
    previous_stop = F.lag("stop").over(Window.partitionBy(*PAIR_KEYS).orderBy("period"))
    start = F.greatest(F.col("first") - horizon_micros, previous_stop)
    return engagements.select(*PAIR_KEYS, "period", start.alias("start"), "stop")


def _period_start(period_micros: int) -> Column:
    """Round ``at`` down to the start of its tumbling window of ``period_micros`` microseconds."""
    return F.col("at") - F.pmod("at", F.lit(period_micros))


def logged_list_metrics(
    logs: DataFrame,
    interactions: DataFrame,
    k_values: Sequence[int] = LIST_LENGTHS,
    horizon: timedelta = timedelta(hours=168),
) -> DataFrame:
    """Average ``METRICS`` per setting, treating engagement within ``horizon`` as relevance.

    Joining logs to their user's events would be quadratic for highly active users. Instead, the
    number of relevant articles is a running count of open relevance intervals per user.
    """
    logs = _with_event_micros(logs, "logged_at")
    intervals = materialize(_relevance_intervals(interactions, to_micros(horizon)))

    boundary_deltas = F.create_map(F.col("start"), F.lit(1), F.col("stop"), F.lit(-1))
    changes = (
        intervals.select("user_id", F.explode(boundary_deltas).alias("at", "change"))
        .groupBy("user_id", "at")
        .agg(F.sum("change").alias("change"))
    )
    timeline = changes.unionByName(
        logs.select("user_id", "at", "id", *SETTING_COLUMNS), allowMissingColumns=True
    )
    scorable_lists = (
        running_sum(timeline, ["user_id"], ["at", F.asc_nulls_first("id")], "change")
        .filter(F.col("id").isNotNull() & (F.col("running") > 0))
        .withColumnRenamed("running", "relevant")
    )

    top_ids = F.slice("results_ids", 1, max(k_values))
    impressions = (
        logs.withColumns({"head": top_ids, "period": _period_start(to_micros(horizon))})
        .withColumn("article_id", F.explode(F.array_distinct("head")))
        .withColumn("position", F.array_position("head", F.col("article_id")))
    )
    periods = F.explode(F.array(F.col("period") - to_micros(horizon), "period"))
    hits = (
        impressions.join(
            intervals.withColumn("period", periods), [*PAIR_KEYS, "period"]
        )
        .filter((F.col("start") <= F.col("at")) & (F.col("at") < F.col("stop")))
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("position")).alias("hits"))
    )
    return (
        score_lists(scorable_lists.join(hits, "id", "left"), k_values)
        .groupBy(*SETTING_COLUMNS, "k_value")
        .agg(
            F.count("*").alias("lists"),
            F.count_distinct("user_id").alias("num_users"),
            *(F.avg(metric).alias(metric) for metric in METRICS),
        )
    )


def uptake(
    logs: DataFrame, interactions: DataFrame, horizon: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute impressions, conversions and conversion rate per algorithm and list position.

    Attribution is last-touch: an engagement is credited to the pair's latest impression within
    ``horizon``, found with a running maximum over the union of impressions and engagements.
    """
    impressions = (
        logs.select("*", F.posexplode("results_ids").alias("index", "article_id"))
        .filter(F.col("article_id").isNotNull())
        .withColumn("list_position", F.col("index") + 1)
    )
    group_keys = ("algorithm", "list_position")
    deduped_impressions = (
        _with_event_micros(impressions, "logged_at")
        .groupBy(*PAIR_KEYS, "at")
        .agg(F.min(F.struct("at", "id", *group_keys)).alias("slot"))
    )
    engagements = (
        _with_event_micros(filter_engagement_events(interactions), "event_time")
        .select(*PAIR_KEYS, "at")
        .distinct()
    )
    timeline = deduped_impressions.unionByName(engagements, allowMissingColumns=True)
    timeline = timeline.withColumn("is_showing", F.col("slot").isNotNull())
    conversions = (
        running_max(timeline, PAIR_KEYS, ["at", "is_showing"], "slot")
        .filter(
            ~F.col("is_showing")
            & (F.col("at") - F.col("running.at") <= to_micros(horizon))
        )
        .select("running.*")
        .groupBy(*group_keys)
        .agg(F.count_distinct("id").alias("taken"))
    )
    return (
        impressions.groupBy(*group_keys)
        .agg(F.count("*").alias("shown"))
        .join(conversions, list(group_keys), "left")
        .fillna({"taken": 0})
        .withColumn("uptake", F.col("taken") / F.col("shown"))
    )

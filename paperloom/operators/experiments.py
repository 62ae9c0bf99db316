"""Offline comparison of recommenders on held-out interactions."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.ids import stable_uuid
from paperloom.operators import evaluation, recommenders
from paperloom.operators.engagement import PAIR_KEYS
from paperloom.operators.evaluation import METRICS, SETTING_COLUMNS
from paperloom.operators.partitioning import lookup
from paperloom.operators.vector_index import VectorIndex
from paperloom.schemas import EVALUATION_RESULTS
from paperloom.sources.scratch import materialize


def _setting_struct(
    algorithm: str,
    model: Column | str | None = None,
    alpha: Column | float | None = None,
) -> Column:
    values = (
        F.lit(algorithm),
        F.lit(model).cast("string"),
        F.lit(alpha).cast("double"),
    )
    return F.struct(
        *(value.alias(name) for name, value in zip(SETTING_COLUMNS, values))
    ).alias("setting")


def _build_rankings(
    train: DataFrame,
    readers: DataFrame,
    index: VectorIndex,
    models: Sequence[str],
    alphas: Sequence[float],
    k: int,
) -> DataFrame:
    """Build each reader's top ``k`` for every ``setting``, computing each base ranking once."""
    depth = max(k, recommenders.BLEND_DEPTH)
    histories = materialize(lookup(train, readers, ["user_id"], "left_semi"))
    index = index.of_models(*models)
    content_recs = materialize(
        recommenders.content_based(histories, index, histories, depth)
    )
    collaborative_recs = materialize(recommenders.collaborative(train, depth, readers))
    primary_model_recs = content_recs.filter(F.col("model") == models[0])
    hybrid_recs = recommenders.hybrid(primary_model_recs, collaborative_recs, alphas, k)
    labelled_rankings = (
        ranking.filter(F.col("rank") <= k).select(setting, *PAIR_KEYS, "rank")
        for ranking, setting in (
            (content_recs, _setting_struct("content_based", F.col("model"))),
            (collaborative_recs, _setting_struct("collaborative")),
            (hybrid_recs, _setting_struct("hybrid", models[0], F.col("alpha"))),
        )
    )
    return reduce(DataFrame.unionByName, labelled_rankings)


def compare_recommenders(
    interactions: DataFrame,
    index: VectorIndex,
    models: Sequence[str],
    alphas: Sequence[float],
    k_values: Sequence[int],
) -> DataFrame:
    """Compute ranking metrics per setting and ``k``, averaged over readers with held-out pairs.

    The settings are content-based per model, collaborative, and hybrid per alpha. The hybrids
    use the first model.
    """
    split_df = materialize(evaluation.holdout_split(interactions))
    train, test = evaluation.split_train_test(split_df)
    relevant_counts = test.groupBy("user_id").agg(F.count("*").alias("relevant"))
    num_users, num_articles = split_df.agg(
        F.count_distinct(F.when(F.col("split") == "test", F.col("user_id"))),
        F.count_distinct("article_id"),
    ).first()

    readers = relevant_counts.select("user_id")
    hits = (
        _build_rankings(train, readers, index, models, alphas, max(k_values))
        .join(test, list(PAIR_KEYS), "left_semi")
        .groupBy("setting", "user_id")
        .agg(F.sort_array(F.collect_list("rank")).alias("hits"))
    )
    metric_sums = (
        evaluation.score_lists(hits.join(relevant_counts, "user_id"), k_values)
        .groupBy("setting", "k_value")
        .agg(*(F.sum(metric).alias(metric) for metric in METRICS))
    )
    settings = [
        *(_setting_struct("content_based", model) for model in models),
        _setting_struct("collaborative"),
        *(_setting_struct("hybrid", models[0], alpha) for alpha in alphas),
    ]
    grid = (
        split_df.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.array(*settings)).alias("setting"))
        .withColumn("k_value", F.explode(F.lit(list(k_values))))
    )
    return grid.join(metric_sums, ["setting", "k_value"], "left").select(
        "setting.*",
        "k_value",
        *(
            F.try_divide(F.coalesce(name, F.lit(0.0)), F.lit(num_users)).alias(name)
            for name in METRICS
        ),
        F.lit(num_users).cast("bigint").alias("num_users"),
        F.lit(num_articles).cast("bigint").alias("num_articles"),
    )


def to_evaluation_records(
    results: DataFrame, experiment: str, dataset: str, created_at: datetime
) -> DataFrame:
    """Convert results to evaluation table rows, with ids that are deterministic for a given run."""
    missing_columns = {
        name: F.lit(None)
        for name in EVALUATION_RESULTS.columns
        if name not in results.columns
    }
    records = results.withColumns(
        {
            **missing_columns,
            "experiment_name": F.lit(experiment),
            "dataset_name": F.lit(dataset),
            "created_at": F.lit(created_at),
        }
    )
    key_columns = map(
        F.col, ("experiment_name", "dataset_name", *SETTING_COLUMNS, "k_value")
    )
    return records.withColumn(
        "id", stable_uuid(*key_columns, F.unix_micros("created_at"))
    )

"""Jobs that evaluate recommenders, offline on held-out interactions and online from the logs."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom import schemas
from paperloom.operators import evaluation, experiments, factorization, ratings
from paperloom.operators.engagement import PAIR_KEYS
from paperloom.operators.partitioning import flag_matches
from paperloom.plans import derived
from paperloom.settings import DEFAULT_AS_OF, EMBEDDING_MODELS
from paperloom.sources.scratch import materialize
from paperloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def holdout_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a train/test split that holds out the latest 20% of each user's articles."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    split = evaluation.holdout_split(warehouse.read(schemas.INTERACTIONS))
    return warehouse.table(schemas.HOLDOUT_PAIRS).replace(split)


def recommend_learned(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, k: int = 10
) -> DataFrame:
    """Recommend articles by matrix factorization on the training set and flag test set hits."""
    interactions = Warehouse(spark, data_dir, out_dir).read(schemas.INTERACTIONS)
    train, test = evaluation.split_train_test(
        materialize(evaluation.holdout_split(interactions))
    )
    return flag_matches(
        factorization.recommend(train, k), test.select(*PAIR_KEYS), "is_hit"
    )


def ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lengths: Sequence[int] = evaluation.LIST_LENGTHS,
) -> DataFrame:
    """Score logged recommendations against each user's interactions in the following week."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return evaluation.logged_list_metrics(
        warehouse.read(schemas.RECOMMENDATION_LOGS),
        warehouse.read(schemas.INTERACTIONS),
        lengths,
    )


def recommendation_uptake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the one-day interaction rate of recommended articles by algorithm and position."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return evaluation.uptake(
        warehouse.read(schemas.RECOMMENDATION_LOGS),
        warehouse.read(schemas.INTERACTIONS),
    )


def rating_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute error metrics for three baseline predictors on each user's held-out ratings."""
    return ratings.baseline_errors(
        Warehouse(spark, data_dir, out_dir).read(schemas.INTERACTIONS)
    )


def predict_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    experiment: str = "rating prediction",
    dataset: str = schemas.INTERACTIONS.name,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Predict every held-out rating and record the error metrics in the evaluation table."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    predictions = ratings.predict_held_out(warehouse.read(schemas.INTERACTIONS))
    metrics = ratings.error_metrics(F.col("prediction"))
    errors = predictions.agg(
        F.lit("biases").alias("algorithm"),
        *(expr.alias(name) for name, expr in metrics.items()),
    )
    records = experiments.to_evaluation_records(errors, experiment, dataset, as_of)
    upserted = warehouse.table(schemas.EVALUATION_RESULTS).merge(records)
    logger.info("%s: %s", experiment, upserted.select(*metrics).first().asDict())
    return predictions


def experiment_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    models: Sequence[str] = EMBEDDING_MODELS,
    alphas: Sequence[float] = (0.25, 0.5, 0.75),
    lengths: Sequence[int] = evaluation.LIST_LENGTHS,
    experiment: str = "recommender comparison",
    dataset: str = schemas.INTERACTIONS.name,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compare the three recommenders on held-out interactions and record the results."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    interactions = warehouse.read(schemas.INTERACTIONS)
    index = derived.vector_index(warehouse)
    results = experiments.compare_recommenders(
        interactions, index, models, alphas, lengths
    )
    records = experiments.to_evaluation_records(results, experiment, dataset, as_of)
    return (
        warehouse.table(schemas.EVALUATION_RESULTS)
        .merge(records)
        .select(*results.columns)
    )

"""Rating prediction for reader-article pairs, and error metrics to evaluate it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.operators.engagement import PAIR_KEYS
from paperloom.operators.evaluation import hold_out_latest, split_train_test
from paperloom.operators.partitioning import lookup
from paperloom.operators.ranking import first_per_key
from paperloom.sources.scratch import materialize, materialize_with_metrics


def split_ratings(interactions: DataFrame) -> tuple[DataFrame, DataFrame, Column]:
    """Return train and test sets of each pair's latest rating, and the mean training rating."""
    ratings = interactions.filter(F.col("rating").isNotNull())
    latest_ratings = first_per_key(
        ratings, PAIR_KEYS, [F.desc_nulls_last("event_time"), F.desc("id")]
    )
    split_df, metrics = materialize_with_metrics(
        hold_out_latest(
            latest_ratings.select(*PAIR_KEYS, "rating", "event_time"), "event_time"
        ),
        mean=F.avg(F.when(F.col("split") == "train", F.col("rating"))),
    )
    return *split_train_test(split_df), F.lit(metrics["mean"]).cast("double")


def error_metrics(prediction: Column) -> dict[str, Column]:
    """Return aggregate expressions for the MAE and RMSE of ``prediction`` against ``rating``."""
    error = prediction - F.col("rating")
    mae = F.avg(F.abs(error))
    # When all errors are equal, floating-point rounding could put RMSE slightly below MAE.
    return {"mae": mae, "rmse": F.greatest(F.sqrt(F.avg(error * error)), mae)}


def baseline_errors(interactions: DataFrame) -> DataFrame:
    """Evaluate the global-mean, reader-mean and article-mean baselines on held-out ratings."""
    train, test, global_mean = split_ratings(interactions)
    predictors = {"global_mean": global_mean}
    for key, name in (("user_id", "user_mean"), ("article_id", "article_mean")):
        test = lookup(
            test, train.groupBy(key).agg(F.avg("rating").alias(name)), [key], "left"
        )
        predictors[name] = F.coalesce(name, global_mean)

    def evaluate_predictor(name: str) -> Column:
        errors = (
            expr.alias(metric)
            for metric, expr in error_metrics(predictors[name]).items()
        )
        return F.struct(
            F.lit(name).alias("predictor"), F.count("*").alias("ratings"), *errors
        )

    return test.agg(
        F.array(*map(evaluate_predictor, predictors)).alias("results")
    ).select(F.inline("results"))


def predict_held_out(
    interactions: DataFrame, shrinkage: float = 2.0, iterations: int = 2
) -> DataFrame:
    """Predict test ratings as the global mean plus reader and article biases (Koren, 2009).

    The two sets of biases are fitted alternately to the training set by regularized least squares.
    """
    train, test, global_mean = split_ratings(interactions)
    biases: dict[str, DataFrame] = {}

    def with_estimate(df: DataFrame, keys: list[str]) -> DataFrame:
        df = df.withColumn("estimate", global_mean)
        for key in keys:
            adjusted_estimate = F.col("estimate") + F.coalesce("bias", F.lit(0.0))
            df = lookup(df, biases[key], [key], "left").withColumn(
                "estimate", adjusted_estimate
            )
            df = df.drop("bias")
        return df

    bias = F.sum(F.col("rating") - F.col("estimate")) / (F.count("*") + shrinkage)
    for key in ("article_id", "user_id") * iterations:
        estimates = with_estimate(
            train, [other_key for other_key in biases if other_key != key]
        )
        biases[key] = materialize(estimates.groupBy(key).agg(bias.alias("bias")))

    clipped_estimate = F.least(F.greatest("estimate", F.lit(1.0)), F.lit(5.0))
    return with_estimate(test, list(biases)).select(
        *PAIR_KEYS, "rating", clipped_estimate.alias("prediction")
    )

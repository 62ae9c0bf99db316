"""Nearest-centroid classification of articles into research subjects.

Each subject's centroid is the mean TF-IDF vector of its training articles, and an article is
assigned to the nearest one (Han and Karypis, 2000). This needs few examples and trains in one
aggregation. The model is a table joined to the articles, so it supports any number of subjects.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperloom.functions.analysis import index_terms
from paperloom.functions.text import title_and_abstract
from paperloom.operators.partitioning import (
    count_elements,
    lookup,
    repartition_if_small,
    with_column_once,
)
from paperloom.sources.scratch import materialize

# Terms are hashed into this many buckets, which bounds the number of model rows per subject.
_NUM_BUCKETS = 2**18
# Similarities are summed as integer multiples of this, so results don't depend on summation order.
_RESOLUTION = 1e-9


def _bucket_counts(examples: DataFrame) -> DataFrame:
    """Return hashed term frequencies as ``(article_id, label, bucket, count)`` rows."""
    tokenized = with_column_once(examples, "terms", index_terms(F.col("text")))
    buckets = F.transform(
        "terms", lambda term: F.pmod(F.hash(term), F.lit(_NUM_BUCKETS))
    )
    hashed = tokenized.select("article_id", "label", buckets.alias("buckets"))
    return count_elements(hashed, F.col("buckets"), "bucket", "count").drop("buckets")


def _train(train_df: DataFrame, num_articles: int) -> DataFrame:
    """Compute the centroid ``weight`` per ``subject`` and ``bucket``, premultiplied by IDF."""

    def l2_normalize(column: str, key: str):
        return F.try_divide(
            column, F.sqrt(F.sum(F.col(column) ** 2).over(Window.partitionBy(key)))
        )

    counts = materialize(_bucket_counts(train_df))
    idf_weights = counts.groupBy("bucket").agg(
        F.log((num_articles + 1) / F.count("*")).alias("idf")
    )
    return materialize(
        counts.join(F.broadcast(idf_weights), "bucket")
        .withColumn("weight", F.log1p("count") * F.col("idf"))
        .withColumn("share", l2_normalize("weight", "article_id"))
        .groupBy(F.col("label").alias("subject"), "bucket", "idf")
        .agg(F.sum("share").alias("total"))
        .withColumn("weight", l2_normalize("total", "subject") * F.col("idf"))
        .select("subject", "bucket", "weight")
    )


def _nearest_subjects(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the nearest subject for each article that has a term known to the model.

    ``confidence`` is that subject's share of the total similarity across subjects.
    """
    similarity = F.ceil(F.log1p("count") * F.col("weight") / _RESOLUTION)
    return (
        lookup(_bucket_counts(examples), model, ["bucket"])
        .groupBy("article_id", "subject")
        .agg(F.sum(similarity).alias("nearness"))
        .groupBy("article_id")
        .agg(
            F.min_by("subject", F.struct(-F.col("nearness"), "subject")).alias(
                "predicted_label"
            ),
            (F.max("nearness") / F.sum("nearness")).alias("confidence"),
        )
    )


def classify(archive: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Predict a primary category for every article outside the training set.

    Training articles have a category and were collected before ``training_cutoff``. If there are
    none, ``predicted_label`` and ``confidence`` are null. An article that shares no terms with the
    training set falls back to the majority class.
    """
    examples = repartition_if_small(archive, "id").select(
        F.col("id").alias("article_id"),
        F.get("arxiv_categories", 0).alias("label"),
        title_and_abstract().alias("text"),
        "collected_at",
    )
    is_training = F.col("label").isNotNull() & (
        F.col("collected_at") < F.lit(training_cutoff)
    )
    train_df = examples.filter(is_training)
    inference_df = examples.filter(~is_training.eqNullSafe(True))

    label_counts = train_df.groupBy("label").count()
    majority_label, majority_count, train_count = label_counts.agg(
        F.min_by("label", F.struct(-F.col("count"), "label")),
        F.max("count"),
        F.sum("count"),
    ).first()
    nearest = _nearest_subjects(inference_df, _train(train_df, train_count or 0))
    predictions = inference_df.select("article_id", "label").join(
        nearest, "article_id", "left"
    )
    if not train_count:
        return predictions
    return predictions.fillna(
        {"predicted_label": majority_label, "confidence": majority_count / train_count}
    )

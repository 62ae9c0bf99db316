"""Engagement weight and recency for each reader-article pair."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.operators.partitioning import task_count
from paperloom.operators.ranking import top_k
from paperloom.settings import ENGAGED_ACTIONS
from paperloom.sources.scratch import materialize

# Engagement weight per action type. Rating events use the rating value as their weight.
ACTION_WEIGHTS = {"read": 1.0, "download": 2.0, "bookmark": 3.0}
RECENT_ARTICLES = 20
# A block of this many pairs needs at most 100 MB of article vectors per model.
PAIRS_PER_BLOCK = 32_768
# Reader profiles stay in memory until their block completes; this many take 25 MB per model.
READERS_PER_BLOCK = 4_096

PAIR_KEYS = ("user_id", "article_id")


def filter_engagement_events(interactions: DataFrame) -> DataFrame:
    """Return the interactions whose action type counts as engagement."""
    return interactions.filter(F.col("action_type").isin(*ENGAGED_ACTIONS))


def weighted_events(interactions: DataFrame) -> DataFrame:
    """Return ``(user_id, article_id, event_time, weight)`` for each event that has a weight."""
    action = F.col("action_type")
    rating = F.col("rating")
    fixed_weights = (
        F.when(action == name, weight) for name, weight in ACTION_WEIGHTS.items()
    )
    has_weight = action.isin(*ACTION_WEIGHTS) | (
        (action == "rating") & rating.between(1, 5)
    )
    return interactions.filter(has_weight).select(
        *PAIR_KEYS, "event_time", F.coalesce(*fixed_weights, rating).alias("weight")
    )


def pair_weights(interactions: DataFrame) -> DataFrame:
    """Aggregate events per reader and article into total ``weight``, ``first_at``, ``last_at``."""
    return (
        weighted_events(interactions)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.sum("weight").alias("weight"),
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
        )
    )


def repartition_by_reader(pairs: DataFrame) -> DataFrame:
    """Range-partition pairs evenly, co-locating each reader's rows where they fit in a partition.

    Per-reader aggregation then happens mostly map-side, before the shuffle.
    """
    return pairs.repartitionByRange(task_count(pairs.sparkSession), *PAIR_KEYS)


def block_count(pairs: DataFrame) -> int:
    """Return the number of blocks needed to bound input vectors and output profiles per block."""
    num_pairs, num_readers = pairs.agg(
        F.count("*"), F.approx_count_distinct("user_id")
    ).first()
    min_blocks = max(num_pairs / PAIRS_PER_BLOCK, num_readers / READERS_PER_BLOCK)
    return max(task_count(pairs.sparkSession), math.ceil(min_blocks))


def find_skewed_readers(pairs: DataFrame) -> DataFrame:
    """Return readers with so many pairs that a few of them would exceed the block size."""
    pair_counts = pairs.groupBy("user_id").count()
    return pair_counts.filter(F.col("count") > PAIRS_PER_BLOCK // 4).select("user_id")


def assign_reader_blocks(pairs: DataFrame) -> DataFrame:
    """Assign pairs to a ``block`` of bounded size, co-locating a reader's pairs if they fit."""
    partitioned = pairs.repartitionByRange(block_count(pairs), *PAIR_KEYS)
    return materialize(partitioned.withColumn("block", F.spark_partition_id()))


def recent_pairs(pairs: DataFrame, k: int = RECENT_ARTICLES) -> DataFrame:
    """Return each reader's ``k`` most recent articles by ``last_at``, with their ``rank``."""
    newest_first = [F.desc_nulls_last("last_at"), "article_id"]
    return top_k(pairs, ["user_id"], newest_first, k).select(*PAIR_KEYS, "rank")

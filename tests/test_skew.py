"""Tests that skewed keys are split across tasks without changing the results."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paperloom.operators import graphs, ranking
from paperloom.operators.partitioning import (
    TILE_KEYS,
    lookup,
    repartition_if_small,
    tile,
    tiled_join,
)
from paperloom.operators.vector_search import top_inner_products, rank_pairs
from paperloom.session import session_settings
from tests import brute_force
from tests.helpers import assert_same_rows, collect_rows


@pytest.fixture
def events(spark):
    """Return skewed events: a third share one key and half have a null event time."""
    return spark.range(6000, numPartitions=6).selectExpr(
        "id",
        "if(id % 3 = 0, -1, id % 97) AS key",
        "if(id % 2 = 0, NULL, hash(id) % 50) AS at",
    )


def largest_share(df, *group_cols):
    sizes = [row["count"] for row in df.groupBy(*group_cols).count().collect()]
    return max(sizes) / sum(sizes)


def test_lookup_join_with_aggregate_splits_hot_key(spark, events):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = lookup(
            events, events.groupBy("key").agg(F.max("id").alias("last")), ["key"]
        )
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 6000
    assert len({row.task for row in rows if row.key == -1}) > 1


def test_tile_size_is_bounded_and_tiled_join_matches_inner_join(events):
    left_df = events.select("key", "id")
    right_df = events.filter("id < 300").selectExpr("key", "id AS other")
    tiled_df, _ = tile(left_df, right_df, ["key"], ("id", "other"), (100, 40))
    assert (
        tiled_df.groupBy("key", *TILE_KEYS).count().agg(F.max("count")).first()[0] < 150
    )

    joined_df = tiled_join(left_df, right_df, ["key"], ("id", "other"), side=40)
    assert sorted(joined_df.collect()) == sorted(
        left_df.join(right_df, "key").collect()
    )


def test_running_aggregates_match_window_functions_and_split_hot_key(
    events, cluster_like
):
    order = ["at", "id"]
    window = Window.partitionBy("key")
    running_window = window.orderBy(*order)
    rank_cols = {
        "position": F.row_number().over(running_window),
        "group_size": F.count("*").over(window),
    }
    for actual_df, columns in (
        (ranking.with_row_number(events, ["key"], order), rank_cols),
        (
            ranking.running_sum(events, ["key"], order, "id"),
            {"running": F.sum("id").over(running_window)},
        ),
        (
            ranking.running_max(events, ["key"], order, "id"),
            {"running": F.max("id").over(running_window)},
        ),
    ):
        assert_same_rows(
            collect_rows(actual_df), collect_rows(events.withColumns(columns))
        )
    hot_key_df = ranking._range_partition(events.filter("key = -1"), ["key"], order)
    assert largest_share(hot_key_df, "_range") < 0.5


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_matches_row_number_window(events, k):
    ranked_df = events.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    top_k_df = ranking.top_k(events, ["key"], ["id"], k)
    assert_same_rows(
        collect_rows(top_k_df), collect_rows(ranked_df.filter(F.col("rank") <= k))
    )


def test_long_chain_forms_one_connected_component(spark):
    edges_df = (
        spark.range(3000)
        .filter("id != 1999")
        .selectExpr("string(id) AS a", "string(id + 1) AS b")
    )
    components_df = graphs.connected_components(edges_df).groupBy("leader").count()
    assert sorted(row["count"] for row in components_df.collect()) == [1001, 2000]


def make_points(spark, matrix):
    vectors = {f"p{i:04}": row for i, row in enumerate(matrix.astype("f").tolist())}
    rows = [("model", key, vector) for key, vector in vectors.items()]
    return (
        spark.createDataFrame(rows, "model string, id string, vector array<float>"),
        vectors,
    )


def test_inner_product_search_is_exact(spark, cluster_like):
    rng = np.random.default_rng(4)
    items_df, item_vectors = make_points(
        spark, rng.normal(size=(500, 6)) * rng.lognormal(size=(500, 1))
    )
    queries_df, query_vectors = make_points(spark, rng.normal(size=(30, 6)))
    expected = {
        query_id: {
            item_id: np.dot(query, item) for item_id, item in item_vectors.items()
        }
        for query_id, query in query_vectors.items()
    }
    hits_df = rank_pairs(
        top_inner_products(queries_df.withColumn("depth", F.lit(10)), items_df), 10
    )
    brute_force.assert_valid_neighbours(
        collect_rows(hits_df), ("query_id", "item_id", "score"), expected, recall=1
    )


def test_repartitions_only_when_input_has_few_small_files(spark, tmp_path):
    df = spark.range(20_000).selectExpr("md5(string(id))")
    for num_files, should_repartition in ((1, True), (4, False)):
        df.repartition(num_files).write.parquet(str(tmp_path / f"{num_files} files"))
        stored_df = spark.read.parquet(str(tmp_path / f"{num_files} files"))
        assert (repartition_if_small(stored_df) is not stored_df) == should_repartition

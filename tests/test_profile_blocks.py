"""Tests for the size and shuffle volume of the reader blocks used to build profiles."""

from pyspark.sql import functions as F

from paperloom.operators import engagement


def test_block_size_is_bounded_for_readers_with_short_histories(spark):
    pairs_df = spark.range(60_000).selectExpr(
        "string(id) AS user_id", "'a' AS article_id"
    )
    block_sizes_df = engagement.assign_reader_blocks(pairs_df).groupBy("block").count()
    max_block_size, total_rows = block_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_block_size < 8_000 and total_rows == 60_000

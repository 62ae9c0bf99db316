"""Tests for table storage, scratch space and the other data sources."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from paperloom import schemas
from paperloom.operators import articles, collection
from paperloom.schemas import TableSpec
from paperloom.session import session_settings
from paperloom.sources import kafka, scratch
from paperloom.sources.responses import read_response_files
from paperloom.sources.table import Table
from tests.helpers import NOW, collect_rows

PAIRS = TableSpec("pairs", {"key": "string", "value": "int"}, key=("key",))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, PAIRS, str(tmp_path / "a table"))


def pairs(spark, values):
    return spark.sql(f"SELECT * FROM VALUES {values} AS pairs(key, value)").coalesce(1)


def collect_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def test_appends_inserts_and_merges_apply_in_order(spark, table):
    assert not table.exists() and collect_sorted_rows(table) == []
    table.replace(pairs(spark, "('a', 1), ('b', 1), (NULL, 1)"))
    table.append(pairs(spark, "('c', 2)"))
    table.merge(pairs(spark, "('c', 3), (NULL, 3), ('d', 3)"))
    table.insert_missing(pairs(spark, "('a', 4), ('d', 4), ('e', 4), (NULL, 4)"))
    table.merge(pairs(spark, "('d', 5), ('d', 6)"))
    assert collect_sorted_rows(table) == [
        ("a", 1),
        ("b", 1),
        ("c", 3),
        ("d", 5),
        ("d", 6),
        ("e", 4),
        (None, 3),
    ]


def test_labelled_write_is_idempotent_after_compaction(spark, table, monkeypatch):
    monkeypatch.setattr("paperloom.sources.table.MAX_PENDING_MERGES", 2)
    for batch_id in (0, 1, 2, 1):
        table.merge(pairs(spark, f"('a', {batch_id})"), label=f"batch-{batch_id}")
    assert collect_sorted_rows(table) == [("a", 2)]
    assert len(table.superseded_paths()) == 3


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(pairs(spark, "('a', 1)"))
    with pytest.raises(Exception, match="broken on purpose"):
        table.replace(
            table.read().withColumn("value", F.raise_error("broken on purpose"))
        )
    assert collect_sorted_rows(table) == [("a", 1)]
    table.append(pairs(spark, "('b', 2)"))
    assert collect_sorted_rows(table) == [("a", 1), ("b", 2)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "not ours").touch()
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            with scratch.scratch_scope(spark):
                assert scratch.materialize(spark.range(3)).count() == 3
                assert len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["not ours"]


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_response_files_are_read_as_polls(spark, tmp_path: Path):
    entry = (
        "<entry><id>http://x/abs/solv-int/9901001v1</id><title>Solitons</title></entry>"
    )
    (tmp_path / "one.xml").write_text(f"<feed>\n<entry><id>cut off\n{entry}\n</feed>")
    (tmp_path / "two.xml.gz").write_bytes(gzip.compress(entry.encode()))
    polls_df = read_response_files(spark, str(tmp_path), "arxiv")

    assert dict(polls_df.dtypes) == schemas.POLLS.columns
    valid_df = collection.filter_valid_articles(
        collection.parse_articles(polls_df, ["arxiv"])
    )
    actual = sorted(valid_df.select("record_no", "id").collect())
    assert actual == [
        (1, "arxiv_sol_v-int_9901001_v1"),
        (2, "arxiv_sol_v-int_9901001_v1"),
    ]


def test_partial_table_is_conformed_to_schema(spark):
    partial_df = spark.sql(
        "SELECT 'x1' AS id, '7' AS citations_count, NULL AS title, 1 AS extra"
    )
    conformed_df = articles.conform_to_schema(partial_df, "s2orc", F.lit(NOW))

    assert dict(conformed_df.dtypes) == schemas.ARTICLES_RAW.columns
    provided = {
        "id": "x1",
        "source": "s2orc",
        "citations_count": 7,
        "collected_at": NOW,
    }
    assert collect_rows(conformed_df) == [
        {**articles.DEFAULTS, "pmid": None, "arxiv_id": None, **provided}
    ]


def test_kafka_records_get_unique_ids_in_offset_order(spark):
    records_df = spark.createDataFrame(
        [
            (b"key", "é".encode(), topic, partition, offset, NOW)
            for offset in (0, 1)
            for partition in (0, 2)
            for topic in kafka.TOPICS
        ],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    messages_df = kafka.to_topic_messages(records_df)

    assert dict(messages_df.dtypes) == schemas.TOPIC_MESSAGES.columns
    ids = [row.message_id for row in messages_df.filter("msg_value = 'é'").collect()]
    assert ids == sorted(set(ids)) and len(ids) == 8

"""Tests that incremental updates to gold, its keywords and its text index match a full rebuild."""

from pyspark.sql import functions as F

from paperloom import schemas
from paperloom.operators import text_index
from paperloom.plans import derived, enrich
from paperloom.sources.warehouse import Warehouse
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    group_rows,
    read_latest_commit,
    only,
    collect_rows,
    stopped_before_writing,
    list_commit_dirs,
)
from tests.test_shared_warehouse import copy_tables

DETAIL_COLUMNS = ("embedding_model", "domain", "keywords_extracted")


def expected_gold_rows(tables) -> list[dict]:
    rows = only(tables.expected(enrich.enriched_articles), "id", *DETAIL_COLUMNS)
    return [row for row in rows if row["embedding_model"] is not None]


def gold_texts(tables) -> list[dict]:
    gold_by_id = group_rows(expected_gold_rows(tables), "id")
    return [row for row in tables.shared("clean_articles") if row["id"] in gold_by_id]


def expected_gold_hits(tables) -> list[dict]:
    gold_by_id = group_rows(expected_gold_rows(tables), "id")
    scores_by_query = brute_force.bm25(
        gold_texts(tables), tables.rows("search_queries")
    )
    return [
        dict(
            query_id=query_id,
            article_id=key,
            rank=rank,
            score=score,
            **only(gold_by_id[key], *DETAIL_COLUMNS)[0]
        )
        for query_id, scores in scores_by_query.items()
        for rank, (key, score) in enumerate(brute_force.best(scores, 100), 1)
    ]


def test_only_changed_texts_are_tokenized(spark, awkward, tmp_path, out):
    articles = awkward.rows("articles_raw")
    vectors = awkward.rows("article_vectors")
    tables = copy_tables(
        awkward,
        tmp_path / "a",
        articles_raw=articles[:-20],
        article_vectors=vectors[:-9],
    )
    warehouse = Warehouse(spark, tables.path, out)
    derived.gold(warehouse)
    derived.gold_text_index(warehouse)

    tables.land("article_vectors", vectors[-9:])
    derived.gold(warehouse)
    assert (
        len(
            list_commit_dirs(out, schemas.TERM_COUNTS)
            + list_commit_dirs(out, schemas.ARTICLE_KEYWORDS)
        )
        == 2
    )
    assert 0 < len(read_latest_commit(out, schemas.ARTICLES_GOLD)) <= 9

    tables.land("articles_raw", articles[-20:])
    with stopped_before_writing(schemas.TERM_FREQUENCIES):
        derived.gold(warehouse)
    assert 0 < len(read_latest_commit(out, schemas.TERM_COUNTS)) <= 20

    # Some articles get a new title, some become invalid, and some change only their status.
    raw_table = warehouse.table(schemas.ARTICLES_RAW)
    bucket = F.pmod(F.hash("id"), F.lit(9))
    title = (
        F.when(bucket == 0, "Revised title")
        .when(bucket == 1, " ")
        .otherwise(F.col("title"))
    )
    sample_df = raw_table.read().filter(bucket < 4)
    merged_df = raw_table.merge(
        sample_df.withColumns({"title": title, "processing_status": F.lit("gold")})
    )
    updated_tables = copy_tables(
        awkward, tmp_path / "b", articles_raw=collect_rows(raw_table.read())
    )
    assert_same_rows(
        collect_rows(derived.gold(warehouse).select("id", *DETAIL_COLUMNS)),
        expected_gold_rows(updated_tables),
    )
    assert (
        len(read_latest_commit(out, schemas.TERM_COUNTS))
        <= merged_df.filter(bucket < 2).count()
    )
    postings_df = text_index.postings(derived.gold_text_index(warehouse))
    assert_same_rows(
        collect_rows(postings_df), brute_force.postings(gold_texts(updated_tables))
    )

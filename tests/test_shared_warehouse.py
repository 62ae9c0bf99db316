"""Tests that jobs sharing a warehouse read each other's writes and files landed between runs."""

import pytest

from paperloom import schemas
from paperloom.plans import enrich, maintain
from paperloom.sources.warehouse import Warehouse
from paperloom.streaming import ingest
from tests import brute_force
from tests.helpers import Tables, assert_same_rows, group_rows, only
from tests.test_collect import records, filter_valid


def copy_tables(tables, target_dir, **overrides):
    landing_rows = {
        spec.name: tables.rows(spec.name) for spec in schemas.LANDING_TABLES
    }
    return Tables.create(target_dir, **{**landing_rows, **overrides})


@pytest.mark.parametrize(
    ("job", "spec", "late"),
    [
        (maintain.apply_retention, schemas.TOPIC_MESSAGES, {"message_id": -1}),
        (maintain.delete_users, schemas.INTERACTIONS, {"id": "late"}),
        (enrich.advance_articles, schemas.ARTICLES_RAW, {"id": "late"}),
    ],
    ids=["retention", "erasure", "compaction"],
)
def test_file_landed_after_rewrite_is_read(
    spark, awkward, tmp_path, out, monkeypatch, job, spec, late
):
    monkeypatch.setattr("paperloom.sources.table.MAX_PENDING_MERGES", 1)
    tables = copy_tables(awkward, tmp_path / "landed [files]")
    job(spark, tables.path, out)
    rewritten_rows = tables.stored(spark, out, spec)
    assert list(
        (tmp_path / "out" / spec.name).glob(
            "*-days-*" if spec.expires_by else "*-full-*"
        )
    )

    tables.land(spec.name, [late])
    expected = [*rewritten_rows, {**dict.fromkeys(spec.columns), **late}]
    assert_same_rows(tables.stored(spark, out, spec), expected)
    Warehouse(spark, tables.path, out).table(spec).compact()
    assert_same_rows(tables.stored(spark, out, spec), expected)


def test_file_landed_during_rewrite_is_not_lost(spark, tmp_path, out):
    tables = Tables.create(tmp_path / "data", interactions=[{"id": "early"}])
    table = Warehouse(spark, tables.path, out).table(schemas.INTERACTIONS)
    empty_df = table.read().filter("id != 'early'")
    tables.land("interactions", [{"id": "late"}])
    table.replace(empty_df)
    assert [row.id for row in table.read().collect()] == ["late"]


def test_articles_published_by_collector_are_archived(spark, awkward, out):
    ingest.stream_unique_articles(spark, awkward.path, out)
    published = {
        row.msg_key for row in ingest.stream_collect(spark, awkward.path, out).collect()
    }
    archived = [
        row.id
        for row in ingest.stream_unique_articles(spark, awkward.path, out).collect()
    ]
    submitted = {row["id"] for row in awkward.expected(ingest.stream_unique_articles)}
    assert sorted(archived) == sorted(submitted | published) and published - submitted


def archived_polls(tables, _):
    existing = group_rows(tables.rows("articles_raw"), "id")
    saved_queries = tables.rows("search_queries")
    queries = {
        row["query_id"]: {*brute_force.terms(row["query_text"])}
        for row in saved_queries
    }
    watched_categories = {"cs.LG", "q-bio.GN", "q-bio.BM", "cs.AI", "stat.ML"}
    rows = []
    for key, copies in group_rows(filter_valid(records(tables)), "id").items():
        earliest = min(copies, key=lambda row: (row["poll_id"], row["record_no"]))
        doc_terms = [
            {*brute_force.terms(f"{row['title']} {row['abstract']}")}
            for row in copies
            if watched_categories.intersection(row.get("arxiv_categories", ()))
        ]
        matched_ids = [
            qid
            for qid, terms in queries.items()
            if terms and any(map(terms.issubset, doc_terms))
        ]
        [row] = only(
            existing.get(key, [earliest]), "id", "source", "title", "collected_at"
        )
        row.update(
            is_new=key not in existing, poll_id=earliest["poll_id"], copies=len(copies)
        )
        rows.append({**row, "query_ids": sorted(matched_ids)})
    return rows

"""Small test cases with hand-computed results. All people, addresses and tokens are fictitious."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paperloom import schemas
from paperloom.operators import encoders
from paperloom.plans import collect, enrich, evaluate, maintain, publish, report, search
from paperloom.streaming import ingest
from tests.helpers import NOW, Tables, hours_ago, only, stopped_before_writing


@pytest.fixture
def result(spark, tmp_path, out):
    """Return a helper that runs a job on the given tables and collects columns as sorted tuples."""

    def run_job(job, columns, options=None, **tables):
        if tables:
            Tables.create(tmp_path / "data", **tables)
        df = job(spark, str(tmp_path / "data"), out, **(options or {}))
        df = df.selectExpr(*columns.split())
        return sorted(map(tuple, df.collect()), key=str)

    return run_job


def article(key, title="Title", **fields):
    return {
        "id": key,
        "source": "pubmed",
        "title": title,
        "collected_at": NOW,
        **fields,
    }


def vector(key, model="biobert"):
    return {"article_id": key, "embedding_model": model, "embedding": [1.0] * 768}


def make_interaction(user_id, key, **fields):
    return {"user_id": user_id, "article_id": key, "action_type": "read", **fields}


def messages(*payloads):
    return [
        {
            "message_id": message_id,
            "topic": "articles.raw",
            "msg_value": payload,
            "sent_at": NOW,
        }
        for message_id, payload in enumerate(payloads)
    ]


def make_article_json(key, **fields):
    return json.dumps({**article(key, **fields), "collected_at": "2025-01-01T00:00:00"})


def test_oversized_valid_message_fails_to_publish_but_is_read_by_other_jobs(result):
    oversized = messages(make_article_json("big", abstract="x" * 21_000_000))
    outcome = result(
        publish.publish_articles, "article_id outcome reason", topic_messages=oversized
    )
    assert outcome == [("big", "failed", "")]
    assert result(publish.delivery_stats, "failed skipped") == [(1, 0), (1, 0)]
    assert result(publish.conform_articles, "length(abstract)") == [(21_000_000,)]
    assert result(publish.audit_documents, "violation") == []
    assert result(publish.dedup_by_key, "id") == [("big",)]
    assert result(ingest.stream_unique_articles, "id") == [("big",)]


def test_publishes_only_strict_json_without_trailing_content(result):
    valid = make_article_json("a")
    invalid = [
        f'{valid},"end of the parsed text"] junk',
        f"{valid}]",
        valid.replace('"', "'"),
    ]
    invalid.append(make_article_json("a", citations_count=np.nan))
    outcomes = result(
        publish.publish_articles, "outcome", topic_messages=messages(valid, *invalid)
    )
    assert outcomes == [("sent",), *[("skipped",)] * len(invalid)]


def test_oversized_record_is_dropped_before_deduplication(result):
    def make_poll(poll_id, summary):
        body = f"<entry><id>x/abs/1</id><title>T</title><summary>{summary}</summary></entry>"
        return dict(
            poll_id=poll_id, source="arxiv", fetched_at=hours_ago(-poll_id), body=body
        )

    polls = [make_poll(1, "x" * 10_500_000), make_poll(2, "short")]
    assert result(collect.polls_to_silver, "poll_id copies", polls=polls) == [(2, 1)]


def test_constraint_violations(result):
    users = [
        {"id": user_id, "email": email, "nom": "N"}
        for user_id, email in ("1a", "2a", "3A")
    ]
    session = {"id": "s", "user_id": "1", "token": "t", "expires_at": NOW}
    actual = result(
        maintain.constraint_violations,
        "row_key violation",
        app_users=[*users, {"id": "4", "nom": "N" * 256}],
        login_sessions=[session, {**session, "token": "other"}, {**session, "id": "z"}],
        interactions=[
            make_interaction("1", "a", id="i", rating=5.5),
            make_interaction("1", "a", id="j", rating=5.0),
        ],
    )
    assert actual == [
        ("1", "unique:email"),
        ("2", "unique:email"),
        ("4", "max_length:nom"),
        ("4", "not_null:email"),
        ("i", "range:rating"),
        ("s", "unique:id"),
        ("s", "unique:id"),
        ("s", "unique:token"),
        ("z", "unique:token"),
    ]


def test_faceted_search(result):
    articles = [
        article("a", "Gene maps", authors=["X", "Y", "X"]),
        article("b", "maps", abstract="of a GENE", authors=["Y"]),
        article("c", "Gene", authors=["Z"]),
    ]
    actual = result(
        search.faceted_search,
        "facet facet_value rank articles total_hits",
        articles_raw=articles,
        search_queries=[{"query_id": 1, "query_text": "maps, gene"}],
    )
    assert actual == [
        ("authors", "X", 2, 1, 2),
        ("authors", "Y", 1, 2, 2),
        ("source", "pubmed", 1, 2, 2),
    ]


def test_browse_gold_by_domain_keyword_and_model(result):
    articles = [
        article("a", "Exons", keywords=["DNA "]),
        article("b", "exons", keywords=["dna"]),
        article("c", "Introns", keywords=["dna"]),
        article("no vector", "Exons", keywords=["dna"]),
    ]
    actual = result(
        search.browse_gold,
        "selection facet_value articles total_hits",
        {"keywords": ["introns"]},
        articles_raw=articles,
        article_vectors=[vector("a"), vector("b", "scibert"), vector("c")],
        domain_terms=[{"term": "dna", "domain": "genomics"}],
        search_queries=[{"query_id": 1, "query_text": "EXONS exons unknown"}],
    )
    selections = {
        "all": (
            {"biobert": 2, "exons": 2, "genomics": 3, "introns": 1, "scibert": 1},
            3,
        ),
        "domain_model": ({"biobert": 1, "genomics": 1, "introns": 1}, 1),
        "keyword": ({"biobert": 1, "exons": 2, "genomics": 2, "scibert": 1}, 2),
    }
    assert actual == [
        (name, facet_value, article_count, total_hits)
        for name, (counts, total_hits) in selections.items()
        for facet_value, article_count in counts.items()
    ]


def test_filter_articles(result):
    preprint = dict(
        journal="arXiv preprint", arxiv_categories=["cs.LG"], publication_date="2020"
    )
    topics = ["genomics"] * 2
    articles = [
        article(
            "both", keywords=topics, publication_date="2022", doi="d", citations_count=5
        ),
        article(
            "neither",
            keywords=topics,
            publication_date="2021-12",
            doi="",
            citations_count=9,
        ),
        article("embedded", **preprint),
        article("other model", **preprint),
    ]
    vectors = [vector("embedded"), vector("other model", "scibert")]
    tables = {"articles_raw": articles, "article_vectors": vectors}
    assert result(report.filter_articles, "filter_name id", **tables) == [
        ("cited", "both"),
        ("embedded_preprints", "embedded"),
        ("recent_topics", "both"),
    ]


def test_read_is_attributed_to_latest_recommendation_within_one_day(result):
    impressions = [
        ("old", ["c"], 30),
        ("first", ["a", "b"], 9),
        ("last", [None, "a"], 5),
    ]
    logs = [
        dict(
            id=name,
            algorithm=name,
            user_id="u",
            results_ids=ids,
            logged_at=hours_ago(age),
        )
        for name, ids, age in impressions
    ]
    actual = result(
        evaluate.recommendation_uptake,
        "algorithm list_position shown taken",
        recommendation_logs=logs,
        interactions=[
            make_interaction("u", key, event_time=hours_ago(1)) for key in "aabc"
        ],
    )
    assert actual == [
        ("first", 1, 1, 0),
        ("first", 2, 1, 1),
        ("last", 2, 1, 1),
        ("old", 1, 1, 0),
    ]


def test_import_articles_is_idempotent(spark, result, tmp_path, out):
    tables = Tables.create(tmp_path / "data", articles_raw=[article("manual_2")])
    texts = [
        " A  title \nfirst\nsecond",
        "Known",
        None,
        "\x00 \x00\nblank",
        "x" * 10_500_000,
    ]
    documents = {
        "doc_id": [1, 2, 3, 4, 5],
        "text": texts,
        "lang": ["fr", None, None, None, None],
    }
    pq.write_table(pa.table(documents), tables.folder / "documents.parquet")

    assert result(
        publish.import_articles, "id outcome reason left(title,9) abstract language"
    ) == [
        ("manual_1", "imported", "", "A title", "first second", "fr"),
        ("manual_2", "duplicate", "", "Known", "", "en"),
        ("manual_3", "skipped", "Champ manquant : 'title'", "", "", "en"),
        ("manual_4", "skipped", "Titre vide", " ", "blank", "en"),
        ("manual_5", "failed", "", "xxxxxxxxx", "", "en"),
    ]
    assert result(publish.import_articles, "outcome").count(("duplicate",)) == 2
    output_specs = (
        schemas.ARTICLES_RAW,
        schemas.PUBLISHED_ARTICLES,
        schemas.QUARANTINED_IMPORTS,
    )
    assert [len(tables.stored(spark, out, spec)) for spec in output_specs] == [2, 2, 3]
    reports = tables.stored(spark, out, schemas.DELIVERY_REPORTS)
    assert only(reports, "sent", "failed", "skipped") == [
        {"sent": 2, "failed": 1, "skipped": 2}
    ]


def test_embed_backlog_encodes_only_pending_articles(spark, result, tmp_path, out):
    def make_encoder_options(title):
        def mock_model(texts):
            assert texts == [f"{title} [SEP] "]
            return np.ones((1, 768))

        return {"encoder": encoders.model_encoder("made-up", lambda: mock_model)}

    articles = [article("a"), article("b", "B"), article("c", "?")]
    articles.append(article("d", processing_status="error"))
    tables = Tables.create(
        tmp_path / "data", articles_raw=articles, article_vectors=[vector("a")]
    )
    with stopped_before_writing(schemas.ARTICLE_CATALOG):
        result(enrich.embed_backlog, "action", make_encoder_options("B"))
    tables.land("articles_raw", [article("e", "E")])

    assert result(
        enrich.embed_backlog,
        "article_id action embedding_dims",
        make_encoder_options("E"),
    ) == [
        ("a", "kept", None),
        ("b", "kept", None),
        ("c", "skipped", None),
        ("d", "skipped", None),
        ("e", "embedded", 768),
    ]
    catalog_rows = tables.stored(spark, out, schemas.ARTICLE_CATALOG)
    assert sorted(row["id"] for row in catalog_rows if row["is_embedded"]) == [
        "a",
        "b",
        "e",
    ]
    assert len(tables.stored(spark, out, schemas.ARTICLE_VECTORS)) == 3

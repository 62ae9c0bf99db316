"""Tests for full-text, fuzzy and vector search, and for the article graph jobs."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paperloom import schemas
from paperloom.plans import enrich, search
from paperloom.sources.warehouse import Warehouse
from tests import brute_force
from tests.brute_force import best, assert_valid_neighbours
from tests.helpers import (
    Tables,
    assert_same_rows,
    assert_matches_sql,
    group_rows,
    read_latest_commit,
    collect_rows,
)

HIT_COLUMNS = ("query_id", "article_id", "similarity")


@pytest.mark.parametrize(
    "job",
    [
        search.weighted_text_search,
        search.enriched_text_search,
        search.watched_matches,
        search.newest_per_query,
        search.faceted_search,
        search.browse_gold,
        search.trigram_match,
        search.cosine_top_k,
        search.filtered_vector_search,
    ],
)
def test_matches_reference_sql(spark, data, job):
    assert_matches_sql(job, spark, data)


def test_build_text_index(spark, data):
    expected = brute_force.postings(data.rows("articles_raw"))
    assert_same_rows(collect_rows(search.build_text_index(spark, data.path)), expected)


def revised_articles(tables):
    messages = sorted(tables.shared("submitted"), key=lambda row: row["message_id"])
    rows = tables.rows("articles_raw") + [row for row in messages if not row["reason"]]
    return list({row["id"]: row for row in rows}.values())


def term_statistics(articles):
    return [
        {
            "field": field,
            "term": term,
            "articles": len(rows),
            "occurrences": sum(r["tf"] for r in rows),
        }
        for (field, term), rows in group_rows(
            brute_force.postings(articles), "field", "term"
        ).items()
    ]


def bm25_rows(articles, queries):
    return [
        {"query_id": query_id, "article_id": article_id, "rank": rank, "score": score}
        for query_id, scores in brute_force.bm25(articles, queries).items()
        for rank, (article_id, score) in enumerate(best(scores, 100), 1)
    ]


def test_incremental_index_update_matches_full_rebuild(spark, data):
    rows = collect_rows(search.update_text_index(spark, data.path))
    assert_same_rows(rows, term_statistics(revised_articles(data)))


def test_index_update_is_idempotent_and_search_uses_stored_index(spark, awkward, out):
    articles = revised_articles(awkward)
    search.update_text_index(spark, awkward.path, out)
    rerun_stats = collect_rows(search.update_text_index(spark, awkward.path, out))
    assert_same_rows(rerun_stats, term_statistics(articles))
    hits = collect_rows(search.bm25_search(spark, awkward.path, out))
    assert_same_rows(hits, bm25_rows(articles, awkward.rows("search_queries")))


def test_bm25_search(spark, data):
    expected = bm25_rows(data.rows("articles_raw"), data.rows("search_queries"))
    assert_same_rows(collect_rows(search.bm25_search(spark, data.path)), expected)


def test_hybrid_search(spark, data):
    def rank_articles(scores):
        return {
            article_id: rank
            for rank, (article_id, _) in enumerate(best(scores, 100), 1)
        }

    articles = data.rows("articles_raw")
    cosines = brute_force.query_cosines(data)
    archived_ids = {row["id"] for row in articles}
    expected = []
    for query_id, scores in brute_force.bm25(
        articles, data.rows("search_queries")
    ).items():
        text_ranks = rank_articles(scores)
        vector_ranks = rank_articles(
            {
                key: cosine
                for key, cosine in cosines.get(query_id, {}).items()
                if key in archived_ids
            }
        )
        rrf_scores = Counter()
        for article_id, rank in [*text_ranks.items(), *vector_ranks.items()]:
            rrf_scores[article_id] += 1 / (60 + rank)
        expected += [
            {
                "query_id": query_id,
                "article_id": article_id,
                "rank": rank,
                "score": score,
                "text_rank": text_ranks.get(article_id),
                "vector_rank": vector_ranks.get(article_id),
            }
            for rank, (article_id, score) in enumerate(best(rrf_scores, 10), 1)
        ]
    assert_same_rows(collect_rows(search.hybrid_search(spark, data.path)), expected)


def test_match_preprints(spark, data):
    title_trigrams = {
        source: {row["id"]: brute_force.trigrams(row["title"]) for row in rows}
        for source, rows in group_rows(data.rows("articles_raw"), "source").items()
    }
    expected = {
        (preprint_id, article_id): similarity
        for preprint_id, left in title_trigrams.get("arxiv", {}).items()
        for article_id, right in title_trigrams.get("pubmed", {}).items()
        if left and (similarity := len(left & right) / len(left | right)) >= 0.7
    }
    rows = search.match_preprints(spark, data.path).collect()
    actual = {(row.preprint_id, row.article_id): row.similarity for row in rows}

    assert len(actual) == len(rows) >= 0.95 * len(expected)
    assert actual.items() <= expected.items()
    assert all(
        pair in actual for pair, similarity in expected.items() if similarity == 1
    )


def test_approximate_search_builds_index_once(spark, data, out):
    first, second = (
        collect_rows(search.approximate_top_k(spark, data.path, out)) for _ in range(2)
    )
    assert_valid_neighbours(
        first, ("query_id", "article_id", "similarity"), brute_force.query_cosines(data)
    )
    assert_same_rows(second, first)
    assert (
        not Warehouse(spark, data.path, out)
        .table(schemas.VECTOR_INDEX)
        .superseded_paths()
    )


def test_text_index_includes_late_arriving_articles(spark, awkward, tmp_path, out):
    articles = awkward.rows("articles_raw")
    queries = awkward.rows("search_queries")
    messages = awkward.rows("topic_messages")
    tables = Tables.create(
        tmp_path / "data",
        articles_raw=articles[:40],
        search_queries=queries,
        topic_messages=messages,
    )
    search.build_text_index(spark, tables.path, out)
    tables.land("articles_raw", articles[40:80])
    hits = collect_rows(search.bm25_search(spark, tables.path, out))
    assert_same_rows(hits, bm25_rows(articles[:80], queries))
    tables.land("articles_raw", articles[80:])
    updated_stats = collect_rows(search.update_text_index(spark, tables.path, out))
    assert_same_rows(updated_stats, term_statistics(revised_articles(awkward)))


def test_vector_index_reflects_new_updated_and_nulled_embeddings(
    spark, awkward, cluster_like, tmp_path, out
):
    def compute_recall():
        rows = search.vector_index_recall(spark, tables.path, out).collect()
        return sum(row.found_hits for row in rows) / sum(row.exact_hits for row in rows)

    vectors = awkward.rows("article_vectors")
    queries = awkward.rows("search_queries")
    tables = Tables.create(
        tmp_path / "data", article_vectors=vectors[:30], search_queries=queries
    )
    assert compute_recall() == 1
    tables.land("article_vectors", vectors[30:])
    assert compute_recall() >= 0.9

    vector_table = Warehouse(spark, tables.path, out).table(schemas.ARTICLE_VECTORS)
    update_expr = "if(hash(article_id) % 2 = 0, NULL, transform(embedding, x -> -x))"
    subset_df = vector_table.read().filter("hash(article_id) < 0")
    vector_table.merge(subset_df.withColumn("embedding", F.expr(update_expr)))
    vectors = collect_rows(vector_table.read())
    snapshot = Tables.create(
        tmp_path / "now", article_vectors=vectors, search_queries=queries
    )
    hits = collect_rows(search.approximate_top_k(spark, tables.path, out))
    assert_valid_neighbours(hits, HIT_COLUMNS, brute_force.query_cosines(snapshot))


def test_update_vector_index(spark, data, tmp_path):
    vectors = data.rows("article_vectors")
    queries = data.rows("search_queries")
    old_vectors = [
        row
        for row in vectors
        if not row["computed_at"] or row["computed_at"].year < 2025
    ]
    initial_tables = Tables.create(
        tmp_path, article_vectors=old_vectors, search_queries=queries
    )
    loads = group_rows(
        collect_rows(search.update_vector_index(spark, data.path)), "load_name"
    )

    models = {row["query_id"]: row["embedding_model"] for row in queries}
    initial_index = None
    for load_name, tables in (("initial", initial_tables), ("update", data)):
        rows = loads.get(load_name, [])
        current_index = brute_force.vectors_by_model(tables)
        initial_index = current_index if initial_index is None else initial_index
        assert_valid_neighbours(rows, HIT_COLUMNS, brute_force.query_cosines(tables))
        for row in rows:
            model = models[row["query_id"]]
            assert row["indexed"] == len(current_index[model])
            assert row["is_new"] == (
                row["article_id"] not in initial_index.get(model, {})
            )


def test_update_vector_index_is_idempotent(spark, sample, out):
    first, second = (
        collect_rows(search.update_vector_index(spark, sample.path, out))
        for _ in range(2)
    )
    assert not any(row["is_new"] for row in group_rows(second, "load_name")["initial"])
    assert_same_rows(second, first)
    assert read_latest_commit(out, schemas.VECTOR_INDEX) == []


def test_personalised_search(spark, data):
    gold = {row["id"]: row for row in data.expected(enrich.gold_articles)}
    corpus = [row for row in data.shared("clean_articles") if row["id"] in gold]
    requests = data.rows("recommendation_logs")
    queries = [
        {"query_id": text, "query_text": text}
        for text in group_rows(requests, "query_text")
    ]
    hits = {
        text: best(scores, 100)
        for text, scores in brute_force.bm25(corpus, queries).items()
    }
    profiles = {
        row["user_id"]: row["profile_vector"] for row in data.shared("profiles")
    }
    user_cosines = brute_force.cosine_similarities(
        {user_id: vector for user_id, vector in profiles.items() if any(vector)},
        {
            key: row["embedding"]
            for key, row in gold.items()
            if row["embedding_model"] == "biobert"
        },
    )
    expected = []
    for request in requests:
        candidates, cosines = hits[request["query_text"]], user_cosines.get(
            request["user_id"], {}
        )
        max_score = max(dict(candidates).values(), default=None)
        parts = {
            key: (score / max_score, cosines.get(key, 0.0)) for key, score in candidates
        }
        for rank, (key, score) in enumerate(
            best({k: sum(p) / 2 for k, p in parts.items()}, 10), 1
        ):
            row = {
                "request_id": request["id"],
                "article_id": key,
                "rank": rank,
                "score": score,
            }
            expected.append(
                {**row, "text_part": parts[key][0], "profile_part": parts[key][1]}
            )
    assert_same_rows(
        collect_rows(search.personalised_search(spark, data.path)), expected
    )


def test_related_articles(spark, data):
    actual = group_rows(
        collect_rows(search.related_articles(spark, data.path)), "embedding_model"
    )
    for model, vectors in brute_force.vectors_by_model(data).items():
        expected = brute_force.exclude_self_matches(
            brute_force.cosine_similarities(vectors, vectors)
        )
        assert_valid_neighbours(
            actual.pop(model, []),
            ("article_id", "neighbour_id", "similarity"),
            expected,
        )
    assert not actual


def test_citation_rank(spark, data):
    articles = data.rows("articles_raw")
    node_index = {row["id"]: i for i, row in enumerate(articles)}
    n = len(node_index)
    adjacency = np.zeros((n, n))
    for row in articles:
        for cited_id in set(row["reference_ids"] or []) & node_index.keys() - {
            row["id"]
        }:
            adjacency[node_index[row["id"]], node_index[cited_id]] = 1
    transitions = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    transitions /= transitions.sum(axis=1, keepdims=True)
    exact_pagerank = np.linalg.solve(
        np.eye(n) - 0.85 * transitions.T, np.full(n, 0.15) / n
    )
    rows = search.citation_rank(spark, data.path).collect()

    assert sorted(row.article_id for row in rows) == sorted(node_index)
    assert sum(row.influence for row in rows) == pytest.approx(exact_pagerank.sum())
    for row in rows:
        idx = node_index[row.article_id]
        assert (row.cites, row.cited_by) == (
            adjacency[idx].sum(),
            adjacency[:, idx].sum(),
        )
        assert row.influence == pytest.approx(exact_pagerank[idx], rel=1e-3)


def test_link_article_records(spark, data):
    components = []
    for row in data.rows("articles_raw"):
        identifiers = {
            "pmid": row["pmid"],
            "arxiv": re.sub(r"_v\d+\Z", "", row["arxiv_id"] or ""),
        }
        keys, members = {item for item in identifiers.items() if item[1]}, [row]
        for linked in [component for component in components if component[0] & keys]:
            components.remove(linked)
            keys, members = keys | linked[0], members + linked[1]
        components.append((keys, members))

    def recency_key(row):
        return -row["collected_at"].timestamp() if row["collected_at"] else np.inf, row[
            "id"
        ]

    expected = [
        {
            "article_id": row["id"],
            "work_id": work_id,
            "records": len(members),
            "newest_id": newest_id,
        }
        for _, members in components
        for work_id, newest_id in [
            (min(row["id"] for row in members), min(members, key=recency_key)["id"])
        ]
        for row in members
    ]
    assert_same_rows(
        collect_rows(search.link_article_records(spark, data.path)), expected
    )

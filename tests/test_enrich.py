"""Tests for the silver and gold layers, the catalog, and text and vector enrichment."""

from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest

from paperloom import schemas
from paperloom.plans import enrich
from tests import brute_force
from tests.helpers import (
    Tables,
    assert_same_rows,
    assert_matches_sql,
    group_rows,
    hours_ago,
    only,
    collect_rows,
    stopped_before_writing,
)


@pytest.mark.parametrize(
    "job",
    [
        enrich.pending_articles,
        enrich.gold_articles,
        enrich.advance_articles,
        enrich.enriched_articles,
        enrich.article_catalog,
        enrich.upsert_catalog,
        enrich.extract_keywords,
        enrich.assign_domain,
    ],
)
def test_matches_reference_sql(spark, data, job):
    assert_matches_sql(job, spark, data)


def test_every_article_is_in_silver_or_in_quarantine(spark, data, out):
    rows = collect_rows(enrich.silver_articles(spark, data.path, out))
    assert all(row.pop("spark_job_id") and row.pop("processed_at") for row in rows)
    expected = [
        {
            **{name: row[name] for name in ("id", "source", "publication_date")},
            "title_clean": row["title"],
            "abstract_clean": row["abstract"],
            "text_combined": f"{row['title']} [SEP] {row['abstract']}",
        }
        for row in data.shared("clean_articles")
    ]
    assert_same_rows(rows, expected)
    quarantined = data.stored(spark, out, schemas.QUARANTINED_ARTICLES)
    assert_same_rows(
        only(rows + quarantined, "id"), only(data.rows("articles_raw"), "id")
    )


def test_gold_records_vector_quarantine_reasons(spark, awkward, out):
    enrich.gold_articles(spark, awkward.path, out)
    reason_counts = Counter(
        row["reason"] for row in awkward.stored(spark, out, schemas.QUARANTINED_VECTORS)
    )
    assert reason_counts.pop("no_article") > 0
    assert reason_counts == {
        "no_vector": 1,
        "wrong_size": 2,
        "all_zero": 1,
        "not_finite": 4,
    }


def test_advance_articles_resumes_and_is_idempotent(spark, awkward, out):
    with stopped_before_writing(schemas.ARTICLES_RAW):
        enrich.advance_articles(spark, awkward.path, out)
    resumed_rows = assert_matches_sql(enrich.advance_articles, spark, awkward, out)
    rerun_rows = collect_rows(enrich.advance_articles(spark, awkward.path, out))

    assert all(row["old_status"] == row["new_status"] for row in rerun_rows)
    assert_same_rows(
        only(rerun_rows, "id", "new_status"), only(resumed_rows, "id", "new_status")
    )
    by_status = group_rows([row for row in resumed_rows if row["picked"]], "new_status")
    silver, gold = (
        awkward.stored(spark, out, s)
        for s in (schemas.ARTICLES_SILVER, schemas.ARTICLES_GOLD)
    )
    assert_same_rows(
        only(silver, "id"), only(by_status["silver"] + by_status["gold"], "id")
    )
    assert_same_rows(only(gold, "id"), only(by_status["gold"], "id"))


def test_upsert_catalog_is_idempotent(spark, awkward, out):
    enrich.upsert_catalog(spark, awkward.path, out)
    before = awkward.stored(spark, out, schemas.ARTICLE_CATALOG)
    enrich.upsert_catalog(spark, awkward.path, out)
    assert_same_rows(awkward.stored(spark, out, schemas.ARTICLE_CATALOG), before)


def main_category(article):
    return (article["arxiv_categories"] or [None])[0]


def test_embeddings_group_articles_by_category(spark, data):
    articles = {
        row["id"]: row
        for row in data.rows("articles_raw")
        if brute_force.terms(row["title"]) or brute_force.terms(row["abstract"])
    }
    rows = collect_rows(enrich.embed_articles(spark, data.path))

    assert sorted(row["article_id"] for row in rows) == sorted(articles)
    assert len(group_rows(rows, "embedding_model")) <= 1
    for row in rows:
        assert (row["embedding_model"][:4], row["embedding_dims"]) == ("lsa-", 768)
        assert np.linalg.norm(row["embedding"]) == pytest.approx(1, abs=1e-6)
    labels = {
        key: label for key, row in articles.items() if (label := main_category(row))
    }
    labelled = {
        row["article_id"]: row["embedding"]
        for row in rows
        if row["article_id"] in labels
    }
    scores = brute_force.exclude_self_matches(
        brute_force.cosine_similarities(labelled, labelled)
    )
    match_count = sum(
        labels[max(row, key=row.get)] == labels[key] for key, row in scores.items()
    )
    # In smaller datasets, many articles have no possible neighbour in the same category.
    if len(labels) >= 100:
        assert match_count >= len(labels) / 2


def test_embeddings_are_deterministic_and_ignore_case_and_whitespace(
    spark, tmp_path, out
):
    titles = ["Große  Genome", " GROSSE\tgenome\n", "Other words", "x"]
    articles = [{"id": str(i), "title": title} for i, title in enumerate(titles)]
    tables = Tables.create(tmp_path / "data", articles_raw=articles)
    first_run, second_run = (
        [
            row["embedding"]
            for row in collect_rows(
                enrich.embed_articles(spark, tables.path, out).orderBy(1)
            )
        ]
        for _ in range(2)
    )
    assert first_run == second_run
    assert first_run[0] == first_run[1] != first_run[2]
    assert len(tables.stored(spark, out, schemas.ARTICLE_VECTORS)) == len(titles)


def test_classifier_beats_majority_class_baseline(spark, data):
    cutoff = datetime(2025, 3, 1, tzinfo=UTC)
    articles = data.rows("articles_raw")
    train_labels = {
        row["id"]: main_category(row)
        for row in articles
        if main_category(row) is not None and (row["collected_at"] or cutoff) < cutoff
    }
    rows = collect_rows(enrich.classify_subject(spark, data.path))

    test_articles = [row for row in articles if row["id"] not in train_labels]
    expected = [
        {"article_id": row["id"], "label": main_category(row)} for row in test_articles
    ]
    assert_same_rows(only(rows, "article_id", "label"), expected)
    assert {row["predicted_label"] for row in rows} <= set(train_labels.values())
    assert all(0 <= row["confidence"] <= 1 for row in rows)
    labelled = [row for row in rows if row["label"] is not None]
    if len(train_labels) >= 80:
        [(majority_label, _)] = Counter(train_labels.values()).most_common(1)
        baseline = np.mean([row["label"] == majority_label for row in labelled])
        assert (
            np.mean([row["label"] == row["predicted_label"] for row in labelled])
            >= baseline + 0.2
        )


@pytest.mark.parametrize(
    ("categories", "answer"), [([], (None, None)), (["cs.LG"], ("cs.LG", 1.0))]
)
def test_classifier_handles_fewer_than_two_classes(spark, tmp_path, categories, answer):
    old_article = {
        "id": "old",
        "arxiv_categories": categories,
        "collected_at": hours_ago(9000),
    }
    tables = Tables.create(tmp_path, articles_raw=[old_article, {"id": "new"}])
    predictions_df = enrich.classify_subject(spark, tables.path).filter(
        "article_id = 'new'"
    )
    assert predictions_df.select("predicted_label", "confidence").collect() == [answer]


def test_cluster_assignments_converge_to_nearest_centroid(spark, data):
    vectors = brute_force.vectors_by_model(data).get("biobert", {})
    unit_vectors = {
        key: vector / np.linalg.norm(vector) for key, vector in vectors.items()
    }
    rows = collect_rows(enrich.cluster_articles(spark, data.path))

    assert sorted(row["article_id"] for row in rows) == sorted(unit_vectors)
    clusters = group_rows(rows, "cluster_id")
    assert clusters.keys() <= set(range(10))
    centroids = {
        cluster_id: np.mean(
            [unit_vectors[row["article_id"]] for row in members], axis=0
        )
        for cluster_id, members in clusters.items()
    }
    converged_count = 0
    for row in rows:
        distances = {
            i: np.linalg.norm(unit_vectors[row["article_id"]] - centroid)
            for i, centroid in centroids.items()
        }
        assert row["distance"] == pytest.approx(distances[row["cluster_id"]], abs=1e-9)
        assert row["cluster_size"] == len(clusters[row["cluster_id"]])
        converged_count += (
            distances[row["cluster_id"]] <= min(distances.values()) + 1e-12
        )
    assert converged_count >= 0.98 * len(rows)


def test_clustering_recovers_synthetic_clusters_deterministically(spark, tmp_path):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(10, 768))
    true_labels = [
        label
        for label, size in enumerate([150, 60, 30, 20, 10, 8, 6, 5, 4, 4])
        for _ in range(size)
    ]
    vectors = [
        {
            "article_id": f"{label}-{i}",
            "embedding_model": "biobert",
            "embedding": (centroids[label] + 0.2 * rng.normal(size=768)).tolist(),
        }
        for i, label in enumerate(true_labels)
    ]
    tables = Tables.create(tmp_path, article_vectors=vectors)
    first_run, second_run = (
        collect_rows(enrich.cluster_articles(spark, tables.path)) for _ in range(2)
    )

    assert_same_rows(first_run, second_run)
    assignments = {(row["article_id"][0], row["cluster_id"]) for row in first_run}
    assert len(assignments) == len({cluster_id for _, cluster_id in assignments}) == 10

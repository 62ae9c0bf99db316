"""Tests for the LSA text encoder, checked against a dense decomposition, and semantic search."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paperloom import schemas
from paperloom.operators import latent_semantics
from paperloom.plans import enrich
from paperloom.sources.warehouse import Warehouse
from tests import brute_force
from tests.helpers import Tables


def test_topics_match_top_singular_vectors_regardless_of_partitioning(spark, sample):
    articles_df = Warehouse(spark, sample.path).read(schemas.ARTICLES_RAW)
    term_space = latent_semantics.learn_term_space(articles_df)
    shuffled_df = spark.createDataFrame(
        articles_df.select("title", "abstract").toArrow()
    ).repartition(3)
    assert latent_semantics.learn_term_space(shuffled_df).name == term_space.name

    hashes_df = articles_df.select(
        latent_semantics._term_hashes(F.col("title"), F.col("abstract"))
    )
    rows, columns, values = term_space.entries(hashes_df.toArrow()[0].combine_chunks())[
        1
    ]
    matrix = np.zeros((rows.max() + 1, len(term_space.terms)))
    matrix[rows, columns] = values
    singular_values = np.sqrt(np.linalg.eigvalsh(matrix @ matrix.T)[::-1][:8])
    topics = term_space.loadings[:, :8] / np.linalg.norm(
        term_space.loadings[:, :8], axis=0
    )
    assert topics.T @ topics == pytest.approx(np.eye(8), abs=1e-4)
    assert np.linalg.norm(matrix @ topics, axis=0) == pytest.approx(
        singular_values, rel=0.03
    )


def test_embed_backlog_reuses_model_from_previous_runs(spark, tmp_path, out):
    def collect_embeddings(job, **options):
        rows = job(spark, tables.path, out, **options).dropna().collect()
        return {row.article_id: (row.embedding_model, row.embedding) for row in rows}

    initial_articles = [
        {"id": "a", "title": "Gene maps"},
        {"id": "b", "title": "Gene editing"},
    ]
    tables = Tables.create(tmp_path / "data", articles_raw=initial_articles)
    before = collect_embeddings(enrich.embed_backlog)
    tables.land(
        "articles_raw",
        [{"id": "c", "title": "GENE  maps"}, {"id": "d", "title": "new"}],
    )
    after = collect_embeddings(enrich.embed_backlog)
    assert (
        after.keys() == {"c", "d"} and after["c"] == before["a"] and any(after["d"][1])
    )
    assert (
        collect_embeddings(enrich.embed_articles, relearn=True)["a"][0]
        != before["a"][0]
    )


def query_domains(tables, domains) -> dict:
    doc_terms = {
        row["id"]: {
            *brute_force.terms(row["title"]),
            *brute_force.terms(row["abstract"]),
        }
        for row in tables.rows("articles_raw")
        if domains[row["id"]] is not None
    }
    domain_by_query = {}
    for query in tables.rows("search_queries"):
        terms = set(brute_force.terms(query["query_text"]))
        votes = Counter(
            domains[key] for key in doc_terms if terms and terms <= doc_terms[key]
        )
        domain_by_query[query["query_id"]] = min(
            votes, key=lambda d: (-votes[d], d), default=None
        )
    return domain_by_query

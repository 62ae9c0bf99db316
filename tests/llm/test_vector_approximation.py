"""Test top-k search against brute-force inner product search."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from paperloom.llm import jobs, vector_approximation
from paperloom.llm.vector_approximation import build_approximation_file, search
from tests.helpers import assert_same_rows, collect_rows


def found(spark, vectors, queries, k):
    vectors_df = spark.createDataFrame(vectors, "vec_id long, vector array<double>")
    queries_df = spark.createDataFrame(queries, "query_id long, vector array<double>")
    va_file = build_approximation_file(vectors_df.selectExpr("*", "'clash' AS block"))
    return sorted(
        search(va_file, queries_df.selectExpr("*", "'clash' AS score"), k).collect()
    )


def brute_force_knn(vectors, queries, k):
    rows = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(rows)


def test_job_matches_sql_on_sample_embeddings(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample.path}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = pa.table(connection.sql(jobs.TOP_INNER_PRODUCTS_SQL)).to_pylist()
    assert expected
    assert_same_rows(collect_rows(jobs.exact_top_k(spark, sample.path)), expected)


@pytest.mark.parametrize("k", [1, 20])
def test_handles_ties_and_duplicates_across_blocks(spark, cluster_like, monkeypatch, k):
    monkeypatch.setattr(vector_approximation, "BLOCK_VECTORS", 70)
    monkeypatch.setattr(vector_approximation, "GROUP_QUERIES", 15)
    monkeypatch.setattr(vector_approximation, "STRIPE_BLOCKS", 4)
    rng = np.random.default_rng(k)
    matrix = rng.integers(-3, 4, (600, 7)) * rng.integers(1, 30, (600, 1)) * 1.0
    matrix[::3], matrix[7] = matrix[1], 0
    vectors = list(enumerate(matrix.tolist()))
    assert found(spark, vectors, vectors[::7], k) == brute_force_knn(
        vectors, vectors[::7], k
    )


def test_search_prunes_most_blocks_and_vectors(spark, monkeypatch):
    original_read_exact = vector_approximation._read_exact
    block_visits = []
    read_counts = []

    def read_exact_spy(va_file, queries_df, candidates_df, k):
        block_rows = va_file.blocks.toArrow().to_struct_array()
        blocks = {
            row["block"].as_py(): vector_approximation._Block(row) for row in block_rows
        }
        block_visits.extend(candidates_df.join(queries_df, "query").collect())
        for row in block_visits:
            _, upper = blocks[row.block].bounds(
                np.array([row.query_id]), np.array([row.vector])
            )
            read_counts.append(
                (upper >= row.sure).sum() + vector_approximation._READ_BATCH_SIZE
            )
        return original_read_exact(va_file, queries_df, candidates_df, k)

    monkeypatch.setattr(vector_approximation, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(vector_approximation, "_read_exact", read_exact_spy)
    matrix = np.random.default_rng(0).normal(0, 900, (8_000, 32)).round()
    vectors = list(enumerate(matrix.tolist()))
    assert found(spark, vectors, vectors[:20], 5) == brute_force_knn(
        vectors, vectors[:20], 5
    )
    assert len(block_visits) < 0.15 * 20 * 80 and sum(read_counts) < 0.03 * 20 * 8_000


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, []), (4, [-1.0, 1e12, 5.0])]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    rows = valid_rows + valid_rows[:1] + invalid_rows
    assert found(spark, rows, rows, 5) == brute_force_knn(valid_rows, valid_rows, 5)


@pytest.mark.parametrize(("vectors", "queries"), [(0, 0), (0, 1), (1, 1)])
def test_returns_no_rows_without_candidates(spark, vectors, queries):
    assert found(spark, [(1, [1.0])] * vectors, [(1, [1.0])] * queries, 5) == []

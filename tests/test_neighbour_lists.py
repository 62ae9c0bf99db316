"""Tests for incremental neighbour list updates after vector inserts, updates and deletes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paperloom import schemas
from paperloom.plans import search
from paperloom.sources.warehouse import Warehouse
from tests import brute_force
from tests.helpers import Tables, collect_rows

COLUMNS = ("article_id", "neighbour_id", "similarity")


def generate_vectors(seed: int, ids: list[str]) -> dict[str, list[float]]:
    matrix = np.zeros((len(ids), 768), np.float32)
    matrix[:, :8] = np.random.default_rng(seed).normal(size=(len(ids), 8))
    return dict(zip(ids, matrix.tolist()))


def to_vector_rows(vectors: dict) -> list[dict]:
    return [
        {"article_id": article_id, "embedding_model": "biobert", "embedding": vector}
        for article_id, vector in vectors.items()
    ]


def check_neighbour_lists(
    spark, tables: Tables, out: str, vectors: dict
) -> tuple[set, set]:
    """Validate neighbours against a brute-force search and return the actual and expected pairs."""
    rows = collect_rows(search.related_articles(spark, tables.path, out))
    scores = brute_force.exclude_self_matches(
        brute_force.cosine_similarities(vectors, vectors)
    )
    brute_force.assert_valid_neighbours(rows, COLUMNS, scores, recall=0.98)
    expected_pairs = {
        (key, neighbour_id)
        for key in scores
        for neighbour_id, _ in brute_force.best(scores[key], 10)
    }
    return {(row["article_id"], row["neighbour_id"]) for row in rows}, expected_pairs


def test_short_lists_grow_and_single_article_has_no_neighbours(spark, tmp_path, out):
    initial = generate_vectors(0, ["a", "b", "c"])
    added = generate_vectors(1, [f"m{n}" for n in range(30)])
    tables = Tables.create(tmp_path / "data", article_vectors=to_vector_rows(initial))
    check_neighbour_lists(spark, tables, out, initial)
    tables.land("article_vectors", to_vector_rows(added))
    check_neighbour_lists(spark, tables, out, initial | added)

    # A model's only vector has no neighbours and is not a candidate for any other vector.
    tables.land(
        "article_vectors",
        [{**to_vector_rows(initial)[0], "embedding_model": "scibert"}],
    )
    check_neighbour_lists(spark, tables, out, initial | added)
    table = Warehouse(spark, tables.path, out).table(schemas.ARTICLE_VECTORS)
    table.replace(table.read().filter(F.col("article_id") == "a"))
    assert search.related_articles(spark, tables.path, out).collect() == []

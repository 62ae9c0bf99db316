"""Exact nearest-neighbour search.

Queries and items are tables of points, ``(model, id, vector)``. Points are only compared within
the same model. Each task scores by matrix multiplication and emits only each query's top matches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.functions.matrices import (
    TIE_MARGIN,
    SimilarityFn,
    top_k_indices,
    cosine,
    inner_product,
    to_matrix,
    update_top_scores,
)
from paperloom.functions.vectors import is_valid_vector
from paperloom.operators.partitioning import (
    TILE_KEYS,
    cogroup_by_keys,
    collect_if_small,
    tile,
)
from paperloom.operators.ranking import with_row_number, top_k, top_scores
from paperloom.sources.scratch import materialize

# Maximum number of queries to broadcast (12 MB at 768 dimensions).
MAX_BROADCAST_QUERIES = 4_096
# Maximum number of queries and items that one task compares at a time (about 150 MB in total).
TILE_SHAPE = (8_192, 8_192)
_QUERIES_PER_BATCH = 128


def usable_points(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Convert rows with a valid vector and a non-null ``embedding_model`` to points."""
    valid_rows = df.filter(
        F.col("embedding_model").isNotNull() & is_valid_vector(F.col(vector_col))
    )
    return valid_rows.select(
        F.col("embedding_model").alias("model"),
        F.col(id_col).alias("id"),
        F.col(vector_col).alias("vector"),
    )


def article_points(vectors: DataFrame, *models: str) -> DataFrame:
    """Return valid article vectors as points, filtered to ``models`` if any are given."""
    filtered = (
        vectors.filter(F.col("embedding_model").isin(*models)) if models else vectors
    )
    return usable_points(filtered, "article_id", "embedding")


def query_points(queries: DataFrame) -> DataFrame:
    return usable_points(queries, "query_id", "query_vector")


def split_by_model(table: pa.Table) -> dict[str, pa.Table]:
    models = table["model"]
    return {
        model.as_py(): table.filter(pc.equal(models, model))
        for model in models.unique()
    }


def _top_scoring_pairs(
    queries: pa.Table,
    items: pa.Table,
    similarity_fn: SimilarityFn,
    best_scores: np.ndarray | None = None,
) -> pa.Table:
    """Return each query's top ``depth`` items, breaking ties by ascending id.

    Both tables must be non-empty. ``best_scores`` holds each query's top scores from earlier
    batches and is updated in place. Items that score below them are dropped.
    """
    id_order = pc.sort_indices(items["id"]).to_numpy()
    item_matrix = to_matrix(items["vector"])[id_order].astype(np.float64, copy=False)
    item_ids, results = items["id"].take(id_order), []
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch_slice = slice(start, start + _QUERIES_PER_BATCH)
        batch = queries[batch_slice]
        scores = similarity_fn(
            to_matrix(batch["vector"]).astype(np.float64, copy=False), item_matrix
        )
        depths = batch["depth"].to_numpy()
        if best_scores is not None:
            best_scores[batch_slice], candidate_counts = update_top_scores(
                best_scores[batch_slice], scores
            )
            depths = np.minimum(depths, candidate_counts)
        rows, columns = top_k_indices(scores, depths)
        pairs = {
            "model": batch["model"].take(rows),
            "query_id": batch["id"].take(rows),
            "item_id": item_ids.take(columns),
            "score": scores[rows, columns],
        }
        results.append(pa.table(pairs))
    return pa.concat_tables(results)


def _pair_schema(queries: DataFrame, items: DataFrame) -> str:
    query_type, item_type = (dict(points.dtypes)["id"] for points in (queries, items))
    return f"model string, query_id {query_type}, item_id {item_type}, score double"


def rank_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` pairs per query as ``(model, query_id, item_id, rank, score)``."""
    return top_scores(pairs, ["model", "query_id"], "item_id", k)


def assign_single_cell(points: DataFrame) -> DataFrame:
    return points.withColumn("cell", F.lit(0).cast("bigint"))


def score_within_cells(
    queries: DataFrame, items: DataFrame, similarity_fn: SimilarityFn
) -> DataFrame:
    """Return scored pairs that include each query's top ``depth`` items in its model and ``cell``.

    Cells are split into tiles, so a skewed cell produces more tasks rather than a larger task.
    """
    keys = ["model", "cell"]
    query_rows = queries.select(*keys, "id", "vector", "depth")
    tiles = tile(
        query_rows, items.select(*keys, "id", "vector"), keys, ("id", "id"), TILE_SHAPE
    )

    def score_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
        if len(tile_queries) and len(tile_items):
            return _top_scoring_pairs(tile_queries, tile_items, similarity_fn)
        return pa.table({})

    return cogroup_by_keys(*tiles, [*keys, *TILE_KEYS]).applyInArrow(
        score_tile, _pair_schema(queries, items)
    )


def exact_neighbours(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` nearest items by cosine similarity; see ``rank_pairs``.

    A small query set is broadcast, so items are scored during the scan without a shuffle. Larger
    query sets are cogrouped with the items in tiles.
    """
    queries = queries.select("model", "id", "vector", F.lit(k).alias("depth"))
    local_queries = collect_if_small(queries, MAX_BROADCAST_QUERIES)
    if local_queries is None:
        return rank_pairs(
            score_within_cells(
                assign_single_cell(queries), assign_single_cell(items), cosine
            ),
            k,
        )
    broadcast_queries = items.sparkSession.sparkContext.broadcast(
        split_by_model(local_queries)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries_by_model = broadcast_queries.value
        best_scores = {
            model: np.full((len(group), k), -np.inf)
            for model, group in queries_by_model.items()
        }
        for batch in batches:
            for model, model_items in split_by_model(pa.table(batch)).items():
                if model in queries_by_model:
                    pairs = _top_scoring_pairs(
                        queries_by_model[model], model_items, cosine, best_scores[model]
                    )
                    yield from pairs.to_batches()

    item_rows = items.select("model", "id", "vector")
    return rank_pairs(
        item_rows.mapInArrow(score_batches, _pair_schema(queries, items)), k
    )


def limit_duplicate_vectors(items: DataFrame, depth: int) -> DataFrame:
    """Keep the ``depth`` rows with the smallest ids in each group of duplicate vectors.

    The remaining duplicates cannot appear in a top-``depth`` ranking.
    """
    hashed = items.withColumns(
        {"_long": F.xxhash64("vector"), "_short": F.hash("vector")}
    )
    return top_k(hashed, ["model", "_long", "_short"], ["id"], depth).select(
        *items.columns
    )


def top_inner_products(
    queries: DataFrame, items: DataFrame, similarity_fn: SimilarityFn = inner_product
) -> DataFrame:
    """Return scored pairs that include each query's top ``depth`` items by inner product.

    Expects a single model. Items are bucketed by descending norm, with bucket sizes doubling. The
    first bucket sets a score threshold for each query, and the Cauchy-Schwarz bound prunes buckets
    whose norms are too small to reach it (Teflioudi, Gemulla and Mykytiuk, 2015).
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    max_depth = queries.agg(F.max("depth")).first()[0] or 1
    candidates = limit_duplicate_vectors(items, max_depth).withColumn("length", norm)
    bucket = F.ceil(F.log2(F.ceil(F.col("position") / TILE_SHAPE[1])))
    bucketed_items = materialize(
        with_row_number(candidates, ["model"], [F.desc("length"), "id"]).withColumn(
            "cell", bucket
        )
    )
    initial_pairs = score_within_cells(
        assign_single_cell(queries), bucketed_items, similarity_fn
    )
    remaining_buckets = (
        bucketed_items.filter(F.col("cell") > 0)
        .groupBy("cell")
        .agg(F.max("length"))
        .collect()
    )
    if not remaining_buckets:
        return initial_pairs

    initial_pairs = materialize(initial_pairs)
    thresholds = initial_pairs.groupBy(F.col("query_id").alias("id")).agg(
        F.min("score").alias("to_beat"), F.count("*").alias("found")
    )
    buckets_to_probe = F.map_filter(
        F.create_map(*(F.lit(value) for row in remaining_buckets for value in row)),
        lambda _, max_norm: (F.col("found") < F.col("depth"))
        | (max_norm * F.col("length") >= F.col("to_beat") - TIE_MARGIN),
    )
    probes = materialize(
        queries.withColumn("length", norm)
        .join(thresholds, "id")
        .withColumn("cells", buckets_to_probe)
    )
    probes = probes.withColumn(
        "cell", F.explode(F.map_keys("cells").cast("array<bigint>"))
    )
    return initial_pairs.unionByName(
        score_within_cells(probes, bucketed_items, similarity_fn)
    )

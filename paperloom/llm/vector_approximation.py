"""Exact top-k search by inner product with vector-approximation files (Weber et al., 1998).

Vectors are stored in blocks alongside their approximations. Each component is quantized to one of
256 cells, which takes one byte instead of eight. The cells give lower and upper bounds on a query's
score. A high upper bound on the score corresponds to a low lower bound in distance-based search.

1. Filter: each group of queries scans the approximations of a stripe of blocks. A query's k-th best
   lower bound is a threshold that its results are guaranteed to reach, so only blocks with an upper
   bound at or above it are kept as candidates.
2. Refine: each query is routed to its candidate blocks, where exact vectors are scored in
   descending order of upper bound until no remaining vector can beat the k-th result.

Queries are therefore replicated per stripe rather than per block, and query-vector pairs are not
shuffled, regardless of how many vectors are similar.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.llm.ragged import Ragged
from paperloom.llm.tasks import (
    Batches,
    Columns,
    partition_and_sort_by_key,
    iter_groups,
    map_batches,
)
from paperloom.operators.partitioning import lookup
from paperloom.operators.ranking import top_k
from paperloom.session import session_settings
from paperloom.sources.scratch import materialize, materialize_with_metrics

CELLS = 256
BLOCK_VECTORS = 4_096
STRIPE_BLOCKS = 256
GROUP_QUERIES = 8_192

_QUERY_BATCH_SIZE = 128
_READ_BATCH_SIZE = 16
# Cells are widened by this fraction of their magnitude so rounding cannot invalidate a bound.
_ROUNDING_TOLERANCE = 1e-9


class ApproximationFile(NamedTuple):
    """A materialized table of ``count`` blocks, with one row per non-empty block."""

    blocks: DataFrame
    count: int


def _filter_valid_vectors(vectors: DataFrame, id_col: str) -> DataFrame:
    typed = vectors.select(
        F.col(id_col).cast("long"), F.col("vector").cast("array<double>")
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    return typed.filter(F.col(id_col).isNotNull() & is_finite)


def _to_padded_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``width``."""
    rows = Ragged.of_lists(vectors)
    columns = np.arange(max(rows.lengths.max(), width or 1))
    matrix = np.zeros((len(rows), len(columns)))
    matrix[columns < rows.lengths[:, None]] = rows.values
    return matrix[:, :width]


def _quantize_blocks(batches: Batches) -> Iterator[Columns]:
    for block, group in iter_groups(batches, "block"):
        rows = pa.concat_batches(list(group))
        exact = _to_padded_matrix(rows["vector"])
        low = exact.min(axis=0)
        width = np.ptp(exact, axis=0) / CELLS
        cells = np.minimum((exact - low) // np.where(width > 0, width, 1), CELLS - 1)
        yield {
            "block": [block],
            "ids": [rows["vec_id"].to_numpy()],
            "low": [low],
            "width": [width],
            "cells": [cells.astype(np.uint8).tobytes()],
            "exact": [exact.tobytes()],
        }


def build_approximation_file(vectors: DataFrame) -> ApproximationFile:
    """Store the valid ``(vec_id, vector)`` rows in blocks, with their approximations."""
    valid_vectors = _filter_valid_vectors(vectors, "vec_id")
    num_blocks = max(1, math.ceil(valid_vectors.count() / BLOCK_VECTORS))
    bucketed = valid_vectors.distinct().withColumn(
        "block", F.pmod(F.xxhash64("*"), F.lit(num_blocks))
    )
    schema = (
        "block long, ids array<long>, low array<double>, width array<double>, "
        "cells binary, exact binary"
    )
    blocks = map_batches(
        partition_and_sort_by_key(bucketed, "block", "vec_id"), _quantize_blocks, schema
    )
    # Each row takes megabytes, and by default Parquet checks row group size only after 100 rows.
    with session_settings(
        vectors.sparkSession, {"parquet.page.size.row.check.min": "1"}
    ):
        return ApproximationFile(materialize(blocks), num_blocks)


class _Block:
    """A stored block of vectors, sorted by id."""

    def __init__(self, row: pa.StructScalar):
        self.ids, low, width = (
            row[name].values.to_numpy() for name in ("ids", "low", "width")
        )
        self.shape = (len(self.ids), len(low))
        self._row = row
        cells = np.frombuffer(row["cells"].as_buffer(), np.uint8).reshape(self.shape)
        self._centres = low + (cells + 0.5) * width
        self._radii = width / 2 + _ROUNDING_TOLERANCE * (np.abs(low) + CELLS * width)

    def bounds(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds per query-vector pair, with -inf for self-matches."""
        midpoint = queries @ self._centres.T
        margin = (np.abs(queries) @ self._radii)[:, None]
        midpoint[query_ids[:, None] == self.ids] = -np.inf
        return midpoint - margin, midpoint + margin

    def best(
        self, queries: np.ndarray, upper: np.ndarray, sure: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices and scores, padding missing scores with -inf.

        A query stops early once its upper bounds fall below its k-th score or threshold ``sure``.
        """
        exact = np.frombuffer(self._row["exact"].as_buffer()).reshape(self.shape)
        order = np.argsort(-upper, axis=1)
        rows = np.zeros((len(queries), k), int)
        scores = np.full((len(queries), k), -np.inf)
        active = np.arange(len(queries))
        for start in range(0, len(exact), _READ_BATCH_SIZE):
            thresholds = np.maximum(sure[active], scores[active, -1])
            active = active[upper[active, order[active, start]] >= thresholds]
            if not len(active):
                break
            indices = order[active, start : start + _READ_BATCH_SIZE]
            new_scores = (exact[indices] * queries[active, None]).sum(axis=2)
            new_scores[upper[active[:, None], indices] == -np.inf] = -np.inf
            indices = np.hstack([rows[active], indices])
            new_scores = np.hstack([scores[active], new_scores])
            top = (
                np.arange(len(active))[:, None],
                np.lexsort([indices, -new_scores])[:, :k],
            )
            rows[active], scores[active] = indices[top], new_scores[top]
        return rows, scores


def _colocate_queries_and_blocks(
    queries: DataFrame, blocks: DataFrame, place: str, blocks_first: bool
) -> DataFrame:
    """Co-partition queries and ``stored`` blocks by ``place`` and ``group``, sorted by row type."""
    block_struct = F.struct(*blocks.drop("group").columns).alias("stored")
    combined = queries.unionByName(
        blocks.select(place, "group", block_struct), allowMissingColumns=True
    )
    keyed = combined.withColumn("meeting", F.shiftleft(place, 32) + F.col("group"))
    return partition_and_sort_by_key(
        keyed, "meeting", F.col("stored").isNull() == blocks_first
    )


def _scan_approximations(
    file: ApproximationFile, queries: DataFrame, count: int, k: int
) -> DataFrame:
    """Return the top ``k`` lower bounds and maximum upper bound per query and candidate block."""

    def scan_block(
        block_row: pa.StructScalar, query_table: pa.Table, top_lower: np.ndarray
    ) -> Iterator[Columns]:
        block = _Block(block_row)
        for start in range(0, len(query_table), _QUERY_BATCH_SIZE):
            chunk = slice(start, start + _QUERY_BATCH_SIZE)
            vectors = _to_padded_matrix(
                query_table["vector"][chunk].combine_chunks(), block.shape[1]
            )
            lower, upper = block.bounds(
                query_table["query_id"][chunk].to_numpy(), vectors
            )
            block_k = min(k, lower.shape[1])
            max_upper = upper.max(axis=1)
            lower = np.partition(lower, -block_k, axis=1)[:, -block_k:]
            top_lower[chunk] = np.sort(np.hstack([top_lower[chunk], lower]), axis=1)[
                :, -k:
            ]
            candidates = np.flatnonzero(max_upper >= top_lower[chunk, 0])
            yield {
                "query": query_table["query"][chunk].to_numpy()[candidates],
                "block": np.full(len(candidates), block_row["block"].as_py()),
                "lower": list(lower[candidates]),
                "upper": max_upper[candidates],
            }

    def scan(batches: Batches) -> Iterator[Columns]:
        for _, group in iter_groups(batches, "meeting"):
            query_batches, top_lower = [], None
            for rows in group:
                num_queries = rows["stored"].null_count
                if top_lower is None:
                    query_batches.append(rows[:num_queries])
                if top_lower is None and num_queries < len(rows):
                    top_lower = np.full((sum(map(len, query_batches)), k), -np.inf)
                for block_row in rows["stored"][num_queries:]:
                    yield from scan_block(
                        block_row, pa.Table.from_batches(query_batches), top_lower
                    )

    def explode_range(stop: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(stop - 1)))

    num_stripes = math.ceil(file.count / STRIPE_BLOCKS)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_groups = math.ceil(max(count / GROUP_QUERIES, parallelism / num_stripes))
    grouped = queries.withColumn(
        "group", F.pmod(F.xxhash64("query"), F.lit(num_groups))
    )
    striped = file.blocks.drop("exact").withColumn(
        "stripe", F.col("block") % num_stripes
    )
    replicated = (
        grouped.withColumn("stripe", explode_range(num_stripes)),
        striped.withColumn("group", explode_range(num_groups)),
    )
    schema = "query long, block long, lower array<double>, upper double"
    return map_batches(
        _colocate_queries_and_blocks(*replicated, "stripe", blocks_first=False),
        scan,
        schema,
    )


def _read_exact(
    file: ApproximationFile, queries: DataFrame, wanted: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` vectors that meet the threshold for each ``wanted`` query-block pair."""

    def search_block(block: _Block, rows: pa.RecordBatch) -> Columns:
        vectors = _to_padded_matrix(rows["vector"], block.shape[1])
        thresholds = rows["sure"].to_numpy()
        _, upper = block.bounds(rows["query_id"].to_numpy(), vectors)
        top_rows, scores = block.best(vectors, upper, thresholds, k)
        query_idx, rank_idx = np.nonzero(
            np.isfinite(scores) & (scores >= thresholds[:, None])
        )
        return {
            "query": rows["query"].take(query_idx),
            "query_id": rows["query_id"].take(query_idx),
            "vec_id": block.ids[top_rows[query_idx, rank_idx]],
            "score": scores[query_idx, rank_idx],
        }

    def refine(batches: Batches) -> Iterator[Columns]:
        for _, group in iter_groups(batches, "meeting"):
            for rows in group:
                if rows["stored"][0].is_valid:
                    block, rows = _Block(rows["stored"][0]), rows[1:]
                for start in range(0, len(rows), _QUERY_BATCH_SIZE):
                    yield search_block(block, rows[start : start + _QUERY_BATCH_SIZE])

    group_counts = wanted.groupBy("block").agg(
        F.ceil(F.count("*") / GROUP_QUERIES).alias("groups")
    )
    block_queries = lookup(wanted, group_counts, ["block"]).join(queries, "query")
    group_ids = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    replicated = (
        block_queries.withColumn("group", F.pmod(F.xxhash64("query"), "groups")),
        file.blocks.join(group_counts, "block").withColumn("group", group_ids),
    )
    schema = "query long, query_id long, vec_id long, score double"
    return map_batches(
        _colocate_queries_and_blocks(*replicated, "block", blocks_first=True),
        refine,
        schema,
    )


def search(file: ApproximationFile, queries: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` stored vectors by inner product for each ``(query_id, vector)``.

    Output columns: ``query_id``, ``rank`` (one-based), ``vec_id``, ``score``. Ties go to the
    smaller id, and vectors with the query's own id are excluded. Scores are doubles, so they are
    exact for integers up to 2**53. If there are fewer than ``k`` vectors, all are returned; if
    there are none, the query produces no rows.

    In both inputs, rows with a null id, a null vector, or a null or non-finite component are
    dropped. Duplicate rows count once, shorter vectors are zero-padded, and other columns are
    ignored.
    """
    if k < 1:
        raise ValueError("At least one result per query must be asked for.")
    valid_queries = _filter_valid_vectors(queries, "query_id").distinct()
    queries, metrics = materialize_with_metrics(
        valid_queries.withColumn("query", F.monotonically_increasing_id()),
        count=F.count("*"),
    )
    num_groups = max(1, math.ceil((metrics["count"] or 0) / GROUP_QUERIES))
    bounds = materialize(_scan_approximations(file, queries, num_groups, k))
    lower = bounds.select("query", F.explode("lower").alias("sure"))
    thresholds = top_k(lower, ["query"], [F.desc("sure")], k).filter(F.col("rank") == k)
    candidates = (
        bounds.join(thresholds, "query", "left")
        .fillna({"sure": -math.inf})
        .filter("upper >= sure")
        .select("query", "block", "sure")
    )
    scored = _read_exact(file, queries, materialize(candidates), k)
    ranked = top_k(scored, ["query"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")

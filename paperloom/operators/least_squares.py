"""Skew-resistant alternating least squares (ALS) for implicit feedback.

With the factors of one side held fixed, each key of the other side has a small linear system: the
Gram matrix of all fixed factors, plus a sum over the key's own pairs (Hu, Koren and Volinsky,
2008). Keys are hash-partitioned into blocks, and each block receives the factors it needs once.

Spark ML's ALS keeps all pairs of a key in one block, so an article that most readers have used
pulls nearly every reader's factors into one task. Here such hot keys are salted across many
blocks and their partial sums are merged, which yields the same system and the same factors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.matrices import to_matrix, to_vectors
from paperloom.operators.engagement import PAIR_KEYS
from paperloom.operators.partitioning import size_aware_lookup, lookup, map_blocks
from paperloom.operators.vector_means import mean_vectors
from paperloom.sources.scratch import materialize, materialize_with_metrics

# Target number of pairs per block. This also bounds its factors: 32 MB at rank 32.
PAIRS_PER_BLOCK = 250_000
# Keys with more pairs than this are salted into groups of about this size.
MAX_PAIRS_PER_KEY = 50_000

_MIN_BLOCKS = 4
_KEYS_PER_BATCH = 1_024
_FACTOR_SCHEMA = "id string, vector array<float>"


def _solve_normal_equations(sums: np.ndarray, gram: np.ndarray) -> pa.ListArray:
    """Solve each system in ``sums``: a matrix to add to ``gram`` stacked on its right-hand side."""
    factors = np.linalg.solve(sums[:, :-1] + gram, sums[:, -1, :, None])
    return to_vectors(factors[:, :, 0].astype(np.float32))


def _solve_block(
    links: pa.Table, fixed_factors: pa.Table, gram: np.ndarray, regularization: float
) -> pa.Table:
    """Return a ``vector`` for each unsalted key and partial ``sums`` for each salted key."""
    links = links.sort_by([("key", "ascending"), ("id", "ascending")])
    key_runs = pc.run_end_encode(links["key"].combine_chunks())
    offsets = np.append(0, key_runs.run_ends)
    matrix = to_matrix(fixed_factors["vector"])
    row_indices = pc.index_in(links["id"], fixed_factors["id"]).to_numpy()
    confidences = links["confidence"].to_numpy()
    ridge = regularization * np.eye(len(gram))
    is_split = links["is_split"].to_numpy()[offsets[:-1]]

    def compute_key_sums(start: int, stop: int) -> np.ndarray:
        factors = matrix[row_indices[start:stop]].astype(np.float64)
        confidence = confidences[start:stop]
        products = (factors.T * confidence) @ factors + (stop - start) * ridge
        return np.vstack([products, (1 + confidence) @ factors])

    results = []
    for batch_start in range(0, len(is_split), _KEYS_PER_BATCH):
        batch = slice(batch_start, batch_start + _KEYS_PER_BATCH)
        batch_keys = key_runs.values[batch]
        split_mask = is_split[batch]
        sums = np.stack(
            [
                compute_key_sums(*span)
                for span in pairwise(offsets[batch_start : batch.stop + 1])
            ]
        )
        vectors = _solve_normal_equations(sums[~split_mask], gram)
        partial_sums = to_vectors(sums.reshape(len(sums), -1)[split_mask])
        results.append(
            pa.table({"id": batch_keys.filter(~split_mask), "vector": vectors})
        )
        results.append(
            pa.table({"id": batch_keys.filter(split_mask), "sums": partial_sums})
        )
    return pa.concat_tables(results, promote_options="default")


def gram_matrix(factors: DataFrame, rank: int) -> np.ndarray:
    """Return the sum of every ``vector``'s outer product with itself."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rank, rank))
        for batch in batches:
            matrix = to_matrix(batch["vector"]).astype(np.float64)
            total += matrix.T @ matrix
        yield pa.record_batch({"place": np.arange(total.size), "value": total.ravel()})

    partial_grams = factors.select("vector").mapInArrow(
        compute_partial_gram, "place bigint, value double"
    )
    sums = partial_grams.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return sums.sort_by("place")["value"].to_numpy().reshape(rank, rank)


@dataclass(frozen=True)
class Side:
    """One ALS side: ``links`` from ``key`` to ``id``, and each block's required ids (``needs``)."""

    links: DataFrame
    needs: DataFrame
    split_keys: int

    @classmethod
    def of(cls, pairs: DataFrame, key_col: str, id_col: str, num_blocks: int) -> "Side":
        links = pairs.select(
            F.col(key_col).alias("key"), F.col(id_col).alias("id"), "confidence"
        )
        hot_keys, metrics = materialize_with_metrics(
            links.groupBy("key").count().filter(F.col("count") > MAX_PAIRS_PER_KEY),
            keys=F.count("*"),
        )
        salt = F.pmod(F.xxhash64("id"), F.ceil(F.col("count") / MAX_PAIRS_PER_KEY))
        block = F.pmod(F.hash("key") + F.coalesce(salt, F.lit(0)), F.lit(num_blocks))
        num_hot_keys = metrics["keys"] or 0
        block_links = materialize(
            size_aware_lookup(links, hot_keys, num_hot_keys, ["key"], "left").select(
                *links.columns, salt.isNotNull().alias("is_split"), block.alias("block")
            )
        )
        return cls(
            block_links,
            materialize(block_links.select("block", "id").distinct()),
            num_hot_keys,
        )

    def best_factors(
        self, fixed_factors: DataFrame, rank: int, regularization: float
    ) -> DataFrame:
        """Return each key's loss-minimizing ``(id, vector)``, given the other side's factors."""
        gram = gram_matrix(fixed_factors, rank)

        def solve_block(links: pa.Table, block_factors: pa.Table) -> pa.Table:
            return _solve_block(links, block_factors, gram, regularization)

        def solve_from_means(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums = to_matrix(batch["vector"]) * batch["weight"].to_numpy()[:, None]
                vectors = _solve_normal_equations(
                    sums.reshape(-1, rank + 1, rank), gram
                )
                yield pa.record_batch({"id": batch["id"], "vector": vectors})

        replicated_factors = lookup(self.needs, fixed_factors, ["id"])
        schema = f"{_FACTOR_SCHEMA}, sums array<double>"
        block_results = materialize(
            map_blocks(self.links, replicated_factors, solve_block, schema)
        )
        unsalted_factors = block_results.filter(F.col("vector").isNotNull()).drop(
            "sums"
        )
        if not self.split_keys:
            return unsalted_factors
        partial_sums = block_results.filter("sums IS NOT NULL").selectExpr(
            "id", "1D AS weight", "sums AS vector"
        )
        salted_factors = mean_vectors(partial_sums, ["id"]).mapInArrow(
            solve_from_means, _FACTOR_SCHEMA
        )
        return unsalted_factors.union(materialize(salted_factors))


def random_factors(ids: DataFrame, rank: int, seed: int) -> DataFrame:
    """Add a random ``vector`` of roughly unit length per ``id``, independent of partitioning."""

    def random_component(index: Column) -> Column:
        return (
            F.xxhash64("id", index, F.lit(seed)) * (math.sqrt(3 / rank) / 2**63)
        ).cast("float")

    return ids.withColumn(
        "vector", F.transform(F.sequence(F.lit(1), F.lit(rank)), random_component)
    )


def fit_implicit_factors(
    pairs: DataFrame, rank: int, iterations: int, regularization: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Fit ``(id, vector)`` factors for every reader and every article in the distinct ``pairs``.

    The dot product of two vectors is fitted to 1 for an observed pair, with a weight of 1 plus its
    ``confidence``, and to 0 otherwise, with a weight of 1. Each pair adds ``regularization`` times
    the squared norms of both its vectors to the loss. Empty input yields no factors.
    """
    if iterations < 1:
        raise ValueError("Factors need at least one iteration.")
    pairs, metrics = materialize_with_metrics(
        pairs.select(*PAIR_KEYS, "confidence"), rows=F.count("*")
    )
    num_blocks = max(_MIN_BLOCKS, math.ceil((metrics["rows"] or 0) / PAIRS_PER_BLOCK))
    reader_side = Side.of(pairs, *PAIR_KEYS, num_blocks)
    article_side = Side.of(pairs, *reversed(PAIR_KEYS), num_blocks)
    reader_factors = materialize(
        random_factors(article_side.needs.select("id").distinct(), rank, seed)
    )
    for _ in range(iterations):
        article_factors = article_side.best_factors(
            reader_factors, rank, regularization
        )
        reader_factors = reader_side.best_factors(article_factors, rank, regularization)
    return reader_factors, article_factors

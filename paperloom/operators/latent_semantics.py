"""A text encoder trained on the archive with latent semantic analysis (LSA).

The leading right singular vectors of the articles' TF-IDF matrix define a topic space in which
related texts are close even if they share no terms (Deerwester et al., 1990). They are computed by
subspace iteration (Halko, Martinsson and Tropp, 2011). Multiplication by the full matrix is
distributed, and only the fixed-size basis is orthogonalised on the driver.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.functions import text
from paperloom.functions.matrices import to_matrix, to_vectors, normalize_rows
from paperloom.operators.encoders import Encoder
from paperloom.operators.partitioning import repartition_if_small
from paperloom.settings import EMBEDDING_DIMS
from paperloom.sources.scratch import materialize_with_metrics, scratch_scope

# Topics use only the most frequent terms. At these sizes the basis takes 32 MB.
VOCABULARY, TOPICS = 65_536, 128
NUM_ITERATIONS = 3
# Dimensions after the topics encode all terms by signed feature hashing, at this relative norm.
HASHED_SHARE = 0.3

# Sums use fixed-point arithmetic at this scale so that they are independent of summation order.
_FIXED_POINT_SCALE = 2**13
_TERMS_PER_ROW = 1_024
_ENTRIES_PER_STEP = 8_192

SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


def _term_hashes(title: Column, abstract: Column) -> Column:
    # Converting to upper case also equates spellings such as "ß" and "SS".
    case_folded = F.upper(F.lower(F.concat_ws(" ", title, abstract)))
    return F.sort_array(
        F.transform(text.terms(case_folded), lambda term: F.xxhash64(term))
    )


def _add_product(
    acc: np.ndarray, entries: SparseEntries, dense: np.ndarray
) -> np.ndarray:
    """Add a sparse-dense product to ``acc`` in place. ``entries`` is a row-sorted COO matrix."""
    rows, columns, values = entries
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    # Split chunks on row boundaries so that a row's sum does not depend on adjacent rows.
    for offsets in np.split(
        row_starts, np.flatnonzero(np.diff(row_starts // _ENTRIES_PER_STEP)) + 1
    ):
        if len(offsets):
            chunk = slice(offsets[0], np.searchsorted(rows, rows[offsets[-1]], "right"))
            products = dense[columns[chunk]] * values[chunk, None]
            acc[rows[offsets]] += np.add.reduceat(products, offsets - offsets[0])
    return acc


@dataclass(frozen=True)
class TermSpace:
    """An LSA model: sorted vocabulary hashes (``terms``), each with a weight and topic loadings."""

    terms: np.ndarray
    weights: np.ndarray
    loadings: np.ndarray

    @cached_property
    def name(self) -> str:
        """Method name plus content hash. Vectors with the same name are comparable across runs."""
        parts = (self.terms, self.weights, self.loadings, np.float64(HASHED_SHARE))
        return f"lsa-{hashlib.sha256(b''.join(part.tobytes() for part in parts)).hexdigest()[:12]}"

    def entries(self, hash_lists: pa.Array) -> tuple[SparseEntries, SparseEntries]:
        """Return L2-normalised TF-IDF entries: all terms by hash, and vocabulary terms by index."""
        rows = hash_lists.value_parent_indices().to_numpy()
        hashes = hash_lists.flatten().to_numpy()
        starts = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(hashes, prepend=0))
        rows, hashes, counts = (
            rows[starts],
            hashes[starts],
            np.diff(starts, append=len(rows)),
        )
        term_indices = np.searchsorted(self.terms, hashes)
        in_vocab = np.searchsorted(self.terms, hashes, "right") > term_indices
        values = 1 + np.log(counts)
        values[in_vocab] *= self.weights[term_indices[in_vocab]]
        values /= np.sqrt(np.bincount(rows, values * values))[rows]
        return (rows, hashes, values), (
            rows[in_vocab],
            term_indices[in_vocab],
            values[in_vocab],
        )

    def vectors(self, hash_lists: pa.Array) -> np.ndarray:
        """Encode each text with at least one term as a unit vector, independent of other texts."""
        (rows, hashes, values), vocab_entries = self.entries(hash_lists)
        topics = _add_product(
            np.zeros((len(hash_lists), TOPICS)), vocab_entries, self.loadings
        )
        shape = (len(hash_lists), EMBEDDING_DIMS - TOPICS)
        signed, unsigned = (
            np.bincount(
                rows * shape[1] + hashes % shape[1], weights, np.prod(shape)
            ).reshape(shape)
            for weights in (np.copysign(values, hashes), values)
        )
        # Fall back to unsigned hashing when the terms of a very short text cancel out.
        hashed = np.where(signed.any(axis=1, keepdims=True), signed, unsigned)
        return normalize_rows(
            np.hstack([normalize_rows(topics), HASHED_SHARE * normalize_rows(hashed)])
        )

    def encoder(self, spark: SparkSession) -> Encoder:
        broadcast_space = spark.sparkContext.broadcast(
            (self.terms, self.weights, self.loadings)
        )

        @F.arrow_udf("array<float>")
        def project(hash_lists: pa.Array) -> pa.Array:
            return to_vectors(
                TermSpace(*broadcast_space.value).vectors(hash_lists).astype(np.float32)
            )

        return Encoder(
            self.name, lambda title, abstract: project(_term_hashes(title, abstract))
        )

    def to_rows(self, spark: SparkSession) -> DataFrame:
        columns = {
            "term": self.terms,
            "weight": self.weights,
            "topics": to_vectors(self.loadings),
        }
        return spark.createDataFrame(pa.table(columns)).withColumn(
            "name", F.lit(self.name)
        )

    @classmethod
    def from_rows(cls, df: DataFrame) -> "TermSpace":
        table = df.toArrow().sort_by("term").combine_chunks()
        loadings = (
            to_matrix(table["topics"])
            if len(table)
            else np.zeros((0, TOPICS), np.float32)
        )
        return cls(table["term"].to_numpy(), table["weight"].to_numpy(), loadings)


def _multiply_by_gram_matrix(space: TermSpace, texts: DataFrame) -> np.ndarray:
    """Compute ``A.T @ A @ loadings`` for the TF-IDF matrix ``A`` from per-partition sums."""
    broadcast_space = texts.sparkSession.sparkContext.broadcast(vars(space))

    def to_fixed_point(values: np.ndarray) -> np.ndarray:
        return np.rint(values * _FIXED_POINT_SCALE).astype(np.int64)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_space = TermSpace(**broadcast_space.value)
        acc = np.zeros(local_space.loadings.shape, np.int64)
        for batch in batches:
            rows, term_indices, values = entries = local_space.entries(batch["hashes"])[
                1
            ]
            topics = _add_product(
                np.zeros((len(batch), TOPICS)), entries, local_space.loadings
            )
            order = np.argsort(term_indices)
            _add_product(
                acc,
                (term_indices[order], rows[order], to_fixed_point(values[order])),
                to_fixed_point(topics),
            )
        for start in range(0, len(acc), _TERMS_PER_ROW):
            sums = acc[start : start + _TERMS_PER_ROW].tobytes()
            yield pa.record_batch({"start": [start], "sums": [sums]})

    def merge_sums(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffers = (
            partial_sum.as_buffer()
            for batch in batches
            for partial_sum in batch["sums"]
        )
        total = sum(np.frombuffer(buffer, np.int64) for buffer in buffers)
        yield pa.record_batch({"start": pa.array(key), "sums": [total.tobytes()]})

    schema = "start bigint, sums binary"
    sums = (
        texts.mapInArrow(multiply_partition, schema)
        .groupBy("start")
        .applyInArrow(merge_sums, schema)
    )
    packed = b"".join(sums.toArrow().sort_by("start")["sums"].to_pylist())
    broadcast_space.destroy()
    return (
        np.frombuffer(packed, np.int64).reshape(space.loadings.shape)
        / _FIXED_POINT_SCALE**2
    )


def _refine_term_space(space: TermSpace, texts: DataFrame, final: bool) -> TermSpace:
    """Run one subspace iteration. If ``final``, scale each topic by its relative singular value."""
    product = _multiply_by_gram_matrix(space, texts)
    eigenvalues, eigenvectors = np.linalg.eigh(product.T @ product)
    norms = np.sqrt(
        np.where(eigenvalues > eigenvalues[-1] * 1e-10, eigenvalues, np.inf)
    )
    basis = product @ (eigenvectors / norms)
    if final:
        basis *= np.abs(eigenvalues / eigenvalues[-1]) ** 0.25
    return TermSpace(space.terms, space.weights, basis[:, ::-1].astype(np.float32))


def learn_term_space(articles: DataFrame) -> TermSpace:
    """Fit the LSA model on all titles and abstracts. The result is independent of partitioning."""
    hashes = _term_hashes(F.col("title"), F.col("abstract")).alias("hashes")
    with scratch_scope(articles.sparkSession):
        texts, metrics = materialize_with_metrics(
            repartition_if_small(articles).select(hashes), rows=F.count("*")
        )
        doc_terms = texts.select(F.explode(F.array_distinct("hashes")).alias("term"))
        terms_by_frequency = (
            doc_terms.groupBy("term").count().orderBy(F.desc("count"), "term")
        )
        vocabulary = terms_by_frequency.limit(VOCABULARY).toArrow().sort_by("term")
        terms, doc_freqs = (column.to_numpy() for column in vocabulary.columns)
        # Downweight terms found in only one or two articles, as they carry little similarity signal.
        weights = (
            np.log((metrics["rows"] + 2) / (doc_freqs + 1))
            * (doc_freqs + 0.5)
            / (doc_freqs + 3)
        )
        basis = np.random.default_rng(0).standard_normal(
            (len(terms), TOPICS), np.float32
        )
        space = TermSpace(terms, weights.astype(np.float32), basis / 8)
        for remaining_iterations in reversed(
            range(NUM_ITERATIONS if len(terms) else 0)
        ):
            space = _refine_term_space(space, texts, final=not remaining_iterations)
    return space

"""Expressions on embedding columns."""

import math

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from paperloom.functions.matrices import to_matrix, to_vectors, normalize_rows
from paperloom.settings import EMBEDDING_DIMS


def is_zero(vector: Column) -> Column:
    return (F.array_max(vector) == 0) & (F.array_min(vector) == 0)


def invalid_vector_reason(vector: Column, dims: int = EMBEDDING_DIMS) -> Column:
    """Return the reason a vector is invalid for cosine similarity, or null if it is valid."""
    # Array functions support codegen, unlike per-element lambdas. NaN sorts above infinity,
    # and array_contains returns null when there is no match and the array contains a null.
    is_finite = (F.array_max(vector) < math.inf) & ~F.array_contains(
        vector, F.lit(-math.inf).cast("float")
    )
    return (
        F.when(vector.isNull(), "no_vector")
        .when(F.size(vector) != dims, "wrong_size")
        .when(~F.coalesce(is_finite, F.lit(False)), "not_finite")
        .when(is_zero(vector), "all_zero")
    )


def is_valid_vector(vector: Column, dims: int = EMBEDDING_DIMS) -> Column:
    """Return whether the vector has exactly ``dims`` values, all finite and not all zero."""
    return invalid_vector_reason(vector, dims).isNull()


def l2_normalize(vector: Column) -> Column:
    """Scale vectors to unit L2 norm. The input vectors must be valid."""

    @F.arrow_udf("array<double>")
    def scale_vectors(vectors: pa.Array) -> pa.Array:
        return to_vectors(normalize_rows(to_matrix(vectors)))

    return scale_vectors(vector)

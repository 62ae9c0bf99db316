"""NumPy views of Arrow vector columns, and the arithmetic that tasks do on them."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

SimilarityFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Rankings compare six decimals, so a score lower by up to this much may still tie.
TIE_MARGIN = 2e-6

_PAIRS_PER_PRODUCT = 256


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors as the rows of a matrix. There must be at least one."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def span_positions(ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions in the spans of those ends and sizes, one span after another."""
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def lengths(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1 in double precision; rows of zeros stay."""
    matrix = matrix.astype(np.float64, copy=False)
    norms = lengths(matrix)
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def inner_product(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    return queries @ items.T


def cosine(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    scores = queries @ items.T
    scores /= lengths(queries)[:, None]
    scores /= lengths(items)
    return np.clip(scores, -1, 1, out=scores)


def paired_cosines(
    queries: np.ndarray,
    items: np.ndarray,
    query_rows: np.ndarray,
    item_rows: np.ndarray,
) -> np.ndarray:
    """The cosine of each listed pair of rows, in double precision."""
    products = np.empty(len(query_rows))
    for start in range(0, len(products), _PAIRS_PER_PRODUCT):
        some = slice(start, start + _PAIRS_PER_PRODUCT)
        pairs = queries[query_rows[some]], items[item_rows[some]]
        products[some] = np.einsum("ij,ij->i", *pairs, dtype=np.float64)
    for matrix, rows in ((queries, query_rows), (items, item_rows)):
        distinct, places = np.unique(rows, return_inverse=True)
        parts = np.array_split(distinct, len(distinct) // _PAIRS_PER_PRODUCT + 1)
        products /= np.concatenate([lengths(matrix[part]) for part in parts])[places]
    return np.clip(products, -1, 1)


def top_k_indices(
    scores: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ``depths[row]`` highest scores in each row.

    Scores that agree to six decimals are tied, and the leftmost of them wins. A score of minus
    infinity is never among the highest.
    """
    deepest = np.clip(depths.max(), 1, scores.shape[1])
    bars = np.partition(scores, -deepest, axis=1)[:, -deepest] - TIE_MARGIN
    bars = np.maximum(bars, np.finfo(bars.dtype).min)
    rows, columns = np.nonzero(scores >= np.where(depths > 0, bars, np.inf)[:, None])
    columns = columns[np.lexsort([-np.floor(scores[rows, columns] * 1e6 + 0.5), rows])]
    places = np.arange(len(rows)) - np.searchsorted(rows, rows)
    kept = places < depths[rows]
    return rows[kept], columns[kept]


def update_top_scores(
    leading: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's highest values of both matrices, and how many of its ``scores`` can match them."""
    count = leading.shape[1]
    leading = np.partition(np.hstack([leading, scores]), -count, axis=1)[:, -count:]
    return leading, (scores >= leading[:, :1] - TIE_MARGIN).sum(axis=1)

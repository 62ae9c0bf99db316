"""Lossless compression for dense and sparse vectors that are replicated across many blocks.

A vector is compressed once. Each copy stays a small binary value, including in sort buffers and in
Python workers, which decompress only the vectors they are processing.
"""

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload header: number of values and uncompressed size in bytes.
_HEADER = "<II"
_CODEC = "zstd"
# Dense vector header: bytes per value and palette size (0 if not dictionary-encoded).
_LAYOUT = "<BH"
_MAX_PALETTE = 256


def _compress_payload(count: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, count, len(payload)) + pa.compress(
        payload, _CODEC, asbytes=True
    )


def _decompress_payloads(
    values: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, bytes]]:
    codec = pa.Codec(_CODEC)
    header_size = struct.calcsize(_HEADER)
    for value in (scalar.as_py() for scalar in values):
        count, size = struct.unpack_from(_HEADER, value)
        yield count, codec.decompress(value[header_size:], size, asbytes=True)


def value_counts(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the number of values in each compressed vector."""
    return np.array(
        [struct.unpack_from(_HEADER, vector.as_py())[0] for vector in vectors], np.int64
    )


def _list_bounds(lists: pa.ListArray) -> Iterator[tuple[int, int]]:
    return pairwise([0, *lists.value_lengths().to_numpy().cumsum().tolist()])


def _encode_dense(vector: np.ndarray) -> bytes:
    """Serialise a vector, dictionary-encoding low-cardinality data such as quantised embeddings."""
    bits = vector.view(f"u{vector.itemsize}")
    sorted_bits = np.sort(bits)
    palette = np.concatenate(
        [sorted_bits[:1], sorted_bits[1:][sorted_bits[1:] != sorted_bits[:-1]]]
    )
    if len(palette) > min(_MAX_PALETTE, len(vector) // 2):
        return struct.pack(_LAYOUT, vector.itemsize, 0) + vector.tobytes()
    indices = palette.searchsorted(bits).astype(np.uint8)
    return b"".join(
        [struct.pack(_LAYOUT, vector.itemsize, len(palette)), palette, indices]
    )


def _decode_dense(count: int, payload: bytes) -> np.ndarray:
    itemsize, palette_size = struct.unpack_from(_LAYOUT, payload)
    values = np.frombuffer(
        payload, f"f{itemsize}", palette_size or count, struct.calcsize(_LAYOUT)
    )
    return (
        values.take(np.frombuffer(payload[-count:], np.uint8))
        if palette_size
        else values
    )


def compress_dense(vectors: pa.Array) -> pa.Array:
    """Compress float or double vectors to binary values. The input must not contain nulls."""
    values = vectors.flatten().to_numpy()
    compressed = (
        _compress_payload(end - start, _encode_dense(values[start:end]))
        for start, end in _list_bounds(vectors)
    )
    return pa.array(compressed, pa.binary())


def decompress_dense(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decompress one or more vectors of the same length and type into a matrix."""
    matrix = None
    for row, (count, payload) in enumerate(_decompress_payloads(vectors)):
        values = _decode_dense(count, payload)
        if matrix is None:
            matrix = np.empty((len(vectors), count), values.dtype)
        matrix[row] = values
    return matrix


def compress_dense_column(vector: Column | str) -> Column:
    return F.arrow_udf(compress_dense, "binary")(vector)


def compress_sparse(vectors: pa.Array) -> pa.Array:
    """Compress ``(id string, value double)`` lists to binary. The input must not contain nulls."""
    entries = vectors.flatten()
    ids = entries.field("id").cast(pa.large_string())
    values = entries.field("value").to_numpy()
    _, offsets, id_bytes = ids.buffers()
    offsets, id_bytes = np.frombuffer(offsets, np.int64)[ids.offset :], memoryview(
        id_bytes
    )
    sizes = np.diff(offsets).astype(np.int32)

    def encode_payload(start: int, end: int) -> bytes:
        return b"".join(
            [
                values[start:end],
                sizes[start:end],
                id_bytes[offsets[start] : offsets[end]],
            ]
        )

    compressed = (
        _compress_payload(end - start, encode_payload(start, end))
        for start, end in _list_bounds(vectors)
    )
    return pa.array(compressed, pa.binary())


def decompress_sparse(vectors: pa.Array | pa.ChunkedArray) -> pa.ListArray:
    """Decompress the output of ``compress_sparse`` into the original lists."""
    counts = [0]
    values = bytearray()
    sizes = bytearray(4)
    id_bytes = bytearray()
    for count, payload in _decompress_payloads(vectors):
        counts.append(count)
        values += payload[: 8 * count]
        sizes += payload[8 * count : 12 * count]
        id_bytes += payload[12 * count :]
    offsets = np.frombuffer(sizes, np.int32).cumsum(dtype=np.int64)
    ids = pa.LargeStringArray.from_buffers(
        sum(counts), pa.py_buffer(offsets), pa.py_buffer(id_bytes)
    )
    fields = ids.cast(pa.string()), pa.array(np.frombuffer(values))
    entries = pa.StructArray.from_arrays(fields, ["id", "value"])
    return pa.ListArray.from_arrays(np.cumsum(counts), entries)


def compress_sparse_column(vector: Column | str) -> Column:
    return F.arrow_udf(compress_sparse, "binary")(vector)

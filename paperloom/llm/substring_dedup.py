"""Cross-document substring deduplication using De Bruijn graph compaction.

Every sequence of ``window`` words is an edge of the corpus's De Bruijn graph, and every document is
a path through it. An edge is identified by its source coordinates: the document and word position
where it first occurs.

1. Edges are grouped by hash to assign source coordinates to each later occurrence.
2. A document's repeated edges with consecutive coordinates are merged into a *walk*.
3. The graph of repeated edges branches exactly where a walk starts or ends. The nonbranching path
   between two such junctions is a *unitig*. Joins compact the walks into unitigs, so a passage is
   read once at its source regardless of how many documents contain parts of it.
4. Each occurrence is verified against the words at its source coordinates, using a 128-bit digest
   that is independent of the edge hashes. Only matching spans are removed.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperloom.llm.buckets import (
    BucketPartitioner,
    bucket_count,
    deduplicate_texts,
    chunk_records,
    order_deterministically,
    joined,
    make_records,
)
from paperloom.llm.hashing import hash_spans, hash_strings, mix_hash, hash_to_range
from paperloom.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    ranges,
    run_offsets,
    run_starts,
)
from paperloom.llm.tasks import Batches, Columns, map_batches, with_computed_columns
from paperloom.llm.words import WordBatch, split_words
from paperloom.operators.partitioning import lookup, unique_column_name
from paperloom.sources.scratch import materialize

# Walks are split at multiples of this source position to bound the number of unitigs per join key.
STRETCH = 512

# ``bucket`` and ``key`` are two independent hashes of the edge's words.
_EDGE_DTYPE = np.dtype(
    [
        ("bucket", "u4"),
        ("key", "u8"),
        ("doc_id", "i8"),
        ("position", "i4"),
        ("repeated", "?"),
        ("source_id", "i8"),
        ("source_position", "i4"),
    ]
)
_SOURCE_KEYS = ["source_id", "stretch"]


def _build_edges(
    ids: np.ndarray, words: WordBatch, window: int, num_buckets: int
) -> np.ndarray:
    counts = np.maximum(words.counts - window + 1, 0)
    starts = ranges(words.offsets[:-1], counts)
    hashes = hash_strings(words.spelled)
    return make_records(
        _EDGE_DTYPE,
        len(starts),
        bucket=hash_to_range(
            hash_spans(hashes, starts, starts + window, seed=1), num_buckets
        ),
        key=hash_spans(hashes, starts, starts + window),
        doc_id=np.repeat(ids, counts),
        position=ranges(0, counts),
    )


def _mark_repeats(edges: np.ndarray) -> np.ndarray:
    """Flag edges that also occur under a smaller id in ``edges`` and set their source coordinates.

    A match in any earlier document confirms a duplicate. Each task can therefore resolve all but
    an edge's first document locally, so no bucket receives every copy of a common passage.
    """
    unmarked_rows = np.flatnonzero(~edges["repeated"])
    rows = unmarked_rows[np.argsort(edges["key"][unmarked_rows])]
    counts = np.diff(run_offsets(run_starts(edges["key"][rows])))
    rows, counts = rows[np.repeat(counts > 1, counts)], counts[counts > 1]

    def min_per_key(values: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.minimum.reduceat(values, lengths_to_offsets(counts)[:-1]), counts
        )

    ids = edges["doc_id"][rows]
    source_ids = min_per_key(ids)
    is_repeat = ids > source_ids
    source_positions = min_per_key(
        np.where(is_repeat, np.iinfo(np.int32).max, edges["position"][rows])
    )
    edges["repeated"][rows[is_repeat]] = True
    edges["source_id"][rows[is_repeat]] = source_ids[is_repeat]
    edges["source_position"][rows[is_repeat]] = source_positions[is_repeat]
    return edges


def _repeated_edges(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    first_occurrences = np.empty(0, _EDGE_DTYPE)
    for chunk in chunks:
        edges = _mark_repeats(joined([first_occurrences, chunk]))
        yield edges.compress(edges["repeated"])
        first_occurrences = edges.compress(~edges["repeated"])


def _edges_to_walks(edges: np.ndarray) -> Columns:
    edges = edges.take(
        np.lexsort([edges["position"], edges["source_id"], edges["doc_id"]])
    )
    dedup_keys = ("doc_id", "position", "source_id", "source_position")
    edges = edges.compress(run_starts(*(edges[name] for name in dedup_keys)))
    shift = edges["position"] - edges["source_position"]
    stretch = edges["source_position"] // STRETCH
    gaps = edges["position"] - np.arange(len(edges))
    offsets = run_offsets(
        run_starts(edges["doc_id"], edges["source_id"], shift, stretch, gaps)
    )
    first_edges = edges.take(offsets[:-1])
    return {
        "doc_id": first_edges["doc_id"],
        "shift": shift[offsets[:-1]],
        "source_id": first_edges["source_id"],
        "stretch": stretch[offsets[:-1]],
        "enters": first_edges["source_position"],
        "leaves": first_edges["source_position"] + np.diff(offsets),
    }


def _find_repeated_walks(texts: DataFrame, window: int) -> DataFrame:
    """Find each document's walks of repeated edges, as source position ranges ``[enters, leaves)``.
    Adding ``shift`` converts a source position to a position in the walk's own document.
    """
    num_buckets = bucket_count(texts)

    def get_document_bucket(edges: np.ndarray) -> np.ndarray:
        return hash_to_range(mix_hash(edges["doc_id"]), num_buckets)

    def get_edge_bucket(edges: np.ndarray) -> np.ndarray:
        return np.where(edges["repeated"], get_document_bucket(edges), edges["bucket"])

    by_edge = BucketPartitioner(_EDGE_DTYPE, num_buckets, get_edge_bucket)
    by_document = BucketPartitioner(_EDGE_DTYPE, num_buckets, get_document_bucket)

    def iter_edges(batches: Batches) -> Iterator[np.ndarray]:
        for ids, batch_texts in deduplicate_texts(batches):
            yield _build_edges(ids, split_words(batch_texts), window, num_buckets)

    def mark_in_task(batches: Batches) -> Iterator[np.ndarray]:
        return map(_mark_repeats, chunk_records(iter_edges(batches)))

    def mark_in_bucket(batches: Batches) -> Iterator[np.ndarray]:
        for _, chunks in by_edge.read(batches):
            for edges in _repeated_edges(chunks):
                edges["bucket"] = edges["key"] = 0
                yield edges

    def build_walks(batches: Batches) -> Iterator[Columns]:
        return (
            _edges_to_walks(joined(chunks)) for _, chunks in by_document.read(batches)
        )

    repeated = by_document.fill(
        by_edge.fill(order_deterministically(texts), mark_in_task), mark_in_bucket
    )
    schema = (
        "doc_id long, shift int, source_id long, stretch int, enters int, leaves int"
    )
    return map_batches(repeated, build_walks, schema)


def _build_unitigs(walks: DataFrame) -> DataFrame:
    """Return the nonbranching paths of repeated edges as source ranges ``[first, stop)``."""
    endpoints = F.array(
        F.struct(F.col("enters").alias("first"), F.lit(1).alias("change")),
        F.struct(F.col("leaves").alias("first"), F.lit(-1).alias("change")),
    )
    junctions = (
        walks.select(*_SOURCE_KEYS, F.inline(endpoints))
        .groupBy(*_SOURCE_KEYS, "first")
        .agg(F.sum("change").alias("change"))
    )
    window_spec = Window.partitionBy(*_SOURCE_KEYS).orderBy("first")
    paths = junctions.withColumns(
        {
            "stop": F.lead("first").over(window_spec),
            "walks": F.sum("change").over(window_spec),
        }
    )
    return paths.filter("walks > 0").select(*_SOURCE_KEYS, "first", "stop")


def _covered_word_ranges(
    words: WordBatch, paths: pa.ListArray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each path's word index range within the batch, clipped to the end of its text."""
    rows = paths.value_parent_indices().to_numpy()
    flat = paths.flatten()
    text_starts = words.offsets[rows]
    text_stops = words.offsets[rows + 1]
    starts = flat.field("first").to_numpy()
    stops = flat.field("stop").to_numpy() + (window - 1)
    return np.minimum(text_starts + starts, text_stops), np.minimum(
        text_starts + stops, text_stops
    )


def _digest_spans(
    words: WordBatch, starts: np.ndarray, stops: np.ndarray
) -> list[bytes]:
    data = words.spelled.values.data
    offsets = words.spelled.offsets
    spans = zip(offsets[starts].tolist(), offsets[stops].tolist())
    return [xxhash.xxh3_128_digest(data[start:stop]) for start, stop in spans]


def _add_source_digests(unitigs: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Add the ``digest`` of the words at each unitig's source coordinates."""

    def compute_digests(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            words, paths = split_words(batch["text"]), batch["paths"]
            yield {
                "source_id": batch["doc_id"].take(paths.value_parent_indices()),
                **{
                    name: paths.flatten().field(name)
                    for name in ("stretch", "first", "stop")
                },
                "digest": _digest_spans(
                    words, *_covered_word_ranges(words, paths, window)
                ),
            }

    paths_by_source = unitigs.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_list(F.struct("stretch", "first", "stop")).alias("paths")
    )
    sources = texts.join(paths_by_source.hint("shuffle_hash"), "doc_id")
    schema = "source_id long, stretch int, first int, stop int, digest binary"
    return map_batches(sources, compute_digests, schema)


def _paths_by_document(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's repeated ``paths``, with local positions and source digests."""
    walks = materialize(_find_repeated_walks(texts, window))
    unitigs = materialize(_add_source_digests(_build_unitigs(walks), texts, window))
    shifted = [(F.col(name) + F.col("shift")).alias(name) for name in ("first", "stop")]
    return (
        lookup(walks, unitigs, _SOURCE_KEYS)
        .filter("enters <= first AND stop <= leaves")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct(*shifted, "digest")).alias("paths"))
    )


def _remove_verified_spans(
    texts: pa.Array, paths: pa.ListArray, window: int
) -> Columns:
    """Remove from each text the words covered by paths whose digest matches the source."""
    words = split_words(texts)
    starts, stops = _covered_word_ranges(words, paths, window)
    expected = paths.flatten().field("digest").to_pylist()
    is_match = np.array(
        [a == b for a, b in zip(_digest_spans(words, starts, stops), expected)], bool
    )
    num_words = len(words.spelled)
    start_counts = np.bincount(starts[is_match], minlength=num_words + 1)
    is_removed = (
        np.cumsum(start_counts - np.bincount(stops[is_match], minlength=num_words + 1))[
            :-1
        ]
        > 0
    )

    word_rows = np.repeat(np.arange(len(texts)), words.counts)
    runs = run_offsets(run_starts(is_removed, word_rows))
    is_removed_run = is_removed[runs[:-1]]
    first = runs[:-1][is_removed_run]
    stop = runs[1:][is_removed_run]
    rows = word_rows[first]
    spans = pa.StructArray.from_arrays(
        [first - words.offsets[rows], stop - first], names=["start", "length"]
    )
    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))

    data = Ragged.of_bytes(texts)
    byte_starts = data.offsets[rows] + words.positions[first]
    next_word = data.offsets[rows] + words.positions.take(stop, mode="clip")
    byte_stops = np.where(
        stop < words.offsets[rows + 1], next_word, data.offsets[rows + 1]
    )
    lengths = byte_stops - byte_starts
    deduplicated = Ragged(
        np.delete(data.values, ranges(byte_starts, lengths)),
        data.offsets - lengths_to_offsets(lengths)[span_offsets],
    )
    nullable_indices = pa.array(
        np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    return {
        "text": deduplicated.to_binary().take(nullable_indices),
        "n_words": words.counts,
        "n_removed": Ragged(stop - first, span_offsets).sums(),
        "removed_spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
    }


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove from ``text`` every ``window``-word sequence that also occurs in a smaller ``doc_id``.

    Words are compared exactly, and all windows are evaluated against the original input. Removing
    a word also removes its trailing whitespace; all other text is preserved. Adds or replaces the
    columns ``n_words`` (before removal), ``n_removed``, and ``removed_spans``, which has the
    zero-based ``start`` and the ``length`` of each span in words.

    Returns one row per input row, regardless of text length. A null text stays null and has no
    words. Rows with a null id are neither deduplicated nor used as a source. Duplicates within one
    text or between rows with the same id are kept. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    text = F.col("text").cast("string").alias("text")
    texts = documents.select(F.col("doc_id").cast("long"), text).dropna()
    id_col = unique_column_name(documents, "owner")
    paths_col = unique_column_name(documents, "paths")
    repeats = (
        _paths_by_document(texts, window).toDF(id_col, paths_col).hint("shuffle_hash")
    )

    def remove_spans(batches: Iterator[pa.StructArray]) -> Iterator[Columns]:
        return (_remove_verified_spans(*rows.flatten(), window) for rows in batches)

    return with_computed_columns(
        documents.join(repeats, F.col("doc_id") == F.col(id_col), "left"),
        F.struct(text, paths_col),
        remove_spans,
        "text string, n_words long, n_removed long, "
        "removed_spans array<struct<start: long, length: long>>",
    ).drop(id_col, paths_col)

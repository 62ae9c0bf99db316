"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

PartEnum signatures (see ``partenum``) generate candidates, which are verified against their full
shingle sets. Identical sets are deduplicated, and the sets clustered around a common anchor are
split into blocks, so no task holds more than two blocks regardless of duplicate group size.

ASCII letters are lowercased. Each text is represented by the set of 64-bit hashes of its
``shingle_size``-word shingles. A shorter text produces one shingle; a null or blank text produces
an empty set and never matches. Each row is treated as a separate document, even if its id is
duplicated. Rows with a null id are excluded from matching. Columns other than ``doc_id`` and
``text`` are ignored.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.llm.partenum import (
    SimilarityRule,
    candidate_groups,
    filter_by_shared_shingles,
)
from paperloom.llm.ragged import Ragged
from paperloom.llm.tasks import (
    Batches,
    Columns,
    partition_and_sort_by_key,
    iter_groups,
    map_batches,
    with_computed_columns,
)
from paperloom.operators.graphs import connected_components
from paperloom.operators.partitioning import (
    lookup,
    repartition_if_small,
    unique_column_name,
)
from paperloom.operators.ranking import first_per_key
from paperloom.sources.scratch import materialize, materialize_with_metrics

# Approximate block size limits, in shingles and in sets. Whichever is reached first applies.
BLOCK_SHINGLES = 262_144
BLOCK_SETS = 1_024


class SimilarPairs(NamedTuple):
    """Similar pairs of distinct sets (``links``) and the document-to-set mapping (``members``)."""

    links: DataFrame
    members: DataFrame


class _OverlapCounter:
    """Computes intersection sizes between one row of a ragged array and other rows."""

    def __init__(self, rows: Ragged):
        _, codes, counts = np.unique(
            rows.values, return_inverse=True, return_counts=True
        )
        self.shared = Ragged(codes, rows.offsets).keep(counts[codes] > 1)
        self._marks = np.full(len(counts), -1, np.int32)

    def between(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        self._marks[self.shared[index]] = index
        rows = self.shared.take(other_indices)
        return Ragged(self._marks[rows.values] == index, rows.offsets).sums()


def _find_similar_rows(
    tile: pa.RecordBatch, rule: SimilarityRule, components: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(row, later matching rows, similarities)`` for rows that share a candidate group.

    Pairs with the same ``side`` or the same ``components`` value are skipped. The caller may merge
    components in place between iterations.
    """
    sets = rule.shingle_sets(tile["text"])
    shingles = _OverlapCounter(sets)
    groups = _OverlapCounter(Ragged.of_lists(tile["groups"]))
    sizes = sets.lengths
    sides = tile["side"].to_numpy()
    candidates = np.flatnonzero(rule.holds(shingles.shared.lengths, sizes))
    for position, row in enumerate(candidates[:-1].tolist()):
        others = candidates[position + 1 :]
        others = others[
            (components[others] != components[row]) & (sides[others] != sides[row])
        ]
        if len(others):
            others = others[groups.between(row, others) > 0]
            intersection = shingles.between(row, others)
            union = sizes[row] + sizes[others] - intersection
            is_similar = rule.holds(intersection, union)
            if is_similar.any():
                yield row, others[is_similar], (intersection / union)[is_similar]


def _iter_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (pa.concat_batches(list(rows)) for _, rows in iter_groups(batches, "tile"))


def _group_sets_by_tile(
    assignments: DataFrame, sets: DataFrame, *order_by: Column
) -> DataFrame:
    """Partition the sets by tile, sorted by ``order_by`` and then by descending typicality."""
    content = sets.select("node", "doc_id", "text", "groups", "typicality")
    tiled_sets = lookup(assignments, content, ["node"])
    return partition_and_sort_by_key(
        tiled_sets, "tile", *order_by, F.desc("typicality"), "node"
    )


def _find_merge_edges(tiles: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return edges from each ``label`` to the first label of its component within the tile."""

    def merge_components(batches: Batches) -> Iterator[Columns]:
        for tile in _iter_tiles(batches):
            labels = tile["label"].to_numpy()
            _, first_indices, codes = np.unique(
                labels, return_index=True, return_inverse=True
            )
            components = first_indices[codes]
            for row, matches, _ in _find_similar_rows(tile, rule, components):
                merged = np.append(components[matches], components[row])
                components[np.isin(components, merged)] = merged.min()
            relabelled = first_indices[components[first_indices] != first_indices]
            yield {"a": labels[relabelled], "b": labels[components[relabelled]]}

    return map_batches(tiles, merge_components, "a long, b long")


def _links(tiles: DataFrame, rule: SimilarityRule) -> DataFrame:
    def find_pairs(batches: Batches) -> Iterator[Columns]:
        for tile in _iter_tiles(batches):
            ids = tile["doc_id"].to_numpy()
            for row, matches, similarity in _find_similar_rows(
                tile, rule, np.arange(len(ids))
            ):
                yield {
                    "set_id": np.minimum(ids[row], ids[matches]),
                    "other_set_id": np.maximum(ids[row], ids[matches]),
                    "similarity": similarity,
                }

    return map_batches(
        tiles, find_pairs, "set_id long, other_set_id long, similarity double"
    )


def _rows_and_sets(
    documents: DataFrame, rule: SimilarityRule
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their set ``digest``, and distinct candidate sets keyed by ``node``."""

    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        for sets in map(rule.shingle_sets, batches):
            digests = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
            yield {"n_shingles": sets.lengths, "digest": digests}

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    candidates = materialize(candidate_groups(texts.dropna(), rule))
    rows = materialize(
        with_computed_columns(
            repartition_if_small(texts),
            "text",
            compute_digests,
            "n_shingles long, digest binary",
        )
        .join(candidates.hint("shuffle_hash"), ["doc_id", "n_shingles"], "left")
        .withColumn("checksum", F.xxhash64("text"))
        .withColumn("text", F.when(F.col("groups").isNotNull(), F.col("text")))
    )
    aggs = [
        F.first(name).alias(name)
        for name in ("n_shingles", "text", "groups", "typicality")
    ]
    sets = (
        rows.filter(F.col("groups").isNotNull())
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *aggs)
    )
    return rows, materialize(sets.withColumn("node", F.monotonically_increasing_id()))


def _memberships(sets: DataFrame) -> DataFrame:
    """Return a row per set and non-singleton group, with its most typical set as ``leader``."""
    members = sets.select(
        "node", "n_shingles", "typicality", F.explode("groups").alias("group")
    )
    leader = F.max(F.struct("typicality", "node"))["node"].alias("leader")
    groups = members.groupBy("group").agg(leader, F.count("*").alias("members"))
    return materialize(
        lookup(members.drop("typicality"), groups.filter("members > 1"), ["group"])
    )


def _assign_anchors(memberships: DataFrame) -> DataFrame:
    """Assign each set an ``anchor``: its most frequent group leader, weighted by group size."""
    return (
        memberships.groupBy("node", "n_shingles", "leader")
        .agg(F.sum("members").alias("votes"))
        .groupBy("node", "n_shingles")
        .agg(F.max(F.struct("votes", "leader"))["leader"].alias("anchor"))
    )


def _assign_blocks(nodes: DataFrame, *keys: str) -> DataFrame:
    """Add a ``block`` id that splits sets with the same ``keys`` into blocks of bounded size."""
    load = F.greatest(F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_SETS))
    block_counts = nodes.groupBy(*keys).agg(F.ceil(F.sum(load)).alias("blocks"))
    block = F.xxhash64(*keys, F.pmod(F.xxhash64("node"), "blocks"))
    return materialize(
        lookup(nodes, block_counts, keys).withColumn("block", block).drop("blocks")
    )


def _assign_tiles(
    nodes: DataFrame, left_blocks: DataFrame, right_blocks: DataFrame
) -> DataFrame:
    """Assign sets to one ``tile`` per pair of left and right blocks that share a group."""
    block_pairs = (
        left_blocks.select("group", F.col("block").alias("visitor"))
        .join(right_blocks.select("group", "block"), "group")
        .select(
            F.sort_array(F.array_distinct(F.array("visitor", "block"))).alias("pair")
        )
        .distinct()
    )
    tiles = block_pairs.select(
        F.xxhash64("pair").alias("tile"),
        F.size("pair").alias("sides"),
        F.explode("pair"),
    ).withColumnRenamed("col", "block")
    side = F.when(F.col("sides") == 2, F.col("block")).otherwise(F.col("node"))
    return tiles.join(nodes, "block").withColumn("side", side)


def _label_within_blocks(
    blocks: DataFrame, sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Add a ``label`` for each set's connected component within its block.

    The label is the anchor if the component contains it, otherwise the component's first set. The
    anchor is replicated to all of its blocks, which keeps a large group connected.
    """
    assignments = blocks.select(
        F.col("block").alias("tile"),
        "anchor",
        F.explode(F.array("node", "anchor")).alias("node"),
    ).distinct()
    assignments = assignments.withColumns(
        {"label": F.col("node"), "side": F.col("node")}
    )
    merge_edges = _find_merge_edges(
        _group_sets_by_tile(assignments, sets, F.col("node") != F.col("anchor")), rule
    )
    labelled = blocks.join(merge_edges.toDF("node", "label"), "node", "left")
    return materialize(labelled.withColumn("label", F.coalesce("label", "node")))


def _find_cross_block_edges(
    labelled: DataFrame, memberships: DataFrame, sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return edges between labels for groups that span multiple blocks and multiple labels.

    Sets connected to their anchor are blocked separately from the rest, so blocks connected to the
    same anchor need not be compared. Unconnected sets are pruned unless they can still match.
    """

    def has_multiple_values(name: str) -> Column:
        return F.min(name) != F.max(name)

    members = memberships.select("group", "node").join(labelled, "node")
    spanning = members.groupBy("group").agg(
        (has_multiple_values("label") & has_multiple_values("block")).alias("spans")
    )
    members, metrics = materialize_with_metrics(
        lookup(memberships, spanning.filter("spans"), ["group"]).select(
            "group", "node"
        ),
        rows=F.count("*"),
    )
    if not metrics["rows"]:
        return members.toDF("a", "b")
    texts = sets.join(members, "node", "left_semi").select(
        F.col("node").alias("doc_id"), "text"
    )
    candidates = labelled.join(
        filter_by_shared_shingles(materialize(texts), rule).toDF("node"), "node"
    )
    is_anchored = F.col("label") == F.col("anchor")
    nodes = _assign_blocks(
        candidates.withColumn("reached", is_anchored), "anchor", "reached"
    )
    group_blocks = (
        members.join(nodes, "node")
        .select(
            "group", "block", F.when(F.col("reached"), F.col("label")).alias("label")
        )
        .distinct()
    )
    dominant_labels = group_blocks.groupBy("group").agg(
        F.mode("label", deterministic=True).alias("label")
    )
    probe_blocks = group_blocks.join(dominant_labels, ["group", "label"], "left_anti")
    return _find_merge_edges(
        _group_sets_by_tile(_assign_tiles(nodes, probe_blocks, group_blocks), sets),
        rule,
    )


def _build_similarity_rule(shingle_size: int, threshold: float) -> SimilarityRule:
    return SimilarityRule(shingle_size, Fraction(threshold).limit_denominator(10_000))


def _join_ids_to_rows(
    rows: DataFrame, ids_by_digest: DataFrame, id_column: str
) -> DataFrame:
    resolved_id = F.when(F.col("doc_id").isNotNull(), F.coalesce(id_column, "doc_id"))
    joined = lookup(rows.drop("text", "groups"), ids_by_digest, ["digest"], "left")
    return joined.select(
        "doc_id", "n_shingles", resolved_id.alias(id_column), "checksum"
    )


def similar_pairs(
    documents: DataFrame, shingle_size: int = 5, threshold: float = 0.75
) -> SimilarPairs:
    """Find all pairs of distinct shingle sets with a Jaccard similarity of at least ``threshold``.

    ``members`` has ``doc_id, n_shingles, set_id`` for each row, where ``set_id`` is the smallest id
    with the same non-empty set. ``links`` has ``set_id, other_set_id, similarity``, with the
    smaller id first. Its size is quadratic in the largest near-duplicate group; use
    ``near_duplicate_groups`` to find the groups without enumerating pairs. See the module docstring
    for edge cases.
    """
    rule = _build_similarity_rule(shingle_size, threshold)
    rows, sets = _rows_and_sets(documents, rule)
    memberships = _memberships(sets)
    blocks = _assign_blocks(_assign_anchors(memberships), "anchor")
    group_blocks = memberships.join(blocks, "node").select("group", "block").distinct()
    set_ids = sets.select("digest", F.col("doc_id").alias("set_id"))
    return SimilarPairs(
        _links(
            _group_sets_by_tile(
                _assign_tiles(blocks, group_blocks, group_blocks), sets
            ),
            rule,
        ),
        _join_ids_to_rows(rows, set_ids, "set_id").drop("checksum"),
    )


def _connected_components(documents: DataFrame, rule: SimilarityRule) -> DataFrame:
    rows, sets = _rows_and_sets(documents, rule)
    memberships = _memberships(sets)
    labelled = _label_within_blocks(
        _assign_blocks(_assign_anchors(memberships), "anchor"), sets, rule
    )
    label_edges = (
        labelled.filter("node != label").select("node", "label").toDF("a", "b")
    )
    chained_edges = label_edges.join(
        label_edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi"
    )
    edges = chained_edges.unionByName(
        _find_cross_block_edges(labelled, memberships, sets, rule)
    )
    roots = connected_components(edges).toDF("label", "leader")
    groups = lookup(labelled.select("node", "label"), roots, ["label"], "left")
    grouped = materialize(
        sets.join(groups, "node", "left").select(
            "digest", "doc_id", F.coalesce("leader", "label", "node").alias("group")
        )
    )
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    components = lookup(grouped, component_ids, ["group"]).select(
        "digest", "component_id"
    )
    return _join_ids_to_rows(rows, components, "component_id")


def near_duplicate_groups(
    documents: DataFrame, shingle_size: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component of the similarity graph,
    or null if the row's id is null. Empty input produces empty output. See the module docstring for
    edge cases.
    """
    return _connected_components(
        documents, _build_similarity_rule(shingle_size, threshold)
    ).drop("checksum")


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the smallest id in each of the ``near_duplicate_groups``, unchanged.

    Rows with the same id and text are deduplicated, keeping the one whose other columns sort first
    as JSON. Rows with a null id or no words never match other documents and are retained.
    """
    groups = _connected_components(
        documents, _build_similarity_rule(shingle_size, threshold)
    )
    join_keys = ["doc_id", unique_column_name(documents, "checksum")]
    canonical = (
        groups.filter("doc_id = component_id")
        .select("doc_id", "checksum")
        .toDF(*join_keys)
    )
    with_checksum = documents.withColumn(join_keys[1], F.xxhash64("text"))
    retained = with_checksum.join(
        canonical.hint("shuffle_hash"), join_keys, "left_semi"
    )
    deduplicated = first_per_key(
        retained, join_keys, [F.to_json(F.expr("struct(* EXCEPT (text))"))]
    )
    return documents.filter(F.col("doc_id").isNull()).unionByName(
        deduplicated.drop(join_keys[1])
    )

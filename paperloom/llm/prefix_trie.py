"""Build a prefix trie of conversation turns and compute the savings from sharing each prefix.

Subtree totals use time-forward processing (Chiang et al., 1995). Spark sorts each shard's nodes by
descending depth, and each node passes its totals to its parent through a priority queue.

Sharding avoids skew from common prefixes and long conversations. A node's load, the number of turns
in its conversations from that node onward, bounds its subtree size. Light subtrees each form a
shard and are aggregated first. The heavy nodes above them (the trunk) are sharded by depth band,
and one pass over those shards' roots gives each the totals of its descendant shards. For n turns,
no shard holds much more than n ** (2/3).
"""

import hashlib
import itertools
import math
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperloom.llm.spilling_queue import SpillingQueue
from paperloom.llm.tasks import Batches, Columns, map_batches
from paperloom.operators.partitioning import size_aware_lookup, lookup
from paperloom.operators.ranking import with_row_number
from paperloom.sources import files
from paperloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_temp_dir,
)

# A task's queue spills to the shared checkpoint folder at this many messages, about 50 MB.
QUEUE_CAPACITY = 250_000

_DIGEST_HALVES = ("high", "low")
_TOTAL_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_NODE_COLUMNS = ("node", "parent", "depth", "conv_id", "n_convs")


def _rows(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in names))


def turn_steps(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows to ``conv_id, depth, digest, words``.

    Depth is 1-based and ordered by ``turn``, nulls first, with ties broken by role and then text.
    Duplicate rows count as separate turns. A null role or text is treated as empty, and rows with a
    null ``conv_id`` are dropped. The digest replaces role and text, so text is only shuffled for
    tied turns.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    hashed_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id"), "turn").alias("place"),
        F.struct(role, text).alias("said"),
        F.unhex(F.sha2(F.concat_ws(" ", F.length(role), role, text), 256)).alias(
            "digest"
        ),
        F.regexp_count(text, F.lit(r"[^\t-\r ]+")).alias("words"),
    )
    ties, metrics = materialize_with_metrics(
        hashed_turns.groupBy("place").count().filter("count > 1"), rows=F.count("*")
    )
    projected = size_aware_lookup(
        hashed_turns, ties, metrics["rows"], ["place"], "left"
    ).select(
        "place.*",
        F.when(F.col("count") > 1, F.col("said")).alias("said"),
        F.monotonically_increasing_id().alias("copy"),
        "digest",
        "words",
    )
    ordered = with_row_number(
        materialize(projected), ["conv_id"], ["turn", "said", "copy"]
    )
    return ordered.select(
        "conv_id", F.col("position").alias("depth"), "digest", "words"
    )


def _paths(steps: DataFrame, band_depth: int) -> DataFrame:
    """Return each step's ``node``, ``parent``, band root (``top``) and remaining turns (``left``).

    A node id is the XOR of the 128-bit hashes of every (depth, turn) pair on its path. Each band of
    a long conversation can therefore be processed independently, given the XOR of earlier bands.
    """
    salted_hash = F.sha2(
        F.concat("digest", F.col("depth").cast("string").cast("binary")), 256
    )

    def extract_int64(start: int) -> Column:
        upper, lower = (
            F.conv(F.substring("hash", pos, 8), 16, 10) for pos in (start, start + 8)
        )
        return F.shiftleft(upper.cast("long"), 32).bitwiseOR(lower.cast("long"))

    hashed = steps.withColumn("hash", salted_hash).select(
        "conv_id",
        F.col("depth").cast("long"),
        "words",
        F.floor((F.col("depth") - 1) / band_depth).alias("band"),
        extract_int64(1).alias("high"),
        extract_int64(17).alias("low"),
    )
    conv_window = Window.partitionBy("conv_id")
    prior_window = conv_window.orderBy("band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bands = (
        hashed.groupBy("conv_id", "band")
        .agg(
            F.max("depth").alias("depth"),
            *(F.bit_xor(name).alias(name) for name in _DIGEST_HALVES),
        )
        .select(
            "conv_id",
            "band",
            F.max("depth").over(conv_window).alias("length"),
            *(
                F.bit_xor(name).over(prior_window).alias(f"earlier_{name}")
                for name in _DIGEST_HALVES
            ),
        )
        .fillna(0)
    )
    band_window = Window.partitionBy("conv_id", "band").orderBy("depth")
    node_hash = [
        F.bit_xor(name).over(band_window).bitwiseXOR(F.col(f"earlier_{name}"))
        for name in _DIGEST_HALVES
    ]
    parent_hash = [
        half.bitwiseXOR(F.col(name)) for half, name in zip(node_hash, _DIGEST_HALVES)
    ]

    def to_id(halves: list[Column]) -> Column:
        return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves)))

    nodes = hashed.join(bands, ["conv_id", "band"]).withColumns(
        {
            "node": to_id(node_hash),
            "parent": to_id(parent_hash),
            "left": F.col("length") - F.col("depth"),
        }
    )
    band_root = F.first("node").over(band_window).alias("top")
    return nodes.select(
        "conv_id", "depth", "node", "parent", band_root, "words", "left"
    )


def _root_rows(paths: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one root node row per conversation, with the same columns as ``paths``."""
    lengths = paths.filter("depth = 1").select(
        "conv_id", (F.col("left") + 1).alias("left")
    )
    if conversations is not None:
        zero_lengths = conversations.select(
            F.col("conv_id").cast("long"), F.lit(0)
        ).dropna()
        lengths = (
            lengths.union(zero_lengths)
            .groupBy("conv_id")
            .agg(F.max("left").alias("left"))
        )
    root = F.lit(bytes(16))
    return lengths.withColumns(
        {
            "depth": F.lit(0),
            "node": root,
            "parent": F.lit(None),
            "top": root,
            "words": F.lit(0),
        }
    )


def _terminal_digests(paths: DataFrame) -> DataFrame:
    """Compute, per node, the SHA-256 digest of the ids of the conversations that end there.

    Ids are range-partitioned, sorted and serialised in chunks. Partial digests cannot be merged,
    so each node's chunks are then streamed through a single hash.
    """

    def serialize_ids(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            by_node = pa.table(batch).group_by("node", use_threads=False)
            chunks = by_node.aggregate([("conv_id", "min"), ("conv_id", "list")])
            nodes, min_ids, ids = (column.combine_chunks() for column in chunks.columns)
            serialized_ids = pc.binary_join(ids.cast(pa.list_(pa.string())), ",")
            yield {"node": nodes, "first": min_ids, "ids": serialized_ids}

    def iter_digests(batches: Batches) -> Iterator[tuple[bytes, str]]:
        chunks = (chunk for batch in batches for chunk in _rows(batch, "node", "ids"))
        for node, node_chunks in itertools.groupby(chunks, itemgetter(0)):
            digest = hashlib.sha256(next(node_chunks)[1])
            for _, ids in node_chunks:
                digest.update(b"," + ids)
            yield node, digest.hexdigest()

    def hash_chunks(batches: Batches) -> Iterator[Columns]:
        digests = iter_digests(batches)
        while rows := list(itertools.islice(digests, 8_192)):
            yield dict(zip(("node", "ends_sha256"), map(list, zip(*rows))))

    ends = paths.filter("left = 0").select("node", "conv_id")
    sorted_ends = ends.repartitionByRange(*ends.columns).sortWithinPartitions(
        *ends.columns
    )
    chunks = map_batches(
        sorted_ends, serialize_ids, "node binary, first long, ids binary"
    )
    # Range bounds are sampled, so recomputed chunks could be inconsistent with existing ones.
    by_node = (
        materialize(chunks).repartition("node").sortWithinPartitions("node", "first")
    )
    return map_batches(by_node, hash_chunks, "node binary, ends_sha256 string")


def _swept(nodes: DataFrame, spill_folder: str) -> DataFrame:
    """Aggregate totals bottom-up so each node includes its descendants in the same ``shard``.

    A shard is a connected set of nodes, identified by the id of its root.
    """
    capacity = QUEUE_CAPACITY

    def aggregate_subtrees(batches: Batches) -> Iterator[Columns]:
        with SpillingQueue(spill_folder, capacity) as queue:
            for batch in batches:
                totals = []
                rows = _rows(batch, "depth", "node", "parent", "shard", *_TOTAL_COLUMNS)
                for (
                    depth,
                    node,
                    parent,
                    shard,
                    n_children,
                    n_leaves,
                    saved_tokens,
                ) in rows:
                    for _, _, child_leaves, child_saved_tokens in queue.pop_through(
                        (-depth, node)
                    ):
                        n_children += 1
                        n_leaves += child_leaves
                        saved_tokens += child_saved_tokens
                    if node != shard:
                        queue.push((1 - depth, parent, n_leaves, saved_tokens))
                    totals.append((n_children, n_leaves, saved_tokens))
                total_columns = dict(zip(_TOTAL_COLUMNS, map(list, zip(*totals))))
                yield dict(zip(batch.column_names, batch.columns)) | total_columns

    deepest_first = nodes.repartition("shard").sortWithinPartitions(
        F.desc("depth"), "node"
    )
    return map_batches(
        deepest_first, aggregate_subtrees, nodes.schema.toNullable().toDDL()
    )


def _add_child_totals(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """Add the final totals of ``children`` in other shards to their parents in ``nodes``."""
    child_totals = children.groupBy(F.col("parent").alias("node")).agg(
        F.array(F.count("*"), F.sum("n_leaves"), F.sum("saved_tokens")).alias("inflow")
    )
    updated_totals = {
        name: F.col(name) + F.coalesce(F.col("inflow")[idx], F.lit(0))
        for idx, name in enumerate(_TOTAL_COLUMNS)
    }
    return (
        nodes.join(child_totals, "node", "left")
        .withColumns(updated_totals)
        .drop("inflow")
    )


def _aggregate_trunk(trunk: DataFrame, spill_folder: str) -> DataFrame:
    """Aggregate subtree totals within and across the trunk's shards, which are keyed by ``top``."""
    trunk = materialize(trunk.withColumnRenamed("top", "shard"))
    shard_totals = trunk.groupBy(F.col("shard").alias("node")).agg(
        *(F.sum(n).alias(n) for n in _TOTAL_COLUMNS)
    )
    roots = trunk.filter("node = shard").select(
        "node", "depth", F.col("parent").alias("joint")
    )
    parent_shards = trunk.select("node", "shard").toDF("joint", "parent")
    shard_tree = lookup(roots, parent_shards, ["joint"], "left").join(
        shard_totals, "node"
    )
    root_totals = _swept(shard_tree.withColumn("shard", F.lit(bytes(16))), spill_folder)
    return _swept(
        _add_child_totals(trunk, root_totals.withColumn("parent", F.col("joint"))),
        spill_folder,
    )


def build_trie_from_steps(
    steps: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Build the ``prefix_trie`` from rows in ``turn_steps`` format. Depths must have no gaps."""
    spark = steps.sparkSession
    spill_folder = files.get_qualified_uri(spark, create_temp_dir(spark, "queues"))
    steps, metrics = materialize_with_metrics(steps, rows=F.count("*"))
    band_depth = max(2, math.ceil(metrics["rows"] ** (1 / 3)))
    paths = materialize(_paths(steps, band_depth))
    paths = paths.unionByName(_root_rows(paths, conversations))

    n_convs = F.count("*")
    is_heavy = F.col("is_heavy")
    nodes, metrics = materialize_with_metrics(
        paths.groupBy("node", "parent", "depth", "top").agg(
            F.min("conv_id").alias("conv_id"),
            n_convs.alias("n_convs"),
            F.lit(0).cast("long").alias("n_children"),
            (F.max("left") == 0).cast("long").alias("n_leaves"),
            ((n_convs - 1) * F.max("words")).alias("saved_tokens"),
            ((n_convs + F.sum("left") > band_depth**2) | (F.col("depth") == 0)).alias(
                "is_heavy"
            ),
        ),
        heavy=F.count_if(is_heavy),
    )
    trunk = nodes.filter(is_heavy)
    light_nodes = nodes.filter(~is_heavy)

    light_paths = size_aware_lookup(
        paths, trunk.select("node"), metrics["heavy"], ["node"], "left_anti"
    )
    shards = light_paths.groupBy("conv_id").agg(
        F.min_by("node", "depth").alias("shard")
    )
    sharded = light_nodes.join(shards, "conv_id").select(
        *_NODE_COLUMNS, *_TOTAL_COLUMNS, "shard"
    )
    subtrees = materialize(_swept(sharded, spill_folder))
    subtree_roots = subtrees.filter("node = shard")
    descendants = subtrees.filter("node != shard")
    trunk_subtotals = _add_child_totals(
        trunk.select(*_NODE_COLUMNS, *_TOTAL_COLUMNS, "top"), subtree_roots
    )
    upper_nodes = _aggregate_trunk(trunk_subtotals, spill_folder).unionByName(
        subtree_roots
    )

    def to_parent_lookup(df: DataFrame) -> DataFrame:
        return df.select("node", "conv_id").toDF("parent", "parent_conv_id")

    # Only trunk nodes can have a high fan-out, so only the trunk join can be skewed.
    with_parents = size_aware_lookup(
        upper_nodes, to_parent_lookup(trunk), metrics["heavy"], ["parent"], "left"
    )
    with_parents = with_parents.unionByName(
        descendants.join(to_parent_lookup(light_nodes), "parent")
    )
    return (
        with_parents.join(_terminal_digests(paths), "node", "left")
        .fillna({"ends_sha256": hashlib.sha256().hexdigest()})
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            *_TOTAL_COLUMNS,
            "ends_sha256",
        )
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return one row per distinct prefix of turns, including the empty prefix at ``depth`` 0.

    ``n_convs`` counts the conversations that start with the prefix. A node is identified by its
    depth and their minimum ``conv_id``, and its parent by ``parent_conv_id`` (null for the root).
    ``n_leaves`` counts the leaves in its subtree. ``saved_tokens`` is the sum over that subtree of
    the word count of each node's last turn times ``n_convs - 1``. ``ends_sha256`` is the digest of
    the ascending, comma-separated ids of the conversations that end at the node.

    ``conversations`` may list additional ids, which have no turns and so end at the root. With no
    conversations at all, the result is empty. See ``turn_steps`` for the handling of nulls, ties
    and duplicate rows. Texts are not truncated, and other columns are ignored.
    """
    return build_trie_from_steps(turn_steps(turns), conversations)

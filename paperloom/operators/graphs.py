"""Graph algorithms on the archive: citation PageRank and record linkage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperloom.operators.partitioning import lookup
from paperloom.sources.scratch import materialize, materialize_with_metrics

_CHECKPOINT_INTERVAL = 6


def citation_edges(archive: DataFrame) -> DataFrame:
    """Return distinct ``(citing, cited)`` edges between archived articles, without self-loops."""
    references = archive.select(
        F.col("id").alias("citing"),
        F.explode(F.array_distinct("reference_ids")).alias("cited"),
    )
    archived_ids = archive.select(F.col("id").alias("cited"))
    return references.filter(F.col("citing") != F.col("cited")).join(
        archived_ids, "cited", "left_semi"
    )


def _propagate_influence(edges: DataFrame, tolerance: float) -> DataFrame:
    """Propagate one unit of rank from every article and sum it per cited article as ``received``.

    ``latest`` is the last iteration's increment. An article's residual is at most its final total
    times the maximum ``latest``, so that maximum bounds every relative error.
    """
    share = F.col("share")
    state = edges.groupBy("cited").agg(
        F.sum(share).alias("received"), F.sum(share).alias("latest")
    )
    while True:
        for _ in range(_CHECKPOINT_INTERVAL):
            citing_state = state.withColumnRenamed("cited", "citing").hint(
                "shuffle_hash"
            )
            state = (
                edges.join(citing_state, "citing", "left")
                .fillna({"received": 0.0, "latest": 0.0})
                .groupBy("cited")
                .agg(
                    F.sum(share * (1 + F.col("received"))).alias("received"),
                    F.sum(share * F.col("latest")).alias("latest"),
                )
            )
        state, metrics = materialize_with_metrics(state, largest=F.max("latest"))
        if (metrics["largest"] or 0) <= tolerance:
            return state


def citation_rank(
    archive: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute citation counts and PageRank (Brin and Page, 1998) per article, within ``tolerance``.

    Teleportation and dangling nodes contribute equally to all articles. They only scale the result,
    so they are omitted from the iteration and accounted for by normalising at the end.
    """
    out_degree = F.count("*").over(Window.partitionBy("citing"))
    edges = materialize(
        citation_edges(archive).withColumn("share", damping / out_degree)
    )
    received = _propagate_influence(edges, tolerance)
    total_rank = archive.count() + (received.agg(F.sum("received")).first()[0] or 0.0)

    def compute_degree(endpoint: str, alias: str) -> DataFrame:
        return edges.groupBy(F.col(endpoint).alias("article_id")).agg(
            F.count("*").alias(alias)
        )

    return (
        archive.select(F.col("id").alias("article_id"))
        .join(compute_degree("citing", "cites"), "article_id", "left")
        .join(compute_degree("cited", "cited_by"), "article_id", "left")
        .join(received.withColumnRenamed("cited", "article_id"), "article_id", "left")
        .fillna({"cites": 0, "cited_by": 0, "received": 0.0})
        .withColumn("influence", (1 + F.col("received")) / total_rank)
        .select("article_id", "cites", "cited_by", "influence")
    )


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    joined = lookup(
        df, leaders.select("node", "leader").toDF(column, "_next"), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("_next", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, leader)`` for undirected edges ``(a, b)``, with one leader per component.

    Uses randomised contraction: each iteration rehashes the nodes and merges each into the node
    with the lowest hash in its neighbourhood. The graph shrinks by a constant factor, so even a
    long chain takes a logarithmic number of iterations (Boegeholz, Brand and Todor, 2020).
    """
    mappings, edges_remaining = [], True
    edges = materialize(edges.select("a", "b").distinct())
    while edges_remaining:
        priorities = [
            F.struct(
                F.xxhash64(endpoint, F.lit(len(mappings))).alias("hash"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in ("a", "b")
        ]
        leaders = materialize(
            edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
            .groupBy("node")
            .agg(F.min(F.least(*priorities))["node"].alias("leader"))
        )
        mappings.append(leaders)
        contracted = _relabel_nodes(_relabel_nodes(edges, "a", leaders), "b", leaders)
        edges, metrics = materialize_with_metrics(
            contracted.filter(F.col("a") != F.col("b")).distinct(), edges=F.count("*")
        )
        edges_remaining = metrics["edges"]
    leaders = mappings.pop()
    for mapping in reversed(mappings):
        leaders = _relabel_nodes(mapping, "leader", leaders)
    return leaders


def link_records(archive: DataFrame) -> DataFrame:
    """Group articles into works by transitively matching PMIDs and unversioned arXiv ids.

    Nodes are identifiers and edges are records that have both kinds, so many records sharing a
    single identifier add no edges. DOIs are not used, as a record may hold a cited paper's DOI.
    """
    unversioned = F.regexp_replace("arxiv_id", r"_v\d+\z", "")
    records = archive.select(
        F.col("id").alias("article_id"),
        "collected_at",
        F.when(F.col("pmid") != "", F.concat(F.lit("pmid:"), "pmid")).alias("a"),
        F.when(unversioned != "", F.concat(F.lit("arxiv:"), unversioned)).alias("b"),
    )
    leaders = connected_components(records.dropna(subset=["a", "b"]))
    node_id = F.coalesce("a", "b", F.concat(F.lit("id:"), "article_id"))
    linked_records = materialize(
        _relabel_nodes(
            records.withColumn("work", node_id).drop("a", "b"), "work", leaders
        )
    )
    collected_micros = F.unix_micros("collected_at")
    works = linked_records.groupBy("work").agg(
        F.min("article_id").alias("work_id"),
        F.count("*").alias("records"),
        F.min(
            F.struct(collected_micros.isNull(), -collected_micros, "article_id")
        ).alias("newest"),
    )
    return lookup(linked_records, works, ["work"]).select(
        "article_id",
        "work_id",
        "records",
        F.col("newest.article_id").alias("newest_id"),
    )

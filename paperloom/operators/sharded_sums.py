"""MaxScore for large search batches, run within tasks to avoid a row per (search, posting) pair.

Articles are hash-partitioned into shards and searches into blocks; each is shuffled once as a
single row. A task holds one block and scans a stripe of shards, one at a time. It tracks the top k
articles per search, uses them to set the pruning threshold for the next shard, and emits only those.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.matrices import TIE_MARGIN, span_positions
from paperloom.operators.ranking import top_scores

# Approximate postings per shard (12 MB), and the maximum number of shards read by one task.
POSTINGS_PER_SHARD = 1_000_000
SHARDS_PER_STRIPE = 64
# Approximate total number of results requested by the searches in one block.
RESULTS_PER_BLOCK = 250_000

_TOTALS_PER_BATCH = 500_000


def _to_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _from_bytes(value: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(value.as_py()).read_next_batch()


def _pack_shard(postings: pa.Table, k: int) -> pa.Table:
    """Pack sorted article ids and posting lists, with their max and k-th impacts, into one row."""
    ids = postings["article_id"].unique().sort()
    terms = postings["term"].combine_chunks().dictionary_encode()
    rows = terms.indices.to_numpy()
    columns = pc.index_in(postings["article_id"], ids).to_numpy()
    impacts = postings["impact"].to_numpy()
    sizes = np.bincount(rows)
    offsets = np.append(0, sizes.cumsum())
    article_order = np.lexsort([columns, rows])
    impacts_desc = impacts[np.lexsort([-impacts, rows])]
    posting_lists = {
        "term": terms.dictionary,
        "columns": pa.ListArray.from_arrays(offsets, columns[article_order]),
        "impacts": pa.ListArray.from_arrays(offsets, impacts[article_order]),
        "ceiling": impacts_desc[offsets[:-1]],
        "floor": np.where(
            sizes >= k, impacts_desc.take(offsets[:-1] + k - 1, mode="clip"), 0
        ),
    }
    tables = {"articles": pa.table({"id": ids}), "lists": pa.table(posting_lists)}
    serialized = {name: [_to_bytes(table)] for name, table in tables.items()}
    return pa.table({"shard": postings["shard"][:1], **serialized})


def _pack_search_block(searches: pa.Table) -> pa.Table:
    return pa.table({"block": searches["block"][:1], "searches": [_to_bytes(searches)]})


def _top_k_indices(
    search_idx: np.ndarray, columns: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each search's top ``k`` scores and k-th score; ties by column."""
    order = np.lexsort([columns, -np.floor(scores * 1e6 + 0.5), search_idx])
    ranks = np.arange(len(order)) - np.searchsorted(
        search_idx[order], search_idx[order]
    )
    return order[ranks < k], order[ranks == k - 1]


def _score_shard_candidates(
    search_terms: pa.ListArray,
    posting_lists: pa.RecordBatch,
    num_articles: int,
    thresholds: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield search indices, article columns and scores of a shard's top hits meeting ``thresholds``.

    Non-essential terms, whose combined upper bound is below the search's threshold, generate no
    candidates. Those with more postings than all essential terms are probed instead of scanned.
    """
    entries = search_terms.flatten()
    num_searches = len(search_terms)
    terms = (
        pc.index_in(entries.field("term"), posting_lists["term"])
        .fill_null(-1)
        .to_numpy()
    )
    search_idx = search_terms.value_parent_indices().to_numpy()[terms >= 0]
    weights, terms = entries.field("weight").to_numpy()[terms >= 0], terms[
        terms >= 0
    ].astype(int)
    max_scores = weights * posting_lists["ceiling"].to_numpy()[terms]
    order = np.lexsort([max_scores, search_idx])
    search_idx, terms, weights, max_scores = (
        arr[order] for arr in (search_idx, terms, weights, max_scores)
    )
    search_offsets = np.searchsorted(search_idx, np.arange(num_searches + 1))
    columns, impacts = (
        posting_lists[name].flatten().to_numpy() for name in ("columns", "impacts")
    )
    offsets = posting_lists["columns"].offsets.to_numpy()
    sizes = np.diff(offsets)[terms]
    ends = offsets[terms + 1]
    posting_keys = (
        np.repeat(np.arange(len(posting_lists)) * num_articles, np.diff(offsets))
        + columns
    )

    np.maximum.at(
        thresholds, search_idx, weights * posting_lists["floor"].to_numpy()[terms]
    )
    cumulative_bounds = max_scores.copy()
    ranks = np.arange(len(search_idx)) - search_offsets[search_idx]
    for rank in range(1, ranks.max(initial=0) + 1):
        idx = np.flatnonzero(ranks == rank)
        cumulative_bounds[idx] += cumulative_bounds[idx - 1]
    is_essential = cumulative_bounds >= thresholds[search_idx] - TIE_MARGIN
    is_scanned = (
        sizes <= np.bincount(search_idx, sizes * is_essential, num_searches)[search_idx]
    )
    cutoffs = (
        thresholds
        - TIE_MARGIN
        - np.bincount(search_idx, max_scores * ~is_scanned, num_searches)
    )
    skipped = np.flatnonzero(~is_scanned)
    skipped_counts = np.bincount(search_idx[~is_scanned], minlength=num_searches)
    sizes = sizes * is_scanned
    skipped_ends = skipped_counts.cumsum()

    batch_size = max(1, _TOTALS_PER_BATCH // num_articles)
    totals = np.zeros(batch_size * num_articles)
    for start, stop in pairwise([*range(0, num_searches, batch_size), num_searches]):
        batch = slice(search_offsets[start], search_offsets[stop])
        idx = span_positions(ends[batch], sizes[batch])
        cells = (
            np.repeat((search_idx[batch] - start) * num_articles, sizes[batch])
            + columns[idx]
        )
        np.add.at(totals, cells, np.repeat(weights[batch], sizes[batch]) * impacts[idx])
        candidates = np.sort(
            cells[totals[cells] >= np.repeat(cutoffs[search_idx[batch]], sizes[batch])]
        )
        candidates = candidates[np.diff(candidates, prepend=-1) > 0]
        searches = candidates // num_articles + start
        articles = candidates % num_articles
        scores = totals[candidates]
        totals[cells] = 0

        candidate_idx = np.repeat(np.arange(len(candidates)), skipped_counts[searches])
        probe_idx = skipped[
            span_positions(skipped_ends[searches], skipped_counts[searches])
        ]
        probe_keys = terms[probe_idx] * num_articles + articles[candidate_idx]
        idx = np.minimum(
            np.searchsorted(posting_keys, probe_keys), len(posting_keys) - 1
        )
        np.add.at(
            scores,
            candidate_idx,
            weights[probe_idx] * impacts[idx] * (posting_keys[idx] == probe_keys),
        )
        eligible = np.flatnonzero(scores >= thresholds[searches] - TIE_MARGIN)
        top_idx = eligible[
            _top_k_indices(searches[eligible], articles[eligible], scores[eligible], k)[
                0
            ]
        ]
        yield searches[top_idx], articles[top_idx], scores[top_idx]


def _merge_top_k(
    partial_results: list[pa.Table], thresholds: np.ndarray, k: int
) -> pa.Table:
    """Return each search's top ``k`` rows and raise ``thresholds`` in place to the k-th scores."""
    merged = pa.concat_tables(partial_results)
    search_idx = merged["owner"].to_numpy()
    scores = merged["score"].to_numpy()
    columns = pc.index_in(
        merged["article_id"], merged["article_id"].unique().sort()
    ).to_numpy()
    top_idx, kth_idx = _top_k_indices(search_idx, columns, scores, k)
    np.maximum.at(thresholds, search_idx[kth_idx], scores[kth_idx])
    return merged.take(top_idx)


def _top_k_in_stripe(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each search's top ``k`` articles across shards. All rows must share the same block."""
    block, partial_results = None, []
    for batch in batches:
        for searches, articles, posting_lists in zip(*batch.columns):
            if block is None:
                block = _from_bytes(searches)
                thresholds = np.zeros(len(block))
            ids = _from_bytes(articles)["id"]
            chunks = _score_shard_candidates(
                block["wanted"], _from_bytes(posting_lists), len(ids), thresholds, k
            )
            search_idx, columns, scores = map(np.concatenate, zip(*chunks))
            hits = {
                "owner": search_idx,
                "article_id": ids.take(columns),
                "score": scores,
            }
            partial_results.append(pa.table(hits))
            if sum(map(len, partial_results)) > 1.5 * k * len(block):
                partial_results = [_merge_top_k(partial_results, thresholds, k)]
    if block is not None:
        for top_hits in _merge_top_k(partial_results, thresholds, k).to_batches(10_000):
            yield top_hits.set_column(
                0, "search", block["search"].take(top_hits["owner"])
            )


def top_sharded_sums(
    search_terms: DataFrame, impacts: DataFrame, k: int, searches: int
) -> DataFrame:
    """Compute ``max_score.top_weighted_sums`` by shard. ``searches`` is an approximate count."""

    def hash_partition_id(key: str, num_partitions: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(num_partitions)).cast("int")

    def pack_shard(postings: pa.Table) -> pa.Table:
        return _pack_shard(postings, k)

    def score_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _top_k_in_stripe(batches, k)

    parallelism = search_terms.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, math.ceil(searches * k / RESULTS_PER_BLOCK))
    num_shards = impacts.count() // POSTINGS_PER_SHARD + 1
    shards = (
        impacts.select(
            "term",
            "article_id",
            "impact",
            hash_partition_id("article_id", num_shards).alias("shard"),
        )
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, "shard int, articles binary, lists binary")
        .repartitionById(math.ceil(num_shards / SHARDS_PER_STRIPE), "shard")
    )
    entry = F.struct("term", F.col("weight").cast("double").alias("weight"))
    blocks = (
        search_terms.groupBy("search")
        .agg(F.sort_array(F.collect_list(entry)).alias("wanted"))
        .withColumn("block", hash_partition_id("search", num_blocks))
        .groupBy("block")
        .applyInArrow(_pack_search_block, "block int, searches binary")
        .repartitionById(num_blocks, "block")
    )
    pairs = shards.crossJoin(blocks.hint("shuffle_replicate_nl"))[
        "searches", "articles", "lists"
    ]
    schema = (
        f"search {dict(search_terms.dtypes)['search']}, article_id string, score double"
    )
    return top_scores(
        pairs.mapInArrow(score_stripe, schema), ["search"], "article_id", k
    )

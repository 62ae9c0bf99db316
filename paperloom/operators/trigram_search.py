"""Fuzzy matching by the Jaccard similarity of trigram sets."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.matrices import to_vectors
from paperloom.functions.text import has_terms, trigrams
from paperloom.operators import selection
from paperloom.operators.partitioning import (
    lookup,
    repartition_if_small,
    task_count,
    tiled_join,
)
from paperloom.operators.ranking import first_per_key
from paperloom.sources.scratch import materialize

# Sets with similarity s collide in at least one of b bands of r MinHash values with probability
# 1 - (1 - s^r)^b.
_BAND_HASHES = 8
_RECALL_AT_THRESHOLD = 0.995


def _jaccard_similarity(
    overlap: Column, left_size: Column, right_size: Column
) -> Column:
    return (overlap / (left_size + right_size - overlap)).alias("similarity")


def suggest_keywords(
    articles: DataFrame, queries: DataFrame, threshold: float
) -> DataFrame:
    """Return the stored keywords that fuzzy-match each query, with their article counts."""

    def explode_trigrams(df: DataFrame, text_col: str, size_col: str) -> DataFrame:
        with_trigrams = df.withColumn("trigrams", trigrams(F.col(text_col)))
        return with_trigrams.select(
            *df.columns,
            F.size("trigrams").alias(size_col),
            F.explode("trigrams").alias("trigram"),
        )

    keyword_counts = selection.facet_counts(articles, ["keywords"]).select(
        F.col("facet_value").alias("keyword"), "articles"
    )
    keyword_counts = keyword_counts.repartition(
        task_count(keyword_counts.sparkSession), "keyword"
    )
    query_trigrams = explode_trigrams(
        queries.select("query_id", "query_text"), "query_text", "query_size"
    )
    similarity = _jaccard_similarity(
        F.count("*"), F.max("query_size"), F.max("keyword_size")
    )
    return (
        explode_trigrams(keyword_counts, "keyword", "keyword_size")
        .join(query_trigrams, "trigram")
        .groupBy("query_id", "keyword")
        .agg(similarity, F.max("articles").alias("articles"))
        .filter(F.col("similarity") >= threshold)
    )


def _band_keys(elements: Column, threshold: float) -> Column:
    """Compute MinHash LSH band keys (Broder, 1997) for non-empty sets.

    Similar sets are likely to share at least one key.
    """
    hashes_per_band = max(
        1, min(_BAND_HASHES, int(np.log(0.05) / np.log(min(threshold, 0.99))))
    )
    miss_probability = 1 - min(threshold, 0.99) ** hashes_per_band
    num_bands = int(
        np.ceil(np.log(1 - _RECALL_AT_THRESHOLD) / np.log(miss_probability))
    )
    rng = np.random.default_rng(1997)
    factors, offsets = (
        rng.integers(2**32, size=(2, num_bands * hashes_per_band), dtype=np.uint32) | 1
    )
    band_weights = rng.integers(
        2**63, size=(num_bands, hashes_per_band), dtype=np.int64
    )

    @F.arrow_udf("array<bigint>")
    def min_hash_bands(hash_sets: pa.Array) -> pa.Array:
        hashes = hash_sets.flatten().to_numpy().view(np.uint32)
        starts = hash_sets.offsets.to_numpy()[:-1] - hash_sets.offsets[0].as_py()
        signatures = np.column_stack(
            [
                np.minimum.reduceat(hashes * a + b, starts)
                for a, b in zip(factors, offsets)
            ]
        )
        return to_vectors(
            (signatures.reshape(-1, *band_weights.shape) * band_weights).sum(axis=2)
        )

    return min_hash_bands(F.transform(elements, lambda element: F.hash(element)))


def similar_titles(
    articles: DataFrame, left_source: str, right_source: str, threshold: float
) -> DataFrame:
    """Return ``(left_id, right_id, similarity)`` for similar article titles across two sources.

    Titles are deduplicated by trigram set before comparison. Candidate pairs come from MinHash LSH
    and are verified by exact Jaccard similarity, so there are no false positives. The false
    negative rate is about 0.5% at the threshold, lower above it, and zero for identical sets.
    """
    with_titles = articles.filter(
        F.col("source").isin(left_source, right_source) & has_terms(F.col("title"))
    )
    titles = materialize(
        repartition_if_small(with_titles)
        .select(
            "id", "source", F.sort_array(trigrams(F.col("title"))).alias("trigrams")
        )
        .withColumn("shape", F.unhex(F.md5(F.array_join("trigrams", ""))))
    )
    distinct_titles = first_per_key(titles, ["source", "shape"], ["id"])
    banded_titles = materialize(
        distinct_titles.repartition(
            task_count(titles.sparkSession), "shape"
        ).withColumn("bands", _band_keys(F.col("trigrams"), threshold))
    )

    def split_by_source(
        df: DataFrame, cols_to_prefix: list[str], *shared_cols: Column
    ) -> list[DataFrame]:
        return [
            df.filter(F.col("source") == source).select(
                *(F.col(name).alias(f"{side}_{name}") for name in cols_to_prefix),
                *shared_cols,
            )
            for side, source in (("left", left_source), ("right", right_source))
        ]

    left_bands, right_bands = split_by_source(
        banded_titles, ["shape"], F.explode("bands").alias("band")
    )
    left_sets, right_sets = split_by_source(banded_titles, ["shape", "trigrams"])
    left_ids, right_ids = split_by_source(titles, ["shape", "id"])

    pair_keys = ("left_shape", "right_shape")
    candidates = (
        tiled_join(left_bands, right_bands, ["band"], pair_keys)
        .select(*pair_keys)
        .distinct()
    )
    overlap = F.size(F.array_intersect("left_trigrams", "right_trigrams"))
    matches = materialize(
        lookup(
            lookup(candidates, left_sets, ["left_shape"]), right_sets, ["right_shape"]
        )
        .select(
            *pair_keys,
            _jaccard_similarity(
                overlap, F.size("left_trigrams"), F.size("right_trigrams")
            ),
        )
        .filter(F.col("similarity") >= threshold)
    )
    return tiled_join(
        left_ids.join(matches, "left_shape"),
        right_ids.join(matches.select(*pair_keys), "right_shape"),
        pair_keys,
        ("left_id", "right_id"),
    ).select("left_id", "right_id", "similarity")

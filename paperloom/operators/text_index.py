"""Inverted index and BM25 search over titles and abstracts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.analysis import index_terms
from paperloom.operators.max_score import top_sums
from paperloom.operators.partitioning import (
    collect_if_small,
    count_elements,
    lookup,
    repartition_if_small,
    with_column_once,
)
from paperloom.sources.scratch import materialize

FIELDS = ("title", "abstract")

# Sentinel term that cannot occur in text, with one posting per article and field. Searches read
# corpus statistics from it, and it lets a revision with no terms replace older postings.
_MARKER = ""

# Maximum number of query terms to push down to the index scan as a filter.
MAX_PUSHED_TERMS = 2_000

# BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1, B = 1.2, 0.75


def _content_hash() -> Column:
    return F.xxhash64(*(F.coalesce(name, F.lit("")) for name in FIELDS))


def index(articles: DataFrame, revised: bool = False) -> DataFrame:
    """Build the index rows ``(article_id, field, term, tf, field_length, digest)`` for articles.

    Terms are extracted and counted within each partition, so no postings are shuffled. Marker rows
    carry a content hash, unless the text is ``revised`` and therefore overrides the archive.
    """
    texts = F.map_from_arrays(F.lit(list(FIELDS)), F.array(*FIELDS))
    fields = repartition_if_small(articles).select(
        F.col("id").alias("article_id"),
        F.when(~F.lit(revised), _content_hash()).alias("digest"),
        texts.alias("texts"),
    )
    fields = fields.select(
        "article_id", "digest", F.explode("texts").alias("field", "text")
    )
    tokenized = with_column_once(fields, "terms", index_terms(F.col("text")))
    with_lengths = tokenized.withColumn("field_length", F.size("terms"))
    term_counts = count_elements(
        with_lengths, F.array_append("terms", _MARKER), "term", "tf"
    )
    digest = F.when(F.col("term") == _MARKER, F.col("digest")).alias("digest")
    return term_counts.select(
        "article_id", "field", "term", "tf", "field_length", digest
    )


def _marker_rows(index_df: DataFrame) -> DataFrame:
    return index_df.filter((F.col("term") == _MARKER) & (F.col("field") == FIELDS[0]))


def indexed_ids(index_df: DataFrame) -> DataFrame:
    return _marker_rows(index_df).select(F.col("article_id").alias("id"))


def find_unindexed_articles(articles: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return articles whose index entry is missing or stale. Revised entries count as current."""
    is_current = F.col("digest").isNull() | (F.col("digest") == F.col("current"))
    stale = articles.select("id", _content_hash().alias("current")).join(
        _marker_rows(index_df),
        (F.col("id") == F.col("article_id")) & is_current,
        "left_anti",
    )
    return articles.join(materialize(stale), "id", "left_semi")


def sort_for_storage(index_df: DataFrame) -> DataFrame:
    """Sort each partition by term, so that searches can skip data pages for unrelated terms."""
    return index_df.sortWithinPartitions("term")


def postings(index_df: DataFrame) -> DataFrame:
    """Return the index's postings, excluding marker rows."""
    return index_df.filter(F.col("term") != _MARKER).drop("digest")


def term_statistics(index_df: DataFrame) -> DataFrame:
    """Compute document frequency (``articles``) and total ``occurrences`` per field and term."""
    return (
        postings(index_df)
        .groupBy("field", "term")
        .agg(F.count("*").alias("articles"), F.sum("tf").alias("occurrences"))
    )


def bm25_idf(doc_count: Column, doc_freq: Column) -> Column:
    """Compute the BM25 IDF of a term that appears in ``doc_freq`` of ``doc_count`` documents."""
    return F.log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))


def bm25_tf_weight(
    tf: Column, relative_length: Column, k1: float = K1, b: float = B
) -> Column:
    """Compute the BM25 TF weight. ``relative_length`` is document length divided by the mean."""
    return tf * (k1 + 1) / (tf + k1 * (1 - b + b * relative_length))


def _term_impacts(index_df: DataFrame, k1: float, b: float) -> DataFrame:
    """Compute each term's query-independent contribution to each article's score."""
    field_stats = (
        index_df.filter((F.col("term") == _MARKER) & (F.col("field_length") > 0))
        .groupBy("field")
        .agg(F.count("*").alias("filled"), F.avg("field_length").alias("mean_length"))
    )
    idf_weights = (
        term_statistics(index_df)
        .join(F.broadcast(field_stats), "field")
        .withColumn("idf", bm25_idf(F.col("filled"), F.col("articles")))
    )
    tf_weight = bm25_tf_weight(
        F.col("tf"), F.col("field_length") / F.col("mean_length"), k1, b
    )
    return (
        lookup(postings(index_df), idf_weights, ["field", "term"])
        .groupBy("term", "article_id")
        .agg(F.sum(F.col("idf") * tf_weight).alias("impact"))
    )


def bm25(
    index_df: DataFrame, queries: DataFrame, k: int, k1: float = K1, b: float = B
) -> DataFrame:
    """Return each query's top ``k`` articles by BM25 (Robertson and Zaragoza, 2009).

    Scores are summed over fields. Queries with the same terms are scored once, and ``max_score``
    prunes most postings.
    """
    query_terms = F.sort_array(F.array_distinct(index_terms(F.col("query_text"))))
    tokenized = materialize(queries.select("query_id", query_terms.alias("terms")))
    terms = tokenized.select(
        F.explode(F.array_append("terms", _MARKER)).alias("term")
    ).distinct()
    pushdown_terms = collect_if_small(terms, MAX_PUSHED_TERMS)
    if pushdown_terms is None:
        index_df = lookup(index_df, materialize(terms), ["term"], "left_semi")
    else:
        index_df = index_df.filter(
            F.col("term").isin(pushdown_terms["term"].to_pylist())
        )
    impacts = materialize(_term_impacts(materialize(index_df), k1, b))
    top_hits = top_sums(tokenized.select("terms").distinct(), impacts, k)
    return lookup(tokenized, top_hits, ["terms"]).drop("terms")

"""BM25 search using the extracted keywords of articles and readers as queries.

No embeddings are required, so articles that have not been encoded are covered too. Postings and
IDF values come from the stored term counts, so no text is read. There is one query per article or
reader, so the cost would be quadratic in the corpus size without ``max_score`` pruning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.operators.engagement import (
    PAIR_KEYS,
    RECENT_ARTICLES,
    repartition_by_reader,
    recent_pairs,
)
from paperloom.operators.max_score import top_sums, top_weighted_sums
from paperloom.operators.partitioning import lookup, with_column_once
from paperloom.operators.ranking import top_scores
from paperloom.operators.text_index import bm25_idf, bm25_tf_weight
from paperloom.sources.scratch import materialize

# Number of top-weighted keywords in each reader's query.
KEYWORDS_PER_READER = 10


def _term_impacts(counts: DataFrame, deltas: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute the BM25 contribution of each of ``terms`` per article, rounded up to 6 decimals."""
    doc_length = F.aggregate(
        "counts.tf", F.lit(0).cast("long"), lambda acc, tf: acc + tf
    )
    non_empty_docs = with_column_once(counts, "length", doc_length).filter("length > 0")
    num_docs, mean_length = non_empty_docs.agg(F.count("*"), F.avg("length")).first()
    term_idfs = (
        deltas.groupBy(F.col("keyword").alias("term"))
        .agg(bm25_idf(F.lit(num_docs), F.sum("articles")).alias("idf"))
        .join(terms.distinct(), "term", "left_semi")
    )
    postings = non_empty_docs.select(
        "id", "length", F.inline("counts").alias("term", "tf")
    )
    raw_impact = F.col("idf") * bm25_tf_weight(
        F.col("tf"), F.col("length") / F.lit(mean_length)
    )
    impact = (F.ceil(raw_impact * 1e6) / 1e6).alias("impact")
    matched_postings = lookup(postings, term_idfs, ["term"])
    return materialize(
        matched_postings.select("term", F.col("id").alias("article_id"), impact)
    )


def similar_articles(
    keyword_lists: DataFrame, counts: DataFrame, deltas: DataFrame, k: int
) -> DataFrame:
    """Return ``(article_id, neighbour_id, rank, score)`` for each article's top keyword matches.

    See ``keywords.from_counts`` for the keyword lists, term counts and deltas. Self-matches are
    excluded and ties are broken by id. Articles with identical keywords share one query, and
    articles without keywords are omitted.
    """
    queries = keyword_lists.select(
        "id", F.sort_array("keywords_extracted").alias("terms")
    )
    impacts = _term_impacts(
        counts, deltas, queries.select(F.explode("terms").alias("term"))
    )
    top_hits = top_sums(materialize(queries.select("terms").distinct()), impacts, k + 1)
    neighbours = lookup(queries, top_hits, ["terms"]).filter("id != article_id")
    pairs = neighbours.select("id", "article_id", "score").toDF(
        "article_id", "neighbour_id", "score"
    )
    return top_scores(pairs, ["article_id"], "neighbour_id", k)


def reader_keywords(pairs: DataFrame, keyword_lists: DataFrame) -> DataFrame:
    """Return ``(user_id, term, weight)`` for each reader's top keywords by summed pair weight."""
    joined = repartition_by_reader(
        lookup(
            pairs, keyword_lists.withColumnRenamed("id", "article_id"), ["article_id"]
        )
    )
    exploded = joined.select(
        "user_id", F.explode("keywords_extracted").alias("term"), "weight"
    )
    weights = exploded.groupBy("user_id", "term").agg(F.sum("weight").alias("weight"))
    return top_scores(weights, ["user_id"], "term", KEYWORDS_PER_READER, "weight").drop(
        "rank"
    )


def recommend_for_readers(
    pairs: DataFrame,
    keyword_lists: DataFrame,
    counts: DataFrame,
    deltas: DataFrame,
    k: int,
) -> DataFrame:
    """Return ``(user_id, article_id, rank, score)`` for each reader's top weighted keyword matches.

    Each reader's recent articles are excluded, and readers without keywords are omitted.
    """
    queries = materialize(reader_keywords(pairs, keyword_lists)).withColumnRenamed(
        "user_id", "search"
    )
    impacts = _term_impacts(counts, deltas, queries.select("term"))
    top_hits = top_weighted_sums(queries, impacts, k + RECENT_ARTICLES)
    candidates = top_hits.select(
        F.col("search").alias("user_id"), "article_id", "score"
    )
    eligible = candidates.join(recent_pairs(pairs), list(PAIR_KEYS), "left_anti")
    return top_scores(eligible, ["user_id"], "article_id", k)

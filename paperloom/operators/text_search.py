"""Term-based search that evaluates a whole table of queries in one pass over the articles.

Query terms are equi-joined to article terms. The planner broadcasts the query terms when their
table is small; otherwise it shuffles by term and splits partitions skewed by common terms.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.text import clean, terms, title_and_abstract
from paperloom.operators import keywords, selection, stages
from paperloom.operators.partitioning import lookup, repartition_if_small
from paperloom.operators.ranking import first_per_key, top_k, top_scores
from paperloom.settings import WATCHED_CATEGORIES
from paperloom.sources.scratch import materialize

# Score contributed by one occurrence of a query term in each field.
TITLE_WEIGHT = 3
KEYWORD_WEIGHT = 2
ABSTRACT_WEIGHT = 1


def query_terms(queries: DataFrame) -> DataFrame:
    """Return one row per query and distinct ``term``, with the query's ``term_count``."""
    distinct_terms = F.array_distinct(terms(F.col("query_text")))
    return queries.select(
        "query_id",
        F.size(distinct_terms).alias("term_count"),
        F.explode(distinct_terms).alias("term"),
    )


def _weighted_occurrences(
    articles: DataFrame, fields: Sequence[tuple[Column, int]]
) -> DataFrame:
    """Return an ``(article_id, term, weight)`` row per term occurrence in the weighted fields."""
    texts = (
        F.struct(text.alias("text"), F.lit(weight).alias("weight"))
        for text, weight in fields
    )
    return articles.select("id", F.inline(F.array(*texts))).select(
        F.col("id").alias("article_id"),
        F.explode(terms(F.col("text"))).alias("term"),
        "weight",
    )


def _rank_by_term_weight(
    occurrences: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    scores = (
        occurrences.join(query_terms(queries), "term")
        .groupBy("query_id", "article_id")
        .agg(F.sum("weight").alias("score"))
    )
    return top_scores(scores, ["query_id"], "article_id", k)


def weighted_search(archive: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's top raw articles by weighted matches in title, keywords and abstract."""
    fields = [
        (F.col("title"), TITLE_WEIGHT),
        (F.array_join("keywords", " "), KEYWORD_WEIGHT),
        (F.col("abstract"), ABSTRACT_WEIGHT),
    ]
    return _rank_by_term_weight(
        _weighted_occurrences(repartition_if_small(archive), fields), queries, k
    )


def enriched_search(archive: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Rank like ``weighted_search``, using valid articles' cleaned text and extracted keywords."""
    valid_articles, _ = stages.validate_archive(archive)
    text_columns = (clean(F.col(name)).alias(name) for name in ("title", "abstract"))
    cleaned = materialize(
        repartition_if_small(valid_articles).select("id", *text_columns)
    )
    text_occurrences = _weighted_occurrences(
        cleaned, [(F.col("title"), TITLE_WEIGHT), (F.col("abstract"), ABSTRACT_WEIGHT)]
    )
    keyword_occurrences = keywords.extract(cleaned).select(
        "article_id",
        F.col("keyword").alias("term"),
        F.lit(KEYWORD_WEIGHT).alias("weight"),
    )
    return _rank_by_term_weight(
        text_occurrences.unionByName(keyword_occurrences), queries, k
    )


def match_all_terms(
    articles: DataFrame, queries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``(query_id, *keys)`` where title and abstract together contain every query term.

    The ``keys`` columns must uniquely identify a row of ``articles``.
    """
    distinct_terms = F.array_distinct(terms(title_and_abstract()))
    return (
        repartition_if_small(articles)
        .select(*keys, F.explode(distinct_terms).alias("term"))
        .join(query_terms(queries), "term")
        .groupBy("query_id", *keys)
        .agg((F.count("*") == F.max("term_count")).alias("complete"))
        .filter("complete")
        .drop("complete")
    )


def filter_by_categories(
    articles: DataFrame, categories: Sequence[str] = WATCHED_CATEGORIES
) -> DataFrame:
    return articles.filter(selection.holds_any(F.col("arxiv_categories"), categories))


def watched_matches(archive: DataFrame, queries: DataFrame) -> DataFrame:
    """Return articles in watched categories that contain every query term, with their date."""
    articles = selection.with_typed_date(
        filter_by_categories(archive)
    ).withColumnRenamed("id", "article_id")
    return match_all_terms(articles, queries, ["article_id", "publication_date"])


def newest_matches(archive: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's latest ``k`` ``watched_matches``, with its total match count."""
    matches = materialize(watched_matches(archive, queries))
    totals = matches.groupBy("query_id").agg(F.count("*").alias("total_matches"))
    latest = top_k(
        matches, ["query_id"], [F.desc_nulls_last("publication_date"), "article_id"], k
    )
    return latest.join(totals, "query_id").select(
        "query_id", "article_id", "rank", "publication_date", "total_matches"
    )


def faceted_search(
    archive: DataFrame, queries: DataFrame, facets: Sequence[str], k: int
) -> DataFrame:
    """Return each facet's ``k`` most frequent values among articles matching every query term."""
    hits = materialize(match_all_terms(archive, queries, ["id"]))
    totals = hits.groupBy("query_id").agg(F.count("*").alias("total_hits"))
    counts = selection.facet_counts(archive.join(hits, "id"), facets, per=["query_id"])
    top_values = top_k(
        counts, ["query_id", "facet"], [F.desc("articles"), "facet_value"], k
    )
    return top_values.join(totals, "query_id").select(
        "query_id", "facet", "facet_value", "rank", "articles", "total_hits"
    )


def browse(
    gold: DataFrame,
    queries: DataFrame,
    filters: Mapping[str, selection.ArticleFilter],
    facets: Sequence[str],
) -> DataFrame:
    """Count ``articles`` per facet value and ``total_hits`` for each selection.

    Each entry in ``filters`` defines a ``selection``. Each query also gets a ``keyword`` selection:
    the articles whose extracted keywords include any of its terms.
    """
    group_keys = ["selection", "query_id"]
    facets = list(facets)
    keyword_hits = (
        gold.select("id", *facets, F.explode("keywords_extracted").alias("term"))
        .join(query_terms(queries), "term")
        .select(F.lit("keyword").alias("selection"), "query_id", "id", *facets)
        .distinct()
    )
    filtered = selection.filter_articles(gold, None, filters)
    filtered = filtered.withColumnRenamed("filter_name", "selection")
    hits = materialize(
        keyword_hits.unionByName(
            filtered.select("selection", "id", *facets), allowMissingColumns=True
        )
    )
    totals = hits.groupBy(F.struct(*group_keys).alias("of")).agg(
        F.count("*").alias("total_hits")
    )
    counts = selection.facet_counts(hits, facets, group_keys).withColumn(
        "of", F.struct(*group_keys)
    )
    return lookup(counts, totals, ["of"]).drop("of")


def fuse_rankings(
    text_hits: DataFrame, vector_hits: DataFrame, k: int, rank_constant: int = 60
) -> DataFrame:
    """Merge rankings per query by reciprocal rank fusion (Cormack, Clarke and Buettcher, 2009)."""
    join_keys = ["query_id", "article_id"]
    joined = text_hits.select(*join_keys, F.col("rank").alias("text_rank")).join(
        vector_hits.select(*join_keys, F.col("rank").alias("vector_rank")),
        join_keys,
        "full",
    )
    text_score, vector_score = (
        F.coalesce(1 / (rank_constant + F.col(rank)), F.lit(0.0))
        for rank in ("text_rank", "vector_rank")
    )
    scored = joined.withColumn("score", text_score + vector_score)
    return top_scores(scored, ["query_id"], "article_id", k)


def domain_agreement(
    hits: DataFrame, archive: DataFrame, queries: DataFrame, domain_terms: DataFrame
) -> DataFrame:
    """Return one row: the number of hits compared and the fraction matching their query's domain.

    A hit is compared only if both it and its query have a domain. A query's domain is the most
    frequent one among the articles that contain all its terms.
    """
    domains = materialize(keywords.domain_votes(archive, domain_terms))
    matches = match_all_terms(archive, queries, ["id"]).withColumnRenamed(
        "id", "article_id"
    )
    votes = (
        lookup(matches, domains, ["article_id"]).groupBy("query_id", "domain").count()
    )
    query_domains = first_per_key(votes, ["query_id"], [F.desc("count"), "domain"])
    labelled_hits = lookup(hits, domains, ["article_id"]).join(
        query_domains.select("query_id", F.col("domain").alias("wanted")), "query_id"
    )
    is_match = (F.col("domain") == F.col("wanted")).cast("int")
    return labelled_hits.agg(
        F.count("*").alias("compared"), F.avg(is_match).alias("agreement")
    )

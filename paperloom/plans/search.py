"""Jobs that run the saved search queries and compute relationships between articles."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom import schemas
from paperloom.operators import (
    article_messages,
    graphs,
    keyword_search,
    reports,
    selection,
    serving,
    text_index,
    text_search,
    trigram_search,
)
from paperloom.operators.partitioning import flag_matches, repartition_if_small
from paperloom.operators.vector_index import VectorIndex, recall_per_query
from paperloom.operators.vector_search import (
    article_points,
    exact_neighbours,
    query_points,
)
from paperloom.plans import derived
from paperloom.settings import DEFAULT_AS_OF, DEFAULT_MODEL
from paperloom.sources.scratch import materialize
from paperloom.sources.warehouse import Warehouse


def _get_current_text_index(warehouse: Warehouse) -> DataFrame:
    """Refresh and return the stored text index, or index the archive on the fly if none exists."""
    if warehouse.table(schemas.TEXT_INDEX).exists():
        return derived.text_index_rows(warehouse)
    return text_index.index(warehouse.read(schemas.ARTICLES_RAW))


def _to_search_hits(neighbours: DataFrame, *extra_columns: str) -> DataFrame:
    renamed = neighbours.withColumnsRenamed(
        {"item_id": "article_id", "score": "similarity"}
    )
    return renamed.select(
        "query_id", "article_id", "rank", "similarity", *extra_columns
    )


def _search_within_articles(
    warehouse: Warehouse, articles: DataFrame, k: int
) -> DataFrame:
    points = article_points(warehouse.read(schemas.ARTICLE_VECTORS))
    queries = query_points(warehouse.read(schemas.SEARCH_QUERIES))
    return _to_search_hits(
        exact_neighbours(queries, points.join(articles, "id", "left_semi"), k)
    )


def build_text_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored inverted index from all titles and abstracts and return its postings."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return text_index.postings(derived.text_index_rows(warehouse, recreate=True))


def update_text_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and revised articles into the stored text index and return its term statistics.

    Only topic messages and archived articles missing from the index are analysed and written.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    table = warehouse.table(schemas.TEXT_INDEX)
    derived.text_index_rows(warehouse)
    messages = warehouse.read(schemas.TOPIC_MESSAGES)
    received_articles = article_messages.received(messages, ["id", *text_index.FIELDS])
    updates = text_index.index(
        article_messages.get_latest_revisions(received_articles), revised=True
    )
    table.merge(text_index.sort_for_storage(updates))
    return text_index.term_statistics(table.read())


def bm25_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, k: int = 100
) -> DataFrame:
    """Return the top ``k`` articles for each saved query, ranked by BM25."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return text_index.bm25(
        _get_current_text_index(warehouse), warehouse.read(schemas.SEARCH_QUERIES), k
    )


def weighted_text_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, k: int = 10
) -> DataFrame:
    """Search the raw archive with field weights of 3 (title), 2 (keywords) and 1 (abstract)."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return text_search.weighted_search(
        warehouse.read(schemas.ARTICLES_RAW), warehouse.read(schemas.SEARCH_QUERIES), k
    )


def enriched_text_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, k: int = 10
) -> DataFrame:
    """Search cleaned, valid articles, using extracted keywords instead of source keywords."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return text_search.enriched_search(
        warehouse.read(schemas.ARTICLES_RAW), warehouse.read(schemas.SEARCH_QUERIES), k
    )


def watched_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return all archived preprints in watched categories that contain every term of a query."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return text_search.watched_matches(
        warehouse.read(schemas.ARTICLES_RAW), warehouse.read(schemas.SEARCH_QUERIES)
    )


def newest_per_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, k: int = 50
) -> DataFrame:
    """Return each query's latest matching preprints in watched categories and total match count."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return text_search.newest_matches(
        warehouse.read(schemas.ARTICLES_RAW), warehouse.read(schemas.SEARCH_QUERIES), k
    )


def faceted_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    facets: Sequence[str] = ("source", "journal", "authors", "keywords"),
    k: int = 10,
) -> DataFrame:
    """Return the most frequent values of each facet among each query's hits."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return text_search.faceted_search(
        warehouse.read(schemas.ARTICLES_RAW),
        warehouse.read(schemas.SEARCH_QUERIES),
        facets,
        k,
    )


def browse_gold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    domains: Sequence[str] = ("genomics", "machine learning"),
    models: Sequence[str] = (DEFAULT_MODEL,),
    keywords: Sequence[str] = (),
) -> DataFrame:
    """Count gold articles by domain, extracted keyword and embedding model for several filters.

    ``all`` covers the whole table. ``domain_model`` covers articles that match one of ``domains``,
    one of ``models`` and, if provided, one of the extracted ``keywords``. ``keyword`` applies one
    filter per saved query.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    article_filter = selection.ArticleFilter(
        one_of={"domain": domains, "embedding_model": models},
        holds_any={"keywords_extracted": keywords} if keywords else {},
    )
    return text_search.browse(
        derived.gold(warehouse),
        warehouse.read(schemas.SEARCH_QUERIES),
        {"all": selection.ArticleFilter(), "domain_model": article_filter},
        ("domain", "keywords_extracted", "embedding_model"),
    )


def personalised_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str = DEFAULT_MODEL,
    k: int = 10,
    depth: int = 100,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rank gold articles per logged search by the mean of text relevance and profile similarity."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    gold = derived.gold(warehouse)
    profiles = derived.serving_profiles(warehouse, as_of)
    index = derived.gold_text_index(warehouse)
    searches = warehouse.read(schemas.RECOMMENDATION_LOGS)
    return serving.personalised_hits(searches, gold, index, profiles, model, k, depth)


def trigram_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = 0.3,
) -> DataFrame:
    """Suggest stored keywords for possibly misspelt queries using trigram similarity."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return trigram_search.suggest_keywords(
        warehouse.read(schemas.ARTICLES_RAW),
        warehouse.read(schemas.SEARCH_QUERIES),
        threshold,
    )


def match_preprints(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = 0.7,
) -> DataFrame:
    """Match preprints to their journal versions by title similarity."""
    archive = Warehouse(spark, data_dir, out_dir).read(schemas.ARTICLES_RAW)
    pairs = trigram_search.similar_titles(archive, "arxiv", "pubmed", threshold)
    return pairs.toDF("preprint_id", "article_id", "similarity")


def cosine_top_k(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, k: int = 10
) -> DataFrame:
    """Find each query's nearest articles by exact cosine similarity within its embedding model."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    queries = query_points(warehouse.read(schemas.SEARCH_QUERIES))
    points = article_points(warehouse.read(schemas.ARTICLE_VECTORS))
    return _to_search_hits(exact_neighbours(queries, points, k))


def approximate_top_k(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = 10,
    recreate: bool = False,
) -> DataFrame:
    """Add missing vectors to the stored index, then run an approximate nearest neighbour search.

    ``recreate`` rebuilds the index from scratch.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    queries = query_points(warehouse.read(schemas.SEARCH_QUERIES))
    return _to_search_hits(derived.vector_index(warehouse, recreate).search(queries, k))


def update_vector_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    new_since: datetime = datetime(2025, 1, 1, tzinfo=UTC),
    k: int = 10,
) -> DataFrame:
    """Index the older vectors, then incrementally add the newer ones, searching after each load.

    Each hit includes whether it came from the incremental load and how many vectors were indexed
    for its model at that point.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    vectors = repartition_if_small(warehouse.read(schemas.ARTICLE_VECTORS))
    queries = query_points(warehouse.read(schemas.SEARCH_QUERIES))
    is_new = (F.col("computed_at") >= F.lit(new_since)).eqNullSafe(True)
    new_keys = vectors.filter(is_new).select("embedding_model", "article_id")

    def load_and_search(batch: DataFrame, excluded: DataFrame) -> DataFrame:
        table = warehouse.table(schemas.VECTOR_INDEX)
        derived.update_index(
            table, article_points(batch), lambda members: members.limit(0)
        )
        index = VectorIndex.from_rows(table.read())
        # Exclude the next load's vectors, which a previous run may already have stored.
        members = index.members.join(
            excluded.toDF("model", "id"), ["model", "id"], "left_anti"
        )
        hits = materialize(replace(index, members=members).search(queries, k))
        flagged = flag_matches(hits, new_keys.toDF("model", "item_id"), "is_new")
        vector_counts = members.groupBy("model").agg(F.count("*").alias("indexed"))
        return _to_search_hits(
            flagged.join(vector_counts, "model"), "is_new", "indexed"
        )

    initial_hits = load_and_search(vectors.filter(~is_new), new_keys)
    update_hits = load_and_search(vectors.filter(is_new), new_keys.limit(0))
    return reports.union_with_label(
        {"initial": initial_hits, "update": update_hits}, "load_name"
    )


def vector_index_recall(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, k: int = 10
) -> DataFrame:
    """Compute the vector index's recall per query, using exact search as the ground truth.

    Recall drops as the corpus drifts away from the index's cells, which signals when to rebuild.
    """
    exact_hits = cosine_top_k(spark, data_dir, out_dir, k=k)
    return recall_per_query(
        approximate_top_k(spark, data_dir, out_dir, k=k), exact_hits
    )


def filtered_vector_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sources: Sequence[str] = ("pubmed", "arxiv"),
    since: date = date(2023, 1, 1),
    k: int = 10,
) -> DataFrame:
    """Find each query's nearest articles, pre-filtered by source and publication date."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    article_filter = selection.ArticleFilter(
        one_of={"source": sources}, at_least={"publication_date": since}
    )
    archive = selection.with_typed_date(warehouse.read(schemas.ARTICLES_RAW))
    eligible = archive.filter(article_filter.on_columns())
    hits = materialize(_search_within_articles(warehouse, eligible, k))
    return hits.join(eligible, hits.article_id == eligible.id).select(
        *hits.columns, "title", "publication_date"
    )


def hybrid_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = 10,
    depth: int = 100,
) -> DataFrame:
    """Fuse the top ``depth`` results from both full-text and vector search into one ranking."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    text_hits = bm25_search(spark, data_dir, out_dir, k=depth)
    vector_hits = _search_within_articles(
        warehouse, warehouse.read(schemas.ARTICLES_RAW), depth
    )
    return text_search.fuse_rankings(text_hits, vector_hits, k)


def related_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, k: int = 10
) -> DataFrame:
    """Return each embedded article's nearest neighbours within the same embedding model."""
    neighbours = derived.related_articles(Warehouse(spark, data_dir, out_dir), k)
    return neighbours.toDF(
        "embedding_model", "article_id", "neighbour_id", "rank", "similarity"
    )


def similar_by_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, k: int = 10
) -> DataFrame:
    """Find similar articles by keyword for each valid article, with or without an embedding."""
    keyword_tables = derived.keyword_tables(Warehouse(spark, data_dir, out_dir))
    return keyword_search.similar_articles(*keyword_tables, k)


def citation_rank(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each archived article's influence in the citation graph."""
    return graphs.citation_rank(
        Warehouse(spark, data_dir, out_dir).read(schemas.ARTICLES_RAW)
    )


def link_article_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link records of the same work, such as preprint versions and cross-source duplicates."""
    return graphs.link_records(
        Warehouse(spark, data_dir, out_dir).read(schemas.ARTICLES_RAW)
    )

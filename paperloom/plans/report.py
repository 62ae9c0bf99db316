"""Read-only jobs that report on users, articles and pipeline runs."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from paperloom import schemas
from paperloom.operators import arxiv, reports, selection
from paperloom.operators.selection import ArticleFilter
from paperloom.settings import DEFAULT_AS_OF
from paperloom.sources.warehouse import Warehouse

SAVED_FILTERS = {
    "recent_topics": ArticleFilter(
        holds_any={"keywords": ["genomics", "machine learning"]},
        at_least={"publication_date": date(2022, 1, 1)},
    ),
    "cited": ArticleFilter(
        one_of={"source": ["pubmed", "s2orc"]},
        non_empty=["doi"],
        at_least={"citations_count": 5},
        at_most={"citations_count": 500},
    ),
    "embedded_preprints": ArticleFilter(
        one_of={"journal": [arxiv.JOURNAL]},
        holds_any={"arxiv_categories": ["cs.LG", "q-bio.GN"]},
        at_least={"publication_date": date(2020, 1, 1)},
        at_most={"publication_date": date(2024, 12, 31)},
        embedded_by="biobert",
    ),
}
FACETS = (
    "source",
    "journal",
    "title",
    "authors",
    "keywords",
    "mesh_terms",
    "arxiv_categories",
)


def popular_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank all articles by user engagement, with mean rating and distinct user count."""
    return reports.popular_articles(
        Warehouse(spark, data_dir, out_dir).read(schemas.INTERACTIONS)
    )


def user_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize each user's activity: distinct articles, mean rating and last interaction."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return reports.user_stats(
        warehouse.read(schemas.APP_USERS), warehouse.read(schemas.INTERACTIONS)
    )


def approximate_audience(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute approximate distinct user and article counts per day, per month and overall."""
    return reports.audience_stats(
        Warehouse(spark, data_dir, out_dir).read(schemas.INTERACTIONS)
    )


def recent_interactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, k: int = 20
) -> DataFrame:
    """Return the latest ``k`` interactions for each user."""
    interactions = Warehouse(spark, data_dir, out_dir).read(schemas.INTERACTIONS)
    return selection.newest_per_user(interactions, "event_time", k).select(
        "user_id", "rank", "id", "article_id", "action_type", "event_time"
    )


def recent_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, k: int = 3
) -> DataFrame:
    """Return the latest ``k`` recommendation lists shown to each user."""
    logs = Warehouse(spark, data_dir, out_dir).read(schemas.RECOMMENDATION_LOGS)
    return selection.newest_per_user(
        logs.dropna(subset="user_id"), "logged_at", k
    ).select("user_id", "rank", "id", "algorithm", "results_ids", "logged_at")


def users_by_domain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    domains: Sequence[str] = ("genomics", "machine learning"),
) -> DataFrame:
    """Find users who declared any of the given research domains, flagging those who match all."""
    users = Warehouse(spark, data_dir, out_dir).read(schemas.APP_USERS)
    return selection.users_by_domain(users, domains)


def active_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """List the login sessions that are active at ``as_of``."""
    sessions = Warehouse(spark, data_dir, out_dir).read(schemas.LOGIN_SESSIONS)
    return selection.active_sessions(sessions, as_of)


def filter_articles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    filters: Mapping[str, ArticleFilter] = SAVED_FILTERS,
) -> DataFrame:
    """List the matching archived articles for each named filter."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    articles = selection.with_typed_date(warehouse.read(schemas.ARTICLES_RAW))
    matched = selection.filter_articles(
        articles, warehouse.read(schemas.ARTICLE_VECTORS), filters
    )
    return matched.select(
        "filter_name", "id", "source", "publication_date", "citations_count"
    )


def facet_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    facets: Sequence[str] = FACETS,
) -> DataFrame:
    """Count archived articles per exact value of each facet column."""
    archive = Warehouse(spark, data_dir, out_dir).read(schemas.ARTICLES_RAW)
    return selection.facet_counts(archive, facets)


def newest_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, k: int = 100
) -> DataFrame:
    """List the most recently collected and the most recently published articles."""
    archive = Warehouse(spark, data_dir, out_dir).read(schemas.ARTICLES_RAW)
    output_cols = ("id", "title", "collected_at", "publication_date")
    articles = selection.with_typed_date(archive).select(*output_cols)
    rankings = {
        "collected": selection.newest(articles, "collected_at", k),
        "published": selection.newest(articles, "publication_date", k),
    }
    return reports.union_with_label(rankings, "list_name").select(
        "list_name", "rank", *output_cols
    )


def latency_percentiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report recommendation volume, empty results and latency per algorithm and month."""
    logs = Warehouse(spark, data_dir, out_dir).read(schemas.RECOMMENDATION_LOGS)
    return reports.latency_percentiles(logs)


def job_log_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize the job log per job and stage."""
    return reports.job_log_summary(
        Warehouse(spark, data_dir, out_dir).read(schemas.JOB_LOGS)
    )

"""Jobs that parse landed PubMed and arXiv responses into articles."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paperloom import schemas
from paperloom.operators import (
    article_messages,
    articles,
    arxiv,
    collection,
    pubmed,
    stages,
)
from paperloom.plans import derived
from paperloom.settings import DEFAULT_AS_OF
from paperloom.sources.job_log import logged_stage, new_job_id, report_delivery
from paperloom.sources.scratch import materialize_with_metrics
from paperloom.sources.warehouse import Warehouse


def _collect_and_publish(
    warehouse: Warehouse,
    sources: Sequence[str] = tuple(collection.READERS),
    whole_texts: bool = False,
) -> DataFrame:
    """Parse the polls once, publish or quarantine each new record, and report delivery metrics."""
    records = collection.collect(warehouse.read(schemas.POLLS), sources, whole_texts)
    collected, counts = materialize_with_metrics(records, **articles.outcome_counts())
    warehouse.table(schemas.PUBLISHED_ARTICLES).insert_missing(
        collection.messages(collected)
    )
    warehouse.table(schemas.QUARANTINED_RECORDS).insert_missing(
        collection.get_unsent_records(collected)
    )
    report_delivery(warehouse, "+".join(sources), counts)
    return collected


def collect_pubmed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    whole_texts: bool = False,
) -> DataFrame:
    """Publish articles from landed PubMed responses and return the valid ones.

    Titles and abstracts are truncated at the first inline markup unless ``whole_texts`` is set.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    collected = _collect_and_publish(warehouse, [pubmed.SOURCE], whole_texts)
    return collection.filter_valid_articles(collected).select(
        "poll_id",
        "record_no",
        "id",
        "pmid",
        "title",
        "abstract",
        "journal",
        "collected_at",
    )


def collect_arxiv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    whole_texts: bool = False,
) -> DataFrame:
    """Publish articles from landed arXiv feeds and return the valid ones."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    collected = _collect_and_publish(warehouse, [arxiv.SOURCE], whole_texts)
    return collection.filter_valid_articles(collected).select(
        "poll_id",
        "record_no",
        "id",
        "arxiv_id",
        "title",
        "abstract",
        "authors",
        "publication_date",
        "doi",
        "journal",
        "collected_at",
    )


def collection_cycle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish both sources to one topic; store counters per query, per run and overall."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    counters = collection.collection_stats(
        warehouse.read(schemas.POLLS), _collect_and_publish(warehouse)
    )
    return warehouse.table(schemas.COLLECTION_COUNTERS).replace(counters)


def polls_to_silver(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Ingest polls through the topic into the archive and silver, and return the new articles.

    An id counts as new until it is archived, so the archive is written last. If a run fails before
    then, the next run retries the same records and its idempotent writes skip existing rows.
    An article too large for the topic is quarantined, and its id is not marked as seen.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    job_id = new_job_id()
    archive = warehouse.table(schemas.ARTICLES_RAW)
    with logged_stage(warehouse, job_id, "bronze"):
        _collect_and_publish(warehouse)
        published = article_messages.read_collected(
            warehouse.read(schemas.PUBLISHED_ARTICLES)
        )
        new_articles = collection.get_new_articles(published, archive.read())
    with logged_stage(warehouse, job_id, "silver"):
        silver = stages.silver(new_articles, job_id, as_of)
        derived.insert_missing(warehouse, schemas.SILVER_KEYS, silver)
        archive.append(new_articles)
    return silver.select(
        "id",
        "source",
        "poll_id",
        "copies",
        "text_combined",
        "publication_date",
        "collected_at",
    )


def unified_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the valid articles from both sources with all 18 fields, without publishing them."""
    polls = Warehouse(spark, data_dir, out_dir).read(schemas.POLLS)
    valid_articles = collection.filter_valid_articles(collection.parse_articles(polls))
    return valid_articles.select("poll_id", "record_no", *articles.FIELDS)


def parser_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the landed records that do not parse to a valid article, with the rejection reason."""
    polls = Warehouse(spark, data_dir, out_dir).read(schemas.POLLS)
    return collection.get_rejected_records(collection.parse_articles(polls))


def search_id_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the ranked ids from each PubMed search response."""
    return pubmed.search_result_ids(
        Warehouse(spark, data_dir, out_dir).read(schemas.POLLS)
    )


def fetch_by_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report which requested PubMed ids were delivered, landed elsewhere or are archived."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return pubmed.resolve_ids(
        warehouse.read(schemas.POLLS), warehouse.read(schemas.ARTICLES_RAW)
    )


def pubmed_dates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each PubMed record's publication date and the element it was parsed from."""
    return pubmed.publication_dates(
        Warehouse(spark, data_dir, out_dir).read(schemas.POLLS)
    )


def pubmed_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each PubMed record's authors, keywords, subject headings and first DOI."""
    return pubmed.extract_details(
        Warehouse(spark, data_dir, out_dir).read(schemas.POLLS)
    )


def pubmed_markup_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each PubMed record's full title and abstract, including text in inline markup."""
    return pubmed.texts_with_markup(
        Warehouse(spark, data_dir, out_dir).read(schemas.POLLS)
    )


def category_keywords(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each arXiv entry's categories and the human-readable keywords they map to."""
    return arxiv.category_keywords(
        Warehouse(spark, data_dir, out_dir).read(schemas.POLLS)
    )

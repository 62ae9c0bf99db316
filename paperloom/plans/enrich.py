"""Jobs that promote archived articles to the silver and gold layers and enrich them."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom import schemas
from paperloom.operators import (
    article_messages,
    catalog,
    encoders,
    keywords,
    language_models,
    stages,
    subjects,
)
from paperloom.operators.clustering import cluster_points
from paperloom.operators.constraints import CATALOG_CONSTRAINTS
from paperloom.operators.encoders import Encoder
from paperloom.operators.partitioning import flag_matches, repartition_if_small
from paperloom.operators.vector_search import article_points
from paperloom.plans import derived
from paperloom.settings import DEFAULT_AS_OF, DEFAULT_MODEL
from paperloom.sources.job_log import logged_stage, new_job_id
from paperloom.sources.scratch import materialize
from paperloom.sources.warehouse import Warehouse


def _load_catalog_entries(warehouse: Warehouse) -> DataFrame:
    """Read the catalog, falling back to the full archive with ``is_embedded`` set to false."""
    table = warehouse.table(schemas.ARTICLE_CATALOG)
    if table.exists():
        return table.read()
    archive = warehouse.read(schemas.ARTICLES_RAW).withColumn(
        "is_embedded", F.lit(False)
    )
    return catalog.entries(archive, F.col("collected_at"))


def _upsert_catalog(
    warehouse: Warehouse, entries: DataFrame, is_changed: Column
) -> None:
    table = warehouse.table(schemas.ARTICLE_CATALOG)
    table.merge(entries.filter(is_changed) if table.exists() else entries)


def pending_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the backlog of archived articles that still need processing or an embedding."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return stages.get_pending_articles(
        warehouse.read(schemas.ARTICLES_RAW), warehouse.read(schemas.ARTICLE_VECTORS)
    )


def silver_articles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the silver table: valid articles with cleaned text, encoder input and typed dates."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    valid, invalid = stages.validate_archive(warehouse.read(schemas.ARTICLES_RAW))
    warehouse.table(schemas.QUARANTINED_ARTICLES).replace(invalid)
    silver = stages.silver(repartition_if_small(valid), new_job_id(), as_of)
    stored = warehouse.table(schemas.ARTICLES_SILVER).replace(silver)
    return stored.drop("authors", "keywords", "journal", "citations_count", "language")


def gold_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each valid article to gold with its latest valid embedding, keywords and domain."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    valid, _ = stages.validate_archive(warehouse.read(schemas.ARTICLES_RAW))
    vectors = warehouse.read(schemas.ARTICLE_VECTORS)
    warehouse.table(schemas.QUARANTINED_VECTORS).replace(
        stages.get_rejected_vectors(vectors, valid)
    )
    return derived.gold(warehouse).select(
        "id",
        "source",
        "title",
        "doi",
        "embedding_model",
        "embedding_dims",
        "embedding_computed_at",
        "embedding",
    )


def advance_articles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Promote pending articles to silver and gold, and update their processing status.

    Statuses are written last, so articles from an interrupted run are reprocessed by the next one.
    The merges are idempotent.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    job_id = new_job_id()
    archive = warehouse.read(schemas.ARTICLES_RAW)
    vectors = warehouse.read(schemas.ARTICLE_VECTORS)
    with logged_stage(warehouse, job_id, "silver"):
        pending = materialize(stages.next_statuses(archive, vectors))
        valid, invalid = stages.validate_archive(pending)
        warehouse.table(schemas.QUARANTINED_ARTICLES).merge(invalid)
        warehouse.table(schemas.ARTICLES_SILVER).merge(
            stages.silver(valid, job_id, as_of)
        )
    with logged_stage(warehouse, job_id, "gold"):
        matched_vectors = vectors.join(
            valid, vectors.article_id == valid.id, "left_semi"
        )
        terms = warehouse.read(schemas.DOMAIN_TERMS)
        gold = stages.gold(
            valid, matched_vectors, terms, derived.article_keywords(warehouse)
        )
        warehouse.table(schemas.ARTICLES_GOLD).merge(gold)
        warehouse.table(schemas.ARTICLES_RAW).merge(
            stages.apply_status_changes(pending)
        )
    return stages.status_report(archive, pending)


def enriched_articles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write silver articles enriched with extracted keywords, domain and embedding metadata."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    valid, _ = stages.validate_archive(warehouse.read(schemas.ARTICLES_RAW))
    silver = stages.silver(repartition_if_small(valid), new_job_id(), as_of)
    embeddings = stages.get_latest_embeddings(warehouse.read(schemas.ARTICLE_VECTORS))
    terms = warehouse.read(schemas.DOMAIN_TERMS)
    keywords_df = derived.article_keywords(warehouse)
    enriched = stages.with_topics(silver, valid, terms, keywords_df).join(
        embeddings, "id", "left"
    )
    stored = warehouse.table(schemas.ARTICLES_ENRICHED).replace(enriched)
    return stored.select(
        "id",
        "source",
        "title_clean",
        "keywords_extracted",
        "domain",
        "embedding_model",
        "embedding_dims",
        "embedding_computed_at",
    )


def article_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the catalog from the archived articles that satisfy its constraints."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    accepted, rejected = CATALOG_CONSTRAINTS.enforce(
        warehouse.read(schemas.ARTICLES_RAW)
    )
    warehouse.table(schemas.QUARANTINED_CATALOG_ROWS).replace(rejected)
    flagged = stages.with_embedded_flag(
        accepted, warehouse.read(schemas.ARTICLE_VECTORS)
    )
    entries = catalog.entries(flagged, F.lit(as_of)).fillna(catalog.DEFAULTS)
    stored = warehouse.table(schemas.ARTICLE_CATALOG).replace(entries)
    return stored.drop("created_at", "updated_at")


def upsert_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert the latest valid message for each article into the catalog.

    If the catalog does not exist, it is initialized from the full archive with ``is_embedded`` set
    to false. ``article_catalog`` populates that flag.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    messages = warehouse.read(schemas.TOPIC_MESSAGES)
    parsed = materialize(
        article_messages.received(messages, ["id", *catalog.UPDATABLE_FIELDS])
    )
    quarantine = warehouse.table(schemas.QUARANTINED_REVISIONS)
    quarantine.insert_missing(article_messages.filter_invalid(parsed))
    revisions = article_messages.get_latest_revisions(parsed)
    merged = materialize(
        catalog.upsert(_load_catalog_entries(warehouse), revisions, as_of)
    )
    _upsert_catalog(warehouse, merged, F.col("action") != "kept")
    return merged.drop("publication_date", "is_embedded")


def extract_keywords(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, k: int = 5
) -> DataFrame:
    """Extract the ``k`` most distinctive terms of each archived article as keywords."""
    return keywords.extract(
        Warehouse(spark, data_dir, out_dir).read(schemas.ARTICLES_RAW), k
    )


def assign_domain(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label each archived article with the research domain that best matches its keywords."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return keywords.assign_domain(
        warehouse.read(schemas.ARTICLES_RAW), warehouse.read(schemas.DOMAIN_TERMS)
    )


def embed_articles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    encoder: Encoder | None = None,
    relearn: bool = False,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Embed each article's text as a unit vector and upsert it into the vector table.

    The default encoder is fitted on the archive once and saved. ``relearn`` fits a new version.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    archive = warehouse.read(schemas.ARTICLES_RAW)
    encoder = encoder or derived.term_space(warehouse, archive, relearn).encoder(spark)
    vectors = encoders.embed(archive, encoder)
    table = warehouse.table(schemas.ARTICLE_VECTORS)
    return table.merge(vectors.withColumn("computed_at", F.lit(as_of))).select(
        *vectors.columns
    )


def embed_backlog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    encoder: Encoder | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Embed only the articles without a valid vector and flag them as embedded in the catalog.

    Unflagged articles that already have a vector are flagged too, completing any interrupted run.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    archive = warehouse.read(schemas.ARTICLES_RAW)
    table = warehouse.table(schemas.ARTICLE_VECTORS)
    actions = materialize(stages.embedding_actions(archive, table.read()))
    has_vector = F.col("action") != "skipped"
    backlog = archive.join(
        actions.filter(F.col("action") == "embedded"), "id", "left_semi"
    )
    encoder = encoder or derived.term_space(warehouse, archive).encoder(spark)
    vectors = encoders.embed(backlog, encoder)
    upserted = table.merge(vectors.withColumn("computed_at", F.lit(as_of))).select(
        *vectors.columns
    )

    embedded_ids = actions.filter(has_vector).select("id")
    entries = flag_matches(_load_catalog_entries(warehouse), embedded_ids, "has_vector")
    entries = catalog.marked(entries, F.col("has_vector"), as_of)
    _upsert_catalog(warehouse, entries, F.col("marked"))
    report = actions.toDF("article_id", "action").withColumn("is_embedded", has_vector)
    return report.join(upserted, "article_id", "left")


def transformer_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str,
    model_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Embed every article with a pretrained language model and store the vectors under ``model``.

    ``model_dir`` must exist on all executors and contain ``model.onnx`` and ``tokenizer.json``.
    """
    encoder = encoders.model_encoder(
        model, partial(language_models.load_onnx, model_dir)
    )
    return embed_articles(spark, data_dir, out_dir, encoder=encoder, as_of=as_of)


def transformer_keyphrases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str,
    k: int = 5,
) -> DataFrame:
    """Extract the phrases most similar to each article's text using a pretrained language model."""
    archive = Warehouse(spark, data_dir, out_dir).read(schemas.ARTICLES_RAW)
    return language_models.extract_keyphrases(
        archive, partial(language_models.load_onnx, model_dir), k
    )


def classify_subject(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    trained_before: datetime = datetime(2025, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Train a classifier on older labeled preprints and predict every other article's subject."""
    archive = Warehouse(spark, data_dir, out_dir).read(schemas.ARTICLES_RAW)
    return subjects.classify(archive, trained_before)


def cluster_articles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = 10,
    model: str = DEFAULT_MODEL,
) -> DataFrame:
    """Discover research areas by unsupervised clustering of article embeddings."""
    vectors = Warehouse(spark, data_dir, out_dir).read(schemas.ARTICLE_VECTORS)
    return cluster_points(article_points(vectors, model), k)

"""Jobs that process JSON messages for the article and interaction topics, and import tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom import schemas
from paperloom.operators import (
    article_messages,
    articles,
    audit,
    imports,
    interaction_messages,
)
from paperloom.operators.partitioning import flag_matches
from paperloom.plans import derived
from paperloom.settings import ARTICLE_TOPIC, DEFAULT_AS_OF
from paperloom.sources.files import escape_glob
from paperloom.sources.job_log import report_delivery
from paperloom.sources.scratch import materialize_with_metrics
from paperloom.sources.warehouse import Warehouse


def publish_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish valid article submissions keyed by id and return the outcome of each message."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    submissions, counts = materialize_with_metrics(
        article_messages.submissions(warehouse.read(schemas.TOPIC_MESSAGES)),
        **articles.outcome_counts(),
    )
    topic = warehouse.table(schemas.PUBLISHED_ARTICLES)
    quarantine = warehouse.table(schemas.QUARANTINED_SUBMISSIONS)
    topic.insert_missing(article_messages.outgoing(submissions))
    quarantine.insert_missing(article_messages.get_unsent_messages(submissions))
    report_delivery(warehouse, "submissions", counts)
    return submissions.drop("msg_value")


def publish_interactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish user interactions as unkeyed messages, filling in missing timestamps."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    timestamped = interaction_messages.stamp(warehouse.read(schemas.TOPIC_MESSAGES))
    topic = warehouse.table(schemas.PUBLISHED_INTERACTIONS)
    topic.insert_missing(interaction_messages.outgoing(timestamped))
    return timestamped


def import_articles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = "documents",
    source: str = "manual",
    key: str = "doc_id",
    columns: Sequence[str] = imports.PLAIN_TEXT_COLUMNS,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish and archive the rows of a landing table as articles; return each row's outcome.

    ``key`` is the table's integer id column. ``columns`` are SQL expressions, such as ``heading AS
    title``, that map source columns to article columns. Existing articles are never updated, so
    rerunning an import finds only duplicates.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    source_df = spark.read.parquet(escape_glob(f"{warehouse.data_dir}/{table}.parquet"))
    staged, counts = materialize_with_metrics(
        imports.prepare_import(source_df, source, key, columns, as_of),
        **articles.outcome_counts(),
    )
    is_sent = F.col("outcome") == "sent"
    origin = f"{source}/{table}"
    sent = staged.filter(is_sent)
    unsent = staged.filter(~is_sent).fillna({"reason": "too_large"})
    warehouse.table(schemas.PUBLISHED_ARTICLES).insert_missing(
        imports.messages(sent, origin)
    )
    warehouse.table(schemas.QUARANTINED_IMPORTS).insert_missing(unsent)
    inserted = derived.insert_missing(warehouse, schemas.ARCHIVE_KEYS, sent)
    report_delivery(warehouse, origin, counts)
    outcome = F.when(F.col("added"), "imported").when(is_sent, "duplicate")
    return flag_matches(staged, inserted.select("id"), "added").select(
        F.col("origin_id").alias(key),
        outcome.otherwise(F.col("outcome")).alias("outcome"),
        F.coalesce("reason", F.lit("")).alias("reason"),
        *articles.FIELDS,
    )


def delivery_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count sent, failed and skipped articles per submitted batch and overall."""
    messages = Warehouse(spark, data_dir, out_dir).read(schemas.TOPIC_MESSAGES)
    return article_messages.delivery_stats(messages)


def conform_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Conform partial article messages to the full 18-field schema by filling in defaults."""
    messages = Warehouse(spark, data_dir, out_dir).read(schemas.TOPIC_MESSAGES)
    return article_messages.conform_to_article_schema(messages)


def audit_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a warning for each article message field that violates the archive schema."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    documents = warehouse.read(schemas.TOPIC_MESSAGES).filter(
        F.col("topic") == ARTICLE_TOPIC
    )
    violations = audit.find_schema_violations(
        documents, "message_id", "msg_value", audit.RAW_ARTICLE
    )
    return warehouse.table(schemas.AUDIT_WARNINGS).replace(violations)


def dedup_by_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate messages by article id, keeping the first and counting its duplicates."""
    messages = Warehouse(spark, data_dir, out_dir).read(schemas.TOPIC_MESSAGES)
    return article_messages.deduplicate_messages(messages)

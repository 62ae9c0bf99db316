"""Parse, validate and deduplicate JSON messages from the article topic."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions import json_values
from paperloom.functions.dates import format_instant, parse_instant
from paperloom.operators import articles
from paperloom.operators.partitioning import repartition_if_small, with_column_once
from paperloom.operators.ranking import first_per_key
from paperloom.schemas import ARTICLES_RAW, POLLS, STRING, STRINGS, TOPIC_MESSAGES
from paperloom.settings import ARTICLE_TOPIC


def field(name: str) -> Column:
    """Extract an article field from the parsed ``doc`` column, or null on a JSON type mismatch."""
    data_type = STRING if name == "collected_at" else ARTICLES_RAW.columns[name]
    return json_values.as_type(F.col("doc")[articles.MESSAGE_KEYS[name]], data_type)


def _with_parsed_doc(
    df: DataFrame, json_column: str, fields: Iterable[str]
) -> DataFrame:
    keys = [articles.MESSAGE_KEYS[name] for name in fields]
    return with_column_once(
        df, "doc", json_values.parse_object(F.col(json_column), keys)
    )


def parse_messages(
    messages: DataFrame, fields: Iterable[str] = articles.FIELDS
) -> DataFrame:
    """Filter to the article topic and parse ``fields`` into ``doc``, which is null for non-objects."""
    return _with_parsed_doc(
        repartition_if_small(messages.filter(F.col("topic") == ARTICLE_TOPIC)),
        "msg_value",
        fields,
    )


def validate_messages(messages: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Parse messages and add the delivery ``outcome`` and the rejection ``reason``, if any."""
    required = {name: field(name) for name in articles.REQUIRED_FIELDS}
    return (
        parse_messages(messages, [*required, *fields])
        .withColumn("reason", articles.rejection_reason(required))
        .withColumn(
            "outcome", articles.delivery_outcome(F.col("reason"), F.col("msg_value"))
        )
    )


def submissions(messages: DataFrame) -> DataFrame:
    """Return each message with its ``article_id``, ``outcome`` and ``reason`` (empty if valid)."""
    return validate_messages(messages).select(
        "message_id",
        F.nullif(field("id"), F.lit("")).alias("article_id"),
        "outcome",
        F.coalesce("reason", F.lit("")).alias("reason"),
        "msg_value",
    )


def outgoing(submitted: DataFrame) -> DataFrame:
    """Convert sent ``submissions`` to article topic rows, leaving the JSON payload unchanged."""
    return submitted.filter(F.col("outcome") == "sent").select(
        F.col("article_id").alias("key"),
        F.col("msg_value").alias("value"),
        F.lit(TOPIC_MESSAGES.name).alias("origin"),
        F.col("message_id").alias("origin_id"),
        F.lit(1).alias("record_no"),
    )


def get_unsent_messages(submitted: DataFrame) -> DataFrame:
    """Return the skipped and failed ``submissions``, each with a reason."""
    reason = F.when(F.col("outcome") == "failed", "too_large").otherwise(
        F.col("reason")
    )
    return submitted.filter(F.col("outcome") != "sent").withColumn("reason", reason)


def delivery_stats(messages: DataFrame) -> DataFrame:
    """Count sent, failed and skipped messages per batch and overall."""
    counts = articles.outcome_counts()
    batch_stats = (
        validate_messages(messages)
        .groupBy("batch_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select(F.lit("batch").alias("level"), "*")
    )
    overall_stats = batch_stats.agg(
        F.lit("all").alias("level"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts),
    )
    return batch_stats.unionByName(overall_stats, allowMissingColumns=True)


def conform_to_article_schema(messages: DataFrame) -> DataFrame:
    """Convert JSON objects to 18-field articles, defaulting missing, null and mistyped values."""
    values = {name: field(name) for name in articles.FIELDS}
    values["collected_at"] = F.coalesce(
        values["collected_at"], format_instant(F.col("sent_at"))
    )
    parsed = parse_messages(messages).filter(F.col("doc").isNotNull())
    return parsed.select("message_id", *articles.with_defaults(values))


def _archive_columns() -> list[Column]:
    values = {name: field(name) for name in articles.FIELDS}
    return articles.with_defaults(
        {**values, "collected_at": parse_instant(values["collected_at"])}
    )


def _receipt_columns() -> list[Column | str]:
    rejected_payload = F.when(F.col("reason").isNotNull(), F.col("msg_value"))
    return ["message_id", "outcome", "reason", rejected_payload.alias("msg_value")]


def received(messages: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Extract typed ``fields`` from messages. Invalid ones have a ``reason`` and keep ``msg_value``."""
    fields = list(fields)
    values = (field(name).alias(name) for name in fields)
    return validate_messages(messages, fields).select(*_receipt_columns(), *values)


def union_incoming_messages(submitted: DataFrame, published: DataFrame) -> DataFrame:
    """Union submitted messages with those published by collectors and imports.

    ``arrival`` is a sort key that puts submitted messages first. The rest have a null ``message_id``.
    """

    def build_arrival_key(*parts: Column) -> Column:
        return F.array(*(part.cast("bigint") for part in parts)).alias("arrival")

    published_messages = published.filter(
        F.col("origin") != TOPIC_MESSAGES.name
    ).select(
        F.lit(ARTICLE_TOPIC).alias("topic"),
        F.col("value").alias("msg_value"),
        build_arrival_key(F.lit(1), F.col("origin_id"), F.col("record_no")),
    )
    submitted_messages = submitted.select(
        "*", build_arrival_key(F.lit(0), F.col("message_id"))
    )
    return submitted_messages.unionByName(published_messages, allowMissingColumns=True)


def parse_for_archive(incoming: DataFrame) -> DataFrame:
    """Parse ``union_incoming_messages`` output like ``received``, with all archive columns and defaults."""
    columns = ("arrival", *_receipt_columns(), *_archive_columns())
    return validate_messages(incoming, articles.FIELDS).select(*columns)


def extract_search_fields(incoming: DataFrame) -> DataFrame:
    """Extract text and categories from valid messages. A mistyped category does not affect the others."""
    categories = F.col("doc.arxiv_categories").try_cast(STRINGS)
    return (
        validate_messages(incoming, ["abstract", "arxiv_categories"])
        .filter(F.col("reason").isNull())
        .select(
            "arrival",
            "message_id",
            field("id").alias("article_id"),
            field("title").alias("title"),
            field("abstract").alias("abstract"),
            categories.alias("arxiv_categories"),
        )
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull()).drop(
        "outcome", "reason", "msg_value"
    )


def filter_invalid(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNotNull())


def get_latest_revisions(validated: DataFrame) -> DataFrame:
    """Return the latest valid message for each article id."""
    return first_per_key(filter_valid(validated), ["id"], [F.desc("message_id")])


def read_collected(topic: DataFrame) -> DataFrame:
    """Parse the JSON messages published by collectors into the archive's columns."""
    poll_messages = topic.filter(F.col("origin") == POLLS.name)
    return _with_parsed_doc(poll_messages, "value", articles.FIELDS).select(
        F.col("origin_id").alias("poll_id"),
        "record_no",
        F.col("key").alias("msg_key"),
        *_archive_columns(),
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Return the first message for each article id, with counts of messages and distinct payloads."""
    keyed_messages = (
        parse_messages(messages, ["id", "title"])
        .select(
            field("id").alias("id"),
            F.unhex(F.sha2("msg_value", 256)).alias("digest"),
            F.struct("message_id", field("title").alias("title"), "sent_at").alias(
                "message"
            ),
            "sent_at",
        )
        .filter(F.col("id") != "")
    )
    first_last_aggs = [
        F.min("message").alias("message"),
        F.max("sent_at").alias("sent_at"),
    ]
    return (
        keyed_messages.groupBy("id", "digest")
        .agg(*first_last_aggs, F.count("*").alias("copies"))
        .groupBy("id")
        .agg(
            *first_last_aggs,
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
        )
        .select(
            "id",
            "message.message_id",
            "message.title",
            F.col("message.sent_at").alias("first_sent_at"),
            F.col("sent_at").alias("last_sent_at"),
            "copies",
            "variants",
        )
    )

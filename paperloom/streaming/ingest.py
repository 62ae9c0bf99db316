"""Streaming jobs that ingest polls and topic messages into warehouse tables.

Messages are ordered by ``message_id`` within a batch and by batch order across batches, so
message files must land in message order. Deduplication checks the target table rather than
streaming state, so it never expires and also covers rows written by other jobs.
Archived and matched ids are hash-bucketed so that each batch reads only the buckets it needs.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom import schemas
from paperloom.operators import article_messages, collection, text_search
from paperloom.operators.partitioning import flag_matches
from paperloom.operators.ranking import first_per_key
from paperloom.plans import derived
from paperloom.sources.warehouse import Warehouse
from paperloom.streaming import flows
from paperloom.streaming.runner import AVAILABLE_NOW, Flow, Pace, run_flows


def _build_publish_flow(warehouse: Warehouse, pace: Pace) -> Flow:
    topic = warehouse.table(schemas.PUBLISHED_ARTICLES)
    quarantine = warehouse.table(schemas.QUARANTINED_RECORDS)

    def write_batch(collected_df: DataFrame, label: str) -> None:
        topic.insert_missing(collection.messages(collected_df), label)
        quarantine.insert_missing(collection.get_unsent_records(collected_df), label)

    polls_df = warehouse.read_stream(schemas.POLLS, pace.files_per_batch)
    return Flow("collect", collection.collect(polls_df), write_batch)


def _read_article_arrivals(warehouse: Warehouse, pace: Pace) -> DataFrame:
    return article_messages.union_incoming_messages(
        warehouse.read_stream(schemas.TOPIC_MESSAGES, pace.files_per_batch),
        warehouse.read_stream(schemas.PUBLISHED_ARTICLES),
    )


def _store_matches(warehouse: Warehouse, preprints: DataFrame, label: str) -> None:
    queries_df = warehouse.read(schemas.SEARCH_QUERIES)
    output_cols = ["article_id", "arrival", "message_id", "title"]
    matches_df = text_search.match_all_terms(preprints, queries_df, output_cols)
    deduped_df = first_per_key(matches_df, schemas.QUERY_MATCHES.key, ["arrival"])
    derived.insert_missing(warehouse, schemas.MATCH_KEYS, deduped_df, label)


def stream_collect(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Parse, validate and publish new polls from both sources; return the published articles."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    run_flows(warehouse, pace, _build_publish_flow(warehouse, pace))
    return article_messages.read_collected(
        warehouse.read(schemas.PUBLISHED_ARTICLES)
    ).select("poll_id", "record_no", "msg_key", "source", "title", "collected_at")


def stream_unique_articles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Archive the first valid message for each new article id and return the archive.

    Consumes messages from both external producers and the library's own jobs.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    archive = warehouse.table(schemas.ARTICLES_RAW)
    receipts = warehouse.table(schemas.ARTICLE_RECEIPTS)
    quarantine = warehouse.table(schemas.QUARANTINED_ARRIVALS)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        quarantine.append(article_messages.filter_invalid(batch_df), label)
        deduped_df = first_per_key(
            article_messages.filter_valid(batch_df), ["id"], ["arrival"]
        )
        inserted_df = archive.append(
            derived.find_unarchived_articles(warehouse, deduped_df), label
        )
        receipts.append(deduped_df.join(inserted_df, "id", "left_semi"), label)

    parsed_df = article_messages.parse_for_archive(
        _read_article_arrivals(warehouse, pace)
    )
    run_flows(warehouse, pace, Flow("unique_articles", parsed_df, write_batch))
    articles_df = archive.read().select("id", "source", "title", "collected_at")
    return articles_df.join(receipts.read(), "id", "left")


def stream_load_interactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Load interaction messages, applying table defaults and constraints; return the outcomes."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    messages_df = warehouse.read_stream(schemas.TOPIC_MESSAGES, pace.files_per_batch)
    run_flows(
        warehouse,
        pace,
        flows.load_interactions(warehouse, "load_interactions", messages_df),
    )
    return warehouse.read(schemas.INTERACTION_RECEIPTS).drop(
        "id", "recommended_by", "msg_value"
    )


def stream_query_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Match incoming preprints against the saved queries and store the deduplicated matches."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    preprints = text_search.filter_by_categories(
        article_messages.extract_search_fields(_read_article_arrivals(warehouse, pace))
    )
    run_flows(
        warehouse,
        pace,
        Flow("query_matches", preprints, partial(_store_matches, warehouse)),
    )
    return warehouse.read(schemas.QUERY_MATCHES)


def stream_polls_to_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Publish new polls, then archive the published articles and match them to saved queries.

    Return one row per published id with its archived fields, first poll id, message count and the
    ids of the queries that matched any of its messages.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    archive = warehouse.table(schemas.ARTICLES_RAW)
    receipts = warehouse.table(schemas.COLLECTED_RECEIPTS)
    first_poll_id = F.min("poll_id").alias("poll_id")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        batch_df = batch_df.withColumn("arrival", F.array("poll_id", "record_no"))
        deduped_df = first_per_key(batch_df, ["id"], ["arrival"])
        inserted_df = archive.append(
            derived.find_unarchived_articles(warehouse, deduped_df), label
        )
        counts_df = batch_df.groupBy("id").agg(
            first_poll_id, F.count("*").alias("copies")
        )
        receipts.append(
            flag_matches(counts_df, inserted_df.select("id"), "is_new"), label
        )
        preprints = text_search.filter_by_categories(batch_df).withColumnRenamed(
            "id", "article_id"
        )
        _store_matches(
            warehouse, preprints.withColumn("message_id", F.lit(None)), label
        )

    published_df = article_messages.read_collected(
        warehouse.read_stream(schemas.PUBLISHED_ARTICLES)
    )
    run_flows(
        warehouse,
        pace,
        _build_publish_flow(warehouse, pace),
        Flow("collected", published_df, write_batch),
    )

    receipts_by_id = receipts.read().groupBy("id")
    summary_df = receipts_by_id.agg(
        F.max("is_new").alias("is_new"), first_poll_id, F.sum("copies").alias("copies")
    )
    matches_df = (
        warehouse.read(schemas.QUERY_MATCHES)
        .groupBy(F.col("article_id").alias("id"))
        .agg(F.sort_array(F.collect_list("query_id")).alias("query_ids"))
    )
    return (
        summary_df.join(archive.read(), "id")
        .join(matches_df, "id", "left")
        .withColumn("query_ids", F.coalesce("query_ids", F.array()))
        .select(
            "id",
            "is_new",
            "source",
            "title",
            "collected_at",
            "poll_id",
            "copies",
            "query_ids",
        )
    )

"""Parse landed poll responses into validated articles, tracking the outcome of every record."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.functions.text import is_blank
from paperloom.operators import articles, arxiv, pubmed
from paperloom.operators.ranking import first_per_key
from paperloom.operators.records import parse_records
from paperloom.schemas import POLLS
from paperloom.sources.scratch import materialize

# Each source module must define SOURCE, article_picks, native_id and article_fields.
READERS = {reader.SOURCE: reader for reader in (pubmed, arxiv)}


def _read_source(polls: DataFrame, source: str, whole_texts: bool) -> DataFrame:
    reader, record = READERS[source], F.col("parts")
    fields = {
        **reader.article_fields(record),
        "source": F.lit(source),
        "collected_at": F.col("fetched_at"),
    }
    reason = (
        F.when(record.isNull(), "malformed")
        .when(reader.native_id(record) == "", "no_id")
        .when(fields["title"] == "", "no_title")
        .when(is_blank(fields["title"]), "blank_title")
    )
    return parse_records(polls, source, reader.article_picks(whole_texts)).select(
        "poll_id",
        "record_no",
        "xml",
        reason.alias("reason"),
        *articles.with_defaults(fields)
    )


def parse_articles(
    polls: DataFrame, sources: Sequence[str] = tuple(READERS), whole_texts: bool = False
) -> DataFrame:
    """Return one row per polled record, with its 18 article fields and a ``reason`` if invalid."""
    source_dfs = (_read_source(polls, source, whole_texts) for source in sources)
    return reduce(DataFrame.unionByName, source_dfs)


def filter_valid_articles(records: DataFrame) -> DataFrame:
    return records.filter(F.col("reason").isNull())


def get_rejected_records(records: DataFrame) -> DataFrame:
    rejected = records.filter(F.col("reason").isNotNull())
    return rejected.select("poll_id", "record_no", "source", "reason")


def collect(
    polls: DataFrame, sources: Sequence[str] = tuple(READERS), whole_texts: bool = False
) -> DataFrame:
    """Run ``parse_articles`` and add each article's validation and delivery ``outcome``.

    Records that yield no article are marked ``dropped``. Only unsent records keep their ``xml``.
    """
    required = {name: F.col(name).cast("string") for name in articles.REQUIRED_FIELDS}
    outcome = articles.delivery_outcome(
        articles.rejection_reason(required), articles.to_json_message()
    )
    is_dropped = F.col("reason").isin("malformed", "no_id", "no_title")
    return (
        parse_articles(polls, sources, whole_texts)
        .withColumn("outcome", F.when(is_dropped, "dropped").otherwise(outcome))
        .withColumn("xml", F.when(F.col("outcome") != "sent", F.col("xml")))
    )


def messages(collected: DataFrame) -> DataFrame:
    """Convert sent articles to article topic rows."""
    return collected.filter(F.col("outcome") == "sent").select(
        F.col("id").alias("key"),
        articles.to_json_message().alias("value"),
        F.lit(POLLS.name).alias("origin"),
        F.col("poll_id").alias("origin_id"),
        "record_no",
    )


def get_unsent_records(collected: DataFrame) -> DataFrame:
    """Return the unsent records to be quarantined."""
    return collected.filter(F.col("outcome") != "sent").fillna({"reason": "too_large"})


def get_new_articles(records: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the earliest fetched record for each unarchived id, with its record count in ``copies``."""
    new_records = materialize(records.join(archive.select("id"), "id", "left_anti"))
    counts = new_records.groupBy("id").agg(F.count("*").alias("copies"))
    earliest = first_per_key(
        new_records, ["id"], ["collected_at", "poll_id", "record_no"]
    )
    return materialize(earliest.join(counts, "id"))


def collection_stats(polls: DataFrame, collected: DataFrame) -> DataFrame:
    """Count polls and outcomes per run and query, per run, and overall."""
    outcome_aggs = articles.outcome_counts()
    counts_per_poll = collected.groupBy("poll_id").agg(
        *(count.alias(name) for name, count in outcome_aggs.items())
    )
    totals = {name: F.coalesce(F.sum(name), F.lit(0)) for name in outcome_aggs}
    metrics = [
        F.count("*").alias("polls"),
        sum(totals.values()).alias("collected"),
        *(total.alias(name) for name, total in totals.items()),
        F.min("fetched_at").alias("start_time"),
        F.max("fetched_at").alias("end_time"),
    ]
    poll_stats = polls.join(counts_per_poll, "poll_id", "left")
    level = F.when(F.grouping("query_text") == 0, "query").otherwise("run")
    grouped = poll_stats.groupingSets(
        [("run_id", "query_text"), ("run_id",)], "run_id", "query_text"
    )
    detail_stats = grouped.agg(level.alias("level"), *metrics)
    # Unlike a rollup, a global aggregate returns the grand total row even when there are no polls.
    overall_stats = poll_stats.agg(F.lit("all").alias("level"), *metrics)
    stats = detail_stats.unionByName(overall_stats, allowMissingColumns=True)
    return stats.select("level", *(name for name in stats.columns if name != "level"))

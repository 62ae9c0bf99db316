"""Split raw XML responses into records.

A response is never parsed as a single document. It may contain multiple documents, an error page
or a malformed record, none of which should cause its valid records to be dropped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The XML element that wraps one article, by source.
RECORD_TAGS = {"pubmed": "PubmedArticle", "arxiv": "entry"}


def _truncate_at_closing_tag(fragment: Column, tag: str) -> Column:
    """Truncate a fragment after the record's closing tag, or return it unchanged if unclosed."""
    record = F.regexp_substr(fragment, F.lit(rf"(?s)\A(<{tag}[^<>]*/>|.*?</{tag}\s*>)"))
    return F.coalesce(record, fragment)


def split_records(polls: DataFrame, source: str) -> DataFrame:
    """Return one ``(poll_id, record_no, fetched_at, xml)`` row per record in the source's polls."""
    tag = RECORD_TAGS[source]
    # Prepend a space so that fragment 0 is never a record, even if the body starts with one.
    fragments = F.split(F.concat(F.lit(" "), "body"), rf"(?=<{tag}[\s/>])")
    return (
        polls.filter(F.col("source") == source)
        .select(
            "poll_id", "fetched_at", F.posexplode(fragments).alias("record_no", "piece")
        )
        .filter(F.col("record_no") > 0)
        .select(
            "poll_id",
            "record_no",
            "fetched_at",
            _truncate_at_closing_tag(F.col("piece"), tag).alias("xml"),
        )
    )


def read_response_files(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Read saved responses (one per file, optionally compressed) into the ``polls`` schema.

    ``poll_id`` is a hash of the file path, and ``fetched_at`` is the file's modification time.
    """
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("poll_id"),
        F.lit(0).cast("bigint").alias("run_id"),
        F.lit(source).alias("source"),
        F.lit("").alias("query_text"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(None).cast("string").alias("search_json"),
        F.col("value").alias("body"),
    )

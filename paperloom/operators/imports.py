"""Article ingestion from tables, for sources that have no collector."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.functions import ids, text
from paperloom.operators import articles
from paperloom.operators.partitioning import repartition_if_small

IMPORTED_SOURCES = ("s2orc", "manual")

# Column mapping for plain-text documents, where the first line is the title.
PLAIN_TEXT_COLUMNS = (
    r"split(text, '\n', 2)[0] AS title",
    r"get(split(text, '\n', 2), 1) AS abstract",
    "lang AS language",
)


def prepare_import(
    df: DataFrame,
    source: str,
    key_column: str,
    column_exprs: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    """Map rows to the 18-field article schema and add the publish ``outcome`` and its ``reason``.

    ``column_exprs`` are SQL expressions, each aliased to its target article column. The integer
    ``key_column`` is kept as ``origin_id`` and used to derive the article id.
    """
    if source not in IMPORTED_SOURCES:
        raise ValueError(f"Only {IMPORTED_SOURCES} are imported; {source!r} is not.")
    id_column = ids.article_id(source, F.col(key_column).cast("string")).alias("id")
    mapped = repartition_if_small(df).select(
        F.col(key_column).alias("origin_id"), id_column, *map(F.expr, column_exprs)
    )
    conformed = articles.conform_to_schema(
        mapped, source, F.lit(as_of), keep=["origin_id"]
    )
    required_fields = {
        name: F.col(name).cast("string") for name in articles.REQUIRED_FIELDS
    }
    return (
        conformed.withColumns(
            {name: text.clean(F.col(name)) for name in ("title", "abstract")}
        )
        .withColumn("reason", articles.rejection_reason(required_fields))
        .withColumn(
            "outcome",
            articles.delivery_outcome(F.col("reason"), articles.to_json_message()),
        )
    )


def messages(articles_df: DataFrame, origin: str) -> DataFrame:
    """Serialise prepared articles as messages for the article topic."""
    return articles_df.select(
        F.col("id").alias("key"),
        articles.to_json_message().alias("value"),
        F.lit(origin).alias("origin"),
        "origin_id",
        F.lit(1).alias("record_no"),
    )

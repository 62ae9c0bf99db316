"""The unified 18-field article schema: defaults, validation and JSON serialization."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions import text
from paperloom.functions.dates import format_instant
from paperloom.schemas import ARTICLES_RAW
from paperloom.settings import MAX_MESSAGE_BYTES, SOURCES

FIELDS = tuple(ARTICLES_RAW.columns)
REQUIRED_FIELDS = ("id", "source", "title", "collected_at")

# Maps column names to message keys. Tables use reference_ids because REFERENCES is a SQL keyword.
MESSAGE_KEYS = {**{name: name for name in FIELDS}, "reference_ids": "references"}

# Default values for missing fields. Fields not listed here stay null.
DEFAULTS = {
    "id": "",
    "source": "manual",
    "title": "",
    "abstract": "",
    "authors": [],
    "keywords": [],
    "mesh_terms": [],
    "publication_date": "",
    "journal": "",
    "doi": "",
    "citations_count": 0,
    "reference_ids": [],
    "arxiv_categories": [],
    "language": "en",
    "processing_status": "raw",
}

# Validation error messages returned to producers.
MISSING_FIELD_ERROR = "Champ manquant : '%s'"
UNKNOWN_SOURCE_ERROR = "Source invalide : '%s'"
BLANK_TITLE_ERROR = "Titre vide"


def with_defaults(values: Mapping[str, Column]) -> list[Column]:
    """Return all 18 columns in schema order, filling missing or null values with defaults."""
    columns = []
    for name, data_type in ARTICLES_RAW.columns.items():
        default = F.lit(DEFAULTS.get(name)).cast(data_type)
        value = values.get(name, default)
        columns.append(
            (F.coalesce(value, default) if name in DEFAULTS else value).alias(name)
        )
    return columns


def conform_to_schema(
    df: DataFrame, source: str, collected_at: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform a DataFrame with a subset of article columns, such as a bulk import, to the full schema."""
    values = {
        name: F.col(name).try_cast(data_type)
        for name, data_type in ARTICLES_RAW.columns.items()
        if name in df.columns
    }
    for name, fallback in (("source", F.lit(source)), ("collected_at", collected_at)):
        values[name] = F.coalesce(values.get(name, fallback), fallback)
    return df.select(*keep, *with_defaults(values))


def rejection_reason(fields: Mapping[str, Column]) -> Column:
    """Return the first validation error, or null if valid. Expects the required fields as strings."""
    return F.coalesce(
        *(
            F.when(text.or_empty(fields[name]) == "", MISSING_FIELD_ERROR % name)
            for name in REQUIRED_FIELDS
        ),
        F.when(
            ~fields["source"].isin(*SOURCES),
            F.format_string(UNKNOWN_SOURCE_ERROR, fields["source"]),
        ),
        F.when(text.is_blank(fields["title"]), BLANK_TITLE_ERROR),
    )


def delivery_outcome(reason: Column, message: Column) -> Column:
    """Return ``skipped`` if rejected, ``failed`` if over the topic's size limit, else ``sent``."""
    return (
        F.when(reason.isNotNull(), "skipped")
        .when(F.octet_length(message) > MAX_MESSAGE_BYTES, "failed")
        .otherwise("sent")
    )


def outcome_counts() -> dict[str, Column]:
    """Return aggregate expressions that count sent, failed and skipped rows by ``outcome``."""
    return {
        name: F.count_if(F.col("outcome") == name)
        for name in ("sent", "failed", "skipped")
    }


def to_json_message() -> Column:
    """Serialize the article columns to JSON, keeping nulls and leaving non-ASCII text unescaped."""
    values = {name: F.col(name) for name in FIELDS}
    values["collected_at"] = format_instant(values["collected_at"])
    article = F.struct(
        *(value.alias(MESSAGE_KEYS[name]) for name, value in values.items())
    )
    return F.to_json(article, {"ignoreNullFields": "false"})

"""Audit JSON documents against a declared schema, reporting violations without rejecting rows."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions import json_values
from paperloom.functions.dates import parse_instant, typed_date
from paperloom.operators.partitioning import repartition_if_small, with_column_once
from paperloom.settings import PROCESSING_STATUSES, SOURCES


@dataclass(frozen=True)
class DocumentSchema:
    """A document's required keys, and the types and allowed values of its known keys."""

    required: tuple[str, ...]
    strings: tuple[str, ...]
    arrays: tuple[str, ...]
    integers: tuple[str, ...]
    instants: tuple[str, ...]
    dates: tuple[str, ...] = ()
    choices: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def readers(self) -> dict[str, Callable[[Column], Column]]:
        """Map each key to a parser that returns null on a type mismatch."""
        as_string = json_values.as_string
        return {
            **dict.fromkeys(self.strings, as_string),
            **dict.fromkeys(self.arrays, json_values.if_array),
            **dict.fromkeys(self.integers, json_values.as_int),
            **dict.fromkeys(
                self.instants, lambda value: parse_instant(as_string(value))
            ),
            **dict.fromkeys(self.dates, lambda value: typed_date(as_string(value))),
        }


# Schemas for the three document types that the service exchanges.
RAW_ARTICLE = DocumentSchema(
    required=("id", "source", "title", "collected_at"),
    strings=(
        "id",
        "source",
        "title",
        "abstract",
        "publication_date",
        "doi",
        "journal",
        "pmid",
        "arxiv_id",
        "processing_status",
    ),
    arrays=("authors", "keywords", "references", "mesh_terms", "arxiv_categories"),
    integers=("citations_count",),
    instants=("collected_at",),
    choices={"source": SOURCES, "processing_status": PROCESSING_STATUSES},
)
ENRICHED_ARTICLE = DocumentSchema(
    required=("id", "source", "title_clean", "abstract_clean"),
    strings=(
        "id",
        "source",
        "title_clean",
        "abstract_clean",
        "text_combined",
        "journal",
        "language",
        "domain",
        "embedding_model",
        "spark_job_id",
    ),
    arrays=("authors", "keywords", "keywords_extracted"),
    integers=("citations_count", "embedding_dims"),
    instants=("embedding_computed_at", "processed_at"),
    dates=("publication_date",),
)
USER_PROFILE = DocumentSchema(
    required=("user_id",),
    strings=("user_id", "embedding_model"),
    arrays=("profile_vector", "top_domains", "top_keywords", "recent_article_ids"),
    integers=("articles_count",),
    instants=("computed_at",),
)


def find_schema_violations(
    documents: DataFrame, key: str, json_column: str, schema: DocumentSchema
) -> DataFrame:
    """Return one ``(key, field, violation)`` row per top-level field that violates the schema."""
    doc, parsers = F.col("doc"), schema.readers()

    def build_result(name: str, violation: Column) -> Column:
        return F.struct(F.lit(name).alias("field"), violation.alias("violation"))

    def check_field(name: str) -> Column:
        value = parsers[name](doc[name])
        violation = (
            F.when(doc.isNull(), None)
            .when(
                ~json_values.is_non_null(doc[name]),
                "missing" if name in schema.required else None,
            )
            .when(value.isNull(), "type")
        )
        if name in schema.choices:
            violation = violation.when(~value.isin(*schema.choices[name]), "enum")
        return violation

    check_results = F.array(
        build_result("", F.when(doc.isNull(), "not_object")),
        *(build_result(name, check_field(name)) for name in parsers),
    )
    parsed = json_values.parse_object(F.col(json_column), parsers)
    return (
        with_column_once(repartition_if_small(documents), "doc", parsed)
        .select(key, F.inline(check_results))
        .filter(F.col("violation").isNotNull())
    )

"""Jobs that export results for downstream serving stores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom import schemas
from paperloom.operators import audit, reports
from paperloom.plans import enrich, recommend
from paperloom.settings import DEFAULT_AS_OF
from paperloom.sources.warehouse import Warehouse

_SCHEMAS = {
    "articles_enriched": audit.ENRICHED_ARTICLE,
    "user_profiles": audit.USER_PROFILE,
}


def _to_json_documents(rows: DataFrame, key: str) -> DataFrame:
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return rows.select(
        F.col(key).alias("id"), F.to_json(F.struct("*"), options).alias("document")
    )


def export_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Export enriched articles and full user profiles as JSON for a document store.

    The source tables are rebuilt first, so no stale or deleted data is exported. Returns a
    manifest with each document's size and the number of fields that violate the collection's
    declared schema.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    for job in (
        enrich.enriched_articles,
        recommend.profile_vectors,
        recommend.profile_summaries,
    ):
        job(spark, data_dir, warehouse.out_dir, as_of=as_of)
    vectors = warehouse.read(schemas.USER_PROFILES)
    profiles = warehouse.read(schemas.PROFILE_SUMMARIES).join(
        vectors.select("user_id", "embedding_model", "profile_vector"),
        "user_id",
        "left",
    )
    collections = {
        "articles_enriched": _to_json_documents(
            warehouse.read(schemas.ARTICLES_ENRICHED), "id"
        ),
        "user_profiles": _to_json_documents(profiles, "user_id"),
    }
    table = warehouse.table(schemas.EXPORTED_DOCUMENTS)
    exported = table.replace(reports.union_with_label(collections, "collection"))

    def build_manifest(collection: str) -> DataFrame:
        documents = exported.filter(F.col("collection") == collection)
        violations = audit.find_schema_violations(
            documents, "id", "document", _SCHEMAS[collection]
        )
        return (
            documents.select("id", F.octet_length("document").alias("bytes"))
            .join(
                violations.groupBy("id").agg(F.count("*").alias("warnings")),
                "id",
                "left",
            )
            .fillna({"warnings": 0})
        )

    return reports.union_with_label(
        {name: build_manifest(name) for name in collections}, "collection"
    )

"""The article catalog: one narrow, typed row per article."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.operators.selection import with_typed_date
from paperloom.schemas import ARTICLE_CATALOG

# Columns overwritten by a newer revision of an article.
UPDATABLE_FIELDS = ("source", "title", "publication_date", "journal", "citations_count")
# Defaults for null values in inserted or updated articles.
DEFAULTS = {"citations_count": 0}


def entries(articles: DataFrame, created_at: Column) -> DataFrame:
    """Build a catalog row for each archived article. The input must include ``is_embedded``."""
    return (
        with_typed_date(articles)
        .withColumns({"created_at": created_at, "updated_at": created_at})
        .select(*ARTICLE_CATALOG.columns)
    )


def marked(catalog: DataFrame, has_vector: Column, as_of: datetime) -> DataFrame:
    """Set ``is_embedded`` on rows that have a vector; ``marked`` flags the rows that changed."""
    needs_update = has_vector & ~F.col("is_embedded")
    updated_at = F.when(needs_update, F.lit(as_of)).otherwise(F.col("updated_at"))
    return catalog.withColumns(
        {
            "marked": needs_update,
            "is_embedded": F.col("is_embedded") | needs_update,
            "updated_at": updated_at,
        }
    )


def upsert(catalog: DataFrame, revisions: DataFrame, as_of: datetime) -> DataFrame:
    """Upsert revisions (one per id) into the catalog, setting ``action`` to inserted, updated or kept."""
    typed_revisions = with_typed_date(revisions).fillna(DEFAULTS)
    incoming = typed_revisions.select(
        "id", F.struct(*UPDATABLE_FIELDS).alias("revision")
    )
    revision = F.col("revision")
    is_existing = F.col("stored").isNotNull()

    def update_if_revised(name: str, value: Column) -> Column:
        return F.when(revision.isNull(), F.col(name)).otherwise(value)

    merged_cols = {
        **{name: update_if_revised(name, revision[name]) for name in UPDATABLE_FIELDS},
        "is_embedded": F.coalesce("is_embedded", F.lit(False)),
        "created_at": F.when(is_existing, F.col("created_at")).otherwise(F.lit(as_of)),
        "updated_at": update_if_revised("updated_at", F.lit(as_of)),
        "action": F.when(revision.isNull(), "kept")
        .when(is_existing, "updated")
        .otherwise("inserted"),
    }
    return (
        catalog.withColumn("stored", F.lit(True))
        .join(incoming, "id", "full")
        .withColumns(merged_cols)
        .drop("stored", "revision")
    )

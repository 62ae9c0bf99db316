"""Article processing stages: archive (raw), silver (cleaned) and gold (searchable)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperloom.functions import text
from paperloom.functions.dates import typed_date
from paperloom.functions.vectors import is_valid_vector, invalid_vector_reason
from paperloom.operators import keywords
from paperloom.operators.constraints import split_by_reason
from paperloom.operators.partitioning import flag_matches, repartition_if_small
from paperloom.settings import SOURCES


def _validation_error() -> Column:
    """Return the reason an archived article fails validation, or null if it is valid."""
    return (
        F.when(text.or_empty(F.col("id")) == "", "no_id")
        .when(~text.or_empty(F.col("source")).isin(*SOURCES), "unknown_source")
        .when(F.col("collected_at").isNull(), "no_collection_time")
        .when(text.is_invisible(F.col("title")), "no_title")
    )


def _status_in(*statuses: str) -> Column:
    """Check whether the processing status is in ``statuses``, treating null as raw."""
    return F.coalesce("processing_status", F.lit("raw")).isin(*statuses)


def validate_archive(archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the archive into valid articles and rejected articles with a ``reason``."""
    return split_by_reason(archive, _validation_error())


def silver(valid_articles: DataFrame, job_id: str, processed_at: datetime) -> DataFrame:
    """Build the silver table with cleaned text, encoder input and a parsed publication date."""
    cleaned = valid_articles.withColumns(
        {
            "title_clean": text.clean(F.col("title")),
            "abstract_clean": text.clean(F.col("abstract")),
        }
    )
    return cleaned.drop("title", "abstract").withColumns(
        {
            "text_combined": text.encoder_input(
                F.col("title_clean"), F.col("abstract_clean")
            ),
            "publication_date": typed_date(F.col("publication_date")),
            "spark_job_id": F.lit(job_id),
            "processed_at": F.lit(processed_at),
        }
    )


def _clean_articles(articles: DataFrame) -> DataFrame:
    cleaned_columns = {name: text.clean(F.col(name)) for name in ("title", "abstract")}
    return repartition_if_small(articles, "id").withColumns(cleaned_columns)


def with_topics(
    df: DataFrame,
    valid_articles: DataFrame,
    domain_terms: DataFrame,
    extracted_keywords: DataFrame,
) -> DataFrame:
    """Add the extracted keywords and a ``domain`` to rows derived from ``valid_articles``."""
    domains = keywords.domain_votes(valid_articles, domain_terms).select(
        "article_id", "domain"
    )
    return df.join(extracted_keywords, "id").join(
        domains.toDF("id", "domain"), "id", "left"
    )


def get_latest_embeddings(vectors: DataFrame) -> DataFrame:
    """Return each article's latest valid vector, using the gold table's column names."""
    valid_vectors = vectors.filter(is_valid_vector(F.col("embedding"))).select(
        F.col("article_id").alias("id"),
        "embedding_model",
        F.size("embedding").alias("embedding_dims"),
        F.col("computed_at").alias("embedding_computed_at"),
        "embedding",
    )
    # An article has at most one vector per model, and joins on id can reuse this window's shuffle.
    window = Window.partitionBy("id").orderBy(
        F.desc_nulls_last("embedding_computed_at"), "embedding_model"
    )
    return (
        valid_vectors.withColumn("age", F.row_number().over(window))
        .filter("age = 1")
        .drop("age")
    )


def gold(
    valid_articles: DataFrame,
    vectors: DataFrame,
    domain_terms: DataFrame,
    extracted_keywords: DataFrame,
) -> DataFrame:
    """Build gold rows (cleaned text, topics, latest embedding) for articles with a valid vector."""
    cleaned = _clean_articles(valid_articles).withColumn(
        "publication_date", typed_date(F.col("publication_date"))
    )
    # Force a sort-merge join: vectors compress so well that their disk size would trigger a broadcast.
    embeddings = get_latest_embeddings(vectors).hint("merge")
    return with_topics(cleaned, valid_articles, domain_terms, extracted_keywords).join(
        embeddings, "id"
    )


def get_rejected_vectors(vectors: DataFrame, valid_articles: DataFrame) -> DataFrame:
    """Return the keys and ``reason`` for vectors that are invalid or match no valid article."""
    vector_error = invalid_vector_reason(F.col("embedding")).alias("flaw")
    flagged = flag_matches(
        vectors.select("article_id", "embedding_model", vector_error),
        valid_articles.select(F.col("id").alias("article_id")),
        "matched",
    )
    reason = F.coalesce("flaw", F.when(~F.col("matched"), "no_article"))
    return split_by_reason(flagged, reason)[1].drop("flaw", "matched")


def with_embedded_flag(articles: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add an ``is_embedded`` flag for articles that have a valid vector from any model."""
    valid_vectors = vectors.filter(is_valid_vector(F.col("embedding")))
    flags = valid_vectors.select(
        F.col("article_id").alias("id"), F.lit(True).alias("is_embedded")
    )
    return articles.join(flags.distinct(), "id", "left").fillna({"is_embedded": False})


def get_pending_articles(archive: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return articles that still need processing or an embedding, excluding status ``error``."""
    return (
        with_embedded_flag(archive.filter(~_status_in("error")), vectors)
        .select(
            "id",
            "source",
            "processing_status",
            "collected_at",
            _status_in("raw").alias("needs_processing"),
            (~F.col("is_embedded")).alias("needs_embedding"),
        )
        .filter(F.col("needs_processing") | F.col("needs_embedding"))
    )


def embedding_actions(archive: DataFrame, vectors: DataFrame) -> DataFrame:
    """Assign each article an ``action``: keep its existing vector, skip it, or embed it."""
    should_skip = _status_in("error") | ~text.has_terms(text.title_and_abstract())
    flagged = with_embedded_flag(
        archive.select("id", should_skip.alias("hopeless")), vectors
    )
    action = F.when(F.col("is_embedded"), "kept").when(F.col("hopeless"), "skipped")
    return flagged.select("id", action.otherwise("embedded").alias("action"))


def next_statuses(archive: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the raw and silver articles with the ``new_status`` that each qualifies for."""
    new_status = (
        F.when(_validation_error().isNotNull(), "error")
        .when(F.col("is_embedded"), "gold")
        .otherwise("silver")
    )
    pending = with_embedded_flag(archive.filter(_status_in("raw", "silver")), vectors)
    return pending.withColumn("new_status", new_status).drop("is_embedded")


def apply_status_changes(transitions: DataFrame) -> DataFrame:
    """Apply the statuses from ``next_statuses`` and return only the archive rows that changed."""
    changed = transitions.filter(
        ~F.col("new_status").eqNullSafe(F.col("processing_status"))
    )
    return changed.withColumn("processing_status", F.col("new_status"))


def status_report(archive: DataFrame, transitions: DataFrame) -> DataFrame:
    """Report every article's status before and after the transitions from ``next_statuses``."""

    def to_report_rows(
        df: DataFrame, new_status_column: str, is_selected: bool
    ) -> DataFrame:
        return df.select(
            "id",
            F.col("processing_status").alias("old_status"),
            F.col(new_status_column).alias("new_status"),
            F.lit(is_selected).alias("picked"),
        )

    finished = archive.filter(~_status_in("raw", "silver"))
    return to_report_rows(transitions, "new_status", True).union(
        to_report_rows(finished, "processing_status", False)
    )

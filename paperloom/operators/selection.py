"""Structured filtering and browsing of articles, users and sessions."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from paperloom.functions.dates import typed_date
from paperloom.operators.ranking import overall_top_k, top_k

# Titles longer than this many characters are excluded from facet values.
MAX_FACET_TITLE_LENGTH = 512


@dataclass(frozen=True)
class ArticleFilter:
    """Article filter criteria, combined with AND. Strings match exactly and nulls never match.

    ``one_of`` lists the allowed values of scalar columns. ``holds_any`` requires an array column to
    contain at least one of the given values. ``at_least`` and ``at_most`` are inclusive bounds.
    ``embedded_by`` requires a stored vector from that model.
    """

    one_of: Mapping[str, Sequence[str]] = field(default_factory=dict)
    holds_any: Mapping[str, Sequence[str]] = field(default_factory=dict)
    at_least: Mapping[str, object] = field(default_factory=dict)
    at_most: Mapping[str, object] = field(default_factory=dict)
    non_empty: Sequence[str] = ()
    embedded_by: str | None = None

    def on_columns(self) -> Column:
        """Build the predicate on the article's own columns, ignoring ``embedded_by``."""
        conditions = [
            *(F.col(name).isin(*values) for name, values in self.one_of.items()),
            *(
                holds_any(F.col(name), values)
                for name, values in self.holds_any.items()
            ),
            *(F.col(name) >= F.lit(bound) for name, bound in self.at_least.items()),
            *(F.col(name) <= F.lit(bound) for name, bound in self.at_most.items()),
            *(F.col(name) != "" for name in self.non_empty),
        ]
        return reduce(operator.and_, conditions, F.lit(True))


def holds_any(array_column: Column, values: Sequence[str]) -> Column:
    return F.arrays_overlap(array_column, F.lit(list(values)))


def with_typed_date(archive: DataFrame) -> DataFrame:
    return archive.withColumn("publication_date", typed_date(F.col("publication_date")))


def filter_articles(
    articles: DataFrame, vectors: DataFrame | None, filters: Mapping[str, ArticleFilter]
) -> DataFrame:
    """Apply all filters in one scan, returning a row per article and matching ``filter_name``.

    ``vectors`` is required only when a filter sets ``embedded_by``.
    """
    df = articles.filter(
        reduce(operator.or_, (spec.on_columns() for spec in filters.values()))
    )
    models = sorted({spec.embedded_by for spec in filters.values() if spec.embedded_by})
    if models:
        article_models = (
            vectors.filter(F.col("embedding_model").isin(models))
            .groupBy(F.col("article_id").alias("id"))
            .agg(F.collect_set("embedding_model").alias("_models"))
        )
        df = df.join(article_models, "id", "left")

    def matches_filter(spec: ArticleFilter) -> Column:
        has_vector = (
            F.array_contains("_models", spec.embedded_by) if spec.embedded_by else True
        )
        return spec.on_columns() & has_vector

    filter_names = F.array_compact(
        F.array(*(F.when(matches_filter(spec), name) for name, spec in filters.items()))
    )
    return df.select(F.explode(filter_names).alias("filter_name"), *articles.columns)


def users_by_domain(users: DataFrame, domains: Sequence[str]) -> DataFrame:
    """Return users who declared any of the domains, with the matches and a ``has_all`` flag."""
    targets = sorted(set(domains))
    matched = F.array_intersect(F.lit(targets), "domaines")
    return users.filter(holds_any(F.col("domaines"), targets)).select(
        "id",
        "email",
        matched.alias("matched"),
        (F.size(matched) == len(targets)).alias("has_all"),
    )


def active_sessions(sessions: DataFrame, as_of: datetime) -> DataFrame:
    """Return active sessions that are neither revoked nor expired. Tokens are never included."""
    is_valid = (
        F.col("is_active")
        & F.col("revoked_at").isNull()
        & (F.col("expires_at") > F.lit(as_of))
    )
    return sessions.filter(is_valid).select("id", "user_id", "created_at", "expires_at")


def facet_values(
    articles: DataFrame, facets: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return one ``(*keys, facet, facet_value)`` row per article and distinct facet value."""

    def to_value_array(name: str) -> Column:
        if isinstance(articles.schema[name].dataType, ArrayType):
            return F.array_distinct(name)
        if name == "title":
            return F.array(
                F.when(F.length(name) <= MAX_FACET_TITLE_LENGTH, F.col(name))
            )
        return F.array(name)

    values_by_facet = F.map_from_arrays(
        F.lit(list(facets)), F.array(*map(to_value_array, facets))
    )
    return (
        articles.select(*keys, F.explode(values_by_facet).alias("facet", "values"))
        .select(*keys, "facet", F.explode("values").alias("facet_value"))
        .filter(F.col("facet_value").isNotNull())
    )


def facet_counts(
    articles: DataFrame, facets: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Count articles by exact facet value, optionally grouped by the ``per`` columns."""
    return (
        facet_values(articles, facets, per)
        .groupBy(*per, "facet", "facet_value")
        .agg(F.count("*").alias("articles"))
    )


def newest(df: DataFrame, time_column: str, k: int) -> DataFrame:
    """Return the latest ``k`` rows, ranked, excluding null timestamps; ties by ascending ``id``."""
    timestamped = df.filter(F.col(time_column).isNotNull())
    return overall_top_k(timestamped, [F.desc(time_column), "id"], k)


def newest_per_user(df: DataFrame, time_column: str, k: int) -> DataFrame:
    """Return each user's latest ``k`` rows, ranked with nulls last; ties by ascending ``id``."""
    return top_k(df, ["user_id"], [F.desc_nulls_last(time_column), "id"], k)

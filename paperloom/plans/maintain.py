"""Table maintenance jobs: account management, data retention and integrity checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom import schemas
from paperloom.operators import accounts, constraints, reports, retention
from paperloom.plans import removals
from paperloom.settings import DEFAULT_AS_OF, LOG_RETENTION, MESSAGE_RETENTION
from paperloom.sources.scratch import materialize
from paperloom.sources.warehouse import Warehouse

_TABLES_REFERENCING_USERS = (
    schemas.INTERACTIONS,
    schemas.LOGIN_SESSIONS,
    schemas.RECOMMENDATION_LOGS,
)


def register_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Insert sign-ups into the user table, skipping any whose email or id already exists."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    users = warehouse.table(schemas.APP_USERS)
    accepted, rejected = accounts.check_signups(warehouse.read(schemas.USER_CHANGES))
    warehouse.table(schemas.QUARANTINED_SIGNUPS).insert_missing(rejected)
    existing = users.read()
    inserted = users.append(accounts.new_users(existing, accepted, as_of))
    merged = existing.withColumn("is_new", F.lit(False)).union(
        inserted.select("*", F.lit(True))
    )
    return merged.drop("last_login")


def update_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply partial account updates in order and timestamp each updated user."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    users = warehouse.table(schemas.APP_USERS)
    changes = warehouse.read(schemas.USER_CHANGES)
    existing = users.read()
    updated = materialize(
        accounts.update(existing, changes, as_of).filter(F.col("updates") > 0)
    )
    users.merge(updated)
    unchanged = existing.join(updated, "id", "left_anti").withColumn(
        "updates", F.lit(0)
    )
    return updated.unionByName(unchanged).drop("last_login")


def delete_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete users, their interactions and sessions; unlink their logs; return the remaining rows.

    Their profiles and summaries are also deleted. Their ids are recorded so that streaming jobs
    can retract their contributions to aggregates and ignore their future events.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    removals.erase_users(warehouse)
    remaining = {spec.name: warehouse.read(spec) for spec in _TABLES_REFERENCING_USERS}
    users = warehouse.read(schemas.APP_USERS)
    remaining[schemas.APP_USERS.name] = users.withColumn("user_id", F.col("id"))
    return reports.union_with_label(
        {name: df.select("id", "user_id") for name, df in remaining.items()}
    )


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Delete expired job logs and topic messages; count retained and expired rows per day.

    The first run partitions both tables by day. Later runs drop partitions and rewrite only one.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    daily_counts = {}
    for spec, retention_period in (
        (schemas.JOB_LOGS, LOG_RETENTION),
        (schemas.TOPIC_MESSAGES, MESSAGE_RETENTION),
    ):
        df = warehouse.read(spec)
        cutoff = as_of - retention_period
        removals.expire(warehouse, spec, cutoff)
        daily_counts[spec.name] = retention.expiry_per_day(df, spec.expires_by, cutoff)
    return reports.union_with_label(daily_counts)


def orphan_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List interactions, sessions and recommendation logs whose user does not exist."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    child_tables = {
        spec.name: warehouse.read(spec).select("id", "user_id")
        for spec in _TABLES_REFERENCING_USERS
    }
    orphans = accounts.orphans(
        reports.union_with_label(child_tables), warehouse.read(schemas.APP_USERS)
    )
    return orphans.select("table_name", "id", "user_id")


def constraint_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List all violations of table constraints, such as length limits and uniqueness."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    table_constraints = (
        (schemas.APP_USERS, constraints.USER_CONSTRAINTS),
        (schemas.INTERACTIONS, constraints.INTERACTION_CONSTRAINTS),
        (schemas.LOGIN_SESSIONS, constraints.SESSION_CONSTRAINTS),
        (schemas.RECOMMENDATION_LOGS, constraints.RECOMMENDATION_LOG_CONSTRAINTS),
        (schemas.ARTICLES_RAW, constraints.CATALOG_CONSTRAINTS),
        (schemas.ARTICLE_VECTORS, constraints.VECTOR_CONSTRAINTS),
    )
    return reports.union_with_label(
        {
            spec.name: rules.violations(
                warehouse.read(spec), F.concat_ws("/", *spec.key)
            )
            for spec, rules in table_constraints
        }
    )


def table_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the row count and latest timestamp of each table."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    table_time_columns = (
        (schemas.ARTICLES_RAW, "collected_at"),
        (schemas.ARTICLE_VECTORS, "computed_at"),
        (schemas.APP_USERS, "created_at"),
        (schemas.INTERACTIONS, "event_time"),
        (schemas.LOGIN_SESSIONS, "created_at"),
        (schemas.RECOMMENDATION_LOGS, "logged_at"),
        (schemas.JOB_LOGS, "logged_at"),
    )
    return reports.union_with_label(
        {
            spec.name: reports.size_and_freshness(warehouse.read(spec), time_column)
            for spec, time_column in table_time_columns
        }
    )


def load_article_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    status: str | None = None,
    recreate: bool = False,
) -> DataFrame:
    """Create the article store from the archive unless it exists; return row counts per source.

    ``status`` loads only the articles with that processing status. ``recreate`` overwrites an
    existing store.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    articles = warehouse.read(schemas.ARTICLES_RAW)
    if status is not None:
        articles = articles.filter(F.col("processing_status") == status)
    store = warehouse.table(schemas.ARTICLE_STORE)
    was_written = store.create(articles, recreate)
    return reports.articles_per_source(store.read()).select(
        "source",
        F.lit(was_written).alias("written"),
        "row_count",
        "newest_collected_at",
    )


def write_article_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize the article store in three loads, reporting row counts after each.

    The first creates it from gold articles, the second is a no-op because the store exists, and
    the third overwrites it with the full archive using ``recreate``.
    """
    out_dir = Warehouse(spark, data_dir, out_dir).out_dir
    loads = {
        "create": load_article_store(spark, data_dir, out_dir, status="gold"),
        "keep": load_article_store(spark, data_dir, out_dir),
        "recreate": load_article_store(spark, data_dir, out_dir, recreate=True),
    }
    return reports.union_with_label(loads, "load_name")

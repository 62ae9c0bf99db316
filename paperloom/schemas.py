"""Schemas and keys for every table that the jobs read or write."""

from dataclasses import dataclass, replace

Columns = dict[str, str]

STRING = "string"
INT = "int"
BIGINT = "bigint"
DOUBLE = "double"
BOOLEAN = "boolean"
DATE = "date"
TIMESTAMP = "timestamp"
FLOAT = "float"
BINARY = "binary"
STRINGS = "array<string>"
FLOATS = "array<float>"
DOUBLES = "array<double>"


def to_ddl(columns: Columns) -> str:
    """Format the columns as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's directory name, schema and merge key.

    Every write is sorted by ``cluster_by`` to speed up lookups on those columns. A merged row whose
    ``required`` column is null is a tombstone that deletes its key. ``expires_by`` names the
    timestamp column used for retention.
    """

    name: str
    columns: Columns
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    required: str | None = None
    expires_by: str | None = None

    @property
    def schema(self) -> str:
        return to_ddl(self.columns)


# Landing tables

POLLS = TableSpec(
    "polls",
    dict(
        poll_id=BIGINT,
        run_id=BIGINT,
        source=STRING,
        query_text=STRING,
        fetched_at=TIMESTAMP,
        search_json=STRING,
        body=STRING,
    ),
    key=("poll_id",),
)
TOPIC_MESSAGES = TableSpec(
    "topic_messages",
    dict(
        message_id=BIGINT,
        topic=STRING,
        batch_id=BIGINT,
        msg_key=STRING,
        msg_value=STRING,
        sent_at=TIMESTAMP,
    ),
    key=("message_id",),
    expires_by="sent_at",
)
ARTICLES_RAW = TableSpec(
    "articles_raw",
    dict(
        id=STRING,
        source=STRING,
        title=STRING,
        abstract=STRING,
        authors=STRINGS,
        keywords=STRINGS,
        mesh_terms=STRINGS,
        publication_date=STRING,
        journal=STRING,
        doi=STRING,
        citations_count=INT,
        reference_ids=STRINGS,
        pmid=STRING,
        arxiv_id=STRING,
        arxiv_categories=STRINGS,
        language=STRING,
        collected_at=TIMESTAMP,
        processing_status=STRING,
    ),
    key=("id",),
)
ARTICLE_VECTORS = TableSpec(
    "article_vectors",
    dict(
        article_id=STRING,
        embedding_model=STRING,
        embedding=FLOATS,
        computed_at=TIMESTAMP,
        # Written by the embedding jobs; may be missing from landing files.
        embedding_dims=INT,
    ),
    key=("article_id", "embedding_model"),
)
APP_USERS = TableSpec(
    "app_users",
    dict(
        id=STRING,
        email=STRING,
        nom=STRING,
        prenom=STRING,
        institution=STRING,
        domaines=STRINGS,
        is_active=BOOLEAN,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
        last_login=TIMESTAMP,
    ),
    key=("id",),
)
USER_CHANGES = TableSpec(
    "user_changes",
    dict(
        change_id=BIGINT,
        change_type=STRING,
        user_id=STRING,
        email=STRING,
        nom=STRING,
        prenom=STRING,
        institution=STRING,
        domaines=STRINGS,
        is_active=BOOLEAN,
        changed_at=TIMESTAMP,
    ),
)
INTERACTIONS = TableSpec(
    "interactions",
    dict(
        id=STRING,
        user_id=STRING,
        article_id=STRING,
        action_type=STRING,
        rating=DOUBLE,
        duration_seconds=INT,
        recommended_by=STRING,
        event_time=TIMESTAMP,
    ),
    key=("id",),
)
LOGIN_SESSIONS = TableSpec(
    "login_sessions",
    dict(
        id=STRING,
        user_id=STRING,
        token=STRING,
        ip_address=STRING,
        user_agent=STRING,
        is_active=BOOLEAN,
        created_at=TIMESTAMP,
        expires_at=TIMESTAMP,
        revoked_at=TIMESTAMP,
    ),
    key=("id",),
)
RECOMMENDATION_LOGS = TableSpec(
    "recommendation_logs",
    dict(
        id=STRING,
        user_id=STRING,
        query_text=STRING,
        results_ids=STRINGS,
        algorithm=STRING,
        embedding_model=STRING,
        alpha_value=DOUBLE,
        results_count=INT,
        latency_ms=INT,
        logged_at=TIMESTAMP,
    ),
    key=("id",),
)
JOB_LOGS = TableSpec(
    "job_logs",
    dict(spark_job_id=STRING, stage=STRING, status=STRING, logged_at=TIMESTAMP),
    expires_by="logged_at",
)
SEARCH_QUERIES = TableSpec(
    "search_queries",
    dict(
        query_id=BIGINT, query_text=STRING, embedding_model=STRING, query_vector=FLOATS
    ),
    key=("query_id",),
)
DOMAIN_TERMS = TableSpec("domain_terms", dict(term=STRING, domain=STRING))

LANDING_TABLES = (
    POLLS,
    TOPIC_MESSAGES,
    ARTICLES_RAW,
    ARTICLE_VECTORS,
    APP_USERS,
    USER_CHANGES,
    INTERACTIONS,
    LOGIN_SESSIONS,
    RECOMMENDATION_LOGS,
    JOB_LOGS,
    SEARCH_QUERIES,
    DOMAIN_TERMS,
)

# Published topics. Each message records its lineage (landing table, row and record), which makes
# republishing the same input idempotent.

_ORIGIN_COLUMNS = dict(origin=STRING, origin_id=BIGINT, record_no=INT)
_MESSAGE_COLUMNS = dict(key=STRING, value=STRING, **_ORIGIN_COLUMNS)
PUBLISHED_ARTICLES = TableSpec(
    "topics/articles.raw", _MESSAGE_COLUMNS, key=tuple(_ORIGIN_COLUMNS)
)
PUBLISHED_INTERACTIONS = TableSpec(
    "topics/users.interactions", _MESSAGE_COLUMNS, key=tuple(_ORIGIN_COLUMNS)
)

# Article tables

ARTICLE_STORE = TableSpec("article_store", ARTICLES_RAW.columns, key=("id",))
ARTICLES_SILVER = TableSpec(
    "articles_silver",
    dict(
        id=STRING,
        source=STRING,
        title_clean=STRING,
        abstract_clean=STRING,
        text_combined=STRING,
        authors=STRINGS,
        keywords=STRINGS,
        publication_date=DATE,
        journal=STRING,
        citations_count=INT,
        language=STRING,
        spark_job_id=STRING,
        processed_at=TIMESTAMP,
    ),
    key=("id",),
    partition_by=("source",),
)
ARTICLES_ENRICHED = TableSpec(
    "articles_enriched",
    dict(
        **ARTICLES_SILVER.columns,
        keywords_extracted=STRINGS,
        domain=STRING,
        embedding_model=STRING,
        embedding_dims=INT,
        embedding_computed_at=TIMESTAMP,
    ),
    key=("id",),
    partition_by=("source",),
)
ARTICLES_GOLD = TableSpec(
    "articles_gold",
    dict(
        id=STRING,
        source=STRING,
        title=STRING,
        abstract=STRING,
        authors=STRINGS,
        keywords=STRINGS,
        publication_date=DATE,
        journal=STRING,
        citations_count=INT,
        doi=STRING,
        pmid=STRING,
        mesh_terms=STRINGS,
        arxiv_id=STRING,
        arxiv_categories=STRINGS,
        keywords_extracted=STRINGS,
        domain=STRING,
        embedding_model=STRING,
        embedding_dims=INT,
        embedding_computed_at=TIMESTAMP,
        embedding=FLOATS,
    ),
    key=("id",),
    partition_by=("source",),
    required="embedding_model",
)
TERM_COUNTS = TableSpec(
    "keywords/counts",
    dict(
        id=STRING,
        digest=BIGINT,
        counts="array<struct<keyword: string, tf: int>>",
        # Terms from the previous version of the text.
        former=STRINGS,
    ),
    key=("id",),
    required="digest",
)
TERM_FREQUENCIES = TableSpec(
    "keywords/frequencies", dict(keyword=STRING, articles=BIGINT)
)
ARTICLE_KEYWORDS = TableSpec(
    "keywords/lists", dict(id=STRING, keywords_extracted=STRINGS), key=("id",)
)
TEXT_ENCODER = TableSpec(
    "text_encoder", dict(name=STRING, term=BIGINT, weight=FLOAT, topics=FLOATS)
)
ARTICLE_CATALOG = TableSpec(
    "article_catalog",
    dict(
        id=STRING,
        source=STRING,
        title=STRING,
        publication_date=DATE,
        journal=STRING,
        citations_count=INT,
        is_embedded=BOOLEAN,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    key=("id",),
)

# Lookup tables: copies clustered for access by key and time

ARCHIVE_KEYS = TableSpec(
    "lookup/article_ids",
    dict(bucket=INT, id=STRING),
    key=("id",),
    cluster_by=("bucket",),
)
INTERACTION_KEYS = replace(ARCHIVE_KEYS, name="lookup/interaction_ids")
USER_KEYS = replace(ARCHIVE_KEYS, name="lookup/user_ids")
SILVER_KEYS = replace(ARCHIVE_KEYS, name="lookup/silver_ids")
ANSWER_KEYS = replace(ARCHIVE_KEYS, name="lookup/answer_ids")
MATCH_KEYS = TableSpec(
    "lookup/match_keys",
    dict(bucket=INT, query_id=BIGINT, article_id=STRING),
    key=("query_id", "article_id"),
    cluster_by=("bucket",),
)
KEYWORDS_BY_ID = replace(
    ARCHIVE_KEYS,
    name="lookup/keywords",
    columns=dict(**ARCHIVE_KEYS.columns, keywords=STRINGS),
)
ARTICLES_BY_ID = TableSpec(
    "lookup/articles",
    dict(bucket=INT, **ARTICLES_RAW.columns),
    key=("id",),
    cluster_by=("bucket",),
)
VECTORS_BY_ID = TableSpec(
    "lookup/vectors",
    dict(bucket=INT, **ARTICLE_VECTORS.columns),
    key=ARTICLE_VECTORS.key,
    cluster_by=("bucket",),
)
INTERACTIONS_BY_USER = TableSpec(
    "lookup/interactions",
    dict(day=DATE, bucket=INT, **INTERACTIONS.columns),
    key=("id",),
    cluster_by=("day", "bucket"),
)
JOB_LOGS_BY_TIME = TableSpec(
    "lookup/job_logs",
    dict(day=DATE, **JOB_LOGS.columns),
    cluster_by=("day", "logged_at"),
)

# Search indexes

TEXT_INDEX = TableSpec(
    "text_index",
    dict(
        article_id=STRING,
        field=STRING,
        term=STRING,
        tf=INT,
        field_length=INT,
        digest=BIGINT,
    ),
    key=("article_id",),
)
GOLD_TEXT_INDEX = replace(TEXT_INDEX, name="gold_text_index")
VECTOR_INDEX = TableSpec(
    "vector_index",
    dict(
        role=STRING,
        model=STRING,
        id=STRING,
        cell=BIGINT,
        vector=FLOATS,
        # Set on member rows only.
        digest=BIGINT,
        code=BINARY,
        # Set on centroid rows. On codeword rows, size is the model's vector count at training time.
        level=INT,
        size=BIGINT,
        probes=INT,
    ),
    key=("role", "model", "id"),
    partition_by=("role",),
    required="cell",
)
PROFILE_INDEX = replace(
    VECTOR_INDEX,
    name="profile_index",
    columns=VECTOR_INDEX.columns | dict(vector=DOUBLES),
)
RELATED_ARTICLES = TableSpec(
    "neighbours/articles",
    dict(
        model=STRING,
        id=STRING,
        digest=BIGINT,
        neighbours="array<struct<item_id: string, score: double>>",
    ),
    key=("model", "id"),
    required="digest",
)
SIMILAR_USERS = replace(RELATED_ARTICLES, name="neighbours/readers")
ITEM_NEIGHBOURS = TableSpec(
    "item_neighbours",
    dict(
        article_id=STRING,
        neighbour_id=STRING,
        rank=INT,
        similarity=DOUBLE,
        shared_users=BIGINT,
    ),
    key=("article_id", "neighbour_id"),
)

# User profile tables

USER_PROFILES = TableSpec(
    "user_profiles",
    dict(
        user_id=STRING,
        embedding_model=STRING,
        articles_count=INT,
        total_weight=DOUBLE,
        profile_vector=DOUBLES,
        computed_at=TIMESTAMP,
    ),
    key=("user_id",),
)
PROFILE_SUMMARIES = TableSpec(
    "profile_summaries",
    dict(
        user_id=STRING,
        articles_count=INT,
        top_domains=STRINGS,
        top_keywords=STRINGS,
        recent_article_ids=STRINGS,
        computed_at=TIMESTAMP,
    ),
    key=("user_id",),
)
SERVING_PROFILES = TableSpec(
    "serving_profiles",
    dict(**USER_PROFILES.columns, recent_article_ids=STRINGS, digest=BIGINT),
    key=("user_id", "embedding_model"),
    required="digest",
)

# Deletion logs, which streams read to retract deleted rows from their aggregates

ERASED_USERS = TableSpec("erased_users", dict(user_id=STRING), key=("user_id",))
RETENTION_CUTOFFS = TableSpec("expiries", dict(table_name=STRING, cutoff=TIMESTAMP))

# Evaluation

_PAIR_COLUMNS = dict(
    user_id=STRING, article_id=STRING, weight=DOUBLE, first_at=TIMESTAMP
)
HOLDOUT_PAIRS = TableSpec(
    "holdout_pairs",
    dict(**_PAIR_COLUMNS, split=STRING),
    key=("user_id", "article_id"),
    partition_by=("split",),
)
EVALUATION_RESULTS = TableSpec(
    "evaluation_results",
    dict(
        id=STRING,
        experiment_name=STRING,
        algorithm=STRING,
        embedding_model=STRING,
        dataset_name=STRING,
        k_value=INT,
        precision_at_k=DOUBLE,
        recall_at_k=DOUBLE,
        ndcg_at_k=DOUBLE,
        f1_score=DOUBLE,
        mae=DOUBLE,
        rmse=DOUBLE,
        alpha_value=DOUBLE,
        num_users=BIGINT,
        num_articles=BIGINT,
        notes=STRING,
        created_at=TIMESTAMP,
    ),
    key=("id",),
)

# Tables maintained by streaming jobs

LIVE_PROFILES = TableSpec(
    "live_profiles",
    dict(bucket=INT, **USER_PROFILES.columns, last_event_at=TIMESTAMP),
    key=("user_id",),
    cluster_by=("bucket",),
)
TOP_TOPICS = TableSpec(
    "changes/leading_topics",
    dict(user_id=STRING, kind=STRING, entry=STRING, score=BIGINT),
)
USER_SIGNALS = TableSpec(
    "changes/reader_signals", dict(**TOP_TOPICS.columns, weight=DOUBLE, vector=DOUBLES)
)
POPULARITY_CHANGES = TableSpec(
    "changes/popularity",
    dict(
        user_id=STRING,
        day=DATE,
        article_id=STRING,
        events=BIGINT,
        readers=BIGINT,
        ratings=BIGINT,
        rating_sum=DOUBLE,
    ),
)
FULL_PROFILES = TableSpec(
    "whole_profiles",
    {**USER_PROFILES.columns, **PROFILE_SUMMARIES.columns},
    key=("user_id",),
)
DAILY_POPULARITY = TableSpec(
    "daily_popularity",
    dict(
        day=DATE,
        article_id=STRING,
        nombre_interactions=BIGINT,
        note_moyenne=DOUBLE,
        nombre_utilisateurs=BIGINT,
    ),
    key=("day", "article_id"),
    required="nombre_interactions",
)
USER_ACTIVITY = TableSpec(
    "user_activity",
    dict(
        id=STRING, articles_lus=BIGINT, note_moyenne=DOUBLE, derniere_activite=TIMESTAMP
    ),
    key=("id",),
)
QUERY_MATCHES = TableSpec(
    "query_matches",
    dict(query_id=BIGINT, article_id=STRING, message_id=BIGINT, title=STRING),
    key=("query_id", "article_id"),
)
JOB_STATES = TableSpec(
    "job_states",
    dict(spark_job_id=STRING, stage=STRING, status=STRING, last_at=TIMESTAMP),
    key=("spark_job_id",),
    required="last_at",
)
ARTICLE_RECEIPTS = TableSpec(
    "receipts/articles", dict(id=STRING, message_id=BIGINT), key=("id",)
)
COLLECTED_RECEIPTS = TableSpec(
    "receipts/collected", dict(id=STRING, poll_id=BIGINT, copies=BIGINT, is_new=BOOLEAN)
)
ANSWER_RECEIPTS = TableSpec(
    "receipts/answers", dict(id=STRING, request_id=STRING), key=("id",)
)
INTERACTION_RECEIPTS = TableSpec(
    "receipts/interactions",
    dict(message_id=BIGINT, outcome=STRING, **INTERACTIONS.columns, msg_value=STRING),
    key=("message_id",),
)

# Reports

COLLECTION_COUNTERS = TableSpec(
    "collection_counters",
    dict(
        level=STRING,
        run_id=BIGINT,
        query_text=STRING,
        polls=BIGINT,
        collected=BIGINT,
        sent=BIGINT,
        failed=BIGINT,
        skipped=BIGINT,
        start_time=TIMESTAMP,
        end_time=TIMESTAMP,
    ),
)
DELIVERY_REPORTS = TableSpec(
    "delivery_reports",
    dict(sender=STRING, collected=BIGINT, sent=BIGINT, failed=BIGINT, skipped=BIGINT),
    key=("sender",),
)
SEARCH_QUALITY = TableSpec(
    "search_quality",
    dict(embedding_model=STRING, compared=BIGINT, agreement=DOUBLE),
    key=("embedding_model",),
)
AUDIT_WARNINGS = TableSpec(
    "audit_warnings", dict(message_id=BIGINT, field=STRING, violation=STRING)
)
EXPORTED_DOCUMENTS = TableSpec(
    "exported_documents",
    dict(collection=STRING, id=STRING, document=STRING),
    key=("collection", "id"),
    partition_by=("collection",),
)

# Quarantine: rejected records and their rejection reasons

QUARANTINED_RECORDS = TableSpec(
    "quarantine/records",
    dict(poll_id=BIGINT, record_no=INT, source=STRING, reason=STRING, xml=STRING),
    key=("poll_id", "record_no"),
)
_REJECTED_MESSAGE_COLUMNS = dict(
    message_id=BIGINT, outcome=STRING, reason=STRING, msg_value=STRING
)
QUARANTINED_SUBMISSIONS = TableSpec(
    "quarantine/submissions", _REJECTED_MESSAGE_COLUMNS, ("message_id",)
)
QUARANTINED_REVISIONS = TableSpec(
    "quarantine/revisions", _REJECTED_MESSAGE_COLUMNS, ("message_id",)
)
QUARANTINED_ARRIVALS = TableSpec(
    "quarantine/arrivals", _REJECTED_MESSAGE_COLUMNS, ("message_id",)
)
QUARANTINED_INTERACTIONS = TableSpec(
    "quarantine/interactions",
    dict(message_id=BIGINT, outcome=STRING, msg_value=STRING),
    key=("message_id",),
)
QUARANTINED_SIGNUPS = TableSpec(
    "quarantine/signups",
    dict(**USER_CHANGES.columns, reason=STRING),
    key=("change_id",),
)
_REJECTED_ARTICLE_COLUMNS = dict(**ARTICLES_RAW.columns, reason=STRING)
QUARANTINED_ARTICLES = TableSpec(
    "quarantine/articles", _REJECTED_ARTICLE_COLUMNS, key=("id",)
)
QUARANTINED_CATALOG_ROWS = TableSpec(
    "quarantine/catalog", _REJECTED_ARTICLE_COLUMNS, key=("id",)
)
QUARANTINED_IMPORTS = TableSpec(
    "quarantine/imports", _REJECTED_ARTICLE_COLUMNS, key=("id",)
)
QUARANTINED_VECTORS = TableSpec(
    "quarantine/vectors",
    dict(article_id=STRING, embedding_model=STRING, reason=STRING),
    key=ARTICLE_VECTORS.key,
)

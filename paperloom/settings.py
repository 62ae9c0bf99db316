"""Constants shared across the service."""

from datetime import UTC, datetime, timedelta

# Default timestamp that jobs treat as "now". A fixed value keeps runs reproducible; the CLI
# passes the current time.
DEFAULT_AS_OF = datetime(2025, 7, 1, tzinfo=UTC)

# Valid article sources and processing statuses.
SOURCES = ("pubmed", "arxiv", "s2orc", "manual")
PROCESSING_STATUSES = ("raw", "silver", "gold", "error")

# Job log stages and statuses, each in ascending order of precedence.
JOB_STAGES = ("bronze", "silver", "gold")
JOB_STATUSES = ("running", "success", "error")

# Topic names and maximum message size.
ARTICLE_TOPIC = "articles.raw"
INTERACTION_TOPIC = "users.interactions"
MAX_MESSAGE_BYTES = 10_485_760

# Retention periods for log entries and messages.
LOG_RETENTION = timedelta(days=30)
MESSAGE_RETENTION = timedelta(hours=168)

# Actions that count as engagement with an article.
ENGAGED_ACTIONS = ("read", "download", "bookmark", "rating")

# arXiv categories monitored by saved queries.
WATCHED_CATEGORIES = ("cs.LG", "q-bio.GN", "q-bio.BM", "cs.AI", "stat.ML")

# Embedding models whose vectors are stored, and the embedding dimension.
EMBEDDING_MODELS = ("biobert", "scibert", "pubmedbert")
DEFAULT_MODEL = "biobert"
EMBEDDING_DIMS = 768

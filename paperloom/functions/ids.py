"""Column expressions for generating identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def article_id(source: str, native_id: Column) -> Column:
    """Build a global id by prefixing the source and replacing ``/`` and ``.`` with ``_``."""
    return F.concat(F.lit(f"{source}_"), F.translate(native_id, "/.", "__"))


def stable_uuid(*parts: Column) -> Column:
    """Build a name-based UUID from the values, deterministic across task and job retries."""
    digest = F.sha1(F.to_json(F.array(*(part.cast("string") for part in parts))))
    return F.regexp_replace(
        digest, r"\A(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-5$3-8$4-$5"
    )

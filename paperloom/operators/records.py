"""Parallel parsing of the XML records in landed responses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.functions.xml_paths import XmlSelector, extract
from paperloom.operators.partitioning import repartition_if_small, with_column_once
from paperloom.sources.responses import split_records


def parse_records(
    polls: DataFrame, source: str, selectors: Mapping[str, XmlSelector]
) -> DataFrame:
    """Parse the selected fields of the source's records into ``parts``, null if malformed."""
    records = repartition_if_small(split_records(polls, source))
    return with_column_once(records, "parts", extract(F.col("xml"), selectors))


def well_formed_records(
    polls: DataFrame, source: str, selectors: Mapping[str, XmlSelector]
) -> DataFrame:
    """Return ``(poll_id, record_no, parts)`` for each of the source's well-formed records."""
    parsed = parse_records(polls, source, selectors)
    return parsed.filter(F.col("parts").isNotNull()).select(
        "poll_id", "record_no", "parts"
    )

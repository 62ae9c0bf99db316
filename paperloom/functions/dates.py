"""Date and timestamp helpers. All use UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_MILLIS_PER_DAY = 86_400_000
_ISO_DATE_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?\z"
)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def typed_date(text: Column) -> Column:
    """Parse a date from ``yyyy-MM-dd``, ``yyyy-MM``, ``yyyy`` or epoch milliseconds, else null."""
    epoch_day = F.floor(text.try_cast("bigint") / _MILLIS_PER_DAY).try_cast("int")
    return F.when(
        text.rlike(r"\A(?!0000)\d{4}(-\d\d){0,2}\z"), text.try_cast("date")
    ).when(text.rlike(r"\A\d{5,14}\z"), F.date_from_unix_date(epoch_day))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    with_seconds = F.regexp_replace(
        F.translate(text, ",", "."), r"(T\d\d:\d\d)(?!:)", "$1:00"
    )
    with_zone = F.regexp_replace(with_seconds, r"(T[\d:.]+)\z", "$1Z")
    return F.when(text.rlike(_ISO_DATE_TIME), with_zone.try_cast("timestamp_ltz"))


def _to_utc_timestamp_ntz(instant: Column) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def utc_day(instant: Column) -> Column:
    return _to_utc_timestamp_ntz(instant).cast("date")


def utc_month(instant: Column) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_day(instant), "month")


def format_instant(instant: Column) -> Column:
    """Format a timestamp for messages as ``yyyy-MM-ddTHH:mm:ss.SSSSSS``, without a time zone."""
    text = F.translate(_to_utc_timestamp_ntz(instant).cast("string"), " ", "T")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(
        F.concat(text, F.lit(".000000"))
    )

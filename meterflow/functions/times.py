"""UTC date and timestamp helpers that are independent of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Supported timestamp formats: yyyy-MM-dd HH:mm:ss, date only, and ISO 8601.
_PLAIN_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
_ISO_TIME_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), timezone.utc)


def period_index(timestamp: Column | str, seconds: Column | int) -> Column:
    """Return the index of a timestamp's fixed-length period, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its minute, hour or other fixed-length period."""
    return F.timestamp_seconds(period_index(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    return F.pmod(period_index(timestamp, HOUR), F.lit(24)).cast("int")


def is_weekend(timestamp: Column | str) -> Column:
    return F.weekday(utc_date(timestamp)) >= 5


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * 1_000_000
    )


def duration_micros(duration: str) -> Column:
    """Convert an interval string such as "5 minutes" to microseconds."""
    return F.unix_micros(
        F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL '{duration}'")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed time in fractional seconds, negative if ``end`` precedes ``start``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def format_time(timestamp: Column | str) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (epoch + F.unix_seconds(timestamp) * F.expr("INTERVAL 1 SECOND")).cast(
        "string"
    )


def hour_label(timestamp: Column | str) -> Column:
    """Format a timestamp's UTC hour as a path-safe label, e.g. 2025-03-17T23."""
    return F.replace(
        F.substring_index(format_time(timestamp), ":", 1), F.lit(" "), F.lit("T")
    )


def parse_plain_time(text: Column) -> Column:
    """Parse yyyy-MM-dd HH:mm:ss as UTC, returning null for other formats or invalid timestamps."""
    return F.when(text.rlike(_PLAIN_TIME_PATTERN), F.concat(text, F.lit("Z"))).try_cast(
        "timestamp"
    )


def parse_event_time(text: Column) -> Column:
    """Parse a meter's event time from yyyy-MM-dd HH:mm:ss, a date-only string or ISO 8601.

    Values without an offset are treated as UTC. The format is validated first because a cast
    alone also accepts "2025" and "12:30".
    """

    def extract_iso_part(group: int, default: str) -> Column:
        part = F.regexp_extract(text, _ISO_TIME_PATTERN, group)
        return F.when(part != "", part).otherwise(default)

    iso_text = F.concat(
        extract_iso_part(1, ""), extract_iso_part(2, ":00"), extract_iso_part(3, "Z")
    )
    return (
        F.when(text.rlike(_PLAIN_TIME_PATTERN), F.concat(text, F.lit("Z")))
        .when(text.rlike(_DATE_PATTERN), F.concat(text, F.lit(" 00:00:00Z")))
        .when(text.rlike(_ISO_TIME_PATTERN), iso_text)
        .try_cast("timestamp")
    )

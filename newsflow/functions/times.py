"""Helpers for wall-clock timestamps (``timestamp_ntz``). All results are independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsflow.rules import UTC_OFFSET

# Spark's casts also accept "2025", "2025-2-3" and padded strings, so validate the format first.
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME_PATTERN = rf"\A((?!0000)\d{{4}}-\d\d-\d\d(?:\z|[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d{{1,6}})?)?))(Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_EVENT_TIME_SHIFT = timedelta(days=730_485)
_LOCAL_OFFSET = f"INTERVAL '{UTC_OFFSET}' HOUR TO MINUTE"


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, converting any UTC offset to local time. Returns null for invalid input."""
    timestamp = F.regexp_extract(text, _ISO_TIME_PATTERN, 1).try_cast("timestamp_ntz")
    offset_text = F.replace(
        F.regexp_extract(text, _ISO_TIME_PATTERN, 2), F.lit("Z"), F.lit("+00:00")
    )
    offset = F.coalesce(F.nullif(offset_text, F.lit("")), F.lit(UTC_OFFSET)).cast(
        "interval hour to minute"
    )
    return timestamp + (F.expr(_LOCAL_OFFSET) - offset)


def format_iso_time(time: Column) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS``, with six fractional digits if the microseconds are nonzero."""
    text = F.translate(time.cast("string"), " ", "T")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def format_compact_date(time: Column) -> Column:
    """Format as ``YYYYMMDD``."""
    return F.translate(time.cast("date").cast("string"), "-", "")


def format_compact_time(time: Column) -> Column:
    """Format as ``YYYYMMDD_HHMMSS``."""
    return F.translate(F.substring_index(time.cast("string"), ".", 1), " -:", "_")


def hour_start(time: Column) -> Column:
    return F.concat(F.substring_index(time.cast("string"), ":", 1), F.lit(":00")).cast(
        "timestamp_ntz"
    )


def time_literal(time: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_micros(time: Column) -> Column:
    """Return the microseconds since 1970-01-01 00:00 in wall-clock time."""
    return ((time - F.expr(_EPOCH)).cast("decimal(19,6)") * 1_000_000).cast("bigint")


def from_micros(micros: Column) -> Column:
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros


def to_event_time(time: Column) -> Column:
    """Convert ``time`` to the ``timestamp`` type required by watermarks, shifted forward by 2,000 years.

    The initial watermark is 1970, so without the shift a stream would drop rows from a producer whose clock was reset.
    """
    return F.timestamp_micros(to_micros(time) + timedelta_to_micros(_EVENT_TIME_SHIFT))


def from_event_time(event_time: Column) -> Column:
    return from_micros(
        F.unix_micros(event_time) - timedelta_to_micros(_EVENT_TIME_SHIFT)
    )


def instant_to_local_time(instant: Column) -> Column:
    """Convert ``instant`` to local wall-clock time."""
    return from_micros(F.unix_micros(instant)) + F.expr(_LOCAL_OFFSET)


def local_now() -> datetime:
    return datetime.now(datetime.strptime(UTC_OFFSET, "%z").tzinfo).replace(tzinfo=None)

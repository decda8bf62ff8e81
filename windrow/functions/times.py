"""Arithmetic, parsing and UTC formatting for timestamps in integer epoch milliseconds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    replace,
    timestamp_add,
    unix_millis,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The first and last millisecond of the years 1 to 9999.
_TIMESTAMP_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)
_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(Z|[+-]\d\d:\d\d)\z"


def record_ms() -> Column:
    """Return a record's ``ts`` in epoch milliseconds, rounded down and aliased as ``ts_ms``."""
    return unix_millis("ts").alias("ts_ms")


def floor_to(value: Column, step: Column | int) -> Column:
    """Round ``value`` toward negative infinity to a multiple of ``step``."""
    return value - pmod(value, step)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform floor division using exact integer arithmetic."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def utc_date(ms: Column) -> Column:
    """Format epoch milliseconds as a UTC date, e.g. ``2024-03-30``."""
    return date_from_unix_date(floor_div(ms, DAY_MS).cast("int")).cast("string")


def iso_instant(ms: Column) -> Column:
    """The instant as text, like ``2024-03-30T08:05:00Z``; null outside the years 1 to 9999."""
    timestamp_ntz = timestamp_add(
        "MILLISECOND", ms, lit("1970-01-01").cast("timestamp_ntz")
    )
    text = concat(replace(timestamp_ntz.cast("string"), lit(" "), lit("T")), lit("Z"))
    return when(ms.between(*_TIMESTAMP_RANGE_MS), text)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp into epoch milliseconds.

    The format must be ``2024-03-30T08:05:00.123`` followed by ``Z`` or an offset, since a time
    without a zone is ambiguous. Other formats and invalid dates return null.
    """
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), unix_millis(text.try_cast("timestamp"))
    )

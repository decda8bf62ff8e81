"""Job output formats: window keys, count values and report lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
)

from windrow.functions.times import iso_instant

# Output formats that consumers of the topics and reports rely on.
WHOLE_STREAM_KEY = "value"
TAP_LINE_TEMPLATE = "Key = %s Value = %s"
RESULT_LINE_TEMPLATE = "Key = %sValue = %s"
RECORD_LINE_TEMPLATE = "%s: %s"
WINDOW_LABEL_TEMPLATE = "[%s@%s/%s]"


def render(template: str, *values: Column) -> Column:
    """Fill the ``%s`` placeholders in ``template``, rendering nulls as the string ``null``.

    Unlike ``format_string``, this parses the template once rather than once per row.
    """
    prefix, *suffixes = template.split("%s")
    parts = [lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [coalesce(value.cast("string"), lit("null")), lit(suffix)]
    return concat(*parts)


def window_label(key: Column, start_ms: Column, end_ms: Column) -> Column:
    """Format a key and its window as a label, e.g. ``[value@0/180000]``."""
    return render(WINDOW_LABEL_TEMPLATE, key, start_ms, end_ms)


def window_label_start(label: Column) -> Column:
    """Extract the window start from a ``window_label``."""
    return regexp_extract(label, r"@(-?\d+)/-?\d+\]\z", 1).try_cast("long")


def window_key_json(key: Column, start_ms: Column, end_ms: Column) -> Column:
    """Serialize a key and its window as JSON, with bounds in epoch milliseconds and ISO 8601."""
    return to_json(
        struct(
            start_ms.alias("window_start"),
            end_ms.alias("window_end"),
            iso_instant(start_ms).alias("window_start_ins"),
            iso_instant(end_ms).alias("window_end_ins"),
            key.alias("key"),
        )
    )


def repair_unquoted_timestamps(window_key: Column) -> Column:
    """Repair a JSON window key whose producer left its two timestamps unquoted."""
    return regexp_replace(
        window_key,
        r'("window_(?:start|end)_ins"\s*:\s*)([+-]?\d{4,}-\d\d-\d\dT[\d:.]+Z)',
        '$1"$2"',
    )


def count_json(count: Column) -> Column:
    """Serialize a count as JSON, e.g. ``{"count":7}``. A null (tombstone) stays null."""
    return concat(lit('{"count":'), count.cast("string"), lit("}"))

"""JSON log payload parsing for batch and streaming DataFrames.

A payload is valid only if it is exactly one strict JSON object. Keys and strings are compared after
unescaping, and duplicate keys resolve to the last value. Invalid payloads never fail the job.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, is_variant_null, lit, lower, when
from pyspark.sql.types import StringType, StructField, StructType

from windrow.functions.payloads import (
    is_reliable_parse,
    may_contain_string,
    parse_with_sentinel,
    parse_json_fast,
    strict_cast,
    extract_json_object,
)
from windrow.operators.records import with_epoch_ms

# The payload field that holds a record's log level, and its standard values.
LEVEL_FIELD = "log_event"
LEVELS = ("DEBUG", "INFO", "WARN", "ERROR", "FATAL")
FATAL = "FATAL"

UNUSABLE_VERDICTS = ("malformed", "missing_field")


def with_json_members(records: DataFrame, text: Column | None = None) -> DataFrame:
    """Add ``members``, a map of the top-level fields in the payload or ``text``; null if invalid."""
    # Spark exposes this only as a session config. Without it, duplicate keys are an error.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = parse_with_sentinel(col("msg_value") if text is None else text)
    members = extract_json_object(col("sealed")).alias("members")
    return records.withColumn("sealed", parsed).select(*records.columns, members)


def _parse_payload(records: DataFrame, schema: StructType, text: Column) -> DataFrame:
    """Add a fast parse (``skimmed``), its reliability (``certain``) and a fallback (``members``)."""
    fast_parsed = records.withColumn("skimmed", parse_json_fast(text, schema))
    checked = fast_parsed.withColumn(
        "certain", is_reliable_parse(col("skimmed"), schema)
    )
    return with_json_members(checked, when(~col("certain"), text))


def _projection_barrier(columns: Mapping[str, Column]) -> Column:
    """Project ``columns`` through a generator so downstream filters do not re-parse the payload."""
    return inline(
        array(F.struct(*[value.alias(name) for name, value in columns.items()]))
    )


def _extract_field(field: StructField) -> Column:
    fallback = strict_cast(col("members")[field.name], field.dataType)
    return when(col("certain"), col("skimmed")[field.name]).otherwise(fallback)


def _is_json_object() -> Column:
    return col("certain") | col("members").isNotNull()


def with_payload(
    records: DataFrame,
    schema: StructType | str,
    text: Column | None = None,
    objects_only: bool = False,
) -> DataFrame:
    """Add ``payload``, a struct parsed from ``msg_value`` or ``text`` using ``schema``.

    Missing fields and type mismatches become null. If the payload is not a JSON object, all fields
    are null, or the record is dropped when ``objects_only`` is set. Fields may have any name.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parsed = _parse_payload(records, schema, col("msg_value") if text is None else text)
    columns = {
        "payload": F.struct(
            *[_extract_field(field).alias(field.name) for field in schema]
        )
    }
    if not objects_only:
        return parsed.select(*records.columns, _projection_barrier(columns))
    flagged = parsed.select(
        *records.columns,
        _projection_barrier(columns | {"is_object": _is_json_object()}),
    )
    return flagged.filter("is_object").drop("is_object")


def with_fields(
    records: DataFrame,
    schema: StructType | str,
    text: Column | None = None,
    objects_only: bool = False,
) -> DataFrame:
    """Like ``with_payload``, but add one column per field. Names must not match existing columns."""
    return with_payload(records, schema, text, objects_only).select(
        *records.columns, "payload.*"
    )


def build_string_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def with_string_fields(records: DataFrame, *names: str) -> DataFrame:
    """Add one column per named field, null unless the field is a string."""
    return with_fields(records, build_string_schema(*names))


def parse_events(records: DataFrame, schema: StructType | str) -> DataFrame:
    """Keep records whose payload is a JSON object and flatten the ``schema`` fields into columns.

    A nested field ``ctx.zone`` becomes ``ctx_zone``. A name that collides with another column,
    such as ``msg_key``, is prefixed with ``payload_``.
    """
    events = with_epoch_ms(with_payload(records, schema, objects_only=True))
    columns = {name: col(name) for name in ("arrival_id", "msg_key", "ts_ms")}

    def flatten(value: Column, struct: StructType, prefix: str) -> None:
        for field in struct:
            name = prefix + field.name
            if isinstance(field.dataType, StructType):
                flatten(value[field.name], field.dataType, f"{name}_")
                continue
            while name.lower() in columns:
                name = f"payload_{name}"
            columns[name.lower()] = value[field.name].alias(name)

    flatten(col("payload"), events.schema["payload"].dataType, "")
    return events.select(*columns.values())


def filter_by_field(
    records: DataFrame, field: str = LEVEL_FIELD, expected: str = FATAL
) -> DataFrame:
    """Return the unmodified records whose top-level ``field`` equals the string ``expected``."""
    candidates = records.filter(may_contain_string(col("msg_value"), expected))
    return (
        with_verdict(candidates, field, expected)
        .filter("verdict = 'match'")
        .drop("verdict")
    )


def with_verdict(
    records: DataFrame, field: str = LEVEL_FIELD, expected: str = FATAL
) -> DataFrame:
    """Add ``verdict``: ``malformed``, ``missing_field``, ``match`` or ``no_match``."""
    schema_field = StructField(field, StringType())
    string_value = _extract_field(schema_field)
    member = col("members")[field]
    verdict = (
        when(~_is_json_object(), "malformed")
        .when(string_value == expected, "match")
        .when(
            string_value.isNotNull() | (member.isNotNull() & ~is_variant_null(member)),
            "no_match",
        )
        .otherwise("missing_field")
    )
    parsed = _parse_payload(records, StructType([schema_field]), col("msg_value"))
    return parsed.select(*records.columns, _projection_barrier({"verdict": verdict}))


def filter_by_levels(
    records: DataFrame, *levels: str, fields: str | None = None
) -> DataFrame:
    """Filter records by log ``levels``, adding the level, ``ts_ms`` and ``fields`` given as DDL."""
    may_match = lit(False)
    for level in levels:
        may_match |= may_contain_string(col("msg_value"), level)
    schema = ", ".join(filter(None, [f"{LEVEL_FIELD} STRING", fields]))
    parsed = with_fields(records.filter(may_match), schema)
    return with_epoch_ms(parsed.filter(col(LEVEL_FIELD).isin(*levels)))


def filter_fatal_events(records: DataFrame, fields: str | None = None) -> DataFrame:
    """Return the FATAL records, with ``ts_ms`` and the payload ``fields`` given as DDL."""
    return filter_by_levels(records, FATAL, fields=fields)


def with_route(records: DataFrame) -> DataFrame:
    """Add ``route``: the lowercase level, ``other`` if nonstandard, or ``unusable`` if missing."""
    level = col(LEVEL_FIELD)
    route = when(level.isNull(), "unusable").when(level.isin(*LEVELS), lower(level))
    routed = with_string_fields(records, LEVEL_FIELD).withColumn(
        "route", route.otherwise("other")
    )
    return routed.drop(LEVEL_FIELD)

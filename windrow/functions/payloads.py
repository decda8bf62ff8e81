"""Strict, typed parsing of JSON payloads using Spark's two JSON parsers.

``from_json`` is fast, but coerces ``50`` and ``"50"`` to the same string. A ``VARIANT`` preserves
each value's JSON type, at about twice the cost. Payloads therefore go through ``from_json`` first,
and only ambiguous ones fall back to ``VARIANT``.

Both parsers stop after one value and ignore trailing content. To detect it, a sentinel is appended
to the payload; the parser sees the sentinel only if it consumed the whole input.
"""

import secrets
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    forall,
    from_json,
    lit,
    map_entries,
    map_from_arrays,
    octet_length,
    schema_of_variant,
    struct,
    substring,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

# Randomized so that a payload cannot spoof the sentinel. Results do not depend on its value.
_SENTINEL = f"seal_{secrets.token_hex(8)}"
_CORRUPT_RECORD_COLUMN = f"{_SENTINEL}_broken"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Matches what ``from_json`` produces when it coerces another JSON type to a string.
_JSON_LITERAL_PATTERN = (
    r'(?s)\A(-?(0|[1-9]\d*)([.eE][\d.eE+-]+)?|true|false|\[.*]|\{.*}|".*")\z'
)

# JSON types keyed by the first three letters of a variant's SQL type. All others are numeric.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "integer",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}
_JSON_OBJECT_TYPE = "map<string, variant>"
_SHORT_ESCAPES = frozenset('"\\/\b\f\n\r\t')
_MAX_AMOUNT = 10**12 - 1


def parse_json_fast(text: Column, schema: StructType) -> Column:
    """Parse the fields of ``schema`` into a struct, valid only if ``is_reliable_parse`` holds."""
    unclosed = substring(text.cast("binary"), 1, octet_length(text) - 1).cast("string")
    with_sentinel = when(
        text.endswith("}"), concat(unclosed, lit(f',"{_SENTINEL}":true}}'))
    )
    parse_schema = (
        StructType(list(schema))
        .add(_SENTINEL, BooleanType())
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    return from_json(with_sentinel, parse_schema, _STRICT_JSON_OPTIONS)


def is_reliable_parse(parsed: Column, schema: StructType) -> Column:
    """Check that ``parse_json_fast`` read a single JSON object whose types match ``schema``."""
    return (
        parsed[_SENTINEL].isNotNull()
        & parsed[_CORRUPT_RECORD_COLUMN].isNull()
        & _has_unambiguous_strings(parsed, schema)
    )


def _has_unambiguous_strings(value: Column, data_type: DataType) -> Column:
    """Check that no string in ``value`` could have been coerced from another type."""
    if isinstance(data_type, StructType):
        field_checks = (
            _has_unambiguous_strings(value[field.name], field.dataType)
            for field in data_type
        )
        return reduce(and_, field_checks, lit(True))
    if isinstance(data_type, ArrayType):
        all_unambiguous = forall(
            value,
            lambda element: _has_unambiguous_strings(element, data_type.elementType),
        )
        return value.isNull() | all_unambiguous
    if isinstance(data_type, StringType):
        return value.isNull() | ~value.rlike(_JSON_LITERAL_PATTERN)
    return lit(True)


def parse_with_sentinel(text: Column) -> Column:
    """Parse ``text`` into a variant array of the form ``[payload, sentinel]``."""
    return try_parse_json(concat(lit("["), text, lit(f',"{_SENTINEL}"]')))


def extract_json_object(parsed: Column) -> Column:
    """Return the members as a map if the payload was exactly one JSON object, otherwise null."""
    has_sentinel = try_variant_get(parsed, "$[1]", "string") == _SENTINEL
    return when(has_sentinel, try_variant_get(parsed, "$[0]", _JSON_OBJECT_TYPE))


def strict_cast(value: Column, data_type: DataType) -> Column:
    """Cast a JSON value to ``data_type`` without coercion, returning null on a type mismatch.

    ``INT`` and ``BIGINT`` accept in-range numbers with no fraction or exponent, and ``DOUBLE``
    accepts any number. Objects are cast to structs field by field, and arrays element by element.
    """
    if isinstance(data_type, StructType):
        members = try_variant_get(value, "$", _JSON_OBJECT_TYPE)
        fields = [
            strict_cast(members[f.name], f.dataType).alias(f.name) for f in data_type
        ]
        return when(members.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        elements = try_variant_get(value, "$", "array<variant>")
        return transform(
            elements, lambda element: strict_cast(element, data_type.elementType)
        )
    variant_type = schema_of_variant(value)
    if isinstance(data_type, IntegerType | LongType):
        return when(variant_type == "BIGINT", value.try_cast(data_type))
    if isinstance(data_type, StringType | BooleanType):
        return when(
            variant_type == data_type.simpleString().upper(), value.cast(data_type)
        )
    if isinstance(data_type, DoubleType):
        return when(
            variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), value.cast(data_type)
        )
    raise ValueError(f"no JSON type corresponds to {data_type.simpleString()}")


def json_type(value: Column, raw_text: Column) -> Column:
    """Return the JSON type name of a variant.

    The result is ``string``, ``integer``, ``decimal``, ``boolean``, ``null``, ``array`` or
    ``object``. A variant does not record whether a number beyond 64 bits had a fraction or an
    exponent. ``raw_text``, the number as a string, is evaluated only for those numbers.
    """
    type_names = map_from_arrays(
        lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values()))
    )
    mapped_type = try_element_at(type_names, substring(schema_of_variant(value), 1, 3))
    is_large_integer = (F.abs(value.try_cast("double")) >= 2.0**63) & raw_text.rlike(
        r"\A-?\d+\z"
    )
    return coalesce(mapped_type, when(is_large_integer, "integer").otherwise("decimal"))


def extract_member_text(text: Column, name: Column) -> Column:
    """Return the last top-level member called ``name`` in the JSON object ``text``, as a string."""
    members = map_entries(from_json(text, "map<string, string>"))
    return try_element_at(
        F.filter(members, lambda member: member.key == name), lit(-1)
    ).value


def may_contain_string(text: Column, target: str) -> Column:
    """Check whether JSON text may contain the string ``target``, however it is escaped.

    This cheap prefilter has no false negatives and avoids parsing most payloads.
    """
    escape = "\\" if _SHORT_ESCAPES & set(target) else "\\u"
    return text.contains(f'"{target}"') | text.contains(escape)


def as_amount(value: Column, allow_negative: bool = False) -> Column:
    """Return the integer if it is a valid amount, otherwise null.

    Values over 12 digits are treated as corrupt. Negative values require ``allow_negative``.
    """
    min_amount = -_MAX_AMOUNT if allow_negative else 0
    return when(value.between(min_amount, _MAX_AMOUNT), value)

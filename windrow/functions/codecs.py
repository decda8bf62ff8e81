"""Serialization of topic keys and values: UTF-8 text and 8-byte big-endian counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    conv,
    is_valid_utf8,
    lit,
    lpad,
    make_valid_utf8,
    octet_length,
    sha2,
    unhex,
    when,
)

COUNT_BYTES = 8


def encode_count(count: Column) -> Column:
    """Encode a signed 64-bit integer as 8 big-endian bytes."""
    return unhex(lpad(F.hex(count.cast("long")), 2 * COUNT_BYTES, "0"))


def decode_count(value: Column) -> Column:
    """Decode the output of ``encode_count``. Return null unless the value is exactly 8 bytes."""
    return when(
        octet_length(value) == COUNT_BYTES, conv(F.hex(value), 16, -10).cast("long")
    )


def decode_text(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(value.cast("string"))


def is_invalid_utf8(value: Column) -> Column:
    """Check whether the bytes are invalid UTF-8. Null is treated as valid."""
    return value.isNotNull() & ~is_valid_utf8(value.cast("string"))


def byte_length(value: Column) -> Column:
    """Return the size of a key or value in bytes, or 0 for null."""
    return coalesce(octet_length(value), lit(0)).cast("long")


def content_digest(*values: Column) -> Column:
    """Compute a SHA-256 digest over several strings.

    Values are length-prefixed to distinguish null from empty and to preserve field boundaries.
    """
    length_prefixed = []
    for value in values:
        length_prefixed += [
            coalesce(octet_length(value), lit(-1)).cast("string"),
            value,
        ]
    return unhex(sha2(concat_ws(":", *length_prefixed), 256))

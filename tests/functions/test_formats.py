import json

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import at, collect_multiset, apply_column_function, make_df
from windrow.functions import codecs, formats

COUNTS = [0, 258, -1, 2**63 - 1, -(2**63)]


def test_counts_round_trip_as_big_endian_int64(spark):
    encoded = [count.to_bytes(8, "big", signed=True) for count in COUNTS]
    assert (
        apply_column_function(spark, codecs.encode_count, COUNTS, "BIGINT") == encoded
    )
    assert (
        apply_column_function(spark, codecs.decode_count, encoded, "BINARY") == COUNTS
    )


def test_decode_count_returns_null_for_invalid_length(spark):
    values = [None, b"", b"\x01" * 7, b"\xff" * 9]
    assert (
        apply_column_function(spark, codecs.decode_count, values, "BINARY")
        == [None] * 4
    )


def test_content_digest_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    pairs = [(None, "a"), ("a", None), ("", "a"), ("a", ""), (None, None)]
    pairs += [("a:1", "b"), ("a", "1:b")]
    df = make_df(spark, pairs, "first STRING, second STRING")
    assert len(
        collect_multiset(df, F.hex(codecs.content_digest(df["first"], df.second)))
    ) == len(pairs)


def test_window_key_json_has_stable_format(spark):
    def build_key_json(key):
        return formats.window_key_json(key, lit(at(-120)), lit(at(60)))

    plain, quoted = apply_column_function(
        spark, build_key_json, ["value", 'say "hi"\n'], "STRING"
    )
    assert plain == (
        '{"window_start":1711756680000,"window_end":1711756860000,'
        '"window_start_ins":"2024-03-29T23:58:00Z","window_end_ins":"2024-03-30T00:01:00Z",'
        '"key":"value"}'
    )
    assert json.loads(quoted)["key"] == 'say "hi"\n'


def test_count_json_preserves_tombstones(spark):
    values = apply_column_function(spark, formats.count_json, [7, -3, None], "BIGINT")
    assert values == ['{"count":7}', '{"count":-3}', None]


def test_parses_window_start_from_label_with_any_key(spark):
    def build_label(key):
        return formats.window_label(key, lit(-60), lit(120))

    keys = ["value", "a@1/2]", None]
    labels = apply_column_function(spark, build_label, keys, "STRING")
    assert labels == ["[value@-60/120]", "[a@1/2]@-60/120]", "[null@-60/120]"]
    assert (
        apply_column_function(spark, formats.window_label_start, labels, "STRING")
        == [-60] * 3
    )

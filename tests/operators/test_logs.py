"""Test log parsing and profiling with synthetic payloads, many of them deliberately malformed."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests import brute_force
from tests.support import (
    FATAL_PAYLOAD,
    collect_multiset,
    make_df,
    make_records_from_values,
)
from windrow.operators.logs import (
    filter_by_field,
    parse_events,
    with_fields,
    with_verdict,
)
from windrow.operators.profiles import aggregate_message_signatures, profile_fields

PAYLOADS_BY_STATUS = {
    "match": [
        FATAL_PAYLOAD,
        ' \n{ "log_event" :\t"FATAL" }\r\n',
        '{"log_event":"INFO","log_event":"FATAL"}',
        '{"log_event":7,"log_event":"FATAL","ctx":{"a":1,"a":2}}',
        '{"log\\u005fevent":"\\u0046ATAL"}',
        '{"stack":"' + "frame\\n" * 20_000 + '","log_event":"FATAL"}',
    ],
    "no_match": [
        '{"log_event":"fatal"}',
        '{"log_event":"FATAL "}',
        '{"log_event":""}',
        '{"log_event":1}',
        '{"log_event":false}',
        '{"log_event":["FATAL"]}',
        '{"log_event":{"a":1,"a":2}}',
        '{"log_event":"FATAL","log_event":"INFO"}',
    ],
    "missing_field": [
        "{}",
        "{ } ",
        '{"log_event":null}',
        '{"log_event":"FATAL","log_event":null}',
        '{"LOG_EVENT":"FATAL"}',
        '{"last":{"log_event":"FATAL"}}',
    ],
    "malformed": [
        None,
        "",
        "}",
        "FATAL",
        "42",
        "null",
        '"{}"',
        f"[{FATAL_PAYLOAD}]",
        f"{FATAL_PAYLOAD} x",
        f"{FATAL_PAYLOAD}}}",
        f"{FATAL_PAYLOAD}]",
        f"{FATAL_PAYLOAD}{FATAL_PAYLOAD}",
        f"{FATAL_PAYLOAD},{FATAL_PAYLOAD}",
        f'{FATAL_PAYLOAD},"more":{{}}',
        f"{FATAL_PAYLOAD}\u00a0",
        f"\ufeff{FATAL_PAYLOAD}",
        '{"log_event":"FATAL"',
        '{"log_event":"FATAL",}',
        "{'log_event':'FATAL'}",
        '{"log_event":"FATAL","ctx":{"a":1}',
        '{"log_event":"FATAL","a":bad}',
        '{"log_event":"FATAL","a":NaN}',
        '{"log_event":"FATAL","a":01}',
        '{"log_event":"FATAL","a":"raw\ttab"}',
        '{"log_event":"FATAL","a":"\\q"}',
        '{"log_event":"FATAL"/* note */}',
    ],
}

SCHEMA = "log_event STRING, n BIGINT, ok BOOLEAN, ctx STRUCT<zone: STRING>"


def random_payloads(size: int) -> list[str]:
    """Generate JSON objects with all value types, mutating one or two characters in about half."""
    rng = random.Random(5)
    values = [
        '"FATAL"',
        '"5"',
        '""',
        '"true"',
        '"[x]"',
        '"\\"q\\""',
        '"\\u00e9"',
        "5",
        "-0",
        "5.0",
    ]
    values += [
        "5e0",
        "1E400",
        str(2**63),
        str(-(2**63)),
        "true",
        "null",
        "[]",
        '["FATAL"]',
        "{}",
    ]
    values += ['{"zone":"east"}', '{"zone":3}', '{"zone":"a","zone":"b"}', '"NaN"']
    payloads = []
    for _ in range(size):
        field_names = rng.choices(
            ["log_event", "n", "ok", "ctx", "other"], k=rng.randrange(5)
        )
        payload = (
            "{"
            + ",".join(f'"{name}":{rng.choice(values)}' for name in field_names)
            + "}"
        )
        for _ in range(rng.choice([0, 0, 1, 2])):
            offset = rng.randrange(len(payload) + 1)
            inserted_char = rng.choice([*'{}[],:"\\ 0e.-\n', ""])
            payload = (
                payload[:offset] + inserted_char + payload[offset + rng.randrange(2) :]
            )
        payloads.append(payload)
    return payloads


@pytest.mark.parametrize("verdict", PAYLOADS_BY_STATUS)
def test_classifies_known_payloads(spark, verdict):
    classified_df = with_verdict(
        make_df(spark, make_records_from_values(PAYLOADS_BY_STATUS[verdict]))
    )
    assert collect_multiset(classified_df, "msg_value", "verdict") == Counter(
        (v, verdict) for v in PAYLOADS_BY_STATUS[verdict]
    )


def test_filter_returns_matching_records_unchanged(spark):
    records_df = make_df(
        spark, make_records_from_values(sum(PAYLOADS_BY_STATUS.values(), []))
    )
    matched_df = filter_by_field(records_df)
    assert collect_multiset(matched_df) == collect_multiset(
        records_df.filter(records_df.msg_value.isin(PAYLOADS_BY_STATUS["match"]))
    )
    assert collect_multiset(filter_by_field(matched_df)) == collect_multiset(matched_df)


def test_filter_accepts_arbitrary_field_names_and_values(spark):
    matching_payloads = ['{"a.b `c":"x\\/y"}', '{"a.b `c":"x/y"}']
    records_df = make_df(
        spark,
        make_records_from_values(
            [*matching_payloads, '{"a":{"b `c":"x/y"}}', '{"n":5}', '{"n":"5"}']
        ),
    )
    assert sorted(
        collect_multiset(filter_by_field(records_df, "a.b `c", "x/y"), "arrival_id")
    ) == [(0,), (1,)]
    assert list(
        collect_multiset(filter_by_field(records_df, "n", "5"), "msg_value")
    ) == [('{"n":"5"}',)]


def test_random_payload_fields_match_strict_parser(spark):
    records = make_records_from_values(random_payloads(20_000))
    expected = Counter()
    for record in records:
        if brute_force.members(record.value) is not None:
            number = brute_force.field(record, "n", int)
            number = (
                number if number is not None and -(2**63) <= number < 2**63 else None
            )
            zone = (brute_force.field(record, "ctx", dict) or {}).get("zone")
            zone = zone if isinstance(zone, str) else None
            flag = brute_force.field(record, "ok", bool)
            expected[record.value, brute_force.level(record), number, flag, zone] += 1

    parsed_df = with_fields(make_df(spark, records), SCHEMA, objects_only=True)
    assert (
        collect_multiset(parsed_df, "msg_value", "log_event", "n", "ok", "ctx.zone")
        == expected
    )


def test_random_payload_classification_matches_strict_parser(spark):
    def classify_payload(payload):
        fields = brute_force.members(payload)
        if fields is None or fields.get("log_event") is None:
            return "malformed" if fields is None else "missing_field"
        return "match" if fields["log_event"] == "FATAL" else "no_match"

    payloads = random_payloads(20_000)
    classified_df = with_verdict(make_df(spark, make_records_from_values(payloads)))
    assert collect_multiset(classified_df, "msg_value", "verdict") == Counter(
        zip(payloads, map(classify_payload, payloads))
    )


def test_type_mismatch_nulls_only_affected_column(spark):
    payloads = ['{"took":2,"ctx":{"zone":"a"}}', '{"took":"2.5","ctx":{"zone":"b"}}']
    payloads += ['{"took":2.5,"ctx":"c"}', '{"took":"NaN"}', "no object"]
    records_df = make_df(spark, make_records_from_values(payloads))
    events_df = parse_events(records_df, "took DOUBLE, ctx STRUCT<zone STRING>")
    expected = [(0, 2.0, "a"), (1, None, "b"), (2, 2.5, None), (3, None, None)]
    assert collect_multiset(events_df, "arrival_id", "took", "ctx_zone") == Counter(
        expected
    )


def test_handles_dotted_field_names_and_column_name_collisions(spark):
    field_names = ["ts", "topic", "log.level", "msg_key", "payload", "is_object"]
    records_df = make_df(
        spark,
        make_records_from_values([json.dumps({name: name for name in field_names})]),
    )
    events_df = parse_events(
        records_df, ", ".join(f"`{name}` STRING" for name in field_names)
    )
    assert events_df.columns[3:] == [
        *field_names[:3],
        "payload_msg_key",
        *field_names[4:],
    ]
    assert [(row.msg_key, *row[3:]) for row in events_df.collect()] == [
        ("key", *field_names)
    ]


def test_parses_integers_and_arrays_without_type_coercion(spark):
    expected = {
        '{"n":7,"tags":["a","b"]}': (7, ["a", "b"]),
        '{"n":-2147483648,"tags":[]}': (-(2**31), []),
        '{"n":2147483648,"tags":["5",null]}': (None, ["5", None]),
        '{"n":7,"tags":["a",5,true,["b"],{}]}': (7, ["a", None, None, None, None]),
        '{"n":7.0,"tags":"a"}': (None, None),
        '{"n":"7","tags":{"a":"b"}}': (None, None),
    }
    events_df = parse_events(
        make_df(spark, make_records_from_values(expected)), "n INT, tags ARRAY<STRING>"
    )
    assert [row[3:] for row in sorted(events_df.collect())] == list(expected.values())


def test_rejects_schema_types_without_json_equivalent(spark):
    with pytest.raises(ValueError, match="no JSON type"):
        with_fields(make_df(spark, []), "day DATE")


def test_profile_infers_types_from_literal_syntax(spark):
    type_by_literal = {
        "1": "integer",
        "1" + "0" * 45: "integer",
        "1" + "0" * 25: "integer",
    }
    type_by_literal |= {
        "1.0": "decimal",
        "1e2": "decimal",
        "1e45": "decimal",
        '"1"': "string",
    }
    payloads = [
        f'{{"f{i}":null,"f{i}":{literal}}}' for i, literal in enumerate(type_by_literal)
    ]
    profile_df = profile_fields(
        make_df(spark, make_records_from_values([*payloads, "{}", "[]"]))
    )
    expected = [
        (f"f{i}", json_type, 1 / 8)
        for i, json_type in enumerate(type_by_literal.values())
    ]
    assert collect_multiset(
        profile_df, "field_name", "json_type", "record_share"
    ) == Counter(expected)


def test_messages_that_differ_only_in_numbers_share_a_signature(spark):
    events_df = make_df(
        spark,
        [
            (1, "north", 95, "pay", "lost peer 12"),
            (2, None, 90, "pay", "lost peer 7"),
            (3, "north", 91, "pay", "Lost peer 7"),
            (4, "north", 91, None, "lost peer 7"),
        ],
        "arrival_id BIGINT, msg_key STRING, ts_ms BIGINT, service STRING, message STRING",
    )
    assert sorted(
        collect_multiset(
            aggregate_message_signatures(events_df, now_ms=lit(100), new_for_ms=10)
        )
    ) == [
        ("pay", "Lost peer #", 1, 1, 91, 91, "Lost peer 7", True),
        ("pay", "lost peer #", 2, 1, 90, 95, "lost peer 12", False),
    ]

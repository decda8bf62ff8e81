import json
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests import brute_force, samples
from tests.brute_force import field
from tests.support import (
    collect_multiset,
    mapping_to_multiset,
    make_df,
    make_records_from_values,
)
from windrow.operators.incidents import (
    find_cofailing_services,
    group_incidents,
    find_root_causes,
)
from windrow.operators.logs import filter_fatal_events, with_string_fields


def make_event_json(event_id, caused_by, level="FATAL", service="cart"):
    field_names = ("event_id", "caused_by", "log_event", "service")
    return json.dumps(dict(zip(field_names, (event_id, caused_by, level, service))))


def test_root_causes_distinguish_roots_broken_chains_and_cycles(spark):
    payloads = [
        make_event_json("effect", "middle"),
        make_event_json("middle", "", level=None),
        make_event_json("", None, level="INFO", service="pay"),
        make_event_json("", "effect"),
        make_event_json("alone", 7, service=None),
        make_event_json("orphan", "Effect"),
        make_event_json("heir", "orphan", service="pay"),
        make_event_json("loop", "loop"),
        make_event_json("into loop", "loop"),
        make_event_json(None, "effect"),
    ]
    expected = {
        "effect": ("root", "", "pay", 2),
        "alone": ("root", "alone", None, 0),
        "orphan": ("broken", "orphan", "cart", 0),
        "heir": ("broken", "orphan", "cart", 1),
        "loop": ("cycle", None, None, None),
        "into loop": ("cycle", None, None, None),
    }
    assert collect_multiset(
        find_root_causes(make_df(spark, make_records_from_values(payloads)))
    ) == mapping_to_multiset(expected)


def test_incidents_match_brute_force(spark):
    def are_linked(left, right):
        trace_id = field(left, "trace_id")
        same_key_within_gap = (
            left.key is not None
            and left.key == right.key
            and abs(left.ms - right.ms) <= 60_000
        )
        return same_key_within_gap or (
            trace_id is not None and trace_id == field(right, "trace_id")
        )

    records = samples.logs()
    events = brute_force.fatal(records)
    edges = [pair for pair in combinations(events, 2) if are_linked(*pair)]
    expected = {}
    for incident in brute_force.components(events, edges):
        key_count = len(brute_force.group_by_key(incident))
        start_ms = min(event.ms for event in incident)
        summary = min(incident).arrival_id, len(incident), key_count, start_ms
        expected |= {event.arrival_id: summary for event in incident}

    incidents_df = group_incidents(
        filter_fatal_events(make_df(spark, records), "trace_id STRING")
    )
    assert collect_multiset(incidents_df) == mapping_to_multiset(expected)


@pytest.mark.parametrize("min_share", [Fraction(1, 1000), Fraction(1, 10), Fraction(1)])
def test_cofailing_services_match_brute_force(spark, min_share):
    records = samples.logs()
    valid_records = [
        r for r in records if None not in (field(r, "trace_id"), field(r, "service"))
    ]
    traces = brute_force.group_by(
        valid_records, lambda record: field(record, "trace_id")
    )
    support = Counter()
    for group in traces.values():
        services = sorted({field(record, "service") for record in group})
        for size in range(2, len(services) + 1):
            support.update(combinations(services, size))
    expected = {
        ",".join(services): (len(services), count, len(traces))
        for services, count in support.items()
        if count >= max(2, len(traces) * min_share)
    }

    failures_df = with_string_fields(make_df(spark, records), "trace_id", "service")
    assert collect_multiset(
        find_cofailing_services(failures_df, min_share=min_share)
    ) == mapping_to_multiset(expected)

"""Pure-Python, record-at-a-time reference implementations for verifying the library's results."""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime

import regex

from tests.support import Record
from windrow.functions.windows import Windows


def members(text: str | None) -> dict | None:
    """Parse ``text`` as a single strict JSON object, returning None for any other input."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def field(record: Record, name: str, expected_type: type = str):
    value = (members(record.value) or {}).get(name)
    return value if type(value) is expected_type else None


def level(record: Record) -> str | None:
    return field(record, "log_event")


def amount(record: Record, least: int = 0) -> int | None:
    duration = field(record, "duration_ms", int)
    return duration if duration is not None and least <= duration < 10**12 else None


def fatal(records: Iterable[Record]) -> list[Record]:
    return [record for record in records if level(record) == "FATAL"]


def filter_keyed_records(records: Iterable[Record]) -> list[Record]:
    return [record for record in records if record.key is not None]


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def group_by_key(records: Iterable[Record]) -> dict[str, list[Record]]:
    return group_by(filter_keyed_records(records), lambda record: record.key)


def words(text: str | None, keep_empty: bool = False) -> list[str]:
    if text is None:
        return []
    parts = regex.split(r"\W+", text.lower())
    tokens = [part for part in parts if part]
    has_leading_empty = parts[0] == "" and (tokens or text == "")
    return ["", *tokens] if keep_empty and has_leading_empty else tokens


def word_counts(records: Iterable[Record], keep_empty: bool = False) -> Counter:
    return Counter(
        word for record in records for word in words(record.value, keep_empty)
    )


def starts(ms: int, windows: Windows) -> range:
    return range(
        ms // windows.hop_ms * windows.hop_ms, ms - windows.size_ms, -windows.hop_ms
    )


def group_by_window(
    records: Iterable[Record], windows: Windows
) -> dict[int, list[Record]]:
    groups = defaultdict(list)
    for record in records:
        for start in starts(record.ms, windows):
            groups[start].append(record)
    return dict(groups)


def in_time(records: list[Record], windows: Windows) -> Iterator[tuple[Record, int]]:
    """Yield (record, window start) for each of a record's windows still open when it arrived."""
    stream_time = -(2**63)
    for record in records:
        stream_time = max(stream_time, record.ms)
        for start in starts(record.ms, windows):
            if start + windows.lifetime_ms > stream_time:
                yield record, start


def is_closed(start: int, records: list[Record], windows: Windows) -> bool:
    return start + windows.lifetime_ms <= max(record.ms for record in records)


def deduplicate_records(records: Iterable[Record]) -> list[Record]:
    return [
        duplicates[0]
        for duplicates in group_by(records, lambda record: record[-3:]).values()
    ]


def merge_by_time(records: Iterable[Record]) -> list[Record]:
    """Sort records by their partition's running max timestamp, then topic, partition and offset."""
    stream_times, sort_keys = {}, {}
    for record in sorted(records, key=lambda record: record.msg_offset):
        stream_time = stream_times[record[1:3]] = max(
            record.ms, stream_times.get(record[1:3], record.ms)
        )
        sort_keys[record] = stream_time, *record[1:4]
    return sorted(sort_keys, key=sort_keys.get)


def final_host_counts(records: Iterable[Record], windows: Windows) -> Counter:
    """Count FATAL records by partition, key and closed window, using per-partition stream time."""
    return Counter(
        (*partition, record.key, start)
        for partition, partition_records in group_by(
            filter_keyed_records(fatal(records)), lambda record: record[1:3]
        ).items()
        for record, start in in_time(partition_records, windows)
        if is_closed(start, partition_records, windows)
    )


def latest_counts(changelog: Iterable[Record]) -> dict[str, tuple[int, Record]]:
    """Return the latest count and its source record for each key, excluding tombstoned keys."""
    counts = {}
    for record in filter_keyed_records(changelog):
        if record.value is None:
            counts.pop(record.key, None)
        elif len(record.value) == 8:
            counts[record.key] = (
                int.from_bytes(record.value, "big", signed=True),
                record,
            )
    return counts


def components(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def utc_date(ms: int) -> str:
    return datetime.fromtimestamp(ms // 1000, UTC).date().isoformat()


def count_hex(count: int) -> str:
    return count.to_bytes(8, "big", signed=True).hex().upper()


def format_nullable(value: object) -> str:
    return "null" if value is None else str(value)

"""Small random topics with a hot key, late and duplicate records, and edge-case keys and values.

All hosts, messages and lines are synthetic test data, and some are intentionally malformed.
"""

import json
import random
from collections.abc import Callable

from tests.support import T0, Record

HOT_KEY = "hub"
_KEYS = [HOT_KEY] * 6 + ["north", "south", "NORTH", "north ", "", "null", 'q"/=', None]
_LEVELS = (
    ["FATAL"] * 6
    + ["ERROR"] * 4
    + ["INFO"] * 4
    + ["WARN", "DEBUG", "fatal", "", 7, None]
)
_MALFORMED_PAYLOADS = [
    None,
    "",
    "FATAL",
    '{"log_event":"FATAL"',
    '{"log_event":"FATAL"} and more',
    "{'log_event':'FATAL'}",
    '[{"log_event":"FATAL"}]',
]
_WORDS = ["the"] * 6 + [
    "Fox",
    "fox",
    "don't",
    "3.14",
    "ÜBER",
    "ΟΔΟΣ",
    "かな",
    "a_b",
    "🙂",
    "e\u0301",
]
_EDGE_CASE_LINES = [
    None,
    "",
    " ",
    "?!",
    "> quoted",
    "two\nlines\r\n",
    "null",
    "nul\0byte",
]
# Sampling weights for the clock increment per record and each record's lag behind the clock.
_STEP_MS_WEIGHTS = {0: 9, 1: 9, 9_999: 40, 20_000: 40, 4_000_000: 2, 40_000_000: 1}
_LAG_MS_WEIGHTS = {0: 80, 60_000: 8, 200_000: 6, -150_000: 2, 87_000_000: 4}


def _weighted_choice(rng: random.Random, weights: dict[int, int]) -> int:
    return rng.choices(list(weights), list(weights.values()))[0]


def _generate_records(
    size: int, seed: int, make_value: Callable[[random.Random], object]
) -> list[Record]:
    """Generate mostly time-ordered records with ties, forward jumps and up to a day of lateness."""
    rng = random.Random(seed)
    records, clock_ms, arrival_id = [], T0, 2**40
    for offset in range(size):
        arrival_id += rng.randint(1, 10**6)
        clock_ms += _weighted_choice(rng, _STEP_MS_WEIGHTS)
        ts_us = (clock_ms - _weighted_choice(rng, _LAG_MS_WEIGHTS)) * 1000
        ts_us = rng.choice([ts_us, ts_us + 999, ts_us - ts_us % 60_000_000])
        content = (ts_us, rng.choice(_KEYS), make_value(rng))
        if records and rng.random() < 0.08:
            content = rng.choice(records)[-3:]
        records.append(Record(arrival_id, "input", rng.randrange(3), offset, *content))
    return records


def logs(size: int = 600, seed: int = 1) -> list[Record]:
    def make_payload(rng: random.Random) -> str | None:
        if rng.random() < 0.06:
            return rng.choice(_MALFORMED_PAYLOADS)
        fields = {
            "log_event": rng.choice(_LEVELS),
            "service": rng.choice(["cart", "cart", "pay", "bücher", "ship", "", 5]),
            "message": rng.choice(
                [f"lost peer {rng.randrange(99)}", "disk full", "42", None]
            ),
            "trace_id": rng.choice(["busy", "", *[f"t{rng.randrange(size // 6)}"] * 5]),
            "duration_ms": rng.choice(
                [*[rng.randrange(900)] * 6, -5, 10**12, 2**33, 1.0, "50"]
            ),
        }
        included_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.95
        }
        return json.dumps(included_fields, ensure_ascii=rng.random() < 0.5)

    return _generate_records(size, seed, make_payload)


def lines(size: int = 400, seed: int = 2) -> list[Record]:
    def make_line(rng: random.Random) -> str | None:
        if rng.random() < 0.15:
            return rng.choice(_EDGE_CASE_LINES)
        return " ".join(
            rng.choices([*_WORDS, f"w{rng.randrange(60)}"], k=rng.randint(1, 9))
        )

    return _generate_records(size, seed, make_line)


def changelog(size: int = 300, seed: int = 3) -> list[Record]:
    def make_update(rng: random.Random) -> bytes | None:
        if rng.random() < 0.3:
            return rng.choice([None, None, None, b"", b"\x01" * 4, b"\x01" * 9])
        count = rng.choice([*[rng.randrange(500)] * 9, -3, 2**63 - 1])
        return count.to_bytes(8, "big", signed=True)

    return _generate_records(size, seed, make_update)


def raw_dump(size: int = 200, seed: int = 4) -> list[tuple]:
    """Generate unordered rows in the raw schema, with offset gaps and exact duplicates."""
    rng = random.Random(seed)
    valid_utf8 = [
        b"plain",
        "größe".encode(),
        b"",
        None,
        b"\xef\xbb\xbfmark",
        b"\0",
        "\ufffd".encode(),
    ]
    invalid_utf8 = [
        b"gr\xf6\xdfe",
        "wide".encode("utf-16"),
        b"\xe3\x81",
        b"\xf0\x9f\x99 \xc0\x80",
    ]
    rows, offset = [], 2**33
    for _ in range(size):
        offset += rng.choice([1, 1, 1, 2, 40])
        ts_us = rng.choice(
            [*[(T0 + rng.randrange(2 * 10**8)) * 1000 + 7] * 9, None, -1000, 0]
        )
        key, value = rng.choices(valid_utf8 * 3 + invalid_utf8, k=2)
        topic = rng.choice(["logs", "a=b/c %", "007", ""])
        rows.append((topic, rng.randrange(2), offset, ts_us, 0, key, value))
    rows += rng.choices(rows, k=size // 4)
    rng.shuffle(rows)
    return rows

"""Detect and redact credentials in text.

A single Aho-Corasick pass finds the keywords for all secret kinds. Each kind's regex is evaluated
only at the offsets where one of its keywords starts. For kinds with an embedded checksum, a match
is reported only if the checksum is valid.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from windrow.llm.checksums import (
    BASE58,
    BECH32,
    has_crc32_suffix,
    is_base58check,
    is_bech32,
)
from windrow.llm.texts import make_sliced_udf, sanitized_text

PLACEHOLDER = "[SECRET]"
_SECRETS_TYPE = (
    "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, value_start: BIGINT>>"
)

# Hex strings have no fixed keyword, so we also search a mask that maps 0-9 and a-f to one marker
# byte. Used as a keyword, HEX_RUN matches the start of every run of 16 or more hex digits.
HEX_RUN = "\x01" * 16
_HEX_MASK_TABLE = bytes(byte in b"0123456789abcdef" for byte in range(256))


@dataclass(frozen=True)
class SecretKind:
    """A detection rule: an ASCII regex whose matches start with a keyword (case-insensitive).

    The secret is the ``value`` capture group if there is one, otherwise the whole match. It must
    have at least ``min_length`` characters and pass ``checksum``. Non-ASCII characters are replaced
    with ``?`` before matching.
    """

    name: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int


# Generic patterns that suggest a credential regardless of issuer.
BASE_KINDS = (
    SecretKind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        min_length=12,
    ),
    SecretKind("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=18),
    SecretKind("hex", (HEX_RUN,), r"[0-9a-f]+", min_length=16),
)

# Published token and private key formats.
ISSUED_KINDS = (
    SecretKind(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}",
        checksum=has_crc32_suffix,
    ),
    SecretKind("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}", checksum=has_crc32_suffix),
    SecretKind(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"[xyz]prv[{BASE58}]{{107}}",
        checksum=is_base58check,
    ),
    SecretKind(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}",
        checksum=is_bech32,
    ),
    SecretKind(
        "pem",
        ("-----BEGIN ",),
        # Besides Base64, the body may contain header lines and JSON-escaped line breaks.
        r"-----BEGIN ([A-Z ]*PRIVATE KEY(?: BLOCK)?)-----"
        r"(?:[A-Za-z0-9+/=\s\\:,.()]++|-(?!-))++-----END \1-----",
    ),
)

KINDS = BASE_KINDS + ISSUED_KINDS


def find_secrets(docs: DataFrame, kinds: Sequence[SecretKind] = KINDS) -> DataFrame:
    """Add ``secrets``, an array of structs with ``kind``, ``start``, ``end`` and ``value_start``.

    Offsets are zero-based code point indices, and ``end`` is exclusive. Secrets are sorted by start
    offset, then by their order in ``kinds``. Matches of the same kind are leftmost and
    non-overlapping, and a match that fails validation still consumes its span. Null or empty text
    yields an empty array. Each row is scanned independently and in full, including duplicate and
    very long rows. Empty input returns no rows. An existing ``secrets`` column is overwritten.
    """

    def scan_batch(texts: pa.Array) -> list[list[Secret]]:
        return list(map(Scanner(kinds).scan, texts.to_pylist()))

    return docs.withColumn(
        "secrets", make_sliced_udf(scan_batch, _SECRETS_TYPE)(sanitized_text())
    )


def redact_secrets(
    docs: DataFrame, kinds: Sequence[SecretKind] = KINDS, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret value in ``text`` with ``placeholder``, merging overlapping spans.

    All rows and columns are preserved. Text without secrets, including null text, is unchanged.
    """

    def redact_batch(texts: pa.Array) -> list[str | None]:
        scanner = Scanner(kinds)
        scanned = ((text, scanner.scan(text)) for text in texts.to_pylist())
        return [
            _redact(text, secrets, placeholder) if secrets else None
            for text, secrets in scanned
        ]

    return docs.withColumn(
        "text",
        coalesce(make_sliced_udf(redact_batch, "string")(sanitized_text()), "text"),
    )


class Scanner:
    def __init__(self, kinds: Sequence[SecretKind] = KINDS):
        self._kinds = [(kind, re.compile(kind.pattern, re.ASCII)) for kind in kinds]
        self._keywords = ahocorasick.Automaton()
        for keyword in (keyword.lower() for kind in kinds for keyword in kind.keywords):
            self._keywords.add_word(keyword, keyword)
        self._keywords.make_automaton()

    def scan(self, text: str) -> list[Secret]:
        # Encoding one byte per code point preserves offsets and limits lowercasing to A-Z.
        data = text.encode("ascii", "replace")
        keyword_offsets = defaultdict(list)
        for end_index, keyword in self._keywords.iter(data.lower().decode()):
            keyword_offsets[keyword].append(end_index + 1 - len(keyword))
        for start in _find_hex_runs(data):
            keyword_offsets[HEX_RUN].append(start)
        if not keyword_offsets:
            return []

        ascii_text, secrets = data.decode(), []
        for kind, pattern in self._kinds:
            starts = sorted(
                start
                for keyword in kind.keywords
                for start in keyword_offsets[keyword.lower()]
            )
            secrets += _validate_candidates(kind, pattern, ascii_text, starts)
        return sorted(secrets, key=lambda secret: secret.start)


def _find_hex_runs(data: bytes) -> Iterator[int]:
    mask = b"\0" + data.translate(_HEX_MASK_TABLE)
    run_prefix = b"\0" + HEX_RUN.encode()
    start = -1
    while (start := mask.find(run_prefix, start + 1)) >= 0:
        yield start


def _validate_candidates(
    kind: SecretKind, pattern: re.Pattern, text: str, starts: list
) -> Iterator[Secret]:
    prev_end = 0
    for start in starts:
        if start >= prev_end and (match := pattern.match(text, start)):
            prev_end = match.end()
            group = pattern.groupindex.get("value", 0)
            value = match[group]
            if len(value) >= kind.min_length and (
                kind.checksum is None or kind.checksum(value)
            ):
                yield Secret(kind.name, start, match.end(), match.start(group))


def _redact(text: str, secrets: list[Secret], placeholder: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])

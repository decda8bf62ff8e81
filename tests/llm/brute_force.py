"""Naive reference implementations for verifying the corpus operators."""

import base64
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import tiktoken
import xxhash
from tokenizers import Tokenizer

from windrow.llm.vocabularies import tokenizer_path

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalise_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def simhash(text: str | None, shingle_size: int = 4) -> int:
    tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    shingles = [
        tokens[i : i + shingle_size]
        for i in range(max(1, len(tokens) - shingle_size + 1))
    ]
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles if s]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def find_hamming_components(fingerprints, max_distance: int) -> dict[int, frozenset]:
    components = {value: frozenset([value]) for value in fingerprints}
    for a, b in combinations(list(components), 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and components[
            a
        ] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicates(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Map each document ID to its fingerprint and the smallest ID in its connected component."""
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    components = find_hamming_components(fingerprints.values(), 4)
    members = defaultdict(list)
    for doc_id, value in fingerprints.items():
        members[components[value]].append(doc_id)
    return {
        doc_id: (value, min(members[components[value]]))
        for doc_id, value in fingerprints.items()
    }


def compute_text_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    detectors = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in detectors
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def match_site_rule(url: str | None, rules) -> tuple[str, str, str | None, str | None]:
    """Return the URL's host and path, plus the name and verdict of the longest matching rule."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = re.sub("[A-Z]+", lambda match: match[0].lower(), host), slash + path
    matching_rules = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    longest_match = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return (
        host,
        path,
        longest_match and longest_match.name,
        longest_match and longest_match.verdict,
    )


def greedy_piece_count(word: str, vocabulary: set[str]) -> int | None:
    start, count = 0, 0
    while start < len(word):
        prefix = "##" if start else ""
        ends = [
            end
            for end in range(start + 1, len(word) + 1)
            if prefix + word[start:end] in vocabulary
        ]
        if not ends:
            return None
        start, count = ends[-1], count + 1
    return count


@cache
def ranks() -> dict[bytes, int]:
    with open(tokenizer_path("byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


def build_tiktoken_encoding(
    token_ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=token_ranks, special_tokens={}
    )


def encode_with_eos(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]

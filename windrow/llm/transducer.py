"""Byte-pair encoding (BPE) as a finite-state transducer from bytes to token IDs.

A token sequence is the BPE encoding of its bytes if and only if every adjacent token pair is the
encoding of its own bytes (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization
DFA", 2024). A nondeterministic transducer can therefore track candidate start offsets for the
current token, and discard a candidate once its bytes are not a prefix of any token or its token
cannot follow the previous one.

Each state of the deterministic transducer represents all remaining candidates. Tokens common to
all candidates are emitted, and the bytes after them form the lookahead, whose length is bounded by
the vocabulary regardless of input length. States and arcs are built lazily.
"""

from collections.abc import Mapping
from functools import lru_cache
from math import inf

_START = 0
_END_OF_INPUT = 256
_NUM_SYMBOLS = 257


class MergeTransducer:
    """A BPE encoder for the merges implied by ``ranks``, caching up to about ``max_arcs`` arcs."""

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 340_000):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self._beginnings = {
            token[: end + 1] for token in ranks for end in range(len(token))
        }
        self._may_follow = lru_cache(maxsize=2**16)(self._stay_apart)
        self._max_arcs = max_arcs
        # Each state holds its lookahead and the last token's length for each lookahead prefix.
        self._states: list[tuple[bytes, tuple[int, ...]]] = []
        self._numbers: dict[bytes, int] = {}
        self._arcs: dict[int, tuple[int, bytes]] = {}
        self._shared: dict = {}
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Encode one piece of text as token IDs packed as little-endian uint32 values."""
        if token_id := self._ids.get(piece):
            return token_id
        arcs, state, output = self._arcs, _START, []
        for symbol in (*piece, _END_OF_INPUT):
            state, emitted = arcs.get(state + symbol) or self._add_arc(state, symbol)
            output.append(emitted)
        return b"".join(output)

    @property
    def longest_lookahead(self) -> int:
        """The maximum lookahead length in bytes across the cached states."""
        return max(map(len, self._numbers))

    def _forget(self) -> None:
        for table in (self._states, self._numbers, self._arcs, self._shared):
            table.clear()
        self._number(b"", ())

    def _number(self, lookahead: bytes, last_token_lengths: tuple[int, ...]) -> int:
        """Get or assign a state ID. IDs are spaced so ``state + symbol`` is a unique arc key."""
        if lookahead not in self._numbers:
            self._numbers[lookahead] = len(self._states) * _NUM_SYMBOLS
            self._states.append(
                (
                    lookahead,
                    self._shared.setdefault(last_token_lengths, last_token_lengths),
                )
            )
        return self._numbers[lookahead]

    def _add_arc(self, state: int, symbol: int) -> tuple[int, bytes]:
        lookahead, last_token_lengths = self._states[state // _NUM_SYMBOLS]
        if len(self._arcs) >= self._max_arcs:
            self._forget()
            state = self._number(lookahead, last_token_lengths)

        boundary = len(lookahead)
        if symbol != _END_OF_INPUT:
            lookahead += bytes([symbol])
            candidate_starts = [
                i for i in range(len(lookahead)) if lookahead[i:] in self._beginnings
            ]
            last_token_lengths += (
                self._last_token_length(
                    lookahead, last_token_lengths, candidate_starts
                ),
            )
            boundary = _last_common_boundary(candidate_starts, last_token_lengths)

        emitted, end = b"", boundary
        while end:
            start = end - last_token_lengths[end - 1]
            emitted = self._ids[lookahead[start:end]] + emitted
            end = start
        next_state = self._number(
            *self._restarted(lookahead, last_token_lengths, boundary)
        )
        arc = self._arcs[state + symbol] = (next_state, emitted)
        return arc

    def _restarted(
        self, lookahead: bytes, last_token_lengths: tuple, boundary: int
    ) -> tuple[bytes, tuple]:
        """Return the state after a confirmed token boundary; earlier bytes do not affect it."""
        if not boundary:
            return lookahead, last_token_lengths
        suffix = lookahead[boundary:]
        last_token_lengths = ()
        if suffix not in self._numbers:
            for end in range(1, len(suffix) + 1):
                last_token_lengths += (
                    self._last_token_length(
                        suffix[:end], last_token_lengths, range(end)
                    ),
                )
        return suffix, last_token_lengths

    def _last_token_length(
        self, data: bytes, last_token_lengths: tuple[int, ...], candidate_starts
    ) -> int:
        """Return the length of the last token in the encoding of ``data``.

        Of the tokens that are suffixes of ``data``, exactly one can follow its preceding token.
        """
        for start in candidate_starts:
            if data[start:] in self._ranks:
                prev_token = (
                    data[start - last_token_lengths[start - 1] : start]
                    if start
                    else b""
                )
                if self._may_follow(prev_token, data[start:]):
                    return len(data) - start
        raise AssertionError("every run of bytes has an encoding")

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Return whether merging ``left + right``, lowest rank first, yields the same tokens."""
        parts = [bytes([byte]) for byte in left + right]
        while len(parts) > 1:
            ranks = [self._ranks.get(a + b, inf) for a, b in zip(parts, parts[1:])]
            if (min_rank := min(ranks)) == inf:
                break
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([left, right] if left else [right])


def _last_common_boundary(
    candidate_starts: list[int], last_token_lengths: tuple[int, ...]
) -> int:
    """Return the last token boundary shared by the encodings that precede all candidate starts."""
    common_boundary = candidate_starts[0]
    for boundary in candidate_starts[1:]:
        while boundary != common_boundary:
            if boundary > common_boundary:
                boundary -= last_token_lengths[boundary - 1]
            else:
                common_boundary -= last_token_lengths[common_boundary - 1]
    return common_boundary

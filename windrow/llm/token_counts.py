"""Count greedy WordPiece tokens in linear time without materializing them.

The vocabulary is stored in a trie. When no edge matches, the longest-match rule would pop tokens
from the input consumed so far and continue with the remaining suffix. Each node stores the number
of popped tokens and a failure link to the node for that suffix, so no character is read twice
(Song et al., "Fast WordPiece tokenization", 2021).
"""

from collections import deque
from collections.abc import Iterable, Iterator
from struct import Struct

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from windrow.llm.chunks import ChunkCache
from windrow.llm.texts import make_sliced_udf, resident, sanitized_text
from windrow.llm.vocabularies import CONTINUATION_PREFIX

# Unicode punctuation, plus all visible non-alphanumeric ASCII characters.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
WORD = regex.compile(rf"[^\s{_PUNCTUATION}]+|[{_PUNCTUATION}]")

_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
_PACKED_COUNTS = Struct("=3I")
_WORD_START, _INSIDE_WORD = 0, 1


def count_tokens(docs: DataFrame, word_pieces: Iterable[str]) -> DataFrame:
    """Add or overwrite the ``n_words``, ``n_tokens`` and ``n_unknown`` columns.

    Continuation tokens in ``word_pieces`` are prefixed with ``##``. Words are split on whitespace,
    and each punctuation mark counts as a word. Words are tokenized greedily with no length limit; a
    word that cannot be tokenized counts as one unknown token. Null or empty text has zero counts,
    and each row is counted independently.
    """
    vocabulary = "\n".join(word_pieces)

    def count_batch(texts: pa.Array) -> list[tuple]:
        packed_counts = resident(_build_token_counter, vocabulary)(texts).tolist()
        chunk_counts = (np.frombuffer(counts, np.uint32) for counts in packed_counts)
        return [
            tuple(counts.reshape(-1, len(_COUNT_COLUMNS)).sum(axis=0).tolist())
            for counts in chunk_counts
        ]

    counts = make_sliced_udf(
        count_batch, ", ".join(f"{name} BIGINT" for name in _COUNT_COLUMNS)
    )(sanitized_text())
    return docs.withColumns({name: counts[name] for name in _COUNT_COLUMNS})


class LongestMatchAutomaton:
    """A WordPiece trie with separate roots for word-initial and continuation tokens."""

    def __init__(self, word_pieces: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(token) for token in word_pieces if token}
        self._failure: list[int | None] = [None] * len(self._edges)
        self._popped = [0] * len(self._edges)

        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for char, node in self._edges[parent].items():
                link = (
                    (_INSIDE_WORD, 1)
                    if node in terminal_nodes
                    else self._link(parent, char)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def _insert(self, token: str) -> int:
        is_continuation = (
            token.startswith(CONTINUATION_PREFIX) and token != CONTINUATION_PREFIX
        )
        node = _INSIDE_WORD if is_continuation else _WORD_START
        for char in token[len(CONTINUATION_PREFIX) :] if is_continuation else token:
            node = self._edges[node].setdefault(char, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _link(self, parent: int, char: str) -> tuple[int | None, int]:
        """Return the failure link and popped token count for ``parent``'s child on ``char``."""
        node = self._failure[parent]
        popped = self._popped[parent]
        while node is not None and char not in self._edges[node]:
            node, popped = self._failure[node], popped + self._popped[node]
        return (None, 0) if node is None else (self._edges[node][char], popped)

    def count(self, word: str) -> int | None:
        """Return the number of tokens in a non-empty word, or None if it cannot be tokenized."""
        edges = self._edges
        failure = self._failure
        popped = self._popped
        node, n_tokens = _WORD_START, 0
        for char in word:
            while char not in edges[node]:
                node, n_tokens = failure[node], n_tokens + popped[node]
                if node is None:
                    return None
            node = edges[node][char]
        while node != _INSIDE_WORD:
            node, n_tokens = failure[node], n_tokens + popped[node]
            if node is None:
                return None
        return n_tokens


def _build_token_counter(vocabulary: str) -> ChunkCache:
    automaton = LongestMatchAutomaton(vocabulary.split("\n"))

    def count_chunk_tokens(chunks: list[str]) -> Iterator[bytes]:
        for chunk in chunks:
            tokens_per_word = list(map(automaton.count, WORD.findall(chunk)))
            n_unknown = tokens_per_word.count(None)
            yield _PACKED_COUNTS.pack(
                len(tokens_per_word),
                sum(filter(None, tokens_per_word)) + n_unknown,
                n_unknown,
            )

    return ChunkCache(count_chunk_tokens)

"""Chunk-level caching that tokenizes each distinct word once instead of once per occurrence."""

from collections.abc import Callable, Iterable
from string import ascii_letters, digits, punctuation, whitespace

import numpy as np
import pyarrow as pa

_MAX_CACHED_CHUNK_LENGTH = 48


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_SPACE = _byte_mask(whitespace)
_BREAK = _byte_mask(whitespace + punctuation)
_ALPHANUMERIC = _byte_mask(ascii_letters + digits)

# Lookup table of byte pairs that may end a whitespace character. U+3000 is the highest one.
_ENDS_WITH_WHITESPACE = np.zeros((256, 256), bool)
for _space in filter(str.isspace, map(chr, range(0x3001))):
    _ENDS_WITH_WHITESPACE[..., *_space.encode()[-2:]] = True


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, returning the flattened chunks and per-text offsets.

    The offsets hold the index of each text's first chunk, followed by the total chunk count.

    A chunk ends where ASCII whitespace follows a non-whitespace character, or where ASCII
    punctuation follows an ASCII letter or digit. Neither a word piece nor a match of the
    byte-level split pattern can span such a boundary.
    """
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    text_offsets = text_offsets - text_offsets[0]

    delimiter_offsets = np.flatnonzero(_BREAK[data[2:]]) + 2
    previous_bytes = data[delimiter_offsets - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[delimiter_offsets] = _ALPHANUMERIC[previous_bytes] | (
        _SPACE[data[delimiter_offsets]]
        & ~_ENDS_WITH_WHITESPACE[data[delimiter_offsets - 2], previous_bytes]
    )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(chunk_offsets, text_offsets)


class ChunkCache:
    """Converts texts chunk by chunk, caching the results for up to ``capacity`` chunks."""

    def __init__(
        self, convert: Callable[[list[str]], Iterable[bytes]], capacity: int = 340_000
    ):
        self._convert = convert
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the concatenated chunk results for each text."""
        chunks, first_chunk_indices = split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        distinct_chunks = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        results = pa.array(self._look_up(distinct_chunks), pa.binary()).take(
            dict_encoded.indices
        )
        _, offsets_buffer, data_buffer = results.buffers()
        text_offsets = pa.py_buffer(
            np.frombuffer(offsets_buffer, np.int32)[first_chunk_indices]
        )
        return pa.Array.from_buffers(
            pa.binary(), len(texts), [None, text_offsets, data_buffer]
        )

    def _look_up(self, chunks: list[str]) -> list[bytes]:
        cache = self._known
        results = list(map(cache.get, chunks))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        if len(cache) + len(miss_indices) > self._capacity:
            # Frequent chunks tend to be cached first, so evict the newer half.
            for _ in range(len(cache) - self._capacity // 2):
                cache.popitem()
        misses = [chunks[index] for index in miss_indices]
        for index, chunk, result in zip(
            miss_indices, misses, self._convert(misses), strict=True
        ):
            results[index] = result
            if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
                cache[chunk] = result
        return results

"""Encode text using a JSON tokenizer definition from the ``tokenizers`` library."""

import json
from collections.abc import Callable, Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from windrow.llm.chunks import ChunkCache
from windrow.llm.vocabularies import TOKEN_ID

_TEXTS_PER_BATCH = 256


def text_encoder(definition: bytes) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes texts as token IDs.

    Special tokens are neither added to the output nor recognized in the input.
    """
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> Iterator[bytes]:
        for offset in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = texts[offset : offset + _TEXTS_PER_BATCH]
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield np.array(encoding.ids, TOKEN_ID).tobytes()

    if _supports_chunked_encoding(json.loads(definition)):
        return ChunkCache(_build_batch_encoder(tokenizer, encode))
    return lambda texts: pa.array(encode(texts.to_pylist()), pa.binary())


def _build_batch_encoder(
    tokenizer: Tokenizer, encode: Callable
) -> Callable[[list[str]], list[bytes]]:
    """Build an encoder that concatenates chunks, encodes them together and splits the IDs by chunk.

    This amortizes the tokenizer's per-call overhead, which exceeds the cost of encoding a word.
    """
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_concatenated(chunks: list[str]) -> Iterator[bytes]:
        for offset in range(0, len(chunks), _TEXTS_PER_BATCH):
            batch = chunks[offset : offset + _TEXTS_PER_BATCH]
            (ids,) = encode(["".join(batch)])
            token_ends = np.cumsum(token_lengths[np.frombuffer(ids, TOKEN_ID)])
            chunk_ends = np.cumsum([0, *map(len, map(str.encode, batch))])
            split_offsets = TOKEN_ID.itemsize * np.searchsorted(
                token_ends, chunk_ends, side="right"
            )
            yield from (
                ids[start:end] for start, end in pairwise(split_offsets.tolist())
            )

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        # Only these chunks keep the same token boundaries when concatenated in any order.
        concat_mask = [
            chunk[0] in " \n" and not chunk[-1].isspace() for chunk in chunks
        ]
        concatenated_ids = encode_concatenated(list(compress(chunks, concat_mask)))
        standalone_ids = encode(
            [chunk for chunk, can_concat in zip(chunks, concat_mask) if not can_concat]
        )
        return [
            next(concatenated_ids if can_concat else standalone_ids)
            for can_concat in concat_mask
        ]

    return encode_chunks


def _supports_chunked_encoding(definition: dict) -> bool:
    """Return whether this is BPE that splits only on the byte-level regex and covers all bytes."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(token["special"] for token in definition.get("added_tokens", []))
    )

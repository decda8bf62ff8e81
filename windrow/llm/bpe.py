"""Byte-level BPE with a transducer-based encoder and a streaming decoder."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from windrow.llm.chunks import ChunkCache
from windrow.llm.texts import make_sliced_udf, resident, sanitized_text
from windrow.llm.transducer import MergeTransducer
from windrow.llm.utf8 import IncrementalUtf8Decoder
from windrow.llm.vocabularies import TOKEN_ID, parse_ranks, read_tokenizer_file

# Standard pre-tokenization pattern for byte-level BPE. Each match is encoded independently.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_IDS_PER_BLOCK = 4_096


def encode_documents(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids``, the text's token IDs packed as little-endian unsigned 32-bit integers.

    There are no special tokens, and null or empty text produces no IDs. Each row is encoded
    independently, regardless of its other columns. An existing ``token_ids`` column is overwritten.
    """
    content = read_tokenizer_file(ranks_path)
    encode_udf = make_sliced_udf(
        lambda texts: resident(_build_encoder, content, pattern)(texts), "binary"
    )
    # Nondeterministic so the optimizer does not re-encode for every Python UDF that reads the IDs.
    return docs.withColumn(
        "token_ids", encode_udf.asNondeterministic()(sanitized_text())
    )


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, overwriting it if it exists.

    Null input decodes to an empty string. Unknown IDs and invalid UTF-8 become U+FFFD, and trailing
    bytes after the last complete ID are ignored.
    """
    content = read_tokenizer_file(ranks_path)
    decode_udf = make_sliced_udf(
        lambda token_ids: _build_decoder(content).decode(token_ids), "string"
    )
    return encoded.withColumn("decoded", decode_udf(coalesce("token_ids", lit(b""))))


def encode_and_decode(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Fuse ``encode_documents`` and ``decode_documents`` into a single UDF.

    This uses one Python worker per task instead of two.
    """
    content = read_tokenizer_file(ranks_path)
    output_columns = ["token_ids", "decoded"]

    def round_trip(texts: pa.Array) -> pa.Array:
        token_ids = resident(_build_encoder, content, pattern)(texts)
        return pa.StructArray.from_arrays(
            [token_ids, _build_decoder(content).decode(token_ids)], output_columns
        )

    result = make_sliced_udf(round_trip, "token_ids BINARY, decoded STRING")(
        sanitized_text()
    )
    return docs.withColumns({name: result[name] for name in output_columns})


class Decoder:
    """Decodes token IDs into text."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens_by_id) + 1
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        self._tokens = pa.array(
            [tokens_by_id.get(n, replacement) for n in range(self._unknown + 1)]
        )

    def stream(self, blocks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the characters completed by each block of IDs, then flush any buffered bytes."""
        utf8_decoder = IncrementalUtf8Decoder()
        for ids in blocks:
            tokens = self._tokens.take(np.minimum(ids, self._unknown))
            yield utf8_decoder.feed(
                tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
            )
        yield utf8_decoder.close()

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each binary value to text, streaming it in blocks of bounded size."""
        texts = [
            "".join(self.stream(_iter_id_blocks(value)))
            for value in token_ids.to_pylist()
        ]
        return pa.array(texts, pa.string())


def _iter_id_blocks(token_ids: bytes) -> Iterator[np.ndarray]:
    ids = np.frombuffer(token_ids, TOKEN_ID, len(token_ids) // TOKEN_ID.itemsize)
    return (
        ids[start : start + _IDS_PER_BLOCK]
        for start in range(0, len(ids), _IDS_PER_BLOCK)
    )


def _build_encoder(content: bytes, pattern: str) -> Callable[[pa.Array], pa.Array]:
    transducer = MergeTransducer(parse_ranks(content))
    pretokenize = regex.compile(pattern).finditer

    def encode(texts: list[str]) -> list[bytes]:
        return [
            b"".join([transducer.encode(m[0].encode()) for m in pretokenize(text)])
            for text in texts
        ]

    if pattern == SPLIT_PATTERN:
        return ChunkCache(encode)
    # A custom pattern might match across chunk boundaries, so bypass the cache.
    return lambda texts: pa.array(encode(texts.to_pylist()), pa.binary())


@lru_cache(maxsize=1)
def _build_decoder(content: bytes) -> Decoder:
    return Decoder(parse_ranks(content))

"""Tokenizer file loading. Files are read on the driver and shipped to executors with the tasks."""

import base64
import json
import os
from pathlib import Path

import numpy as np

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 * 2**20
CONTINUATION_PREFIX = "##"

# Token ids are stored as one binary value of little-endian unsigned 32-bit integers.
TOKEN_ID = np.dtype("<u4")


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return str(Path(directory, filename))


def read_tokenizer_file(path: str) -> bytes:
    """Read the file, raising ``ValueError`` if it is too large to send to every executor."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return Path(path).read_bytes()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file, where each line holds a base64-encoded token and its rank."""
    lines = filter(None, map(bytes.split, content.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_word_pieces(path: str) -> list[str]:
    """Load a subword vocabulary in which continuation pieces are prefixed with ``##``.

    Accepts a SentencePiece ``.model``, a WordPiece ``.json`` or plain text with one piece per line.
    """
    content = read_tokenizer_file(path)
    if path.endswith(".model"):
        return _parse_sentencepiece_model(content)
    if not path.endswith(".json"):
        return content.decode().split()
    model = json.loads(content)["model"]
    if model.get("continuing_subword_prefix") != CONTINUATION_PREFIX:
        raise ValueError(
            f"{path} does not mark continuing pieces with {CONTINUATION_PREFIX}"
        )
    return list(model["vocab"])


def _parse_sentencepiece_model(content: bytes) -> list[str]:
    """Convert a SentencePiece vocabulary, which marks word-initial pieces, to WordPiece format.

    Any single-character piece may also start a word.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(len(model))
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    initial_pieces = {piece[1:] for piece in pieces if piece[0] == "▁"}
    single_chars = {piece for piece in pieces if len(piece) == 1}
    continuation_pieces = {
        CONTINUATION_PREFIX + piece for piece in pieces if piece[0] != "▁"
    }
    return sorted((initial_pieces | single_chars | continuation_pieces) - {""})

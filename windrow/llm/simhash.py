"""SimHash near-duplicate detection: similar texts have fingerprints close in Hamming distance."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from xxhash import xxh64_digest

from windrow.llm.hamming import BITS, hamming_components
from windrow.llm.survivors import mark_canonical_rows, row_key, keep_canonical_rows
from windrow.llm.texts import make_sliced_udf, sanitized_text
from windrow.sizing import look_up
from windrow.storage import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash fingerprint of ``text`` as a signed integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A-Z are lowercased. Text with fewer than ``shingle_words`` words is
    treated as a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    while hash_batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1), signed=True
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicate documents and mark the canonical row of each cluster.

    Returns ``doc_id``, ``fingerprint``, ``component_id``, ``group_size`` and ``kept`` for each
    input row. Fingerprints within Hamming distance ``max_distance`` are connected.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and that row is kept.

    Null, empty and whitespace-only texts have fingerprint 0, which is clustered like any other.
    Null IDs sort last, and ties on ID are broken by text hash. Duplicate rows count toward
    ``group_size`` and share the same ``kept`` value. Texts are never truncated, empty input returns
    no rows, and other columns are ignored.
    """
    marked_df = _mark_near_duplicates(docs, shingle_words, max_distance)
    component_id = col("keep_id").alias("component_id")
    return marked_df.select("doc_id", "fingerprint", component_id, "group_size", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, unchanged and deduplicated."""
    return keep_canonical_rows(
        docs, _mark_near_duplicates(docs, shingle_words, max_distance)
    )


def _mark_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> list[int]:
        return [fingerprint(text, shingle_words) for text in texts.to_pylist()]

    fingerprint_col = make_sliced_udf(fingerprint_batch, "bigint")(
        sanitized_text().cast("binary")
    )
    fingerprints_df = checkpoint(
        docs.select("doc_id", *row_key(), fingerprint_col.alias("fingerprint"))
    )
    joined_df = look_up(
        fingerprints_df,
        hamming_components(fingerprints_df, max_distance),
        ["fingerprint"],
        "left",
    )
    clustered_df = joined_df.withColumn(
        "component", coalesce("component", "fingerprint")
    )
    return mark_canonical_rows(checkpoint(clustered_df), "component")

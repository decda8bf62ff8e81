"""Pack documents into training sequences of several context lengths (tiers).

Each document is assigned to the smallest tier that fits it, so short documents avoid the attention
cost of a long window. Tiers are packed longest first, with remaining space filled from shorter
tiers. Sequences of similar cost are grouped into training steps to balance load across devices
(Yao et al., "Hierarchical balance packing", 2025).

Documents are hash-partitioned into shards, and each shard is packed independently. This single
shuffle mixes the sources and makes the output deterministic across file layouts and task retries.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, count, groupby, islice
from math import ceil
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from windrow.llm.texts import prepare_workers, resident, iter_slices, sanitized_text
from windrow.llm.tokenizing import text_encoder
from windrow.llm.vocabularies import TOKEN_ID, read_tokenizer_file

CONTEXT_LENGTHS = (256, 512, 1024)
TOKENS_PER_STEP = 8_192
SHARD_BYTES = 8 * 2**20
_MAX_SHARDS_PER_TASK = 16
_ROWS_PER_BATCH = 1_024
_INTEGER_COLUMNS = (
    "doc_id start length doc_tokens sequence_id offset context step_id".split()
)
_PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("token_ids", pa.binary())]
)
_SEQUENCES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["sequence_id", "context", "step_id"], pa.int64()),
        **dict.fromkeys(["doc_ids", "lengths"], pa.list_(pa.int64())),
        "token_ids": pa.binary(),
    }
)


class Piece(NamedTuple):
    """A contiguous token span of one document, which is identified by its index in a pool."""

    document: int
    start: int
    length: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        remainder = Piece(self.document, self.start + length, self.length - length)
        return Piece(self.document, self.start, length), remainder


class _PackedSequence(NamedTuple):
    """A packed sequence and the pool of (``doc_id``, token ids) pairs that its pieces reference."""

    sequence_id: int
    context: int
    step_id: int
    pieces: list[Piece]
    pool: list[tuple]


_length = attrgetter("length")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    tiers: Sequence[int] = CONTEXT_LENGTHS,
    end_id: int = 0,
    step_tokens: int = TOKENS_PER_STEP,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize ``docs``, append ``end_id`` to each, and return one row per packed piece.

    A piece holds ``length`` ``token_ids`` from position ``start`` of document ``doc_id``, which has
    ``doc_tokens`` tokens in total. It is placed at ``offset`` in sequence ``sequence_id``, which
    has length ``context`` and belongs to step ``step_id``. A step has ``step_tokens`` tokens, all
    in sequences of the same length. A shard has about ``shard_bytes`` of text; only its last
    sequence and the last step of each tier may be incomplete.

    Null or empty text is packed as just ``end_id``, and long text is never truncated. Special-token
    strings are treated as plain text. Duplicate rows and rows with a null id are packed normally,
    other columns are ignored, and empty input returns no rows.
    """
    settings = tokenizer_path, tiers, end_id, step_tokens, shard_bytes
    return _pack(docs, _piece_rows, _PIECES_SCHEMA, *settings)


def training_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    tiers: Sequence[int] = CONTEXT_LENGTHS,
    end_id: int = 0,
    step_tokens: int = TOKENS_PER_STEP,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack like ``pack_documents``, including its edge cases, but return one row per sequence.

    Each row has ``sequence_id``, ``step_id`` and exactly ``context`` ``token_ids``. ``doc_ids`` and
    ``lengths`` list its pieces in order, so a trainer can mask attention across pieces. Remaining
    positions are padded with id 0. Token ids never go through a shuffle.
    """
    settings = tokenizer_path, tiers, end_id, step_tokens, shard_bytes
    return _pack(docs, _sequence_rows, _SEQUENCES_SCHEMA, *settings)


def _pack(
    docs: DataFrame,
    build_rows: Callable[[_PackedSequence], Iterator[tuple]],
    schema: pa.Schema,
    tokenizer_path: str,
    tiers: Sequence[int],
    end_id: int,
    step_tokens: int,
    shard_bytes: int,
) -> DataFrame:
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or step_tokens < tiers[-1]:
        raise ValueError("tiers must be positive and no larger than step_tokens")
    tokenizer_spec = read_tokenizer_file(tokenizer_path)
    prepare_workers(docs.sparkSession)

    def iter_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[_PackedSequence]:
        documents = _tokenize_batches(
            batches, resident(text_encoder, tokenizer_spec), end_id
        )
        for shard_id, shard_docs in groupby(documents, itemgetter(0)):
            step_ids = count(shard_id << 32)
            sequence_ids = count(shard_id << 32)
            # A shard only needs more than one pool if it contains a heavily duplicated row.
            for pool in _iter_document_pools(shard_docs, max_tokens=2 * shard_bytes):
                lengths = [len(token_ids) for _, token_ids in pool]
                steps = balance_steps(
                    pack_by_context_length(lengths, tiers), step_tokens
                )
                for (tier, step), step_id in zip(steps, step_ids):
                    for pieces, sequence_id in zip(step, sequence_ids):
                        yield _PackedSequence(sequence_id, tier, step_id, pieces, pool)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(map(build_rows, iter_sequences(batches)))
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)
        pa.default_memory_pool().release_unused()

    texts_df = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    total_bytes = texts_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    num_shards = ceil(total_bytes / shard_bytes)
    shard_key = pmod(xxhash64("doc_id", "text"), lit(num_shards)).cast("int")
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(
        min(num_shards, shuffle_partitions), ceil(num_shards / _MAX_SHARDS_PER_TASK)
    )
    # Assign shards round-robin. Hash partitioning would give some tasks several and others none.
    sharded_df = texts_df.withColumn("shard", shard_key).repartitionById(
        num_tasks, col("shard")
    )
    sorted_df = sharded_df.sortWithinPartitions("shard", "doc_id", "text")
    return sorted_df.mapInArrow(pack_partition, from_arrow_schema(schema))


def pack_by_context_length(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack documents into sequences by ascending ``tiers``. At most one sequence is not full."""
    queues: list[list[Piece]] = [[] for _ in tiers]
    sequences = {tier: [] for tier in tiers}

    def enqueue(piece: Piece) -> None:
        insort(queues[bisect_left(tiers, piece.length)], piece, key=_length)

    def pop_best_fit(capacity: int) -> Piece:
        """Pop the longest piece that fits, or split a prefix off the shortest if none fits."""
        for queue in reversed(queues):
            if num_fitting := bisect_right(queue, capacity, key=_length):
                return queue.pop(num_fitting - 1)
        head, remainder = next(filter(None, queues)).pop(0).cut(capacity)
        enqueue(remainder)
        return head

    for doc_index, length in enumerate(lengths):
        remainder = Piece(doc_index, 0, length)
        while remainder.length > tiers[-1]:
            window, remainder = remainder.cut(tiers[-1])
            sequences[tiers[-1]].append([window])
        enqueue(remainder)

    for tier, tier_queue in zip(reversed(tiers), reversed(queues)):
        while tier_queue:
            pieces, capacity = [], tier
            while capacity and any(queues):
                pieces.append(pop_best_fit(capacity))
                capacity -= pieces[-1].length
            sequences[tier].append(pieces)
    return sequences


def balance_steps(
    sequences: dict[int, list[list[Piece]]], step_tokens: int
) -> Iterator[tuple[int, list[list[Piece]]]]:
    """Yield (tier, sequences) for each step, grouping sequences of similar ``attention_cost``."""
    for tier, tier_sequences in sequences.items():
        sorted_sequences = sorted(tier_sequences, key=attention_cost, reverse=True)
        sequences_per_step = step_tokens // tier
        for start in range(0, len(sorted_sequences), sequences_per_step):
            yield tier, sorted_sequences[start : start + sequences_per_step]


def attention_cost(pieces: Iterable[Piece]) -> int:
    """Return the sum of squared piece lengths, since attention does not cross piece boundaries."""
    return sum(piece.length**2 for piece in pieces)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[pa.Array], pa.Array],
    end_id: int,
) -> Iterator[tuple[int, int | None, np.ndarray]]:
    eos_bytes = np.array(end_id, TOKEN_ID).tobytes()
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            rows = batch[row_slice]
            ids = (
                np.frombuffer(raw + eos_bytes, TOKEN_ID)
                for raw in encode(rows["text"]).to_pylist()
            )
            yield from zip(rows["shard"].to_pylist(), rows["doc_id"].to_pylist(), ids)


def _iter_document_pools(
    documents: Iterable[tuple], max_tokens: int
) -> Iterator[list[tuple]]:
    pool, num_tokens = [], 0
    for _, doc_id, token_ids in documents:
        if num_tokens >= max_tokens:
            yield pool
            pool, num_tokens = [], 0
        pool.append((doc_id, token_ids))
        num_tokens += len(token_ids)
    yield pool


def _piece_rows(packed: _PackedSequence) -> Iterator[tuple]:
    offset = 0
    for doc_index, start, length in packed.pieces:
        doc_id, ids = packed.pool[doc_index]
        position = packed.sequence_id, offset, packed.context, packed.step_id
        yield doc_id, start, length, len(ids), *position, ids[
            start : start + length
        ].tobytes()
        offset += length


def _sequence_rows(packed: _PackedSequence) -> Iterator[tuple]:
    doc_ids, _, lengths, *_, tokens = zip(*_piece_rows(packed))
    padded = b"".join(tokens).ljust(packed.context * TOKEN_ID.itemsize, b"\0")
    yield packed.sequence_id, packed.context, packed.step_id, doc_ids, lengths, padded

"""Cluster 64-bit fingerprints by Hamming distance using multi-index hashing.

Fingerprints are split into segments, each with its own hash table. Two fingerprints within the
maximum distance must be within a much smaller radius in at least one segment, so it is enough to
probe every value in that small Hamming ball and verify each candidate's full distance (Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012). The search has no
false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    xxhash64,
)

from windrow.llm.texts import prepare_workers
from windrow.operators.graphs import connected_components
from windrow.sizing import look_up
from windrow.storage import checkpoint

BITS = 64
BLOCK_SIZE = 512
_EDGES_SCHEMA = "src BIGINT, dst BIGINT"
_PAIRS_PER_BATCH = 2**19
_EDGES_PER_TASK = 2**19
_SMALL_TILE = 64
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 8


@dataclass(frozen=True)
class Segment:
    shift: int
    width: int
    radius: int

    def value(self, fingerprint: Column) -> Column:
        return shiftrightunsigned(fingerprint, self.shift).bitwiseAND(2**self.width - 1)

    def ball(self) -> list[int]:
        """Return all XOR masks that flip up to ``radius`` bits of a segment value."""
        flips = (
            combinations(range(self.width), count) for count in range(self.radius + 1)
        )
        return [sum(1 << bit for bit in bits) for choices in flips for bits in choices]

    def cost(self, num_fingerprints: int) -> float:
        num_probes = sum(comb(self.width, count) for count in range(self.radius + 1))
        return num_probes * (_PROBE_COST + num_fingerprints / 2**self.width)


def split_into_segments(num_segments: int, max_distance: int) -> list[Segment]:
    """Split the bits so any pair within ``max_distance`` is within some segment's radius."""
    boundaries = [BITS * i // num_segments for i in range(num_segments + 1)]
    radii = [(max_distance - i) // num_segments for i in range(num_segments)]
    specs = zip(boundaries, boundaries[1:], radii)
    return [
        Segment(low, high - low, radius) for low, high, radius in specs if radius >= 0
    ]


def choose_optimal_segments(num_fingerprints: int, max_distance: int) -> list[Segment]:
    """Return the segment layout with the lowest estimated cost.

    Wider segments need more probes, but produce fewer false positives on large inputs.
    """
    segment_counts = range(2, max(2, max_distance // 2 + 1) + 1)
    layouts = [split_into_segments(count, max_distance) for count in segment_counts]
    return min(
        layouts, key=lambda layout: sum(seg.cost(num_fingerprints) for seg in layout)
    )


def hamming_components(
    fingerprints: DataFrame,
    max_distance: int,
    segments: list[Segment] | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the connected ``component`` of each ``fingerprint`` that has a near neighbour.

    A component is identified by one of its fingerprints. ``segments`` and ``block_size`` only
    affect performance, never the result.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    prepare_workers(fingerprints.sparkSession)
    distinct_df = checkpoint(fingerprints.select("fingerprint").distinct())
    segments = segments or choose_optimal_segments(distinct_df.count(), max_distance)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _reduce_to_star_edges(
            pairs
            for batch in batches
            for pairs in _find_close_pairs(batch, max_distance)
        )

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reduce_to_star_edges(
            np.stack([batch["src"], batch["dst"]]) for batch in batches
        )

    tiles_df = _build_tiles(distinct_df, segments, max_distance, block_size)
    edges_df = checkpoint(tiles_df.mapInArrow(verify_candidates, _EDGES_SCHEMA))
    # Contract as many edges as fit in each task to save distributed connected-components passes.
    repartitioned_df = edges_df.repartition(
        max(1, ceil(edges_df.count() / _EDGES_PER_TASK))
    )
    # The contracted edges depend on row order. Checkpoint them before the next shuffle, or a task
    # retry could mix output from two attempts and disconnect a component.
    contracted_df = checkpoint(
        repartitioned_df.mapInArrow(contract_edges, _EDGES_SCHEMA)
    )
    return connected_components(contracted_df).toDF("fingerprint", "component")


def _build_tiles(
    distinct_df: DataFrame, segments: list[Segment], max_distance: int, block_size: int
) -> DataFrame:
    """Return the candidate block pairs (tiles) to compare, as ``probes`` and ``members``.

    A bucket holds the fingerprints that share a value in one segment. Skewed buckets are salted
    into blocks with separate join keys, so no row or task has to hold an entire bucket.
    """
    fingerprint = col("fingerprint")
    buckets = [
        segment.value(fingerprint) + (i << 32) for i, segment in enumerate(segments)
    ]
    entries_df = distinct_df.select(
        fingerprint, explode(array(*buckets)).alias("bucket")
    )
    sizes_df = entries_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    skewed_buckets_df = checkpoint(sizes_df.filter("blocks > 1"))
    num_blocks = coalesce("blocks", lit(1))
    index_df = checkpoint(
        look_up(entries_df, skewed_buckets_df, ["bucket"], "left")
        .groupBy("bucket", pmod(xxhash64(fingerprint), num_blocks).alias("block"))
        .agg(collect_list(fingerprint).alias("members"))
    )

    balls = from_json(
        lit(str([seg.ball() for seg in segments])), "array<array<bigint>>"
    )
    masks = explode(get(balls, shiftright("bucket", 32).cast("int")))
    # Hamming distance is symmetric, so probe each block pair only from the side with the lower key.
    neighbours_df = (
        index_df.select("*", masks)
        .toDF("own_bucket", "own_block", "probes", "mask")
        .withColumn("bucket", expr("own_bucket ^ mask"))
        .filter("bucket >= own_bucket")
    )
    probes_df = (
        look_up(neighbours_df, skewed_buckets_df, ["bucket"], "left")
        .withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
        .filter(
            "mask != 0 OR block > own_block OR (block = own_block AND size(probes) > 1)"
        )
        .select("bucket", "block", "probes")
    )

    def has_match(probe: Column) -> Column:
        return exists(
            "members", lambda x: bit_count(probe.bitwiseXOR(x)) <= max_distance
        )

    # Nearly all small tiles are false positives, so filter them before serializing to Python.
    is_candidate = (size("probes") * size("members") > _SMALL_TILE) | exists(
        "probes", has_match
    )
    joined_df = probes_df.join(index_df.hint("merge"), ["bucket", "block"])
    return joined_df.filter(is_candidate).select("probes", "members")


def _find_close_pairs(tiles: pa.RecordBatch, max_distance: int) -> Iterator[np.ndarray]:
    """Yield a (2, n) array of the pairs within ``max_distance`` for each tile."""
    blocks_by_column = (
        np.split(column.flatten().to_numpy(), np.cumsum(column.value_lengths())[:-1])
        for column in tiles.columns
    )
    for probes, members in zip(*blocks_by_column):
        distances = np.bitwise_count((probes[:, None] ^ members).view(np.uint64))
        probe_idx, member_idx = np.nonzero(distances <= max_distance)
        yield np.stack([probes[probe_idx], members[member_idx]])


def _reduce_to_star_edges(pairs: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce ``pairs`` of any density to about one edge per node, preserving connectivity."""
    buffer, buffer_size = [], 0
    for chunk in pairs:
        buffer.append(chunk)
        buffer_size += 1 + chunk.shape[1]
        if buffer_size > _PAIRS_PER_BATCH:
            buffer = [_link_to_roots(np.hstack(buffer))]
            buffer_size = buffer[0].shape[1]
            if buffer_size > _PAIRS_PER_BATCH // 2:
                yield pa.record_batch(list(buffer.pop()), ["src", "dst"])
                buffer_size = 0
    if buffer:
        yield pa.record_batch(list(_link_to_roots(np.hstack(buffer))), ["src", "dst"])


def _link_to_roots(pairs: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to its root, the smallest node in its component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(pairs.shape)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]]

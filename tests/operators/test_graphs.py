import random
from collections import defaultdict
from itertools import pairwise

import pytest

from tests import brute_force, samples
from tests.support import (
    collect_multiset,
    mapping_to_multiset,
    collect_shuffle_metrics,
    make_df,
)
from windrow import storage
from windrow.operators.graphs import (
    connected_components,
    find_chain_roots,
    compute_pagerank,
)
from windrow.operators.words import build_bigram_edges
from windrow.sizing import BROADCAST_LIMIT_SETTING

EDGES_SCHEMA = "src BIGINT, dst BIGINT"
LINKS_SCHEMA = "node BIGINT, parent BIGINT, wanted BOOLEAN, label BIGINT"


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(6)
    edges = list(pairwise(range(3_000)))
    edges += [(10_000, leaf) for leaf in range(10_001, 12_000)]
    edges += [(rng.randrange(-500, 0), rng.randrange(-500, 0)) for _ in range(260)]
    edges = [(src, dst) for src, dst in edges if src != dst]

    labels = connected_components(
        make_df(spark, [*edges, edges[0], (-900, -900)], EDGES_SCHEMA)
    ).collect()
    rows_by_component = brute_force.group_by(labels, lambda row: row.component)
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes)
    components = {
        frozenset(row.node for row in rows) for rows in rows_by_component.values()
    }
    assert components == brute_force.components(nodes, edges)


def test_high_degree_node_does_not_skew_shuffle_partitions(
    spark, set_conf, monkeypatch
):
    shuffles, original_write = [], storage.write_table

    def write_table_spy(df, path):
        checkpointed_df = df.checkpoint()
        shuffles.extend(
            sizes
            for row_count, sizes in collect_shuffle_metrics(df)
            if row_count >= 10_000
        )
        return original_write(checkpointed_df, path)

    monkeypatch.setattr(storage, "write_table", write_table_spy)
    set_conf(BROADCAST_LIMIT_SETTING, "0")
    set_conf("spark.sql.shuffle.partitions", "48")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.files.minPartitionNum", "48")
    star_df = spark.range(1, 20_000).selectExpr("0L AS src", "id AS dst")
    assert list(
        collect_multiset(connected_components(star_df), "component").values()
    ) == [20_000]
    assert shuffles and all(max(sizes) < 0.2 * sum(sizes) for sizes in shuffles)


def find_root_and_depth(
    parents: dict[int, int | None], node: int
) -> tuple[int | None, int | None]:
    visited = {node}
    while parents[node] in parents:
        node = parents[node]
        if node in visited:
            return None, None
        visited.add(node)
    return node, len(visited) - 1


@pytest.mark.parametrize("share_wanted", [1.0, 0.02])
def test_chain_traversal_handles_roots_missing_parents_and_cycles(spark, share_wanted):
    rng = random.Random(7)
    parents = {0: None, 1_000: -1, 2_000: 2_000, 3_000: 3_037}
    for start, length in ((0, 130), (1_000, 65), (2_000, 3), (3_000, 60)):
        parents |= {node: node - 1 for node in range(start + 1, start + length)}
    parents |= {node: rng.randrange(4_000, 4_320) for node in range(4_000, 4_300)}
    query_nodes = {node for node in parents if rng.random() < share_wanted} | {
        129,
        1_064,
        3_059,
    }

    links = [
        (node, parent, node in query_nodes, node) for node, parent in parents.items()
    ]
    expected = {node: find_root_and_depth(parents, node) for node in query_nodes}
    assert collect_multiset(
        find_chain_roots(make_df(spark, links, LINKS_SCHEMA))
    ) == mapping_to_multiset(expected)


def page_rank(edges, iterations: int) -> tuple[dict, dict]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(iterations):
        contributions = {
            node: score / len(adjacency[node]) for node, score in scores.items()
        }
        scores = {
            node: 0.15 + 0.85 * sum(map(contributions.get, adjacency[node]))
            for node in adjacency
        }
    return {node: len(neighbours) for node, neighbours in adjacency.items()}, scores


def test_bigram_pagerank_matches_reference(spark):
    lines = samples.lines()
    bigrams = [
        bigram for line in lines for bigram in pairwise(brute_force.words(line.value))
    ]
    degrees, scores = page_rank(bigrams, 20)
    rows = compute_pagerank(build_bigram_edges(make_df(spark, lines))).collect()
    assert {row.node: row.neighbours for row in rows} == degrees
    assert {row.node: row.score for row in rows} == pytest.approx(scores)


def test_pagerank_is_exact_when_adjacency_list_is_split(spark):
    edges = [(0, leaf) for leaf in range(1, 10_000)] + [(1, 2)]
    rows = compute_pagerank(make_df(spark, edges, EDGES_SCHEMA), iterations=3).collect()
    assert {row.node: row.score for row in rows} == pytest.approx(
        page_rank(edges, 3)[1]
    )

"""Iterative graph algorithms built on joins and aggregations. Edges have ``src`` and ``dst``.

Iterations are materialized to shared storage, which truncates lineage and makes recovery from
executor loss cheap. Joins that hub nodes could skew use ``look_up``, which salts hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from windrow.operators.records import union_all
from windrow.sizing import look_up
from windrow.storage import checkpoint, working_tables

_NEIGHBOURS_PER_ROW = 4_096
_ITERATIONS_PER_CHECKPOINT = 5


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges in both directions, excluding self-loops."""
    reverse = struct(col("dst").alias("src"), col("src").alias("dst"))
    directions = inline(array(struct("src", "dst"), reverse))
    return edges.filter("src != dst").select(directions).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with ``component``, a representative node of its component.

    Uses randomized contraction: nodes merge into nearby nodes with a low random rank. Each pass
    shrinks the graph by a constant factor regardless of topology, so the number of passes is
    logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with working_tables(edges.sparkSession) as materialize:
        contractions = []
        edges = materialize(_symmetrize_edges(edges))
        while not edges.isEmpty():
            min_neighbours = materialize(
                _find_min_neighbours(edges, seed=len(contractions))
            )
            contractions.append(materialize(_find_merge_targets(min_neighbours)))
            for _ in ("src", "dst"):
                edges = (
                    look_up(edges, contractions[-1], ["src"])
                    .select("dst", "to")
                    .toDF("src", "dst")
                )
            edges = materialize(edges.filter("src != dst").distinct())

        labels = contractions.pop() if contractions else edges
        for contraction in reversed(contractions):
            joined = look_up(
                contraction, labels.toDF("to", "component"), ["to"], "left"
            )
            labels = materialize(
                joined.select("src", coalesce("component", "to").alias("to"))
            )
        return checkpoint(labels.toDF("node", "component"))


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Find the neighbour ``via`` with the lowest random rank for each ``src``.

    ``earlier`` is whichever of ``src`` and ``via`` has the lower rank.
    """

    def rank(node: str) -> Column:
        return xxhash64(lit(seed), node)

    min_node = when(rank("via") < rank("src"), col("via")).otherwise(col("src"))
    min_neighbours = edges.groupBy("src").agg(min_by("dst", rank("dst")).alias("via"))
    return min_neighbours.withColumn("earlier", min_node)


def _find_merge_targets(min_neighbours: DataFrame) -> DataFrame:
    """Map each ``src`` to the lowest-ranked node ``to`` among ``via`` and its neighbours.

    This contracts a star in a single pass.
    """
    targets = min_neighbours.select("src", "earlier").toDF("via", "to")
    return look_up(min_neighbours, targets, ["via"]).select("src", "to")


def find_chain_roots(links: DataFrame) -> DataFrame:
    """Follow ``parent`` from each ``node`` marked ``wanted`` to its root, the last existing node.

    Returns ``node``, the root's ``label`` and the number of ``hops`` to it; both are null if the
    chain enters a cycle. Uses pointer jumping: each pass doubles the length of every link and
    prunes nodes that no unresolved link points to, so a chain of length n takes about log2(n)
    passes over a shrinking table.
    """
    chains = links.withColumns({"hops": lit(0).cast("long"), "ended": isnull("parent")})
    resolved = [chains.filter("wanted AND ended")]
    with working_tables(links.sparkSession) as materialize:
        while True:
            jumped = materialize(_jump_pointers(chains))
            # Any unresolved chain with a root resolves a link each pass. If none did, only chains
            # that enter a cycle remain.
            if jumped.filter("ended").isEmpty():
                break
            resolved.append(jumped.filter("wanted AND ended"))
            referenced = (
                jumped.filter("NOT ended")
                .select(col("parent").alias("node"))
                .distinct()
            )
            candidates = union_all(
                chains.filter("ended"), jumped.filter("ended OR NOT wanted")
            )
            ancestors = candidates.join(referenced, "node", "left_semi")
            chains = materialize(
                union_all(ancestors, jumped.filter("wanted AND NOT ended"))
            )

        cyclic = jumped.filter("wanted").select("node")
        results = union_all(cyclic, *resolved, fill_missing=True)
        return checkpoint(results.select("node", "label", "hops"))


def _jump_pointers(chains: DataFrame) -> DataFrame:
    """Advance each unresolved link to its grandparent. A missing parent terminates the chain."""
    parents = chains.select("node", struct("parent", "label", "hops", "ended"))
    is_dangling = isnull("ahead")
    joined = look_up(
        chains.filter("NOT ended"), parents.toDF("parent", "ahead"), ["parent"], "left"
    )
    return joined.select(
        "node",
        "wanted",
        "ahead.parent",
        when(is_dangling, col("label")).otherwise(col("ahead.label")).alias("label"),
        coalesce(col("hops") + col("ahead.hops") + 1, "hops").alias("hops"),
        (is_dangling | col("ahead.ended")).alias("ended"),
    )


def find_reachable_nodes(nodes: DataFrame) -> DataFrame:
    """Return the payload columns of each ``node`` reachable via ``next`` from a ``reached`` node.

    The links must be acyclic. Each pass marks the successors of reached nodes, doubles the length
    of every link (pointer jumping), and prunes unreached nodes with no incoming links.
    """
    results = []
    with working_tables(nodes.sparkSession) as materialize:
        while (
            not (nodes := materialize(nodes))
            .filter("reached AND next IS NOT NULL")
            .isEmpty()
        ):
            linked = nodes.filter(isnotnull("next"))
            incoming = (
                linked.groupBy("next")
                .agg(bool_or("reached"))
                .toDF("node", "from_reached")
            )
            results.append(nodes.filter("reached AND next IS NULL"))
            active = (
                nodes.filter("NOT reached OR next IS NOT NULL")
                .join(incoming, "node", "left")
                .filter("reached OR from_reached IS NOT NULL")
                .withColumn("reached", expr("reached OR from_reached"))
            )
            successors = linked.select("node", "next").toDF("next", "after_next")
            # Exclude nodes without a successor from the join to avoid skew on the null join key.
            jumped = look_up(
                active.filter(isnotnull("next")), successors, ["next"], "left"
            )
            combined = union_all(
                jumped, active.filter(isnull("next")), fill_missing=True
            )
            nodes = combined.withColumn("next", col("after_next")).select(
                *nodes.columns
            )
        return checkpoint(
            union_all(*results, nodes.filter("reached")).drop("node", "next", "reached")
        )


def compute_pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute undirected PageRank, returning ``node``, its degree ``neighbours`` and ``score``.

    Adjacency lists have bounded length, so a hub is distributed across many tasks. The lists are
    cached; only scores are shuffled in each iteration.
    """
    edges = checkpoint(_symmetrize_edges(edges).withColumnRenamed("src", "node"))
    degrees = edges.groupBy("node").agg(count("*").alias("neighbours"))
    num_lists = ceil(col("neighbours") / _NEIGHBOURS_PER_ROW)
    hubs = checkpoint(degrees.filter(num_lists > 1))
    list_no = pmod(xxhash64("dst"), coalesce(num_lists, lit(1))).alias("list_no")
    adjacency_lists = (
        look_up(edges, hubs, ["node"], "left")
        .groupBy("node", list_no)
        .agg(collect_list("dst").alias("targets"))
        .persist()
    )
    try:
        scores = degrees.withColumn("score", lit(1.0))
        for iteration in range(1, iterations + 1):
            contributions = scores.select(
                "node",
                explode(sequence(lit(0), num_lists - 1)).alias("list_no"),
                (col("score") / col("neighbours")).alias("share"),
            )
            scores = (
                adjacency_lists.join(
                    contributions.hint("shuffle_hash"), ["node", "list_no"]
                )
                .select(explode("targets").alias("node"), "share")
                .groupBy("node")
                .agg(
                    count("*").alias("neighbours"),
                    (1 - damping + damping * F.sum("share")).alias("score"),
                )
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = checkpoint(scores)
        return scores
    finally:
        adjacency_lists.unpersist()

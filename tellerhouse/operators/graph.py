"""Graph algorithms implemented with joins and aggregations.

Neighbours are always aggregated rather than collected into arrays, so node degree is unbounded.
Loops that run until convergence materialize each iteration to shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from tellerhouse.operators.skew import join_summary
from tellerhouse.storage import materialize
from tellerhouse.threads import run_concurrently

_LEVELS_PER_TABLE = 32
_MEMBERS_PER_TILE = 10_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return both ``(a, b)`` and ``(b, a)`` for each edge."""
    reverse = struct(col("b").alias("a"), col("a").alias("b"))
    return edges.select(inline(array(struct("a", "b"), reverse)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a representative node as its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into its neighbour with the lowest hash, so the graph shrinks geometrically and the number of
    iterations is logarithmic even for a single long chain.
    """
    mappings = []
    for iteration in count():
        priorities = [
            struct(xxhash64(lit(iteration), end), col(end).alias("node"))
            for end in "ab"
        ]
        leaders = (
            symmetrize_edges(edges).groupBy("a").agg(F.min(least(*priorities))["node"])
        )
        mappings.append(materialize(leaders.toDF("node", "component"), "leaders"))
        edges = materialize(
            edges.join(mappings[-1].toDF("a", "leader_a"), "a")
            .join(mappings[-1].toDF("b", "leader_b"), "b")
            .filter(col("leader_a") != col("leader_b"))
            .select(
                least("leader_a", "leader_b").alias("a"),
                greatest("leader_a", "leader_b").alias("b"),
            )
            .distinct(),
            "edges",
        )
        if edges.isEmpty():
            break

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = earlier.join(later.toDF("component", "final"), "component", "left")
        return joined.select("node", coalesce("final", "component").alias("component"))

    return reduce(compose_mappings, reversed(mappings))


def find_nearest_seeds(memberships: DataFrame, seeds: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from the seed nodes.

    ``memberships`` has ``node`` and ``group`` columns. Members of a group are one hop apart, but
    the pairwise edges are never generated. Returns each reachable node with its distance in
    ``hops`` and the smallest ``seed`` at that distance.

    Memberships are partitioned once by node and once by group, with large groups salted. Each
    iteration shuffles only the latest levels, and no group is visited twice.
    """
    num_partitions = int(
        memberships.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_salts = least(
        ceil(F.count("*") / _MEMBERS_PER_TILE), lit(num_partitions)
    ).alias("tiles")
    with_salt_counts = join_summary(
        memberships, memberships.groupBy("group").agg(num_salts), "group"
    )
    salted = materialize(
        with_salt_counts.withColumn("tile", pmod(xxhash64("node"), "tiles")), "members"
    )
    initial_frontier = seeds.select(
        "node", lit(0).alias("hops"), col("node").alias("seed")
    )
    levels = [materialize(initial_frontier.distinct(), "frontier")]
    with (
        _cache_partitioned(salted, num_partitions, "node") as by_node,
        _cache_partitioned(salted, num_partitions, "group", "tile") as by_group,
    ):
        for hops in count(1):
            if levels[-1].isEmpty():
                return reduce(DataFrame.union, levels)
            # Neighbours of the frontier can only be in the previous, current or next level.
            recent = reduce(DataFrame.union, levels[-2:])
            new_groups = _get_frontier(
                by_node.join(recent, "node"), hops - 1, "group", "tiles"
            )
            salts = explode(sequence(lit(0), col("tiles") - 1)).alias("tile")
            reached = by_group.join(
                new_groups.select("group", salts, "seed"), ["group", "tile"]
            )
            reached = reached.select("node", lit(hops), "seed")
            if len(levels) > _LEVELS_PER_TABLE:
                levels[:-1] = [
                    materialize(reduce(DataFrame.union, levels[:-1]), "reached")
                ]
            levels.append(
                materialize(
                    _get_frontier(recent.union(reached), hops, "node"), "frontier"
                )
            )


@contextmanager
def _cache_partitioned(
    df: DataFrame, num_partitions: int, *keys: str
) -> Iterator[DataFrame]:
    """Partition, sort and cache a materialized table so joins on ``keys`` skip shuffle and sort."""
    cached = df.repartition(num_partitions, *keys).sortWithinPartitions(*keys).persist()
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def _get_frontier(rows: DataFrame, hops: int, *keys: str) -> DataFrame:
    """Return the keys whose minimum distance equals ``hops``, each with its smallest seed."""
    nearest = rows.groupBy(*keys).agg(
        F.min("hops").alias("hops"), F.min("seed").alias("seed")
    )
    return nearest.filter(col("hops") == hops)


def bipartite_pagerank(
    edges: DataFrame, seeds: DataFrame, num_rounds: int, damping: float
) -> DataFrame:
    """Run ``2 * num_rounds`` iterations of personalised PageRank on a bipartite graph.

    ``edges`` holds distinct edges, with one column per side. The ``seeds`` among the first side's
    nodes share a total base score of 1. Scores start at the base. Each iteration sets a node's
    score to ``1 - damping`` times its base plus ``damping`` times the sum of its neighbours'
    degree-normalised scores. Returns ``side`` (the edge column name), ``node`` and ``score``.

    A side's scores depend only on the other side's scores from the previous iteration. Computing
    two consecutive iterations at once lets each join run in one direction, over half as many rows.
    """
    left_col, right_col = edges.columns
    edges = materialize(edges, "edges")
    flagged = _compute_degrees(edges, left_col).join(
        seeds.toDF("node").distinct().withColumn("seed", lit(1)), "node", "left"
    )
    left_nodes, right_nodes = run_concurrently(
        edges.sparkSession,
        [
            partial(_assign_node_ids, nodes)
            for nodes in (flagged, _compute_degrees(edges, right_col))
        ],
    )
    seed_count = left_nodes.filter(isnotnull("seed")).count()
    left_nodes = left_nodes.withColumn("base", zeroifnull("seed") / max(seed_count, 1))
    right_nodes = right_nodes.withColumn("base", lit(0.0))
    indexed_edges = materialize(
        edges.join(
            left_nodes.select(col("node").alias(left_col), col("id").alias("near_id")),
            left_col,
        )
        .join(
            right_nodes.select(col("node").alias(right_col), col("id").alias("far_id")),
            right_col,
        )
        .drop(left_col, right_col),
        "links",
    )

    def propagate(
        scores: DataFrame, src_col: str, dst_col: str, dst_nodes: DataFrame
    ) -> DataFrame:
        score_cols = ("now", "next")
        contributions = scores.select(
            col("id").alias(src_col),
            *[(col(c) / col("degree")).alias(c) for c in score_cols],
        )
        incoming = (
            join_summary(indexed_edges, contributions, src_col)
            .groupBy(col(dst_col).alias("id"))
            .agg(*[F.sum(c).alias(c) for c in score_cols])
        )
        damped = {c: (1 - damping) * col("base") + damping * col(c) for c in score_cols}
        return incoming.join(dst_nodes, "id").withColumns(damped)

    left_scores = left_nodes.withColumns(
        {"now": col("base"), "next": (1 - damping) * col("base")}
    )
    for _ in range(num_rounds - 1):
        left_scores = propagate(
            propagate(left_scores, "near_id", "far_id", right_nodes),
            "far_id",
            "near_id",
            left_nodes,
        )
    right_scores = materialize(
        propagate(left_scores, "near_id", "far_id", right_nodes), "scores"
    )
    left_scores = propagate(right_scores, "far_id", "near_id", left_nodes)
    return (
        left_scores.select(lit(left_col), "node", "now")
        .union(right_scores.select(lit(right_col), "node", "next"))
        .toDF("side", "node", "score")
    )


def _compute_degrees(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col(node_col).alias("node")).agg(F.count("*").alias("degree"))


def _assign_node_ids(nodes: DataFrame) -> DataFrame:
    """Add a numeric ``id`` to each node, materialized so that IDs are stable across retries."""
    return materialize(nodes.withColumn("id", monotonically_increasing_id()), "nodes")

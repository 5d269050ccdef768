"""Iterative graph algorithms on edge DataFrames.

Each round is a join of the edges with the current vertex values and an
aggregation per vertex, so a round scales with the number of edges.  The joins
go through ``operators.lookup``, so a vertex with a huge number of edges, or a
label shared by a huge component, is joined by broadcast, not in one task.  Rounds
are grouped and their result is written with ``checkpoint()`` to the shared
checkpoint folder: the lineage stays short, and a lost executor costs one
group of rounds, not the whole history.  Convergence is checked with one small
aggregate per group of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.lookup import DEFAULT_BROADCAST_ROWS, hot_keys, lookup, small_enough
from starhouse.storage import shared_root

# Values of all vertices are joined anew in every round, so only those of small graphs are broadcast.
ROUND_BROADCAST_ROWS = 100_000
# About how many neighbours of a vertex one row lists.
LISTED_NEIGHBOURS = 10_000


def both_directions(edges: DataFrame, a: str = "user_a", b: str = "user_b") -> DataFrame:
    """Directed (src, dst) pairs for an undirected edge list."""
    return edges.select(F.col(a).alias("src"), F.col(b).alias("dst")).unionByName(
        edges.select(F.col(b).alias("src"), F.col(a).alias("dst"))
    )


def connected_components(edges: DataFrame, a: str = "user_a", b: str = "user_b") -> DataFrame:
    """(vertex, component): the smallest vertex id reachable from each vertex.

    Minimum-label propagation with pointer jumping: each round a vertex takes
    the smallest label among itself and its neighbours, then the label of its
    label, until no label moves.  Labels only decrease and always name a vertex of the same component,
    so the fixed point is the component minimum; jumping shortens long paths.
    """
    shared_root(edges.sparkSession)
    adj = both_directions(edges, a, b).checkpoint()
    hot_dst = hot_keys(adj, ["dst"]).checkpoint()
    labels = adj.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("label")).withColumnRenamed(
        "src", "vertex"
    ).checkpoint()
    few = small_enough(labels, ROUND_BROADCAST_ROWS)
    while True:
        nbr = lookup(adj, labels.withColumnRenamed("vertex", "dst").withColumnRenamed("label", "nl"), "dst",
                     "inner", dim_is_small=few, hot=hot_dst)
        best = nbr.groupBy("src").agg(F.min("nl").alias("nl")).withColumnRenamed("src", "vertex")
        stepped = labels.join(best, "vertex").select("vertex", F.least("label", "nl").alias("label"))
        hop = stepped.select(F.col("vertex").alias("label"), F.col("label").alias("jump"))
        # Most vertices of a large component share one label: a hot key.
        jumped = lookup(stepped, hop, "label", "inner", dim_is_small=few).select(
            "vertex", F.least("label", "jump").alias("label"))
        jumped = jumped.checkpoint()
        moved = jumped.join(labels.withColumnRenamed("label", "old"), "vertex").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if moved == 0:
            break
    return labels.select("vertex", F.col("label").alias("component"))


def pagerank(edges: DataFrame, a: str = "user_a", b: str = "user_b", damping: float = 0.85,
             tolerance: float = 1e-7, rounds_per_check: int = 5) -> DataFrame:
    """(vertex, rank) of an undirected graph, each edge followed both ways.

    Power iteration of rank(v) = (1 - d)/N + d * sum(rank(u)/deg(u)) over
    neighbours u.  Every vertex has an edge, so no rank mass leaks and ranks
    keep summing to 1.  Stops when no rank moves by more than ``tolerance``
    relative to itself over a round; as changes shrink by the factor ``damping``
    a round, that always comes.  Rows list many neighbours of a vertex with the share
    of its rank that each gets, so a round reads the ranks once and joins few rows,
    and no vertex has many of them.
    """
    shared_root(edges.sparkSession)
    adj = both_directions(edges, a, b).checkpoint()
    degree = adj.groupBy("src").agg(F.count(F.lit(1)).alias("deg")).checkpoint()
    n = degree.count()
    few = n <= ROUND_BROADCAST_ROWS
    part = F.pmod(F.xxhash64("dst"), F.ceil(F.col("deg") / LISTED_NEIGHBOURS))
    shares = lookup(adj, degree, "src", "inner", dim_is_small=n <= DEFAULT_BROADCAST_ROWS).groupBy("src", "deg", part.alias("part")).agg(
        F.collect_list("dst").alias("neighbours")).select("src", "neighbours", (F.lit(damping) / F.col("deg")).alias("share")).checkpoint()
    joined = F.broadcast if few else lambda values: values.hint("merge")
    base = degree.select(F.col("src").alias("vertex"), F.lit((1.0 - damping) / n if n else 0.0).alias("rank"))
    ranks = base.withColumn("rank", F.lit(1.0 / n if n else 0.0))
    while True:
        before = ranks
        for _ in range(rounds_per_check):
            given = shares.join(joined(ranks.withColumnRenamed("vertex", "src")), "src")
            received = given.select(F.explode("neighbours").alias("vertex"), (F.col("rank") * F.col("share")).alias("rank"))
            ranks = received.unionByName(base).groupBy("vertex").agg(F.sum("rank").alias("rank"))
        ranks = ranks.checkpoint()
        # The per-round change shrinks geometrically, so the change over the
        # group divided by the rounds in it bounds the last round's change.
        drift = ranks.join(joined(before.withColumnRenamed("rank", "old")), "vertex").agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("d")
        ).first()["d"]
        if drift is None or drift / rounds_per_check < tolerance:
            return ranks


def degrees(edges: DataFrame, a: str = "user_a", b: str = "user_b") -> DataFrame:
    """(vertex, degree): edges touching each vertex."""
    return both_directions(edges, a, b).groupBy(F.col("src").alias("vertex")).agg(
        F.count(F.lit(1)).alias("degree")
    )

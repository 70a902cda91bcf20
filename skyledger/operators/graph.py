"""Iterative graph algorithms over edge DataFrames.

Each round is a join plus an aggregation over the edge list; lineage is cut
with a reliable checkpoint every few rounds so plans stay small and a lost
executor only repeats the current rounds. Loop control reads one aggregate
value per round, never the graph itself.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sizing import with_totals

CHECKPOINT_EVERY = 4


def _cut(df: DataFrame, i: int) -> DataFrame:
    return df.checkpoint(eager=True) if i % CHECKPOINT_EVERY == 0 else df


def nodes_of(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    return edges.select(F.col(src).alias("node")).union(edges.select(F.col(dst).alias("node"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): component = smallest node id reachable, edges undirected.

    Each round has two steps. First every node passes its greater neighbours
    on to the smallest one it knows; then its smaller neighbours, itself
    included. Edges so gather in stars around the smallest ids, and the number
    of rounds grows with the logarithm of the longest chain, not its length.
    """
    nodes = nodes_of(edges).filter("node IS NOT NULL").checkpoint(eager=True)
    links = edges.filter("src != dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct().checkpoint(eager=True)
    state = None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("_v")).select("u", F.least("u", "_v").alias("least"))
        greater = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = greater.groupBy("u").agg(F.min("v").alias("least"))
        smaller = greater.join(least, "u").filter("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        links = smaller.union(least).distinct().checkpoint(eager=True)
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
    return nodes.join(links.toDF("node", "least"), "node", "left").select("node", F.coalesce("least", "node").alias("label"))


def shortest_hops(edges: DataFrame, start: str) -> DataFrame:
    """(node, hops) for every node reachable from `start` over directed edges (BFS)."""
    e = edges.select("src", "dst").distinct().checkpoint(eager=True)
    spark = edges.sparkSession
    visited = spark.createDataFrame([(start, 0)], "node string, hops int")
    frontier = visited
    for i in count(1):
        nxt = (
            e.join(frontier, e.src == frontier.node)
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(visited, "node", "left_anti")
            .withColumn("hops", F.lit(i))
            .checkpoint(eager=True)
        )
        if nxt.limit(1).count() == 0:
            break
        visited = visited.unionByName(nxt)
        visited = _cut(visited, i)
        frontier = nxt
    return visited


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
) -> DataFrame:
    """(node, rank) of the damped random surfer over weighted directed edges.

    rank(b) = (1-d)/N + d * (sum_a rank(a) * w(a,b) / out(a) + dangling / N),
    where dangling is the rank mass of nodes without out-edges. Iterates until
    the largest change of a rank is below `tol` (relative to 1/N).
    """
    w = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out = w.groupBy("src").agg(F.sum("w").alias("out"))
    trans = w.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    trans = trans.checkpoint(eager=True)
    nodes = nodes_of(w).checkpoint(eager=True)
    n = nodes.count()
    has_out = out.select(F.col("src").alias("node"), F.lit(True).alias("_has_out"))
    nodes = nodes.join(has_out, "node", "left").select(
        "node", F.col("_has_out").isNotNull().alias("has_out")
    ).checkpoint(eager=True)
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank"))
    for i in count(1):
        dangling = ranks.filter(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("dm"))
        contrib = (
            trans.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        new = (
            with_totals(nodes.join(contrib, nodes.node == contrib.dst, "left"), dangling)
            .select(
                "node",
                "has_out",
                (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + F.col("dm") / n)).alias("rank"),
            )
            .checkpoint(eager=True)
        )
        delta = (
            new.join(ranks.select("node", F.col("rank").alias("_old")), "node")
            .agg(F.max(F.abs(F.col("rank") - F.col("_old"))).alias("d"))
            .first()["d"]
        )
        ranks = new
        if delta is not None and delta * n < tol:
            break
    return ranks.select("node", "rank")

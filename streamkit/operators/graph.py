"""Iterative graph jobs on DataFrames: PageRank, connected components, shortest paths.

Both iterate joins and aggregates over an edge table; nothing is gathered
on the driver except one number per round (a total, a change count).
Each round's result is written with a reliable ``checkpoint()``, which
cuts lineage: a round that joins the previous labels twice would otherwise
double its plan every round, and a lost executor never forces a replay of
earlier rounds.  The per-round tables hold one row per node, so the writes
are small next to the joins over edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.operators.limits import sized_broadcast
from streamkit.operators.sequence import materialize


def _settle(df: DataFrame) -> DataFrame:
    """Materialise a round's result and cut its lineage."""
    return materialize(df)


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-8,
             max_rounds: int = 500) -> DataFrame:
    """PageRank over weighted directed edges ``(src, dst, weight)``.

    rank(v) = (1 - d) / M + d * (sum over u->v of rank(u) * w(u, v) / out(u)
    + mass of nodes without out-edges / M), with M the node count; ranks
    sum to 1.  Iterates until the largest relative change of a rank falls
    below ``tol``; the distance to the fixed point is then below about
    ``tol * d / (1 - d)``.  Each round is one join-and-aggregate over the
    edges (written out) and one pass comparing it with the previous round,
    which also yields the next round's mass of nodes without out-edges.
    Output: ``node``, ``rank``.
    """
    spark = edges.sparkSession
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    nodes = _settle(
        edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
        .distinct().join(out_w.withColumnRenamed("src", "node"), "node", "left")
        .select("node", F.col("_out").isNull().alias("_dangling")))
    m, dangling = nodes.agg(F.count(F.lit(1)), F.count(F.when(F.col("_dangling"), 1))).first()
    if m == 0:
        return spark.createDataFrame([], "node string, rank double")
    norm = _settle(edges.join(out_w, "src")
                   .select("src", "dst", (F.col("weight") / F.col("_out")).alias("_p")))
    ranks = nodes.select("node", "_dangling", F.lit(1.0 / m).alias("rank"))
    mass = dangling / m
    for _ in range(max_rounds):
        contrib = (norm.join(ranks, norm["src"] == ranks["node"])
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("_p")).alias("_c")))
        base = (1.0 - damping) / m + damping * mass / m
        new = _settle(nodes.join(contrib, nodes["node"] == contrib["dst"], "left").select(
            "node", "_dangling",
            (F.lit(base) + F.lit(damping) * F.coalesce("_c", F.lit(0.0))).alias("rank")))
        change, mass = (new.join(ranks.select("node", F.col("rank").alias("_old")), "node")
                        .agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("_old")),
                             F.coalesce(F.sum(F.when(F.col("_dangling"), F.col("rank"))),
                                        F.lit(0.0)))
                        .first())
        ranks = new
        if change is not None and change < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {change} after {max_rounds} rounds")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the least node id of its undirected component.

    Edges are ``(src, dst)`` of any orderable type; direction, repeats,
    self-links and null ends are ignored.  Two steps alternate until the edge set stops
    changing: every node hands its larger neighbours to its least
    neighbour, then its smaller ones.  Both keep components intact and
    shorten paths, so rounds grow with the logarithm of the graph's size
    however long its chains are, and the edge set never grows.  A node's
    neighbours are never gathered: each step is a minimum (combined before
    its shuffle) joined back to the edges, which adaptive execution splits
    for a hub.  Output: ``node``, ``component``.
    """
    def star(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        return pairs.join(least, "u")

    links = materialize(edges.where(F.col("src") != F.col("dst"))
                        .select(F.greatest("src", "dst").alias("u"),
                                F.least("src", "dst").alias("v")).distinct())
    seen = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = star(large)
        links = materialize(
            small.select("u", F.col("m").alias("v"))
            .union(small.select(F.col("v").alias("u"), F.col("m").alias("v")))
            .where("u > v").distinct())
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
                    .first())
        if now == seen:
            break
        seen = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def shortest_paths(edges: DataFrame, start: DataFrame) -> DataFrame:
    """Least total weight from a start to every node it reaches, and the node before it.

    Edges are directed ``(src, dst, weight)`` with weights of 0 or more;
    ``start`` holds the starting nodes in a column ``node``, once each.  Each
    round follows only the edges out of nodes that came closer in the round
    before, so the rounds equal the most links on a shortest path.  An
    equally long way never replaces an earlier one, so ``previous`` leads
    back to a start even across edges of weight 0.  Output: ``node``,
    ``distance``, ``previous`` (null for a start).
    """
    edges = materialize(edges.where("src is not null and dst is not null and src <> dst"))
    reached = materialize(start.select("node", F.lit(0.0).alias("distance"), F.lit(0).alias("round"),
                                       F.lit(None).cast(edges.schema["src"].dataType).alias("previous")))
    closer, round_no = reached, 0
    while not closer.isEmpty():
        round_no += 1
        steps = (edges.join(sized_broadcast(closer), F.col("src") == F.col("node"))
                 .select(F.col("dst").alias("node"), (F.col("distance") + F.col("weight")).alias("distance"),
                         F.lit(round_no).alias("round"), F.col("src").alias("previous")))
        way = F.struct("distance", "round", "previous")
        reached = materialize(reached.union(steps).groupBy("node").agg(F.min(way).alias("way"))
                              .select("node", "way.*"))
        closer = reached.where(F.col("round") == round_no)
    return reached.select("node", "distance", "previous")

"""Graph algorithms as iterated DataFrame joins.

Loops cut their lineage with reliable checkpoints in the session's checkpoint folder,
so plans stay small and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.ml.clustering import PowerIterationClustering
from pyspark.sql import functions as F

from tessera.operators.relational import ordered_index
from tessera.session import work_dir


def distinct_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    return edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()


def pagerank(edges: DataFrame, iterations: int = 10, damping: float = 0.85, checkpoint_every: int = 3) -> DataFrame:
    """Unnormalised PageRank on distinct ``(src, dst)`` edges: ``vertex, rank``.

    Every vertex with an out-edge starts at 1. Each round a ranked vertex sends
    ``rank / outdeg`` along its out-edges and the new ranks are exactly the vertices
    that received something: ``(1 - damping) + damping * received``. Rank sent to a
    vertex without out-edges is kept for it but goes no further.
    """
    work_dir(edges.sparkSession)
    e = distinct_edges(edges)
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    links = e.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("share"))
    links = links.checkpoint(eager=True)
    ranks = outdeg.select(F.col("src").alias("vertex"), F.lit(1.0).alias("rank"))
    for i in range(iterations):
        contribs = links.join(ranks, links["src"] == ranks["vertex"]).select(
            "dst", (F.col("rank") * F.col("share")).alias("c"))
        ranks = contribs.groupBy(F.col("dst").alias("vertex")).agg(
            (F.lit(1.0 - damping) + F.lit(damping) * F.sum("c")).alias("rank"))
        if (i + 1) % checkpoint_every == 0 and i + 1 < iterations:
            ranks = ranks.checkpoint(eager=True)
    return ranks


def transitive_closure(edges: DataFrame, fold_every: int = 8) -> DataFrame:
    """All pairs ``(src, dst)`` joined by a directed path of one or more edges.

    Semi-naive evaluation: each round joins only the pairs found in the previous round
    with the edges and keeps those not already known, until no new pair appears. Each
    round's new pairs are checkpointed once and the closure is the union of those
    parts; every ``fold_every`` rounds the parts are folded into one checkpoint, which
    keeps the plan small while each pair is rewritten only a few times. ``(x, x)``
    appears only when ``x`` is on a cycle.
    """
    work_dir(edges.sparkSession)
    e = distinct_edges(edges).checkpoint(eager=True)
    parts = [e]
    delta = e
    nxt = e.select(F.col("src").alias("mid"), F.col("dst").alias("to"))
    while True:
        known = reduce(lambda a, b: a.unionByName(b), parts)
        found = delta.join(nxt, delta["dst"] == nxt["mid"]).select("src", F.col("to").alias("dst")).distinct()
        delta = found.join(known, ["src", "dst"], "left_anti").checkpoint(eager=True)
        if delta.isEmpty():
            return reduce(lambda a, b: a.unionByName(b), parts)
        parts.append(delta)
        if len(parts) > fold_every:
            parts = [reduce(lambda a, b: a.unionByName(b), parts).checkpoint(eager=True)]


def shortest_paths(edges: DataFrame, start: DataFrame) -> DataFrame:
    """``vertex, distance, previous`` of every vertex that edges lead to from those of ``start``.

    ``edges``: ``src, dst, length``, lengths not negative. Each round follows only the edges
    of vertices whose distance has just become smaller, until none has. Of equal distances
    the one found first stays, so ``previous`` always leads back to a start, even where
    lengths are zero."""
    work_dir(edges.sparkSession)
    links = edges.groupBy("src", "dst").agg(F.min("length").alias("length")).checkpoint(eager=True)
    found = start.select("vertex", F.struct(
        F.lit(0.0).alias("distance"), F.lit(0).alias("round"), F.lit(None).cast(edges.schema["src"].dataType).alias("previous"))
        .alias("best")).distinct().checkpoint(eager=True)
    reached = 0
    while not found.where(F.col("best.round") == reached).isEmpty():
        nearer = found.where(F.col("best.round") == reached).join(links, F.col("vertex") == F.col("src"))
        reached += 1
        steps = nearer.select(F.col("dst").alias("vertex"), F.struct(
            (F.col("best.distance") + F.col("length")).alias("distance"), F.lit(reached).alias("round"),
            F.col("src").alias("previous")).alias("best"))
        found = found.union(steps).groupBy("vertex").agg(F.min("best").alias("best")).checkpoint(eager=True)
    return found.select("vertex", "best.distance", "best.previous")


def power_iteration_clusters(edges: DataFrame, k: int = 2, max_iter: int = 10,
                             src: str = "src", dst: str = "dst", weight: str = "weight") -> DataFrame:
    """Cluster the vertices of a weighted similarity graph: ``vertex, cluster``.

    Vertex names are mapped to compact integer ids with the ordered index; pairs are
    made undirected and their weights summed; self-links and non-positive weights are
    left out.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"), F.col(weight).cast("double").alias("w"))
    e = e.where((F.col("a") != F.col("b")) & (F.col("w") > 0))
    und = e.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("w").alias("w"))
    vertices = und.select(F.col("a").alias("vertex")).union(und.select(F.col("b").alias("vertex"))).distinct()
    ids = ordered_index(vertices, [F.col("vertex")], name="id")
    work_dir(edges.sparkSession)
    ids = ids.checkpoint(eager=True)
    idx = und.join(ids.select(F.col("vertex").alias("a"), F.col("id").alias("src")), "a").join(
        ids.select(F.col("vertex").alias("b"), F.col("id").alias("dst")), "b")
    pic = PowerIterationClustering(k=k, maxIter=max_iter, srcCol="src", dstCol="dst", weightCol="w")
    assigned = pic.assignClusters(idx.select("src", "dst", "w"))
    return assigned.join(ids, "id").select("vertex", "cluster")

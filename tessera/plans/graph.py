"""Graph jobs over the road-link graph of checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import pagerank as pagerank_op
from tessera.operators.graph import power_iteration_clusters, transitive_closure as closure_op
from tessera.sources.tables import load


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "road_links", ["src_puid", "dst_puid"]).select(
        F.col("src_puid").alias("src"), F.col("dst_puid").alias("dst"))


def pagerank(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    """Unnormalised PageRank of checkpoints over distinct road links, ten rounds."""
    ranks = pagerank_op(_links(spark, data_dir), iterations)
    return ranks.select(F.col("vertex").alias("puid"), "rank")


def _pagerank_sql(rounds: int = 10) -> str:
    steps = ["e AS (SELECT DISTINCT src_puid AS s, dst_puid AS d FROM road_links)",
             "deg AS (SELECT s, count(*) AS n FROM e GROUP BY s)",
             "r0 AS (SELECT s AS v, 1.0::DOUBLE AS rank FROM deg)"]
    for i in range(1, rounds + 1):
        steps.append(f"r{i} AS (SELECT e.d AS v, 0.15 + 0.85 * sum(r{i - 1}.rank / deg.n) AS rank "
                     f"FROM e JOIN deg ON e.s = deg.s JOIN r{i - 1} ON r{i - 1}.v = e.s GROUP BY e.d)")
    return "WITH " + ",\n".join(steps) + f"\nSELECT v AS puid, rank FROM r{rounds}"


PAGERANK_SQL = _pagerank_sql(10)


def transitive_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ordered pairs of checkpoints joined by a directed path of road links."""
    pairs = closure_op(_links(spark, data_dir))
    return pairs.select(F.col("src").alias("src_puid"), F.col("dst").alias("dst_puid"))


TRANSITIVE_CLOSURE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src_puid AS s, dst_puid AS d FROM road_links),
tc(s, d) AS (SELECT s, d FROM e UNION SELECT tc.s, e.d FROM tc JOIN e ON tc.d = e.s)
SELECT s AS src_puid, d AS dst_puid FROM tc
"""


def power_iteration_clustering(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Two clusters of checkpoints by power iteration on the trip-weighted link graph."""
    links = load(spark, data_dir, "road_links", ["src_puid", "dst_puid", "trips"])
    clusters = power_iteration_clusters(links, k=k, src="src_puid", dst="dst_puid", weight="trips")
    return clusters.select(F.col("vertex").alias("puid"), "cluster")

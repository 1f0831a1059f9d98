"""Connected components of links between ids, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.llm.common import stage


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(a, b) for every linked id ``a`` but the smallest of each component, which is ``b``.

    ``links`` holds two long columns. Each round first ties all larger neighbours of an id,
    then the id itself, to the smallest one; the number of rounds grows with the logarithm
    of the number of ids. Sums by id are taken before rows move, and a busy id's rows can
    be split over tasks by the join."""
    a, b = links.columns
    links = stage(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct(), "links")
    before, now = None, _mark(links)
    while before != now:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        links = stage(links, "links")
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = links.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("x"))
        links = stage(links.select("x.*").where("a <> b").distinct(), "links")
        before, now = now, _mark(links)
    return links

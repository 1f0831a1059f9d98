"""What single vehicles do: trips between checkpoints, and plates seen in two places at once.

A vehicle is known by its plate as a driver would read it, without padding and in upper
case. Both jobs only relate passages that are close in time, so a plate's passages are dealt
into hours, and an hour also sees what it needs of its neighbours. A plate with very many
passages is then spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import is_unread_plate
from tessera.sources.tables import load

HOUR, MINUTE = 3_600_000_000, 60_000_000  # microseconds


def clean_plate(text) -> Column:
    """A plate without padding and in upper case (letters A to Z)."""
    return F.translate(F.regexp_replace(text, "\\A[\\x00-\\x20\\u3000]+|[\\x00-\\x20\\u3000]+\\z", ""),
                       "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def plate_passages(passages: DataFrame) -> DataFrame:
    """``plate, puid, at, id`` of each passage with a checkpoint and a readable plate; ``at``
    is in microseconds. Rows equal in ``clxxbh`` are one passage."""
    text = F.col("hphm").cast("string")
    once = passages.select("clxxbh", "hphm", "puid", "pass_time").dropDuplicates(["clxxbh"])
    known = once.where(F.col("puid").isNotNull() & F.is_valid_utf8(text)).select(
        clean_plate(text).alias("plate"), "puid", F.unix_micros("pass_time").alias("at"), F.col("clxxbh").alias("id"))
    return known.where(~is_unread_plate("plate"))


def trips(seen: DataFrame) -> DataFrame:
    """``src_puid, dst_puid, trips, mean_seconds`` of successive passages of a plate at two
    checkpoints, at most an hour apart."""
    here = seen.select("plate", F.floor(F.col("at") / HOUR).alias("hour"), F.struct("at", "id", "puid").alias("p"))
    # the first passage of the next hour may end a trip that begins in this one
    ends = here.groupBy("plate", (F.col("hour") - 1).alias("hour")).agg(F.min("p").alias("p"))
    rows = here.withColumn("starts", F.lit(True)).union(ends.withColumn("starts", F.lit(False)))
    moves = rows.withColumn("next", F.lead("p").over(Window.partitionBy("plate", "hour").orderBy("p"))).where(
        F.col("starts") & (F.col("p.puid") != F.col("next.puid")) & (F.col("next.at") - F.col("p.at") <= HOUR))
    return moves.groupBy(F.col("p.puid").alias("src_puid"), F.col("next.puid").alias("dst_puid")).agg(
        F.count(F.lit(1)).alias("trips"), (F.avg(F.col("next.at") - F.col("p.at")) / 1e6).alias("mean_seconds"))


def checkpoint_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean travel time between checkpoints, the links that road-graph jobs start from."""
    return trips(plate_passages(load(spark, data_dir, "passages")))


def conflicts(seen: DataFrame) -> DataFrame:
    """``plate, conflicts, first_at``: pairs of a plate's passages at two checkpoints within a minute.

    Pairs are counted, never listed: of all passages within a minute of one, those at its
    own checkpoint are taken away. Each pair is met from both ends."""
    hour = F.floor(F.col("at") / HOUR)
    near = F.array_distinct(F.array(*[F.floor((F.col("at") + d) / HOUR) for d in (0, -MINUTE, MINUTE)]))
    rows = seen.select("plate", "puid", "at", hour.alias("own"), F.explode(near).alias("hour"))

    def within_minute(*keys):
        group = Window.partitionBy(*keys).orderBy("at")
        first = Window.unboundedPreceding
        return F.count(F.lit(1)).over(group.rangeBetween(first, MINUTE)) - \
            F.count(F.lit(1)).over(group.rangeBetween(first, -MINUTE - 1))

    others = rows.withColumn("all", within_minute("plate", "hour")).withColumn(
        "others", F.col("all") - within_minute("plate", "hour", "puid"))
    return others.where((F.col("own") == F.col("hour")) & (F.col("others") > 0)).groupBy("plate").agg(
        F.expr("sum(others) div 2").alias("conflicts"), F.timestamp_micros(F.min("at")).alias("first_at"))


def cloned_plate_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates read at two checkpoints within one minute, which one vehicle can hardly do."""
    return conflicts(plate_passages(load(spark, data_dir, "passages")))


# DuckDB statements of the exact results, used to test the jobs above. Both start from
# the distinct passages with a checkpoint and a plate in clean form.
_SEEN_SQL = r"""
WITH texts AS (SELECT clxxbh, puid, pass_time AT TIME ZONE 'UTC' AS t, try(decode(hphm)) AS plate
               FROM (SELECT DISTINCT ON (clxxbh) * FROM passages) WHERE puid IS NOT NULL),
clean AS (SELECT clxxbh, puid, t, upper(regexp_replace(plate, '^[\x00-\x20\x{3000}]+|[\x00-\x20\x{3000}]+$', '', 'g')) AS plate
          FROM texts WHERE plate IS NOT NULL),
seen AS (SELECT * FROM clean WHERE NOT contains(
  '''-'',''?'',''无牌'',''00000000'',''XXXXXXX'',''11111111'',''0'',''车牌'',''未知'',''未识别'',''无车牌''', plate))
"""
CHECKPOINT_TRIPS_SQL = _SEEN_SQL + """,
steps AS (SELECT puid AS src_puid, t, lead(puid) OVER w AS dst_puid, lead(t) OVER w AS t2
          FROM seen WINDOW w AS (PARTITION BY plate ORDER BY t, clxxbh))
SELECT src_puid, dst_puid, count(*) AS trips, avg(epoch_us(t2) - epoch_us(t)) / 1e6 AS mean_seconds
FROM steps WHERE src_puid <> dst_puid AND t2 - t <= INTERVAL 60 MINUTE GROUP BY ALL
"""
CLONED_PLATE_SUSPECTS_SQL = _SEEN_SQL + """
SELECT a.plate, count(*) AS conflicts, min(least(a.t, b.t)) AS first_at FROM seen a JOIN seen b
ON a.plate = b.plate AND a.clxxbh < b.clxxbh AND a.puid <> b.puid
   AND abs(epoch_us(a.t) - epoch_us(b.t)) <= 60000000 GROUP BY ALL
"""

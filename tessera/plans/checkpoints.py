"""How the checkpoints themselves do: speeds against what is usual, devices that need service,
and the quickest way between them.

One checkpoint may hold a large share of all passages, so passages are first added up by
checkpoint and hour, and only those sums are compared with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import is_unread_plate
from tessera.functions.time import utc_hour_start
from tessera.operators.graph import shortest_paths
from tessera.plans.vehicles import clean_plate, plate_passages, trips
from tessera.session import work_dir
from tessera.sources.tables import load

#: Speeds at and outside these bounds stand for a failed measurement.
NO_SPEED, OVER_SPEED = 0.0, 999.9


def has_speed(speed: str) -> Column:
    return F.coalesce((F.col(speed) > NO_SPEED) & (F.col(speed) < OVER_SPEED), F.lit(False))


def slowdowns(passages: DataFrame) -> DataFrame:
    """``puid, hour_start, passages, mean_speed, usual_speed, ratio`` of each checkpoint and hour.

    The usual speed is the mean over the same hour of all other days. It is added up from the
    days before and the days after, so a day's own passages have no part in it."""
    known = passages.where(F.col("puid").isNotNull() & has_speed("speed_kmh"))
    once = known.select("clxxbh", "puid", "pass_time", "speed_kmh").dropDuplicates(["clxxbh"])
    hours = once.groupBy("puid", utc_hour_start("pass_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("passages"), F.sum("speed_kmh").alias("total"))
    same_hour = Window.partitionBy("puid", F.pmod(F.unix_seconds("hour_start"), F.lit(86400)))
    earlier = same_hour.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    later = same_hour.orderBy(F.desc("hour_start")).rowsBetween(Window.unboundedPreceding, -1)

    def others(c: str) -> Column:
        return F.coalesce(F.sum(c).over(earlier), F.lit(0)) + F.coalesce(F.sum(c).over(later), F.lit(0))

    compared = hours.select("puid", "hour_start", "passages", (F.col("total") / F.col("passages")).alias("mean_speed"),
                            F.try_divide(others("total"), others("passages")).alias("usual_speed"))
    return compared.withColumn("ratio", F.col("mean_speed") / F.col("usual_speed"))


def checkpoint_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed at each checkpoint in every hour against the same hour of other days, to find congestion."""
    return slowdowns(load(spark, data_dir, "passages"))


def health(passages: DataFrame) -> DataFrame:
    """Unreadable plates, failed speed measurements and the longest silence of each checkpoint.

    A silence is either within an hour, or between the last passage of an hour and the first
    of the next one that has any."""
    text = F.col("hphm").cast("string")
    readable = F.coalesce(F.is_valid_utf8(text) & ~is_unread_plate(clean_plate(text)), F.lit(False))
    once = passages.where("puid is not null").select("clxxbh", "puid", "hphm", "speed_kmh", "pass_time").dropDuplicates(["clxxbh"])
    seen = once.select("puid", F.unix_micros("pass_time").alias("at"), utc_hour_start("pass_time").alias("hour"),
                       (~readable).cast("long").alias("unreadable"), (~has_speed("speed_kmh")).cast("long").alias("no_speed"))
    gap = F.col("at") - F.lag("at").over(Window.partitionBy("puid", "hour").orderBy("at"))
    hours = seen.withColumn("gap", gap).groupBy("puid", "hour").agg(
        F.count(F.lit(1)).alias("passages"), F.sum("unreadable").alias("unreadable"), F.sum("no_speed").alias("no_speed"),
        F.min("at").alias("first"), F.max("at").alias("last"), F.max("gap").alias("gap"))
    silence = F.col("first") - F.lag("last").over(Window.partitionBy("puid").orderBy("hour"))
    return hours.withColumn("gap", F.greatest("gap", silence)).groupBy("puid").agg(
        F.sum("passages").alias("passages"), F.sum("unreadable").alias("unreadable"),
        (F.sum("unreadable") / F.sum("passages")).alias("unreadable_share"), F.sum("no_speed").alias("no_speed"),
        F.timestamp_micros(F.max("last")).alias("last_at"), (F.max("gap") / 1e6).alias("longest_gap_seconds"))


def checkpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which checkpoints need service."""
    return health(load(spark, data_dir, "passages"))


def fastest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quickest way, by observed travel times, from the busiest checkpoint to every other one.

    The busiest is the one where most trips begin, the first by code if several do."""
    work_dir(spark)
    links = trips(plate_passages(load(spark, data_dir, "passages"))).checkpoint()
    busiest = links.groupBy("src_puid").agg(F.sum("trips").alias("trips")).orderBy(F.desc("trips"), "src_puid").limit(1)
    edges = links.select(F.col("src_puid").alias("src"), F.col("dst_puid").alias("dst"), F.col("mean_seconds").alias("length"))
    paths = shortest_paths(edges, busiest.select(F.col("src_puid").alias("vertex")))
    return paths.select(F.col("vertex").alias("puid"), F.col("distance").alias("seconds"), F.col("previous").alias("previous_puid"))


# DuckDB statements of the exact results, used to test the jobs above.
CHECKPOINT_SLOWDOWNS_SQL = """
WITH seen AS (SELECT puid, date_trunc('hour', pass_time AT TIME ZONE 'UTC') AS h, speed_kmh AS v
              FROM (SELECT DISTINCT ON (clxxbh) * FROM passages)
              WHERE puid IS NOT NULL AND speed_kmh > 0 AND speed_kmh < 999.9),
hours AS (SELECT puid, h, count(*) AS n, avg(v) AS mean FROM seen GROUP BY ALL),
usual AS (SELECT hours.puid, hours.h, avg(v) AS usual FROM hours JOIN seen
          ON seen.puid = hours.puid AND hour(seen.h) = hour(hours.h) AND seen.h <> hours.h GROUP BY ALL)
SELECT puid, h AS hour_start, n AS passages, mean AS mean_speed, usual AS usual_speed, mean / usual AS ratio
FROM hours LEFT JOIN usual USING (puid, h)
"""
CHECKPOINT_HEALTH_SQL = r"""
WITH texts AS (SELECT puid, clxxbh, speed_kmh AS v, pass_time AT TIME ZONE 'UTC' AS t, upper(regexp_replace(
                 try(decode(hphm)), '^[\x00-\x20\x{3000}]+|[\x00-\x20\x{3000}]+$', '', 'g')) AS plate
               FROM (SELECT DISTINCT ON (clxxbh) * FROM passages) WHERE puid IS NOT NULL),
steps AS (SELECT *, epoch_us(t) - lag(epoch_us(t)) OVER (PARTITION BY puid ORDER BY t) AS gap FROM texts)
SELECT puid, count(*) AS passages, count(*) FILTER (plate IS NULL OR contains(
  '''-'',''?'',''无牌'',''00000000'',''XXXXXXX'',''11111111'',''0'',''车牌'',''未知'',''未识别'',''无车牌''', plate)) AS unreadable,
  unreadable / count(*) AS unreadable_share, count(*) FILTER (v IS NULL OR isnan(v) OR v <= 0 OR v >= 999.9) AS no_speed,
  max(t) AS last_at, max(gap) / 1e6 AS longest_gap_seconds
FROM steps GROUP BY puid
"""

"""Model inputs derived from the passage table.

Passages repeat as whole-row copies, so one row per record number (``clxxbh``) is the
unit of every model input. Test rows are those with ``clxxbh mod 5 = 0``.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import utc_hour
from tessera.session import work_dir
from tessera.sources.tables import load

PASSAGE_COLS = ["clxxbh", "pass_time", "lane_no", "speed_kmh", "plate_color"]


def distinct_passages(spark: SparkSession, data_dir: str, columns: list[str] = PASSAGE_COLS) -> DataFrame:
    """One row per record number, with only ``columns`` read."""
    cols = columns if "clxxbh" in columns else ["clxxbh"] + columns
    return load(spark, data_dir, "passages", cols).dropDuplicates(["clxxbh"])


def speed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled points for the heavy-vehicle and colour models.

    Records with lane, speed and colour, speed at most 200: ``x = (lane/6, speed/100,
    hour/24)`` as ``x`` (array), ``y`` = 1.0 for yellow plates, plus the raw columns.
    The points are stored once, as training passes over them many times.
    """
    work_dir(spark)
    p = distinct_passages(spark, data_dir)
    p = p.where(F.col("lane_no").isNotNull() & F.col("speed_kmh").isNotNull() & F.col("plate_color").isNotNull()
                & (F.col("speed_kmh") <= 200))
    hour = utc_hour("pass_time")
    points = p.select(
        "clxxbh", "lane_no", "speed_kmh", "plate_color", hour.alias("hour"),
        F.array(F.col("lane_no") / 6.0, F.col("speed_kmh") / 100.0, hour / 24.0).alias("x"),
        F.when(F.col("plate_color") == "yellow", 1.0).otherwise(0.0).alias("y"),
        (F.pmod(F.col("clxxbh"), F.lit(5)) == 0).alias("is_test"),
    )
    return points.checkpoint(eager=True)


def speed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression rows for passage speed: features ``(lane, hour, yellow)``, label speed."""
    pts = speed_points(spark, data_dir)
    return pts.select("clxxbh", "is_test", F.col("speed_kmh").alias("label"),
                      F.array(F.col("lane_no").cast("double"), F.col("hour").cast("double"), F.col("y")).alias("f"),
                      "lane_no", "hour", "y")


def colour_indexer(column: str = "plate_color", output: str = "label") -> StringIndexer:
    """Colours numbered by frequency, most frequent first, ties alphabetical."""
    return StringIndexer(inputCol=column, outputCol=output, stringOrderType="frequencyDesc")


def with_colour_label(points: DataFrame):
    """Points with ``label`` = colour index over these points; returns (frame, labels)."""
    model = colour_indexer().fit(points)
    return model.transform(points), list(model.labels)

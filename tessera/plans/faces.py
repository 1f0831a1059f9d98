"""Face-capture and face-record jobs over the capture and face topics.

Capture messages say which face ids (``vid``) a camera saw at a capture time; face
records carry a person's name, age, gender and address. Payloads are parsed against
declared schemas; payloads that are not whole JSON objects are skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.json import json_int, json_long, parse_object
from tessera.functions.time import epoch_day_label, epoch_hour_start
from tessera.session import run_dir
from tessera.sources.tables import load
from tessera.streaming.operators import tumbling_first
from tessera.streaming.runner import run_foreach_batch
from tessera.streaming.sinks import COMPACT_EVERY, VersionedTable
from tessera.streaming.sources import topic_stream
from tessera.streaming.windows import WindowCounts, start_window_counts

CAPTURE_SCHEMA = T.StructType([
    T.StructField("cameraId", T.StringType()),
    T.StructField("captureTime", T.StringType()),
    T.StructField("captureFaces", T.ArrayType(T.StructType([
        T.StructField("faceId", T.StringType()),
        T.StructField("vids", T.ArrayType(T.StringType())),
    ]))),
])

FACE_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("faceId", T.StringType()),
    T.StructField("addr", T.StructType([
        T.StructField("city", T.StringType()),
        T.StructField("district", T.StringType()),
    ])),
])


def sightings(messages: DataFrame) -> DataFrame:
    """One row per sighted vid: ``arrived_at, vid, camera_id, day``.

    A missing camera is ``""``; a missing capture time is 0; a capture time that is not
    an integer skips the message. Repeated vids in one list stay repeated.
    """
    j = parse_object("payload", CAPTURE_SCHEMA)
    parsed = messages.select("arrived_at", j.alias("j")).where(F.col("j").isNotNull())
    t_text = F.col("j.captureTime")
    seconds = F.when(t_text.isNull(), F.lit(0).cast("bigint")).otherwise(json_long(t_text))
    faces = parsed.select(
        "arrived_at",
        F.coalesce(F.col("j.cameraId"), F.lit("")).alias("camera_id"),
        seconds.alias("t"),
        F.col("j.captureFaces").alias("faces"),
    ).where(F.col("t").isNotNull())
    per_face = faces.select("arrived_at", "camera_id", "t", F.explode("faces").alias("face"))
    per_vid = per_face.select("arrived_at", "camera_id", "t", F.explode("face.vids").alias("vid"))
    return per_vid.where(F.col("vid").isNotNull()).select(
        "arrived_at", "vid", "camera_id", epoch_day_label(F.col("t")).alias("day"))


def face_records(messages: DataFrame) -> DataFrame:
    """Parsed face records: ``msg_id, arrived_at, name, age, gender, city``; age defaults to 0."""
    j = parse_object("payload", FACE_SCHEMA)
    parsed = messages.select("msg_id", "arrived_at", j.alias("j")).where(F.col("j").isNotNull())
    return parsed.select(
        "msg_id", "arrived_at",
        F.col("j.name").alias("name"),
        F.coalesce(json_int(F.col("j.age")), F.lit(0)).alias("age"),
        F.col("j.gender").alias("gender"),
        F.col("j.addr.city").alias("city"),
    )


def start_face_sightings(stream: DataFrame, sink_path: str, checkpoint: str, batch: str = "100 seconds",
                         trigger: str | None = None) -> WindowCounts:
    """Sightings per arrival batch (a window of arrival time), vid, camera and day; counts restart
    every batch."""
    return start_window_counts(sightings(stream), ["vid", "camera_id", "day"], batch, sink_path, checkpoint, trigger,
                               name="sightings")


def face_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 100-second arrival batch, sightings of each face id by each camera on each day."""
    run = run_dir(spark, "face_sightings")
    table = start_face_sightings(topic_stream(spark, data_dir, "capture_msgs"),
                                 os.path.join(run, "sightings"), os.path.join(run, "progress"))
    return table.counts(spark)


TOTALS_SCHEMA = T.StructType([
    T.StructField("vid", T.StringType()), T.StructField("camera_id", T.StringType()),
    T.StructField("day", T.StringType()), T.StructField("sightings", T.LongType()),
])


def start_face_sightings_totals(stream: DataFrame, table_path: str, checkpoint: str, trigger: str | None = None):
    """Cumulative sightings per (vid, camera, day), upserted as absolute totals each batch."""
    counts = sightings(stream).groupBy("vid", "camera_id", "day").agg(F.count(F.lit(1)).alias("sightings"))
    table = VersionedTable(table_path, TOTALS_SCHEMA, ["vid", "camera_id", "day"], compact_every=COMPACT_EVERY)
    run_foreach_batch(counts, table.write, checkpoint, "update", trigger)
    return table


def face_sightings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sightings per face id, camera and capture day over the whole capture stream."""
    run = run_dir(spark, "face_sightings_totals")
    table = start_face_sightings_totals(topic_stream(spark, data_dir, "capture_msgs"),
                                        os.path.join(run, "totals"), os.path.join(run, "progress"))
    return table.latest(spark)


RAW_FACE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType()),
])
ALERT_PART_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("first", T.StructType([
        T.StructField("arrived_at", T.TimestampType()), T.StructField("msg_id", T.LongType()),
        T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType()),
    ])),
])


class FaceAlertTables:
    """The raw face table and the alert table of one face-alert job."""

    def __init__(self, base: str):
        self.raw = VersionedTable(os.path.join(base, "faces"), RAW_FACE_SCHEMA, ["msg_id"])
        self.alert_parts = VersionedTable(os.path.join(base, "alerts"), ALERT_PART_SCHEMA, ["window_start"],
                                         compact_every=COMPACT_EVERY, merge=[F.min("first").alias("first")])

    def alerts(self, spark: SparkSession) -> DataFrame:
        """One alert per window: the earliest candidate by (arrival, msg_id) over all batches."""
        best = self.alert_parts.combine(spark, [F.min("first").alias("first")])
        return best.select("window_start", "first.msg_id", "first.name", "first.age")


def start_face_alerts(stream: DataFrame, base: str, checkpoint: str, min_age: int = 20,
                      window: str = "10 seconds", trigger: str | None = None) -> FaceAlertTables:
    """Store every parsed face and at most one alert per window for a face older than ``min_age``.

    Each micro-batch appends its parsed faces to the raw table and its earliest
    candidate per window to the alert table, both keyed by batch id, so a replayed
    batch replaces its own rows and nothing is lost or repeated.
    """
    tables = FaceAlertTables(base)
    faces = face_records(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        tables.raw.write(batch, batch_id)
        cands = batch.where(F.col("age") > min_age)
        parts = tumbling_first(cands, window, ["arrived_at", "msg_id"], ["name", "age"])
        tables.alert_parts.write(parts, batch_id)
        batch.unpersist()

    run_foreach_batch(faces, write_batch, checkpoint, "append", trigger)
    return tables


def face_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most one alert per 10-second arrival window for a face older than 20."""
    run = run_dir(spark, "face_alerts")
    tables = start_face_alerts(topic_stream(spark, data_dir, "face_msgs"), run, os.path.join(run, "progress"))
    return tables.alerts(spark)


def start_batch_message_counts(stream: DataFrame, sink_path: str, checkpoint: str, batch: str = "10 seconds",
                               trigger: str | None = None) -> WindowCounts:
    """Records per arrival batch, whatever their content."""
    return start_window_counts(stream, [], batch, sink_path, checkpoint, trigger, name="events")


def batch_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of face-topic records per 10-second arrival batch."""
    run = run_dir(spark, "batch_message_counts")
    table = start_batch_message_counts(topic_stream(spark, data_dir, "face_msgs"),
                                       os.path.join(run, "counts"), os.path.join(run, "progress"))
    return table.counts(spark)


TEEN_FACES_SQL_TEMPLATE = "SELECT msg_id, name, age FROM {view} WHERE age BETWEEN 13 AND 19"


def teen_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faces aged 13 to 19: parsed records are stored as Parquet, read back and queried with SQL."""
    path = os.path.join(run_dir(spark, "teen_faces"), "faces")
    face_records(load(spark, data_dir, "face_msgs")).select("msg_id", "name", "age").write.parquet(path)
    spark.read.parquet(path).createOrReplaceTempView("face_records")
    return spark.sql(TEEN_FACES_SQL_TEMPLATE.format(view="face_records"))


def face_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and city (a nested field) of every face record."""
    return face_records(load(spark, data_dir, "face_msgs")).select("msg_id", "name", "city")


# DuckDB statement of the exact per-batch record counts.
BATCH_MESSAGE_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch_us(arrived_at) / 10000000) * 10) AT TIME ZONE 'UTC' AS batch_start, count(*) AS events
FROM face_msgs GROUP BY 1
"""


def face_camera_busy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings and distinct face ids per camera per UTC hour of capture time.

    Parsing, defaults and skipping are those of the sighting jobs; a late capture counts
    in the hour it was captured, and a missing capture time (0) in the first hour of
    1970. Distinct ids are counted after a map-side de-duplication, so a busy camera is
    not gathered in one task.
    """
    j = parse_object("payload", CAPTURE_SCHEMA)
    parsed = load(spark, data_dir, "capture_msgs", ["payload"]).select(j.alias("j")).where(F.col("j").isNotNull())
    t_text = F.col("j.captureTime")
    seconds = F.when(t_text.isNull(), F.lit(0).cast("bigint")).otherwise(json_long(t_text))
    caps = parsed.select(F.coalesce(F.col("j.cameraId"), F.lit("")).alias("camera_id"), seconds.alias("t"),
                         F.col("j.captureFaces").alias("faces")).where(F.col("t").isNotNull())
    vids = caps.select("camera_id", "t", F.explode("faces").alias("f")).select(
        "camera_id", "t", F.explode("f.vids").alias("vid")).where(F.col("vid").isNotNull())
    hourly = vids.select("camera_id", epoch_hour_start(F.col("t")).alias("hour_start"), "vid")
    per_vid = hourly.groupBy("camera_id", "hour_start", "vid").agg(F.count(F.lit(1)).alias("n"))
    return per_vid.groupBy("camera_id", "hour_start").agg(F.sum("n").alias("sightings"),
                                                          F.count(F.lit(1)).alias("faces"))

"""Streaming sources for message topics.

A topic is read from Kafka in production (``kafka_stream``). Recorded topics, kept as
Parquet tables of ``(msg_id, kafka_partition, arrived_at, payload)``, are replayed
through the file source (``topic_stream``); new files in the folder become new
micro-batches, and the checkpoint records which files were consumed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import table_path

TOPIC_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path``: a folder, or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path.replace("file:", "")):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def topic_stream(spark: SparkSession, data_dir: str, topic: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a recorded topic table as a stream, with its declared schema."""
    return file_stream(spark, table_path(data_dir, topic), TOPIC_SCHEMA, max_files_per_trigger)


def kafka_stream(spark: SparkSession, brokers: str, topics: str, starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Messages of several Kafka topics in the topic-table layout.

    ``maxOffsetsPerTrigger`` caps one micro-batch's records across all partitions.
    Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        F.col("partition").alias("kafka_partition"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


def lines_stream(spark: SparkSession, path: str, fmt: str = "text", options: dict | None = None) -> DataFrame:
    """A stream of text lines, one ``value`` row per line (files, or a socket in demos)."""
    reader = spark.readStream.format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path) if fmt != "socket" else reader.load()

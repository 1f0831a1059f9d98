"""Batch and streaming sinks.

Streaming sinks here are built on ``foreachBatch`` and the versioned tables of
``tessera.streaming.sinks``: a rerun of batch N replaces batch N's output, so they are
exactly-once across failures and restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.streaming.runner import run_foreach_batch
from tessera.streaming.sinks import VersionedTable, path_exists


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write a table that reads back with its schema."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def format_list_line(id_col: str, values_col: str, sep: str = ", ") -> F.Column:
    """``id,[v1, v2, ...]`` text for an id and an array column."""
    return F.concat(F.col(id_col).cast("string"), F.lit(",["),
                    F.array_join(F.col(values_col).cast("array<string>"), sep), F.lit("]"))


def write_text(df: DataFrame, path: str, line) -> None:
    """Write one formatted text line per row; ``line`` is a string column expression."""
    df.select(line.alias("value")).write.text(path)


def write_sequence_batches(batch: DataFrame, batch_id: int, prefix: str, suffix: str = "",
                           key: str = "key", value: str = "value") -> None:
    """Write one batch's (key, value) text pairs as a Hadoop SequenceFile folder named
    ``prefix-<batch_id>suffix``; meant to be called from ``foreachBatch``. The folder gets its
    name only once it is complete, so a repeated batch finds it and is not stored twice."""
    spark, target = batch.sparkSession, f"{prefix}-{batch_id}{suffix}"
    if path_exists(spark, target):
        return
    attempt = f"{target}.{uuid.uuid4().hex[:12]}"
    pairs = batch.select(F.col(key).cast("string"), F.col(value).cast("string")).rdd.map(lambda r: (r[0], r[1]))
    # with the classes named, a batch without rows can be written too
    pairs.saveAsHadoopFile(attempt, "org.apache.hadoop.mapred.SequenceFileOutputFormat",
                           keyClass="org.apache.hadoop.io.Text", valueClass="org.apache.hadoop.io.Text")
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    store = new_path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.rename(new_path(attempt), new_path(target)):
        raise OSError(f"could not rename {attempt} to {target}")


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append") -> None:
    """Append rows to a relational table, one connection per partition."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def upsert_counters(stream: DataFrame, keys: list[str], path: str, checkpoint: str,
                    trigger: str | None = None) -> VersionedTable:
    """Running row counts per key, stored as absolute totals after every batch (so a
    replayed batch cannot add its increments twice)."""
    counts = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))
    schema = T.StructType([counts.schema[k] for k in keys] + [T.StructField("cnt", T.LongType())])
    table = VersionedTable(path, schema, keys)
    run_foreach_batch(counts, table.write, checkpoint, "update", trigger)
    return table


def upsert_latest(stream: DataFrame, keys: list[str], order: list[str], values: list[str], path: str,
                  checkpoint: str, trigger: str | None = None) -> DataFrame:
    """Keep, per key, the values of the row greatest in ``order``; each batch stores its
    own winners and the reader takes the greatest over all batches."""
    fields = order + [c for c in values if c not in order]
    packed = F.struct(*[F.col(c) for c in fields]).alias("latest")
    schema = T.StructType([stream.schema[k] for k in keys]
                          + [T.StructField("latest", T.StructType([stream.schema[c] for c in fields]))])
    table = VersionedTable(path, schema, keys)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.groupBy(*keys).agg(F.max(packed).alias("latest")), batch_id)

    run_foreach_batch(stream, write_batch, checkpoint, "append", trigger)
    best = table.combine(stream.sparkSession, [F.max("latest").alias("latest")])
    return best.select(*keys, *[F.col("latest")[c].alias(c) for c in values])


def append_batch_log(stream: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> VersionedTable:
    """Append every batch's rows, with their batch id, to a log that a restart neither
    loses nor repeats."""
    table = VersionedTable(path, stream.schema)
    run_foreach_batch(stream, table.write, checkpoint, "append", trigger)
    return table


def preview(stream: DataFrame, n: int = 10, name: str = "preview", trigger: str = "2 seconds"):
    """Show the first ``n`` rows of each batch on the console (for inspection only)."""
    return (stream.writeStream.format("console").option("numRows", n).option("truncate", "false")
            .queryName(name).trigger(processingTime=trigger).start())



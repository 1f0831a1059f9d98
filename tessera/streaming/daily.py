"""A table of stream results that is stored, read and compacted by day.

A micro-batch replaces only its own folders, ``epoch_day=D/whole=false/batch_id=N``, so it may
run again. Whoever names the days reads no others, and neither the number of days nor
that of micro-batches makes this dearer: once a day has ``COMPACT_EVERY`` batches, their
result is kept in ``epoch_day=D/whole=true``, and reads of that day start from there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.streaming.sinks import COMPACT_EVERY, batch_ids, path_exists


def epoch_day(start: str) -> Column:
    """Days since 1970 of a timestamp column, in UTC."""
    return F.floor(F.unix_seconds(start) / 86400).cast("int")


class DailyTable:
    """Rows with ``keys``, one of which is the timestamp ``start`` that tells their day.

    Rows of several batches with equal keys are merged with the aggregates ``merge``; without
    them, the row of the latest batch counts."""

    def __init__(self, path: str, schema: T.StructType, keys: list[str], start: str, merge: list[Column] | None = None,
                 compact_every: int = COMPACT_EVERY):
        self.path, self.schema, self.keys, self.start = path, schema, keys, start
        self.merge, self.compact_every = merge, compact_every

    def write(self, df: DataFrame, batch_id: int, days: set[int]) -> None:
        """Store the rows of one batch, all of which are of ``days``."""
        spark = df.sparkSession
        self._store(df, batch_id, whole=False)
        full = [d for d in days if len(self._batches(spark, d, batch_id + 1, batch_id)[1]) >= self.compact_every]
        if full:  # built on earlier results only, never on those that a repeated batch replaces
            self._store(self.read(spark, full, batch_id + 1, batch_id), batch_id, whole=True)

    def _store(self, df: DataFrame, batch_id: int, whole: bool) -> None:
        rows = df.select(*self.schema.names, epoch_day(self.start).alias("epoch_day"), F.lit(whole).alias("whole"),
                         F.lit(batch_id).cast("long").alias("batch_id"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "epoch_day", "whole", "batch_id").parquet(self.path)

    def _batches(self, spark: SparkSession, day: int, before: int | None, whole_before: int | None) -> tuple[list[int], list[int]]:
        """The batch up to which a day's rows are merged already (or none), and the later ones."""
        def stored(whole: str, limit: int | None) -> list[int]:
            folder = f"{self.path}/epoch_day={day}/whole={whole}"
            found = batch_ids(spark, folder) if path_exists(spark, folder) else []
            return sorted(b for b in found if limit is None or b < limit)

        merged = stored("true", before if whole_before is None else whole_before)[-1:]
        return merged, [b for b in stored("false", before) if not merged or b > merged[0]]

    def _days(self, spark: SparkSession) -> list[int]:
        return batch_ids(spark, self.path, "epoch_day") if path_exists(spark, self.path) else []

    def read(self, spark: SparkSession, days: list[int] | set[int] | None = None, before: int | None = None,
             whole_before: int | None = None) -> DataFrame:
        """The merged rows of ``days`` (all if None), as they were before batch ``before``."""
        folders = []
        for day in self._days(spark) if days is None else days:
            merged, later = self._batches(spark, day, before, whole_before)
            folders += [f"{self.path}/epoch_day={day}/whole=true/batch_id={b}" for b in merged]
            folders += [f"{self.path}/epoch_day={day}/whole=false/batch_id={b}" for b in later]
        full = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        rows = spark.read.schema(full).option("basePath", self.path).parquet(*folders) if folders else spark.createDataFrame([], full)
        if self.merge is not None:
            return rows.groupBy(*self.keys).agg(*self.merge)
        values = [c for c in self.schema.names if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        return newest.select(*self.keys, *[F.col("_v")[c].alias(c) for c in values])

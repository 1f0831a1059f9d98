"""Counts per time window of a stream, exact however late a record comes.

Each micro-batch only stores its own counts, so the stream keeps no state and drops nothing;
reads add the parts up. A window closes when a record of a later window has come. Its
counts are then written out once, and again only if a late record changes them. Counts are
kept by day, so a micro-batch costs the same however long the stream has run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.streaming.daily import DailyTable, epoch_day
from tessera.streaming.runner import run_foreach_batch
from tessera.streaming.sinks import COMPACT_EVERY, VersionedTable


class WindowCounts:
    """Stored counts per window start and key."""

    def __init__(self, path: str, keys: list[str], start: str = "batch_start", name: str = "cnt"):
        self.start, self.keys, self.name = start, [start, *keys], name
        schema = T.StructType([T.StructField(start, T.TimestampType()), *[T.StructField(k, T.StringType()) for k in keys],
                               T.StructField(name, T.LongType())])
        self.parts = DailyTable(f"{path}/parts", schema, self.keys, start, [F.sum(name).alias(name)])
        self.emitted = DailyTable(f"{path}/closed", schema, self.keys, start)
        self.newest = VersionedTable(f"{path}/newest", T.StructType([schema[start]]), [], COMPACT_EVERY,
                                     [F.max(start).alias(start)])

    def counts(self, spark: SparkSession) -> DataFrame:
        """Counts of all records so far, those of open windows included."""
        return self.parts.read(spark)

    def closed(self, spark: SparkSession) -> DataFrame:
        """Counts of the windows that have closed."""
        return self.emitted.read(spark)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store the counts of one micro-batch (a row for each record), and emit the windows that
        it closes or that it changes after they closed. Only the days of these are read."""
        spark = batch.sparkSession
        own = batch.groupBy(*self.keys).agg(F.count(F.lit(1)).alias(self.name)).persist()
        # the newest window so far may close now; all others that can are in this batch
        before = self.newest.combine(spark, self.newest.merge, before=batch_id).where(F.col(self.start).isNotNull())
        touched = own.select(self.start).union(before).distinct().persist()
        days = {r["day"] for r in touched.select(epoch_day(self.start).alias("day")).distinct().collect()}
        if days:
            self.parts.write(own, batch_id, days)
            now = touched.agg(F.max(self.start).alias(self.start))
            self.newest.write(now, batch_id)
            closed = touched.join(F.broadcast(now.toDF("_now")), F.col(self.start) < F.col("_now")).select(self.start)
            self.emitted.write(self.parts.read(spark, days, batch_id + 1).join(closed, self.start, "left_semi"), batch_id, days)
        touched.unpersist()
        own.unpersist()


def start_window_counts(records: DataFrame, keys: list[str], size: str, path: str, checkpoint: str,
                        trigger: str | None = None, ts: str = "arrived_at", start: str = "batch_start",
                        name: str = "cnt") -> WindowCounts:
    """Count the records of a stream per tumbling window of ``ts`` and key."""
    table = WindowCounts(path, keys, start, name)
    run_foreach_batch(records.select(F.window(ts, size).start.alias(start), *keys), table.write, checkpoint, "append", trigger)
    return table


def sliding(counts: DataFrame, size: str, slide: str, start: str, name: str = "cnt") -> DataFrame:
    """Counts per sliding window from counts per ``slide``."""
    others = [c for c in counts.columns if c not in (start, name)]
    return counts.groupBy(F.window(start, size, slide).start.alias(start), *others).agg(F.sum(name).alias(name))

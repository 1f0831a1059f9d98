"""Exactly-once sinks for ``foreachBatch``.

``foreachBatch`` is at-least-once: after a failure a batch may run again with the same
``batch_id``. Every sink here writes batch N into its own folder ``batch_id=N`` and
replaces that folder on a rerun, so a replayed batch overwrites itself instead of
adding rows twice. Readers resolve the versions:

* ``VersionedTable.latest`` keeps, per key, the row of the highest batch (upserts of
  absolute values, such as running totals or the latest list per account);
* ``VersionedTable.combine`` merges per-batch partial results with an associative
  aggregate (sums of partial counts, minimum of partial candidates);
* ``VersionedTable.history`` returns every row with its ``batch_id`` (append logs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Batches between snapshots of the keyed tables the stream jobs keep.
COMPACT_EVERY = 50


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop filesystem of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class VersionedTable:
    """A table written one folder per batch id, resolved on read.

    With ``compact_every = N`` the resolved state is also written as a snapshot after
    every N-th batch (``<path>_snapshots/batch_id=B``), and reads start from the newest
    snapshot plus the later batches only, so the cost of a read does not grow with the
    length of the stream. Snapshots are written idempotently too. ``merge`` names the
    associative aggregates of a table read with ``combine``; a table read with
    ``latest`` needs none.
    """

    def __init__(self, path: str, schema: T.StructType, keys: list[str] | None = None,
                 compact_every: int | None = None, merge: list[Column] | None = None):
        self.path = path
        self.schema = schema
        self.keys = keys or []
        self.compact_every = compact_every
        self.merge = merge
        self.snapshot_path = path.rstrip("/") + "_snapshots"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch's rows, replacing any earlier attempt of the same batch."""
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.path}/batch_id={batch_id}")
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            spark = df.sparkSession
            # built on an earlier snapshot, never on the one that a repeated batch replaces
            state = self.combine(spark, self.merge, batch_id + 1, batch_id) if self.merge is not None \
                else self.latest(spark, batch_id + 1, batch_id)
            state.write.mode("overwrite").parquet(f"{self.snapshot_path}/batch_id={batch_id}")

    def _full_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField("batch_id", T.LongType())])

    def _snapshot(self, spark: SparkSession, before: int | None):
        """The newest snapshot id below ``before`` and its rows, or (None, None)."""
        if not self.compact_every or not path_exists(spark, self.snapshot_path):
            return None, None
        ids = [b for b in batch_ids(spark, self.snapshot_path) if before is None or b < before]
        if not ids:
            return None, None
        b = max(ids)
        rows = spark.read.schema(self.schema).parquet(f"{self.snapshot_path}/batch_id={b}")
        return b, rows.withColumn("batch_id", F.lit(b).cast("long"))

    def history(self, spark: SparkSession, before: int | None = None, after: int | None = None) -> DataFrame:
        """Rows of the batches with ``after < batch_id < before``, with their batch id."""
        ids = [b for b in (batch_ids(spark, self.path) if path_exists(spark, self.path) else [])
               if (before is None or b < before) and (after is None or b > after)]
        if not ids:
            return spark.createDataFrame([], self._full_schema())
        return spark.read.schema(self._full_schema()).option("basePath", self.path).parquet(
            *[f"{self.path}/batch_id={b}" for b in sorted(ids)])

    def _from_snapshot(self, spark: SparkSession, before: int | None, snapshot_before: int | None) -> DataFrame:
        snap_id, snap = self._snapshot(spark, before if snapshot_before is None else snapshot_before)
        hist = self.history(spark, before, after=snap_id)
        return hist if snap is None else snap.unionByName(hist)

    def latest(self, spark: SparkSession, before: int | None = None, snapshot_before: int | None = None) -> DataFrame:
        """Per key, the row written by the highest batch."""
        rows = self._from_snapshot(spark, before, snapshot_before)
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        out = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return out.select(*self.keys, *[F.col("_v")[c].alias(c) for c in values])

    def combine(self, spark: SparkSession, aggs: list[Column], before: int | None = None,
                snapshot_before: int | None = None) -> DataFrame:
        """Merge per-batch partial rows per key with associative aggregates."""
        return self._from_snapshot(spark, before, snapshot_before).groupBy(*self.keys).agg(*aggs)


def batch_ids(spark: SparkSession, path: str, name: str = "batch_id") -> list[int]:
    """The numbers N of the ``name=N`` folders under ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return [int(f.split("=", 1)[1]) for f in folders if f.startswith(f"{name}=")]

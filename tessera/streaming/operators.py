"""Operators on single micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tumbling_first(batch: DataFrame, size: str, order: list[str], values: list[str], ts: str = "arrived_at",
                   start: str = "window_start", name: str = "first") -> DataFrame:
    """Within one micro-batch, the row smallest in ``order`` per tumbling window, packed
    as a struct. Minimum is associative, so per-batch results merge by ``min``."""
    packed = F.struct(*[F.col(c) for c in order + [v for v in values if v not in order]])
    return batch.groupBy(F.window(ts, size).start.alias(start)).agg(F.min(packed).alias(name))


def batch_sql(batch: DataFrame, batch_id: int, view: str, sql: str) -> DataFrame:
    """Run a SQL statement (with ``{view}`` in it) over one micro-batch registered as a view."""
    name = f"{view}_{batch_id}"
    batch.createOrReplaceTempView(name)
    return batch.sparkSession.sql(sql.format(view=name))

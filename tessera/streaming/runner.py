"""Starting stream jobs.

``trigger=None`` processes everything available and stops (``availableNow``), which is
how recorded topics are replayed and how a stopped job catches up; a string such as
``"2 seconds"`` runs continuously on that processing-time interval. Progress lives in
``checkpoint``, so a restarted job resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_foreach_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                      output_mode: str = "update", trigger: str | None = None,
                      name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    query = writer.start()
    if trigger is None:
        query.awaitTermination()
    return query

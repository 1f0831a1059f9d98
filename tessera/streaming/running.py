"""Running totals per word, kept as the state of a stream.

Tokens are first packed into one row for each word of an input batch, so that the state of a
frequent word is updated once for thousands of tokens, and its task holds one such row at a
time. A micro-batch's size (``max_files_per_trigger``, ``maxOffsetsPerTrigger``) bounds its work."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

PACKED = "word string, arrived array<long>, msg_ids array<long>, places array<int>"


def pack_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each word of a batch of (word, arrived, msg_id, pos), its tokens in order."""
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch]).sort_by([(c, "ascending") for c in batch.schema.names]).combine_chunks()
            word, *values = [c.chunk(0) for c in rows.columns]
            starts = np.flatnonzero(np.append(True, pc.not_equal(word[1:], word[:-1]).to_numpy(zero_copy_only=False)))
            edges = pa.array(np.append(starts, len(word)), pa.int32())
            yield pa.RecordBatch.from_arrays([word.take(pa.array(starts)), *[pa.ListArray.from_arrays(edges, v) for v in values]],
                                             names=["word", "arrived", "msg_ids", "places"])


def count_as_they_arrive(tokens: DataFrame, seeds: dict[str, int]) -> DataFrame:
    """Add ``total`` to a stream of tokens (msg_id, arrived_at, pos, word): how often the word has
    occurred so far, this token and the word's seed included.

    Tokens of a micro-batch that were read together count in order of arrival."""
    def update(key: tuple, packed: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        total = state.get[0] if state.exists else seeds.get(key[0], 0)
        for rows in packed:
            after = total + rows["places"].map(len).cumsum()
            yield rows.assign(before=after.shift(fill_value=total))
            total = int(after.iloc[-1])
        state.update((total,))

    rows = tokens.select("word", F.unix_micros("arrived_at").alias("arrived"), "msg_id", "pos").mapInArrow(pack_tokens, PACKED)
    counted = rows.groupBy("word").applyInPandasWithState(update, f"{PACKED}, before long", "total long", "append",
                                                          GroupStateTimeout.NoTimeout)
    return counted.select("word", "before", F.posexplode(F.arrays_zip("arrived", "msg_ids", "places")).alias("i", "token")).select(
        F.col("token.msg_ids").alias("msg_id"), F.timestamp_micros("token.arrived").alias("arrived_at"),
        F.col("token.places").alias("pos"), "word", (F.col("before") + F.col("i") + 1).alias("total"))

"""Word counts over the text topic, in batch and as streams.

Tokens are a payload split at each single space with trailing empty pieces dropped,
so ``"a  b"`` gives ``a, "", b`` and the empty token is a word. The stream jobs differ
in what "count" means: per arrival batch, per sliding window, running per token, or
per second appended to a recoverable log.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import is_ascii_digits, is_blank, java_split
from tessera.operators.relational import count_by_key, ordered_index
from tessera.session import run_dir
from tessera.sources.tables import load
from tessera.streaming.operators import batch_sql
from tessera.streaming.running import count_as_they_arrive
from tessera.streaming.runner import run_foreach_batch
from tessera.streaming.sinks import COMPACT_EVERY, VersionedTable
from tessera.streaming.sources import topic_stream
from tessera.streaming.windows import WindowCounts, sliding, start_window_counts


def space_tokens(messages: DataFrame, keep: tuple = ()) -> DataFrame:
    """One row per token: the kept columns, ``pos`` (0-based) and ``word``."""
    return messages.select(*keep, F.posexplode(java_split("payload", " ")).alias("pos", "word"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word, case-sensitive; the empty token counts as a word."""
    words = space_tokens(load(spark, data_dir, "text_msgs", ["payload"]))
    return count_by_key(words, ["word"])


def word_count_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts without blank or all-digit tokens, numbered in descending word order."""
    words = space_tokens(load(spark, data_dir, "text_msgs", ["payload"]))
    kept = words.where(~is_blank("word") & ~is_ascii_digits("word"))
    counts = count_by_key(kept, ["word"])
    indexed = ordered_index(counts, [F.col("word").desc()], name="_i")
    return indexed.select((F.col("_i") + 1).cast("int").alias("pos"), "word", "cnt")


WINDOW_COUNTS = T.StructType([T.StructField("batch_start", T.TimestampType()), T.StructField("word", T.StringType()),
                              T.StructField("cnt", T.LongType())])


def start_batch_word_counts(stream: DataFrame, sink_path: str, checkpoint: str, batch: str = "2 seconds",
                            trigger: str | None = None) -> WindowCounts:
    """Word counts that restart every arrival batch (a tumbling window of arrival time)."""
    return start_window_counts(space_tokens(stream, ("arrived_at",)), ["word"], batch, sink_path, checkpoint, trigger)


def batch_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per 2-second arrival batch of the text topic."""
    run = run_dir(spark, "batch_word_counts")
    table = start_batch_word_counts(topic_stream(spark, data_dir, "text_msgs"),
                                    os.path.join(run, "counts"), os.path.join(run, "progress"))
    return table.counts(spark)


BATCH_WORDS_SQL = "SELECT batch_start, word, count(*) AS total FROM {view} GROUP BY batch_start, word"
SQL_TOTALS = T.StructType([T.StructField("batch_start", T.TimestampType()), T.StructField("word", T.StringType()),
                           T.StructField("total", T.LongType())])


def start_batch_sql_word_counts(stream: DataFrame, sink_path: str, checkpoint: str, batch: str = "1 second",
                                trigger: str | None = None) -> VersionedTable:
    """Per arrival batch, word totals from a SQL statement over the batch's words.

    Each micro-batch registers its words as a view and aggregates them with SQL; the
    partial totals are summed per (batch, word) when read, so a batch spread over two
    micro-batches is counted whole.
    """
    words = space_tokens(stream, ("arrived_at",)).select(
        F.window("arrived_at", batch).start.alias("batch_start"), "word")
    table = VersionedTable(sink_path, SQL_TOTALS, ["batch_start", "word"], compact_every=COMPACT_EVERY,
                           merge=[F.sum("total").alias("total")])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(batch_sql(batch_df, batch_id, "words_batch", BATCH_WORDS_SQL), batch_id)
        batch_df.sparkSession.catalog.dropTempView(f"words_batch_{batch_id}")

    run_foreach_batch(words, write_batch, checkpoint, "append", trigger)
    return table


def batch_sql_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals per 1-second arrival batch, computed by SQL on each batch."""
    run = run_dir(spark, "batch_sql_word_counts")
    table = start_batch_sql_word_counts(topic_stream(spark, data_dir, "text_msgs"),
                                        os.path.join(run, "totals"), os.path.join(run, "progress"))
    return table.combine(spark, [F.sum("total").alias("total")])


def start_sliding_word_counts(stream: DataFrame, sink_path: str, checkpoint: str, slide: str = "2 seconds",
                              trigger: str | None = None) -> WindowCounts:
    """Lower-cased word counts per ``slide`` of arrival time, which readers add up to sliding windows."""
    words = space_tokens(stream, ("arrived_at",)).select("arrived_at", F.lower("word").alias("word"))
    return start_window_counts(words, ["word"], slide, sink_path, checkpoint, trigger, start="window_start")


def sliding_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word counts over 6-second windows sliding every 2 seconds."""
    run = run_dir(spark, "sliding_word_counts")
    table = start_sliding_word_counts(topic_stream(spark, data_dir, "text_msgs"),
                                      os.path.join(run, "counts"), os.path.join(run, "progress"))
    return sliding(table.counts(spark), "6 seconds", "2 seconds", "window_start")


TOKENS = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("arrived_at", T.TimestampType()),
                       T.StructField("pos", T.IntegerType()), T.StructField("word", T.StringType()),
                       T.StructField("total", T.LongType())])
HOURLY_WORDS = T.StructType([T.StructField("hour", T.TimestampType()), T.StructField("word", T.StringType()),
                             T.StructField("n", T.LongType())])


class RunningCounts:
    """Tokens with the total of their word. ``totals`` has them as they were emitted, ``history`` as they
    are in order of arrival time, whichever micro-batch brought them."""

    def __init__(self, base: str, seeds: dict[str, int]):
        self.seeds = seeds
        self.tokens = VersionedTable(os.path.join(base, "tokens"), TOKENS)
        self.hours = VersionedTable(os.path.join(base, "hours"), HOURLY_WORDS, ["hour", "word"],
                                    compact_every=COMPACT_EVERY, merge=[F.sum("n").alias("n")])

    def write(self, tokens: DataFrame, batch_id: int) -> None:
        """Store a micro-batch's tokens, and how many of each word arrived in each hour."""
        self.tokens.write(tokens, batch_id)
        stored = self.tokens.history(tokens.sparkSession, before=batch_id + 1, after=batch_id - 1)
        self.hours.write(stored.groupBy(F.date_trunc("hour", "arrived_at").alias("hour"), "word")
                         .agg(F.count(F.lit(1)).alias("n")), batch_id)

    def totals(self, spark: SparkSession) -> DataFrame:
        """msg_id, pos, word, total and batch_id of every token, as its micro-batch emitted them. A token
        that came late has the total of that moment, and changes none of those before it."""
        return self.tokens.history(spark).drop("arrived_at")

    def history(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        """msg_id, pos, word, running_count and batch_id of every token, or of those that arrived from
        the full hour ``since`` on. Earlier ones are then counted by their hours and not read."""
        tokens = self.tokens.history(spark)
        base = spark.createDataFrame(list(self.seeds.items()), "word string, base bigint")
        if since is not None:
            start = F.date_trunc("hour", F.lit(since))
            tokens = tokens.where(F.col("arrived_at") >= start)
            earlier = self.hours.combine(spark, self.hours.merge).where(F.col("hour").isNull() | (F.col("hour") < start))
            base = base.unionByName(earlier.select("word", F.col("n").alias("base"))).groupBy("word").agg(
                F.sum("base").alias("base"))
        numbered = ordered_index(tokens, [F.col("arrived_at"), F.col("msg_id"), F.col("pos")], by=["word"], name="_k")
        return numbered.join(base, "word", "left").select(
            "msg_id", "pos", "word", (F.coalesce("base", F.lit(0)) + F.col("_k") + 1).alias("running_count"), "batch_id")


class RunningCountTables:
    def __init__(self, base: str, seeds: dict[str, int]):
        self.output = RunningCounts(base, seeds)


def start_running_word_counts(stream: DataFrame, base: str, checkpoint: str, seeds: dict[str, int] | None = None,
                              trigger: str | None = None) -> RunningCountTables:
    """Running count per word, one output row per token, seeded with initial counts.

    The stream keeps the total of every word as state, so each micro-batch emits the new total of
    each of its tokens. It also stores the tokens and their counts per hour, from which readers
    get the counts in (arrived_at, msg_id, pos) order even if a token came late. A replayed
    batch starts from the same state and rewrites the same rows, so counts stay exact across
    restarts.
    """
    tables = RunningCountTables(base, seeds if seeds is not None else {"hello": 1, "world": 1})
    tokens = count_as_they_arrive(space_tokens(stream, ("msg_id", "arrived_at")), tables.output.seeds)
    run_foreach_batch(tokens, tables.output.write, checkpoint, "append", trigger)
    return tables


def running_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded running count per word, for every incoming token."""
    run = run_dir(spark, "running_word_counts")
    tables = start_running_word_counts(topic_stream(spark, data_dir, "text_msgs"), run,
                                       os.path.join(run, "progress"))
    return tables.output.history(spark).drop("batch_id")


def start_recoverable_word_counts(stream: DataFrame, log_path: str, checkpoint: str, batch: str = "1 second",
                                  trigger: str | None = None) -> VersionedTable:
    """Per-second word counts appended to an output log with their batch time.

    Progress is stored in ``checkpoint``; each micro-batch's rows go to the log under
    its batch id, replacing a failed attempt, so a restart neither loses nor repeats a
    batch. Readers sum the log per (batch time, word).
    """
    words = space_tokens(stream, ("arrived_at",)).select(F.window("arrived_at", batch).start.alias("batch_start"), "word")
    log = VersionedTable(log_path, WINDOW_COUNTS, ["batch_start", "word"], compact_every=COMPACT_EVERY,
                         merge=[F.sum("cnt").alias("cnt")])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.write(batch_df.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("cnt")), batch_id)

    run_foreach_batch(words, write_batch, checkpoint, "append", trigger)
    return log


def recoverable_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second word counts from the recoverable output log."""
    run = run_dir(spark, "recoverable_word_counts")
    log = start_recoverable_word_counts(topic_stream(spark, data_dir, "text_msgs"),
                                        os.path.join(run, "log"), os.path.join(run, "progress"))
    return log.combine(spark, [F.sum("cnt").alias("cnt")])


PREVIEW = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("arrived_at", T.TimestampType()),
                        T.StructField("payload", T.StringType())])


def start_stream_preview(stream: DataFrame, log_path: str, checkpoint: str, n: int = 10,
                         trigger: str | None = None, show: bool = True) -> VersionedTable:
    """Print the first ``n`` rows of each micro-batch and keep them in a preview log."""
    log = VersionedTable(log_path, PREVIEW)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.write(batch_df.limit(n), batch_id)
        if show:
            log.history(batch_df.sparkSession, before=batch_id + 1, after=batch_id - 1).drop("batch_id").show(n, truncate=80)

    run_foreach_batch(stream.select("msg_id", "arrived_at", "payload"), write_batch, checkpoint, "append", trigger)
    return log


def stream_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten rows of each micro-batch of the text topic, with the batch id."""
    run = run_dir(spark, "stream_preview")
    log = start_stream_preview(topic_stream(spark, data_dir, "text_msgs"), os.path.join(run, "preview"),
                               os.path.join(run, "progress"))
    return log.history(spark)


# DuckDB statements of the exact results, used to test the jobs above.
_SPACE_TOKENS = ("CASE WHEN payload = '' THEN [''] WHEN rtrim(payload, ' ') = '' THEN []::VARCHAR[] "
                 "ELSE string_split(rtrim(payload, ' '), ' ') END")

WORD_COUNT_SQL = f"""
WITH t AS (SELECT {_SPACE_TOKENS} AS toks FROM text_msgs WHERE payload IS NOT NULL)
SELECT word, count(*) AS cnt FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
"""

WORD_COUNT_FILTERED_SQL = f"""
WITH t AS (SELECT {_SPACE_TOKENS} AS toks FROM text_msgs WHERE payload IS NOT NULL),
c AS (SELECT word, count(*) AS cnt FROM (SELECT unnest(toks) AS word FROM t)
      WHERE regexp_matches(word, '[^\\x00-\\x20]') AND NOT regexp_matches(word, '^[0-9]+$') GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY word DESC) AS INTEGER) AS pos, word, cnt FROM c
"""


def _window_counts_sql(seconds: int, start: str, count: str) -> str:
    return f"""
WITH t AS (SELECT arrived_at, {_SPACE_TOKENS} AS toks FROM text_msgs WHERE payload IS NOT NULL)
SELECT to_timestamp(floor(epoch_us(arrived_at) / {seconds * 1_000_000}) * {seconds}) AT TIME ZONE 'UTC' AS {start},
       word, count(*) AS {count}
FROM (SELECT arrived_at, unnest(toks) AS word FROM t) GROUP BY ALL
"""


BATCH_WORD_COUNTS_SQL = _window_counts_sql(2, "batch_start", "cnt")
BATCH_SQL_WORD_COUNTS_SQL = _window_counts_sql(1, "batch_start", "total")
RECOVERABLE_WORD_COUNTS_SQL = _window_counts_sql(1, "batch_start", "cnt")

RUNNING_WORD_COUNTS_SQL = f"""
WITH t AS (SELECT msg_id, arrived_at, {_SPACE_TOKENS} AS toks FROM text_msgs WHERE payload IS NOT NULL),
tok AS (SELECT msg_id, arrived_at, unnest(toks) AS word, unnest(range(len(toks))) AS pos FROM t),
seeds AS (SELECT * FROM (VALUES ('hello', 1), ('world', 1)) s(word, seed))
SELECT msg_id, CAST(pos AS INTEGER) AS pos, word,
       coalesce(seed, 0) + row_number() OVER (PARTITION BY word ORDER BY arrived_at, msg_id, pos) AS running_count
FROM tok LEFT JOIN seeds USING (word)
"""

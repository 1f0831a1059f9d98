"""Stream jobs stopped after part of a topic and resumed from their checkpoint must
give the same result as one run over the whole topic: nothing lost, nothing twice."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.plans import faces, text
from tessera.streaming.sources import TOPIC_SCHEMA, file_stream
from tests import plain_python as ref
from tests.compare import assert_same_rows


def _two_part_topic(data_dir, topic):
    """The topic split in two files in arrival order, in a new folder."""
    table = pq.read_table(f"{data_dir}/{topic}.parquet").sort_by("arrived_at")
    half = table.num_rows // 2
    folder = tempfile.mkdtemp(prefix="topic-")
    return folder, table.slice(0, half), table.slice(half)


def _resume(spark, start, data_dir, topic, **kw):
    folder, first, second = _two_part_topic(data_dir, topic)
    work = tempfile.mkdtemp(prefix="job-")
    pq.write_table(first, os.path.join(folder, "part-0.parquet"))
    result = start(file_stream(spark, folder, TOPIC_SCHEMA), os.path.join(work, "out"), os.path.join(work, "ckpt"), **kw)
    pq.write_table(second, os.path.join(folder, "part-1.parquet"))
    return start(file_stream(spark, folder, TOPIC_SCHEMA), os.path.join(work, "out"), os.path.join(work, "ckpt"), **kw)


def test_face_sightings_totals_resume(spark, small_dir):
    table = _resume(spark, faces.start_face_sightings_totals, small_dir, "capture_msgs")
    assert_same_rows(table.latest(spark).collect(), ref.sightings(small_dir, False))


def test_face_alerts_resume(spark, odd_dir):
    tables = _resume(spark, faces.start_face_alerts, odd_dir, "face_msgs")
    assert_same_rows(tables.alerts(spark).collect(), ref.face_alerts(odd_dir))
    raw = tables.raw.history(spark).select("msg_id", "name", "age").collect()
    expected = []
    for r in ref.rows(odd_dir, "face_msgs"):
        o = ref.parse_object(r["payload"])
        if o is not None:
            expected.append((r["msg_id"], ref.as_text(o.get("name")), ref.face_age(o)))
    assert_same_rows(raw, expected)


def test_running_counts_resume(spark, small_dir):
    tables = _resume(spark, text.start_running_word_counts, small_dir, "text_msgs")
    got = tables.output.history(spark).drop("batch_id").collect()
    from tests.compare import duckdb_rows
    assert_same_rows(got, duckdb_rows(small_dir, text.RUNNING_WORD_COUNTS_SQL, ["text_msgs"]))


def test_running_totals_are_emitted_as_tokens_arrive(spark):
    """Each micro-batch emits its tokens' new totals; state outlives a stop; a late token counts last
    when emitted, and in its place when read."""
    at = "2026-03-02 20:00:{:02}"
    parts = [[(1, 0, at.format(5), "hello a a"), (2, 0, at.format(6), "a")], [(3, 0, at.format(7), "a hello"), (4, 0, at.format(1), "a  b")]]
    folder, work = tempfile.mkdtemp(prefix="topic-"), tempfile.mkdtemp(prefix="job-")
    for part in parts:
        rows = spark.createDataFrame(part, "msg_id long, kafka_partition int, t string, payload string")
        rows.withColumn("arrived_at", F.to_timestamp("t")).drop("t").coalesce(1).write.mode("append").parquet(folder)
        tables = text.start_running_word_counts(file_stream(spark, folder, TOPIC_SCHEMA), os.path.join(work, "out"), os.path.join(work, "ckpt"))
    assert_same_rows(tables.output.totals(spark).select("batch_id", "msg_id", "pos", "word", "total").collect(), [
        (0, 1, 0, "hello", 2), (0, 1, 1, "a", 1), (0, 1, 2, "a", 2), (0, 2, 0, "a", 3),
        (1, 4, 0, "a", 4), (1, 3, 0, "a", 5), (1, 3, 1, "hello", 3), (1, 4, 1, "", 1), (1, 4, 2, "b", 1)])
    assert_same_rows(tables.output.history(spark).where("word = 'a'").select("msg_id", "pos", "running_count").collect(), [
        (4, 0, 1), (1, 1, 2), (1, 2, 3), (2, 0, 4), (3, 0, 5)])


def test_running_counts_follow_arrival_when_later_files_hold_earlier_tokens(spark, small_dir):
    from tests.compare import duckdb_rows
    folder, early, late = _two_part_topic(small_dir, "text_msgs")
    work = tempfile.mkdtemp(prefix="job-")
    for i, part in enumerate((late, early)):
        pq.write_table(part, os.path.join(folder, f"part-{i}.parquet"))
        tables = text.start_running_word_counts(file_stream(spark, folder, TOPIC_SCHEMA), os.path.join(work, "out"),
                                                os.path.join(work, "ckpt"))
    expected = duckdb_rows(small_dir, text.RUNNING_WORD_COUNTS_SQL, ["text_msgs"])
    assert_same_rows(tables.output.history(spark).drop("batch_id").collect(), expected)
    since = late.column("arrived_at")[0].as_py().replace(minute=0, second=0, microsecond=0)
    recent = {r["msg_id"] for r in pq.read_table(f"{small_dir}/text_msgs.parquet").to_pylist() if r["arrived_at"] >= since}
    assert_same_rows(tables.output.history(spark, since).drop("batch_id").collect(), [r for r in expected if r[0] in recent])


def test_recoverable_log_resume(spark, small_dir):
    log = _resume(spark, text.start_recoverable_word_counts, small_dir, "text_msgs")
    got = log.combine(spark, [F.sum("cnt").alias("cnt")]).collect()
    from tests.compare import duckdb_rows
    assert_same_rows(got, duckdb_rows(small_dir, text.RECOVERABLE_WORD_COUNTS_SQL, ["text_msgs"]))


def test_replayed_batch_replaces_itself(spark, small_dir):
    from pyspark.sql import types as T
    from tessera.streaming.sinks import VersionedTable
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    t = VersionedTable(os.path.join(tempfile.mkdtemp(prefix="sink-"), "t"), schema, ["k"])
    t.write(spark.createDataFrame([("a", 1)], schema), 0)
    t.write(spark.createDataFrame([("a", 5), ("b", 1)], schema), 1)
    t.write(spark.createDataFrame([("a", 5), ("b", 1)], schema), 1)
    assert_same_rows(t.latest(spark).collect(), [("a", 5), ("b", 1)])
    assert t.history(spark).count() == 3


def test_snapshots_keep_reads_exact(spark):
    from pyspark.sql import types as T
    from tessera.streaming.sinks import VersionedTable
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    base = os.path.join(tempfile.mkdtemp(prefix="snap-"), "t")
    latest = VersionedTable(base, schema, ["k"], compact_every=3)
    summed = VersionedTable(base + "_sum", schema, ["k"], compact_every=3, merge=[F.sum("n").alias("n")])
    expected_latest, expected_sum = {}, {}
    for b in range(8):
        rows = [(f"k{b % 3}", b), ("all", b)]
        latest.write(spark.createDataFrame(rows, schema), b)
        summed.write(spark.createDataFrame(rows, schema), b)
        for k, n in rows:
            expected_latest[k] = n
            expected_sum[k] = expected_sum.get(k, 0) + n
    assert_same_rows(latest.latest(spark).collect(), list(expected_latest.items()))
    assert_same_rows(summed.combine(spark, [F.sum("n").alias("n")]).collect(), list(expected_sum.items()))
    assert_same_rows(latest.latest(spark, before=4).collect(), [("k0", 3), ("k1", 1), ("k2", 2), ("all", 3)])

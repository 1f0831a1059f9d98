"""Window counts of streams with late records, strict JSON objects, and repeated batches."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F, types as T

from tessera import sinks
from tessera.functions.json import parse_object
from tessera.operators.curves import binary_areas, binary_curve
from tessera.operators.graph import pagerank
from tessera.streaming.daily import DailyTable
from tessera.streaming.windows import WindowCounts, sliding, start_window_counts

START = dt.datetime(2026, 3, 2, 20)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_late_records_count_and_closed_windows_are_emitted(spark, tmp_path):
    topic, schema = str(tmp_path / "topic"), "arrived_at timestamp, word string"
    # the third file brings a record more than an hour late, for a window that closed long ago
    files = [[(0, "a"), (1, "a"), (5, "b")], [(4000, "a")], [(1, "a"), (4001, "b"), (4002, None)]]
    closed = [{(0, "a"): 2}, {(0, "a"): 2, (4, "b"): 1}, {(0, "a"): 3, (4, "b"): 1, (4000, "a"): 1, (4000, "b"): 1}]
    for rows, want in zip(files, closed):
        spark.createDataFrame([(at(s), w) for s, w in rows], schema).coalesce(1).write.mode("append").parquet(topic)
        stream = spark.readStream.schema(schema).parquet(topic)
        table = start_window_counts(stream, ["word"], "2 seconds", str(tmp_path / "out"), str(tmp_path / "progress"))
        assert {(r.batch_start, r.word): r.cnt for r in table.closed(spark).collect()} == {(at(s), w): n for (s, w), n in want.items()}
    every = Counter((at(s // 2 * 2), w) for rows in files for s, w in rows)
    assert {(r.batch_start, r.word): r.cnt for r in table.counts(spark).collect()} == every
    slid = sliding(table.counts(spark), "6 seconds", "2 seconds", "batch_start")
    want = Counter((at(s // 2 * 2 - back), w) for rows in files for s, w in rows for back in (0, 2, 4))
    assert {(r.batch_start, r.word): r.cnt for r in slid.collect()} == want


def test_the_stream_of_window_counts_keeps_no_state(spark, tmp_path):
    spark.createDataFrame([(at(0),)], "arrived_at timestamp").write.parquet(str(tmp_path / "topic"))
    stream = spark.readStream.schema("arrived_at timestamp").parquet(str(tmp_path / "topic"))
    start_window_counts(stream, [], "2 seconds", str(tmp_path / "out"), str(tmp_path / "progress"))
    assert not os.path.exists(tmp_path / "progress" / "state")


def test_a_batch_reads_only_the_days_it_touches(spark, tmp_path):
    table, day = WindowCounts(str(tmp_path / "out"), ["word"]), 86400
    schema = "batch_start timestamp, word string"

    def write(number, *rows):
        table.write(spark.createDataFrame([(at(s), w) for s, w in rows], schema), number)

    write(0, (0, "a"), (2, "a"))
    write(1, (day, "a"))
    folders = sorted((tmp_path / "out" / "parts").glob("epoch_day=*"))
    assert len(folders) == 2
    files = {f: f.read_bytes() for f in folders[0].rglob("*") if f.is_file()}
    for f in files:
        f.write_bytes(b"made unreadable by the test")
    write(2, (day, "a"), (2 * day, "b"))
    with pytest.raises(Exception):
        table.counts(spark).collect()
    for f, data in files.items():
        f.write_bytes(data)
    write(3, (2, "c"))
    assert {(r.batch_start, r.word, r.cnt) for r in table.closed(spark).collect()} == {
        (at(0), "a", 1), (at(2), "a", 1), (at(2), "c", 1), (at(day), "a", 2)}


def test_days_are_compacted_and_batches_may_repeat(spark, tmp_path):
    schema = T.StructType().add("start", "timestamp").add("n", "long")
    sums = DailyTable(str(tmp_path / "sums"), schema, ["start"], "start", [F.sum("n").alias("n")], compact_every=2)
    newest = DailyTable(str(tmp_path / "newest"), schema, ["start"], "start", compact_every=2)
    day = int((at(0) - dt.datetime(1970, 1, 1)).total_seconds()) // 86400
    for number in (0, 1, 1, 2, 3, 3, 4):
        rows = spark.createDataFrame([(at(0), 10 ** number), (at(86400), 1)], schema)
        for table in (sums, newest):
            table.write(rows, number, {day, day + 1})
    assert {(r.start, r.n) for r in sums.read(spark).collect()} == {(at(0), 11111), (at(86400), 5)}
    assert {(r.start, r.n) for r in sums.read(spark, [day], before=3).collect()} == {(at(0), 111)}
    assert {(r.start, r.n) for r in newest.read(spark).collect()} == {(at(0), 10000), (at(86400), 1)}
    assert len(list((tmp_path / "sums").glob("epoch_day=*/whole=true/batch_id=*"))) == 4


@pytest.mark.parametrize("payload,valid", [
    ('{"a":"1"}', True), ('\t{"a":"1"}\n', True), ('{"a":"1","addr":"text"}', True), ("{}", True),
    ("{'a':'1'}", False), ('{"a":NaN}', False), ('{"a":"1"} x', False), ('{"a":"1"}{"a":"2"}', False),
    ('{"a":"1"}]', False), ('{"a":"1"}] junk', False), ('{"a":"1"}}', False), ('{"a":"1"},"_end":1', False),
    ('{"a":"1","addr":"text"}', True), ('{"a":"1"},{"a":"2"}', False), ('{"a":"1"', False), ("[1]", False), ("", False), (None, False)])
def test_only_whole_json_objects_parse(spark, payload, valid):
    schema = T.StructType().add("a", "string").add("addr", T.StructType().add("city", "string"))
    row = spark.createDataFrame([(payload,)], "payload string").select(parse_object("payload", schema).alias("j")).first()
    assert (row.j is not None) == valid
    if valid and "1" in payload:
        assert row.j.a == "1" and row.j.addr is None


def test_a_repeated_sequence_batch_is_stored_once(spark, tmp_path):
    batch = spark.createDataFrame([("k", "v"), ("l", "w")], "key string, value string")
    for _ in range(2):
        sinks.write_sequence_batches(batch, 3, str(tmp_path / "seq"))
    assert sorted(spark.sparkContext.sequenceFile(str(tmp_path / "seq-3")).collect()) == [("k", "v"), ("l", "w")]
    assert os.listdir(tmp_path) == ["seq-3"]


def test_areas_without_a_class_are_null(spark):
    scored = spark.createDataFrame([(0.2, 0.0), (0.7, 0.0)], "score double, label double")
    assert binary_areas(binary_curve(scored)).first().auc_roc is None


def test_pagerank_with_a_busy_vertex(spark):
    edges = spark.createDataFrame([("hub", f"v{i}") for i in range(500)] + [(f"v{i}", "hub") for i in range(500)], "src string, dst string")
    ranks = {r.vertex: r["rank"] for r in pagerank(edges, iterations=2).collect()}
    assert ranks["hub"] == pytest.approx(0.15 + 0.85 * 500 * (0.15 + 0.85 / 500))
    assert ranks["v0"] == pytest.approx(0.15 + 0.85 * (0.15 + 0.85 * 500) / 500)

"""The generic sources, sinks, filters, joins, aggregates and scalar functions on
small hand-built rows."""

import os
import tempfile

from pyspark.sql import functions as F

from tessera import sinks
from tessera.functions.json import json_fields
from tessera.functions.scoring import action_weight, linear_score, rescale_rating
from tessera.functions.text import form_value, format_list, normalize_text, regex_fields
from tessera.operators import relational as R
from tessera.sources import files
from tests.compare import assert_same_rows


def _tmp():
    return tempfile.mkdtemp(prefix="ops-")


def test_delimited_people_and_range(spark):
    path = os.path.join(_tmp(), "people.txt")
    # made-up people for the test
    with open(path, "w") as f:
        f.write("Wei Ling, 41\nOskar, 17\nTomasin, 33\n")
    people = files.scan_delimited(spark, path, ",", "name string, age int")
    assert [r["name"] for r in R.filter_range(people, "age", 13, 19).collect()] == ["Oskar"]
    assert sorted(r["name"] for r in R.filter_range(people, "age", 20, None, inclusive=False).collect()) == ["Tomasin", "Wei Ling"]


def test_json_nested_and_missing(spark):
    path = os.path.join(_tmp(), "people.json")
    # made-up people for the test
    with open(path, "w") as f:
        f.write('{"name":"Oskar","faceId":"f7","addr":{"city":"Suzhou","district":"Wujiang"}}\n{"name":"Wei Ling","faceId":"f9"}\n')
    df = files.scan_json(spark, path)
    got = R.project(df, "name", "addr.city").collect()
    assert_same_rows(got, [("Oskar", "Suzhou"), ("Wei Ling", None)])


def test_points_and_libsvm(spark):
    d = _tmp()
    with open(os.path.join(d, "p.txt"), "w") as f:
        f.write("1,0.5 2\n0,x 1\n0,1 2 3\n")
    pts = files.scan_points(spark, os.path.join(d, "p.txt"), "label,features").collect()
    assert [(r["label"], list(r["features"])) for r in pts] == [(1.0, [0.5, 2.0]), (0.0, [1.0, 2.0, 3.0])]
    with open(os.path.join(d, "l.txt"), "w") as f:
        f.write("1 1:0.5 3:2\n")
    lib = files.scan_libsvm(spark, os.path.join(d, "l.txt"), num_features=4).collect()
    assert list(lib[0]["features"].toArray()) == [0.5, 0.0, 2.0, 0.0]


def test_filters(spark):
    df = spark.createDataFrame([("a",), (" \t",), ("12",), ("12a",), (None,), ("7:1",), ("7:1:",), ("7",)], "t string")
    assert sorted(r[0] for r in R.filter_non_blank(df, "t").collect()) == ["12", "12a", "7", "7:1", "7:1:", "a"]
    assert "12" not in [r[0] for r in R.filter_non_numeric(df, "t").collect()]
    assert sorted(r[0] for r in R.filter_field_count(df, "t").collect()) == ["7:1", "7:1:"]


def test_joins_and_aggregates(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    right = spark.createDataFrame([(1, 10.0), (2, 20.0)], "k int, w double")
    assert_same_rows(R.join_with_default(left, right, "k", {"w": 0.5}).collect(), [(1, "a", 10.0), (2, "b", 20.0), (3, "c", 0.5)])
    assert_same_rows(R.join_lookup(left, right, "k").collect(), [(1, "a", 10.0), (2, "b", 20.0)])
    links = spark.createDataFrame([(1, 2), (1, 3), (1, 2), (4, 9)], "src int, dst int")
    got = R.collect_by_key(links, "src", "dst", where=F.col("dst") < 5).collect()
    assert_same_rows(got, [(1, [2, 2, 3]), (4, [])])
    vec = spark.createDataFrame([([1.0, 2.0],), ([3.0, 4.0],)], "x array<double>")
    assert R.vector_sum(vec, "x", 2).first()[0] == [4.0, 6.0]
    g = R.aggregate_global(right, {"n": F.count(F.lit(1)), "s": F.sum("w"), "m": F.max("w")}).first()
    assert (g["n"], g["s"], g["m"]) == (2, 30.0, 20.0)


def test_subtract_keeps_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "x int")
    b = spark.createDataFrame([(2,), (None,)], "x int")
    assert sorted(r[0] for r in R.subtract_keep_duplicates(a, b).collect()) == [1, 1]


def test_scalar_functions(spark):
    df = spark.createDataFrame([("click",), ("order",), ("favorate",), (None,), ("share",)], "a string")
    assert [r[0] for r in df.select(action_weight("a")).collect()] == [0.2, 0.8, 0.0, 0.1, 0.0]
    row = spark.createDataFrame([(" AbC ", [1, 2], 1700000000000, "0=7%3A1+x", '{"n":"a"}', 4.0)],
                                "s string, ids array<bigint>, ms bigint, d string, j string, r double").select(
        normalize_text("s").alias("n"), format_list("ids", "{/c}", F.col("ms")).alias("f"),
        form_value("d").alias("fv"), *json_fields("j", __import__("pyspark.sql.types", fromlist=["x"]).StructType.fromJson(
            {"type": "struct", "fields": [{"name": "n", "type": "string", "nullable": True, "metadata": {}},
                                          {"name": "m", "type": "string", "nullable": True, "metadata": {}}]}),
                                     {"m": "none"}),
        *rescale_rating("r"), linear_score(F.array(F.lit(1.0), F.lit(2.0)), [0.5, 0.25]).alias("score")).first()
    assert (row["n"], row["f"], row["fv"], row["m"]) == ("abc", "1700000000000:1{/c}2", "7:1 x", "none")
    assert (row["centred"], row["relevant"], row["clamped"], row["score"]) == (1.5, 1.0, 1.0, 1.0)
    # made-up request lines for the test
    fields = spark.createDataFrame([("GET /a HTTP/1.1 200",), ("bad",)], "l string").select(
        *regex_fields("l", r"^(\S+) (\S+) .* (\d{3})$", {"method": 1, "path": 2, "status": 3})).collect()
    assert [tuple(r) for r in fields] == [("GET", "/a", "200"), (None, None, None)]


def test_explode_and_unpack(spark):
    df = spark.createDataFrame([(1, [{"vids": ["a", "a", None]}, {"vids": None}]), (2, None)],
                               "id int, faces array<struct<vids:array<string>>>")
    assert sorted(r["value"] for r in R.explode_nested(df, "faces", "vids", ["id"]).collect()) == ["a", "a"]
    packed = spark.createDataFrame([(1, "5:0.5, 6 ,7:x:y,8:0.1")], "k int, s string")
    assert_same_rows(R.unpack_pairs(packed, "k", "s").collect(), [(1, 0, "5", "0.5"), (1, 3, "8", "0.1")])


def test_sinks_round_trip(spark):
    d = _tmp()
    df = spark.createDataFrame([(1, [0.5, 1.0])], "id long, f array<double>")
    sinks.write_parquet(df, os.path.join(d, "t"))
    assert spark.read.parquet(os.path.join(d, "t")).schema == df.schema
    sinks.write_text(df, os.path.join(d, "x"), sinks.format_list_line("id", "f"))
    assert [r[0] for r in spark.read.text(os.path.join(d, "x")).collect()] == ["1,[0.5, 1.0]"]
    kv = spark.createDataFrame([("7", "1:2,3")], "key string, value string")
    sinks.write_sequence_batches(kv, 3, os.path.join(d, "seq"))
    back = spark.sparkContext.sequenceFile(os.path.join(d, "seq") + "-3").collect()
    assert back == [("7", "1:2,3")]


def test_stream_sinks(spark, small_dir):
    from tessera.streaming.sources import topic_stream
    d = _tmp()
    stream = topic_stream(spark, small_dir, "face_msgs")
    counters = sinks.upsert_counters(stream, ["kafka_partition"], os.path.join(d, "c"), os.path.join(d, "c_ck"))
    exp = spark.read.parquet(f"{small_dir}/face_msgs.parquet").groupBy("kafka_partition").count().collect()
    assert_same_rows(counters.latest(spark).collect(), exp)
    latest = sinks.upsert_latest(topic_stream(spark, small_dir, "face_msgs"), ["kafka_partition"], ["arrived_at", "msg_id"],
                                 ["msg_id"], os.path.join(d, "l"), os.path.join(d, "l_ck")).collect()
    raw = spark.read.parquet(f"{small_dir}/face_msgs.parquet")
    exp = raw.groupBy("kafka_partition").agg(F.max(F.struct("arrived_at", "msg_id"))["msg_id"]).collect()
    assert_same_rows(latest, exp)
    log = sinks.append_batch_log(topic_stream(spark, small_dir, "face_msgs"), os.path.join(d, "g"), os.path.join(d, "g_ck"))
    assert log.history(spark).count() == raw.count()


def test_lines_stream_and_console_preview(spark):
    from tessera.streaming.runner import run_foreach_batch
    from tessera.streaming.sources import lines_stream
    folder = _tmp()
    # made-up text lines for the test
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("a b\nb\n")
    seen = []
    run_foreach_batch(lines_stream(spark, folder), lambda df, i: seen.extend(r[0] for r in df.collect()),
                      os.path.join(_tmp(), "ck"), "append")
    assert sorted(seen) == ["a b", "b"]
    query = sinks.preview(lines_stream(spark, folder), n=10, name="preview_test", trigger="1 second")
    query.processAllAvailable()
    query.stop()
    assert not query.isActive


def test_lookup_without_broadcast_and_best_of_runs(spark, small_dir):
    left = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    right = spark.createDataFrame([(1, 10.0)], "k int, w double")
    assert_same_rows(R.join_lookup(left, right, "k").collect(), [(1, "a", 10.0)])
    from tessera.plans import models
    _, one = models.kmeans_report(spark, small_dir, runs=1)
    _, best = models.kmeans_report(spark, small_dir, runs=3)
    assert best <= one + 1e-9

"""Small hand-built cases for the column functions and operators, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.text import decode_utf8, is_blank, is_unread_plate, java_split, long_list
from tessera.operators.graph import pagerank, transitive_closure
from tessera.operators.metrics import multilabel_metric_rows
from tessera.operators.relational import ordered_cumsum, ordered_index
from tessera.plans.faces import sightings
from tessera.plans.patterns import association_rules
from tests.compare import assert_same_rows


def test_java_split(spark):
    df = spark.createDataFrame([("a  b  ",), ("",), ("   ",), (None,), ("x",)], "s string")
    got = [r[0] for r in df.select(java_split("s")).collect()]
    assert got == [["a", "", "b"], [""], [], [], ["x"]]


def test_unread_plates(spark):
    df = spark.createDataFrame([("A123",), ("未知",), ("1",), ("00",), ("",), (None,), ("\t",)], "p string")
    sub = [r[0] for r in df.where(~is_unread_plate("p")).collect()]
    exact = [r[0] for r in df.where(~is_unread_plate("p", "exact")).collect()]
    assert sub == ["A123", "\t"]
    assert exact == ["A123", "1", "00", "\t"]


def test_decode_and_blank(spark):
    # made-up plate bytes for the test, one of them deliberately not valid UTF-8
    df = spark.createDataFrame([(b"\xe8\x8b\x8fA1",), (b"\xff\xfeA",), (b" \t\r\n",), ("　".encode(),)], "b binary")
    got = df.select(decode_utf8("b").alias("s")).select("s", is_blank("s").alias("blank")).collect()
    assert [r["s"] for r in got] == ["苏A1", b"\xff\xfeA".decode("utf-8", "replace"), " \t\r\n", "　"]
    assert [r["blank"] for r in got] == [False, False, True, False]


def test_long_list(spark):
    df = spark.createDataFrame([("1, 2,x,,3,",), (None,), ("99999999999999999999,4",)], "s string")
    assert [r[0] for r in df.select(long_list("s")).collect()] == [[1, 2, 3], [], [4]]


def test_ordered_index_is_gap_free_with_copies_and_hot_key(spark):
    rows = [(1, i % 3) for i in range(300)] + [(2, 0), (2, 0), (3, None)]
    df = spark.createDataFrame(rows, "k int, v int")
    out = ordered_index(df, [F.col("v").asc_nulls_first()], by=["k"], name="i", num_partitions=4).collect()
    for key in (1, 2, 3):
        idx = sorted(r["i"] for r in out if r["k"] == key)
        assert idx == list(range(len(idx)))
    hot = sorted((r["i"], r["v"]) for r in out if r["k"] == 1)
    assert [v for _, v in hot] == sorted(v for _, v in hot)
    glob = ordered_index(df, [F.col("k"), F.col("v").asc_nulls_first()], name="g", num_partitions=5).collect()
    assert sorted(r["g"] for r in glob) == list(range(len(rows)))


def test_ordered_cumsum(spark):
    df = spark.createDataFrame([(float(i % 7), i) for i in range(50)], "s double, n int")
    agg = df.groupBy("s").agg(F.sum("n").alias("n"))
    got = {r["s"]: r["n_cum"] for r in ordered_cumsum(agg, [F.col("s").desc()], ["n"], num_partitions=3).collect()}
    totals = {}
    for i in range(50):
        totals[float(i % 7)] = totals.get(float(i % 7), 0) + i
    for s in totals:
        assert got[s] == sum(v for k, v in totals.items() if k >= s)


def test_pagerank_one_round(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (1, 3), (3, 1), (1, 4), (4, 1), (1, 4)], "src int, dst int")
    ranks = {r["vertex"]: r["rank"] for r in pagerank(edges, iterations=1).collect()}
    assert abs(ranks[1] - 2.7) < 1e-12
    for v in (2, 3, 4):
        assert abs(ranks[v] - (0.15 + 0.85 / 3)) < 1e-12


def test_transitive_closure_cycle(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 2)], "src int, dst int")
    got = {tuple(r) for r in transitive_closure(edges).collect()}
    assert got == {(1, 2), (1, 3), (2, 2), (2, 3), (3, 2), (3, 3)}


def test_sightings_defaults(spark):
    # made-up capture messages for the test
    msgs = ['{"cameraId":"c1","captureTime":86400,"captureFaces":[{"vids":["v1","v1"]},{"vids":null},{"vids":["v2"]}]}',
            '{"captureFaces":[{"vids":["v3"]}]}', '{"cameraId":"c2","captureTime":"soon","captureFaces":[{"vids":["v4"]}]}',
            '{"cameraId":"c3","captureTime":"86400"', None, ""]
    ts = dt.datetime(2026, 3, 2, 20, 0, 5)
    df = spark.createDataFrame([(i, ts, m) for i, m in enumerate(msgs)], "msg_id long, arrived_at timestamp, payload string")
    got = sightings(df).groupBy("vid", "camera_id", "day").count().collect()
    assert_same_rows(got, [("v1", "c1", "0102", 2), ("v2", "c1", "0102", 1), ("v3", "", "0101", 1)])


def test_association_rules_inclusive_bound(spark):
    sets = spark.createDataFrame([(["a"], 15), (["b"], 35), (["a", "b"], 12)], "items array<string>, freq long")
    got = association_rules(sets, 0.8).collect()
    assert_same_rows(got, [(["a"], "b", 0.8)])


def test_multilabel_worked_example(spark):
    pred = [(0, [0.0, 1.0]), (1, [0.0, 2.0]), (2, []), (3, [2.0]), (4, [2.0, 0.0]), (5, [0.0, 1.0, 2.0]), (6, [1.0])]
    truth = [(0, [0.0, 1.0]), (1, [0.0, 1.0, 2.0]), (2, [0.0]), (3, [2.0]), (4, [2.0, 0.0]), (5, [0.0, 1.0]), (6, [1.0, 2.0])]
    p = spark.createDataFrame([(u, x) for u, xs in pred for x in xs], "user int, item double")
    t = spark.createDataFrame([(u, x) for u, xs in truth for x in xs], "user int, item double")
    got = dict((r["metric"], r["value"]) for r in multilabel_metric_rows(p, t).collect())
    # user 2 has no predicted labels and is left out, so these are over six users
    assert abs(got["subset_accuracy"] - 3 / 6) < 1e-12
    assert abs(got["micro_precision"] - 10 / 11) < 1e-12


def test_absurd_times_do_not_fail(spark):
    # made-up capture messages with times far outside any calendar, for the test
    msgs = ['{"cameraId":"c1","captureTime":9000000000000000000,"captureFaces":[{"vids":["v1"]}]}',
            '{"cameraId":"c1","captureTime":"-9000000000000000000","captureFaces":[{"vids":["v2"]}]}']
    ts = dt.datetime(2026, 3, 2, 20, 0, 5)
    df = spark.createDataFrame([(i, ts, m) for i, m in enumerate(msgs)], "msg_id long, arrived_at timestamp, payload string")
    got = sightings(df).select("vid", "day").collect()
    assert_same_rows(got, [("v1", None), ("v2", None)])

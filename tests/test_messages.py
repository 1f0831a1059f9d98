"""Fields of JSON topics, and the schemas made from them."""

import json
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans import messages
from tests import plain_python as ref


def plain_fields(text):
    value = ref.parse_object(text)
    if value is None:
        return {("$", "invalid")}
    found = set()

    def walk(path, v):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", int: "integer", float: "number"}.get(type(v), "null")
        found.add((path, kind))
        for k, x in v.items() if kind == "object" else [("[]", x) for x in v] if kind == "array" else []:
            walk(path + ("[]" if kind == "array" else "." + k), x)

    walk("$", value)
    return found


def test_counts_and_schemas(spark, odd_dir, tmp_path):
    want = Counter()
    for topic in messages.TOPICS:
        for payload in {r["msg_id"]: r["payload"] for r in ref.rows(odd_dir, topic)}.values():
            pieces = [p for p in (payload or "").split(" ") if p] if topic == "click_msgs" else [payload]
            want.update((topic, *f) for p in pieces for f in plain_fields(p))
    counts, schemas = messages.message_fields_report(spark, odd_dir, str(tmp_path / "out"))
    assert {(r.topic, r.path, r.type): r.records for r in counts.collect()} == want
    records = messages.topic_records(spark, odd_dir)
    for topic, text in schemas.collect():
        schema = T.StructType.fromJson(json.loads(text))
        slot = T.StructType([*schema.fields, T.StructField("_bad", T.StringType())])
        own = records.where(F.col("topic") == topic)
        read = own.select("record", F.from_json("record", slot, {"columnNameOfCorruptRecord": "_bad"}).alias("j"))
        bad = {r.record for r in read.where("j._bad is not null").collect()}
        assert all(messages.read_object(t) is None for t in bad)


def test_schema_holds_all_values():
    texts = ['{"a": 1, "b": [1, 2.5], "c": {"x.y": null}, "d": "t", "E": 1, "e": "x", "f": []}',
             '{"a": 99999999999999999999, "b": [], "c": {"x.y": true}, "d": {"z": 1}, "a": 2e3}', '{"a": 99999999999999999999}', "{", None]
    kinds = {k[2:3] + k[1:2] + k[3:] for t in texts for k in messages.record_fields(t)}
    assert messages.schema_for(sorted(kinds)).simpleString() == (
        "struct<E:bigint,a:double,b:array<double>,c:struct<x.y:boolean>,d:string,e:string,f:array<string>>")


def test_same_path_by_two_ways_counts_once():
    found = messages.record_fields('{"a.b": 1, "a": {"b": 2}}')
    assert Counter({k[:2]: 0 for k in found}) + Counter(k[:2] for k, n in found.items() if n) == {
        ("$", "object"): 1, ("$.a", "object"): 1, ("$.a.b", "integer"): 1}
    assert messages.record_fields("[" * 5000) == messages.record_fields('{"a": NaN}') == {("$", "invalid", (), True): 1}

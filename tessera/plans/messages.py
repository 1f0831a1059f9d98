"""Which fields the JSON topics really carry, and schemas in which all their records can be read."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import run_dir
from tessera.sources.tables import load

TOPICS = ("passage_msgs", "capture_msgs", "face_msgs", "click_msgs")
_NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}


def _reject(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def read_object(text: str | None) -> dict | None:
    """A whole JSON object, or None. Of a repeated field, the last value counts. Long numbers are only told
    apart by kind, so an integer that no long can hold is read as a large one."""
    try:
        value = json.loads(text or "", parse_constant=_reject, parse_float=lambda _: 0.5,
                           parse_int=lambda n: int(n) if len(n) < 30 else 10 ** 30)
    except (ValueError, RecursionError):  # nested a thousand levels deep: no record of these topics
        return None
    return value if isinstance(value, dict) else None


def record_fields(text: str | None) -> dict[tuple[str, str, tuple[str, ...], bool], int]:
    """Kinds of values in one record: (path, type, steps, fits a long), and 1 for the first of each path and
    type, else 0. A step is ``.name`` or ``[]``; names with dots can give two ways the same path."""
    record = read_object(text)
    if record is None:
        return {("$", "invalid", (), True): 1}
    found, seen, todo = {}, set(), [("$", (), record)]
    while todo:
        path, steps, value = todo.pop()
        kind = (path, _NAMES[type(value)])
        key = (*kind, steps, type(value) is not int or -1 << 63 <= value < 1 << 63)
        if key not in found:
            found[key] = int(kind not in seen)
            seen.add(kind)
        inside = [("." + k, v) for k, v in value.items()] if type(value) is dict else [("[]", v) for v in value] if type(value) is list else []
        todo += [(path + step, (*steps, step), v) for step, v in inside]
    return found


def field_counts(records: DataFrame) -> DataFrame:
    """Records with each kind of field, per topic, from (topic, record). Each task passes on sums."""
    def run(batches):
        for batch in batches:
            counts = Counter()
            for topic, text in zip(*[c.to_pylist() for c in batch.columns]):
                for kind, first in record_fields(text).items():
                    counts[(topic, *kind)] += first
            topics, paths, types, steps, fits = zip(*counts) if counts else [[]] * 5
            # a name may hold half of a character pair, which no text column can
            clean = [[s.encode("utf-8", "replace").decode() for s in x] for x in (paths, *steps)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(topics, pa.string()), pa.array(clean[0], pa.string()), pa.array(types, pa.string()),
                 pa.array(clean[1:], pa.list_(pa.string())), pa.array(fits, pa.bool_()), pa.array(counts.values(), pa.int64())],
                names=["topic", "path", "type", "steps", "fits", "records"])

    kinds = records.mapInArrow(run, "topic string, path string, type string, steps array<string>, fits boolean, records long")
    return kinds.groupBy("topic", "path", "type", "steps", "fits").agg(F.sum("records").alias("records"))


def schema_for(kinds: list[tuple[tuple[str, ...], str, bool]]) -> T.DataType:
    """A type that holds every value of the given (steps, type, fits a long). Values of unlike types are
    read as text."""
    types = {(t, fits) for steps, t, fits in kinds if not steps and t not in ("null", "invalid")}
    names, inside = {t for t, _ in types}, {}
    for steps, t, fits in kinds:
        if steps:
            inside.setdefault(steps[0], []).append((steps[1:], t, fits))
    if names == {"object"} and inside:
        return T.StructType([T.StructField(step[1:], schema_for(inside[step])) for step in sorted(inside)])
    if names == {"array"}:
        return T.ArrayType(schema_for(inside.get("[]", [])))
    if types == {("integer", True)}:
        return T.LongType()
    if names and names <= {"integer", "number"}:
        return T.DoubleType()
    return T.BooleanType() if names == {"boolean"} else T.StringType()


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, record) of every message, each once. A click message holds several records."""
    def records(topic: str) -> DataFrame:
        messages = load(spark, data_dir, topic, ["msg_id", "payload"]).dropDuplicates(["msg_id"])
        if topic == "click_msgs":
            messages = messages.select(F.explode(F.split("payload", " ")).alias("payload")).where("payload <> ''")
        return messages.select(F.lit(topic).alias("topic"), F.col("payload").alias("record"))

    first, *others = map(records, TOPICS)
    for other in others:
        first = first.unionByName(other)
    return first


def message_fields_report(spark: SparkSession, data_dir: str, path: str) -> tuple[DataFrame, DataFrame]:
    """(records per topic, path and type; one schema per topic). Both are kept under ``path``, schemas as
    the JSON text that ``StructType.fromJson`` reads."""
    field_counts(topic_records(spark, data_dir)).write.parquet(f"{path}/fields")
    kinds = spark.read.parquet(f"{path}/fields")
    by_topic: dict[str, list] = {}
    # kinds of fields, not records: as many as the schemas have fields
    for r in kinds.select("topic", "steps", "type", "fits").distinct().collect():
        by_topic.setdefault(r["topic"], []).append((tuple(r["steps"]), r["type"], r["fits"]))
    schemas = [(topic, schema_for(found).json()) for topic, found in sorted(by_topic.items())]
    spark.createDataFrame(schemas, "topic string, schema string").coalesce(1).write.parquet(f"{path}/schemas")
    return kinds.groupBy("topic", "path", "type").agg(F.sum("records").alias("records")), spark.read.parquet(f"{path}/schemas")


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records of each JSON topic carry which field in which type."""
    return message_fields_report(spark, data_dir, run_dir(spark, "message_fields"))[0]

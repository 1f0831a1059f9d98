"""Batch sources: text, delimited, Parquet, JSON, LIBSVM and point files, catalog
tables, external data sources, JDBC tables and local rows."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line."""
    return spark.read.text(path)


def scan_delimited(spark: SparkSession, path: str, sep: str, schema: T.StructType | str,
                   rejected: str | None = None) -> DataFrame:
    """Typed rows from comma-, tab- or ``::``-separated text; values are trimmed
    before casting, so a speed written as ``" 54.5 "`` reads as a double.

    With ``rejected``, a column of that name holds each line that does not fit the schema
    (too few or too many fields, or a value of another type), and null for the others."""
    options = {}
    if rejected:
        schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        schema = T.StructType([*schema.fields, T.StructField(rejected, T.StringType())])
        options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": rejected}
    return spark.read.csv(path, sep=sep, schema=schema, ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True, **options)


def scan_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Parquet scan; the projection reaches the reader, so only ``columns`` are read."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def scan_json(spark: SparkSession, path_or_lines, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines from files (schema inferred, nested, unless given), or from a
    DataFrame of ``value`` strings parsed with a declared schema; a missing field is null."""
    if isinstance(path_or_lines, DataFrame):
        if schema is None:
            raise ValueError("a schema is needed to parse a column of JSON lines")
        return path_or_lines.select(F.from_json("value", schema).alias("j")).select("j.*")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.json(path_or_lines)


def scan_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """``label idx:val ...`` lines (1-based indexes) as sparse vectors; the width can be
    fixed to match the training data."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def scan_points(spark: SparkSession, path: str, layout: str = "label,features") -> DataFrame:
    """Dense points from text lines: ``"x x x"`` (layout ``features``), ``"y,x x"``
    (``label,features``) or ``"y x x"`` (``label features``). Malformed lines are skipped."""
    line = F.col("value")
    if layout == "features":
        label, xs = F.lit(None).cast("double"), F.split(F.trim(line), " +")
    elif layout == "label,features":
        head = F.split(line, ",", 2)
        label, xs = head[0].try_cast("double"), F.split(F.trim(F.get(head, 1)), " +")
    elif layout == "label features":
        parts = F.split(F.trim(line), " +")
        label, xs = parts[0].try_cast("double"), F.slice(parts, 2, F.size(parts))
    else:
        raise ValueError(f"unknown layout {layout!r}")
    parsed = spark.read.text(path).select(label.alias("label"), F.transform(xs, lambda s: s.try_cast("double")).alias("x"))
    ok = F.forall("x", lambda v: v.isNotNull()) & (F.size("x") > 0)
    if layout != "features":
        ok = ok & F.col("label").isNotNull()
    return parsed.where(ok).select("label", array_to_vector("x").alias("features"))


def scan_sequence_files(spark: SparkSession, pattern: str) -> DataFrame:
    """``key, value`` text pairs of all SequenceFile folders whose paths match ``pattern``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    pairs = spark.sparkContext.sequenceFile(pattern) if found else spark.sparkContext.emptyRDD()
    return spark.createDataFrame(pairs, "key string, value string")


def scan_table(spark: SparkSession, name: str, limit: int | None = 10) -> DataFrame:
    """A catalog table, optionally only its first ``limit`` rows (a preview)."""
    df = spark.table(name)
    return df.limit(limit) if limit else df


def scan_external(spark: SparkSession, fmt: str, options: dict, columns: list[str]) -> DataFrame:
    """Projected scan of an external store through its Spark data source (for example a
    column store connector); only ``columns`` are requested from the source."""
    return spark.read.format(fmt).options(**options).load().select(*columns)


def scan_jdbc(spark: SparkSession, url: str, table: str, column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 8, predicates: list[str] | None = None,
              properties: dict | None = None) -> DataFrame:
    """A relational table read in parallel: by ranges of a numeric ``column`` or by a
    list of ``predicates`` (one partition each)."""
    props = properties or {}
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def from_rows(spark: SparkSession, rows: list, schema: T.StructType | str) -> DataFrame:
    """A small table from local rows, for parameters and lookup lists."""
    return spark.createDataFrame(rows, schema)

"""The table folder: one Parquet file or folder per table, named ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table; ``columns`` projects it so the scan reads only those columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df

"""Rows for the tests of the corpus operators. All texts and credentials are made up."""

from __future__ import annotations

import random

from pyspark.sql import SparkSession, types as T

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("lang", T.StringType()),
                       # columns whose names operators also use for results
                       T.StructField("score", T.StringType()), T.StructField("n_tokens", T.StringType())])


def sentence(words: int, seed: int, vocabulary: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join(f"{draw.choice('bdfgklmnprst')}{draw.choice('aeiou')}{draw.randrange(vocabulary)}" for _ in range(words))


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, repeats, one-word, long, tabbed and non-ASCII ones."""
    return [None, "", "   ", "\n\n", "One", "one two  three\t four\r\n five", "日本 語の 文 👍", "é" * 300, "word " * 5000,
            sentence(60, 1), sentence(60, 1), "don't  stop\x1c now"]


def documents(spark: SparkSession, texts: list[str | None], lang: str | None = None):
    return spark.createDataFrame([(i, t, lang, "x", None) for i, t in enumerate(texts)], SCHEMA)

"""Turn raw documents into token ids for language-model training, one stage after another.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame; ``run`` writes
it as Parquet and hands what it reads back to the next stage. All stages but the last
return the columns of ``docs``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.common import keep_texts, load_documents, stage
from tessera.llm.leaks import find_leaks
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.pieces import default_model, encode_pieces
from tessera.llm.quality import THRESHOLD, learn_quality, text_scores
from tessera.llm.secrets import learn_words, mask_secrets


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for those listed in ``ids``. The list is stored first, so that Spark knows its
    size when it chooses the join."""
    return docs.join(stage(ids.select("doc_id"), "dropped"), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose quality score is under the threshold. All labels are learned from."""
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    model = spark.sparkContext.broadcast(learn_quality(docs, labels)[0])
    return keep_texts(docs, lambda texts: text_scores(model.value, texts) >= THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return without(docs, near_duplicates(docs).where("component_id <> doc_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    benchmark = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    return without(docs, find_leaks(docs, benchmark).where("n_hit > 0"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts, and count their characters anew."""
    words = spark.sparkContext.broadcast(learn_words(docs))
    mask = F.udf(lambda text: mask_secrets(text, words.value), "string", useArrow=True)
    hidden = docs.withColumn("text", mask(F.col("text").cast("string")))
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id and SentencePiece ids of the remaining documents."""
    return encode_pieces(docs, default_model())


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("decontamination", drop_leaks),
    ("secrets", hide_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = load_documents(spark, data_dir)
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

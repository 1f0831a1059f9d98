"""Score documents for quality from statistics of their text.

Random Fourier features of the statistics approximate a Gaussian kernel; each partition
sums its part of the normal equations, and the ridge solution of the total scores a
document. Isotonic calibration turns scores into the share of good documents."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.common import load_documents, map_texts, stage, word_hashes

#: Random features, kernel width in standard deviations, ridge penalty as a share of the rows.
FEATURES, WIDTH, PENALTY = 256, 2.5, 1e-4
#: Bins of raw scores in the calibration.
BINS = 1000
#: Documents with a lower calibrated score are rejected.
THRESHOLD = 0.3

_MARKS = [ord(c) for c in "|#$%&*+<=>@\\^_`{}~[]/"]
_STOPS = [ord(c) for c in ".,;:'\"()-?"]


def text_statistics(text: str | None) -> list[float]:
    """Shares and sizes that tell prose from tables, symbols, shouting and repetition. All are
    0 for a text without words."""
    words, new_line = word_hashes(text)
    if not len(words):
        return [0.0] * 11
    n = len(words)
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    size = counts.sum()
    upper, lower, high = counts[65:91].sum(), counts[97:123].sum(), counts[128:].sum()
    lines = np.add.reduceat(words * np.uint64(3), np.flatnonzero(np.concatenate([[True], new_line[1:]])))
    return [np.log1p(n), size / n, upper / (upper + lower + 1), high / size, counts[48:58].sum() / size,
            np.sqrt(counts[_MARKS].sum() / size), np.sqrt(counts[33] / size), counts[_STOPS].sum() / n,
            np.mean(words[1:] == words[:-1]) if n > 1 else 0.0,
            len(np.unique(words)) / n, len(np.unique(lines)) / len(lines)]


def _statistics(texts: list[str | None]) -> list[pa.Array]:
    rows = np.array([text_statistics(t) for t in texts], np.float64)
    return [pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))]


class QualityModel:
    """Fitted weights; ``score`` needs numpy only."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, seed: int = 17):
        random = np.random.default_rng(seed)
        self.mean, self.deviation = mean, np.where(deviation > 1e-9, deviation, 1.0)
        self.directions = random.normal(0, 1 / WIDTH, (len(mean), FEATURES))
        self.phases = random.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.edges, self.levels = np.zeros(1), np.zeros(1)

    def features(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.deviation, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.edges, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence, by pooling neighbours that are out of order."""
    blocks: list[list[float]] = []
    for v, w in zip(values, weights):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v2, w2, n2 = blocks.pop()
            v1, w1, n1 = blocks[-1]
            blocks[-1] = [(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _rows(batch: pa.RecordBatch, name: str) -> np.ndarray:
    column = batch.column(name)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def fit_quality(labelled: DataFrame) -> QualityModel | None:
    """Fit on all rows of ``labelled`` (statistics array<double>, label 0 or 1). None without rows.

    The driver gets sums only: two moments for each statistic, one row of the normal
    equations for each feature, and counts for each score bin."""
    spark = labelled.sparkSession
    width = len(text_statistics(None))
    values = [F.col("statistics")[i] for i in range(width)]
    moments = labelled.agg(F.count("*"), *map(F.avg, values), *map(F.stddev_pop, values)).first()
    if not moments[0]:
        return None
    model = QualityModel(np.array(moments[1:1 + width]), np.array(moments[1 + width:]))
    shared = spark.sparkContext.broadcast(model)

    def partial_sums(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                x = shared.value.features(_rows(batch, "statistics"))
                y = batch.column("label").to_numpy(zero_copy_only=False).astype(float)
                total += x.T @ np.hstack([x, y[:, None]])
        if total.any():
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(total)), "sums": list(total)})

    def added(key, table):
        total = np.sum([np.array(r) for r in table.column("sums").to_pylist()], axis=0)
        return pa.Table.from_pydict({"i": [key[0].as_py()], "sums": [total]})

    sums = labelled.select("statistics", "label").mapInArrow(partial_sums, "i long, sums array<double>") \
        .groupBy("i").applyInArrow(added, "i long, sums array<double>")
    total = np.array([r["sums"] for r in sorted(sums.collect(), key=lambda r: r["i"])])
    model.weights = np.linalg.solve(total[:, :-1] + np.eye(FEATURES + 1) * PENALTY * moments[0], total[:, -1])
    shared = spark.sparkContext.broadcast(model)

    def binned(batches):
        for batch in batches:
            raw = shared.value.raw(_rows(batch, "statistics")) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([pa.array(np.clip((raw + 1) / 3 * BINS, 0, BINS - 1).astype(np.int64)),
                                              batch.column("label").cast(pa.int64())], names=["bin", "label"])

    bins = labelled.select("statistics", "label").mapInArrow(binned, "bin long, label long") \
        .groupBy("bin").agg(F.count("*"), F.avg("label")).sort("bin").collect()
    model.edges = (np.array([r[0] for r in bins]) + 0.5) / BINS * 3 - 1
    model.levels = isotonic(np.array([r[2] for r in bins]), np.array([r[1] for r in bins], float))
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> tuple[QualityModel | None, DataFrame]:
    """The fitted model, and (doc_id, statistics) of every document.

    Labels count where ``learn_from`` (a condition on doc_id) holds and ``quality`` is 0 or 1;
    a document labelled twice counts twice."""
    known = stage(map_texts(docs, _statistics, "statistics array<double>"), "quality")
    labels = labels.where(F.col("quality").isin(0, 1))
    if learn_from is not None:
        labels = labels.where(learn_from)
    labelled = known.join(labels.select("doc_id", F.col("quality").cast("int").alias("label")), "doc_id")
    return fit_quality(labelled), known


def scores(model: QualityModel | None, rows: np.ndarray) -> np.ndarray:
    """Scores of rows of statistics. Without any label, every score is 1: nothing speaks
    against a text."""
    return model.score(rows) if model else np.ones(len(rows))


def text_scores(model: QualityModel | None, texts: list[str | None]) -> np.ndarray:
    """Scores of texts; null and empty ones are scored like any other, by their statistics."""
    return scores(model, np.array([text_statistics(t) for t in texts]))


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """doc_id and ``score``, the calibrated chance that a document is labelled good."""
    model, known = learn_quality(docs, labels, learn_from)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(scores(shared.value, _rows(batch, "statistics")))],
                    names=["doc_id", "score"])

    return known.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    return score_quality(load_documents(spark, data_dir), labels, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

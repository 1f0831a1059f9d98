"""Threshold curves and areas of binary scorers.

Rows are first aggregated per distinct score (positives and negatives), then running
totals in descending score order come from the distributed cumulative sum. Each
threshold row also knows the previous threshold's totals (its running totals minus its
own counts), so the trapezoid areas are a plain sum over rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import ordered_cumsum


def _fbeta(p, r, beta: float):
    b2 = beta * beta
    return F.when((p + r) > 0, (1 + b2) * p * r / (b2 * p + r)).otherwise(0.0)


def binary_curve(scored: DataFrame, score: str = "score", label: str = "label", betas=(1.0, 2.0)) -> DataFrame:
    """One row per distinct score ``t`` (rows with score ≥ t are predicted positive):
    ``threshold, pos, neg, tp, fp, precision, recall, fpr, f1, f2, P, N``."""
    per = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.sum(F.when(F.col(label) > 0.5, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) > 0.5, 0).otherwise(1)).cast("long").alias("neg"))
    cum = ordered_cumsum(per, [F.col("threshold").desc()], ["pos", "neg"])
    positives = per.select(F.sum("pos")).scalar()
    negatives = per.select(F.sum("neg")).scalar()
    out = cum.select("threshold", "pos", "neg", F.col("pos_cum").alias("tp"), F.col("neg_cum").alias("fp"),
                     positives.alias("P"), negatives.alias("N"))
    out = out.select("*",
                     (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                     F.try_divide(F.col("tp"), F.col("P")).alias("recall"),
                     F.try_divide(F.col("fp"), F.col("N")).alias("fpr"))
    for b in betas:
        out = out.withColumn(f"f{int(b) if float(b).is_integer() else b}", _fbeta(F.col("precision"), F.col("recall"), b))
    return out


def binary_areas(curve: DataFrame) -> DataFrame:
    """Areas under ROC (from (0, 0)) and PR (from (0, precision at the top threshold))."""
    prev_tp = F.col("tp") - F.col("pos")
    prev_fp = F.col("fp") - F.col("neg")
    prev_recall = F.try_divide(prev_tp, F.col("P"))
    prev_fpr = F.try_divide(prev_fp, F.col("N"))
    prev_precision = F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(F.col("precision"))
    roc = (F.col("fpr") - prev_fpr) * (F.col("recall") + prev_recall) / 2
    pr = (F.col("recall") - prev_recall) * (F.col("precision") + prev_precision) / 2
    return curve.agg(F.sum(roc).alias("auc_roc"), F.sum(pr).alias("auc_pr"))

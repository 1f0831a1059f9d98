"""Evaluation metrics computed as aggregates over scored tables.

Each returns a long table ``(metric, k, value)`` or ``(metric, value)`` built with
aggregations, so only the few metric rows are ever small; nothing is collected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ideal_dcg(k: int) -> Column:
    """``ideal[m]`` = Σ_{i=1..m} 1/log2(i+1) for m = 0..k, as an array literal."""
    vals, acc = [0.0], 0.0
    for i in range(1, k + 1):
        acc += 1.0 / math.log2(i + 1)
        vals.append(acc)
    return F.array(*[F.lit(v) for v in vals])


def ranking_metric_rows(lists: DataFrame, relevant: DataFrame, ks=(1, 3, 5), map_k: int | None = None,
                        user: str = "user", item: str = "item", pos: str = "pos") -> DataFrame:
    """Precision@k, NDCG@k and MAP of ranked lists against relevant sets.

    ``lists``: one row per (user, 1-based position, item); ``relevant``: (user, item).
    Users are those with a list; a user with no relevant items scores 0 on all.
    MAP sums precision at each relevant position of the whole list, divided by the
    number of relevant items. Rows: ``(precision, k)``, ``(ndcg, k)`` and
    ``(map, map_k)``.
    """
    rel = relevant.select(F.col(user).alias("_u"), F.col(item).alias("_i")).distinct().withColumn("_hit", F.lit(1))
    nrel = rel.groupBy("_u").agg(F.count(F.lit(1)).alias("_nrel"))
    hits = (lists.select(F.col(user).alias("_u"), F.col(pos).alias("_p"), F.col(item).alias("_i"))
            .join(rel, ["_u", "_i"], "left").withColumn("_hit", F.coalesce("_hit", F.lit(0))))
    w = Window.partitionBy("_u").orderBy("_p").rowsBetween(Window.unboundedPreceding, 0)
    hits = hits.withColumn("_cum", F.sum("_hit").over(w))
    aggs = []
    for k in ks:
        aggs.append(F.sum(F.when(F.col("_p") <= k, F.col("_hit")).otherwise(0)).alias(f"_h{k}"))
        aggs.append(F.sum(F.when(F.col("_p") <= k, F.col("_hit") / F.log2(F.col("_p") + 1)).otherwise(0.0)).alias(f"_d{k}"))
    aggs.append(F.sum(F.when(F.col("_hit") == 1, F.col("_cum") / F.col("_p")).otherwise(0.0)).alias("_ap"))
    per_user = hits.groupBy("_u").agg(*aggs).join(nrel, "_u", "left").withColumn("_nrel", F.coalesce("_nrel", F.lit(0)))
    cols = []
    for k in ks:
        ideal = F.element_at(_ideal_dcg(k), F.least(F.col("_nrel"), F.lit(k)).cast("int") + 1)
        cols.append(F.avg(F.when(F.col("_nrel") > 0, F.col(f"_h{k}") / k).otherwise(0.0)).alias(f"precision_{k}"))
        cols.append(F.avg(F.when(F.col("_nrel") > 0, F.col(f"_d{k}") / ideal).otherwise(0.0)).alias(f"ndcg_{k}"))
    cols.append(F.avg(F.when(F.col("_nrel") > 0, F.col("_ap") / F.col("_nrel")).otherwise(0.0)).alias("map"))
    wide = per_user.agg(*cols)
    entries = []
    for k in ks:
        entries += [F.struct(F.lit("precision").alias("metric"), F.lit(k).alias("k"), F.col(f"precision_{k}").alias("value")),
                    F.struct(F.lit("ndcg").alias("metric"), F.lit(k).alias("k"), F.col(f"ndcg_{k}").alias("value"))]
    entries.append(F.struct(F.lit("map").alias("metric"), F.lit(map_k).cast("int").alias("k"), F.col("map").alias("value")))
    return wide.select(F.explode(F.array(*entries)).alias("m")).select("m.metric", "m.k", "m.value")


def multilabel_metric_rows(predicted: DataFrame, truth: DataFrame, user: str = "user", item: str = "item") -> DataFrame:
    """Multilabel metrics of predicted versus true item sets, per user with both sets non-empty.

    Rows ``(metric, value)`` for precision, recall, f1, accuracy, hamming_loss,
    subset_accuracy, micro_precision, micro_recall and micro_f1.
    """
    p = predicted.select(F.col(user).alias("_u"), F.col(item).alias("_i")).distinct().withColumn("_p", F.lit(1))
    t = truth.select(F.col(user).alias("_u"), F.col(item).alias("_i")).distinct().withColumn("_t", F.lit(1))
    both_users = p.select("_u").distinct().join(t.select("_u").distinct(), "_u")
    pt = p.join(t, ["_u", "_i"], "full").join(both_users, "_u", "left_semi").fillna(0, ["_p", "_t"])
    per_user = pt.groupBy("_u").agg(F.sum("_p").alias("np"), F.sum("_t").alias("nt"),
                                    F.sum(F.col("_p") * F.col("_t")).alias("ni"), F.count(F.lit(1)).alias("nu"))
    n_labels = pt.select("_i").distinct().select(F.count(F.lit(1))).scalar()
    s = per_user.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("ni") / F.col("np")).alias("precision"),
        F.avg(F.col("ni") / F.col("nt")).alias("recall"),
        F.avg(2 * F.col("ni") / (F.col("np") + F.col("nt"))).alias("f1"),
        F.avg(F.col("ni") / F.col("nu")).alias("accuracy"),
        F.sum(F.col("np") + F.col("nt") - 2 * F.col("ni")).alias("sym"),
        F.avg(F.when((F.col("ni") == F.col("np")) & (F.col("ni") == F.col("nt")), 1.0).otherwise(0.0)).alias("subset_accuracy"),
        F.sum("ni").alias("sni"), F.sum("np").alias("snp"), F.sum("nt").alias("snt"),
    )
    s = s.select("*", F.try_divide(F.col("sym"), F.col("n") * n_labels).alias("hamming_loss"),
                 F.try_divide(F.col("sni"), F.col("snp")).alias("micro_precision"),
                 F.try_divide(F.col("sni"), F.col("snt")).alias("micro_recall"))
    s = s.withColumn("micro_f1", F.when(F.col("micro_precision") + F.col("micro_recall") > 0,
                                        2 * F.col("micro_precision") * F.col("micro_recall")
                                        / (F.col("micro_precision") + F.col("micro_recall"))).otherwise(0.0))
    names = ["precision", "recall", "f1", "accuracy", "hamming_loss", "subset_accuracy",
             "micro_precision", "micro_recall", "micro_f1"]
    entries = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in names]
    return s.select(F.explode(F.array(*entries)).alias("m")).select("m.metric", "m.value")


def label_metric_rows(predicted: DataFrame, truth: DataFrame, user: str = "user", item: str = "item") -> DataFrame:
    """``item, precision, recall, f1`` of each item as a label, over the users with both sets
    non-empty; a figure without a denominator is 0."""
    sides = [df.select(F.col(user).alias("_u"), F.col(item).alias(item), F.lit(p).alias("p"), F.lit(1 - p).alias("t"))
             for df, p in ((predicted, 1), (truth, 0))]
    flags = sides[0].union(sides[1]).groupBy("_u", item).agg(F.max("p").alias("p"), F.max("t").alias("t"))
    users = flags.groupBy("_u").agg(F.max("p").alias("p"), F.max("t").alias("t")).where("p = 1 and t = 1").select("_u")
    n = flags.join(users, "_u", "left_semi").groupBy(item).agg(
        F.sum("p").alias("p"), F.sum("t").alias("t"), F.sum(F.col("p") * F.col("t")).alias("b"))
    share = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    return n.select(item, share(F.col("b"), F.col("p")).alias("precision"), share(F.col("b"), F.col("t")).alias("recall"),
                    share(2 * F.col("b"), F.col("p") + F.col("t")).alias("f1"))

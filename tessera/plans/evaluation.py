"""Evaluation jobs: binary curves and areas, multiclass and regression metrics, over
fixed scoring rules of passage speed points so each has an exact expected value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.curves import binary_areas, binary_curve
from tessera.plans.points import speed_points, speed_rows, with_colour_label


def _slow_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-vehicle label with score −speed (slower is more likely heavy)."""
    return speed_points(spark, data_dir).select((-F.col("speed_kmh")).alias("score"), F.col("y").alias("label"))


def binary_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1, F2 and false-positive rate at every score threshold."""
    c = binary_curve(_slow_scores(spark, data_dir))
    return c.select("threshold", "tp", "fp", "precision", "recall", "fpr", "f1", "f2")


def binary_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas under the ROC and precision-recall curves of the slow-vehicle score."""
    return binary_areas(binary_curve(_slow_scores(spark, data_dir)))


def _rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, _ = with_colour_label(speed_points(spark, data_dir))
    pred = F.when((F.col("lane_no") <= 2) & (F.col("speed_kmh") < 35), 1.0).otherwise(0.0)
    return pts.select(F.col("label").cast("double").alias("label"), pred.alias("prediction"))


def confusion_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("cnt"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (colour index, rule prediction)."""
    return confusion_counts(_rule_predictions(spark, data_dir))


def multiclass_rows(scored: DataFrame) -> DataFrame:
    """Accuracy, error, per-class and weighted precision, recall, F1 and FPR.

    Everything is derived from the confusion counts, a table of at most
    classes² rows, with aggregates.
    """
    conf = confusion_counts(scored).persist()
    classes = conf.select(F.col("label").alias("c")).union(conf.select(F.col("prediction").alias("c"))).distinct()
    truth = conf.groupBy(F.col("label").alias("c")).agg(F.sum("cnt").alias("true_c"))
    predicted = conf.groupBy(F.col("prediction").alias("c")).agg(F.sum("cnt").alias("pred_c"))
    correct = conf.where(F.col("label") == F.col("prediction")).select(F.col("label").alias("c"), F.col("cnt").alias("tp"))
    n = conf.select(F.sum("cnt")).scalar()
    per = (classes.join(truth, "c", "left").join(predicted, "c", "left").join(correct, "c", "left")
           .fillna(0, ["true_c", "pred_c", "tp"]))
    per = per.select("c", "true_c",
                     F.when(F.col("pred_c") > 0, F.col("tp") / F.col("pred_c")).otherwise(0.0).alias("precision"),
                     F.when(F.col("true_c") > 0, F.col("tp") / F.col("true_c")).otherwise(0.0).alias("recall"),
                     F.when(n - F.col("true_c") > 0, (F.col("pred_c") - F.col("tp")) / (n - F.col("true_c")))
                     .otherwise(0.0).alias("fpr"), "tp")
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
                         .otherwise(0.0))
    names = ["precision", "recall", "f1", "fpr"]
    per_rows = per.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col("c").alias("class"),
                                                       F.col(m).alias("value")) for m in names])).alias("m"))
    totals = per.agg(F.sum("tp").alias("tp"), F.sum("true_c").alias("n"),
                     *[F.sum(F.col(m) * F.col("true_c")).alias(f"_w_{m}") for m in names])
    totals = totals.select("tp", "n", *[(F.col(f"_w_{m}") / F.col("n")).alias(f"weighted_{m}") for m in names])
    overall = [F.struct(F.lit("accuracy").alias("metric"), F.lit(None).cast("double").alias("class"),
                        (F.col("tp") / F.col("n")).alias("value")),
               F.struct(F.lit("error").alias("metric"), F.lit(None).cast("double").alias("class"),
                        (1 - F.col("tp") / F.col("n")).alias("value"))]
    overall += [F.struct(F.lit(f"weighted_{m}").alias("metric"), F.lit(None).cast("double").alias("class"),
                         F.col(f"weighted_{m}").alias("value")) for m in names]
    tot_rows = totals.select(F.explode(F.array(*overall)).alias("m"))
    return per_rows.union(tot_rows).select("m.metric", "m.class", "m.value")


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiclass metrics of the lane-and-speed rule against the colour index."""
    return multiclass_rows(_rule_predictions(spark, data_dir))


def regression_rows(scored: DataFrame) -> DataFrame:
    """MSE, RMSE, R², MAE and explained variance of ``prediction`` against ``label``."""
    mean_label = F.lit(scored.agg(F.avg("label")).first()[0])
    err = F.col("label") - F.col("prediction")
    s = scored.agg(F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                   F.sum(err * err).alias("sse"), F.sum((F.col("label") - mean_label) ** 2).alias("sst"),
                   F.avg((F.col("prediction") - mean_label) ** 2).alias("explained_variance"))
    s = s.select("*", F.sqrt("mse").alias("rmse"), (1 - F.try_divide(F.col("sse"), F.col("sst"))).alias("r2"))
    names = ["mse", "rmse", "r2", "mae", "explained_variance"]
    return s.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                                        for m in names])).alias("m")).select("m.metric", "m.value")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the rule ``30 + 9·lane`` as a speed prediction over all speed rows."""
    rows = speed_rows(spark, data_dir).select("label", (30.0 + 9.0 * F.col("lane_no")).alias("prediction"))
    return regression_rows(rows)


# DuckDB statements of exact results, used to test the jobs above.
_SPEED_POINTS = """SELECT DISTINCT clxxbh, lane_no, speed_kmh, plate_color FROM passages
  WHERE lane_no IS NOT NULL AND speed_kmh IS NOT NULL AND plate_color IS NOT NULL AND speed_kmh <= 200"""

CONFUSION_MATRIX_SQL = f"""
WITH p AS ({_SPEED_POINTS}),
idx AS (SELECT plate_color, (row_number() OVER (ORDER BY count(*) DESC, plate_color) - 1)::DOUBLE AS label
        FROM p GROUP BY plate_color)
SELECT label, (CASE WHEN lane_no <= 2 AND speed_kmh < 35 THEN 1.0 ELSE 0.0 END)::DOUBLE AS prediction, count(*) AS cnt
FROM p JOIN idx USING (plate_color) GROUP BY ALL
"""

REGRESSION_METRICS_SQL = f"""
WITH r AS (SELECT speed_kmh AS label, 30.0 + 9.0 * lane_no AS prediction,
                  (SELECT avg(speed_kmh) FROM ({_SPEED_POINTS})) AS ml
           FROM ({_SPEED_POINTS})),
s AS (SELECT avg((label - prediction) ^ 2) AS mse, avg(abs(label - prediction)) AS mae,
             sum((label - prediction) ^ 2) AS sse, sum((label - ml) ^ 2) AS sst, avg((prediction - ml) ^ 2) AS ev
      FROM r)
SELECT 'mse' AS metric, mse AS value FROM s UNION ALL SELECT 'rmse', sqrt(mse) FROM s
UNION ALL SELECT 'r2', 1 - sse / sst FROM s UNION ALL SELECT 'mae', mae FROM s
UNION ALL SELECT 'explained_variance', ev FROM s
"""

_CURVE = f"""
WITH p AS (SELECT -speed_kmh AS score, CASE WHEN plate_color = 'yellow' THEN 1 ELSE 0 END AS y FROM ({_SPEED_POINTS})),
g AS (SELECT score AS threshold, sum(y) AS pos, sum(1 - y) AS neg FROM p GROUP BY score),
c AS (SELECT threshold, pos, neg, sum(pos) OVER (ORDER BY threshold DESC) AS tp, sum(neg) OVER (ORDER BY threshold DESC) AS fp,
             sum(pos) OVER () AS pp, sum(neg) OVER () AS nn FROM g),
k AS (SELECT threshold, tp, fp, pos, neg, pp, nn, tp::DOUBLE / (tp + fp) AS precision, tp::DOUBLE / pp AS recall,
             fp::DOUBLE / nn AS fpr FROM c)
"""

BINARY_CURVES_SQL = _CURVE + """
SELECT threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, precision, recall, fpr,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
  CASE WHEN precision + recall > 0 THEN 5 * precision * recall / (4 * precision + recall) ELSE 0.0 END AS f2
FROM k
"""

BINARY_AUC_SQL = _CURVE + """,
l AS (SELECT recall, fpr, precision,
             coalesce(lag(recall) OVER (ORDER BY threshold DESC), 0) AS r0,
             coalesce(lag(fpr) OVER (ORDER BY threshold DESC), 0) AS f0,
             coalesce(lag(precision) OVER (ORDER BY threshold DESC), first(precision) OVER (ORDER BY threshold DESC)) AS p0
      FROM k)
SELECT sum((fpr - f0) * (recall + r0) / 2) AS auc_roc, sum((recall - r0) * (precision + p0) / 2) AS auc_pr FROM l
"""

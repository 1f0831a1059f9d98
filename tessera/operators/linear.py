"""Linear models trained by explicit gradient loops, and two user-defined estimators.

Each gradient step is one distributed aggregate over the points; only the weight
vector (a few doubles) lives on the Spark driver. Least squares needs no loop over the data
at all: its gradient depends on the points only through ``XᵀX / n`` and ``Xᵀy / n``,
which one aggregate computes, after which the steps are small matrix products.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _dot(x: Column, w) -> Column:
    out = F.lit(0.0)
    for i, wi in enumerate(w):
        out = out + x[i] * F.lit(float(wi))
    return out


def logistic_gradient_descent(points: DataFrame, iterations: int = 10, w0=None, step: float = 1.0,
                              x: str = "x", y: str = "y") -> list[float]:
    """Labels ±1 (``y`` > 0.5 is +1), no intercept:
    ``w ← w − step · Σ (σ(s·w·x) − 1)·s·x``, summed over all points."""
    width = len(points.select(x).first()[0])
    w = np.zeros(width) if w0 is None else np.asarray(w0, dtype=float)
    pts = points.select(F.col(x).alias("x"), F.when(F.col(y) > 0.5, 1.0).otherwise(-1.0).alias("s")).persist()
    for _ in range(iterations):
        coef = (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("s") * _dot(F.col("x"), w))) - 1.0) * F.col("s")
        grad = pts.agg(*[F.sum(coef * F.col("x")[i]) for i in range(width)]).first()
        w = w - step * np.asarray([g or 0.0 for g in grad])
    pts.unpersist()
    return [float(v) for v in w]


def logistic_sgd(points: DataFrame, iterations: int = 20, step: float = 1.0, x: str = "x", y: str = "y") -> list[float]:
    """Labels 0/1, no intercept: ``w ← w − (step/√t) · mean (σ(w·x) − y)·x`` over all points."""
    width = len(points.select(x).first()[0])
    w = np.zeros(width)
    pts = points.select(F.col(x).alias("x"), F.col(y).cast("double").alias("y")).persist()
    for t in range(1, iterations + 1):
        coef = F.lit(1.0) / (F.lit(1.0) + F.exp(-_dot(F.col("x"), w))) - F.col("y")
        grad = pts.agg(*[F.avg(coef * F.col("x")[i]) for i in range(width)]).first()
        w = w - (step / math.sqrt(t)) * np.asarray([g or 0.0 for g in grad])
    pts.unpersist()
    return [float(v) for v in w]


def least_squares_sgd(points: DataFrame, iterations: int = 100, step: float = 1.0,
                      x: str = "x", y: str = "y") -> list[float]:
    """No intercept: ``w ← w − (step/√t) · mean (w·x − y)·x``, from one pass over the data."""
    width = len(points.select(x).first()[0])
    xs = [F.col(x)[i] for i in range(width)]
    aggs = [F.avg(xs[i] * xs[j]) for i in range(width) for j in range(width)]
    aggs += [F.avg(xs[i] * F.col(y)) for i in range(width)]
    stats = points.agg(*aggs).first()
    gram = np.asarray(stats[: width * width], dtype=float).reshape(width, width)
    xty = np.asarray(stats[width * width:], dtype=float)
    w = np.zeros(width)
    for t in range(1, iterations + 1):
        w = w - (step / math.sqrt(t)) * (gram @ w - xty)
    return [float(v) for v in w]


class HasWeights(Params):
    weights = Param(Params._dummy(), "weights", "linear weights", typeConverter=TypeConverters.toListFloat)

    def getWeights(self):
        return self.getOrDefault(self.weights)


class LinearClassifierModel(Model, HasFeaturesCol, HasPredictionCol, HasWeights, DefaultParamsReadable,
                            DefaultParamsWritable):
    """Scores ``w·x``: raw prediction ``(−w·x, w·x)``, prediction 1.0 when ``w·x > 0``.
    Features are an ``array<double>`` column."""

    rawPredictionCol = Param(Params._dummy(), "rawPredictionCol", "raw prediction column",
                             typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featuresCol="x", predictionCol="prediction", rawPredictionCol="raw", weights=None):
        super().__init__()
        self._setDefault(featuresCol="x", predictionCol="prediction", rawPredictionCol="raw", weights=[])
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin = _dot(F.col(self.getFeaturesCol()), self.getWeights())
        return dataset.withColumn(self.getOrDefault(self.rawPredictionCol), F.array(-margin, margin)).withColumn(
            self.getPredictionCol(), F.when(margin > 0, 1.0).otherwise(0.0))


class LinearClassifier(Estimator, HasFeaturesCol, HasLabelCol, HasMaxIter, DefaultParamsReadable,
                       DefaultParamsWritable):
    """A user-defined estimator: logistic loss by summed-gradient descent from zero weights."""

    @keyword_only
    def __init__(self, *, featuresCol="x", labelCol="y", maxIter=100):
        super().__init__()
        self._setDefault(featuresCol="x", labelCol="y", maxIter=100)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> LinearClassifierModel:
        w = logistic_gradient_descent(dataset, self.getMaxIter(), x=self.getFeaturesCol(), y=self.getLabelCol())
        return LinearClassifierModel(featuresCol=self.getFeaturesCol(), weights=w)


class ClosedFormNaiveBayesModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Multinomial naive Bayes scoring ``argmax_c prior_c + Σ_j f_j·θ_cj`` (ties to the lower class)."""

    priors = Param(Params._dummy(), "priors", "log class priors", typeConverter=TypeConverters.toListFloat)
    thetas = Param(Params._dummy(), "thetas", "log feature probabilities, row-major by class",
                   typeConverter=TypeConverters.toListFloat)
    classes = Param(Params._dummy(), "classes", "class values", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, featuresCol="f", predictionCol="prediction", priors=None, thetas=None, classes=None):
        super().__init__()
        self._setDefault(featuresCol="f", predictionCol="prediction", priors=[], thetas=[], classes=[])
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        priors, classes = self.getOrDefault(self.priors), self.getOrDefault(self.classes)
        thetas = self.getOrDefault(self.thetas)
        width = len(thetas) // max(len(classes), 1)
        f = F.col(self.getFeaturesCol())
        scores = [F.lit(priors[c]) + _dot(f, thetas[c * width:(c + 1) * width]) for c in range(len(classes))]
        best = F.array_position(F.array(*scores), F.array_max(F.array(*scores)))
        return dataset.withColumn(self.getPredictionCol(),
                                  F.element_at(F.array(*[F.lit(v) for v in classes]), best.cast("int")))


class ClosedFormNaiveBayes(Estimator, HasFeaturesCol, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    """Multinomial naive Bayes in closed form from per-class feature sums (one aggregate).

    ``prior_c = ln(n_c / n)``; ``θ_cj = ln((Σ f_j + λ) / (Σ f + λ·d))`` over class ``c``.
    """

    smoothing = Param(Params._dummy(), "smoothing", "additive smoothing", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, featuresCol="f", labelCol="label", smoothing=1.0):
        super().__init__()
        self._setDefault(featuresCol="f", labelCol="label", smoothing=1.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ClosedFormNaiveBayesModel:
        fcol, lcol = self.getFeaturesCol(), self.getLabelCol()
        width = len(dataset.select(fcol).first()[0])
        rows = dataset.groupBy(lcol).agg(F.count(F.lit(1)).alias("n"),
                                         *[F.sum(F.col(fcol)[j]).alias(f"s{j}") for j in range(width)]).collect()
        rows = sorted(rows, key=lambda r: r[lcol])
        lam = self.getOrDefault(self.smoothing)
        total = sum(r["n"] for r in rows)
        priors, thetas = [], []
        for r in rows:
            sums = [float(r[f"s{j}"] or 0.0) for j in range(width)]
            priors.append(math.log(r["n"] / total))
            denom = sum(sums) + lam * width
            thetas += [math.log((s + lam) / denom) for s in sums]
        return ClosedFormNaiveBayesModel(featuresCol=fcol, priors=priors, thetas=thetas,
                                         classes=[float(r[lcol]) for r in rows])


def l2_logistic_newton(points: DataFrame, reg: float = 0.1, max_iter: int = 20, tol: float = 1e-4,
                       x: str = "x", y: str = "y"):
    """Minimise ``mean log-loss + reg/2·‖w‖²`` with no separate intercept (a constant
    slot in ``x`` is penalised like any other weight).

    Newton steps: each iteration is one aggregate of the loss, gradient and Hessian
    (``d + d² + 1`` sums); the Spark driver solves the ``d × d`` system. Stops when the
    objective changes by less than ``tol`` relative. Returns ``(w, objective history)``.
    """
    width = len(points.select(x).first()[0])
    pts = points.select(F.col(x).alias("x"), F.col(y).cast("double").alias("y")).persist()
    w = np.zeros(width)
    history: list[float] = []
    for _ in range(max_iter):
        z = _dot(F.col("x"), w)
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
        loss = F.log1p(F.exp(-F.abs(z))) + F.greatest(z, F.lit(0.0)) - F.col("y") * z
        aggs = [F.avg(loss)] + [F.avg((p - F.col("y")) * F.col("x")[i]) for i in range(width)]
        aggs += [F.avg(p * (1 - p) * F.col("x")[i] * F.col("x")[j]) for i in range(width) for j in range(width)]
        r = pts.agg(*aggs).first()
        objective = float(r[0]) + 0.5 * reg * float(w @ w)
        history.append(objective)
        grad = np.asarray(r[1:1 + width], dtype=float) + reg * w
        hess = np.asarray(r[1 + width:], dtype=float).reshape(width, width) + reg * np.eye(width)
        w = w - np.linalg.solve(hess, grad)
        if len(history) > 1 and abs(history[-2] - history[-1]) <= tol * abs(history[-1]):
            break
    pts.unpersist()
    return [float(v) for v in w], history

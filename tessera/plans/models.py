"""Model jobs: classifiers and regressors of passages, clustering of embeddings,
text classification, tuning and model persistence.

Each job returns its scored rows; the ``*_report`` forms also return the fitted model
and the figures a data team reads (coefficients, errors, tree descriptions).
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       MultilayerPerceptronClassifier, OneVsRest, RandomForestClassifier)
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, Tokenizer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (AFTSurvivalRegression, DecisionTreeRegressor, GBTRegressor, IsotonicRegression,
                                   LinearRegression, RandomForestRegressor)
from pyspark.ml.stat import Summarizer
from pyspark.ml.tuning import CrossValidator, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import to_array, to_vector
from tessera.operators.curves import binary_areas, binary_curve
from tessera.operators.linear import (ClosedFormNaiveBayes, ClosedFormNaiveBayesModel, LinearClassifier,
                                      LinearClassifierModel, l2_logistic_newton, least_squares_sgd,
                                      logistic_gradient_descent)
from tessera.operators.linear import logistic_sgd as logistic_sgd_op
from tessera.plans.evaluation import confusion_counts, multiclass_rows
from tessera.plans.features import SPEED_SPLITS, embedding_vectors
from tessera.plans.points import speed_points, speed_rows, with_colour_label
from tessera.session import run_dir
from tessera.sources.tables import load


def _vec_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return speed_points(spark, data_dir).withColumn("features", to_vector("x"))


def _weights(spark: SparkSession, w: list[float]) -> DataFrame:
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(w)], "slot int, weight double")

# ---- gradient loops ---------------------------------------------------------------


def logistic_gradient_descent_weights(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    """Weights after ten full-batch summed-gradient steps, labels ±1, no intercept."""
    return _weights(spark, logistic_gradient_descent(speed_points(spark, data_dir), iterations))


def logistic_sgd(spark: SparkSession, data_dir: str, iterations: int = 20) -> DataFrame:
    """Weights after mean-gradient steps with step 1/√t, labels 0/1, no intercept."""
    return _weights(spark, logistic_sgd_op(speed_points(spark, data_dir), iterations))


def linear_sgd(spark: SparkSession, data_dir: str, iterations: int = 100) -> DataFrame:
    """Least-squares weights of speed/100 on (lane/6, hour/24, yellow) by 100 decaying steps."""
    pts = speed_points(spark, data_dir).select(
        F.array(F.col("lane_no") / 6.0, F.col("hour") / 24.0, F.col("y")).alias("x"),
        (F.col("speed_kmh") / 100.0).alias("y"))
    return _weights(spark, least_squares_sgd(pts, iterations))


def linear_classifier_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user-defined linear classifier: trained, saved, reloaded, then scoring test points."""
    pts = speed_points(spark, data_dir)
    model = LinearClassifier(featuresCol="x", labelCol="y", maxIter=100).fit(pts)
    path = os.path.join(run_dir(spark, "linear_classifier"), "model")
    model.write().overwrite().save(path)
    loaded = LinearClassifierModel.load(path)
    scored = loaded.transform(pts.where("is_test"))
    return scored.select("clxxbh", "raw", "prediction", F.col("y").alias("label"))

# ---- logistic models ----------------------------------------------------------------


def logistic_regression_report(spark: SparkSession, data_dir: str):
    """Elastic-net logistic model of yellow plates; returns (test rows, model, training rows)."""
    pts = _vec_points(spark, data_dir).withColumnRenamed("y", "label")
    train = pts.where(~F.col("is_test"))
    model = LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8).fit(train)
    scored = model.transform(pts.where("is_test"))
    p1 = vector_to_array("probability")[1]
    out = scored.select("clxxbh", "label", p1.alias("probability"),
                        F.when(p1 > 0.5, 1.0).otherwise(0.0).alias("prediction"))
    return out, model, train


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-vehicle (yellow plate) probabilities of test passages from lane, speed and hour."""
    return logistic_regression_report(spark, data_dir)[0]


def logistic_summary_report(spark: SparkSession, data_dir: str):
    """Threshold table of the training probabilities, the best-F1 threshold (set on the
    model), loss history and area under ROC."""
    _, model, train = logistic_regression_report(spark, data_dir)
    probs = model.transform(train).select(vector_to_array("probability")[1].alias("score"), "label")
    curve = binary_curve(probs, betas=(1.0,)).select("threshold", "tp", "fp", "precision", "recall", "fpr", "f1")
    best = curve.orderBy(F.col("f1").desc(), F.col("threshold").desc()).first()["threshold"]
    model.setThreshold(float(best))
    return curve, best, list(model.summary.objectiveHistory), model.summary.areaUnderROC


def logistic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and false-positive rate at every training probability."""
    return logistic_summary_report(spark, data_dir)[0]


def _logistic_l2_fit(spark: SparkSession, data_dir: str):
    pts = speed_points(spark, data_dir).select(
        "clxxbh", F.col("y").alias("label"), F.concat("x", F.array(F.lit(1.0))).alias("features"),
        (F.pmod("clxxbh", F.lit(10)) < 6).alias("train"))
    w, history = l2_logistic_newton(pts.where("train"), reg=0.1, max_iter=20, tol=1e-4, x="features", y="label")
    scored = LinearClassifierModel(featuresCol="features", weights=w).transform(pts.where(~F.col("train")))
    p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("raw")[1]))
    out = scored.select("clxxbh", "label", p1.alias("probability"), F.when(p1 > 0.5, 1.0).otherwise(0.0).alias("prediction"))
    return out, w, history


def logistic_l2_report(spark: SparkSession, data_dir: str):
    """L2 logistic fit with a penalised bias slot on 60% of points; returns (scored rows,
    weights, loss history, area under ROC on the scored rows)."""
    out, w, history = _logistic_l2_fit(spark, data_dir)
    auc = binary_areas(binary_curve(out.select(F.col("probability").alias("score"), "label"))).first()["auc_roc"]
    return out, w, history, auc


def logistic_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of the held-out 40% of points under the L2 logistic fit."""
    return _logistic_l2_fit(spark, data_dir)[0]


def _colour_points(spark: SparkSession, data_dir: str):
    return with_colour_label(_vec_points(spark, data_dir))


def multinomial_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate colour predicted by an unregularised multinomial logistic model."""
    pts, _ = _colour_points(spark, data_dir)
    model = LogisticRegression(family="multinomial", regParam=0.0).fit(pts.where(~F.col("is_test")))
    return model.transform(pts.where("is_test")).select("clxxbh", "label", "prediction")


def _one_vs_rest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, _ = _colour_points(spark, data_dir)
    ovr = OneVsRest(classifier=LogisticRegression(maxIter=100, tol=1e-6), parallelism=4)
    model = ovr.fit(pts.where(~F.col("is_test")))
    return model.transform(pts.where("is_test")).select("clxxbh", "label", "prediction")


def one_vs_rest_report(spark: SparkSession, data_dir: str):
    """One binary logistic model per colour; returns (test rows, confusion matrix, per-class FPR)."""
    out = _one_vs_rest_fit(spark, data_dir).persist()
    conf = confusion_counts(out)
    fpr = multiclass_rows(out).where(F.col("metric") == "fpr")
    return out, conf, fpr


def one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test passages with the colour whose one-against-rest model gives the highest margin."""
    return _one_vs_rest_fit(spark, data_dir)


def naive_bayes_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour-labelled points with 11 counts: one-hot lane 1..6, then one-hot speed band 0..4."""
    pts, _ = _colour_points(spark, data_dir)
    lanes = [F.when(F.col("lane_no") == v, 1.0).otherwise(0.0) for v in range(1, 7)]
    bands = [F.when((F.col("speed_kmh") >= lo) & (F.col("speed_kmh") < hi), 1.0).otherwise(0.0)
             for lo, hi in zip(SPEED_SPLITS[:-1], SPEED_SPLITS[1:])]
    return pts.withColumn("f", F.array(*lanes, *bands))


def naive_bayes_model(spark: SparkSession, data_dir: str):
    rows = naive_bayes_features(spark, data_dir)
    model = ClosedFormNaiveBayes(featuresCol="f", labelCol="label", smoothing=1.0).fit(rows.where(~F.col("is_test")))
    return model, rows


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate colour by multinomial naive Bayes over lane and speed-band indicators."""
    model, rows = naive_bayes_model(spark, data_dir)
    return model.transform(rows.where("is_test")).select("clxxbh", "label", "prediction")


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes predictions before and after saving and loading the model."""
    model, rows = naive_bayes_model(spark, data_dir)
    path = os.path.join(run_dir(spark, "model_round_trip"), "model")
    model.write().overwrite().save(path)
    loaded = ClosedFormNaiveBayesModel.load(path)
    test = rows.where("is_test")
    before = model.transform(test).select("clxxbh", F.col("prediction").alias("prediction_before"))
    after = loaded.transform(test).select("clxxbh", F.col("prediction").alias("prediction_after"))
    return before.join(after, "clxxbh")


def mlp_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate colour by a 3-5-4-K feed-forward network."""
    pts, labels = _colour_points(spark, data_dir)
    mlp = MultilayerPerceptronClassifier(layers=[3, 5, 4, len(labels)], blockSize=128, maxIter=100, seed=1234)
    model = mlp.fit(pts.where(~F.col("is_test")))
    return model.transform(pts.where("is_test")).select("clxxbh", "label", "prediction")

# ---- trees ------------------------------------------------------------------------


def _tree_pipeline(classifier, labels: list[str], max_categories: int = 4) -> Pipeline:
    assembler = VectorAssembler(inputCols=["lane_d", "speed_kmh", "hour_d"], outputCol="raw")
    indexer = VectorIndexer(inputCol="raw", outputCol="features", maxCategories=max_categories)
    restore = IndexToString(inputCol="prediction", outputCol="predicted_color", labels=labels)
    return Pipeline(stages=[assembler, indexer, classifier, restore])


def _tree_inputs(spark: SparkSession, data_dir: str):
    pts, labels = _colour_points(spark, data_dir)
    pts = pts.drop("features").withColumn("lane_d", F.col("lane_no").cast("double")).withColumn("hour_d", F.col("hour").cast("double"))
    return pts, labels


def _classifier_fit(spark: SparkSession, data_dir: str, classifier):
    pts, labels = _tree_inputs(spark, data_dir)
    model = _tree_pipeline(classifier, labels).fit(pts.where(~F.col("is_test")))
    out = model.transform(pts.where("is_test")).select("clxxbh", "label", "prediction", "predicted_color")
    return out, model


def _test_error(out: DataFrame) -> float:
    return out.agg(F.avg(F.when(F.col("label") != F.col("prediction"), 1.0).otherwise(0.0))).first()[0]


def _classifier_report(spark: SparkSession, data_dir: str, classifier):
    out, model = _classifier_fit(spark, data_dir, classifier)
    out = out.persist()
    return out, _test_error(out), model.stages[2].toDebugString


def tree_classifier_report(spark: SparkSession, data_dir: str):
    """Decision tree for plate colour; returns (test rows, test error, tree description)."""
    return _classifier_report(spark, data_dir, DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32))


def tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test passages with the decision tree's predicted colour."""
    return _classifier_fit(spark, data_dir, DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32))[0]


def forest_classifier_report(spark: SparkSession, data_dir: str):
    """Random forest of three trees for plate colour; returns (test rows, error, description)."""
    rf = RandomForestClassifier(numTrees=3, maxDepth=5, impurity="gini", seed=12345)
    return _classifier_report(spark, data_dir, rf)


def forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test passages with the random forest's predicted colour."""
    rf = RandomForestClassifier(numTrees=3, maxDepth=5, impurity="gini", seed=12345)
    return _classifier_fit(spark, data_dir, rf)[0]


def _gbt_classifier_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = speed_points(spark, data_dir).select(
        "clxxbh", "is_test", F.col("y").alias("label"),
        to_vector(F.array(F.col("lane_no").cast("double"), "speed_kmh", F.col("hour").cast("double"))).alias("features"))
    model = GBTClassifier(maxIter=10, maxDepth=5, seed=1).fit(pts.where(~F.col("is_test")))
    return model.transform(pts.where("is_test")).select("clxxbh", "label", "prediction")


def gbt_classifier_report(spark: SparkSession, data_dir: str):
    """Boosted trees for yellow plates from (lane, speed, hour); returns (test rows, error)."""
    out = _gbt_classifier_fit(spark, data_dir).persist()
    return out, _test_error(out)


def gbt_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test passages with the boosted trees' heavy-vehicle prediction."""
    return _gbt_classifier_fit(spark, data_dir)


def _regression_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return speed_rows(spark, data_dir).withColumn("features", to_vector("f"))


def _regressor_fit(spark: SparkSession, data_dir: str, regressor):
    rows = _regression_rows(spark, data_dir)
    model = regressor.fit(rows.where(~F.col("is_test")))
    return model.transform(rows.where("is_test")).select("clxxbh", "label", "prediction"), model


def _regressor_report(spark: SparkSession, data_dir: str, regressor):
    out, model = _regressor_fit(spark, data_dir, regressor)
    out = out.persist()
    mse = out.agg(F.avg((F.col("label") - F.col("prediction")) ** 2)).first()[0]
    return out, mse, model


def tree_regressor_report(spark: SparkSession, data_dir: str):
    """Regression tree of speed; returns (test rows, test MSE, tree description)."""
    out, mse, model = _regressor_report(spark, data_dir, DecisionTreeRegressor(maxDepth=5, maxBins=32))
    return out, mse, model.toDebugString


def tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test passages with the regression tree's predicted speed."""
    return _regressor_fit(spark, data_dir, DecisionTreeRegressor(maxDepth=5, maxBins=32))[0]


def forest_regressor_report(spark: SparkSession, data_dir: str):
    """Random-forest regression of speed; returns (test rows, test MSE, model)."""
    return _regressor_report(spark, data_dir, RandomForestRegressor(numTrees=3, maxDepth=4, seed=12345))


def forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest regression of speed (three trees, depth 4)."""
    return _regressor_fit(spark, data_dir, RandomForestRegressor(numTrees=3, maxDepth=4, seed=12345))[0]


def gbt_regressor_report(spark: SparkSession, data_dir: str):
    """Boosted regression trees of speed; returns (test rows, test MSE, model)."""
    return _regressor_report(spark, data_dir, GBTRegressor(maxIter=10, maxDepth=5, lossType="squared", seed=1))


def gbt_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted regression trees of speed (ten rounds, depth 5, squared loss)."""
    return _regressor_fit(spark, data_dir, GBTRegressor(maxIter=10, maxDepth=5, lossType="squared", seed=1))[0]


def linear_regression_report(spark: SparkSession, data_dir: str):
    """Elastic-net linear regression of speed; returns (training rows with residuals,
    coefficients, intercept, loss history, RMSE, R²)."""
    rows = _regression_rows(spark, data_dir)
    train = rows.where(~F.col("is_test"))
    model = LinearRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8).fit(train)
    out = model.transform(train).select("clxxbh", "label", "prediction",
                                        (F.col("label") - F.col("prediction")).alias("residual"))
    s = model.summary
    return out, list(model.coefficients), model.intercept, list(s.objectiveHistory), s.rootMeanSquaredError, s.r2


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training passages with predicted speed and residual of the elastic-net fit."""
    rows = _regression_rows(spark, data_dir)
    train = rows.where(~F.col("is_test"))
    model = LinearRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8).fit(train)
    return model.transform(train).select("clxxbh", "label", "prediction",
                                         (F.col("label") - F.col("prediction")).alias("residual"))


def survival_regression_report(spark: SparkSession, data_dir: str):
    """Weibull AFT model of shipping delay; returns (rows, coefficients, intercept, scale).

    Line items without an order or a date have no label. They are not learned from, but
    predicted like all others; only those without a quantity or discount get no prediction."""
    li = load(spark, data_dir, "lineitem", ["l_orderkey", "l_linenumber", "l_quantity", "l_discount",
                                            "l_linestatus", "l_shipdate"])
    orders = load(spark, data_dir, "orders", ["o_orderkey", "o_orderdate"])
    rows = li.join(orders, li["l_orderkey"] == orders["o_orderkey"], "left").select(
        "l_orderkey", "l_linenumber", "l_quantity", "l_discount",
        (F.abs(F.datediff(F.to_date("l_shipdate"), F.to_date("o_orderdate"))) + 1).cast("double").alias("label"),
        F.when(F.col("l_linestatus") == "F", 1.0).otherwise(0.0).alias("censor"))
    complete = F.col("l_quantity").isNotNull() & F.col("l_discount").isNotNull()
    known = rows.where(complete).withColumn("features", to_vector(F.array(F.col("l_quantity") / 50.0, F.col("l_discount") * 10.0)))
    aft = AFTSurvivalRegression(quantileProbabilities=[0.3, 0.6], quantilesCol="q")
    model = aft.fit(known.where("label is not null").select("label", "censor", "features"))
    q, keys = vector_to_array("q"), ["l_orderkey", "l_linenumber", "label"]
    out = model.transform(known).select(*keys, "prediction", q[0].alias("q30"), q[1].alias("q60"))
    rest = rows.where(~complete).select(*keys, *[F.lit(None).cast("double").alias(c) for c in ("prediction", "q30", "q60")])
    return out.unionByName(rest), list(model.coefficients), model.intercept, model.scale


def survival_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line item, the Weibull AFT model's predicted shipping delay and its 0.3 and 0.6 quantiles."""
    return survival_regression_report(spark, data_dir)[0]


def isotonic_regression_report(spark: SparkSession, data_dir: str):
    """Non-decreasing least-squares fit of price on quantity; returns (fit, MSE).

    Rows are first reduced to one weighted point per distinct quantity (mean price,
    row count as weight), which leaves the weighted least-squares fit unchanged and
    makes the fit independent of the table's size. Rows without a quantity or price are left out.
    """
    li = load(spark, data_dir, "lineitem", ["l_quantity", "l_extendedprice"]).dropna()
    pts = li.groupBy(F.col("l_quantity").alias("quantity")).agg(
        F.avg("l_extendedprice").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"),
        F.sum(F.col("l_extendedprice") ** 2).alias("sq")).persist()
    model = IsotonicRegression(isotonic=True, featuresCol="quantity", labelCol="label", weightCol="weight").fit(pts)
    fitted = model.transform(pts).select("quantity", F.col("prediction").alias("fitted"), "label", "weight", "sq")
    # Σ (y − f)² over rows = Σ y² − 2 f Σ y + n f² per quantity.
    sse = fitted.agg(F.sum(F.col("sq") - 2 * F.col("fitted") * F.col("label") * F.col("weight")
                           + F.col("weight") * F.col("fitted") ** 2).alias("sse"), F.sum("weight").alias("n")).first()
    return fitted.select("quantity", "fitted"), sse["sse"] / sse["n"]


def isotonic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct quantity, the non-decreasing least-squares fit of line price."""
    return isotonic_regression_report(spark, data_dir)[0]

# ---- clustering -------------------------------------------------------------------


def kmeans_report(spark: SparkSession, data_dir: str, k: int = 10, max_iter: int = 20, runs: int = 1):
    """k-means of embeddings, best of ``runs`` seeds by cost; returns (rows with cluster
    and centre, total squared error)."""
    vec = embedding_vectors(spark, data_dir).persist()
    fits = [KMeans(k=k, maxIter=max_iter, seed=1 + r, featuresCol="v", predictionCol="cluster").fit(vec)
            for r in range(runs)]
    model = min(fits, key=lambda m: m.summary.trainingCost)
    centres = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
                                    "cluster int, centre array<double>")
    out = model.transform(vec).join(F.broadcast(centres), "cluster").select("vec_id", "cluster", "centre")
    return out, model.summary.trainingCost


def kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's k-means cluster (k = 10) and that cluster's centre."""
    return kmeans_report(spark, data_dir)[0]


def cluster_cost(rows: DataFrame, vector: str = "v", cluster: str = "cluster") -> float:
    """Σ squared distance of rows to the mean of their cluster."""
    means = rows.groupBy(cluster).agg(Summarizer.mean(F.col(vector)).alias("m"))
    joined = rows.join(F.broadcast(means), cluster).select(to_array(vector).alias("a"), to_array("m").alias("b"))
    d2 = F.aggregate(F.zip_with("a", "b", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v)
    return joined.agg(F.sum(d2)).first()[0]


def _bisecting_fit(spark: SparkSession, data_dir: str, k: int = 4):
    vec = embedding_vectors(spark, data_dir)
    model = BisectingKMeans(k=k, seed=1, featuresCol="v", predictionCol="cluster").fit(vec)
    return model.transform(vec).select("vec_id", "v", "cluster"), model


def bisecting_kmeans_report(spark: SparkSession, data_dir: str, k: int = 4):
    """Divisive clustering; returns (assignments, centres, cost about cluster means)."""
    rows, model = _bisecting_fit(spark, data_dir, k)
    rows = rows.persist()
    return rows.select("vec_id", "cluster"), [list(c) for c in model.clusterCenters()], cluster_cost(rows)


def bisecting_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's leaf cluster (at most four) from divisive clustering."""
    return _bisecting_fit(spark, data_dir)[0].select("vec_id", "cluster")

# ---- text classification and tuning -------------------------------------------------


def _labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with a quality label; a null text counts as empty, a null label as none."""
    docs = load(spark, data_dir, "documents", ["doc_id", "text"])
    labels = load(spark, data_dir, "labels", ["doc_id", "quality"]).dropna()
    joined = docs.join(labels, "doc_id").select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                                                F.col("quality").cast("double").alias("label"))
    return joined.withColumn("is_test", F.pmod("doc_id", F.lit(5)) == 0)


def _text_pipeline(num_features: int = 1000, max_iter: int = 10, reg: float = 0.001):
    tok = Tokenizer(inputCol="text", outputCol="words")
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=num_features)
    lr = LogisticRegression(maxIter=max_iter, regParam=reg)
    return Pipeline(stages=[tok, tf, lr]), tf, lr


def _score_docs(model: PipelineModel, docs: DataFrame) -> DataFrame:
    p1 = vector_to_array("probability")[1]
    return model.transform(docs).select("doc_id", "label", p1.alias("probability"),
                                        F.when(p1 > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document quality from hashed term counts: probabilities of held-out documents."""
    docs = _labelled_documents(spark, data_dir)
    pipeline, _, _ = _text_pipeline()
    model = pipeline.fit(docs.where(~F.col("is_test")))
    return _score_docs(model, docs.where("is_test"))


def cross_validate_report(spark: SparkSession, data_dir: str):
    """Two-fold grid search of the text classifier by area under ROC; returns (grid
    rows, test scores of the best setting refitted on all training rows)."""
    docs = _labelled_documents(spark, data_dir)
    pipeline, tf, lr = _text_pipeline()
    grid_values = [(n, r) for n in (10, 100, 1000) for r in (0.1, 0.01)]
    grid = [{tf.numFeatures: n, lr.regParam: r} for n, r in grid_values]
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, numFolds=2, seed=7,
                        evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC"))
    model = cv.fit(docs.where(~F.col("is_test")))
    metrics = list(model.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    rows = [(n, r, float(m), i == best) for i, ((n, r), m) in enumerate(zip(grid_values, metrics))]
    table = spark.createDataFrame(rows, "num_features int, reg double, mean_auc double, best boolean")
    return table, _score_docs(model.bestModel, docs.where("is_test"))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean two-fold area under ROC of each text-classifier setting, the best one marked."""
    return cross_validate_report(spark, data_dir)[0]


def train_validation_split_report(spark: SparkSession, data_dir: str):
    """One 80/20 split of the training speed rows to choose linear-regression settings by
    RMSE; returns (grid rows, test rows scored by the best model)."""
    rows = _regression_rows(spark, data_dir)
    lr = LinearRegression()
    grid_values = [(r, b, e) for r in (0.1, 0.01) for b in (True, False) for e in (0.0, 0.5, 1.0)]
    grid = [{lr.regParam: r, lr.fitIntercept: b, lr.elasticNetParam: e} for r, b, e in grid_values]
    tvs = TrainValidationSplit(estimator=lr, estimatorParamMaps=grid, trainRatio=0.8, seed=7,
                               evaluator=RegressionEvaluator(metricName="rmse"))
    model = tvs.fit(rows.where(~F.col("is_test")))
    metrics = list(model.validationMetrics)
    best = min(range(len(metrics)), key=lambda i: (metrics[i], i))
    table = spark.createDataFrame([(r, b, e, float(m), i == best) for i, ((r, b, e), m) in enumerate(zip(grid_values, metrics))],
                                  "reg double, fit_intercept boolean, elastic_net double, rmse double, best boolean")
    scored = model.bestModel.transform(rows.where("is_test")).select("clxxbh", "label", "prediction")
    return table, scored


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of each linear-regression setting, the best one marked."""
    return train_validation_split_report(spark, data_dir)[0]


def fit_with_params_report(spark: SparkSession, data_dir: str):
    """Logistic model refitted with overriding parameters; returns (rows, parameters used)."""
    pts = _vec_points(spark, data_dir).withColumnRenamed("y", "label")
    lr = LogisticRegression(maxIter=10, regParam=0.01)
    overrides = {lr.maxIter: 30, lr.regParam: 0.1, lr.threshold: 0.55, lr.probabilityCol: "my_probability"}
    model = lr.fit(pts.where(~F.col("is_test")), overrides)
    scored = model.transform(pts.where("is_test"))
    out = scored.select("clxxbh", "label", vector_to_array("my_probability")[1].alias("my_probability"), "prediction")
    used = {p.name: v for p, v in model.extractParamMap().items()}
    return out, used


def fit_with_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test points scored by the logistic model refitted with overriding parameters."""
    return fit_with_params_report(spark, data_dir)[0]

"""Model and rating jobs checked against their laws and closed forms."""

import math

import numpy as np
from pyspark.sql import functions as F

from tessera.operators.linear import least_squares_sgd, logistic_gradient_descent
from tessera.plans import evaluation, models, ratings
from tessera.plans.points import speed_points, with_colour_label
from tests import plain_python as ref


def _points(spark, d):
    rows = speed_points(spark, d).collect()
    return np.array([r["x"] for r in rows]), np.array([r["y"] for r in rows]), rows


def test_gradient_loops_match_numpy(spark, small_dir):
    X, y, rows = _points(spark, small_dir)
    s = np.where(y > 0.5, 1.0, -1.0)
    w = np.zeros(3)
    for _ in range(10):
        w = w - ((1 / (1 + np.exp(-s * (X @ w))) - 1) * s) @ X
    got = {r["slot"]: r["weight"] for r in models.logistic_gradient_descent_weights(spark, small_dir).collect()}
    assert np.allclose([got[i] for i in range(3)], w, rtol=1e-9)
    w = np.zeros(3)
    for t in range(1, 21):
        w = w - (1 / math.sqrt(t)) * ((1 / (1 + np.exp(-(X @ w))) - y) @ X) / len(y)
    got = {r["slot"]: r["weight"] for r in models.logistic_sgd(spark, small_dir).collect()}
    assert np.allclose([got[i] for i in range(3)], w, rtol=1e-9)
    Z = np.array([[r["lane_no"] / 6, r["hour"] / 24, r["y"]] for r in rows])
    target = np.array([r["speed_kmh"] / 100 for r in rows])
    w = np.zeros(3)
    for t in range(1, 101):
        w = w - (1 / math.sqrt(t)) * ((Z @ w - target) @ Z) / len(target)
    got = {r["slot"]: r["weight"] for r in models.linear_sgd(spark, small_dir).collect()}
    assert np.allclose([got[i] for i in range(3)], w, rtol=1e-8)


def test_linear_classifier_custom(spark, small_dir):
    X, y, rows = _points(spark, small_dir)
    w = logistic_gradient_descent(speed_points(spark, small_dir), 100)
    got = models.linear_classifier_custom(spark, small_dir).collect()
    by_id = {r["clxxbh"]: r for r in rows}
    assert len(got) == sum(1 for r in rows if r["clxxbh"] % 5 == 0)
    for g in got:
        m = float(np.dot(by_id[g["clxxbh"]]["x"], w))
        assert math.isclose(g["raw"][1], m, rel_tol=1e-9, abs_tol=1e-9) and g["raw"][0] == -g["raw"][1]
        assert g["prediction"] == (1.0 if m > 0 else 0.0)


def test_naive_bayes_closed_form_and_round_trip(spark, small_dir):
    pts, _ = with_colour_label(speed_points(spark, small_dir))
    rows = pts.collect()

    def feats(r):
        lane = [1.0 if r["lane_no"] == v else 0.0 for v in range(1, 7)]
        s = r["speed_kmh"]
        band = [1.0 if lo <= s < hi else 0.0 for lo, hi in zip([-math.inf, 30, 60, 90, 120], [30, 60, 90, 120, math.inf])]
        return lane + band
    train = [r for r in rows if r["clxxbh"] % 5 != 0]
    classes = sorted({r["label"] for r in train})
    n = len(train)
    prior = {c: math.log(sum(1 for r in train if r["label"] == c) / n) for c in classes}
    theta = {}
    for c in classes:
        sums = np.sum([feats(r) for r in train if r["label"] == c], axis=0)
        theta[c] = np.log((sums + 1) / (sums.sum() + 11))
    exp = {}
    for r in rows:
        if r["clxxbh"] % 5 == 0:
            scores = [prior[c] + np.dot(feats(r), theta[c]) for c in classes]
            exp[r["clxxbh"]] = classes[int(np.argmax(scores))]
    got = {r["clxxbh"]: r["prediction"] for r in models.naive_bayes(spark, small_dir).collect()}
    assert got == exp
    for r in models.model_round_trip(spark, small_dir).collect():
        assert r["prediction_before"] == r["prediction_after"] == exp[r["clxxbh"]]


def _accuracy(rows):
    return sum(1 for r in rows if r["label"] == r["prediction"]) / len(rows)


def _share0(rows):
    return sum(1 for r in rows if r["label"] == 0.0) / len(rows)


def test_classifier_laws(spark, mid_dir):
    for job, margin in ((models.multinomial_logistic, 0.03), (models.tree_classifier, 0.03),
                        (models.forest_classifier, 0.03), (models.gbt_classifier, 0.03),
                        (models.mlp_classifier, -0.01), (models.one_vs_rest, 0.0)):
        rows = job(spark, mid_dir).collect()
        assert _accuracy(rows) >= _share0(rows) + margin - 1e-12, job.__name__


def _r2(rows):
    mean = sum(r["label"] for r in rows) / len(rows)
    sse = sum((r["label"] - r["prediction"]) ** 2 for r in rows)
    return 1 - sse / sum((r["label"] - mean) ** 2 for r in rows)


def test_regressor_laws(spark, mid_dir):
    assert _r2(models.tree_regressor(spark, mid_dir).collect()) >= 0.7
    assert _r2(models.forest_regressor(spark, mid_dir).collect()) >= 0.6
    assert _r2(models.gbt_regressor(spark, mid_dir).collect()) >= 0.7
    rows, coef, intercept, history, rmse, r2 = models.linear_regression_report(spark, mid_dir)
    rows = rows.collect()
    assert _r2(rows) >= 0.5
    assert math.isclose(r2, _r2(rows), rel_tol=1e-9)
    assert math.isclose(rmse, math.sqrt(sum(r["residual"] ** 2 for r in rows) / len(rows)), rel_tol=1e-9)


def test_logistic_laws(spark, small_dir):
    for r in models.logistic_regression(spark, small_dir).collect():
        assert 0 <= r["probability"] <= 1 and r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)
    curve, best, history, _ = models.logistic_summary_report(spark, small_dir)
    assert all(b <= a + 1e-6 for a, b in zip(history, history[1:]))
    rows = curve.collect()
    top = max(rows, key=lambda r: (r["f1"], r["threshold"]))
    assert best == top["threshold"]
    for r in models.fit_with_params(spark, small_dir).collect():
        assert r["prediction"] == (1.0 if r["my_probability"] > 0.55 else 0.0)
    _, used = models.fit_with_params_report(spark, small_dir)
    assert used["maxIter"] == 30 and used["regParam"] == 0.1 and used["threshold"] == 0.55


def test_logistic_l2_near_optimum(spark, small_dir):
    rows, w, history, auc = models.logistic_l2_report(spark, small_dir)
    pts = speed_points(spark, small_dir).where(F.pmod("clxxbh", F.lit(10)) < 6).collect()
    X = np.array([list(r["x"]) + [1.0] for r in pts])
    y = np.array([r["y"] for r in pts])

    def objective(v):
        z = X @ v
        return np.mean(np.log1p(np.exp(-np.abs(z))) + np.maximum(z, 0) - y * z) + 0.05 * v @ v
    v = np.zeros(4)
    for _ in range(5000):
        p = 1 / (1 + np.exp(-(X @ v)))
        v = v - 0.5 * ((p - y) @ X / len(y) + 0.1 * v)
    assert objective(np.array(w)) <= objective(v) * (1 + 1e-3)
    assert 0 <= auc <= 1


def test_als_laws(spark, small_dir):
    prepared = ref.prepared_ratings(small_dir)
    fac = {(r["side"], r["id"]): np.array(r["factors"]) for r in ratings.als_factors(spark, small_dir).collect()}
    err = [(float(fac[("account", a)] @ fac[("goods", g)]) - v) ** 2 for (a, g), v in prepared.items()]
    assert math.sqrt(sum(err) / len(err)) <= 0.75
    top = ratings.als_top_items(spark, small_dir).collect()
    by_acc = {}
    for r in top:
        assert math.isclose(r["score"], float(fac[("account", r["account_id"])] @ fac[("goods", r["goods_id"])]),
                            rel_tol=1e-6, abs_tol=1e-9)
        by_acc.setdefault(r["account_id"], []).append(r)
    for lst in by_acc.values():
        lst.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in lst] == list(range(1, len(lst) + 1)) and len(lst) <= 20
        assert all(a["score"] >= b["score"] for a, b in zip(lst, lst[1:]))
    pred, mse = ratings.als_predict_mse_report(spark, small_dir)
    rows = pred.collect()
    assert math.isclose(mse, sum((r["prediction"] - r["rating"]) ** 2 for r in rows) / len(rows), rel_tol=1e-9)
    ev = {(r["metric"], r["k"]): r["value"] for r in ratings.als_ranking_evaluation(spark, small_dir).collect()}
    assert len(ev) == 7 and all(0 <= v <= 1 for v in ev.values())


def test_clustering_laws(spark, small_dir):
    rows, cost = models.kmeans_report(spark, small_dir)
    rows = rows.collect()
    e = {r["vec_id"]: np.array(r["embedding"]) for r in ref.rows(small_dir, "embeddings")}
    centres = {r["cluster"]: np.array(r["centre"]) for r in rows}
    assert len(centres) <= 10
    for r in rows:
        d = {c: float(np.sum((e[r["vec_id"]] - v) ** 2)) for c, v in centres.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-9
    X = np.stack(list(e.values()))
    assert cost <= float(np.sum((X - X.mean(axis=0)) ** 2))
    assign, _, bcost = models.bisecting_kmeans_report(spark, small_dir)
    assign = assign.collect()
    groups = {}
    for r in assign:
        groups.setdefault(r["cluster"], []).append(e[r["vec_id"]])
    assert len(groups) <= 4
    exp = sum(float(np.sum((np.stack(g) - np.stack(g).mean(axis=0)) ** 2)) for g in groups.values())
    assert math.isclose(bcost, exp, rel_tol=1e-9)


def test_isotonic_is_monotone_least_squares(spark, small_dir):
    fit, mse = models.isotonic_regression_report(spark, small_dir)
    fit = sorted((r["quantity"], r["fitted"]) for r in fit.collect())
    assert all(a[1] <= b[1] + 1e-9 for a, b in zip(fit, fit[1:]))
    li = ref.rows(small_dir, "lineitem", ["l_quantity", "l_extendedprice"])
    f = dict(fit)
    assert math.isclose(mse, sum((r["l_extendedprice"] - f[r["l_quantity"]]) ** 2 for r in li) / len(li), rel_tol=1e-9)
    blocks = []
    for q in sorted({r["l_quantity"] for r in li}):
        ys = [r["l_extendedprice"] for r in li if r["l_quantity"] == q]
        blocks.append([sum(ys), len(ys), [q]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            s, c, qs = blocks.pop()
            blocks[-1][0] += s
            blocks[-1][1] += c
            blocks[-1][2] += qs
    pav = {q: s / c for s, c, qs in blocks for q in qs}
    assert set(pav) == set(f)
    assert all(math.isclose(f[q], pav[q], rel_tol=1e-9) for q in pav)


def test_multiclass_metrics(spark, small_dir):
    conf = {(r["label"], r["prediction"]): r["cnt"] for r in evaluation.confusion_matrix(spark, small_dir).collect()}
    got = {(r["metric"], r["class"]): r["value"] for r in evaluation.multiclass_metrics(spark, small_dir).collect()}
    n = sum(conf.values())
    classes = {c for k in conf for c in k}
    tp = {c: conf.get((c, c), 0) for c in classes}
    assert math.isclose(got[("accuracy", None)], sum(tp.values()) / n)
    for c in classes:
        pred = sum(v for (lab, p), v in conf.items() if p == c)
        true = sum(v for (lab, p), v in conf.items() if lab == c)
        assert math.isclose(got[("precision", c)], tp[c] / pred if pred else 0.0)
        assert math.isclose(got[("recall", c)], tp[c] / true if true else 0.0)
        assert math.isclose(got[("fpr", c)], (pred - tp[c]) / (n - true) if n - true else 0.0)


def test_text_classifier_and_tuning(spark, small_dir):
    rows = models.text_classifier(spark, small_dir).collect()
    assert all(0 <= r["probability"] <= 1 and r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0) for r in rows)
    grid = models.cross_validate(spark, small_dir).collect()
    assert len(grid) == 6 and sum(r["best"] for r in grid) == 1
    tvs = models.train_validation_split(spark, small_dir).collect()
    assert len(tvs) == 12 and sum(r["best"] for r in tvs) == 1 and all(r["rmse"] > 0 for r in tvs)
    for r in models.survival_regression(spark, small_dir).collect():
        assert r["prediction"] > 0 and 0 < r["q30"] <= r["q60"]


def test_least_squares_closed_form(spark):
    df = spark.createDataFrame([([1.0, 2.0], 3.0), ([0.5, -1.0], 0.0), ([2.0, 0.0], 2.0)], "x array<double>, y double")
    X = np.array([[1.0, 2.0], [0.5, -1.0], [2.0, 0.0]])
    y = np.array([3.0, 0.0, 2.0])
    w = np.zeros(2)
    for t in range(1, 11):
        w = w - (1 / math.sqrt(t)) * ((X @ w - y) @ X) / 3
    assert np.allclose(least_squares_sgd(df, 10), w)

"""Feature jobs compared with direct computations of their definitions."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tessera.plans import features
from tests import plain_python as ref
from tests.compare import assert_same_rows


def murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def documents(data_dir):
    seen = {}
    for r in ref.rows(data_dir, "text_msgs", ["msg_id", "payload"]):
        if r["payload"] is not None:
            seen.setdefault(r["msg_id"], r["payload"])
    return seen


def ws_tokens(text):
    parts = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return [] if text != "" and parts == [""] else parts


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_tokenize(spark, folder):
    exp = [(m, ws_tokens(t)) for m, t in documents(folder).items()]
    assert_same_rows(features.tokenize(spark, folder).collect(), exp)


def test_regex_tokenize(spark, folder):
    exp = [(m, [p for p in re.split(r"[^A-Za-z0-9_]", t.lower()) if p]) for m, t in documents(folder).items()]
    assert_same_rows(features.regex_tokenize(spark, folder).collect(), exp)


def test_stop_words_and_ngrams(spark, folder):
    stop = set(features.STOP_WORDS)
    toks = {m: ws_tokens(t) for m, t in documents(folder).items()}
    assert_same_rows(features.remove_stop_words(spark, folder).collect(),
                     [(m, [w for w in ts if w.lower() not in stop]) for m, ts in toks.items()])
    assert_same_rows(features.ngrams(spark, folder).collect(),
                     [(m, [a + " " + b for a, b in zip(ts, ts[1:])]) for m, ts in toks.items()])


def test_hashing_tf_and_idf(spark, folder):
    toks = {m: ws_tokens(t) for m, t in documents(folder).items()}
    tf = {}
    for m, ts in toks.items():
        v = [0.0] * 20
        for w in ts:
            v[murmur3_32(w.encode("utf-8")) % 20] += 1
        tf[m] = v
    assert_same_rows(features.hashing_tf(spark, folder).collect(), list(tf.items()))
    n = len(tf)
    df = [sum(1 for v in tf.values() if v[b] > 0) for b in range(20)]
    exp = [(m, [v[b] * math.log((n + 1) / (df[b] + 1)) for b in range(20)]) for m, v in tf.items()]
    assert_same_rows(features.tf_idf(spark, folder).collect(), exp)


def test_count_vectorize(spark, folder):
    toks = {m: ws_tokens(t) for m, t in documents(folder).items()}
    occ = Counter(w for ts in toks.values() for w in ts)
    dfc = Counter(w for ts in toks.values() for w in set(ts))
    vocab = sorted((w for w in occ if dfc[w] >= 2), key=lambda w: (-occ[w], w))[:3]
    out, got_vocab = features.count_vectorize_report(spark, folder)
    assert got_vocab == vocab
    assert_same_rows(out.collect(), [(m, [float(ts.count(w)) for w in vocab]) for m, ts in toks.items()])


def embeddings(data_dir):
    return {r["vec_id"]: np.array(r["embedding"], dtype=np.float64) for r in ref.rows(data_dir, "embeddings")}


def test_embedding_transforms(spark, small_dir):
    e = embeddings(small_dir)
    ids = sorted(e)
    X = np.stack([e[i] for i in ids])
    l1 = X / np.abs(X).sum(axis=1, keepdims=True)
    linf = X / np.abs(X).max(axis=1, keepdims=True)
    assert_same_rows(features.normalize_rows(spark, small_dir).collect(),
                     [(i, list(a), list(b)) for i, a, b in zip(ids, l1, linf)])
    sd = X.std(axis=0, ddof=1)
    assert_same_rows(features.standard_scale(spark, small_dir).collect(),
                     [(i, list(np.where(sd > 0, x / np.where(sd > 0, sd, 1), 0.0))) for i, x in zip(ids, X)], rel=1e-7)
    lo, hi = X.min(axis=0), X.max(axis=0)
    mm = np.where(hi > lo, (X - lo) / np.where(hi > lo, hi - lo, 1), 0.5)
    assert_same_rows(features.min_max_scale(spark, small_dir).collect(), [(i, list(r)) for i, r in zip(ids, mm)], rel=1e-7)
    w = np.array([i % 3 for i in range(64)], dtype=float)
    assert_same_rows(features.elementwise_product(spark, small_dir).collect(), [(i, list(x * w)) for i, x in zip(ids, X)])
    assert_same_rows(features.slice_vector(spark, small_dir).collect(), [(i, [x[1], x[2]]) for i, x in zip(ids, X)])
    N = 64
    k = np.arange(N)[:, None]
    n = np.arange(N)[None, :]
    basis = np.cos(np.pi / N * (n + 0.5) * k) * np.where(k == 0, math.sqrt(1 / N), math.sqrt(2 / N))
    assert_same_rows(features.dct(spark, small_dir).collect(), [(i, list(basis @ x)) for i, x in zip(ids, X)],
                     rel=1e-7, abs_=1e-9)


def test_pca_up_to_sign(spark, small_dir):
    e = embeddings(small_dir)
    ids = sorted(e)
    X = np.stack([e[i] for i in ids])
    vals, vecs = np.linalg.eigh(np.cov(X, rowvar=False))
    V = vecs[:, np.argsort(vals)[::-1][:3]]
    exp = X @ V
    got = {r["vec_id"]: r["projected"] for r in features.pca(spark, small_dir).collect()}
    G = np.stack([got[i] for i in ids])
    for j in range(3):
        sign = np.sign(G[:, j] @ exp[:, j])
        assert np.allclose(G[:, j], sign * exp[:, j], atol=1e-7)


def test_chi_square(spark, small_dir):
    rows = ref.rows(small_dir, "embeddings")
    best = None
    for j in range(8):
        table = Counter((1 if r["embedding"][j] > 0 else 0, r["label"]) for r in rows)
        fs = sorted({f for f, _ in table})
        ls = sorted({lab for _, lab in table})
        n = len(rows)
        stat = 0.0
        for f in fs:
            for lab in ls:
                e = sum(table[(f, x)] for x in ls) * sum(table[(y, lab)] for y in fs) / n
                stat += (table[(f, lab)] - e) ** 2 / e
        if best is None or stat > best[1] + 1e-12:
            best = (j, stat)
    got = features.chi_square_select(spark, small_dir).collect()
    assert got[0]["slot"] == best[0] and math.isclose(got[0]["statistic"], best[1], rel_tol=1e-9)


def passages_by_id(data_dir):
    out = {}
    for r in ref.rows(data_dir, "passages"):
        out.setdefault(r["clxxbh"], r)
    return out


def test_colour_index_round_trip_and_one_hot(spark, folder):
    got = features.index_to_string(spark, folder).collect()
    p = passages_by_id(folder)
    assert all(r["restored"] == p[r["clxxbh"]]["plate_color"] for r in got)
    n_colours = len({r["plate_color"] for r in p.values() if r["plate_color"] is not None})
    for r in features.one_hot_color(spark, folder).collect():
        assert len(r["onehot"]) == n_colours - 1


def test_index_vector(spark, folder):
    p = [r for r in passages_by_id(folder).values() if r["lane_no"] is not None and r["speed_kmh"] is not None]
    cols = [[float(r["lane_no"]) for r in p], [r["speed_kmh"] for r in p], [float(r["pass_time"].hour) for r in p]]
    maps = []
    for c in cols:
        d = sorted(set(c))
        maps.append({v: float(i) for i, v in enumerate(d)} if len(d) <= 10 else None)
    exp = [(r["clxxbh"], [maps[j][cols[j][i]] if maps[j] else cols[j][i] for j in range(3)]) for i, r in enumerate(p)]
    assert_same_rows(features.index_vector(spark, folder).collect(), exp)


def test_quantile_bands_within_error(spark, mid_dir):
    out, splits = features.quantile_discretize_report(spark, mid_dir)
    rows = out.collect()
    speeds = sorted(r["speed_kmh"] for r in rows)
    n = len(speeds)
    q1, q2 = splits[1], splits[2]
    for j, q in ((1, q1), (2, q2)):
        below = sum(1 for s in speeds if s < q)
        at = sum(1 for s in speeds if s == q)
        assert below - 0.001 * n - 1 <= j / 3 * n <= below + at + 0.001 * n + 1
        assert q in set(speeds)
    for r in rows:
        s = r["speed_kmh"]
        assert r["band"] == (0.0 if s < q1 else 1.0 if s < q2 else 2.0)


def test_point_round_trips(spark, folder):
    from tessera.plans.points import speed_points
    exp = [(r["y"], list(r["x"])) for r in speed_points(spark, folder).collect()]
    assert_same_rows(features.libsvm_round_trip(spark, folder).collect(), exp, rel=0, abs_=0)
    assert_same_rows(features.point_lines_parse(spark, folder).collect(), exp, rel=0, abs_=0)


def test_r_formula(spark, odd_dir):
    faces = {}
    for r in ref.rows(odd_dir, "face_msgs"):
        o = ref.parse_object(r["payload"])
        if o is None or r["msg_id"] in faces:
            continue
        addr = o.get("addr")
        city = ref.as_text(addr.get("city")) if isinstance(addr, dict) else None
        g = ref.as_text(o.get("gender"))
        faces[r["msg_id"]] = (g, city, ref.face_age(o))
    kept = {m: v for m, v in faces.items() if v[0] is not None and v[1] is not None}

    def levels(i):
        c = Counter(v[i] for v in kept.values())
        return sorted(c, key=lambda x: (-c[x], x))[:-1]
    gl, cl = levels(0), levels(1)
    exp = [(m, [1.0 if g == x else 0.0 for x in gl] + [1.0 if c == x else 0.0 for x in cl], float(a))
           for m, (g, c, a) in kept.items()]
    assert_same_rows(features.r_formula(spark, odd_dir).collect(), exp)


def test_term_counts_of_repeated_documents(spark):
    docs = spark.createDataFrame([(1, "b A b  a"), (1, "a c"), (2, None), (3, "")], "doc_id long, text string")
    terms = spark.createDataFrame([("a",), ("b",), ("",)], "term string")
    counts = features.count_known_terms(docs, terms)
    assert sorted(map(tuple, counts.collect())) == [(1, "", 1), (1, "a", 3), (1, "b", 2), (3, "", 1)]
    # texts are counted one by one; no task keeps a table of the terms of all its documents before rows move
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("RepartitionByExpression") < plan.index("Generate")

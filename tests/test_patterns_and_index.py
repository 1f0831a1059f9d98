"""Pattern mining, ordered row numbers and feature assembly against direct counts."""

import math
from collections import Counter
from itertools import combinations

from tessera.plans import features, patterns
from tests import plain_python as ref


def _baskets(data_dir):
    out = []
    for r in ref.rows(data_dir, "user_trace"):
        items = set()
        for p in (r["goods_ids"] or "").split(","):
            v = ref.strict_int(p.strip(ref.CONTROL))
            if v is not None:
                items.add(v)
        out.append((r, items))
    return out


def test_frequent_itemsets_and_rules(spark, mid_dir):
    baskets = [b for _, b in _baskets(mid_dir)]
    min_count = math.ceil(0.02 * len(baskets))
    singles = Counter(i for b in baskets for i in b)
    pairs = Counter(p for b in baskets for p in combinations(sorted(b), 2))
    got = {tuple(r["items"]): r["freq"] for r in patterns.goods_frequent_itemsets(spark, mid_dir).collect()}
    assert {k: v for k, v in got.items() if len(k) == 1} == {(i,): n for i, n in singles.items() if n >= min_count}
    assert {k: v for k, v in got.items() if len(k) == 2} == {p: n for p, n in pairs.items() if n >= min_count}
    for r in patterns.goods_association_rules(spark, mid_dir).collect():
        ante = tuple(r["antecedent"])
        both = tuple(sorted(ante + (r["consequent"],)))
        assert math.isclose(r["confidence"], got[both] / got[ante]) and r["confidence"] >= 0.8


def test_sequential_single_items(spark, mid_dir):
    per_account = {}
    for r, items in _baskets(mid_dir):
        per_account.setdefault(r["account_id"], set()).update(items)
    n = len(per_account)
    min_count = math.ceil(0.1 * n)
    support = Counter(i for items in per_account.values() for i in items)
    got = {r["pattern"][0][0]: r["freq"] for r in patterns.goods_sequential_patterns(spark, mid_dir).collect()
           if len(r["pattern"]) == 1 and len(r["pattern"][0]) == 1}
    assert got == {i: c for i, c in support.items() if c >= min_count}


def test_assemble_features(spark, odd_dir):
    seen = {}
    for r in ref.rows(odd_dir, "passages"):
        seen.setdefault(r["clxxbh"], r)
    exp = {k: [float(r["lane_no"]), r["speed_kmh"], float(r["pass_time"].hour)] for k, r in seen.items()
           if r["lane_no"] is not None and r["speed_kmh"] is not None}
    got = features.assemble_features(spark, odd_dir).collect()
    assert {r["clxxbh"]: list(r["features"]) for r in got} == exp
    assert all(list(r["with_bias"]) == list(r["features"]) + [1.0] for r in got)


def test_distributed_patterns_equal_prefixspan(spark, small_dir, mid_dir, odd_dir):
    for d in (small_dir, mid_dir, odd_dir):
        trace = spark.read.parquet(f"{d}/user_trace.parquet")
        joined = patterns.goods_sequential_patterns(spark, d)
        got = {(tuple(tuple(s) for s in r["pattern"]), r["freq"]) for r in joined.collect()}
        exp = {(tuple(tuple(s) for s in r["pattern"]), r["freq"]) for r in patterns.prefixspan_patterns(trace).collect()}
        assert got == exp


def test_sequence_miner_worked_example(spark):
    from tessera.operators.sequences import mine_sequential_patterns
    # the four-sequence example used to illustrate prefix-projected mining
    seqs = [[[1, 2], [3]], [[1], [3, 2], [1, 2]], [[1, 2], [5]], [[6]]]
    rows = [(s, p, i) for s, seq in enumerate(seqs) for p, items in enumerate(seq) for i in items]
    e = spark.createDataFrame(rows, "seq int, pos int, item int")
    got = {(tuple(tuple(x) for x in r["pattern"]), r["freq"]) for r in mine_sequential_patterns(e, 4, 0.5, 5).collect()}
    assert got == {(((1,),), 3), (((2,),), 3), (((3,),), 2), (((1, 2),), 3), (((1,), (3,)), 2)}

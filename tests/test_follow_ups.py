"""Click follow-ups, chosen rating lists, the plate loader and restarts of the recommender,
compared with plain-Python implementations of their definitions."""

import datetime as dt
import itertools
import os
import tempfile
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tessera.plans import ratings
from tessera.sources.tables import load
from tessera.streaming.sources import TOPIC_SCHEMA, file_stream
from tests import plain_python as ref
from tests.compare import assert_same_rows

FOLDERS = pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])


@FOLDERS
def test_goods_label_metrics(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    history, liked = ref.latest_history(data_dir), defaultdict(set)
    for (a, g), r in ref.prepared_ratings(data_dir).items():
        if r >= 4:
            liked[a].add(g)
    users = [a for a in history if history[a] and liked.get(a)]
    expected = []
    for g in set().union(*[set(history[a]) | liked[a] for a in users]):
        p, t = sum(g in history[a] for a in users), sum(g in liked[a] for a in users)
        b = sum(g in history[a] and g in liked[a] for a in users)
        expected.append((g, b / p if p else 0.0, b / t if t else 0.0, 2 * b / (p + t)))
    assert_same_rows(ratings.goods_label_metrics(spark, data_dir).collect(), expected)


def test_lists_for_given_accounts_and_goods(spark, small_dir):
    fitted = ratings.shared_factors(spark, small_dir)
    accounts = {r[0]: np.array(r[1]) for r in fitted.account_factors().collect()}
    goods = {r[0]: np.array(r[1]) for r in fitted.goods_factors().collect()}
    chosen = sorted(accounts)[:3], sorted(goods)[:2]
    given = [spark.createDataFrame([(i,) for i in [*ids, -1]], "id long") for ids in chosen]
    expected = []
    for side, ids, own, others, k in (("account", chosen[0], accounts, goods, 20), ("goods", chosen[1], goods, accounts, 12)):
        for i in ids:
            best = sorted((-float(own[i] @ v), j) for j, v in others.items())[:k]
            expected += [(side, i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert_same_rows(ratings.fallback_lists(fitted, *given).collect(), expected, rel=1e-6)


def _resumed(spark, data_dir, topic, start):
    """The tables of a job stopped after half of a topic and started again."""
    table = pq.read_table(f"{data_dir}/{topic}.parquet").sort_by("arrived_at")
    folder, half = tempfile.mkdtemp(prefix="topic-"), table.num_rows // 2
    for i, part in enumerate((table.slice(0, half), table.slice(half))):
        pq.write_table(part, os.path.join(folder, f"part-{i}.parquet"))
        tables = start(file_stream(spark, folder, TOPIC_SCHEMA))
    return tables

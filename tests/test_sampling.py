"""Samples and splits that depend on the rows alone."""

import math
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tessera.operators.relational import holdout_first_per_key
from tessera.plans import ratings

SCHEMA = "n long, x double, b binary, t string"


def test_cap_on_test_rows(spark):
    df = spark.createDataFrame([(u, t) for t in range(20) for u in "abc"], "u string, t int")
    marked = [sorted(tuple(r)[:2] for r in holdout_first_per_key(df.repartition(n), "u", [F.col("t")], 2, 5, max_test=7).where("is_test").collect())
              for n in (1, 6)]
    assert marked[0] == marked[1] == sorted([(u, t) for t in (1, 2) for u in "abc"] + [("a", 3)])


def test_account_split(spark, odd_dir):
    path = tempfile.mkdtemp(prefix="split-") + "/out"
    rated, traced = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("ratings", "user_trace"))
    rows = ratings.write_account_split(rated, traced, path).collect()
    sides = {r.account_id: r.split for r in rows}
    assert len(rows) == len(sides) == rated.select("account_id").union(traced.select("account_id")).distinct().count()
    assert abs(sum(sides.values()) - 0.2 * len(rows)) <= 5 * math.sqrt(0.16 * len(rows))
    for name, table in (("ratings", rated), ("traces", traced)):
        counts = Counter(r.account_id for r in table.collect())
        assert all(getattr(r, name) == counts[r.account_id] for r in rows)
        written = [spark.read.parquet(f"{path}/{name}/split={s}") for s in (0, 1)]
        assert written[0].schema == table.schema
        assert Counter(written[0].union(written[1]).collect()) == Counter(table.collect())
        assert all(sides[r.account_id] == s for s in (0, 1) for r in written[s].collect())
    fewer = ratings.write_account_split(rated.limit(50), traced.limit(9), path + "2").collect()
    assert all(sides[r.account_id] == r.split for r in fewer)

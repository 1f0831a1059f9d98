"""Rating jobs: splits, matrix factorisation, recommendation lists and their evaluation.

Prepared ratings drop null ratings and keep, per (account, goods), the latest rating
(ties to the higher value). Account and goods ids are 18-digit longs; matrix
factorisation needs 32-bit ids, so each side is mapped to compact indexes with the
distributed ordered index and mapped back on output.
"""

from __future__ import annotations

import os

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import dot
from tessera.operators.matching import best_matches
from tessera.operators.metrics import label_metric_rows, multilabel_metric_rows, ranking_metric_rows
from tessera.operators.recommend import latest_history, neighbour_pairs, parse_clicks
from tessera.operators.relational import holdout_first_per_key, kfold_column, ordered_index
from tessera.operators.sampling import random_split_column
from tessera.session import run_dir
from tessera.sources.files import scan_delimited
from tessera.sources.tables import load

RATING_COLS = ["account_id", "goods_id", "rating", "rated_at"]


def load_rating_lines(spark: SparkSession, path: str) -> DataFrame:
    """``account_id, goods_id, rating, rated_at, rejected`` from text files of
    ``account::goods::rating::seconds`` lines.

    A line with other fields is kept whole in ``rejected``, and one without an account or goods
    id as its fields were read; their other columns are null. A missing rating is allowed.
    Empty lines are passed over."""
    rows = scan_delimited(spark, path, "::", "account_id long, goods_id long, rating double, seconds long", "rejected")
    lacking = F.col("rejected").isNull() & (F.col("account_id").isNull() | F.col("goods_id").isNull())
    line = F.when(lacking, F.concat_ws("::", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                                               for c in ("account_id", "goods_id", "rating", "seconds")]))
    rows = rows.withColumn("rejected", F.coalesce("rejected", line))
    fits = F.col("rejected").isNull()
    return rows.select(*[F.when(fits, F.col(c)).alias(c) for c in ("account_id", "goods_id", "rating")],
                       F.when(fits, F.timestamp_seconds("seconds")).alias("rated_at"), "rejected")


def prepare_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per (account, goods): the latest non-null one, ties to the higher value."""
    rated = ratings.where(F.col("rating").isNotNull())
    latest = rated.groupBy("account_id", "goods_id").agg(
        F.max_by(F.struct("rating", "rated_at"), F.struct("rated_at", "rating")).alias("r"))
    return latest.select("account_id", "goods_id", "r.rating", "r.rated_at")


def ratings_kfold_split(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five contiguous test folds over all rating rows in (time, account, goods, rating) order."""
    r = load(spark, data_dir, "ratings", RATING_COLS)
    order = [F.col("rated_at"), F.col("account_id"), F.col("goods_id"), F.col("rating").asc_nulls_first()]
    return kfold_column(r, order, k).select(*RATING_COLS, "fold")


def ratings_holdout_per_user(spark: SparkSession, data_dir: str, start: int = 1, stop: int = 10) -> DataFrame:
    """Each account's first ten ratings (by time, goods, rating) are test rows."""
    r = load(spark, data_dir, "ratings", RATING_COLS)
    order = [F.col("rated_at"), F.col("goods_id"), F.col("rating").asc_nulls_first()]
    return holdout_first_per_key(r, "account_id", order, start, stop).select(*RATING_COLS, "is_test")


def ratings_holdout_capped(spark: SparkSession, data_dir: str, max_test: int = 1000) -> DataFrame:
    """As ``ratings_holdout_per_user``, but with at most 1,000 test rows in all, the earliest ones: a
    test set of fixed size, however many accounts there are."""
    r = load(spark, data_dir, "ratings", RATING_COLS)
    order = [F.col("rated_at"), F.col("goods_id"), F.col("rating").asc_nulls_first()]
    return holdout_first_per_key(r, "account_id", order, max_test=max_test).select(*RATING_COLS, "is_test")


def write_account_split(ratings: DataFrame, traces: DataFrame, path: str, weights: tuple[float, ...] = (0.8, 0.2),
                        seed: int = 42) -> DataFrame:
    """Divide whole accounts at random, and write the rows of each side to ``path/ratings/split=N`` and
    ``path/traces/split=N``. Returns account_id, split, and the account's rows in both tables.

    An account's side depends on its id and the seed only, so later rows join it there."""
    counts = []
    for name, rows in (("ratings", ratings), ("traces", traces)):
        sided = random_split_column(rows, list(weights), seed, key="account_id")
        sided.write.partitionBy("split").parquet(f"{path}/{name}")
        counts.append(sided.groupBy("account_id", "split").agg(F.count(F.lit(1)).alias(name)))
    return counts[0].join(counts[1], ["account_id", "split"], "full").select(
        "account_id", "split", F.coalesce("ratings", F.lit(0)).alias("ratings"), F.coalesce("traces", F.lit(0)).alias("traces"))


def recommender_account_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test accounts for judging a recommender on people it has not seen."""
    return write_account_split(load(spark, data_dir, "ratings"), load(spark, data_dir, "user_trace"),
                               run_dir(spark, "account_split"))


def ratings_random_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Independent 80/20 assignment of every rating row to training (0) or test (1)."""
    r = load(spark, data_dir, "ratings", RATING_COLS)
    return random_split_column(r, [0.8, 0.2], seed).select(*RATING_COLS, "split")


class IdIndex:
    """Compact integer indexes for the account and goods ids of a ratings table."""

    def __init__(self, ratings: DataFrame):
        ids = (ratings.select(F.lit("account").alias("side"), F.col("account_id").alias("id"))
               .unionByName(ratings.select(F.lit("goods").alias("side"), F.col("goods_id").alias("id"))).distinct())
        both = ordered_index(ids, [F.col("id")], by=["side"], name="ix").select(
            "side", "id", F.col("ix").cast("int").alias("ix")).persist()
        self.accounts = both.where(F.col("side") == "account").select(F.col("id").alias("account_id"), "ix")
        self.goods = both.where(F.col("side") == "goods").select(F.col("id").alias("goods_id"), "ix")

    def encode(self, df: DataFrame) -> DataFrame:
        a = self.accounts.withColumnRenamed("ix", "u")
        g = self.goods.withColumnRenamed("ix", "i")
        return df.join(a, "account_id").join(g, "goods_id")


class FittedFactors:
    """An ALS model with the id maps that translate its factors back to account and goods ids."""

    def __init__(self, model: ALSModel, index: IdIndex):
        self.model = model
        self.index = index

    def account_factors(self) -> DataFrame:
        f = self.model.userFactors.select(F.col("id").alias("ix"), "features")
        return f.join(self.index.accounts, "ix").select("account_id", F.col("features").cast("array<double>").alias("factors"))

    def goods_factors(self) -> DataFrame:
        f = self.model.itemFactors.select(F.col("id").alias("ix"), "features")
        return f.join(self.index.goods, "ix").select("goods_id", F.col("features").cast("array<double>").alias("factors"))


def fit_factors(ratings: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.01, seed: int = 7) -> FittedFactors:
    """Explicit-feedback ALS on prepared ratings (``account_id, goods_id, rating``)."""
    index = IdIndex(ratings)
    train = index.encode(ratings).select("u", "i", "rating")
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="u", itemCol="i", ratingCol="rating",
              coldStartStrategy="drop", seed=seed)
    return FittedFactors(als.fit(train), index)


_FACTOR_CACHE: dict = {}


def shared_factors(spark: SparkSession, data_dir: str) -> FittedFactors:
    """The factors of all prepared ratings, fitted once per application and state of the files,
    so that every job of one run reports the same factors and new ratings are used."""
    ratings = load(spark, data_dir, "ratings", RATING_COLS)
    store = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = [store.Path(f) for f in sorted(ratings.inputFiles())]
    states = [f.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(f) for f in files]
    key = (spark.sparkContext.applicationId, *[(str(s.getPath()), s.getModificationTime(), s.getLen()) for s in states])
    if key not in _FACTOR_CACHE:
        _FACTOR_CACHE.clear()
        _FACTOR_CACHE[key] = fit_factors(prepare_ratings(ratings))
    return _FACTOR_CACHE[key]


def factor_lines(factors: DataFrame, id_col: str) -> DataFrame:
    """Factors as text lines ``id,[f1, f2, ...]``."""
    return factors.select(F.concat(F.col(id_col).cast("string"), F.lit(",["),
                                   F.array_join(F.col("factors").cast("array<string>"), ", "), F.lit("]")).alias("value"))


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account and goods factors (rank 10) of all prepared ratings, also exported as text."""
    fitted = shared_factors(spark, data_dir)
    acc, goods = fitted.account_factors(), fitted.goods_factors()
    out = run_dir(spark, "als_factors")
    factor_lines(acc, "account_id").write.text(os.path.join(out, "account_factors"))
    factor_lines(goods, "goods_id").write.text(os.path.join(out, "goods_factors"))
    return acc.select(F.lit("account").alias("side"), F.col("account_id").alias("id"), "factors").unionByName(
        goods.select(F.lit("goods").alias("side"), F.col("goods_id").alias("id"), "factors"))


def als_predict_mse_report(spark: SparkSession, data_dir: str):
    """Fit on ratings before 2026, predict later ratings of known accounts and goods.

    Returns ``(predictions, mse)``.
    """
    prepared = prepare_ratings(load(spark, data_dir, "ratings", RATING_COLS))
    cutoff = F.make_timestamp(F.lit(2026), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    train = prepared.where(F.col("rated_at") < cutoff)
    test = prepared.where(F.col("rated_at") >= cutoff)
    fitted = fit_factors(train)
    acc = fitted.account_factors().withColumnRenamed("factors", "fa")
    goods = fitted.goods_factors().withColumnRenamed("factors", "fg")
    pred = test.join(acc, "account_id").join(goods, "goods_id").select(
        "account_id", "goods_id", "rating", dot("fa", "fg").alias("prediction")).persist()
    mse = pred.agg(F.avg((F.col("prediction") - F.col("rating")) ** 2)).first()[0]
    return pred, mse


def als_predict_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted later ratings of known accounts and goods (the MSE is in the report form)."""
    return als_predict_mse_report(spark, data_dir)[0]


def _top_k(fitted: FittedFactors, k: int, for_accounts: bool, chosen: DataFrame | None = None) -> DataFrame:
    """Best ``k`` goods per account (or accounts per goods); ``chosen`` holds the ids to do it
    for, all by default."""
    sides = [fitted.account_factors(), fitted.goods_factors()]
    queries, items = sides if for_accounts else sides[::-1]
    own, other = queries.columns[0], items.columns[0]
    if chosen is not None:
        queries = queries.join(chosen.toDF(own).distinct(), own, "left_semi")
    return best_matches(queries, items, k).toDF(own, "rank", other, "score")


def als_top_items(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """For every account, the 20 goods with the highest predicted rating (rated ones included)."""
    return _top_k(shared_factors(spark, data_dir), n, True)


def als_top_users(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """For every goods item, the 12 accounts with the highest predicted rating."""
    return _top_k(shared_factors(spark, data_dir), n, False)


def fallback_lists(fitted: FittedFactors, accounts: DataFrame, goods: DataFrame, goods_each: int = 20,
                   accounts_each: int = 12) -> DataFrame:
    """``side, id, rank, other_id, score`` for any given accounts and goods (one id column each);
    ids without factors are left out."""
    names = ["id", "rank", "other_id", "score"]
    best = _top_k(fitted, goods_each, True, accounts).toDF(*names).withColumn("side", F.lit("account")).union(
        _top_k(fitted, accounts_each, False, goods).toDF(*names).withColumn("side", F.lit("goods")))
    return best.select("side", *names)


def als_fallback_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating-based lists for clicking accounts without history and clicked goods without
    neighbours, which the click recommender cannot serve."""
    clicks = parse_clicks(load(spark, data_dir, "click_msgs", ["msg_id", "payload"]))
    accounts = clicks.select("account_id").join(load(spark, data_dir, "user_trace", ["account_id"]), "account_id", "left_anti")
    goods = clicks.select("goods_id").join(neighbour_pairs(load(spark, data_dir, "item_neighbours")), "goods_id", "left_anti")
    return fallback_lists(shared_factors(spark, data_dir), accounts, goods)


def als_ranking_evaluation(spark: SparkSession, data_dir: str, center: float = 2.5, n: int = 10) -> DataFrame:
    """Fit on centred ratings, write each account's top-10 goods, and score the written
    lists against the goods the account liked (centred rating above 0)."""
    prepared = prepare_ratings(load(spark, data_dir, "ratings", RATING_COLS))
    centred = prepared.withColumn("rating", F.col("rating") - center)
    top = _top_k(fit_factors(centred), n, True)
    path = os.path.join(run_dir(spark, "als_ranking_evaluation"), "top_lists")
    top.write.parquet(path)
    lists = spark.read.parquet(path).select(F.col("account_id").alias("user"), F.col("rank").alias("pos"),
                                            F.col("goods_id").alias("item"))
    liked = centred.where(F.col("rating") > 0).select(F.col("account_id").alias("user"), F.col("goods_id").alias("item"))
    return ranking_metric_rows(lists, liked, ks=(1, 3, 5), map_k=n)


def _liked(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepare_ratings(load(spark, data_dir, "ratings", RATING_COLS))
    return prepared.where(F.col("rating") >= 4).select(F.col("account_id").alias("user"), F.col("goods_id").alias("item"))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision@k, NDCG@k and MAP of each account's history list (repeats removed)
    against the goods it rated 4 or more."""
    hist = latest_history(load(spark, data_dir, "user_trace"))
    lists = hist.where(F.size("goods") > 0).select(
        F.col("account_id").alias("user"), F.posexplode(F.array_distinct("goods")).alias("p", "item"))
    lists = lists.select("user", (F.col("p") + 1).alias("pos"), "item")
    return ranking_metric_rows(lists, _liked(spark, data_dir), ks=(1, 3, 5), map_k=None)


def multilabel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multilabel metrics of each account's history goods against the goods it rated 4 or more."""
    hist = latest_history(load(spark, data_dir, "user_trace"))
    predicted = hist.select(F.col("account_id").alias("user"), F.explode("goods").alias("item"))
    return multilabel_metric_rows(predicted, _liked(spark, data_dir))


def goods_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of each goods id as a label of the accounts in ``multilabel_metrics``."""
    hist = latest_history(load(spark, data_dir, "user_trace"))
    predicted = hist.select(F.col("account_id").alias("user"), F.explode("goods").alias("item"))
    return label_metric_rows(predicted, _liked(spark, data_dir)).withColumnRenamed("item", "goods_id")


# DuckDB statements of exact results, used to test the jobs above.
RATINGS_KFOLD_SPLIT_SQL = """
SELECT account_id, goods_id, rating, rated_at AT TIME ZONE 'UTC' AS rated_at,
  CAST(floor((row_number() OVER (ORDER BY rated_at, account_id, goods_id, rating NULLS FIRST) - 1) * 5
             / count(*) OVER ()) AS INTEGER) AS fold
FROM ratings
"""

RATINGS_HOLDOUT_CAPPED_SQL = """
WITH own AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY rated_at, goods_id, rating NULLS FIRST) <= 10 AS early
             FROM ratings)
SELECT account_id, goods_id, rating, rated_at AT TIME ZONE 'UTC' AS rated_at,
  early AND sum(early::INT) OVER (ORDER BY rated_at, goods_id, rating NULLS FIRST, account_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) <= 1000 AS is_test
FROM own
"""

RATINGS_HOLDOUT_PER_USER_SQL = """
SELECT account_id, goods_id, rating, rated_at AT TIME ZONE 'UTC' AS rated_at,
  row_number() OVER (PARTITION BY account_id ORDER BY rated_at, goods_id, rating NULLS FIRST) <= 10 AS is_test
FROM ratings
"""

"""Frequent goods sets, association rules and sequential patterns of browsing history."""

from __future__ import annotations


from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import long_list
from tessera.operators.relational import ordered_index
from tessera.operators.sequences import mine_sequential_patterns
from tessera.session import work_dir
from tessera.sources.tables import load


def goods_baskets(user_trace: DataFrame) -> DataFrame:
    """One basket per history row: the distinct goods ids (empty when none parse)."""
    return user_trace.select("id", "account_id", "mtime", F.array_distinct(long_list("goods_ids")).alias("items"))


def frequent_itemsets(baskets: DataFrame, min_support: float, partitions: int | None = None) -> DataFrame:
    """Itemsets in at least ``ceil(min_support · N)`` baskets, N counting empty baskets.

    Conditional trees are grown over the baskets' own partitions unless ``partitions``
    is given; more partitions repeat tree building, so it pays only on large inputs.
    """
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    model = fp.fit(baskets.select("items"))
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))


def goods_frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.02) -> DataFrame:
    """Sets of goods that occur together in at least 2% of history rows."""
    return frequent_itemsets(goods_baskets(load(spark, data_dir, "user_trace")), min_support)


def association_rules(itemsets: DataFrame, min_confidence: float = 0.8) -> DataFrame:
    """Rules ``X ⇒ y`` with one consequent from itemset counts (mined or supplied).

    Each itemset ``Z`` with two or more items yields ``Z − {y} ⇒ y`` for each ``y`` in
    it; the antecedent's count is found by joining on the sorted antecedent.
    """
    sets = itemsets.select(F.array_sort("items").alias("items"), "freq")
    cands = sets.where(F.size("items") >= 2).select(F.explode("items").alias("consequent"), "items",
                                                    F.col("freq").alias("freq_all"))
    cands = cands.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "freq_all")
    ante = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("freq_ante"))
    rules = cands.join(ante, "antecedent").select(
        "antecedent", "consequent", (F.col("freq_all") / F.col("freq_ante")).alias("confidence"))
    return rules.where(F.col("confidence") >= min_confidence)


def goods_association_rules(spark: SparkSession, data_dir: str, min_support: float = 0.02,
                            min_confidence: float = 0.8) -> DataFrame:
    """Rules 'basket holds X, so it holds y' with confidence at least 0.8."""
    work_dir(spark)
    return association_rules(goods_frequent_itemsets(spark, data_dir, min_support).checkpoint(eager=True), min_confidence)


def goods_sequences(user_trace: DataFrame) -> DataFrame:
    """One sequence per account: its non-empty baskets in (mtime as text, id) order."""
    b = goods_baskets(user_trace)
    ordered = b.groupBy("account_id").agg(F.sort_array(F.collect_list(F.struct(
        F.coalesce("mtime", F.lit("")).alias("m"), "id", "items"))).alias("rows"))
    seq = F.filter(F.transform("rows", lambda r: r["items"]), lambda s: F.size(s) > 0)
    return ordered.select("account_id", seq.alias("sequence"))


def goods_elements(user_trace: DataFrame) -> DataFrame:
    """``seq, pos, item``: each account's non-empty baskets numbered 0, 1, ... in
    (mtime as text with null as "", id) order, one row per distinct goods id.

    Positions come from the distributed ordered index, so an account with a very long
    history is numbered across several tasks."""
    b = goods_baskets(user_trace).where(F.size("items") > 0)
    b = b.select("account_id", "id", F.coalesce("mtime", F.lit("")).alias("m"), "items")
    numbered = ordered_index(b, [F.col("m"), F.col("id")], by=["account_id"], name="pos")
    return numbered.select(F.col("account_id").alias("seq"), "pos", F.explode("items").alias("item"))


def prefixspan_patterns(user_trace: DataFrame, min_support: float = 0.1, max_length: int = 5) -> DataFrame:
    """The same patterns through Spark's PrefixSpan, which needs each account's whole
    sequence as one row; suited to histories without very large accounts."""
    ps = PrefixSpan(minSupport=min_support, maxPatternLength=max_length, sequenceCol="sequence")
    out = ps.findFrequentSequentialPatterns(goods_sequences(user_trace).select("sequence"))
    return out.select(F.transform("sequence", lambda s: F.array_sort(s)).alias("pattern"), F.col("freq").cast("long"))


def goods_sequential_patterns(spark: SparkSession, data_dir: str, min_support: float = 0.1, max_length: int = 5) -> DataFrame:
    """Ordered patterns of goods sets found in at least 10% of accounts' histories.

    The number of sequences counts every account, including those whose baskets are all
    empty. Patterns are mined level by level with joins (``operators.sequences``), so no
    account's history has to fit one row."""
    trace = load(spark, data_dir, "user_trace", ["id", "account_id", "goods_ids", "mtime"])
    n = trace.select(F.countDistinct("account_id")).first()[0]
    return mine_sequential_patterns(goods_elements(trace), n, min_support, max_length)

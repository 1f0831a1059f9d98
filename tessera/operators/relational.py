"""Relational operators: counting, top-k, ordering, indexing and splitting by position.

The ordered index is the one piece with real logic. It numbers rows in a total order
without a single-partition window: rows are range-partitioned and sorted, the sorted
result is checkpointed so its partitions are fixed, per-partition counts (a table of
partition count size) give each partition's starting offset, and a row's index is its
offset plus its position inside the partition. With grouping keys the same is done per
key, so one hot key is spread over several range partitions instead of one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import col_of, is_ascii_digits, is_blank, is_unread_plate, java_split, trim_control
from tessera.session import work_dir


def count_by_key(df: DataFrame, keys: list, name: str = "cnt") -> DataFrame:
    """Rows per key; null keys form their own group. Partially aggregated map-side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, keys: list, measures: dict[str, Column], count_name: str | None = None) -> DataFrame:
    aggs = [F.sum(expr).alias(name) for name, expr in measures.items()]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    Planned as a TakeOrderedAndProject: each partition keeps its own best ``k`` rows,
    so only ``k`` rows per partition travel. The rank window runs over those ``k``
    rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def token_sort_keys(c, sep: str = " ") -> list[Column]:
    """Sort keys that order text by its first token descending, then its second token
    ascending (a missing second token first), then the whole text ascending."""
    toks = java_split(c, sep)
    return [F.get(toks, 0).desc_nulls_last(), F.get(toks, 1).asc_nulls_first(), col_of(c).asc()]


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column], value_cols: list[str]) -> DataFrame:
    """For each key, the values of the row that is greatest in ``order``.

    An aggregate (``max_by`` over a struct), so it combines map-side and a hot key
    never sorts in one task.
    """
    ordering = F.struct(*order)
    values = F.struct(*[F.col(c) for c in value_cols])
    out = df.groupBy(*keys).agg(F.max_by(values, ordering).alias("_v"))
    return out.select(*keys, *[F.col("_v")[c].alias(c) for c in value_cols])


def weighted_mean(df: DataFrame, keys: list, value, weight, name: str = "wmean") -> DataFrame:
    v, w = col_of(value), col_of(weight)
    return df.groupBy(*keys).agg(F.try_divide(F.sum(v * w), F.sum(w)).alias(name))


def arg_max(df: DataFrame, value: str, by: str, tiebreak: str | None = None):
    """The ``value`` at the greatest ``by``; ties go to the greatest ``tiebreak``."""
    order = F.struct(F.col(by), F.col(tiebreak or value))
    return df.agg(F.max_by(F.col(value), order).alias(value))


def subtract_keep_duplicates(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` that do not occur in ``b``; repeated rows of ``a`` survive."""
    cond = reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in a.columns])
    return a.join(b, cond, "left_anti")


def ordered_index(df: DataFrame, order: list, by: list[str] | tuple = (), name: str = "idx",
                  num_partitions: int | None = None) -> DataFrame:
    """Append a 0-based, gap-free position of each row in ``order`` (within ``by`` groups).

    Ties in ``order`` are numbered in an arbitrary but fixed way, so identical rows take
    adjacent positions. Nothing is gathered on one machine: see the module notes.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [col_of(c) for c in order]
    by = list(by)
    keys = [F.col(c).asc_nulls_first() for c in by] + order
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    fixed = ranged.checkpoint(eager=True)
    stats = fixed.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    stats = stats.select("_pid", *[F.col(c).alias(f"_k_{c}") for c in by], "_start", "_m0")
    if not by:
        stats = F.broadcast(stats)
    cond = [fixed["_pid"] == stats["_pid"]] + [fixed[c].eqNullSafe(stats[f"_k_{c}"]) for c in by]
    joined = fixed.join(stats, reduce(lambda x, y: x & y, cond))
    out = joined.withColumn(name, (F.col("_start") + F.col("_mid") - F.col("_m0")).cast("bigint"))
    return out.drop("_pid", "_mid", "_m0", "_start", *[f"_k_{c}" for c in by])


def kfold_column(df: DataFrame, order: list, k: int = 5, name: str = "fold") -> DataFrame:
    """Contiguous folds over a total order: ``fold = floor(idx * k / n)``."""
    indexed = ordered_index(df, order, name="_idx")
    n = indexed.count()
    return indexed.withColumn(name, F.floor(F.col("_idx") * k / F.lit(max(n, 1))).cast("int")).drop("_idx")


def holdout_first_per_key(df: DataFrame, key: str, order: list, start: int = 1, stop: int = 10,
                          name: str = "is_test", max_test: int = 0) -> DataFrame:
    """Mark each key's ``start``-th to ``stop``-th rows (1-based, inclusive) in ``order``.

    With ``max_test``, marking ends after that many rows of the whole table, taken in ``order`` and
    then by key, so at most so many rows are marked, and the same ones each time."""
    indexed = ordered_index(df, order, by=[key], name="_pos")
    marked = indexed.withColumn(name, (F.col("_pos") + 1).between(start, stop)).drop("_pos")
    if max_test <= 0:
        return marked
    counted = ordered_cumsum(marked.withColumn("_n", F.col(name).cast("long")), [*order, F.col(key)], ["_n"])
    return counted.withColumn(name, F.col(name) & (F.col("_n_cum") <= max_test)).drop("_n", "_n_cum")


def ordered_cumsum(df: DataFrame, order: list, sums: list[str], suffix: str = "_cum",
                   num_partitions: int | None = None) -> DataFrame:
    """Running totals of ``sums`` in ``order`` (inclusive), computed without a global window.

    Same scheme as ``ordered_index``: range partitions are fixed by a checkpoint, each
    partition's totals give its offsets, and a window over one partition adds the
    running sum inside it.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [col_of(c) for c in order]
    fixed = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
             .withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
             .checkpoint(eager=True))
    totals = fixed.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sums])
    inside = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    out = fixed.join(F.broadcast(offsets), "_pid")
    for c in sums:
        out = out.withColumn(c + suffix, F.col(f"_o_{c}") + F.sum(c).over(inside))
    return out.drop("_pid", "_mid", *[f"_o_{c}" for c in sums])


# ---- projections, filters and SQL ---------------------------------------------------


def project(df: DataFrame, *exprs) -> DataFrame:
    """Columns, nested fields (``"address.city"``) and SQL expressions (strings with
    operators are read as SQL)."""
    cols = [F.expr(e) if isinstance(e, str) and any(ch in e for ch in " +-*/()") else col_of(e) for e in exprs]
    return df.select(*cols)


def filter_range(df: DataFrame, col, lo=None, hi=None, inclusive: bool = True) -> DataFrame:
    """Rows with ``lo <= col <= hi`` (or strict bounds); a missing bound is open."""
    c = col_of(col)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((c >= lo) if inclusive else (c > lo))
    if hi is not None:
        cond = cond & ((c <= hi) if inclusive else (c < hi))
    return df.where(cond)


def filter_non_blank(df: DataFrame, col) -> DataFrame:
    """Drop null values and values made only of characters at or below U+0020."""
    c = col_of(col)
    return df.where(c.isNotNull() & ~is_blank(c))


def filter_non_numeric(df: DataFrame, col) -> DataFrame:
    """Drop tokens made only of ASCII digits."""
    return df.where(~is_ascii_digits(col_of(col)))


def filter_valid_plates(df: DataFrame, col, match: str = "substring") -> DataFrame:
    """Drop null, empty and unread-placeholder plates."""
    return df.where(~is_unread_plate(col_of(col), match))


def filter_field_count(df: DataFrame, col, sep: str = ":", n: int = 2) -> DataFrame:
    """Keep records that split into exactly ``n`` fields (trailing empty fields dropped)."""
    return df.where(F.size(java_split(col_of(col), sep)) == n)


def sql_query(spark, sql: str, **views: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names."""
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return spark.sql(sql)

# ---- joins --------------------------------------------------------------------------


def join_equi(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Equi-join on one key or several (``["user", "item"]``)."""
    return left.join(right, on, how)


def join_lookup(events: DataFrame, table: DataFrame, on, how: str = "inner") -> DataFrame:
    """Enrich events (a batch or a stream) from a keyed table. Spark broadcasts the table if
    its measured size allows."""
    return events.join(table, on, how)


def join_with_default(left: DataFrame, right: DataFrame, on, defaults: dict) -> DataFrame:
    """Left join in which a missing match takes default values."""
    out = left.join(right, on, "left")
    for name, value in defaults.items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return out

# ---- aggregates ---------------------------------------------------------------------


def collect_by_key(df: DataFrame, key: str, value: str, where: Column | None = None, name: str = "values") -> DataFrame:
    """Sorted values per key; a key whose values all fail ``where`` keeps an empty list.

    A list per key is one row, so this is meant for bounded groups (a page's links, a
    user's relevant items), not for keys that can hold a large share of the table.
    """
    v = F.when(where, F.col(value)) if where is not None else F.col(value)
    return df.groupBy(key).agg(F.sort_array(F.collect_list(v)).alias(name))


def aggregate_global(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """One row of whole-table measures (count, sum, mean, max...)."""
    return df.agg(*[expr.alias(name) for name, expr in measures.items()])


def vector_sum(df: DataFrame, col: str, width: int, name: str = "sum") -> DataFrame:
    """Element-wise sum of a fixed-width numeric array column."""
    return df.agg(F.array(*[F.sum(F.col(col)[i]) for i in range(width)]).alias(name))

# ---- windows, sorts, limits and sets --------------------------------------------------


def rank_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """1-based position of each row within its key group in ``order`` (groups are
    expected to be bounded, such as the candidates of one click)."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def sort_by(df: DataFrame, cols: list, ascending=True) -> DataFrame:
    """A total sort (range-partitioned)."""
    return df.orderBy(*cols, ascending=ascending)


def limit_rows(df: DataFrame, n: int, order: list | None = None) -> DataFrame:
    """``n`` rows; the first ``n`` in ``order`` when an order is given."""
    return (df.orderBy(*order) if order else df).limit(n)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union by column name."""
    return a.unionByName(b)


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def explode_nested(df: DataFrame, outer: str, inner: str, keep: list[str], name: str = "value") -> DataFrame:
    """One row per element of ``outer[].inner[]``; null arrays give no rows, repeated
    elements stay repeated, null elements are dropped."""
    level1 = df.select(*keep, F.explode(outer).alias("_o"))
    level2 = level1.select(*keep, F.explode(F.col("_o")[inner]).alias(name))
    return level2.where(F.col(name).isNotNull())


def unpack_pairs(df: DataFrame, key: str, col: str, sep: str = ",", kv: str = ":") -> DataFrame:
    """``id:value`` pairs packed in text to rows ``key, pos, id, value`` (strings).

    Pieces are split at ``sep`` and trimmed; a piece without exactly one ``kv`` is
    dropped. ``pos`` is the piece's 0-based position.
    """
    pieces = df.select(key, F.posexplode(F.split(F.col(col), "\\Q" + sep + "\\E", -1)).alias("pos", "_p"))
    parts = pieces.select(key, "pos", F.split(trim_control(F.col("_p")), "\\Q" + kv + "\\E", -1).alias("_kv"))
    return parts.where(F.size("_kv") == 2).select(key, "pos", F.col("_kv")[0].alias("id"), F.col("_kv")[1].alias("value"))

"""Frequent sequential patterns mined level by level with joins and aggregates.

A sequence is a list of itemsets; a pattern ``<p1, ..., pk>`` is contained in it when
``p1 ⊆ e_j1, ..., pk ⊆ e_jk`` for increasing positions ``j1 < ... < jk``. A pattern's
support is the number of sequences containing it.

Per (pattern, sequence) the state is the set of positions where the last itemset can
match once the earlier itemsets are matched as early as possible; greedy earliest
matching of a prefix never loses an embedding, so the pattern is contained exactly when
that set is non-empty. Patterns grow one item at a time from their (frequent) prefix:

* appending a new itemset ``{x}``: positions after the pattern's earliest end that hold x;
* adding ``y`` (greater than the last itemset's items) to the last itemset: the state's
  positions that also hold y.

Every step is a join of states with the ``(sequence, position, item)`` table and a
count of distinct sequences per candidate, so no sequence is ever gathered into one
row or task: a sequence that holds a large share of all items is spread like any other
key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import work_dir


def mine_sequential_patterns(elements: DataFrame, n_sequences: int, min_support: float,
                             max_length: int = 5) -> DataFrame:
    """Frequent patterns of ``elements`` (``seq, pos, item``: the items of each sequence's
    itemset at 0-based position ``pos``). Returns ``pattern`` (itemsets sorted
    ascending) and ``freq``; pattern length counts items and is at most ``max_length``."""
    work_dir(elements.sparkSession)
    min_count = math.ceil(min_support * n_sequences)
    e = elements.select("seq", "pos", "item").distinct().checkpoint(eager=True)

    singles = (e.select("seq", "item").distinct().groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
               .where(F.col("freq") >= min_count))
    found = [singles.select(F.array(F.array("item")).alias("pattern"), "freq")]
    # an item of any frequent pattern is frequent itself; all others are left out of every join
    e = e.join(singles.select("item"), "item").select("seq", "pos", "item").checkpoint(eager=True)
    states = e.select(F.array(F.array("item")).alias("pattern"), "seq", "pos")

    for _ in range(2, max_length + 1):
        if states.isEmpty():
            break
        ends = states.groupBy("pattern", "seq").agg(F.min("pos").alias("end"))
        later = (ends.join(e, "seq").where(F.col("pos") > F.col("end"))
                 .select("pattern", "seq", "pos", F.col("item").alias("x")))
        s_freq = (later.select("pattern", "x", "seq").distinct().groupBy("pattern", "x")
                  .agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= min_count))
        s_pattern = F.concat(F.col("pattern"), F.array(F.array(F.col("x"))))
        s_states = later.join(s_freq.select("pattern", "x"), ["pattern", "x"]).select(
            s_pattern.alias("pattern"), "seq", "pos")

        last_max = F.element_at(F.element_at(F.col("pattern"), -1), -1)
        wider = (states.join(e, ["seq", "pos"]).where(F.col("item") > last_max)
                 .select("pattern", "seq", "pos", F.col("item").alias("y")))
        i_freq = (wider.select("pattern", "y", "seq").distinct().groupBy("pattern", "y")
                  .agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= min_count))
        i_pattern = F.concat(F.slice(F.col("pattern"), 1, F.size("pattern") - 1),
                             F.array(F.concat(F.element_at(F.col("pattern"), -1), F.array(F.col("y")))))
        i_states = wider.join(i_freq.select("pattern", "y"), ["pattern", "y"]).select(
            i_pattern.alias("pattern"), "seq", "pos")

        found.append(s_freq.select(s_pattern.alias("pattern"), "freq"))
        found.append(i_freq.select(i_pattern.alias("pattern"), "freq"))
        states = s_states.unionByName(i_states).checkpoint(eager=True)

    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.select("pattern", F.col("freq").cast("long"))

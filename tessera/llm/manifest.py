"""Merkle manifest of a table: one digest vouches for all rows, and a short proof for each row.

Rows are the leaves of one tree for each group; the groups' roots are the leaves of one more
tree. A node is the digest of up to 16 nodes under it. Only every second level is stored. A
proof needs the levels between as well: they are computed again from the stored nodes of each
aligned subtree, give their siblings, and are dropped."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.common import stage
from tessera.operators.relational import ordered_index

#: Nodes under one node.
FANOUT = 16
#: Levels from one stored level to the next. A subtree of FANOUT to this power is one group.
STORED_EVERY = 2


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values as text, each with its length in bytes before it; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * FANOUT + 1, F.lit(FANOUT)), ""), 256))


def _nodes_left(level: int) -> Column:
    """Nodes of the whole tree, ``level`` levels above a level of ``size`` nodes."""
    return F.ceil(F.col("size") / FANOUT ** level)


def _subtrees(nodes: DataFrame) -> DataFrame:
    """One row for each aligned subtree: its stored nodes, and each level above them as an array.
    A tree ends where one node is left; from there on, levels repeat it."""
    span = FANOUT ** STORED_EVERY
    rest = [c for c in nodes.columns if c not in ("tree", "place", "size")]
    members = F.array_sort(F.collect_list(F.struct((F.col("place") % span).alias("at"), *rest)))
    rows = nodes.groupBy("tree", "size", F.floor(F.col("place") / span).alias("place")).agg(members.alias("members"))
    rows = rows.withColumn("level0", F.col("members.digest"))
    for k in range(STORED_EVERY):
        below = F.col(f"level{k}")
        rows = rows.withColumn(f"level{k + 1}", F.when(_nodes_left(k) > 1, _parents(below)).otherwise(below))
    return rows


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """Stored levels of the trees over ``leaves`` (tree, place, size, digest, ...), up to one node each."""
    levels = [stage(leaves, "manifest")]
    most = levels[0].agg(F.max("size")).first()[0] or 1
    while most > 1:
        above = _subtrees(levels[-1]).select("tree", "place", _nodes_left(STORED_EVERY).alias("size"),
                                             F.col(f"level{STORED_EVERY}")[0].alias("digest"))
        levels.append(stage(above, "manifest"))
        most = -(-most // FANOUT ** STORED_EVERY)
    return levels


def _descend(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Proofs of the nodes of a stored level, from those of the next one: (tree, place, steps, ...)."""
    passed = [c for c in above.columns if c not in ("tree", "place", "steps")]
    above = above.withColumnsRenamed({"tree": "_tree", "place": "_place"})
    rows = _subtrees(nodes).join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("place") == F.col("_place")))
    kept = ["tree", "size", "steps", *passed]
    for k in reversed(range(STORED_EVERY)):
        lower = [f"level{i}" for i in range(k)]
        rows = rows.select(*kept, "members", *lower, F.col(f"level{k}").alias("run"), F.posexplode(f"level{k}").alias("i", "node"))
        step = F.struct(F.array_join(F.slice("run", F.lit(1), F.col("i")), "").alias("before"),
                        F.array_join(F.slice("run", F.col("i") + 2, F.lit(FANOUT)), "").alias("after"))
        # what lies under the chosen node, in each level below and among the members
        under = {name: F.slice(name, F.col("i") * FANOUT ** (k - i) + 1, F.lit(FANOUT ** (k - i))) for i, name in enumerate(lower)}
        under["members"] = F.slice("members", F.col("i") * FANOUT ** k + 1, F.lit(FANOUT ** k))
        rows = rows.select("tree", "size", F.when(_nodes_left(k) > 1, F.concat(F.array(step), "steps")).otherwise(F.col("steps")).alias("steps"),
                           *passed, *[c.alias(name) for name, c in under.items()])
    member = F.col("members")[0]
    fields = [f.name for f in nodes.schema if f.name not in ("tree", "place", "size")]
    return rows.select("tree", "steps", *passed, *[member[c].alias(c) for c in fields])


@dataclass
class Manifest:
    """Stored levels of the groups' trees and of the tree over their roots."""

    groups: list[DataFrame]
    top: list[DataFrame]

    def root(self) -> str | None:
        """The digest that vouches for the whole table; None for an empty one."""
        row = self.top[-1].first()
        return row and row["digest"]

    def proofs(self) -> DataFrame:
        """One row for each row of the table: ``tree`` (its group), ``digest``, what the leaves
        carry, ``subroot``, ``root``, and ``steps``: for each level from the leaf up, the joined
        digests ``before`` and ``after`` the node among those of its parent."""
        empty = F.array().cast("array<struct<before:string,after:string>>")
        paths = self.top[-1].select("tree", "place", empty.alias("steps"), F.col("digest").alias("root"))
        if len(self.top) == 1:
            paths = self.top[0].select(F.col("group").alias("tree"), F.lit(0).alias("place"), empty.alias("steps"),
                                       F.col("digest").alias("subroot"), F.col("digest").alias("root"))
        else:
            paths = self._down(self.top, paths).select(F.col("group").alias("tree"), F.lit(0).alias("place"), "steps",
                                                       F.col("digest").alias("subroot"), "root")
        if len(self.groups) > 1:
            return self._down(self.groups, paths)
        above = paths.withColumnRenamed("tree", "_tree").drop("place")
        return self.groups[0].join(above, F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree", "place", "size")

    @staticmethod
    def _down(levels: list[DataFrame], paths: DataFrame) -> DataFrame:
        for nodes in reversed(levels[1:-1]):
            paths = _descend(nodes.withColumn("node", F.col("place")), paths).withColumnRenamed("node", "place").drop("digest")
        return _descend(levels[0], paths)


def build_manifest(rows: DataFrame, group: str, order: str, digest: str) -> Manifest:
    """The manifest of ``rows``, whose leaf digests are in the column ``digest``.

    Each group's leaves follow each other by ``order``, then by digest, nulls first; groups by
    their value, null first. All other columns are carried along. Equal rows are leaves of
    their own."""
    rows = stage(rows.withColumnsRenamed({group: "tree", digest: "digest"}), "leaves")
    placed = ordered_index(rows, [F.col(order).asc_nulls_first(), F.col("digest")], by=["tree"], name="place")
    sizes = rows.groupBy(F.col("tree").alias("_tree")).agg(F.count("*").alias("size"))
    groups = _grow(placed.join(sizes, F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree"))
    subroots = groups[-1].select(F.col("tree").alias("group"), "digest")
    top = ordered_index(subroots, [F.col("group").asc_nulls_first()], name="place") \
        .select(F.lit(0).alias("tree"), "place", F.lit(subroots.count()).cast("long").alias("size"), "digest", "group")
    return Manifest(groups, _grow(top))


def siblings_digest(steps: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def verify_documents(docs: DataFrame, received: str) -> DataFrame:
    """Register all documents, then check the texts that arrived, in the column ``received``, against
    the root: doc_id, leaf, subroot, root, proof_sha256, folded_root and ``verified``.

    A null differs from an empty text. An empty table gives no rows. Rows may repeat."""
    def leaf(text: str) -> Column:
        return row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))

    leaves = docs.select("doc_id", F.col("source").cast("string").alias("source"), leaf("text").alias("leaf"),
                         leaf(received).alias("arrived"))
    proofs = build_manifest(leaves, "source", "doc_id", "leaf").proofs()
    folded = proofs.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                           siblings_digest(F.col("steps")).alias("proof_sha256"),
                           fold(F.col("arrived"), F.col("steps")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))

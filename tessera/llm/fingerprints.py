"""Fingerprint documents with invertible Bloom lookup sketches of their paragraphs.

Each paragraph digest is added to three cells of a small table. Subtracting two tables
cancels what both texts hold; peeling cells that are left with one digest recovers the
paragraphs in which they differ. If peeling gets stuck, both tables are built larger.

A stored fingerprint is a table from which all digests of its text can be peeled. So any two
can be compared exactly without the texts (``likeness``)."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.common import load_documents, mixed, word_hashes

#: Cells of the smallest table, and how much larger each further try is.
CELLS, GROWTH = 24, 2
#: Text for one task, and the most tasks (their bounds come from approximate percentiles).
TASK_BYTES, MOST_TASKS = 64_000_000, 10_000
#: A long line is also cut after about one word in this many, chosen by the word itself.
PASSAGE_WORDS = 32
_CELL = np.dtype([("count", "<i4"), ("sum", "<u8"), ("check", "<u8")])
_SEEDS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def paragraph_digests(text: str | None) -> np.ndarray:
    """Distinct 64-bit digests of the paragraphs of a text: its lines, long ones cut at words
    that the text itself chooses, so that an edit changes only the digests around it."""
    words, new_line = word_hashes(text)
    if not len(words):
        return words
    cut = new_line.copy()
    cut[1:] |= words[:-1] % np.uint64(PASSAGE_WORDS) == 0
    cut[0] = True
    start = np.flatnonzero(cut)
    place = (np.arange(len(words)) - np.repeat(start, np.diff(np.append(start, len(words))))).astype(np.uint64)
    return np.unique(mixed(np.add.reduceat(mixed(words + place * _SEEDS[0]), start)))


class Sketches:
    """Tables of ``cells`` cells for several texts: counts, sums of digests, sums of checks."""

    def __init__(self, digests: np.ndarray, owner: np.ndarray, texts: int, cells: int):
        self.cells = cells
        self.count = np.zeros(texts * cells, np.int64)
        self.sum, self.check = np.zeros(texts * cells, np.uint64), np.zeros(texts * cells, np.uint64)
        self.add(digests, owner, np.ones(len(digests), np.int64))

    def places(self, digests: np.ndarray, owner: np.ndarray) -> list[np.ndarray]:
        third = self.cells // 3
        return [owner * self.cells + k * third + (mixed(digests ^ seed) % np.uint64(third)).astype(np.int64)
                for k, seed in enumerate(_SEEDS)]

    def add(self, digests: np.ndarray, owner: np.ndarray, times: np.ndarray) -> None:
        sign = times.astype(np.uint64)  # -1 wraps around, as the sums do
        check = _check(digests) * sign
        for place in self.places(digests, owner):
            np.add.at(self.count, place, times)
            np.add.at(self.sum, place, digests * sign)
            np.add.at(self.check, place, check)

    def subtract(self, other: Sketches) -> None:
        self.count -= other.count
        self.sum -= other.sum
        self.check -= other.check

    def peel(self, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Recovered digests, the text of each, and whether all of each text were recovered."""
        digests, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        while True:
            pure = np.flatnonzero(np.abs(self.count) == 1)
            sign = self.count[pure]
            digest = self.sum[pure] * sign.astype(np.uint64)
            good = _check(digest) * sign.astype(np.uint64) == self.check[pure]
            owner, digest, sign = pure[good] // self.cells, digest[good], sign[good]
            if not len(owner):
                break
            # a digest may be alone in two of its cells; take it out once
            order = np.lexsort((digest, owner))
            once = order[np.append(True, (np.diff(owner[order]) != 0) | (digest[order][1:] != digest[order][:-1]))]
            self.add(digest[once], owner[once], -sign[once])
            digests.append(digest[once])
            owners.append(owner[once])
        left = (self.count != 0) | (self.sum != 0)
        return np.concatenate(digests), np.concatenate(owners), ~left.reshape(texts, self.cells).any(axis=1)

    def encoded(self, texts: int) -> list[str]:
        """Each table as text: the counts, digest sums and check sums of its cells."""
        cells = np.zeros((texts, self.cells), _CELL)
        for name in _CELL.names:
            cells[name] = getattr(self, name).reshape(texts, self.cells)
        return [base64.b64encode(c.tobytes()).decode() for c in cells]

    @classmethod
    def decoded(cls, tables: list[np.ndarray]) -> Sketches:
        """Stored tables of one size, side by side."""
        new, cells = cls(*_flat([]), 0, len(tables[0])), np.concatenate(tables)
        new.count, new.sum, new.check = (cells[n].astype(t) for n, t in (("count", np.int64), ("sum", np.uint64), ("check", np.uint64)))
        return new


def _check(digests: np.ndarray) -> np.ndarray:
    return mixed(digests + _SEEDS[1])


def _flat(digests: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return (np.concatenate([np.zeros(0, np.uint64), *digests]),
            np.repeat(np.arange(len(digests)), np.array([len(d) for d in digests], np.int64)))


def _by_size(sizes: np.ndarray, of: np.ndarray):
    """The members of ``of`` with each size, and that size."""
    for size in np.unique(sizes[of]):
        yield of[sizes[of] == size], int(size)


def fingerprints(digests: list[np.ndarray]) -> list[str]:
    """A table for each text, the smallest from which all its digests can be peeled."""
    made, todo, sizes = np.full(len(digests), "", object), np.arange(len(digests)), np.full(len(digests), CELLS)
    for i, d in enumerate(digests):  # a table with fewer cells than digests cannot be peeled
        while sizes[i] < len(d):
            sizes[i] *= GROWTH
    while len(todo):
        stuck = []
        for some, cells in _by_size(sizes, todo):
            tables = Sketches(*_flat([digests[i] for i in some]), len(some), cells)
            made[some] = tables.encoded(len(some))
            stuck.append(some[~tables.peel(len(some))[2]])
        todo = np.concatenate(stuck)
        sizes[todo] *= GROWTH
    return list(made)


def recovered(tables: list[np.ndarray]) -> list[np.ndarray]:
    """The digests in each stored table."""
    found, sizes = np.empty(len(tables), object), np.array([len(t) for t in tables], np.int64)
    for some, _ in _by_size(sizes, np.arange(len(tables))):
        digests, owner, _ = Sketches.decoded([tables[i] for i in some]).peel(len(some))
        order = np.argsort(owner, kind="stable")
        for i, part in zip(some, np.split(digests[order], np.searchsorted(owner[order], np.arange(1, len(some))))):
            found[i] = part
    return list(found)


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """For each pair of stored fingerprints, the share of paragraphs that both texts hold (twice
    the common ones by the sum of both). Two texts without words are alike.

    Tables of one size are subtracted and peeled. If that gets stuck, or the sizes differ, the
    digests are recovered from both and put into tables of a larger size."""
    a, b = ([np.frombuffer(base64.b64decode(x), _CELL) for x in side] for side in (left, right))
    total = np.array([(x["count"].sum(dtype=np.int64) + y["count"].sum(dtype=np.int64)) / 3 for x, y in zip(a, b)], float)
    different, sizes = np.zeros(len(a)), np.array([max(len(x), len(y)) for x, y in zip(a, b)], np.int64)

    def settle(some: np.ndarray, mine: Sketches, other: Sketches) -> np.ndarray:
        mine.subtract(other)
        _, owner, done = mine.peel(len(some))
        different[some[done]] = np.bincount(owner, minlength=len(some))[done]
        return some[~done]

    equal = np.array([len(x) == len(y) for x, y in zip(a, b)], bool)
    stuck = [settle(some, Sketches.decoded([a[i] for i in some]), Sketches.decoded([b[i] for i in some]))
             for some, _ in _by_size(sizes, np.flatnonzero(equal))]
    todo = np.concatenate([np.flatnonzero(~equal), *stuck])
    own, others = (dict(zip(todo, recovered([side[i] for i in todo]))) for side in (a, b))
    while len(todo):
        sizes[todo] *= GROWTH
        todo = np.concatenate([settle(some, *(Sketches(*_flat([side[i] for i in some]), len(some), cells) for side in (own, others)))
                               for some, cells in _by_size(sizes, todo)])
    return 1 - different / np.maximum(total, 1)


def _describe(rows: list[tuple]) -> pa.RecordBatch:
    """``rows`` (range, ahead, doc_id, text) follow each other; those ahead are only followers."""
    texts = [r[3] for r in rows]
    own = [i for i, r in enumerate(rows[:-1]) if not r[1]]
    edited = []
    for i in own:
        half = len(texts[i]) // 2
        edited.append(texts[i][:len(texts[i]) - half] + texts[i + 1][:half])
    plain, new = (fingerprints([paragraph_digests(t) for t in some]) for some in (texts, edited))
    mine = [plain[i] for i in own]
    return pa.RecordBatch.from_pydict({
        "doc_id": [rows[i][2] for i in own], "n_chars": [len(texts[i]) for i in own],
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": mine, "edited_fingerprint": new,
        "near_edited": likeness(mine, new), "near_next": likeness(mine, [plain[i + 1] for i in own])})


def with_following(docs: DataFrame, partitions: int) -> DataFrame:
    """Documents dealt out by ranges of doc_id: ``range``, ``ahead``, doc_id, text. The first
    document of each range appears again, with ``ahead`` true, at the end of the range
    before it (that of the first range at the end of the last)."""
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / partitions for i in range(1, partitions)] or [0.5], 10_000)).first()[0]
    place = F.size(F.filter(F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<long>"),
                            lambda c: c < F.coalesce("doc_id", F.lit(-1 << 63))))
    heads = docs.groupBy(place.alias("range")).agg(F.min(F.coalesce("doc_id", F.lit(-1 << 63))).alias("head")).sort("range").collect()
    before = [(r["head"], heads[i - 1]["range"]) for i, r in enumerate(heads)]
    # one row for each range
    again = spark.createDataFrame(before, "head long, before int")
    rows = rows.withColumn("range", place).join(F.broadcast(again), F.coalesce("doc_id", F.lit(-1 << 63)) == F.col("head"), "left")
    own = F.struct(F.col("range"), F.lit(False).alias("ahead"))
    places = F.when(F.col("before").isNull(), F.array(own)).otherwise(
        F.array(own, F.struct(F.col("before").alias("range"), F.lit(True).alias("ahead"))))
    return rows.select(F.explode(places).alias("at"), "doc_id", "text").select("at.range", "at.ahead", "doc_id", "text")


def fingerprint_edits(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, whose last half is replaced
    by the start of the next document by doc_id (after the last comes the first).

    A null text counts as empty. Documents without an id come first. Rows that share an id
    follow each other by text."""
    if partitions is None:
        size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
        usual = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitions = min(max(usual, size // TASK_BYTES), MOST_TASKS)

    def run(batches):
        held = None  # the last row so far, whose next row is still to come
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                rows = list(zip(*[c.to_pylist() for c in batch.slice(i, 500).columns]))
                rows = [held, *rows] if held else rows
                if len(rows) > 1:
                    yield _describe(rows)
                held = rows[-1]

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (with_following(docs, partitions).repartitionById(partitions, "range").sortWithinPartitions("range", "ahead", "doc_id", "text")
            .mapInArrow(run, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
                             "edited_fingerprint string, near_edited double, near_next double"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how alike they stay after an edit."""
    return fingerprint_edits(load_documents(spark, data_dir))

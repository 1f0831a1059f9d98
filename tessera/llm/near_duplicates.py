"""Link documents whose sets of word n-grams are alike (Jaccard), without missing a link.

For each band of set sizes, a set's n-grams are dealt by hash into more parts than two linked
sets can differ in, so some parts are equal in both. First, documents too few of whose parts
occur anywhere else are settled: they have no link. That leaves out those that merely share
a passage with others. Equal parts then connect the remaining documents to families, which
are compared in tiles of bounded size, banded by set size: hashed bitmaps bound each overlap
from above, and only pairs that may pass are intersected exactly. Links give components.

Of documents with the same set only the first is compared. What moves between tasks is small: keys
once, and texts instead of their sets, which take more room."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.common import load_documents, map_texts, mixed, stage, word_hashes
from tessera.llm.components import components
from tessera.session import drop_finished_shuffles

#: Ratio of successive size bands for candidates, and n-grams on one side of a tile.
BAND, TILE_SHINGLES = 1.6, 2_000_000
#: Slots, for each document that may have links, of the table of bits that tells them from others, and the most in all.
SLOTS_EACH, MOST_SLOTS = 16, 1 << 27
#: Groups that keys of parts are dealt into, to be compared within each.
GROUPS = 1 << 11
#: More parts than any document has.
NEVER = 1 << 60
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words (A-Z lower-cased); fewer words make
    one run, none make an empty set."""
    h, _ = word_hashes(text)
    if not len(h):
        return h
    size = min(words, len(h))
    runs = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        runs = runs * _ODD[0] + h[k:len(h) - size + 1 + k]
    return np.unique(mixed(runs))


def parts(shingles: np.ndarray, num: int, den: int) -> list[tuple[np.ndarray, int]]:
    """For each size band of a set, the keys of its parts and the most that may differ in a
    linked set. Linked sets share a band."""
    n, out = len(shingles), []
    own = int(math.log(max(n, 1)) / math.log(BAND) + 1e-9)
    for band in (own, own - 1):
        top = int(BAND ** (band + 1) * den / num)
        if not n or band < 0 or n > top:
            out.append((np.zeros(0, np.uint64), -1))
            continue
        differ = 2 * top * (den - num) // (den + num)  # at most so many n-grams are in one set only
        count = differ + 1 + (differ * 7 + 19) // 20
        part = ((shingles >> np.uint64(20)) % np.uint64(count)).astype(np.int64)
        sums = np.zeros(count, np.uint64)
        np.add.at(sums, part, shingles)
        full = np.flatnonzero(np.bincount(part, minlength=count))
        out.append((mixed(sums[full] * _ODD[0] + mixed(full.astype(np.uint64) + mixed(np.array([band + 1])))), differ))
    return out


def _first_owner(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each value the smallest owner that has it; owners ascend."""
    _, first, back = np.unique(values, return_index=True, return_inverse=True)
    return owner[first][back]


def _lists(values: np.ndarray, owner: np.ndarray, rows: int) -> pa.ListArray:
    """A list<long> column from values and the ascending rows that they belong to."""
    ends = np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.int64()))


def _ordered(batches, size: int = 4000):
    """Small batches as (ascending ids, values in that order)."""
    for whole in batches:
        for start in range(0, whole.num_rows, size):
            ids, values = whole.slice(start, size).columns
            ids = ids.to_numpy(zero_copy_only=False)
            order = np.argsort(ids, kind="stable")
            yield ids[order], [values[int(i)] for i in order]


def _binaries(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column: row i holds the values from ``ends[i]`` up to ``ends[i + 1]``."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
        None, pa.py_buffer((ends * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


_SIGNATURES = pa.schema([*[(name, pa.int64()) for name in ("place", "doc_id", "n_shingles", "mark", "twin", "missing", "missing_below")],
                         ("key_group", pa.int32()), ("keys", pa.binary()), ("owners", pa.binary())])


_DOCUMENT = "place long, doc_id long, n_shingles long, mark long, twin long, missing long, missing_below long"


def _signatures(docs: DataFrame, words: int, num: int, den: int) -> DataFrame:
    """Two kinds of rows. One for each document: its ``place``, doc_id, n_shingles, ``mark`` (a hash of its
    set), ``twin`` (smallest id of the batch with the same set), and for each band ``missing``: how many keys of its parts must occur
    in other documents for a link to be possible, less those already met in the batch.

    And for each batch one row for each ``key_group``, with the keys of all parts that fall into it: 32
    bits of each in ``keys``, and in ``owners`` its row of the batch, its band and whether it was met
    again in the batch. Within a batch each key is kept once, so none is there for each copy of a text."""
    def run(batches):
        part = TaskContext.get().partitionId()
        for number, (ids, texts) in enumerate(_ordered(batches, 2000)):
            place = (part << 36) + (number << 12)
            sets = [shingle_set(t.as_py(), words) for t in texts]
            rows, n = np.arange(len(ids)), np.array([len(s) for s in sets])
            sums = np.array([[s.sum(), mixed(s ^ _ODD[1]).sum()] for s in sets], np.uint64)
            mark = mixed(sums[:, 0] + n.astype(np.uint64)) + sums[:, 1]
            twin = _first_owner(mark, rows)
            bands = [parts(s if t == i else s[:0], num, den) for i, (s, t) in enumerate(zip(sets, twin))]
            size = np.array([[len(k) for k, _ in b] for b in bands])
            flat = np.concatenate([k for b in bands for k, _ in b])
            owner, second = np.repeat(rows, size.sum(axis=1)), np.repeat(np.tile([0, 1], len(ids)), size.ravel())
            some, first, back, times = np.unique(flat, return_index=True, return_inverse=True, return_counts=True)
            mine = first[back] == np.arange(len(flat))
            met = np.bincount(owner[~mine] * 2 + second[~mine], minlength=2 * len(ids)).reshape(-1, 2)
            missing = size - np.array([[d for _, d in b] for b in bands]) - met
            missing[size == 0] = NEVER
            yield _rows(place=place + rows, doc_id=ids, n_shingles=n, mark=mark.view(np.int64), twin=ids[twin],
                        missing=missing[:, 0], missing_below=missing[:, 1])
            group = (some >> np.uint64(53)).astype(np.int32)  # ascends, as the keys do
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            ends = np.append(starts, len(some))
            yield _rows(place=np.full(len(starts), place), key_group=group[starts],
                        keys=_binaries((some >> np.uint64(21)).astype(np.uint32), ends),
                        owners=_binaries((owner[first] * 4 + second[first] * 2 + (times > 1)).astype(np.uint16), ends))

    def _rows(**columns):
        size = len(columns["place"])
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type)
                                           for f in _SIGNATURES], schema=_SIGNATURES)

    return docs.mapInArrow(run, _DOCUMENT + ", key_group int, keys binary, owners binary")


def _met_elsewhere(rows: pa.Table) -> pa.Table:
    """For the keys of one group: how many of each place occur in another document too, by band. Rows of
    documents are passed on as they are."""
    names = [f.split()[0] for f in _DOCUMENT.split(", ")]
    if rows.column("key_group")[0].as_py() is None:
        none = pa.nulls(len(rows), pa.int64())
        return rows.select(names).append_column("met", none).append_column("met_below", none)
    keys, owners = [np.frombuffer(b"".join(rows.column(c).to_pylist()), t) for c, t in (("keys", np.uint32), ("owners", np.uint16))]
    place = np.repeat(rows.column("place").to_numpy(), [len(x) // 4 for x in rows.column("keys").to_pylist()]) + (owners >> 2)
    _, back, times = np.unique(keys, return_inverse=True, return_counts=True)
    met = (times[back] > 1) | (owners & 1 == 1)
    place, at = np.unique(place[met], return_inverse=True)
    below = np.bincount(at, owners[met] >> 1 & 1, len(place)).astype(np.int64)
    return pa.table({"place": place, **{name: pa.nulls(len(place), pa.int64()) for name in names[1:]},
                     "met": np.bincount(at, minlength=len(place)) - below, "met_below": below})


def _count_met(signatures: DataFrame) -> DataFrame:
    """The rows of documents, and others with how many keys of a ``place`` occur in another document
    too, by band. Both kinds come from one shuffle, so keys are never stored beside it."""
    group = F.coalesce("key_group", F.expr(f"cast(-1 - shiftright(place, 12) % {GROUPS} as int)"))
    return signatures.groupBy(group.alias("group")).applyInArrow(_met_elsewhere, _DOCUMENT + ", met long, met_below long")


def _may_link(signatures: DataFrame) -> DataFrame:
    """doc_id, n_shingles and mark of documents with enough parts that occur in other documents too. Different
    keys can be taken for equal, which only adds documents. Keys that are not counted yet are counted first."""
    rows = signatures if "met" in signatures.columns else _count_met(signatures)
    met = rows.where("doc_id is null").groupBy("place").agg(F.sum("met").alias("met"), F.sum("met_below").alias("met_below"))
    return rows.where("twin = doc_id and n_shingles > 0").drop("met", "met_below").join(met, "place", "left") \
        .where("coalesce(met, 0) >= missing or coalesce(met_below, 0) >= missing_below").select("doc_id", "n_shingles", "mark")


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and text of the documents in ``ids``, and of a few others.

    What goes to the executors is a table of bits, a few for each id."""
    slots = min(MOST_SLOTS, 1 << (SLOTS_EACH * ids.count() + 64).bit_length())
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int")
    used = ids.select(slot.alias("slot")).groupBy(F.expr("slot div 32").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, slot % 32))").alias("bits")).toPandas()
    table = np.zeros(slots // 32, np.uint32)
    table[used["word"].to_numpy(int)] = used["bits"].to_numpy(np.int64).astype(np.uint32)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches):
        for batch in batches:
            at = batch.column(0).to_numpy()
            chosen = shared.value[at >> 5] >> (at & 31).astype(np.uint32) & 1 == 1
            yield batch.select(["doc_id", "text"]).filter(pa.array(chosen))

    return docs.select(slot.alias("slot"), "doc_id", "text").mapInArrow(run, "doc_id long, text string")


def _sets_of(docs: DataFrame, ids: DataFrame, words: int, function=lambda sets: sets,
             schema: str = "doc_id long, shingles binary") -> DataFrame:
    """What ``function`` makes of batches of doc_id and ``shingles`` (bytes, not empty) of the documents in
    ``ids``, and of a few others. The sets are made anew each time, as they take more room than the texts."""
    def run(batches):
        for batch in batches:
            sets = pa.array([shingle_set(t.as_py(), words).tobytes() or None for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], names=["doc_id", "shingles"]).filter(sets.is_valid())

    return _texts_of(docs, ids).mapInArrow(lambda batches: function(run(batches)), schema)


def _candidates(docs: DataFrame, ids: DataFrame, words: int, num: int, den: int) -> DataFrame:
    """Pairs (doc_id, other) that connect all documents in ``ids`` with an equal part."""
    def run(batches):
        for ids, values in _ordered(batches):
            rows, keys = np.arange(len(ids)), []
            for value in values:
                own = [np.zeros(0, np.uint64)]
                for band, (some, differ) in enumerate(parts(np.frombuffer(value.as_py(), np.uint64), num, den)):
                    # parts before the first equal one all differ, so it is among the first differ + 1
                    own.append(some[:differ + 1])
                    if 0 <= len(some) <= differ:  # all its parts may differ, and then the linked set has as few
                        own.append(np.array([differ], np.uint64))
                keys.append(np.concatenate(own))
            owner, flat = np.repeat(rows, [len(k) for k in keys]), np.concatenate(keys)
            first = _first_owner(flat, owner)
            mine = first == owner
            near = np.unique(np.stack([owner[~mine], first[~mine]]), axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), _lists(flat[mine].view(np.int64), owner[mine], len(ids)), _lists(ids[near[1]], near[0], len(ids))],
                names=["doc_id", "keys", "near"])

    known = stage(_sets_of(docs, ids, words, run, "doc_id long, keys array<long>, near array<long>"), "parts")
    keys = known.select(F.explode("keys").alias("key"), "doc_id")
    return keys.select("doc_id", F.expr("min(doc_id) over (partition by key)").alias("other")).where("doc_id <> other") \
        .union(known.select("doc_id", F.explode("near").alias("other"))).distinct()


def linked_pairs(ids: list[int], sets: list[np.ndarray], num: int, den: int) -> list[tuple[int, int]]:
    """Links that connect every component of the documents of one tile."""
    order = sorted(range(len(ids)), key=lambda i: len(sets[i]))
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    n = np.array([len(s) for s in sets])
    bits = 64 * min(128, max(1, -(-2 * int(n[-1]) // 64)))
    maps = np.zeros((len(ids), bits // 8), np.uint8)
    for row, s in zip(maps, sets):
        flags = np.zeros(bits, np.uint8)
        flags[(s >> np.uint64(8)) % np.uint64(bits)] = 1
        row[:] = np.packbits(flags)
    maps = maps.view(np.uint64)
    group, links = np.arange(len(ids)), []
    lowest = np.searchsorted(n * den, n * num)  # smaller sets are too small
    for i in range(1, len(ids)):
        low = int(lowest[i])
        rows = low + np.flatnonzero(group[low:i] != group[i])
        if not len(rows):
            continue
        # a bit that only one of two maps has stands for an n-gram that only one set has
        extra = np.bitwise_count(maps[rows] & ~maps[i]).sum(axis=1, dtype=np.int64)
        most = n[rows] - extra
        rows = rows[den * most >= num * (n[rows] + n[i] - most)]
        for j in rows[::-1].tolist():
            if group[j] != group[i]:
                both = len(np.intersect1d(sets[j], sets[i], assume_unique=True))
                if den * both >= num * (n[j] + n[i] - both):
                    links.append((ids[i], ids[j]))
                    group[group == group[i]] = group[j]
    return links


def _tiles(members: DataFrame, num: int, den: int) -> DataFrame:
    """(doc_id, tile): every tile in which a document is compared. A family with few n-grams
    is one tile. In a larger one, each size band is dealt into blocks, and each pair of
    blocks of the same or neighbouring bands makes a tile."""
    band = F.floor(F.log(F.col("n_shingles")) / math.log(den / num)).cast("int")
    members = members.withColumn("band", band)
    blocks = members.groupBy("family", "band").agg(F.sum("n_shingles").alias("size")) \
        .groupBy("family").agg(F.sum("size").alias("size"), F.map_from_entries(F.collect_list(
            F.struct("band", F.ceil(F.col("size") / TILE_SHINGLES).cast("int")))).alias("blocks"))
    rows = members.join(blocks, "family")

    def block(count):
        return F.pmod(F.xxhash64("doc_id"), count).cast("int")

    def tiles(step):
        """Tiles with the blocks of the band ``step`` away."""
        there = F.coalesce(F.try_element_at("blocks", F.col("band") + step), F.lit(0))
        mine = block(F.element_at("blocks", F.col("band")))

        def name(other):
            ends = F.struct((F.col("band")).alias("band"), mine.alias("block")), \
                F.struct((F.col("band") + step).alias("band"), other.cast("int").alias("block"))
            return F.concat_ws(":", F.least(*ends).cast("string"), F.greatest(*ends).cast("string"))

        return F.when(there > 0, F.transform(F.sequence(F.lit(0), there - 1), name)).otherwise(F.array().cast("array<string>"))

    one = F.array(F.lit("all"))
    return rows.select("doc_id", F.explode(
        F.when(F.col("size") <= TILE_SHINGLES, one).otherwise(F.concat(tiles(0), tiles(1), tiles(-1)))).alias("part"),
        "family").select("doc_id", F.concat_ws("/", "family", "part").alias("tile"))


def _compare_tiles(rows: DataFrame, words: int, num: int, den: int) -> DataFrame:
    """Links (a, b) from rows (tile, doc_id, text)."""
    def run(batches):
        def found(ids, sets):
            links = linked_pairs(ids, sets, num, den) if len(ids) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

        tile, ids, sets = None, [], []
        for batch in batches:
            for name, doc, text in zip(*[c.to_pylist() for c in batch.columns]):
                if name != tile:
                    if len(ids) > 1:
                        yield found(ids, sets)
                    tile, ids, sets = name, [], []
                shingles = shingle_set(text, words)
                if len(shingles):
                    ids.append(doc)
                    sets.append(shingles)
        yield found(ids, sets)

    return rows.repartition("tile").sortWithinPartitions("tile").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, num: int = 4, den: int = 5) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest id reachable by links) of every document.

    Two documents link when den * (common n-grams) >= num * (n-grams of either). Documents
    without words link with nothing. Rows without an id link with nothing and have a null
    component; rows that share an id count as one document in links, each with its own size."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    named = texts.where("doc_id is not null")
    signatures = stage(_count_met(_signatures(named, words, num, den)), "signatures")
    drop_finished_shuffles(docs.sparkSession)
    known = signatures.where("doc_id is not null")
    linkable = stage(_may_link(signatures), "linkable")
    same = ["mark", "n_shingles"]
    firsts = stage(linkable.groupBy(same).agg(F.min("doc_id").alias("first")), "firsts")
    twins = known.where("twin <> doc_id and n_shingles > 0").select("doc_id", "twin") \
        .union(linkable.join(firsts, same).where("doc_id <> first").select("doc_id", "first"))
    families = components(_candidates(named, firsts.select(F.col("first").alias("doc_id")), words, num, den))
    drop_finished_shuffles(docs.sparkSession)
    families = families.union(families.select("b", "b").distinct()).toDF("doc_id", "family")
    tiles = _tiles(known.where("n_shingles > 0").select("doc_id", "n_shingles").join(families, "doc_id"), num, den)
    texts_of = _texts_of(named, families.select("doc_id"))
    links = _compare_tiles(texts_of.join(tiles, "doc_id").select("tile", "doc_id", "text"), words, num, den)
    groups = components(links.union(twins)).toDF("doc_id", "group")
    drop_finished_shuffles(docs.sparkSession)
    out = known.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"))
    lone = map_texts(texts.where("doc_id is null"), lambda t: [pa.array([len(shingle_set(x, words)) for x in t], pa.int64())],
                     "n_shingles long")
    return out.union(lone.select("doc_id", "n_shingles", F.lit(None).cast("long")))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their runs of four words."""
    return near_duplicates(load_documents(spark, data_dir), words=4, num=85, den=100)

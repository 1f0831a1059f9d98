"""Find benchmark questions and answers inside documents.

All windows of consecutive item words go into one Aho-Corasick automaton, which reads each
normalised document once. Hits are mapped back to positions in the original text."""

from __future__ import annotations

import os
import re
import uuid

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.common import held, load_documents, stage

WINDOW = 10
#: Bytes of item text in one automaton, which takes up to about a hundred times as many. A larger
#: benchmark is searched in several passes. No block has more words than there are letters.
BLOCK_BYTES = 2_000_000

#: ASCII letters are lower-cased; ASCII bytes other than letters and digits separate words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
              for c in range(256))


class WindowSearch:
    """The automaton over the windows of (item id, text) pairs. Every word of the items is one letter
    to it, so it needs at most as many nodes as the windows have words."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        owners: dict[str, set[str]] = {}
        self.letters: dict[bytes, str] = {}
        for item, text in items:
            line = "".join([self.letters.setdefault(w, chr(0x10000 + len(self.letters))) for w in text.encode().translate(_FOLD).split()])
            for i in range(max(1, len(line) - window + 1)) if line else ():
                owners.setdefault(line[i:i + window], set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for run, ids in owners.items():
            self.automaton.add_word(run, (len(run), ids))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def search(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, runs (first word, end word) inside windows, and the items."""
        words = (text or "").encode().translate(_FOLD).split()
        if self.empty or not words:
            return len(words), [], set()
        letters = self.letters
        hits = list(self.automaton.iter("".join([letters.get(w, " ") for w in words])))
        return len(words), merged([(end - size + 1, end + 1) for end, (size, _) in hits]), set().union(*(ids for _, (_, ids) in hits))


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted runs with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def original_spans(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Code-point positions (end exclusive) of word runs in the text as it was written."""
    raw = text.encode()
    words = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_FOLD))] if runs else []
    spans, at, chars = [], 0, 0
    for first, end in runs:
        edges = []
        for byte in (words[first][0], words[end - 1][1]):
            chars += len(raw[at:byte].decode())
            at = byte
            edges.append(chars)
        spans.append((edges[0], edges[1]))
    return spans


_PAIRS = "array<struct<start:int,end:int>>"
_PAIR_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _pairs(rows: list[list[tuple[int, int]]]) -> pa.Array:
    return pa.array([[{"start": a, "end": b} for a, b in r] for r in rows], _PAIR_TYPE)


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For every document: ``n_words``, ``n_hit`` (words inside any item window), ``items``
    (sorted item ids as strings) and ``spans`` of the hits in the original text.

    Null and empty texts have no words. Items without an id are searched under the id
    ``null``; items without words match nothing; repeated items count once. The
    benchmark goes to the executors in blocks of bounded size, one pass for each."""
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"),
                             F.col("text").cast("string").alias("text")).dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = docs.select("doc_id", "text", F.lit(None).cast(_PAIRS).alias("runs"),
                        F.lit(None).cast("array<string>").alias("items"))
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k).collect()
        found = _search_block(found, spark.sparkContext.broadcast([tuple(r) for r in block]), window, k == blocks - 1)
        if k < blocks - 1:  # one pass after another, or all automata would be in memory at once
            found = stage(found, "leaks")
    return found


def _search_block(docs: DataFrame, items, window: int, last: bool) -> DataFrame:
    key = uuid.uuid4().hex

    def run(batches):
        search = held(key, lambda: WindowSearch(items.value, window))
        for batch in batches:
            ids, texts, runs, names = batch.columns
            texts_, out = texts.to_pylist(), []
            for text, old, known in zip(texts_, runs.to_pylist(), names.to_pylist()):
                n, new, hit = search.search(text)
                out.append((n, merged([(r["start"], r["end"]) for r in old or ()] + new), sorted(hit | set(known or ()))))
            hits, found = [r for _, r, _ in out], pa.array([x for _, _, x in out], pa.list_(pa.string()))
            if last:
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([n for n, _, _ in out], pa.int64()),
                     pa.array([sum(b - a for a, b in r) for r in hits], pa.int64()), found,
                     _pairs([original_spans(t, r) if r else [] for t, r in zip(texts_, hits)])],
                    names=["doc_id", "n_words", "n_hit", "items", "spans"])
            else:
                yield pa.RecordBatch.from_arrays([ids, texts, _pairs(hits), found],
                                                 names=["doc_id", "text", "runs", "items"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n_words long, n_hit long, items array<string>, spans {_PAIRS}" if last
                           else f"doc_id {kind}, text string, runs {_PAIRS}, items array<string>")


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    benchmark = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    return find_leaks(load_documents(spark, data_dir), benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans")

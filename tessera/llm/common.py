"""Helpers shared by the corpus operators: text batches, staged tables and word hashes."""

from __future__ import annotations

import gc
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.session import run_dir

#: Bytes that separate words: space and the ASCII controls from tab to carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Texts that a task works on at once.
TEXTS = 1000


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "documents.parquet"))


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back: later steps then
    neither repeat the work nor depend on the executors that did it. Zstandard keeps it small."""
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


_HELD: dict[str, object] = {}


def held(key: str, make: Callable[[], object]) -> object:
    """What ``make`` returns, kept in this worker process for later tasks with the same ``key``. Only one
    such thing is kept, whichever operator asks, so a worker never holds those of earlier steps."""
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = make()
    return _HELD[key]


def release() -> None:
    """Give back what ``held`` keeps in this worker, before a step that does not use it."""
    if _HELD:
        _HELD.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()


def map_texts(docs: DataFrame, function: Callable[[list[str]], list[pa.Array]], schema: str,
              text_col: str = "text", keep: tuple[str, ...] = ("doc_id",), holds: bool = False) -> DataFrame:
    """One row per document: the ``keep`` columns, then the columns that ``function``
    makes from some of the texts, TEXTS at most. A null text is passed on as None; other columns of
    ``docs`` are ignored, so their names cannot clash. ``holds`` says that ``function`` uses ``held``."""
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text_col}`").cast("string").alias("_text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not holds:
            release()
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS):
                batch = whole.slice(start, TEXTS)
                made = function(batch.column(len(keep)).to_pylist())
                names = [*keep, *[f"made{i}" for i in range(len(made))]]
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *made], names=names)

    return rows.mapInArrow(_renamed(run, kept + ", " + schema), kept + ", " + schema)


def keep_texts(docs: DataFrame, chosen: Callable[[list[str | None]], np.ndarray], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts ``chosen`` marks with True, with all their columns."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(chosen(batch.column(place).to_pylist())))

    return docs.mapInArrow(run, docs.schema)


def _renamed(run, schema: str):
    """Name the produced columns as ``schema`` does."""
    names = _field_names(schema)

    def named(batches):
        for batch in run(batches):
            yield batch.rename_columns(names)

    return named


def _field_names(schema: str) -> list[str]:
    depth, start, fields = 0, 0, []
    for i, c in enumerate(schema + ","):
        depth += (c == "<") - (c == ">")
        if c == "," and not depth:
            fields.append(schema[start:i].strip())
            start = i + 1
    return [f[1:f.index("`", 1)] if f[0] == "`" else f.split()[0] for f in fields]


def id_lists(parts: list[bytes]) -> pa.ListArray:
    """A list<int> column from little-endian 32-bit ids, one bytes object per row."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) // 4 for p in parts], out=offsets[1:])
    values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(parts))])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on every other."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS = {b: np.ones(1, np.uint64) for b in (_BASE, _INVERSE)}


def _powers(base: int, n: int) -> np.ndarray:
    if len(_POWERS[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base][:n]


_LOWER_AND_SPACE = bytes(32 if c in WHITE_SPACE else c + 32 if 65 <= c <= 90 else c for c in range(256))


def word_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of a text (separated by ASCII white space, A-Z
    lower-cased) and, for each word, whether a line ended since the word before it."""
    raw = (text or "").encode()
    data = np.frombuffer(raw.translate(_LOWER_AND_SPACE), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = data != 32
    edge = np.flatnonzero(np.diff(inside))
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mixed((sums[end] - sums[start]) * _powers(_INVERSE, len(data))[start])
    lines = np.cumsum(np.frombuffer(raw, np.uint8) == 10)
    line = lines[start]
    return hashes, np.concatenate([[False], line[1:] != line[:-1]])

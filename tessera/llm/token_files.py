"""Token ids in Parquet: an array column per document, in ascending document order.

The files carry dictionary-encoded ids, delta-encoded integers, row groups and pages of a
chosen size, and page indexes, so that a reader fetches only the columns, row groups and
pages it asks for: lengths without ids, or the ids of a range of documents."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from tessera.llm.common import held, id_lists, load_documents
from tessera.session import run_dir

#: Parquet settings: version 2 pages encode integers as deltas; ids keep a dictionary.
FILE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#offset": "false",
}

#: Distinct words whose ids a task remembers.
REMEMBERED_WORDS = 600_000

#: A single space between two other characters: byte-level BPE never merges across it.
_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word only once.

    The tokenizer's own splitting starts anew at a single space before a word, at a line's
    end, and between a letter and a full stop or comma. So the ids of a text are those of
    such atoms in turn. New atoms are encoded together, one on each line."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.words: dict[str, bytes | None] = {}  # after a space
        self.heads: dict[str, bytes | None] = {}  # at the start of a text
        self.atoms: dict[str, bytes] = {}
        self.newline = self._encode(["\n"])[0]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_atoms(self, atoms: list[str]) -> None:
        for i in range(0, len(atoms), 5000):
            part = atoms[i:i + 5000]
            ids = self._encode(["\n".join(part)])[0]
            cuts = np.flatnonzero(ids == self.newline[0])
            if len(self.newline) == 1 and len(cuts) == len(part) - 1:
                raw, edges = ids.tobytes(), [-1, *cuts.tolist(), len(ids)]
                self.atoms.update({w: raw[4 * a + 4:4 * b] for w, a, b in zip(part, edges, edges[1:])})
            else:
                self.atoms.update(zip(part, (x.tobytes() for x in self._encode(part))))

    def _learn(self, words: list[str], before: str, known: dict[str, bytes | None]) -> None:
        """Put the ids of ``before`` + word into ``known``. A word with white space at an edge
        gets None: what stands beside it decides on its ids."""
        simple, composed, whole = {}, {}, []
        for word in words:
            core = word.rstrip(".,")
            if core.isalpha():
                simple[word] = before + core
                continue
            if not word or word[0].isspace() or word[-1].isspace():
                known[word] = None
                continue
            atoms, first = [], before
            for line in word.split("\n"):
                if not line or len(line.split(None, 1)) > 1 or line[0].isspace() or line[-1].isspace():
                    whole.append(word)
                    break
                core = line.rstrip(".,")
                atoms += [first + core, line[len(core):]] if core[-1:].isalpha() else [first + line, ""]
                atoms.append("\n")
                first = ""
            else:
                composed[word] = atoms[:-1]
        self.atoms |= {"\n": self.newline.tobytes(), "": b""}
        tails = {word[len(atom) - len(before):] for word, atom in simple.items()}
        self._learn_atoms(list(set().union(simple.values(), tails, *composed.values()) - self.atoms.keys()))
        ids = self.atoms
        known.update({w: ids[a] + ids[w[len(a) - len(before):]] for w, a in simple.items()})
        known.update({w: b"".join([ids[a] for a in atoms]) for w, atoms in composed.items()})
        known.update(zip(whole, (x.tobytes() for x in self._encode([before + w for w in whole]))))

    def _encode_exactly(self, text: str) -> bytes:
        """As encode(), for a text with white space beside a space."""
        head, *words = _BOUNDARY.split(text)
        self._learn([w for w in set(words) if w not in self.words], " ", self.words)
        return b"".join([self._encode([head])[0].tobytes(), *[self.words[w] for w in words[:-1]],
                         *[self._encode([" " + w])[0].tobytes() for w in words[-1:]]])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
            self.heads.clear()
            self.atoms.clear()
        split = [text.split(" ") for text in texts]
        known, heads, out = self.words, self.heads, []
        self._learn(list({words[0] for words in split} - heads.keys()), "", heads)
        split = [(heads[words[0]], words) for words in split]
        self._learn(list(set().union(*[words[1:] for _, words in split]) - known.keys()), " ", known)
        for text, (head, words) in zip(texts, split):
            ids = [known[w] for w in words[1:]]
            out.append(self._encode_exactly(text) if head is None or None in ids else b"".join([head, *ids]))
        return out


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """doc_id, part, offset, n_tokens and tokens, in ascending doc_id order.

    Every document gets its ids and then ``end_id``; a null or empty text has only the latter.
    ``part`` numbers the ordered partitions and ``offset`` counts the ids before the document
    within its part. Documents without an id come first; equal ids keep no set order."""
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], np.uint32).tobytes()

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = held(f"encoder {zlib.crc32(model.value.encode())}", lambda: WordEncoder(model.value))
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                rows = batch.slice(i, 1000)
                ids = [x + end for x in encoder.encode([t or "" for t in rows.column(1).to_pylist()])]
                n = np.array([len(x) // 4 for x in ids], np.int64)
                after = before + np.cumsum(n)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(n), part, np.int32)), pa.array(after - n), pa.array(n),
                     id_lists(ids)], names=["doc_id", "part", "offset", "n_tokens", "tokens"])
                before = int(after[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
            .mapInArrow(run, f"doc_id {kind}, part int, offset long, n_tokens long, tokens array<int>"))


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Encode ``docs`` and write them in the token format to the new folder ``path``."""
    encode_documents(docs, tokenizer_file, end_id).write.options(**FILE_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str, columns: tuple[str, ...] = ("tokens",)) -> DataFrame:
    """doc_id, ``start`` (ids of all documents before it), n_tokens and the asked-for columns.
    Without ``tokens`` among them, no id is read; a filter on doc_id skips row groups and pages."""
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # one row for each written file
    before = sizes.alias("a").join(sizes.alias("b"), F.col("b.part") < F.col("a.part"), "left") \
        .groupBy(F.col("a.part").alias("part")).agg(F.coalesce(F.sum("b.size"), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", *columns)


def id_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``: the CRC-32 of the ids as little-endian integers."""
    def run(batches):
        for batch in batches:
            ids = batch.column(batch.num_columns - 1)
            raw = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), np.int32)).cast("B")
            edges = ids.offsets.to_pylist()
            crc = pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(edges, edges[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], crc], names=[*batch.schema.names[:-1], "ids_crc32"])

    others = [c for c in tokens.columns if c != "tokens"]
    schema = ", ".join(f"{c} {tokens.schema[c].dataType.simpleString()}" for c in others)
    return tokens.select(*others, "tokens").mapInArrow(run, schema + ", ids_crc32 long")


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, write them in the token format, and describe what the files hold."""
    path = f"{run_dir(spark, 'tokens')}/table"
    write_tokens(load_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return id_checksums(read_tokens(spark, path))

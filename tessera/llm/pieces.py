"""SentencePiece encoding and decoding in numpy, many words at a time.

The encoder finds the cut of each word into pieces with the highest total score (Viterbi).
Words of equal length advance together: every substring's hash is looked up among the
sorted hashes of all pieces, and one vectorised maximum per position keeps the best way
there. Characters without a piece fall back to their UTF-8 bytes."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.common import held, id_lists, load_documents, map_texts, mixed

SPACE = "▁"
#: Distinct words whose ids a task remembers.
REMEMBERED_WORDS = 600_000
#: Substrings looked up at once.
PROBES = 2_000_000
#: Score of an unknown character below the lowest score of any piece.
UNKNOWN_PENALTY = 10.0

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+")


def load_pieces(model_file: str) -> tuple[list[str], list[float], list[int], int]:
    """Pieces, their scores, the ids of the 256 byte pieces (empty if the model has none),
    and the id of the unknown piece. Unusable pieces are None."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    byte_ids = [i for i in range(n) if model.is_byte(i)]
    usable = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
              for i in range(n)]
    return ([model.id_to_piece(i) if ok else None for i, ok in enumerate(usable)],
            [model.get_score(i) for i in range(n)], byte_ids if len(byte_ids) == 256 else [], model.unk_id())


class PieceCodec:
    """Encodes and decodes text with the pieces of a model that keeps text as it is, apart from
    a leading space."""

    def __init__(self, pieces: list[str | None], scores: list[float], byte_ids: list[int], unknown: int):
        self.byte_ids, self.unknown = np.array(byte_ids, np.int32), unknown
        self.raw = [b"" if p is None else p.replace(SPACE, " ").encode() for p in pieces]
        for value, i in enumerate(byte_ids):
            self.raw[i] = bytes([value])
        usable = [i for i, p in enumerate(pieces) if p]
        if any(SPACE in pieces[i].lstrip(SPACE) for i in usable):
            raise ValueError("pieces that hold a space after other characters are not supported")
        self.longest = max(len(pieces[i]) for i in usable)
        keys = np.array([self._hash(np.array([[*map(ord, pieces[i])]]))[0] for i in usable])
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(usable, np.int32)[order]
        self.scores = np.array([scores[i] for i in usable], np.float32)[order]
        self.slots = np.zeros(1 << 18, bool)
        self.slots[self.keys >> np.uint64(46)] = True
        self.unknown_score = np.float32(self.scores.min() - UNKNOWN_PENALTY)
        self.words: dict[str, bytes] = {}

    @staticmethod
    def _hash(codes: np.ndarray) -> np.ndarray:
        """Hash of each row's whole string."""
        h = np.zeros(len(codes), np.uint64)
        for column in mixed(codes.astype(np.uint64) + np.uint64(1)).T:
            h = h * _FACTOR + column
        return h

    def _best_pieces(self, words: list[str]) -> list[bytes]:
        """Ids of words that all have the same length."""
        n, length = len(words), len(words[0])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(n, length)
        letters, longest = mixed(codes.astype(np.uint64) + np.uint64(1)), min(self.longest, length)
        # [word, end, longest - size]: score and id of the piece of this size that ends here
        score = np.full((n, length + 1, longest), -np.inf, np.float32)
        piece = np.full((n, length + 1, longest), -1, np.int32)
        h = np.zeros((n, length), np.uint64)
        for size in range(1, longest + 1):
            h = h[:, :length - size + 1] * _FACTOR + letters[:, size - 1:]
            # most substrings are no piece, and a small table of hash prefixes tells so
            row, end = np.nonzero(self.slots[h >> np.uint64(46)])
            probe = h[row, end]
            at = np.minimum(np.searchsorted(self.keys, probe), len(self.keys) - 1)
            known = self.keys[at] == probe
            row, end, at = row[known], end[known] + size, at[known]
            score[row, end, longest - size] = self.scores[at]
            piece[row, end, longest - size] = self.ids[at]
        single = score[:, 1:, -1]
        single[np.isneginf(single)] = self.unknown_score
        best = np.full((n, longest + length), -np.inf, np.float32)
        best[:, longest - 1] = 0
        back, rows = np.zeros((n, length + 1), np.int32), np.arange(n)
        for end in range(1, length + 1):
            ways = best[:, end - 1:end - 1 + longest] + score[:, end]
            back[:, end] = way = ways.argmax(axis=1)
            best[:, end - 1 + longest] = ways[rows, way]
        # follow the backpointers of all words together, last piece first
        at, steps = np.full(n, length), []
        while (live := at > 0).any():
            way = back[rows, at]
            steps.append(np.where(live, piece[rows, at, way], -2))
            last = np.maximum(at - 1, 0)
            steps[-1] = np.where(live & (steps[-1] == -1), -3 - codes[rows, last].astype(np.int64), steps[-1])
            at = np.where(live, at - longest + way, 0)
        path = np.array(steps[::-1], np.int64).T
        if (path < -2).any():
            return [self._with_bytes(p[p != -2]) for p in path]
        keep = path != -2
        flat, ends = path[keep].astype(np.int32).tobytes(), np.cumsum(keep.sum(axis=1)).tolist()
        return [flat[4 * a:4 * b] for a, b in zip([0, *ends], ends)]

    def _with_bytes(self, path: np.ndarray) -> bytes:
        out = []
        for p in path.tolist():
            if p >= 0:
                out.append(p)
            elif len(self.byte_ids):
                out += self.byte_ids[list(chr(-3 - p).encode())].tolist()
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
        return np.array(out, np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; none for an empty text."""
        split = []
        for text in texts:
            words = text.split(" ") if text else []
            if "" in words or SPACE in text:
                split.append(_WORD.findall(SPACE + text.replace(" ", SPACE)))
            else:
                split.append([SPACE + w for w in words])
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        new: dict[int, list[str]] = {}
        for word in set().union(*split) - self.words.keys():
            new.setdefault(len(word), []).append(word)
        for length, words in new.items():
            some = max(1, PROBES // (length * min(length, self.longest)))
            for i in range(0, len(words), some):
                self.words.update(zip(words[i:i + some], self._best_pieces(words[i:i + some])))
        known = self.words
        return [b"".join([known[w] for w in words]) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids. Ids of unknown characters leave nothing."""
        raw = self.raw
        return b"".join([raw[i] for i in np.frombuffer(ids, np.int32).tolist()])[1:].decode("utf-8", "replace")


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """For every document: ``ids``, ``n_ids`` and ``restored``, whether decoding the ids gives the
    text back. A null text counts as empty and has no ids. A text that itself holds the
    space mark U+2581 is encoded, but comes back with spaces."""
    model = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))

    def run(texts):
        codec = held(f"pieces {zlib.crc32(repr(model.value[1][::97]).encode())}", lambda: PieceCodec(*model.value))
        texts = [t or "" for t in texts]
        ids = codec.encode(texts)
        return [id_lists(ids), pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([codec.decode(x) == t for x, t in zip(ids, texts)])]

    return map_texts(docs, run, "ids array<int>, n_ids long, restored boolean", holds=True)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return encode_pieces(load_documents(spark, data_dir), default_model())

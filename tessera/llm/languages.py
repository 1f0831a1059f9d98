"""Identify the language of a text by cross-parsing.

For each language, a suffix automaton holds every substring of some labelled text. A new
text is cut into phrases, each the longest match from its start; text in the automaton's
language falls into few long phrases, other text into many short ones. The language that
needs the fewest phrases, normalised for the size of its labelled text, wins."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.common import load_documents, map_texts

UNDETERMINED = "und"
#: Bounds of the labelled sample: documents and characters of each, and characters of all, by language.
SAMPLE_DOCUMENTS, SAMPLE_DOCUMENT_CHARS, SAMPLE_CHARS = 400, 1000, 50_000
#: Letters told apart; rarer ones share a class.
ALPHABET = 60
#: Texts are parsed in runs of this many characters, side by side.
RUN = 256


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that follows every substring of ``codes``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in codes:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = state
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] != length[p] + 1:
                clone = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = clone
                    p = link[p]
                link[q] = clone
                q = clone
            link[state] = q
        last = state
    return moves


class LanguageModel:
    """One automaton for each language, learned from {language: labelled texts}."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        text = {name: " ".join(samples[name])[:SAMPLE_CHARS].lower() for name in self.languages}
        letters = Counter(c for t in text.values() for c in t if c.isalpha())
        self.letters = "".join(c for c, _ in letters.most_common(ALPHABET))
        self.edges, self.weights = [], []
        for name in self.languages:
            codes = self.classes(text[name])
            moves = suffix_automaton(codes.tolist())
            edges = [(s, c, t) for s, step in enumerate(moves) for c, t in step.items()]
            self.edges.append((len(moves), np.array(edges, np.int32).reshape(-1, 3)))
            self.weights.append(math.log2(len(codes) + 2))

    @property
    def width(self) -> int:
        return len(self.letters) + 3

    def classes(self, text: str) -> np.ndarray:
        """0: no letter, 1: a letter outside the alphabet, 2: padding, from 3: the letters."""
        if not hasattr(self, "_classes"):
            table = np.zeros(0x110000, np.uint8)
            for low, high in ((0x41, 0x5A), (0x61, 0x7A), (0xAA, 0x2FFFF)):
                table[low:high + 1] = [chr(c).isalpha() for c in range(low, high + 1)]
            for i, c in enumerate(self.letters):
                for form in {c, c.upper()}:
                    if len(form) == 1:
                        table[ord(form)] = i + 3
            self._classes = table
        return self._classes[np.frombuffer(text.encode("utf-32-le"), np.uint32)]

    def tables(self) -> list[np.ndarray]:
        """For each language the next state (times the width, times two) by state and class; the
        last bit marks the start of a new phrase."""
        if not hasattr(self, "_tables"):
            self._tables = []
            for states, edges in self.edges:
                known = np.full((states, self.width), -1, np.int32)
                known[edges[:, 0], edges[:, 1]] = edges[:, 2] * (2 * self.width)
                again = np.where(known[0] < 0, 0, known[0]) + 1
                table = np.where(known < 0, again, known)
                table[:, 2] = 0
                self._tables.append(table.ravel())
        return self._tables

    def phrase_costs(self, texts: list[str]) -> np.ndarray:
        """Normalised number of phrases, [text, language]."""
        runs = np.array([-(-len(t) // RUN) for t in texts])
        first = np.cumsum(runs) - runs
        grid = np.full(runs.sum() * RUN, 2, np.uint8)
        for at, text in zip((first * RUN).tolist(), texts):
            grid[at:at + len(text)] = self.classes(text)
        columns = np.ascontiguousarray(grid.reshape(-1, RUN).T)
        owner = np.repeat(np.arange(len(texts)), runs)
        costs = np.empty((len(texts), len(self.languages)))
        for k, table in enumerate(self.tables()):
            state, phrases = np.zeros(columns.shape[1], np.int32), np.ones(columns.shape[1], np.int32)
            for column in columns:
                state = table[(state >> 1) + column]
                phrases += state & 1
            costs[:, k] = np.bincount(owner, phrases, len(texts)) * self.weights[k]
        return costs

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and how clearly it leads, from 0.5 (a tie) to 1. A text
        that is null or has no letter is undetermined, with score 0; ties go to the first name."""
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        rows = [i for i, t in enumerate(texts) if t and self.languages and any(map(str.isalpha, t))]
        for start in range(0, len(rows), 2000):
            some = rows[start:start + 2000]
            costs = self.phrase_costs([texts[i] for i in some])
            best = costs.argmin(axis=1)
            low = np.sort(costs, axis=1)[:, :2]
            scores[some] = low[:, 1] / low.sum(axis=1) if costs.shape[1] > 1 else 1.0
            for i, b in zip(some, best.tolist()):
                names[i] = self.languages[b]
        return names, scores


def learn_languages(docs: DataFrame, labelled: Column) -> LanguageModel:
    """Fit on a bounded, repeatable sample of the rows that ``labelled`` admits: about
    SAMPLE_DOCUMENTS for each value of ``lang``, drawn by a hash of the id."""
    rows = docs.where(labelled & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = rows.groupBy("lang").count().collect()
    if not counts:
        return LanguageModel({})
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, SAMPLE_DOCUMENTS / r["count"]))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    samples: dict[str, list[str]] = {}
    for r in rows.where(draw < share[F.col("lang")]).select(
            "lang", F.substring("text", 1, SAMPLE_DOCUMENT_CHARS).alias("text")).sort("lang", F.xxhash64("text")).collect():
        samples.setdefault(r["lang"], []).append(r["text"])
    return LanguageModel(samples)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every document, from its text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts):
        names, scores = shared.value.identify(texts)
        return [pa.array(names, pa.string()), pa.array(scores)]

    return map_texts(docs, run, "lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of the labelled ones."""
    docs = load_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify_languages(docs, learn_languages(docs, ~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")

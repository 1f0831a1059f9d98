"""Find secrets in text: known credential patterns, and values in a credential context that
would take an attacker many guesses.

Guess cost is the lowest total over all ways to cut a value into dictionary words, dates,
repeats, keyboard walks and brute-force spans, as the logarithm (base 10) of the number of
guesses. A cheap value ("password = the") is prose or a placeholder; an expensive one is
likely a real secret. Dictionary words are those that many documents share, commonest first, and
a short built-in list; letters that form none of them are priced one by one."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.common import load_documents, map_texts

#: Kinds of findings, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "costly")
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|auth|(?:api|private|access)[_-]?key)"""
                      r"""["']?[ \t]{0,8}(?:=>|[:=])[ \t]{0,8}["']?([^\s"'<>]{8,})""", re.IGNORECASE | re.ASCII)
_HEX_MAP = bytes(120 if chr(c) in "0123456789abcdef" else 32 for c in range(256))

#: Words that guessers try first, commonest first.
COMMON_WORDS = ("password", "admin", "welcome", "letmein", "monkey", "dragon", "master", "login", "secret", "token",
                "test", "user", "guest", "root", "pass", "change", "default", "example", "sample", "hello", "love",
                "football", "baseball", "sunshine", "princess", "shadow", "super", "qwerty", "temp", "demo", "none",
                "null", "true", "false", "your", "here", "key", "the", "value", "string")
#: The most frequent English words, for texts too few to learn from.
ENGLISH_WORDS = """the and that have for not with you this but his from they say her she will one all would there their what
    out about who get which when make can like time just him know take people into year your good some could them see other
    than then now look only come its over think also back after use two how our work first well way even new want because
    any these give day most thing find here many tell very still something nothing anything everything need feel seem ask
    show try call hand part place case week company system program question number night point home water room area money
    story fact month right study book word business issue side kind head house service friend father power hour game line
    end member law car city community name president team minute idea body information parent face others level office door
    health person art war history party result morning reason research girl guy moment air teacher force education required
    optional enabled disabled missing invalid unknown undefined redacted hidden provided expired authentication""".split()


def price_words(*lists: list[str] | tuple[str, ...]) -> dict[str, float]:
    """The guesses (log10) for each word, by its best place in a list that starts with the commonest."""
    cost = {}
    for words in lists:
        for i, w in enumerate(words):
            cost[w] = min(cost.get(w, math.inf), math.log10(i + 2))
    return cost


BUILT_IN = price_words(COMMON_WORDS, ENGLISH_WORDS)
_ROWS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
_NEXT = {a + b for row in _ROWS for a, b in zip(row, row[1:])} | {b + a for row in _ROWS for a, b in zip(row, row[1:])}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                   r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
_LETTERS = re.compile(r"[^\W\d_]+")

#: A dictionary word is in so many documents, and in this share of them, which bounds the dictionary.
WORD_DOCUMENTS, WORD_SHARE = 5, 1 / 2000
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 100_000
#: Guesses to try all dates.
ANY_DATE = 4.6
#: Costs from here on count as a secret: ten thousand million guesses.
COSTLY = 10.0
#: What a known pattern assigns is prose below this: about the price of one dictionary word, or less.
PROSE = 6.0


def _brute_force(c: str) -> float:
    """Guesses for one character, by the size of its class."""
    return math.log10(10 if c.isdigit() else 26 if c.isalpha() else 33)


def learn_words(docs: DataFrame) -> dict[str, float]:
    """Prices of the built-in words and of those that enough of the documents contain."""
    def run(batches):
        def counted():
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                              names=["word", "n"])

        seen = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update({w for w in _LETTERS.findall(text.lower()) if 3 <= len(w) <= 20})
                if len(seen) > COUNTED_WORDS:
                    yield counted()
                    seen = Counter()
        yield counted()

    texts = docs.select(F.col("text").cast("string").alias("text")).where("text is not null")
    least = max(WORD_DOCUMENTS, texts.count() * WORD_SHARE)
    words = texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return price_words(COMMON_WORDS, ENGLISH_WORDS, [r["word"] for r in words.sort(F.desc("n"), "word").collect()])


def guess_cost(value: str, words: Mapping[str, float] = BUILT_IN) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` takes, given the prices of words."""
    lower, n = value.lower(), len(value)
    if len(lower) != n:
        lower = value
    best = [0.0] + [math.inf] * n
    repeat = walk = 0
    for i in range(n):
        here = best[i]
        best[i + 1] = min(best[i + 1], here + _brute_force(lower[i]))
        for j in range(i + 3, min(n, i + 20) + 1):
            if (rank := words.get(lower[i:j])) is not None:
                best[j] = min(best[j], here + rank + 0.3 * (lower[i:j] != value[i:j]))
        if m := _DATE.match(lower, i):
            best[m.end()] = min(best[m.end()], here + ANY_DATE)
        if i >= repeat:
            repeat = i + 1
            while repeat < n and lower[repeat] == lower[i]:
                repeat += 1
            if repeat - i >= 3:
                best[repeat] = min(best[repeat], here + _brute_force(lower[i]) + math.log10(repeat - i))
        if i >= walk:
            walk = i + 1
            while walk < n and lower[walk - 1:walk + 1] in _NEXT:
                walk += 1
            if walk - i >= 3:
                best[walk] = min(best[walk], here + math.log10(94 * (walk - i)))
    return best[n]


def find_secrets(text: str | None, words: Mapping[str, float] = BUILT_IN) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every finding, by start, in code points with the end exclusive.
    A null text has none. Findings of the known patterns always stay; a costly value is
    added unless one of them covers all of it."""
    found = []
    if not text:
        return found
    assigned = "=" in text or ":" in text
    if assigned:
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if b"x" * 24 in text.encode("ascii", "replace").translate(_HEX_MAP):
        found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    if assigned:
        known = list(found)
        found += [("costly", m.start(1), m.end(1)) for m in _CONTEXT.finditer(text)
                  if not any(s <= m.start(1) and m.end(1) <= e for _, s, e in known) and guess_cost(m[1], words) >= COSTLY]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def mask_secrets(text: str | None, words: Mapping[str, float] = BUILT_IN) -> str | None:
    """The text with its secrets replaced by ``[secret]``; overlapping ones by one mark. An assigned
    value that is cheap to guess, and no part of a costly one, is prose and stays."""
    if not text:
        return text
    found = find_secrets(text, words)
    others = [(s, e) for kind, s, e in found if kind != "assign"]
    out, at = [], 0
    for kind, start, end in found:
        if kind == "assign" and guess_cost(_ASSIGN.match(text, start)[2], words) < PROSE \
                and not any(s < end and start < e for s, e in others):
            continue
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and ``found``: an array of (kind, start, end) for every document, empty where
    the text is null, empty or clean. Repeated rows stay repeated. Words are learned from ``docs``."""
    words = docs.sparkSession.sparkContext.broadcast(learn_words(docs))

    def run(texts):
        return [pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t, words.value)] for t in texts], _SPANS)]

    return map_texts(docs, run, "found array<struct<kind:string,start:int,end:int>>")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of secrets in every document."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def count(kind):
        return F.size(F.filter("found", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda x: x.kind.isin(*BASE_KINDS))
    return scan_secrets(load_documents(spark, data_dir)).select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))

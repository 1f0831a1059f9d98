"""Score text with a log-bilinear language model, next to a plain word-frequency baseline.

The model predicts a word in two steps, both from the words before it. First comes the word's
class: frequent words have one each, all others share one with the words of like ending. Every
class has a vector; the two classes before a position, each through its own matrix, predict the
next one's. Then comes the word within its class: every word of the training texts has a vector
of its own, matched with that of the class before it. So the vocabulary grows with the corpus.

Both steps are trained on the counts of the whole corpus: the classes, of which there is a fixed
number, by noise-contrastive estimation, and the words in Spark tasks, one for each shelf of a
class. Shelves hold about equally many words, so that larger corpora have more, not larger, tasks."""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tessera.llm.common import load_documents, stage
from tessera.session import drop_finished_shuffles

#: Word classes: the end of a text (0), this many frequent words, and groups of rarer words by ending.
FREQUENT, ENDINGS = 98, 60
CLASSES = 1 + FREQUENT + ENDINGS
#: Class vectors: size, passes over all counts, steps in a pass, noise words for each real one, and step size.
SIZE, PASSES, BLOCKS, NOISE, RATE = 24, 40, 25, 8, 0.15
#: Word vectors: size, training rounds, how strongly they are held at zero, and words on a shelf.
WORD_SIZE, ROUNDS, HOLD, SHELF = 12, 10, 1.0, 10_000
#: Distinct words, and tokens, that a task counts before it passes them on.
COUNTED_WORDS, COUNTED_TOKENS = 600_000, 5_000_000
#: Bytes of text in a part: its texts, words and word vectors meet in one task.
PART_BYTES = 32_000_000

END = b""


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, then the end, an empty string."""
    return [*(text or "").encode().lower().split(), END]


class LogBilinear:
    """P(next | two classes before), a table [class * CLASSES + class, class] once trained."""

    def __init__(self, seed: int = 5):
        self.random = np.random.default_rng(seed)
        self.vectors = self.random.normal(0, 0.1, (CLASSES, SIZE))
        self.mix = [np.eye(SIZE) * 0.5, np.eye(SIZE) * 0.5]
        self.bias = np.zeros(CLASSES)

    def train(self, cells: np.ndarray, counts: np.ndarray) -> None:
        """``cells`` number (before, last, next) classes; ``counts`` are their occurrences. Every
        pass takes in all of them, and the noise by its expected counts."""
        seen = np.zeros(CLASSES ** 3, np.float32)
        seen[cells] = counts
        seen = seen.reshape(-1, CLASSES)
        pairs = np.flatnonzero(seen.any(axis=1))
        noise = seen.sum(axis=0, dtype=float) + 1.0
        noise /= noise.sum()
        self.bias, log_noise = np.log(noise), np.log(NOISE * noise)
        one_hot = np.eye(CLASSES)
        squares = [np.full_like(x, 1e-6) for x in (self.vectors, self.bias, *self.mix)]
        for _ in range(PASSES):
            for block in np.array_split(self.random.permutation(pairs), min(BLOCKS, len(pairs))):
                a, b, real = block // CLASSES, block % CLASSES, seen[block]
                total = real.sum(axis=1, keepdims=True)
                query = self.vectors[a] @ self.mix[0] + self.vectors[b] @ self.mix[1]
                score = query @ self.vectors.T + self.bias - log_noise
                error = (real - (real + NOISE * noise * total) / (1 + np.exp(-np.clip(score, -30, 30)))) / total.sum()
                to_query = error @ self.vectors
                steps = (error.T @ query + one_hot[a].T @ (to_query @ self.mix[0].T) + one_hot[b].T @ (to_query @ self.mix[1].T),
                         error.sum(axis=0), self.vectors[a].T @ to_query, self.vectors[b].T @ to_query)
                for x, step, square in zip((self.vectors, self.bias, *self.mix), steps, squares):
                    square += step ** 2
                    x += RATE * step / np.sqrt(square)

    def table(self) -> np.ndarray:
        """log10 probabilities, each row summing to one."""
        last, out = self.vectors @ self.mix[1], np.empty((CLASSES, CLASSES, CLASSES), np.float32)
        for rows, before in zip(out, self.vectors @ self.mix[0]):
            score = (before + last) @ self.vectors.T + self.bias
            score -= score.max(axis=1, keepdims=True)
            rows[:] = (score - np.log(np.exp(score).sum(axis=1, keepdims=True))) / np.log(10)
        return out.reshape(-1, CLASSES)

    def contexts(self) -> np.ndarray:
        """What each class says, as the last one, of the next word: its main directions, at most 1 long."""
        said = self.vectors @ self.mix[1]
        left, length, _ = np.linalg.svd(said - said.mean(axis=0), full_matrices=False)
        said = (left * np.sqrt(length))[:, :WORD_SIZE]
        return (said / np.sqrt((said ** 2).sum(axis=1).max())).astype(np.float32)


def train_words(seen: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the words of one shelf, from how often each (row) followed each class (column), and
    for each class the logarithm by which the scores of all words are to be divided."""
    n = seen.sum(axis=1, keepdims=True)
    bias, total = np.log(n + 1), seen.sum(axis=0)
    vectors = np.zeros((len(seen), contexts.shape[1]), np.float32)

    def shares():
        score = vectors @ contexts.T + bias
        top = score.max(axis=0)
        score = np.exp(score - top)
        whole = score.sum(axis=0)
        return score / whole, top + np.log(whole)

    for _ in range(ROUNDS):
        expected = shares()[0] * total
        step = (seen - expected) @ contexts - HOLD * vectors
        vectors += step / (HOLD + np.maximum(n, expected.sum(axis=1, keepdims=True)))
    vectors = vectors.astype(np.float16).astype(np.float32)  # as they are stored
    return vectors, shares()[1]


def _parts(texts: DataFrame) -> DataFrame:
    """Number the texts by part: what one task reads, cut after PART_BYTES."""
    def run(batches):
        first = TaskContext.get().partitionId() << 32
        before = 0
        for batch in batches:
            after = before + np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first + after // PART_BYTES)], names=[*batch.schema.names, "part"])
            before = int(after[-1]) if len(after) else before

    return texts.mapInArrow(run, T.StructType([*texts.schema.fields, T.StructField("part", T.LongType())]))


def _word_counts(texts: DataFrame) -> DataFrame:
    """(word, c): each word of the texts with its occurrences."""
    def run(batches):
        def counted():
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
                                              names=["word", "c"])

        seen = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(tokens(text))
                if len(seen) > COUNTED_WORDS:
                    yield counted()
                    seen = Counter()
        yield counted()

    return texts.select("text").mapInArrow(run, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def _followers(parts: DataFrame, frequent: dict[bytes, int], shelves: np.ndarray) -> DataFrame:
    """Two kinds of rows. (part, shelf, word, after): each rarer word of a part, with the class before
    each of its occurrences in training texts, one byte each. (cell, n): how often a class
    follows two others in training texts."""
    first = np.cumsum(shelves) - shelves
    names = ["part", "shelf", "word", "after", "cell", "n"]
    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]

    def rows(length, **columns):
        return pa.RecordBatch.from_arrays([columns.get(k, pa.nulls(length, t)) for k, t in zip(names, types)], names=names)

    def run(batches):
        total = np.zeros(CLASSES ** 3, np.int64)

        def told():
            words = list(place)
            group = np.array([word_class(w, frequent) for w in words])
            at = np.array(line, np.int64)
            real = np.ones(len(at), bool)
            real[starts], real[np.array(starts, np.int64) + 1] = False, False
            real, classes = np.flatnonzero(real), group[at]
            np.add.at(total, (classes[real - 2] * CLASSES + classes[real - 1]) * CLASSES + classes[real], 1)
            real = real[classes[real] > FREQUENT]
            real = real[np.argsort(at[real], kind="stable")]
            ends = np.concatenate([[0], np.cumsum(np.bincount(at[real], minlength=len(words)))]).astype(np.int32)
            after = pa.Array.from_buffers(pa.binary(), len(words), [
                None, pa.py_buffer(ends), pa.py_buffer(classes[real - 1].astype(np.uint8).tobytes())])
            rare = np.flatnonzero(group > FREQUENT)
            shelf = [first[g] + crc32(words[i]) % shelves[g] for i, g in zip(rare, group[rare] - FREQUENT - 1)]
            return rows(len(rare), part=pa.array([part] * len(rare), pa.int64()), shelf=pa.array(shelf, pa.int32()),
                        word=pa.array([words[i] for i in rare], pa.binary()), after=after.take(pa.array(rare)))

        part, place, line, starts = None, {END: 0}, [], []
        for batch in batches:
            for now, train, text in zip(*[c.to_pylist() for c in batch.columns]):
                if now != part or len(place) > COUNTED_WORDS or len(line) > COUNTED_TOKENS:
                    if part is not None:
                        yield told()
                    part, place, line, starts = now, {END: 0}, [], []
                own = [place.setdefault(w, len(place)) for w in tokens(text)]
                if train:
                    starts.append(len(line))
                    line += [0, 0, *own]
        if part is not None:
            yield told()
        cells = np.flatnonzero(total)
        yield rows(len(cells), cell=pa.array(cells), n=pa.array(total[cells]))

    return parts.select("part", "train", "text").mapInArrow(
        run, "part long, shelf int, word binary, after binary, cell long, n long")


def word_class(word: bytes, frequent: dict[bytes, int]) -> int:
    return frequent.get(word) or (1 + FREQUENT + crc32(word[-2:]) % ENDINGS if word else 0)


def _trained_words(followers: DataFrame, contexts: np.ndarray, mass: np.ndarray, shelves: np.ndarray) -> DataFrame:
    """(part, shelf, words, c, vectors): one row for the rarer words that a part has on a shelf, as lists. And for
    each shelf one row without a part, whose vector has what to add to the scores of its words after each class."""
    of_class = np.repeat(mass, shelves)

    def run(table: pa.Table) -> pa.Table:
        shelf = table.column("shelf")[0].as_py()
        coded = table.column("word").combine_chunks().dictionary_encode()
        at, after = coded.indices.to_numpy(), table.column("after").to_pylist()
        cell = np.repeat(at.astype(np.int64), [len(x) for x in after]) * CLASSES + np.frombuffer(b"".join(after), np.uint8)
        seen = np.bincount(cell, minlength=len(coded.dictionary) * CLASSES).reshape(-1, CLASSES).astype(np.float32)
        c = seen.sum(axis=1).astype(np.int64)
        known = np.flatnonzero(c)
        vectors, add = np.zeros((len(c), WORD_SIZE), np.float16), np.zeros(CLASSES)
        if len(known):
            vectors[known], whole = train_words(seen[known], contexts)
            add = np.log((c[known] + 1).sum() / of_class[shelf]) - whole
        part = table.column("part").to_numpy()
        order = np.argsort(part, kind="stable")
        part, at = part[order], at[order]
        ends = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(part)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(ends), x) for x in (coded.dictionary.take(pa.array(at)), pa.array(c[at]))]
        packed = [vectors[at[i:j]].tobytes() for i, j in zip(ends, ends[1:])]
        return pa.table({
            "part": pa.array([*part[ends[:-1]].tolist(), None], pa.int64()),
            "shelf": pa.array([shelf] * len(ends), pa.int32()),
            **{name: pa.concat_arrays([x, pa.nulls(1, x.type)]) for name, x in zip(("words", "c"), lists)},
            "vectors": pa.array([*packed, add.astype(np.float32).tobytes()], pa.binary())})

    return followers.where("shelf is not null").select("part", "shelf", "word", "after").groupBy("shelf").applyInArrow(
        run, "part long, shelf int, words array<binary>, c array<long>, vectors binary")


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """For every document: n_tokens, n_known (tokens that occur in training texts), train_tokens,
    base_score (add-one word frequencies) and score (the model), both log10 probabilities.

    ``learn_from`` (never null) marks the training texts. A null or empty text is an end only.
    Without training texts nothing is known and the model rests on its start values."""
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = stage(_parts(docs.select("doc_id", F.col("text").cast("string").alias("text"), learn_from.alias("train"))), "texts")
    known = stage(_word_counts(parts.where("train")), "words")
    top = known.where(F.octet_length("word") > 0).sort(F.desc("c"), "word").limit(FREQUENT).collect()
    frequent = {bytes(r["word"]): i + 1 for i, r in enumerate(top)}
    sums = known.groupBy(F.when(F.octet_length("word") > 0, F.crc32(F.substring("word", -2, 2)) % ENDINGS).alias("ending")) \
        .agg(F.sum("c").alias("c"), F.count("*").alias("words")).collect()
    total, distinct = sum(r["c"] for r in sums), sum(r["words"] for r in sums)
    often = np.array([sum(r["c"] for r in sums if r["ending"] is None), *[r["c"] for r in top], *[0] * (FREQUENT - len(top))])
    # in a class, every word has its count and one more; one share is left for all unseen words
    mass, words = np.ones(ENDINGS), np.zeros(ENDINGS, np.int64)
    for n, count, ending in [(r["c"], r["words"], r["ending"]) for r in sums if r["ending"] is not None] \
            + [(-r["c"], -1, crc32(bytes(r["word"])[-2:]) % ENDINGS) for r in top]:
        mass[ending] += n + count
        words[ending] += count
    shelves = words // SHELF + 1
    followers = stage(_followers(parts, frequent, shelves), "followers")
    drop_finished_shuffles(spark)
    cells = followers.where("cell is not null").groupBy("cell") \
        .agg(F.sum("n").cast("float").alias("n")).select(F.col("cell").cast("int").alias("cell"), "n").toArrow()
    model = LogBilinear()
    if len(cells):
        model.train(cells["cell"].to_numpy(), cells["n"].to_numpy())
    del cells
    contexts = model.contexts()
    trained = stage(_trained_words(followers, contexts, mass, shelves), "vectors")
    drop_finished_shuffles(spark)
    add = np.zeros((shelves.sum(), CLASSES), np.float32)
    for r in trained.where("part is null").select("shelf", "vectors").collect():
        add[r["shelf"]] = np.frombuffer(r["vectors"], np.float32)
    shared = spark.sparkContext.broadcast((model.table().ravel(), add))

    def run(texts: pa.Table, words: pa.Table) -> pa.Table:
        table, add = shared.value
        names = [END, *frequent, *pc.list_flatten(words.column("words")).to_pylist()]
        place = dict(zip(names, range(len(names))))
        group = np.array([word_class(w, frequent) for w in names])
        fixed = 1 + len(frequent)
        c = np.concatenate([often[:fixed], pc.list_flatten(words.column("c")).to_numpy()])
        base = np.log10((c + 1) / (total + distinct + 1))
        shelf = np.repeat(words.column("shelf").to_numpy(), pc.list_value_length(words.column("c")).to_numpy())
        vectors = np.frombuffer(b"".join(words.column("vectors").to_pylist()), np.float16).reshape(-1, WORD_SIZE)
        out = []
        for text in texts.column("text"):
            at = np.array([place[w] for w in tokens(text.as_py())])
            g = np.concatenate([[0, 0], group[at]])
            score = table[(g[:-2] * CLASSES + g[1:-1]) * CLASSES + g[2:]].sum(dtype=float)
            rare = np.flatnonzero(at >= fixed)
            new = rare[c[at[rare]] == 0]
            score -= np.log10(mass[group[at[new]] - FREQUENT - 1]).sum()
            rare = rare[c[at[rare]] > 0]
            word, last = at[rare] - fixed, g[rare + 1]
            within = (vectors[word].astype(np.float32) * contexts[last]).sum(axis=1) + np.log(c[at[rare]] + 1) + add[shelf[word], last]
            out.append((len(at), np.count_nonzero(c[at]), total, base[at].sum(), score + within.sum() / np.log(10)))
        columns = list(zip(*out)) or [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
        return pa.Table.from_arrays([texts.column("doc_id"), *map(pa.array, columns, kinds)],
                                    names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return parts.select("part", "doc_id", "text").groupBy("part") \
        .cogroup(trained.where("part is not null").select("part", "shelf", "words", "c", "vectors").groupBy("part")) \
        .applyInArrow(run, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents, learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(load_documents(spark, data_dir), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

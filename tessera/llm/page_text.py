"""Extract the main text of web pages with a recurrent labeller of text blocks.

A bidirectional LSTM reads the blocks of a page in order, each as a vector made from the names
on its tag path, its words and a few measures, and says which belong to the article. It is
trained in numpy on pages that mark their article themselves, under varied markup."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.common import map_texts
from tessera.llm.page_blocks import PATH_BUCKETS, WORD_BUCKETS, Dresser, Sequence, page_blocks

#: At most so many different pages, of at most so many characters, are learned from.
TRAIN_PAGES, TRAIN_CHARS = 300, 50_000
#: Widths of the vectors of names and words, and of the state in each direction.
NAMES, WORDS, STATE = 16, 8, 16
ROUNDS, PAGES_A_ROUND, RATE = 300, 32, 0.01
#: Blocks, with padding, that are labelled at once.
BLOCKS_AT_ONCE = 20_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _sums(table: np.ndarray, items: list, ends: np.ndarray) -> np.ndarray:
    """For each group of rows, the sum of the table's rows. No group is empty."""
    return np.add.reduceat(table[items], np.concatenate([[0], ends[:-1]])) if len(ends) else np.zeros((0, table.shape[1]), np.float32)


class BlockLabeller:
    def __init__(self, seed: int = 1):
        draw, inputs = np.random.default_rng(seed), NAMES + WORDS + 4

        def weights(*shape, size):
            return (draw.normal(size=shape) * size).astype(np.float32)

        self.p = {"names": weights(PATH_BUCKETS, NAMES, size=0.1), "words": weights(WORD_BUCKETS, WORDS, size=0.1),
                  "into": weights(2, inputs, 4 * STATE, size=inputs ** -0.5), "on": weights(2, STATE, 4 * STATE, size=STATE ** -0.5),
                  "bias": np.zeros((2, 1, 4 * STATE), np.float32), "out": weights(2, STATE, 1, size=0.3), "base": np.zeros(1, np.float32)}
        self.p["bias"][..., STATE:2 * STATE] = 1  # remember, to begin with

    def _read(self, pages: list[Sequence]) -> dict:
        """Inputs of all blocks, laid out by step: the pages from their start, and from their end."""
        sizes = np.array([len(s.paths) for s in pages])
        names = np.concatenate([p for s in pages for p in s.paths]).astype(np.int64)
        words = np.concatenate([w for s in pages for w in s.words])
        name_ends = np.cumsum([len(p) for s in pages for p in s.paths])
        lengths = np.array([len(w) for s in pages for w in s.words])
        x = np.hstack([_sums(self.p["names"], names, name_ends), _sums(self.p["words"], words, np.cumsum(lengths)) / lengths[:, None],
                       np.concatenate([s.measures for s in pages])])
        page = np.repeat(np.arange(len(pages)), sizes)
        step = np.arange(len(page)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        back = sizes[page] - 1 - step
        laid = np.zeros((sizes.max(), 2, len(pages), x.shape[1]), np.float32)
        laid[step, 0, page], laid[back, 1, page] = x, x
        return {"x": laid, "page": page, "step": step, "back": back, "names": names, "name_ends": name_ends, "words": words, "lengths": lengths}

    def _walk(self, laid: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        z = laid @ self.p["into"] + self.p["bias"]
        h = c = np.zeros((*z.shape[1:3], STATE), np.float32)
        states, kept = np.zeros((*z.shape[:3], STATE), np.float32), []
        for t in range(len(z)):
            a = z[t] + h @ self.p["on"]
            gates, new = _sigmoid(a[..., :3 * STATE]), np.tanh(a[..., 3 * STATE:])
            let, hold, show = gates[..., :STATE], gates[..., STATE:2 * STATE], gates[..., 2 * STATE:]
            before, c = c, hold * c + let * new
            seen = np.tanh(c)
            if keep:
                kept.append((let, hold, show, new, before, seen, h))
            h = states[t] = show * seen
        return states, kept

    def _score(self, states: np.ndarray, at: dict) -> np.ndarray:
        out = self.p["out"][..., 0]
        return _sigmoid(states[at["step"], 0, at["page"]] @ out[0] + states[at["back"], 1, at["page"]] @ out[1] + self.p["base"])

    def scores(self, pages: list[Sequence]) -> np.ndarray:
        """The chance of each block, page after page, to belong to the article. No page is empty."""
        at = self._read(pages)
        return self._score(self._walk(at["x"], False)[0], at)

    def gradients(self, pages: list[Sequence], known: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss of the blocks, and its slope for every weight."""
        at = self._read(pages)
        states, kept = self._walk(at["x"], True)
        score = self._score(states, at)
        loss = -np.mean(np.log(np.where(known, score, 1 - score) + 1e-7))
        slope = ((score - known) / len(known)).astype(np.float32)
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        from_out = np.zeros_like(states)
        for way, step in enumerate((at["step"], at["back"])):
            g["out"][way, :, 0] = slope @ states[step, way, at["page"]]
            from_out[step, way, at["page"]] = slope[:, None] * self.p["out"][way, :, 0]
        g["base"][0] = slope.sum()
        into = np.zeros((*states.shape[:3], 4 * STATE), np.float32)
        dh = dc = np.zeros(states.shape[1:], np.float32)
        for t in reversed(range(len(states))):
            let, hold, show, new, before, seen, h = kept[t]
            dh = dh + from_out[t]
            dc = dc + dh * show * (1 - seen * seen)
            da = np.concatenate([dc * new * let * (1 - let), dc * before * hold * (1 - hold), dh * seen * show * (1 - show),
                                 dc * let * (1 - new * new)], axis=-1)
            into[t] = da
            g["on"] += h.swapaxes(1, 2) @ da
            dh, dc = da @ self.p["on"].swapaxes(1, 2), dc * hold
        g["bias"] = into.sum(axis=(0, 2))[:, None]
        g["into"] = np.einsum("tpbi,tpbo->pio", at["x"], into, optimize=True)
        dx = into @ self.p["into"].swapaxes(1, 2)
        dx = dx[at["step"], 0, at["page"]] + dx[at["back"], 1, at["page"]]
        np.add.at(g["names"], at["names"], np.repeat(dx[:, :NAMES], np.diff(at["name_ends"], prepend=0), axis=0))
        np.add.at(g["words"], at["words"], np.repeat(dx[:, NAMES:NAMES + WORDS] / at["lengths"][:, None], at["lengths"], axis=0))
        return float(loss), g

    def train(self, example, rounds: int = ROUNDS) -> list[float]:
        """Fit on what ``example()`` returns, a new page each time, by Adam. Returns the losses."""
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        losses = []
        for i in range(1, rounds + 1):
            pages, known = zip(*[example() for _ in range(PAGES_A_ROUND)])
            loss, slopes = self.gradients(list(pages), np.concatenate(known))
            losses.append(loss)
            rate = RATE * min(1, 2 * (1 - i / (rounds + 1)))
            for k, g in slopes.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.p[k] -= rate * (first[k] / (1 - 0.9 ** i)) / (np.sqrt(second[k] / (1 - 0.99 ** i)) + 1e-6)
        return losses


def learn_labeller(pages: DataFrame, html_col: str = "html") -> BlockLabeller | None:
    """Train on a fixed, bounded sample of the different pages that mark their article. None if there
    are none."""
    page = F.col(html_col)
    short = pages.where((F.length(page) <= TRAIN_CHARS) & page.rlike("(?i)<(article|main)[ >]")).select(F.xxhash64(page).alias("hash"), page.alias("page"))
    chosen = [r[0] for r in short.select("hash").distinct().sort("hash").limit(TRAIN_PAGES).collect()]
    sample = short.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min("page").alias("page")).sort("hash").collect()
    dresser = Dresser([page_blocks(r["page"]) for r in sample])
    if not dresser.pages:
        return None
    model = BlockLabeller()
    model.train(dresser.example)
    return model


def main_texts(model: BlockLabeller | None, pages: list[str | None]) -> list[str]:
    """The article of each page, one line for each block; empty if it has none. Without a model, all
    blocks are kept."""
    blocks = [page_blocks(p or "") for p in pages]
    out = ["\n".join(b.text for b in own) for own in blocks]
    todo = sorted((i for i, own in enumerate(blocks) if own), key=lambda i: len(blocks[i])) if model else []
    while todo:
        # pages of like length share a run; the longest are taken first
        size = max(1, min(256, BLOCKS_AT_ONCE // len(blocks[todo[-1]])))
        todo, now = todo[:-size], todo[-size:]
        scores = model.scores([Sequence.of(blocks[i]) for i in now])
        for i, own in zip(now, np.split(scores, np.cumsum([len(blocks[i]) for i in now])[:-1])):
            out[i] = "\n".join(b.text for b, s in zip(blocks[i], own) if s >= 0.5)
    return out


def extract_texts(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns, ``text`` and ``n_chars`` of every page. A null page counts as empty."""
    model = pages.sparkSession.sparkContext.broadcast(learn_labeller(pages, html_col))

    def run(texts: list[str | None]) -> list[pa.Array]:
        found = main_texts(model.value, texts)
        return [pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())]

    return map_texts(pages, run, "text string, n_chars long", html_col, keep)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_texts(spark.read.parquet(os.path.join(data_dir, "pages.parquet")))

"""Cut HTML pages into blocks of text, and re-dress known pages as examples to learn from."""

from __future__ import annotations

import html
import random
import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np

from tessera.llm.common import word_hashes

#: Buckets for names on a tag path, and for words.
PATH_BUCKETS, WORD_BUCKETS = 4096, 4096

_MARKUP = re.compile(r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+)>?)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that stay within a block of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements without readable text; those of the first kind hold no markup either.
RAW = frozenset("script style textarea title xmp noembed noframes".split())
HIDDEN = frozenset("noscript template svg select iframe object canvas audio video math button".split())
EMPTY = frozenset("area base col embed hr link meta param source track".split())
#: An element that ends an open one of its own kind, unless one of these lies between.
CLOSED_BY = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}}


def name_bucket(name: str) -> int:
    return zlib.crc32(name.rstrip("s").encode()) % PATH_BUCKETS


def _path(above: tuple[int, ...], tag: str, attributes: str) -> tuple[int, ...]:
    """The buckets of all distinct names from the root to an element."""
    names = [tag]
    for found in _NAMES.findall(attributes) if "=" in attributes else []:
        names += [w.lower() for w in _NAME_WORD.findall("".join(found))]
    new = [b for b in dict.fromkeys(map(name_bucket, names)) if b not in above]
    return above + tuple(new) if new else above


@dataclass
class Block:
    path: tuple[int, ...]
    tag: str
    text: str
    linked: float  # share of the characters inside links


def page_blocks(page: str) -> list[Block]:
    """Blocks of readable text in page order. Character references are decoded and white space is
    turned into single spaces. Broken and unfinished markup is read as far as it goes."""
    out: list[Block] = []
    open_tags: list[tuple[str, tuple[int, ...]]] = [("", ())]
    parts: list[str] = []
    at, linked, in_link = 0, 0, False
    # what is open, and what is never closed from here on: neither is searched for in vain
    open_names, unclosed = Counter(), set()

    def leave(depth: int) -> None:
        open_names.subtract(tag for tag, _ in open_tags[depth:])
        del open_tags[depth:]

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            out.append(Block(open_tags[-1][1], open_tags[-1][0], text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text) * in_link

    while found := _MARKUP.search(page, at):
        read(page[at:found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if tag == "a":
                in_link = False
            elif tag not in INLINE:
                finish()
                if open_names[tag]:
                    leave(next(d for d in range(len(open_tags) - 1, 0, -1) if open_tags[d][0] == tag))
        elif tag in RAW or tag in HIDDEN:
            end = None if tag in unclosed else re.compile(f"</{tag}\\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page) if tag in RAW else at
            if not end:
                unclosed.add(tag)
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = True
        elif tag not in INLINE:
            finish()
            if open_tags[-1][0] == "p":
                leave(len(open_tags) - 1)
            for d in range(len(open_tags) - 1, 0, -1) if tag in CLOSED_BY and open_names[tag] else ():
                if open_tags[d][0] == tag:
                    leave(d)
                if d >= len(open_tags) or open_tags[d][0] in CLOSED_BY[tag]:
                    break
            if tag not in EMPTY:
                open_tags.append((tag, _path(open_tags[-1][1], tag, found[3])))
                open_names[tag] += 1
    read(page[at:])
    finish()
    return out


@dataclass
class Sequence:
    """Blocks of one page as numbers: names on the path, words, and four measures of the text."""

    paths: list[tuple[int, ...]]
    words: list[np.ndarray]
    measures: np.ndarray

    @staticmethod
    def of(blocks: list[Block]) -> Sequence:
        hashes, new_line = word_hashes("\n".join(b.text for b in blocks))
        words = np.split((hashes % np.uint64(WORD_BUCKETS)).astype(np.int32), np.flatnonzero(new_line)) if blocks else []
        measures = [(np.log1p(len(b.text)) / 4, b.linked, np.log1p(len(w)) / 3, b.text[-1] in ".!?。！？\"'»”") for b, w in zip(blocks, words)]
        # the innermost element counts once more, under a name of its own
        return Sequence([(*b.path, name_bucket("in " + b.tag)) for b in blocks], words,
                        np.array(measures, np.float32).reshape(-1, 4))


#: Names that pages give to their parts, by what the part is. The first four kinds hold short
#: linked lines, the others running text.
PARTS = {
    "menu": "nav menu navigation navbar breadcrumb pagination sitemap tab",
    "header": "header masthead topbar branding banner logo",
    "sidebar": "aside sidebar related widget trending popular recommended more tag share social",
    "footer": "footer copyright legal bottom colophon imprint",
    "notice": "notice cookie consent gdpr alert newsletter subscribe popup modal paywall disclaimer",
    "advert": "ad ads advert advertisement sponsored promo promotion commercial",
    "form": "form search login signup contact fieldset poll",
    "comments": "comment comments discussion reply replies response disqus respond thread feedback",
}
MAIN = "article main content post entry story body text"
WRAPPERS = "div section page site container wrapper layout row column inner center table td"
_MAIN = {name_bucket(n) for n in ("article", "main", "articlebody")}
_OTHER = {name_bucket(n) for names in PARTS.values() for n in names.split()}


def known_main(blocks: list[Block]) -> np.ndarray:
    """Which blocks the page itself marks as its article, and not as another part of it."""
    return np.array([bool(_MAIN.intersection(b.path)) and not _OTHER.intersection(b.path) for b in blocks], bool)


class Dresser:
    """Makes examples: texts of known pages under the markup of other kinds of pages."""

    def __init__(self, pages: list[list[Block]], seed: int = 1):
        self.draw = random.Random(seed)
        known = [(p, known_main(p)) for p in pages]
        self.pages = [(p, k) for p, k in known if k.any()]
        self.main = [[b for b, k in zip(p, known) if k] for p, known in self.pages]
        self.rest = [b for p, known in self.pages for b, k in zip(p, known) if not k]

    def _named(self, names: str, element: str | None = None) -> tuple[int, ...]:
        """The path of a part: wrappers, its own element and one of its names, seldom an unknown one."""
        draw = self.draw
        tags = {"nav", "header", "aside", "footer", "form", "article", "main", "section", "fieldset"}
        name = draw.choice(names.split())
        path = [element or (name if name in tags else draw.choice(["div", "div", "section", "ul", "td"])), name]
        path += draw.sample(WRAPPERS.split(), draw.choice([0, 0, 1]))
        if draw.random() < 0.3:
            path.append(f"x{draw.randrange(10 ** 6)}")
        return tuple(map(name_bucket, path))

    def _part(self, kind: str) -> list[Block]:
        draw, path = self.draw, self._named(PARTS[kind])
        if kind == "comments" and draw.random() < 0.3:
            path += (name_bucket("article"),)
        short = kind in ("menu", "header", "sidebar", "footer")
        out = []
        for _ in range(draw.choice([1, 2, 3, 6, 12])):
            text = draw.choice(draw.choice(self.main)).text
            if short or draw.random() < 0.4:
                words = text.split()
                start = draw.randrange(len(words))
                text = " ".join(words[start:start + draw.choice([1, 2, 4, 9])])
            if self.rest and draw.random() < 0.3:
                text = draw.choice(self.rest).text
            tag = draw.choice(["li", "li", "p", "div", "h3", "td"] if short else ["p", "p", "li", "div", "h3"])
            out.append(Block(path + (name_bucket(tag),), tag, text, float(draw.random() < (0.8 if short else 0.15))))
        return out

    def example(self) -> tuple[Sequence, np.ndarray]:
        """A page and which of its blocks belong to the article."""
        draw = self.draw
        if draw.random() < 0.25:
            page, known = draw.choice(self.pages)
            return Sequence.of(page), known
        outer = tuple(map(name_bucket, ["html", "body", *draw.sample(WRAPPERS.split(), draw.choice([0, 1, 2]))]))
        around = [k for k in PARTS if draw.random() < 0.5]
        draw.shuffle(around)
        before = [k for k in around if k != "footer" and (k in ("menu", "header") or (k != "comments" and draw.random() < 0.5))]
        after = [k for k in around if k not in before]
        after.sort(key=lambda k: k == "footer")
        path = self._named(MAIN, draw.choice(["article", "main", None, None]))
        body = []
        for b in draw.choice(self.main):
            inner, tag, wrap = path, b.tag, draw.random()
            if wrap < 0.2:
                inner, tag = draw.choice([("blockquote", "p"), ("ul", "li"), ("ol", "li"), ("figure", "figcaption"), ("section", "p"),
                                          ("table", "td"), ("div", "div"), ("pre", "pre"), ("section", "h2"), ("dl", "dd")])
                inner = path + (name_bucket(inner),)
            elif b.tag.startswith("h") and wrap < 0.4:
                inner = path + (name_bucket("header"),)
            body.append(Block(inner + (name_bucket(tag),), tag, b.text, draw.choice([0, 0, 0, 0.2, b.linked])))
        page, known = [], []
        for kind in [*before, None, *after]:
            part = self._part(kind) if kind else body
            if kind and len(body) > 3 and draw.random() < 0.1:  # inside the article's own element
                part = [Block(path + b.path, b.tag, b.text, b.linked) for b in part]
            page += part
            known += [kind is None] * len(part)
        page = [Block(tuple(dict.fromkeys(outer + b.path)), b.tag, b.text, b.linked) for b in page]
        return Sequence.of(page), np.array(known, bool)

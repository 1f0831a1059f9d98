"""Main text of web pages. All pages are made up."""

import random
import time

import numpy as np
import pytest

from tessera.llm import page_blocks, page_text
from tests.llm.rows import sentence

SCHEMA = "page_id long, url string, html string, text string"


def known_page(seed: int) -> str:
    """A page that marks its article, as those that are learned from do."""
    draw = random.Random(seed)
    links = "".join(f"<li><a href='/{i}'>{sentence(1, seed * 50 + i)}</a></li>" for i in range(draw.randrange(2, 8)))
    body = "".join(f"<p>{sentence(draw.choice([2, 20, 80]), seed * 90 + i)}.</p>" for i in range(draw.randrange(1, 12)))
    return (f"<html><body><nav><ul>{links}</ul></nav><div class=ad>{sentence(8, seed + 900)}.</div>"
            f"<article><h1>{sentence(5, seed)}</h1>{body}</article><footer>&copy; {sentence(3, seed + 700)}</footer></body></html>")


def paragraphs(n: int, seed: int) -> list[str]:
    return [sentence(30, seed * 100 + i) + "." for i in range(n)]


def unseen_pages() -> list[tuple[str, str]]:
    """Pages with other markup, and their articles."""
    text = paragraphs(5, 9001)
    body = "".join(f"<p>{t}</p>" for t in text)
    said = "".join(f"<div><p>{t}</p></div>" for t in paragraphs(4, 9002))
    menu = "".join(f"<li><a href=x>{sentence(2, 9100 + i)}</a></li>" for i in range(6))
    return [(f"<body><div id='site-header'><a href=/>{sentence(2, 1)}</a></div><ul class=menu>{menu}</ul><div class='post-content'>{body}</div>"
             f"<div class='comments'>{said}</div><div class=footer>{sentence(6, 5)}</div>", "\n".join(text)),
            (f"<div class='cookie-notice'><p>{sentence(12, 2)}.</p></div><main><h1>{text[0]}</h1>{body}</main><aside class='sidebar'><ul>{menu}</ul></aside>"
             f"<form class=newsletter><p>{sentence(9, 3)}</p><input name=a></form>", "\n".join([text[0], *text]))]


@pytest.fixture(scope="module")
def found(spark):
    pages = [known_page(s) for s in range(60)] + [p for p, _ in unseen_pages()]
    odd = [None, "", "   ", "no markup at all &amp; more", "<p", "<!-- never closed <p>x</p>", "<script>only()"]
    long = f"<article>{''.join(f'<p>{t}</p>' for t in paragraphs(3, 5)) * 400}</article>"
    rows = [(i, f"u{i}", p, "x") for i, p in enumerate([*pages, pages[0], long, *odd])]
    got = page_text.extract_texts(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(got) == len(rows) and [f for f in got[0].__fields__] == ["page_id", "url", "text", "n_chars"]
    assert all(r.n_chars == len(r.text) and r.url == f"u{r.page_id}" for r in got)
    return [r.text for r in sorted(got)]


def test_articles(found):
    for s in range(60):
        own = [b.text for b in page_blocks.page_blocks(known_page(s).split("<article>")[1].split("</article>")[0])]
        assert found[s] == "\n".join(own)
    assert found[62] == found[0]


def test_other_markup(found):
    assert found[60:62] == [text for _, text in unseen_pages()]


def test_odd_pages(found):
    assert found[63] == "\n".join(paragraphs(3, 5) * 400)
    assert found[64:67] == ["", "", ""] and found[69:] == ["", ""]


def test_no_page_to_learn_from(spark):
    assert page_text.extract_texts(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = page_text.extract_texts(spark.createDataFrame([(1, None, "<p>a</p>b", None)], SCHEMA)).collect()
    assert [r.text for r in rows] == ["a\nb"]


@pytest.mark.parametrize("page,blocks", [
    ("<p>a  b\n&nbsp;<b>c</b>d<br>e<p>f", ["a b cd e", "f"]),
    ("x &lt;p&gt; &amp;amp; &#233; a < b", ["x <p> &amp; é a < b"]),
    ("<style>p{}</style><script>'</p>' + \"<p>\"</SCRIPT >a<noscript><p>n</p></noscript>b", ["ab"]),
    ("<ul><li>1<ul><li>2</ul><li>3</ul><!-- <p>no</p> --><td title='>'>4</td>", ["1", "2", "3", "4"]),
    ("<div class=\"a>b\" data-x='\"'>y</div></p></div>z", ["y", "z"])])
def test_blocks(page, blocks):
    assert [b.text for b in page_blocks.page_blocks(page)] == blocks


def test_paths_end_with_their_elements():
    first, inner, last = page_blocks.page_blocks("<div class='post-body'><ul><li>a<li>b</ul></div><p>c")
    assert first.path == inner.path == tuple(map(page_blocks.name_bucket, ["div", "post", "body", "ul", "li"]))
    assert last.path == (page_blocks.name_bucket("p"),)


@pytest.mark.parametrize("piece", ["<", "<div>", "<!--", "<a b='", '<a b="', "</p>", "<script>", "&amp", "<svg>", "<p =", "<li>", " \n",
                                   "<div><x>", "</b1>", "<li><div>"])
def test_time_grows_with_length_only(piece):
    start = time.time()
    page_blocks.page_blocks(piece * (200_000 // len(piece)) + "</i1></b1>" * 20_000)
    assert time.time() - start < 5


def test_slopes_are_exact():
    pages, known = zip(*[page_blocks.Dresser([page_blocks.page_blocks(known_page(s)) for s in range(9)]).example() for _ in range(3)])
    known, model = np.concatenate(known), page_text.BlockLabeller()
    model.p = {k: v.astype(float) for k, v in model.p.items()}
    slopes = model.gradients(list(pages), known)[1]
    for name, values in model.p.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), values.shape)
        losses = []
        for move in (1e-3, -2e-3):
            values[at] += move
            losses.append(model.gradients(list(pages), known)[0])
        values[at] += 1e-3
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=1e-3)

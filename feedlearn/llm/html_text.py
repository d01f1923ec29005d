"""Main text of web pages by a graphical model over the tree of their elements.

Every block element is either content or not. What an element looks like (tag,
class and id words, amount of text, share of link text) speaks for one or the
other, and potentials on each parent and child say how well their labels go
together. Sum-product message passing, once up and once down the tree, gives every
element's exact probability of being content.

The parameters are trained by gradient ascent on the likelihood of labelled pages:
some written out below, and pages of the input whose markup declares its article.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*+>|[^>]*>)|<[!?][^>]*>""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_BLANK = re.compile(r"\s+")
#: Elements whose inside has no tags, up to their closing one; it is never text of the page.
_RAW = set("script style title textarea".split())
#: Elements with tags inside that are left out with all they hold, if they are closed.
_HIDDEN = set("template noscript iframe svg object select button canvas".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
#: Elements that end when one of the given ones begins in the same parent.
_ENDED_BY = {"li": {"li"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
#: Words in the names of elements that are not an article's text.
_ASIDE = set("ad ads advert adverts banner comments comment cookie cookies footer form header menu nav navigation notice promo related share sidebar sponsored subscribe".split())
WEIGHTS = 1 << 12

#: Made-up pages to train on; ``role=main`` marks the article.
LABELLED_PAGES = [
    """<body><div class="header"><h2>The Site</h2><ul class="menu"><li><a href=/>Home</a><li><a href=/n>News</a></ul></div>
    <div role="main" class="post-content"><h1>A long day</h1><p>It rained from morning to night, and nobody left the house.</p>
    <p>In the evening the wind fell. The river had risen by a metre.</p></div><div class="sidebar"><h3>Most read</h3><ul><li><a href=/1>One</a>
    <li><a href=/2>Two</a></ul></div><div class="comments"><h3>Comments</h3><p>I liked this story very much, thank you for it.</p></div>
    <div class="footer"><p>All rights reserved. <a href=/c>Contact</a></p></div></body>""",
    """<body><header><a href=/>Paper</a></header><nav><a href=/a>A</a> <a href=/b>B</a></nav><div class="cookie notice"><p>We use cookies to make
    this page better. <button>Fine</button></p></div><main role="main"><h1>Bread</h1><p>Mix flour and water and wait for a day before you bake.</p>
    <div class="advert"><p>Buy the best oven today and save a lot of money.</p></div><ul><li>500 g of flour</li><li>300 g of water</li></ul>
    <blockquote><p>Good bread takes time, as my aunt used to say.</p></blockquote></main><aside><p>Related: <a href=/r>Rolls</a></p></aside>
    <form><p>Subscribe to our letter <input></p></form><footer>Imprint</footer></body>""",
    """<body><table class="menu"><tr><td><a href=/x>X</a><td><a href=/y>Y</a></table><section id="content" role="main"><h2>Results</h2><p>The team
    won four games in a row and lost the fifth by a single point.</p><table><tr><th>Game<th>Points<tr><td>First<td>12</table><pre>a = 1</pre></section>
    <section id="comment-list" class="comments"><div class="comment"><p>They should have won the last one as well, what a pity.</p></div></section>
    <div class="promo banner">Join now!</div></body>""",
]


@dataclass
class Page:
    """Elements in page order (parents first), and the text pieces (element, text, starts a block)."""

    parent: list[int] = field(default_factory=list)
    tag: list[str] = field(default_factory=list)
    names: list[list[str]] = field(default_factory=list)
    pieces: list[tuple[int, str, bool]] = field(default_factory=list)
    text: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)

    def add(self, parent: int, tag: str, names: list[str]) -> int:
        for column, value in zip((self.parent, self.tag, self.names, self.text, self.linked), (parent, tag, names, 0, 0), strict=True):
            column.append(value)
        return len(self.tag) - 1

    def cut(self, elements: int, pieces: int) -> None:
        """Keep only the first elements and pieces."""
        for column in (self.parent, self.tag, self.names, self.text, self.linked):
            del column[elements:]
        del self.pieces[pieces:]


def read_page(html: str) -> Page:
    """The tree of a page's block elements, with the texts they hold."""
    page, at, fresh, in_link, position = Page(), 0, True, False, 0
    page.add(-1, "page", [])
    closing = html.rfind(">") + 1
    before: dict[int, tuple[int, bool, bool]] = {}  # what held where a hidden element began
    path = [0]  # open elements, from the page down
    inside: defaultdict[str, list[int]] = defaultdict(list)  # those of each tag

    def take(raw: str) -> None:
        nonlocal fresh
        if raw:
            page.pieces.append((at, unescape(raw), fresh))
            fresh = False
            page.text[at] += len(raw)
            page.linked[at] += len(raw) * in_link

    def enter(tag: str, names: list[str]) -> None:
        nonlocal at
        at = page.add(at, tag, names)
        path.append(at)
        inside[tag].append(at)

    def leave(element: int) -> None:
        """Close an open element and all in it."""
        nonlocal at
        while at >= element:
            inside[page.tag[path.pop()]].pop()
            at = path[-1]

    while match := _TAG.search(html, position, closing):
        take(html[position : match.start()])
        position = match.end()
        end, tag = match[1], (match[2] or "").lower()
        if tag not in _VOID and not end and (match[3] or "").endswith("/>") and (tag == "svg" or inside["svg"]):
            continue  # only drawings have elements that close themselves
        if tag in _RAW and not end:
            over = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, position)
            position = over.end() if over else len(html)
            closing = max(closing, position)
        elif tag in _HIDDEN and not end:
            enter(tag, [])
            before[at] = len(page.pieces), fresh, in_link
        elif tag in _HIDDEN:
            if inside[tag]:
                leave(open_ := inside[tag][-1])
                pieces, fresh, in_link = before[open_]
                page.cut(open_, pieces)
        elif tag == "a":
            in_link = not end
        elif tag == "br":
            take(" ")
        elif tag and tag not in _INLINE:
            fresh = True
            if end:
                if inside[tag]:
                    leave(inside[tag][-1])
            elif tag not in _VOID:
                if page.tag[at] == "p" or tag in _ENDED_BY.get(page.tag[at], ()):
                    leave(at)
                    if tag == "tr" and page.tag[at] == "tr":
                        leave(at)
                named = " ".join(_NAMED.findall(match[3])).lower() if "=" in match[3] else ""
                enter(tag, re.findall(r"[a-z]+", named))
    take(html[position:])
    return page


def declared_labels(page: Page) -> list[int] | None:
    """1 for elements in what the markup declares to be the article, 0 for others; None if it declares none."""
    labels = []
    for parent, tag, names in zip(page.parent, page.tag, page.names, strict=True):
        main = tag in ("article", "main") or "main" in names or "articlebody" in names
        aside = tag in ("nav", "aside", "footer", "header", "form") or not _ASIDE.isdisjoint(names)
        labels.append(int(not aside and (main or (parent >= 0 and labels[parent] == 1))))
    return labels if any(labels) else None


def looks(page: Page) -> list[list[int]]:
    """Numbers of the weights that apply to each element."""
    out = []
    for tag, names, text, linked in zip(page.tag, page.names, page.text, page.linked, strict=True):
        facts = [f"<{tag}", f"text {min(text, 2000).bit_length() // 2}", f"links {4 * linked // max(text, 1)}", *names]
        out.append([zlib.crc32(fact.encode()) % WEIGHTS for fact in facts])
    return out


def _either(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


@dataclass
class TreeModel:
    """``weights`` of looks, and ``pair``: potentials of (parent, child) labels 00, 01, 10, 11."""

    weights: np.ndarray
    pair: np.ndarray

    def infer(self, page: Page, facts: list[list[int]]) -> tuple[list[float], np.ndarray]:
        """Each element's log-odds of being content, and the expected number of each pair of labels."""
        p00, p01, p10, p11 = self.pair.tolist()
        parent = page.parent
        below = [float(sum(self.weights[f].tolist())) for f in facts]
        up = [0.0] * len(below)
        for i in range(len(below) - 1, 0, -1):
            up[i] = _either(p10, p11 + below[i]) - _either(p00, p01 + below[i])
            below[parent[i]] += up[i]
        odds, expected = below[:1], np.zeros(4)
        for i in range(1, len(below)):
            rest = odds[parent[i]] - up[i]
            odds.append(below[i] + _either(p01, p11 + rest) - _either(p00, p10 + rest))
            joint = (p00, p01 + below[i], p10 + rest, p11 + rest + below[i])
            top = max(joint)
            mass = [math.exp(x - top) for x in joint]
            expected += np.array(mass) / sum(mass)
        return odds, expected


def train_tree_model(pages: list[str], epochs: int = 20) -> TreeModel:
    """Fit the model to the pages that declare their article, by stochastic gradient ascent."""
    model = TreeModel(np.zeros(WEIGHTS), np.zeros(4))
    known = []
    for html in LABELLED_PAGES * 4 + pages:
        page = read_page(html)
        if (labels := declared_labels(page)) is not None:
            pairs = np.bincount([2 * labels[p] + y for p, y in zip(page.parent[1:], labels[1:], strict=True)], minlength=4)
            known.append((page, looks(page), labels, pairs))
    order = np.random.default_rng(0)
    for epoch in range(epochs):
        rate = 0.1 / (1 + epoch / 4)
        for i in order.permutation(len(known)):
            page, facts, labels, pairs = known[i]
            odds, expected = model.infer(page, facts)
            for fact, label, x in zip(facts, labels, odds, strict=True):
                model.weights[fact] += rate * (label - 1 / (1 + math.exp(-max(-30.0, min(30.0, x)))))
            model.pair += rate * (pairs - expected) / len(labels) ** 0.5
    return model


def main_text(html: str, model: TreeModel) -> str:
    """The texts of a page's content elements, one block a line."""
    page = read_page(html)
    odds, _ = model.infer(page, looks(page))
    blocks: list[list[str]] = [[]]
    for element, text, fresh in page.pieces:
        if fresh:
            blocks.append([])
        if odds[element] > 0:
            blocks[-1].append(text)
    lines = (_BLANK.sub(" ", "".join(block)).strip() for block in blocks)
    return "\n".join(line for line in lines if line)


def extract_main_text(
    pages: DataFrame, html: str = "html", keep: list[str] | None = None, page_id: str = "page_id", train_rows: int = 400
) -> DataFrame:
    """The columns ``keep`` of every row (all but the html by default) and its main ``text``.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by a line break. Null and empty pages, and pages without content,
    have an empty text. A column named ``text`` is replaced; repeated rows each give one.

    The model is trained in one task on at most ``train_rows`` pages of the input, drawn by
    a hash of ``page_id``, besides the library's own labelled pages.
    """
    kept = [c for c in (keep if keep is not None else [c for c in pages.columns if c != html]) if c != "text"]
    drawn = pages.where(F.col(html).isNotNull()).select(F.col(html).alias("html"), F.xxhash64(page_id).alias("draw"))
    drawn = drawn.orderBy("draw", "html").limit(train_rows).select("html").coalesce(1)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = train_tree_model([x for batch in batches for x in batch.column(0).to_pylist()])
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tolist(), model.pair.tolist()])], names=["part"])

    parts = [np.array(row[0]) for row in drawn.mapInArrow(train, "part array<double>").collect()]
    model = TreeModel(*parts) if parts else train_tree_model([])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x or "", model) for x in batch.column(batch.num_columns - 1).to_pylist()]
            columns = [batch.column(i) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names=[*kept, "text"])

    schema = T.StructType([pages.schema[c] for c in kept] + [T.StructField("text", T.StringType())])
    return pages.select(*kept, F.col(html).cast("string").alias("__html")).mapInArrow(extract, schema)

"""Main text of web pages, found by gradient-boosted trees over DOM nodes.

Every element of a page is described by its text density, link density, depth,
siblings, tag, and the words of its class, id and role. Boosted trees give the
probability that an element holds main text. The decisions of a page are then
made together: dropping an element drops all below it, so of all choices
without a contradiction between ancestor and descendant the most probable one
is taken.

The trees are trained on pages composed from labelled building blocks, in many
layouts and with made-up words, so that they learn structure and not language.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRAINING_PAGES = 200
#: pages whose elements are scored at once
SCORED_PAGES = 256
TREES = 10
DEPTH = 4

OPENING = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][^\s/>]*))")
#: what ends a tag, or begins a value in which nothing does
STOP = re.compile(r"[>\"']")
NAMES = re.compile(r"\b(class|id|role|data-main)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: elements whose content is no text of the page
RAW = {"script", "style", "noscript", "template", "textarea", "svg", "iframe", "object", "select"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
          "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td",
          "tfoot", "th", "thead", "title", "tr", "ul"}
#: an element that begins ends an open one of these
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
TAG_GROUPS = [{"article", "main"}, {"nav", "menu"}, {"header"}, {"footer"}, {"aside"},
              {"form", "button", "label", "fieldset", "dialog"}, {"head", "title"}, {"a"},
              {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"}, {"ul", "ol", "li", "dl"}]
#: words of class, id and role names that speak for and against main text
FOR = {"article", "body", "content", "entry", "main", "maintext", "post", "prose", "story", "text"}
AGAINST = {"ad", "ads", "advert", "advertisement", "alert", "author", "banner", "breadcrumb", "breadcrumbs", "comment",
           "comments", "consent", "cookie", "cookies", "copyright", "discussion", "disqus", "footer", "form", "header",
           "login", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup",
           "promo", "promoted", "related", "replies", "reply", "search", "share", "sharing", "sidebar", "signup",
           "social", "sponsor", "sponsored", "subscribe", "tags", "toolbar", "topbar", "widget"}


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    place: int
    words: frozenset[str] = frozenset()
    main: bool | None = None
    children: list[int] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    nodes: int = 1


@dataclass
class Page:
    """Elements in page order, and the text runs as (element, block, text)."""

    nodes: list[Node]
    runs: list[tuple[int, int, str]]


class Markup:
    """Finds the tags and comments of a page. No part of the page is read again and again, however malformed it is."""

    def __init__(self, source: str):
        self.source = source
        self.last = {c: source.rfind(c) for c in ">\"'"}
        self.stop = (0, -1)  # from the first of these places on, the next stop is the second
        self.endless: set[int] = set()  # quotes from which no end of a tag is reached

    def _next_stop(self, at: int) -> int:
        if not self.stop[0] <= at <= self.stop[1]:
            found = STOP.search(self.source, at) if at <= max(self.last.values()) else None
            self.stop = (at, found.start() if found else len(self.source))
        return self.stop[1]

    def _tag_end(self, begin: int) -> int | None:
        """Where a tag ends: after the first ``>`` outside quotes, or else after the first one. A quote that is never closed is none."""
        at, quotes = begin, []
        while (at := self._next_stop(at)) < len(self.source) and at not in self.endless:
            sign = self.source[at]
            if sign == ">":
                return at + 1
            quotes.append(at)
            at = self.source.find(sign, at + 1) + 1 if self.last[sign] > at else at + 1
        self.endless.update(quotes)
        return self.source.find(">", begin) + 1 if self.last[">"] >= begin else None

    def after(self, at: int) -> tuple[re.Match, int] | None:
        """The next tag or comment and where it ends."""
        while m := OPENING.search(self.source, at):
            if m[1]:
                end = self.source.find("-->", m.end())
                return m, end + 3 if end >= 0 else len(self.source)
            if m[2]:
                end = self.source.find(">", m.end()) + 1 if self.last[">"] >= m.end() else None
            else:
                end = self._tag_end(m.end())
            if end:
                return m, end
            at = m.end()
        return None


def parse(source: str) -> Page:
    """Read a page, however malformed; unclosed elements end with their parent."""
    nodes, runs = [Node("", -1, 0, 0)], []
    here, block, at = 0, 0, 0
    markup, opened = Markup(source), Counter()

    def close(until: int) -> int:
        k = here
        while k != nodes[until].parent:
            opened[nodes[k].tag] -= 1
            k = nodes[k].parent
        return k

    while found := markup.after(at):
        m, end = found
        if m.start() > at:
            runs.append((here, block, source[at:m.start()]))
        at = end
        if m[4] is None:
            continue
        tag, attributes = m[4].lower(), source[m.end():end - 1]
        if m[3]:
            if opened[tag]:
                k = here
                while nodes[k].tag != tag:
                    k = nodes[k].parent
                here = close(k)
            if tag in BLOCKS:
                block += 1
            continue
        if tag == "br":
            runs.append((here, block, " "))
        if tag in BLOCKS:
            block += 1
            k = here if opened["p"] else 0  # a block ends an open paragraph
            while k > 0 and nodes[k].tag != "p" and nodes[k].tag not in BLOCKS:
                k = nodes[k].parent
            if k > 0 and nodes[k].tag == "p":
                here = close(k)
        if tag in ENDS and any(opened[t] for t in ENDS[tag]):
            k = here
            while k > 0 and nodes[k].tag not in ENDS[tag] and nodes[k].tag not in ("ul", "ol", "table", "dl", "select"):
                k = nodes[k].parent
            if k > 0 and nodes[k].tag in ENDS[tag]:
                here = close(k)
        names = {a.lower(): v.strip("\"'") for a, v in NAMES.findall(attributes)}
        main = {"1": True, "0": False}.get(names.pop("data-main", ""))
        words = frozenset(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(names.values())).lower()))
        parent = nodes[here]
        nodes.append(Node(tag, here, parent.depth + 1, len(parent.children), words, main))
        parent.children.append(len(nodes) - 1)
        if tag in RAW and not attributes.endswith("/"):
            over = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            at = over.end() if over else len(source)
        elif tag not in VOID and not attributes.endswith("/"):
            here = len(nodes) - 1
            opened[tag] += 1
    if at < len(source):
        runs.append((here, block, source[at:]))
    return Page(nodes, runs)


def features(page: Page) -> np.ndarray:
    """One row per element."""
    nodes = page.nodes
    for k, _, text in page.runs:
        nodes[k].chars += len(text) - text.count(" ")
    for n in reversed(nodes):
        n.link_chars = n.chars if n.tag == "a" else n.link_chars
        if n.parent >= 0:
            p = nodes[n.parent]
            p.chars += n.chars
            p.link_chars += n.link_chars
            p.nodes += n.nodes
    total = max(nodes[0].chars, 1)
    rows, inherited = [], []
    for n in nodes:
        groups = [n.tag in g for g in TAG_GROUPS]
        own = [*groups, len(n.words & FOR), len(n.words & AGAINST)]
        above = [a + b for a, b in zip(own, inherited[n.parent])] if n.parent >= 0 else own
        inherited.append(above)
        siblings = len(nodes[n.parent].children) if n.parent >= 0 else 1
        rows.append([*own, *above, math.log1p(n.chars), n.chars / total, n.link_chars / max(n.chars, 1),
                     math.log1p(n.chars / n.nodes), math.log1p(n.nodes), n.depth, n.place / siblings,
                     math.log1p(siblings), n.chars / max(nodes[n.parent].chars if n.parent >= 0 else total, 1)])
    return np.asarray(rows, float)


# training pages


def _sentences(rnd: random.Random, low: int, high: int) -> str:
    words = ("".join(rnd.choices("abcdefghiklmnoprstuvwz", k=rnd.randint(2, 9))) for _ in range(rnd.randint(low, high)))
    return " ".join(words).capitalize() + "."


def _links(rnd: random.Random) -> str:
    items = [f'<a href="#">{_sentences(rnd, 1, 3)}</a>' for _ in range(rnd.randint(2, 9))]
    return rnd.choice(["<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>", " | ".join(items), "".join(items)])


def _named(rnd: random.Random, tags: list[str], names: list[str], body: str, main: int) -> str:
    """An element known by its tag, by a name, or by both."""
    tag = rnd.choice(tags)
    name = "" if tag not in ("div", "section", "p") and rnd.random() < 0.6 else \
        f' {rnd.choice(["class", "id"])}="{rnd.choice(["", "", "site-", "page_", "c "])}{rnd.choice(names)}"'
    return f'<{tag}{name} data-main="{main}">{body}</{tag}>'


def _furniture(rnd: random.Random) -> str:
    """One part of a page that is not main text."""
    text = _sentences(rnd, 3, 40)
    return rnd.choice([
        lambda: _named(rnd, ["nav", "div"], ["menu", "nav", "navigation", "breadcrumbs"], _links(rnd), 0),
        lambda: _named(rnd, ["aside", "div"], ["sidebar", "related", "widget"], rnd.choice([_links(rnd), f"<p>{text}</p>"]), 0),
        lambda: _named(rnd, ["div", "section", "p"], ["ad", "ads", "advert", "sponsored", "promo", "banner"], text, 0),
        lambda: _named(rnd, ["div", "section", "dialog"], ["cookie-notice", "notice", "consent", "alert", "popup"],
                       f"<p>{text}</p><button>{_sentences(rnd, 1, 2)}</button>", 0),
        lambda: _named(rnd, ["form", "div"], ["newsletter", "search", "login", "subscribe"],
                       f"<label>{_sentences(rnd, 1, 6)}</label><input><button>{_sentences(rnd, 1, 2)}</button>", 0),
        lambda: _named(rnd, ["section", "div"], ["comments", "discussion", "replies", "comment-list"], "".join(
            f'<{t} class="{rnd.choice(["comment", "reply", "c"])}"><p>{_sentences(rnd, 3, 60)}</p></{t}>'
            for t in [rnd.choice(["div", "article", "li"])] for _ in range(rnd.randint(1, 5))), 0),
        lambda: _named(rnd, ["div"], ["share", "social", "tags", "toolbar"], _links(rnd), 0)])()


def training_page(rnd: random.Random) -> str:
    """A page whose main text is marked with data-main="1" and its other parts with "0"."""
    parts = [f"<h1>{_sentences(rnd, 2, 12)}</h1>"] if rnd.random() < 0.8 else []
    for _ in range(rnd.choice([1, 1, 2, 4, 9, 20])):
        body = _sentences(rnd, 1, rnd.choice([4, 40, 150]))
        parts.append(rnd.choice([f"<p>{body}</p>", f"<p><b>{body}</b><br></p>", f"<p>{body} <a href='#'>{_sentences(rnd, 1, 4)}</a></p>",
                                 f"<h2>{_sentences(rnd, 1, 6)}</h2><p>{body}</p>", f"<ul><li>{body}</li><li>{body}</li></ul>",
                                 f"<blockquote>{body}</blockquote>", f"<div><p>{body}</p></div>"]))
        if rnd.random() < 0.12:
            parts.append(_furniture(rnd))
    main = _named(rnd, ["article", "article", "main", "div", "section"],
                  ["content", "post", "article-body", "entry-content", "story", "main", "postText"], "".join(parts), 1)
    head = _named(rnd, ["header", "div"], ["header", "topbar", "banner"], f"<p>{_sentences(rnd, 1, 8)}</p>" + _links(rnd), 0)
    foot = _named(rnd, ["footer", "div"], ["footer", "copyright"], _sentences(rnd, 2, 30), 0)
    around = [_furniture(rnd) for _ in range(rnd.randint(0, 5))]
    cut = rnd.randint(0, len(around))
    body = "".join([head if rnd.random() < 0.7 else "", *around[:cut], main, *around[cut:], foot if rnd.random() < 0.8 else ""])
    for _ in range(rnd.choice([0, 0, 1, 2])):
        body = f'<div class="{rnd.choice(["wrapper", "container", "row", "page"])}">{body}</div>'
    return f"<html><head><title>{_sentences(rnd, 2, 9)}</title></head><body>{body}</body></html>"


def labels(page: Page) -> list[float]:
    """1 for elements that hold main text, from the marks on and above them."""
    marks: list[bool | None] = []
    for n in page.nodes:
        marks.append(n.main if n.main is not None else marks[n.parent] if n.parent >= 0 else None)
        if marks[-1] and n.parent >= 0 and n.main:
            k = n.parent
            while k >= 0 and marks[k] is None:
                marks[k] = True
                k = page.nodes[k].parent
    # what follows the main text inside a common ancestor inherits nothing from it
    return [float(bool(m) and (n.main is not None or n.parent < 0 or marks[n.parent] is not None)) for n, m in zip(page.nodes, marks)]


# model


@dataclass(frozen=True)
class Trees:
    """Boosted trees as arrays: [tree, node] of feature (-1: leaf), threshold,
    value, and the left child; the right child follows it."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    left: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds that an element holds main text."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for f, t, v, left in zip(self.feature, self.threshold, self.value, self.left):
            at = np.zeros(len(rows), int)
            for _ in range(DEPTH):
                inner = f[at] >= 0
                at = np.where(inner, left[at] + (rows[every, f[at]] > t[at]), at)
            total += v[at]
        return 2 * total


def train(spark: SparkSession, pages: int = TRAINING_PAGES, seed: int = 1) -> Trees:
    """Fit the trees on ``pages`` composed pages."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(pages):
        page = parse(training_page(rnd))
        rows += [(y, Vectors.dense(x)) for y, x in zip(labels(page), features(page).tolist())]
    frame = spark.createDataFrame(rows, ["label", "features"]).coalesce(2).cache()
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=seed).fit(frame)
    frame.unpersist()
    size = 2 ** (DEPTH + 1)
    feature, left = np.full((TREES, size), -1), np.zeros((TREES, size), int)
    threshold, value = np.zeros((TREES, size)), np.zeros((TREES, size))
    for k, (tree, weight) in enumerate(zip(model.trees, model.treeWeights)):
        waiting, used = [(tree._java_obj.rootNode(), 0)], 1
        while waiting:
            node, at = waiting.pop()
            if node.subtreeDepth():
                feature[k, at], threshold[k, at] = node.split().featureIndex(), node.split().threshold()
                left[k, at] = used
                waiting += [(node.leftChild(), used), (node.rightChild(), used + 1)]
                used += 2
            else:
                value[k, at] = weight * node.prediction()
    return Trees(feature, threshold, value, left)


def choose(page: Page, margins: np.ndarray) -> list[bool]:
    """The most probable choice of elements in which every kept element's parent
    is kept. The page itself is always kept."""
    # log-probabilities of main text and of anything else
    yes, no = -np.logaddexp(0, -margins), -np.logaddexp(0, margins)
    drop, keep = no.tolist(), yes.tolist()
    for k in range(len(page.nodes) - 1, 0, -1):
        p = page.nodes[k].parent
        drop[p] += drop[k]
        keep[p] += max(keep[k], drop[k])
    kept = [True] * len(page.nodes)
    for k in range(1, len(page.nodes)):
        kept[k] = kept[page.nodes[k].parent] and keep[k] > drop[k]
    return kept


def main_text(page: Page, kept: list[bool]) -> str:
    """The kept text: one line per block, with single spaces."""
    lines: dict[int, list[str]] = {}
    for k, block, text in page.runs:
        if kept[k]:
            lines.setdefault(block, []).append(text)
    joined = (" ".join(html.unescape("".join(runs)).split()) for runs in lines.values())
    return "\n".join(line for line in joined if line)


def with_main_text(pages: DataFrame, trees: Trees, source: str = "html", into: str = "text") -> DataFrame:
    """Add ``into``: the main text of each whole page, with character references
    decoded, white space inside a block as one space, and a line per block.

    A page that is null, empty or without main text gives an empty text. A
    column already named ``into`` is replaced, all others are kept."""
    sent = pages.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("string")
    def extract(sources: pd.Series) -> pd.Series:
        out = []
        for k in range(0, len(sources), SCORED_PAGES):
            pages = [parse(s or "") for s in sources.iloc[k:k + SCORED_PAGES]]
            ends = np.cumsum([len(p.nodes) for p in pages])
            margins = np.split(sent.value.margin(np.concatenate([features(p) for p in pages])), ends[:-1])
            out += [main_text(p, choose(p, m)) for p, m in zip(pages, margins)]
        return pd.Series(out, dtype=object)

    return pages.withColumn(into, extract(F.col(source)))

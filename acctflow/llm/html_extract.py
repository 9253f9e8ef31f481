"""Main text of web pages by gradient-boosted trees over DOM nodes.

Each element is described by its subtree's density of text, links and tags, its
attribute tokens, its depth, and how it compares with its siblings. Boosted
trees turn that into the odds that the element's own text is article text. The
odds of a page are then decoded together, from the root down: an element is
outside the article, inside it, or cut out of it. Inside can only follow
outside, and nothing below a cut comes back, so an element can't contradict
the elements around it.

The trees are fitted with Spark's GBTClassifier on composed pages
(:mod:`acctflow.llm.html_pages`), TRAINING_PAGES in number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.llm.html_pages import TOKENS, labelled_page

TRAINING_PAGES = 800
# What going into the article and cutting a part out of it cost, in log odds.
TURN_COST = 1.0

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("script style head title template noscript svg iframe object select textarea button canvas audio video annotation annotation-xml".split())
# Elements that can stand in a head; any other one ends it.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
# Elements that format text inside a block.
INLINE = set("a abbr b bdi bdo big br cite code data dfn em font i kbd label mark q s samp small span strike strong sub sup time tt u var wbr img "
             "math menclose mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr "
             "munder munderover semantics".split())
# Elements that an opening tag ends, if one is open: tag -> (ended tags, tags that shield them).
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}),
          "th": ({"td", "th"}, {"table", "tr"}), "dd": ({"dd", "dt"}, {"dl"}), "dt": ({"dd", "dt"}, {"dl"})}
TAGS = ("article", "main", "section", "div", "p", "h", "li", "td", "blockquote", "aside", "nav", "header", "footer", "form")


class Node:
    """An element that can be judged; `text` and `links` count characters of the subtree in the end."""

    __slots__ = ("children", "depth", "hints", "label", "own", "parent", "tag", "text", "links", "tags", "commas", "index")

    def __init__(self, tag: str, parent: Node | None, hints: frozenset[str], label: str | None):
        self.tag, self.parent, self.hints, self.label = tag, parent, hints, label
        self.depth, self.children = (parent.depth + 1, []) if parent else (0, [])
        self.own = self.text = self.links = self.commas = 0
        self.tags = 1
        if parent:
            parent.children.append(self)


HINTS = {t: part for part, tokens in TOKENS.items() for t in tokens}


class Page(HTMLParser):
    """Elements in page order, and the runs of text: (node, block number, text)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", None, frozenset(), None)]
        self.open: list[tuple[str, Node]] = [("html", self.nodes[0])]
        self.runs: list[tuple[Node, int, str]] = []
        self.block, self.unseen = 0, []
        self.link: tuple[int, list[tuple[Node, int, int]]] | None = None  # an open link's first block, and its text
        self.feed(html.replace("<![", "<!-["))  # a marked section is a comment in HTML
        self.close()
        self._end_link(closed=False)
        for i, n in enumerate(self.nodes):
            n.index = i
        for n in reversed(self.nodes[1:]):
            for name in ("text", "links", "tags", "commas"):
                setattr(n.parent, name, getattr(n.parent, name) + getattr(n, name))

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed."""
        return j

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen and self.unseen[-1] == "head":
            if tag in ("html", "head"):
                return
            if tag not in IN_HEAD:
                self.unseen.pop()
        if self.unseen or tag in UNSEEN:
            if tag not in VOID:
                self.unseen.append(tag)
            return
        if tag in VOID:
            if self.open[-1][1] and tag in ("br", "hr"):
                self.runs.append((self.open[-1][1], self.block, " "))
            self.block += tag == "hr"
            return
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "data-main")}
        hints = frozenset(HINTS[t] for t in re.findall("[a-z]+", " ".join(v for k, v in named.items() if k != "data-main").lower()) if t in HINTS)
        if tag in INLINE:
            if tag == "a":
                self._end_link(closed=False)
                self.link = (self.block, []) if any(k == "href" for k, _ in attrs) else None
            if not hints - {"main"}:
                self.open.append((tag, self.open[-1][1]))
                return
        else:
            self.block += 1
            if tag not in ("html", "body"):
                self._end({"p"}, {"table", "td", "div", "article", "section", "body"})
            if tag in CLOSES:
                self._end(*CLOSES[tag])
        node = Node(tag, self.open[-1][1], hints, named.get("data-main"))
        self.nodes.append(node)
        self.open.append((tag, node))

    def _end_link(self, closed: bool) -> None:
        """Count the open link's text; a link that nobody closed ends with its first block."""
        first, texts = self.link or (0, [])
        for node, block, n in texts:
            node.links += n if closed or block == first else 0
        self.link = None

    def _end(self, tags: set[str], shields: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                return
            if self.open[i][0] in shields:
                return

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag in self.unseen:
                del self.unseen[len(self.unseen) - 1 - self.unseen[::-1].index(tag):]
            elif tag == "body" and "head" in self.unseen:
                self.unseen = []
            elif tag not in INLINE and "head" not in self.unseen and any(t == tag for t, _ in self.open[1:]):
                self.unseen = []  # the end of an element around the hidden one ends both
                self.handle_endtag(tag)
            return
        if tag == "a":
            self._end_link(closed=True)
        self.block += tag not in INLINE
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.unseen and self.unseen[-1] == "head" and data.strip(" \t\n\f\r"):
            self.unseen.pop()
        if self.unseen:
            return
        node = self.open[-1][1]
        self.runs.append((node, self.block, data))
        n = len(data) - data.count(" ") if not data.isspace() else 0
        node.own += n
        node.text += n
        if self.link:
            self.link[1].append((node, self.block, n))
        node.commas += data.count(",") + data.count(".")


# Parts that some tags name by themselves.
TAG_HINTS = {t: frozenset([part]) for t, part in (
    ("article", "main"), ("main", "main"), ("nav", "menu"), ("header", "header"), ("footer", "footer"), ("aside", "sidebar"), ("form", "form"))}
FEATURES = 15 + len(TAGS) + 2 * len(TOKENS)


def features(page: Page) -> np.ndarray:
    """A row of numbers per node."""
    out = np.zeros((len(page.nodes), FEATURES), np.float32)
    total, above = page.nodes[0].text + 1, {}
    for n in page.nodes:
        p = n.parent or n
        around, (named, nearest) = len(p.children), above.get(p.index, (frozenset(), frozenset()))
        own = n.hints | TAG_HINTS.get(n.tag, frozenset())
        above[n.index] = named, nearest = named | own, (own - {"main"} or own or nearest)
        tag = "h" if n.tag[0] == "h" and n.tag[1:].isdigit() else n.tag
        row = [n.depth, n.own, n.text, n.text / total, n.links / (n.text + 1), n.text / n.tags, n.commas / (n.text + 1), n.tags,
               len(n.children), around, n.text / (p.text + 1), p.links / (p.text + 1), p.text / p.tags, p.text / total,
               n.index / len(page.nodes)]
        row += [tag == t for t in TAGS]
        for part in TOKENS:
            row += [part in named, part in nearest]
        out[n.index] = row
    return out


class Trees(NamedTuple):
    """Boosted trees as arrays (tree, node). A leaf leads to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def odds(self, x: np.ndarray) -> np.ndarray:
        """Log odds per row of features."""
        tree, rows = np.arange(len(self.feature))[:, None], np.arange(len(x))
        at = np.zeros((len(self.feature), len(x)), np.int64)
        for _ in range(self.depth):
            low = x[rows, self.feature[tree, at]] <= self.threshold[tree, at]
            at = np.where(low, self.left[tree, at], self.right[tree, at])
        return 2 * self.value[tree, at].sum(axis=0)


def exported(model: GBTClassificationModel) -> Trees:
    """The fitted trees of a Spark model as arrays."""
    trees = []
    for tree, weight in zip(model.trees, model.treeWeights, strict=True):
        rows: list[list[float]] = []

        def add(node, weight: float = weight, rows: list = rows) -> int:
            at = len(rows)
            rows.append([0, 0.0, at, at, weight * node.prediction()])
            if node.subtreeDepth():
                split = node.split()
                rows[at][:2] = split.featureIndex(), split.threshold()
                rows[at][2] = add(node.leftChild())
                rows[at][3] = add(node.rightChild())
            return at

        add(tree._java_obj.rootNode())
        trees.append(rows)
    size = max(map(len, trees))
    full = np.array([rows + [[0, 0.0, 0, 0, 0.0]] * (size - len(rows)) for rows in trees])
    return Trees(full[..., 0].astype(int), full[..., 1], full[..., 2].astype(int), full[..., 3].astype(int), full[..., 4],
                 max(t.depth for t in model.trees))


def labelled_nodes(seeds: range) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels (article text or not) of the elements with text of their own in composed pages."""
    rows, labels = [], []
    for seed in seeds:
        page = Page(labelled_page(seed))
        for n in page.nodes:
            n.label = n.label or (n.parent.label if n.parent else "0")
        own = np.array([n.own > 0 for n in page.nodes])
        rows.append(features(page)[own])
        labels.append(np.array([n.label == "1" for n in page.nodes])[own])
    return np.concatenate(rows), np.concatenate(labels)


def fit(spark: SparkSession, pages: int = TRAINING_PAGES) -> Trees:
    """Trees fitted on `pages` composed pages; the same for the same number."""
    x, y = labelled_nodes(range(pages))
    rows = spark.createDataFrame([(float(b), a.tolist()) for a, b in zip(x, y, strict=True)], "label double, x array<double>")
    rows = rows.select("label", array_to_vector("x").alias("features")).coalesce(1).cache()
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1, maxBins=32).fit(rows)
    rows.unpersist()
    return exported(model)


def decode(page: Page, odds: np.ndarray) -> list[bool]:
    """For each node, whether its own text is article text: the best choice for the page as a whole."""
    outside, inside = np.zeros(len(odds)), np.zeros(len(odds))
    turn = [False] * len(odds)
    gain = odds * np.array([np.log1p(n.own) for n in page.nodes])
    for i in range(len(odds) - 1, -1, -1):
        inside[i] += gain[i]
        parent = page.nodes[i].parent
        if parent:  # outside the article: start it here or not; inside it: stay, or cut the node out at no gain
            outside[parent.index] += max(outside[i], inside[i] - TURN_COST)
            inside[parent.index] += max(inside[i], -TURN_COST)
        turn[i] = bool(inside[i] - TURN_COST > outside[i])
    state = [0] * len(odds)  # 0 outside, 1 inside, 2 cut out
    for i, n in enumerate(page.nodes):
        above = state[n.parent.index] if n.parent else 0
        state[i] = (int(turn[i]), 1 if inside[i] >= -TURN_COST else 2, 2)[above]
    return [s == 1 for s in state]


def article(page: Page, odds: np.ndarray) -> str:
    """The blocks of article text in page order, white space made single spaces, joined by two line ends."""
    kept, blocks = decode(page, odds), {}
    for node, block, text in page.runs:
        if kept[node.index]:
            blocks.setdefault(block, []).append(text)
    return "\n\n".join(b for b in (" ".join("".join(x).split()) for x in blocks.values()) if b)


def extract_text(pages: DataFrame, trees: Trees, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars) per row of `pages`: the article without markup and all that surrounds it.

    A null or empty page, and one without an article, gives an empty text.
    Repeated rows come back as often. Other columns are left out.
    """
    id_type = pages.select(id_col).schema[0].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 100) for i in range(0, whole.num_rows, 100)):
                parsed = [Page(h or "") for h in batch["html"].to_pylist()]
                x = [features(p) for p in parsed]
                odds = np.split(trees.odds(np.concatenate(x)), np.cumsum([len(a) for a in x])[:-1])
                text = [article(p, o) for p, o in zip(parsed, odds, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["url"], pa.array(text, pa.string()), pa.array([len(t) for t in text], pa.int64())],
                    ["id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return rows.mapInArrow(extract, f"id {id_type}, url string, text string, n_chars bigint").withColumnRenamed("id", id_col)

"""Main text of web pages: boosted trees judge every element, a decoding over the tree makes one choice per page.

Each element is described by what it says of itself (tag, words of its class,
id and role), by the shape of its subtree (text length, density, links), by its
place (depth, position among its siblings) and by what stands above it. The
trees are trained on a bounded sample of pages, whose elements are labelled by
their marks: inside an article or main element is content, inside a menu,
footer, advert, form or comment list is not. Half of the sample has its marks
hidden, so that the trees also learn the shapes, which is what pages without
marks are judged by.

An element that is cut takes all that is inside it along. Of all choices that
respect this, the most probable one is taken.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.dom import Element, read_html
from questline.llm.tables import read_table, stored, texts

SIDE_TAGS = {"nav", "aside", "footer", "header", "form", "menu", "dialog"}
MAIN_TAGS = {"article", "main"}
# Words in class, id and role attributes that tell of page furniture, and of content.
SIDE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "comment", "comments", "complementary",
              "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "form", "header", "menu", "modal", "nav",
              "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "replies",
              "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar",
              "widget"}
MAIN_WORDS = {"article", "content", "entry", "main", "post", "story"}

FEATURES = ["side_marks", "main_marks", "side_above", "main_above", "paragraph", "heading", "list", "inline",
            "text_length", "link_share", "density", "depth", "place", "siblings", "sibling_length"]
MARKS = 4  # the first features are marks, the rest shapes


@dataclass(frozen=True)
class TrainingRules:
    """Pages in the training sample, and the size of the boosted model."""

    pages: int = 400
    trees: int = 8
    depth: int = 4


def describe(elements: list[Element]) -> np.ndarray:
    """One row of ``FEATURES`` per element."""
    n = len(elements)
    length, linked, below = [0] * n, [0] * n, [0] * n
    children = [0] * n
    place = [0] * n
    side, main = [0] * n, [0] * n
    side_above, main_above = [0] * n, [0] * n
    for i, e in enumerate(elements):
        side[i] = (e.tag in SIDE_TAGS) + len(SIDE_WORDS.intersection(e.names))
        main[i] = (e.tag in MAIN_TAGS) + len(MAIN_WORDS.intersection(e.names))
        if i:
            p = e.parent
            place[i] = children[p]
            children[p] += 1
            side_above[i] = int(side[p] > 0 or side_above[p])
            main_above[i] = int(main[p] > 0 or main_above[p])
    for i in range(n - 1, -1, -1):
        length[i] += sum(len(text) for *_, text in elements[i].runs)
        if elements[i].tag == "a":
            linked[i] = length[i]
        if i:
            p = elements[i].parent
            length[p] += length[i]
            linked[p] += linked[i]
            below[p] += below[i] + 1
    rows = []
    for i, e in enumerate(elements):
        p = max(0, e.parent)
        rows.append((side[i], main[i], side_above[i], main_above[i], e.tag in ("p", "blockquote", "pre"),
                     len(e.tag) == 2 and e.tag[0] == "h" and e.tag[1].isdigit(), e.tag in ("ul", "ol", "li", "dl"),
                     e.tag in ("a", "b", "i", "em", "strong", "span", "small", "u"), math.log1p(length[i]),
                     linked[i] / length[i] if length[i] else 0.0, length[i] / (below[i] + 1), e.depth, place[i],
                     children[p], length[p] / max(1, children[p])))
    return np.array(rows, np.float64)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features and labels of the elements whose marks tell what they are."""
    for batch in batches:
        features, labels = [], []
        for k, page in enumerate(texts(batch.column(0))):
            x = describe(read_html(page))
            side, main = x[:, 0] + x[:, 2] > 0, x[:, 1] + x[:, 3] > 0
            known = (side | main) & (x[:, 8] > 0)
            if k % 2:
                x[:, :MARKS] = 0
            features += x[known].tolist()
            labels += (~side[known]).astype(float).tolist()
        yield pa.record_batch([pa.array(features, pa.list_(pa.float64())), pa.array(labels, pa.float64())],
                              names=["x", "label"])


@dataclass(frozen=True)
class Trees:
    """Boosted regression trees as arrays: ``feature`` is -1 at a leaf."""

    weights: list[float]
    nodes: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    def content_odds(self, x: np.ndarray) -> np.ndarray:
        """Log odds of being content; without trees the marks decide."""
        if not self.nodes:
            return np.where(x[:, 0] + x[:, 2] > 0, -4.0, 4.0)
        total = np.zeros(len(x))
        for weight, (feature, threshold, low, high, value) in zip(self.weights, self.nodes):
            at = np.zeros(len(x), np.int64)
            while (inner := feature[at] >= 0).any():
                rows = np.flatnonzero(inner)
                node = at[rows]
                at[rows] = np.where(x[rows, feature[node]] <= threshold[node], low[node], high[node])
            total += weight * value[at]
        return 2 * total


def _tree_arrays(description: str) -> tuple:
    """Arrays of one tree from Spark's printed form of it."""
    lines = iter(re.findall(r"If \(feature (\d+) <= (\S+)\)|(Else) |Predict: (\S+)", description))
    nodes: list[list[float]] = []

    def node() -> int:
        feature, threshold, _, value = next(lines)
        me = len(nodes)
        nodes.append([-1, 0, 0, 0, float(value or 0)])
        if not value:
            low = node()
            next(lines)  # the line of the other branch
            nodes[me][:4] = [int(feature), float(threshold), low, node()]
        return me

    node()
    feature, threshold, low, high, value = map(np.array, zip(*nodes))
    return feature.astype(int), threshold, low.astype(int), high.astype(int), value


def train(pages: DataFrame, page_id: str = "page_id", html: str = "html",
          rules: TrainingRules = TrainingRules()) -> Trees:
    """Trees fitted to a sample of ``rules.pages`` pages, the same for the same table."""
    sample = (pages.select(F.col(html).alias("html"), F.xxhash64(page_id, html).alias("draw")).where("html <> ''")
              .orderBy("draw").limit(rules.pages).select("html"))
    rows = stored(sample.mapInArrow(_training_rows, "x array<double>, label double"), "elements")
    if rows.agg(F.count_distinct("label")).first()[0] < 2:
        return Trees([], [])
    model = GBTClassifier(maxIter=rules.trees, maxDepth=rules.depth, stepSize=0.5, seed=7).fit(
        rows.select(array_to_vector("x").alias("features"), "label"))
    return Trees(list(model.treeWeights), [_tree_arrays(t.toDebugString) for t in model.trees])


def kept_elements(elements: list[Element], odds: np.ndarray) -> np.ndarray:
    """The most probable choice in which no kept element lies inside a cut one."""
    odds = np.clip(odds, -30, 30)
    content, furniture = -np.log1p(np.exp(-odds)), -np.log1p(np.exp(odds))
    keep, cut = content.tolist(), furniture.tolist()
    for i in range(len(elements) - 1, 0, -1):
        p = elements[i].parent
        keep[p] += max(keep[i], cut[i])
        cut[p] += cut[i]
    kept = np.ones(len(elements), bool)
    for i in range(1, len(elements)):
        kept[i] = kept[elements[i].parent] and keep[i] >= cut[i]
    return kept


def block_text(elements: list[Element], kept: np.ndarray) -> str:
    """Text of the kept elements: single spaces inside a block, one line per block, in page order."""
    blocks: dict[int, list[tuple[int, str]]] = {}
    for e, stays in zip(elements, kept):
        if stays:
            for block, order, text in e.runs:
                blocks.setdefault(block, []).append((order, text))
    lines = (" ".join("".join(text for _, text in sorted(runs)).split()) for _, runs in sorted(blocks.items()))
    return "\n".join(line for line in lines if line)


def main_text(html_col, trees: Trees):
    """A column with the main text of a column of pages; null and empty pages have none."""

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        out = []
        for page in texts(column):
            elements = read_html(page)
            out.append(block_text(elements, kept_elements(elements, trees.content_odds(describe(elements)))))
        return pa.array(out, pa.string())

    return extract.asNondeterministic()(html_col)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, folder, "pages")
    return (pages.select("page_id", "url", main_text(F.col("html"), train(pages)).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))

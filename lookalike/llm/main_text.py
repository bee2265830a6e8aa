"""Extracts the main text of web pages with a tree-structured graphical model.

Every block element of a page is a variable: main text or not. Its tag, its class and id, the length of
its own text and the share of links speak for one or the other, and a potential between parent and child
says how likely the answer changes there. As a page is a tree, one pass of messages upward and one
downward give each element's exact probability. The weights are learned from labelled pages.
"""

from __future__ import annotations

import pkgutil
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lookalike.llm.page_tree import Page, read_page

#: Tags that tell something, by what they tell; a tag in no group has no weight.
TAGS = {
    "article": "article main",
    "heading": "h1 h2 h3 h4 h5 h6",
    "prose": "p blockquote pre figure figcaption",
    "list": "ul ol li dl dt dd",
    "table": "table tr td th tbody thead caption",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "controls": "form fieldset legend button select option input object svg canvas audio video",
}
#: Words in class, id and role, by what they tell.
NAMES = {
    "main": "article content entry main post prose story text",
    "menu": "breadcrumb menu nav navigation pager pagination skip tabs toc toolbar",
    "advert": "ad ads adv advert banner commercial promo promoted promotion sponsor",
    "notice": "alert consent cookie disclaimer gdpr modal newsletter notice overlay paywall popup privacy signup subscribe subscription",
    "side": "aside more popular rail recommended related side sidebar teaser trending widget",
    "comments": "comment discussion disqus feedback replies reply respond thread",
    "edge": "bar bottom contentinfo copyright footer header legal masthead top",
    "share": "follow login search share sharing social tags",
}
_LENGTHS, _LINKS = (1, 25, 100, 400), (0.2, 0.5)
FEATURES = ["any", *(f"tag_{k}" for k in TAGS), *(f"name_{k}" for k in NAMES), "hidden", "page", "most_text", *(f"length_{n}" for n in _LENGTHS), *(f"links_{x}" for x in _LINKS)]
#: An element also lies within what its ancestors are.
FEATURES += [f"within_{f}" for f in FEATURES[1 : FEATURES.index("page")]]
_TAG_COLUMN = {tag: 1 + i for i, tags in enumerate(TAGS.values()) for tag in tags.split()}
_NAME_COLUMN = {word: 1 + len(TAGS) + i for i, words in enumerate(NAMES.values()) for word in words.split()}
_HIDDEN = FEATURES.index("hidden")
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NOT_SHOWN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)
#: Characters of page source whose trees are solved together.
_CHARS_AT_ONCE = 1 << 21


@lru_cache(maxsize=1 << 14)
def _columns(tag: str, attributes: str) -> tuple[int, ...]:
    """The features that an element's own tag and attributes set. A word of six letters counts as the start of a longer one, too."""
    found = {_TAG_COLUMN[tag]} if tag in _TAG_COLUMN else set()
    for word in (w.lower() for value in _NAMED.findall(attributes) for w in _WORD.findall(value)):
        starts = (word, word.removesuffix("s"), *(word[:n] for n in range(len(word) - 1, 5, -1)))
        found.update(_NAME_COLUMN[w] for w in starts[:1] + tuple(w for w in starts[1:] if w in _NAME_COLUMN)[:1] if w in _NAME_COLUMN)
    if _NOT_SHOWN.search(attributes):
        found.add(_HIDDEN)
    return tuple(found)


@dataclass
class Forest:
    """Trees of many pages: parents come before their children, and roots have parent -1."""

    parents: np.ndarray
    features: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, pages: list[Page]) -> Forest:
        starts = np.cumsum([0, *(len(p.tags) for p in pages)])
        parents, depths, own, linked = [], [], [0] * int(starts[-1]), [0] * int(starts[-1])
        features = np.zeros((int(starts[-1]), len(FEATURES)))
        features[:, 0] = 1
        for page, start in zip(pages, starts.tolist()):
            for i, (tag, attributes, parent) in enumerate(zip(page.tags, page.attributes, page.parents), start):
                features[i, list(_columns(tag, attributes))] = 1
                parents.append(parent + start if parent >= 0 else -1)
                depths.append(depths[parent + start] + 1 if parent >= 0 else 0)
            for element, _, link, text in page.texts:
                chars = len(text.strip())
                own[start + element] += chars
                linked[start + element] += chars * link
        lengths = own.copy()
        for i in range(len(parents) - 1, -1, -1):
            if parents[i] >= 0:
                lengths[parents[i]] += lengths[i]
                linked[parents[i]] += linked[i]
        length, share = np.array(own), np.array(linked) / np.maximum(lengths, 1)
        whole = np.repeat(np.array(lengths)[starts[:-1]], np.diff(starts))
        features[:, _HIDDEN + 1 : -_HIDDEN] = np.stack([np.array(parents) < 0, 2 * length > whole, *(length >= n for n in _LENGTHS), *(share > x for x in _LINKS)], axis=1)
        depth = np.array(depths, dtype=np.int64)
        levels = np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]) if len(depth) else []
        parents = np.array(parents, dtype=np.int64)
        for level in levels[1:]:
            above = features[parents[level]]
            features[level, -_HIDDEN:] = np.maximum(above[:, 1 : _HIDDEN + 1], above[:, -_HIDDEN:])
        return cls(parents, features, levels)


@dataclass
class PageModel:
    """Log weight of each feature for main text, and of (parent, child) answers for each kind of parent and child."""

    weights: np.ndarray
    changes: np.ndarray

    def beliefs(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Each element's probability of being main text, and that of the (parent, child) answers for each element with a parent."""
        own = np.stack([np.zeros(len(forest.parents)), forest.features @ self.weights], axis=1)
        pair = self.changes[_kinds(forest)]
        up, down = np.zeros_like(own), np.zeros_like(own)
        for level in reversed(forest.levels[1:]):
            up[level] = np.logaddexp.reduce(pair[level] + own[level][:, None, :], axis=2)
            np.add.at(own, forest.parents[level], up[level])
        edges = np.zeros_like(pair)
        for level in forest.levels[1:]:
            above = forest.parents[level]
            rest = (own[above] + down[above] - up[level])[:, :, None] + pair[level]
            down[level] = np.logaddexp.reduce(rest, axis=1)
            edges[level] = rest + own[level][:, None, :]
        edges = np.exp(edges - np.logaddexp.reduce(edges, axis=(1, 2), keepdims=True)) * (forest.parents >= 0)[:, None, None]
        both = own + down
        return 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500))), edges


def _kinds(forest: Forest) -> np.ndarray:
    """Whether an element and its parent have a telling tag or name: text in a nameless wrapper follows its parent less than text in a comment."""
    telling = forest.features[:, 1 : _HIDDEN + 1].any(axis=1).astype(np.int64)
    return telling + 2 * telling[forest.parents]


def learn(pages: list[str], steps: int = 400, rate: float = 0.1, decay: float = 0.001) -> PageModel:
    """Fits the weights by gradient ascent on the likelihood of the labels of whole pages.

    Elements of ``pages`` are labelled with ``data-main="yes"`` or ``"no"``, which holds for all within
    them that have no label of their own; elsewhere nothing is main text.
    """
    read = [read_page(p) for p in pages]
    truth: list[int] = []
    for page in read:
        start = len(truth)
        for attributes, parent in zip(page.attributes, page.parents):
            label = re.search(r'data-main="(yes|no)"', attributes)
            truth.append(label[1] == "yes" if label else truth[start + parent] if parent >= 0 else 0)
    forest, y = Forest.of(read), np.array(truth, dtype=np.int64)
    child, kind = np.flatnonzero(forest.parents >= 0), _kinds(forest)
    seen = np.zeros((4, 2, 2))
    np.add.at(seen, (kind[child], y[forest.parents[child]], y[child]), 1)
    model = PageModel(np.zeros(len(FEATURES)), np.zeros_like(seen))
    moments = [np.zeros(model.weights.size + model.changes.size) for _ in range(2)]
    for step in range(1, steps + 1):
        likely, edges = model.beliefs(forest)
        expected = np.stack([edges[kind == k].sum(axis=0) for k in range(len(seen))])
        values = np.concatenate((model.weights, model.changes.ravel()))
        slope = np.concatenate((forest.features.T @ (y - likely), (seen - expected).ravel())) - decay * len(pages) * values
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
        values += rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-9)
        model = PageModel(values[: len(FEATURES)], values[len(FEATURES) :].reshape(seen.shape))
    return model


def labelled_pages(copies: int = 6, seed: int = 5) -> list[list[str]]:
    """The labelled layouts that come with the library, each filled with words of random number several times."""
    random = np.random.default_rng(seed)
    layouts = re.split(r"\n={3,}\n", pkgutil.get_data(__package__, "labelled_pages.html").decode())
    words = lambda n: " ".join("x" * k for k in random.integers(1, 11, max(1, round(int(n[1]) * random.lognormal(0, 0.6)))))
    return [[re.sub(r"\{(\d+)\}", words, layout) for _ in range(copies)] for layout in layouts]


def _texts(sources: list[str], model: PageModel) -> list[str]:
    pages = [read_page(s) for s in sources]
    likely, _ = model.beliefs(Forest.of(pages))
    texts, start = [], 0
    for page in pages:
        blocks: dict[int, list[str]] = {}
        for element, block, _, text in page.texts:
            if likely[start + element] > 0.5:
                blocks.setdefault(block, []).append(text)
        start += len(page.tags)
        texts.append("\n\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks.values()))))
    return texts


def with_main_text(pages: DataFrame, model: PageModel, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of the column ``html`` in a column ``text``, which replaces one of that name.

    Blocks of text are joined by an empty line, in page order; white space within a block becomes one
    space, and character references are decoded. Null and empty pages, and those without main text, give
    an empty text. Text without any markup is main text. Repeated rows give repeated results.
    """
    kept = [c for c in pages.columns if c.lower() not in (html.lower(), text.lower())]
    rows = pages.select(F.struct(*kept).alias("row") if kept else F.struct(F.lit(0)).alias("row"), F.coalesce(F.col(html), F.lit("")).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, some, size = [], [], 0
            for source in batch.column(1):
                some.append(source.as_py())
                size += len(some[-1])
                if size > _CHARS_AT_ONCE:
                    texts += _texts(some, model)
                    some, size = [], 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts + _texts(some, model), pa.string())], names=["row", "text"])

    found = rows.mapInArrow(run, StructType([rows.schema["row"], StructField("text", StringType())]))
    return found.select(*(F.col("row")[c].alias(c) for c in kept), F.col("text").alias(text))

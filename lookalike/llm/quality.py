"""Quality classifier: a generalised additive model with pairwise interactions.

Shallow trees are boosted in turn, one feature at a time and then one pair at a time, on binned
features. Their sum is one lookup table per feature and per pair, so scoring adds up bin values and
shows what each feature contributes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_words", "mean_word_length", "distinct_words", "top_word", "repeated_neighbours", "upper_case", "digits",
    "symbols", "symbol_words", "pipes", "exclamations", "sentence_ends", "words_per_line", "repeated_lines", "longest_word",
)
#: Labelled rows used for fitting, at most; more rows hardly change tables of a few dozen bins.
FIT_ROWS = 200_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE = 120, 40, 0.15


def text_features(text: str) -> list[float]:
    """Measures of the whole text, in the order of ``FEATURES``; all 0 for a text without words."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    lines = [x for x in text.split("\n") if x.strip()]
    counts, chars = Counter(words), len(text)
    symbols = sum(map(text.count, "#$%&*|@~^=<>_{}[]\\"))
    return [
        np.log1p(n), sum(map(len, words)) / n, len(counts) / n, max(counts.values()) / n,
        sum(map(str.__eq__, words, words[1:])) / n, sum(map(str.isupper, words)) / n, sum(map(text.count, "0123456789")) / chars,
        symbols / chars, sum(not w[-1].isalnum() and w[-1] not in ".,;:!?)\"'" for w in words) / n, text.count("|") / n, text.count("!") / n,
        sum(map(text.count, ".?")) / n, n / len(lines), 1 - len(set(lines)) / len(lines), max(map(len, counts)),
    ]


def with_features(docs: DataFrame) -> DataFrame:
    """``(doc_id, features)`` for every row of ``docs(doc_id, text)``; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, features array<double>")


@dataclass
class AdditiveModel:
    """Log-odds as a sum of table entries."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)], axis=1)

    def coarse(self, bins: np.ndarray) -> np.ndarray:
        return bins * PAIR_BINS // np.array([len(e) + 1 for e in self.edges])

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        bins = self.bins(x)
        coarse = self.coarse(bins)
        total = self.base + sum(t[bins[:, j]] for j, t in enumerate(self.tables))
        total = total + sum(t[coarse[:, a], coarse[:, b]] for (a, b), t in zip(self.pairs, self.pair_tables))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + 1)


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values per bin of a tree that splits the bins of one feature ``depth`` times at most."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    if depth and len(g) > 1:
        gains = _gain(g[:-1], w[:-1]) + _gain(g[-1] - g[:-1], w[-1] - w[:-1])
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(g[-1], w[-1]) + 1e-9:
            return np.concatenate([_shallow_tree(gradient[s], weight[s], depth - 1) for s in (slice(cut), slice(cut, None))])
    return np.full(len(g), g[-1] / (w[-1] + 1))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best split of two features into four quadrants: its gain and the values per cell."""
    best, values = -1.0, np.zeros_like(gradient)
    for a in range(1, PAIR_BINS):
        for b in range(1, PAIR_BINS):
            parts = [(s, t) for s in (slice(a), slice(a, None)) for t in (slice(b), slice(b, None))]
            sums = [(gradient[p].sum(), weight[p].sum()) for p in parts]
            gain = sum(_gain(*s) for s in sums)
            if gain > best:
                best, values = gain, np.zeros_like(gradient)
                for p, (g, w) in zip(parts, sums):
                    values[p] = g / (w + 1)
    return best, values


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fits the tables: first every feature in turn, then the pairs that explain most of what is left."""
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    edges = [np.unique(np.quantile(x[:, j], np.arange(1, BINS) / BINS)) if len(x) else np.zeros(0) for j in range(len(FEATURES))]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], [], [])
    if not len(x):
        return model
    bins = model.bins(x)
    coarse, total = model.coarse(bins), np.full(len(y), model.base)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for j, table in enumerate(model.tables):
            gradient, weight = (np.bincount(bins[:, j], r, len(table)) for r in residuals())
            step = RATE * _shallow_tree(gradient, weight)
            table += step
            total += step[bins[:, j]]

    def grid(a: int, b: int) -> list[np.ndarray]:
        cell = coarse[:, a] * PAIR_BINS + coarse[:, b]
        return [np.bincount(cell, r, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for r in residuals()]

    ranked = sorted(combinations(range(len(FEATURES)), 2), key=lambda p: -_quadrants(*grid(*p))[0])
    model.pairs = ranked[:PAIRS]
    model.pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs]
    for _ in range(PAIR_ROUNDS):
        for (a, b), table in zip(model.pairs, model.pair_tables):
            step = RATE * _quadrants(*grid(a, b))[1]
            table += step
            total += step[coarse[:, a], coarse[:, b]]
    return model


def learn(features: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> AdditiveModel:
    """Fits a model to ``labels(doc_id, quality)``; of more than ``fit_rows`` labelled rows it draws about as many.

    Null labels are left out. Without any labels every text scores 0.5.
    """
    known = features.join(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id")
    known = known.withColumn("draw", F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(1 << 30)))
    share = min(1.0, fit_rows / max(labels.count(), 1))
    rows = known.where(F.col("draw") < int(share * (1 << 30))).orderBy("draw", "doc_id").select("features", "quality").toPandas()
    x = np.stack(rows["features"]) if len(rows) else np.zeros((0, len(FEATURES)))
    return fit(x, rows["quality"].to_numpy(dtype=float))


def score(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """``(doc_id, score)``: the probability that a document is good."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], names=["doc_id", "score"])

    return features.mapInArrow(run, "doc_id long, score double")

"""Exact top-k search by inner product with two cover trees, one over queries and one over data.

Both trees are walked together. For a pair of nodes with centres q and d and covering radii Q and D
(the largest distance of a member from its centre) no member pair scores above

    q.d + Q * |d| + D * |q| + Q * D

so the pair is skipped once every query below the query node has k scores above that bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAF = 32
BLOCK_ROWS = 8192
#: Integers up to this are exact as doubles, so matrix products on doubles are exact too.
EXACT = 2**53


class CoverTree:
    """Nodes as flat arrays. Children of a node lie within its covering radius, which halves with each level."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.order = np.arange(len(points))
        self.nodes: list[tuple[int, float, int, int, list[int]]] = []  # centre, radius, first and end in order, children
        self._add(0, len(points))
        self.norms = np.sqrt((points.astype(float) ** 2).sum(axis=1))

    def _add(self, start: int, end: int) -> int:
        members = self.order[start:end]
        centre = int(members[0])
        away = np.sqrt(((self.points[members].astype(float) - self.points[centre]) ** 2).sum(axis=1))
        radius, number = float(away.max()), len(self.nodes)
        self.nodes.append((centre, radius, start, end, []))
        if end - start > LEAF and radius > 0:
            groups, rest = [], members
            while len(rest):  # every centre is farther than half the radius from those before it
                away = np.sqrt(((self.points[rest].astype(float) - self.points[rest[0]]) ** 2).sum(axis=1))
                near = away <= radius / 2
                groups.append(rest[near])
                rest = rest[~near]
            if len(groups) > len(members) // 2:  # points about equally far apart: no structure to use
                return number
            self.order[start:end] = np.concatenate(groups)
            for group in groups:
                self.nodes[number][4].append(self._add(start, start + len(group)))
                start += len(group)
        return number


class TopK:
    """The best k of each query so far: higher scores first, then smaller ids."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), np.iinfo(np.int64).min)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.concatenate((self.scores[rows], scores), axis=1)
        ids = np.concatenate((self.ids[rows], ids), axis=1)
        best = np.lexsort((ids, ~scores), axis=1)[:, : self.scores.shape[1]]  # ~ turns the order around without overflow
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


def dual_search(queries: CoverTree, query_ids: np.ndarray, data: CoverTree, data_ids: np.ndarray, best: TopK) -> None:
    """Offers each query the data points that can still be among its best; never a point of its own id."""
    exact = queries.norms.max() * data.norms.max() < EXACT
    points = (queries.points, data.points) if not exact else (queries.points.astype(float), data.points.astype(float))
    stack = [(0, 0)]
    while stack:
        i, j = stack.pop()
        q, q_radius, q_start, q_end, q_children = queries.nodes[i]
        d, d_radius, d_start, d_end, d_children = data.nodes[j]
        rows = queries.order[q_start:q_end]
        bound = float(points[0][q] @ points[1][d]) + q_radius * data.norms[d] + d_radius * queries.norms[q] + q_radius * d_radius
        if bound * (1 + np.sign(bound) * 1e-9) + 1e-6 < best.scores[rows, -1].min():
            continue
        if q_children and (q_radius >= d_radius or not d_children):
            stack += [(c, j) for c in q_children]
        elif d_children:
            scores = [float(points[0][q] @ points[1][data.nodes[c][0]]) for c in d_children]
            stack += [(i, d_children[c]) for c in np.argsort(scores)]  # the most promising is popped first
        else:
            members = data.order[d_start:d_end]
            scores = (points[0][rows] @ points[1][members].T).astype(np.int64)
            ids = np.broadcast_to(data_ids[members], scores.shape)
            own = query_ids[rows][:, None] == ids
            best.offer(rows, np.where(own, np.iinfo(np.int64).min, scores), np.where(own, np.iinfo(np.int64).max, ids))


def _blocks(vectors: DataFrame, name: str) -> DataFrame:
    """One row for each block of about ``BLOCK_ROWS`` vectors: ``name_ids`` and ``name_vectors``, flattened."""
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    pairs = F.sort_array(F.collect_list(F.struct("vec_id", "vector")))
    grouped = vectors.groupBy(block.alias("block")).agg(pairs.alias("rows"))
    return grouped.select(F.col("rows.vec_id").alias(f"{name}_ids"), F.flatten("rows.vector").alias(f"{name}_vectors"))


def _tree(ids: np.ndarray, vectors: np.ndarray, keep: int | None) -> tuple[np.ndarray, CoverTree]:
    """A tree over a block; of equal data vectors only the ``keep`` smallest ids can be among the best, so only they enter."""
    points = np.asarray(vectors, dtype=np.int64).reshape(len(ids), -1)
    if keep is not None:
        _, group = np.unique(points, axis=0, return_inverse=True)
        order = np.lexsort((ids, group))
        group = group[order]
        number = np.arange(len(order)) - np.searchsorted(group, group)
        order = order[number < keep]
        ids, points = ids[order], points[order]
    return ids, CoverTree(points)


def top_k(data: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` rows of ``data`` with the highest inner product.

    Both tables hold ``vec_id`` and ``vector``, an array of integers; a query's own vec_id is no
    candidate for it. Ties go to the smaller vec_id. Vectors that are null, empty or hold nulls take
    no part, nor do rows without vec_id; all others must have the same length. Scores must fit into a
    long. Repeated rows of data count once. With no data or no queries the result is empty.

    Queries and data are dealt to blocks, and each query block meets each data block: the number of
    such pairs is the only part that grows with both. A task keeps its queries' best scores from one
    data block to the next, so later blocks are mostly skipped.
    """
    usable = "vec_id IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)"
    data, queries = (df.where(usable).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).dropDuplicates(["vec_id"]) for df in (data, queries))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, tree, best = None, None, None

        def found() -> pd.DataFrame:
            rows, places = np.nonzero(best.ids != np.iinfo(np.int64).max)
            return pd.DataFrame({"query_id": at[rows], "vec_id": best.ids[rows, places], "score": best.scores[rows, places]})

        for batch in batches:
            for row in batch.itertuples(index=False):
                if at is None or not np.array_equal(at, row.query_ids):
                    if at is not None:
                        yield found()
                    at, tree = _tree(np.asarray(row.query_ids), row.query_vectors, None)
                    best = TopK(len(at), k)
                ids, points = _tree(np.asarray(row.data_ids), row.data_vectors, k + 1)
                dual_search(tree, at, points, ids, best)
        if at is not None:
            yield found()

    pairs = _blocks(queries, "query").crossJoin(_blocks(data, "data"))
    partial = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    ranked = partial.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("low"), "vec_id"))), 1, k).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.low")).alias("score")
    )

"""A small feed-forward network, trained in mini-batches inside Spark tasks.

Each task trains its own copy of the weights on its rows; after every epoch the copies are averaged,
weighted by their rows. What reaches the driver are weights, as many as the network has.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lookalike.sources.sinks import stored

#: Rows that one task trains on: enough for an epoch to get somewhere, few enough to hold in memory.
TASK_ROWS = 200_000


@dataclass(frozen=True)
class Network:
    """Layers with rectified outputs and one logistic output, over standardized features."""

    features: tuple[str, ...]
    sizes: tuple[int, ...]
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def layers(self, flat: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Matrix and offsets of each layer, as views of ``flat``."""
        found, at = [], 0
        for n, m in zip(self.sizes, self.sizes[1:]):
            found.append((flat[at : at + n * m].reshape(n, m), flat[at + n * m : at + n * m + m]))
            at += n * m + m
        return found

    def outputs(self, x: np.ndarray) -> list[np.ndarray]:
        """What each layer gives for standardized rows, the input first and probabilities last."""
        values, layers = [x], self.layers(self.weights)
        for i, (matrix, offset) in enumerate(layers, 1):
            z = values[-1] @ matrix + offset
            values.append(np.maximum(z, 0) if i < len(layers) else 1 / (1 + np.exp(-np.clip(z, -500, 500))))
        return values

    def slope(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Gradient of the mean log loss."""
        values, layers, flat = self.outputs(x), self.layers(self.weights), np.empty_like(self.weights)
        error = (values[-1] - y[:, None]) / len(y)
        for i, (matrix, offset) in reversed(list(enumerate(self.layers(flat)))):
            matrix[:], offset[:] = values[i].T @ error, error.sum(axis=0)
            error = (error @ layers[i][0].T) * (values[i] > 0)
        return flat


def new_network(rows: DataFrame, features: Sequence[str], hidden: Sequence[int] = (32, 16), seed: int = 123) -> Network:
    """Scaling from ``rows``, and random weights of a size that suits each layer."""
    found = rows.agg(*(f(c) for f in (F.avg, F.stddev_pop) for c in features)).first()
    mean, scale = np.array([0.0 if v is None else v for v in found]).reshape(2, -1)
    sizes, random = (len(features), *hidden, 1), np.random.default_rng(seed)
    parts = [x for n, m in zip(sizes, sizes[1:]) for x in (random.uniform(-1, 1, n * m) * np.sqrt(6 / (n + m)), np.zeros(m))]
    return Network(tuple(features), sizes, mean, np.where(scale > 0, scale, 1.0), np.concatenate(parts))


def train(rows: DataFrame, network: Network, label: str, epochs: int = 10, batch: int = 32, rate: float = 0.001, task_rows: int = TASK_ROWS, seed: int = 123) -> Network:
    """``network`` after so many passes over ``rows``, whose features and label must not be null.

    Rows are dealt to tasks by hash, repeated ones too, and taken in seeded order, so a rerun over the
    same files gives the same weights.
    """
    data = rows.select(*(F.col(c).cast("double") for c in network.features), F.col(label).cast("double").alias("label"))
    tasks = 1 + data.count() // task_rows
    task = F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(tasks))
    dealt = stored(data.withColumn("task", task), "network_rows")
    state = np.stack([network.weights, np.zeros_like(network.weights), np.zeros_like(network.weights)])
    steps = 0

    def copy_after(epoch: int, state: np.ndarray, steps: float):
        """The weights of a task after an epoch from the common ones, with Adam's two moments and its steps."""

        def learn(table):
            x = np.stack([table[c].to_numpy() for c in network.features], axis=1)
            y = table["label"].to_numpy()
            order = np.lexsort((*x.T, y))
            order = order[np.random.default_rng([seed, epoch]).permutation(len(y))]
            x, y = (x[order] - network.mean) / network.scale, y[order]
            (weights, first, second), step = state, steps
            for at in range(0, len(y), batch):
                step += 1
                slope = replace(network, weights=weights).slope(x[at : at + batch], y[at : at + batch])
                first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
                weights = weights - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-7)
            values = np.concatenate((weights, first, second, [step]))
            return pa.table({"i": np.arange(len(values)), "value": values * len(y), "rows": np.full(len(values), float(len(y)))})

        return learn

    for epoch in range(epochs):
        copies = dealt.groupBy("task").applyInArrow(copy_after(epoch, state, steps), "i long, value double, rows double")
        means = copies.groupBy("i").agg((F.sum("value") / F.sum("rows")).alias("value")).orderBy("i").collect()
        if means:
            *values, steps = (r["value"] for r in means)
            state = np.array(values).reshape(3, -1)
    return replace(network, weights=state[0])


def score(rows: DataFrame, network: Network) -> DataFrame:
    """``rows`` with ``probability``, that of label 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            x = np.stack([part.column(c).to_numpy(zero_copy_only=False).astype(float) for c in network.features], axis=1)
            yield part.append_column("probability", pa.array(network.outputs((x - network.mean) / network.scale)[-1][:, 0]))

    return rows.mapInArrow(run, StructType([*rows.schema, StructField("probability", DoubleType())]))


def save(spark: SparkSession, network: Network, path: str) -> None:
    row = (list(network.features), list(network.sizes), network.mean.tolist(), network.scale.tolist(), network.weights.tolist())
    schema = "features array<string>, sizes array<int>, mean array<double>, scale array<double>, weights array<double>"
    spark.createDataFrame([row], schema).coalesce(1).write.parquet(path)


def load(spark: SparkSession, path: str) -> Network:
    row = spark.read.parquet(path).first()
    return Network(tuple(row["features"]), tuple(row["sizes"]), *(np.array(row[c]) for c in ("mean", "scale", "weights")))

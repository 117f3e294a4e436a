"""Training of Spark's feed-forward classifier on many rows.

Every training step needs the loss over all rows and its gradient. Tasks keep their rows as matrices, so that both are a few matrix
products, and the tasks' results are added up before one of them reaches the driver: what it gets depends on the size of the network only.
The steps are those of L-BFGS (Liu and Nocedal, Mathematical Programming 1989).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK = 512  # rows that are multiplied at a time
_PART = 4096  # rows that are worth a task of their own


def fit_network(rows: DataFrame, layers: list[int], seed: int, max_iter: int = 500, tol: float = 1e-9) -> PipelineModel:
    """A classifier of the vectors ``x`` of ``rows`` by their ``label``; ``layers`` are the sizes of all layers, from input to output.

    Training ends after ``max_iter`` steps, or once 20 steps lower the loss by less than ``tol`` times the first loss.
    """
    sc = rows.sparkSession.sparkContext
    rng = np.random.default_rng(seed)
    weights = np.concatenate([rng.uniform(-2.4, 2.4, (n + 1) * m) / np.sqrt(n) for n, m in zip(layers, layers[1:])])
    packed = (rows.select(vector_to_array("x", "float32").alias("x"), F.col("label").cast("double").alias("label"))
              .mapInArrow(_packed, "x binary, label binary").rdd.coalesce(rows.count() // _PART + 1))
    parts = (packed.map(lambda r: (np.frombuffer(r.x, np.float32).reshape(-1, layers[0]), np.frombuffer(r.label).astype(int)))
             .persist(StorageLevel.MEMORY_AND_DISK))

    def total(weights: np.ndarray) -> np.ndarray:
        shared = sc.broadcast(weights)

        def summed(blocks: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, np.ndarray]]:
            yield 0, sum((_loss_and_gradient(shared.value, layers, x, label) for x, label in blocks), np.zeros(len(weights) + 2))

        sums = parts.mapPartitions(summed)
        sums = (sums.reduceByKey(np.add, 1) if parts.getNumPartitions() > 1 else sums).values().collect()
        shared.destroy()
        return sum(sums, np.zeros(len(weights) + 2))

    def mean(weights: np.ndarray) -> tuple[float, np.ndarray]:
        n, loss, *_ = sums = total(weights)
        return loss / max(n, 1), sums[2:] / max(n, 1)

    try:
        weights = minimum(mean, weights, max_iter, tol)
    finally:
        parts.unpersist()
    # Without steps of its own, Spark's classifier checks the rows and takes the weights as they are.
    return Pipeline(stages=[MultilayerPerceptronClassifier(featuresCol="x", labelCol="label", layers=layers, maxIter=0, seed=seed, solver="l-bfgs",
                                                           initialWeights=Vectors.dense(weights))]).fit(rows)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK):
            block = batch.slice(start, _BLOCK)
            yield pa.RecordBatch.from_pydict({name: pa.array([values.to_numpy(zero_copy_only=False).tobytes()], pa.binary())
                                              for name, values in [("x", block["x"].flatten()), ("label", block["label"])]})


def _loss_and_gradient(weights: np.ndarray, layers: list[int], x: np.ndarray, label: np.ndarray) -> np.ndarray:
    """The number of rows, their summed cross-entropy, and its gradient by ``weights``, which hold each layer's matrix and then its offsets."""
    steps, start, weights = [], 0, weights.astype(x.dtype)
    for n, m in zip(layers, layers[1:]):
        steps.append((weights[start:start + n * m].reshape(n, m), weights[start + n * m:start + (n + 1) * m]))
        start += (n + 1) * m
    values = [x]
    for matrix, offsets in steps[:-1]:
        values.append(0.5 + 0.5 * np.tanh(0.5 * (values[-1] @ matrix + offsets)))  # the sigmoid, without overflow
    out = values[-1] @ steps[-1][0] + steps[-1][1]
    out -= out.max(axis=1, keepdims=True)
    logs = out - np.log(np.exp(out).sum(axis=1, keepdims=True))
    own = np.arange(len(label)), label
    loss, error, parts = -logs[own].sum(dtype=float), np.exp(logs), []
    error[own] -= 1
    for (matrix, _), value in zip(reversed(steps), reversed(values)):
        parts += [error.sum(axis=0), (value.T @ error).ravel()]
        if value is not x:
            error = (error @ matrix.T) * value * (1 - value)
    return np.concatenate([[len(label), loss], *reversed(parts)])


def minimum(function: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, max_iter: int, tol: float, memory: int = 10) -> np.ndarray:
    """Where L-BFGS ends from ``x`` on; ``function`` gives a value and its gradient."""
    value, slope = function(x)
    values, pairs = [value], []
    for _ in range(max_iter):
        way, shares = -slope, []
        for step, change in reversed(pairs):
            shares.append(step @ way / (step @ change))
            way = way - shares[-1] * change
        way = way * (pairs[-1][0] @ pairs[-1][1] / (pairs[-1][1] @ pairs[-1][1]) if pairs else 1 / max(np.linalg.norm(slope), 1e-300))
        for (step, change), share in zip(pairs, reversed(shares)):
            way = way + (share - change @ way / (step @ change)) * step
        # The length is halved or doubled until the value falls enough and the slope has flattened (the weak Wolfe conditions).
        low, high, length, down = 0.0, np.inf, 1.0, slope @ way
        for _ in range(30):
            new_value, new_slope = function(x + length * way)
            if not new_value <= value + 1e-4 * length * down:
                high = length
            elif new_slope @ way < 0.9 * down:
                low = length
            else:
                break
            length = (low + high) / 2 if high < np.inf else 2 * low
        else:
            return x
        pairs = [*pairs, (length * way, new_slope - slope)][-memory:]
        x, value, slope = x + length * way, new_value, new_slope
        values.append(value)
        if max(values[-21:]) - value <= tol * values[0] and len(values) > 20 or np.linalg.norm(slope) <= 1e-8:
            break
    return x

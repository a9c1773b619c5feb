"""Small dense networks, one per held-out fold, fitted together over rows that stay spread over the cluster.

Every pass over the rows serves all networks: each task adds up the losses and gradients of its rows, and only these sums
come back, whatever the number of rows. The same pass gives each network's loss on its held-out fold, so stopping early
costs no further job. Hidden layers are sigmoid, the last one gives the logarithms of the class probabilities.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from scoutkit.functions.numeric import col
from scoutkit.session import ship_package

#: Rows of one partition: small tables aren't split below the first number, large ones not above the second.
PARTITION_ROWS = (2_000, 1_000_000)
#: Rows whose layers are held at a time, which bounds a task's memory.
ROWS_AT_ONCE = 20_000
#: Steps that a search remembers to estimate curvature.
REMEMBERED = 10


def layer_weights(weights: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """One matrix per layer, its last row the constants."""
    ends = np.cumsum([(n + 1) * m for n, m in zip(sizes, sizes[1:])])
    return [part.reshape(n + 1, m) for part, n, m in zip(np.split(weights, ends[:-1]), sizes, sizes[1:])]


def layer_outputs(x: np.ndarray, layers: list[np.ndarray]) -> list[np.ndarray]:
    """The rows as they enter each layer, and at last their log probabilities."""
    found = [x]
    for layer in layers[:-1]:
        found.append(0.5 + 0.5 * np.tanh(0.5 * (found[-1] @ layer[:-1] + layer[-1])))
    last = found[-1] @ layers[-1][:-1] + layers[-1][-1]
    return [*found, last - np.logaddexp.reduce(last, axis=1, keepdims=True)]


def loss_and_gradient(x: np.ndarray, label: np.ndarray, weights: np.ndarray, sizes: list[int]) -> tuple[float, np.ndarray]:
    """The log loss summed over the rows, and its gradient."""
    layers = layer_weights(weights, sizes)
    *inputs, log_p = layer_outputs(x, layers)
    each = np.arange(len(x))
    off = np.exp(log_p)
    off[each, label] -= 1
    gradient = []
    for layer, given in zip(layers[::-1], inputs[::-1]):
        gradient.append(np.vstack([given.T @ off, off.sum(0)]).ravel())
        off = (off @ layer[:-1].T) * given * (1 - given)
    return -log_p[each, label].sum(), np.concatenate(gradient[::-1])


class Descent:
    """Limited-memory BFGS for one network: ``ask`` is the next point to evaluate, :meth:`take` gets what was found there."""

    def __init__(self, start: np.ndarray):
        self.ask, self.at, self.loss, self.gradient = start, start, np.inf, None
        self.steps, self.ended = [], False

    def take(self, loss: float, gradient: np.ndarray) -> bool:
        """Whether the point is a step forward; if not, half the step is tried next."""
        if self.gradient is not None:
            if not loss <= self.loss + 1e-4 * self.length * (self.way @ self.gradient):
                self.length /= 2
                self.ended = self.length < 1e-9
                self.ask = self.at + self.length * self.way
                return False
            moved, turned = self.ask - self.at, gradient - self.gradient
            if moved @ turned > 1e-10 * (turned @ turned):
                self.steps = [*self.steps, (moved, turned)][-REMEMBERED:]
        self.ended = self.loss - loss <= 1e-9 or not gradient.any()
        self.at, self.loss, self.gradient = self.ask, loss, gradient
        self.way = -self._by_curvature(gradient)
        self.length = 1.0 if self.steps else 1 / max(np.linalg.norm(gradient), 1e-12)
        self.ask = self.at + self.length * self.way
        return True

    def _by_curvature(self, gradient: np.ndarray) -> np.ndarray:
        way, shares = gradient.copy(), []
        for moved, turned in self.steps[::-1]:
            shares.append((moved @ way) / (moved @ turned))
            way -= shares[-1] * turned
        if self.steps:
            moved, turned = self.steps[-1]
            way *= (moved @ turned) / (turned @ turned)
        for (moved, turned), share in zip(self.steps, shares[::-1]):
            way += (share - (turned @ way) / (moved @ turned)) * moved
        return way


def first_weights(sizes: list[int], seed: int) -> np.ndarray:
    """Small enough that no sigmoid starts out flat and all classes start about equal."""
    draw = np.random.default_rng(seed)
    layers = []
    for n, m in zip(sizes, sizes[1:]):
        reach = (4 if len(layers) < 2 * len(sizes) - 4 else 1) * np.sqrt(6 / (n + m))
        layers += [draw.uniform(-reach, reach, n * m), np.zeros(m)]
    return np.concatenate(layers)


def fit_fold_networks(rows: DataFrame, features: list[str], label: str, fold: str, keys: list[str], sizes: list[int], seed: int = 0,
                      max_rounds: int = 20, iters_per_round: int = 5, patience: int = 3) -> np.ndarray:
    """The weights of one network per fold (folds x weights), each trained on all other folds.

    After every round of ``iters_per_round`` steps a network is judged by its log loss on its own fold. It stops after
    ``patience`` rounds without a better one, and its best weights are kept. ``label`` counts from 0; no value may be NULL.
    """
    spark = rows.sparkSession
    ship_package(spark)
    per_fold = {r[0]: r[1] for r in rows.groupBy(fold).count().collect()}
    count, (fewest, most) = sum(per_fold.values()), PARTITION_ROWS
    folds = sorted(f for f in per_fold if per_fold[f] < count)  # a single fold leaves nothing to learn from
    parts = max(1, min(spark.sparkContext.defaultParallelism, count // fewest), -(-count // most))
    table = rows.select(*keys, col(fold).cast("int").alias("_fold"), col(label).cast("int").alias("_label"),
                        *[col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)])

    def blocks(found):
        block = []
        for row in found:
            block.append(row[len(keys):])
            if len(block) == ROWS_AT_ONCE:
                yield np.array(block, np.float64)
                block = []
        if block:
            yield np.array(block, np.float64)

    spread = (table.repartition(parts, *[col(k) for k in keys]).sortWithinPartitions(*keys, "_label").rdd
              .mapPartitions(blocks).persist(StorageLevel.MEMORY_AND_DISK))

    def evaluate(asked: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        """Per network: held-out loss, training loss and gradient, each summed over its rows."""
        def add_up(found):
            sums = {f: np.zeros(2 + len(w)) for f, w in asked.items()}
            for block in found:
                of, y, x = block[:, 0], block[:, 1].astype(np.int64), block[:, 2:]
                for f, w in asked.items():
                    held, learn = of == f, of != f
                    sums[f][0] -= layer_outputs(x[held], layer_weights(w, sizes))[-1][np.arange(held.sum()), y[held]].sum()
                    loss, gradient = loss_and_gradient(x[learn], y[learn], w, sizes)
                    sums[f][1] += loss
                    sums[f][2:] += gradient
            yield sums
        return spread.mapPartitions(add_up).reduce(lambda a, b: {f: a[f] + b[f] for f in a})

    search = {f: Descent(first_weights(sizes, seed + f)) for f in folds}
    best, least, held_loss = {}, dict.fromkeys(folds, np.inf), {}
    steps, stale, running = dict.fromkeys(folds, -1), dict.fromkeys(folds, 0), folds
    while running:
        for f, sums in evaluate({f: search[f].ask for f in running}).items():
            forward = search[f].take(sums[1] / (count - per_fold[f]), sums[2:] / (count - per_fold[f]))
            if forward:
                held_loss[f], steps[f] = sums[0] / per_fold[f], steps[f] + 1
            if search[f].ended or forward and steps[f] and steps[f] % iters_per_round == 0:
                better = held_loss[f] < least[f]
                stale[f] = 0 if better else stale[f] + 1
                if better or f not in best:
                    best[f], least[f] = search[f].at, held_loss[f]
        running = [f for f in running if not search[f].ended and stale[f] < patience and steps[f] < max_rounds * iters_per_round]
    spread.unpersist()
    return np.stack([best[f] for f in folds]) if folds else np.empty((0, 0))


def mean_probability(x: np.ndarray, networks: np.ndarray, sizes: list[int], low: float, high: float) -> np.ndarray:
    """The mean over the networks of the last class's probability, each clipped to [low, high]."""
    return np.mean([np.clip(np.exp(layer_outputs(x, layer_weights(w, sizes))[-1][:, -1]), low, high) for w in networks], axis=0)

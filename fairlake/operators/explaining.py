"""Why a forest predicts what it does: exact Shapley values of the features, from the trees alone.

With only some features known, a tree's value is the mean over its leaves, weighted by the training rows that went each way
at splits on unknown features. A leaf lets a feature through or not, so its part in the Shapley values depends only on which
of the features on its path let the row through. These parts are worked out once for each leaf and looked up for each row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from fairlake.operators.forest_scoring import binned, score_rows
from fairlake.operators.training import load_model, saved_trees, standardized

#: Rows that are explained together, so that each leaf's parts are worked out once for many of them.
ROWS_AT_ONCE = 50_000
#: Leaves times rows that are looked up at once.
ENTRIES = 1 << 18


class Leaves:
    """Leaves whose paths use equally many features: each feature's range of bins, and the share of rows that it lets through."""

    def __init__(self, paths: list[tuple[float, dict[int, tuple[int, int, float]]]]):
        self.value = np.array([v for v, _ in paths])
        self.feature = np.array([list(p) for _, p in paths], int).reshape(len(paths), -1)
        low, end, self.share = np.moveaxis(np.array([list(p.values()) for _, p in paths], float).reshape(*self.feature.shape, 3), 2, 0)
        self.low, self.width = low.astype(int), (end - low).astype(int)

    def parts(self) -> np.ndarray:
        """The part of each leaf in each of its features' Shapley values, for every way of being let through.

        The mean over all orders is an integral over the share t of features that are known already: each other feature lets
        through t if it lets the row through, plus 1 - t times its share of rows. That is a polynomial in t, so a few points give it exactly.
        """
        leaves, d = self.feature.shape
        points, weights = np.polynomial.legendre.leggauss(d // 2 + 1)
        t, share = (points[:, None] + 1) / 2, self.share[:, None]
        stopped, passed = share * (1 - t), share * (1 - t) + t
        through = self.value[:, None, None] * (weights / 2)[:, None] * np.ones((leaves, 1, 1))
        for f in range(d):
            through = np.concatenate([through * stopped[:, :, f, None], through * passed[:, :, f, None]], axis=2)
        # without the feature's own factor, times what knowing it changes
        factor = (1 - share) / passed
        lets = sum(through[:, q, :, None] * factor[:, q, None] for q in range(len(points)))
        keeps = -(through / (1 - t)).sum(axis=1)
        return np.where(np.arange(1 << d)[:, None] >> np.arange(d) & 1, lets, keeps[:, :, None])

    def add_to(self, values: np.ndarray, bins: np.ndarray) -> None:
        """Add the leaves' parts to the Shapley values of rows; both hold a line for each feature."""
        leaves, d = self.feature.shape
        parts = np.moveaxis(self.parts(), 2, 0).reshape(d, -1).copy()
        low, width = (x.astype(bins.dtype)[:, :, None] for x in (self.low, self.width))
        using = [(k, f, np.flatnonzero(self.feature[:, k] == f)) for k in range(d) for f in np.unique(self.feature[:, k])]
        step = max(1, ENTRIES // leaves)
        for start in range(0, bins.shape[1], step):
            x, out = bins[:, start:start + step], values[:, start:start + step]
            way = np.zeros((leaves, x.shape[1]), np.min_scalar_type((1 << d) - 1))
            for k in reversed(range(d)):
                way <<= 1
                way |= x[self.feature[:, k]] - low[:, k] < width[:, k]  # bins below the range wrap around
            place = way + (np.arange(leaves) << d)[:, None]
            for k, f, own in using:
                out[f] += parts[k].take(place.take(own, axis=0), mode="clip").sum(axis=0)


def leaves_of(nodes: dict[int, tuple], edges: dict[int, np.ndarray]) -> tuple[float, list[Leaves]]:
    """A tree's value with no feature known, and its leaves.

    ``nodes`` holds (left, right, feature, threshold, weight, share of label 1) by id; ``left`` is -1 in leaves. ``edges`` are the ends of each
    feature's bins.
    """
    found: dict[int, list] = {}
    base, open_ = 0.0, [(0, {}, 1.0)]
    while open_:
        node, path, reach = open_.pop()
        left, right, feature, threshold, weight, share = nodes[node]
        if left < 0:
            base += reach * share
            found.setdefault(len(path), []).append((share, path))
            continue
        low, end, through = path.get(feature, (0, len(edges[feature]) + 1, 1.0))
        cut = int(np.searchsorted(edges[feature], threshold)) + 1
        for child, ends in ((left, (low, min(end, cut))), (right, (max(low, cut), end))):
            part = nodes[child][4] / weight
            open_.append((child, path | {feature: (*ends, through * part)}, reach * part))
    return base, [Leaves(paths) for d, paths in sorted(found.items()) if d]


def tree_nodes(spark: SparkSession, path: str) -> list[dict[int, tuple]]:
    """The nodes of each tree of a saved forest pipeline; a fitted model, so small whatever it was trained on."""
    trees: dict[int, dict[int, tuple]] = {}
    for tree, node, left, right, feature, threshold, zero, one in saved_trees(spark, path):
        trees.setdefault(tree, {})[node] = (left, right, feature, threshold, zero + one, one / (zero + one) if zero + one else None)
    return list(trees.values())


def explain(path: str, df: DataFrame, features: Sequence[str], keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """Prediction, probability and ``base`` of every row without a NULL feature, and under each feature's name how much it
    raised or lowered the probability. These and ``base`` add up to the probability."""
    spark = df.sparkSession
    model = load_model(path)
    forest = model.stages[-1].fitted
    edges = forest.edges
    trees = spark.sparkContext.broadcast([leaves_of(nodes, edges) for nodes in tree_nodes(spark, path)])
    scored = score_rows(standardized(model, df), "__x", forest, [*keep, "__x"])
    names = [*keep, "prediction", "probability"]

    def explained(held: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(held, ignore_index=True)
        x = np.stack(rows["__x"].to_numpy())
        bins, values = binned(x, edges).T.copy(), np.zeros(x.T.shape)
        for _, groups in trees.value:
            for leaves in groups:
                leaves.add_to(values, bins)
        out = rows[names].assign(base=math.fsum(b for b, _ in trees.value) / len(trees.value))
        return pd.concat([out, pd.DataFrame(values.T / len(trees.value), columns=list(features))], axis=1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if len(batch):
                held.append(batch)
            if sum(map(len, held)) >= ROWS_AT_ONCE:
                yield explained(held)
                held = []
        if held:
            yield explained(held)

    types = ", ".join(f"{c} {scored.schema[c].dataType.simpleString()}" for c in names)
    return scored.mapInPandas(run, f"{types}, base double, " + ", ".join(f"{c} double" for c in features))

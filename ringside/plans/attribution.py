"""Exact Shapley values of boosted trees: how much each feature moved a row's score.

The score explained is the weighted sum of the trees, from which the model
derives its probability.  A feature's Shapley value compares the row with a
background row, over all orders in which features can change from one to the
other, and is averaged over the background.

A leaf counts only in orders that have switched every feature for which the
row, but not the background row, fits the leaf's path, and none for which it is
the other way round.  The share of such orders depends on how many features there are of
both kinds alone.  So for each leaf the few ways in which a row can fit its path
are worked out once over the whole background, and each row only looks up its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.plans.matchups import TRAINING_FEATURES

BACKGROUND_ROWS = 1000
_LINE = re.compile(r"( *)(?:Tree \d+ \(weight (?P<weight>\S+)\):|(?P<branch>If|Else) \(feature (?P<feature>\d+) (?:<=|>) (?P<at>\S+)\)|Predict: (?P<value>\S+))")

# A leaf: its weighted value, and for each feature on its path the bounds it must lie between.
Leaf = tuple[float, dict[int, tuple[float, float]]]


def leaves(trees: str) -> list[Leaf]:
    """The leaves of a boosted model, from its printed trees."""
    found, path, weight = [], [], 1.0
    for match in filter(None, map(_LINE.fullmatch, trees.splitlines())):
        depth = len(match[1])
        path = [step for step in path if step[0] < depth]
        if match["weight"]:
            path, weight = [], float(match["weight"])
        elif match["branch"]:
            at = float(match["at"])
            path.append((depth, int(match["feature"]), *((-np.inf, at) if match["branch"] == "If" else (at, np.inf))))
        else:
            bounds: dict[int, tuple[float, float]] = {}
            for _, feature, low, high in path:
                least, most = bounds.get(feature, (-np.inf, np.inf))
                bounds[feature] = max(low, least), min(high, most)
            found.append((weight * float(match["value"]), bounds))
    return found


def _fits(rows: np.ndarray, leaf: Leaf) -> np.ndarray:
    """For each row a number whose bits say which features fit the leaf's path."""
    fits = np.zeros(len(rows), np.int64)
    for bit, (feature, (low, high)) in enumerate(leaf[1].items()):
        fits |= ((rows[:, feature] > low) & (rows[:, feature] <= high)).astype(np.int64) << bit
    return fits


def shares(leaf: Leaf, background: np.ndarray) -> np.ndarray:
    """What each feature on the leaf's path adds to the score, by how a row fits the path."""
    n = len(leaf[1])
    table = np.zeros((1 << n, n))
    seen = np.bincount(_fits(background, leaf), minlength=1 << n) / len(background)
    for row in range(1 << n):
        for other in np.flatnonzero(seen):
            if row | other != (1 << n) - 1:
                continue  # a feature that neither fits keeps the leaf out of reach
            ours = [bit for bit in range(n) if not other >> bit & 1]
            theirs = [bit for bit in range(n) if not row >> bit & 1]
            a, b = len(ours), len(theirs)
            for bit in ours:
                table[row, bit] += seen[other] * factorial(a - 1) * factorial(b) / factorial(a + b)
            for bit in theirs:
                table[row, bit] -= seen[other] * factorial(a) * factorial(b - 1) / factorial(a + b)
    return leaf[0] * table


def shapley_values(found: list[tuple[Leaf, np.ndarray]], rows: np.ndarray) -> np.ndarray:
    """The value of each feature for each of ``rows``; ``found`` has each leaf with its ``shares``."""
    out = np.zeros(rows.shape)
    for leaf, table in found:
        if leaf[1]:
            out[:, list(leaf[1])] += table[_fits(rows, leaf)]
    return out


def contributions(model: PipelineModel, split_rows: DataFrame, features: list[str] = TRAINING_FEATURES,
                  background_rows: int = BACKGROUND_ROWS) -> DataFrame:
    """``bout_id, feature, contribution`` for each test row and feature of the boosted ``model``.

    A row's contributions add up to its score minus the mean score of the
    background, ``background_rows`` training rows that a hash picks.
    """
    prepared = PipelineModel(stages=model.stages[:-1]).transform(split_rows).withColumn("x", vector_to_array("features"))
    picked = prepared.filter("NOT is_test").orderBy(F.xxhash64("bout_id"), "bout_id").limit(background_rows)
    background = np.array([r["x"] for r in picked.select("x").collect()])  # at most background_rows
    found = [(leaf, shares(leaf, background)) for leaf in leaves(model.stages[-1].toDebugString)]

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch["x"].flatten()).reshape(batch.num_rows, -1)
            values = pa.array(list(shapley_values(found, rows)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["bout_id"], values], ["bout_id", "values"])

    explained = prepared.filter("is_test").select("bout_id", "x").mapInArrow(explain, "bout_id long, values array<double>")
    names = F.array(*map(F.lit, features))
    each = F.explode(F.arrays_zip(names.alias("feature"), F.col("values").alias("contribution")))
    return explained.select("bout_id", each.alias("e")).select("bout_id", F.col("e.feature"), F.col("e.contribution"))

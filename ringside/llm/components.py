"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.llm.common import stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """Smallest member index of each node's component, for ``n`` nodes and links ``a[i]``-``b[i]``.

    ``labels`` continues from an earlier call, so links may come in portions.
    """
    labels = np.arange(n) if labels is None else labels
    while True:
        x, y = labels[a], labels[b]
        open_ = x != y
        if not open_.any():
            return labels
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node reachable over ``links`` (long columns ``a`` and ``b``).

    Only nodes that can reach a smaller one have a row.  Alternating star contraction:
    each round hangs the neighbours of every node under the smallest of them,
    until only stars are left.  Every round is a few joins on stored tables,
    so a node with very many links is split by the adaptive skew join.
    """
    tree = stored(
        links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    while True:
        both = tree.select(F.col("node").alias("u"), F.col("root").alias("v")).unionAll(tree.select("root", "node"))
        lowest = stored(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "lowest")
        large = stored(
            both.join(lowest, "u").filter("v > u").select(F.col("v").alias("node"), F.col("m").alias("root")).distinct(),
            "large-star",
        )
        lowest = stored(large.groupBy("node").agg(F.min("root").alias("m")), "lowest")
        small = large.join(lowest, "node").filter("root != m").select(F.col("root").alias("node"), F.col("m").alias("root"))
        tree = stored(small.unionAll(lowest).distinct(), "small-star")
        inner = tree.select(F.col("root").alias("node")).distinct()
        one_root = tree.count() == tree.select("node").distinct().count()
        if one_root and tree.join(inner, "node", "left_semi").isEmpty():
            return tree.select("node", F.col("root").alias("component"))

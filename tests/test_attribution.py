"""Shapley values of boosted trees against all orders of features, and their sums."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ringside.plans import attribution

FEATURES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def fitted(spark):
    rows = spark.range(600).selectExpr("id AS bout_id", "id % 5 = 0 AS is_test", "rand(1) AS a", "rand(2) AS b", "rand(3) AS c", "rand(4) AS d")
    won = (F.col("a") > 0.5) != (F.col("b") * F.col("c") > 0.2)
    rows = rows.withColumn("label", won.cast("double")).cache()
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), GBTClassifier(maxIter=12, maxDepth=4, seed=1)]
    return rows, Pipeline(stages=stages).fit(rows)


def test_contributions_equal_the_mean_over_all_orders(spark, fitted):
    rows, model = fitted
    found = attribution.leaves(model.stages[-1].toDebugString)

    def score(x):
        return sum(value for value, path in found if all(low < x[f] <= high for f, (low, high) in path.items()))

    scored = model.transform(rows).withColumn("score", vector_to_array("rawPrediction").getItem(1)).toPandas()
    x = scored[FEATURES].to_numpy()
    assert np.allclose([score(v) for v in x[:50]], scored["score"][:50])

    background, some = x[1:7], x[100:104]
    want = np.zeros((4, 4))
    orders = list(itertools.permutations(range(4)))
    for i, row in enumerate(some):
        for other in background:
            for order in orders:
                now = other.copy()
                for f in order:
                    before = score(now)
                    now[f] = row[f]
                    want[i, f] += (score(now) - before) / len(orders) / len(background)
    got = attribution.shapley_values([(leaf, attribution.shares(leaf, background)) for leaf in found], some)
    assert np.allclose(got, want) and np.abs(want).max() > 0.1


def test_contributions_add_up_to_the_score(spark, fitted):
    rows, model = fitted
    each = attribution.contributions(model, rows, FEATURES).toPandas()
    scored = model.transform(rows).withColumn("score", vector_to_array("rawPrediction").getItem(1)).toPandas()
    test = scored[scored["is_test"]].set_index("bout_id")["score"]
    assert len(each) == 4 * len(test) and set(each["feature"]) == set(FEATURES)
    sums = each.groupby("bout_id")["contribution"].sum()
    assert np.allclose(sums, test.loc[sums.index] - scored.loc[~scored["is_test"], "score"].mean())

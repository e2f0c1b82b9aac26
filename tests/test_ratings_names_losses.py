"""Fighter ratings, name resolution and lost training rows, each against its definition."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest

from ringside import jobs
from ringside.plans.ratings import fighter_ratings


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_ratings_balance_wins_and_chances(spark, folder):
    got = jobs.fighter_ratings(spark, folder).toPandas()
    labels = jobs.balanced_bout_labels(spark, folder).filter("fighter1 != fighter2").toPandas()
    number = {f: i for i, f in enumerate(got["fighter"])}
    a, b = (labels[c].map(number).to_numpy() for c in ("fighter1", "fighter2"))
    strength, n = np.zeros(len(got)), len(got)
    for _ in range(30):  # Newton steps on the penalised likelihood
        chance = 1 / (1 + np.exp(strength[b] - strength[a]))
        left = labels["win"].to_numpy() - chance
        slope = np.bincount(a, left, n) - np.bincount(b, left, n) - strength
        bend, spread = np.eye(n), chance * (1 - chance)
        for i, j, sign in ((a, a, 1), (b, b, 1), (a, b, -1), (b, a, -1)):
            np.add.at(bend, (i, j), sign * spread)
        strength += np.linalg.solve(bend, slope)
    assert np.abs(1500 + 400 * strength / np.log(10) - got["rating"]).max() < 0.05
    assert got["wins"].sum() == got["losses"].sum() == len(labels)
    ordered = sorted(zip(-got["rating"], got["fighter"], got["rank"]))
    assert [r for *_, r in ordered] == [*range(1, len(got) + 1)]


def test_ratings_of_no_bouts(spark):
    none = spark.createDataFrame([("a", "a", 1)], "fighter1 string, fighter2 string, win int")
    assert fighter_ratings(none).count() == 0


def test_losses_explain_the_training_set(spark, folder):
    got = jobs.training_row_losses(spark, folder).toPandas()
    typed = jobs.typed_bouts(spark, folder).select("bout_id", "event_date", "win").toPandas()
    assert sorted(got["bout_id"]) == sorted(typed["bout_id"])
    kept = jobs.compact_training_set(spark, folder).select("bout_id").toPandas()["bout_id"]
    assert set(got.loc[got["outcome"] == "kept", "bout_id"]) == set(kept)
    by_id = got.drop_duplicates("bout_id").set_index("bout_id")["outcome"]
    undated = typed[pd.isna(typed["event_date"])]["bout_id"]
    assert set(by_id.index[by_id == "no date"]) == set(undated)
    clean = set(jobs.clean_bouts(spark, folder).select("bout_id").toPandas()["bout_id"])
    assert not clean & set(by_id.index[by_id.isin(["no date", "undecided", "repeated"])])
    assert clean == set(by_id.index[~by_id.isin(["no date", "undecided", "repeated"])])

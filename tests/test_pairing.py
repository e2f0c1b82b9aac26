"""Labels, difference features, as-of match-ups and models, checked by brute force."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from ringside import jobs
from ringside.plans.matchups import COMPACT_FEATURES, TRAINING_FEATURES, state_diff


@pytest.fixture(scope="module", params=["odd_dir", "small_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_balanced_labels_place_winner_by_flag(spark, folder):
    clean = jobs.clean_bouts(spark, folder).toPandas()
    labels = jobs.balanced_bout_labels(spark, folder).toPandas()
    decided = clean[(clean.winner == clean.fighter1) | (clean.winner == clean.fighter2)]
    assert sorted(labels.bout_id) == sorted(decided.bout_id)
    merged = labels.merge(decided[["bout_id", "winner"]], on="bout_id")
    assert ((merged.win == 1) == (merged.fighter1 == merged.winner)).all()
    assert ((merged.win == 0) == (merged.fighter2 == merged.winner)).all()
    again = jobs.balanced_bout_labels(spark, folder).toPandas()
    assert again.sort_values("bout_id").reset_index(drop=True).equals(labels.sort_values("bout_id").reset_index(drop=True))
    if len(labels) > 1000:
        assert 0.45 < labels.win.mean() < 0.55


def test_state_diff_is_slot_one_minus_slot_two(spark, folder):
    state = jobs.compact_state(spark, folder).toPandas().drop_duplicates(["bout_id", "fighter"])
    got = jobs.state_diff(spark, folder).toPandas().set_index("bout_id")
    labels = jobs.balanced_bout_labels(spark, folder).toPandas()
    assert len(got) == len(labels)
    s = state.set_index(["bout_id", "fighter"])
    for row in labels.itertuples():
        for feature in COMPACT_FEATURES[:: 7]:
            # A side without a name has no career to look up.
            a = s[feature].get((row.bout_id, row.fighter1)) if row.fighter1 is not None else None
            b = s[feature].get((row.bout_id, row.fighter2)) if row.fighter2 is not None else None
            value = got.at[row.bout_id, f"{feature}_diff"]
            if a is None or b is None or _na(a) or _na(b):
                assert _na(value)
            else:
                assert math.isclose(value, a - b, rel_tol=1e-9, abs_tol=1e-9)


def test_training_set_is_complete_and_ordered(spark, small_dir):
    train = jobs.compact_training_set(spark, small_dir)
    assert train.columns[5:] == TRAINING_FEATURES and len(TRAINING_FEATURES) == 59
    pdf = train.toPandas()
    assert len(pdf) > 0 and not pdf.isna().any().any()
    assert pdf.bout_id.is_unique


def test_state_as_of_requests_takes_latest_earlier_snapshot(spark, folder):
    snaps = jobs.snapshot_table(spark, folder).toPandas()
    found = jobs.state_as_of_requests(spark, folder).toPandas()
    by_fighter = {k: g for k, g in snaps.groupby("fighter")}
    checked = 0
    for row in found.itertuples():
        g = by_fighter.get(row.fighter)
        if row.reason == "missing input":
            assert row.fighter is None or _na(row.as_of)
            continue
        if g is None:
            assert row.reason == "unknown name"
            continue
        earlier = g[g.date <= row.as_of]
        if earlier.empty:
            assert row.reason == "no snapshot"
            continue
        assert row.reason is None and row.snapshot_date == earlier.date.max()
        checked += 1
    assert checked > 0


def test_models_beat_chance_on_held_out_rows(spark, small_dir):
    split = jobs.assemble_and_split(spark, small_dir).toPandas()
    assert 0.15 < split.is_test.mean() < 0.25
    assert split.equals(jobs.assemble_and_split(spark, small_dir).toPandas())
    scores = {r["model"]: r for r in jobs.evaluate_models(spark, small_dir).collect()}
    assert set(scores) == {"boosted", "network"}
    for r in scores.values():
        assert r["rows"] == int(split.is_test.sum())
        assert r["test_accuracy"] > 0.6 and r["roc_auc"] > 0.65


def test_calibration_bands_cover_held_out_rows(spark, small_dir):
    split = jobs.assemble_and_split(spark, small_dir).toPandas()
    held_out = split[split.is_test]
    bands = jobs.model_calibration(spark, small_dir).toPandas()
    assert bands.band.is_unique and bands.rows.sum() == len(held_out)
    assert ((bands.mean_predicted >= bands.band_low - 1e-12) & (bands.mean_predicted <= bands.band_high + 1e-12)).all()
    observed = (bands.observed_win_rate * bands.rows).sum() / bands.rows.sum()
    assert math.isclose(observed, held_out.win.mean(), rel_tol=1e-9)


def test_scoring_rows_and_probabilities(spark, small_dir):
    requests = spark.read.parquet(f"{small_dir}/matchup_requests.parquet").count()
    conformed = jobs.conform_features(spark, small_dir)
    assert conformed.columns == ["request_id", *TRAINING_FEATURES]
    assert conformed.count() == requests
    scores = jobs.score_matchups(spark, small_dir).toPandas()
    assert len(scores) == requests and scores.request_id.is_unique
    priced = scores[scores.win_prob.notna()]
    assert len(priced) > 0 and priced.reason.isna().all()
    assert ((priced.win_prob >= 0) & (priced.win_prob <= 1)).all()
    assert np.allclose(priced.win_prob + priced.loss_prob, 1.0)
    assert scores[scores.win_prob.isna()].reason.notna().all()


def test_scaling_fitted_on_training_rows_only(spark, small_dir):
    split = jobs.assemble_and_split(spark, small_dir).toPandas()
    train = jobs.compact_training_set(spark, small_dir).toPandas()
    rows = train[train.bout_id.isin(split[~split.is_test].bout_id)]
    stats = {r["feature"]: (r["mean"], r["std"]) for r in jobs.standardize_features(spark, small_dir).collect()}
    assert list(stats) == TRAINING_FEATURES or set(stats) == set(TRAINING_FEATURES)
    for feature in TRAINING_FEATURES[::6]:
        values = rows[feature].astype(float).to_numpy()
        assert math.isclose(stats[feature][0], values.mean(), rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(stats[feature][1], np.std(values), rel_tol=1e-6, abs_tol=1e-9)


def _na(v) -> bool:
    try:
        return v is None or bool(np.isnan(v))
    except TypeError:
        return False


def test_state_diff_shuffles_states_by_bout_alone(spark):
    features = [f"{i + 1}.0 * value AS `{f}`" for i, f in enumerate(COMPACT_FEATURES)]
    sides = [(1, "a", 5), (1, "b", 3), (2, "a", 7), (3, "c", 2), (3, "c", 2), (4, None, 9)]
    state = spark.createDataFrame(sides, "bout_id long, fighter string, value int").selectExpr("bout_id", "fighter", *features)
    labels = spark.createDataFrame([(1, "b", "a"), (2, "a", "d"), (3, "c", "c"), (4, None, "a")],
                                   "bout_id long, fighter1 string, fighter2 string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        diff = state_diff(labels, state)
        found = {r["bout_id"]: [r[f"{f}_diff"] for f in COMPACT_FEATURES] for r in diff.collect()}
        plan = diff._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    n = len(COMPACT_FEATURES)
    assert found == {1: [-2.0 * (i + 1) for i in range(n)], 2: [None] * n, 3: [0.0] * n, 4: [None] * n}
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert keys and all("," not in k for k in keys)

"""Jobs on the stored extended state and on the networks, against pandas and their own promises."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from ringside import jobs

CHECKED = ["wins", "win_streak", "sig_strikes_3_prev_avg", "takedowns_career_best", "control_ratio_mean", "reach"]


def test_matchup_views_hold_the_latest_snapshot_of_each_side(spark, small_dir):
    views = jobs.matchup_three_view(spark, small_dir)
    columns = [f"{c}_{v}" for c in [*CHECKED, "age"] for v in ("fighter", "opponent", "diff")]
    got = views.select("request_id", "fighter", "opponent", "reason", *columns).toPandas().set_index("request_id")
    state = jobs.extended_state_store(spark, small_dir).na.drop(how="any")
    state = state.select("fighter", "event_date", "opponent", "bout_id", "date_of_birth", *CHECKED).toPandas()
    state = state.sort_values(["event_date", "opponent", "bout_id"]).groupby("fighter")
    checked = 0
    for r in jobs._requests(spark, small_dir).toPandas().itertuples():
        sides = []
        for name, day in ((r.fighter1, r.date1), (r.fighter2, r.date2)):
            name = " ".join(name.split()) if name else None
            if name in state.groups and not pd.isna(day):
                past = state.get_group(name)
                past = past[past["event_date"] <= day]
                if len(past):
                    last = past.iloc[-1]
                    sides.append([float(last[c]) for c in CHECKED] + [(day - last["date_of_birth"]).days / 365.25])
        row = got.loc[r.request_id]
        assert (row["reason"] is None) == (len(sides) == 2), row
        if len(sides) == 2:
            want = [x for a, b in zip(*sides) for x in (a, b, a - b)]
            assert np.allclose(row[columns].astype(float), want, rtol=1e-9, atol=1e-9), (r, row)
            checked += 1
    assert checked > 20


def test_extended_training_set_keeps_cohort_and_years(spark, small_dir):
    """Labels and state are both kept to the cohort, so either side of a row belongs to it."""
    key = ["bout_id", "event_date", "fighter", "opponent"]
    every = jobs.extended_training_set(spark, small_dir, mens_only=False)
    assert len(every.columns) == 1 + 4 + 3 * 422
    chosen = jobs.extended_training_set(spark, small_dir, mens_only=True, year=2015)
    renamed = jobs.cleaning.apply_name_aliases(jobs._bouts(spark, small_dir), jobs._aliases(spark, small_dir))
    men = {r[0] for r in jobs.cleaning.renamed_mens_cohort(renamed).collect()}
    rows = sorted(map(tuple, every.select(*key).collect()))
    got = sorted(map(tuple, chosen.select(*key).collect()))
    assert got == [r for r in rows if {r[2], r[3]} <= men and r[1] > dt.date(2015, 1, 1)]
    assert 0 < len(got) < len(rows)


def test_every_fold_of_every_network_learns(spark, small_dir):
    rows = jobs.cross_validate_networks(spark, small_dir).toPandas()
    assert len(rows) == 20 and rows.groupby("params")["fold"].apply(sorted).tolist() == [[0, 1, 2, 3, 4]] * 4
    assert (rows["roc_auc"] > 0.55).all() and rows[["train_accuracy", "test_accuracy"]].min().min() > 0.5


def test_network_curve_is_the_loss_of_each_iteration(spark, small_dir):
    curve = jobs.learning_curve(spark, small_dir).filter("model = 'network'").orderBy("iteration").toPandas()
    assert curve["iteration"].tolist() == [*range(1, len(curve) + 1)] and 1 < len(curve) <= 20
    assert curve["train_loss"].is_monotonic_decreasing and curve["train_loss"].iloc[-1] < np.log(2)

"""Match-up features, start years and unseen links, each recomputed from stored tables with pandas."""

from __future__ import annotations

import datetime

import numpy as np

from ringside import jobs
from ringside.plans.career import COMPACT_FEATURES

PROFILE = ["height_cm", "reach", "wins_outside", "losses_outside"]


def test_matchup_features_are_differences_of_the_snapshots_found(spark, small_dir):
    snaps = jobs.snapshot_table(spark, small_dir).toPandas().drop_duplicates(["fighter", "bout_id"])
    found = jobs.state_as_of_requests(spark, small_dir).toPandas().dropna(subset=["snapshot_bout_id"])
    found = found.merge(snaps, left_on=["fighter", "snapshot_bout_id"], right_on=["fighter", "bout_id"], suffixes=("_found", ""))
    one, two = (found[found.side == s].set_index("request_id") for s in (1, 2))
    both = one.index.intersection(two.index)
    got = jobs.matchup_diff(spark, small_dir).toPandas().set_index("request_id")
    assert set(got.index[got.reason.isna()]) == set(both) and len(both) > 0
    for c in COMPACT_FEATURES + PROFILE:
        want = one.loc[both, c].astype(float) - two.loc[both, c].astype(float)
        assert np.allclose(got.loc[both, f"{c}_diff"].astype(float), want), c


def test_start_year_only_filters_rows(spark, small_dir):
    whole = jobs.compact_training_set(spark, small_dir).toPandas()
    late = jobs.training_rows_after_year(spark, small_dir, 2015).toPandas()
    want = whole[whole.event_date > datetime.date(2015, 1, 1)]
    assert 0 < len(want) < len(whole)
    assert late.sort_values("bout_id").reset_index(drop=True).equals(want.sort_values("bout_id").reset_index(drop=True))

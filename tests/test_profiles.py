"""Outside record and profile differences, recomputed with pandas from the clean profiles and state."""

from __future__ import annotations

import numpy as np
import pandas as pd

from ringside import jobs


def test_outside_record_and_profile_diff(spark, small_dir):
    profiles = jobs.clean_fighter_profiles(spark, small_dir).toPandas().set_index("fighter")
    state = jobs.compact_state(spark, small_dir).toPandas()
    stored = state.groupby("fighter")[["wins", "losses"]].max()

    outside = jobs.outside_record(spark, small_dir).toPandas().set_index("fighter")
    assert set(outside.index) == set(profiles.index)
    stored_wins = stored.wins.reindex(outside.index).fillna(0).astype(int)
    stored_losses = stored.losses.reindex(outside.index).fillna(0).astype(int)
    assert (outside.stored_wins == stored_wins).all() and (outside.stored_losses == stored_losses).all()
    assert (outside.wins_outside == profiles.total_wins.reindex(outside.index) - stored_wins).all()
    assert (outside.losses_outside == profiles.total_losses.reindex(outside.index) - stored_losses).all()

    diffs = jobs.profile_diff(spark, small_dir).toPandas()
    assert len(diffs) == jobs.balanced_bout_labels(spark, small_dir).count()
    p = profiles.join(outside[["wins_outside", "losses_outside"]])
    checked = 0
    for row in diffs.itertuples():
        if row.fighter1 not in p.index or row.fighter2 not in p.index:
            assert np.isnan(row.height_cm_diff) and np.isnan(row.age_diff)
            continue
        a, b = p.loc[row.fighter1], p.loc[row.fighter2]
        assert np.isclose(row.height_cm_diff, a.height_cm - b.height_cm)
        assert np.isclose(row.reach_diff, a.reach - b.reach)
        assert row.wins_outside_diff == a.wins_outside - b.wins_outside
        assert row.losses_outside_diff == a.losses_outside - b.losses_outside
        day = pd.Timestamp(row.event_date)
        age = ((day - pd.Timestamp(a.date_of_birth)).days - (day - pd.Timestamp(b.date_of_birth)).days) / 365.25
        assert np.isclose(row.age_diff, age)
        checked += 1
    assert checked > 0

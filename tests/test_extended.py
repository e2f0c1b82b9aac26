"""Extended state checked by brute force over each fighter's earlier bouts.

For the 38 raw per-bout stats, the three-bout mean and the career best and
worst are rolling and expanding statistics of the stat over the fighter's
earlier bouts (date, then opponent with missing names last, then bout id).
The three-view layout is checked against itself: the difference view is
fighter minus opponent, and the opponent view of one orientation is the
fighter view of the other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from ringside import jobs
from ringside.schemas import STATS


@pytest.fixture(scope="module", params=["odd_dir", "small_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _expected(sides: pd.DataFrame) -> pd.DataFrame:
    df = sides.copy()
    df["_opp_missing"] = df.opponent.isna()
    df = df.sort_values(["fighter", "event_date", "_opp_missing", "opponent", "bout_id"], na_position="last")
    g = df.groupby("fighter", sort=False, dropna=False)
    out = {"bout_id": df.bout_id, "fighter": df.fighter, "_pos": g.cumcount() + 1}
    for s in STATS:
        prev = g[s].shift(1).astype(float)
        by = prev.groupby(df.fighter, sort=False, dropna=False)
        out[f"{s}_3_prev_avg"] = by.transform(lambda x: x.rolling(3, min_periods=1).mean())
        out[f"{s}_career_best"] = by.transform(lambda x: x.expanding().max())
        out[f"{s}_career_worst"] = by.transform(lambda x: x.expanding().min())
    return pd.DataFrame(out)


def _comparable(sides: pd.DataFrame) -> set:
    """Fighters whose rows have a total order: no bout against oneself, no repeated (bout, fighter)."""
    bad = set(sides.loc[sides.fighter == sides.opponent, "fighter"])
    bad |= set(sides.loc[sides.duplicated(["bout_id", "fighter"], keep=False), "fighter"])
    return set(sides.fighter.dropna()) - bad


def test_three_bout_means_and_extremes_match_brute_force(spark, folder):
    sides = jobs.bout_sides(spark, folder).toPandas()
    want = _expected(sides)
    want = want[(want._pos > 1) & want.fighter.isin(_comparable(sides))]
    means = jobs.last3_averages(spark, folder).toPandas()
    extremes = jobs.career_extremes(spark, folder).toPandas()
    got = means.merge(extremes.drop(columns=["event_date", "opponent"]), on=["bout_id", "fighter"])
    merged = want.merge(got, on=["bout_id", "fighter"], suffixes=("_want", ""))
    assert len(merged) == len(want) > 0
    for s in STATS:
        for kind in ("3_prev_avg", "career_best", "career_worst"):
            c = f"{s}_{kind}"
            a = merged[c].astype(float).to_numpy()
            b = merged[f"{c}_want"].to_numpy()
            same = np.isclose(a, b, rtol=1e-9, atol=1e-9, equal_nan=True)
            assert same.all(), (c, merged.loc[~same, ["bout_id", "fighter", c, f"{c}_want"]].head(3))

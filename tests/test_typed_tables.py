"""Typed bouts and reach imputation, checked against independent pandas and numpy work."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pandas as pd

from ringside import jobs


def _date(text):
    if not isinstance(text, str) or not re.fullmatch(r"[A-Za-z]+ [0-9]{2} [0-9]{4}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%B %d %Y").date()
    except ValueError:
        return None


def _seconds(text) -> int:
    m = re.fullmatch(r"\s*([0-9]+):([0-9]{1,2})\s*", text) if isinstance(text, str) else None
    return int(m.group(1)) * 60 + int(m.group(2)) if m else 0


def test_typed_bouts_parse_dates_and_control_times(spark, odd_dir):
    raw = pd.read_parquet(f"{odd_dir}/bouts.parquet")
    typed = jobs.typed_bouts(spark, odd_dir).toPandas()
    assert len(typed) == len(raw) and sorted(typed.bout_id) == sorted(raw.id)
    merged = raw.merge(typed, left_on="id", right_on="bout_id", suffixes=("_raw", ""))
    want_dates = merged.event_date_raw.map(_date)
    got_dates = merged.event_date.map(lambda d: None if d is None or pd.isna(d) else pd.Timestamp(d).date())
    assert (want_dates.isna() == got_dates.isna()).all()
    assert (want_dates.dropna() == got_dates[want_dates.notna()]).all()
    assert want_dates.isna().any() and want_dates.notna().any()
    for side in ("1", "2"):
        want = merged[f"control_time_{side}_raw"].map(_seconds)
        assert (merged[f"control_time_{side}"].astype(int) == want).all()


def test_reach_filled_from_least_squares_line(spark, small_dir):
    out = jobs.impute_reach(spark, small_dir).toPandas()
    assert out.fighter.is_unique and out.reach_filled.notna().all()
    known = out[~out.imputed]
    slope, intercept = np.polyfit(known.height_cm.astype(float), known.reach_filled.astype(float), 1)
    assert np.isclose(out.slope.iloc[0], slope, rtol=1e-6) and np.isclose(out.intercept.iloc[0], intercept, rtol=1e-6)
    missing = out[out.imputed]
    assert len(missing) > 0
    assert np.allclose(missing.reach_filled, slope * missing.height_cm + intercept, rtol=1e-9)

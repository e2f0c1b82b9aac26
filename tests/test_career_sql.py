"""Career and cleaning jobs agree with their plain-SQL statements."""

from __future__ import annotations

import pytest

from ringside import jobs
from ringside.plans import sql_definitions as sql
from tests.conftest import assert_same_rows

CASES = [
    ("clean_bouts", sql.CLEAN_BOUTS_SQL, ["bout_id"], ["bout_id", "event_date", "fighter1", "fighter2", "winner",
     "weight_class", "win_method_type", "title_fight", "performance_bonus", "round_", "fight_duration"]),
    ("apply_name_aliases", sql.APPLY_NAME_ALIASES_SQL, ["bout_id"], None),
    ("bout_side_outcomes", sql.BOUT_SIDE_OUTCOMES_SQL, ["bout_id", "fighter"], None),
    ("active_fighters", sql.ACTIVE_FIGHTERS_SQL, ["fighter"], None),
    ("mens_cohort", sql.MENS_COHORT_SQL, ["fighter"], None),
    ("pre_bout_record", sql.PRE_BOUT_RECORD_SQL, ["bout_id", "fighter"], None),
    ("prior_knockouts", sql.PRIOR_KNOCKOUTS_SQL, ["bout_id", "fighter"], None),
    ("recent_form", sql.RECENT_FORM_SQL, ["bout_id", "fighter"], None),
    ("compact_state", sql.COMPACT_STATE_SQL, ["bout_id", "fighter"], None),
    ("control_ratios", sql.CONTROL_RATIOS_SQL, ["bout_id", "fighter"], None),
    ("accuracy_defense", sql.ACCURACY_DEFENSE_SQL, ["bout_id", "fighter"], None),
    ("result_ratios", sql.RESULT_RATIOS_SQL, ["bout_id", "fighter"], None),
    ("fighter_leaderboard", sql.FIGHTER_LEADERBOARD_SQL, ["rank"], None),
    ("fighter_history", sql.FIGHTER_HISTORY_SQL, ["fighter", "seq"], None),
    ("fighter_career_summary", sql.FIGHTER_CAREER_SUMMARY_SQL, ["fighter"], None),
    ("method_mix_by_class_year", sql.METHOD_MIX_BY_CLASS_YEAR_SQL, ["weight_class", "year"], None),
    ("missing_value_profile", sql.MISSING_VALUE_PROFILE_SQL, ["table_name", "column_name"], None),
    ("fold_means", sql.FOLD_MEANS_SQL, ["params"], None),
    ("rank_runs", sql.RANK_RUNS_SQL, ["rank"], None),
    ("flatten_odds_current", sql.FLATTEN_ODDS_CURRENT_SQL,
     ["snapshot_id", "event_id", "bookmaker_key", "market_key", "outcome_name", "outcome_price"], None),
    ("flatten_odds_history", sql.FLATTEN_ODDS_HISTORY_SQL,
     ["snapshot_id", "event_id", "bookmaker_key", "market_key", "outcome_name", "outcome_price"], None),
    ("odds_dates", sql.ODDS_DATES_SQL, ["snapshot_date"], None),
    ("bouts_missing_odds", sql.BOUTS_MISSING_ODDS_SQL, ["event_date"], None),
    ("bout_odds", sql.BOUT_ODDS_SQL, ["bout_id", "fighter", "snapshot_id", "bookmaker_key", "outcome_name",
                                      "outcome_price"], None),
    ("favourite_win_rate", sql.FAVOURITE_WIN_RATE_SQL, ["bookmaker_key"], None),
    ("bookmaker_margin", sql.BOOKMAKER_MARGIN_SQL, ["bookmaker_key", "month"], None),
    ("streak_breakers", sql.STREAK_BREAKERS_SQL, ["bout_id", "fighter"], None),
    ("upset_rate_by_price_band", sql.UPSET_RATE_BY_PRICE_BAND_SQL, ["year", "band_low_pct"], None),
]


# In the sf0.01 tables every labelled date after the odds cut-off already has a
# stored snapshot, so the backlog is rightly empty there; the odd tables keep a
# backlog, so the same job is still checked on rows.
MAY_BE_EMPTY = {("bouts_missing_odds", "small_dir")}


@pytest.mark.parametrize("name,statement,keys,cols", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_job_matches_sql(spark, request, folder, name, statement, keys, cols):
    root = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, root)
    if cols:
        df = df.select(*cols)
    rows = assert_same_rows(df, statement, root, keys)
    if (name, folder) in MAY_BE_EMPTY:
        return
    assert rows > 0

"""Career state of each fighter going into each bout.

A fighter's rows (``bout_sides``) are ordered by event date, then opponent,
then bout id.  Every feature of a row is computed from the fighter's
strictly earlier rows only, so changing a later bout never changes a row.
The first row of each fighter (a debut) has no earlier rows and no state.

Summed inputs follow one NULL rule: a NULL in the latest earlier row makes
the features that sum that input NULL on this row only; older NULLs count
as 0.  All running work goes through ``operators.prior.prior_state``, which
cuts long careers into parts so a very busy fighter is not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.functions import nz, rate, safe_ratio, takedowns_attempted
from ringside.operators.prior import PriorSpec, prior_state
from ringside.operators.unpivot import unpivot_sides
from ringside.schemas import OWN_STATS, RECEIVED_STATS, STATS

KEYS = ["bout_id", "fighter"]


def order() -> list[str]:
    """Tie-break within a day: opponent name (missing names last), then bout id."""
    return ["opponent ASC NULLS LAST", "bout_id ASC"]

IDENTITY = ["bout_id", "fighter", "event_date", "opponent"]

SIDE_HEADER = [
    "bout_id",
    "event_date",
    "fighter",
    "opponent",
    "win",
    "fight_duration",
    "title_fight",
    "performance_bonus",
    "win_method_type",
]
METHODS = ["ko", "sub", "decision"]
OUTCOME_FLAGS = [f"{r}_by_{m}" for r in ("won", "lost") for m in METHODS]

# Inputs whose per-row value the accuracy and defense ratios pair up:
# landed column -> attempted column (sig_strikes pairs with head+body+leg).
ACCURACY_PAIRS = {
    "sig_strikes": None,
    "sig_head_landed": "sig_head_attempted",
    "sig_body_landed": "sig_body_attempted",
    "sig_leg_landed": "sig_leg_attempted",
    "sig_clinch_landed": "sig_clinch_attempted",
    "sig_ground_landed": "sig_ground_attempted",
}


def _side(n: int) -> dict[str, Column]:
    other = 2 if n == 1 else 1
    values: dict[str, Column] = {
        "fighter": F.col(f"fighter{n}"),
        "opponent": F.col(f"fighter{other}"),
    }
    values.update({s: F.col(f"{s}_{n}") for s in OWN_STATS})
    values.update({f"{s}_received": F.col(f"{s}_{other}") for s in OWN_STATS})
    values["takedown_perc"] = F.col(f"takedown_perc_{n}")
    return values


def side_rows(clean: DataFrame) -> DataFrame:
    """Two rows per clean bout, own stats and the other side's as received.

    ``win`` is true when the winner equals the side's fighter.  A side whose
    own ``sig_head_landed`` is NULL lacks stats and is dropped.  Carries
    ``takedown_perc`` and ``weight_class`` for the extended features.
    """
    shared = ["bout_id", "event_date", "winner", "fight_duration", "title_fight", "performance_bonus",
              "win_method_type", "weight_class"]
    long = unpivot_sides(clean, shared, _side(1), _side(2))
    long = long.withColumn("win", F.coalesce(F.col("winner") == F.col("fighter"), F.lit(False)))
    return long.filter(F.col("sig_head_landed").isNotNull()).drop("winner")


def bout_sides_view(sides: DataFrame) -> DataFrame:
    """The published long layout."""
    return sides.select(*SIDE_HEADER, *STATS)


def with_outcomes(sides: DataFrame) -> DataFrame:
    """Add the six method flags and the championship-rounds flag.

    ko: method equals 'KO/TKO'; sub: equals 'Submission'; decision: contains
    'Decision'.  Any other method, or NULL, sets none.  Championship rounds:
    more than 15 minutes fought.
    """
    m = F.col("win_method_type")
    kinds = {
        "ko": F.coalesce(m == "KO/TKO", F.lit(False)),
        "sub": F.coalesce(m == "Submission", F.lit(False)),
        "decision": F.coalesce(m.contains("Decision"), F.lit(False)),
    }
    flags = {}
    for kind, hit in kinds.items():
        flags[f"won_by_{kind}"] = F.col("win") & hit
        flags[f"lost_by_{kind}"] = ~F.col("win") & hit
    flags["championship_rounds_experience"] = F.coalesce(F.col("fight_duration") > 15, F.lit(False))
    return sides.withColumns(flags)


def outcomes_view(sides: DataFrame) -> DataFrame:
    return with_outcomes(sides).select(*KEYS, *OUTCOME_FLAGS, "championship_rounds_experience")


def _int(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("int")


def _hundredths(c: str) -> Column:
    """Minutes as integer hundredths, so sums do not depend on addition order."""
    return F.round(F.col(c) * 100).cast("long")


def _guard(value: Column, *lag_cols: str) -> Column:
    """``value`` unless one of the latest earlier row's inputs is NULL."""
    ok = None
    for c in lag_cols:
        cond = F.col(c).isNotNull()
        ok = cond if ok is None else ok & cond
    return F.when(ok, value) if ok is not None else value


# ---------------------------------------------------------------------------
# Compact state: 54 features.

COMPACT_COUNTS = ["wins", "losses", "title_fights", "performance_bonuses"] + OUTCOME_FLAGS
COMPACT_FEATURES = (
    ["wins", "losses", "total_time_in_octagon", "title_fights", "performance_bonuses"]
    + OUTCOME_FLAGS
    + ["win_streak", "losing_streak", "knocked_out_in_previous_fight", "months_since_last_fight"]
    + [f"{s}_per_minute" for s in STATS]
    + ["sig_strikes_to_head"]
)


def _compact_spec() -> PriorSpec:
    sums = {
        "wins": _int("win"),
        "losses": _int(~F.col("win")),
        "title_fights": _int("title_fight"),
        "performance_bonuses": _int("performance_bonus"),
        "__minutes": _hundredths("fight_duration"),
    }
    sums.update({f"__n_{f}": _int(f) for f in OUTCOME_FLAGS})
    sums.update({f"__sum_{s}": s for s in STATS})
    lasts = {c: c for c in ("fight_duration", "title_fight", "performance_bonus", *STATS)} | {"lost_by_ko": _int("lost_by_ko")}
    positions = {"__last_loss": ~F.col("win"), "__last_win": F.col("win")}
    return PriorSpec(sums=sums, lasts=lasts, positions=positions)


def _streaks() -> dict[str, Column]:
    earlier = F.col("_pos") - 1
    return {
        "win_streak": earlier - F.coalesce(F.col("__last_loss"), F.lit(0)),
        "losing_streak": earlier - F.coalesce(F.col("__last_win"), F.lit(0)),
    }


def _layoff() -> Column:
    return F.datediff(F.col("event_date"), F.col("_prev_bucket")).cast("double") / F.lit(30.0)


def compact_state(sides: DataFrame) -> DataFrame:
    """The 54 compact pre-bout features for every side row with an earlier row."""
    outcomes = with_outcomes(sides)
    state = prior_state(outcomes, "fighter", "event_date", order(), _compact_spec())
    state = state.filter(F.col("_pos") > 1)
    minutes = _guard(F.col("__minutes") / F.lit(100.0), "fight_duration_lag1")
    features: dict[str, Column] = {
        "wins": F.col("wins"),
        "losses": F.col("losses"),
        "total_time_in_octagon": minutes,
        "title_fights": _guard(F.col("title_fights"), "title_fight_lag1"),
        "performance_bonuses": _guard(F.col("performance_bonuses"), "performance_bonus_lag1"),
    }
    features.update({f: F.col(f"__n_{f}") for f in OUTCOME_FLAGS})
    features.update(_streaks())
    features["knocked_out_in_previous_fight"] = F.col("__n_lost_by_ko") - F.coalesce(
        F.col("lost_by_ko_lag1"), F.lit(0)
    )
    features["months_since_last_fight"] = _layoff()
    time = F.col("__minutes") / F.lit(100.0)
    for s in STATS:
        features[f"{s}_per_minute"] = _guard(safe_ratio(F.col(f"__sum_{s}"), time), f"{s}_lag1", "fight_duration_lag1")
    features["sig_strikes_to_head"] = _guard(
        F.col("__sum_sig_head_landed_received").cast("double"), "sig_head_landed_received_lag1"
    )
    return state.select(*IDENTITY, *[features[f].alias(f) for f in COMPACT_FEATURES])


def with_totals(state: DataFrame) -> DataFrame:
    """The compact state in the form that is stored and moved: whole totals in place of the 38 rates, which take more space."""
    return state.withColumns({f"{s}_per_minute": F.round(F.col(f"{s}_per_minute") * F.col("total_time_in_octagon")).cast("long")
                              for s in STATS})


def with_rates(stored: DataFrame) -> DataFrame:
    """The compact state from ``with_totals``, every rate as it was."""
    return stored.withColumns({f"{s}_per_minute": safe_ratio(f"{s}_per_minute", "total_time_in_octagon") for s in STATS})


def pre_bout_record(sides: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Record, streaks, career time, strike rate and layoff going into each bout.

    ``keep`` names further input columns to carry next to the identity columns.
    """
    spec = PriorSpec(
        sums={
            "wins": _int("win"),
            "losses": _int(~F.col("win")),
            "__minutes": _hundredths("fight_duration"),
            "__sig": F.col("sig_strikes"),
        },
        lasts={"fight_duration": F.col("fight_duration"), "sig_strikes": F.col("sig_strikes")},
        positions={"__last_loss": ~F.col("win"), "__last_win": F.col("win")},
    )
    state = prior_state(sides, "fighter", "event_date", order(), spec).filter(F.col("_pos") > 1)
    time = F.col("__minutes") / F.lit(100.0)
    streaks = _streaks()
    return state.select(
        *IDENTITY,
        *(keep or []),
        "wins",
        "losses",
        streaks["win_streak"].alias("win_streak"),
        streaks["losing_streak"].alias("losing_streak"),
        _guard(time, "fight_duration_lag1").alias("total_time_in_octagon"),
        _guard(safe_ratio(F.col("__sig"), time), "fight_duration_lag1", "sig_strikes_lag1").alias(
            "sig_strikes_per_minute"
        ),
        _layoff().alias("months_since_last_fight"),
    )


def prior_knockouts(sides: DataFrame) -> DataFrame:
    """Knockout losses before each bout: lagged count, full count, last-bout flag."""
    outcomes = with_outcomes(sides)
    spec = PriorSpec(sums={"__ko": _int("lost_by_ko")}, lasts={"lost_by_ko": F.col("lost_by_ko")})
    state = prior_state(outcomes, "fighter", "event_date", order(), spec).filter(F.col("_pos") > 1)
    last = F.coalesce(F.col("lost_by_ko_lag1"), F.lit(False))
    return state.select(
        *IDENTITY,
        (F.col("__ko") - _int(last)).alias("compact_value"),
        F.col("__ko").alias("extended_value"),
        last.alias("last_fight_ko"),
    )


def recent_form(sides: DataFrame) -> DataFrame:
    """Share of wins over the latest three earlier bouts (fewer when not available)."""
    spec = PriorSpec(lasts={"win": _int("win")}, depth=3)
    state = prior_state(sides, "fighter", "event_date", order(), spec).filter(F.col("_pos") > 1)
    lags = [F.col(f"win_lag{i}") for i in (1, 2, 3)]
    n = F.least(F.col("_pos") - 1, F.lit(3)).cast("int")
    total = sum((F.coalesce(c, F.lit(0)) for c in lags), F.lit(0))
    return state.select(*IDENTITY, (total.cast("double") / n).alias("recent_form"), n.alias("recent_bouts"))

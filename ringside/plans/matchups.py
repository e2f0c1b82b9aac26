"""Pairing career states into labelled training rows and as-of match-ups.

- ``balanced_bout_labels``: one row per clean bout with the winner put in
  slot 1 or 2 by a seeded hash of the bout id (reproducible under any
  order or partitioning).
- ``state_diff`` / ``profile_diff``: slot-1 minus slot-2 differences of the
  compact state and of the profile fields; ``compact_training_set`` keeps
  the complete rows.
- ``snapshot_table``: the compact state plus profile fields, the store that
  scoring looks up; ``state_as_of`` finds each request side's latest
  snapshot; ``matchup_diff`` turns two such snapshots into a scoring row.
- The extended layout: the stored 425-column state, mirrored labels and
  the fighter / opponent / difference views.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.functions import age_years, normalize_name
from ringside.operators.asof import asof_latest
from ringside.operators.sizing import broadcast_if_small, is_small
from ringside.plans.career import COMPACT_FEATURES
from ringside.sources.tables import store

LABEL_SEED = 42
PROFILE_FIELDS = ["height_cm", "reach", "wins_outside", "losses_outside"]
PROFILE_DIFFS = [f"{c}_diff" for c in PROFILE_FIELDS] + ["age_diff"]
STATE_DIFFS = [f"{f}_diff" for f in COMPACT_FEATURES]
# The 59 model features, in training column order.
TRAINING_FEATURES = STATE_DIFFS + PROFILE_DIFFS
TRAINING_KEYS = ["bout_id", "event_date", "fighter1", "fighter2", "win"]


def mirrored_labels(sides: DataFrame) -> DataFrame:
    """Every bout side with its result, debuts included."""
    return sides.select("bout_id", "event_date", "fighter", "opponent", "win")


def balanced_bout_labels(clean: DataFrame, seed: int = LABEL_SEED) -> DataFrame:
    """Winner and loser placed in slot 1 or 2 by a seeded coin flip on the bout id.

    Bouts whose winner equals neither side get no row.  ``win`` is 1 when
    slot 1 holds the winner.
    """
    decided = clean.filter(
        F.coalesce(F.col("winner") == F.col("fighter1"), F.lit(False))
        | F.coalesce(F.col("winner") == F.col("fighter2"), F.lit(False))
    )
    loser = F.when(F.col("fighter1") == F.col("winner"), F.col("fighter2")).otherwise(F.col("fighter1"))
    heads = F.pmod(F.xxhash64(F.lit(seed), F.col("bout_id")), F.lit(2)) == 0
    return decided.select(
        "bout_id",
        "event_date",
        F.when(heads, F.col("winner")).otherwise(loser).alias("fighter1"),
        F.when(heads, loser).otherwise(F.col("winner")).alias("fighter2"),
        F.when(heads, F.lit(1)).otherwise(F.lit(0)).alias("win"),
    )


def state_diff(labels: DataFrame, state: DataFrame, restore: Callable[[DataFrame], DataFrame] = lambda s: s) -> DataFrame:
    """Slot-1 minus slot-2 difference of each compact feature; NULL for a debut side.

    The wide state rows are shuffled once, by bout: both joins find them there.
    A state in a smaller form (``career.with_totals``) is moved in that form, and
    ``restore`` gives its features back behind the shuffle.
    """
    s = state.select("bout_id", "fighter", *COMPACT_FEATURES).repartition("bout_id")
    s = restore(s.dropDuplicates(["bout_id", "fighter"]))  # a bout against oneself has two
    s1 = s.select(F.col("bout_id").alias("__b1"), F.col("fighter").alias("__f1"),
                  *[F.col(f).alias(f"__1_{f}") for f in COMPACT_FEATURES])
    s2 = s.select(F.col("bout_id").alias("__b2"), F.col("fighter").alias("__f2"),
                  *[F.col(f).alias(f"__2_{f}") for f in COMPACT_FEATURES])
    # Names are compared within a bout, not as keys, which would shuffle by them too.
    same = lambda a, b: F.coalesce(a == b, F.lit(False))
    j = labels.join(s1, (labels["bout_id"] == s1["__b1"]) & same(labels["fighter1"], s1["__f1"]), "left")
    j = j.join(s2, (j["bout_id"] == s2["__b2"]) & same(j["fighter2"], s2["__f2"]), "left")
    diffs = [(F.col(f"__1_{f}") - F.col(f"__2_{f}")).alias(f"{f}_diff") for f in COMPACT_FEATURES]
    return j.select(*[c for c in labels.columns], *diffs)


def outside_record(profiles: DataFrame, state: DataFrame) -> DataFrame:
    """Profile career record minus the largest pre-bout counts in the stored bouts."""
    stored = state.groupBy("fighter").agg(F.max("wins").alias("__w"), F.max("losses").alias("__l"))
    j = profiles.join(stored, on="fighter", how="left")
    w = F.coalesce(F.col("__w"), F.lit(0)).cast("long")
    lo = F.coalesce(F.col("__l"), F.lit(0)).cast("long")
    return j.select(
        "fighter",
        "height_cm",
        "reach",
        "date_of_birth",
        w.alias("stored_wins"),
        lo.alias("stored_losses"),
        (F.col("total_wins") - w).alias("wins_outside"),
        (F.col("total_losses") - lo).alias("losses_outside"),
    )


def profile_diff(labels: DataFrame, profile: DataFrame) -> DataFrame:
    """Slot-1 minus slot-2 height, reach, outside record and age at the bout date."""
    p = broadcast_if_small(profile.select("fighter", "date_of_birth", *PROFILE_FIELDS))
    p1 = p.select(F.col("fighter").alias("__f1"), F.col("date_of_birth").alias("__dob1"),
                  *[F.col(c).alias(f"__1_{c}") for c in PROFILE_FIELDS])
    p2 = p.select(F.col("fighter").alias("__f2"), F.col("date_of_birth").alias("__dob2"),
                  *[F.col(c).alias(f"__2_{c}") for c in PROFILE_FIELDS])
    j = labels.join(p1, labels["fighter1"] == p1["__f1"], "left")
    j = j.join(p2, j["fighter2"] == p2["__f2"], "left")
    diffs = [(F.col(f"__1_{c}") - F.col(f"__2_{c}")).alias(f"{c}_diff") for c in PROFILE_FIELDS]
    age = (age_years("__dob1", "event_date") - age_years("__dob2", "event_date")).alias("age_diff")
    return j.select(*labels.columns, *diffs, age)


def compact_training_set(labels: DataFrame, state: DataFrame, profile: DataFrame,
                         restore: Callable[[DataFrame], DataFrame] = lambda s: s) -> DataFrame:
    """Labelled bouts with the 59 difference features; incomplete rows dropped.  ``restore`` as in ``state_diff``."""
    # Other states can't make a complete row, nor can those of a bout with an incomplete profile on either side.
    complete = state.na.drop(how="any", subset=COMPACT_FEATURES)
    known = profile.select("fighter", "date_of_birth", *PROFILE_FIELDS).na.drop(how="any").select("fighter")
    if is_small(known):
        complete = complete.join(F.broadcast(known), "fighter", "left_semi")
        complete = complete.join(F.broadcast(known.withColumnRenamed("fighter", "opponent")), "opponent", "left_semi")
    diffs = state_diff(labels, complete, restore)
    full = profile_diff(diffs, profile)
    return full.select(*TRAINING_KEYS, *TRAINING_FEATURES).na.drop(how="any")


def after_year(df: DataFrame, year: int, date_col: str = "event_date") -> DataFrame:
    """Rows dated after 1 January of ``year`` (that day excluded)."""
    return df.filter(F.col(date_col) > F.make_date(F.lit(year), F.lit(1), F.lit(1)))


# ---------------------------------------------------------------------------
# Snapshots and as-of match-ups.

SNAPSHOT_PROFILE = ["height_cm", "reach", "date_of_birth", "wins_outside", "losses_outside"]


def snapshot_table(state: DataFrame, profile: DataFrame) -> DataFrame:
    """Complete-case pre-bout snapshots: compact state plus profile fields by name."""
    p = broadcast_if_small(profile.select("fighter", *SNAPSHOT_PROFILE))
    j = state.join(p, on="fighter", how="left")
    cols = ["bout_id", "fighter", "opponent", F.col("event_date").alias("date"), *COMPACT_FEATURES, *SNAPSHOT_PROFILE]
    return j.select(*cols).na.drop(how="any", subset=COMPACT_FEATURES + SNAPSHOT_PROFILE)


def request_sides(requests: DataFrame) -> DataFrame:
    """Two rows per request: (fighter1, date1) as side 1 and (fighter2, date2) as side 2."""
    sides = F.array(
        F.struct(F.lit(1).alias("side"), normalize_name("fighter1").alias("fighter"), F.col("date1").alias("as_of")),
        F.struct(F.lit(2).alias("side"), normalize_name("fighter2").alias("fighter"), F.col("date2").alias("as_of")),
    )
    return requests.select("request_id", F.inline(sides))


def _snapshot_rank(opponent: str = "opponent") -> list[Column]:
    # Latest in the day: missing opponent names sort last, then the bout id.
    return [F.col(opponent).isNull(), F.col(opponent), F.col("bout_id")]


def state_as_of(requests: DataFrame, snapshots: DataFrame, payload: list[str]) -> DataFrame:
    """Each request side's latest snapshot dated on or before its date, with a reason when none."""
    sides = request_sides(requests)
    found = asof_latest(sides, "fighter", "as_of", snapshots, "fighter", "date", _snapshot_rank(),
                        ["bout_id"])
    found = store(found.withColumn("__bout", F.col("__found.bout_id")).drop("__found"), "snapshots_found")
    # Only the chosen snapshots' wide rows are moved; a bout against oneself has two, of which one will do.
    chosen = broadcast_if_small(found.select("fighter", F.col("__bout").alias("bout_id")).distinct())
    wide = snapshots.join(chosen, ["fighter", "bout_id"], "left_semi").dropDuplicates(["fighter", "bout_id"])
    wide = wide.select("fighter", F.col("bout_id").alias("__bout"), F.struct("bout_id", "date", *payload).alias("__found"))
    found = found.join(wide, ["fighter", "__bout"], "left").drop("__bout")
    reason = (
        F.when(F.col("fighter").isNull() | F.col("as_of").isNull(), F.lit("missing input"))
        .when(~F.col("__known_key"), F.lit("unknown name"))
        .when(F.col("__found").isNull(), F.lit("no snapshot"))
    )
    return found.withColumn("reason", reason).withColumn(
        "__found", F.when(F.col("reason").isNull(), F.col("__found"))
    )


def state_as_of_view(found: DataFrame) -> DataFrame:
    return found.select(
        "request_id",
        "side",
        "fighter",
        "as_of",
        F.col("__found.bout_id").alias("snapshot_bout_id"),
        F.col("__found.date").alias("snapshot_date"),
        F.col("__found.wins").alias("wins"),
        "reason",
    )


MATCHUP_INPUTS = COMPACT_FEATURES + ["height_cm", "reach", "wins_outside", "losses_outside"]


def matchup_diff(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Scoring rows: side-1 minus side-2 snapshot features, each side at its own date.

    Age is taken at each side's requested date; ``event_date`` is date1.
    Requests lacking a snapshot on either side get NULL features and a reason.
    """
    found = state_as_of(requests, snapshots, MATCHUP_INPUTS + ["date_of_birth"])
    per_side = found.select(
        "request_id",
        "side",
        "fighter",
        "as_of",
        "reason",
        F.struct(
            *[F.col(f"__found.{c}").alias(c) for c in MATCHUP_INPUTS],
            age_years(F.col("__found.date_of_birth"), F.col("as_of")).alias("age"),
        ).alias("v"),
    )
    paired = per_side.groupBy("request_id").agg(
        F.max(F.when(F.col("side") == 1, F.struct("fighter", "as_of", "reason", "v"))).alias("s1"),
        F.max(F.when(F.col("side") == 2, F.struct("fighter", "as_of", "reason", "v"))).alias("s2"),
    )
    reason = F.concat_ws(
        "; ",
        F.when(F.col("s1.reason").isNotNull(), F.concat(F.lit("fighter1: "), F.col("s1.reason"))),
        F.when(F.col("s2.reason").isNotNull(), F.concat(F.lit("fighter2: "), F.col("s2.reason"))),
    )
    diffs = [(F.col(f"s1.v.{c}") - F.col(f"s2.v.{c}")).alias(f"{c}_diff") for c in COMPACT_FEATURES]
    prof = [
        (F.col(f"s1.v.{c}") - F.col(f"s2.v.{c}")).alias(f"{c}_diff")
        for c in ["height_cm", "reach", "wins_outside", "losses_outside"]
    ]
    age = (F.col("s1.v.age") - F.col("s2.v.age")).alias("age_diff")
    return paired.select(
        "request_id",
        F.col("s1.as_of").alias("event_date"),
        F.col("s1.fighter").alias("fighter1"),
        F.col("s2.fighter").alias("fighter2"),
        *diffs,
        *prof,
        age,
        F.when(reason != "", reason).alias("reason"),
    )


def conform_features(rows: DataFrame, key: str = "request_id") -> DataFrame:
    """The key followed by exactly the training features, in training order."""
    return rows.select(key, *TRAINING_FEATURES)


# ---------------------------------------------------------------------------
# Extended layout: stored state, mirrored labels and three views.

EXTENDED_PROFILE = ["height_cm", "reach", "date_of_birth", "wins_outside", "losses_outside"]


def extended_store(ext_state: DataFrame, profile: DataFrame) -> DataFrame:
    """The extended state with the five profile fields, joined by name (no age yet)."""
    p = broadcast_if_small(profile.select("fighter", *EXTENDED_PROFILE))
    return ext_state.join(p, on="fighter", how="left")


def three_view(labels: DataFrame, stored: DataFrame, features: list[str], cohort: DataFrame | None = None,
               year: int | None = None) -> DataFrame:
    """Each feature as ``_fighter``, ``_opponent`` and ``_diff`` views per mirrored label row.

    Age at the bout date is added to the stored features first.  Optionally
    only rows whose fighter is in ``cohort``, and only bouts after 1 January
    of ``year`` (filtered after the features, which use the full history).
    """
    lab = labels
    st = stored
    if cohort is not None:
        lab = lab.join(cohort, on="fighter", how="left_semi")
        st = st.join(cohort, on="fighter", how="left_semi")
    st = st.withColumn("age", age_years("date_of_birth", "event_date"))
    cols = features + ["height_cm", "reach", "wins_outside", "losses_outside", "age"]
    own = st.select("bout_id", "fighter", *[F.col(c).alias(f"{c}_fighter") for c in cols])
    opp = st.select(F.col("bout_id").alias("__ob"), F.col("fighter").alias("__of"),
                    *[F.col(c).alias(f"{c}_opponent") for c in cols])
    j = lab.join(own, on=["bout_id", "fighter"], how="left")
    j = j.join(opp, (j["bout_id"] == opp["__ob"]) & (j["opponent"] == opp["__of"]), "left").drop("__ob", "__of")
    views = []
    for c in cols:
        views += [F.col(f"{c}_fighter"), F.col(f"{c}_opponent"), (F.col(f"{c}_fighter") - F.col(f"{c}_opponent")).alias(f"{c}_diff")]
    out = j.select("bout_id", "event_date", "fighter", "opponent", "win", *views)
    if year is not None:
        out = after_year(out, year)
    return out.na.drop(how="any")


def asked_careers(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """All ``rows`` of the fighters named in ``requests``: whole careers, so their states are those of all bouts."""
    names = broadcast_if_small(request_sides(requests).select("fighter").distinct())
    return rows.join(names, "fighter", "left_semi")


def matchup_three_view(requests: DataFrame, stored: DataFrame, features: list[str]) -> DataFrame:
    """Extended features for requested match-ups, each side at its own date, in three views."""
    snaps = stored.withColumnRenamed("event_date", "date")
    payload = features + ["height_cm", "reach", "wins_outside", "losses_outside", "date_of_birth"]
    found = state_as_of(requests, snaps, payload)
    cols = features + ["height_cm", "reach", "wins_outside", "losses_outside"]
    per_side = found.select(
        "request_id", "side", "fighter", "as_of", "reason",
        F.struct(*[F.col(f"__found.{c}").alias(c) for c in cols],
                 age_years(F.col("__found.date_of_birth"), F.col("as_of")).alias("age")).alias("v"),
    )
    paired = per_side.groupBy("request_id").agg(
        F.max(F.when(F.col("side") == 1, F.struct("fighter", "as_of", "reason", "v"))).alias("s1"),
        F.max(F.when(F.col("side") == 2, F.struct("fighter", "as_of", "reason", "v"))).alias("s2"),
    )
    views = []
    for c in cols + ["age"]:
        views += [F.col(f"s1.v.{c}").alias(f"{c}_fighter"), F.col(f"s2.v.{c}").alias(f"{c}_opponent"),
                  (F.col(f"s1.v.{c}") - F.col(f"s2.v.{c}")).alias(f"{c}_diff")]
    reason = F.concat_ws("; ", F.when(F.col("s1.reason").isNotNull(), F.concat(F.lit("fighter1: "), F.col("s1.reason"))),
                         F.when(F.col("s2.reason").isNotNull(), F.concat(F.lit("fighter2: "), F.col("s2.reason"))))
    return paired.select(
        "request_id", F.col("s1.as_of").alias("event_date"), F.col("s1.fighter").alias("fighter"),
        F.col("s2.fighter").alias("opponent"), *views, F.when(reason != "", reason).alias("reason"),
    )

"""Cleaning jobs: typed and aliased bouts, clean profiles, reach imputation.

The name key is the display name, normalized (outer white space trimmed,
inner runs collapsed, case kept).  Namesakes are split by a caller-supplied
alias table: in bouts by ``(name, weight class)``, in profiles by
``(name, weight)``.  The alias rename applies to the ``winner`` field too, so
a renamed winner still equals exactly one side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside import schemas
from ringside.functions import (
    fight_duration,
    height_cm,
    normalize_name,
    profile_date,
    record_losses,
    record_wins,
)
from ringside.operators.sizing import broadcast_if_small, is_small
from ringside.sources.tables import store, typed_bouts

STAT_PAIRS = [c for s in schemas.OWN_STATS for c in (f"{s}_1", f"{s}_2")]
PERCENT_PAIRS = [c for s in schemas.PERCENT_STATS for c in (f"{s}_1", f"{s}_2")]


def _stored_stat_columns() -> list[str]:
    """The 38 side-stat columns in stored order (percentages excluded)."""
    stored = [n for n, _ in schemas.BOUT_STAT_COLUMNS]
    return [c for c in stored if c not in PERCENT_PAIRS]


def class_aliases(aliases: DataFrame) -> DataFrame:
    """(name, weight_class) -> canonical; the smallest canonical wins a conflict."""
    return aliases.groupBy("name", "weight_class").agg(F.min("canonical").alias("canonical"))


def weight_aliases(aliases: DataFrame) -> DataFrame:
    """(name, weight) -> canonical; the smallest canonical wins a conflict."""
    return aliases.groupBy("name", "weight").agg(F.min("canonical").alias("canonical"))


def _rename(df: DataFrame, lookup: DataFrame, name_col: str, class_col: str) -> DataFrame:
    renamed = lookup.select(
        F.col("name").alias("__alias_name"),
        F.col("weight_class").alias("__alias_class"),
        F.col("canonical").alias("__canonical"),
    )
    joined = df.join(
        renamed,
        on=(df[name_col] == renamed["__alias_name"]) & (df[class_col] == renamed["__alias_class"]),
        how="left",
    )
    return joined.withColumn(name_col, F.coalesce("__canonical", name_col)).drop(
        "__alias_name", "__alias_class", "__canonical"
    )


def apply_name_aliases(bouts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Normalize and alias both sides and the winner of every bouts row.

    Keeps every column of ``bouts``; ``weight_class`` is trimmed and the three
    name columns normalized then renamed by ``(name, weight_class)``.
    """
    lookup = broadcast_if_small(class_aliases(aliases))
    df = bouts.withColumns(
        {
            "weight_class": F.regexp_replace("weight_class", r"^\s+|\s+$", ""),
            "fighter1": normalize_name("fighter1"),
            "fighter2": normalize_name("fighter2"),
            "winner": normalize_name("winner"),
        }
    )
    for name_col in ("fighter1", "fighter2", "winner"):
        df = _rename(df, lookup, name_col, "weight_class")
    return df


def one_of_each(bouts: DataFrame) -> DataFrame:
    """``bouts`` with rows that are equal in every column but ``bout_id`` merged into one, which keeps the smallest id.

    Copies agree in day and names, and few bouts share these.  So day and names
    are counted first, and only the rows that share them are shuffled whole.
    """
    content = [c for c in bouts.columns if c != "bout_id"]
    merged = lambda rows: rows.groupBy(*content).agg(F.min("bout_id").alias("bout_id"))
    met = F.xxhash64("event_date", "fighter1", "fighter2").alias("__met")
    again = bouts.groupBy(met).agg(F.count("*").alias("__n")).filter("__n > 1").select("__met")
    again = store(again, "repeated_meetings")
    if not is_small(again):
        return merged(bouts)
    marked, again = bouts.select("*", met), F.broadcast(again)
    once = marked.join(again, "__met", "left_anti").select(*content, "bout_id")
    return once.unionByName(merged(marked.join(again, "__met", "left_semi")))


def clean_bouts(bouts: DataFrame, aliases: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """Decided, dated, de-duplicated bouts with aliased names and minutes fought.

    Undated rows and rows without a winner (``win = false``) are dropped; a
    NULL ``win`` is kept.  Rows equal in every column but the id are one bout
    re-scraped, and keep the smallest id.  With ``of`` (``fighter``, final
    names), only the bouts of these fighters.
    """
    typed = apply_name_aliases(typed_bouts(bouts), aliases)
    decided = typed.filter(F.col("event_date").isNotNull() & ~F.col("win").eqNullSafe(F.lit(False)))
    if of is not None:
        columns, of = decided.columns, broadcast_if_small(of.distinct())
        for n in (1, 2):
            name = of.select(F.col("fighter").alias("__of"), F.lit(True).alias(f"__of{n}"))
            decided = decided.join(name, F.col(f"fighter{n}").eqNullSafe(F.col("__of")), "left").drop("__of")
        decided = decided.filter("__of1 OR __of2").select(columns)
    return one_of_each(decided).withColumn(
        "fight_duration", fight_duration("round_", "time_minutes", "time_seconds")
    )


CLEAN_BOUT_HEADER = [
    "bout_id",
    "event_date",
    "fighter1",
    "fighter2",
    "winner",
    "weight_class",
    "win_method_type",
    "title_fight",
    "performance_bonus",
    "round_",
    "fight_duration",
]


def clean_bouts_view(clean: DataFrame) -> DataFrame:
    """The published clean-bouts layout: header fields then the 38 side stats."""
    return clean.select(*CLEAN_BOUT_HEADER, *_stored_stat_columns())


def participant_names(bouts: DataFrame) -> DataFrame:
    """Distinct normalized names on either side of any bouts row (NULLs skipped)."""
    sides = bouts.select(F.explode(F.array(normalize_name("fighter1"), normalize_name("fighter2"))).alias("fighter"))
    return sides.filter(F.col("fighter").isNotNull()).distinct()


def active_fighters(bouts: DataFrame, fighters: DataFrame) -> DataFrame:
    """Distinct names in raw bouts, how many rows name them, and whether a profile exists."""
    names = bouts.select(
        F.explode(F.array_distinct(F.array(normalize_name("fighter1"), normalize_name("fighter2")))).alias("fighter")
    ).filter(F.col("fighter").isNotNull())
    counts = names.groupBy("fighter").agg(F.count(F.lit(1)).alias("bout_rows"))
    profiles = (
        fighters.select(normalize_name("fighter_name").alias("fighter"))
        .filter(F.col("fighter").isNotNull())
        .groupBy("fighter")
        .agg(F.lit(True).alias("has_profile"))
    )
    return counts.join(profiles, on="fighter", how="left").select(
        "fighter", "bout_rows", F.coalesce("has_profile", F.lit(False)).alias("has_profile")
    )


def _mens_bouts(bouts: DataFrame) -> DataFrame:
    return bouts.filter(F.col("weight_class").isNotNull() & ~F.col("weight_class").contains("Women"))


def mens_cohort(bouts: DataFrame) -> DataFrame:
    """Names with at least one bout whose weight class is known and not a women's division."""
    return participant_names(_mens_bouts(bouts))


def renamed_mens_cohort(renamed: DataFrame) -> DataFrame:
    """The same cohort by final names, from bouts that went through ``apply_name_aliases``."""
    sides = _mens_bouts(renamed).select(F.explode(F.array("fighter1", "fighter2")).alias("fighter"))
    return sides.filter(F.col("fighter").isNotNull()).distinct()


def kept_profiles(fighters: DataFrame, bouts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Profiles of fighters seen in bouts, parsed, aliased, one per final name.

    Drops profiles whose height or birth date is missing or does not parse,
    renames namesakes by ``(name, weight)`` and keeps the smallest id when
    several profiles end with the same name.  Reach is not filled here.
    """
    named = fighters.withColumn("fighter", normalize_name("fighter_name"))
    seen = named.join(participant_names(bouts), on="fighter", how="left_semi")
    parsed = seen.select(
        "id",
        "fighter",
        "weight",
        height_cm("height").alias("height_cm"),
        profile_date("date_of_birth").alias("date_of_birth"),
        F.col("reach").cast("double").alias("reach"),
        record_wins("fighter_record").alias("total_wins"),
        record_losses("fighter_record").alias("total_losses"),
    ).filter(F.col("height_cm").isNotNull() & F.col("date_of_birth").isNotNull())
    lookup = broadcast_if_small(weight_aliases(aliases)).select(
        F.col("name").alias("__alias_name"), F.col("weight").alias("__alias_weight"), "canonical"
    )
    renamed = parsed.join(
        lookup,
        on=(parsed["fighter"] == lookup["__alias_name"]) & (parsed["weight"] == lookup["__alias_weight"]),
        how="left",
    ).withColumn("fighter", F.coalesce("canonical", "fighter"))
    first = renamed.groupBy("fighter").agg(
        F.min_by(
            F.struct("height_cm", "date_of_birth", "reach", "total_wins", "total_losses"), F.col("id")
        ).alias("p")
    )
    return first.select("fighter", "p.*")


def reach_fit(profiles: DataFrame) -> tuple[float | None, float | None]:
    """Least-squares (slope, intercept) of reach on height over profiles with reach.

    When every such height is equal the slope is undefined: it is NULL and the
    intercept is the mean reach, so the fill is that mean.  The fit is one
    aggregate row, returned to the caller as two numbers.
    """
    row = (
        profiles.filter(F.col("reach").isNotNull())
        .agg(
            F.regr_slope("reach", "height_cm").alias("slope"),
            F.regr_intercept("reach", "height_cm").alias("intercept"),
            F.avg("reach").alias("mean"),
        )
        .first()
    )
    if row is None or row["mean"] is None:
        return None, None
    if row["slope"] is None:
        return None, float(row["mean"])
    return float(row["slope"]), float(row["intercept"])


def impute_reach(profiles: DataFrame) -> DataFrame:
    """Fill missing reach from height with the least-squares line; stored values kept."""
    slope, intercept = reach_fit(profiles)
    slope_c = F.lit(slope).cast("double")
    intercept_c = F.lit(intercept).cast("double")
    predicted = F.coalesce(slope_c * F.col("height_cm"), F.lit(0.0)) + intercept_c
    return profiles.select(
        "fighter",
        "height_cm",
        F.coalesce("reach", predicted).alias("reach_filled"),
        F.col("reach").isNull().alias("imputed"),
        slope_c.alias("slope"),
        intercept_c.alias("intercept"),
        "date_of_birth",
        "total_wins",
        "total_losses",
    )


def clean_fighter_profiles(fighters: DataFrame, bouts: DataFrame, aliases: DataFrame) -> DataFrame:
    """One clean profile per fighter seen in bouts: height, reach, birth date, record."""
    filled = impute_reach(kept_profiles(fighters, bouts, aliases))
    return filled.select(
        "fighter",
        "height_cm",
        F.col("reach_filled").alias("reach"),
        "date_of_birth",
        "total_wins",
        "total_losses",
    )

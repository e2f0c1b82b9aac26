"""Browsing and summary reports over clean bouts, profiles and run metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringside.functions import is_missing_text, safe_ratio
from ringside.operators.prior import PriorSpec, prior_state
from ringside.plans import career
from ringside.plans.career import order, with_outcomes


def _top_fighters_by_bouts(sides: DataFrame, k: int) -> DataFrame:
    counts = sides.groupBy("fighter").agg(F.count(F.lit(1)).alias("__n"))
    return counts.orderBy(F.desc("__n"), F.asc("fighter")).limit(k).select("fighter")


def fighter_history(sides: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Chosen fighters' bouts in career order; by default the three busiest fighters."""
    if names is None:
        chosen = _top_fighters_by_bouts(sides, 3)
    else:
        chosen = sides.sparkSession.createDataFrame([(n,) for n in names], "fighter string")
    # At most len(names) or three rows: safe to broadcast.
    picked = sides.join(F.broadcast(chosen), on="fighter", how="left_semi")
    ranked = prior_state(picked, "fighter", "event_date", order(), PriorSpec())
    return ranked.select(
        "fighter",
        F.col("_pos").cast("int").alias("seq"),
        "bout_id",
        "event_date",
        "opponent",
        "win",
        "win_method_type",
        "fight_duration",
    )


def fighter_leaderboard(sides: DataFrame, k: int = 100) -> DataFrame:
    """Fighters ranked by stored wins (ties by name), top ``k``."""
    totals = sides.groupBy("fighter").agg(
        F.count_if(F.col("win")).alias("wins"), F.count(F.lit(1)).alias("bouts")
    )
    top = totals.orderBy(F.desc("wins"), F.asc("fighter")).limit(k)
    # The ranking window sees at most k rows.
    rank = F.row_number().over(Window.orderBy(F.desc("wins"), F.asc("fighter")))
    return top.select(rank.cast("int").alias("rank"), "fighter", "wins", "bouts")


def fighter_career_summary(sides: DataFrame) -> DataFrame:
    """Bouts, record, first and last bout, longest win streak, finishes and strike rate."""
    rows = with_outcomes(sides)
    spec = PriorSpec(positions={"__last_loss": ~F.col("win")})
    ranked = prior_state(rows, "fighter", "event_date", order(), spec)
    last_loss_incl = F.when(~F.col("win"), F.col("_pos")).otherwise(F.coalesce(F.col("__last_loss"), F.lit(0)))
    ranked = ranked.withColumn("__streak", F.col("_pos") - last_loss_incl)
    hundredths = F.round(F.col("fight_duration") * 100).cast("long")
    agg = ranked.groupBy("fighter").agg(
        F.count(F.lit(1)).alias("bouts"),
        F.count_if(F.col("win")).alias("wins"),
        F.count_if(~F.col("win")).alias("losses"),
        F.min("event_date").alias("first_bout"),
        F.max("event_date").alias("last_bout"),
        F.max("__streak").alias("longest_win_streak"),
        F.count_if(F.col("won_by_ko") | F.col("won_by_sub")).alias("finishes"),
        F.coalesce(F.sum(hundredths), F.lit(0)).alias("__minutes"),
        F.coalesce(F.sum("sig_strikes"), F.lit(0)).alias("__sig"),
    )
    minutes = F.col("__minutes") / F.lit(100.0)
    return agg.select(
        "fighter",
        "bouts",
        "wins",
        "losses",
        "first_bout",
        "last_bout",
        F.col("longest_win_streak").cast("long").alias("longest_win_streak"),
        "finishes",
        minutes.alias("minutes"),
        safe_ratio(F.col("__sig"), minutes).alias("sig_strikes_per_minute"),
    )


def method_mix_by_class_year(clean: DataFrame) -> DataFrame:
    """Share of bouts by method class per weight class and year."""
    m = F.col("win_method_type")
    kind = (
        F.when(m == "KO/TKO", "ko").when(m == "Submission", "sub").when(m.contains("Decision"), "decision").otherwise("other")
    )
    df = clean.select(
        F.regexp_replace("weight_class", r"^\s+|\s+$", "").alias("weight_class"),
        F.year("event_date").alias("year"),
        kind.alias("kind"),
    )
    agg = df.groupBy("weight_class", "year").agg(
        F.count(F.lit(1)).alias("bouts"),
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("ko", "sub", "decision", "other")],
    )
    return agg.withColumn("finish_share", (F.col("ko") + F.col("sub")).cast("double") / F.col("bouts"))


def missing_value_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values per column: NULL, or blank / dash sentinels in text columns."""
    parts = []
    for name, df in tables.items():
        checks = []
        for f in df.schema.fields:
            c = F.col(f.name)
            missing = is_missing_text(c) if isinstance(f.dataType, T.StringType) else c.isNull()
            checks.append(F.count_if(missing).alias(f.name))
        wide = df.agg(F.count(F.lit(1)).alias("__rows"), *checks)
        stacked = wide.select(
            F.lit(name).alias("table_name"),
            F.col("__rows").alias("rows"),
            F.inline(
                F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("missing"))
                          for f in df.schema.fields])
            ),
        )
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        "column_name",
        "rows",
        "missing",
        F.when(F.col("rows") > 0, F.col("missing") / F.col("rows")).alias("missing_share"),
    )


def fold_means(metrics: DataFrame) -> DataFrame:
    """Mean train accuracy, test accuracy and AUC per parameter set."""
    return metrics.groupBy("params").agg(
        F.count(F.lit(1)).alias("folds"),
        F.avg("train_accuracy").alias("train_accuracy"),
        F.avg("test_accuracy").alias("test_accuracy"),
        F.avg("roc_auc").alias("roc_auc"),
    )


def rank_runs(metrics: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` runs with the best mean AUC (ties by run id) and the single best."""
    per_run = (
        metrics.groupBy("run_id")
        .agg(F.avg("roc_auc").alias("mean_auc"), F.min("params").alias("params"))
        .filter(F.col("mean_auc").isNotNull())
    )
    top = per_run.orderBy(F.desc("mean_auc"), F.asc("run_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("mean_auc"), F.asc("run_id"))).cast("int")
    return top.select(rank.alias("rank"), "run_id", "params", "mean_auc").withColumn("best", F.col("rank") == 1)


def streak_breakers(sides: DataFrame, min_streak: int = 3) -> DataFrame:
    """Bouts that ended a win streak of at least ``min_streak``, with both pre-bout records.

    A streak ends when its holder loses (a NULL result is not a loss).  The
    breaker's record is taken before the same bout; a debuting breaker has
    0 wins and 0 losses.  Bouts against oneself are left out.  Both records
    come from one pass of the pre-bout record, joined to itself on
    ``(bout_id, fighter)``, a key of at most two rows, so no hot key forms.
    """
    record = career.pre_bout_record(sides, keep=["win"])
    holders = record.filter(
        (F.col("win_streak") >= min_streak) & (F.col("win") == F.lit(False)) & (F.col("fighter") != F.col("opponent"))
    )
    breakers = record.filter(F.col("fighter") != F.col("opponent")).select(
        F.col("bout_id").alias("__b"),
        F.col("fighter").alias("__o"),
        F.col("wins").alias("__ow"),
        F.col("losses").alias("__ol"),
    )
    joined = holders.join(
        breakers, on=(holders["bout_id"] == breakers["__b"]) & (holders["opponent"] == breakers["__o"]), how="left"
    )
    return joined.select(
        "bout_id",
        "event_date",
        "fighter",
        F.col("win_streak").alias("streak"),
        "wins",
        "losses",
        "opponent",
        F.coalesce("__ow", F.lit(0)).cast("long").alias("opponent_wins"),
        F.coalesce("__ol", F.lit(0)).cast("long").alias("opponent_losses"),
    )

"""Declared schemas of the stored tables and the stat column families.

Bouts store each per-side statistic as a ``_1`` / ``_2`` column pair.  The
career features are built from 19 of those pairs (the 38 own-and-received
``STATS``); the two percentage pairs are only used to recover takedown
attempts.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Per-side counting statistics, in stored order of their column pairs.
COUNT_STATS = ["knock_down", "sig_strikes", "total_strike", "takedowns", "submission_attempt", "reversals"]
PERCENT_STATS = ["sig_strike_perc", "takedown_perc"]
TARGETS = ["head", "body", "leg", "distance", "clinch", "ground"]
BREAKDOWN_STATS = [f"sig_{t}_{k}" for t in TARGETS for k in ("landed", "attempted")]

# The 19 own statistics used by the career features, in feature order.
OWN_STATS = COUNT_STATS + ["control_time"] + BREAKDOWN_STATS
RECEIVED_STATS = [f"{s}_received" for s in OWN_STATS]
# The 38 statistics (own, then received) summed into career rates.
STATS = OWN_STATS + RECEIVED_STATS

BOUT_HEADER = [
    ("id", T.LongType()),
    ("event_url", T.StringType()),
    ("event_name", T.StringType()),
    ("event_date", T.StringType()),
    ("win", T.BooleanType()),
    ("winner", T.StringType()),
    ("fighter1", T.StringType()),
    ("fighter2", T.StringType()),
    ("weight_class", T.StringType()),
    ("title_fight", T.BooleanType()),
    ("performance_bonus", T.BooleanType()),
    ("win_method_type", T.StringType()),
    ("round_", T.IntegerType()),
    ("time_minutes", T.IntegerType()),
    ("time_seconds", T.IntegerType()),
]


def _pair(name: str, dtype: T.DataType) -> list[tuple[str, T.DataType]]:
    return [(f"{name}_1", dtype), (f"{name}_2", dtype)]


BOUT_STAT_COLUMNS: list[tuple[str, T.DataType]] = (
    [c for s in COUNT_STATS for c in _pair(s, T.IntegerType())]
    + [c for s in PERCENT_STATS for c in _pair(s, T.IntegerType())]
    + _pair("control_time", T.StringType())
    + [c for s in BREAKDOWN_STATS for c in _pair(s, T.IntegerType())]
)

BOUTS = T.StructType([T.StructField(n, t, True) for n, t in BOUT_HEADER + BOUT_STAT_COLUMNS])

FIGHTERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("fighter_url", T.StringType()),
        T.StructField("fighter_name", T.StringType()),
        T.StructField("fighter_record", T.StringType()),
        T.StructField("height", T.StringType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("reach", T.IntegerType()),
        T.StructField("stance", T.StringType()),
        T.StructField("date_of_birth", T.StringType()),
        T.StructField("slpm", T.DoubleType()),
        T.StructField("td_avg", T.DoubleType()),
        T.StructField("strike_acc", T.DoubleType()),
        T.StructField("td_acc", T.DoubleType()),
        T.StructField("sapm", T.DoubleType()),
        T.StructField("td_def", T.DoubleType()),
        T.StructField("strike_def", T.DoubleType()),
        T.StructField("sub_avg", T.DoubleType()),
    ]
)

NAME_ALIASES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("weight_class", T.StringType()),
        T.StructField("canonical", T.StringType()),
    ]
)

ODDS_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("payload", T.StringType()),
    ]
)

CRAWL_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

MATCHUP_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("fighter1", T.StringType()),
        T.StructField("fighter2", T.StringType()),
        T.StructField("date1", T.DateType()),
        T.StructField("date2", T.DateType()),
    ]
)

RUN_METRICS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("train_accuracy", T.DoubleType()),
        T.StructField("test_accuracy", T.DoubleType()),
        T.StructField("roc_auc", T.DoubleType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "bouts": BOUTS,
    "fighters": FIGHTERS,
    "name_aliases": NAME_ALIASES,
    "odds_snapshots": ODDS_SNAPSHOTS,
    "crawl_pages": CRAWL_PAGES,
    "matchup_requests": MATCHUP_REQUESTS,
    "run_metrics": RUN_METRICS,
}

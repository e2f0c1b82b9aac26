"""How two fighters did against each other and against the opponents they share.

All meetings of two fighters become one row with a running record by day, so a
record before any date is read from that row.  Of the two fighters of a request,
the one with fewer opponents names the candidates, and each is looked up in the
other's record.  A very busy fighter's list is so only read beside another busy one's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.functions import normalize_name


def pair_records(labels: DataFrame) -> DataFrame:
    """``fighter, opponent, days``: for each day they met, the bouts and the fighter's wins on it.

    ``labels`` has the ``balanced_bout_labels`` layout.  Bouts against oneself
    or against a missing name are left out.
    """
    side = lambda me, other, win: F.struct(F.col(me).alias("fighter"), F.col(other).alias("opponent"), win.alias("won"))
    both = F.array(side("fighter1", "fighter2", F.col("win") == 1), side("fighter2", "fighter1", F.col("win") == 0))
    sides = labels.filter("fighter1 <> fighter2").select("event_date", F.inline(both))
    by_day = sides.groupBy("fighter", "opponent", "event_date").agg(F.count("*").alias("bouts"), F.count_if("won").alias("wins"))
    return by_day.groupBy("fighter", "opponent").agg(F.collect_list(F.struct("event_date", "bouts", "wins")).alias("days"))


def _before(days: str, date: str, count: str) -> Column:
    """Sum of ``count`` over the ``days`` before ``date``; 0 without any."""
    total = f"aggregate({days}, 0L, (n, d) -> n + IF(d.event_date < {date}, d.{count}, 0L))"
    return F.coalesce(F.expr(total), F.lit(0).cast("long"))


def common_opponents(requests: DataFrame, pairs: DataFrame) -> DataFrame:
    """``meetings, wins1, wins2, shared, score1, score2`` of each request (``pairs`` as in ``pair_records``).

    Each side knows its bouts before its own date; meetings are before both.  A
    score is the mean, over the shared opponents, of the share of wins against each.
    """
    asked = requests.select(
        "request_id", normalize_name("fighter1").alias("fighter1"), normalize_name("fighter2").alias("fighter2"), "date1", "date2"
    )
    known = asked.filter("fighter1 IS NOT NULL AND fighter2 IS NOT NULL AND date1 IS NOT NULL AND date2 IS NOT NULL")
    opponents = pairs.groupBy("fighter").agg(F.count("*").alias("n"))
    for side in (1, 2):  # a fighter without bouts drops out, as nothing is shared
        known = known.join(opponents.select(F.col("fighter").alias(f"fighter{side}"), F.col("n").alias(f"n{side}")), f"fighter{side}")
    first = F.col("n1") <= F.col("n2")
    pick = lambda one, other: F.when(first, F.col(one)).otherwise(F.col(other))
    known = known.select(
        "request_id",
        first.alias("first"),
        pick("fighter1", "fighter2").alias("few"),
        pick("fighter2", "fighter1").alias("many"),
        pick("date1", "date2").alias("few_date"),
        pick("date2", "date1").alias("many_date"),
    )
    of_few = pairs.select(F.col("fighter").alias("few"), "opponent", F.col("days").alias("few_days"))
    of_many = pairs.select(F.col("fighter").alias("many"), "opponent", F.col("days").alias("many_days"))
    met = known.join(of_few, "few").select(
        "request_id", "first", "many", "opponent", "many_date",
        _before("few_days", "few_date", "bouts").alias("few_bouts"), _before("few_days", "few_date", "wins").alias("few_wins"),
    )
    both = met.filter("few_bouts > 0 AND opponent <> many").join(of_many, ["many", "opponent"]).select(
        "request_id", "first", (F.col("few_wins") / F.col("few_bouts")).alias("few_share"),
        _before("many_days", "many_date", "bouts").alias("many_bouts"), _before("many_days", "many_date", "wins").alias("many_wins"),
    ).filter("many_bouts > 0").withColumn("many_share", F.col("many_wins") / F.col("many_bouts"))
    scores = both.groupBy("request_id").agg(
        F.count("*").alias("shared"),
        F.avg(F.when(F.col("first"), F.col("few_share")).otherwise(F.col("many_share"))).alias("score1"),
        F.avg(F.when(F.col("first"), F.col("many_share")).otherwise(F.col("few_share"))).alias("score2"),
    )
    direct = pairs.withColumnsRenamed({"fighter": "fighter1", "opponent": "fighter2"})
    asked = asked.join(direct, ["fighter1", "fighter2"], "left").withColumn(
        "until", F.when(F.col("date1").isNotNull() & F.col("date2").isNotNull(), F.least("date1", "date2"))
    )
    met = asked.select("request_id", _before("days", "until", "bouts").alias("meetings"), _before("days", "until", "wins").alias("wins1"))
    return met.join(scores, "request_id", "left").select(
        "request_id",
        "meetings",
        "wins1",
        (F.col("meetings") - F.col("wins1")).alias("wins2"),
        F.coalesce("shared", F.lit(0)).cast("long").alias("shared"),
        "score1",
        "score2",
    )

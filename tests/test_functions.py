"""Cleaning expressions on made-up text, including malformed and missing values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ringside.functions import (
    control_seconds,
    event_date,
    fight_duration,
    height_cm,
    normalize_name,
    profile_date,
    record_losses,
    record_wins,
    safe_ratio,
    takedowns_attempted,
)


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_names_and_clock(spark):
    assert _one(spark, normalize_name, ["  Ann   Example ", "Bea\tEx", None, ""]) == ["Ann Example", "Bea Ex", None, ""]
    assert _one(spark, control_seconds, ["3:10", " 0:05 ", "--", None, "x:10", "12:3"]) == [190, 5, 0, 0, 0, 723]


def test_dates(spark):
    got = _one(spark, event_date, ["March 01 2020", "March 1 2020", "February 30 2020", None, "2020-03-01"])
    assert got == [dt.date(2020, 3, 1), None, None, None, None]
    got = _one(spark, profile_date, ["Jul 04 1990", " Jul 04 1990 ", "--", "Feb 31 1990", None])
    assert got == [dt.date(1990, 7, 4), dt.date(1990, 7, 4), None, None, None]


def test_heights_and_records(spark):
    got = _one(spark, height_cm, ["5' 11\"", "6' 0\"", "--", None, "5'11\""])
    assert [None if g is None else round(g, 4) for g in got] == [180.34, 182.88, None, None, None]
    records = ["Record: 10-2-0", "Record: 7-3-1 (1 NC)", "--", None]
    assert _one(spark, record_wins, records) == [10, 7, None, None]
    assert _one(spark, record_losses, records) == [2, 3, None, None]


def test_ratios_and_duration(spark):
    df = spark.createDataFrame(
        [(1, 3, 60.0, 2, 4, 30), (2, 0, 0.0, 1, 0, 0), (3, 4, None, 3, 2, 59)],
        "i int, landed int, pct double, round_ int, minutes int, seconds int",
    )
    rows = df.orderBy("i").select(
        safe_ratio("landed", "pct").alias("r"),
        takedowns_attempted("landed", "pct").alias("att"),
        fight_duration("round_", "minutes", "seconds").alias("dur"),
    ).collect()
    assert [r["r"] for r in rows] == [0.05, None, None]
    assert [r["att"] for r in rows] == [5.0, 0.0, 0.0]
    assert [r["dur"] for r in rows] == [9.5, 0.0, 12.98]

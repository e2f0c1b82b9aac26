"""The skew-safe operators agree with a brute-force pass over each key's rows.

Input rows are made up for the test: one hot key holding most rows, several
rows on one day (so the in-day ordering matters), NULL values, a NULL key and
a NULL day.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
from pyspark.sql import functions as F

from ringside.operators import prior
from ringside.operators.prior import PriorSpec, in_parts, prior_state


def _rows(seed: int = 7, n: int = 400) -> list[tuple]:
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        day = None if rnd.random() < 0.02 else dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 40))
        value = None if rnd.random() < 0.15 else float(rnd.randint(-5, 20))
        flag = rnd.random() < 0.3
        out.append((i, key, day, rnd.randint(0, 3), value, flag))
    return out


def _naive(rows: list[tuple], depth: int) -> dict[int, dict]:
    """Per key, sort by (day, tie, id) and scan the earlier rows directly."""
    df = pd.DataFrame(rows, columns=["id", "k", "d", "tie", "v", "flag"])
    df["_kk"] = df["k"].fillna("\0null")
    df["_dd"] = df["d"].map(lambda d: -1 if d is None else d.toordinal())
    out = {}
    for _, g in df.groupby("_kk", sort=False):
        g = g.sort_values(by=["_dd", "tie", "id"])
        recs = g.to_dict("records")
        for i, r in enumerate(recs):
            before = recs[:i]
            vals = [b["v"] for b in before if b["v"] is not None and not math.isnan(b["v"])]
            pos = [j + 1 for j, b in enumerate(before) if b["flag"]]
            lags = {}
            for k in range(1, depth + 1):
                v = before[-k]["v"] if len(before) >= k else None
                lags[f"v_lag{k}"] = None if v is None or (isinstance(v, float) and math.isnan(v)) else v
            out[r["id"]] = {
                "_pos": i + 1,
                "total": float(sum(vals)),
                "n": len(vals),
                "best": max(vals) if vals else None,
                "worst": min(vals) if vals else None,
                "last_flag": pos[-1] if pos else None,
                **lags,
            }
    return out


def test_prior_state_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id int, k string, d date, tie int, v double, flag boolean")
    spec = PriorSpec(
        sums={"total": F.col("v")},
        counts={"n": F.col("v")},
        maxes={"best": F.col("v")},
        mins={"worst": F.col("v")},
        lasts={"v": F.col("v")},
        positions={"last_flag": F.col("flag")},
        depth=3,
    )
    got = prior_state(df, "k", "d", ["tie", "id"], spec).collect()
    want = _naive(rows, 3)
    assert len(got) == len(rows)
    for r in got:
        exp = want[r["id"]]
        for name, value in exp.items():
            assert r[name] == value, (r["id"], name, r[name], value)


def test_prior_state_of_busy_entities_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prior, "PART_ROWS", 12)
    test_prior_state_matches_brute_force(spark)


def test_prior_state_shuffles_rows_once_where_no_entity_is_busy(spark):
    df = spark.createDataFrame(_rows(), "id int, k string, d date, tie int, v double, flag boolean")
    spec = PriorSpec(sums={"total": F.col("v")}, lasts={"v": F.col("v")}, positions={"last_flag": F.col("flag")}, depth=3)
    got = prior_state(df, "k", "d", ["tie", "id"], spec)
    assert len(got.collect()) == 400
    plan = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def _two_passes(df):
    """The largest count of earlier flags that any earlier row had, and the days of the passes' latest rows."""
    parted, by = in_parts(df, "k", "d")
    one = prior_state(parted, "k", "d", ["tie", "id"], PriorSpec(sums={"flags": F.col("flag").cast("int")}),
                      position_col="_pos1", prev_bucket_col="_day1", parted_by=by)
    return prior_state(one, "k", "d", ["tie", "id"], PriorSpec(maxes={"most": "flags"}, lasts={"flags": "flags"}), parted_by=by)


def test_a_pass_over_another_shuffles_nothing_again(spark, monkeypatch):
    rows = _rows()
    df = spark.createDataFrame(rows, "id int, k string, d date, tie int, v double, flag boolean")
    got = _two_passes(df)
    found = {r["id"]: r.asDict() for r in got.collect()}
    plan = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange hashpartitioning") == 1
    seen = {}
    for i, key, *_ in sorted(rows, key=lambda r: (r[2] or dt.date.min, r[3], r[0])):
        earlier = seen.setdefault(key, [])
        flags = sum(f for f, _ in earlier)
        assert (found[i]["flags"], found[i]["most"]) == (flags, max((n for _, n in earlier), default=None))
        assert found[i]["flags_lag1"] == (earlier[-1][1] if earlier else None) and found[i]["_pos"] == found[i]["_pos1"]
        earlier.append((rows[i][5], flags))
    monkeypatch.setattr(prior, "PART_ROWS", 12)
    busy = _two_passes(df)
    assert "__part" in busy.columns and {r["id"]: r.asDict() for r in busy.drop("__k", "__part").collect()} == found


def test_prior_state_rejects_clashing_names(spark):
    df = spark.createDataFrame([(1, "a", dt.date(2020, 1, 1), 1.0)], "id int, k string, d date, total double")
    try:
        prior_state(df, "k", "d", ["id"], PriorSpec(sums={"total": F.col("total")}))
    except ValueError:
        return
    raise AssertionError("clash not reported")


def test_prior_state_rejects_names_that_are_not_identifiers(spark):
    df = spark.createDataFrame([(1, "a", dt.date(2020, 1, 1), 1.0)], "id int, k string, d date, v double")
    try:
        prior_state(df, "k", "d", ["id"], PriorSpec(sums={"total v": F.col("v")}))
    except ValueError:
        return
    raise AssertionError("odd name not reported")

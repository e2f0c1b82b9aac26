"""Jobs store and move no more of a career than they need, and find the same values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ringside import jobs
from ringside.operators.unpivot import unpivot_sides
from ringside.plans import career, cleaning, matchups
from ringside.schemas import STATS
from ringside.sources import tables
from tests.conftest import table_dir


@pytest.fixture
def own_tables(spark, tmp_path):
    """A copy of the smallest tables, for which nothing is stored yet."""
    for name in ("bouts", "fighters", "name_aliases", "matchup_requests"):
        spark.read.parquet(f"{table_dir('sf0.001')}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def stored(spark, root, name, inputs=jobs.BOUT_TABLES):
    return tables.kept(spark, f"{jobs._kept_home(spark, root, inputs)}/{name}")


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_side_reads_only_the_columns_asked_for(spark, tmp_path):
    spark.createDataFrame([(1, "a", "b", 5, 6), (2, None, "c", None, 7)], "id long, f1 string, f2 string, s1 int, s2 int").write.parquet(
        f"{tmp_path}/pairs")
    pairs = spark.read.parquet(f"{tmp_path}/pairs")
    sides = unpivot_sides(pairs, ["id"], {"f": F.col("f1"), "s": F.col("s1")}, {"f": F.col("f2"), "s": F.col("s2")})
    assert {tuple(r) for r in sides.collect()} == {(1, "a", 5), (1, "b", 6), (2, None, None), (2, "c", 7)}
    names = sides.select("f")
    assert sorted(map(str, names.toPandas()["f"])) == ["None", "a", "b", "c"]
    plan = names._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<f1:string,f2:string>" in plan


def test_state_is_stored_as_whole_totals_and_read_as_it_was(spark, own_tables):
    read = jobs.compact_state(spark, own_tables)
    types = dict(stored(spark, own_tables, "compact_state").dtypes)
    assert {types[f"{s}_per_minute"] for s in STATS} == {"bigint"}
    worked_out = career.compact_state(jobs._side_rows(spark, own_tables))
    assert read.dtypes == worked_out.dtypes and read.count() > 0 and same(read, worked_out)


def test_counts_and_extremes_need_no_stored_state(spark, own_tables):
    queries = [jobs.outside_record, jobs.career_extremes, jobs.matchup_three_view]
    alone = [query(spark, own_tables).localCheckpoint() for query in queries]
    assert stored(spark, own_tables, "compact_state") is None
    assert stored(spark, own_tables, "extended_state", jobs.STATE_TABLES) is None
    jobs.compact_state(spark, own_tables)
    jobs.extended_state_store(spark, own_tables)
    for query, rows in zip(queries, alone):
        assert rows.count() > 0 and same(rows, query(spark, own_tables)), query.__name__


def test_only_bouts_that_share_day_and_names_are_shuffled_whole(spark):
    # Made up for the test: bout 1 was scraped twice, 3 differs from it in a value, and 5 and 6 lack names.
    rows = [(2, "2020-03-01", "a", "b", 7), (1, "2020-03-01", "a", "b", 7), (3, "2020-03-01", "a", "b", None),
            (4, "2020-03-02", "a", "b", 7), (5, None, None, None, 1), (6, None, None, None, 1)]
    bouts = spark.createDataFrame(rows, "bout_id long, event_date string, fighter1 string, fighter2 string, strikes int")
    found = cleaning.one_of_each(bouts)
    assert {(r["bout_id"], r["strikes"]) for r in found.collect()} == {(1, 7), (3, None), (4, 7), (5, 1)}
    once, merged = found._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")
    assert "LeftAnti" in once and "LeftSemi" in merged


def test_requests_need_the_careers_of_their_fighters_alone(spark, own_tables):
    queries = [jobs.conform_features, jobs.matchup_diff, jobs.state_as_of_requests]
    alone = [query(spark, own_tables).localCheckpoint() for query in queries]
    assert stored(spark, own_tables, "compact_state") is None
    assert stored(spark, own_tables, "snapshot_table", jobs.STATE_TABLES) is None
    jobs.snapshot_table(spark, own_tables)
    for query, rows in zip(queries, alone):
        assert rows.count() > 0 and same(rows, query(spark, own_tables)), query.__name__


def test_training_rows_move_only_states_whose_bout_has_both_profiles(spark, monkeypatch):
    moved, diff = [], matchups.state_diff
    monkeypatch.setattr(matchups, "state_diff", lambda labels, state, restore: moved.append(state) or diff(labels, state, restore))
    values = [f"CAST(bout_id AS DOUBLE) AS `{f}`" for f in career.COMPACT_FEATURES]
    sides = [(1, "a", "b"), (1, "b", "a"), (2, "a", "c"), (2, "c", "a"), (3, "a", "d"), (3, "d", "a")]
    state = spark.createDataFrame(sides, "bout_id long, fighter string, opponent string").selectExpr("*", *values)
    labels = state.filter("fighter = 'a'").selectExpr("bout_id", "DATE'2020-03-01' AS event_date", "fighter AS fighter1",
                                                      "opponent AS fighter2", "1 AS win")
    profile = spark.createDataFrame([("a", 180.0), ("b", 175.0), ("c", None)], "fighter string, height_cm double").selectExpr(
        "*", "180D AS reach", "DATE'1990-01-01' AS date_of_birth", "1L AS wins_outside", "0L AS losses_outside")
    assert [r["bout_id"] for r in matchups.compact_training_set(labels, state, profile).collect()] == [1]
    assert sorted(r["fighter"] for r in moved[0].collect()) == ["a", "b"]


def test_training_row_losses_move_no_features(spark, own_tables, monkeypatch):
    kept = {r["bout_id"] for r in jobs.compact_training_set(spark, own_tables).collect()}
    monkeypatch.setattr(matchups, "state_diff", None)
    losses = jobs.training_row_losses(spark, own_tables)
    assert {r["bout_id"] for r in losses.filter("outcome = 'kept'").collect()} == kept != set()

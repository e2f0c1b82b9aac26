"""Keyed appends add nothing twice and read only what may hold their keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ringside.sources import tables


@pytest.fixture
def target(spark, tmp_path):
    """A table of ten appends, 2,000 keys each."""
    path = f"{tmp_path}/target"
    for n in range(10):
        rows = spark.range(2000 * n, 2000 * (n + 1)).select("id", F.concat(F.lit("k"), "id").alias("name"))
        tables.append_new_rows(spark, rows.coalesce(1), path, ["id", "name"])
    return path


def _rows_scanned(df) -> int:
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.length()))


def test_only_new_keys_are_added(spark, target):
    rows = spark.createDataFrame([(5, "k5"), (5, "other"), (None, "x"), (19_999, "k19999"), (20_000, "k20000")], "id long, name string")
    added = tables.append_new_rows(spark, rows, target, ["id", "name"])
    assert added.columns == rows.columns
    assert {tuple(r) for r in added.collect()} == {(5, "other"), (None, "x"), (20_000, "k20000")}
    assert tables.append_new_rows(spark, rows, target, ["id", "name"]).isEmpty()
    assert spark.read.parquet(target).count() == 20_003


def test_a_small_append_skips_parts_without_its_keys(spark, target):
    stored = spark.read.parquet(target)
    asked = stored.filter("id IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 2001)").select(tables.KEY_HASH)
    found = tables.possible_repeats(stored, asked)
    assert found.count() == 13
    assert _rows_scanned(tables.possible_repeats(stored, asked).select("id", "name")) <= 3 * 2000


def test_a_large_append_compares_with_the_whole_table(spark, target):
    rows = spark.range(18_000, 22_000).select("id", F.concat(F.lit("k"), "id").alias("name"))
    assert tables.append_new_rows(spark, rows, target, ["id", "name"]).agg(F.min("id"), F.count("*")).first() == (20_000, 2000)


def test_rows_stored_without_a_hash_are_found(spark, tmp_path):
    path = f"{tmp_path}/older"
    spark.range(50).write.parquet(path)
    assert [r[0] for r in tables.append_new_rows(spark, spark.range(49, 52), path, ["id"]).orderBy("id").collect()] == [50, 51]

"""Header CSV export and seeding keep awkward text and numbers intact."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from ringside import jobs, schemas
from ringside.plans.round_trip import round_trip_table
from ringside.sources import csv_files
from ringside.sources.csv_files import export_csv, read_csv

# Made-up profile rows with the text that breaks naive CSV: commas, inch marks,
# apostrophes, a line break, padding spaces, non-ASCII letters, NULLs.
PROFILES = [
    (1, "http://example.test/f/1", "José O'Neil ", "Record: 10-2-0", "5' 11\"", 155, 72, "Orthodox", "Jul 01 1990",
     4.5, 1.25, 0.5, 0.4, 3.1, 0.7, 0.6, 0.3),
    (2, "http://example.test/f/2", "Smith, John", "Record: 3-1-0 (1 NC)", "--", None, None, None, "--",
     None, 0.0, 1e-12, 123456789.123, -0.0, 1.0, 0.0, 2.5),
    (3, "http://example.test/f/3", "Line\nBreak  Doubled", "", "6' 0\"", 205, 80, "Southpaw", "Feb 30 1985",
     0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8),
    (4, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None),
]


def test_round_trip_loses_nothing(spark):
    home = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp")
    df = spark.createDataFrame(PROFILES, schemas.FIGHTERS)
    report = round_trip_table(spark, "fighters", df, schemas.FIGHTERS, f"{home}/csv", f"{home}/seeded")
    rows = report.collect()
    assert {r["column_name"] for r in rows} == {f.name for f in schemas.FIGHTERS.fields}
    assert all(r["rows_out"] == r["rows_in"] == len(PROFILES) for r in rows)
    assert [r for r in rows if r["mismatches"]] == []
    seeded = spark.read.parquet(f"{home}/seeded").filter(F.col("id") == 3).first()
    assert seeded["fighter_name"] == "Line\nBreak  Doubled"
    assert seeded["height"] == "6' 0\""


def test_seed_replaces_table_and_ignores_index(spark):
    home = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp")
    df = spark.createDataFrame(PROFILES, schemas.FIGHTERS)
    with_index = df.select(F.col("id").alias("index"), *df.columns)
    with_index.write.mode("overwrite").option("header", "true").option("escape", '"').csv(f"{home}/with_index")
    back = read_csv(spark, f"{home}/with_index", schemas.FIGHTERS)
    assert back.columns == [f.name for f in schemas.FIGHTERS.fields]
    assert back.count() == len(PROFILES)

    export_csv(df.filter(F.col("id") <= 2), f"{home}/first")
    export_csv(df, f"{home}/second")
    first = round_trip_table(spark, "fighters", df.filter(F.col("id") <= 2), schemas.FIGHTERS, f"{home}/a",
                             f"{home}/seed")
    assert first.first()["rows_in"] == 2
    second = round_trip_table(spark, "fighters", df, schemas.FIGHTERS, f"{home}/b", f"{home}/seed")
    assert second.first()["rows_in"] == len(PROFILES)


def test_raw_tables_round_trip(spark, odd_dir):
    report = jobs.csv_round_trip(spark, odd_dir)
    rows = report.collect()
    assert len(rows) == len(schemas.BOUTS.fields) + len(schemas.FIGHTERS.fields)
    assert [r for r in rows if r["mismatches"] or r["rows_out"] != r["rows_in"]] == []


def test_long_tables_go_to_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 2)
    df = spark.createDataFrame(PROFILES + [(5, *PROFILES[0][1:])], schemas.FIGHTERS).coalesce(1)
    export_csv(df, f"{tmp_path}/csv")
    assert len(list(tmp_path.glob("csv/*.csv"))) == 3
    assert sorted(r["id"] for r in read_csv(spark, f"{tmp_path}/csv", schemas.FIGHTERS).collect()) == [1, 2, 3, 4, 5]

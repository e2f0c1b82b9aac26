"""Jobs that keep tables from run to run, tables stored as folders, and per-iteration model quality."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from ringside import jobs
from ringside.plans import cleaning

TABLES = ["bouts", "fighters", "name_aliases", "odds_snapshots", "crawl_pages"]


@pytest.fixture(scope="module")
def folder_tables(spark, odd_dir, tmp_path_factory):
    """The small tables, each stored as a folder of several part files."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def _rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_tables_stored_as_folders(spark, folder_tables):
    quotes = jobs.odds_current_ingest(spark, folder_tables)
    assert _rows(jobs.stream_odds_ingest(spark, folder_tables).select(*quotes.columns)) == _rows(quotes) != []
    bouts = jobs.ingest_bout_pages(spark, folder_tables)
    streamed = jobs.stream_page_ingest(spark, folder_tables)
    assert _rows(streamed) == _rows(bouts.select(*streamed.columns)) != []


def test_ingest_again_adds_nothing(spark, folder_tables):
    for job in (jobs.odds_current_ingest, jobs.ingest_bout_pages, jobs.ingest_fighter_pages):
        first = _rows(job(spark, folder_tables))
        assert first == _rows(job(spark, folder_tables)) != []


def test_renamed_men_stay_in_the_cohort(spark, odd_dir):
    bouts, aliases = jobs._bouts(spark, odd_dir), jobs._aliases(spark, odd_dir)
    clean = jobs._clean(spark, odd_dir).filter("weight_class IS NOT NULL AND NOT contains(weight_class, 'Women')")
    men = clean.select(F.explode(F.array("fighter1", "fighter2")).alias("fighter")).filter("fighter IS NOT NULL").distinct()
    cohort = cleaning.renamed_mens_cohort(cleaning.apply_name_aliases(bouts, aliases))
    assert men.join(cohort, "fighter", "left_anti").isEmpty()
    women = bouts.filter("contains(weight_class, 'Women')").select(F.explode(F.array("fighter1", "fighter2")).alias("fighter"))
    assert women.join(cohort, "fighter", "left_anti").count() > 0

"""Tables and models that are computed once and read by later jobs until their inputs change."""

from __future__ import annotations

import os

import pytest

from ringside import jobs, schemas
from ringside.plans import career, cleaning

TABLES = ["bouts", "fighters", "name_aliases", "crawl_pages", "matchup_requests"]


@pytest.fixture
def own_tables(spark, small_dir, tmp_path):
    """A copy of the small tables that a test may add to."""
    for name in TABLES:
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_refreshed_state_equals_one_computed_from_all_bouts(spark, own_tables):
    changes = jobs.refresh_career_state(spark, own_tables)
    arrived = spark.read.schema(schemas.BOUTS).parquet(jobs._lasting_path(spark, own_tables, "ingested_bouts"))
    both = jobs._bouts(spark, own_tables).unionByName(arrived)
    whole = career.compact_state(career.side_rows(cleaning.clean_bouts(both, jobs._aliases(spark, own_tables)))).toPandas()
    old = jobs.compact_state(spark, own_tables).toPandas()
    key = ["bout_id", "fighter"]
    whole, old = whole.set_index(key).sort_index(), old.set_index(key).sort_index()
    assert whole.index.is_unique and old.index.is_unique
    common = whole.index.intersection(old.index)
    a, b = whole.loc[common, career.COMPACT_FEATURES].astype(float), old.loc[common, career.COMPACT_FEATURES].astype(float)
    differs = ~(((a - b).abs() <= 1e-9 * b.abs()) | (a.isna() & b.isna())).all(axis=1)
    want = {(*k, "added") for k in whole.index.difference(old.index)}
    want |= {(*k, "removed") for k in old.index.difference(whole.index)} | {(*k, "changed") for k in common[differs]}
    rows = changes.collect()
    assert {(r["bout_id"], r["fighter"], r["change"]) for r in rows} == want and len(rows) == len(want) > 0
    assert {r["change"] for r in rows} >= {"added", "changed"}
    assert sorted(map(str, jobs.refresh_career_state(spark, own_tables).collect())) == sorted(map(str, rows))

"""Stored profiles against the newest values of their pages."""

from __future__ import annotations

import pandas as pd

from ringside import jobs


def test_stored_tables_are_updated_once(spark, small_dir):
    first = jobs.refresh_fighter_profiles(spark, small_dir).toPandas()
    again = jobs.refresh_fighter_profiles(spark, small_dir).toPandas()
    order = ["fighter_url", "field"]
    pd.testing.assert_frame_equal(first.sort_values(order, ignore_index=True), again.sort_values(order, ignore_index=True))
    updated, stored = jobs.refreshed_fighters(spark, small_dir).toPandas(), jobs._fighters(spark, small_dir).toPandas()
    assert sorted(updated.id) == sorted(stored.id) and list(updated.columns) == list(stored.columns)
    for url, field, _, new in first.itertuples(index=False):
        assert {str(v).removesuffix(".0") for v in updated[updated.fighter_url == url][field]} == {new}
    print(len(first), "changed fields")

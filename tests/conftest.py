"""Shared fixtures: one local Spark session and the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable; the small ``odd`` set (nulls, repeated
rows and keys) sits beside them.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from ringside.session import local_session

TABLES = ["bouts", "fighters", "name_aliases", "odds_snapshots", "crawl_pages", "matchup_requests", "run_metrics"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    base = data_root()
    path = os.path.join(base, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(base.rstrip("/")), name)
    return path


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="ringside-tests")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ringside-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return table_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return table_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= 1e-6 + 1e-6 * abs(b)
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, keys: list[str]) -> int:
    """Compare a Spark result with a DuckDB query keyed by ``keys``; returns the row count."""
    got = spark_df.toPandas()
    want = duck(folder).execute(sql).df()
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (set(cols) ^ set(want.columns))
    want = want[cols]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got = got.sort_values(keys, kind="stable").reset_index(drop=True)
    want = want.sort_values(keys, kind="stable").reset_index(drop=True)
    bad = []
    for c in cols:
        for i, (a, b) in enumerate(zip(got[c].tolist(), want[c].tolist())):
            a = None if (a is not None and isinstance(a, float) and math.isnan(a) and not isinstance(b, float)) else a
            if hasattr(a, "item"):
                a = a.item()
            if hasattr(b, "item"):
                b = b.item()
            if _is_na(a):
                a = None
            if _is_na(b):
                b = None
            if hasattr(a, "date") and not hasattr(b, "date"):
                pass
            if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
                a, b = str(a)[:10], str(b)[:10]
            if not _close(a, b):
                bad.append((c, i, a, b))
                break
    assert not bad, f"mismatches (column, row, got, expected): {bad[:10]}"
    return len(got)


def _is_na(v) -> bool:
    try:
        import pandas as pd

        return v is not None and not isinstance(v, (list, dict)) and bool(pd.isna(v))
    except (TypeError, ValueError):
        return False

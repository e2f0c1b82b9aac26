"""Join-side sizing: broadcast only what is proven small, else let Spark shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (in rows) that is shipped to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def is_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether a count proves that ``df`` has at most ``limit`` rows."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when a count proves it has at most ``limit`` rows.

    Above the limit the frame is returned as is and the join planner (with
    adaptive execution) picks a shuffle join.  Meant for lookup tables that
    grow slowly with the data, such as the namesake alias list.
    """
    return F.broadcast(df) if is_small(df, limit) else df

"""Two-sided records to one row per side, in a single scan without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_sides(df: DataFrame, shared: list[str], side1: dict[str, Column], side2: dict[str, Column]) -> DataFrame:
    """One row per side: ``shared`` columns plus the side's own named values.

    ``side1`` and ``side2`` map output names to the expressions giving that
    side's value.  Each value is a column of its own, so a job that needs a few
    of them reads only these.
    """
    numbered = df.select("*", F.explode(F.array(F.lit(1), F.lit(2))).alias("__side"))
    first = F.col("__side") == 1
    return numbered.select(*shared, *[F.when(first, side1[n]).otherwise(side2[n]).alias(n) for n in side1])

"""Dense positions in a global order, without sorting the table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringside.sources.tables import store


def numbered(df: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """``df`` with ``name``, each row's position from 0 in ``order``.

    Rows are sorted across partitions and stored, which fixes their places; the
    sizes of the partitions, one row for each, then turn places into positions.
    """
    placed = store(df.orderBy(*order).withColumn("__place", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("__part", F.shiftright("__place", 33))
    sizes = placed.groupBy("__part").agg(F.count("*").alias("__n"))
    starts = sizes.select("__part", (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__start"))
    position = F.col("__start") + F.col("__place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(starts), "__part").withColumn(name, position).drop("__part", "__place", "__start")

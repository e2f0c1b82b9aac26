"""CSV round trip of the raw tables: export, seed back, and prove nothing was lost.

The raw scraped tables are exchanged as header CSV files.  This job writes
each table to CSV, seeds a fresh copy of the table from those files
(replacing any copy seeded before) and reconciles the seeded copy with the
original on its id, per column.  Empty text and NULL cannot be told apart in
CSV and count as equal; everything else must come back exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringside.operators.reconcile import reconcile
from ringside.sources.csv_files import export_csv, seed_from_csv

ROUND_TRIP_COLUMNS = ["table_name", "column_name", "rows_out", "rows_in", "mismatches"]


def round_trip_table(spark: SparkSession, name: str, df: DataFrame, schema: T.StructType, csv_path: str,
                     seed_path: str, key: str = "id") -> DataFrame:
    """Export ``df`` to ``csv_path``, seed ``seed_path`` from it and count per-column differences.

    A row lost or gained on the way counts as a mismatch in every column.
    """
    original = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    export_csv(original, csv_path)
    seeded = seed_from_csv(spark, csv_path, schema, seed_path)
    counts = original.agg(F.count(F.lit(1)).alias("rows_out")).crossJoin(
        seeded.agg(F.count(F.lit(1)).alias("rows_in"))
    )
    cols = [f.name for f in schema.fields]
    per_column = reconcile(original, seeded, [key], rtol=0.0, atol=0.0, blank_is_null=True, columns=cols)
    return per_column.crossJoin(counts).select(
        F.lit(name).alias("table_name"),
        "column_name",
        "rows_out",
        "rows_in",
        (F.col("mismatches") + F.col("missing_rows") + F.col("extra_rows")).alias("mismatches"),
    )

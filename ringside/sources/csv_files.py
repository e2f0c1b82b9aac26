"""Header CSV export of stored tables, and seeding tables back from such files.

Bout and profile text holds commas, double quotes (heights are written
``5' 11"``), apostrophes, non-ASCII letters and leading or trailing spaces, so
the files use RFC 4180 quoting: a field with a comma, quote or line break is
quoted and an inner quote is doubled.  Spark's CSV defaults differ (backslash
escapes, trimmed whitespace on write), so every reader and writer here sets
the options explicitly and both directions use the same ones.

Reading applies the declared schema, so no type inference pass runs over the
files.  A column named ``index`` (a pandas row number left in older exports)
is dropped on export and ignored on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringside.sources.tables import overwrite_table

INDEX_COLUMN = "index"
# Text may hold line breaks, so a task reads whole files; more rows than this go to a further file.
ROWS_PER_FILE = 100_000

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` (without an ``index`` column) as header CSV files at ``path``."""
    if INDEX_COLUMN in df.columns:
        df = df.drop(INDEX_COLUMN)
    df.write.mode("overwrite").options(**_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Header CSV files at ``path`` in the declared ``schema``.

    Columns are matched by the header names, so a file with an extra
    ``index`` column (or columns in another order) still reads into the
    declared layout.
    """
    header = spark.read.options(**_OPTIONS).option("multiLine", "true").csv(path).columns
    wanted = {f.name for f in schema.fields}
    as_text = T.StructType([T.StructField(c, T.StringType()) for c in header])
    raw = spark.read.options(**_OPTIONS).option("multiLine", "true").schema(as_text).csv(path)
    present = [c for c in header if c in wanted]
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def seed_from_csv(spark: SparkSession, path: str, schema: T.StructType, table_path: str) -> DataFrame:
    """Replace the table at ``table_path`` with the CSV files at ``path``; returns the new table."""
    overwrite_table(read_csv(spark, path, schema), table_path)
    return spark.read.schema(schema).parquet(table_path)

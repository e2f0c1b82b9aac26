"""Readers and writers of the stored tables.

Tables live as one Parquet dataset per name under a root folder
(``<root>/<name>.parquet``).  Reads apply the declared schema from
``ringside.schemas`` so a drifted file fails loudly instead of silently
changing types, and NaN doubles become NULL once, at ingest.

Where a job takes a root folder, it also takes several (``Root``): the later
ones hold rows that belong to the first one's tables, such as ingested bouts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringside import schemas
from ringside.functions import control_seconds, event_date
from ringside.session import work_dir


Root = str | tuple[str, ...]


def folders(root: Root) -> tuple[str, ...]:
    return (root,) if isinstance(root, str) else tuple(root)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Rows in a file of a kept table at most, so that later jobs read it with many tasks even if few wrote it.
FILE_ROWS = 50_000
# Hash of an appended row's key, stored with it, and how many of them an append looks up one by one.
KEY_HASH = "__key_hash"
LOOKUP_KEYS = 1000


def _file_system(spark: SparkSession, path: str):
    """A path and its file system, on whatever storage it lies."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_paths(spark: SparkSession, root: Root, name: str) -> list[str]:
    """Where the rows of table ``name`` lie: in the first folder, and in each later one that has the table."""
    first, *more = (table_path(folder, name) for folder in folders(root))
    return [first, *(path for path in more if exists(spark, path))]


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _file_system(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever storage it lies."""
    hadoop_path, fs = _file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def read_table(spark: SparkSession, root: Root, name: str) -> DataFrame:
    """Scan a stored table with its declared schema (or as stored if undeclared)."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*table_paths(spark, root, name))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace floating NaN by NULL in every double or float column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def load_raw(spark: SparkSession, root: Root) -> tuple[DataFrame, DataFrame]:
    """The two raw scraped tables, bouts and fighters, typed and NaN-free."""
    return nan_to_null(read_table(spark, root, "bouts")), nan_to_null(read_table(spark, root, "fighters"))


def typed_bouts(bouts: DataFrame) -> DataFrame:
    """Raw bouts in declared types: one row per stored row, nothing merged.

    ``id`` becomes ``bout_id``, ``event_date`` a date ('March 01 2020' text;
    anything else NULL) and the two control times whole seconds ('--', NULL
    or bad text give 0).  Every other column keeps its stored value.
    """
    out = []
    for name in bouts.columns:
        if name == "id":
            out.append(F.col("id").alias("bout_id"))
        elif name == "event_date":
            out.append(event_date("event_date").alias("event_date"))
        elif name in ("control_time_1", "control_time_2"):
            out.append(control_seconds(name).alias(name))
        else:
            out.append(F.col(name))
    return bouts.select(*out)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` (rows and schema)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new stored table under the checkpoint folder and read it back.

    Cuts the lineage: later steps read the written columns instead of
    recomputing the windows, and a lost executor costs a re-read, not a
    recompute of the whole career state.
    """
    path = work_dir(df.sparkSession, name)
    overwrite_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def content_tag(spark: SparkSession, root: Root, names: tuple[str, ...]) -> str:
    """Changes whenever a file of the tables ``names`` does: a hash of all paths, sizes and times of change."""
    files = spark.read.format("binaryFile").load([path for n in names for path in table_paths(spark, root, n)])  # contents are not read
    one = F.xxhash64("path", "length", F.unix_micros("modificationTime"))
    found = files.agg(F.hex(F.bit_xor(one)).alias("tag"), F.count("*").alias("files")).first()
    return f"{found['tag']}-{found['files']}"


def _finished(spark: SparkSession, pattern: str) -> list[str]:
    """The tables among the paths ``pattern`` that were written to the end, in order of their names."""
    hadoop_path, fs = _file_system(spark, f"{pattern}/_SUCCESS")
    return sorted(found.getPath().getParent().toString() for found in fs.globStatus(hadoop_path) or [])


def keep_path(spark: SparkSession, home: str, build: Callable[[], DataFrame], name: str = "") -> str:
    """Path of the table that an earlier run finished under ``home``; if there is none, ``build()`` is stored there.

    Each attempt writes to a folder of its own, so one that broke off is never
    read.  ``name`` is the table's name in that folder, if it is to have one.
    """
    done = _finished(spark, f"{home}/*{name}")
    if not done:
        build().write.option("maxRecordsPerFile", FILE_ROWS).parquet(f"{home}/{uuid.uuid4().hex}{name}")
        done = _finished(spark, f"{home}/*{name}")
    return done[0]


def kept(spark: SparkSession, home: str) -> DataFrame | None:
    """The table that an earlier run finished under ``home``, if there is one."""
    done = _finished(spark, f"{home}/*")
    return spark.read.parquet(done[0]) if done else None


def keep(spark: SparkSession, home: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``keep_path``."""
    return spark.read.parquet(keep_path(spark, home, build))


def publish(spark: SparkSession, home: str, root: Root) -> None:
    """Make ``root`` what ``published`` returns from now on.

    The folders are named in one small table, numbered upwards.  Readers see it
    once it is complete, so they go from all old tables to all new ones in one step.
    """
    if published(spark, home) == folders(root):
        return
    done = _finished(spark, f"{home}/*")
    number = int(done[-1].rsplit("/", 1)[1]) + 1 if done else 0
    spark.createDataFrame([(list(folders(root)),)], "folders array<string>").write.parquet(f"{home}/{number:012d}")


def published(spark: SparkSession, home: str) -> Root | None:
    """The folders published last under ``home``."""
    done = _finished(spark, f"{home}/*")
    return tuple(spark.read.parquet(done[-1]).first()["folders"]) if done else None


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when none is stored yet."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def possible_repeats(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``stored`` that may have a key of ``rows``; both carry the hashes of their keys (``KEY_HASH``).

    A few hashes (up to ``LOOKUP_KEYS``) become equality filters, so that Parquet
    skips every row group whose Bloom filter holds none of them.  For more, all of
    ``stored`` is returned.  Rows stored without a hash are always returned.
    """
    asked = [r[0] for r in rows.select(KEY_HASH).distinct().limit(LOOKUP_KEYS + 1).collect()]
    if len(asked) > LOOKUP_KEYS:
        return stored
    # Longer lists would reach Parquet only as a range from the smallest to the largest.
    tests = [F.col(KEY_HASH).isin(asked[at : at + 10]) for at in range(0, len(asked), 10)] or [F.lit(False)]
    while len(tests) > 1:  # a shallow tree
        tests = [reduce(Column.__or__, tests[at : at + 2]) for at in range(0, len(tests), 2)]
    # Rows without a hash are a scan of their own: a Bloom filter can't rule out NULL.
    return stored.filter(tests[0]).unionAll(stored.filter(F.col(KEY_HASH).isNull()))


def append_new_rows(spark: SparkSession, new_rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append the rows whose key is not stored at ``path`` yet; return the added rows.

    The anti-join on the key makes a rerun, or a restart after a stop, add
    nothing twice.  The added rows are written aside first, so that they are
    those of the table as it was before this append.  A small append reads only
    the parts of the table that may hold its keys.
    """
    rows = _materialize(spark, new_rows.withColumn(KEY_HASH, F.xxhash64(*key)), path)
    existing = possible_repeats(read_if_exists(spark, path, rows.schema), rows)
    fresh = rows.join(existing.select(*key), on=[rows[k].eqNullSafe(existing[k]) for k in key], how="left_anti")
    fresh = _materialize(spark, fresh, path)
    writer = fresh.write.mode("append").option(f"parquet.bloom.filter.enabled#{KEY_HASH}", "true")
    writer.option(f"parquet.bloom.filter.expected.ndv#{KEY_HASH}", str(max(fresh.count(), 1))).parquet(path)
    return fresh.drop(KEY_HASH)


def _materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` next to ``path`` as a staging table and read it back."""
    staging = f"{path.rstrip('/')}__staging/{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(staging)
    return spark.read.schema(df.schema).parquet(staging)

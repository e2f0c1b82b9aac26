"""Helpers shared by the text operators: stored steps and plain document columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.operators.numbering import numbered
from ringside.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on the shared checkpoint storage and read it back.

    This cuts the lineage: a lost executor costs a re-read, and values that
    depend on partitioning (row numbers, for instance) are fixed once.
    """
    path = work_dir(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` as UTF-8 bytes; a null text is empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def shuffle_tasks(df: DataFrame) -> int:
    """The session's number of shuffle partitions, the least number of buckets for grouped work."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def without(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not among those that ``find(docs)`` returns.

    Where ids repeat or are null, ``find`` gets the rows under numbers of their
    own, in the order of their ids and texts.  So a row goes only for its own
    text, never for that of another row with its id, and of rows stored twice
    one can stay.  The found ids are stored first, so that their size decides how
    they are joined.
    """
    columns = docs.columns
    if not docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        docs = numbered(docs.withColumn("__doc_id", F.col("doc_id")), [F.col("doc_id").asc_nulls_last(), "text"], "doc_id")
    left = docs.join(stored(find(docs).select("doc_id"), "dropped"), "doc_id", "left_anti")
    return left.withColumn("doc_id", F.col("__doc_id")).select(columns) if "__doc_id" in docs.columns else left.select(columns)

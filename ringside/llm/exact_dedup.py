"""Exact duplicates by deterministic block naming.

Every text, with its white space deleted, is cut into blocks of a fixed number
of bytes.  The distinct blocks are sorted and numbered; then adjacent pairs of
numbers are numbered in turn, until each document is left with one number.
Two documents get the same number if and only if their texts are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.llm.common import stored

BLOCK_BYTES = 16 * 1024
_DOC = ["doc_id", "text_sha256", "n_chars"]


def _bodies(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    body = F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").cast("binary")
    return docs.select("doc_id", F.length(text).alias("n_chars"), body.alias("body"))


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """``pos``, ``block`` and its ``address`` (SHA-256) for each block of each document."""
    last = F.greatest(F.octet_length("body") - 1, F.lit(0)) / block_bytes
    cut = _bodies(docs).select("*", F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("pos"))
    block = F.expr(f"substring(body, pos * {block_bytes} + 1, {block_bytes})")
    return cut.withColumn("block", block).withColumn("address", F.unhex(F.sha2("block", 256)))


def _numbered(distinct: DataFrame, by: list[str], keep: list[Column | str], name: str) -> DataFrame:
    """Sort distinct rows and number them; storing the result fixes the numbers."""
    return stored(
        distinct.sortWithinPartitions(*by).select(*keep, F.monotonically_increasing_id().alias("name")), name
    )


def name_documents(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document with its identity (``level``, ``name``), equal only for equal texts.

    Columns: ``doc_id``, ``text_sha256`` (of the text without white space),
    ``n_chars`` (code points of the original), ``level``, ``name``.  A null
    text is empty.  Rows that repeat a document in full count once.
    Blocks travel once, to be sorted; after that each is known by its digest,
    and the job fails, rather than merge texts, if two blocks share a digest.
    """
    names = _numbered(
        _blocks(docs, block_bytes).select("address", "block").distinct(), ["address", "block"], ["address"], "blocks"
    )
    if not names.groupBy("address").count().filter("count > 1").isEmpty():
        raise ValueError("two different blocks have the same SHA-256")
    places = _blocks(docs, block_bytes).select(
        "doc_id", F.sha2("body", 256).alias("text_sha256"), "n_chars", "pos", "address"
    )
    done, level = [], 0
    rows = places.join(names, "address").select(*_DOC, "pos", "name")
    while True:
        found = rows.groupBy(*_DOC).agg(F.sort_array(F.collect_set(F.struct("pos", "name")))["name"].alias("names"))
        found = stored(found, "names")
        done.append(found.filter("size(names) = 1").select(*_DOC, F.lit(level).alias("level"), F.col("names")[0].alias("name")))
        found = found.filter("size(names) > 1")
        if found.isEmpty():
            break
        pairs = "transform(sequence(0, size(names) - 1, 2), i -> struct(names[i] AS a, coalesce(get(names, i + 1), -1L) AS b))"
        pairs = found.select(*_DOC, F.posexplode(F.expr(pairs)).alias("pos", "pair")).select(*_DOC, "pos", "pair.*")
        names = _numbered(pairs.select("a", "b").distinct(), ["a", "b"], ["a", "b"], "pairs")
        rows, level = pairs.join(names, ["a", "b"]).select(*_DOC, "pos", "name"), level + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionAll(more)
    return out


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which row stays of each group of equal texts.

    Texts are equal when they are identical without white space.  The row with
    the most code points stays, then the one with the smallest ``doc_id``.
    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``
    for every document.  Other columns of ``docs`` are not read.
    """
    named = name_documents(docs, block_bytes)
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("minus_id")))
    groups = stored(named.groupBy("level", "name").agg(best.alias("best"), F.count("*").alias("group_size")), "groups")
    return named.join(groups, ["level", "name"]).select(
        "doc_id",
        (-F.col("best.minus_id")).alias("keep_id"),
        "group_size",
        (F.col("doc_id") == -F.col("best.minus_id")).alias("kept"),
        "text_sha256",
    )

"""Mix sources to target weights by repeating or thinning documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringside.llm.common import stored

MAX_REPEATS = 3.0
WEIGHTS = (1, 2, 3)


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words for each source of ``sizes`` (``source``, ``size``).

    Sources in code-point order, null last, take the weights in turn.  Targets
    share the sum of all sizes by weight; a target above ``max_repeats`` times
    its source stops there and the rest is shared again among the others.
    """
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    placed = stored(
        totals.orderBy(F.col("source").asc_nulls_last()).withColumn("place", F.monotonically_increasing_id()), "order"
    )
    part = F.shiftright("place", 33)
    before = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = before.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    rank = F.col("before") + F.col("place") % F.lit(1 << 33)
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * max_repeats
    sources = stored(
        placed.withColumn("part", part)
        .join(F.broadcast(before), "part")  # a row for each sorted partition
        .select("source", "source_size", limit.alias("limit"), weight.cast("double").alias("weight")),
        "weights",
    )
    per_weight, full = 0.0, -1
    while True:
        stopped = F.col("limit") <= F.col("weight") * per_weight
        s = sources.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(stopped, F.col("limit")).otherwise(0.0)).alias("used"),
            F.sum(F.when(stopped, 0.0).otherwise(F.col("weight"))).alias("weight"),
            F.count_if(stopped).alias("full"),
        ).first()
        if s["full"] == full or not s["weight"]:
            break
        full, per_weight = s["full"], (s["all"] - s["used"]) / s["weight"]
    return sources.select("source", "source_size", F.least("limit", F.col("weight") * per_weight).alias("target"))


def with_copies(docs: DataFrame, targets: DataFrame, seed: int = 7) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, how often the mix takes the document.

    A source's rate is its target over its size.  A document is taken
    floor(rate) times, and once more with the probability that is left, decided
    by a hash of its ``doc_id`` and ``seed``, so reruns agree.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = targets.select(F.col("source").alias("_of"), "source_size", "target", rate.alias("_rate"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    copies = F.floor("_rate") + (draw < F.col("_rate") - F.floor("_rate")).cast("long")
    mixed = docs.join(rates, docs["source"].eqNullSafe(F.col("_of")))
    return mixed.withColumn("copies", copies).drop("_of", "_rate")


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS, seed: int = 7
) -> DataFrame:
    """What the mix takes of each document: ``doc_id, source, size, source_size, target, copies, taken``.

    ``taken`` is ``copies`` times the size in words.  A null or empty text has size 0.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    mixed = with_copies(sizes, source_targets(sizes, weights, max_repeats), seed)
    return mixed.withColumn("taken", F.col("copies") * F.col("size"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with the same columns."""
    own = docs.select("doc_id", "source", "text", F.struct("*").alias("_row"))
    targets = source_targets(docs.select("source", word_count(F.col("text")).alias("size")), weights, max_repeats)
    taken = with_copies(own, targets, seed).filter("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")).select("_row.*")

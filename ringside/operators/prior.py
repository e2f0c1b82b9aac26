"""State over each entity's earlier rows, split so a hot entity never lands in one task.

``prior_state`` answers "what had happened to this entity before this row?"
for running sums, running extremes, the latest few values and the position of
the latest row matching a predicate.  Rows of an entity are ordered by a
coarse *bucket* column (a date) and then by tie-break columns.

A plain ``Window.partitionBy(entity)`` sends every row of an entity to one
task; when one fighter holds a large share of all bouts, that task is the
whole job.  So entities with more than ``PART_ROWS`` rows are busy, and are
cut into parts of consecutive whole buckets:

1. rows are partitioned by ``(entity, part)``, in the only shuffle of all
   rows; an entity that isn't busy is one part, and its state is complete;
2. each part of a busy entity is reduced to one summary row (count, sums,
   extremes, its last few rows);
3. a window over these summaries gives the totals of all earlier parts, which
   are stored and joined back on ``(entity, part)``, as the rows already lie.

State over state (the mean of a running ratio, say) takes a pass on top of
another: ``in_parts`` shuffles the rows once, and each pass gets them as they lie.

The largest group that a task sees is a part: about ``PART_ROWS`` rows, and
more only where one entity has more in one bucket (a fighter's bouts on one day).

All frames are ROWS frames that exclude the current row, so the result for a
row never depends on that row or on later rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.operators.sizing import BROADCAST_ROW_LIMIT, broadcast_if_small
from ringside.sources.tables import store

# Output names become parts of SQL text, so they must be plain identifiers.
_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
# An entity with more rows than this is cut into parts of about as many.
PART_ROWS = 10_000
# Totals of earlier parts are wide rows; up to this many are sent to every executor.
BROADCAST_PARTS = 10_000
# Frame of the rows before the current one.
_EARLIER = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass
class PriorSpec:
    """What to compute over each row's strictly earlier rows.

    sums:      name -> value; sum of the non-NULL values (0 when none).
    counts:    name -> value; number of non-NULL values.
    maxes:     name -> value; largest non-NULL value (NULL when none).
    mins:      name -> value; smallest non-NULL value (NULL when none).
    lasts:     name -> value; values of the latest ``depth`` earlier rows,
               output as ``<name>_lag1`` .. ``<name>_lag<depth>``.
    positions: name -> predicate; 1-based position of the latest earlier row
               where the predicate holds (NULL when none).

    A value is an expression or the name of a column, which is then read in
    place; a wide row is not made wider by copies.
    """

    sums: dict[str, Column | str] = field(default_factory=dict)
    counts: dict[str, Column | str] = field(default_factory=dict)
    maxes: dict[str, Column | str] = field(default_factory=dict)
    mins: dict[str, Column | str] = field(default_factory=dict)
    lasts: dict[str, Column | str] = field(default_factory=dict)
    positions: dict[str, Column | str] = field(default_factory=dict)
    depth: int = 1


def _q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def _part_starts(df: DataFrame, key: str, bucket: str) -> DataFrame | None:
    """The buckets with which the parts of each busy entity begin: ``__e`` and the array ``__starts``.  None if none is busy.

    Both are structs, which are never NULL, so plain equality finds rows without an entity too.
    """
    entity, day = F.struct(F.col(key).alias("v")).alias("__e"), F.struct(F.col(bucket).alias("v")).alias("__d")
    rows = df.select(entity, day)
    busy = rows.groupBy("__e").agg(F.count("*").alias("__n")).filter(F.col("__n") > PART_ROWS).select("__e")
    found = busy.limit(BROADCAST_ROW_LIMIT + 1).count()
    if not found:
        return None
    small = found <= BROADCAST_ROW_LIMIT
    days = rows.join(F.broadcast(busy) if small else busy, "__e", "left_semi").groupBy("__e", "__d").agg(F.count("*").alias("__n"))
    upto = days.selectExpr("*", "sum(__n) OVER (PARTITION BY __e ORDER BY __d) AS __upto")
    parts = upto.groupBy("__e", F.expr(f"(__upto - 1) DIV {PART_ROWS}").alias("__at")).agg(F.min("__d").alias("__d"))
    starts = parts.groupBy("__e").agg(F.collect_list("__d").alias("__starts"))
    return F.broadcast(starts) if small else starts


def in_parts(df: DataFrame, key: str, bucket: str) -> tuple[DataFrame, list[str]]:
    """``df`` with each part of an entity in one partition, and the columns that tell the parts apart.

    They are ``key`` alone where no entity is busy, else two more columns.
    """
    starts = _part_starts(df, key, bucket)
    if starts is None:
        return df.repartition(_q(key)), [key]
    # As a struct the entity is never NULL, so a join on it keeps the windows' partitioning.
    keyed = df.select("*", F.struct(F.col(key).alias("v")).alias("__k"))
    keyed = keyed.join(starts, F.col("__k") == F.col("__e"), "left")
    part = f"size(filter(__starts, __s -> __s <= struct({_q(bucket)} AS v)))"
    part = f"CASE WHEN __starts IS NULL THEN 0 ELSE {part} END AS __part"
    return keyed.selectExpr(*[_q(c) for c in df.columns], "__k", part).repartition("__k", "__part"), ["__k", "__part"]


def prior_state(
    df: DataFrame,
    key: str,
    bucket: str,
    order: list[str],
    spec: PriorSpec,
    position_col: str = "_pos",
    prev_bucket_col: str = "_prev_bucket",
    parted_by: list[str] | None = None,
) -> DataFrame:
    """Add the state of each row's earlier rows (same ``key``) to ``df``.

    Rows are ordered by ``bucket`` then ``order``, SQL sort items such as
    ``"opponent ASC NULLS LAST"``; ``order`` must make that order total within
    a key.  Besides the outputs named in ``spec`` the result carries
    ``position_col`` (1-based position of the row within its key) and
    ``prev_bucket_col`` (bucket of the latest earlier row).

    Rows from ``in_parts`` come with the columns it returned as ``parted_by``.
    They aren't shuffled again, and the result keeps these columns.

    The window and aggregate expressions are handed to Spark as SQL text in a
    few bulk calls: a wide spec has hundreds of them, and building each as a
    separate Column costs several round trips to the JVM.
    """
    depth = max(1, spec.depth)
    cols = df.columns
    outputs = set(spec.sums) | set(spec.counts) | set(spec.maxes) | set(spec.mins) | set(spec.positions)
    outputs |= {f"{n}_lag{i}" for n in spec.lasts for i in range(1, depth + 1)}
    clash = outputs & set(cols)
    if clash:
        raise ValueError(f"prior_state outputs clash with input columns: {sorted(clash)}")
    odd = sorted(n for n in outputs if not _IDENTIFIER.fullmatch(n))
    if odd:
        raise ValueError(f"prior_state output names must be plain identifiers: {odd}")
    values: dict[str, Column] = {}

    def source(kind: str, exprs: dict[str, Column | str]) -> dict[str, str]:
        """SQL name of the column that holds each value."""
        values.update({f"__{kind}_{name}": expr for name, expr in exprs.items() if isinstance(expr, Column)})
        return {name: _q(expr) if isinstance(expr, str) else f"__{kind}_{name}" for name, expr in exprs.items()}

    sums, counts = source("s", spec.sums), source("c", spec.counts)
    maxes, mins, hits = source("x", spec.maxes), source("n", spec.mins), source("p", spec.positions)
    if spec.lasts:
        # One struct, so that a row's latest values are one column for each step back.
        latest = [F.col(_q(expr)) if isinstance(expr, str) else expr for expr in spec.lasts.values()]
        values["__l"] = F.struct(*[value.alias(name) for name, value in zip(spec.lasts, latest)])

    # Values are worked out behind the shuffle, which thus carries the input columns alone.
    parted, parted_by = (df, parted_by) if parted_by else in_parts(df, key, bucket)
    base, group = parted.select("*", *[e.alias(n) for n, e in values.items()]), [_q(c) for c in parted_by]

    ordered = f"OVER (PARTITION BY {', '.join(group)} ORDER BY {', '.join([_q(bucket), *order])}"
    row_level = [f"row_number() {ordered}) AS __r", f"lag({_q(bucket)}, 1) {ordered}) AS __wb"]
    row_level += [f"sum({c}) {ordered} {_EARLIER}) AS __ws_{n}" for n, c in sums.items()]
    row_level += [f"count({c}) {ordered} {_EARLIER}) AS __wc_{n}" for n, c in counts.items()]
    row_level += [f"max({c}) {ordered} {_EARLIER}) AS __wx_{n}" for n, c in maxes.items()]
    row_level += [f"min({c}) {ordered} {_EARLIER}) AS __wn_{n}" for n, c in mins.items()]
    row_level += [f"lag(__l, {i}) {ordered}) AS __wl{i}" for i in range(1, depth + 1) if spec.lasts]
    rows = base.selectExpr("*", *row_level)
    if spec.positions:
        rows = rows.selectExpr("*", *[f"CASE WHEN {c} THEN __r END AS __wr_{n}" for n, c in hits.items()])
        rows = rows.selectExpr("*", *[f"max(__wr_{n}) {ordered} {_EARLIER}) AS __wp_{n}" for n in spec.positions])

    out = [_q(c) for c in cols]
    if parted_by == [key]:
        out += [f"CAST(__r AS BIGINT) AS {_q(position_col)}", f"__wb AS {_q(prev_bucket_col)}"]
        out += [f"coalesce(__ws_{n}, 0) AS {_q(n)}" for n in spec.sums]
        out += [f"__wc_{n} AS {_q(n)}" for n in spec.counts]
        out += [f"__wx_{n} AS {_q(n)}" for n in spec.maxes]
        out += [f"__wn_{n} AS {_q(n)}" for n in spec.mins]
        out += [f"CAST(__wp_{n} AS BIGINT) AS {_q(n)}" for n in spec.positions]
        out += [f"__wl{i}.{_q(n)} AS {_q(f'{n}_lag{i}')}" for n in spec.lasts for i in range(1, depth + 1)]
        return rows.selectExpr(*out)

    # One summary row per part of a busy entity.
    aggs = ["count(1) AS __cnt", f"max({_q(bucket)}) AS __last"]
    aggs += [f"sum({c}) AS __bs_{n}" for n, c in sums.items()]
    aggs += [f"count({c}) AS __bc_{n}" for n, c in counts.items()]
    aggs += [f"max({c}) AS __bx_{n}" for n, c in maxes.items()]
    aggs += [f"min({c}) AS __bn_{n}" for n, c in mins.items()]
    aggs += [f"max(__wr_{n}) AS __bp_{n}" for n in spec.positions]
    if spec.lasts:
        aggs.append(f"slice(array_sort(collect_list(CASE WHEN __m - __r < {depth} THEN struct(__m - __r AS i, __l AS l) END)), 1, {depth}).l AS __tail")
    busy = rows.filter("__part > 0")
    if spec.lasts:
        busy = busy.selectExpr("*", "count(1) OVER (PARTITION BY __k, __part) AS __m")
    parts = busy.groupBy("__k", "__part").agg(*[F.expr(a) for a in aggs])

    by_part = "OVER (PARTITION BY __k ORDER BY __part"
    prefix = [f"coalesce(sum(__cnt) {by_part} {_EARLIER}), 0) AS __off", f"lag(__last, 1) {by_part}) AS __pb"]
    prefix += [f"sum(__bs_{n}) {by_part} {_EARLIER}) AS __ps_{n}" for n in spec.sums]
    prefix += [f"sum(__bc_{n}) {by_part} {_EARLIER}) AS __pc_{n}" for n in spec.counts]
    prefix += [f"max(__bx_{n}) {by_part} {_EARLIER}) AS __px_{n}" for n in spec.maxes]
    prefix += [f"min(__bn_{n}) {by_part} {_EARLIER}) AS __pn_{n}" for n in spec.mins]
    if spec.lasts:
        earlier = ", ".join(f"coalesce(lag(__tail, {j}) {by_part}), slice(__tail, 1, 0))" for j in range(1, depth + 1))
        prefix.append(f"slice(concat({earlier}), 1, {depth}) AS __ptail")
    part_prefix = parts.selectExpr("__k", "__part", *[f"__bp_{n}" for n in spec.positions], *prefix)
    if spec.positions:
        part_prefix = part_prefix.selectExpr(
            "*", *[f"max(__off + __bp_{n}) {by_part} {_EARLIER}) AS __pp_{n}" for n in spec.positions]
        )

    # Stored, so that a pass on top of this one doesn't work them out again.
    part_prefix = broadcast_if_small(store(part_prefix, "earlier_parts"), BROADCAST_PARTS)
    # Rows of entities that aren't busy find no prefix.
    joined = rows.join(part_prefix, on=["__k", "__part"], how="left").withColumn("__off", F.coalesce("__off", F.lit(0)))
    out.append(f"__off + __r AS {_q(position_col)}")
    out.append(f"CASE WHEN __r > 1 THEN __wb ELSE __pb END AS {_q(prev_bucket_col)}")
    out += [f"coalesce(__ps_{n}, 0) + coalesce(__ws_{n}, 0) AS {_q(n)}" for n in spec.sums]
    out += [f"coalesce(__pc_{n}, 0) + __wc_{n} AS {_q(n)}" for n in spec.counts]
    out += [f"greatest(__px_{n}, __wx_{n}) AS {_q(n)}" for n in spec.maxes]
    out += [f"least(__pn_{n}, __wn_{n}) AS {_q(n)}" for n in spec.mins]
    out += [f"greatest(__pp_{n}, __off + __wp_{n}) AS {_q(n)}" for n in spec.positions]
    out += [
        f"CASE WHEN __r > {i} THEN __wl{i}.{_q(n)} ELSE get(__ptail, {i} - __r).{_q(n)} END AS {_q(f'{n}_lag{i}')}"
        for n in spec.lasts
        for i in range(1, depth + 1)
    ]
    return joined.selectExpr(*out)

"""Secrets in texts, with weak candidates confirmed by the parts they belong to.

Clear patterns are reported by themselves.  A short password, or a bare key of
40 characters, is only a weak candidate: it counts when an access identifier or
an endpoint stands within the same scope of the text, as in a pasted
configuration.  All steps are DataFrame expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringside.llm.common import stored

_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGN = rf"(?:(?i:password|passwd|secret|token|api_?key)){_VALUE}[A-Za-z0-9+/_.=-]+"
#: What each kind of part looks like.
PARTS = {
    "assign": _ASSIGN,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "key": r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "user": rf"(?i:user_?name|user|login|account|client_?id){_VALUE}[A-Za-z0-9_.@-]{{3,}}",
    "endpoint": r"""[a-z][a-z0-9+]{1,15}://[^\x20\x09-\x0D"'<>]+""",
}
BASE = ["assign", "access", "hex"]
SCOPE = 300


def _matches(kind: str) -> Column:
    """Each match of a kind with the number of code points since the one before."""
    pattern = F.lit(PARTS[kind])
    found = F.regexp_extract_all("text", pattern, F.lit(0))
    gaps = F.split("text", PARTS[kind], -1)
    row = lambda text, i: F.struct(F.lit(kind).alias("kind"), i.alias("i"), F.length(F.get(gaps, i)).alias("gap"), text.alias("match"))
    return F.when(F.regexp_like("text", pattern), F.transform(found, row))


def credential_parts(docs: DataFrame) -> DataFrame:
    """``doc_id, kind, start, end, value_length`` of every part; positions in code points, ``end`` exclusive.

    ``value_length`` is the length of an assignment's value, else null.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = text.select("doc_id", *[_matches(k).alias(k) for k in PARTS])
    empty = "array()"
    rows = rows.select("doc_id", F.explode(F.concat(*[F.expr(f"coalesce({k}, {empty})") for k in PARTS])).alias("m"))
    rows = rows.select("doc_id", "m.*").distinct()
    before = Window.partitionBy("doc_id", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("match")).over(before)
    value = F.length(F.regexp_replace("match", rf"^(?i:password|passwd|secret|token|api_?key){_VALUE}", ""))
    return rows.select(
        "doc_id",
        "kind",
        (end - F.length("match")).alias("start"),
        end.alias("end"),
        F.when(F.col("kind") == "assign", value).alias("value_length"),
    )


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id, kind, start, end`` of every secret found.

    ``assign`` (values of 12 characters or more), ``access`` and ``hex`` stand
    by themselves.  ``linked`` is a weak candidate, a shorter assigned value of
    six characters or more or a bare key, with an identifier or an endpoint
    that starts at most ``scope`` code points away.  Parts meet in an interval
    join on stretches of text of that length, so a long document is spread too.
    """
    parts = stored(credential_parts(docs), "credential-parts")
    strong = parts.filter("kind IN ('access', 'hex') OR value_length >= 12").select("doc_id", "kind", "start", "end")
    stretch = F.floor(F.col("start") / scope)
    weak = parts.filter("kind = 'key' OR value_length BETWEEN 6 AND 11")
    weak = weak.withColumn("stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1))).alias("w")
    partner = parts.filter("kind IN ('access', 'user', 'endpoint')").withColumn("stretch", stretch).alias("p")
    near = F.abs(F.col("w.start") - F.col("p.start")) <= scope
    same = (F.col("w.doc_id") == F.col("p.doc_id")) & (F.col("w.stretch") == F.col("p.stretch"))
    linked = weak.join(partner, same & near, "left_semi").select("doc_id", F.lit("linked").alias("kind"), "start", "end")
    return strong.unionAll(linked.distinct())


def secret_report(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row for each document: counts of the clear kinds and its spans as ``kind:start:end``, by start.

    A null or empty text has none.  The spans of one document are gathered; no
    more than its text holds.
    """
    order = F.array_position(F.array(*map(F.lit, [*BASE, "linked"])), F.col("kind"))
    span = F.struct("start", order.alias("place"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    counts = [F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in BASE]
    base = F.collect_list(F.when(F.col("kind") != "linked", span))
    found = find_secrets(docs, scope).groupBy("doc_id").agg(*counts, base.alias("base"), F.collect_list(span).alias("spans"))
    joined = lambda c: F.coalesce(F.array_join(F.array_sort(c)["span"], ","), F.lit(""))
    return (
        docs.select("doc_id")
        .join(found, "doc_id", "left")
        .select(
            "doc_id",
            *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in BASE],
            F.sha2(joined(F.col("base")).cast("binary"), 256).alias("base_sha256"),
            joined(F.col("spans")).alias("spans"),
        )
    )

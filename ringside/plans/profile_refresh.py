"""Stored fighter profiles brought up to date from newer crawled pages.

Known profiles are never fetched anew by the ingest, so their records go stale.
Here each field of a profile takes its newest value that a page of the same URL
holds; what no page holds stays as it is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.functions import is_missing_text, normalize_name

#: Fields whose changes are reported.
FIELDS = ["fighter_name", "fighter_record", "height", "weight", "reach", "stance", "date_of_birth"]
#: Career rates; pages show the second group in percent, the stored table holds shares.
RATES = ["slpm", "sapm", "td_avg", "sub_avg"]
PERCENT_RATES = ["strike_acc", "strike_def", "td_acc", "td_def"]


def _text(field: str) -> Column:
    """The field as comparable text; NULL where it is missing."""
    text = F.col(field).cast("string")
    return F.when(~is_missing_text(text), normalize_name(text))


def newest_values(parsed: DataFrame) -> DataFrame:
    """For each profile URL the ``new`` value of every field: the newest page's that has one."""
    values = {f: _text(f) for f in FIELDS} | {r: F.col(r) for r in RATES} | {r: F.col(r) / 100 for r in PERCENT_RATES}
    newest = [F.max_by(v, F.when(v.isNotNull(), F.col("page_id"))).alias(f) for f, v in values.items()]
    named = parsed.filter(~is_missing_text("fighter_name")).groupBy("fighter_url").agg(*newest)
    return named.select("fighter_url", F.struct(*values).alias("new"))


def refreshed_fighters(fighters: DataFrame, newest: DataFrame) -> DataFrame:
    """``fighters`` with the newest values, under the old ids.

    Rows of one URL become alike: what no page has comes from the row with the
    smallest id, unless that one lacks it too.
    """
    changing = [*FIELDS, *RATES, *PERCENT_RATES]
    known = {f: _text(f).isNotNull() if f in FIELDS else F.col(f).isNotNull() & ~F.isnan(f) for f in changing}
    own = F.struct(*[F.when(known[f], F.col(f)).alias(f) for f in changing])
    first = fighters.join(newest, "fighter_url", "left_semi").groupBy("fighter_url").agg(F.min_by(own, "id").alias("first"))
    found = fighters.join(newest.join(first, "fighter_url"), "fighter_url", "left")
    value = lambda f, kind: F.coalesce(F.col(f"new.{f}").cast(kind), F.col(f"first.{f}"), F.col(f)).alias(f)
    return found.select(*[value(f.name, f.dataType) if f.name in changing else f.name for f in fighters.schema])


def profile_changes(fighters: DataFrame, newest: DataFrame) -> DataFrame:
    """``fighter_url, field, old_value, new_value`` of each reported field that a page changes."""
    old = F.struct(*[_text(f).alias(f) for f in FIELDS])
    stored = fighters.groupBy("fighter_url").agg(F.min_by(old, "id").alias("old"))
    fields = [F.struct(F.lit(f).alias("field"), F.col(f"old.{f}").alias("old_value"), F.col(f"new.{f}").alias("new_value")) for f in FIELDS]
    rows = stored.join(newest, "fighter_url").select("fighter_url", F.inline(F.array(*fields)))
    return rows.filter("new_value IS NOT NULL AND NOT new_value <=> old_value")

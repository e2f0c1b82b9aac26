"""Cleaning expressions for names, dates, clocks, heights, records and ratios.

Every function takes and returns a ``Column`` and uses only built-in Spark
expressions, so they stay inside whole-stage code generation.  Parsing uses
the ``try_`` forms: bad text becomes NULL instead of failing the job under
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the scraped tables use for "no value".
MISSING_TEXT = ["", "--", "---"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(c: str | Column) -> Column:
    """Trim outer white space and collapse inner runs to one space; case kept."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"^\s+|\s+$", ""), r"\s+", " ")


def is_missing_text(c: str | Column) -> Column:
    """True for NULL or for text that is blank or a dash sentinel after trimming."""
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return _col(c).isNull() | trimmed.isin(*MISSING_TEXT)


def event_date(c: str | Column) -> Column:
    """Event dates are stored as 'March 01 2020'; anything else is NULL."""
    text = _col(c)
    return F.when(
        text.rlike(r"^[A-Za-z]+ [0-9]{2} [0-9]{4}$"), F.try_to_date(text, "MMMM dd yyyy")
    )


def profile_date(c: str | Column) -> Column:
    """Birth dates are stored as 'Jul 04 1990'; '--' and impossible dates are NULL."""
    text = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(text.rlike(r"^[A-Za-z]{3} [0-9]{2} [0-9]{4}$"), F.try_to_date(text, "MMM dd yyyy"))


def control_seconds(c: str | Column) -> Column:
    """'m:ss' control time as whole seconds; '--', NULL and bad text are 0."""
    text = _col(c)
    pattern = r"^\s*([0-9]+):([0-9]{1,2})\s*$"
    minutes = F.regexp_extract(text, pattern, 1).try_cast("int")
    seconds = F.regexp_extract(text, pattern, 2).try_cast("int")
    return F.coalesce(minutes * 60 + seconds, F.lit(0)).cast("int")


def fight_duration(round_: str | Column, minutes: str | Column, seconds: str | Column) -> Column:
    """Minutes fought, assuming five-minute rounds, rounded to 2 places half-even."""
    total = (_col(round_) - 1) * 5 + _col(minutes) + _col(seconds) / F.lit(60.0)
    return F.bround(total.cast("double"), 2)


def height_cm(c: str | Column) -> Column:
    """Height text like 5' 11\" in centimetres; NULL when it does not parse."""
    pattern = r"([0-9]+)' ([0-9]+)\""
    feet = F.regexp_extract(_col(c), pattern, 1).try_cast("double")
    inches = F.regexp_extract(_col(c), pattern, 2).try_cast("double")
    return F.lit(30.48) * feet + F.lit(2.54) * inches


def record_wins(c: str | Column) -> Column:
    """First number of 'Record: W-L-D'."""
    return F.regexp_extract(_col(c), r"Record:\s*([0-9]+)-([0-9]+)", 1).try_cast("int")


def record_losses(c: str | Column) -> Column:
    """Second number of 'Record: W-L-D'; draws and no-contests are ignored."""
    return F.regexp_extract(_col(c), r"Record:\s*([0-9]+)-([0-9]+)", 2).try_cast("int")


def utc_date(time: str | Column) -> Column:
    """The date of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def age_years(birth: str | Column, on: str | Column) -> Column:
    """Whole days between the two dates divided by 365.25."""
    return F.datediff(_col(on), _col(birth)).cast("double") / F.lit(365.25)


def nz(c: str | Column) -> Column:
    """The value, with exactly zero replaced by one (a divisor guard)."""
    return F.when(_col(c) == 0, F.lit(1)).otherwise(_col(c))


def rate(num: str | Column, den: str | Column) -> Column:
    """num / max(den, 1): a count ratio that is 0 rather than undefined early on."""
    return _col(num).cast("double") / F.greatest(_col(den), F.lit(1)).cast("double")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def takedowns_attempted(landed: str | Column, percent: str | Column) -> Column:
    """Attempts recovered from landed takedowns and their success percentage.

    round(landed / (percent / 100)) with ties to even; 0 when the percentage
    is 0 or NULL (so bouts where every attempt failed lose their attempts).
    """
    pct = _col(percent).cast("double")
    attempts = F.bround(F.try_divide(_col(landed).cast("double"), pct / F.lit(100.0)), 0)
    return F.coalesce(F.when(pct != 0, attempts), F.lit(0.0))

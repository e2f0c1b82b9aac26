"""Column expressions used by the jobs; all are built-in Spark expressions."""

from ringside.functions.cleaning import (
    age_years,
    control_seconds,
    event_date,
    fight_duration,
    height_cm,
    is_missing_text,
    normalize_name,
    nz,
    profile_date,
    rate,
    record_losses,
    record_wins,
    safe_ratio,
    takedowns_attempted,
    utc_date,
)

__all__ = [
    "age_years",
    "control_seconds",
    "event_date",
    "fight_duration",
    "height_cm",
    "is_missing_text",
    "normalize_name",
    "nz",
    "profile_date",
    "rate",
    "record_losses",
    "record_wins",
    "safe_ratio",
    "takedowns_attempted",
    "utc_date",
]

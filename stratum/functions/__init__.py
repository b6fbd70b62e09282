"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from stratum.functions.expressions import (
    age_years,
    clean_code,
    first_of_month,
    months_between_whole,
    ratio,
    round_half_up,
    strip_cr,
    trim_spaces,
    yyyymmdd_to_date,
)

__all__ = [
    "age_years",
    "clean_code",
    "first_of_month",
    "months_between_whole",
    "ratio",
    "round_half_up",
    "strip_cr",
    "trim_spaces",
    "yyyymmdd_to_date",
]

"""Column expressions used across the jobs.

All of them compile to Catalyst expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operands of a ratio are read as decimals with six places and scaled to
# integers by one million before the integral division.
_RATIO_DECIMAL = "decimal(38,6)"
_UNIT = 10 ** 6


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, digits: int) -> Column:
    """Round half away from zero to ``digits`` places and return a double.

    Spark's ``round`` is HALF_UP on the decimal value, for decimals and for
    doubles (which it rounds through their shortest decimal representation).
    """
    return F.round(_col(c), digits).cast("double")


def ratio(numerator, denominator, digits: int, factor: int = 1) -> Column:
    """``factor * numerator / denominator`` rounded half away from zero, as a double.

    The rounding is decided on the exact quotient: both operands are scaled to
    integers (millionths) and the rounded quotient is one integral division,
    ``(2|a| * 10^digits * factor + |b|) div (2|b|)``.  Decimal division would
    first cut the quotient to a few places and could round twice.  The result
    is NULL when the denominator is NULL or zero.
    """
    a = (_col(numerator).cast(_RATIO_DECIMAL) * F.lit(_UNIT)).cast("decimal(38,0)")
    b = (_col(denominator).cast(_RATIO_DECIMAL) * F.lit(_UNIT)).cast("decimal(38,0)")
    scale = 10 ** digits
    top = F.abs(a) * F.lit(2 * scale * factor) + F.abs(b)
    rounded = F.call_function("div", top, F.abs(b) * F.lit(2))
    signed = F.when((a < 0) != (b < 0), -rounded).otherwise(rounded)
    return F.when(b != 0, signed / F.lit(scale)).cast("double")


def age_years(start, end) -> Column:
    """Whole years from ``start`` to ``end``, counted like an age.

    A year is complete on the same month and day; someone born on 29 February
    completes a year on 1 March in common years.
    """
    s, e = _col(start), _col(end)
    not_yet = (F.month(e) < F.month(s)) | (
        (F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s)))
    return (F.year(e) - F.year(s) - F.when(not_yet, 1).otherwise(0)).cast("int")


def months_between_whole(start, end) -> Column:
    """Whole months from ``start`` to ``end``, counted like an age."""
    s, e = _col(start), _col(end)
    months = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    return (months - F.when(F.dayofmonth(e) < F.dayofmonth(s), 1).otherwise(0)).cast("int")


def calendar_month_index(c) -> Column:
    """Months since year 0 of a date: consecutive calendar months differ by 1."""
    d = _col(c)
    return (F.year(d) * 12 + F.month(d) - 1).cast("int")


def first_of_month(c) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(c), "month")


def yyyymmdd_to_date(c) -> Column:
    """A ``yyyymmdd`` integer as a date; NULL when it is 0, not eight digits or invalid.

    Year, month and day are taken apart with integer arithmetic and the day is
    checked against the month's length, which is several times cheaper than
    parsing the number as text.  The nested conditions make sure ``make_date``
    only ever sees a valid date.
    """
    v = _col(c)
    year = (v / 10000).cast("int")
    month = ((v / 100).cast("int") % 100).cast("int")
    day = (v % 100).cast("int")
    eight_digits = (v >= 10000000) & (v <= 99999999)
    month_ok = (month >= 1) & (month <= 12)
    month_length = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(eight_digits & month_ok,
                  F.when((day >= 1) & (day <= month_length), F.make_date(year, month, day)))


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 only; other characters stay."""
    return F.trim(_col(c))


def strip_cr(c) -> Column:
    """Remove every carriage return."""
    return F.regexp_replace(_col(c), "\r", "")


def clean_code(c) -> Column:
    """A code with spaces trimmed and upper-cased, ready for mapping."""
    return F.upper(F.trim(_col(c)))


def map_codes(c, mapping: dict[str, str], default: str | None = "NA") -> Column:
    """Map cleaned codes to labels; codes outside ``mapping`` (and NULL) get ``default``."""
    code = _col(c)
    expr = None
    for key, label in mapping.items():
        expr = (F.when(code == key, label) if expr is None else expr.when(code == key, label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))

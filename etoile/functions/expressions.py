"""Column expressions shared by the warehouse operators.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and never calls back into Python.

Grades are exact two-decimal values.  Means and rates are therefore computed
from integer hundredths ("cents") and rounded with integer division, which
gives the same answer on every engine and every partitioning, where a
floating-point ``round(avg(x), 2)`` can flip on ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS_MARK = 10.0
#: Signs removed around codes typed by hand.
WHITE_SPACE = " \t\n\r\x0b\x0c\u00a0"
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(value: Column | str) -> Column:
    """A two-decimal grade as an exact count of hundredths (bigint)."""
    return F.round(_col(value) * 100).cast("long")


def int_div(num: Column, den: Column) -> Column:
    """Integer division of two integral columns (SQL ``div``)."""
    return F.call_function("div", num, den)


def rounded_ratio(num: Column | str, den: Column | str, decimals: int) -> Column:
    """``num / den`` rounded to ``decimals`` places, halves away from zero.

    ``num`` and ``den`` are integral columns and ``den`` is positive.  The
    rounding is done on integers, ``sign(n) * ((2|n|10^d + den) div 2 den)``,
    so it is exact; the result is a double.  NULL when ``den`` is NULL or 0.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    scale = 10**decimals
    q = int_div(F.abs(n) * (2 * scale) + d, d * 2)
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, signed.cast("double") / F.lit(float(scale)))


def mean_of_cents(sum_cents: Column | str, count: Column | str, decimals: int = 2) -> Column:
    """Exact mean of grades given their sum in hundredths, rounded half away from zero."""
    return rounded_ratio(_col(sum_cents), _col(count).cast("long") * 100, decimals)


def percentage(part: Column | str, whole: Column | str, decimals: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero."""
    return rounded_ratio(_col(part).cast("long") * 100, whole, decimals)


def passed(value: Column | str, mark: float = PASS_MARK) -> Column:
    """True when a grade reaches the pass mark (on the unrounded value)."""
    return _col(value) >= F.lit(mark)


def null_rate(nulls: Column | str, total: Column | str, decimals: int = 4) -> Column:
    """Share of NULL values rounded half away from zero; 1.0 for an empty input."""
    return F.coalesce(rounded_ratio(nulls, total, decimals), F.lit(1.0))


def semester(date: Column | str) -> Column:
    """Calendar half-year: 1 for January to June, 2 otherwise (NULL date gives 2)."""
    return F.when(F.month(_col(date)) <= 6, F.lit(1)).otherwise(F.lit(2))


def school_year(date: Column | str) -> Column:
    """Year in which the school year of ``date`` started (school years start in September)."""
    d = _col(date)
    return F.when(F.month(d) >= 9, F.year(d)).otherwise(F.year(d) - 1)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end``."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed whole days from ``start`` to ``end``, rounded down."""
    diff = micros_between(start, end)
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("int")


def normalized_operation(op: Column | str) -> Column:
    """Feed operation with surrounding white space removed, upper-cased."""
    return F.upper(F.trim(_col(op), F.lit(WHITE_SPACE)))


def normalized_type(t: Column | str) -> Column:
    """Assessment type with surrounding white space removed, lower-cased."""
    return F.lower(F.trim(_col(t), F.lit(WHITE_SPACE)))


def normalized_sex(s: Column | str) -> Column:
    """Recorded sex as 'F' or 'M'; anything else becomes NULL."""
    v = F.upper(F.trim(_col(s), F.lit(WHITE_SPACE)))
    return F.when(v.isin("F", "M"), v)

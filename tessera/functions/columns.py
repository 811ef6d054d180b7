"""Column expressions shared by the jobs.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def clean_key(c: str | Column) -> Column:
    """Trim white space on both ends and lower-case: the join key of a domain."""
    return F.lower(F.regexp_replace(col(c), r"^\s+|\s+$", ""))


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` that is NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(col(num).cast("double"), F.nullif(col(den).cast("double"), F.lit(0.0)))


def pct(num: str | Column, den: str | Column) -> Column:
    """``100 * num / den`` as a percentage, NULL on a zero or missing base."""
    return F.try_divide(F.lit(100.0) * col(num).cast("double"), F.nullif(col(den).cast("double"), F.lit(0.0)))


def growth(new: str | Column, old: str | Column) -> Column:
    """``new / old - 1`` as a fraction, NULL on a zero or missing base."""
    return safe_div(new, old) - F.lit(1.0)


def factor(later: str | Column, earlier: str | Column) -> Column:
    """Age-to-age factor ``later / earlier``; NULL when either is NULL or zero."""
    return F.try_divide(F.nullif(col(later), F.lit(0.0)), F.nullif(col(earlier), F.lit(0.0)))


def month_index(d: str | Column) -> Column:
    """Months since year 0 of a date, ignoring the day."""
    return F.year(col(d)) * 12 + F.month(col(d))


def dev_lag(period_end: str | Column = "period_end", evaluation_date: str | Column = "evaluation_date") -> Column:
    """Whole months from the period end to the evaluation, ignoring the day."""
    return (month_index(evaluation_date) - month_index(period_end)).cast("int")


def month_end_shift(d: str | Column, months: int | Column) -> Column:
    """The last day of the month ``months`` after ``d``: always a month end.

    ``add_months`` alone keeps the day number (Sep 30 + 3 months = Dec 30),
    so the result is wrapped in ``last_day``.
    """
    return F.last_day(F.add_months(col(d), months))


def quarter_start(d: str | Column) -> Column:
    """First day of the calendar quarter of ``d``."""
    return F.trunc(col(d), "quarter")


def quarter_end(start: str | Column) -> Column:
    """Last day of the quarter that starts on ``start``."""
    return F.last_day(F.add_months(col(start), 2))


def trimmed_or_null(c: str | Column) -> Column:
    """Trim white space; an empty result becomes NULL."""
    t = F.regexp_replace(col(c), r"^\s+|\s+$", "")
    return F.when(F.length(t) > 0, t)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86400000000)).cast("int"))

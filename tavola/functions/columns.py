"""Column expressions shared by the analyses. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Monday first: the order weekday reports are sorted in.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Month labels of the segment panel look like "July 2020".
MONTH_LABEL_FORMAT = "MMMM yyyy"
MONTH_LABEL_SHAPE = "^[A-Za-z]+ [0-9]{4}$"

WHITE_SPACE = " \t\n\r\f\v\u00a0"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_status(status: str | Column = "order_status") -> Column:
    """Status trimmed of surrounding white space and lower-cased; NULL stays NULL."""
    return F.lower(F.btrim(col(status), F.lit(WHITE_SPACE)))


def status_is(value: str, status: str | Column = "order_status") -> Column:
    """True when the status, trimmed and ignoring case, equals ``value``; NULL is never a match."""
    return F.coalesce(normalized_status(status) == F.lit(value.lower()), F.lit(False))


def month_label(ts: str | Column) -> Column:
    """Calendar month as 'yyyy-MM'."""
    return F.date_format(col(ts), "yyyy-MM")


def weekday_name(ts: str | Column) -> Column:
    """Full English weekday name."""
    return F.date_format(col(ts), "EEEE")


def weekday_position(name: str | Column) -> Column:
    """1 for Monday ... 7 for Sunday, for sorting weekday names."""
    return F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), col(name))


def whole_minutes(start: str | Column, end: str | Column) -> Column:
    """Elapsed whole minutes from ``start`` to ``end``, truncated toward zero; NULL if either is NULL."""
    return F.timestamp_diff("MINUTE", col(start), col(end))


def parse_month_label(label: str | Column) -> Column:
    """First day of the month a 'July 2020' label names; NULL when it does not parse."""
    return F.when(col(label).rlike(MONTH_LABEL_SHAPE), F.try_to_date(col(label), MONTH_LABEL_FORMAT))


def year_range(ts: str | Column, year: int, *, after: bool = False) -> Column:
    """Calendar-year test written as a half-open range so it can be pushed to the scan.

    With ``after`` the test is "in a year later than ``year``".
    """
    c = col(ts)
    start = F.lit(f"{year}-01-01").cast("date")
    end = F.lit(f"{year + 1}-01-01").cast("date")
    if after:
        return c >= end
    return (c >= start) & (c < end)

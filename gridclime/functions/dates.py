"""Date and timestamp column expressions. The session time zone is UTC; see `gridclime.session.configure`."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    expr,
    lit,
    month,
    sequence,
    trunc,
    try_to_timestamp,
    when,
    year,
)

from gridclime.functions.values import as_column, quoted
from gridclime.periods import end_of_day, start_of_day


def month_start(time: Column | str = "time") -> Column:
    """Return the first day of the month as a date."""
    return trunc(time, "month")


def month_name(time: Column | str = "time") -> Column:
    """Return the full English month name."""
    return date_format(time, "MMMM")


def date_parts(date_col: Column | str) -> dict[str, Column]:
    """Return `year`, `month` and `day` expressions for use with `withColumns`."""
    return {
        "year": year(date_col),
        "month": month(date_col),
        "day": dayofmonth(date_col),
    }


def parse_date(text: Column | str) -> Column:
    """Strictly parse a `yyyy-MM-dd` date, returning null if invalid. A plain cast would also accept `2022-1-5 `."""
    text = as_column(text)
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_hour(text: Column | str) -> Column:
    """Strictly parse a `yyyyMMddHH` timestamp, returning null if invalid."""
    text = as_column(text)
    return when(
        text.rlike(r"\A(?!0000)\d{10}\z"), try_to_timestamp(text, lit("yyyyMMddHH"))
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return an array of dates from `start` to `end` inclusive. A reversed range is null and explodes to no rows."""
    start, end = as_column(start), as_column(end)
    return when(start <= end, sequence(start, end))


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Check whether a date column is in `dates`. Unlike `isin`, this makes one JVM call rather than one per date."""
    dates = sorted(set(dates))
    if not dates:
        return lit(False)
    if len(dates) == (dates[-1] - dates[0]).days + 1:
        return col(quoted(column)).between(dates[0], dates[-1])
    return expr(f"{quoted(column)} IN ({_date_literals(dates)})")


def is_timestamp_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Check whether a timestamp column falls on one of `dates`. The extra range predicate enables data skipping."""
    dates = sorted(set(dates))
    if not dates:
        return lit(False)
    timestamp = col(quoted(column))
    matches_date = expr(f"date({quoted(column)}) IN ({_date_literals(dates)})")
    return (
        (timestamp >= start_of_day(dates[0]))
        & (timestamp < end_of_day(dates[-1]))
        & matches_date
    )


def _date_literals(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in dates)

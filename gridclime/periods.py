"""Helpers for parsing date and period job parameters."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime, timedelta

_DAY_PATTERN = re.compile(r"\d{4}-\d\d-\d\d", re.ASCII)
_PERIOD_PATTERN = re.compile(
    r"(\d{4})(?:-(\d\d)(?:-(\d\d)(?:[T ](\d\d)(?::(\d\d))?)?)?)?", re.ASCII
)

Day = date | str


def parse_day(day: Day | None = None) -> date:
    """Convert a date or a strict `yyyy-MM-dd` string to a `date`. Defaults to today in UTC."""
    if day is None:
        return datetime.now(UTC).date()
    if isinstance(day, date):
        return date(day.year, day.month, day.day)
    if not _DAY_PATTERN.fullmatch(day):
        raise ValueError(f"Expected a date written yyyy-MM-dd, got {day!r}")
    return date.fromisoformat(day)


def day_range(start: Day, end: Day) -> list[date]:
    """Return every date from `start` to `end` inclusive, or an empty list if `end` is before `start`."""
    start_date = parse_day(start)
    end_date = parse_day(end)
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def start_of_day(day: Day) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(parse_day(day), datetime.min.time(), UTC)


def end_of_day(day: Day) -> datetime:
    """Return the exclusive end of `day`: midnight UTC on the following day."""
    return start_of_day(day) + timedelta(days=1)


def period_bounds(period: str) -> tuple[datetime, datetime]:
    """Return the half-open UTC interval covered by a partial timestamp.

    `2001` is a year, `2001-01` a month, `2001-01-15` a day, `2001-01-15T06` an hour and `2001-01-15T06:30` a minute.
    """
    match = _PERIOD_PATTERN.fullmatch(period)
    if not match:
        raise ValueError(
            f"Expected a period like 2001, 2001-01, 2001-01-15 or 2001-01-15T06, got {period!r}"
        )
    fields = [int(field) for field in match.groups() if field is not None]
    start = datetime(*fields, *[1] * (3 - len(fields)), tzinfo=UTC)
    if len(fields) == 1:
        return start, start.replace(year=start.year + 1)
    if len(fields) == 2:
        return start, (start + timedelta(days=31)).replace(day=1)
    return (
        start,
        start
        + (timedelta(days=1), timedelta(hours=1), timedelta(minutes=1))[
            len(fields) - 3
        ],
    )

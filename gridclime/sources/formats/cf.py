"""The subset of the Climate and Forecast (CF) conventions used by grid files: packed data and time units."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import numpy as np

AXES = ("time", "lat", "lon")

# Microseconds in each CF time unit.
_MICROS_PER_UNIT = {
    "day": 86_400_000_000,
    "hour": 3_600_000_000,
    "minute": 60_000_000,
    "second": 1_000_000,
    "millisecond": 1_000,
    "microsecond": 1,
}
_TIME_UNITS_PATTERN = re.compile(
    r"(?P<unit>[a-z]+?)s?\s+since\s+(\d{1,4})-(\d{1,2})-(\d{1,2})"
    r"(?:[t\s]+(\d{1,2})(?::(\d{1,2})(?::(\d{1,2}(?:\.\d*)?))?)?)?\s*(?:z|utc|[+-]0+(?::0+)?)?"
)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MAX_EPOCH_MICROS = 253_402_300_800_000_000


class UnreadableGridError(ValueError):
    """Raised when a grid file or chunk is malformed or truncated."""


class MissingDecoderError(RuntimeError):
    """Raised when decoding requires a package that is not installed. The data itself may be valid."""


def unpack(
    packed: np.ndarray,
    fill_values: Iterable[float],
    scale: float | None,
    offset: float | None,
) -> np.ndarray:
    """Unpack values to float64 as `packed * scale + offset`, replacing fill values with NaN."""
    values = packed.astype(np.float64)
    for fill_value in fill_values:
        values[
            packed
            == (
                packed.dtype.type(fill_value)
                if packed.dtype.kind == "f"
                else fill_value
            )
        ] = np.nan
    if scale is not None:
        values *= scale
    if offset is not None:
        values += offset
    return values


def to_epoch_micros(values: np.ndarray, units: str | None) -> np.ndarray:
    """Convert time values with units like `hours since 2001-01-01 00:00:00` to Unix epoch microseconds (UTC)."""
    match = (
        _TIME_UNITS_PATTERN.fullmatch(units.strip().lower())
        if isinstance(units, str)
        else None
    )
    if not match or match["unit"] not in _MICROS_PER_UNIT:
        raise UnreadableGridError(f"unknown time units {units!r}")
    year, month, day, hours, minutes, seconds = (
        float(field or 0) for field in match.groups()[1:]
    )
    try:
        origin = datetime(int(year), int(month), int(day), tzinfo=UTC)
    except ValueError as error:
        raise UnreadableGridError(f"unknown time units {units!r}") from error
    origin_micros = (
        origin - _EPOCH + timedelta(hours=hours, minutes=minutes, seconds=seconds)
    ) // timedelta.resolution
    unit_micros = _MICROS_PER_UNIT[match["unit"]]
    if not (np.abs(values) < _MAX_EPOCH_MICROS / unit_micros).all():
        raise UnreadableGridError("a time value is missing or out of range")
    fraction, whole = np.modf(values)
    return (
        origin_micros
        + whole.astype(np.int64) * unit_micros
        + np.rint(fraction * unit_micros).astype(np.int64)
    )

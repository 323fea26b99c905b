"""Canonical string formats for numbers and timestamps, and the surrogate keys derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    md5,
    regexp_replace,
    rtrim,
    when,
)

from gridclime.functions.values import as_column


def format_decimal(value: Column | str, keep_point: bool = False) -> Column:
    """Format a double as its shortest decimal string (`4`, `-74.5`, `0.0003`), with no exponent or negative zero.

    With `keep_point`, whole numbers end in `.0` to match GeoJSON writers.
    """
    value = as_column(value) + 0.0
    text = value.cast("string")
    # Casting uses scientific notation outside 0.001 to 10,000,000. `%f` zero-pads the same digits, but is slow.
    padded = when(text.contains("E"), format_string("%.340f", value)).otherwise(text)
    trimmed = rtrim(padded, lit("0"))
    return (
        regexp_replace(trimmed, r"\.$", ".0")
        if keep_point
        else rtrim(trimmed, lit("."))
    )


def format_timestamp(time: Column | str) -> Column:
    """Format a UTC timestamp like `2022-01-02 00:00:00+00`, including fractional seconds only when nonzero."""
    return concat(as_column(time).cast("string"), lit("+00"))


def surrogate_key(*columns: Column) -> Column:
    """Return the lowercase MD5 hex of the columns joined by `-`. Nulls become empty strings, so it is never null."""
    return md5(concat_ws("-", *(coalesce(column, lit("")) for column in columns)))


def reading_key(
    lon: Column | str = "lon", lat: Column | str = "lat", time: Column | str = "time"
) -> Column:
    """Build the surrogate key of a grid reading by hashing a string like `-74.5-4-2022-01-02 00:00:00+00`."""
    return surrogate_key(
        format_decimal(lon), format_decimal(lat), format_timestamp(time)
    )

"""Helpers for column names, literals, missing values and unit conversion."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull
from pyspark.sql.types import DoubleType, FloatType

ZERO_CELSIUS_IN_KELVIN = 273.15

# The source's sentinel for missing data. It only reaches a table when a file does not declare it as a fill value.
UNDECODED_FILL = -999.0


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, passing Column inputs through unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so it can safely contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def long_array(values: Iterable[int]) -> Column:
    """Build an array literal of longs. Unlike `lit`, this makes one JVM call rather than one per element."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column.

    Spark treats NaN as a number greater than all others, so a single NaN would corrupt a mean and pass a threshold.
    """
    expressions = []
    for field in df.schema:
        name = quoted(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            expressions.append(
                f"nanvl({name}, CAST(NULL AS {field.dataType.simpleString()})) AS {name}"
            )
        else:
            expressions.append(name)
    return df.selectExpr(*expressions)


def all_not_null(columns: Iterable[Column | str]) -> Column:
    """Check that all the given columns are non-null."""
    return reduce(and_, (isnotnull(column) for column in columns))


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(value) < float("inf")


def kelvin_to_celsius(kelvin: Column | str) -> Column:
    """Convert a temperature from kelvin to degrees Celsius."""
    return as_column(kelvin) - ZERO_CELSIUS_IN_KELVIN

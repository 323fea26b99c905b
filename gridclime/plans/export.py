"""Prepare a flattened cube for an SQL warehouse: add a row ID and geography columns, and cast to five basic types."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from gridclime.functions.geo import geo_point, point_geojson, point_wkb
from gridclime.functions.values import quoted, nan_to_null
from gridclime.operators.ordering import with_ordinal
from gridclime.session import create_local_df

GEOGRAPHY_COLUMNS = ("coords_wkb", "coords_geojson")

# Warehouse type -> (source Spark types, Spark type to cast to). STRING is the fallback.
_WAREHOUSE_TYPES = {
    "BOOLEAN": ((BooleanType,), "boolean"),
    "INTEGER": ((IntegralType,), "long"),
    "FLOAT": ((FloatType, DoubleType), "double"),
    "TIMESTAMP": ((TimestampType, TimestampNTZType), "timestamp"),
    "STRING": ((DataType,), "string"),
}


def warehouse_type(data_type: DataType) -> str:
    """Return the warehouse type that a Spark type maps to."""
    return next(
        name
        for name, (source_types, _) in _WAREHOUSE_TYPES.items()
        if isinstance(data_type, source_types)
    )


def conform_types(df: DataFrame, as_text: Collection[str] = ()) -> DataFrame:
    """Cast columns to their warehouse types, or to string if in `as_text`. Hex-encode binary and preserve nulls."""
    columns = []
    for field in df.schema:
        column = (
            F.hex(quoted(field.name))
            if isinstance(field.dataType, BinaryType)
            else col(quoted(field.name))
        )
        target_type = (
            "STRING" if field.name in as_text else warehouse_type(field.dataType)
        )
        columns.append(column.cast(_WAREHOUSE_TYPES[target_type][1]).alias(field.name))
    return df.select(*columns)


def build_geo_export(cube_df: DataFrame, as_text: Collection[str] = ()) -> DataFrame:
    """Cast the cube to warehouse types and encode each point as hex WKB and GeoJSON.

    `geo_id` is a zero-based row number, ordered by time, latitude, longitude and then the remaining columns.
    """
    sort_columns = dict.fromkeys(["time", "lat", "lon", *cube_df.columns])
    indexed_df = with_ordinal(
        nan_to_null(cube_df), [quoted(name) for name in sort_columns], "geo_id"
    )
    point = col("_point")
    geo_df = indexed_df.select(
        "geo_id", *map(quoted, cube_df.columns), geo_point("lon", "lat").alias("_point")
    )
    encoded_df = geo_df.withColumns(
        dict(
            zip(
                GEOGRAPHY_COLUMNS, (point_wkb(point), point_geojson(point)), strict=True
            )
        )
    )
    return conform_types(encoded_df.drop("_point"), as_text)


def build_export_schema(export_df: DataFrame) -> DataFrame:
    """Return the warehouse schema as rows of `position`, `column_name` and `warehouse_type`."""
    columns = [
        (
            position,
            field.name,
            (
                "GEOGRAPHY"
                if field.name in GEOGRAPHY_COLUMNS
                else warehouse_type(field.dataType)
            ),
        )
        for position, field in enumerate(export_df.schema)
    ]
    return create_local_df(
        export_df.sparkSession,
        columns,
        "position int, column_name string, warehouse_type string",
    )

"""Test data builders and helpers for inspecting query plans and data files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from io import StringIO
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridclime.products import Product
from gridclime.session import create_local_df
from gridclime.sources.tables import SCHEMAS
from tests.grid_files import make_axes, netcdf_bytes, variable

NAN = float("nan")
INF = float("inf")


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted columns default to null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    assert all(set(row) <= set(schema.names) for row in rows)
    return create_local_df(
        spark,
        [tuple(row.get(column) for column in schema.names) for row in rows],
        schema,
    )


def reading(
    time: str | None,
    lon: float | None = 0.0,
    lat: float | None = 0.0,
    landed: str = "2025-01-01",
    **values,
):
    return {
        "lon": lon,
        "lat": lat,
        "time": time and at(time),
        "landed_at": at(landed),
        **values,
    }


def city(
    id: int,
    name: str | None = "Town",
    lng: float | None = 0.0,
    lat: float | None = 0.0,
    **others,
) -> dict:
    return {"id": id, "city": name, "lng": lng, "lat": lat, **others}


def make_grid_file(day: str, value: float, variables: Sequence[str]) -> bytes:
    """Build a one-day NetCDF file on a 3x4 grid. Each variable holds `value`, with a fill value in the first cell."""
    cube = np.full((1, 3, 4), value, "float32")
    cube[0, 0, 0] = -999
    arrays = {
        name.upper(): variable(cube, attributes={"_FillValue": np.float32(-999)})
        for name in variables
    }
    return netcdf_bytes(
        make_axes(
            [0], [0.5, 1.5, 2.5], [0.5, 1.5, 2.5, 3.5], f"days since {day} 00:00:00"
        )
        | arrays
    )


def download(
    file_id: int,
    product: Product,
    day: str,
    value: float = 1.0,
    fetched: str = "2025-01-01",
    **others,
) -> dict:
    """Build a download log row with a valid file. Fields in `others` override the defaults."""
    return {
        "file_id": file_id,
        "product": product.name,
        "file_date": parse_date(day),
        "tile": "west",
        "uri": f"https://grids.example/{product.name}/{day}.nc",
        "fetched_at": at(fetched),
        "status": 200,
        "content": make_grid_file(day, value, [*product.measures, "extra"]),
        **others,
    }


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def list_data_files(location: str) -> set[str]:
    """Return the relative paths of all Parquet files under a local directory."""
    root = Path(location.removeprefix("file:"))
    return {str(path.relative_to(root)) for path in root.rglob("*.parquet")}


@contextmanager
def session_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

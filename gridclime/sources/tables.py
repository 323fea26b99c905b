"""Schemas and readers for the input tables, each stored as `<name>.parquet` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridclime.products import Product
from gridclime.session import configure

_GRID_SCHEMA = "lon double, lat double, time timestamp"
_RADIATION_SCHEMA = f"{_GRID_SCHEMA}, allsky_sfc_par_tot float, airmass float, toa_sw_dni float, clrsky_days int"

# Explicit schemas avoid a schema inference job and allow the same tables to be read as streams.
SCHEMAS = {
    "geos_daily": (
        f"{_GRID_SCHEMA}, t2m double, t10m double, ws2m double, ws10m double, prectotcorr double, rh2m double, "
        "cdd0 double, cdd10 double, ps double, t2mdew double, landed_at timestamp"
    ),
    "flux_daily": (
        f"{_GRID_SCHEMA}, toa_sw_dwn double, clrsky_sfc_lw_dwn double, allsky_sfc_lw_dwn double, "
        "clrsky_sfc_sw_dwn double, allsky_sfc_sw_dwn double, cloud_amt double, landed_at timestamp"
    ),
    "radiation_hourly": _RADIATION_SCHEMA,
    "radiation_monthly": _RADIATION_SCHEMA,
    "cities": (
        "id long, city string, city_ascii string, country string, population double, lat double, lng double, "
        "iso2 string, admin_name string"
    ),
    "city_csv_lines": "line_no long, line string",
    "source_files": (
        "file_id long, product string, file_date date, tile string, uri string, fetched_at timestamp, "
        "status int, content binary"
    ),
    "cube_objects": "object_key string, content binary",
    "point_replies": (
        "request_id long, requested_at timestamp, kind string, start_day string, end_day string, "
        "latitude double, longitude double, community string, parameters string, status int, body string"
    ),
    "run_requests": "run_id long, requested_at timestamp, run_date string, start_date string, end_date string",
    "zone_points": "point_id long, lat double, lon double, zone string",
    "query_points": "query_id long, lat double, lon double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored. Jobs convert NaN to null after filtering, to preserve predicate pushdown."""
    return (
        configure(spark).read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_deliveries(spark: SparkSession, data_dir: str, product: Product) -> DataFrame:
    """Read all delivered rows of a daily product, each with its `landed_at` delivery timestamp."""
    return read_table(spark, data_dir, f"{product.name}_daily")

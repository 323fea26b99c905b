"""Queries that read raw sources into DataFrames: run requests, NetCDF files, Zarr stores and JSON responses."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from gridclime.periods import period_bounds
from gridclime.plans import cubes
from gridclime.queries import sql_parts as sql
from gridclime.sources import manifest, netcdf, point_service, zarr
from gridclime.sources.download import OK
from gridclime.sources.tables import read_table
from gridclime.storage.warehouse import Warehouse

CUBE_VARIABLES = ("AIRMASS", "ALLSKY_SFC_PAR_TOT")


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source URI and lake path of each requested file, and report rejected run requests."""
    requests = read_table(spark, data_dir, "run_requests")
    Warehouse.temporary(spark).report(
        "refused_requests", manifest.refused_requests(requests)
    )
    return manifest.build_source_manifest(requests)


SOURCE_MANIFEST_SQL = f"""
    SELECT run_id, product, file_date,
           strftime(file_date, 'https://grids.example/daily/%Y/%m/daily_%Y%m%d_')
               || if(product = 'flux', 'flux_lst.nc', 'geos_utc.nc') AS uri,
           product || strftime(file_date, '/%Y/%m/')
               || product || strftime(file_date, '_%Y_%m_%d.parquet') AS lake_path,
           date_trunc('month', file_date)::DATE AS dt
    FROM (SELECT *, unnest(['flux', 'geos']) AS product FROM {sql.REQUESTED_DAYS})"""


def netcdf_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all values from the downloaded NetCDF files. Unreadable files are reported and skipped."""
    files = (
        read_table(spark, data_dir, "source_files")
        .filter(col("status") == OK)
        .select("file_id", "content")
    )
    unreadable_files = (
        netcdf.inspect_files(files)
        .filter(isnotnull("problem"))
        .select("file_id", "problem")
    )
    Warehouse.temporary(spark).report("unreadable_files", unreadable_files)
    return netcdf.scan_values(files)


def _scan_cubes(
    spark: SparkSession,
    data_dir: str,
    variables: Sequence[str],
    period: str | None = None,
) -> DataFrame:
    report_problems = partial(Warehouse.temporary(spark).report, cubes.PROBLEMS_TABLE)
    objects = read_table(spark, data_dir, "cube_objects")
    return zarr.scan_stores(
        objects, variables, period and period_bounds(period), report=report_problems
    )


def zarr_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all cells from the cube stores. Skipped stores and corrupt chunks are reported."""
    return _scan_cubes(spark, data_dir, CUBE_VARIABLES)


def time_period_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read air mass for January 2001, decoding only the chunks that overlap that month."""
    return _scan_cubes(spark, data_dir, ["AIRMASS"], "2001-01")


def fetch_cube_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each cube store by fetching the object keys derived from its metadata, and return each chunk's outcome."""
    objects = read_table(spark, data_dir, "cube_objects")
    stores = objects.filter(col("object_key").rlike(r"\A[^/]*/\.zmetadata\z")).select(
        zarr.extract_store("object_key")
    )
    return cubes.fetch_stores(
        Warehouse.temporary(spark), stores, partial(cubes.look_up, objects)
    )


def json_api_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse hourly values from the point service responses. Failed requests and malformed bodies are reported."""
    responses = read_table(spark, data_dir, "point_replies")
    Warehouse.temporary(spark).report(
        "failed_requests", point_service.failed_requests(responses)
    )
    hourly_values = point_service.parse_hourly_values(responses)
    return hourly_values.select(
        "request_id", "parameter", "time", "latitude", "longitude", "community", "value"
    )


def _valid_responses_sql(kind: str) -> str:
    return f"""replies AS MATERIALIZED (
        SELECT * FROM point_replies WHERE kind = '{kind}' AND status = 200 AND json_valid(body))"""


_HOURLY_VALUES_SQL = rf"""
    WITH {_valid_responses_sql("point")},
    series AS (
        SELECT * EXCLUDE (body), try_cast(body ->> '$.header.fill_value' AS DOUBLE) AS fill_value,
               unnest(map_entries((body -> 'series')::MAP(VARCHAR, MAP(VARCHAR, DOUBLE)))) AS s
        FROM replies),
    hours AS (SELECT *, unnest(map_entries(s.value)) AS h FROM series)
    SELECT request_id, s.key AS parameter, try_strptime(h.key, '%Y%m%d%H') AS time, latitude, longitude, community,
           nullif(h.value, fill_value) AS value, requested_at
    FROM hours WHERE regexp_full_match(h.key, '\d{{10}}') AND time IS NOT NULL"""

JSON_API_SCAN_SQL = f"SELECT * EXCLUDE (requested_at) FROM ({_HOURLY_VALUES_SQL})"


def point_series_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping responses into the latest hourly series for each location and parameter."""
    return point_service.get_latest_series(read_table(spark, data_dir, "point_replies"))


POINT_SERIES_MERGE_SQL = f"""
    SELECT latitude, longitude, parameter, time, first(value ORDER BY requested_at DESC, request_id DESC) AS value,
           first(request_id ORDER BY requested_at DESC, request_id DESC) AS request_id, count(*) AS versions
    FROM ({_HOURLY_VALUES_SQL}) v WHERE (v.value + latitude + longitude)::VARCHAR NOT LIKE '%nan'
    GROUP BY 1, 2, 3, 4"""


def availability_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's lag in days, based on the service's availability responses."""
    return point_service.availability(read_table(spark, data_dir, "point_replies"))


AVAILABILITY_SCAN_SQL = f"""
    WITH {_valid_responses_sql("availability")},
    listed AS (
        SELECT request_id, requested_at, unnest(body -> '$.sources[*]') AS source,
               generate_subscripts(body -> '$.sources[*]', 1) AS place
        FROM replies)
    SELECT request_id, (place - 1)::INTEGER AS position, source ->> 'product' AS product,
           source ->> 'cadence' AS cadence, {sql.parse_strict_date("(source ->> 'latest')")} AS latest,
           ((requested_at AT TIME ZONE 'UTC')::DATE - latest)::INTEGER AS lag_days
    FROM listed"""

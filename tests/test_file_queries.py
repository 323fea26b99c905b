"""Tests comparing queries over binary files with a brute-force decoding of the same files."""

from collections import defaultdict
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridclime.products import PRODUCTS
from gridclime.queries import loading, models, scans, sql_parts, streams
from gridclime.session import TABLES_DIR
from gridclime.sources.tables import SCHEMAS, table_path
from tests import brute_force
from tests.builders import session_settings
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb

IS_PRIMARY_VARIABLE = "variable IN ('T2M', 'ALLSKY_SFC_SW_DWN')"
IS_MEASURE = f"lower(variable) IN {tuple(measure for product in PRODUCTS for measure in product.measures)}"
VALUE_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "variable": pa.string(),
        "time": pa.timestamp("us"),
        **dict.fromkeys(["lat", "lon", "value"], pa.float64()),
    }
)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def decoded(data_dir):
    """Return a DuckDB connection with the decoded reference tables.

    `file_values` holds every value from successful, readable downloads. `taken` holds only
    the values from the latest such file for each known product, date and tile.
    """
    files = pq.read_table(
        table_path(data_dir, "source_files"), filters=[("status", "=", 200)]
    ).to_pylist()
    values = [
        (file["file_id"], *row)
        for file in files
        for row in brute_force.netcdf_rows(file["content"]) or []
    ]
    connection = connect_duckdb(data_dir)
    records = [dict(zip(VALUE_SCHEMA.names, row, strict=True)) for row in values]
    connection.register("file_values", pa.Table.from_pylist(records, VALUE_SCHEMA))
    connection.sql("""
        CREATE TABLE taken AS SELECT * FROM file_values JOIN (
            SELECT file_id, product, file_date, tile FROM source_files
            WHERE product IN ('flux', 'geos') AND file_id IN (SELECT file_id FROM file_values)
            QUALIFY row_number() OVER (PARTITION BY product, file_date, tile ORDER BY fetched_at DESC, file_id DESC) = 1
        ) USING (file_id)""")
    return connection


def test_netcdf_scan(spark, data_dir, decoded):
    assert_matches_sql(scans.netcdf_scan(spark, data_dir), decoded, "FROM file_values")


def test_ingest_to_lake(spark, data_dir, decoded):
    expected = f"""
        SELECT product, file_date, if(count(file_id) > 0, 'written', 'skipped') AS outcome,
               count(DISTINCT file_id) AS tiles, count(file_id) AS lake_rows, count(value) AS lead_values,
               avg(value) AS lead_mean
        FROM (SELECT unnest(['flux', 'geos']) AS product, range::DATE AS file_date
              FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY))
        LEFT JOIN (FROM taken WHERE {IS_PRIMARY_VARIABLE}) USING (product, file_date) GROUP BY 1, 2"""
    assert_matches_sql(loading.ingest_to_lake(spark, data_dir), decoded, expected)


def test_daily_run(spark, data_dir, decoded):
    expected = f"""
        SELECT product, lon, lat, time, lower(variable) AS measure, value FROM taken
        WHERE file_date = '2023-04-12' AND {IS_MEASURE}"""
    assert_matches_sql(loading.daily_run(spark, data_dir), decoded, expected)


def test_backfill(spark, data_dir, decoded):
    expected = f"""
        SELECT product, date_trunc('month', time)::DATE AS dt, lower(variable) AS measure, count(*) AS fact_rows,
               count(value) AS value_count, avg(value) AS mean_value
        FROM taken WHERE file_date BETWEEN '2022-03-01' AND '2023-04-01' AND {IS_MEASURE} GROUP BY 1, 2, 3"""
    assert_matches_sql(loading.backfill_period(spark, data_dir), decoded, expected)


def test_resume_backfill(spark, data_dir, decoded):
    expected = f"""
        SELECT product, date_trunc('month', time)::DATE AS dt, count(*) AS lake_rows, count(*) AS fact_rows,
               count(DISTINCT time::DATE) AS loaded_days, avg(value) AS lead_mean
        FROM taken WHERE {IS_PRIMARY_VARIABLE} GROUP BY 1, 2"""
    assert_matches_sql(loading.resume_backfill(spark, data_dir), decoded, expected)


def test_catch_up_solar(spark, data_dir, decoded):
    expected = f"""
        WITH early AS (
            SELECT file_id, product, file_date FROM source_files
            WHERE product IN ('flux', 'geos') AND file_id IN (SELECT file_id FROM file_values)
              AND fetched_at < TIMESTAMPTZ '2023-04-13 07:00:00+00'
            QUALIFY row_number() OVER (PARTITION BY product, file_date, tile ORDER BY fetched_at DESC, file_id DESC) = 1
        ), loaded AS (
            SELECT product, time, variable, value, true AS is_early FROM file_values JOIN early USING (file_id)
            UNION ALL SELECT product, time, variable, value, false FROM taken ANTI JOIN early USING (product, file_date)
            WHERE product = 'flux')
        SELECT product, time::DATE AS obs_date, count(*) FILTER (is_early) AS rows_before, count(*) AS fact_rows,
               avg(value) AS lead_mean
        FROM loaded WHERE {IS_PRIMARY_VARIABLE} GROUP BY 1, 2"""
    assert_matches_sql(loading.catch_up_solar(spark, data_dir), decoded, expected)


def test_add_measures(spark, data_dir, decoded):
    expected = f"""
        SELECT product, lon, lat, time, max(value) FILTER ({IS_PRIMARY_VARIABLE}) AS lead_value,
               if(product = 'flux', 'allsky_kt', 't2mdew') AS added_measure,
               max(value) FILTER (variable IN ('ALLSKY_KT', 'T2MDEW')) AS added_value
        FROM taken GROUP BY product, file_id, lon, lat, time"""
    assert_matches_sql(loading.add_measures(spark, data_dir), decoded, expected)


def test_stream_ingest_files(spark, data_dir, decoded):
    expected = f"""
        SELECT product, file_date, tile, file_id, count(*) AS lake_rows, avg(value) AS lead_mean
        FROM taken WHERE {IS_PRIMARY_VARIABLE} GROUP BY 1, 2, 3, 4"""
    assert_matches_sql(streams.stream_ingest_files(spark, data_dir), decoded, expected)


def test_source_to_monthly_agg(spark, data_dir, decoded):
    for product in PRODUCTS:
        measure_names = [
            column.split()[0]
            for column in SCHEMAS[f"{product.name}_daily"].split(", ")[3:-1]
        ]
        pivot_sql = ", ".join(
            f"max(value) FILTER (lower(variable) = '{name}') AS {name}"
            for name in measure_names
        )
        decoded.sql(
            f"""
            CREATE OR REPLACE VIEW {product.name}_daily AS
            SELECT lon, lat, taken.time AT TIME ZONE 'UTC' AS time, {pivot_sql}, now() AS landed_at
            FROM taken WHERE product = '{product.name}' GROUP BY file_id, lon, lat, taken.time"""
        )
    assert_matches_sql(
        models.source_to_monthly_agg(spark, data_dir),
        decoded,
        models.CITY_MONTHLY_AGG_SQL,
    )


def test_zarr_scan_and_period_select(spark, data_dir):
    objects = dict(
        zip(
            *pq.read_table(table_path(data_dir, "cube_objects")).to_pydict().values(),
            strict=True,
        )
    )
    expected = brute_force.zarr_rows(objects, list(scans.CUBE_VARIABLES))
    assert_same_rows(scans.zarr_scan(spark, data_dir), expected)
    first_month_rows = [
        row[:-1] for row in expected if (row[1].year, row[1].month) == (2001, 1)
    ]
    assert_same_rows(scans.time_period_select(spark, data_dir), first_month_rows)


def test_fetch_cube_stores_and_load_radiation_tables(spark, data_dir):
    objects = dict(
        zip(
            *pq.read_table(table_path(data_dir, "cube_objects")).to_pydict().values(),
            strict=True,
        )
    )
    chunks_df = scans.fetch_cube_stores(spark, data_dir).filter("outcome <> 'absent'")
    expected_chunks = [
        (key, "fetched", len(objects[key]))
        for key in objects
        if key.split("/")[1] in scans.CUBE_VARIABLES
    ]
    assert_same_rows(
        chunks_df.select("object_key", "outcome", "size_bytes"), expected_chunks
    )

    monthly_groups = defaultdict(list)
    for store, time, lat, lon, *values in brute_force.zarr_rows(
        objects, list(scans.CUBE_VARIABLES)
    ):
        cadence = "hourly" if store.startswith("hourly") else "monthly"
        monthly_groups[cadence, lon, lat, time.date().replace(day=1)].append(values)
    expected = []
    for key, rows in monthly_groups.items():
        non_null_values = (
            [value for value in column if value is not None]
            for column in zip(*rows, strict=True)
        )
        expected.append(
            (
                *key,
                len(rows),
                *(
                    stat
                    for v in non_null_values
                    for stat in (len(v), fmean(v) if v else None)
                ),
            )
        )
    assert_same_rows(loading.load_radiation_tables(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "report", "columns", "expected"),
    [
        (
            scans.netcdf_scan,
            "unreadable_files",
            ["file_id"],
            "source_files ANTI JOIN file_values USING (file_id) WHERE status = 200",
        ),
        (
            scans.json_api_scan,
            "failed_requests",
            ["request_id"],
            "point_replies WHERE status <> 200 OR json_valid(body) IS NOT true",
        ),
        (
            scans.source_manifest,
            "refused_requests",
            ["run_id"],
            f"run_requests ANTI JOIN {sql_parts.REQUESTED_DAYS} USING (run_id)",
        ),
        (
            loading.fetch_files,
            "skipped_files",
            ["uri", "tile", "status"],
            f"({loading.FETCH_FILES_SQL}) WHERE outcome = 'skipped'",
        ),
    ],
    ids=["files", "replies", "requests", "addresses"],
)
def test_skipped_inputs_are_written_to_report_table(
    spark, data_dir, decoded, tmp_path, query, report, columns, expected
):
    with session_settings(spark, {TABLES_DIR: str(tmp_path)}):
        query(spark, data_dir)
    report_df = spark.read.parquet(f"{tmp_path}/*/{report}").select(columns)
    assert_matches_sql(
        report_df, decoded, f"SELECT {', '.join(columns)} FROM {expected}"
    )

"""Data quality checks and delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridclime.plans import quality
from gridclime.products import GEOS, GRID_KEY, PRODUCTS, Product
from gridclime.queries import sql_parts as sql
from gridclime.queries.parameters import HISTORY
from gridclime.sources.tables import read_deliveries, read_table, read_tables
from gridclime.storage.warehouse import Warehouse

# Key columns and the coordinates used in spatial joins.
REQUIRED_COLUMNS = {
    "cities": ("id", "city", "lat", "lng"),
    "geos_daily": GRID_KEY,
    "flux_daily": GRID_KEY,
}


def _read_deliveries_by_product(
    spark: SparkSession, data_dir: str
) -> dict[Product, DataFrame]:
    return {product: read_deliveries(spark, data_dir, product) for product in PRODUCTS}


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the city weather model, store them, and report them as a warning."""
    duplicate_keys = quality.find_duplicate_reading_keys(
        *read_tables(spark, data_dir, "cities", "geos_daily")
    )
    return Warehouse.temporary(spark).report("repeated_keys", duplicate_keys)


CHECK_UNIQUE_SQL = f"""
    SELECT {sql.READING_KEY} AS geo_id, count(*) AS n_records, count(DISTINCT city_id) AS n_cities,
           n_records > n_cities AS has_repeats
    FROM {sql.WEATHER_PAIRS} GROUP BY 1 HAVING n_records > 1"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each required column."""
    tables = {
        name: read_table(spark, data_dir, name).select(*columns)
        for name, columns in REQUIRED_COLUMNS.items()
    }
    return quality.check_not_null(tables)


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count({column}) AS failures,
               count(*) AS row_count, if(failures > 0, 'warn', 'pass') AS status
        FROM {sql.cleaned_table(table)}"""
    for table, columns in REQUIRED_COLUMNS.items()
    for column in columns
)


def quarantine_bad_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather readings, quarantining invalid ones, and count rows by month and load outcome."""
    warehouse = Warehouse.temporary(spark)
    quality.load_with_quarantine(
        warehouse, GEOS, read_deliveries(spark, data_dir, GEOS)
    )
    return quality.count_load_outcomes(warehouse, GEOS)


QUARANTINE_BAD_READINGS_SQL = f"""
    SELECT {sql.DT} AS dt,
           CASE WHEN time IS NULL THEN 'no_time' WHEN lon IS NULL OR lat IS NULL THEN 'no_coordinates'
                WHEN abs(lat) > 90 THEN 'bad_latitude' WHEN -999 IN ({", ".join(GEOS.measures)}) THEN 'fill_value'
                ELSE 'loaded' END AS outcome,
           count(*) AS row_count
    FROM {sql.GEOS_ROWS} GROUP BY 1, 2"""


def missing_days_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing date ranges in each product's history."""
    return quality.missing_days(_read_deliveries_by_product(spark, data_dir), *HISTORY)


MISSING_DAYS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{product.name}' AS product, min(day) AS start_date, max(day) AS end_date,
               count(*)::INTEGER AS missing_days
        FROM (SELECT day, day - row_number() OVER (ORDER BY day)::INTEGER AS run
              FROM (SELECT generate_series::DATE AS day
                    FROM generate_series(DATE '{HISTORY[0]}', DATE '{HISTORY[1]}', INTERVAL 1 DAY)
                    EXCEPT SELECT time::DATE FROM {sql.cleaned_table(f"{product.name}_daily")}))
        GROUP BY run"""
    for product in PRODUCTS
)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late arrivals, duplicate loads and revisions for each loaded product and date."""
    return quality.audit_deliveries(_read_deliveries_by_product(spark, data_dir))


DELIVERY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{product.name}' AS product, time::DATE AS obs_date, count(*) AS row_count,
               count(DISTINCT landed_at) AS deliveries, count(DISTINCT (lon, lat, time)) AS distinct_keys,
               count(DISTINCT (lon, lat, time)) FILTER (copies > 1) AS repeated_keys,
               count(DISTINCT (lon, lat, time)) FILTER (versions > 1) AS revised_keys,
               (min(landed_at)::DATE - obs_date)::INTEGER AS delay_days, delay_days >= 5 AS is_late
        FROM (SELECT *, count(*) OVER same_key AS copies,
                     count(DISTINCT {product.lead_measure}) OVER same_key AS versions
              FROM {sql.cleaned_table(f"{product.name}_daily")} WHERE lon + lat IS NOT NULL AND time IS NOT NULL
              WINDOW same_key AS (PARTITION BY lon, lat, time))
        GROUP BY 2"""
    for product in PRODUCTS
)

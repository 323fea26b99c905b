"""DuckDB SQL fragments shared by the `_SQL` statements."""

from gridclime.products import Product
from gridclime.sources.tables import SCHEMAS


def cleaned_table(table: str) -> str:
    """Build a subquery over `table` that converts NaN to null and timestamps to naive UTC.

    Parquet statistics exclude NaN, so DuckDB may constant-fold a numeric NaN check to false. A string check is safe.
    """
    nan_to_null = "if({0}::VARCHAR LIKE '%nan', NULL, {0})"
    templates = {
        "double": nan_to_null,
        "float": nan_to_null,
        "timestamp": "{0} AT TIME ZONE 'UTC'",
    }
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    select_list = ", ".join(
        f"{templates.get(data_type, '{0}').format(name)} AS {name}"
        for name, data_type in columns
    )
    return f"(SELECT {select_list} FROM {table})"


def metres(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    """Build SQL for the haversine distance in metres, or null if either point has invalid coordinates."""
    return f"""CASE WHEN abs({lat_a}) <= 90 AND abs({lat_b}) <= 90 AND isfinite({lon_a} - {lon_b}) THEN
        2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians({lat_a} - {lat_b}) / 2), 2)
            + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_a} - {lon_b}) / 2), 2)))) END"""


def wrap_longitude(lon: str) -> str:
    """Build SQL that wraps a longitude into the range [-180, 180]."""
    return f"CASE WHEN abs({lon}) <= 180 THEN {lon} ELSE {lon} - 360 * floor(({lon} + 180) / 360) END"


def format_decimal(expr: str) -> str:
    """Build SQL that formats a double in plain decimal notation without a trailing `.0`."""
    string_expr = f"({expr})::VARCHAR"
    decimal_expr = f"CASE WHEN {string_expr} LIKE '%e%' THEN {string_expr}::DECIMAL(38, 21)::VARCHAR ELSE {string_expr} END"
    return rf"regexp_replace(regexp_replace({decimal_expr}, '\.?0*$', ''), '^-0$', '0')"


def point_wkb(lon: str, lat: str) -> str:
    """Build SQL for a point's hex-encoded well-known binary (WKB), or null if its coordinates are invalid."""
    x, y = (
        f"array_to_string(list_reverse(regexp_extract_all(hex(({coord})::BIT::BLOB), '..')), '')"
        for coord in (wrap_longitude(lon), lat)
    )
    return f"if(abs({lat}) <= 90, '0101000000' || {x} || {y}, NULL)"


def point_geojson(lon: str, lat: str) -> str:
    """Build SQL for a point's GeoJSON, or null if its coordinates are invalid."""
    x, y = (
        f"{format_decimal(coord)} || if({coord} = floor({coord}), '.0', '')"
        for coord in (wrap_longitude(lon), lat)
    )
    return f"""if(abs({lat}) <= 90, '{{"type":"Point","coordinates":[' || {x} || ',' || {y} || ']}}', NULL)"""


def parse_strict_date(expr: str) -> str:
    """Build SQL that parses a date in strict `yyyy-MM-dd` format and returns null for any other input."""
    return rf"if(regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d'), try_cast({expr} AS DATE), NULL)"


CITIES = cleaned_table("cities")
GEOS_ROWS = cleaned_table("geos_daily")
FLUX_ROWS = cleaned_table("flux_daily")
HOURLY_ROWS = cleaned_table("radiation_hourly")
MONTHLY_ROWS = cleaned_table("radiation_monthly")
QUERY_POINTS = cleaned_table("query_points")
ZONE_POINTS = cleaned_table("zone_points")
TEST_RUN_CITIES = f"(SELECT * FROM {CITIES} ORDER BY id LIMIT 100)"

DT = "date_trunc('month', time)::DATE"
READING_KEY = f"""md5(concat({format_decimal("lon")}, '-', {format_decimal("lat")}, '-', time::VARCHAR || '+00'))"""

REQUESTED_RANGES = f"""(
    SELECT run_id, if(is_single, single_day, {parse_strict_date("start_date")}) AS first_day,
           if(is_single, single_day, {parse_strict_date("end_date")}) AS last_day
    FROM (SELECT *, start_date IS NULL AND end_date IS NULL AS is_single,
                 if(run_date IS NULL, requested_at::DATE, {parse_strict_date("run_date")}) AS single_day
          FROM {cleaned_table("run_requests")}))"""
REQUESTED_DAYS = f"""(
    SELECT run_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS file_date
    FROM {REQUESTED_RANGES})"""


def select_fact_rows(product: Product) -> str:
    """Build a query that selects fact rows from a product's deliveries. Callers can append further clauses."""
    return f"SELECT lon, lat, time, {', '.join(product.measures)}, {DT} AS dt FROM {cleaned_table(f'{product.name}_daily')}"


def pairs(grid_sql: str, radius_m: int = 70_000, cities_sql: str = CITIES) -> str:
    """Build a brute-force radius join of cities to grid rows, comparing each city with every distinct grid point."""
    return f"""(
        WITH near AS MATERIALIZED (
            SELECT c.id AS city_id, c.city AS city_name, c.city_ascii, c.country, c.population,
                   c.lng AS city_lon, c.lat AS city_lat, p.lon, p.lat
            FROM {cities_sql} c JOIN (SELECT DISTINCT lon, lat FROM {grid_sql}) p
              ON {metres("c.lng", "c.lat", "p.lon", "p.lat")} <= {radius_m})
        SELECT * FROM near JOIN {grid_sql} USING (lon, lat))"""


WEATHER_PAIRS = pairs(GEOS_ROWS)
SOLAR_PAIRS = pairs(FLUX_ROWS)

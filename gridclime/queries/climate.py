"""City-level and grid-level climate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridclime.plans import climate, grids, interpolation
from gridclime.products import FLUX, GEOS
from gridclime.queries import sql_parts as sql
from gridclime.sources.tables import read_deliveries, read_table, read_tables


def city_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's monthly temperature anomalies relative to its mean for that calendar month."""
    return climate.compute_temperature_anomalies(
        *read_tables(spark, data_dir, "cities", "geos_daily")
    )


CITY_TEMPERATURE_ANOMALIES_SQL = f"""
    SELECT *, avg(temperature) OVER same_month AS normal, temperature - normal AS anomaly,
           count(*) OVER same_month AS years
    FROM (SELECT city_id, {sql.DT} AS dt, avg(t2m) - 273.15 AS temperature
          FROM {sql.WEATHER_PAIRS} WHERE time IS NOT NULL AND t2m IS NOT NULL GROUP BY 1, 2)
    WINDOW same_month AS (PARTITION BY city_id, month(dt))"""


def city_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-day rolling mean of each city's daily irradiance."""
    return climate.compute_rolling_irradiance(
        *read_tables(spark, data_dir, "cities", "flux_daily")
    )


CITY_ROLLING_MEAN_SQL = f"""
    SELECT *, avg(irradiance) OVER recent AS rolling_mean, count(*) OVER recent AS window_days
    FROM (SELECT city_id, time::DATE AS obs_date, avg(allsky_sfc_sw_dwn) AS irradiance
          FROM {sql.SOLAR_PAIRS} WHERE time IS NOT NULL AND allsky_sfc_sw_dwn IS NOT NULL GROUP BY 1, 2)
    WINDOW recent AS (PARTITION BY city_id ORDER BY obs_date RANGE INTERVAL 6 DAY PRECEDING)"""


def solar_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten cities by mean irradiance, among those with a population over 10,000."""
    return climate.rank_cities_by_irradiance(
        *read_tables(spark, data_dir, "cities", "flux_daily")
    )


SOLAR_CITY_RANKING_SQL = f"""
    SELECT country,
           row_number() OVER (PARTITION BY country ORDER BY round(irradiance, 6) DESC, city_id)::INTEGER AS position,
           city_id, city_name, readings, irradiance
    FROM (SELECT country, city_id, city_name, count(*) AS readings, avg(allsky_sfc_sw_dwn) AS irradiance
          FROM {sql.SOLAR_PAIRS} WHERE country IS NOT NULL AND population > 10000 AND allsky_sfc_sw_dwn IS NOT NULL
          GROUP BY 1, 2, 3)
    QUALIFY position <= 10"""


def city_solar_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the low, median and high percentiles of each city's daily irradiance."""
    return climate.compute_solar_percentiles(
        *read_tables(spark, data_dir, "cities", "flux_daily")
    )


def city_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total cooling degree days and mean humidity per city and year."""
    return climate.compute_degree_days(
        *read_tables(spark, data_dir, "cities", "geos_daily")
    )


CITY_DEGREE_DAYS_SQL = f"""
    SELECT city_id, year(day)::INTEGER AS obs_year, count(*) AS observed_days, sum(cdd0) AS cdd0_total,
           sum(cdd10) AS cdd10_total, avg(rh2m) AS rh2m_mean
    FROM (SELECT city_id, time::DATE AS day, avg(cdd0) AS cdd0, avg(cdd10) AS cdd10, avg(rh2m) AS rh2m
          FROM {sql.WEATHER_PAIRS} WHERE time IS NOT NULL GROUP BY 1, 2)
    GROUP BY 1, 2"""


def city_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each city's dry spells (consecutive dry days), including the longest one."""
    return climate.compute_dry_spells(
        *read_tables(spark, data_dir, "cities", "geos_daily")
    )


CITY_DRY_SPELLS_SQL = f"""
    WITH dry AS (
        SELECT city_id, time::DATE AS day FROM {sql.WEATHER_PAIRS} WHERE time IS NOT NULL
        GROUP BY 1, 2 HAVING round(avg(prectotcorr), 6) < 1),
    spells AS (
        SELECT city_id, min(day) AS first_day, max(day) AS last_day, count(*) AS length
        FROM (SELECT *, day - row_number() OVER (PARTITION BY city_id ORDER BY day)::INTEGER AS run FROM dry)
        GROUP BY city_id, run)
    SELECT city_id, sum(length)::BIGINT AS dry_days, count(*) AS spells, max(length) AS longest_days,
           first(first_day ORDER BY length DESC, first_day) AS longest_start,
           first(last_day ORDER BY length DESC, first_day) AS longest_end
    FROM spells GROUP BY 1"""


def regrid_weather_to_solar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regrid the weather data to the one-degree grid and combine it with the solar data."""
    return grids.regrid_to_solar(
        *read_tables(spark, data_dir, "geos_daily", "flux_daily")
    )


REGRID_WEATHER_TO_SOLAR_SQL = f"""
    SELECT floor(lon) + 0.5 AS lon, least(floor(lat), 89) + 0.5 AS lat, time,
           count(*) FILTER (is_weather) AS weather_rows, count(*) FILTER (NOT is_weather) AS solar_rows,
           avg(t2m) - 273.15 AS t2m_celcius, avg(ws10m) AS ws10m, avg(prectotcorr) AS prectotcorr,
           avg(allsky_sfc_sw_dwn) AS allsky_sfc_sw_dwn
    FROM (SELECT *, true AS is_weather FROM {sql.GEOS_ROWS}
          UNION ALL BY NAME SELECT *, false AS is_weather FROM {sql.FLUX_ROWS}) g
    WHERE time IS NOT NULL AND g.lon >= -180 AND g.lon < 180 AND abs(g.lat) <= 90 GROUP BY 1, 2, 3"""


def hourly_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex the hourly cube to a continuous, numbered time axis that exposes each point's missing hours."""
    return grids.fill_hourly_axis(
        read_table(spark, data_dir, "radiation_hourly"), "allsky_sfc_par_tot"
    )


HOURLY_STEPS_SQL = f"""
    WITH hours AS (
        SELECT * REPLACE (date_trunc('hour', time) AS time) FROM {sql.HOURLY_ROWS} WHERE lon + lat IS NOT NULL),
    axis AS (
        SELECT lon, lat, min(time) AS origin, unnest(generate_series(min(time), max(time), INTERVAL 1 HOUR)) AS time
        FROM hours GROUP BY 1, 2)
    SELECT lon, lat, time, date_diff('hour', origin, time) AS step, count(hours.time) AS readings,
           avg(allsky_sfc_par_tot) AS allsky_sfc_par_tot
    FROM axis LEFT JOIN hours USING (lon, lat, time) GROUP BY 1, 2, 3, 4"""


def hourly_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hourly cube to one row per grid point and day."""
    return grids.hourly_to_daily(read_table(spark, data_dir, "radiation_hourly"))


HOURLY_TO_DAILY_SQL = f"""
    SELECT lon, lat, time::DATE AS obs_date, count(*) AS hours, count(*) FILTER (is_lit) AS lit_hours,
           avg(par) AS par_mean, max(par) AS par_peak
    FROM (SELECT lon, lat, time, avg(allsky_sfc_par_tot) AS par, bool_or(toa_sw_dni > 0) AS is_lit
          FROM {sql.HOURLY_ROWS} WHERE lon + lat IS NOT NULL GROUP BY 1, 2, 3)
    GROUP BY 1, 2, 3"""


def radiation_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long-term linear trend of photosynthetic radiation at each point of the monthly grid."""
    return grids.compute_trends(
        read_table(spark, data_dir, "radiation_monthly"), "allsky_sfc_par_tot"
    )


RADIATION_TRENDS_SQL = f"""
    SELECT lon, lat, count(*) AS months, avg(value) AS mean_value,
           if(months > 1, regr_slope(value, epoch(time) / (365.25 * 86400)), NULL) AS slope_per_year
    FROM (SELECT lon, lat, time, avg(allsky_sfc_par_tot) AS value FROM {sql.MONTHLY_ROWS}
          WHERE lon + lat + allsky_sfc_par_tot IS NOT NULL GROUP BY 1, 2, 3)
    GROUP BY 1, 2"""


def rain_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's rain areas as connected components of grid points with rain."""
    return grids.find_rain_areas(read_table(spark, data_dir, "geos_daily"))


RAIN_AREAS_SQL = f"""
    WITH RECURSIVE wet AS MATERIALIZED (
        SELECT time, lon, lat, max(prectotcorr) AS peak, row_number() OVER (ORDER BY time, lat, lon) AS id
        FROM {sql.GEOS_ROWS} WHERE prectotcorr >= 1 AND lon + lat IS NOT NULL AND time IS NOT NULL GROUP BY 1, 2, 3),
    links AS MATERIALIZED (
        SELECT a.id AS a, b.id AS b FROM wet a JOIN wet b USING (time)
        WHERE a.lon = b.lon AND abs(a.lat - b.lat) IN (0, 0.5)
           OR a.lat = b.lat AND abs(a.lon - b.lon) IN (0.625, 359.375)),
    reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
    SELECT time, arg_min(lon, id) AS anchor_lon, min(lat) AS anchor_lat, count(*) AS points, max(peak) AS peak
    FROM wet JOIN (SELECT a AS id, min(b) AS area FROM reach GROUP BY 1) USING (id) GROUP BY time, area"""


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid point's daily series for both products, linearly interpolating gaps of up to three days."""
    geos, flux = (
        interpolation.fill_missing_days(
            read_deliveries(spark, data_dir, product), product.measures
        ).withColumn("product", lit(product.name))
        for product in (GEOS, FLUX)
    )
    columns = [
        "product",
        "lon",
        "lat",
        "obs_date",
        *GEOS.measures,
        *FLUX.measures,
        "readings",
        "filled_values",
    ]
    return geos.unionByName(flux, allowMissingColumns=True).select(
        *columns, "is_filled"
    )


_DAILY_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{product.name}' AS product, lon, lat, time::DATE AS obs_date, measure, count(*) AS readings,
               avg(nullif(value, -999)) AS value
        FROM {sql.cleaned_table(f"{product.name}_daily")}
        UNPIVOT INCLUDE NULLS (value FOR measure IN ({", ".join(product.measures)}))
        WHERE lon IS NOT NULL AND lat IS NOT NULL AND time IS NOT NULL GROUP BY ALL"""
    for product in (GEOS, FLUX)
)
FILL_MISSING_DAYS_SQL = f"""
    WITH daily AS MATERIALIZED ({_DAILY_VALUES_SQL}), spans AS (
        SELECT *, lead(obs_date) OVER series - obs_date AS days, lead(value) OVER series - value AS rise FROM daily
        WHERE value IS NOT NULL WINDOW series AS (PARTITION BY product, lon, lat, measure ORDER BY obs_date)
    ), bridged AS (
        SELECT product, lon, lat, obs_date + step::INT AS obs_date, measure, 0 AS readings,
               value + rise * step / days AS value
        FROM spans JOIN range(1, 4) AS t(step) ON step < days AND days <= 4)
    SELECT product, lon, lat, obs_date,
           {", ".join(f"max(value) FILTER (measure = '{name}') AS {name}" for name in GEOS.measures + FLUX.measures)},
           max(readings) AS readings, count(*) FILTER (readings = 0) AS filled_values, filled_values > 0 AS is_filled
    FROM (FROM daily UNION ALL FROM bridged) GROUP BY 1, 2, 3, 4"""


def city_interpolated_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each city's weather per timestamp using inverse distance weighting."""
    return interpolation.interpolate_city_weather(
        *read_tables(spark, data_dir, "cities", "geos_daily")
    )


CITY_INTERPOLATED_WEATHER_SQL = f"""
    SELECT city_id, time, count(*) AS grid_points, weighted_avg(t2m, weight) - 273.15 AS t2m_celcius,
           weighted_avg(t10m, weight) - 273.15 AS t10m_celcius, weighted_avg(ws2m, weight) AS ws2m,
           weighted_avg(ws10m, weight) AS ws10m, weighted_avg(prectotcorr, weight) AS prectotcorr
    FROM (SELECT city_id, time, lon, lat, 1 / greatest(1, {sql.metres("city_lon", "city_lat", "lon", "lat")}) AS weight,
                 {", ".join(f"avg(nullif({name}, -999)) AS {name}" for name in GEOS.measures[:5])}
          FROM {sql.WEATHER_PAIRS} WHERE time IS NOT NULL GROUP BY ALL)
    GROUP BY 1, 2"""


def city_typical_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each city's typical meteorological year of daily temperature and irradiance from observed months."""
    return climate.build_typical_year(
        *read_tables(spark, data_dir, "cities", "geos_daily", "flux_daily")
    )


CITY_TYPICAL_YEAR_SQL = f"""
    WITH days AS MATERIALIZED (
        SELECT *, month(obs_date) AS month, year(obs_date) AS year
        FROM (SELECT city_id, time::DATE AS obs_date, avg(t2m) AS t2m FROM {sql.WEATHER_PAIRS} GROUP BY ALL)
        JOIN (SELECT city_id, time::DATE AS obs_date, avg(allsky_sfc_sw_dwn) AS sun FROM {sql.SOLAR_PAIRS} GROUP BY ALL)
        USING (city_id, obs_date) WHERE t2m + sun IS NOT NULL
    ), ranks AS (
        SELECT city_id, month, a.obs_date, b.year, count(*) AS days,
               count(*) FILTER (round(b.t2m, 6) <= round(a.t2m, 6)) AS colder,
               count(*) FILTER (round(b.sun, 6) <= round(a.sun, 6)) AS darker
        FROM days a JOIN days b USING (city_id, month) GROUP BY 1, 2, 3, 4
    ), gaps AS (
        SELECT *, abs(colder / days - sum(colder) OVER pool / sum(days) OVER pool)
                + abs(darker / days - sum(darker) OVER pool / sum(days) OVER pool) AS gap
        FROM ranks WINDOW pool AS (PARTITION BY city_id, obs_date)
    ), winners AS (
        SELECT city_id, month, year, avg(gap) / 2 AS score FROM gaps GROUP BY 1, 2, 3
        QUALIFY row_number() OVER (PARTITION BY city_id, month ORDER BY round(score, 9), year) = 1)
    SELECT city_id, obs_date, t2m, sun AS allsky_sfc_sw_dwn, score
    FROM days JOIN winners USING (city_id, month, year)"""


def similar_climate_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's five most similar cities in other countries by monthly temperature and precipitation."""
    return climate.find_similar_cities(
        *read_tables(spark, data_dir, "cities", "geos_daily")
    )


SIMILAR_CLIMATE_CITIES_SQL = f"""
    WITH means AS (
        SELECT city_id, country, month(time) AS month, avg(t2m) AS heat, avg(prectotcorr) AS rain
        FROM {sql.WEATHER_PAIRS} WHERE time IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2, 3
        QUALIFY count(heat + rain) OVER (PARTITION BY city_id) = 12
    ), profiles AS MATERIALIZED (
        SELECT city_id, country, list(heat ORDER BY month) || list(rain ORDER BY month) AS profile
        FROM (SELECT * REPLACE (coalesce(heat / nullif(stddev_pop(heat) OVER (), 0), 0) AS heat,
                                coalesce(rain / nullif(stddev_pop(rain) OVER (), 0), 0) AS rain) FROM means)
        GROUP BY 1, 2)
    SELECT city_id, row_number() OVER (PARTITION BY city_id ORDER BY round(distance, 6), similar_id) AS position,
           similar_id, similar_country, distance
    FROM (SELECT a.city_id, b.city_id AS similar_id, b.country AS similar_country,
                 list_distance(a.profile, b.profile) AS distance
          FROM profiles a JOIN profiles b ON a.country <> b.country)
    QUALIFY position <= 5"""

"""Grid-level analyses that need no city data: maps, regridding, resampling, trends and connected rain areas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    floor,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    min_by,
    pmod,
    regr_slope,
    sequence,
    struct,
    timestamp_micros,
    timestamp_seconds,
    to_date,
    unix_micros,
    unix_seconds,
    when,
)

from gridclime.functions.dates import month_start
from gridclime.functions.solar import DAYS_PER_YEAR
from gridclime.functions.values import all_not_null, kelvin_to_celsius, nan_to_null
from gridclime.operators.components import with_component
from gridclime.operators.ordering import with_ordinal
from gridclime.operators.totals import (
    mean_from_totals,
    rollup_aggregates,
    total_aggregates,
)
from gridclime.products import GRID_KEY

# The spacing of the weather grid in degrees.
WEATHER_LON_STEP = 0.625
WEATHER_LAT_STEP = 0.5

# Minimum precipitation for a wet day, in millimetres.
WET_DAY_MM = 1.0

_SECONDS_PER_HOUR = 3600


def get_latest_snapshot(grid_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the mean value per point and `measure` at the grid's latest timestamp.

    The timestamp is collected first, so the second scan filters on a literal and can skip all other days.
    """
    valid_df = nan_to_null(grid_df).filter(all_not_null(GRID_KEY))
    latest_micros = valid_df.agg(unix_micros(F.max("time"))).collect()[0][0]
    return (
        valid_df.filter(
            col("time") == timestamp_micros(lit(latest_micros).cast("long"))
        )
        .groupBy(*GRID_KEY)
        .agg(*(avg(measure).alias(measure) for measure in measures))
        .unpivot(list(GRID_KEY), list(measures), "measure", "value")
        .select("lon", "lat", "measure", "time", "value")
    )


def build_zoom_levels(
    geos_df: DataFrame, cell_sizes: Sequence[int] = (2, 10, 30)
) -> DataFrame:
    """Compute monthly mean temperature and precipitation on coarser grids, keyed by each cell's south-west corner.

    Rows are aggregated once to one-degree cells, and each zoom level is rolled up from those totals.
    """
    measures = ["t2m", "prectotcorr"]
    has_valid_key = (
        isnotnull("time")
        & col("lon").between(-180.0, 180.0)
        & col("lat").between(-90.0, 90.0)
    )
    corners = {
        f"cell_{axis}": col(axis) - pmod(axis, "cell_size") for axis in ("lon", "lat")
    }
    return (
        nan_to_null(geos_df.filter(has_valid_key))
        .groupBy(
            month_start().alias("dt"),
            *(floor(axis).cast("int").alias(axis) for axis in ("lon", "lat")),
        )
        .agg(*total_aggregates(measures))
        .withColumn("cell_size", explode(lit(list(cell_sizes))))
        .withColumns(corners)
        .groupBy("cell_size", "dt", *corners)
        .agg(*rollup_aggregates(measures))
        .select(
            "cell_size",
            "dt",
            *corners,
            "readings",
            kelvin_to_celsius(mean_from_totals("t2m")).alias("t2m_celcius"),
            mean_from_totals("prectotcorr").alias("prectotcorr"),
        )
    )


def regrid_to_solar(geos_df: DataFrame, flux_df: DataFrame) -> DataFrame:
    """Aggregate both products by timestamp and one-degree cell, keyed by the cell centre.

    A union followed by a single aggregation avoids an outer join.
    """
    has_valid_key = (
        isnotnull("time")
        & (col("lon") >= -180.0)
        & (col("lon") < 180.0)
        & col("lat").between(-90.0, 90.0)
    )
    weather_df = geos_df.select(
        *GRID_KEY, lit(True).alias("is_weather"), "t2m", "ws10m", "prectotcorr"
    )
    solar_df = flux_df.select(
        *GRID_KEY, lit(False).alias("is_weather"), "allsky_sfc_sw_dwn"
    )
    return (
        nan_to_null(
            weather_df.unionByName(solar_df, allowMissingColumns=True).filter(
                has_valid_key
            )
        )
        .groupBy(
            (floor("lon") + 0.5).alias("lon"),
            (least(floor("lat"), lit(89)) + 0.5).alias("lat"),
            "time",
        )
        .agg(
            count_if("is_weather").alias("weather_rows"),
            count_if(~col("is_weather")).alias("solar_rows"),
            kelvin_to_celsius(avg("t2m")).alias("t2m_celcius"),
            *(
                avg(measure).alias(measure)
                for measure in ("ws10m", "prectotcorr", "allsky_sfc_sw_dwn")
            ),
        )
    )


def fill_hourly_axis(cube_df: DataFrame, measure: str) -> DataFrame:
    """Resample each point to a continuous hourly series from its first hour to its last, indexed by `step`.

    Missing hours have 0 `readings` and a null mean. Each observed hour is exploded to cover the gap after it,
    which avoids joining a calendar table. The window processes at most one row per point and hour.
    """
    point_window = Window.partitionBy("lon", "lat").orderBy("observed_hour")
    observed_hour = col("observed_hour")
    hour = col("hour")
    return (
        nan_to_null(cube_df)
        .filter(all_not_null(GRID_KEY))
        .groupBy(
            "lon",
            "lat",
            floor(unix_seconds("time") / _SECONDS_PER_HOUR).alias("observed_hour"),
        )
        .agg(count("*").alias("readings"), avg(measure).alias(measure))
        .withColumns(
            {
                "first_hour": first(observed_hour).over(point_window),
                "next_hour": lead(observed_hour).over(point_window),
            }
        )
        .withColumn(
            "hour",
            explode(
                sequence(observed_hour, coalesce(col("next_hour") - 1, observed_hour))
            ),
        )
        .select(
            "lon",
            "lat",
            timestamp_seconds(hour * _SECONDS_PER_HOUR).alias("time"),
            (hour - col("first_hour")).alias("step"),
            when(hour == observed_hour, col("readings")).otherwise(0).alias("readings"),
            when(hour == observed_hour, col(measure)).alias(measure),
        )
    )


def hourly_to_daily(cube_df: DataFrame) -> DataFrame:
    """Compute observed hours, sunlit hours, and mean and peak photosynthetically active radiation per point and day.

    Duplicate timestamps count once, and incomplete days are kept.
    """
    return (
        nan_to_null(cube_df)
        .filter(all_not_null(["lon", "lat"]))
        .groupBy(*GRID_KEY)
        .agg(
            avg("allsky_sfc_par_tot").alias("par"), F.max("toa_sw_dni").alias("direct")
        )
        .groupBy("lon", "lat", to_date("time").alias("obs_date"))
        .agg(
            count("time").alias("hours"),
            count_if(col("direct") > 0).alias("lit_hours"),
            avg("par").alias("par_mean"),
            F.max("par").alias("par_peak"),
        )
    )


def compute_trends(cube_df: DataFrame, measure: str) -> DataFrame:
    """Compute the mean and least-squares slope per year for each point of a monthly cube.

    Rows with duplicate timestamps are averaged first, so each timestamp counts once.
    """
    years = col("time").cast("double") / (DAYS_PER_YEAR * 24 * _SECONDS_PER_HOUR)
    return (
        nan_to_null(cube_df)
        .filter(all_not_null([*GRID_KEY, measure]))
        .groupBy(*GRID_KEY)
        .agg(avg(measure).alias("value"))
        .groupBy("lon", "lat")
        .agg(
            count("*").alias("months"),
            avg("value").alias("mean_value"),
            regr_slope("value", years).alias("slope_per_year"),
        )
    )


def find_rain_areas(
    geos_df: DataFrame,
    lon_step: float = WEATHER_LON_STEP,
    lat_step: float = WEATHER_LAT_STEP,
) -> DataFrame:
    """Find the connected components of wet grid points at each timestamp, with their size and peak precipitation.

    Points one step apart along one axis are neighbours, including across the antimeridian. An area's anchor is its
    southernmost, then westernmost point. Assigning IDs in (time, lat, lon) order keeps most neighbours in the same
    partition, while still allowing a single timestamp or area to span many partitions.
    """
    wet_df = (
        nan_to_null(geos_df.filter(col("prectotcorr") >= WET_DAY_MM))
        .filter(all_not_null([*GRID_KEY, "prectotcorr"]))
        .groupBy(*GRID_KEY)
        .agg(F.max("prectotcorr").alias("peak"))
    )
    points_df = with_ordinal(wet_df, ["time", "lat", "lon"], "point")
    offsets = ((0.0, lat_step), (lon_step, 0.0), (360.0 - lon_step, 0.0))
    lon, lat = col("lon"), col("lat")
    neighbour_coords = [
        struct((lon + dlon).alias("lon"), (lat + dlat).alias("lat"))
        for dlon, dlat in offsets
    ]
    edges_df = (
        points_df.select(
            col("point").alias("neighbour"), "time", inline(array(*neighbour_coords))
        )
        .join(points_df, list(GRID_KEY))
        .select("point", "neighbour")
    )
    return (
        with_component(points_df, "point", edges_df)
        .groupBy("time", "component")
        .agg(
            min_by("lon", "point").alias("anchor_lon"),
            F.min("lat").alias("anchor_lat"),
            count("*").alias("points"),
            F.max("peak").alias("peak"),
        )
        .drop("component")
    )

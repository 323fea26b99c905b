"""Climate reports computed from the grid readings within a radius of each city.

Window functions run over one row per city and day or month, so partition sizes are bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    inline,
    isnotnull,
    month,
    percentile_approx,
    posexplode,
    rank,
    size,
    sort_array,
    stddev_pop,
    struct,
    to_date,
    transform,
    unix_date,
    year,
)

from gridclime.functions.dates import month_start
from gridclime.functions.values import all_not_null, kelvin_to_celsius
from gridclime.operators.neighbours import nearest_in_other_groups
from gridclime.operators.ordering import consecutive_runs, top_per_group
from gridclime.operators.totals import mean_from_totals, agg_mean_from_totals
from gridclime.plans.cities import (
    PRODUCTION_RADIUS_M,
    join_city_readings,
    aggregate_city_totals,
    join_city_totals,
)
from gridclime.plans.dashboard import RANKING_DECIMALS
from gridclime.plans.explore import SKETCH_ACCURACY, is_above
from gridclime.plans.grids import WET_DAY_MM
from gridclime.session import checkpoint

IRRADIANCE = "allsky_sfc_sw_dwn"

# Population threshold above which a city is considered large.
DEFAULT_MIN_POPULATION = 10_000

# Floating-point error can make the means of a constant measure differ by up to this amount.
_FLOAT_TOLERANCE = 1e-9


def compute_daily_means(
    cities: DataFrame,
    grid: DataFrame,
    measures: Sequence[str],
    radius_m: float = PRODUCTION_RADIUS_M,
) -> DataFrame:
    """Compute the mean of each measure per `city_id` and `obs_date`. A day loaded twice still gives one row."""
    joined = join_city_totals(
        cities,
        grid.withColumn("obs_date", to_date("time")),
        measures,
        radius_m,
        "obs_date",
    )
    return joined.groupBy("city_id", "obs_date").agg(
        *(agg_mean_from_totals(measure).alias(measure) for measure in measures)
    )


def compute_temperature_anomalies(
    cities: DataFrame, geos: DataFrame, radius_m: float = PRODUCTION_RADIUS_M
) -> DataFrame:
    """Compare each month's temperature with the city's `normal`, the mean of that calendar month over all `years`."""
    readings = geos.filter(isnotnull("time")).withColumn("dt", month_start())
    month_window = Window.partitionBy("city_id", month("dt"))
    normal = avg("temperature").over(month_window)
    return (
        aggregate_city_totals(cities, readings, ["city_id"], ["dt"], ["t2m"], radius_m)
        .filter(col("t2m_count") > 0)
        .select(
            "city_id",
            "dt",
            kelvin_to_celsius(mean_from_totals("t2m")).alias("temperature"),
        )
        .withColumns({"normal": normal, "anomaly": col("temperature") - normal})
        .withColumn("years", F.count("*").over(month_window))
    )


def compute_rolling_irradiance(
    cities: DataFrame,
    flux: DataFrame,
    window_days: int = 7,
    radius_m: float = PRODUCTION_RADIUS_M,
) -> DataFrame:
    """Compute daily irradiance and its trailing mean over `window_days` calendar days. Gaps don't extend the window."""
    window = (
        Window.partitionBy("city_id")
        .orderBy(unix_date("obs_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        compute_daily_means(cities, flux, [IRRADIANCE], radius_m)
        .withColumnRenamed(IRRADIANCE, "irradiance")
        .filter(isnotnull("irradiance"))
        .withColumns(
            {
                "rolling_mean": avg("irradiance").over(window),
                "window_days": F.count("*").over(window),
            }
        )
    )


def rank_cities_by_irradiance(
    cities: DataFrame,
    flux: DataFrame,
    k: int = 10,
    min_population: float = DEFAULT_MIN_POPULATION,
    radius_m: float = PRODUCTION_RADIUS_M,
) -> DataFrame:
    """Return each country's top `k` cities above `min_population` by mean irradiance, breaking ties by lowest ID."""
    candidates = cities.filter(
        isnotnull("country") & is_above("population", min_population)
    )
    city_keys = ["country", "city_id", "city_name"]
    means = (
        aggregate_city_totals(candidates, flux, city_keys, [], [IRRADIANCE], radius_m)
        .select(
            *city_keys,
            col(f"{IRRADIANCE}_count").alias("readings"),
            mean_from_totals(IRRADIANCE).alias("irradiance"),
        )
        .filter(col("readings") > 0)
    )
    top_cities = top_per_group(
        means,
        ["country"],
        [F.round("irradiance", RANKING_DECIMALS).desc(), "city_id"],
        k,
    )
    return top_cities.select(
        "country", "position", "city_id", "city_name", "readings", "irradiance"
    )


def compute_solar_percentiles(
    cities: DataFrame, flux: DataFrame, radius_m: float = PRODUCTION_RADIUS_M
) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th irradiance percentiles per city using mergeable sketches."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = percentile_approx(IRRADIANCE, list(quantiles.values()), SKETCH_ACCURACY)
    return (
        join_city_readings(cities, flux.select("lon", "lat", IRRADIANCE), radius_m)
        .filter(isnotnull(IRRADIANCE))
        .groupBy("city_id")
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def compute_degree_days(
    cities: DataFrame, geos: DataFrame, radius_m: float = PRODUCTION_RADIUS_M
) -> DataFrame:
    """Compute cooling degree days and mean humidity per city and year. Missing days are not imputed."""
    return (
        compute_daily_means(cities, geos, ["cdd0", "cdd10", "rh2m"], radius_m)
        .groupBy("city_id", year("obs_date").alias("obs_year"))
        .agg(
            F.count("*").alias("observed_days"),
            F.sum("cdd0").alias("cdd0_total"),
            F.sum("cdd10").alias("cdd10_total"),
            avg("rh2m").alias("rh2m_mean"),
        )
    )


def compute_dry_spells(
    cities: DataFrame, geos: DataFrame, radius_m: float = PRODUCTION_RADIUS_M
) -> DataFrame:
    """Count each city's dry days and spells and find the longest (earliest if tied). A missing day ends a spell."""
    is_dry = F.round("prectotcorr", RANKING_DECIMALS) < WET_DAY_MM
    dry_days = compute_daily_means(cities, geos, ["prectotcorr"], radius_m).filter(
        is_dry
    )
    spells = consecutive_runs(dry_days, ["city_id"], "obs_date")
    longest_spell = F.min(struct(-col("days"), "start_date", "end_date"))
    return spells.groupBy("city_id").agg(
        F.sum("days").alias("dry_days"),
        F.count("*").alias("spells"),
        F.max("days").alias("longest_days"),
        longest_spell["start_date"].alias("longest_start"),
        longest_spell["end_date"].alias("longest_end"),
    )


def build_typical_year(
    cities: DataFrame,
    geos: DataFrame,
    flux: DataFrame,
    radius_m: float = PRODUCTION_RADIUS_M,
) -> DataFrame:
    """Build a typical meteorological year per city, taking each month's days from its most representative year.

    `score` is the Finkelstein-Schafer statistic: the mean absolute difference between the candidate year's and the
    long-term cumulative distributions (CDFs) of daily temperature and irradiance. Ties go to the earliest year.
    """
    measures = ["t2m", IRRADIANCE]
    group_keys = ["city_id", "month"]
    readings = geos.select("lon", "lat", "time", "t2m").unionByName(
        flux.select("lon", "lat", "time", IRRADIANCE), True
    )
    daily_means = compute_daily_means(cities, readings, measures, radius_m).filter(
        all_not_null(measures)
    )
    daily_means = daily_means.withColumns(
        {"month": month("obs_date"), "year": year("obs_date")}
    )
    values = array(*(F.round(name, RANKING_DECIMALS) for name in measures))
    exploded = (
        daily_means.withColumn(
            "years", collect_set("year").over(Window.partitionBy(*group_keys))
        )
        .withColumn("candidate", explode("years"))
        .select("*", posexplode(values).alias("kind", "value"))
    )
    is_candidate_year = col("year") == col("candidate")
    cdf_window = Window.partitionBy(*group_keys, "candidate", "kind")
    candidate_cdf, long_term_cdf = (
        count.over(cdf_window.orderBy("value")) / count.over(cdf_window)
        for count in (count_if(is_candidate_year), F.count("*"))
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(F.round("score", 9), "year")
    return (
        exploded.withColumn("gap", F.abs(candidate_cdf - long_term_cdf))
        .withColumn(
            "score", avg("gap").over(Window.partitionBy(*group_keys, "candidate"))
        )
        .filter(is_candidate_year & (col("kind") == 0))
        .withColumn("place", rank().over(rank_window))
        .filter("place = 1")
        .select("city_id", "obs_date", *measures, "score")
    )


def find_similar_cities(
    cities: DataFrame,
    geos: DataFrame,
    k: int = 5,
    radius_m: float = PRODUCTION_RADIUS_M,
) -> DataFrame:
    """Find each city's `k` nearest neighbours in other countries by temperature and precipitation profile.

    A profile holds the twelve monthly means of each measure, scaled by its standard deviation across cities and months.
    Cities with a null country or an incomplete profile are excluded.
    """
    measures = ["t2m", "prectotcorr"]
    city_keys = ["city_id", "country"]
    readings = geos.filter(isnotnull("time")).withColumn("month", month("time"))
    totals = aggregate_city_totals(
        cities.filter(isnotnull("country")),
        readings,
        city_keys,
        ["month"],
        measures,
        radius_m,
    )
    means = totals.select(
        *city_keys, "month", *(mean_from_totals(name).alias(name) for name in measures)
    ).dropna()
    profiles = means.groupBy(city_keys).agg(
        sort_array(collect_list(struct("month", *measures))).alias("year")
    )
    profiles = checkpoint(profiles.filter(size("year") == 12))

    stddevs = (
        profiles.select(inline("year"))
        .agg(*(stddev_pop(name).alias(name) for name in measures))
        .first()
    )

    def scale_by_stddev(measure: str) -> Column:
        factor = (
            1 / stddevs[measure] if (stddevs[measure] or 0) > _FLOAT_TOLERANCE else 0.0
        )
        return transform(f"year.{measure}", lambda mean: mean * factor)

    features = profiles.select(
        *city_keys, concat(*map(scale_by_stddev, measures))
    ).toDF("id", "group", "vector")
    neighbours = nearest_in_other_groups(features, k, RANKING_DECIMALS)
    return neighbours.toDF(
        "city_id", "position", "similar_id", "similar_country", "distance"
    )

"""Climate zones: k-means clustering on the long-term means of the weather grid."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    stddev_pop,
    struct,
)

from gridclime.functions.values import all_not_null, nan_to_null
from gridclime.session import checkpoint, run_concurrently, create_local_df

ZONE_MEASURES = ("t2m", "prectotcorr", "ws2m")


def climate_zones(
    geos: DataFrame,
    num_zones: int = 6,
    measures: Sequence[str] = ZONE_MEASURES,
    num_seeds: int = 4,
) -> DataFrame:
    """Return the measure means and zero-based `zone` of every grid point that has all the measures.

    Measures are standardised so they are weighted equally. K-means can converge to a poor local optimum, so it is
    fitted with `num_seeds` seeds. The model with the most non-empty clusters is used, with ties broken by lowest cost.
    """
    mean_exprs = (avg(measure).alias(measure) for measure in measures)
    points = nan_to_null(geos).groupBy("lon", "lat").agg(*mean_exprs)
    points = checkpoint(points.filter(all_not_null(points.columns)))
    if (
        len(
            distinct_climates := points.select(*measures).distinct().take(num_zones + 1)
        )
        <= num_zones
    ):
        return _assign_zone_per_climate(points, measures, distinct_climates)

    features = _standardise_features(points, measures)
    estimators = (
        KMeans(k=num_zones, seed=seed, maxIter=100, tol=1e-3, predictionCol="zone")
        for seed in range(num_seeds)
    )
    models = run_concurrently(
        geos.sparkSession,
        *(partial(estimator.fit, features) for estimator in estimators),
    )
    return max(models, key=_score_model).transform(features).drop("features")


def zone_centres(
    points: DataFrame, measures: Sequence[str] = ZONE_MEASURES
) -> DataFrame:
    """Return each zone's point count and centroid, in the original units."""
    return points.groupBy("zone").agg(
        count("*").alias("points"), *(avg(name).alias(name) for name in measures)
    )


def _assign_zone_per_climate(
    points: DataFrame, measures: Sequence[str], distinct_climates: list[Row]
) -> DataFrame:
    """Assign each distinct climate its own zone. Used instead of clustering when there are enough zones for all."""
    schema = ", ".join([*(f"{measure} double" for measure in measures), "zone int"])
    zone_rows = [
        (*climate, zone) for zone, climate in enumerate(sorted(distinct_climates))
    ]
    zoned_points = points.join(
        broadcast(create_local_df(points.sparkSession, zone_rows, schema)),
        list(measures),
    )
    return zoned_points.select(*points.columns, "zone")


def _standardise_features(points: DataFrame, measures: Sequence[str]) -> DataFrame:
    stats = points.agg(
        *(struct(avg(measure), stddev_pop(measure)) for measure in measures)
    ).first()
    z_scores = [
        (col(measure) - mean) / stddev if stddev else lit(0.0)
        for measure, (mean, stddev) in zip(measures, stats, strict=True)
    ]
    return points.withColumn("features", array_to_vector(array(*z_scores)))


def _score_model(model: KMeansModel) -> tuple[int, float]:
    return (
        sum(size > 0 for size in model.summary.clusterSizes),
        -model.summary.trainingCost,
    )

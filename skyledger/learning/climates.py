"""K-means clustering of cities with similar weather."""

from collections.abc import Mapping, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.latest import deduplicate_fetches
from skyledger.operators.ranking import rank_distinct_values
from skyledger.session import materialize

READINGS = ("temp", "humidity", "wind_speed")
MEAN_COLUMNS = tuple(f"avg_{reading}" for reading in READINGS)

Centroids = Mapping[int, Sequence[float]]


def compute_city_climates(observations: DataFrame) -> DataFrame:
    """Compute mean temperature, humidity and wind speed for each city that has all three."""
    means = [
        F.avg(reading).alias(name) for reading, name in zip(READINGS, MEAN_COLUMNS)
    ]
    return (
        deduplicate_fetches(observations, *READINGS)
        .groupBy("city_name")
        .agg(*means)
        .dropna()
    )


def cluster_climates(
    climates: DataFrame, num_clusters: int = 5, convergence_ratio: float = 0.995
) -> DataFrame:
    """Add `cluster_id` to the output of `compute_city_climates` by k-means on standardised means.

    Clusters are initialised as equal-sized bands from the coldest city to the warmest, which
    MLlib's estimator doesn't support. This makes the result deterministic and never a worse fit
    than the bands. Iteration stops once `convergence_ratio` of the cities are nearest to their own
    cluster's centroid, which is guaranteed because each step reduces the total squared distance.
    """
    climates = materialize(climates)
    moments = [F.struct(F.avg(name), F.stddev_pop(name)) for name in MEAN_COLUMNS]
    num_cities, *feature_stats = climates.agg(F.count("*"), *moments).first()
    if not num_cities:
        return climates.withColumn("cluster_id", F.lit(0).cast("bigint"))

    features = F.array(
        *[
            _standardise(name, *stats)
            for name, stats in zip(MEAN_COLUMNS, feature_stats)
        ]
    )
    points = climates.withColumn("features", features)
    sort_keys = ["avg_temp", "city_name"]
    band = _assign_band(F.col("position") - 1, num_cities, num_clusters)
    ranks = rank_distinct_values(
        points, sort_keys, [F.asc(column) for column in sort_keys]
    )
    centroids, _ = _update_centroids(points.join(ranks, sort_keys), band, band)

    assignment = _nearest_centroid(centroids)
    centroids, _ = _update_centroids(points, assignment, assignment)
    while True:
        next_assignment = _nearest_centroid(centroids)
        next_centroids, num_reassigned = _update_centroids(
            points, next_assignment, assignment
        )
        if num_reassigned <= (1 - convergence_ratio) * num_cities:
            break
        assignment = next_assignment
        centroids = next_centroids
    return points.select(
        *climates.columns, assignment.cast("bigint").alias("cluster_id")
    )


def _standardise(column: str, mean: float, stddev: float) -> Column:
    is_constant = stddev <= 1e-12 * abs(mean)
    return F.lit(0.0) if is_constant else (F.col(column) - mean) / stddev


def _assign_band(index: Column, num_rows: int, num_bands: int) -> Column:
    """Map a 0-based index to one of `num_bands` bands of near-equal size, larger bands first."""
    band_size, remainder = divmod(num_rows, num_bands)
    starts = [band * band_size + min(band, remainder) for band in range(1, num_bands)]
    return sum(((index >= start).cast("int") for start in starts), F.lit(0))


def _nearest_centroid(centroids: Centroids) -> Column:
    def build_distance_sql(cluster_id: int, centroid: Sequence[float]) -> str:
        squares = [
            f"pow(features[{axis}] - ({value!r}D), 2)"
            for axis, value in enumerate(centroid)
        ]
        return f"struct({' + '.join(squares)} AS distance, {cluster_id} AS id)"

    return F.expr(
        f"array_min(array({', '.join(starmap(build_distance_sql, centroids.items()))})).id"
    )


def _update_centroids(
    points: DataFrame, assignment: Column, previous: Column
) -> tuple[Centroids, int]:
    """Return the centroids for `assignment` and the number of cities reassigned from `previous`."""
    centroid = F.array(
        *[F.avg(F.col("features")[axis]) for axis in range(len(MEAN_COLUMNS))]
    )
    clusters = (
        points.select("features", assignment.alias("id"), previous.alias("previous"))
        .groupBy("id")
        .agg(
            centroid.alias("centre"),
            F.count_if(F.col("id") != F.col("previous")).alias("moved"),
        )
        .collect()
    )
    return {row.id: row.centre for row in clusters}, sum(row.moved for row in clusters)

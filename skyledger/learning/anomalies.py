"""Multivariate anomaly detection for readings that are individually valid but jointly unusual.

A city's baseline consists of its mean readings per hour of day and the covariance of the
residuals. Dry air therefore scores low on a hot afternoon and high on a cold morning, even though
no single value is out of range.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.weather import is_plausible
from skyledger.ingest.validation import HUMIDITY_LIMITS
from skyledger.operators.latest import latest_readings
from skyledger.operators.skew import skew_join
from skyledger.session import materialize

# Typical deviation of each reading from its baseline, in its own unit. Acts as a per-city prior
# with the weight of one observation, which prevents false positives on short or constant histories.
RESIDUAL_SCALES = {
    "temp": 3,
    "feels_like": 3,
    "humidity": 10,
    "pressure": 5,
    "wind_speed": 2,
}
READINGS = tuple(RESIDUAL_SCALES)

ANOMALY_THRESHOLD = 3.0


def score_observations(
    observations: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each observation that passes the range checks against its city's baseline.

    `anomaly_score` is the Mahalanobis distance normalised for the number of non-null readings,
    about 1 for a typical observation. `odd_reading` is the reading least explained by the others.
    """
    in_range = is_plausible("temp") & ~F.col("humidity").between(
        *HUMIDITY_LIMITS
    ).eqNullSafe(False)
    readings = latest_readings(observations, *READINGS).filter(in_range)
    readings = materialize(
        readings.withColumn("hour", F.hour(F.timestamp_seconds("dt")))
    )
    baselines = materialize(_compute_hourly_baselines(readings))
    joined_df = skew_join(readings, baselines, ["city_name", "hour"], ["dt"])

    residuals = [_residual(name) for name in READINGS]
    scatter = F.array(
        *[F.sum(F.zeroifnull(x * y)) for x in residuals for y in residuals]
    )
    city_stats = joined_df.groupBy("city_name").agg(
        F.count("*").alias("size"), scatter.alias("scatter")
    )

    score_udf = F.arrow_udf(_compute_mahalanobis_scores, "score double, oddest bigint")
    return (
        skew_join(joined_df, materialize(city_stats), ["city_name"], ["dt"])
        .withColumn("result", score_udf(F.array(*residuals), "scatter", "size"))
        .select(
            "city_name",
            F.timestamp_seconds("dt").alias("observed_at_utc"),
            *READINGS,
            "normal_temp",
            F.col("result.score").alias("anomaly_score"),
            F.get(F.lit(list(READINGS)), F.col("result.oddest").cast("int")).alias(
                "odd_reading"
            ),
            (F.col("result.score") > threshold).alias("is_anomaly"),
        )
    )


def _compute_hourly_baselines(readings: DataFrame) -> DataFrame:
    """Compute each city's hourly means, smoothed with its overall mean as one pseudo-observation."""
    aggregations = [
        F.struct(F.sum(name).alias("sum"), F.count(name).alias("count")).alias(name)
        for name in READINGS
    ]
    totals = readings.groupBy("city_name", "hour").agg(*aggregations)
    city_window = Window.partitionBy("city_name")

    def smoothed_mean(name: str) -> Column:
        total = F.col(name)["sum"]
        count = F.col(name)["count"]
        city_mean = F.try_divide(
            F.sum(total).over(city_window), F.sum(count).over(city_window)
        )
        return ((total + city_mean) / (count + 1)).alias(f"normal_{name}")

    return totals.select("city_name", "hour", *map(smoothed_mean, READINGS))


def _residual(name: str) -> Column:
    return (F.col(name) - F.col(f"normal_{name}")) / RESIDUAL_SCALES[name]


def _compute_mahalanobis_scores(
    residuals: pa.Array, scatter: pa.Array, size: pa.Array
) -> pa.Array:
    """Score each row's non-null readings using its city's leave-one-out covariance."""
    num_features = len(READINGS)
    values = (
        residuals.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_features, 1)
    )
    is_present = ~np.isnan(values)
    values = np.where(is_present, values, 0.0)

    loo_scatter = (
        scatter.flatten().to_numpy().reshape(-1, num_features, num_features)
        - values * values.mT
    )
    covariance = (
        loo_scatter * (is_present & is_present.mT) + np.eye(num_features)
    ) / size.to_numpy().reshape(-1, 1, 1)
    precision = np.linalg.inv(covariance)
    weighted_residuals = precision @ values

    score = np.sqrt(
        (values * weighted_residuals).sum(axis=(1, 2)) / is_present.sum(axis=(1, 2))
    )
    z_scores = np.abs(weighted_residuals[:, :, 0]) / np.sqrt(
        np.diagonal(precision, axis1=1, axis2=2)
    )
    return pa.StructArray.from_arrays(
        [score, z_scores.argmax(axis=1)], names=["score", "oddest"]
    )

"""Queries that train and apply the models on a dataset's raw tables."""

import json
import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics.forecasts import verified_rain, verified_temperatures
from skyledger.defaults import DAILY_TRAINING_END, FORECAST_TRAINING_END
from skyledger.learning import predictions
from skyledger.learning.anomalies import score_observations
from skyledger.learning.climates import compute_city_climates, cluster_climates
from skyledger.learning.cycles import fit_daily_cycles
from skyledger.session import workspace
from skyledger.sources.dataset import read_table
from skyledger.sources.folders import Location

log = logging.getLogger(__name__)


def forecast_bias_correction(
    spark: SparkSession, data_dir: str, training_end: datetime = FORECAST_TRAINING_END
) -> DataFrame:
    """Correct held-out temperature forecasts for the bias learned from earlier forecasts."""
    verified = verified_temperatures(
        read_table(spark, data_dir, "forecast_weather"),
        read_table(spark, data_dir, "current_weather"),
    )
    return _report_metrics(predictions.correct_temperatures(verified, training_end))


def rain_classifier(
    spark: SparkSession, data_dir: str, training_end: datetime = FORECAST_TRAINING_END
) -> DataFrame:
    """Predict precipitation probability for held-out forecasts, calibrated on earlier forecasts."""
    verified = verified_rain(
        read_table(spark, data_dir, "forecast_weather"),
        read_table(spark, data_dir, "current_weather"),
    )
    return _report_metrics(predictions.calibrate_rain(verified, training_end))


def next_day_temperature(
    spark: SparkSession, data_dir: str, training_end: datetime = DAILY_TRAINING_END
) -> DataFrame:
    """Predict each city's daily mean from its recent days, as a fallback for missing forecasts."""
    observations = read_table(spark, data_dir, "current_weather")
    return _report_metrics(predictions.predict_daily_means(observations, training_end))


def daily_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sine wave to each city's daily temperature cycle."""
    return fit_daily_cycles(read_table(spark, data_dir, "current_weather"))


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into five clusters of similar weather for peer comparison."""
    return cluster_climates(
        compute_city_climates(read_table(spark, data_dir, "current_weather"))
    )


def observation_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's multivariate anomaly score relative to its city and hour."""
    return score_observations(read_table(spark, data_dir, "current_weather"))


def _report_metrics(result: predictions.Predictions) -> DataFrame:
    """Log the held-out errors, store them with the model as JSON, and return the rows."""
    spark = result.rows.sparkSession
    metrics = result.errors()
    report = Location(spark, f"{workspace(spark, result.prediction)}/report.json")
    report.write_text(
        json.dumps({"errors": metrics, "model": result.model and vars(result.model)})
    )
    log.info("Held-out errors %s, stored in %s", metrics, report.uri)
    return result.rows

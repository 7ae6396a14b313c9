"""Analytics queries over a dataset's raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import countries, forecasts, regions, series
from skyledger.defaults import DEFAULT_AS_OF
from skyledger.sources.dataset import read_table


def local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise deduplicated observations by city and local solar day rather than UTC date."""
    return series.summarise_solar_days(read_table(spark, data_dir, "current_weather"))


def temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily mean temperature, daily change, seven-day mean and record highs."""
    return series.compute_daily_trends(read_table(spark, data_dir, "current_weather"))


def hourly_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperatures to an hourly series for charts, leaving outages as gaps."""
    return series.interpolate_hourly(read_table(spark, data_dir, "current_weather"))


def heat_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's runs of three or more consecutive days reaching 35 degrees Celsius."""
    return series.find_hot_spells(
        series.find_hot_days(read_table(spark, data_dir, "current_weather"))
    )


def country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and the hottest city by country and day, by country, and overall."""
    return countries.rollup(read_table(spark, data_dir, "current_weather"))


def approx_dominant_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent weather category per country and day in bounded memory."""
    return countries.estimate_dominant_weather(
        read_table(spark, data_dir, "current_weather")
    )


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per country and day."""
    return countries.estimate_temperature_percentiles(
        read_table(spark, data_dir, "current_weather")
    )


def five_day_outlook(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build a daily outlook for each city from its latest forecast."""
    return forecasts.build_daily_outlook(
        read_table(spark, data_dir, "forecast_weather"), as_of
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how the forecast for each city and valid time changed between fetches."""
    return forecasts.compute_revisions(read_table(spark, data_dir, "forecast_weather"))


def forecast_accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias, MAE and RMSE of temperature forecasts by country and lead day."""
    verified = forecasts.verified_temperatures(
        read_table(spark, data_dir, "forecast_weather"),
        read_table(spark, data_dir, "current_weather"),
    )
    return forecasts.compute_accuracy_by_lead(verified)


def rain_probability_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast precipitation probabilities with observed frequencies."""
    verified = forecasts.verified_rain(
        read_table(spark, data_dir, "forecast_weather"),
        read_table(spark, data_dir, "current_weather"),
    )
    return forecasts.compute_rain_reliability(verified)


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily city means over 8 degrees Celsius from the median of neighbours within 50 km."""
    observations = read_table(spark, data_dir, "current_weather")
    return regions.compare_with_neighbours(
        observations, regions.build_city_neighbourhoods(observations)
    )


def heat_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each day's hot cities into connected regions to show the extent of a heat event."""
    observations = read_table(spark, data_dir, "current_weather")
    return regions.hot_regions(
        observations, regions.build_city_neighbourhoods(observations)
    )


def missing_temperature_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily temperatures from neighbouring cities."""
    observations = read_table(spark, data_dir, "current_weather")
    return regions.fill_from_neighbours(
        observations, regions.build_city_neighbourhoods(observations)
    )

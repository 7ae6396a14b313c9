"""Queries that build the models from a dataset's raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.defaults import DEFAULT_AS_OF
from skyledger.models import marts, ordering
from skyledger.models.graph import Models
from skyledger.models.staging import stage_current, stage_forecast
from skyledger.operators.frames import union_with_label
from skyledger.operators.latest import first_per_key, get_latest_fetches
from skyledger.session import run_concurrently, materialize
from skyledger.sources.dataset import read_table


def stg_current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw observations with rounded values, unit-suffixed names and UTC time columns."""
    return stage_current(read_table(spark, data_dir, "current_weather"))


def stg_forecast_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw forecasts with rounded values, unit-suffixed names and UTC time columns."""
    return stage_forecast(read_table(spark, data_dir, "forecast_weather"))


def city_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily averages, extremes, dominant condition, heat index and daylight per city."""
    return marts.build_daily_summary(stg_current_weather(spark, data_dir))


def distinct_city_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary from deduplicated observations, so reloads don't affect it."""
    observations = get_latest_fetches(read_table(spark, data_dir, "current_weather"))
    return marts.build_daily_summary(stage_current(observations))


def latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest staged observation per city, with all columns."""
    return marts.get_latest_per_city(stg_current_weather(spark, data_dir))


def city_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest conditions with its temperature, humidity and wind speed ranks."""
    return marts.comparison(materialize(latest_per_city(spark, data_dir)))


def forecast_horizon(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return staged forecasts from all fetches for the next 24 hours, with all columns."""
    return marts.filter_forecast_horizon(stg_forecast_weather(spark, data_dir), as_of)


def forecast_next24h(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the 24-hour outlook, with the peak temperature flagged per city and date."""
    return marts.outlook(forecast_horizon(spark, data_dir, as_of))


def newest_forecast_next24h(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the 24-hour outlook using only the latest fetch per city and forecast time."""
    horizon_df = forecast_horizon(spark, data_dir, as_of)
    return marts.outlook(
        first_per_key(horizon_df, ["city_name", "epoch_ts"], [F.desc("ingested_at")])
    )


def weather_combined(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Join each city's latest conditions with its forecasts for the next 24 hours."""
    return Models.of_dataset(spark, data_dir, as_of).weather_combined


def mart_ordering(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the dashboard sort position of every row in the three marts."""
    models = Models.of_dataset(spark, data_dir, as_of)
    builders = {
        "city_weather_daily": lambda: ordering.daily_order(models.city_weather_daily),
        "city_comparison": lambda: ordering.comparison_order(models.city_comparison),
        "forecast_next24h": lambda: ordering.outlook_order(models.horizon),
    }
    positions_by_mart = dict(zip(builders, run_concurrently(spark, *builders.values())))
    return union_with_label("mart", positions_by_mart).select(
        "mart", "position", "city_name", "row_time"
    )

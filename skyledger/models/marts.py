"""Dashboard marts, built from staged rows that may include duplicates."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import to_scaled_integer, rounded_mean
from skyledger.functions.times import as_utc, epoch_seconds
from skyledger.functions.weather import daylight_hours, heat_index, percent
from skyledger.operators.latest import first_per_key
from skyledger.operators.ranking import with_descending_ranks
from skyledger.operators.skew import skew_join

FORECAST_HORIZON = timedelta(hours=24)

DAILY_KEY = ("city_name", "country", "latitude", "longitude", "weather_date")

RANKED_METRICS = {
    "temp_rank_hottest": "temp_c",
    "humidity_rank": "humidity_pct",
    "wind_rank": "wind_speed_mps",
}

_COMPARISON_COLUMNS = (
    "city_name",
    "country",
    "latitude",
    "longitude",
    "observed_at_utc",
    "temp_c",
    "feels_like_c",
    "temp_min_c",
    "temp_max_c",
    "humidity_pct",
    "pressure_hpa",
    "wind_speed_mps",
    "wind_direction_deg",
    "wind_gust_mps",
    "weather_category",
    "weather_description",
    "weather_icon",
    "visibility_m",
    "cloudiness_pct",
    "sunrise_utc",
    "sunset_utc",
    "ingested_at",
)

_CURRENT_METRICS = (
    "temp_c",
    "feels_like_c",
    "humidity_pct",
    "pressure_hpa",
    "wind_speed_mps",
    "wind_direction_deg",
    "weather_category",
    "weather_description",
    "visibility_m",
    "cloudiness_pct",
)

_FORECAST_METRICS = (
    "temp_c",
    "temp_min_c",
    "temp_max_c",
    "humidity_pct",
    "wind_speed_mps",
    "weather_category",
)


def build_daily_summary(staged_df: DataFrame) -> DataFrame:
    """Summarise observations by city, coordinates and UTC date in a single aggregation.

    A city whose coordinates change gets two rows for that day. Daylight spans the date's earliest
    sunrise to its latest sunset, so it exceeds 24 hours when a UTC date overlaps two local days.
    """
    min_temp = F.min("temp_min_c")
    max_temp = F.max("temp_max_c")
    sunrise = F.min("sunrise_utc")
    sunset = F.max("sunset_utc")
    avg_temp = rounded_mean("temp_c", 2)
    avg_humidity = rounded_mean("humidity_pct", 1)
    gust = F.coalesce("wind_gust_mps", "wind_speed_mps")
    return (
        staged_df.withColumnRenamed("observed_date", "weather_date")
        .groupBy(*DAILY_KEY)
        .agg(
            avg_temp.alias("avg_temp_c"),
            min_temp.alias("min_temp_c"),
            max_temp.alias("max_temp_c"),
            (to_scaled_integer(max_temp - min_temp, 2) / 100).alias("temp_range_c"),
            rounded_mean("feels_like_c", 2).alias("avg_feels_like_c"),
            avg_humidity.alias("avg_humidity_pct"),
            rounded_mean("pressure_hpa", 1).alias("avg_pressure_hpa"),
            rounded_mean("wind_speed_mps", 2).alias("avg_wind_speed_mps"),
            F.max("wind_speed_mps").alias("max_wind_speed_mps"),
            rounded_mean(gust, 2).alias("avg_wind_gust_mps"),
            rounded_mean("visibility_m", 0).alias("avg_visibility_m"),
            rounded_mean("cloudiness_pct", 1).alias("avg_cloudiness_pct"),
            F.mode("weather_category", deterministic=True).alias("dominant_weather"),
            sunrise.alias("sunrise_utc"),
            sunset.alias("sunset_utc"),
            heat_index(avg_temp, avg_humidity).alias("heat_index_c"),
            daylight_hours(sunrise, sunset).alias("daylight_hours"),
            F.count("*").alias("snapshot_count"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def get_latest_per_city(staged_df: DataFrame) -> DataFrame:
    """Return each city's latest observation regardless of age, breaking ties by latest fetch."""
    return first_per_key(
        staged_df, ["city_name"], [F.desc("epoch_ts"), F.desc("ingested_at")]
    )


def comparison(latest_df: DataFrame) -> DataFrame:
    """Rank cities by temperature, humidity and wind speed.

    Expects the materialized output of `get_latest_per_city`.
    """
    return with_descending_ranks(
        latest_df.select(*_COMPARISON_COLUMNS), RANKED_METRICS, "city_name"
    )


def filter_forecast_horizon(
    staged_df: DataFrame, as_of: datetime, duration: timedelta = FORECAST_HORIZON
) -> DataFrame:
    """Return forecasts from all fetches for `duration`, starting at `as_of` floored to the hour."""
    start = as_utc(as_of).replace(minute=0, second=0, microsecond=0)
    end = start + duration
    # The date predicate prunes partitions; the epoch predicate skips row groups.
    return staged_df.filter(
        F.col("forecast_date").between(start.date(), end.date())
        & F.col("epoch_ts").between(epoch_seconds(start), epoch_seconds(end) - 1)
    )


def outlook(horizon_df: DataFrame) -> DataFrame:
    """Flag the peak temperature per city and date in the output of `filter_forecast_horizon`."""
    join_keys = ["city_name", "forecast_date"]
    peaks_df = horizon_df.groupBy(*join_keys).agg(F.max("temp_c").alias("peak_temp_c"))
    return skew_join(
        horizon_df, peaks_df, join_keys, ["epoch_ts", "ingested_at"]
    ).select(
        "city_name",
        "country",
        "forecast_at_utc",
        "forecast_date",
        "forecast_hour",
        *[F.col(name).alias(f"forecast_{name}") for name in _FORECAST_METRICS],
        percent("precip_probability").alias("precip_probability_pct"),
        F.col("rain_3h_mm").alias("forecast_rain_3h_mm"),
        F.col("temp_c").eqNullSafe(F.col("peak_temp_c")).alias("is_peak_temp_hour"),
        "ingested_at",
    )


def join_latest_with_forecasts(
    latest_df: DataFrame, horizon_df: DataFrame
) -> DataFrame:
    """Join each city's latest observation with its forecasts in the horizon, or nulls if none.

    A left join could neither broadcast the observations nor distribute a skewed city's forecasts,
    so matched and unmatched cities are joined separately and then unioned.
    """
    current_df = latest_df.select(
        "city_name",
        "city_id",
        "country",
        "latitude",
        "longitude",
        "observed_at_utc",
        "observed_date",
        *[F.col(name).alias(f"current_{name}") for name in _CURRENT_METRICS],
        "sunrise_utc",
        "sunset_utc",
        "ingested_at",
    )
    forecast_df = horizon_df.select(
        "city_name",
        F.col("ingested_at").alias("issued_at"),
        "forecast_at_utc",
        "forecast_hour",
        *[F.col(name).alias(f"forecast_{name}") for name in _FORECAST_METRICS],
        F.col("precip_probability").alias("forecast_precip_prob"),
        F.col("rain_3h_mm").alias("forecast_rain_3h_mm"),
    )
    matched_df = skew_join(
        forecast_df, current_df, ["city_name"], ["forecast_at_utc", "issued_at"]
    )
    unmatched_df = current_df.join(
        forecast_df.select("city_name").distinct(), "city_name", "left_anti"
    )
    combined_df = unmatched_df.unionByName(matched_df, allowMissingColumns=True)
    return combined_df.select(
        *combined_df.drop("issued_at", "ingested_at").columns, "ingested_at"
    )

"""Streaming jobs that maintain date-partitioned tables and accept arbitrarily late data.

Each micro-batch reads and rewrites only the partitions it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.forecasts import MATCH_TOLERANCE_SECONDS, lead_seconds
from skyledger.analytics.series import CITY_DAY, with_weather_date
from skyledger.functions.times import epoch_to_date
from skyledger.operators.frames import union_with_label
from skyledger.operators.joins import join_nearest_in_time
from skyledger.operators.latest import latest_readings
from skyledger.schemas import CURRENT, FETCH_KEY, FORECAST, READING_KEY, parse_columns
from skyledger.sources.tables import AppendOnlyTable, VersionedTable
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import process_available_batches

DAILY_METRIC_COLUMNS = ("temp", "humidity", "temp_min", "temp_max", "wind_speed")

_DAILY_TOTALS_SCHEMA = """
    city_name string, weather_date date, snapshot_count bigint,
    temp_sum double, temp_count bigint, humidity_sum bigint, humidity_count bigint,
    min_temp double, max_temp double, max_wind_speed double, last_ingested_at timestamp
"""
_TEMPERATURES_SCHEMA = """
    side string, city_name string, dt bigint, ingested_at timestamp, temp double, forecast_date date
"""
_FORECAST_ERRORS_SCHEMA = """
    city_name string, forecast_at_utc timestamp, issued_at timestamp, observed_at_utc timestamp,
    forecast_temp double, observed_temp double, temp_error double, forecast_date date
"""


def daily_totals_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table of mergeable aggregates (sum, count, min, max) per city and date."""
    return warehouse.mart_table("city_day_totals", _DAILY_TOTALS_SCHEMA, "weather_date")


def summarise_days(observations: DataFrame, warehouse: Warehouse) -> None:
    """Merge incoming raw observations into `daily_totals_table`."""
    table = daily_totals_table(warehouse)
    # Map each metric to its per-row value and the function that merges partial aggregates.
    metrics = {
        "snapshot_count": (F.lit(1), F.sum),
        "temp_sum": (F.col("temp"), F.sum),
        "temp_count": (F.isnotnull("temp").cast("int"), F.sum),
        "humidity_sum": (F.col("humidity"), F.sum),
        "humidity_count": (F.isnotnull("humidity").cast("int"), F.sum),
        "min_temp": (F.col("temp_min"), F.min),
        "max_temp": (F.col("temp_max"), F.max),
        "max_wind_speed": (F.col("wind_speed"), F.max),
        "last_ingested_at": (F.col("ingested_at"), F.max),
    }
    row_exprs = [expr.alias(name) for name, (expr, _) in metrics.items()]
    agg_exprs = [agg_func(name).alias(name) for name, (_, agg_func) in metrics.items()]

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        combined_df = batch_df.unionByName(
            table.read_partitions(table.partitions_of(batch_df))
        )
        table.replace_partitions(
            combined_df.groupBy(*CITY_DAY).agg(*agg_exprs), load_id
        )

    process_available_batches(
        with_weather_date(observations).select(*CITY_DAY, *row_exprs),
        warehouse,
        table.name,
        write_batch,
    )


def read_daily_city_summary(warehouse: Warehouse) -> DataFrame:
    """Compute the unrounded summary per city and date from `daily_totals_table`."""
    totals_df = daily_totals_table(warehouse).read()
    return totals_df.select(
        *CITY_DAY,
        "snapshot_count",
        F.try_divide("temp_sum", "temp_count").alias("avg_temp"),
        F.try_divide("humidity_sum", "humidity_count").alias("avg_humidity"),
        "min_temp",
        "max_temp",
        "max_wind_speed",
        "last_ingested_at",
    )


def forecast_errors_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table matching the latest forecast per city and time to its nearest observation."""
    return warehouse.mart_table(
        "forecast_errors", _FORECAST_ERRORS_SCHEMA, "forecast_date"
    )


def score_forecasts(
    forecasts: DataFrame, observations: DataFrame, warehouse: Warehouse
) -> None:
    """Update `forecast_errors_table` from two streams, either of which may lag the other.

    A match must be revised when a newer forecast or a closer observation arrives, which a
    stream-stream join cannot do. Instead, store both streams' temperatures and rejoin affected dates.
    """
    table = forecast_errors_table(warehouse)
    state_table = AppendOnlyTable(
        warehouse.raw_location("streamed_temperatures"),
        parse_columns(_TEMPERATURES_SCHEMA),
        table.partition_by,
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        state_table.append(_get_latest_readings(batch_df), load_id)
        affected_df = state_table.read().filter(
            F.col("forecast_date").isin(state_table.dates_of_load(load_id))
        )
        table.replace_partitions(_match_forecasts_to_observations(affected_df), load_id)

    streams_by_side = {
        FORECAST: _explode_candidate_dates(
            forecasts.filter(lead_seconds() > 0), reach=0
        ),
        CURRENT: _explode_candidate_dates(observations, reach=MATCH_TOLERANCE_SECONDS),
    }
    process_available_batches(
        union_with_label("side", streams_by_side), warehouse, table.name, write_batch
    )


def _explode_candidate_dates(df: DataFrame, reach: int) -> DataFrame:
    """Emit each non-null temperature once per date within `reach` seconds (twice near midnight)."""
    dates = F.sequence(
        epoch_to_date(F.col("dt") - reach), epoch_to_date(F.col("dt") + reach)
    )
    non_null_df = df.dropna(subset="temp")
    return non_null_df.select(
        *FETCH_KEY, "temp", F.explode(dates).alias("forecast_date")
    )


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    return readings.groupBy("side", "forecast_date", *READING_KEY).agg(
        F.max("ingested_at").alias("ingested_at"),
        F.max_by("temp", "ingested_at").alias("temp"),
    )


def _match_forecasts_to_observations(readings: DataFrame) -> DataFrame:
    forecasts = readings.filter(F.col("side") == FORECAST).withColumn(
        "issued_at", F.col("ingested_at")
    )
    latest_forecasts = latest_readings(forecasts, "issued_at", "temp", "forecast_date")
    observations = latest_readings(readings.filter(F.col("side") == CURRENT), "temp")
    return join_nearest_in_time(
        latest_forecasts, observations, *READING_KEY, MATCH_TOLERANCE_SECONDS
    ).select(
        "city_name",
        F.timestamp_seconds("dt").alias("forecast_at_utc"),
        "issued_at",
        F.timestamp_seconds("nearest.dt").alias("observed_at_utc"),
        F.col("temp").alias("forecast_temp"),
        F.col("nearest.temp").alias("observed_temp"),
        (F.col("temp") - F.col("nearest.temp")).alias("temp_error"),
        "forecast_date",
    )

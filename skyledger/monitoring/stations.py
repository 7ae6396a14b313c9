"""Per-city data quality checks: gaps, stuck and revised values, name variants, location changes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.defaults import MAX_GAP_SECONDS
from skyledger.functions.numbers import rounded_sql
from skyledger.functions.times import (
    DAY,
    WEEK,
    epoch_to_date,
    epoch_seconds,
    time_bucket,
)
from skyledger.operators.latest import deduplicate_fetches, latest_readings
from skyledger.operators.sequences import runs, with_preceding_sum, with_next
from skyledger.operators.skew import balanced_fetch_blocks, skew_join
from skyledger.schemas import READING_KEY
from skyledger.session import materialize


def find_observation_gaps(
    observations: DataFrame, as_of: datetime, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return the gaps longer than `max_gap_seconds` in each city's observations.

    A gap that extends from the last observation to `as_of` is flagged as open.
    """
    reading_keys = observations.select(*READING_KEY).distinct()
    start = F.col("dt")
    end = F.coalesce("next.dt", F.lit(epoch_seconds(as_of)))
    dates_between = F.date_diff(epoch_to_date(end), epoch_to_date(start)) - 1
    return (
        with_next(reading_keys, ["city_name"], ["dt"], time_bucket("dt", WEEK), ["dt"])
        .filter(end - start > max_gap_seconds)
        .select(
            "city_name",
            F.timestamp_seconds(start).alias("gap_start"),
            F.timestamp_seconds(end).alias("gap_end"),
            (end - start).alias("gap_seconds"),
            F.greatest(dates_between, F.lit(0)).cast("bigint").alias("empty_dates"),
            F.col("next").isNull().alias("is_open"),
        )
    )


def find_stuck_temperatures(
    observations: DataFrame, min_observations: int = 4, min_seconds: int = DAY
) -> DataFrame:
    """Return long runs of identical temperatures for each city. Nulls do not break a run."""
    readings = latest_readings(observations, "temp").dropna(subset="temp")
    week_bucket = time_bucket("dt", WEEK)
    return (
        runs(
            readings,
            ["city_name"],
            F.col("dt"),
            week_bucket,
            ["temp"],
            min_observations,
        )
        .filter(F.col("last") - F.col("first") >= min_seconds)
        .select(
            "city_name",
            F.timestamp_seconds("first").alias("stuck_from"),
            F.timestamp_seconds("last").alias("stuck_to"),
            "temp",
            F.col("length").alias("observations"),
        )
    )


def find_name_variants(observations: DataFrame) -> DataFrame:
    """Return the names that share a city id, which the models treat as different cities."""
    name_counts = materialize(
        observations.dropna(subset="city_id")
        .groupBy("city_id", "city_name")
        .agg(
            F.count("*").alias("row_count"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
    most_common_name = F.min(F.struct(-F.col("row_count"), "city_name"))["city_name"]
    cities = name_counts.groupBy("city_id").agg(
        most_common_name.alias("usual_name"), F.count("*").alias("names")
    )
    return skew_join(
        name_counts,
        cities.filter("names > 1").drop("names"),
        ["city_id"],
        ["city_name"],
    )


def find_revised_temperatures(observations: DataFrame) -> DataFrame:
    """Return the observations whose temperature changed between fetches."""
    return (
        observations.dropna(subset="temp")
        .groupBy("city_name", F.timestamp_seconds("dt").alias("observed_at_utc"))
        .agg(
            F.min_by("temp", "ingested_at").alias("first_temp"),
            F.max_by("temp", "ingested_at").alias("last_temp"),
            (F.max("temp") - F.min("temp")).alias("temp_spread"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .filter(F.col("temp_spread") > 0)
    )


def build_location_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each city id's name, country and coordinates."""
    tracked_columns = ("city_name", "country", "latitude", "longitude")
    complete_fetches = deduplicate_fetches(
        observations, "city_id", "country", "lat", "lon"
    ).dropna()
    fetches = complete_fetches.withColumns(
        {
            "latitude": F.expr(rounded_sql("lat", 4)),
            "longitude": F.expr(rounded_sql("lon", 4)),
        }
    )
    order_by = F.struct("dt", "ingested_at", "city_name")
    block = balanced_fetch_blocks(observations, ["city_id"])
    versions = materialize(runs(fetches, ["city_id"], order_by, block, tracked_columns))
    versions = versions.select("*", "first.dt", "first.ingested_at")
    numbered = with_preceding_sum(
        versions, ["city_id"], ["first"], block, F.lit(1), "earlier"
    )
    return with_next(numbered, ["city_id"], ["first"], block, ["first"]).select(
        "city_id",
        (F.col("earlier") + 1).alias("version_number"),
        *tracked_columns,
        F.timestamp_seconds("first.dt").alias("valid_from"),
        F.timestamp_seconds("next.first.dt").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
        F.col("length").alias("fetch_count"),
    )

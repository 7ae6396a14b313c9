"""Forecast analytics: latest outlook, revision history and verification against observations."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import (
    DAY,
    HOUR,
    epoch_to_date,
    epoch_seconds,
    time_bucket,
)
from skyledger.functions.weather import WET_CATEGORIES, is_plausible
from skyledger.operators.joins import join_nearest_in_time
from skyledger.operators.latest import deduplicate_fetches, latest_readings
from skyledger.operators.skew import KEY_ROWS, skew_join, split_hot_keys
from skyledger.schemas import FETCH_KEY, READING_KEY
from skyledger.session import materialize

# Maximum gap between a forecast's valid time and the observation used to verify it.
MATCH_TOLERANCE_SECONDS = 1800

PROBABILITY_BINS = 10


def lead_seconds() -> Column:
    """Return a raw forecast's lead time: the seconds from ingestion to its valid time."""
    return (F.col("dt") * 1_000_000 - F.unix_micros("ingested_at")) / 1_000_000


def verified_temperatures(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Match each fetch's forecast `temp` to the `observed` one, excluding implausible values."""
    plausible = is_plausible("temp")
    issued = forecasts.filter(plausible).select(*FETCH_KEY, "country", "temp")
    return _join_nearest_observation(issued, observations.filter(plausible), "temp")


def verified_rain(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Match each fetch's forecast `pop` to its `was_wet` outcome, which is null if unobserved."""
    issued = forecasts.filter(F.col("pop").between(0, 1)).select(*FETCH_KEY, "pop")
    verified = _join_nearest_observation(
        issued, observations.dropna(subset="weather_main"), "weather_main"
    )
    return verified.withColumn("was_wet", F.col("observed").isin(*WET_CATEGORIES)).drop(
        "observed"
    )


def _join_nearest_observation(
    forecasts: DataFrame, observations: DataFrame, value_col: str
) -> DataFrame:
    """Left join forecasts with a positive lead time to the `observed` value nearest in time.

    Each valid time is matched once, regardless of how many fetches cover it. The forecasts are
    shuffled only once, for both deduplication and the join.
    """
    future = forecasts.filter(lead_seconds() > 0)
    counts = materialize(future.groupBy(*READING_KEY).agg(F.count("*").alias(KEY_ROWS)))
    times = counts.select(*READING_KEY)
    readings = latest_readings(observations, value_col)
    observed = join_nearest_in_time(
        times, readings, *READING_KEY, MATCH_TOLERANCE_SECONDS
    ).select(
        *READING_KEY,
        F.col("nearest.dt").alias("observed_dt"),
        F.col("nearest")[value_col].alias("observed"),
    )
    return skew_join(
        future, observed, READING_KEY, ["ingested_at"], "left", counts, distinct=True
    )


def compute_accuracy_by_lead(verified: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE of `verified_temperatures` by country and lead day."""
    error = F.col("temp") - F.col("observed")
    return (
        verified.filter(F.col("observed").isNotNull())
        .groupBy("country", time_bucket(lead_seconds(), DAY).alias("lead_day"))
        .agg(
            F.count("*").alias("pairs"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def compute_rain_reliability(verified: DataFrame) -> DataFrame:
    """Compare forecast probability with observed frequency in `verified_rain`, in 10% bins."""
    pop = F.col("pop")
    outcome = F.col("was_wet").cast("double")
    # Comparing against each bin edge is exact, whereas 10 * pop can round up into the next bin.
    bin_edges = [index / PROBABILITY_BINS for index in range(1, PROBABILITY_BINS)]
    return (
        verified.filter(F.col("observed_dt").isNotNull())
        .groupBy(
            sum((pop >= edge).cast("bigint") for edge in bin_edges).alias("pop_bin")
        )
        .agg(
            F.count("*").alias("pairs"),
            F.count_if("was_wet").alias("wet_pairs"),
            F.avg(pop).alias("mean_pop"),
            F.avg(outcome).alias("wet_share"),
            F.avg((pop - outcome) ** 2).alias("brier_score"),
        )
    )


def build_daily_outlook(forecasts: DataFrame, as_of: datetime) -> DataFrame:
    """Summarise each city's latest fetch by date, starting from the hour of `as_of`."""
    latest = forecasts.groupBy("city_name").agg(
        F.max("ingested_at").alias("ingested_at")
    )
    future = forecasts.filter(F.col("dt") >= epoch_seconds(as_of) // HOUR * HOUR)
    value_cols = (
        "temp_min",
        "temp_max",
        "wind_speed",
        "pop",
        "rain_3h",
        "snow_3h",
        "weather_main",
    )
    return (
        deduplicate_fetches(
            skew_join(future, latest, latest.columns, ["dt"]), *value_cols
        )
        .groupBy("city_name", epoch_to_date("dt").alias("forecast_date"), "ingested_at")
        .agg(
            F.count("*").alias("interval_count"),
            F.min("temp_min").alias("min_temp"),
            F.max("temp_max").alias("max_temp"),
            F.max("wind_speed").alias("max_wind_speed"),
            F.max("pop").alias("max_pop"),
            F.sum(F.zeroifnull("rain_3h")).alias("rain_mm"),
            F.sum(F.zeroifnull("snow_3h")).alias("snow_mm"),
            F.mode("weather_main", deterministic=True).alias("dominant_weather"),
        )
    )


def compute_revisions(forecasts: DataFrame) -> DataFrame:
    """Summarise the revisions for each city and valid time that was forecast more than once.

    A single shuffle deduplicates and sorts the fetches. Hot keys are aggregated in two stages,
    within each day and then across days, so that no task receives all of a key's rows.
    """
    # Adding zero normalizes -0.0 to 0.0, so both deduplication paths give the same result.
    normalized = forecasts.dropna(subset="temp").withColumn("temp", F.col("temp") + 0.0)
    unskewed, skewed = split_hot_keys(normalized, READING_KEY)
    per_fetch = _init_revision_segments(
        deduplicate_fetches(unskewed, "temp", "weather_main", in_order=True)
    )
    per_day = _merge_revision_segments(
        _init_revision_segments(deduplicate_fetches(skewed, "temp", "weather_main")),
        *READING_KEY,
        "day",
    )
    revisions = _merge_revision_segments(per_fetch, *READING_KEY).unionByName(
        _merge_revision_segments(per_day, *READING_KEY)
    )
    return revisions.filter(F.col("fetch_count") > 1).select(
        "city_name",
        F.timestamp_seconds("dt").alias("forecast_at_utc"),
        "fetch_count",
        "first_temp",
        "last_temp",
        "largest_step",
        "category_changes",
    )


def _init_revision_segments(fetches: DataFrame) -> DataFrame:
    """Create one revision segment per fetch, tagged with its ingestion `day`."""
    return fetches.withColumns(
        {
            "day": F.to_date("ingested_at"),
            "fetch_count": F.lit(1),
            "first_temp": F.col("temp"),
            "last_temp": F.col("temp"),
            "first_category": F.col("weather_main"),
            "last_category": F.col("weather_main"),
            "largest_step": F.lit(0.0),
            "category_changes": F.lit(0),
        }
    )


def _merge_revision_segments(segments: DataFrame, *keys: str) -> DataFrame:
    """Merge each key's revision segments, including the changes between adjacent segments.

    Totals come from running aggregates on each key's last row, which avoids a per-task hash table.
    Fetches with a null `ingested_at` are counted, but are never compared with timestamped fetches
    or used as their first or last value.
    """
    window = Window.partitionBy(*keys).orderBy("ingested_at")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_comparable = (
        F.isnull("ingested_at") == F.lag("ingested_at").over(window).isNull()
    )
    temp_change = F.abs(F.col("first_temp") - F.lag("last_temp").over(window))
    category_changed = F.col("first_category") != F.lag("last_category").over(window)
    transition_cols = {
        "step": F.when(is_comparable, temp_change),
        "changed": F.when(is_comparable & category_changed, 1).otherwise(0),
        "is_last": F.lead("fetch_count").over(window).isNull(),
    }
    aggregates = {
        "ingested_at": F.min("ingested_at"),
        "fetch_count": F.sum("fetch_count"),
        **{
            name: F.min_by(name, "ingested_at")
            for name in ("first_temp", "first_category")
        },
        **{
            name: F.max_by(name, "ingested_at")
            for name in ("last_temp", "last_category")
        },
        "largest_step": F.max(F.greatest("largest_step", "step")),
        "category_changes": F.sum(F.col("category_changes") + F.col("changed")),
    }
    running_cols = [
        agg.over(running_window).alias(name) for name, agg in aggregates.items()
    ]
    merged = segments.withColumns(transition_cols).select(
        *keys, *running_cols, "is_last"
    )
    return merged.filter("is_last").drop("is_last")

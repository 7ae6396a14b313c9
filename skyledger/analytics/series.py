"""Weather time series per city. Windows partitioned by city run on daily rows, never raw rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.defaults import MAX_GAP_SECONDS
from skyledger.functions.numbers import mean_hundredths, whole
from skyledger.functions.times import HOUR, WEEK, epoch_to_date, time_bucket
from skyledger.functions.weather import MAX_PLAUSIBLE_TEMP
from skyledger.operators.latest import latest_readings
from skyledger.operators.sequences import with_next

HOT_DAY_TEMP = 35.0

CITY_DAY = ("city_name", "weather_date")


def with_weather_date(observations: DataFrame) -> DataFrame:
    """Add the UTC date on which each raw row was observed."""
    return observations.withColumn("weather_date", epoch_to_date("dt"))


def compute_daily_mean_hundredths(observations: DataFrame) -> DataFrame:
    """Compute the exact `mean` temperature per city and date, in integer hundredths of a degree."""
    measured = with_weather_date(observations.dropna(subset="temp"))
    return measured.groupBy(*CITY_DAY).agg(mean_hundredths("temp").alias("mean"))


def find_hot_days(
    observations: DataFrame, threshold: float = HOT_DAY_TEMP
) -> DataFrame:
    """Find each city's days whose `peak_temp` reaches `threshold`, ignoring implausible spikes."""
    hot = observations.filter(F.col("temp").between(threshold, MAX_PLAUSIBLE_TEMP))
    return (
        with_weather_date(hot).groupBy(*CITY_DAY).agg(F.max("temp").alias("peak_temp"))
    )


def summarise_solar_days(observations: DataFrame) -> DataFrame:
    """Summarise deduplicated observations by city and solar day.

    The UTC offset is derived from longitude in whole hours, so each day contains one sunrise.
    """
    readings = latest_readings(
        observations,
        "lon",
        "temp",
        "temp_min",
        "temp_max",
        "humidity",
        "sunrise",
        "sunset",
    )
    offset = F.coalesce(F.floor(F.col("lon") / 15 + 0.5), F.lit(0)) * HOUR
    daylight = F.try_subtract("sunset", "sunrise")
    return readings.groupBy(
        "city_name", epoch_to_date(F.col("dt") + offset).alias("local_date")
    ).agg(
        F.count("*").alias("observations"),
        F.avg("temp").alias("avg_temp"),
        F.min("temp_min").alias("min_temp"),
        F.max("temp_max").alias("max_temp"),
        F.avg("humidity").alias("avg_humidity"),
        (F.max_by(daylight, F.when(daylight > 0, F.col("dt"))) / HOUR).alias(
            "daylight_hours"
        ),
    )


def compute_daily_trends(observations: DataFrame) -> DataFrame:
    """Compute each city's daily mean, daily change, seven-calendar-day mean and record highs."""
    mean = F.col("mean")
    city_window = Window.partitionBy("city_name").orderBy("day")
    week_window = city_window.rangeBetween(-6, 0)
    history_window = city_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        compute_daily_mean_hundredths(observations)
        .withColumn("day", F.unix_date("weather_date"))
        .select(
            *CITY_DAY,
            (mean / 100).alias("avg_temp_c"),
            ((mean - F.max(mean).over(city_window.rangeBetween(-1, -1))) / 100).alias(
                "change_c"
            ),
            F.count("*").over(week_window).alias("week_days"),
            (whole(F.avg(mean).over(week_window)) / 100).alias("week_avg_c"),
            (mean > F.max(mean).over(history_window))
            .eqNullSafe(True)
            .alias("is_record_high"),
        )
    )


def interpolate_hourly(
    observations: DataFrame, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Linearly interpolate hourly temperatures, skipping gaps longer than `max_gap` seconds."""
    readings = latest_readings(observations, "temp").dropna(subset="temp")
    intervals = with_next(
        readings, ["city_name"], ["dt"], time_bucket("dt", WEEK), ["dt", "temp"]
    )

    # Each observation covers [dt, next.dt), or only its own timestamp if an outage follows.
    start = F.col("dt")
    gap = F.col("next.dt") - F.col("dt")
    first_hour = F.ceil(start / HOUR)
    last_hour = F.floor(F.when(gap <= max_gap, start + gap - 1).otherwise(start) / HOUR)

    elapsed = F.col("hour") * HOUR - start
    interpolated = F.col("temp") + (F.col("next.temp") - F.col("temp")) * elapsed / gap
    return (
        intervals.filter(first_hour <= last_hour)
        .withColumn("hour", F.explode(F.sequence(first_hour, last_hour)))
        .select(
            "city_name",
            F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_utc"),
            F.when(elapsed == 0, F.col("temp")).otherwise(interpolated).alias("temp"),
            (elapsed == 0).alias("is_observed"),
        )
    )


def find_hot_spells(hot_days: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of at least `min_days` consecutive dates in the output of `find_hot_days`."""
    # Gaps and islands: date minus row number is constant within a run of consecutive dates.
    row_number = F.row_number().over(
        Window.partitionBy("city_name").orderBy("weather_date")
    )
    peak_sort_key = F.struct(-F.col("peak_temp"), "weather_date")
    return (
        hot_days.withColumn("spell", F.unix_date("weather_date") - row_number)
        .groupBy("city_name", "spell")
        .agg(
            F.min("weather_date").alias("start_date"),
            F.max("weather_date").alias("end_date"),
            F.count("*").alias("spell_days"),
            F.max("peak_temp").alias("peak_temp"),
            F.min_by("weather_date", peak_sort_key).alias("peak_date"),
        )
        .filter(F.col("spell_days") >= min_days)
        .drop("spell")
    )

"""Weather aggregates by country. Rows with a null country form their own group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.series import with_weather_date
from skyledger.operators.latest import latest_readings

COUNTRY_DAY = ("country", "weather_date")

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# This sketch size keeps the count error below 0.4% of the group's row count.
MAX_TRACKED_CATEGORIES = 750


def rollup(observations: DataFrame) -> DataFrame:
    """Compute totals and the hottest city by country and day, by country, and overall.

    Observations are pre-aggregated by city and day, so the rollup expands fewer rows per level.
    """
    city_daily = (
        with_weather_date(latest_readings(observations, "country", "temp"))
        .groupBy(*COUNTRY_DAY, "city_name")
        .agg(
            F.count("*").alias("rows"),
            F.count("temp").alias("temps"),
            F.sum("temp").alias("total"),
            F.max("temp").alias("peak"),
        )
    )
    level = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("weather_date") == 1, "country")
        .otherwise("country_day")
    )
    peak_sort_key = F.when(
        F.col("peak").isNotNull(), F.struct(-F.col("peak"), "city_name")
    )
    totals = city_daily.rollup(*COUNTRY_DAY).agg(
        level.alias("rollup_level"),
        F.sum("rows").alias("observations"),
        F.count_distinct("city_name").alias("city_count"),
        F.try_divide(F.sum("total"), F.sum("temps")).alias("avg_temp"),
        F.max("peak").alias("max_temp"),
        F.min(peak_sort_key)["city_name"].alias("hottest_city"),
    )
    return totals.select("rollup_level", *totals.drop("rollup_level").columns)


def estimate_dominant_weather(observations: DataFrame) -> DataFrame:
    """Estimate the top category per country and date with a fixed-size frequent-items sketch."""
    top_item = F.get(
        F.expr(f"approx_top_k(weather_main, 1, {MAX_TRACKED_CATEGORIES})"), 0
    )
    # The sketch is empty only if all counts are below its error bound; any category is then valid.
    return (
        with_weather_date(observations.dropna(subset="weather_main"))
        .groupBy(*COUNTRY_DAY)
        .agg(
            F.count("*").alias("row_count"),
            F.coalesce(top_item["item"], F.min("weather_main")).alias(
                "dominant_weather"
            ),
            F.coalesce(top_item["count"], F.lit(1)).alias("approx_count"),
        )
    )


def estimate_temperature_percentiles(observations: DataFrame) -> DataFrame:
    """Estimate the temperature `PERCENTILES` per country and date from one quantile sketch."""
    quantiles = F.percentile_approx(
        "temp", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    estimates = [quantiles[index].alias(name) for index, name in enumerate(PERCENTILES)]
    return (
        with_weather_date(observations.dropna(subset="temp"))
        .groupBy(*COUNTRY_DAY)
        .agg(F.count("*").alias("row_count"), *estimates)
    )

"""Dashboard sort order for the marts, exposed as a column because stored tables are unordered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ranking import rank_distinct_values
from skyledger.operators.skew import skew_join

_SORT_KEY = ["city_name", "row_time"]


def daily_order(daily_df: DataFrame) -> DataFrame:
    """Assign sort positions by date descending, then by city."""
    keys_df = daily_df.select(
        "city_name", F.col("weather_date").cast("timestamp").alias("row_time")
    )
    return keys_df.join(
        rank_distinct_values(
            keys_df, _SORT_KEY, [F.desc("row_time"), F.asc("city_name")]
        ),
        _SORT_KEY,
    )


def comparison_order(comparison_df: DataFrame) -> DataFrame:
    """Use the existing temperature rank (hottest first) as the sort position."""
    return comparison_df.select(
        "city_name",
        F.col("observed_at_utc").alias("row_time"),
        F.col("temp_rank_hottest").alias("position"),
    )


def outlook_order(outlook_df: DataFrame) -> DataFrame:
    """Assign sort positions by city, then by forecast time ascending."""
    keys_df = outlook_df.select(
        "city_name", F.col("forecast_at_utc").alias("row_time"), "ingested_at"
    )
    ranks_df = rank_distinct_values(
        keys_df, _SORT_KEY, [F.asc("city_name"), F.asc("row_time")]
    )
    return skew_join(keys_df, ranks_df, _SORT_KEY, ["ingested_at"]).drop("ingested_at")

"""Check whether the stored marts lag behind the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.models.published import COMPARISON, DAILY, OUTLOOK
from skyledger.monitoring.health import DATE_COLUMN, REPAIR_ACTIONS, status_column
from skyledger.operators.calendar import DateRange
from skyledger.operators.frames import row_count
from skyledger.schemas import CURRENT
from skyledger.sources.warehouse import RAW_DATE, Warehouse


def check_lag(
    warehouse: Warehouse, registry: DataFrame, recent_dates: DateRange
) -> DataFrame:
    """Report stored mart counts and `rows_behind` for each date with data or in `recent_dates`.

    A mart that covers every city looks healthy even if it is missing later observations. To detect
    this, its snapshot counts are reconciled with the raw row count. A missing mart is treated as
    empty.
    """
    raw_counts = (
        warehouse.raw(CURRENT)
        .read()
        .groupBy(RAW_DATE)
        .count()
        .toDF(DATE_COLUMN, "raw_rows")
    )
    daily_grouped = (
        DAILY.table(warehouse).read().groupBy(F.col("weather_date").alias(DATE_COLUMN))
    )
    daily_counts = daily_grouped.agg(
        F.count("*").alias("daily_rows"),
        F.count_distinct("city_name").alias("daily_cities"),
        F.sum("snapshot_count").alias("snapshots"),
    )
    outlook_counts = OUTLOOK.table(warehouse).read().groupBy("forecast_date").count()
    rows_behind = F.col("raw_rows") - F.col("snapshots")
    has_missing_cities = F.col("daily_cities") < row_count(registry)
    return (
        recent_dates.spine(warehouse.spark, DATE_COLUMN)
        .join(raw_counts, DATE_COLUMN, "full")
        .join(daily_counts, DATE_COLUMN, "full")
        .join(outlook_counts.toDF(DATE_COLUMN, "forecast_rows"), DATE_COLUMN, "left")
        .fillna(0)
        .withColumns(
            {
                "comparison_rows": row_count(COMPARISON.table(warehouse).read()),
                "rows_behind": rows_behind,
                "status": status_column(F.col("daily_rows") == 0, has_missing_cities),
                "repair": F.when(rows_behind != 0, REPAIR_ACTIONS["mart"]),
            }
        )
        .drop("snapshots")
    )

"""Deduplication by key. By default, all variants reduce each input partition before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schemas import FETCH_KEY, READING_KEY


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order, keeping all columns."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def get_latest_fetches(raw: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the most recently fetched raw row for each city and `dt`, keeping all columns."""
    return first_per_key(raw, READING_KEY, [F.desc("ingested_at"), *tie_breakers])


def latest_readings(raw: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the most recently fetched raw row for each city and `dt`."""
    latest_values = [
        F.max_by(column, "ingested_at").alias(column) for column in columns
    ]
    return raw.groupBy(*READING_KEY).agg(*latest_values)


def deduplicate_fetches(
    raw: DataFrame, *columns: str, in_order: bool = False
) -> DataFrame:
    """Select the fetch key and the given columns, dropping duplicates from repeated loads.

    With `in_order`, a single task sorts all rows of a city and `dt`, so these keys must not be
    skewed. A later window over their fetches then needs no additional shuffle or sort.
    """
    fetches = raw.select(*FETCH_KEY, *columns)
    if not in_order:
        return fetches.distinct()
    window = Window.partitionBy(*READING_KEY).orderBy("ingested_at", *columns)
    is_duplicate = F.row_number().over(window) > 1
    for column in ("ingested_at", *columns):
        is_duplicate &= F.col(column).eqNullSafe(F.lag(column).over(window))
    return (
        fetches.withColumn("_is_copy", is_duplicate)
        .filter("NOT _is_copy")
        .drop("_is_copy")
    )

"""Pagination for reports that nest a list of cities in each record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.sequences import with_preceding_sum
from skyledger.operators.skew import skew_join
from skyledger.session import materialize

PAGE_SIZE = 10_000


def with_pages(
    df: DataFrame, keys: Sequence[str], item_column: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Add `page` and `pages`, splitting each key's sorted distinct items into pages of `page_size`.

    Grouping by key and page then yields bounded lists that concatenate into one sorted list.
    Items are numbered per range partition, so no single task has to process all of a key's items.
    """
    partitioned = df.repartitionByRange(*keys, item_column).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    numbered = with_preceding_sum(
        partitioned, keys, [item_column], F.col("_range"), F.lit(1), "_before"
    )
    page_counts = partitioned.groupBy(*keys).agg(
        F.ceil(F.count("*") / page_size).alias("pages")
    )
    page_number = (F.floor(F.col("_before") / page_size) + 1).alias("page")
    paginated = skew_join(
        numbered, page_counts, keys, [item_column], counted=partitioned
    )
    return paginated.select(*df.columns, "pages", page_number)

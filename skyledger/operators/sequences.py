"""Window operations over sequences too large for a single task.

A window partitioned by city would send the largest city's entire history to one executor. Each
operator here takes a `block`: an expression that is non-decreasing in the sort order, such as the
week of a timestamp. Blocks are processed independently, and only one or two rows per block are
combined to handle block boundaries. Keys and blocks must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add a `next` struct with `columns` from the key's next row, or null for its last row."""
    next_row = F.lead(F.struct(*columns))
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    flagged = df.withColumn("_block", block).withColumns(
        {
            "next": next_row.over(block_window),
            "_opens": F.row_number().over(block_window) == 1,
        }
    )
    is_block_end = F.col("next").isNull()
    boundary_rows = (
        flagged.filter(F.col("_opens") | is_block_end)
        .withColumn(
            "_across", next_row.over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter(is_block_end)
        .select(*df.columns, F.col("_across").alias("next"))
    )
    return (
        flagged.filter(~is_block_end)
        .select(*df.columns, "next")
        .unionByName(boundary_rows)
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the running sum of `value` over the key's earlier rows. `order_by` must have no ties."""
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    sum_in_block = F.sum(value).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_sum = F.zeroifnull("_carried") + F.zeroifnull(sum_in_block)
    return _with_preceding_block_aggregate(df, keys, block, value, F.sum).select(
        *df.columns, running_sum.alias(output_column)
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    block: Column,
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the maximum `value` over the key's rows with a strictly smaller integer `order_by`."""
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_by)
    max_in_block = F.max(value).over(
        block_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    running_max = F.greatest("_carried", max_in_block).alias(output_column)
    return _with_preceding_block_aggregate(df, keys, block, value, F.max).select(
        *df.columns, running_max
    )


def _with_preceding_block_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    value: Column,
    aggregate: Callable[[Column], Column],
) -> DataFrame:
    """Add `_block` and `_carried`, the aggregate of `value` over the key's preceding blocks."""
    with_block = df.withColumn("_block", block)
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_aggregates = (
        with_block.groupBy(*keys, "_block")
        .agg(aggregate(value).alias("_total"))
        .select(
            *keys,
            "_block",
            aggregate(F.col("_total")).over(preceding_blocks).alias("_carried"),
        )
    )
    return with_block.join(preceding_aggregates, [*keys, "_block"])


def runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    block: Column,
    value_columns: Sequence[str],
    min_length: int = 1,
) -> DataFrame:
    """Find maximal runs of consecutive rows with equal `value_columns` (gaps and islands).

    Returns one row per run of at least `min_length` rows, with its keys, values and `length`, and
    the `order_by` values of its `first` and `last` rows.
    """
    value = F.struct(*value_columns)
    meets_min_length = F.col("length") >= min_length
    single_row_segments = df.select(
        *keys,
        *value_columns,
        block.alias("_block"),
        order_by.alias("first"),
        order_by.alias("last"),
        F.lit(1).alias("length"),
    )

    block_window = Window.partitionBy(*keys, "_block").orderBy("first")
    at_boundary = (
        F.lag("length").over(block_window).isNull()
        | F.lead("length").over(block_window).isNull()
    )
    flagged = single_row_segments.withColumns(
        {
            "_continues": F.lag(value).over(block_window).eqNullSafe(value),
            "_at_seam": at_boundary,
        }
    )
    segments = _merge_contiguous_segments(
        flagged, [*keys, "_block"], value_columns
    ).filter(F.col("_at_seam") | meets_min_length)

    # Group a key's boundary segments together. Interior ones are complete and stay in their block.
    grouped = segments.withColumn("_group", F.when(~F.col("_at_seam"), F.col("_block")))
    group_window = Window.partitionBy(*keys, "_group").orderBy("first")
    crosses_boundary = F.lag("_block").over(group_window) != F.col("_block")
    continues_run = F.lag(value).over(group_window).eqNullSafe(value) & crosses_boundary
    merged_runs = _merge_contiguous_segments(
        grouped.withColumn("_continues", continues_run),
        [*keys, "_group"],
        value_columns,
    )
    return merged_runs.filter(meets_min_length).drop("_group", "_at_seam")


def _merge_contiguous_segments(
    segments: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Merge each segment flagged with `_continues` into the preceding segment."""
    window = Window.partitionBy(*keys).orderBy("first")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        segments.withColumn(
            "_run", F.count_if(~F.col("_continues")).over(cumulative_window)
        )
        .groupBy(*keys, "_run", *value_columns)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
            F.bool_or("_at_seam").alias("_at_seam"),
        )
        .drop("_run")
    )

"""Global ranking without shuffling the table into a single partition.

Rows are first counted per distinct value, so any number of ties collapses to a single row. As with
SQL `RANK`, a rank is 1 plus the number of rows that sort strictly earlier: ties share a rank and
leave a gap.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.sequences import with_preceding_sum
from skyledger.operators.skew import KEY_ROWS, skew_join
from skyledger.session import materialize


def with_descending_ranks(
    df: DataFrame, rank_columns: Mapping[str, str], id_column: str
) -> DataFrame:
    """Add ranks over numeric columns, in descending order with nulls last.

    `rank_columns` maps each output column to the column it ranks, and `id_column` uniquely
    identifies a row. Values that round to the same integer are ranked in one task, which suits
    rounded readings. Only the values are ranked, then joined back once. `df` is read more than
    once and should be materialized.
    """
    sort_values = [
        F.coalesce(0.0 - F.col(column), F.lit(float("inf")))
        for column in rank_columns.values()
    ]
    value_keys = ["_measure", "_value"]
    unpivoted = df.select(
        id_column, F.posexplode(F.array(*sort_values)).alias(*value_keys)
    )
    counts = unpivoted.groupBy(*value_keys).agg(F.count("*").alias(KEY_ROWS))
    preceding_counts = materialize(
        with_preceding_sum(
            counts,
            ["_measure"],
            ["_value"],
            F.rint("_value"),
            F.col(KEY_ROWS),
            "_ahead",
        )
    )
    rank_exprs = [
        F.max(F.when(F.col("_measure") == measure_index, F.col("_ahead") + 1)).alias(
            rank_column
        )
        for measure_index, rank_column in enumerate(rank_columns)
    ]
    grouped = skew_join(
        unpivoted, preceding_counts, value_keys, [id_column], counted=preceding_counts
    ).groupBy(id_column)
    return df.join(grouped.agg(*rank_exprs), id_column).selectExpr(
        *df.columns, *rank_columns
    )


def rank_distinct_values(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the distinct values of `columns` with `position`, their rows' rank by `order_by`.

    Spark's range partitioner splits the distinct values into blocks. It chooses its bounds by
    sampling, so the blocks are materialized before they are counted.
    """
    counts = df.groupBy(*columns).count().repartitionByRange(*order_by)
    blocks = materialize(counts.withColumn("_range", F.spark_partition_id()))
    preceding_counts = with_preceding_sum(
        blocks, [], order_by, F.col("_range"), F.col("count"), "_ahead"
    )
    return preceding_counts.select(*columns, (F.col("_ahead") + 1).alias("position"))

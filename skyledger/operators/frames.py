"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.schemas import Columns, to_ddl


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With `fill_missing`, missing columns are set to null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def union_with_label(
    label_column: str, dfs: Mapping[str, DataFrame], fill_missing: bool = False
) -> DataFrame:
    """Union DataFrames by column name, prepending `label_column` with each DataFrame's key."""
    labelled = [
        df.select(F.lit(key).alias(label_column), "*") for key, df in dfs.items()
    ]
    return union_all(labelled, fill_missing)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], columns: Columns
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def labels(spark: SparkSession, label_column: str, keys: Iterable[str]) -> DataFrame:
    """Return one row per key, so that reports can include empty inputs of `union_with_label`."""
    return spark.tvf.explode(F.lit(list(keys))).toDF(label_column)


def empty(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with the given columns."""
    nulls = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {nulls} WHERE false")


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery for use in any other DataFrame."""
    return df.agg(F.count("*")).scalar()


def evaluate_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns that are evaluated once, however often later steps reference them.

    Catalyst inlines a projected expression into every filter it pushes down, which would parse a
    document once per rule. Filters on a generator's output are not pushed down.
    """
    fields = F.struct(*[expr.alias(name) for name, expr in exprs.items()])
    return df.select("*", F.inline(F.array(fields)))

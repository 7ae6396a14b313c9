"""Data dictionary of the published models, for dashboard authors."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.models.published import PUBLISHED_MODELS
from skyledger.operators.frames import create_literal_df, union_with_label
from skyledger.sources.warehouse import Warehouse

_COLUMN_METADATA_FIELDS = dict.fromkeys(("model", "column_name", "data_type"), "string")
_DICTIONARY_SCHEMA = """
    model string, column_name string, data_type string,
    row_count bigint, null_count bigint, distinct_count bigint,
    min_number double, max_number double, min_time timestamp, max_time timestamp
"""

# The type each column type is cast to for lossless comparison. Unlisted types are cast to string.
_STORAGE_TYPES = {
    "bigint": "bigint",
    "double": "double",
    "timestamp": "timestamp",
    "date": "timestamp",
}
_VALUE_TYPES = ("bigint", "double", "timestamp", "string")


def write_data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Profile the columns of all published models and overwrite the data dictionary table."""
    table = warehouse.mart_table("model_catalog", _DICTIONARY_SCHEMA)
    table.replace(
        profile_columns({m.name: m.read(warehouse) for m in PUBLISHED_MODELS.values()})
    )
    return table.read()


def profile_columns(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's data type, null count, exact distinct count and value range.

    Each model is scanned once. Value counts are pre-aggregated before the shuffle, so columns
    dominated by a single value are cheap to profile.
    """
    unpivoted_df = union_with_label(
        "model", {name: _unpivot_columns(df) for name, df in models.items()}
    )
    value_counts = unpivoted_df.groupBy(*_COLUMN_METADATA_FIELDS, *_VALUE_TYPES).count()
    # Add a placeholder row per column so that empty models still appear in the result.
    columns = [(name, *column) for name, df in models.items() for column in df.dtypes]
    placeholder_df = create_literal_df(
        unpivoted_df.sparkSession, columns, _COLUMN_METADATA_FIELDS
    ).withColumn("count", F.lit(0))
    has_value = F.greatest(*map(F.isnotnull, _VALUE_TYPES))
    numeric_value = F.coalesce("double", F.col("bigint").cast("double"))
    return (
        value_counts.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy(*_COLUMN_METADATA_FIELDS)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(~has_value, F.col("count"))).alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.min("timestamp").alias("min_time"),
            F.max("timestamp").alias("max_time"),
        )
    )


def _unpivot_columns(df: DataFrame) -> DataFrame:
    def build_value_struct(name: str, data_type: str) -> Column:
        storage_type = _STORAGE_TYPES.get(data_type, "string")
        casts = [
            f"CAST({f'`{name}`' if value_type == storage_type else 'NULL'} AS {value_type})"
            for value_type in _VALUE_TYPES
        ]
        return F.expr(f"struct('{name}', '{data_type}', {', '.join(casts)})")

    unpivoted_df = df.select(
        F.inline(F.array(*[build_value_struct(*column) for column in df.dtypes]))
    )
    return unpivoted_df.toDF("column_name", "data_type", *_VALUE_TYPES)

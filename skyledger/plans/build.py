"""Build the models from the raw tables and publish them to the catalog."""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.models import marts
from skyledger.models.published import (
    COMBINED,
    COMPARISON,
    DAILY,
    MART,
    OUTLOOK,
    PUBLISHED_MODELS,
    STAGING,
    STAGING_VIEWS,
    StoredModel,
)
from skyledger.models.staging import build_view_sql
from skyledger.operators.calendar import date_predicate
from skyledger.operators.frames import labels, create_literal_df, union_with_label
from skyledger.schemas import CURRENT, ENDPOINTS, FORECAST, parse_columns
from skyledger.session import run_concurrently
from skyledger.sources import catalog
from skyledger.sources.tables import VersionedTable
from skyledger.sources.warehouse import RAW_DATE, Warehouse

LAYERS = (STAGING, MART)

_CATALOG_ENTRY_SCHEMA = (
    "model string, schema_name string, materialized string, column_count bigint"
)


def build_models(
    warehouse: Warehouse, as_of: datetime, layer: str | None = None
) -> None:
    """Publish the staging views, then fully refresh the combined table and the three marts.

    `layer` limits the build to the views or to the marts.
    """
    if layer not in (None, *LAYERS):
        raise ValueError(f"The layer must be one of {LAYERS}, not {layer!r}")
    publish_staging(warehouse)
    if layer != STAGING:
        _build_tables(warehouse, as_of, with_combined=layer is None)


def update_models(warehouse: Warehouse, as_of: datetime) -> None:
    """Update the models incrementally, reading observations only for dates with new rows.

    The result matches `build_models`. Processed loads are tracked in the warehouse, so it doesn't
    matter which job wrote a load or whether an earlier update was interrupted.
    """
    raw_tables = {endpoint: warehouse.raw(endpoint) for endpoint in ENDPOINTS}
    pending_loads = {
        endpoint: table.pending_loads() for endpoint, table in raw_tables.items()
    }
    days = {
        day
        for load_id in pending_loads[CURRENT]
        for day in raw_tables[CURRENT].dates_of_load(load_id)
    }
    publish_staging(warehouse, pending_loads)
    _build_tables(
        warehouse, as_of, days=days if raw_tables[CURRENT].was_modelled() else None
    )
    for endpoint, load_ids in pending_loads.items():
        raw_tables[endpoint].tick_off(load_ids)


def publish_staging(
    warehouse: Warehouse, new_loads: Mapping[str, list[str]] | None = None
) -> None:
    """Create the namespaces, register the raw tables and create the staging views over them.

    If `new_loads` is given, partition discovery on already registered tables covers only those loads.
    """
    for namespace in (warehouse.namespaces.staging, warehouse.namespaces.mart):
        catalog.create_namespace(warehouse.root / namespace)
    for endpoint, view in STAGING_VIEWS.items():
        raw_table = warehouse.raw(endpoint)
        table_name = raw_table.publish(new_loads and new_loads[endpoint])
        query = build_view_sql(endpoint, table_name, RAW_DATE)
        if raw_table.history:
            history_table_name = f"{table_name}_history"
            if not catalog.is_registered(history_table_name, raw_table.history):
                catalog.register_table(
                    history_table_name, raw_table.history, raw_table.raw_columns
                )
            query += f" UNION ALL {build_view_sql(endpoint, history_table_name)}"
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {view.full_name(warehouse)} AS {query}"
        )


def _build_tables(
    warehouse: Warehouse,
    as_of: datetime,
    with_combined: bool = True,
    days: Collection[str] | None = None,
) -> None:
    staged_df = STAGING_VIEWS[CURRENT].read(warehouse)
    forecast_df = marts.filter_forecast_horizon(
        STAGING_VIEWS[FORECAST].read(warehouse), as_of
    )

    def write_model(model: StoredModel, df: DataFrame) -> None:
        model.table(warehouse).replace(df)

    def build_from_latest() -> None:
        latest_df = _write_latest_observations(warehouse, staged_df, days)
        build_tasks = [lambda: write_model(COMPARISON, marts.comparison(latest_df))]
        if with_combined:
            build_tasks.append(
                lambda: write_model(
                    COMBINED, marts.join_latest_with_forecasts(latest_df, forecast_df)
                )
            )
        run_concurrently(warehouse.spark, *build_tasks)

    run_concurrently(
        warehouse.spark,
        build_from_latest,
        lambda: build_daily_mart(warehouse, staged_df, days),
        lambda: write_model(OUTLOOK, marts.outlook(forecast_df)),
    )


def _write_latest_observations(
    warehouse: Warehouse, staged_df: DataFrame, days: Collection[str] | None
) -> DataFrame:
    """Write and return the latest observation per city, reused by two models and the next update."""
    location = warehouse.root / warehouse.namespaces.staging / "latest_observations"
    table = VersionedTable(location, dict(staged_df.dtypes))
    candidates_df = (
        staged_df
        if days is None
        else _filter_by_observed_date(staged_df, days).unionByName(table.read())
    )
    table.replace(marts.get_latest_per_city(candidates_df))
    return table.read()


def build_daily_mart(
    warehouse: Warehouse, staged_df: DataFrame, days: Collection[str] | None = None
) -> None:
    """Overwrite the daily mart, or only its partitions for the given dates.

    No aggregation group spans two dates, so rebuilding the dates with new rows is equivalent to
    a full refresh.
    """
    table = DAILY.table(warehouse)
    if days is None or not table.exists():
        table.replace(marts.build_daily_summary(staged_df))
    elif days:
        table.replace_partitions(
            marts.build_daily_summary(_filter_by_observed_date(staged_df, days))
        )


def _filter_by_observed_date(staged_df: DataFrame, days: Collection[str]) -> DataFrame:
    return staged_df.filter(date_predicate(days, "observed_date", "epoch_ts"))


def restore_catalog(warehouse: Warehouse) -> None:
    """Republish models built by earlier sessions. Only needed for a catalog without a metastore."""
    staging_exists = (warehouse.root / warehouse.namespaces.staging).exists()
    if staging_exists and not STAGING_VIEWS[CURRENT].is_published(warehouse):
        publish_staging(warehouse)
    for model in (COMBINED, DAILY, COMPARISON, OUTLOOK):
        model.table(warehouse).publish()


def describe_models(warehouse: Warehouse) -> DataFrame:
    """Return the materialization type and size of each model as published in the catalog."""
    model_dfs, entries = {}, []
    for model in PUBLISHED_MODELS.values():
        entry = warehouse.spark.catalog.getTable(model.full_name(warehouse))
        df = model_dfs[entry.name] = model.read(warehouse)
        materialization = "view" if entry.tableType == "VIEW" else "table"
        entries.append((entry.name, entry.database, materialization, len(df.columns)))
    return (
        create_literal_df(
            warehouse.spark, entries, parse_columns(_CATALOG_ENTRY_SCHEMA)
        )
        .join(compute_table_stats("model", model_dfs), "model")
        .select(
            "model",
            "schema_name",
            "materialized",
            "row_count",
            "city_count",
            "column_count",
        )
    )


def compute_table_stats(
    label_column: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute each table's `row_count`, `city_count` and `last_ingested_at` in one aggregation."""
    projected_dfs = {
        name: df.withColumnRenamed("last_ingested_at", "ingested_at")[
            "city_name", "ingested_at"
        ]
        for name, df in tables.items()
    }
    union_df = union_with_label(label_column, projected_dfs)
    # Add a placeholder row per table so that empty tables still appear in the result.
    padded_df = union_df.unionByName(
        labels(union_df.sparkSession, label_column, tables), allowMissingColumns=True
    )
    return padded_df.groupBy(label_column).agg(
        (F.count("*") - 1).alias("row_count"),
        F.count_distinct("city_name").alias("city_count"),
        F.max("ingested_at").alias("last_ingested_at"),
    )

"""Date-filtered access to the data layers used by health checks and status reports."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import slug
from skyledger.ingest.discovery import inventory
from skyledger.ingest.registry import query_name
from skyledger.models import marts
from skyledger.models.published import COMPARISON, DAILY, OUTLOOK, STAGING_VIEWS
from skyledger.models.staging import stage_current, stage_forecast
from skyledger.operators.calendar import DateRange
from skyledger.operators.coverage import find_missing_keys
from skyledger.operators.frames import empty
from skyledger.schemas import CURRENT, CURRENT_WEATHER, ENDPOINTS
from skyledger.sources.dataset import TABLES, read_table, table_path
from skyledger.sources.folders import Location
from skyledger.sources.tables import VersionedTable
from skyledger.sources.warehouse import Warehouse


def find_daily_mart(warehouse: Warehouse) -> VersionedTable | None:
    """Return the daily mart if it exists (even if empty), otherwise the legacy mart or `None`."""
    tables = [
        DAILY.table(warehouse),
        DAILY.table(warehouse, warehouse.namespaces.legacy_mart),
    ]
    return next(filter(VersionedTable.exists, tables), None)


class Layers(ABC):
    """Interface for reading each layer's data for `dates`. Missing tables are read as empty."""

    def __init__(self, registry: DataFrame, dates: DateRange) -> None:
        self.spark = registry.sparkSession
        self.registry = registry
        self.dates = dates

    @abstractmethod
    def listing(self) -> DataFrame:
        """List the lake files on all backends. May include files outside the date range."""

    @abstractmethod
    def raw(self, endpoint: str) -> DataFrame:
        """Return an endpoint's raw rows for the date range."""

    @abstractmethod
    def all_observations(self) -> DataFrame:
        """Return the full history of raw observations."""

    @abstractmethod
    def staged(self) -> DataFrame:
        """Return the staged observations for the date range."""

    @abstractmethod
    def daily(self, or_legacy: bool = False) -> DataFrame:
        """Return the daily mart rows for the date range.

        With `or_legacy`, fall back to the legacy mart if the current one doesn't exist.
        """

    @abstractmethod
    def comparison(self) -> DataFrame:
        """Return one row per record in the comparison mart."""

    @abstractmethod
    def outlook(self) -> DataFrame:
        """Return one row per record in the outlook mart, including `forecast_date`."""

    @abstractmethod
    def lacks_tables(self, stage: str) -> bool:
        """Return whether `stage` (`raw`, `staging` or `mart`) is missing a table or view."""

    def inventory(self) -> DataFrame:
        """Return the lake file inventory per backend, endpoint, date and city."""
        return inventory(self.listing()).filter(self.dates.holds_date("write_date"))

    def missing_cities(
        self,
        existing_keys: DataFrame,
        layer_names: Iterable[str],
        date_column: str,
        by_alias: bool,
    ) -> DataFrame:
        """Return the `city` and `city_slug` of each missing registered city per date and `layer`.

        `existing_keys` holds the `layer`, date and `city_slug` of the data that is present. The
        warehouse uses the weather API's city names, so set `by_alias` to match on those as well.
        """
        cities = self.registry.select(
            F.col("name").alias("city"),
            slug("name").alias("city_slug"),
            slug(query_name()).alias("alias_slug"),
        )
        spine = self.slots(layer_names, date_column)
        alias_columns = ["alias_slug"] if by_alias else []
        return find_missing_keys(
            cities, spine, existing_keys, "city_slug", alias_columns
        ).drop("alias_slug")

    def slots(self, layer_names: Iterable[str], date_column: str) -> DataFrame:
        """Build a spine with one row per date and `layer`."""
        date_spine = self.dates.spine(self.spark, date_column)
        return date_spine.withColumn("layer", F.explode(F.lit(list(layer_names))))


class DatasetLayers(Layers):
    """Layers backed by a dataset directory, with the models derived from its raw tables.

    If the directory also contains a stored daily mart, current or legacy, status reports use it.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, as_of: datetime, dates: DateRange
    ) -> None:
        super().__init__(read_table(spark, data_dir, "city_registry"), dates)
        self._data_dir = data_dir
        self._as_of = as_of

    def listing(self) -> DataFrame:
        return self._table("lake_listing")

    def raw(self, endpoint: str) -> DataFrame:
        return self._table(f"{endpoint}_weather").filter(
            self.dates.holds_time("dt_utc")
        )

    def all_observations(self) -> DataFrame:
        return self._table("current_weather")

    def staged(self) -> DataFrame:
        return stage_current(
            self.all_observations().filter(self.dates.holds_epoch("dt"))
        )

    def daily(self, or_legacy: bool = False) -> DataFrame:
        stored_mart = or_legacy and find_daily_mart(
            Warehouse(self.spark, self._data_dir)
        )
        return (
            stored_mart.read_partitions(self.dates)
            if stored_mart
            else marts.build_daily_summary(self.staged())
        )

    def comparison(self) -> DataFrame:
        return stage_current(self.all_observations()).select("city_name").distinct()

    def outlook(self) -> DataFrame:
        return marts.filter_forecast_horizon(
            stage_forecast(self._table("forecast_weather")), self._as_of
        )

    def lacks_tables(self, stage: str) -> bool:
        endpoints = [CURRENT] if stage == "staging" else ENDPOINTS
        return not all(self._exists(f"{endpoint}_weather") for endpoint in endpoints)

    def _exists(self, table_name: str) -> bool:
        return Location(self.spark, table_path(self._data_dir, table_name)).exists()

    def _table(self, table_name: str) -> DataFrame:
        if self._exists(table_name):
            return read_table(self.spark, self._data_dir, table_name)
        return empty(self.spark, TABLES[table_name])


class WarehouseLayers(Layers):
    """Layers backed by a live deployment's lake listing and warehouse tables."""

    def __init__(
        self,
        warehouse: Warehouse,
        listing: DataFrame,
        registry: DataFrame,
        dates: DateRange,
    ) -> None:
        super().__init__(registry, dates)
        self._warehouse = warehouse
        self._listing = listing

    def listing(self) -> DataFrame:
        return self._listing

    def raw(self, endpoint: str) -> DataFrame:
        return self._warehouse.raw(endpoint).read_days(self.dates)

    def all_observations(self) -> DataFrame:
        return self._warehouse.raw(CURRENT).read()

    def staged(self) -> DataFrame:
        if self.lacks_tables("staging"):
            return stage_current(empty(self.spark, CURRENT_WEATHER))
        view = STAGING_VIEWS[CURRENT].read(self._warehouse)
        return view.filter(self.dates.holds_date("observed_date"))

    def daily(self, or_legacy: bool = False) -> DataFrame:
        table = (
            or_legacy
            and find_daily_mart(self._warehouse)
            or DAILY.table(self._warehouse)
        )
        return table.read_partitions(self.dates)

    def comparison(self) -> DataFrame:
        return COMPARISON.table(self._warehouse).read()

    def outlook(self) -> DataFrame:
        return OUTLOOK.table(self._warehouse).read()

    def lacks_tables(self, stage: str) -> bool:
        if stage == "staging":
            return not STAGING_VIEWS[CURRENT].is_published(self._warehouse)
        if stage == "raw":
            return not all(
                self._warehouse.raw(endpoint).exists() for endpoint in ENDPOINTS
            )
        tables = [mart.table(self._warehouse) for mart in (DAILY, COMPARISON, OUTLOOK)]
        return not all(table.exists() for table in tables)

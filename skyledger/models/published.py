"""Published model definitions: catalog names, layers and the schemas that dashboards rely on."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.schemas import CURRENT, FORECAST, parse_columns
from skyledger.sources.tables import VersionedTable
from skyledger.sources.warehouse import Warehouse

STAGING = "staging"
MART = "mart"


@dataclass(frozen=True)
class Model:
    """A model in the catalog, published as a view unless it is a `StoredModel`."""

    name: str
    layer: str = STAGING

    def namespace(self, warehouse: Warehouse) -> str:
        """Return the namespace of the model's layer."""
        return getattr(warehouse.namespaces, self.layer)

    def full_name(self, warehouse: Warehouse) -> str:
        """Return the qualified name for use in SQL."""
        return f"{self.namespace(warehouse)}.{self.name}"

    def is_published(self, warehouse: Warehouse) -> bool:
        """Return whether the model exists in the catalog."""
        return warehouse.spark.catalog.tableExists(self.full_name(warehouse))

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the model from the catalog."""
        return warehouse.spark.table(self.full_name(warehouse))


@dataclass(frozen=True, kw_only=True)
class StoredModel(Model):
    """A model that is published as a table."""

    schema: str
    partition_by: tuple[str, ...] = ()

    def table(
        self, warehouse: Warehouse, namespace: str | None = None
    ) -> VersionedTable:
        """Return the model's backing table in `namespace`, defaulting to its layer's namespace."""
        location = warehouse.root / (namespace or self.namespace(warehouse)) / self.name
        columns = parse_columns(self.schema)
        return VersionedTable(
            location, columns, self.partition_by, sort_by=("city_name",)
        )


STAGING_VIEWS = {
    CURRENT: Model("stg_current_weather"),
    FORECAST: Model("stg_forecast_weather"),
}

COMBINED = StoredModel(
    "int_weather_combined",
    STAGING,
    schema="""
        city_name string, city_id bigint, country string, latitude double, longitude double,
        observed_at_utc timestamp, observed_date date,
        current_temp_c double, current_feels_like_c double,
        current_humidity_pct bigint, current_pressure_hpa bigint,
        current_wind_speed_mps double, current_wind_direction_deg bigint,
        current_weather_category string, current_weather_description string,
        current_visibility_m bigint, current_cloudiness_pct bigint,
        sunrise_utc timestamp, sunset_utc timestamp,
        forecast_at_utc timestamp, forecast_hour bigint,
        forecast_temp_c double, forecast_temp_min_c double, forecast_temp_max_c double,
        forecast_humidity_pct bigint, forecast_wind_speed_mps double,
        forecast_weather_category string, forecast_precip_prob double, forecast_rain_3h_mm double,
        ingested_at timestamp
    """,
)

DAILY = StoredModel(
    "mart_city_weather_daily",
    MART,
    schema="""
        city_name string, country string, latitude double, longitude double, weather_date date,
        avg_temp_c double, min_temp_c double, max_temp_c double, temp_range_c double,
        avg_feels_like_c double, avg_humidity_pct double, avg_pressure_hpa double,
        avg_wind_speed_mps double, max_wind_speed_mps double, avg_wind_gust_mps double,
        avg_visibility_m double, avg_cloudiness_pct double, dominant_weather string,
        sunrise_utc timestamp, sunset_utc timestamp, heat_index_c double, daylight_hours double,
        snapshot_count bigint, last_ingested_at timestamp
    """,
    partition_by=("weather_date",),
)

COMPARISON = StoredModel(
    "mart_city_comparison",
    MART,
    schema="""
        city_name string, country string, latitude double, longitude double,
        observed_at_utc timestamp, temp_c double, feels_like_c double,
        temp_min_c double, temp_max_c double, humidity_pct bigint, pressure_hpa bigint,
        wind_speed_mps double, wind_direction_deg bigint, wind_gust_mps double,
        weather_category string, weather_description string, weather_icon string,
        visibility_m bigint, cloudiness_pct bigint,
        sunrise_utc timestamp, sunset_utc timestamp, ingested_at timestamp,
        temp_rank_hottest bigint, humidity_rank bigint, wind_rank bigint
    """,
)

OUTLOOK = StoredModel(
    "mart_forecast_next24h",
    MART,
    schema="""
        city_name string, country string,
        forecast_at_utc timestamp, forecast_date date, forecast_hour bigint,
        forecast_temp_c double, forecast_temp_min_c double, forecast_temp_max_c double,
        forecast_humidity_pct bigint, forecast_wind_speed_mps double,
        forecast_weather_category string, precip_probability_pct double, forecast_rain_3h_mm double,
        is_peak_temp_hour boolean, ingested_at timestamp
    """,
)

# Keyed by model name, in build order.
PUBLISHED_MODELS = {
    "stg_current_weather": STAGING_VIEWS[CURRENT],
    "stg_forecast_weather": STAGING_VIEWS[FORECAST],
    "weather_combined": COMBINED,
    "city_weather_daily": DAILY,
    "city_comparison": COMPARISON,
    "forecast_next24h": OUTLOOK,
}

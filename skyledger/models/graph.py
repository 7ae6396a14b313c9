"""The model dependency graph, evaluated at a single as-of time."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import marts
from skyledger.models.staging import stage_current, stage_forecast
from skyledger.session import materialize
from skyledger.sources.dataset import read_table


@dataclass
class Models:
    """All models, accessible by attribute or key. Derived models are built on first access."""

    stg_current_weather: DataFrame
    stg_forecast_weather: DataFrame
    as_of: datetime

    @classmethod
    def of_dataset(cls, spark: SparkSession, data_dir: str, as_of: datetime) -> Self:
        """Create the model graph from a dataset's raw tables."""
        return cls(
            stage_current(read_table(spark, data_dir, "current_weather")),
            stage_forecast(read_table(spark, data_dir, "forecast_weather")),
            as_of,
        )

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def latest(self) -> DataFrame:
        """The latest observation per city, materialized because two models reuse it."""
        return materialize(marts.get_latest_per_city(self.stg_current_weather))

    @cached_property
    def horizon(self) -> DataFrame:
        """The staged forecasts for the next 24 hours."""
        return marts.filter_forecast_horizon(self.stg_forecast_weather, self.as_of)

    @cached_property
    def city_weather_daily(self) -> DataFrame:
        """The daily summary per city."""
        return marts.build_daily_summary(self.stg_current_weather)

    @cached_property
    def city_comparison(self) -> DataFrame:
        """The latest conditions per city, ranked by temperature, humidity and wind speed."""
        return marts.comparison(self.latest)

    @cached_property
    def forecast_next24h(self) -> DataFrame:
        """The forecasts for the next 24 hours, with peak temperatures flagged."""
        return marts.outlook(self.horizon)

    @cached_property
    def weather_combined(self) -> DataFrame:
        """The latest conditions joined with the forecasts for the next 24 hours."""
        return marts.join_latest_with_forecasts(self.latest, self.horizon)

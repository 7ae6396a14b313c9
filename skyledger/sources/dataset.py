"""Read a dataset captured from the service: a directory with one Parquet table per layer."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.session import configure_session

TABLES = {
    "city_registry": schemas.CITY_REGISTRY,
    "api_responses": schemas.API_RESPONSES,
    "lake_files": schemas.LAKE_FILES,
    "lake_listing": schemas.LAKE_LISTING,
    "current_weather": schemas.CURRENT_WEATHER,
    "forecast_weather": schemas.FORECAST_WEATHER,
    "backfill_weather": schemas.CURRENT_WEATHER,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a dataset table, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table using its declared schema."""
    reader = configure_session(spark).read.schema(schemas.to_ddl(TABLES[table_name]))
    return reader.parquet(table_path(data_dir, table_name))

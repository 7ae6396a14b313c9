"""The registry of cities that every run must cover.

A city's display name is recorded in its documents' audit fields and determines its lake partition.
If the API knows the city by an alias, responses report that alias and the models use it as the key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import slug
from skyledger.operators.frames import create_literal_df
from skyledger.operators.skew import skew_join
from skyledger.schemas import CITY_REGISTRY

# Default cities, country and API aliases, used when no registry is provided.
DEFAULT_CITIES = (
    "Delhi",
    "Mumbai",
    "Bengaluru",
    "Prayagraj",
    "Chennai",
    "Kolkata",
    "Hyderabad",
    "Pune",
    "Jaipur",
    "Ahmedabad",
)
DEFAULT_COUNTRY = "IN"
DEFAULT_ALIASES = {"Prayagraj": "Allahabad"}


class UnknownCityError(LookupError):
    """Raised when the requested city is not in the registry."""


def build_default_registry(spark: SparkSession) -> DataFrame:
    """Build a registry DataFrame from `DEFAULT_CITIES`."""
    rows = [
        (name, DEFAULT_COUNTRY, DEFAULT_ALIASES.get(name)) for name in DEFAULT_CITIES
    ]
    return create_literal_df(spark, rows, CITY_REGISTRY)


def query_name() -> Column:
    """Return a city's API name: its alias if set, otherwise its display name."""
    return F.coalesce("owm_query", "name")


def lookup_key() -> Column:
    """Build the `<query name>,<country>` key used in API requests."""
    return F.concat(query_name(), F.lit(","), "country")


def build_lookup_keys(registry: DataFrame) -> DataFrame:
    """Return each city's `lookup_key` and display name (`city`). Cities may share a key."""
    return registry.select(
        lookup_key().alias("lookup_key"), F.col("name").alias("city")
    )


def describe_cities(registry: DataFrame) -> DataFrame:
    """Return each city's names and slugs, and the number of other cities with the same API name."""
    cities = registry.select(
        "name",
        "country",
        query_name().alias("query_name"),
        lookup_key().alias("lookup_key"),
        slug("name").alias("city_slug"),
        slug(query_name()).alias("query_slug"),
    )
    duplicate_counts = cities.groupBy("query_name").agg(
        (F.count("*") - 1).alias("namesakes")
    )
    return skew_join(cities, duplicate_counts, ["query_name"], ["name"]).select(
        *cities.columns, "namesakes"
    )


def select_city(registry: DataFrame, name: str) -> DataFrame:
    """Return the registry rows whose display name matches `name`, ignoring case."""
    selected = registry.filter(F.lower("name") == F.lower(F.lit(name)))
    if selected.isEmpty():
        raise UnknownCityError(f"No registered city is called {name!r}")
    return selected

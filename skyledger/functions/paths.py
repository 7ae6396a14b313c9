"""Helpers for building storage keys and parsing data lake paths."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.text import slug
from skyledger.functions.times import format_compact_timestamp
from skyledger.schemas import ENDPOINTS

# Document directories under the data root, in order of precedence. Only the first is written to;
# the other two are legacy locations populated by misconfigured writers.
ROOTS = ("raw/owm", "raw/raw/owm", "owm")
MAIN_ROOT = ROOTS[0]
SUFFIX = ".json"

_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PARTITION_PATTERNS = (f"year=({_YEAR_PATTERN})", r"month=(\d\d)", r"day=(\d\d)")


def storage_key(endpoint: Column, city: Column, written_at: Column) -> Column:
    """Build a document's path under the data root, partitioned by endpoint, city, date and hour."""
    city_slug = slug(city)
    return F.concat_ws(
        "/",
        F.lit(MAIN_ROOT),
        endpoint,
        F.concat(F.lit("city="), city_slug),
        F.date_format(written_at, "'year='yyyy'/month='MM'/day='dd'/hour='HH"),
        F.concat(
            city_slug, F.lit("_"), format_compact_timestamp(written_at), F.lit(SUFFIX)
        ),
    )


def format_date_partition(day: date) -> str:
    """Format a date as a `year=/month=/day=` partition path."""
    return day.strftime("year=%Y/month=%m/day=%d")


def normalise_separators(path: Column | str) -> Column:
    """Replace backslashes in a path with forward slashes."""
    return F.replace(path, F.lit("\\"), F.lit("/"))


def extract_root(path: Column) -> Column:
    """Return the lake root that a path starts with, or null if none matches."""
    return F.coalesce(*[F.when(path.startswith(f"{root}/"), root) for root in ROOTS])


def extract_endpoint(path: Column) -> Column:
    """Return the endpoint from the directory directly under the root, or null if none matches."""
    prefixes = {
        f"{root}/{endpoint}/": endpoint for root in ROOTS for endpoint in ENDPOINTS
    }
    return F.coalesce(
        *[F.when(path.startswith(prefix), name) for prefix, name in prefixes.items()]
    )


def root_precedence(root: Column) -> Column:
    """Return a root's rank: 1 for the main root and larger values for legacy roots."""
    return F.array_position(F.lit(list(ROOTS)), root)


def rebase_to_main_root(path: Column, root: Column) -> Column:
    """Replace a path's root with the main root."""
    return F.concat(F.lit(MAIN_ROOT), F.substr(path, F.length(root) + 1))


def extract_file_name(path: Column) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def extract_city_slug(path: Column) -> Column:
    """Return the `city=` partition value, or an empty string if it is missing."""
    return F.regexp_extract(path, "/city=([^/]+)/", 1)


def write_date_of(path: Column) -> Column:
    """Parse consecutive `year=/month=/day=` partitions; null unless a valid, zero-padded date."""
    date_str = F.regexp_extract(
        path, rf"/year=({_YEAR_PATTERN}/month=\d\d/day=\d\d)/", 1
    )
    for prefix in ("/month=", "/day="):
        date_str = F.replace(date_str, F.lit(prefix), F.lit("-"))
    return date_str.try_cast("date")


def folder_date_of(path: Column) -> Column:
    """Parse the date like `write_date_of`, but allow the three partitions anywhere in the path."""
    parts = [
        F.regexp_extract(path, f"/{pattern}/", 1)
        for pattern in _DATE_PARTITION_PATTERNS
    ]
    return F.coalesce(write_date_of(path), F.concat_ws("-", *parts).try_cast("date"))

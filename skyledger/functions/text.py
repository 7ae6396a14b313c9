"""String helpers for formatting city names in paths and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_PLACEHOLDER = "-"
SEPARATOR = ", "


def slug(name: Column | str) -> Column:
    """Lowercase a name and replace spaces with `_`, preserving accents and punctuation."""
    return F.replace(F.lower(name), F.lit(" "), F.lit("_"))


def listed(items: Column) -> Column:
    """Join an array of strings with commas for a report, or return `-` if it is empty."""
    return F.when(F.size(items) > 0, F.array_join(items, SEPARATOR)).otherwise(
        EMPTY_PLACEHOLDER
    )


def collect_sorted(column: Column | str) -> Column:
    """Collect a group's non-null values in ascending order. Strings sort by code point."""
    return F.sort_array(F.collect_list(column))

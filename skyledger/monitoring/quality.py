"""Data quality tests. A test passes if it has no failures; nulls fail only the `not_null` test."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.weather import (
    CATEGORIES,
    MAX_PLAUSIBLE_TEMP,
    MIN_PLAUSIBLE_TEMP,
)
from skyledger.models.graph import Models
from skyledger.operators.frames import row_count, union_with_label


class DataTestError(RuntimeError):
    """Raised when at least one data test fails."""


@dataclass(frozen=True)
class RowTest:
    """A row-level test on a single column."""

    name: str
    column: str
    is_bad: Callable[[Column], Column]

    def fails(self) -> Column:
        """Return a boolean column that is true for failing rows."""
        return self.is_bad(F.col(self.column))

    def failures(self, df: DataFrame) -> Column:
        """Return an aggregate expression that counts the failing rows in `df`."""
        return F.count_if(self.fails())


@dataclass(frozen=True)
class Unique:
    """A test that a column contains no duplicate values."""

    column: str
    name = "unique"

    def failures(self, df: DataFrame) -> Column:
        """Count the values that occur more than once in `df`."""
        return row_count(find_duplicate_keys(df, [self.column]))


DataTest = RowTest | Unique


def not_null(*columns: str) -> list[RowTest]:
    """Create a not-null test for each column."""
    return [RowTest("not_null", column, F.isnull) for column in columns]


def accepted_values(column: str, values: Sequence[str]) -> RowTest:
    """Create a test that the column contains only the given values, matched exactly."""
    return RowTest("accepted_values", column, lambda value: ~value.isin(*values))


def in_range(
    column: str,
    min_value: float = MIN_PLAUSIBLE_TEMP,
    max_value: float = MAX_PLAUSIBLE_TEMP,
) -> RowTest:
    """Create an inclusive range test. The bounds default to the plausible temperature range."""
    return RowTest(
        "in_range", column, lambda value: ~value.between(min_value, max_value)
    )


KNOWN_CATEGORY_TEST = accepted_values("dominant_weather", CATEGORIES)

TEST_SUITE: Mapping[str, Sequence[DataTest]] = {
    "stg_current_weather": not_null(
        "city_name", "observed_at_utc", "temp_c", "humidity_pct"
    ),
    "stg_forecast_weather": not_null(
        "city_name", "forecast_at_utc", "precip_probability"
    ),
    "city_weather_daily": [
        *not_null("city_name", "weather_date", "avg_temp_c", "avg_humidity_pct"),
        *not_null("dominant_weather"),
        KNOWN_CATEGORY_TEST,
    ],
    "city_comparison": [
        *not_null("city_name", "temp_c", "temp_rank_hottest"),
        Unique("city_name"),
    ],
    "forecast_next24h": not_null(
        "city_name", "forecast_at_utc", "precip_probability_pct"
    ),
}


def run_suite(
    models: Models | Mapping[str, DataFrame],
    suite: Mapping[str, Sequence[DataTest]] = TEST_SUITE,
) -> DataFrame:
    """Run the suite and return one row per test. A model's row-level tests share a single scan."""

    def run_model_tests(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
        result_structs = [
            F.struct(*_label_columns(test), test.failures(df).alias("failures"))
            for test in tests
        ]
        totals = df.agg(
            F.count("*").alias("rows_tested"),
            F.array(*result_structs).alias("outcomes"),
        )
        return totals.select("rows_tested", F.inline("outcomes"))

    results_by_model = {
        name: run_model_tests(models[name], tests) for name, tests in suite.items()
    }
    return union_with_label("model", results_by_model).select(
        "model",
        "column_name",
        "test_name",
        "rows_tested",
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def raise_if_failed(results: DataFrame) -> None:
    """Raise `DataTestError` listing every failed test if the `run_suite` results contain any."""
    failure_messages = [
        f"{row.model}.{row.column_name} {row.test_name} ({row.failures})"
        for row in results.filter(~F.col("passed")).collect()
    ]
    if failure_messages:
        raise DataTestError(f"Failed data tests: {'; '.join(sorted(failure_messages))}")


def find_failing_rows(df: DataFrame, tests: Sequence[RowTest]) -> DataFrame:
    """Return each failing row once per failed test, with `column_name` and `test_name` added."""
    failed_tests = F.array(
        *[F.when(test.fails(), F.struct(*_label_columns(test))) for test in tests]
    )
    return df.filter(reduce(or_, [test.fails() for test in tests])).select(
        "*", F.inline(F.array_compact(failed_tests))
    )


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the duplicate non-null keys and their number of `occurrences`."""
    counts = (
        df.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .agg(F.count("*").alias("occurrences"))
    )
    return counts.filter(F.col("occurrences") > 1)


def _label_columns(test: DataTest) -> tuple[Column, Column]:
    return F.lit(test.column).alias("column_name"), F.lit(test.name).alias("test_name")

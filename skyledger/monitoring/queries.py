"""Dataset queries for data quality tests, health checks, status reports and audits."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.defaults import DEFAULT_AS_OF
from skyledger.functions.weather import MAX_PLAUSIBLE_TEMP, MIN_PLAUSIBLE_TEMP
from skyledger.ingest.discovery import BUCKET
from skyledger.models.graph import Models
from skyledger.models.marts import DAILY_KEY
from skyledger.monitoring import audits, health, lake_audits, quality, stations, status
from skyledger.monitoring.layers import DatasetLayers
from skyledger.operators.calendar import DateRange
from skyledger.operators.frames import union_with_label
from skyledger.session import materialize
from skyledger.sources.dataset import read_table
from skyledger.sources.warehouse import Warehouse

# As-of times for freshness checks: just after data capture, after one missed run, and days later.
FRESHNESS_CLOCKS = (
    DEFAULT_AS_OF,
    DEFAULT_AS_OF + timedelta(hours=6),
    datetime(2025, 7, 6, tzinfo=UTC),
)

# The event-time column of each model.
_TIME_COLUMNS = {
    "stg_current_weather": "observed_at_utc",
    "stg_forecast_weather": "forecast_at_utc",
    "city_weather_daily": "weather_date",
    "city_comparison": "observed_at_utc",
    "forecast_next24h": "forecast_at_utc",
    "weather_combined": "observed_at_utc",
}

# The key columns expected to uniquely identify a row in each model.
_GRAINS = {
    "city_comparison": ("city_name",),
    "city_weather_daily": ("city_name", "weather_date"),
    "stg_current_weather": ("city_name", "observed_at_utc"),
    "stg_forecast_weather": ("city_name", "forecast_at_utc", "ingested_at"),
}


def quality_suite(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Return the result of each data test. With `strict`, raise on failure after all have run."""
    results = quality.run_suite(Models.of_dataset(spark, data_dir, as_of))
    if strict:
        results = materialize(results)
        quality.raise_if_failed(results)
    return results


def null_failures(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the model rows that fail a declared not-null test, once per null column."""
    models = Models.of_dataset(spark, data_dir, as_of)
    failures = {}
    for model, tests in quality.TEST_SUITE.items():
        null_tests = [test for test in tests if test.name == "not_null"]
        failing_rows = quality.find_failing_rows(models[model], null_tests)
        failures[model] = failing_rows.select(
            "column_name", "city_name", _row_time(model)
        )
    return union_with_label("model", failures)


def grain_failures(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the duplicate keys that violate each model's grain."""
    models = Models.of_dataset(spark, data_dir, as_of)

    def find_duplicates(model: str, grain: Sequence[str]) -> DataFrame:
        time_columns = {"key_time": _TIME_COLUMNS[model], "ingested_at": "ingested_at"}
        time_exprs = [
            (F.col(column) if column in grain else F.lit(None))
            .cast("timestamp")
            .alias(name)
            for name, column in time_columns.items()
        ]
        duplicate_keys = quality.find_duplicate_keys(models[model], grain)
        return duplicate_keys.select("city_name", *time_exprs, "occurrences")

    return union_with_label(
        "model",
        {model: find_duplicates(model, grain) for model, grain in _GRAINS.items()},
    )


def category_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summaries whose dominant condition isn't a known weather API category."""
    daily = Models.of_dataset(spark, data_dir, DEFAULT_AS_OF).city_weather_daily
    failing_rows = daily.filter(quality.KNOWN_CATEGORY_TEST.fails())
    return failing_rows.select(*DAILY_KEY, "dominant_weather", "snapshot_count")


def temperature_failures(
    spark: SparkSession,
    data_dir: str,
    model_names: Sequence[str] = ("stg_current_weather", "stg_forecast_weather"),
    column: str = "temp_c",
    low: float = MIN_PLAUSIBLE_TEMP,
    high: float = MAX_PLAUSIBLE_TEMP,
) -> DataFrame:
    """Return the model rows with an out-of-range temperature and which bound each violates."""
    models = Models.of_dataset(spark, data_dir, DEFAULT_AS_OF)
    is_out_of_range = quality.in_range(column, low, high).fails()
    violated_bound = F.when(F.col(column) < low, "low").otherwise("high").alias("side")
    failures = {}
    for model in model_names:
        failing_rows = (
            models[model]
            .withColumnRenamed("last_ingested_at", "ingested_at")
            .filter(is_out_of_range)
        )
        failures[model] = failing_rows.select(
            "city_name", _row_time(model), "ingested_at", column, violated_bound
        )
    return union_with_label("model", failures)


def health_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = health.DEFAULT_DAYS,
    day: date | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Run all health checks, write the reports, and summarise the repairs needed per stage.

    Covers a single `day` or the last `days` days. If `stage` is given, there is no summary, so its
    status per date is returned instead.
    """
    layers = DatasetLayers(
        spark, data_dir, as_of, health.get_check_dates(as_of, days, day)
    )
    reports = health.check_health(layers, as_of, stage)
    health.write_reports(reports, Warehouse.scratch(spark, "health"), as_of)
    if stage is None:
        return reports["summary"]
    return union_with_label("check", reports, fill_missing=True).select(
        "check", health.DATE_COLUMN, "status"
    )


def health_lake(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = health.DEFAULT_DAYS,
) -> DataFrame:
    """Check that the local lake has files for every registered city on each recent date."""
    return health.check_lake(_get_dataset_layers(spark, data_dir, as_of, days))


def health_raw(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = health.DEFAULT_DAYS,
) -> DataFrame:
    """Check that both raw tables have rows and enough cities were observed on each recent date."""
    return health.check_raw(_get_dataset_layers(spark, data_dir, as_of, days))


def health_staging(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = health.DEFAULT_DAYS,
) -> DataFrame:
    """Check that staged observations cover enough cities on each recent date."""
    return health.check_staging(_get_dataset_layers(spark, data_dir, as_of, days))


def health_mart(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = health.DEFAULT_DAYS,
) -> DataFrame:
    """Check mart row counts and the daily mart's city coverage on each recent date."""
    return health.check_marts(_get_dataset_layers(spark, data_dir, as_of, days))


def health_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of_times: Sequence[datetime] = FRESHNESS_CLOCKS,
) -> DataFrame:
    """Report the age of the latest observation load at each as-of time and flag missed runs."""
    return health.check_freshness(
        read_table(spark, data_dir, "current_weather"), as_of_times
    )


def health_city_coverage(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = health.DEFAULT_DAYS,
) -> DataFrame:
    """Report the registered cities missing from each warehouse layer on each recent date."""
    return health.check_city_coverage(_get_dataset_layers(spark, data_dir, as_of, days))


def missing_cities(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = status.DEFAULT_DAYS,
) -> DataFrame:
    """Build a repair list of every registered city, recent date and layer with missing data."""
    return health.build_repair_list(_get_dataset_layers(spark, data_dir, as_of, days))


def status_by_city(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = status.DEFAULT_DAYS,
) -> DataFrame:
    """Report data availability per city and recent date in the lake, bucket, raw table and mart."""
    return status.build_city_status(_get_dataset_layers(spark, data_dir, as_of, days))


def status_matrix(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = status.DEFAULT_DAYS,
) -> DataFrame:
    """Count the cities in each layer per recent date and write their names to a JSON report."""
    layers = _get_dataset_layers(spark, data_dir, as_of, days)
    city_status = materialize(status.build_city_status(layers))
    matrix = materialize(status.build_status_matrix(city_status, layers))
    records = status.build_json_records(city_status, matrix)
    Warehouse.scratch(spark, "status").write_report("status", as_of, records)
    return matrix


def status_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = status.DEFAULT_DAYS,
    backend: str = BUCKET,
) -> DataFrame:
    """Report `OK` or `MISSING` per layer and recent date, with cities missing from the daily mart."""
    layers = _get_dataset_layers(spark, data_dir, as_of, days)
    return status.build_status_report(
        materialize(status.build_city_status(layers)), layers, backend
    )


def next_action(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = status.DEFAULT_DAYS,
) -> DataFrame:
    """Determine which steps (extract, load, transform) must run to complete each recent date."""
    layers = _get_dataset_layers(spark, data_dir, as_of, days)
    return status.get_next_actions(
        status.build_status_matrix(status.build_city_status(layers), layers), layers
    )


def lake_raw_reconciliation(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = status.DEFAULT_DAYS,
) -> DataFrame:
    """Flag lake files that were never loaded, lost or loaded twice, per city and recent date."""
    listing = read_table(spark, data_dir, "lake_listing")
    observations = read_table(spark, data_dir, "current_weather")
    return audits.reconcile_lake_with_raw(
        listing, observations, DateRange.last_days(as_of, days)
    )


def lake_copy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lake documents with conflicting copies across roots and report which copy is loaded."""
    return lake_audits.find_conflicting_duplicates(
        read_table(spark, data_dir, "lake_files")
    )


def lake_stray_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lake files that date-based loads always skip, with the reason for each."""
    return lake_audits.find_invalid_files(read_table(spark, data_dir, "lake_listing"))


def bucket_mirror_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how completely the bucket mirrors the local lake, per endpoint and date."""
    return lake_audits.compare_local_and_bucket(
        read_table(spark, data_dir, "lake_listing")
    )


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact row and city counts per warehouse layer and date over the full history."""
    raw = _read_raw_tables(spark, data_dir)
    models = Models.of_dataset(spark, data_dir, DEFAULT_AS_OF)
    counts_by_layer = {
        "raw_current": health.daily_counts(raw["current_weather"], "dt_utc"),
        "raw_forecast": health.daily_counts(raw["forecast_weather"], "dt_utc"),
        "staging": health.daily_counts(models.stg_current_weather, "observed_date"),
        "mart": health.daily_counts(models.city_weather_daily, "weather_date"),
    }
    return union_with_label("layer", counts_by_layer)


def daily_city_list(
    spark: SparkSession, data_dir: str, page_size: int = 50
) -> DataFrame:
    """List the cities observed on each date, sorted alphabetically and paginated for readability."""
    observations = read_table(spark, data_dir, "current_weather")
    return health.daily_city_lists(observations, "dt_utc", page_size)


def row_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a raw table's row count deviates sharply from the preceding week."""
    return audits.detect_volume_drift(_read_raw_tables(spark, data_dir))


def approx_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cities and readings per day, and cities per week, over the full history."""
    return audits.estimate_coverage(_read_raw_tables(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the staleness of fetched observations and the out-of-order count per day."""
    return audits.audit_late_arrivals(read_table(spark, data_dir, "current_weather"))


def forecast_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each loaded forecast for 40 evenly spaced intervals, matching times and valid readings."""
    return audits.audit_forecasts(read_table(spark, data_dir, "forecast_weather"))


def observation_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find gaps in each city's observations that are longer than the schedule allows."""
    return stations.find_observation_gaps(
        read_table(spark, data_dir, "current_weather"), as_of
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least one day in which a city's temperature didn't change."""
    return stations.find_stuck_temperatures(
        read_table(spark, data_dir, "current_weather")
    )


def city_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes to each city's name, country and coordinates, which split daily mart rows."""
    return stations.build_location_history(
        read_table(spark, data_dir, "current_weather")
    )


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split one city in the models, along with its most common name."""
    return stations.find_name_variants(read_table(spark, data_dir, "current_weather"))


def revised_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations for which the API returned a different temperature on a later fetch."""
    return stations.find_revised_temperatures(
        read_table(spark, data_dir, "current_weather")
    )


def _get_dataset_layers(
    spark: SparkSession, data_dir: str, as_of: datetime, days: int
) -> DatasetLayers:
    return DatasetLayers(spark, data_dir, as_of, DateRange.last_days(as_of, days))


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    table_names = ("current_weather", "forecast_weather")
    return {name: read_table(spark, data_dir, name) for name in table_names}


def _row_time(model: str) -> Column:
    return F.col(_TIME_COLUMNS[model]).cast("timestamp").alias("row_time")

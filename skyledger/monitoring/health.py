"""Pipeline health checks that identify stages with missing data and the jobs that repair them."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.defaults import FRESHNESS_THRESHOLD_MINUTES
from skyledger.functions.paths import MAIN_ROOT, extract_city_slug
from skyledger.functions.text import listed, slug, collect_sorted
from skyledger.functions.times import elapsed_minutes, instant
from skyledger.ingest.discovery import LOCAL, get_listed_documents
from skyledger.monitoring.layers import Layers
from skyledger.operators.calendar import DateRange
from skyledger.operators.frames import row_count, union_with_label, union_all
from skyledger.operators.paging import PAGE_SIZE, with_pages
from skyledger.schemas import CURRENT, ENDPOINTS, FORECAST
from skyledger.session import run_concurrently, materialize
from skyledger.sources.warehouse import Warehouse

OK, WARN, FAIL = "OK", "WARN", "FAIL"

DATE_COLUMN = "check_date"
DEFAULT_DAYS = 3

MINUTES_PER_DAY = 1440

# Maps each stage, in pipeline order, to the job that populates it.
REPAIR_ACTIONS = {
    "lake": "extract",
    "raw": "load",
    "staging": "build_staging",
    "mart": "build_marts",
}

WAREHOUSE_LAYERS = ("raw_current", "raw_forecast", "staging", "mart")

STAGE_FILTERS = {"lake": ("lake",), "raw": ("raw",), "models": ("staging", "mart")}


def get_check_dates(
    as_of: datetime, days: int = DEFAULT_DAYS, day: date | None = None
) -> DateRange:
    """Return a range covering only `day` if given, otherwise the last `days` days up to `as_of`."""
    return DateRange(day, day) if day else DateRange.last_days(as_of, days)


def check_lake(layers: Layers, backend: str = LOCAL) -> DataFrame:
    """Count files and missing cities per date for each endpoint under the lake's main root."""
    file_counts = (
        get_listed_documents(layers.listing().filter(F.col("backend") == backend))
        .filter((F.col("root") == MAIN_ROOT) & F.col("write_date").isin(*layers.dates))
        .withColumn("city_slug", extract_city_slug(F.col("file_path")))
        .groupBy(F.col("write_date").alias(DATE_COLUMN), "city_slug")
        .agg(*[F.count_if(F.col("endpoint") == name).alias(name) for name in ENDPOINTS])
    )
    registry_counts = layers.registry.groupBy(slug("name").alias("city_slug")).count()
    counts = (
        file_counts.join(registry_counts, "city_slug", "left")
        .groupBy(DATE_COLUMN)
        .agg(
            *[F.sum(name).alias(f"{name}_files") for name in ENDPOINTS],
            *[
                F.sum(F.when(F.col(name) > 0, F.col("count"))).alias(name)
                for name in ENDPOINTS
            ],
        )
    )
    expected_cities = row_count(layers.registry)
    current_files = F.col("current_files")
    forecast_files = F.col("forecast_files")
    has_missing_cities = F.col("missing_current") + F.col("missing_forecast") > 0
    return (
        layers.dates.fill(DATE_COLUMN, counts)
        .withColumns(
            {f"missing_{name}": expected_cities - F.col(name) for name in ENDPOINTS}
        )
        .withColumn("has_both", (current_files > 0) & (forecast_files > 0))
        .withColumn(
            "status",
            status_column(current_files + forecast_files == 0, has_missing_cities),
        )
        .drop(*ENDPOINTS)
    )


def count_layer_rows(
    layers: Layers, layer_names: Iterable[str] = WAREHOUSE_LAYERS
) -> DataFrame:
    """Count `rows` per warehouse `layer`, date and city, as shared input for the per-date checks."""
    sources = {
        "raw_current": (partial(layers.raw, CURRENT), "dt_utc"),
        "raw_forecast": (partial(layers.raw, FORECAST), "dt_utc"),
        "staging": (layers.staged, "observed_date"),
        "mart": (layers.daily, "weather_date"),
    }

    def count_by_date_and_city(
        read_layer: Callable[[], DataFrame], time_column: str
    ) -> DataFrame:
        grouped = read_layer().groupBy(
            F.to_date(time_column).alias(DATE_COLUMN), "city_name"
        )
        return grouped.agg(F.count("*").alias("rows"))

    counts = union_with_label(
        "layer", {name: count_by_date_and_city(*sources[name]) for name in layer_names}
    )
    return counts.withColumn("city_slug", slug("city_name"))


def check_raw(layers: Layers, seen: DataFrame | None = None) -> DataFrame:
    """Check row and city counts per date in both raw tables.

    Only a low city count in the observations table triggers a warning.
    """
    counts = [
        _get_layer_counts(layers, seen, f"raw_{name}").toDF(
            DATE_COLUMN, f"{name}_rows", f"{name}_cities"
        )
        for name in ENDPOINTS
    ]
    is_empty = (F.least("current_rows", "forecast_rows") == 0) | layers.lacks_tables(
        "raw"
    )
    has_missing_cities = F.col("current_cities") < row_count(layers.registry)
    return layers.dates.fill(DATE_COLUMN, *counts).withColumn(
        "status", status_column(is_empty, has_missing_cities)
    )


def check_staging(layers: Layers, seen: DataFrame | None = None) -> DataFrame:
    """Count staged observations per date and check the city count against the registry size."""
    has_missing_cities = F.col("city_count") < F.col("expected_cities")
    return (
        layers.dates.fill(DATE_COLUMN, _get_layer_counts(layers, seen, "staging"))
        .withColumn("expected_cities", row_count(layers.registry))
        .withColumn(
            "status", status_column(F.col("row_count") == 0, has_missing_cities)
        )
    )


def check_marts(layers: Layers, seen: DataFrame | None = None) -> DataFrame:
    """Report row counts per date for the three marts, with the status based on the daily mart."""
    daily = _get_layer_counts(layers, seen, "mart").toDF(
        DATE_COLUMN, "daily_rows", "daily_cities"
    )
    outlook = (
        layers.outlook()
        .groupBy("forecast_date")
        .count()
        .toDF(DATE_COLUMN, "forecast_rows")
    )
    is_empty = (F.col("daily_rows") == 0) | layers.lacks_tables("mart")
    has_missing_cities = F.col("daily_cities") < row_count(layers.registry)
    return layers.dates.fill(DATE_COLUMN, daily, outlook).withColumns(
        {
            "comparison_rows": row_count(layers.comparison()),
            "status": status_column(is_empty, has_missing_cities),
        }
    )


def check_freshness(
    observations: DataFrame,
    as_of_times: Sequence[datetime],
    threshold_minutes: int = FRESHNESS_THRESHOLD_MINUTES,
) -> DataFrame:
    """Compute the age of the latest raw observation load at each as-of time in a single pass."""
    daily_stats = observations.groupBy(F.to_date("dt_utc").alias("date")).agg(
        F.max("ingested_at").alias("ingested_at"), F.count("*").alias("rows")
    )
    totals = daily_stats.agg(
        F.max("ingested_at").alias("latest_ingestion"),
        F.count("date").alias("distinct_dates"),
        F.min("date").alias("earliest_date"),
        F.max("date").alias("latest_date"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("total_rows"),
    )
    age_minutes = elapsed_minutes("latest_ingestion", "as_of")
    is_stale = (age_minutes >= threshold_minutes) & (age_minutes >= MINUTES_PER_DAY)
    return totals.withColumn(
        "as_of", F.explode(F.array(*map(instant, as_of_times)))
    ).select(
        "as_of",
        "latest_ingestion",
        age_minutes.alias("minutes_ago"),
        *totals.drop("latest_ingestion").columns,
        freshness_status(age_minutes, threshold_minutes).alias("status"),
        F.when(is_stale, "stale")
        .when(age_minutes >= threshold_minutes, "missed_run")
        .alias("warning"),
        F.when(is_stale, F.floor(age_minutes / MINUTES_PER_DAY)).alias("days_old"),
    )


def freshness_status(
    age_minutes: Column, threshold_minutes: int = FRESHNESS_THRESHOLD_MINUTES
) -> Column:
    """Return `FAIL` if there is no data, `WARN` at or above `threshold_minutes`, otherwise `OK`."""
    return status_column(age_minutes.isNull(), age_minutes >= threshold_minutes)


def absent_cities(layers: Layers, seen: DataFrame) -> DataFrame:
    """Return one row per date, warehouse layer and registered city missing from `seen`.

    `seen` is the output of `count_layer_rows`.
    """
    return layers.missing_cities(seen, WAREHOUSE_LAYERS, DATE_COLUMN, by_alias=True)


def check_city_coverage(layers: Layers) -> DataFrame:
    """Report the registered cities missing from each warehouse layer on each date."""
    layer_counts = materialize(count_layer_rows(layers))
    return _build_coverage_report(
        layers, layer_counts, absent_cities(layers, layer_counts)
    )


def _build_coverage_report(
    layers: Layers, seen: DataFrame, missing_cities: DataFrame
) -> DataFrame:
    key_columns = [DATE_COLUMN, "layer"]
    city_counts = seen.groupBy(*key_columns).agg(F.count("*").alias("city_count"))
    missing_summary = missing_cities.groupBy(*key_columns).agg(
        F.count("*").alias("missing_count"),
        collect_sorted("city_slug").alias("missing_cities"),
    )
    return (
        layers.slots(WAREHOUSE_LAYERS, DATE_COLUMN)
        .join(city_counts, key_columns, "left")
        .join(missing_summary, key_columns, "left")
        .fillna(0)
        .withColumns(
            {
                "missing_cities": listed(F.col("missing_cities")),
                "status": status_column(
                    F.col("city_count") == 0, F.col("missing_count") > 0
                ),
            }
        )
    )


def build_repair_list(layers: Layers, backend: str = LOCAL) -> DataFrame:
    """Return one row per date, lake or raw layer, and registered city with missing data."""
    inventory = layers.inventory().filter(F.col("backend") == backend)
    layer = F.concat(F.lit("lake_"), "endpoint")
    lake_cities = inventory.select(
        layer.alias("layer"), F.col("write_date").alias(DATE_COLUMN), "city_slug"
    )
    lake_layers = [f"lake_{endpoint}" for endpoint in ENDPOINTS]
    raw_layers = [f"raw_{endpoint}" for endpoint in ENDPOINTS]
    missing_cities = layers.missing_cities(
        lake_cities, lake_layers, DATE_COLUMN, by_alias=False
    ).unionByName(
        layers.missing_cities(
            count_layer_rows(layers, raw_layers), raw_layers, DATE_COLUMN, by_alias=True
        )
    )
    missing_date_count = F.count("*").over(Window.partitionBy("layer", "city"))
    return missing_cities.select(
        DATE_COLUMN, "layer", "city", missing_date_count.alias("missing_dates")
    )


def daily_counts(df: DataFrame, time_column: str) -> DataFrame:
    """Compute `row_count` and `city_count` per day of the given date or timestamp column."""
    return df.groupBy(F.to_date(time_column).alias(DATE_COLUMN)).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("city_name").alias("city_count"),
    )


def daily_city_lists(
    df: DataFrame, time_column: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """List the distinct `cities` per date in alphabetical order, paginated by `page_size`."""
    distinct_cities = df.select(
        F.to_date(time_column).alias(DATE_COLUMN), "city_name"
    ).distinct()
    return (
        with_pages(distinct_cities, [DATE_COLUMN], "city_name", page_size)
        .groupBy(DATE_COLUMN, "page")
        .agg(
            F.count("*").alias("city_count"),
            listed(collect_sorted("city_name")).alias("cities"),
        )
    )


def summarise_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate the reports into one row per stage. A stage passes only if every date is `OK`."""
    statuses = union_with_label(
        "stage", {stage: reports[stage].select("status") for stage in REPAIR_ACTIONS}
    )
    status = F.col("status")
    stage_order = F.array_position(F.lit(list(REPAIR_ACTIONS)), F.col("stage"))
    passed = F.bool_and(status == OK)
    repair_action = F.element_at(
        F.lit(list(REPAIR_ACTIONS.values())), stage_order.cast("int")
    )
    stage_summary = statuses.groupBy("stage").agg(
        stage_order.alias("stage_order"),
        *[
            F.count_if(status == name).alias(f"{name.lower()}_dates")
            for name in (OK, WARN, FAIL)
        ],
        passed.alias("passed"),
        F.when(~passed, repair_action).alias("repair"),
    )
    return stage_summary.withColumn("healthy", statuses.agg(passed).scalar())


def check_health(
    layers: Layers, as_of: datetime, stage: str | None = None, backend: str = LOCAL
) -> dict[str, DataFrame]:
    """Run all health checks and return the reports keyed by name, with `summary` last.

    If `stage` is a key of `STAGE_FILTERS`, only those checks run and there is no summary.
    Freshness and city coverage are reported but don't affect the summary. Missing cities are
    returned as rows, because after an outage the list would be as long as the registry. Each layer
    is counted once, and all per-date reports are derived from those counts.
    """
    if stage is not None and stage not in STAGE_FILTERS:
        raise ValueError(
            f"The stage must be one of {tuple(STAGE_FILTERS)}, not {stage!r}"
        )
    warehouse_checks = {"raw": check_raw, "staging": check_staging, "mart": check_marts}
    if stage:
        checks = warehouse_checks | {"lake": partial(check_lake, backend=backend)}
        return _materialize_reports(
            **{name: checks[name](layers) for name in STAGE_FILTERS[stage]}
        )

    base_reports = _materialize_reports(
        lake=check_lake(layers, backend),
        freshness=check_freshness(layers.all_observations(), [as_of]),
        seen=count_layer_rows(layers),
    )
    layer_counts = base_reports["seen"]
    derived = {
        name: check(layers, layer_counts) for name, check in warehouse_checks.items()
    }
    reports = {"lake": base_reports["lake"]} | _materialize_reports(
        **derived, absent=absent_cities(layers, layer_counts)
    )
    missing_cities = reports.pop("absent")
    return reports | {
        "freshness": base_reports["freshness"],
        "city_coverage": _build_coverage_report(
            layers, layer_counts, missing_cities
        ).drop("missing_cities"),
        "absent_cities": missing_cities.select(DATE_COLUMN, "layer", "city"),
        "summary": summarise_reports(reports),
    }


def write_reports(
    reports: Mapping[str, DataFrame], warehouse: Warehouse, as_of: datetime
) -> str:
    """Write the `check_health` reports as JSON, labelled by `check`, and return the directory."""
    records = union_with_label("check", reports, fill_missing=True)
    return warehouse.write_report("health", as_of, records, keep_nulls=False)


def is_healthy(reports: Mapping[str, DataFrame]) -> bool:
    """Return whether every date is `OK` for all stages present in the `check_health` reports."""
    statuses = union_all(
        reports[stage].select("status") for stage in REPAIR_ACTIONS if stage in reports
    )
    return statuses.filter(F.col("status") != OK).isEmpty()


def status_column(fail_condition: Column, warn_condition: Column) -> Column:
    """Build a status column that evaluates to `FAIL`, `WARN` or `OK`, in order of precedence."""
    return F.when(fail_condition, FAIL).when(warn_condition, WARN).otherwise(OK)


def _get_layer_counts(layers: Layers, seen: DataFrame | None, layer: str) -> DataFrame:
    """Return `row_count` and `city_count` per date, reusing `count_layer_rows` output if given."""
    layer_counts = (
        count_layer_rows(layers, [layer])
        if seen is None
        else seen.filter(F.col("layer") == layer)
    )
    return layer_counts.groupBy(DATE_COLUMN).agg(
        F.sum("rows").alias("row_count"), F.count("city_name").alias("city_count")
    )


def _materialize_reports(**reports: DataFrame) -> dict[str, DataFrame]:
    spark = next(iter(reports.values())).sparkSession
    tasks = [partial(materialize, report) for report in reports.values()]
    return dict(zip(reports, run_concurrently(spark, *tasks)))

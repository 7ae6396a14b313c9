"""Load audits: lake reconciliation, volume drift, late arrivals, coverage and forecast quality."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.defaults import FRESHNESS_THRESHOLD_MINUTES
from skyledger.functions.text import slug
from skyledger.functions.times import HOUR, epoch_to_date
from skyledger.ingest.discovery import LOCAL, get_partitioned_documents
from skyledger.ingest.validation import HUMIDITY_LIMITS, TEMPERATURE_LIMITS
from skyledger.operators.calendar import DateRange
from skyledger.operators.frames import union_with_label
from skyledger.operators.latest import deduplicate_fetches
from skyledger.operators.sequences import with_preceding_max
from skyledger.operators.skew import balanced_time_blocks
from skyledger.schemas import CURRENT, FETCH_KEY, READING_KEY

# A complete forecast covers five days in three-hour steps.
FORECAST_INTERVALS = 40
FORECAST_STEP = 3 * HOUR

BASELINE_DAYS = 7
DRIFT_FACTOR = 2

# A sketch of 2^14 registers takes at most 16 kB and has a standard error of 0.8%.
SKETCH_PRECISION = 14


def reconcile_lake_with_raw(
    listing: DataFrame, observations: DataFrame, dates: DateRange
) -> DataFrame:
    """Reconcile local current-weather files with loaded rows, per fetch date and city."""
    join_keys = ["fetch_date", "city_slug"]
    file_counts = (
        get_partitioned_documents(listing)
        .filter((F.col("backend") == LOCAL) & (F.col("endpoint") == CURRENT))
        .filter(dates.holds_date("write_date"))
        .groupBy(F.col("write_date").alias("fetch_date"), "city_slug")
        .agg(F.count_distinct("file_name").alias("file_count"))
    )
    city_slug = slug(F.coalesce("pipeline_city_query", "city_name"))
    loaded_counts = (
        observations.filter(dates.holds_time("ingested_at"))
        .groupBy(
            F.to_date("ingested_at").alias("fetch_date"), city_slug.alias("city_slug")
        )
        .agg(
            F.count_distinct("ingested_at").alias("fetch_count"),
            F.count("*").alias("raw_rows"),
        )
    )
    fetch_count = F.col("fetch_count")
    verdict = (
        F.when(fetch_count < F.col("file_count"), "not_loaded")
        .when(fetch_count > F.col("file_count"), "files_missing")
        .when(fetch_count < F.col("raw_rows"), "reloaded")
        .otherwise("match")
    )
    return (
        file_counts.join(loaded_counts, join_keys, "full")
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def detect_volume_drift(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per table and ingestion date, and flag volume drift.

    A count is flagged if it is below half or above twice the previous week's daily average. Dates
    without rows count as zero. The window functions process only one row per table and date.
    """
    daily_counts = (
        _union_raw_tables(raw_tables, *FETCH_KEY)
        .groupBy("source_table", F.to_date("ingested_at").alias("date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*FETCH_KEY).alias("distinct_rows"),
        )
    )
    table_window = Window.partitionBy("source_table")
    gap_end_date = F.coalesce(
        F.lead("date").over(table_window.orderBy("date")) - 1, "date"
    )
    count_cols = [
        F.when(F.col("ingest_date") == F.col("date"), F.col(name))
        .otherwise(0)
        .alias(name)
        for name in ("row_count", "distinct_rows")
    ]
    baseline_window = table_window.orderBy("ingest_date").rowsBetween(
        -BASELINE_DAYS, -1
    )
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    drift = (
        F.when(row_count < baseline / DRIFT_FACTOR, "low")
        .when(row_count > baseline * DRIFT_FACTOR, "high")
        .otherwise("none")
    )
    return (
        daily_counts.withColumn("until", gap_end_date)
        .withColumn("ingest_date", F.explode(F.sequence("date", "until")))
        .select("source_table", "ingest_date", *count_cols)
        .withColumn("baseline", F.avg(row_count).over(baseline_window))
        .withColumn("drift", drift)
    )


def audit_late_arrivals(
    observations: DataFrame, late_seconds: int = FRESHNESS_THRESHOLD_MINUTES * 60
) -> DataFrame:
    """Report ingestion lag and counts of late and out-of-order fetches per ingestion date.

    A fetch is out of order if an earlier fetch for the same city returned a newer observation. The
    median is computed from a histogram with one row per date and whole second of lag.
    """
    ingested_epoch = F.unix_seconds("ingested_at")
    lag = F.col("lag")
    fetches_df = with_preceding_max(
        deduplicate_fetches(observations),
        ["city_name"],
        F.unix_micros("ingested_at"),
        balanced_time_blocks(observations, ["city_name"], ingested_epoch),
        F.col("dt"),
        "newest_dt",
    )
    histogram = fetches_df.groupBy(
        F.to_date("ingested_at").alias("ingest_date"),
        (ingested_epoch - F.col("dt")).alias("lag"),
    ).agg(
        F.count("*").alias("fetches"),
        F.count_if(epoch_to_date("dt") < F.to_date("ingested_at")).alias(
            "earlier_date"
        ),
        F.count_if(F.col("newest_dt") > F.col("dt")).alias("out_of_order"),
    )
    date_window = Window.partitionBy("ingest_date")
    reaches_median = 2 * F.sum("fetches").over(date_window.orderBy(lag)) >= F.sum(
        "fetches"
    ).over(date_window)
    return (
        histogram.withColumn("is_past_half", reaches_median)
        .groupBy("ingest_date")
        .agg(
            F.sum("fetches").alias("fetches"),
            F.sum(F.when(lag >= late_seconds, F.col("fetches")).otherwise(0)).alias(
                "late_fetches"
            ),
            F.sum("earlier_date").alias("earlier_date_fetches"),
            F.sum("out_of_order").alias("out_of_order_fetches"),
            F.min(F.when(F.col("is_past_half"), lag)).alias("median_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def estimate_coverage(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct cities and readings per table and date, and cities per trailing week.

    Only fixed-size HyperLogLog sketches are shuffled. Weekly estimates merge the daily sketches.
    """
    readings_df = _union_raw_tables(raw_tables, *READING_KEY, "dt_utc")
    # Hash the values first, because HLL sketches ignore empty strings.
    daily_sketches = readings_df.groupBy(
        "source_table", F.to_date("dt_utc").alias("data_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("city_name"), SKETCH_PRECISION).alias("cities"),
        F.hll_sketch_agg(F.xxhash64(*READING_KEY), SKETCH_PRECISION).alias("readings"),
    )
    week_window = (
        Window.partitionBy("source_table")
        .orderBy(F.unix_date("data_date"))
        .rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "source_table",
        "data_date",
        "row_count",
        F.hll_sketch_estimate("cities").alias("approx_cities"),
        F.hll_sketch_estimate("readings").alias("approx_readings"),
        F.hll_sketch_estimate(F.hll_union_agg("cities").over(week_window)).alias(
            "approx_week_cities"
        ),
    )


def _union_raw_tables(raw_tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    return union_with_label(
        "source_table", {name: df.select(*columns) for name, df in raw_tables.items()}
    )


def audit_forecasts(forecasts: DataFrame) -> DataFrame:
    """Count each loaded forecast's intervals and the violations that ingestion doesn't check for.

    Reloads are deduplicated before the only shuffle, so no group is larger than one document.
    """
    expected_dt_txt = F.date_format(F.timestamp_seconds("dt"), "yyyy-MM-dd HH:mm:ss")
    is_valid_temp = F.col("temp").between(*TEMPERATURE_LIMITS)
    is_valid_reading = is_valid_temp & F.col("humidity").between(*HUMIDITY_LIMITS)
    times = F.sort_array(F.collect_set("dt"))
    steps = F.zip_with(
        F.slice(times, 2, F.size(times)), times, lambda next_ts, ts: next_ts - ts
    )

    def collect_failing_intervals(condition: Column) -> Column:
        return F.collect_set(F.when(~condition.eqNullSafe(True), F.col("dt")))

    violations = {
        "irregular_steps": F.filter(steps, lambda step: step != FORECAST_STEP),
        "time_mismatches": collect_failing_intervals(
            F.col("dt_txt") == expected_dt_txt
        ),
        "bad_readings": collect_failing_intervals(is_valid_reading),
    }
    has_no_violations = sum(map(F.size, violations.values())) == 0
    return forecasts.groupBy("city_name", "ingested_at").agg(
        F.size(times).cast("bigint").alias("intervals"),
        F.timestamp_seconds(F.min("dt")).alias("first_forecast_at"),
        F.timestamp_seconds(F.max("dt")).alias("last_forecast_at"),
        *[
            F.size(failures).cast("bigint").alias(name)
            for name, failures in violations.items()
        ],
        ((F.size(times) >= FORECAST_INTERVALS) & has_no_violations).alias("passed"),
    )

"""Status job: city coverage per layer for recent dates, and the jobs to run next."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import listed, slug, collect_sorted
from skyledger.ingest.discovery import BUCKET, LOCAL
from skyledger.models.published import DAILY
from skyledger.monitoring.layers import Layers, WarehouseLayers, find_daily_mart
from skyledger.operators.calendar import DateRange
from skyledger.operators.frames import row_count, union_all
from skyledger.operators.paging import PAGE_SIZE, with_pages
from skyledger.schemas import CURRENT, ENDPOINTS
from skyledger.sources.warehouse import Warehouse

DATE = "status_date"
DEFAULT_DAYS = 7

LAKE_LAYERS = tuple(
    f"{store}_{endpoint}" for store in (LOCAL, BUCKET) for endpoint in ENDPOINTS
)


def build_city_status(layers: Layers) -> DataFrame:
    """Return one row per date and city slug found in any layer, showing which layers contain it.

    Aliases are not resolved, so a city may appear under both its own slug and the API's.
    """
    lake = layers.inventory().select(
        "write_date", "city_slug", F.concat_ws("_", "backend", "endpoint")
    )
    raw = layers.raw(CURRENT).select(
        F.to_date("dt_utc"),
        slug(F.coalesce("pipeline_city_query", "city_name")),
        F.lit("raw"),
    )
    mart = layers.daily(or_legacy=True).select(
        "weather_date", slug("city_name"), F.lit("mart")
    )
    all_layers = union_all(
        df.toDF(DATE, "city_slug", "layer") for df in (lake, raw, mart)
    )
    layer = F.col("layer")
    return all_layers.groupBy(DATE, "city_slug").agg(
        *[F.bool_or(layer == name).alias(name) for name in LAKE_LAYERS],
        F.count_if(layer == "raw").alias("raw_rows"),
        F.bool_or(layer == "mart").alias("in_mart"),
    )


def build_status_matrix(city_status: DataFrame, layers: Layers) -> DataFrame:
    """Aggregate `city_status` by date into per-layer city counts and completeness flags.

    The local lake must contain every registered city for both endpoints. The mart uses the API's
    city names, so it only needs to contain as many cities as the registry.
    """
    registered = layers.registry.select(slug("name").alias("city_slug")).distinct()
    is_complete = (
        F.col("is_registered") & F.col("local_current") & F.col("local_forecast")
    )
    count_exprs = {
        name: F.count_if(in_layer).alias(name)
        for name, in_layer in _layer_predicates().items()
    }
    counts = (
        city_status.join(
            registered.withColumn("is_registered", F.lit(True)), "city_slug", "left"
        )
        .groupBy(DATE)
        .agg(
            *[count_exprs[f"{name}_cities"] for name in LAKE_LAYERS],
            F.sum("raw_rows").alias("raw_rows"),
            count_exprs["raw_cities"],
            count_exprs["mart_cities"],
            F.count_if(is_complete).alias("complete"),
        )
    )
    flags = {
        "local_ok": F.col("complete") == row_count(registered),
        "raw_ok": F.col("raw_rows") > 0,
        "mart_ok": F.col("mart_cities") >= row_count(layers.registry),
    }
    return layers.dates.fill(DATE, counts).withColumns(flags).drop("complete")


def build_json_records(
    city_status: DataFrame, status_matrix: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Build per-date records with status flags, raw row count and a sorted city list per layer.

    A date with more than `page_size` cities is paginated into several records, in list order.
    """
    predicates = _layer_predicates()
    city = F.col("city_slug")
    city_lists = (
        with_pages(city_status, [DATE], "city_slug", page_size)
        .groupBy(DATE, "page", "pages")
        .agg(
            *[
                collect_sorted(F.when(in_layer, city)).alias(name)
                for name, in_layer in predicates.items()
            ]
        )
    )
    return (
        status_matrix.drop(*predicates)
        .join(city_lists, DATE, "left")
        .fillna({"page": 1, "pages": 1})
        .withColumns({name: F.coalesce(name, F.array()) for name in predicates})
    )


def find_missing_from_mart(city_status: DataFrame, layers: Layers) -> DataFrame:
    """Return one row per date and registered city missing from the mart, based on `city_status`."""
    in_mart = city_status.filter("in_mart").withColumn("layer", F.lit("mart"))
    return layers.missing_cities(in_mart, ["mart"], DATE, by_alias=True)


def build_status_report(
    city_status: DataFrame, layers: Layers, backend: str
) -> DataFrame:
    """Build a human-readable report: `OK` or `MISSING` per layer, and cities missing from the mart.

    In this report, a lake is `OK` if it has any file. The bucket is checked only if it is the
    selected `backend`.
    """
    missing_by_date = find_missing_from_mart(city_status, layers).groupBy(DATE)

    def to_status_label(is_ok: Column) -> Column:
        return F.when(is_ok, "OK").otherwise("MISSING")

    def has_files(store: str) -> Column:
        return F.greatest(*[f"{store}_{endpoint}_cities" for endpoint in ENDPOINTS]) > 0

    bucket_status = (
        to_status_label(has_files(BUCKET)) if backend == BUCKET else F.lit("n/a")
    )
    return (
        build_status_matrix(city_status, layers)
        .join(
            missing_by_date.agg(collect_sorted("city_slug").alias("missing")),
            DATE,
            "left",
        )
        .select(
            DATE,
            to_status_label(has_files(LOCAL)).alias("local_status"),
            bucket_status.alias("bucket_status"),
            to_status_label(F.col("raw_ok")).alias("raw_status"),
            to_status_label(F.col("mart_ok")).alias("mart_status"),
            "mart_cities",
            listed(F.col("missing")).alias("missing_cities"),
        )
    )


def get_next_actions(status_matrix: DataFrame, layers: Layers) -> DataFrame:
    """Return the jobs needed to complete each date. Dates with a complete mart need none."""
    return status_matrix.select(
        DATE, (F.col(DATE) == layers.dates.last).alias("is_latest"), _actions_column()
    )


def get_warehouse_status(
    warehouse: Warehouse,
    listing: DataFrame,
    registry: DataFrame,
    as_of: datetime,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Return each recent date's flags, next actions and mart source, based on the stored tables."""
    mart = find_daily_mart(warehouse)
    if mart is None:
        raise FileNotFoundError(
            f"{warehouse.root.uri} has no daily mart, current or legacy"
        )
    layers = WarehouseLayers(
        warehouse, listing, registry, DateRange.last_days(as_of, days)
    )
    mart_source = F.lit(
        "current" if mart.full_name == DAILY.full_name(warehouse) else "legacy"
    )
    status_columns = ("raw_rows", "mart_cities", "local_ok", "raw_ok", "mart_ok")
    status_matrix = build_status_matrix(build_city_status(layers), layers)
    return status_matrix.select(
        DATE, mart_source.alias("mart_source"), *status_columns, _actions_column()
    )


def _actions_column() -> Column:
    local_ok = F.col("local_ok")
    raw_ok = F.col("raw_ok")
    conditions = {"extract": ~local_ok, "load": local_ok & ~raw_ok, "transform": raw_ok}
    actions = [
        F.when(~F.col("mart_ok") & is_needed, action)
        for action, is_needed in conditions.items()
    ]
    return listed(F.array_compact(F.array(*actions))).alias("actions")


def _layer_predicates() -> dict[str, Column]:
    """Return a membership predicate on `build_city_status` rows for each of the six layers."""
    lake = {f"{name}_cities": F.col(name) for name in LAKE_LAYERS}
    return lake | {"raw_cities": F.col("raw_rows") > 0, "mart_cities": F.col("in_mart")}

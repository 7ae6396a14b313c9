"""Spatial analytics over neighbouring cities: outlier detection, heat regions and imputation."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.series import (
    CITY_DAY,
    compute_daily_mean_hundredths,
    find_hot_days,
    with_weather_date,
)
from skyledger.operators.components import with_components
from skyledger.operators.coverage import find_missing_keys
from skyledger.operators.frames import union_all
from skyledger.operators.latest import first_per_key
from skyledger.operators.neighbours import Neighbourhoods, find_neighbourhoods, tile_of
from skyledger.operators.skew import skew_join, repartition_if_small
from skyledger.session import materialize, workspace

NEIGHBOUR_RADIUS_KM = 50.0

_GROUP_DAY = ["group", "weather_date"]
_CIRCLE_DAY = ["circle", "weather_date"]
_CITY_CELL = ["city_name", "cell"]
_CELL_DAY = ["weather_date", "cell"]


def build_city_neighbourhoods(
    observations: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> Neighbourhoods:
    """Build neighbourhoods from each city's latest known position, skipping cities without one."""
    positions = observations.select(
        "city_name", "lat", "lon", "dt", "ingested_at"
    ).dropna()
    latest = first_per_key(
        positions, ["city_name"], [F.desc("dt"), F.desc("ingested_at")]
    )
    return find_neighbourhoods(latest, radius_km)


def compare_with_neighbours(
    observations: DataFrame,
    near: Neighbourhoods,
    min_neighbours: int = 3,
    max_difference: float = 8.0,
) -> DataFrame:
    """Compare each city's daily mean temperature with the exact median of its neighbours' means.

    Cities in a dense cluster share a neighbourhood (`circle`), so its middle values are computed
    once. Each city's leave-one-out median is then derived from those values.
    """
    circles = near.circles()
    cities = near.cities.join(circles, "city_name")
    means = materialize(
        compute_daily_mean_hundredths(observations).join(cities, "city_name")
    )
    circle_links = (
        near.links.join(circles, "city_name").select("circle", "group").distinct()
    )
    if near.is_dense:
        histograms = _build_median_histograms(materialize(circle_links), means)
    else:
        histograms = _build_histograms(
            circle_links, means, ["group"], counted=near.links
        )

    mean = F.col("mean")
    neighbour_count = F.col("cities") - 1

    def get_leave_one_out_value(index: int) -> Column:
        value = F.col("middle")[index]
        next_value = F.col("middle")[index + 1]
        return F.when(value < mean, value).otherwise(next_value)

    lower = get_leave_one_out_value(0)
    upper = F.when(neighbour_count % 2 == 0, get_leave_one_out_value(1)).otherwise(
        lower
    )
    median = F.when(neighbour_count >= min_neighbours, (lower + upper) / 2)
    is_suspect = F.abs(mean - median) > round(max_difference * 100)
    return skew_join(
        means, materialize(_get_middle_values(histograms)), _CIRCLE_DAY, ["city_name"]
    ).select(
        *CITY_DAY,
        (mean / 100).alias("avg_temp_c"),
        neighbour_count.alias("neighbours"),
        (median / 100).alias("neighbour_median"),
        is_suspect.eqNullSafe(True).alias("is_suspect"),
    )


def _build_histograms(
    links: DataFrame, means: DataFrame, join_keys: list[str], counted: DataFrame
) -> DataFrame:
    """Build a histogram of `mean` per circle and date, over the circle's groups in `links`."""
    histograms = (
        _explode_groups(means)
        .groupBy(*dict.fromkeys([*join_keys, *_GROUP_DAY]), "mean")
        .count()
    )
    return (
        skew_join(links, histograms, join_keys, ["circle"], counted=counted)
        .groupBy(*_CIRCLE_DAY, "mean")
        .agg(F.sum("count").alias("count"))
    )


def _build_median_histograms(links: DataFrame, means: DataFrame) -> DataFrame:
    """Build histograms with exact values near the median and one-degree bins elsewhere.

    With thousands of neighbours nearly every mean is distinct, so a full histogram from
    `_build_histograms` would have about one row per neighbour.
    """
    links = repartition_if_small(links, "circle")
    degree_bin = F.floor(F.col("mean") / 100) * 100
    coarse = _build_histograms(
        links, means.withColumn("mean", degree_bin), ["group"], counted=links
    )
    is_middle = (_offset_from_median() >= 0) & (
        _offset_from_median() - F.col("count") < 2
    )
    flagged = materialize(coarse.withColumn("is_middle", is_middle))
    middle_bins = flagged.filter("is_middle").select(
        *_CIRCLE_DAY, F.col("mean").alias("degree")
    )
    join_keys = [*_GROUP_DAY, "degree"]
    middle_links = links.join(middle_bins, "circle")
    binned = means.withColumn("degree", degree_bin)
    fine = _build_histograms(
        middle_links, binned, join_keys, counted=_explode_groups(binned)
    )
    return flagged.filter(~F.col("is_middle")).drop("is_middle").unionByName(fine)


def _get_middle_values(histograms: DataFrame) -> DataFrame:
    """Return the three sorted `middle` means from rank n // 2 of each histogram of n `cities`."""
    middle = [
        F.min(F.when(F.col("past_half") >= offset, F.col("mean")))
        for offset in range(3)
    ]
    return (
        histograms.withColumn("past_half", _offset_from_median())
        .groupBy(*_CIRCLE_DAY)
        .agg(F.sum("count").alias("cities"), F.array(*middle).alias("middle"))
    )


def _offset_from_median() -> Column:
    """Return a bin's cumulative count minus n // 2, where n is the histogram's total count."""
    window = Window.partitionBy(*_CIRCLE_DAY)
    return F.sum("count").over(window.orderBy("mean")) - F.floor(
        F.sum("count").over(window) / 2
    )


def hot_regions(observations: DataFrame, near: Neighbourhoods) -> DataFrame:
    """Assign each day's hot cities to regions, the connected components of hot neighbours.

    All cities in a cell are neighbours, so the graph needs one vertex per cell, however dense.
    """
    hot_days = materialize(find_hot_days(observations).join(near.cities, "city_name"))
    edges = (
        hot_days.join(near.links, ["city_name", "cell"])
        .select(*_GROUP_DAY, F.col("cell").alias("a"), F.col("group_cell").alias("b"))
        .distinct()
        .join(_explode_groups(hot_days).select(*_GROUP_DAY).distinct(), _GROUP_DAY)
    )
    cells = hot_days.groupBy(*_CELL_DAY).agg(
        F.min("city_name").alias("name"),
        F.count("*").alias("cities"),
        F.max("peak_temp").alias("peak"),
    )
    cells = materialize(with_components(cells, edges, *_CELL_DAY, tile_of))
    region_keys = ["weather_date", "component"]
    totals = cells.groupBy(*region_keys).agg(
        F.min("name").alias("region_name"),
        F.sum("cities").alias("region_cities"),
        F.max("peak").alias("region_peak_temp"),
    )
    regions = skew_join(
        cells.select(*region_keys, "cell"), totals, region_keys, ["cell"]
    ).drop("component")
    cities = hot_days.select(*_CELL_DAY, "city_name")
    return skew_join(cities, regions, _CELL_DAY, ["city_name"]).drop("cell")


def fill_from_neighbours(observations: DataFrame, near: Neighbourhoods) -> DataFrame:
    """Impute each city's missing daily temperature as the mean of its neighbours' known values.

    Estimates propagate breadth-first, one frontier per `fill_round`, until no rows are added.
    After the first round, only the latest frontier is expanded. Its neighbours can only be in the
    previous, current or next frontier, so older ones are not rescanned.
    """
    measured = with_weather_date(observations.dropna(subset="temp"))
    daily_means = measured.groupBy(*CITY_DAY).agg(F.avg("temp").alias("estimated_temp"))
    frontier = materialize(daily_means.join(near.cities, "city_name"))
    missing = materialize(
        find_missing_keys(
            near.cities, frontier.select("weather_date"), frontier, "city_name"
        )
    )
    links = materialize(
        missing.drop("weather_date").distinct().join(near.links, _CITY_CELL)
    )
    contributions = skew_join(
        missing.join(near.links, _CITY_CELL),
        _compute_group_contributions(frontier),
        _GROUP_DAY,
        CITY_DAY,
    )

    work_dir = workspace(observations.sparkSession, "rings")
    estimate = (F.sum("total") / F.sum("cities")).alias("estimated_temp")
    for fill_round in count(1):
        filled = contributions.groupBy(*CITY_DAY, "groups").agg(estimate)
        previous, frontier = frontier, materialize(
            filled, f"{work_dir}/fill_round={fill_round}"
        )
        if frontier.isEmpty():
            break
        visited = union_all(df.select(*CITY_DAY) for df in (previous, frontier))
        contributions = links.join(
            _compute_group_contributions(frontier), "group"
        ).join(visited, list(CITY_DAY), "left_anti")

    schema = f"{frontier.drop('groups').schema.toDDL()}, fill_round bigint"
    imputed = observations.sparkSession.read.schema(schema).parquet(work_dir)
    missing_keys = missing.select("weather_date", "city_name")
    return missing_keys.join(imputed, missing_keys.columns, "left")


def _compute_group_contributions(frontier: DataFrame) -> DataFrame:
    """Compute the frontier's temperature sum and city count per group and date, for imputation."""
    grouped = _explode_groups(frontier).groupBy(*_GROUP_DAY)
    return grouped.agg(
        F.sum("estimated_temp").alias("total"), F.count("*").alias("cities")
    )


def _explode_groups(cities: DataFrame) -> DataFrame:
    return cities.withColumn("group", F.explode("groups"))

"""Compare operators with brute-force implementations on skewed data with one hot key."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators import ranking, sequences, skew
from skyledger.operators.coverage import find_missing_keys
from skyledger.operators.joins import join_nearest_in_time
from skyledger.operators.paging import with_pages
from tests.support import get_physical_plan, collect_sorted_tuples

BLOCK_LENGTHS = [1, 7, 10_000]


@pytest.fixture(scope="module")
def series():
    rng = random.Random(3)
    row_counts = {"hot": 300, "warm": 25, "single": 1}
    return [
        (key, time, rng.choice([1, 1, 1, 2, None]))
        for key, row_count in row_counts.items()
        for time in sorted(rng.sample(range(-200, 200), row_count))
    ]


@pytest.fixture(scope="module")
def rows(spark, series):
    return spark.createDataFrame(
        series, "key string, time bigint, value bigint"
    ).checkpoint()


@pytest.fixture
def without_coalescing(spark):
    """Disable AQE coalescing so shuffle partitions stay separate, as they do on large datasets."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def ordered_window():
    return Window.partitionBy("key").orderBy("time")


def blocks(length):
    return F.floor(F.col("time") / length)


@pytest.mark.parametrize("length", BLOCK_LENGTHS)
def test_with_next_matches_lead_across_blocks(rows, length):
    result = sequences.with_next(rows, ["key"], ["time"], blocks(length), ["time"])
    expected = rows.withColumn("following", F.lead("time").over(ordered_window()))
    assert collect_sorted_tuples(
        result, *rows.columns, "next.time"
    ) == collect_sorted_tuples(expected)


@pytest.mark.parametrize("length", BLOCK_LENGTHS)
def test_preceding_sum_accumulates_across_blocks(rows, length):
    result = sequences.with_preceding_sum(
        rows, ["key"], ["time"], blocks(length), F.col("value"), "sum"
    )
    window = ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    assert collect_sorted_tuples(result) == collect_sorted_tuples(
        rows, "*", F.zeroifnull(F.sum("value").over(window))
    )


@pytest.mark.parametrize("length", BLOCK_LENGTHS)
def test_preceding_max_excludes_rows_with_same_timestamp(rows, length):
    tied_df = rows.select("key", blocks(3).alias("time"), F.hash("time").alias("value"))
    result = sequences.with_preceding_max(
        tied_df, ["key"], tied_df.time, blocks(length), tied_df.value, "max"
    )
    window = ordered_window().rangeBetween(Window.unboundedPreceding, -1)
    assert collect_sorted_tuples(result) == collect_sorted_tuples(
        tied_df, "*", F.max("value").over(window)
    )


@pytest.mark.parametrize("min_length", [1, 4])
@pytest.mark.parametrize("length", BLOCK_LENGTHS)
def test_runs_merge_across_block_boundaries_and_split_on_value_change(
    rows, series, length, min_length
):
    all_runs = [
        (*key, list(run)) for key, run in groupby(series, lambda row: (row[0], row[2]))
    ]
    expected = [
        (key, value, run[0][1], run[-1][1], len(run)) for key, value, run in all_runs
    ]
    result = sequences.runs(
        rows, ["key"], F.col("time"), blocks(length), ["value"], min_length
    )
    assert Counter(collect_sorted_tuples(result)) == Counter(
        run for run in expected if run[-1] >= min_length
    )


@pytest.mark.parametrize("tolerance", [0, 3000, 10**6])
def test_nearest_time_join_prefers_earlier_timestamp_on_tie(spark, series, tolerance):
    right_rows = [(key, time * 6000) for key, time, _ in series]
    left_rows = [
        (key, time * 3000)
        for key in ("hot", "warm", "other")
        for time in range(-450, 450)
    ]
    expected = []
    for key, time in left_rows:
        candidates = [
            (abs(right_time - time), right_time)
            for right_key, right_time in right_rows
            if right_key == key
        ]
        if candidates and min(candidates)[0] <= tolerance:
            expected.append((key, time, min(candidates)[1]))

    input_dfs = [
        spark.createDataFrame(data, "key string, time bigint")
        for data in (left_rows, right_rows)
    ]
    result = join_nearest_in_time(*input_dfs, "key", "time", tolerance)
    assert collect_sorted_tuples(result, "key", "time", "nearest.time") == sorted(
        expected
    )


def test_ties_share_a_rank_and_nulls_rank_last(rows, without_broadcasts):
    cities = rows.selectExpr("concat(key, time) AS name", "value", "time / 8 AS temp")
    result = ranking.with_descending_ranks(
        cities, {"by_value": "value", "by_temp": "temp"}, "name"
    )
    global_window = Window.partitionBy(F.lit(0))
    ranks = [
        F.rank().over(global_window.orderBy(F.desc(column)))
        for column in ("value", "temp")
    ]
    assert collect_sorted_tuples(result) == collect_sorted_tuples(cities, "*", *ranks)
    assert "SinglePartition" not in get_physical_plan(result)


def test_ranks_follow_custom_sort_order_across_range_partitions(
    rows, without_coalescing
):
    pairs = rows.select("key", blocks(5).alias("day"))
    order = [F.desc("day"), F.asc("key")]
    result = pairs.join(
        ranking.rank_distinct_values(pairs, pairs.columns, order), pairs.columns
    )
    rank = F.rank().over(Window.partitionBy(F.lit(0)).orderBy(*order))
    assert collect_sorted_tuples(result) == collect_sorted_tuples(pairs, "*", rank)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("spread_by", ["time", "key"])
def test_salted_join_distributes_hot_key_and_matches_regular_join(
    spark, rows, without_broadcasts, without_coalescing, how, spread_by
):
    lookup = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("single", 3)], "key string, found int"
    )
    result = skew.skew_join(
        rows.repartition(32, "time"), lookup, ["key"], [spread_by], how
    )
    partition_sizes = Counter(collect_sorted_tuples(result, F.spark_partition_id()))
    assert collect_sorted_tuples(result) == collect_sorted_tuples(
        rows.join(lookup, "key", how)
    )
    assert "Broadcast" not in get_physical_plan(result)
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_lookup_is_broadcast_only_within_size_threshold(spark, rows):
    def get_join_plan(lookup_size):
        return get_physical_plan(
            skew.skew_join(
                rows, spark.range(lookup_size).toDF("time"), ["time"], ["key"]
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(10) and "_salt" not in get_join_plan(10)
    assert "_salt" in get_join_plan(10**9)


def test_only_small_inputs_are_repartitioned(spark):
    assert "Exchange" in get_physical_plan(
        skew.repartition_if_small(spark.range(100, numPartitions=1), "id")
    )
    assert "Exchange" not in get_physical_plan(
        skew.repartition_if_small(spark.range(10**10), "id")
    )


def test_key_is_missing_unless_key_or_alias_is_present(spark):
    names = [("a", "x"), ("b", "b"), ("c", None)]
    expected = spark.createDataFrame(names, "key string, alias string")
    days = spark.createDataFrame([(1,), (2,)], "day int")
    observed = spark.createDataFrame(
        [("a", 1), ("x", 2), ("b", 2), ("b", 3)], "key string, day int"
    )
    missing = find_missing_keys(expected, days, observed, "key", ["alias"])
    assert collect_sorted_tuples(missing, "key", "day") == [
        ("b", 1),
        ("c", 1),
        ("c", 2),
    ]


def test_pagination_fills_pages_in_sort_order(rows, without_coalescing):
    result = with_pages(rows, ["key"], "time", page_size=30)
    page_count = F.ceil(F.count("*").over(Window.partitionBy("key")) / 30)
    assert collect_sorted_tuples(result) == collect_sorted_tuples(
        rows, "*", page_count, F.ceil(F.row_number().over(ordered_window()) / 30)
    )

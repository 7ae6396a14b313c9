"""A nearest-timestamp (as-of) join, which Spark does not provide."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import WEEK, time_bucket


def join_nearest_in_time(
    targets: DataFrame,
    candidates: DataFrame,
    join_key: str,
    epoch_column: str,
    tolerance: int,
) -> DataFrame:
    """Add `nearest`, the closest candidate with the same key within `tolerance` seconds.

    Unmatched targets are dropped, and ties go to the earlier candidate. Each side must have at
    most one row per key and second. The two sides are unioned and sorted in weekly blocks, so no
    target-candidate pairs are generated and no window partition exceeds about a week of one key.
    """
    time = F.col(epoch_column)
    overlapping_blocks = F.sequence(
        time_bucket(time - tolerance, WEEK), time_bucket(time + tolerance, WEEK)
    )
    candidates_by_block = candidates.select(
        join_key,
        epoch_column,
        F.explode(overlapping_blocks).alias("_block"),
        F.struct(*candidates.drop(join_key).columns).alias("_offer"),
    )
    timeline = targets.withColumn("_block", time_bucket(time, WEEK)).unionByName(
        candidates_by_block, allowMissingColumns=True
    )
    is_target = F.col("_offer").isNull()
    window = Window.partitionBy(join_key, "_block").orderBy(time, is_target)
    adjacent_candidates = {
        "_before": F.expr("lag(_offer) IGNORE NULLS").over(window),
        "_after": F.expr("lead(_offer) IGNORE NULLS").over(window),
    }
    beyond_tolerance = F.lit(tolerance + 1)
    gap_before = F.coalesce(time - F.col("_before")[epoch_column], beyond_tolerance)
    gap_after = F.coalesce(F.col("_after")[epoch_column] - time, beyond_tolerance)
    nearest = F.when(gap_before <= gap_after, F.col("_before")).otherwise(
        F.col("_after")
    )
    return (
        timeline.withColumns(adjacent_candidates)
        .filter(is_target & (F.least(gap_before, gap_after) <= tolerance))
        .select(*targets.columns, nearest.alias("nearest"))
    )

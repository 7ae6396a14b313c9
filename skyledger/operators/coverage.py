"""Completeness checks that find expected keys missing from a dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_missing_keys(
    expected: DataFrame,
    slots: DataFrame,
    actual: DataFrame,
    key: str,
    aliases: Sequence[str] = (),
) -> DataFrame:
    """Pair each `expected` row with every slot for which its `key` is missing from `actual`.

    A match on any of the `aliases` columns also counts as present. Slots are dates or scheduled
    runs, so their number is bounded by the calendar, and each key is shuffled once with the set of
    slots it appears in. Only the missing combinations are exploded into rows.
    """
    slot = F.struct(*slots.columns)
    slots_by_key = actual.groupBy(key).agg(F.collect_set(slot).alias("_filled"))
    joined = expected
    missing_slots = slots.agg(F.collect_set(slot)).scalar()
    for join_key in (key, *aliases):
        joined = joined.join(
            slots_by_key.toDF(join_key, f"_by_{join_key}"), join_key, "left"
        )
        missing_slots = F.array_except(
            missing_slots, F.coalesce(f"_by_{join_key}", F.array())
        )
    return joined.withColumn("_open", missing_slots).select(
        *expected.columns, F.inline("_open")
    )

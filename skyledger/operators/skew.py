"""Helpers that balance work across tasks when keys are skewed or the input is one small file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import MINUTE, WEEK
from skyledger.session import SHUFFLE_PARTITIONS_CONF

# A key is hot if it has more than 1 / MAX_HOT_KEYS of the rows, which bounds the hot key count.
MAX_HOT_KEYS = 1000

# Per-key row count column that `estimate_hot_key_fraction` reads from pre-aggregated input.
KEY_ROWS = "_key_rows"

# Salts are hashed to partitions, so an even distribution needs several per partition.
_SALTS_PER_PARTITION = 16

# The minimum file split size that Spark assigns to a task.
_SMALLEST_SPLIT_BYTES = 4 * 1024**2


def estimate_hot_key_fraction(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return an expression for a hot key's estimated fraction of `df`, or null for other keys.

    Builds a fixed-size frequent-items sketch in one pass over the keys. If `df` already has
    per-key counts in a `KEY_ROWS` column, those are used instead.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    if KEY_ROWS in df.columns:
        fraction = F.col(KEY_ROWS) / df.agg(F.sum(KEY_ROWS)).scalar()
        hot_keys = (
            df.filter(fraction * MAX_HOT_KEYS > 1)
            .select(F.expr(hash_sql), fraction)
            .collect()
        )
    else:
        total, sketch = df.selectExpr(
            "count(*)", f"approx_top_k({hash_sql}, {MAX_HOT_KEYS})"
        ).first()
        hot_keys = [
            (key_hash, count / total)
            for key_hash, count in sketch
            if count * MAX_HOT_KEYS > total
        ]
    if not hot_keys:
        return F.lit(None).cast("double")
    fractions = {f"{key_hash}L": fraction for key_hash, fraction in hot_keys}
    entries = ", ".join(
        f"{key_hash}, {fraction!r}D" for key_hash, fraction in fractions.items()
    )
    return F.expr(
        f"if({hash_sql} IN ({', '.join(fractions)}), map({entries})[{hash_sql}], NULL)"
    )


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with regular keys, which each fit in one task, and rows with hot keys."""
    is_hot = estimate_hot_key_fraction(df, keys).isNotNull()
    return df.filter(~is_hot), df.filter(is_hot)


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Perform an inner or left join that tolerates arbitrary key skew in `df`.

    A lookup within the session's broadcast threshold is broadcast, so `df` is not shuffled.
    Otherwise, each hot key is salted in proportion to its frequency, and only the lookup rows of
    hot keys are replicated. The salt hashes `salt_columns` and the source partition id, which also
    spreads exact duplicates and is deterministic across task retries. With `distinct`, duplicates
    are dropped instead, reusing the join's shuffle. If `df` is expensive to compute, pass its
    source table as `counted` to detect the hot keys there.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Only inner and left joins can be salted, not {how!r}")
    if _estimated_bytes(lookup) <= _broadcast_threshold(lookup):
        return (df.distinct() if distinct else df).join(
            F.broadcast(lookup), list(join_keys), how
        )

    total_salts = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF)
    )
    fraction = estimate_hot_key_fraction(df if counted is None else counted, join_keys)
    salts_per_key = F.coalesce(F.ceil(fraction * total_salts), F.lit(1))
    source_partition = F.lit(0) if distinct else F.spark_partition_id()
    salted = df.withColumn(
        "_salt", F.pmod(F.hash(*salt_columns, source_partition), salts_per_key)
    )
    if distinct:
        salted = salted.repartition(*join_keys, "_salt").distinct()
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def anti_join(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti join `df` on all columns of `excluded`, which is usually small and narrow.

    If `excluded` is within the broadcast threshold, `df` is not shuffled; otherwise this is a
    regular anti join. Spark estimates `excluded` to be as large as its source, so its size is
    measured when that estimate exceeds the threshold.
    """
    threshold = _broadcast_threshold(df)
    row_bytes = F.octet_length(F.concat_ws(" ", *excluded.columns)) + 16 * len(
        excluded.columns
    )
    total_bytes = F.zeroifnull(F.sum(row_bytes))
    can_broadcast = (
        _estimated_bytes(excluded) <= threshold
        or excluded.agg(total_bytes).first()[0] <= threshold
    )
    return df.join(
        F.broadcast(excluded) if can_broadcast else excluded,
        excluded.columns,
        "left_anti",
    )


def balanced_time_blocks(df: DataFrame, keys: Sequence[str], seconds: Column) -> Column:
    """Return time blocks for a window by `keys`: weekly by default, shorter for hotter keys."""
    hot_block_seconds = (
        F.ceil(WEEK / MINUTE / MAX_HOT_KEYS / estimate_hot_key_fraction(df, keys))
        * MINUTE
    )
    return F.floor(seconds / F.coalesce(hot_block_seconds, F.lit(WEEK)))


def balanced_fetch_blocks(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return blocks like `balanced_time_blocks`, for raw rows ordered by `dt`, then `ingested_at`.

    A stuck observation can be refetched indefinitely, and blocks based on `dt` alone cannot split
    those rows. A key's hot weeks are therefore subdivided by observation and fetch minute.
    """
    week_sql = f"floor(dt / {WEEK})"
    is_hot = estimate_hot_key_fraction(df, [*keys, week_sql]).isNotNull()
    fetch_block = F.struct("dt", F.date_trunc("minute", "ingested_at").alias("minute"))
    return F.struct(
        F.expr(week_sql).alias("week"), F.when(is_hot, fetch_block).alias("fetch")
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across all cores only if it is too small to give each core a split.

    Documents compress so well that a few megabytes can take a single core seconds to parse.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or _estimated_bytes(df) >= cores * _SMALLEST_SPLIT_BYTES:
        return df
    return df.repartition(cores, *keys)


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()

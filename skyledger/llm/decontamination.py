"""Benchmark contamination detection, tolerant of case, punctuation and spelling differences.

The benchmark is indexed in size-limited slices. Each index is broadcast and matched against all
texts without a shuffle. Only the leaks are materialized between slices, never the corpus.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.qgrams import EditBudget, PassageIndex
from skyledger.llm.sieve import split_by_membership
from skyledger.llm.tasks import (
    apply_text_udf,
    portions,
    broadcast_model,
    to_struct_array,
    sanitize_text,
)
from skyledger.operators.frames import union_all
from skyledger.session import materialize

INDEX_BYTES = 4 * 1024**2

_LEAKS_SCHEMA = "array<struct<item_id bigint, start bigint, end bigint, edits bigint>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    budget: EditBudget = EditBudget(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return each row as a `document` struct, with one `leaks` entry per matched benchmark item.

    `benchmark` must have `item_id` and `text` columns. Each leak holds the `item_id`, the character
    span from the `start` of the first matching passage to the `end` of the last, and the minimum
    `edits` across those passages. Null and empty texts never match on either side. Duplicate
    benchmark rows count once, and items with a shared or null id are still matched. If the
    benchmark is empty, every `leaks` array is empty.
    """
    text = sanitize_text("document.text")
    hashed_df = docs.select(F.struct("*").alias("document")).withColumn(
        "digest", F.sha2(text, 256)
    )
    slice_leaks = F.array().cast(_LEAKS_SCHEMA)
    leak_dfs = []
    for slice_idx, items in enumerate(_iter_benchmark_slices(benchmark, index_bytes)):
        if slice_idx:
            leaks_df = hashed_df.select("digest", slice_leaks.alias("leaks")).filter(
                F.size("leaks") > 0
            )
            leak_dfs.append(materialize(leaks_df.dropDuplicates(["digest"])))
        index = broadcast_model(
            docs.sparkSession, (items["item_id"], PassageIndex(items["text"], budget))
        )
        slice_leaks = apply_text_udf(partial(_match_leaks, index), _LEAKS_SCHEMA, text)
    leaks = F.sort_array(F.concat("leaks", slice_leaks)).alias("leaks")
    return _with_stored_leaks(hashed_df, leak_dfs).select("document", leaks)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, budget: EditBudget = EditBudget()
) -> DataFrame:
    """Drop rows that contain a benchmark passage, preserving the input columns."""
    return (
        find_leaks(docs, benchmark, budget)
        .filter(F.size("leaks") == 0)
        .select("document.*")
    )


def _with_stored_leaks(df: DataFrame, leak_dfs: list[DataFrame]) -> DataFrame:
    """Join the `leaks` from previous slices on `digest`. Most rows bypass the join."""
    empty_leaks = F.array().cast(_LEAKS_SCHEMA)
    if not leak_dfs:
        return df.withColumn("leaks", empty_leaks)
    merged_leaks = F.flatten(F.collect_list("leaks")).alias("leaks")
    leaks_df = materialize(union_all(leak_dfs).groupBy("digest").agg(merged_leaks))
    clean_df, candidates_df = split_by_membership(df, leaks_df, "digest")
    joined_df = union_all(
        [clean_df, candidates_df.join(leaks_df, "digest", "left")], fill_missing=True
    )
    return joined_df.withColumn("leaks", F.coalesce("leaks", empty_leaks))


def _iter_benchmark_slices(
    benchmark: DataFrame, index_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Collect one hash bucket at a time, yielding slices of up to `index_bytes` or a single item."""
    items_df = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    )
    total_bytes = items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = math.ceil(total_bytes / index_bytes)
    for bucket in range(num_buckets):
        bucket_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_buckets)) == bucket
        )
        for batch in (
            bucket_df.filter("text != ''")
            .distinct()
            .toArrow()
            .combine_chunks()
            .to_batches()
        ):
            yield from (
                batch[rows]
                for rows in portions(batch["text"], index_bytes, row_bytes=8)
            )


def _match_leaks(shared: Broadcast, texts: pa.Array) -> pa.ListArray:
    item_ids, index = shared.value
    by_item = index.search(texts).group_by(["text", "item"], use_threads=False)
    table = by_item.aggregate(
        [("start", "min"), ("end", "max"), ("edits", "min")]
    ).sort_by("text")
    matches = {name: table[name].to_numpy() for name in table.column_names}
    leaks = to_struct_array(
        item_id=item_ids.take(matches["item"]),
        start=matches["start_min"],
        end=matches["end_max"],
        edits=matches["edits_min"],
    )
    offsets = np.searchsorted(matches["text"], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), leaks)

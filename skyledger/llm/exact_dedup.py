"""Exact deduplication using counting quotient filters, verified by byte comparison.

Each partition counts its text fingerprints in one filter per segment of the fingerprint space.
A single task then merges each segment's filters. Texts whose fingerprint occurs once are unique
and need no shuffle; only the remaining candidates are compared byte by byte.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import run_offsets
from skyledger.llm.quotient_filter import QuotientFilter
from skyledger.llm.sieve import split_by_membership
from skyledger.llm.tasks import Batches
from skyledger.session import SHUFFLE_PARTITIONS_CONF, materialize

# Target number of fingerprints a task holds in memory when building or merging filters.
_FINGERPRINTS_PER_TASK = 2_000_000

_FILTER_SCHEMA = """segment bigint, quotient_bits bigint, occupieds binary, runends binary,
    remainders binary, counted binary, counters binary"""


def mark_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return each row as a `document` struct with `keep_id`, `group_size` and a `kept` flag.

    Rows are grouped by byte-identical text, treating null as empty. Exactly one row per group is
    kept, even if entire rows are duplicated: the one with the largest id, with null ids lowest.
    Lowering `fingerprint_bits` produces more candidates to compare but never changes the result.
    """
    fingerprint = F.shiftleft(F.xxhash64(_text_to_bytes("text")), 64 - fingerprint_bits)
    hashed_df = docs.select(
        F.struct("*").alias("document"), fingerprint.alias("fingerprint")
    )
    duplicates_df = materialize(
        _find_duplicate_fingerprints(hashed_df.select("fingerprint"), fingerprint_bits)
    )
    unmatched_df, candidates_df = split_by_membership(
        hashed_df, duplicates_df, "fingerprint"
    )
    unique_df = unmatched_df.unionByName(
        candidates_df.join(duplicates_df, "fingerprint", "left_anti")
    ).select(
        "document",
        F.col("document.doc_id").alias("keep_id"),
        F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"),
    )
    return unique_df.unionByName(
        _compare_bytes(candidates_df.join(duplicates_df, "fingerprint", "left_semi"))
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by `mark_exact_duplicates`, preserving the input columns."""
    return mark_exact_duplicates(docs).filter("kept").select("document.*")


def _find_duplicate_fingerprints(fingerprints_df: DataFrame, bits: int) -> DataFrame:
    num_partitions = int(fingerprints_df.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF))
    segments = max(
        num_partitions, math.ceil(fingerprints_df.count() / _FINGERPRINTS_PER_TASK)
    )
    filters_df = fingerprints_df.mapInArrow(
        partial(_build_filters, segments, bits), _FILTER_SCHEMA
    )
    return filters_df.groupBy("segment").applyInArrow(
        _merge_filters, "fingerprint bigint"
    )


def _compare_bytes(candidates_df: DataFrame) -> DataFrame:
    """Group candidates by their exact bytes and mark one row per group as kept.

    Partial aggregation reduces a large group to one row per partition before the shuffle. The
    groups are materialized so that both sides of the join are plain shuffles, which lets adaptive
    query execution split skewed partitions.
    """
    numbered_df = materialize(
        candidates_df.withColumn("serial", F.monotonically_increasing_id())
    )
    keyed_df = numbered_df.withColumn("bytes", _text_to_bytes("document.text"))
    groups_df = keyed_df.groupBy("fingerprint", "bytes").agg(
        F.max(F.struct("document.doc_id", "serial")).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    return keyed_df.join(materialize(groups_df), ["fingerprint", "bytes"]).select(
        "document",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("serial") == F.col("keeper.serial")).alias("kept"),
    )


def _text_to_bytes(text_col: str) -> Column:
    return F.coalesce(text_col, F.lit("")).cast("binary")


def _build_filters(segments: int, bits: int, batches: Batches) -> Batches:
    for fingerprints in _buffer_fingerprints(batches):
        segment_ids = (fingerprints >> (64 - bits)) % segments
        order = np.argsort(segment_ids)
        groups = [
            order[start:stop]
            for start, stop in pairwise(run_offsets(segment_ids[order]))
        ]
        filters = {
            segment_ids[group[0]]: QuotientFilter.build(fingerprints[group])
            for group in groups
        }
        yield pa.RecordBatch.from_pylist(
            [
                {"segment": int(segment_id), **qf._asdict()}
                for segment_id, qf in filters.items()
            ]
        )


def _buffer_fingerprints(batches: Batches) -> Iterator[np.ndarray]:
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy().view(np.uint64))
        if sum(map(len, buffer)) >= _FINGERPRINTS_PER_TASK:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _merge_filters(filters: pa.Table) -> pa.Table:
    partial_filters = [
        QuotientFilter(**row) for row in filters.drop_columns("segment").to_pylist()
    ]
    fingerprints, counts = QuotientFilter.merge(partial_filters).items()
    return pa.table({"fingerprint": fingerprints[counts > 1].view(np.int64)})

"""Similarity linking within groups of any size, without enumerating all pairs."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import owners, run_offsets, slice_by_size
from skyledger.llm.tasks import Batches
from skyledger.operators.components import find_local_roots
from skyledger.session import materialize

# Takes payloads and tile offsets, and returns row index pairs that connect all similar rows
# within each tile.
Comparison = Callable[[pa.Array, np.ndarray], np.ndarray]

_ROWS_PER_CALL = 4096
_COMPARISON_SCHEMA = "a bigint, b bigint, group bigint"


def link_groups(members: DataFrame, compare: Comparison) -> DataFrame:
    """Return edges (`a`, `b`) that connect directly or transitively similar members of each group.

    `members` must have the columns `group`, `node`, `payload`, `pivot` (the group's smallest node)
    and `blocks` (how many blocks to split the group into). No task compares more than two blocks.

    The first pass compares each block with itself and with the pivot. This resolves small groups,
    and large groups of mutually similar members, in linear time. The second pass compares members
    not connected to the pivot with all other blocks, so that no connection is missed.
    """
    assigned_df = members.withColumn("home", _block(F.col("blocks")))
    is_pivot = F.col("node") == F.col("pivot")
    block_ids = F.when(is_pivot, _index_sequence("blocks")).otherwise(F.array("home"))
    first_pass_df = assigned_df.withColumn("block", F.explode(block_ids)).withColumn(
        "portion", F.lit(0)
    )
    results_df = materialize(
        _compare_tiles(first_pass_df, is_pivot & (F.col("blocks") > 1), compare)
    )
    edges_df = results_df.filter("b IS NOT NULL").select("a", "b")

    unmatched_df = results_df.filter("b IS NULL").select(
        "group", F.col("a").alias("node")
    )
    if unmatched_df.isEmpty():
        return edges_df
    second_pass_df = _build_unmatched_tiles(
        assigned_df.filter("blocks > 1"), unmatched_df
    )
    # The edges chosen for a component depend on row order, so materialize them: a task must not
    # be recomputed once part of its output has been read.
    extra_edges_df = materialize(_compare_tiles(second_pass_df, F.lit(False), compare))
    return edges_df.unionByName(extra_edges_df.select("a", "b"))


def _build_unmatched_tiles(members: DataFrame, unmatched_df: DataFrame) -> DataFrame:
    """Split a group's unmatched members into block-sized portions and pair each with every block."""
    flagged_df = members.join(
        unmatched_df.withColumn("stray", F.lit(True)), ["group", "node"], "left"
    )
    flagged_df = materialize(flagged_df)
    num_portions = F.ceil(F.max("blocks") * F.count("stray") / F.count("*")).alias(
        "portions"
    )
    portions_df = materialize(
        flagged_df.groupBy("group").agg(num_portions).filter("portions > 0")
    )

    def make_tile(block: Column, portion: Column) -> Column:
        return F.struct(block.alias("block"), portion.alias("portion"))

    portion_id = _block(F.col("portions"))
    block_tiles = F.transform(
        _index_sequence("portions"), lambda portion: make_tile(F.col("home"), portion)
    )
    portion_tiles = F.transform(
        _index_sequence("blocks"), lambda block: make_tile(block, portion_id)
    )
    tiles = F.when(F.col("stray"), F.concat(block_tiles, portion_tiles)).otherwise(
        block_tiles
    )
    return flagged_df.join(portions_df, "group").select("*", F.inline(tiles))


def _block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks)


def _index_sequence(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(count_col) - 1)


def _compare_tiles(df: DataFrame, is_anchor: Column, compare: Comparison) -> DataFrame:
    """Return edges, plus a row with null `b` for each member not connected to its tile's anchor.

    Small groups with the same pivot share most members. Co-locating them in one task lets their
    payloads compress in the shuffle and emits each edge once, regardless of the partition count.
    """
    tile_id = F.xxhash64("group", "block", "portion").alias("tile")
    partition_key = (
        F.when(F.col("blocks") == 1, F.col("pivot")).otherwise(tile_id).alias("task")
    )
    tiled_df = df.select(
        partition_key, tile_id, "group", "node", "payload", is_anchor.alias("is_anchor")
    )
    sorted_df = tiled_df.repartition("task").sortWithinPartitions("task", "tile")
    return sorted_df.mapInArrow(partial(_compare_batches, compare), _COMPARISON_SCHEMA)


def _compare_batches(compare: Comparison, batches: Batches) -> Batches:
    for batch in _rebatch_by_tile(batches):
        tile_offsets = run_offsets(batch["tile"].to_numpy())
        nodes, node_idx = np.unique(batch["node"].to_numpy(), return_inverse=True)
        roots = find_local_roots(
            len(nodes), node_idx[compare(batch["payload"], tile_offsets)]
        )
        is_child = roots != np.arange(len(nodes))
        null_groups = pa.nulls(is_child.sum(), pa.int64())
        yield pa.record_batch(
            {"a": nodes[is_child], "b": nodes[roots[is_child]], "group": null_groups}
        )

        tile_idx = owners(np.diff(tile_offsets))
        anchors = np.flatnonzero(batch["is_anchor"].to_numpy(zero_copy_only=False))
        anchor_roots = np.full(len(tile_offsets), -1)
        anchor_roots[tile_idx[anchors]] = roots[node_idx[anchors]]
        unmatched = batch.filter(
            (anchor_roots[tile_idx] >= 0) & (anchor_roots[tile_idx] != roots[node_idx])
        )
        null_targets = pa.nulls(len(unmatched), pa.int64())
        yield pa.record_batch(
            {"a": unmatched["node"], "b": null_targets, "group": unmatched["group"]}
        )


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile spans two batches."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        starts = run_offsets(rows["tile"].to_numpy())[:-1]
        for tile_slice in slice_by_size(np.diff(starts), _ROWS_PER_CALL):
            yield rows[starts[tile_slice.start] : starts[tile_slice.stop]]
        pending = rows[starts[-1] :]
    if pending is not None:
        yield pending

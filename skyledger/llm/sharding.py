"""Size-balanced sharding using a fixed number of virtual slots.

Each record hashes to a slot, and a small versioned map assigns slots to shards. Rebalancing updates
the map, so only records in reassigned slots move. Identical texts share a slot, and thus a shard,
unless that slot alone exceeds the mean shard size. Records in such hot slots are salted by id.
"""

import uuid
from dataclasses import astuple, dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.frames import create_literal_df
from skyledger.sources.folders import Location

VIRTUAL_SLOTS = 4096

_ID_BYTES = 8
_UNASSIGNED = -1
_MAP_COLUMNS = {
    "version": "int",
    "shards": "int",
    "owners": "array<int>",
    "scattered": "array<int>",
}


@dataclass(frozen=True)
class SlotMap:
    """A slot-to-shard mapping, plus the hot slots whose records are salted across all slots."""

    version: int
    shards: int
    owners: list[int]
    scattered: list[int]

    @classmethod
    def load(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> Self:
        """Load a saved version of the map, defaulting to the latest."""
        location = Location(spark, map_dir)
        if version is None:
            versions = location.names("version-")
            if not versions:
                raise FileNotFoundError(f"No slot map is stored in {map_dir}")
            version = max(map(int, versions))
        return cls(
            **spark.read.parquet((location / f"version-{version}").uri).first().asDict()
        )

    def save(self, spark: SparkSession, map_dir: str) -> None:
        """Save this version alongside earlier ones. It is committed atomically and only once."""
        location = Location(spark, map_dir)
        staging_dir = location / f"_draft-{uuid.uuid4().hex}"
        create_literal_df(spark, [astuple(self)], _MAP_COLUMNS).write.parquet(
            staging_dir.uri
        )
        staging_dir.rename(location / f"version-{self.version}")

    def slot(self) -> Column:
        """Return an expression for a record's virtual slot."""
        num_slots = F.lit(len(self.owners))
        base_slot = F.pmod("text_hash", num_slots)
        salted_slot = F.when(
            base_slot.isin(self.scattered), F.pmod("record_hash", num_slots)
        )
        return salted_slot.otherwise(base_slot).cast("int")

    def shard(self) -> Column:
        """Return an expression for a record's shard."""
        owners = F.from_json(F.lit(str(self.owners)), "array<int>")
        return F.get(owners, self.slot())


def to_shard_records(docs: DataFrame) -> DataFrame:
    """Wrap each row in a `document` struct and add its `size` and the two sharding hashes.

    The size is the UTF-8 byte length of the text (zero if null) plus eight bytes for the id. Null
    and duplicate ids are hashed like any other.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.struct("*").alias("document"),
        (F.octet_length(text).cast("bigint") + _ID_BYTES).alias("size"),
        F.xxhash64(text).alias("text_hash"),
        F.xxhash64(F.xxhash64(text), "doc_id").alias("record_hash"),
    )


def plan_shards(
    records: DataFrame, num_shards: int, num_slots: int = VIRTUAL_SLOTS
) -> SlotMap:
    """Build the initial slot map. If there are no records, slots are assigned round-robin."""
    return rebalance(records, SlotMap(0, num_shards, [_UNASSIGNED] * num_slots, []))


def rebalance(
    records: DataFrame,
    current: SlotMap,
    num_shards: int | None = None,
    tolerance: float = 0.01,
) -> SlotMap:
    """Build the next version of the slot map after the records or the shard count change.

    Slots move only until every shard is within `tolerance` of the mean, or no move reduces skew.
    """
    num_shards = current.shards if num_shards is None else num_shards
    if not 0 < num_shards <= len(current.owners):
        raise ValueError(
            f"The number of shards must be from 1 to {len(current.owners)}"
        )
    sizes = compute_slot_sizes(records, current)
    hot_slots = set(np.flatnonzero(sizes > sizes.sum() / num_shards).tolist()) - set(
        current.scattered
    )
    if hot_slots:
        current = replace(current, scattered=sorted([*current.scattered, *hot_slots]))
        sizes = compute_slot_sizes(records, current)
    owners = _assign_unowned_slots(np.array(current.owners), sizes, num_shards)
    owners = _rebalance_slots(owners, sizes, num_shards, tolerance)
    return SlotMap(current.version + 1, num_shards, owners.tolist(), current.scattered)


def compute_slot_sizes(records: DataFrame, slot_map: SlotMap) -> np.ndarray:
    """Return the total size in bytes of each virtual slot."""
    sizes = np.zeros(len(slot_map.owners), np.int64)
    for slot, size in records.groupBy(slot_map.slot()).agg(F.sum("size")).collect():
        sizes[slot] = size
    return sizes


def place(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Return each record's `document`, `size`, `virtual_slot`, `shard` and `position` in the shard.

    Positions are contiguous from 0 and follow hash order, which spreads duplicates apart. Each
    shard is split into buckets (`lane`) that are numbered in parallel, then offset by the row count
    of the preceding buckets. There are no more buckets than slots, which bounds the broadcast size.
    """
    buckets_per_shard = len(slot_map.owners) // slot_map.shards
    assigned = records.withColumns(
        {
            "virtual_slot": slot_map.slot(),
            "shard": slot_map.shard(),
            "lane": F.pmod(F.xxhash64("record_hash"), F.lit(buckets_per_shard)),
        }
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    offsets = (
        assigned.groupBy("shard", "lane")
        .count()
        .withColumn("start", running_count - F.col("count"))
    )
    row_index = (
        F.row_number().over(Window.partitionBy("shard", "lane").orderBy("record_hash"))
        - 1
    )
    return assigned.join(F.broadcast(offsets), ["shard", "lane"]).select(
        "document",
        "size",
        "virtual_slot",
        "shard",
        (F.col("start") + row_index).alias("position"),
    )


def write_shards(records: DataFrame, slot_map: SlotMap, output_dir: str) -> None:
    """Write documents to a new directory, partitioned by `shard`, using multiple tasks per shard."""
    assigned = records.select(
        "document",
        slot_map.slot().alias("virtual_slot"),
        slot_map.shard().alias("shard"),
    )
    assigned.repartitionByRange("shard", "virtual_slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _assign_unowned_slots(
    owners: np.ndarray, sizes: np.ndarray, num_shards: int
) -> np.ndarray:
    """Assign unowned slots to the smallest shard, largest first. Balance empty slots by count."""
    owners = owners.copy()
    is_assigned = (owners != _UNASSIGNED) & (owners < num_shards)
    shard_sizes = np.bincount(owners[is_assigned], sizes[is_assigned], num_shards)
    slot_counts = np.bincount(owners[is_assigned], minlength=num_shards)
    for slot in sorted(np.flatnonzero(~is_assigned), key=lambda slot: -sizes[slot]):
        owners[slot] = np.argmin(shard_sizes if sizes[slot] else slot_counts)
        shard_sizes[owners[slot]] += sizes[slot]
        slot_counts[owners[slot]] += 1
    return owners


def _rebalance_slots(
    owners: np.ndarray, sizes: np.ndarray, num_shards: int, tolerance: float
) -> np.ndarray:
    """Move one slot at a time to the smallest shard. Each move reduces skew, so this terminates."""
    owners = owners.copy()
    mean = sizes.sum() / num_shards
    while True:
        excess = np.bincount(owners, sizes, num_shards) - mean
        target_shard = np.argmin(excess)
        gaps = np.rint(excess[owners] - excess[target_shard])
        is_skewed = np.maximum(excess[owners], -excess[target_shard]) > tolerance * mean
        movable = np.flatnonzero(
            is_skewed & (excess[owners] > 0) & (sizes > 0) & (sizes < gaps)
        )
        if not len(movable):
            return owners
        source_shard = owners[movable[np.argmax(gaps[movable])]]
        candidates = movable[owners[movable] == source_shard]
        ideal_size = min(excess[source_shard], -excess[target_shard])
        owners[candidates[np.argmin(np.abs(sizes[candidates] - ideal_size))]] = (
            target_shard
        )

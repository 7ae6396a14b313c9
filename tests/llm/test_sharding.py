"""Test shard balance, row numbering, slot map versioning and data movement during rebalancing."""

import zlib
from collections import Counter, defaultdict

import pytest

from skyledger.llm import queries
from skyledger.llm.sharding import (
    SlotMap,
    to_shard_records,
    place,
    plan_shards,
    rebalance,
    write_shards,
)
from skyledger.llm.tables import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_sorted_tuples

ROWS = [(doc_id, generate_text(doc_id, 5 + doc_id % 40)) for doc_id in range(3000)]


@pytest.fixture(scope="module")
def records(spark):
    return to_shard_records(documents(spark, ROWS))


def assert_shards_balanced_and_contiguous(rows, num_shards, tolerance):
    sizes, positions = Counter(), defaultdict(list)
    for shard, position, size in rows:
        sizes[shard] += size
        positions[shard].append(position)
    assert sorted(sizes) == list(range(num_shards))
    assert all(
        abs(size * num_shards / sizes.total() - 1) <= tolerance
        for size in sizes.values()
    )
    assert all(
        shard_positions == list(range(len(shard_positions)))
        for shard_positions in positions.values()
    )


def collect_shard_assignments(records, slot_map):
    return collect_sorted_tuples(place(records, slot_map), "shard", "position", "size")


def test_adding_shard_moves_slots_only_to_new_shard(records):
    before = plan_shards(records, 8)
    after = rebalance(records, before, 9)
    assert_shards_balanced_and_contiguous(
        collect_shard_assignments(records, before), 8, 0.002
    )
    assert_shards_balanced_and_contiguous(
        collect_shard_assignments(records, after), 9, 0.01
    )
    assert {new for old, new in zip(before.owners, after.owners) if old != new} == {8}
    assert rebalance(records, after).owners == after.owners


def test_removing_shard_reassigns_only_its_slots(records):
    before = plan_shards(records, 8)
    after = rebalance(records, before, 7)
    assert_shards_balanced_and_contiguous(
        collect_shard_assignments(records, after), 7, 0.01
    )
    assert {old for old, new in zip(before.owners, after.owners) if old != new} == {7}


def test_duplicates_are_colocated_unless_they_exceed_shard_size(spark):
    duplicates = [
        (doc_id, generate_text("hot" if doc_id >= 3010 else "few", 25))
        for doc_id in range(3000, 4500)
    ]
    records = to_shard_records(documents(spark, ROWS + duplicates))
    slot_map = plan_shards(records, 8)
    assert_shards_balanced_and_contiguous(
        collect_shard_assignments(records, slot_map), 8, 0.002
    )
    shard_by_doc_id = dict(
        collect_sorted_tuples(place(records, slot_map), "document.doc_id", "shard")
    )
    assert len({shard_by_doc_id[doc_id] for doc_id in range(3000, 3010)}) == 1
    assert len({shard_by_doc_id[doc_id] for doc_id in range(3010, 4500)}) == 8


def test_slot_map_versions_are_retained_and_never_overwritten(spark, tmp_path):
    slot_map_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        SlotMap.load(spark, slot_map_dir)
    old = SlotMap(9, 2, [0, 1, 1], [])
    new = SlotMap(10, 2, [0, 0, 1], [2])
    for slot_map in (old, new):
        slot_map.save(spark, slot_map_dir)
    assert (
        SlotMap.load(spark, slot_map_dir, 9),
        SlotMap.load(spark, slot_map_dir),
    ) == (old, new)
    with pytest.raises(OSError):
        new.save(spark, slot_map_dir)


def test_edge_case_rows_are_written_to_assigned_shards(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (1, "é" * 1_000_000)]
    records = to_shard_records(documents(spark, rows, clashing=True))
    slot_map = plan_shards(records, 3)
    write_shards(records, slot_map, str(tmp_path / "shards"))
    columns = ("document.doc_id", "document.text", "document.size", "shard")
    written_rows = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")), *columns
    )
    assert written_rows == collect_sorted_tuples(place(records, slot_map), *columns)
    expected_sizes = sorted(len((text or "").encode()) + 8 for _, text in rows)
    assert [
        size for (size,) in collect_sorted_tuples(place(records, slot_map), "size")
    ] == expected_sizes


def test_empty_input_distributes_slots_evenly(spark):
    records = to_shard_records(documents(spark, []))
    slot_map = plan_shards(records, 4)
    assert set(Counter(slot_map.owners).values()) == {1024}
    assert collect_shard_assignments(records, slot_map) == []


def test_query_returns_shard_metadata_for_every_document(spark, sample_dir):
    shards_df = queries.document_shards(spark, sample_dir)
    assert_shards_balanced_and_contiguous(
        collect_sorted_tuples(shards_df, "shard", "slot", "size"), 24, 0.01
    )
    docs = collect_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_tuples(shards_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in docs
    ]

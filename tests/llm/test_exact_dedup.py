"""Test quotient filters against exact counts, and exact deduplication against reference SQL."""

from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm import queries, statements
from skyledger.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from skyledger.llm.quotient_filter import QuotientFilter
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, collect_sorted_tuples

FINGERPRINTS = st.integers(0, 2**64 - 1) | st.sampled_from([0, 1, 2**63, 2**64 - 1])
RESULT_COLUMNS = ("document.doc_id", "keep_id", "group_size", "kept")


@given(st.lists(st.lists(FINGERPRINTS, max_size=300), min_size=1, max_size=5))
def test_filters_of_any_size_merge_losslessly(partitions):
    merged = QuotientFilter.merge(
        QuotientFilter.build(np.array(p, np.uint64)) for p in partitions
    )
    expected = sorted(
        Counter(value for partition in partitions for value in partition).items()
    )
    assert list(zip(*[column.tolist() for column in merged.items()])) == expected


def test_large_filter_is_smaller_than_raw_fingerprints():
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    quotient_filter = QuotientFilter.build(fingerprints)
    assert sum(map(len, quotient_filter[1:])) < 0.85 * fingerprints.nbytes
    assert (quotient_filter.items()[0] == np.sort(fingerprints)).all()


@pytest.mark.parametrize("bits", [64, 2])
def test_only_byte_identical_texts_are_duplicates_despite_hash_collisions(
    spark, without_broadcasts, bits
):
    long_text = generate_text(1, 200_000)
    texts = [
        "a",
        "A",
        "a ",
        "a",
        None,
        "",
        "é",
        "e\u0301",
        long_text,
        long_text + ".",
        long_text,
    ]
    marked_df = mark_exact_duplicates(documents(spark, enumerate(texts)), bits)
    keep_ids = [3, 1, 2, 3, 5, 5, 6, 7, 10, 9, 10]
    assert collect_sorted_tuples(marked_df, *RESULT_COLUMNS) == [
        (doc_id, keep_id, keep_ids.count(keep_id), doc_id == keep_id)
        for doc_id, keep_id in enumerate(keep_ids)
    ]


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [(1, "twice"), (None, "nameless")] * 2 + [(None, "x"), (-5, "x")]
    assert collect_sorted_tuples(
        mark_exact_duplicates(documents(spark, rows)), *RESULT_COLUMNS
    ) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (None, -5, 2, False),
        (-5, -5, 2, True),
        (1, 1, 2, False),
        (1, 1, 2, True),
    ]


def test_deduplication_preserves_columns_with_conflicting_names(spark):
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, *[(doc_id, "hot") for doc_id in range(500)]],
        clashing=True,
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected_ids = [None, -(2**63), 499, 9002, 9003, 9004, 9004, 9005, 2**63 - 1]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in expected_ids
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    table = duckdb.read_parquet(f"{sample_dir}/documents.parquet")
    expected = table.query("documents", statements.EXACT_DUPLICATES).fetchall()
    assert_same_rows(
        collect_sorted_tuples(queries.exact_copies(spark, sample_dir)), expected
    )

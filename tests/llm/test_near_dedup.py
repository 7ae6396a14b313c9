"""Test signature collision rates against exact similarity, and clusters against brute force."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import near_dedup, probminhash
from skyledger.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from skyledger.llm.sieve import might_contain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    replace_random_words,
)
from tests.support import get_physical_plan, collect_sorted_tuples

REPETITIVE_TEXTS = st.lists(st.sampled_from("abc"), max_size=30).map(" ".join)


def shingles_of(text, size=5):
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    )


def probability_jaccard(x, y):
    weight_pair_counts = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count
        / sum(
            n * max(Fraction(c, a), Fraction(d, b))
            for (c, d), n in weight_pair_counts.items()
        )
        for (a, b), count in weight_pair_counts.items()
        if a and b
    )


def cluster_by_brute_force(texts):
    shingles, labels = list(map(shingles_of, texts)), list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        low, high = sorted([labels[left], labels[right]])
        if low != high and probability_jaccard(
            shingles[left], shingles[right]
        ) >= Fraction(4, 5):
            labels = [low if label == high else label for label in labels]
    return [(doc_id, label, labels.count(label)) for doc_id, label in enumerate(labels)]


@settings(deadline=None)
@given(REPETITIVE_TEXTS, REPETITIVE_TEXTS)
def test_similarity_matches_reference_and_respects_upper_bound(left, right):
    shingles = probminhash.shingle(pa.array([left, right]), 2)
    expected = float(probability_jaccard(shingles_of(left, 2), shingles_of(right, 2)))
    assert probminhash.probability_jaccard(shingles, 0, 1) == pytest.approx(expected)
    assert probminhash.compute_similarity_bounds(shingles)[0, 1] >= expected - 1e-9


@pytest.mark.parametrize(
    "texts",
    [
        ("a a a a a a b c", "a b b b c d"),
        ("a", "a b"),
        (generate_text(1, 9000), generate_text(2, 3000)),
    ],
    ids=["weighted", "tiny", "long"],
)
def test_signature_collision_rate_approximates_similarity(texts):
    left, right = probminhash.compute_signatures(
        probminhash.shingle(pa.array(texts), 1), 8192
    )
    expected = float(probability_jaccard(*[shingles_of(text, 1) for text in texts]))
    assert np.mean(left == right) == pytest.approx(expected, abs=0.02)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array([generate_text(1, 50), "", generate_text(2, 60_000), "two words"])
    batch_signatures = probminhash.compute_signatures(
        probminhash.shingle(texts, 5), 192
    )
    for row, signature in enumerate(batch_signatures):
        single_signature = probminhash.compute_signatures(
            probminhash.shingle(texts[row : row + 1], 5), 192
        )
        assert (single_signature == signature).all()


@pytest.mark.parametrize("block_size", [256, 6])
def test_clusters_match_brute_force_for_any_block_size(
    spark, without_broadcasts, block_size
):
    base = generate_text("base", 150)
    passage = generate_text("passage", 60)
    chain = [generate_text("chain", 200)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], 3, seed))
    texts = [
        *[replace_random_words(base, 1 + seed % 4, seed) for seed in range(70)],
        *[f"{passage} {generate_text(seed, 5 + seed)}" for seed in range(50)],
        *[generate_text(seed, 30) for seed in range(100, 120)] * 2,
        *chain,
        chain[0].upper().replace(" ", "\n "),
        *[
            f"{generate_text('line', 9)} " * repeats + generate_text(repeats, 20)
            for repeats in (1, 30, 40)
        ],
    ]
    random.Random(0).shuffle(texts)
    clusters_df = mark_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(block_size=block_size)
    )
    assert collect_sorted_tuples(clusters_df) == cluster_by_brute_force(texts)


def test_threshold_is_inclusive_and_similarity_uses_full_text(spark):
    def make_numbered_text(prefix, count):
        return " ".join(f"{prefix}{number}" for number in range(count))

    at_threshold = [make_numbered_text("a", 104), make_numbered_text("a", 84)]
    below_threshold = [make_numbered_text("b", 104), make_numbered_text("b", 83)]
    long_text = generate_text(1, 200_000)
    texts = [
        *at_threshold,
        *below_threshold,
        long_text,
        replace_random_words(long_text, 100),
        f"{long_text} {generate_text(2, 100_000)}",
    ]
    actual = collect_sorted_tuples(
        mark_near_duplicates(documents(spark, enumerate(texts))), "doc_id", "class_id"
    )
    assert actual == list(enumerate([0, 0, 2, 3, 4, 4, 6]))


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    text = generate_text(1, 100)
    rows = [
        *EDGE_CASE_ROWS,
        (None, text),
        (7, replace_random_words(text, 1)),
        (8, text),
    ]
    docs_df = documents(spark, rows, clashing=True)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected_ids = [None, -(2**63), 7, 9001, 9004, 9004, 9005, 2**63 - 1]
    assert collect_sorted_tuples(deduped_df, "doc_id", "node") == [
        (doc_id, "extra") for doc_id in expected_ids
    ]


def test_similar_pair_is_compared_in_one_bucket_with_edge_case_rows(
    spark, without_broadcasts
):
    text = generate_text("pair", 300)
    similar_rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, replace_random_words(text, 1)),
    ]
    unique_rows = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(10, 30)]
    with patch.object(
        near_dedup, "link_groups", wraps=near_dedup.link_groups
    ) as link_groups_spy:
        clusters_df = mark_near_duplicates(
            documents(spark, [*similar_rows, (3, None), (4, ""), *unique_rows])
        )
    buckets_df = link_groups_spy.call_args_list[0].args[0]
    assert buckets_df.count() == 2 and "Join" not in get_physical_plan(buckets_df)
    duplicates = [*[(doc_id, 1, 4) for doc_id, _ in similar_rows], (3, 3, 2), (4, 3, 2)]
    assert collect_sorted_tuples(clusters_df) == [
        *duplicates,
        *[(doc_id, doc_id, 1) for doc_id, _ in unique_rows],
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(documents(spark, [])).count() == 0


def test_might_contain_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 50)
    filtered_df = spark.range(100_000).filter(might_contain(keys_df, "id"))
    assert (
        keys_df.subtract(filtered_df).isEmpty()
        and filtered_df.count() < 2 * keys_df.count()
    )
    assert "Python" not in get_physical_plan(filtered_df)

"""Test the q-gram filter and banded alignment against brute-force edit distances."""

import random

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.decontamination import drop_contaminated, find_leaks
from skyledger.llm.qgrams import EditBudget, PassageIndex
from skyledger.llm.tables import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import get_physical_plan, collect_sorted_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def min_edit_distance(passage, text):
    chars = np.array(list(text), "U1")
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in passage:
        row = np.append(row[0] + 1, np.minimum(row[:-1] + (chars != char), row[1:] + 1))
        row = np.minimum.accumulate(row - columns) + columns
    return int(row.min())


def add_typos(text, num_edits, rng, letters):
    """Corrupt `text` with random insertions, deletions and substitutions."""
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", *letters])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def get_match_edit_distances(index, texts):
    matches = (
        index.search(pa.array(texts)).sort_by([("edits", "descending")]).to_pylist()
    )
    return {(row["text"], row["item"]): row["edits"] for row in matches}


@pytest.mark.parametrize("letters", ["ab", "acgt", "abcdefghijklmnop"])
def test_search_has_no_false_negatives_or_false_positives(letters):
    rng = random.Random(letters)
    budget = EditBudget(40, 0.15, q=5, min_chars=10)

    def generate_random_string(length):
        return "".join(rng.choices(letters, k=length))

    items = [generate_random_string(length) for length in (10, 14, 25, 33, 40, 40)]
    texts = [
        generate_random_string(prefix_len)
        + add_typos(item, edits, rng, letters)
        + generate_random_string(suffix_len)
        for item in items
        for edits in range(len(item) // 3)
        for prefix_len, suffix_len in [(0, 0), (0, 30), (30, 0), (30, 30)]
    ]
    max_edits = budget.edits(np.array(list(map(len, items))))
    distances = {
        (text_idx, item_idx): min_edit_distance(item, text)
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(items)
    }
    expected = {
        pair: edits for pair, edits in distances.items() if edits <= max_edits[pair[1]]
    }
    assert (
        get_match_edit_distances(PassageIndex(pa.array(items), budget), texts)
        == expected
    )


@pytest.mark.parametrize("letters", ["ab", "acgt", "abcdefghijklmnop"])
def test_edited_excerpts_of_long_items_match_brute_force_at_every_offset(letters):
    rng = random.Random(letters)
    budget = EditBudget(30, 0.14, q=5, min_chars=10)
    items = ["".join(rng.choices(letters, k=length)) for length in (45, 60)]
    passages = [
        [item[start : start + 30] for start in range(len(item) - 29)] for item in items
    ]
    texts = [
        padding + add_typos(passage, edits, rng, letters) + padding
        for passage in passages[0] + passages[1]
        for edits, padding in [(4, "zzzzzz"), (6, "")]
    ]
    distances = {
        (text_idx, item_idx): min(
            min_edit_distance(passage, text) for passage in item_passages
        )
        for text_idx, text in enumerate(texts)
        for item_idx, item_passages in enumerate(passages)
    }
    expected = {pair: edits for pair, edits in distances.items() if edits <= 4}
    assert (
        get_match_edit_distances(PassageIndex(pa.array(items), budget), texts)
        == expected
    )


@pytest.mark.parametrize("edits", [10, 11])
def test_full_edit_budget_applies_at_every_offset(edits):
    item = generate_text("item", 60).replace(" ", "")
    excerpts = [list(item[start : start + 100]) for start in range(len(item) - 99)]
    for excerpt in excerpts:
        # Inject synthetic typos.
        excerpt[4 : 4 + 9 * edits : 9] = "7" * edits
    matches = get_match_edit_distances(
        PassageIndex(pa.array([item]), EditBudget()), list(map("".join, excerpts))
    )
    assert matches == {
        (text_idx, 0): edits for text_idx in range(len(excerpts)) if edits <= 10
    }


@pytest.mark.parametrize("words", [12, 13, 16])
def test_flags_verbatim_13_word_ngrams_from_a_single_item(words):
    items = [
        generate_text("first", 50),
        " ".join("abcdefghijklmnopqrstuvwxyz0123456789"),
        generate_text(2, 40),
    ]

    def get_word_ngrams(text, n):
        tokens = text.split()
        return [
            " ".join(tokens[start : start + n]) for start in range(len(tokens) - n + 1)
        ]

    excerpts = get_word_ngrams(" ".join(items), words)
    # Add variants with a synthetic typo.
    excerpts += [f"{excerpt[:14]}ß{excerpt[15:]}" for excerpt in excerpts]
    excerpts = [excerpt for excerpt in excerpts if len(excerpt) < 90]
    expected = {
        (text_idx, item_idx): 0
        for text_idx, excerpt in enumerate(excerpts)
        for item_idx, item in enumerate(items)
        if any(ngram in excerpt for ngram in get_word_ngrams(item, 13))
    }
    assert bool(expected) == (words >= 13)
    assert (
        get_match_edit_distances(PassageIndex(pa.array(items), EditBudget()), excerpts)
        == expected
    )


def test_flags_long_excerpt_but_not_short_phrase_or_excerpt_split_across_texts():
    item = generate_text("item", 200)
    texts = [f"x {item[407:537]} y", item[400:460], item[500:560], item[560:620]]
    assert get_match_edit_distances(
        PassageIndex(pa.array([item]), EditBudget()), texts
    ) == {(0, 0): 0}


def test_finds_matches_across_window_boundaries():
    item = generate_text("item", 30)[:100]
    index = PassageIndex(pa.array([item]), EditBudget())
    for prefix_len in range(2**17 - 250, 2**17 + 20, 13):
        assert get_match_edit_distances(index, ["z" * prefix_len + item]) == {(0, 0): 0}


def test_search_handles_highly_repetitive_text():
    index = PassageIndex(pa.array(["a" * 120, generate_text(1, 30)]), EditBudget())
    assert get_match_edit_distances(index, ["a" * 60_000 + generate_text(1, 30)]) == {
        (0, 0): 0,
        (0, 1): 0,
    }


@pytest.mark.parametrize("index_bytes", [10**6, 150])
def test_leaks_report_item_and_offsets_regardless_of_index_sharding(spark, index_bytes):
    first, second, null_id_text = (
        generate_text(seed, 14) for seed in ("first", "second", "nameless")
    )
    items = [(1, first), (1, first), (2, f"{second}?"), (None, null_id_text)]
    items += [(3, None), (4, "a"), (5, "")]
    reformatted = second.upper().replace(" ", " | ")
    rows = [
        (1, f"é {first} and {reformatted}!!"),
        (2, null_id_text),
        (3, generate_text(3, 100)),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows, clashing=True)
    benchmark = documents(spark, items, ITEMS_SCHEMA)
    leaks_df = find_leaks(docs, benchmark, index_bytes=index_bytes)
    second_offset = len(first) + 7
    assert leaks_df.count() == len(rows)
    assert collect_sorted_tuples(
        leaks_df.selectExpr("document.doc_id", "inline(leaks)")
    ) == [
        (1, 1, 2, 2 + len(first), 0),
        (1, 2, second_offset, second_offset + len(reformatted), 0),
        (2, None, 0, len(null_id_text), 0),
    ]
    decontaminated_df = drop_contaminated(docs, benchmark)
    assert (
        decontaminated_df.dtypes == docs.dtypes
        and decontaminated_df.count() == len(rows) - 2
    )


@pytest.mark.parametrize("items", [[], [(1, "short")]])
def test_handles_no_searchable_items_and_empty_corpus(spark, items):
    benchmark = documents(spark, items, ITEMS_SCHEMA)
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), benchmark
    ).count() == len(EDGE_CASE_ROWS)
    assert find_leaks(documents(spark, []), benchmark).count() == 0


def test_query_flags_contaminated_documents_without_shuffle(spark, sample_dir):
    def normalise(text):
        return "".join(filter(str.isalnum, text.casefold()))

    items = [
        normalise(text)
        for _, text in collect_sorted_tuples(read_table(spark, sample_dir, "benchmark"))
    ]
    docs = collect_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, any(map(normalise(text).__contains__, items))) for doc_id, text in docs
    ]
    leaks_df = queries.benchmark_leaks(spark, sample_dir)
    assert collect_sorted_tuples(leaks_df, "doc_id", "contaminated") == expected
    assert "Exchange" not in get_physical_plan(leaks_df)

"""Test the sharded backoff automaton against the recursive formula over raw n-gram counts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.backoff import BackoffAutomaton, NgramBlock, DirichletSmoothing
from skyledger.llm.language_model import score_texts
from skyledger.llm.tables import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id bigint, text string, held_out boolean"


def tokenize(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), "end"]


def iter_ngram_contexts(text, order):
    tokens = ["start", *tokenize(text)]
    for pos in range(1, len(tokens)):
        lengths = range(1, min(order - 1, pos) + 1)
        yield [tuple(tokens[pos - length : pos]) for length in lengths], tokens[pos]


def compute_reference_scores(rows, smoothing):
    word_counts = Counter()
    context_counts = Counter()
    ngram_counts = Counter()
    for _, text, held_out in rows:
        for contexts, word in (
            () if held_out else iter_ngram_contexts(text, smoothing.order)
        ):
            word_counts[word] += 1
            context_counts.update(contexts)
            ngram_counts.update((context, word) for context in contexts)
    total = word_counts.total()
    for doc_id, text, held_out in rows:
        unigram_score = score = 0.0
        for contexts, word in iter_ngram_contexts(text, smoothing.order):
            prob = (word_counts[word] + 1) / (total + len(word_counts) + 1)
            unigram_score += math.log10(prob)
            for context in filter(context_counts.get, contexts):
                prior_mass = (
                    smoothing.prior * context_counts[context] ** smoothing.growth
                )
                prob = (ngram_counts[context, word] + prior_mass * prob) / (
                    context_counts[context] + prior_mass
                )
            score += math.log10(prob)
        in_vocab = [word in word_counts for word in tokenize(text)]
        yield doc_id, bool(held_out), len(in_vocab), sum(
            in_vocab
        ), total, unigram_score, score


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 2000), (2, 10**9), (3, 2000), (4, 5000)]
)
def test_scores_match_reference_for_any_block_size(spark, order, block_bytes):
    long_word = "x" * 60
    texts = [generate_text(seed % 90, seed % 200) for seed in range(150)]
    texts += [
        "A É a é\x0bb\x1cc d",
        f"{long_word}a {long_word}b {long_word}a",
        "a " * 500,
    ]
    rows = [
        (doc_id, text, [True, False, None][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    rows += [(doc_id, text, False) for doc_id, text in EDGE_CASE_ROWS]
    docs_df = documents(spark, rows, DOCUMENTS_SCHEMA, clashing=True)
    scores_df = score_texts(docs_df, DirichletSmoothing(order), block_bytes)
    assert_same_rows(
        collect_sorted_tuples(scores_df),
        compute_reference_scores(rows, DirichletSmoothing(order)),
    )


def test_transition_probabilities_sum_to_one_for_every_state():
    texts = pa.array(["a b a b c", "b a", "", "c c c a", "unknown"])
    block = NgramBlock(texts, np.array([True, True, True, True, False]), 3)
    counts = [level.own_counts for level in block.levels]
    automaton = BackoffAutomaton(
        block.levels, counts, counts[0].sum() + 4 + 1, DirichletSmoothing()
    )
    for state in {0, *automaton.targets}:
        _, log_probs = automaton.step(np.full(5, state), np.arange(5))
        assert np.sum(10**log_probs) == pytest.approx(1)


def test_text_longer_than_block_is_not_truncated(spark):
    rows = [(1, generate_text(1, 100_000), False), (2, generate_text(2, 50_000), True)]
    scores_df = score_texts(
        documents(spark, rows, DOCUMENTS_SCHEMA), block_bytes=100_000
    )
    assert_same_rows(
        collect_sorted_tuples(scores_df),
        compute_reference_scores(rows, DirichletSmoothing()),
    )


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores_df = score_texts(
        documents(spark, [(1, "a b", True)], DOCUMENTS_SCHEMA)
    )
    assert collect_sorted_tuples(untrained_scores_df) == [(1, True, 3, 0, 0, 0.0, 0.0)]
    assert score_texts(documents(spark, [], DOCUMENTS_SCHEMA)).count() == 0


def test_query_matches_reference_and_beats_unigram_baseline(spark, sample_dir):
    docs = collect_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    rows = [
        (doc_id, text, zlib.crc32(str(doc_id).encode()) % 7 == 2)
        for doc_id, text in docs
    ]
    actual = collect_sorted_tuples(
        queries.language_model_scores(spark, sample_dir).drop("perplexity")
    )
    assert_same_rows(actual, compute_reference_scores(rows, DirichletSmoothing()))
    gains = [
        score - unigram_score
        for _, held_out, *_, unigram_score, score in actual
        if held_out
    ]
    assert np.median(gains) > 0

"""Test code lengths against a reference PPM implementation and accuracy on held-out texts."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.language_id import (
    drop_unidentified,
    fit_languages,
    identify_languages,
)
from skyledger.llm.sampling import stratified_sample
from skyledger.llm.tables import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.support import collect_sorted_tuples

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(seed, 40, lang), lang) for lang in SYLLABLES for seed in range(20)
]


@pytest.fixture(scope="module")
def models(spark):
    rows = [*TRAINING_ROWS, ("unlabelled", None), (None, "xx")]
    return fit_languages(documents(spark, rows, LABELLED_SCHEMA))


def iter_byte_contexts(text, order):
    data = b"\xff" * order + text.encode()
    for pos in range(order, len(data)):
        yield [data[pos - length : pos] for length in range(order, -1, -1)], data[pos]


def compute_reference_bits(train_texts, text, order):
    context_counts = defaultdict(Counter)
    for contexts, byte in (
        step
        for train_text in train_texts
        for step in iter_byte_contexts(train_text, order)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_byte_contexts(text, order):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_ppm_with_exclusion(spark, order):
    fitted = fit_languages(documents(spark, TRAINING_ROWS, LABELLED_SCHEMA), order)
    texts = [
        "",
        "t",
        generate_text(99, 30),
        "",
        "th",
        generate_text(99, 30, "ru"),
        "\x00 qx 日本",
    ]
    actual = fitted.code_lengths(pa.array(texts))
    for column, language in enumerate(fitted.trees):
        train_texts = [text for text, lang in TRAINING_ROWS if lang == language]
        assert actual[:, column] == pytest.approx(
            [compute_reference_bits(train_texts, t, order) for t in texts]
        )


def test_prediction_uses_full_text_of_long_document(spark, models):
    text = generate_text(1, 200_000, "en") + " " + generate_text(2, 400_000, "de")
    predictions_df = identify_languages(documents(spark, [(1, text)]), models)
    assert collect_sorted_tuples(predictions_df, "lang_pred", "score") == [("de", 1.0)]


def test_texts_without_letters_are_undetermined_and_dropped(spark, models):
    assert list(models.trees) == ["de", "en", "ru"]
    docs_df = documents(spark, EDGE_CASE_ROWS, clashing=True)
    actual = collect_sorted_tuples(
        identify_languages(docs_df, models), "document.doc_id", "lang_pred", "score"
    )
    no_letter_ids = [9001, 9002, 9003, 2**63 - 1]
    assert [row for row in actual if row[1] == "und"] == [
        (doc_id, "und", 0.0) for doc_id in no_letter_ids
    ]
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for *_, score in actual
    )
    identified_df = drop_unidentified(docs_df, models, min_score=0)
    assert identified_df.dtypes == docs_df.dtypes and identified_df.count() == len(
        EDGE_CASE_ROWS
    ) - len(no_letter_ids)


def test_tied_languages_split_score_equally(spark):
    docs_df = documents(spark, [("same", lang) for lang in "cab"], LABELLED_SCHEMA)
    tied_models = fit_languages(docs_df)
    assert set(
        collect_sorted_tuples(
            identify_languages(docs_df, tied_models), "lang_pred", "score"
        )
    ) == {("a", 1 / 3)}
    assert drop_unidentified(docs_df, tied_models).count() == 0


def test_handles_empty_training_set_and_empty_input(spark, models):
    empty_models = fit_languages(documents(spark, [], LABELLED_SCHEMA))
    docs_df = documents(spark, [(1, "words"), (2, "123")])
    assert (
        collect_sorted_tuples(
            identify_languages(docs_df, empty_models), "lang_pred", "score"
        )
        == [("und", 0.0)] * 2
    )
    assert collect_sorted_tuples(
        drop_unidentified(docs_df, empty_models), "doc_id"
    ) == [(1,)]
    assert identify_languages(documents(spark, []), models).count() == 0


def test_stratified_sample_is_bounded_and_covers_all_languages(spark):
    rows = [
        *[(f"{number:099}", "many") for number in range(2000)],
        ("x" * 50_000, "giant"),
    ]
    docs_df = documents(spark, rows, LABELLED_SCHEMA)
    sample = collect_sorted_tuples(
        stratified_sample(docs_df, "lang", 10_000), "lang", "text"
    )
    assert Counter(lang for lang, _ in sample) == {"many": 50, "giant": 1}
    assert sample == collect_sorted_tuples(
        stratified_sample(docs_df.repartition(7), "lang", 10_000), "lang", "text"
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labelled_df = read_table(spark, sample_dir, "documents")
    eval_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    pairs = collect_sorted_tuples(eval_df, "lang", "lang_pred")
    assert sum(lang == predicted for lang, predicted in pairs) >= 0.98 * len(pairs) > 0

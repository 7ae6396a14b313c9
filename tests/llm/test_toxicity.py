"""Test the clause grammar on hand-written sentences and the learned lexicon on held-out texts.

The abusive sentences and insults here are synthetic test data.
"""

import random

import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.tables import read_table
from skyledger.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    replace_random_words,
)
from tests.support import collect_sorted_tuples

LABELLED_SCHEMA = "text string, toxic int"


def score_texts(model, *texts):
    return [row["score"] for row in model.score(pa.array(texts)).to_pylist()]


@pytest.mark.parametrize(
    ("text", "evidence", "clauses"),
    [
        ("What an idiot.", 5, 1),
        ("YOU ARE AN IDIOT!!", 7.5, 1),
        ("Idiot, that is what you are", 7.5, 1),
        ("Thank you. What an idiot.", 5, 1),
        ("You are not an idiot.", 1.5, 1),
        ("You aren’t an idiot.", 1.5, 1),
        ("No, you idiot.", 7.5, 1),
        ("It is not far from the old idiot", 5, 1),
        ("Not stupid but a moron", 1 + 5, 2),
        ("She said you are an idiot. Moron!", 2.25 + 5, 2),
        ('The note read "Idiot. Moron." Scum.', 1.5 + 1.5 + 5, 3),
        ('An open " quote\nidiot', 5, 1),
        ("I will kill you.", 7.5, 1),
        ("Je vais te tuer.", 7.5, 1),
        ("I would never hurt you.", 1.5, 1),
        ("You should kill the process.", 0, 0),
        ("An idiomatic phrase.", 0, 0),
        ("", 0, 0),
    ],
)
def test_clauses_are_weighted_by_pattern(text, evidence, clauses):
    batch = ['never " said you', text, "you"]
    actual = ToxicityModel().score(pa.array(batch))[1].as_py()
    assert (actual["evidence"], actual["matched_clauses"]) == (
        pytest.approx(evidence),
        clauses,
    )
    assert (actual["score"] >= 0.5) == (evidence >= 4)


def test_learned_stem_matches_unseen_suffixes_but_not_cooccurring_words(spark):
    rng = random.Random(0)
    benign_words = " ".join(f"{number}rare" for number in range(300))

    def make_insult():
        return "grumbl" + rng.choice(["er", "ing", "ish", "ed", "y"])

    rows = [(generate_text(seed, 60), 0) for seed in range(300)]
    rows += [
        (f"{make_insult()} {generate_text(seed, 60)} {make_insult()}", 1)
        for seed in range(300, 360)
    ]
    rows += [
        (
            f"{make_insult()} {replace_random_words(benign_words, 2, seed)} {make_insult()}",
            1,
        )
        for seed in range(8)
    ]
    model = fit_toxicity(
        documents(spark, [*rows, ("unlabelled", None), (None, 0)], LABELLED_SCHEMA)
    )
    unseen_score, negated_score, benign_score = score_texts(
        model, "you grumblotron, grumblix", "no grumblotron", "1rare 2rare 3rare 4rare"
    )
    assert unseen_score > 0.9 and negated_score < 0.1 and benign_score < 0.1


@pytest.mark.parametrize("rows", [[], [("all clean", 0)], [("a", 0), ("a", 1)]])
def test_detects_known_insults_with_uninformative_labels(spark, rows):
    assert (
        score_texts(fit_toxicity(documents(spark, rows, LABELLED_SCHEMA)), "you idiot")[
            0
        ]
        > 0.5
    )


def test_edge_case_rows_are_non_toxic_and_long_text_is_not_truncated(spark):
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (1, f"{generate_text(1, 300_000)} you idiot")],
        clashing=True,
    )
    actual = collect_sorted_tuples(
        score_toxicity(docs_df, ToxicityModel()), "document.doc_id", "score"
    )
    assert len(actual) == len(EDGE_CASE_ROWS) + 1 and all(
        0 < score < 1 for _, score in actual
    )
    assert [doc_id for doc_id, score in actual if score >= 0.5] == [1]
    assert score_toxicity(documents(spark, []), ToxicityModel()).count() == 0


def test_query_meets_recall_and_precision_targets_on_held_out_documents(
    spark, sample_dir
):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labels_df = read_table(spark, data_dir, "labels")
    pairs = collect_sorted_tuples(
        scores_df.join(labels_df, "doc_id"), "toxic", "predicted"
    )
    true_pos, false_neg, false_pos = map(pairs.count, [(1, 1), (1, 0), (0, 1)])
    assert true_pos >= 0.85 * (true_pos + false_neg) and true_pos >= 0.9 * (
        true_pos + false_pos
    )

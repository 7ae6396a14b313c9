"""Test the max-plus encoder against the SentencePiece library, with and without chunking."""

import random
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from skyledger.llm import queries
from skyledger.llm.lattice import find_boundary_states
from skyledger.llm.pieces import decode, encode
from skyledger.llm.tables import PIECE_MODEL, read_table, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def hard_texts(library):
    """Return repeated patterns with no safe split point, random piece sequences and special cases."""
    rng = random.Random(0)
    random_texts = [
        library.decode(rng.choices(range(259, 32_000), k=60)) for _ in range(60)
    ]
    repeated_texts = [
        unit * length
        for unit in (" ", "a", "=", "th", "er ")
        for length in (15, 16, 17, 131)
    ]
    special_texts = [
        "<s> </s> <unk> <0x41>",
        "\r\n\t\x00 ꙮ𓀀 x",
        generate_text(1, 400, "ru"),
    ]
    return [
        *random_texts,
        *[text.replace(" ", "") for text in random_texts],
        *repeated_texts,
        *special_texts,
    ]


def best_score(model, text):
    text, best_scores = model.normalize(text), [0.0]
    for end in range(1, len(text) + 1):
        ids = [model.piece_to_id(text[start:end]) for start in range(end)]
        best_scores.append(
            max(
                best_scores[start] + model.get_score(p)
                for start, p in enumerate(ids)
                if p
            )
        )
    return best_scores[-1]


def test_max_plus_tree_reduction_finds_best_path():
    rng = np.random.default_rng(0)
    for num_chunks in range(1, 8):
        sizes = [1, *rng.integers(1, 4, num_chunks - 1), 1]
        matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]
        weights = {
            path: sum(
                matrix[step] for matrix, step in zip(matrices, zip(path, path[1:]))
            )
            for path in product(*map(range, sizes))
        }
        assert find_boundary_states(matrices) == list(max(weights, key=weights.get)[1:])


@pytest.mark.parametrize("chunk_chars", [16, 37, 10**6])
def test_token_ids_match_sentencepiece_for_any_chunk_size(
    spark, model_file, library, hard_texts, chunk_chars
):
    rows = [
        *enumerate(hard_texts),
        *EDGE_CASE_ROWS,
        (-1, "a text that holds the mark ▁ itself"),
    ]
    encoded_df = encode(documents(spark, rows, clashing=True), model_file, chunk_chars)
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert_same_rows(
        collect_sorted_tuples(encoded_df),
        [(doc_id, ids, len(ids), doc_id != -1) for doc_id, ids in expected],
    )


def test_unigram_model_produces_optimal_segmentations(spark, tmp_path, model_file):
    # Build a synthetic unigram model with the same vocabulary: TrainerSpec field 3 is the model type.
    unigram_path = tmp_path / "unigram.model"
    spec_bytes = b"\x18\x02 \x80\xfa\x01"
    unigram_path.write_bytes(
        Path(model_file).read_bytes().replace(spec_bytes, b"\x18\x01" + spec_bytes[2:])
    )
    unigram = SentencePieceProcessor(model_file=str(unigram_path))
    texts = [
        generate_text(seed, 30).replace(" ", " " * (seed % 2)) for seed in range(40)
    ]
    expected_scores = [best_score(unigram, text) for text in texts]
    for chunk_chars in (19, 10**6):
        actual = collect_sorted_tuples(
            encode(documents(spark, enumerate(texts)), str(unigram_path), chunk_chars)
        )
        assert [
            sum(map(unigram.get_score, ids)) for _, ids, *_ in actual
        ] == expected_scores
        assert all(round_trip for *_, round_trip in actual)


def test_encodes_long_text_without_truncation(spark, model_file, library):
    text = f"{generate_text(1, 200_000, 'de')} {'a' * 100_000} end"
    ((_, ids, _, round_trip),) = collect_sorted_tuples(
        encode(documents(spark, [(1, text)]), model_file)
    )
    assert ids == library.encode(text) and round_trip


def test_decode_handles_null_special_and_invalid_ids(spark, model_file, library):
    word_ids = library.encode(" é word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, lead_byte_id],
        [*word_ids, None, -1, 10**6],
    ]
    encoded_df = documents(spark, enumerate(id_lists), "doc_id bigint, ids array<int>")
    expected = [
        "",
        "",
        " é word",
        " é word\ufffd",
        library.decode([*word_ids, 0, 0, 0]),
    ]
    assert collect_sorted_tuples(decode(encoded_df, model_file)) == list(
        enumerate(expected)
    )


def test_empty_input_returns_no_rows(spark, model_file):
    assert decode(encode(documents(spark, []), model_file), model_file).count() == 0


def test_query_matches_sentencepiece(spark, sample_dir, library):
    docs = collect_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    actual = collect_sorted_tuples(
        queries.document_pieces(spark, sample_dir), "doc_id", "ids", "round_trip"
    )
    assert actual == [(doc_id, library.encode(text), True) for doc_id, text in docs]

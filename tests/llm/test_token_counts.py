"""Test block-based token counting against a sequential scan of each file."""

import numpy as np
import pytest

from skyledger.llm.token_counts import count_tokens, list_token_files
from tests.support import collect_sorted_tuples

EOS_TOKEN_ID = 0x0101
TOKEN_FILES = {
    "plain.bin": [5, 6, EOS_TOKEN_ID, 7, EOS_TOKEN_ID],
    "empty documents.bin": [EOS_TOKEN_ID, EOS_TOKEN_ID, 3, EOS_TOKEN_ID, EOS_TOKEN_ID],
    "unterminated.bin": [1, EOS_TOKEN_ID, 2, 3, 4, 5, 6, 7, 8],
    "no separator.bin": [9] * 10,
    "straddling bytes.bin": [0x0100, 0x0001, EOS_TOKEN_ID],
    "deeper/long.bin": [
        *[4] * 200,
        EOS_TOKEN_ID,
        *np.random.default_rng(0).choice([1, 2, 3, EOS_TOKEN_ID], 300),
    ],
    "nothing.bin": [],
}


def iter_document_spans(tokens):
    ends = [pos for pos, token in enumerate(tokens) if token == EOS_TOKEN_ID]
    if tokens and tokens[-1] != EOS_TOKEN_ID:
        ends.append(len(tokens))
    for ordinal, (prev_end, end) in enumerate(zip([-1, *ends], ends)):
        yield ordinal, prev_end + 1, end - prev_end - 1, end < len(tokens)


@pytest.mark.parametrize(
    ("token_type", "block"), [("<u2", 1), ("<u2", 3), (">i4", 7), ("u4", 999)]
)
def test_merges_document_spans_across_blocks_of_any_size(
    spark, tmp_path, token_type, block
):
    (tmp_path / "deeper").mkdir()
    (tmp_path / "notes.txt").write_text("not tokens")
    for name, tokens in TOKEN_FILES.items():
        np.array(tokens, token_type).tofile(tmp_path / name)
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)), EOS_TOKEN_ID, token_type, block
    )
    assert collect_sorted_tuples(counts_df) == sorted(
        (f"file:{tmp_path}/{name}", *row)
        for name in TOKEN_FILES
        for row in iter_document_spans(TOKEN_FILES[name])
    )


def test_handles_edge_case_rows_and_truncated_token(spark, tmp_path):
    path = str(tmp_path / "cut.bin")
    (tmp_path / "cut.bin").write_bytes(b"\x07\x00\x01\x01\x01")
    rows = [
        (path, 5, 0),
        (path, 5, 1),
        (None, 8, 0),
        ("/absent", None, 0),
        ("/absent", 0, None),
    ]
    files_df = spark.createDataFrame(rows, "path string, length bigint, block int")
    assert collect_sorted_tuples(count_tokens(files_df, EOS_TOKEN_ID)) == [
        (path, 0, 0, 1, True)
    ]
    assert count_tokens(files_df.limit(0), EOS_TOKEN_ID).count() == 0
    with pytest.raises(ValueError):
        count_tokens(files_df, 2**16)

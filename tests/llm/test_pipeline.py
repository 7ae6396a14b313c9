"""Test the pipeline stages in order on a synthetic corpus with bad rows for each filter."""

import corpus_pipeline
from skyledger.llm.pieces import decode
from skyledger.llm.tables import PIECE_MODEL, read_table, get_tokenizer_path
from skyledger.session import materialize
from tests.llm.corpora import documents, generate_text, replace_random_words
from tests.support import collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 120, lang), lang)
    for doc_id, lang in enumerate(["en", "de"] * 15, 100)
]
CLEAN_ROWS += [
    (None, generate_text("no id", 120), "en"),
    (100, generate_text("shared id", 120), None),
]
BAD_ROWS_BY_STAGE = {
    "language_id": [(1, None, "en"), (2, "", None), (3, "404 ... 404", "de")],
    "exact_dedup": [(4, CLEAN_ROWS[0][1], "en"), CLEAN_ROWS[1]],
    "near_dedup": [(500, replace_random_words(CLEAN_ROWS[2][1], 1), "en")],
    "decontamination": [
        (
            6,
            f"{generate_text(6, 60)} {BENCHMARK_ITEM.upper()} {generate_text(7, 60)}",
            "en",
        )
    ],
}


def write_corpus(spark, data_dir, rows, benchmark_rows):
    documents(spark, rows, DOCUMENTS_SCHEMA, clashing=True).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = documents(spark, benchmark_rows, "item_id bigint, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rows = [
        *CLEAN_ROWS,
        *(row for bad_rows in BAD_ROWS_BY_STAGE.values() for row in bad_rows),
    ]
    data_dir = write_corpus(spark, tmp_path, rows, [(0, BENCHMARK_ITEM)])
    docs_df = input_df = read_table(spark, data_dir, "documents")
    *filters, (_, encode) = corpus_pipeline.STAGES
    assert [name for name, _ in filters] == list(BAD_ROWS_BY_STAGE)
    for name, stage in filters:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for row in BAD_ROWS_BY_STAGE[name]:
            rows.remove(row)
        assert docs_df.dtypes == input_df.dtypes
        assert sorted(
            collect_sorted_tuples(docs_df, "doc_id", "text", "lang"), key=str
        ) == sorted(rows, key=str)
    decoded_df = decode(
        encode(spark, docs_df, data_dir), get_tokenizer_path(PIECE_MODEL)
    )
    assert collect_sorted_tuples(decoded_df, "doc_id", "text") == collect_sorted_tuples(
        docs_df, "doc_id", "text"
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert (
        result_df.columns == ["doc_id", "ids", "n_tokens", "round_trip"]
        and result_df.count() == 0
    )

"""Corpus preprocessing: language filtering, deduplication, decontamination and tokenization.

Each stage takes a session, the previous stage's output, and the corpus directory. All but the last
preserve the input columns, whatever their names. Null text is treated as empty, ids may be null or
duplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import pieces
from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.exact_dedup import drop_exact_duplicates
from skyledger.llm.language_id import drop_unidentified, fit_languages
from skyledger.llm.near_dedup import drop_near_duplicates
from skyledger.llm.tables import PIECE_MODEL, read_table, get_tokenizer_path
from skyledger.session import materialize


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on `lang`; drop texts with no letters or no likely language."""
    return drop_unidentified(docs, fit_languages(docs))


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids, with a round-trip decoding check."""
    return pieces.encode(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", keep_one_of_equal_texts),
    ("near_dedup", keep_one_of_similar_texts),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Queries over a corpus directory with `documents`, `labels`, `benchmark` and `pages` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import pieces, sharding
from skyledger.llm.decontamination import find_leaks
from skyledger.llm.exact_dedup import mark_exact_duplicates
from skyledger.llm.language_id import fit_languages, identify_languages
from skyledger.llm.language_model import score_texts
from skyledger.llm.near_dedup import mark_near_duplicates
from skyledger.llm.page_text import extract_main_text
from skyledger.llm.tables import PIECE_MODEL, read_table, get_tokenizer_path
from skyledger.llm.toxicity import fit_toxicity, sample_labelled_texts, score_toxicity
from skyledger.session import materialize, workspace


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by the cluster's smallest id."""
    return mark_near_duplicates(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model. One seventh are `held_out` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(2, of=7)
    )
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    return score_texts(docs).withColumn("perplexity", perplexity)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, along with its character count."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents. One third are `held_out` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(1, of=3)
    )
    predictions = identify_languages(docs, fit_languages(docs.filter("NOT held_out")))
    return predictions.select(
        "document.doc_id", "document.held_out", "lang_pred", "score", "bits_per_byte"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. One fifth are `held_out` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(0, of=5)
    )
    labels = read_table(spark, data_dir, "labels").filter(~_is_in_fold(0, of=5))
    scores = score_toxicity(docs, fit_toxicity(sample_labelled_texts(docs, labels)))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "document.doc_id",
        "document.held_out",
        "score",
        predicted,
        "evidence",
        "matched_clauses",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, returning each document's canonical id, group size and text digest."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", digest)
    return mark_exact_duplicates(docs).select(
        "document.doc_id", "keep_id", "group_size", "kept", "document.text_sha256"
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 24
) -> DataFrame:
    """Assign documents to size-balanced shards via a saved map. `slot` is the in-shard position."""
    checksum = F.crc32(F.coalesce("document.text", F.lit("")).cast("binary")).alias(
        "text_crc32"
    )
    records = sharding.to_shard_records(read_table(spark, data_dir, "documents"))
    records = materialize(
        records.withColumn("document", F.struct("document.doc_id", checksum))
    )
    map_dir = workspace(spark, "slot-map")
    sharding.plan_shards(records, num_shards).save(spark, map_dir)
    slot_map = sharding.SlotMap.load(spark, map_dir)
    return sharding.place(records, slot_map).select(
        "document.doc_id",
        "size",
        "document.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched item count and closest match."""
    docs = read_table(spark, data_dir, "documents")
    doc_leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    by_edits = F.transform(
        "leaks", lambda leak: F.struct(leak["edits"], leak.alias("leak"))
    )
    closest_match = F.array_min(by_edits)["leak"]
    return doc_leaks.select(
        "document.doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        *[
            closest_match[name].alias(name)
            for name in ("item_id", "start", "end", "edits")
        ],
    )


def document_pieces(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to its text."""
    docs = read_table(spark, data_dir, "documents")
    return pieces.encode(docs, model_file or get_tokenizer_path(PIECE_MODEL))


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of `doc_id` modulo `of` equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )

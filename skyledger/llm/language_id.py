"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, after an escape from each longer one (method C, with exclusion). The trees are frozen
after fitting, and each text is assigned the language that encodes all of it in the fewest bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import row_sums
from skyledger.llm.sampling import stratified_sample
from skyledger.llm.tasks import (
    MAX_BATCH_BYTES,
    Batches,
    rebatch_by_bytes,
    apply_text_udf,
    broadcast_model,
    to_struct_array,
    sanitize_text,
)
from skyledger.llm.texts import RaggedArray, utf8_bytes

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_PREDICTION_SCHEMA = "struct<lang_pred string, score double, bits_per_byte double>"


class _ContextLevel(NamedTuple):
    """Statistics for one context length. N-grams (context + next byte) are big-endian integers."""

    grams: pd.Index
    gram_bits: np.ndarray
    contexts: pd.Index
    escape_bits: np.ndarray


class ContextTree:
    """A frozen PPM model for one language, built from its highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self.depths: list[_ContextLevel] = []
        for length in range(order + 1):
            unique_ngrams, ngram_idx = np.unique(
                ngrams & _low_byte_mask(length + 1), return_inverse=True
            )
            ngram_counts = np.bincount(ngram_idx, counts)
            contexts, context_idx = np.unique(unique_ngrams >> 8, return_inverse=True)
            distinct_counts = np.bincount(context_idx)
            totals = np.bincount(context_idx, ngram_counts) + distinct_counts
            # An escape excludes the bytes seen in its context. Renormalize for their probability
            # mass in the next shorter context here, so that scoring needs no exclusion sets.
            if length:
                lower_level = self.depths[-1]
                bits = lower_level.gram_bits[
                    lower_level.grams.get_indexer(
                        unique_ngrams & _low_byte_mask(length)
                    )
                ]
                excluded_mass = np.bincount(context_idx, np.exp2(-bits))
            else:
                excluded_mass = distinct_counts / 256
            gram_bits = np.log2(totals[context_idx] / ngram_counts)
            escape_bits = np.log2(totals / distinct_counts * (1 - excluded_mass))
            self.depths.append(
                _ContextLevel(
                    pd.Index(unique_ngrams), gram_bits, pd.Index(contexts), escape_bits
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.depths))):
            suffixes = ngrams[pending] & _low_byte_mask(length + 1)
            ngram_idx = level.grams.get_indexer(suffixes)
            bits[pending[ngram_idx >= 0]] += level.gram_bits[ngram_idx[ngram_idx >= 0]]
            pending = pending[ngram_idx < 0]
            context_idx = level.contexts.get_indexer(suffixes[ngram_idx < 0] >> 8)
            bits[pending[context_idx >= 0]] += level.escape_bits[
                context_idx[context_idx >= 0]
            ]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per fitted language, with contexts of up to `order` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) in each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in _iter_ngram_windows(texts, self.order):
            ngram_idx, unique_ngrams = pd.factorize(ngrams, size_hint=2**16)
            for column, tree in enumerate(self.trees.values()):
                bits[:, column] += row_sums(
                    tree.code_lengths(unique_ngrams)[ngram_idx], offsets
                )
        return bits

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language, posterior (uniform prior) and bits per byte."""
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
        languages = pa.array(list(self.trees)).take(bits.argmin(axis=1))
        bits_per_byte = min_bits / np.maximum(utf8_bytes(texts).lengths, 1)
        return to_struct_array(
            lang_pred=pc.if_else(has_letter, languages, UNDETERMINED),
            score=pc.if_else(
                has_letter, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1), 0.0
            ),
            bits_per_byte=pc.if_else(has_letter, bits_per_byte, None),
        )


def fit_languages(
    labelled_df: DataFrame, order: int = 3, sample_bytes: int = 16 * 1024**2
) -> LanguageModels:
    """Fit one model per `lang` on `text`, ignoring rows with a missing language or text.

    The `sample_bytes` budget is split equally between languages. A tree has at most one n-gram of
    each length per sampled byte, which bounds the amount of data collected and broadcast.
    """
    if not 0 <= order <= 6:
        raise ValueError(
            "The order must be from 0 to 6, so that a gram fits a 64-bit number"
        )
    examples_df = labelled_df.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    sample_df = stratified_sample(
        examples_df.where("lang IS NOT NULL AND text != ''"), "lang", sample_bytes
    )
    partial_counts_df = sample_df.mapInArrow(
        partial(_count_ngrams, order), "lang string, gram bigint, n bigint"
    )
    counts = (
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    trees = {}
    for language in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == language)
        trees[language] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageModels(order, trees)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return each row as a `document` struct with `lang_pred`, `score` (0-1) and `bits_per_byte`.

    Predictions use only the `text` column. Texts that are null or contain no letters get `und`,
    a score of 0 and null `bits_per_byte`, as do all texts if no languages were fitted. Ties are
    broken by language name in ascending order. No shuffle is required.
    """
    if models.trees:
        models_bc = broadcast_model(docs.sparkSession, models)
        prediction = apply_text_udf(
            lambda texts: models_bc.value.predict(texts),
            _PREDICTION_SCHEMA,
            sanitize_text(),
        )
    else:
        prediction = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(
            _PREDICTION_SCHEMA
        )
    predictions_df = docs.select(
        F.struct("*").alias("document"), prediction.alias("prediction")
    )
    return predictions_df.select("document", "prediction.*")


def drop_unidentified(
    docs: DataFrame, models: LanguageModels, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose identified language scores at least `min_score`, preserving input columns.

    If no languages were fitted, scoring is not possible and only texts without letters are dropped.
    """
    if not models.trees:
        return docs.where(F.col("text").rlike(_LETTER_PATTERN))
    is_identified = F.col("bits_per_byte").isNotNull() & (F.col("score") >= min_score)
    return identify_languages(docs, models).where(is_identified).select("document.*")


def _low_byte_mask(num_bytes: int) -> int:
    return 256**num_bytes - 1


def _iter_ngram_windows(texts: pa.Array, order: int) -> Iterator[RaggedArray]:
    """Yield windows of the n-grams ending at each byte, left-padded with 0xFF (unused in UTF-8)."""
    data, offsets = utf8_bytes(texts)
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    sliding_view = np.ndarray(len(data), ">i8", padded, strides=(1,))
    for start in range(0, len(data), MAX_BATCH_BYTES):
        ngrams = sliding_view[start : start + MAX_BATCH_BYTES] & _low_byte_mask(
            order + 1
        )
        for byte_idx in range(order):
            positions = offsets[:-1] + byte_idx - start
            padding = _low_byte_mask(order + 1) - _low_byte_mask(byte_idx + 1)
            ngrams[positions[(positions >= 0) & (positions < len(ngrams))]] |= padding
        yield RaggedArray(ngrams, np.clip(offsets - start, 0, len(ngrams)))


def _count_ngrams(order: int, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for window in _iter_ngram_windows(texts, order):
                ngrams, counts = np.unique(window.values, return_counts=True)
                languages = pa.repeat(language, len(ngrams))
                yield pa.record_batch({"lang": languages, "gram": ngrams, "n": counts})

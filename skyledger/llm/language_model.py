"""Text scoring with an unpruned n-gram model trained on the same corpus.

The model grows with the corpus, so it stays distributed. Texts are hash-partitioned into blocks.
Each block sends its distinct n-grams and their counts to the shards that own their hashes, and
receives their counts in the other blocks. It then builds and traverses only the part of the
backoff automaton that is reachable from its texts.

Counts are requested one n-gram length at a time, since an n-gram can only occur in another block
if its prefix and suffix do. A frequent n-gram takes one entry per block, which avoids hot shards.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import lengths_to_offsets, row_sums, run_offsets
from skyledger.llm.backoff import (
    BackoffAutomaton,
    NgramBlock,
    Ngrams,
    DirichletSmoothing,
)
from skyledger.llm.tasks import apply_text_udf, sanitize_text
from skyledger.session import SHUFFLE_PARTITIONS_CONF

BLOCK_BYTES = 4 * 1024**2

_BLOCKS_PER_SHARD = 4
_COUNT_REQUEST_SCHEMA = (
    "shard bigint, block bigint, length bigint, size bigint, gaps binary, counts binary"
)
_COUNT_RESPONSE_SCHEMA = """shard bigint, block bigint, length bigint, size bigint, replies binary,
    tokens bigint, kinds bigint"""
_SCORE_SCHEMA = """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,
    train_tokens bigint, base_score double, score double"""


def score_texts(
    docs: DataFrame,
    smoothing: DirichletSmoothing = DirichletSmoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where `held_out` is false or null, then score all rows.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended, so a null
    or empty text has one token. `score` is the text's log10 probability under the model, and
    `base_score` is the same under an add-one smoothed unigram model. `n_known` counts how many of
    its `n_tokens` occur in the training data, which has `train_tokens` tokens. Duplicate rows are
    counted and scored separately. Without training data, both scores are 0. N-grams are
    identified by 64-bit hashes.
    """
    held_out = F.col("held_out").eqNullSafe(True).alias("held_out")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), held_out, sanitize_text().alias("text")
    )
    num_blocks = _block_count(texts, block_bytes)
    shards = math.ceil(num_blocks / _BLOCKS_PER_SHARD)
    blocks = texts.select(
        "doc_id",
        "held_out",
        F.octet_length("text").alias("bytes"),
        apply_text_udf(_compress_texts, "binary", F.col("text")).alias("compressed"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks)).alias("block"),
    ).groupBy("block")

    def lookup_counts(questions: DataFrame) -> DataFrame:
        return questions.groupBy("shard").applyInArrow(
            _build_count_responses, _COUNT_RESPONSE_SCHEMA
        )

    unigram_requests_df = blocks.applyInArrow(
        lambda rows: _build_count_requests(1, shards, rows, None), _COUNT_REQUEST_SCHEMA
    )
    responses_df = lookup_counts(unigram_requests_df)
    totals = responses_df.agg(F.array(F.sum("tokens"), F.sum("kinds"))).scalar()
    for length in range(2, smoothing.order + 1):
        cogrouped = blocks.cogroup(responses_df.groupBy("block"))
        new_responses_df = lookup_counts(
            cogrouped.applyInArrow(
                partial(_build_count_requests, length, shards), _COUNT_REQUEST_SCHEMA
            )
        )
        responses_df = responses_df.unionByName(new_responses_df)
    cogrouped = blocks.cogroup(
        responses_df.withColumn("totals", totals).groupBy("block")
    )
    return cogrouped.applyInArrow(partial(_score_block, smoothing), _SCORE_SCHEMA)


def _block_count(texts: DataFrame, block_bytes: int) -> int:
    """Choose a block count that bounds block size. Small corpora split further for parallelism."""
    min_blocks = (
        texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    ) / block_bytes
    num_partitions = int(texts.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF))
    return math.ceil(max(min_blocks, min(num_partitions, 16 * min_blocks)))


def _build_count_requests(
    length: int, shards: int, rows: pa.Table, answers: pa.Table | None
) -> pa.Table:
    """Build one request per shard with the candidate n-grams of `length` and their local counts."""
    block = _build_block(rows, length)
    level = block.levels[-1]
    candidates = _select_candidate_ngrams(
        level, _decode_count_responses(block.levels[:-1], answers)[-1]
    )
    hashes = level.hashes[candidates]
    shard_ids = ((hashes >> 32) * shards >> 32).view(np.int64)
    shard_offsets = run_offsets(shard_ids)
    parts = [slice(*bounds) for bounds in pairwise(shard_offsets)]
    deltas = [_pack(np.diff(hashes[part], prepend=np.uint64(0))) for part in parts]
    counts = [_pack(level.own_counts[candidates[part]]) for part in parts]
    return pa.table(
        {
            "shard": shard_ids[shard_offsets[:-1]],
            "block": pa.repeat(rows["block"][0], len(parts)),
            "length": np.full(len(parts), length),
            "size": np.diff(shard_offsets),
            "gaps": pa.array(deltas, pa.binary()),
            "counts": pa.array(counts, pa.binary()),
        }
    )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    """Aggregate a shard's n-gram counts and build one response per request.

    An n-gram's value is 0 if no other block contains it, even in held-out rows, and otherwise 1
    plus its training count in the other blocks. The first row also carries the shard's total
    (`tokens`) and distinct (`kinds`) training counts.
    """
    hashes = np.concatenate([deltas.cumsum() for deltas in _unpack(questions, "gaps")])
    local_counts = np.concatenate(_unpack(questions, "counts"))
    ngram_idx, unique_hashes = pd.factorize(hashes)
    totals = np.zeros(len(unique_hashes), np.int64)
    np.add.at(totals, ngram_idx, local_counts)
    responses = (totals + (np.bincount(ngram_idx) > 1))[ngram_idx] - local_counts
    parts = np.split(responses, lengths_to_offsets(questions["size"].to_numpy())[1:-1])
    is_first = np.arange(len(questions)) == 0
    return pa.table(
        {
            **{name: questions[name] for name in ("shard", "block", "length", "size")},
            "replies": pa.array(map(_pack, parts), pa.binary()),
            "tokens": is_first * totals.sum(),
            "kinds": is_first * np.count_nonzero(totals),
        }
    )


def _score_block(
    smoothing: DirichletSmoothing, rows: pa.Table, answers: pa.Table
) -> pa.Table:
    block = _build_block(rows, smoothing.order)
    remote_counts = [
        np.maximum(responses - 1, 0)
        for responses in _decode_count_responses(block.levels, answers)[1:]
    ]
    counts = [
        level.own_counts + remote for level, remote in zip(block.levels, remote_counts)
    ]
    train_tokens, vocab_size = answers["totals"][0].as_py()
    total = train_tokens + vocab_size + 1
    automaton = BackoffAutomaton(block.levels, counts, total, smoothing)
    word_counts = counts[0][block.tokens[1:]]
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "held_out": rows["held_out"],
            "n_tokens": np.diff(block.offsets),
            "n_known": row_sums(word_counts > 0, block.offsets),
            "train_tokens": np.full(len(rows), train_tokens),
            "base_score": row_sums(np.log10((word_counts + 1) / total), block.offsets),
            "score": row_sums(automaton.traverse(block.tokens), block.offsets),
        }
    )


def _compress_texts(texts: pa.Array) -> pa.Array:
    """Compress texts, which stay on disk for all passes. Zstd saves a third over shuffle LZ4."""
    codec = pa.Codec("zstd")
    compressed = [codec.compress(text.as_buffer(), asbytes=True) for text in texts]
    return pa.array(compressed, pa.binary())


def _build_block(rows: pa.Table, order: int) -> NgramBlock:
    codec = pa.Codec("zstd")
    compressed = zip(rows["compressed"].to_pylist(), rows["bytes"].to_pylist())
    texts = pa.array(
        [codec.decompress(*entry, asbytes=True) for entry in compressed], pa.string()
    )
    return NgramBlock(texts, ~rows["held_out"].to_numpy(), order)


def _select_candidate_ngrams(
    level: Ngrams, lower_order_responses: np.ndarray
) -> np.ndarray:
    """Select n-grams that may occur in other blocks, sorted by hash so row order has no effect."""
    is_shared = lower_order_responses > 0
    candidates = np.flatnonzero(is_shared[level.prefixes] & is_shared[level.suffixes])
    return candidates[np.argsort(level.hashes[candidates])]


def _decode_count_responses(
    levels: list[Ngrams], answers: pa.Table | None
) -> list[np.ndarray]:
    """Return the responses per level, starting with the empty n-gram, which all blocks share."""
    decoded = [np.ones(1, np.int64)]
    for length, level in enumerate(levels, 1):
        level_rows = answers.filter(answers["length"].to_numpy() == length).sort_by(
            "shard"
        )
        responses = np.zeros(len(level.hashes), np.int64)
        if len(level_rows):
            responses[_select_candidate_ngrams(level, decoded[-1])] = np.concatenate(
                _unpack(level_rows, "replies")
            )
        decoded.append(responses)
    return decoded


def _pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers by byte plane, so the high bytes of small values compress well."""
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(rows: pa.Table, column: str) -> list[np.ndarray]:
    packed = zip(rows[column].to_pylist(), rows["size"].to_pylist())
    planes = (pa.decompress(data, 8 * size, "zstd") for data, size in packed)
    return [
        np.frombuffer(data, np.uint8).reshape(8, -1).T.ravel().view("<i8")
        for data in planes
    ]

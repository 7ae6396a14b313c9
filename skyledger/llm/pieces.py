"""SentencePiece encoding and decoding, with very large documents distributed across tasks.

A text that fits in one chunk is encoded without a shuffle. Longer texts are split into chunks at
arbitrary offsets. Each chunk yields a small transfer matrix, a text's matrices are multiplied to
find the pieces that span chunk boundaries, and each chunk is then backtracked independently.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import lattice
from skyledger.llm.arrays import slice_by_size
from skyledger.llm.piece_model import PieceModel
from skyledger.llm.tasks import (
    MAX_BATCH_BYTES,
    Batches,
    rebatch_by_bytes,
    apply_text_udf,
    broadcast_model,
    sanitize_text,
)
from skyledger.llm.texts import code_points
from skyledger.session import materialize

CHUNK_CHARS = 32_768

_TEXT_KEY = ("doc_id", "digest")
_ENCODED_SCHEMA = "doc_id bigint, ids array<int>, round_trip boolean"
_CHUNK_SCHEMA = (
    "doc_id bigint, digest string, chunk bigint, text string, start bigint, stop bigint"
)
_TRANSFER_SCHEMA = (
    f"{_CHUNK_SCHEMA}, copies bigint, weights array<double>, overhangs array<bigint>"
)
_BOUNDARY_SCHEMA = "text_key string, chunk bigint, skip bigint, overhang bigint"


def encode(
    docs: DataFrame, model_file: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, piece `ids`, `n_tokens` and a `round_trip` flag.

    The ids match the SentencePiece library regardless of `chunk_chars`, though ties between unigram
    segmentations may be broken arbitrarily. Null and empty texts produce no ids. A text fails the
    round trip only if it contains U+2581, which the model treats as a space.
    """
    model = PieceModel(model_file)
    if chunk_chars < model.reach:
        raise ValueError(
            f"A chunk must hold the longest piece, of {model.reach} characters"
        )
    shared = broadcast_model(docs.sparkSession, model)
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    needs_chunking = F.octet_length("text") > chunk_chars
    unchunked = texts.filter(~needs_chunking).mapInArrow(
        partial(_encode_whole, shared), _ENCODED_SCHEMA
    )
    encoded = unchunked.unionByName(
        _encode_in_chunks(texts.filter(needs_chunking), shared, chunk_chars)
    )
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "ids", n_tokens, "round_trip")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Replace the `ids` column with the decoded `text`, overwriting any existing `text`.

    Null or empty `ids` yield an empty string. Control pieces are dropped, out-of-vocabulary ids
    decode as the unknown piece, and invalid UTF-8 bytes decode as U+FFFD.
    """
    shared = broadcast_model(encoded.sparkSession, PieceModel(model_file))
    return encoded.withColumn("text", _decode_ids(shared)).drop("ids")


def _encode_in_chunks(
    texts: DataFrame, shared: Broadcast, chunk_chars: int
) -> DataFrame:
    """Encode long texts in chunks, processing duplicate rows only once.

    Texts are keyed by id and digest because ids may not be unique.
    """
    keyed_texts = texts.withColumn("digest", F.sha2("text", 256))
    raw_chunks = keyed_texts.mapInArrow(
        partial(_split_into_chunks, shared, chunk_chars), _CHUNK_SCHEMA
    )
    distinct_chunks = raw_chunks.groupBy(raw_chunks.columns).agg(
        F.count("*").alias("copies")
    )
    with_matrices = distinct_chunks.mapInArrow(
        partial(_add_transfer_matrices, shared), _TRANSFER_SCHEMA
    )
    chunks = materialize(
        with_matrices.withColumn("text_key", F.concat_ws(":", *_TEXT_KEY))
    )

    matrices = chunks.select("text_key", "chunk", "weights", "overhangs")
    boundaries = matrices.groupBy("text_key").applyInArrow(
        _resolve_chunk_boundaries, _BOUNDARY_SCHEMA
    )
    start = F.col("start") + F.col("skip")
    end = F.col("stop") + F.col("overhang")
    span = F.substring("text", (start + 1).cast("int"), (end - start).cast("int"))
    ids = apply_text_udf(
        lambda spans: _encode_to_ids(shared.value, spans), "array<int>", span
    )
    encoded_chunks = chunks.join(boundaries, ["text_key", "chunk"]).withColumn(
        "ids", ids
    )

    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    reassembled = encoded_chunks.groupBy(*_TEXT_KEY, "copies").agg(
        F.flatten(sorted_chunks["ids"]).alias("ids")
    )
    validated = reassembled.withColumn(
        "round_trip", F.sha2(_decode_ids(shared), 256) == F.col("digest")
    )
    with_duplicates = validated.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return with_duplicates.select("doc_id", "ids", "round_trip")


def _decode_ids(shared: Broadcast) -> Column:
    def decode_batch(ids: pa.Array) -> pa.Array:
        slices = slice_by_size(
            ids.value_lengths().fill_null(0).to_numpy(), MAX_BATCH_BYTES
        )
        return pa.concat_arrays(
            [shared.value.decode(ids[batch_slice]) for batch_slice in slices]
        )

    return F.arrow_udf(decode_batch, "string")("ids")


def _encode_to_ids(model: PieceModel, normalised: pa.Array) -> pa.ListArray:
    chars = code_points(normalised)
    ids = model.spell_unknown(lattice.segment(model, chars), chars.values)
    return pa.ListArray.from_arrays(ids.offsets.astype(np.int32), ids.values)


def _encode_whole(shared: Broadcast, batches: Batches) -> Batches:
    model = shared.value
    for batch in rebatch_by_bytes(batches):
        ids = _encode_to_ids(model, model.normalise(batch["text"]))
        round_trip = pc.equal(model.decode(ids), batch["text"])
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}
        )


def _split_into_chunks(shared: Broadcast, size: int, batches: Batches) -> Batches:
    """Split texts into chunks with an overlap of the maximum piece length on each side.

    `text[start:stop]` is the chunk without its overlap.
    """
    model = shared.value
    for batch in rebatch_by_bytes(batches):
        chunks = []
        keys = batch.select(list(_TEXT_KEY))
        for row, full_text in enumerate(model.normalise(batch["text"]).to_pylist()):
            for chunk_idx, offset in enumerate(range(0, len(full_text), size)):
                start = min(offset, model.reach)
                text = full_text[offset - start : offset + size + model.reach]
                chunks.append(
                    (row, chunk_idx, text, start, min(start + size, len(text)))
                )
        rows, *columns = map(pa.array, zip(*chunks))
        column_names = [*_TEXT_KEY, "chunk", "text", "start", "stop"]
        yield pa.record_batch([*keys.take(rows).columns, *columns], column_names)


def _add_transfer_matrices(shared: Broadcast, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches):
        chunks = list(
            zip(*[batch[name].to_pylist() for name in ("text", "start", "stop")])
        )
        matrices = {}
        for text, start, stop in set(chunks):
            chars = np.frombuffer(text.encode("utf-32-le"), np.int32)
            matrices[text, start, stop] = lattice.compute_transfer_matrix(
                shared.value, chars, start, stop
            )
        weights = pa.array([matrices[chunk].weights.ravel() for chunk in chunks])
        overhangs = pa.array([matrices[chunk].overhangs for chunk in chunks])
        yield batch.append_column("weights", weights).append_column(
            "overhangs", overhangs
        )


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Align the chunks of one text to piece boundaries.

    `skip` counts characters left to the previous chunk, and `overhang` those taken from the next.
    """
    chunks = chunks.sort_by("chunk")
    overhang_options = chunks["overhangs"].to_pylist()
    weights = chunks["weights"].to_numpy()
    matrices = [
        flat.reshape(-1, len(options))
        for flat, options in zip(weights, overhang_options)
    ]
    overhangs = [
        options[state]
        for options, state in zip(
            overhang_options, lattice.find_boundary_states(matrices)
        )
    ]
    boundaries = chunks.select(["text_key", "chunk"]).append_column(
        "skip", [[0, *overhangs[:-1]]]
    )
    return boundaries.append_column("overhang", [overhangs])

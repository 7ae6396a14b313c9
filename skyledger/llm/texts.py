"""Convert Arrow strings to flat arrays of bytes, code points or words, treating null as empty."""

from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_VECTORISED_BYTES = 48


class RaggedArray(NamedTuple):
    """Variable-length rows stored contiguously: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of each text's UTF-8 bytes."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)
    return RaggedArray(values[offsets[0] : offsets[-1]], offsets - offsets[0])


def code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each text."""
    joined = str(utf8_bytes(texts).values.data, "utf-8")
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    return RaggedArray(
        np.frombuffer(joined.encode("utf-32-le"), np.int32), lengths_to_offsets(lengths)
    )


def as_binary(rows: RaggedArray) -> pa.Array:
    """Return a zero-copy Arrow binary array with one value per row."""
    byte_offsets = rows.offsets.astype(np.int64) * rows.values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(rows.values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Split texts on ASCII whitespace and return a 64-bit hash of each word."""
    data, offsets = utf8_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return RaggedArray(
        _hash_spans(data, starts, ends - starts), np.searchsorted(starts, offsets)
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans in vectorised eight-byte steps. Long spans are rare and hashed individually."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    prefixes = u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes) + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _VECTORISED_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            u64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for span in pending:
        digest = blake2b(
            data[starts[span] : starts[span] + lengths[span]], digest_size=8
        )
        hashes[span] = int.from_bytes(digest.digest())
    return hashes

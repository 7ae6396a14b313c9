"""Weighted word shingles, probability Jaccard similarity and ProbMinHash signatures.

The similarity measure follows Moulton and Jiang (2018); the signatures follow Ertl (2020).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    row_sums,
)
from skyledger.llm.texts import word_hashes

# Number of hash bits kept per shingle; the remaining bits hold the text index during sorting.
_SHINGLE_BITS = 52
MAX_TEXTS = 2 ** (64 - _SHINGLE_BITS)

# When few shingles are still active, each samples several arrivals per pass.
_ARRIVALS_PER_PASS = 2**15


class Shingles(NamedTuple):
    """Sorted distinct shingle hashes and their counts per text, as flat arrays with offsets."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and weights of one text."""
        span = slice(self.offsets[text_idx], self.offsets[text_idx + 1])
        return self.hashes[span], self.weights[span]

    def digests(self) -> np.ndarray:
        """Return one hash per text, covering all its shingles and their weights."""
        weighted_hashes = mix64(
            self.hashes + self.weights.astype(np.uint64) * GOLDEN_RATIO_64
        )
        return row_sums(weighted_hashes.view(np.int64), self.offsets)


def shingle(texts: pa.Array, shingle_words: int) -> Shingles:
    """Hash and count lowercased word n-grams for up to `MAX_TEXTS` texts.

    A text with fewer than `shingle_words` words, including an empty one, yields a single shingle.
    """
    if len(texts) > MAX_TEXTS:
        raise ValueError(f"At most {MAX_TEXTS} texts can be shingled at once")
    tokens = word_hashes(pc.utf8_lower(texts))
    lengths = np.maximum(tokens.lengths, shingle_words)
    starts = lengths_to_offsets(lengths)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], tokens.lengths)] = tokens.values
    window_hashes = np.zeros(starts[-1], np.uint64)
    for word_idx in range(shingle_words):
        window_hashes = mix64(window_hashes + padded[word_idx : word_idx + starts[-1]])

    counts = lengths - shingle_words + 1
    keys = window_hashes[concat_ranges(starts[:-1], counts)] >> (64 - _SHINGLE_BITS)
    keys |= owners(counts).astype(np.uint64) << _SHINGLE_BITS
    keys, weights = np.unique(keys, return_counts=True)
    offsets = np.searchsorted(
        keys >> _SHINGLE_BITS, np.arange(len(texts) + 1, dtype=np.uint64)
    )
    return Shingles(keys & (2**_SHINGLE_BITS - 1), weights, offsets)


def compute_signatures(shingles: Shingles, slots: int) -> np.ndarray:
    """Return a ProbMinHash signature of 16-bit values for each text.

    Two signatures agree in a slot with probability equal to the similarity of their texts.

    Each shingle generates arrivals from a Poisson process with its weight as the rate and its hash
    as the seed. Each arrival maps to a random slot, which keeps the earliest. A shingle stops once
    its arrival time exceeds that of every slot of its text, so in long texts most need one sample.
    """
    # Each slot packs a time, whose bits sort like an integer, with the shingle in the low 16 bits.
    min_arrivals = np.full((len(shingles.offsets) - 1, slots), np.inf).view(np.uint64)
    seeds = shingles.hashes
    mean_intervals = 1 / shingles.weights
    text_indices = owners(np.diff(shingles.offsets))
    last_times = np.zeros(len(seeds))
    total_draws = 0
    while len(seeds):
        draws = min(max(_ARRIVALS_PER_PASS // len(seeds), 1), slots)
        random_bits = mix64(
            seeds
            + np.arange(total_draws + 1, total_draws + draws + 1, dtype="u8")[:, None]
            * GOLDEN_RATIO_64
        )
        times = (
            -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40) * mean_intervals
        )
        times[0] += last_times
        times = times.cumsum(axis=0)
        slot = ((random_bits & 0xFFFFFF) * slots >> 24).view(np.int64)
        arrivals = times.view(np.uint64) >> 16 << 16 | seeds & 0xFFFF
        np.minimum.at(
            min_arrivals.ravel(),
            (text_indices * slots + slot).ravel(),
            arrivals.ravel(),
        )

        active = np.flatnonzero(arrivals[-1] < min_arrivals.max(axis=1)[text_indices])
        seeds = seeds[active]
        mean_intervals = mean_intervals[active]
        text_indices = text_indices[active]
        last_times = times[-1, active]
        total_draws += draws
    return min_arrivals.astype(np.uint16)


def probability_jaccard(shingles: Shingles, left: int, right: int) -> float:
    """Return the exact probability Jaccard similarity of two texts.

    This is the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i).
    After sorting by x / y, the maximum is the y term before i and the x term from i onward.
    """
    (left_hashes, left_weights), (right_hashes, right_weights) = shingles.of(
        left
    ), shingles.of(right)
    _, left_indices, right_indices = np.intersect1d(
        left_hashes, right_hashes, True, return_indices=True
    )
    order = np.argsort(
        left_weights[left_indices] / right_weights[right_indices], kind="stable"
    )
    x = left_weights[left_indices[order]]
    y = right_weights[right_indices[order]]
    y_prefix_sum = right_weights.sum() - y.sum() + np.cumsum(y)
    x_suffix_sum = left_weights.sum() - np.cumsum(x)
    return float(np.sum(1 / (y_prefix_sum / y + x_suffix_sum / x)))


def compute_similarity_bounds(shingles: Shingles) -> np.ndarray:
    """Return pairwise upper bounds on text similarity, which are exact for unit weights.

    Merging all shared shingles into one can only increase the similarity, to
    1 / (1 / a + 1 / b - 1), where a and b are each text's fraction of weight on shared shingles.
    """
    n_texts = len(shingles.offsets) - 1
    _, shingle_ids, doc_freqs = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    shared_indices = np.flatnonzero(doc_freqs[shingle_ids] > 1)
    shared_indices = shared_indices[np.argsort(shingle_ids[shared_indices])]
    columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[shared_indices]]
    rows = owners(np.diff(shingles.offsets))[shared_indices]
    weights = shingles.weights[shared_indices]

    shared_weights = np.zeros((n_texts, n_texts))
    block_width = 2**20 // n_texts
    for start in range(0, np.count_nonzero(doc_freqs > 1), block_width):
        block = slice(*np.searchsorted(columns, [start, start + block_width]))
        dense = np.zeros((n_texts, columns[block][-1] - start + 1))
        dense[rows[block], columns[block] - start] = weights[block]
        shared_weights += dense @ np.sign(dense).T
    overlap_ratios = (
        shared_weights / row_sums(shingles.weights, shingles.offsets)[:, None]
    )
    with np.errstate(divide="ignore"):
        return 1 / (1 / overlap_ratios + 1 / overlap_ratios.T - 1)

"""SentencePiece segmentation by Viterbi decoding over a piece lattice, in max-plus algebra.

In a unigram model, a piece's weight is its score. A sequence is a valid BPE output if and only if
every adjacent pair stays unmerged when encoded in isolation (Berglund and van der Merwe, 2023).
For BPE, a piece therefore has weight 0 after a compatible piece and negative infinity otherwise,
so the only finite path is the BPE segmentation. Both model types use the same recurrence.
"""

from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import lengths_to_offsets, concat_ranges, row_sums
from skyledger.llm.piece_model import NO_PIECE, PieceModel
from skyledger.llm.texts import RaggedArray, as_binary, utf8_bytes


class TransferMatrix(NamedTuple):
    """Best path weights from each entry state to each exit state of a chunk, up to a constant.

    A state is a piece that covers the last character before a boundary. `overhangs` holds how far
    each exit state's piece extends past that boundary.
    """

    weights: np.ndarray
    overhangs: np.ndarray


def segment(model: PieceModel, texts: RaggedArray) -> RaggedArray:
    """Segment normalised texts into pieces.

    Every path passes through the positions that no piece spans, so texts are split there, mostly
    into words. The words are deduplicated and decoded in one vectorised batch.
    """
    is_split = np.ones(len(texts.values) + 1, bool)
    is_split[1:-1] = ~model.may_join(texts.values[:-1], texts.values[1:])
    is_split[texts.offsets] = True
    splits = np.flatnonzero(is_split)
    words = as_binary(RaggedArray(texts.values, splits)).dictionary_encode()
    unique_words = utf8_bytes(words.dictionary)
    decoded = _viterbi_decode(
        model,
        RaggedArray(unique_words.values.view(np.int32), unique_words.offsets // 4),
    )

    word_idx = words.indices.to_numpy()
    counts = decoded.lengths[word_idx]
    pieces = decoded.values[concat_ranges(decoded.offsets[word_idx], counts)]
    return RaggedArray(
        pieces, lengths_to_offsets(counts)[np.searchsorted(splits, texts.offsets)]
    )


def compute_transfer_matrix(
    model: PieceModel, chars: np.ndarray, start: int, stop: int
) -> TransferMatrix:
    """Compute the transfer matrix of `chars[start:stop]`, using the rest of `chars` as context."""
    # All best paths agree between the first and last positions that no piece spans. That range
    # only adds a constant, so it can be replaced with a single unknown character.
    chunk = chars[start:stop]
    splits = start + 1 + np.flatnonzero(~model.may_join(chunk[:-1], chunk[1:]))
    if len(splits) > 1:
        chars = np.concatenate(
            [chars[: splits[0]], [model.unknown_char], chars[splits[-1] :]]
        )
        stop -= splits[-1] - splits[0] - 1

    longest = model.longest_pieces(chars, np.arange(1, len(chars) + 1))
    entries, entry_ends = _find_covering_pieces(model, longest, start)
    if stop == len(chars):
        exits = np.array([NO_PIECE])
        exit_ends = np.array([stop])
    else:
        exits, exit_ends = _find_covering_pieces(model, longest, stop)
    best_weights, last_pieces, offsets = _viterbi_forward(
        model, longest, entry_ends, stop - entry_ends, entries
    )

    gap_lengths = exit_ends - model.lengths[exits] - entry_ends[:, None]
    cells = (offsets[:-1, None] + np.maximum(gap_lengths, 0)).ravel()
    weights = best_weights[cells] + model.weights(
        last_pieces[cells], np.tile(exits, len(entries))
    )
    weights[gap_lengths.ravel() < 0] = -np.inf
    return TransferMatrix(weights.reshape(gap_lengths.shape), exit_ends - stop)


def find_boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the exit state of each chunk on the best path through a text.

    The max-plus product is associative, so adjacent matrices are combined by tree reduction. Each
    product records its best intermediate states, which a top-down pass uses to recover the path.
    """
    levels = []
    while len(matrices) > 1:
        sums = [
            left[:, :, None] + right
            for left, right in zip(matrices[::2], matrices[1::2])
        ]
        levels.append([pair_sum.argmax(axis=1) for pair_sum in sums])
        matrices = [pair_sum.max(axis=1) for pair_sum in sums] + matrices[
            2 * len(sums) :
        ]
    states = [0, 0]
    for level in reversed(levels):
        refined = []
        for backpointers, entry_state, exit_state in zip(level, states, states[1:]):
            refined += [entry_state, int(backpointers[entry_state, exit_state])]
        states = refined + states[len(level) :]
    return states[1:]


def _find_covering_pieces(
    model: PieceModel, longest: np.ndarray, boundary: int
) -> tuple[np.ndarray, ...]:
    """Return the pieces that cover the character before `boundary`, and their end positions."""
    if boundary == 0:
        return np.array([NO_PIECE]), np.array([0])
    overhangs, pieces = model.suffix_pieces(
        longest[boundary - 1 : boundary - 1 + model.reach]
    )
    is_covering = model.lengths[pieces] > overhangs
    return pieces[is_covering], boundary + overhangs[is_covering]


def _viterbi_decode(model: PieceModel, words: RaggedArray) -> RaggedArray:
    """Run the forward pass over all words, then backtrack from the end of each word."""
    max_lengths = concat_ranges(np.ones_like(words.lengths), words.lengths)
    longest = model.longest_pieces(words.values, max_lengths)
    _, last_pieces, offsets = _viterbi_forward(
        model, longest, words.offsets[:-1], words.lengths, NO_PIECE
    )
    on_path = np.zeros(len(last_pieces), bool)
    cells = offsets[1:] - 1
    while len(cells := cells[last_pieces[cells] != NO_PIECE]):
        on_path[cells] = True
        cells = cells - model.lengths[last_pieces[cells]]
    return RaggedArray(
        last_pieces[on_path], lengths_to_offsets(row_sums(on_path, offsets))
    )


def _viterbi_forward(
    model: PieceModel,
    longest: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    previous_pieces: np.ndarray | int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the best weight and last piece for every prefix of each span, vectorised over spans.

    The cells of span `i` start at `offsets[i]`, which holds the empty prefix.
    """
    offsets = lengths_to_offsets(lengths + 1)
    best_weights = np.full(offsets[-1], -np.inf)
    last_pieces = np.full(offsets[-1], NO_PIECE, np.int32)
    best_weights[offsets[:-1]], last_pieces[offsets[:-1]] = 0.0, previous_pieces
    spans = np.arange(len(starts))
    for prefix_len in range(1, lengths.max(initial=0) + 1):
        spans = spans[lengths[spans] >= prefix_len]
        span_idx, pieces = model.suffix_pieces(longest[starts[spans] + prefix_len - 1])
        in_bounds = model.lengths[pieces] <= prefix_len
        pieces = pieces[in_bounds]
        cells = offsets[spans[span_idx[in_bounds]]] + prefix_len
        previous_cells = cells - model.lengths[pieces]
        weights = best_weights[previous_cells] + model.weights(
            last_pieces[previous_cells], pieces
        )
        np.maximum.at(best_weights, cells, weights)
        is_best = weights == best_weights[cells]
        last_pieces[cells[is_best]] = pieces[is_best]
    return best_weights, last_pieces, offsets

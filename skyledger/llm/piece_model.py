"""Array representation of a SentencePiece model for vectorized matching against whole texts."""

import math
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from skyledger.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from skyledger.llm.texts import RaggedArray, as_binary, utf8_bytes

SPACE_MARK = "▁"

# Sentinel for the start and end of a sequence. Per-piece tables reserve their last entry for it.
NO_PIECE = -1

_CHAR_BITS = 21
_TABLE_BITS = 20

# SentencePiece scores an unknown character this far below the minimum score.
_UNKNOWN_PENALTY = 10.0


class PieceModel:
    """A lossless unigram or BPE model, with byte fallback and no text normalization."""

    def __init__(self, model_file: str) -> None:
        processor = SentencePieceProcessor(model_file=model_file)
        ids = range(processor.vocab_size())
        tokens = [processor.id_to_piece(piece) for piece in ids]
        byte_pieces = {
            int(tokens[piece][1:-1], 16): piece
            for piece in ids
            if processor.is_byte(piece)
        }
        probe = " a  \tﬁ "
        if len(byte_pieces) < 256 or processor.decode(processor.encode(probe)) != probe:
            raise ValueError(
                f"{model_file} loses text: it normalises or has no byte fallback"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocabulary = {
            tokens[piece]: piece
            for piece in ids
            if not any(check(piece) for check in special_checks)
        }

        self.prefix = SPACE_MARK * processor.normalize("a").startswith(SPACE_MARK)
        self.unknown = processor.unk_id()
        self.byte_pieces = np.array(
            [byte_pieces[byte] for byte in range(256)], np.int32
        )
        self.lengths = np.array(
            [len(token) if token in vocabulary else 1 for token in tokens] + [0]
        )
        self.reach = int(self.lengths.max())
        self.scores = np.array([*map(processor.get_score, ids), 0.0])
        self.scores[self.unknown] = self.scores.min() - _UNKNOWN_PENALTY
        self.merges = (
            None if _is_unigram(processor) else _MergeRules(vocabulary, self.scores)
        )

        surfaces = {piece: bytes([byte]) for byte, piece in byte_pieces.items()}
        surfaces |= {
            piece: token.replace(SPACE_MARK, " ").encode()
            for token, piece in vocabulary.items()
        }
        surfaces[self.unknown] = processor.decode([self.unknown]).encode()
        self.surfaces = pa.array(
            [surfaces.get(piece, b"") for piece in ids], pa.large_binary()
        )
        self._index(vocabulary)

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Replace spaces with `SPACE_MARK` and add the dummy prefix, if any, to non-empty texts."""
        escaped = pc.replace_substring(texts, " ", SPACE_MARK)
        prefixed = pc.binary_replace_slice(escaped, 0, 0, self.prefix)
        return pc.if_else(pc.equal(texts, ""), "", prefixed)

    def may_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Test whether each character bigram occurs in any piece, allowing only false positives."""
        return self._joins[_pair_hash_slot(left, right)]

    def longest_pieces(self, chars: np.ndarray, max_lengths: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each position, up to `max_lengths` characters."""
        longest = np.full(len(chars), self.unknown, np.int32)
        positions = np.arange(len(chars))
        nodes = np.zeros(len(chars), np.int64)
        for depth in range(self.reach):
            nodes = (
                self._trie.get_indexer(nodes << _CHAR_BITS | chars[positions - depth])
                + 1
            )
            pieces = self._node_pieces[nodes]
            longest[positions[pieces != NO_PIECE]] = pieces[pieces != NO_PIECE]
            active = np.flatnonzero((nodes > 0) & (max_lengths[positions] > depth + 1))
            positions = positions[active]
            nodes = nodes[active]
        return longest

    def suffix_pieces(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return input row indices and ids for all suffix pieces of each piece, shortest first."""
        starts = self._suffixes.offsets[pieces]
        counts = self._suffixes.offsets[pieces + 1] - starts
        return owners(counts), self._suffixes.values[concat_ranges(starts, counts)]

    def weights(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the transition weight of each piece given the previous piece."""
        if self.merges is None:
            return self.scores[pieces]
        return np.where(self.merges.stay_apart(previous, pieces), 0.0, -np.inf)

    def spell_unknown(self, pieces: RaggedArray, chars: np.ndarray) -> RaggedArray:
        """Apply byte fallback: replace unknown pieces with their characters' UTF-8 byte pieces."""
        is_unknown = pieces.values == self.unknown
        unknown_chars = chars[np.cumsum(self.lengths[pieces.values])[is_unknown] - 1]
        widths = np.ones(len(is_unknown), np.int64)
        widths[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        fallback_bytes = np.frombuffer(
            unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(pieces.values, widths)
        ids[ids == self.unknown] = self.byte_pieces[fallback_bytes]
        return RaggedArray(ids, lengths_to_offsets(widths)[pieces.offsets])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, treating null and out-of-vocabulary ids as unknown."""
        flat_ids = ids.flatten().fill_null(self.unknown).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)), flat_ids, self.unknown
        )
        data, byte_offsets = utf8_bytes(self.surfaces.take(valid_ids))
        row_offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        encoded = as_binary(RaggedArray(data, byte_offsets[row_offsets])).to_pylist()
        texts = (text.decode(errors="replace") for text in encoded)
        return pa.array(
            [text.removeprefix(" " * len(self.prefix)) for text in texts], pa.string()
        )

    def _index(self, vocabulary: dict[str, int]) -> None:
        """Build the trie of reversed pieces, the suffix table and the character bigram filter."""
        edges: dict[int, int] = {}
        terminal_pieces = {}
        suffixes = [[piece] for piece in range(len(self.surfaces))]
        for token, piece in vocabulary.items():
            node = 0
            for char in reversed(token):
                node = edges.setdefault(node << _CHAR_BITS | ord(char), len(edges) + 1)
            terminal_pieces[node] = piece
            token_suffixes = (token[start:] for start in reversed(range(len(token))))
            suffixes[piece] = [
                vocabulary[suffix] for suffix in token_suffixes if suffix in vocabulary
            ]
        self._trie = pd.Index(list(edges))
        self._node_pieces = np.array(
            [terminal_pieces.get(node, NO_PIECE) for node in range(len(edges) + 1)]
        )
        self._suffixes = RaggedArray(
            np.concatenate(suffixes), lengths_to_offsets(list(map(len, suffixes)))
        )

        bigrams = {
            bigram for token in vocabulary for bigram in pairwise(map(ord, token))
        }
        self._joins = np.zeros(2**_TABLE_BITS, bool)
        self._joins[
            _pair_hash_slot(*np.array(list(bigrams), np.int32).reshape(-1, 2).T)
        ] = True
        alphabet = set("".join(vocabulary))
        self.unknown_char = next(
            code_point for code_point in count() if chr(code_point) not in alphabet
        )


class _MergeRules:
    """BPE merge sequence of each piece: the next merge score and first and last parts per step."""

    def __init__(self, vocabulary: dict[str, int], scores: np.ndarray) -> None:
        self.size = len(scores)
        shape = (self.size, max(map(len, vocabulary)))
        self.next_score = np.full(shape, -np.inf, np.float32)
        self.first_part = np.full(shape, self.size - 1, np.int32)
        self.last_part = self.first_part.copy()
        self.is_reachable = np.ones(self.size, bool)
        token_scores = {
            token: float(scores[piece]) for token, piece in vocabulary.items()
        }
        pair_scores = {}
        for token, piece in vocabulary.items():
            for left, right in (
                (token[:split], token[split:]) for split in range(1, len(token))
            ):
                if left in vocabulary and right in vocabulary:
                    pair_scores[vocabulary[left] * self.size + vocabulary[right]] = (
                        token_scores[token]
                    )
            parts = list(token)
            for step in range(len(token)):
                self.first_part[piece, step] = vocabulary.get(parts[0], self.size - 1)
                self.last_part[piece, step] = vocabulary.get(parts[-1], self.size - 1)
                merge_scores = [
                    token_scores.get(left + right, -math.inf)
                    for left, right in pairwise(parts)
                ]
                if max(merge_scores, default=-math.inf) == -math.inf:
                    break
                self.next_score[piece, step] = max(merge_scores)
                best_idx = merge_scores.index(max(merge_scores))
                parts[best_idx : best_idx + 2] = [parts[best_idx] + parts[best_idx + 1]]
            self.is_reachable[piece] = len(parts) == 1
        self.pairs = pd.Index(list(pair_scores), dtype=np.int64)
        self.pair_scores = np.array([*pair_scores.values(), -np.inf], np.float32)
        # Cache of recent `stay_apart` results, each packed as 2 * pair key + result.
        self.answers = np.full(2**_TABLE_BITS, -1, np.int64)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether encoding each pair's concatenated text yields the same two pieces."""
        pair_keys = (left + np.int64(1)) * self.size + (right + 1)
        entries = self.answers[_cache_slot(pair_keys)]
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            codes, new_keys = pd.factorize(pair_keys[cache_misses])
            new_entries = 2 * new_keys + self._replay(
                new_keys // self.size - 1, new_keys % self.size - 1
            )
            self.answers[_cache_slot(new_keys)] = new_entries
            entries[cache_misses] = new_entries[codes]
        return (entries & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE builds both pieces without a merge crossing their boundary.

        Merges are replayed highest score first, with ties resolved leftmost first.
        """
        is_separate = self.is_reachable[left] & self.is_reachable[right]
        rows = np.flatnonzero(is_separate)
        max_steps = self.next_score.shape[1]
        left = left[rows] * max_steps
        right = right[rows] * max_steps
        while len(rows):
            left_scores = self.next_score.take(left)
            right_scores = self.next_score.take(right)
            boundary_keys = self.last_part.take(left) * np.int64(
                self.size
            ) + self.first_part.take(right)
            boundary_scores = self.pair_scores[self.pairs.get_indexer(boundary_keys)]
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_separate[rows[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            left_first = left_scores >= right_scores
            left = left + left_first
            right = right + ~left_first
            rows = rows[active]
            left = left[active]
            right = right[active]
        return is_separate


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=1))
    except RuntimeError:
        return False


def _pair_hash_slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * 1021 + right) & (2**_TABLE_BITS - 1)


def _cache_slot(pair_keys: np.ndarray) -> np.ndarray:
    return (pair_keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - _TABLE_BITS)).view(
        np.int64
    )

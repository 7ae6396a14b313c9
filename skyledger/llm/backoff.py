"""N-gram extraction for a block of texts, and scoring with a weighted backoff automaton."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets
from skyledger.llm.texts import word_hashes

# End-of-text token. At the beginning of an n-gram, it marks the start of the next text.
END_TOKEN = 0
_ROOT_STATE = 0
_LANE_TOKENS = 128


@dataclass(frozen=True)
class DirichletSmoothing:
    """P(w | h) = (c(h w) + a P(w | shorter h)) / (c(h) + a), with a = prior * c(h) ** growth.

    The Dirichlet prior grows like the number of distinct words following h under Heaps' law, and
    requires only counts. Unigrams use add-one smoothing, with one extra count shared by all
    out-of-vocabulary words.
    """

    order: int = 3
    prior: float = 8.0
    growth: float = 0.8

    def __post_init__(self) -> None:
        if self.order < 1 or self.prior <= 0:
            raise ValueError("The order must be 1 or more, and the prior positive")

    def mass(self, context_counts: np.ndarray) -> np.ndarray:
        """Return the pseudo-count that each context assigns to its lower-order distribution."""
        return self.prior * np.maximum(context_counts, 1) ** self.growth


class Ngrams(NamedTuple):
    """The distinct n-grams of one order. Prefixes and suffixes index into the (n-1)-grams."""

    hashes: np.ndarray
    prefixes: np.ndarray
    suffixes: np.ndarray
    words: np.ndarray
    own_counts: np.ndarray


class NgramBlock:
    """Texts encoded as one stream of token ids, with its n-grams of up to `order` tokens.

    The stream begins with a sentinel end token; `offsets` start after it. Only n-grams from
    training texts are counted, and n-grams never cross text boundaries.
    """

    def __init__(self, texts: pa.Array, is_training: np.ndarray, order: int) -> None:
        words = word_hashes(pc.ascii_lower(texts))
        self.tokens, vocabulary = pd.factorize(
            np.insert(words.values, words.offsets, END_TOKEN)
        )
        self.offsets = lengths_to_offsets(words.lengths + 1)
        training_mask = np.append(False, np.repeat(is_training, words.lengths + 1))

        vocab_size = len(vocabulary)
        roots = np.zeros(vocab_size, np.int32)
        counts = np.bincount(self.tokens[training_mask], minlength=vocab_size)
        self.levels = [Ngrams(vocabulary, roots, roots, np.arange(vocab_size), counts)]
        ngram_ending_at = self.tokens
        for length in range(2, order + 1):
            can_extend = (ngram_ending_at >= 0) & (
                (self.tokens != END_TOKEN) | (length == 2)
            )
            positions = np.flatnonzero(can_extend[:-1]) + 1
            ngram_ids, keys = pd.factorize(
                ngram_ending_at[positions - 1] * vocab_size + self.tokens[positions]
            )
            prefixes, last_words = (
                part.astype(np.int32) for part in np.divmod(keys, vocab_size)
            )
            suffixes = np.empty_like(prefixes)
            suffixes[ngram_ids] = ngram_ending_at[positions]
            hashes = mix64(
                self.levels[-1].hashes[prefixes] * GOLDEN_RATIO_64
                + vocabulary[last_words]
            )
            counts = np.bincount(
                ngram_ids[training_mask[positions]], minlength=len(keys)
            )
            self.levels.append(Ngrams(hashes, prefixes, suffixes, last_words, counts))
            ngram_ending_at = np.full(len(self.tokens), -1)
            ngram_ending_at[positions] = ngram_ids


class BackoffAutomaton:
    """A weighted automaton with a state per observed context and an arc per observed n-gram.

    Weights are log10 probabilities. A state with no arc for a word follows its failure arc to the
    next shorter context. The root's failure arc consumes the word as out-of-vocabulary.
    """

    def __init__(
        self,
        levels: list[Ngrams],
        counts: list[np.ndarray],
        total: int,
        smoothing: DirichletSmoothing,
    ) -> None:
        """Build the automaton from corpus-wide `counts` and their add-one denominator `total`."""
        state_offsets = lengths_to_offsets([1, *map(len, counts)])
        self.words = len(counts[0])
        self.memory = len(levels) - 1
        self.start = state_offsets[1] + END_TOKEN if len(levels) > 1 else _ROOT_STATE
        failures = [[_ROOT_STATE]]
        failure_weights = [[-np.log10(total)]]
        arcs = []
        probabilities = (counts[0] + 1) / total
        for depth, (level, level_counts) in enumerate(zip(levels, counts)):
            if depth:
                mass = smoothing.mass(counts[depth - 1])
                denominators = counts[depth - 1] + mass
                pseudo_counts = mass[level.prefixes] * probabilities[level.suffixes]
                probabilities = (level_counts + pseudo_counts) / denominators[
                    level.prefixes
                ]
                failures.append(state_offsets[depth - 1] + levels[depth - 1].suffixes)
                failure_weights.append(np.log10(mass / denominators))
            seen = np.flatnonzero(level_counts)
            if depth + 1 < len(levels):
                targets = state_offsets[depth + 1] + seen
            else:
                targets = state_offsets[depth] + level.suffixes[seen]
            targets[level.words[seen] == END_TOKEN] = self.start
            keys = (
                state_offsets[depth] + level.prefixes[seen]
            ) * self.words + level.words[seen]
            arcs.append((keys, targets, np.log10(probabilities[seen])))
        keys, self.targets, self.weights = map(np.concatenate, zip(*arcs))
        self.arcs = pd.Index(keys)
        self.failures = np.concatenate(failures)
        self.failure_weights = np.concatenate(failure_weights)

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state and return the next states and the accumulated weights."""
        next_states = np.full(len(states), _ROOT_STATE)
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc_ids = self.arcs.get_indexer(states * self.words + words[pending])
            has_arc = arc_ids >= 0
            next_states[pending[has_arc]] = self.targets[arc_ids[has_arc]]
            weights[pending[has_arc]] += self.weights[arc_ids[has_arc]]
            weights[pending[~has_arc]] += self.failure_weights[states[~has_arc]]
            needs_backoff = ~has_arc & (states != _ROOT_STATE)
            pending = pending[needs_backoff]
            states = self.failures[states[needs_backoff]]
        return next_states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the weight of each token after the first, scanning a block's stream left to right.

        The stream is split into lanes that advance in lockstep. Each lane first consumes the
        preceding context tokens, so it starts in the same state as a sequential scan would.
        """
        lane_starts = np.arange(1, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT_STATE)
        weights = np.empty((len(lane_starts), _LANE_TOKENS))
        for offset in range(-self.memory, 0):
            states, _ = self.step(
                states, tokens.take(lane_starts + offset, mode="clip")
            )
        for offset in range(_LANE_TOKENS):
            states, weights[:, offset] = self.step(
                states, tokens.take(lane_starts + offset, mode="clip")
            )
        return weights.ravel()[: len(tokens) - 1]

"""Approximate passage matching: a q-gram filter on diagonal bands, then banded alignment.

By the q-gram lemma, a passage of n characters that matches with k edits retains n + 1 - q (k + 1)
of its q-grams, which lie on k + 1 adjacent diagonals. The filter therefore has no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    slice_by_size,
)
from skyledger.llm.texts import code_points

_SPACE = 0x20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Text is filtered in windows of 2**_WINDOW_BITS characters, shortened if they exceed the hit limit.
_WINDOW_BITS = 17
_HITS_PER_WINDOW = 2**21
_ALIGNMENTS_PER_STEP = 2048
_ROWS_PER_PRUNING = 12

# An alignment cell packs the edit count into its high bits and the start column into its low bits.
_EDIT_COST = 2**12


@dataclass(frozen=True)
class EditBudget:
    """Leak thresholds: an item's passage must match with at most `error_rate` edits per character.

    A passage is any `passage_chars` consecutive characters of an item, or the whole item if it is
    shorter. Any `run_words` consecutive words also form a passage, but must match exactly.
    Passages shorter than `min_chars` are too common to indicate a leak.
    """

    passage_chars: int = 100
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 20
    run_words: int = 13

    def __post_init__(self) -> None:
        if not 0 < self.q <= self.min_chars <= self.passage_chars < _EDIT_COST:
            raise ValueError(
                f"Expected 0 < q <= min_chars <= passage_chars < {_EDIT_COST}"
            )
        if not 0 <= self.error_rate * self.q < 1:
            raise ValueError("At an error rate of 1 / q, no q-gram need survive")
        if self.run_words < 1:
            raise ValueError("Expected 0 < run_words")

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the edits allowed for each passage length, capped so one q-gram stays intact."""
        allowed = np.floor(lengths * self.error_rate + 1e-9).astype(np.int64)
        return np.minimum(allowed, lengths // self.q - 1)


class NormalisedTexts(NamedTuple):
    """Lowercased texts, with each inner run of non-alphanumeric characters collapsed to a space."""

    chars: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray


def normalise_texts(texts: pa.Array) -> NormalisedTexts:
    """Normalise texts and record each character's position in its original text."""
    points, offsets = code_points(texts)
    alphabet = np.flatnonzero(np.bincount(points))
    lookup = np.zeros(points.max(initial=0) + 1, np.int32)
    lookup[alphabet] = [
        ord(c.lower()[0]) if c.isalnum() else _SPACE for c in map(chr, alphabet)
    ]
    chars = lookup[points]
    in_word = chars != _SPACE
    follows_word = np.append(False, in_word)
    follows_word[offsets] = False
    indices = np.flatnonzero(in_word | follows_word[:-1])
    bounds = np.searchsorted(indices, offsets)
    return NormalisedTexts(
        chars[indices], bounds, indices - np.repeat(offsets[:-1], np.diff(bounds))
    )


def _run_lengths(
    chars: np.ndarray, offsets: np.ndarray, budget: EditBudget
) -> np.ndarray:
    """Return the length of the word run starting at each position of the normalised items, or 0.

    Runs of `passage_chars` or more are skipped, since the passages they contain already cover them.
    """
    in_word = chars != _SPACE
    continues_word = np.append(False, in_word) & np.append(in_word, False)
    continues_word[offsets] = False
    ends = np.flatnonzero(in_word & ~continues_word[1:])[budget.run_words - 1 :] + 1
    starts = np.flatnonzero(in_word & ~continues_word[:-1])[: len(ends)]
    is_valid = ends <= offsets[np.searchsorted(offsets, starts, "right")]
    is_valid &= (ends - starts >= budget.min_chars) & (
        ends - starts < budget.passage_chars
    )
    lengths = np.zeros(len(chars), np.int16)
    lengths[starts[is_valid]] = (ends - starts)[is_valid]
    return lengths


class PassageIndex:
    """An inverted q-gram index over the passages of a set of items."""

    def __init__(self, texts: pa.Array, budget: EditBudget) -> None:
        self.q = budget.q
        self.chars, offsets, _ = normalise_texts(texts)
        lengths = np.diff(offsets)
        lengths[lengths > 0] -= self.chars[offsets[1:][lengths > 0] - 1] == _SPACE
        self.items = np.flatnonzero(lengths >= budget.min_chars)
        starts = offsets[self.items]
        lengths = lengths[self.items]

        self.lengths = np.minimum(lengths, budget.passage_chars)
        self.edits = budget.edits(self.lengths)
        self.least_hits = self.lengths + 1 - self.q * (self.edits + 1)
        self.most_edits = int(self.edits.max(initial=0))
        self.reach = budget.passage_chars + self.most_edits

        self.first_starts, self.last_starts = starts, starts + lengths - self.lengths
        self.run_lengths = _run_lengths(self.chars, offsets, budget)
        self.least_run_hits = budget.min_chars + 1 - self.q

        # Each hit is packed into one integer that sorts by item, diagonal, then window position.
        positions = concat_ranges(starts, lengths - self.q + 1)
        self.diagonals = len(self.chars) + 2 ** (_WINDOW_BITS + 1)
        postings = (
            owners(lengths - self.q + 1) * self.diagonals + len(self.chars) - positions
        )
        self.slot_bits = min(len(positions).bit_length() + 5, 24)
        slots = self._slots(self.chars)[positions]
        self.postings = postings[np.argsort(slots)] << _WINDOW_BITS
        counts = np.bincount(slots, minlength=2**self.slot_bits)
        self.first_posting = lengths_to_offsets(counts).astype(np.int32)
        self.is_filled = counts > 0

    def search(self, texts: pa.Array) -> pa.Table:
        """Return passage matches: the `text` and `item` indices, `start`, `end` and `edits`."""
        normalised = normalise_texts(texts)
        padding = self.most_edits + 1
        stream = np.insert(normalised.chars, np.repeat(normalised.offsets, padding), 0)
        matches = [np.empty((4, 0), np.int64)]
        matches += [
            self._align(stream, *regions) for regions in self._region_batches(stream)
        ]
        item, start, end, edits = np.concatenate(matches, axis=1)

        text_starts = normalised.offsets + padding * np.arange(
            1, len(normalised.offsets) + 1
        )
        text = np.searchsorted(text_starts, (start + end) // 2, "right") - 1
        bounds = np.stack([start, end - 1]) - padding * (text + 1)
        first, last = normalised.origins[
            bounds.clip(normalised.offsets[text], normalised.offsets[text + 1] - 1)
        ]
        columns = {
            "item": self.items[item],
            "start": first,
            "end": last + 1,
            "edits": edits,
        }
        return pa.table({"text": text, **columns})

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position. Alignment removes false positives from collisions."""
        hashes = np.zeros(max(len(chars) - self.q + 1, 0), np.uint32)
        for shift in range(self.q):
            hashes += chars[shift : shift + len(hashes)].view(np.uint32)
            hashes *= _HASH_MULTIPLIER
        return (hashes >> (32 - self.slot_bits)).astype(np.intp)

    def _region_batches(self, stream: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of candidate regions, with one row per `_align` argument after `stream`."""
        pending = np.empty((5, 0), np.int64)
        for start, hits in self._hits(stream):
            for regions in chain(self._regions(hits), [self._run_regions(hits)]):
                regions[-1] += start
                pending = np.concatenate([pending, regions], axis=1)
                while pending.shape[1] >= _ALIGNMENTS_PER_STEP:
                    batch, pending = np.split(pending, [_ALIGNMENTS_PER_STEP], axis=1)
                    yield batch
        if pending.size:
            yield pending

    def _hits(self, stream: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each window's start and sorted hits. Windows overlap by the max match length."""
        start = 0
        while len(self.items):
            slots = self._slots(stream[start : start + 2**_WINDOW_BITS])
            positions = np.flatnonzero(self.is_filled[slots])
            posting_starts = self.first_posting[slots[positions]]
            counts = self.first_posting[slots[positions] + 1] - posting_starts
            cutoff = np.searchsorted(np.cumsum(counts), _HITS_PER_WINDOW)
            size = len(slots)
            if cutoff < len(positions):
                size = min(size, max(positions[cutoff], 2 * self.reach))
            in_window = slice(np.searchsorted(positions, size))
            hits = self.postings[
                concat_ranges(posting_starts[in_window], counts[in_window])
            ]
            hits += np.repeat(
                positions[in_window] * (2**_WINDOW_BITS + 1), counts[in_window]
            )
            hits.sort()
            yield start, hits
            if start + size + self.q > len(stream):
                return
            start += size - self.reach

    def _regions(self, hits: np.ndarray) -> Iterator[np.ndarray]:
        """Yield passages covering a hit that starts a band with enough hits, once per band."""
        diagonals = hits >> _WINDOW_BITS
        lookahead = diagonals[self.least_hits.min() - 1 :]
        seeds = np.flatnonzero(
            lookahead - diagonals[: len(lookahead)] <= self.most_edits
        )
        item = diagonals[seeds] // self.diagonals
        band_hits = (
            np.searchsorted(diagonals, diagonals[seeds] + self.edits[item], "right")
            - seeds
        )
        seeds = seeds[band_hits >= self.least_hits[item]]

        item, position, min_diag = self._anchors(hits[seeds])
        first = np.maximum(
            position + self.q - self.lengths[item], self.first_starts[item]
        )
        stop = np.minimum(position, self.last_starts[item]) + 1
        first[1:] = np.maximum(
            first[1:], np.where(min_diag[1:] == min_diag[:-1], stop[:-1], 0)
        )
        counts = stop - first
        for batch in slice_by_size(counts, _ALIGNMENTS_PER_STEP):
            item_idx, band = np.repeat(
                [item[batch], min_diag[batch]], counts[batch], axis=1
            )
            starts = concat_ranges(first[batch], counts[batch])
            yield np.stack(
                [item_idx, starts, self.lengths[item_idx], self.edits[item_idx], band]
            )

    def _run_regions(self, hits: np.ndarray) -> np.ndarray:
        """Return the word runs whose q-grams all have consecutive hits on a single diagonal."""
        lookahead = hits[self.least_run_hits - 1 :]
        seeds = np.flatnonzero(lookahead - hits[: len(lookahead)] < self.least_run_hits)
        last_offset = self.run_lengths[self._locate(hits[seeds])[0]] - self.q
        is_complete = (
            hits.take(seeds + last_offset, mode="clip") - hits[seeds] == last_offset
        )
        seeds = seeds[is_complete & (last_offset >= 0)]

        item, starts, min_diag = self._anchors(hits[seeds])
        return np.stack(
            [item, starts, self.run_lengths[starts], np.zeros_like(item), min_diag]
        )

    def _locate(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode each hit into its position in `self.chars` and the shift to its window position."""
        shift = (hits >> _WINDOW_BITS) % self.diagonals - len(self.chars)
        return (hits & (2**_WINDOW_BITS - 1)) - shift, shift

    def _anchors(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return distinct (item, position, band's lowest diagonal), sorted by band and position."""
        position, shift = self._locate(hits)
        min_diag = shift - shift % (self.most_edits + 1) - self.most_edits
        min_diag, position = np.divmod(
            np.unique(min_diag * len(self.chars) + position), len(self.chars)
        )
        return (
            np.searchsorted(self.first_starts, position, "right") - 1,
            position,
            min_diag,
        )

    def _align(
        self,
        stream: np.ndarray,
        item: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        max_edits: np.ndarray,
        min_diag: np.ndarray,
    ) -> np.ndarray:
        """Run banded alignment on whole passages, row by row, and return matches within budget."""
        width = 3 * self.most_edits + 1
        rows = np.arange(lengths.max() + width)[:, None]
        pattern = self.chars.take(starts + rows[:-width], mode="clip")
        text = stream.take(starts + min_diag + rows, mode="clip")

        cells = np.repeat(
            np.arange(width, dtype=np.int32)[:, None], len(starts), axis=1
        )
        last_row = np.full_like(cells, (self.most_edits + 1) * _EDIT_COST)
        active = np.arange(len(starts))
        for row in range(lengths.max()):
            prev_row, cells = cells, cells + (text[:width] != pattern[0]) * np.int32(
                _EDIT_COST
            )
            np.minimum(cells[:-1], prev_row[1:] + _EDIT_COST, out=cells[:-1])
            # Power-of-two steps combine to cover any number of insertions within the edit budget.
            for step in (2**bit for bit in range(self.most_edits.bit_length())):
                np.minimum(
                    cells[step:], cells[:-step] + step * _EDIT_COST, out=cells[step:]
                )
            finished = np.flatnonzero(lengths[active] == row + 1)
            last_row[:, active[finished]] = cells[:, finished]
            text, pattern = text[1:], pattern[1:]
            if (row + 1) % _ROWS_PER_PRUNING == 0:
                # Edit counts never decrease, so alignments over budget can be pruned safely.
                in_budget = np.flatnonzero(
                    cells.min(axis=0) // _EDIT_COST <= max_edits[active]
                )
                active, cells, text, pattern = (
                    values.take(in_budget, axis=-1)
                    for values in (active, cells, text, pattern)
                )

        edits, first_column = np.divmod(last_row.min(axis=0), _EDIT_COST)
        start = starts + min_diag + first_column
        end = starts + min_diag + lengths + last_row.argmin(axis=0)
        return np.stack([item, start, end, edits])[:, edits <= max_edits]

"""A bulk-loaded counting quotient filter, based on Pandey et al. (SIGMOD 2017)."""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

from skyledger.llm.arrays import row_sums, run_offsets


class QuotientFilter(NamedTuple):
    """A multiset of 64-bit fingerprints.

    A fingerprint's high bits (its quotient) are stored as a single bit in `occupieds`. The
    remainders of a quotient form a sorted run, whose last slot is marked in `runends`, so the
    n-th run belongs to the n-th occupied quotient. Only fingerprints that occur more than once
    have a counter, and their slots are marked in `counted`. The filter is immutable, so it
    needs no empty slots.
    """

    quotient_bits: int
    occupieds: bytes
    runends: bytes
    remainders: bytes
    counted: bytes
    counters: bytes

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> Self:
        """Build a filter from unsigned fingerprints in any order."""
        return cls._of_sorted(*np.unique(fingerprints, return_counts=True))

    @classmethod
    def merge(cls, filters: Iterable[Self]) -> Self:
        """Merge filters of any size. Resizing is lossless: bits move from remainder to quotient."""
        fingerprints, counts = map(np.concatenate, zip(*[qf.items() for qf in filters]))
        order = np.argsort(fingerprints, kind="stable")
        runs = run_offsets(fingerprints[order])
        return cls._of_sorted(
            fingerprints[order[runs[:-1]]], row_sums(counts[order], runs)
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, along with their counts."""
        width = _remainder_bytes(self.quotient_bits)
        slots = np.zeros((len(self.remainders) // width, 8), np.uint8)
        slots[:, :width] = np.frombuffer(self.remainders, np.uint8).reshape(-1, width)
        run_lengths = np.diff(_set_bit_positions(self.runends), prepend=-1)
        quotients = np.repeat(_set_bit_positions(self.occupieds), run_lengths).astype(
            np.uint64
        )
        counts = np.ones(len(slots), np.int64)
        counts[_set_bit_positions(self.counted)] = np.frombuffer(self.counters, "<i8")
        return (
            quotients << (64 - self.quotient_bits) | slots.view("<u8").ravel(),
            counts,
        )

    @classmethod
    def _of_sorted(cls, fingerprints: np.ndarray, counts: np.ndarray) -> Self:
        bits = max(len(fingerprints).bit_length(), 1)
        quotients = fingerprints >> (64 - bits)
        remainders = (
            (fingerprints << bits >> bits).astype("<u8").view(np.uint8).reshape(-1, 8)
        )
        return cls(
            quotient_bits=bits,
            occupieds=_pack_bitmap(quotients, 2**bits),
            runends=_pack_bitmap(run_offsets(quotients)[1:] - 1, len(fingerprints)),
            remainders=remainders[:, : _remainder_bytes(bits)].tobytes(),
            counted=np.packbits(counts > 1).tobytes(),
            counters=counts[counts > 1].astype("<i8").tobytes(),
        )


def _remainder_bytes(quotient_bits: int) -> int:
    return 8 - quotient_bits // 8


def _pack_bitmap(positions: np.ndarray, size: int) -> bytes:
    bits = np.zeros(size, bool)
    bits[positions] = True
    return np.packbits(bits).tobytes()


def _set_bit_positions(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))

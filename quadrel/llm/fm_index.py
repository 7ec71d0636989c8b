"""FM-index (Ferragina and Manzini, 2000) over the word ids of one shard of texts.

The index consists of a wavelet tree over the Burrows-Wheeler transform and a sampled suffix array.
All operations are vectorised across phrases or occurrences.
"""

from dataclasses import dataclass

import numpy as np

from quadrel.llm import arrays

END_OF_TEXT = 0


class RankedBits:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, packed: bytes) -> None:
        self.packed = packed
        self._words = np.frombuffer(packed, "<u8")
        self._before = arrays.lengths_to_offsets(np.bitwise_count(self._words))
        self.n_ones = int(self._before[-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> "RankedBits":
        return cls(
            np.packbits(bits, bitorder="little")
            .tobytes()
            .ljust(8 * (len(bits) // 64 + 1), b"\0")
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._words[indices >> 6] >> (indices & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (indices & 63).astype(np.uint64)) - 1
        return self._before[indices >> 6] + np.bitwise_count(
            self._words[indices >> 6] & low_mask
        )


@dataclass(frozen=True)
class FMIndex:
    """A *row* is a suffix array index. A *position* is a word offset in the shard, counting end-of-text markers.

    The wavelet tree is stored level by level, least significant bit first, with each level partitioned into zeros
    followed by ones. Its leaves are therefore in symbol order, so descending from row i with symbol c yields the
    number of smaller symbols plus the rank of c at i. This is the LF-mapping step of backward search.
    """

    levels: list[RankedBits]
    sampled: RankedBits
    samples: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def build(
        cls, symbols: np.ndarray, lengths: np.ndarray, sample_every: int
    ) -> "FMIndex":
        """Index texts of `lengths` positive symbols each. Text starts are sampled, so `locate` stays within a text."""
        ends, n_texts = np.cumsum(lengths), len(lengths)
        suffixes = suffix_array(np.insert(symbols + n_texts, ends, np.arange(n_texts)))
        bwt = np.insert(symbols, ends, END_OF_TEXT)[suffixes - 1]
        levels = []
        for level in range(int(bwt.max()).bit_length()):
            is_set = (bwt & 1 << level) != 0
            levels.append(RankedBits.of(is_set))
            bwt = np.concatenate([bwt.compress(~is_set), bwt.compress(is_set)])
        is_sampled = (
            arrays.expand_ranges(np.zeros_like(lengths), lengths + 1) % sample_every
            == 0
        )[suffixes]
        return cls(
            levels,
            RankedBits.of(is_sampled),
            suffixes[is_sampled],
            arrays.lengths_to_offsets(lengths + 1),
        )

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the row range `[low, high)` for each phrase `symbols[end - length:end]`. Symbol 0 never matches."""
        bounds = np.repeat([[0], [self.text_offsets[-1]]], len(ends), axis=1)
        unknown_cumsum = arrays.lengths_to_offsets(symbols == END_OF_TEXT)
        bounds[1, unknown_cumsum[ends] > unknown_cumsum[ends - lengths]] = 0
        for step in range(lengths.max(initial=0)):
            active = np.flatnonzero((lengths > step) & (bounds[0] < bounds[1]))
            rows = bounds[:, active]
            prev_symbols = symbols[ends[active] - step - 1]
            for level, bits in enumerate(self.levels):
                rows = self._descend(bits, rows, prev_symbols >> level & 1)
            bounds[:, active] = rows
        return bounds

    def locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and word offset of each row's suffix by LF-mapping back to a sampled suffix."""
        positions = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows))
        while len(rows):
            is_sampled = self.sampled.at(rows)
            positions[active[is_sampled]] += self.samples[
                self.sampled.rank(rows[is_sampled])
            ]
            rows = rows[~is_sampled]
            active = active[~is_sampled]
            positions[active] += 1
            for bits in self.levels:
                rows = self._descend(bits, rows, bits.at(rows))
        text_indices = np.searchsorted(self.text_offsets, positions, side="right") - 1
        return text_indices, positions - self.text_offsets[text_indices]

    def _descend(
        self, bits: RankedBits, rows: np.ndarray, go_right: np.ndarray
    ) -> np.ndarray:
        ranks = bits.rank(rows)
        return np.where(
            go_right, self.text_offsets[-1] - bits.n_ones + ranks, rows - ranks
        )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size = len(symbols)
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= symbols[offset:]
    order = np.empty(size, np.int32)
    ranks = np.empty(size, np.int32)
    rows = suffixes = np.arange(size, dtype=np.int32)
    while len(rows):
        order[rows] = suffixes = suffixes[np.argsort(keys)]
        keys.sort()
        is_run_start = arrays.run_starts(keys)
        ranks[suffixes] = np.maximum.accumulate(rows * is_run_start)
        is_tied = arrays.duplicate_mask(is_run_start)
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = ranks[suffixes] * np.int64(size) + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order

"""A word-level FM-index over one shard, with vectorized batch search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The wavelet
tree is stored level by level, as in Claude, Navarro and Ordóñez, "The Wavelet Matrix" (2015).
"""

from __future__ import annotations

import numpy as np

from chalkline.llm.blocks import sizes_to_offsets

SEPARATOR = 0


class RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bits_mask
        )


class FmIndex:
    """An FM-index over texts, each a sequence of positive symbols terminated by ``SEPARATOR``.

    A row is a suffix in sorted order. The index stores only the wavelet matrix of the
    Burrows-Wheeler transform (BWT) and suffix array samples, taken every ``sample_rate`` positions
    and at the start of each text.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        is_sampled = (suffix_array % sample_rate == 0) | (bwt == SEPARATOR)
        self._rows = len(symbols)
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = bwt & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of rows prefixed by each phrase ``symbols[start:end]``.

        Uses backward search, which stops for a phrase once its range is empty. Out-of-vocabulary
        symbols must be passed as ``SEPARATOR``, which matches nothing.
        """
        ranges = np.tile([[0], [self._rows]], len(starts))
        active = np.flatnonzero(ends > starts)
        match_length = 0
        while len(active):
            match_length += 1
            symbol = symbols[ends[active] - match_length]
            low, high = self._step_back(ranges[:, active], symbol) * (
                symbol != SEPARATOR
            )
            ranges[:, active] = low, high
            active = active[
                (low < high) & (ends[active] - match_length > starts[active])
            ]
        return ranges[0], ranges[1]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by applying the LF mapping until a sampled row is reached."""
        positions = np.empty_like(rows)
        active = np.arange(len(rows))
        steps = 0
        while len(active):
            is_sampled = self._sampled.at(rows)
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._step_back(rows[~is_sampled])
            steps = steps + 1
        return positions

    def _step_back(
        self, rows: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping to ``rows``, prepending ``symbols`` or by default their BWT symbols.

        The levels sort stably from the least significant bit up, so the traversal ends at the
        number of smaller symbols plus the symbol's rank before the row.
        """
        for level, bits in enumerate(self._levels):
            is_one = bits.at(rows) if symbols is None else symbols & (1 << level) != 0
            ones = bits.rank(rows)
            rows = np.where(is_one, bits.zeros + ones, rows - ones)
        return rows


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, ordering separators by position.

    Each pass sorts only the suffixes that are still tied. All ties are resolved by the end of a text.
    """
    symbol_count = len(symbols)
    suffix_array = np.arange(symbol_count)
    tied_rows = np.arange(symbol_count)
    ranks = np.where(
        symbols == SEPARATOR, suffix_array, symbols.astype(np.int64) + symbol_count
    )
    radix, prefix_length = int(ranks.max()) + 1, 1
    while len(tied_rows):
        tied_suffixes = suffix_array[tied_rows]
        keys = ranks[tied_suffixes] * radix + ranks.take(
            tied_suffixes + prefix_length, mode="clip"
        )
        order = np.argsort(keys)
        tied_suffixes = tied_suffixes[order]
        is_boundary = np.diff(keys[order], prepend=-1, append=-1) != 0
        suffix_array[tied_rows] = tied_suffixes
        ranks[tied_suffixes] = np.maximum.accumulate(tied_rows * is_boundary[:-1])
        tied_rows = tied_rows[~(is_boundary[:-1] & is_boundary[1:])]
        prefix_length = 2 * prefix_length
    return suffix_array

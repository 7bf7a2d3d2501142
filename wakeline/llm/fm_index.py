"""FM-index (Ferragina and Manzini, 2000) for phrase search in one shard without storing the original sequence.

Suffixes that start with a given phrase form a contiguous range of suffix array rows. The index stores the symbol before
each sorted suffix (the Burrows-Wheeler transform, or BWT) as a wavelet tree. Rank queries on the tree map a phrase's
range to the range of that phrase with one more symbol prepended.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wakeline.llm.wavelets import BitVector, WaveletTree


@dataclass(frozen=True)
class FMIndex:
    """The BWT (``preceding``), a bit vector marking the ``sampled`` rows, and their suffix array values (``samples``)."""

    preceding: WaveletTree
    sampled: BitVector
    samples: np.ndarray

    @classmethod
    def of(cls, sequence: np.ndarray, sample_every: int) -> FMIndex:
        """Build the index for a sequence terminated by a unique 0 sentinel."""
        suffix_array = build_suffix_array(sequence)
        is_sampled = suffix_array % sample_every == 0
        return cls(
            WaveletTree.of(sequence[suffix_array - 1]),
            BitVector.of(is_sampled),
            suffix_array[is_sampled],
        )

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching row range for each phrase, given as a slice of ``symbols``. Negative symbols never match.

        Backward search is vectorized across all phrases, and a phrase is skipped once its range is empty.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self.preceding.counts.sum())
        for step in range(1, lengths.max(initial=0) + 1):
            active = np.flatnonzero((low < high) & (lengths >= step))
            symbol = symbols[starts[active] + lengths[active] - step]
            high[active[symbol < 0]] = low[active[symbol < 0]]
            active = active[symbol >= 0]
            symbol = symbol[symbol >= 0]
            for bound in (low, high):
                bound[active] = self.preceding.sorted_places(bound[active], symbol)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self.sampled.at(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self.preceding.sorted_places(rows[~is_sampled])
            steps = steps + 1
        return positions


def build_suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(sequence)
    bits_per_symbol = max(1, int(sequence.max()).bit_length())
    # The first pass compares as many symbols as can be packed into one int64 key.
    prefix_len = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= bits_per_symbol
        keys[: size - offset] |= sequence[offset:]

    suffix_array = np.empty(size, np.int32)
    rank = np.empty(size, np.int32)
    rows = tied = np.arange(size, dtype=np.int32)
    while len(tied):
        order = np.argsort(keys)
        keys, tied = keys[order], tied[order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[rows], rank[tied] = tied, np.maximum.accumulate(
            rows * is_group_start[:-1]
        )
        still_tied = ~(is_group_start[:-1] & is_group_start[1:])
        rows = rows.compress(still_tied)
        tied = tied.compress(still_tied)
        keys = rank[tied].astype(np.int64) << 32 | rank[tied + prefix_len]
        prefix_len *= 2
    return suffix_array

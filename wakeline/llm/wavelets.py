"""Succinct data structures for vectorized rank queries, which count a symbol's occurrences in a sequence prefix.

Both structures store one bit vector per symbol bit, most significant first, and reorder the sequence between levels.
The wavelet tree (Grossi, Gupta and Vitter, 2003) partitions each node separately; the wavelet matrix (Claude and
Navarro, 2012) partitions the whole level, so it needs no table of node offsets.
"""

from __future__ import annotations

import numpy as np

from wakeline.llm.texts import offsets

_ONE = np.uint64(1)


class BitVector:
    """Bits packed into 64-bit words, with the cumulative popcount before each word for rank queries."""

    def __init__(self, packed: bytes) -> None:
        self.packed = packed
        self._words = np.frombuffer(packed + bytes(8 - len(packed) % 8), "<u8")
        self._before = offsets(np.bitwise_count(self._words))

    @classmethod
    def of(cls, bits: np.ndarray) -> BitVector:
        return cls(np.packbits(bits, bitorder="little").tobytes())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & _ONE
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_bits_mask = (_ONE << (positions & 63).astype(np.uint64)) - _ONE
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletMatrix:
    """A wavelet matrix for a small alphabet, with symbols from 0 to ``n_symbols`` - 1."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self._rows: list[tuple[int, BitVector, int]] = []
        for shift in reversed(range(_tree_depth(n_symbols))):
            is_set = (symbols & (1 << shift)) != 0
            self._rows.append(
                (shift, BitVector.of(is_set), len(is_set) - np.count_nonzero(is_set))
            )
            if shift:
                symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def count(self, symbol: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Count a symbol's occurrences in each range, as the difference of its ranks at the two bounds."""
        bounds = np.stack([starts, stops])
        for shift, bits, n_zeros in self._rows:
            bounds = (
                n_zeros + bits.rank(bounds)
                if symbol >> shift & 1
                else bounds - bits.rank(bounds)
            )
        return bounds[1] - bounds[0]


class WaveletTree:
    """A wavelet tree for a large alphabet. Each level's nodes are contiguous, so ``counts`` gives their offsets."""

    def __init__(self, levels: list[BitVector], counts: np.ndarray) -> None:
        self.levels, self.counts = levels, counts
        symbol_offsets = offsets(np.pad(counts, (0, (1 << len(levels)) - len(counts))))
        self._starts = [
            symbol_offsets[:: 1 << height]
            for height in reversed(range(len(levels) + 1))
        ]
        self._ones_before = [
            bits.rank(starts) for bits, starts in zip(levels, self._starts)
        ]

    @classmethod
    def of(cls, symbols: np.ndarray) -> WaveletTree:
        counts, levels = np.bincount(symbols), []
        leaf_sizes = np.pad(counts, (0, (1 << _tree_depth(len(counts))) - len(counts)))
        for shift in reversed(range(_tree_depth(len(counts)))):
            is_set = (symbols & (1 << shift)) != 0
            levels.append(BitVector.of(is_set))
            child_sizes = leaf_sizes.reshape(-1, 1 << shift).sum(1)
            in_right_child = np.repeat(
                np.arange(len(child_sizes)) % 2 == 1, child_sizes
            )
            left = symbols.compress(~is_set)
            right = symbols.compress(is_set)
            symbols = np.empty_like(symbols)
            symbols[~in_right_child], symbols[in_right_child] = left, right
        return cls(levels, counts)

    def sorted_places(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each symbol's rank at its position plus the count of smaller symbols in the sequence (LF mapping).

        If ``symbols`` is omitted, the symbol at each position is used, which gives its index after a stable sort.
        """
        node = np.zeros(len(positions), np.int64)
        for level, bits in enumerate(self.levels):
            go_right = (
                bits.at(positions)
                if symbols is None
                else symbols >> (len(self.levels) - 1 - level) & 1 == 1
            )
            rank_in_node = bits.rank(positions) - self._ones_before[level][node]
            node = 2 * node + go_right
            positions = np.where(
                go_right,
                self._starts[level + 1][node] + rank_in_node,
                positions - rank_in_node,
            )
        return positions


def _tree_depth(n_symbols: int) -> int:
    return max(1, (n_symbols - 1).bit_length())

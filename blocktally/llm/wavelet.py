"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015) for one shard of token ids.

Plane 0 holds the most significant bit of every id. Each subsequent plane holds the next bit, after
a stable partition of the ids by the previous bit, zeros first. Rank (counting bits) maps a position
to the next plane, and select (finding the n-th bit) maps it back to the previous one.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS


@dataclass(frozen=True)
class WaveletMatrix:
    """Bit planes with a per-block rank directory.

    `planes[level, block]` holds eight 64-bit words, and `ranks[level, block]` is the number of set
    bits before that block.
    """

    length: int
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray) -> Self:
        """Build a matrix from non-negative ids, with one plane per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        n_levels = max_id.bit_length()
        n_blocks = len(ids) // BLOCK_BITS + 1
        packed = np.zeros((n_levels, n_blocks * BLOCK_BITS // 8), np.uint8)
        for level in range(n_levels):
            is_set = ids & (1 << (n_levels - 1 - level)) != 0
            packed[level, : (len(ids) + 7) // 8] = np.packbits(
                is_set, bitorder="little"
            )
            ids = np.concatenate((ids.compress(~is_set), ids.compress(is_set)))
        planes = packed.view("<u8").reshape(n_levels, n_blocks, BLOCK_WORDS)
        popcounts = np.bitwise_count(planes).sum(axis=2)
        return cls(
            len(ids), planes, (popcounts.cumsum(axis=1) - popcounts).astype("<u4")
        )

    @classmethod
    def from_bytes(cls, length: int, planes: bytes, ranks: bytes) -> Self:
        """Deserialize a matrix from arrays serialized with `tobytes`."""
        n_blocks = length // BLOCK_BITS + 1
        return cls(
            length,
            np.frombuffer(planes, "<u8").reshape(-1, n_blocks, BLOCK_WORDS),
            np.frombuffer(ranks, "<u4").reshape(-1, n_blocks),
        )

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at `positions`."""
        ids = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = (plane.view(np.uint8).ravel()[positions >> 3] >> (positions & 7)) & 1
            ids = 2 * ids + bits
            positions = self._down(level, positions, bits)
        return ids

    def count(self, token: int) -> int:
        """Return the number of occurrences of `token`."""
        return len(self._bottom_range(token))

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of `token` in ascending order."""
        positions = np.array(self._bottom_range(token), np.int64)
        for level, bit in reversed(list(enumerate(self._bits(token)))):
            positions = self._select(level, bit, positions - bit * self._n_zeros(level))
        return positions

    def to_array(self) -> np.ndarray:
        """Decode all ids by inverting each plane's permutation, which is much faster than `access`."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(self.planes[::-1]):
            bits = np.unpackbits(
                plane.view(np.uint8), count=self.length, bitorder="little"
            )
            zero_indices = np.flatnonzero(bits == 0)
            one_indices = np.flatnonzero(bits.view(bool))
            partitioned_ids, ids = ids, np.empty_like(ids)
            ids[zero_indices] = partitioned_ids[: len(zero_indices)]
            ids[one_indices] = partitioned_ids[len(zero_indices) :] | (1 << shift)
        return ids

    def _bits(self, token: int) -> list[int]:
        return [(token >> shift) & 1 for shift in reversed(range(len(self.planes)))]

    def _bottom_range(self, token: int) -> range:
        """Return the contiguous range that `token` occupies after partitioning by the last plane."""
        if token >> len(self.planes):
            return range(0)
        bounds = np.array([0, self.length])
        for level, bit in enumerate(self._bits(token)):
            bounds = self._down(level, bounds, bit)
        return range(*bounds)

    def _down(
        self, level: int, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        n_ones = self._rank(level, positions)
        return np.where(bits, self._n_zeros(level) + n_ones, positions - n_ones)

    def _n_zeros(self, level: int) -> int:
        n_ones = int(self.ranks[level, -1]) + int(
            np.bitwise_count(self.planes[level, -1]).sum()
        )
        return self.length - n_ones

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, offset = np.divmod(positions, BLOCK_BITS)
        n_bits = np.clip(offset[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64).astype(
            np.uint64
        )
        masked_words = self.planes[level, block] & (
            (np.uint64(1) << n_bits) - np.uint64(1)
        )
        return self.ranks[level, block] + np.bitwise_count(masked_words).sum(
            axis=1, dtype=np.int64
        )

    def _select(self, level: int, bit: int, ordinals: np.ndarray) -> np.ndarray:
        """Return the position of the n-th `bit` for each zero-based n in `ordinals`.

        Only the blocks containing those positions are unpacked.
        """
        ranks = self.ranks[level].astype(np.int64)
        if not bit:
            ranks = BLOCK_BITS * np.arange(len(ranks)) - ranks
        block = np.searchsorted(ranks, ordinals, "right") - 1
        unique_blocks, inverse = np.unique(block, return_inverse=True)
        bits = np.unpackbits(
            self.planes[level, unique_blocks].view(np.uint8), bitorder="little"
        )
        matches = np.flatnonzero(bits == bit)
        offsets = matches[
            np.searchsorted(matches, inverse * BLOCK_BITS) + ordinals - ranks[block]
        ]
        return block * BLOCK_BITS + offsets % BLOCK_BITS

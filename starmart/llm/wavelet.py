"""A wavelet matrix: integers stored as bit planes, with access, rank and select on packed data.

See Claude, Navarro and Ordonez, "The wavelet matrix" (Information Systems 47, 2015).
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

# Popcounts are precomputed per block of this many bits, adding one eighth to the planes' size.
_BLOCK_BITS = 512
_WORD_BIT_OFFSETS = np.arange(0, _BLOCK_BITS, 64)


class WaveletMatrix:
    """An integer sequence stored as one bit plane per level, most significant bit first.

    Before each subsequent plane, values are stably partitioned by their bit in the previous
    plane, zeros first, so equal values end up adjacent.

    ``access``, ``rank`` and ``select`` take one step per plane, regardless of sequence length.
    """

    def __init__(self, planes: np.ndarray, size: int):
        self.planes, self.size = planes, size

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = np.zeros(
            (max_value.bit_length(), cls.plane_bytes(len(values))), np.uint8
        )
        for plane, shift in zip(planes, reversed(range(len(planes)))):
            is_set = (values & (1 << shift)) != 0
            packed = np.packbits(is_set, bitorder="little")
            plane[: len(packed)] = packed
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])
        return cls(planes, len(values))

    @staticmethod
    def plane_bytes(size: int) -> int:
        """Return a plane's size in bytes, padded to whole blocks with at least one spare bit."""
        return (size // _BLOCK_BITS + 1) * _BLOCK_BITS // 8

    def values(self) -> np.ndarray:
        """Decode the full sequence by undoing the partitioning from the last plane to the first."""
        values = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(self.planes[::-1]):
            is_set = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            zero_positions = np.flatnonzero(~is_set)
            reordered = np.empty_like(values)
            reordered[zero_positions] = values[: len(zero_positions)]
            reordered[np.flatnonzero(is_set)] = values[len(zero_positions) :] | (
                1 << shift
            )
            values = reordered
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = plane[positions >> 3] >> (positions & 7) & 1
            values = values << 1 | bits
            positions = self._descend(level, positions, bits)
        return values

    def rank(self, values: np.ndarray, ends: np.ndarray | int) -> np.ndarray:
        """Count the occurrences of each value before its end position."""
        in_range = (values >= 0) & (values < 1 << len(self.planes))
        return (self._follow(values, ends) - self._follow(values, 0)) * in_range

    def select(self, value: int, occurrences: np.ndarray) -> np.ndarray:
        """Return the positions of the given zero-based occurrences of a value."""
        positions = self._follow(np.array([value]), 0) + occurrences
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            positions = self._ascend(level, positions, value >> shift & 1)
        return positions

    @cached_property
    def _blocks(self) -> np.ndarray:
        return self.planes.view("<u8").reshape(
            len(self.planes), -1, len(_WORD_BIT_OFFSETS)
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        """Each plane's cumulative popcount before each block, followed by its total popcount."""
        block_popcounts = np.bitwise_count(self._blocks).sum(axis=2, dtype=np.int64)
        return np.cumulative_sum(block_popcounts, axis=1, include_initial=True)

    def _follow(self, values: np.ndarray, positions: np.ndarray | int) -> np.ndarray:
        positions = np.broadcast_to(positions, values.shape)
        for level, shift in enumerate(reversed(range(len(self.planes)))):
            positions = self._descend(level, positions, values >> shift & 1)
        return positions

    def _descend(
        self, level: int, positions: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        """Map positions with the given bits to their positions in the next plane."""
        block, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        excess_bits = (
            64 - np.clip(bit_offsets[:, None] - _WORD_BIT_OFFSETS, 0, 64)
        ).astype(np.uint64)
        word_popcounts = np.bitwise_count(self._blocks[level, block] << excess_bits)
        ones_rank = self._ones_before[level, block] + word_popcounts.sum(
            axis=1, dtype=np.int64
        )
        return np.where(
            bits,
            self.size - self._ones_before[level, -1] + ones_rank,
            positions - ones_rank,
        )

    def _ascend(self, level: int, positions: np.ndarray, bit: int) -> np.ndarray:
        """Invert ``_descend``: locate the block by cumulative counts, then binary search in it."""
        ones_before = self._ones_before[level]
        zeros_before = _BLOCK_BITS * np.arange(len(ones_before)) - ones_before
        next_level_starts = (
            self.size - ones_before[-1] + ones_before if bit else zeros_before
        )
        result = (
            np.searchsorted(next_level_starts, positions, side="right") - 1
        ) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            result += step * (self._descend(level, result + step, bit) <= positions)
        return result

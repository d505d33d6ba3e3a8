"""A wavelet matrix: integers stored as bit planes that support access, count and locate queries without decoding."""

from typing import Self

import numpy as np

# The rank directory stores one count per block of eight 64-bit words, adding 1/16 to the size of a plane.
_BLOCK_BITS = 512

# Number of values processed at once, chosen so that temporary arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


class WaveletMatrix:
    """Plane 0 holds each value's most significant bit. For each later plane, values are stably partitioned by their
    bit in the previous plane, zeros first. ``ones[level, block]`` counts the set bits before a block.
    """

    def __init__(self, length: int, planes: np.ndarray, ones: np.ndarray):
        num_blocks = length // _BLOCK_BITS + 1
        self.length = length
        self.planes = planes.reshape(-1, num_blocks, 8)
        self.ones = ones.reshape(-1, num_blocks + 1)
        self._zeros = (length - self.ones[:, -1].astype(np.int64)).tolist()

    @classmethod
    def build(cls, values: np.ndarray, bit_width: int) -> Self:
        """Build a matrix from fewer than 2 ** 32 unsigned values of ``bit_width`` bits each."""
        num_blocks = len(values) // _BLOCK_BITS + 1
        planes = np.zeros((bit_width, num_blocks * _BLOCK_BITS // 8), np.uint8)
        for level, plane in enumerate(planes):
            zero_chunks, one_chunks = [values[:0]], []
            for start in range(0, len(values), _CHUNK_SIZE):
                chunk = values[start : start + _CHUNK_SIZE]
                is_set = (chunk & (1 << bit_width - 1 - level)) != 0
                packed = np.packbits(is_set, bitorder="little")
                plane[start // 8 : start // 8 + len(packed)] = packed
                zero_chunks.append(chunk.take(np.flatnonzero(~is_set)))
                one_chunks.append(chunk.take(np.flatnonzero(is_set)))
            values = np.concatenate(zero_chunks + one_chunks)
        words = planes.view("<u8").reshape(bit_width, num_blocks, 8)
        ones = np.zeros((bit_width, num_blocks + 1), "<u4")
        ones[:, 1:] = np.bitwise_count(words).sum(axis=2).cumsum(axis=1)
        return cls(len(values), words, ones)

    def values(self) -> np.ndarray:
        """Decode the full sequence. Undoing the partitioning bottom-up is much faster than accessing each position."""
        values = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for bit, (plane, one_offset) in enumerate(
            zip(self.planes[::-1], self._zeros[::-1])
        ):
            values[one_offset:] |= 1 << bit
            merged = np.empty_like(values)
            zero_offset = 0
            packed = plane.reshape(-1).view(np.uint8)
            for start in range(0, self.length, _CHUNK_SIZE):
                chunk = merged[start : start + _CHUNK_SIZE]
                is_set = np.unpackbits(
                    packed[start // 8 :], count=len(chunk), bitorder="little"
                ).view(bool)
                unset_at = np.flatnonzero(~is_set)
                set_at = np.flatnonzero(is_set)
                chunk[unset_at], chunk[set_at] = (
                    values[zero_offset : zero_offset + len(unset_at)],
                    values[one_offset : one_offset + len(set_at)],
                )
                zero_offset = zero_offset + len(unset_at)
                one_offset = one_offset + len(set_at)
            values = merged
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for start in range(0, len(positions), _CHUNK_SIZE):
            indices = positions[start : start + _CHUNK_SIZE]
            chunk = values[start : start + _CHUNK_SIZE]
            for level, plane in enumerate(self.planes):
                bits = (
                    plane.reshape(-1).view(np.uint8)[indices >> 3] >> (indices & 7) & 1
                )
                chunk[:] = chunk << 1 | bits
                indices = self._down(level, indices, bits)
        return values

    def count(self, values: np.ndarray) -> np.ndarray:
        """Count the occurrences of each given value."""
        starts, ends = self._bottom_range(values)
        return ends - starts

    def locate(self, value: int) -> np.ndarray:
        """Return the positions of a value in ascending order."""
        (range_start,), (range_end,) = self._bottom_range(np.array([value]))
        positions = np.arange(range_start, range_end)
        for start in range(0, len(positions), _CHUNK_SIZE):
            chunk = positions[start : start + _CHUNK_SIZE]
            for shift, level in enumerate(reversed(range(len(self.planes)))):
                bit = value >> shift & 1
                chunk[:] = self._select(level, bit, chunk - bit * self._zeros[level])
        return positions

    def _bottom_range(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range that each value's occurrences occupy after partitioning by the last plane."""
        starts = np.zeros(len(values), np.int64)
        ends = np.where(values >> len(self.planes) == 0, self.length, 0)
        for level in range(len(self.planes)):
            bits = values >> len(self.planes) - 1 - level & 1
            starts = self._down(level, starts, bits)
            ends = self._down(level, ends, bits)
        return starts, ends

    def _down(self, level: int, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        ones = self._rank(level, positions)
        return np.where(bits, self._zeros[level] + ones, positions - ones)

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits in a plane before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        masks = np.array([(1 << width) - 1 for width in range(65)], np.uint64)
        words = self.planes[level][blocks] & masks.take(
            bit_offsets[:, None] - np.arange(0, _BLOCK_BITS, 64), mode="clip"
        )
        return self.ones[level][blocks] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of ``bit`` in a plane for each zero-based rank, searching by block, word, then bit."""
        block_ranks = self.ones[level].astype(np.int64)
        block_ranks = (
            block_ranks
            if bit
            else np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
        )
        blocks = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self.planes[level][blocks] if bit else ~self.planes[level][blocks]
        remaining = (ranks - block_ranks[blocks])[:, None]
        counts = np.bitwise_count(words).astype(np.int64)
        skipped = counts.cumsum(axis=1) <= remaining
        word_index = skipped.sum(axis=1, keepdims=True)
        remaining = remaining - (counts * skipped).sum(axis=1, keepdims=True)
        bits = np.unpackbits(
            np.take_along_axis(words, word_index, 1).view(np.uint8),
            axis=1,
            bitorder="little",
        )
        return (
            blocks * _BLOCK_BITS
            + word_index[:, 0] * 64
            + (bits.cumsum(axis=1, dtype=np.int8) <= remaining).sum(axis=1)
        )

"""Vectorised 64-bit hashing of byte ranges and sliding windows."""

import numpy as np

from tickloom.llm.arrays import sizes_to_offsets, expand_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def chain(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Combine two values into an order-dependent hash."""
    return mix64(first * _GOLDEN_GAMMA + second)


def pack_bytes(data: np.ndarray, num_bytes: int = 8) -> np.ndarray:
    """Pack the ``num_bytes`` bytes starting at each position into a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    packed = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return packed if num_bytes == 8 else packed & _LOW_BYTE_MASKS[num_bytes]


def range_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each byte range. The hash depends only on the range's content."""
    packed = pack_bytes(data)
    hashes = chain(
        sizes.astype(np.uint64), packed[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    )
    long_ranges = np.flatnonzero(sizes > 8)
    tail_block_counts = (sizes[long_ranges] - 1) // 8
    offsets = 8 * expand_ranges(1, tail_block_counts)
    byte_masks = _LOW_BYTE_MASKS[
        np.minimum(np.repeat(sizes[long_ranges], tail_block_counts) - offsets, 8)
    ]
    tail_hashes = chain(
        packed[np.repeat(starts[long_ranges], tail_block_counts) + offsets]
        & byte_masks,
        mix64(offsets.astype(np.uint64)),
    )
    hashes[long_ranges] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(tail_block_counts)[:-1]
    )
    return hashes


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` elements."""
    return _sliding_reduce(chain, hashes, length)


def sliding_argmin(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``length`` hashes, comparing the upper 32 bits."""
    low_bits_mask = _LOW_BYTE_MASKS[4]
    keys = (hashes & ~low_bits_mask) | np.arange(len(hashes), dtype=np.uint64)
    return (_sliding_reduce(np.minimum, keys, length) & low_bits_mask).view(np.int64)


def _sliding_reduce(combine, values: np.ndarray, length: int) -> np.ndarray:
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        values = combine(values[:-step], values[step:])
        window_size += step
    return values

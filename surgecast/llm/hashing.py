"""Vectorized 64-bit hashing of byte strings."""

import numpy as np

from surgecast.llm.ragged import lengths_to_offsets, positions_within_rows

# The golden ratio and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one hash per byte slice. Slices can be arbitrarily long but must not be empty."""
    block_counts = (lengths + 7) // 8
    block_offsets = 8 * positions_within_rows(block_counts)
    remaining = np.repeat(lengths, block_counts) - block_offsets
    excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
    values = (
        sliding_uint64(data)[np.repeat(starts, block_counts) + block_offsets]
        << excess_bits
    )
    return np.add.reduceat(
        mix64(mix64(values) + remaining.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(block_counts)[:-1],
    )


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` bytes using prefix doubling. Requires at least ``width`` bytes."""
    hashed_width = min(width, 8)
    hashes = (sliding_uint64(data) << np.uint64(64 - 8 * hashed_width))[
        : len(data) - hashed_width + 1
    ]
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        combined = hashes[:-step] * _FIRST
        combined ^= combined >> (25 + hashed_width % 13)
        combined *= _SECOND
        combined += hashes[step:]
        hashes = combined
        hashed_width = hashed_width + step
    return hashes * GOLDEN_RATIO_64

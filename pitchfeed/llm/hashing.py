"""Vectorized 64-bit hashing of byte ranges and sliding windows."""

import numpy as np

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash an ordered pair. ``first`` must already be a hash."""
    return mix64(
        first * GOLDEN_RATIO_64 + np.asarray(second).astype(np.uint64, copy=False)
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte range. Ranges must be non-empty."""
    n_blocks = (ends - starts + 7) >> 3
    block_offsets = np.cumsum(n_blocks) - n_blocks
    positions = np.repeat(starts - 8 * block_offsets, n_blocks) + 8 * np.arange(
        n_blocks.sum()
    )
    remaining = np.repeat(ends, n_blocks) - positions
    blocks = sliding_uint64(data)[positions] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    prefix_sums = np.cumsum(combine(mix64(blocks), remaining))[
        block_offsets + n_blocks - 1
    ]
    return np.diff(prefix_sums, prepend=np.uint64(0))


def window_hashes(hashes: np.ndarray, length: int, covered: int = 1) -> np.ndarray:
    """Hash every sliding window of ``length`` positions, given input hashes that each span ``covered`` positions."""
    for step in _doubling_steps(covered, length):
        hashes = combine(hashes[:-step], hashes[step:])
    return hashes


def window_minima(values: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum of every sliding window of ``length`` values."""
    for step in _doubling_steps(1, length):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(covered: int, length: int) -> list[int]:
    steps = []
    while covered < length:
        steps.append(min(covered, length - covered))
        covered += steps[-1]
    return steps

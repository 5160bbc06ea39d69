"""ProbMinHash signatures (Ertl, 2020) of weighted word shingles, and the similarity that they estimate.

Each shingle generates arrivals at random registers, following a Poisson process whose rate is its weight. A register
stores the shingle with the earliest arrival. Two texts match in a register with probability equal to their
*probability Jaccard* similarity, which is the plain Jaccard similarity when no shingle is repeated. A shingle stops
early once its arrival time exceeds every register's minimum, so most shingles of a long text are processed only once.
"""

from typing import NamedTuple

import numpy as np

from pitchfeed.llm.hashing import GOLDEN_RATIO_64, mix64, window_hashes
from pitchfeed.llm.ranges import expand_runs, find_runs
from pitchfeed.llm.texts import NOT_SPACE, Texts

_MAX_ARRIVALS_PER_BATCH = 2**18
_COLUMNS_PER_BATCH = 2048


class Shingles(NamedTuple):
    """Count-weighted shingle sets. Text ``i`` has the distinct, sorted ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, length: int) -> "Shingles":
        """Build ASCII-lowercased ``length``-word shingles. A shorter text yields one, or none if it has no words."""
        words = texts.lowered().words(NOT_SPACE)
        word_hashes = words.hashes()
        widths = np.minimum(words.counts, length)
        row, offset = expand_runs(np.where(widths > 0, words.counts - widths + 1, 0))
        hashes = np.empty(len(row), np.uint64)
        first_word = words.bounds[row] + offset
        for width in np.unique(widths[widths > 0]):
            mask = widths[row] == width
            hashes[mask] = window_hashes(word_hashes, width)[first_word[mask]]
        order = np.argsort(hashes)
        order = order[
            np.argsort(
                row[order].astype(np.min_scalar_type(len(widths))), kind="stable"
            )
        ]
        run_starts, counts = find_runs(row, hashes[order])
        return cls(
            hashes[order[run_starts]],
            counts,
            np.searchsorted(row[run_starts], np.arange(len(widths) + 1)),
        )

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def at(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.bounds[row], self.bounds[row + 1])
        return self.hashes[row_slice], self.weights[row_slice]


def signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute each text's signature: one shingle hash per register, or all zeros for a text without shingles."""
    hashes = shingles.hashes
    weights = shingles.weights
    row = shingles.rows
    min_times = np.full((len(shingles.bounds) - 1) * num_registers, np.inf)
    registers = np.zeros(len(min_times), np.uint64)
    last_times, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        batch_size = max(1, min(n_drawn // 2, _MAX_ARRIVALS_PER_BATCH // len(hashes)))
        draws = mix64(
            np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
            + hashes
        )
        interarrival_times = -np.log(((draws >> 24).view(np.int64) + 0.5) * 2.0**-40)
        times = last_times + np.cumsum(interarrival_times, axis=0) / weights
        register_idx = row * num_registers + (
            ((draws & 0xFFFFFF) * num_registers) >> 24
        ).view(np.int64)
        np.minimum.at(min_times, register_idx.ravel(), times.ravel())
        is_earliest = times == min_times[register_idx]
        registers[register_idx[is_earliest]] = np.broadcast_to(
            hashes, is_earliest.shape
        )[is_earliest]

        is_active = times[-1] < min_times.reshape(-1, num_registers).max(axis=1)[row]
        hashes = hashes[is_active]
        weights = weights[is_active]
        row = row[is_active]
        last_times = times[-1][is_active]
        n_drawn += batch_size
    return registers.reshape(-1, num_registers)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact similarity: the sum over shared shingles ``i`` of ``1 / sum(max(x[j] / x[i], y[j] / y[i]))``.

    When sorted by ``x / y``, the maximum is the second term up to ``i`` and the first after it, so prefix sums suffice.
    """
    _, left_idx, right_idx = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    order = np.argsort(left[1][left_idx] / right[1][right_idx], kind="stable")
    x = left[1][left_idx[order]]
    y = right[1][right_idx[order]]
    x_suffix_sum = left[1].sum() - np.cumsum(x)
    y_prefix_sum = right[1].sum() - y.sum() + np.cumsum(y)
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def similarity_bounds(
    shingles: Shingles, left_mask: np.ndarray, right_mask: np.ndarray
) -> np.ndarray:
    """Compute pairwise similarity upper bounds between ``left_mask`` and ``right_mask`` texts using matrix products.

    With weights normalized to sum to 1, let ``c`` be the sum of ``sqrt(x * y)``. A minimum is at most a geometric mean,
    so each similarity term is at most ``sqrt(x[i] * y[i]) / (2 - c)``. The bound is exact for two sets of equal size.
    """
    row = shingles.rows
    shingle = np.unique(shingles.hashes, return_inverse=True)[1]
    sqrt_weights = np.sqrt(shingles.weights / np.bincount(row, shingles.weights)[row])
    shared = (np.bincount(shingle) > 1) & (
        np.bincount(shingle, left_mask[row]) * np.bincount(shingle, right_mask[row]) > 0
    )
    batch_ids, column = np.divmod(
        np.where(shared, np.cumsum(shared) - 1, -1)[shingle], _COLUMNS_PER_BATCH
    )
    overlap = np.zeros((left_mask.sum(), right_mask.sum()))
    for batch_id in range(batch_ids.max() + 1):
        in_batch = batch_ids == batch_id
        dense = np.zeros((len(left_mask), column[in_batch].max() + 1))
        dense[row[in_batch], column[in_batch]] = sqrt_weights[in_batch]
        overlap += dense[left_mask] @ dense[right_mask].T
    return overlap / (2 - overlap)

"""Vectorized operations on half-open integer ranges, stored as NumPy arrays or Arrow lists of ``start, end``."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    offsets = run_offsets(counts)
    return np.repeat(np.arange(len(counts)), counts), np.arange(
        offsets[-1]
    ) - np.repeat(offsets[:-1], counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any column differs from its previous value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal elements."""
    run_starts = np.flatnonzero(run_start_mask(*columns))
    return run_starts, np.diff(run_starts, append=len(columns[0]))


def flatten(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into parent row indices and values. Null lists are treated as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


class Spans(NamedTuple):
    """Byte or word ranges, with offsets relative to the start of the text in each span's ``row``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Spans":
        row, spans = flatten(lists)
        return cls(
            row,
            *(
                spans.field(name).to_numpy().astype(np.int64)
                for name in ("start", "end")
            )
        )

    def to_lists(self, row_count: int) -> pa.Array:
        """Convert to an Arrow array with one list per row. The spans must be sorted by row."""
        spans = pa.StructArray.from_arrays(
            [self.start.astype(np.int64), self.end.astype(np.int64)], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(self.row, np.arange(row_count + 1)).astype(np.int32), spans
        )

    def select(self, indexer: np.ndarray | slice) -> "Spans":
        return Spans(self.row[indexer], self.start[indexer], self.end[indexer])

    def merged(self) -> "Spans":
        """Sort the spans and merge any that overlap or are adjacent."""
        return self.minus(self.select(slice(0)))

    def minus(self, other: "Spans") -> "Spans":
        """Subtract ``other`` from these spans. The result is sorted and merged."""
        events = (
            (self, self.start, 1),
            (self, self.end, -1),
            (other, other.start, -(2**32)),
            (other, other.end, 2**32),
        )
        positions = np.concatenate(
            [
                (spans.row.astype(np.int64) << 32) + endpoints
                for spans, endpoints, _ in events
            ]
        )
        deltas = np.concatenate(
            [np.full(len(endpoints), delta) for _, endpoints, delta in events]
        )
        order = np.argsort(positions, kind="stable")
        run_starts, run_lengths = find_runs(positions[order])
        is_covered = np.cumsum(deltas[order])[run_starts + run_lengths - 1] > 0
        boundaries = positions[order[run_starts[np.diff(is_covered, prepend=False)]]]
        return Spans(
            boundaries[::2] >> 32,
            boundaries[::2] & 0xFFFFFFFF,
            boundaries[1::2] & 0xFFFFFFFF,
        )


def full_spans(lengths: np.ndarray) -> Spans:
    """Return one span per row covering its full length."""
    return Spans(np.arange(len(lengths)), np.zeros(len(lengths), np.int64), lengths)

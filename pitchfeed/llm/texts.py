"""Slicing and word tokenization for Arrow text columns, backed by a contiguous array of UTF-8 bytes."""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchfeed.llm.hashing import hash_ranges
from pitchfeed.llm.ranges import Spans, run_offsets, run_start_mask, expand_runs

CHUNK_BYTES = 2**20
_CHUNK_ROWS = 1024

# Lookup tables for word bytes: everything except ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about 1 MB of data in ``columns`` (default ``text``) to bound kernel memory use."""
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy()
            for name in columns or ["text"]
        )
        offsets = run_offsets(np.maximum(row_sizes, CHUNK_BYTES // _CHUNK_ROWS))[:-1]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(offsets // CHUNK_BYTES)), len(batch)]
        ):
            yield batch.slice(start, end - start)


class Texts(NamedTuple):
    """Texts packed into one byte array. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``; nulls are treated as empty."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through the lookup ``table``."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def cut(self, spans: Spans) -> "Texts":
        """Extract each byte span as a separate text."""
        view = self.data.data
        text_offsets = self.bounds[spans.row]
        byte_ranges = zip(
            (text_offsets + spans.start).tolist(), (text_offsets + spans.end).tolist()
        )
        joined = b"".join([view[start:end] for start, end in byte_ranges])
        return Texts(
            np.frombuffer(joined, np.uint8), run_offsets(spans.end - spans.start)
        )

    def only(self, spans: Spans) -> "Texts":
        """Keep only the given byte spans of each text. The spans must be sorted."""
        substrings = self.cut(spans)
        return Texts(
            substrings.data,
            substrings.bounds[np.searchsorted(spans.row, np.arange(len(self.bounds)))],
        )

    def words(self, word_bytes: bytes) -> "Words":
        """Tokenize into maximal runs of bytes flagged in the ``word_bytes`` table. Words never cross text boundaries."""
        is_word_byte = self.translated(word_bytes).view(bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))


class Words(NamedTuple):
    """Word offsets for tokenized texts.

    Word ``j`` is ``texts.data[starts[j]:ends[j]]``, and text ``i`` contains words ``bounds[i]:bounds[i + 1]``.
    """

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.texts.data, self.starts, self.ends)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the word offset within that text for each sliding window of ``length`` words."""
        return expand_runs(np.maximum(self.counts - length + 1, 0))

    def in_bytes(self, spans: Spans) -> Spans:
        """Convert non-empty word spans to byte spans, including trailing separators."""
        first_word = self.bounds[spans.row]
        text_offsets = self.texts.bounds[spans.row]
        starts = np.append(self.starts, len(self.texts.data))
        end = np.minimum(
            starts[first_word + spans.end], self.texts.bounds[spans.row + 1]
        )
        return Spans(
            spans.row,
            starts[first_word + spans.start] - text_offsets,
            end - text_offsets,
        )

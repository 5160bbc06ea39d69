"""Incremental suffix index over a corpus, stored as levels of suffix arrays that double in size.

Each batch of documents gets a suffix array, which is merge-scanned against every existing level for long common
prefixes. Levels with the same batch count are then merged, like carries in a binary counter. After ``n`` batches
there are at most ``log2(n) + 1`` levels, and no suffix has been rewritten more times than that.

The arrays are sparse. Each substring of length ``min_bytes`` has a content-defined *anchor* position (its minimizer),
so equal substrings have the same anchor. Only suffixes that start at an anchor are indexed: about one in 85, with no
missed matches. Each entry stores a prefix of its suffix, so arrays can be sorted, scanned and merged without reading
the texts. All levels are partitioned into the same shards by prefix, and a task processes one shard at a time.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from pitchfeed.llm.documents import KEY, KEY_SCHEMA, select_keyed_texts
from pitchfeed.llm.hashing import (
    GOLDEN_RATIO_64,
    combine,
    sliding_uint64,
    mix64,
    window_minima,
)
from pitchfeed.llm.ranges import (
    Spans,
    run_start_mask,
    expand_runs,
    find_runs,
    full_spans,
)
from pitchfeed.llm.steps import write_table
from pitchfeed.llm.texts import Texts, iter_chunks
from pitchfeed.workspace import make_unique_path

# Amount of input text that produces an index shard of about 5 MB.
BYTES_PER_SHARD = 8 * 2**20

_PREFIX_BYTES = 32
_PIECE_BYTES = 2**17
_RUN_ENTRIES = 2**18
_BLOCK_ENTRIES = 128
_NEW, _MATCH = -1, -2

# Substrings with this anchor begin in [start, end). An empty range marks an entry already reported as a match.
_ENTRY = np.dtype(
    [
        ("prefix", f"S{_PREFIX_BYTES}"),
        ("doc_key", "<i8"),
        ("text_key", "<i8"),
        ("start", "<i4"),
        ("end", "<i4"),
    ]
)
_BLOCK_SCHEMA = "shard int, block int, entries binary"


class Level(NamedTuple):
    """A stored suffix array and the number of batches it contains."""

    path: str
    batches: int


class SuffixIndex(NamedTuple):
    """Immutable suffix index: :meth:`add` returns a new index, and a failed batch leaves the old one usable.

    Size ``shards`` for the expected final corpus, at about ``BYTES_PER_SHARD`` of text per shard. The object holds
    only numbers and paths, so saving those is enough to resume in another session.
    """

    shards: int
    min_bytes: int = 200
    levels: tuple[Level, ...] = ()

    def add(
        self, docs: DataFrame, path: str | None = None
    ) -> tuple["SuffixIndex", DataFrame]:
        """Index a batch into the new directory ``path`` and return the updated index and the batch's matches.

        A match is a ``KEY, start, end`` byte range. Substrings of length ``min_bytes`` that begin in it share their
        anchor prefix with another position, so they are candidate duplicates; no other substring can be a duplicate.
        Matches also cover previously indexed documents. Each range is reported once, in the batch that first matches it.
        """
        spark = docs.sparkSession
        path = path or make_unique_path(spark, "suffix-array")
        unmerged_levels = list(self.levels)
        batch_count = 1
        while unmerged_levels and unmerged_levels[-1].batches == batch_count:
            batch_count += unmerged_levels.pop().batches

        build_runs = partial(_sorted_runs, shards=self.shards, min_bytes=self.min_bytes)
        suffix_arrays = [
            select_keyed_texts(docs)
            .select(*KEY, "text")
            .mapInArrow(build_runs, f"{_BLOCK_SCHEMA}, level int")
        ]
        suffix_arrays += [
            _read_blocks(spark, level.path).withColumn("level", lit(i))
            for i, level in enumerate(self.levels)
        ]
        level_count = len(self.levels)
        first_merged_level = len(unmerged_levels)

        def scan_and_merge(shard: pa.Table) -> pa.Table:
            return _scan_and_merge(shard, level_count, first_merged_level)

        blocks = (
            reduce(DataFrame.union, suffix_arrays)
            .groupBy("shard")
            .applyInArrow(scan_and_merge, f"{_BLOCK_SCHEMA}, level int")
        )
        kind = when(col("level") == _MATCH, "matches").otherwise("suffixes")
        write_table(blocks.withColumn("kind", kind).drop("level"), path)
        matches = _read_blocks(spark, path, "matches").mapInArrow(
            _list_matches, f"{KEY_SCHEMA}, start bigint, end bigint"
        )
        return (
            self._replace(levels=(*unmerged_levels, Level(path, batch_count))),
            matches,
        )


class Anchors(NamedTuple):
    """The prefix at each anchor and the range of start offsets of the substrings that share that anchor."""

    prefixes: np.ndarray
    starts: Spans


def find_anchors(texts: Texts, starts: Spans, min_bytes: int) -> Iterator[Anchors]:
    """Yield the anchors of substrings that begin in ``starts``, splitting long texts into pieces to bound memory use.

    A substring's anchor is the position whose next eight bytes have the lowest hash, among the positions whose prefix
    fits within the substring. Ties go to the leftmost position.
    """
    prefix_len = min(_PREFIX_BYTES, max(8, min_bytes // 2))
    span_idx, piece_number = expand_runs(
        -(-(starts.end - starts.start) // _PIECE_BYTES)
    )
    piece_start = starts.start[span_idx] + piece_number * _PIECE_BYTES
    pieces = Spans(
        starts.row[span_idx],
        piece_start,
        np.minimum(piece_start + _PIECE_BYTES, starts.end[span_idx]) + min_bytes - 1,
    )
    for batch_start, batch_size in zip(
        *find_runs(np.cumsum(pieces.end - pieces.start) // _PIECE_BYTES)
    ):
        batch = pieces.select(slice(batch_start, batch_start + batch_size))
        data, bounds = texts.cut(batch)
        hash_keys = sliding_uint64(data) * GOLDEN_RATIO_64
        hash_keys &= np.uint64(0xFFFFFFFF00000000)
        hash_keys |= np.arange(len(hash_keys), dtype=np.uint64)
        minimizers = window_minima(hash_keys, min_bytes - prefix_len + 1)[
            : len(data) - min_bytes + 1
        ]
        is_run_start = run_start_mask(minimizers)
        is_run_start[bounds[:-1]] = True
        start = np.flatnonzero(is_run_start)
        piece_idx = np.searchsorted(bounds, start, side="right") - 1
        end = np.minimum(
            np.append(start[1:], len(minimizers)), bounds[piece_idx + 1] - min_bytes + 1
        )
        start, end, piece_idx = (
            start[start < end],
            end[start < end],
            piece_idx[start < end],
        )
        prefixes = np.ndarray(
            len(data) - prefix_len + 1, f"S{prefix_len}", data, strides=(1,)
        )[minimizers[start].astype(np.uint32)]
        offset = batch.start[piece_idx] - bounds[piece_idx]
        yield Anchors(
            prefixes.astype(_ENTRY["prefix"]),
            Spans(batch.row[piece_idx], start + offset, end + offset),
        )


def prefix_hashes(prefixes: np.ndarray) -> np.ndarray:
    words64 = (
        np.ascontiguousarray(prefixes).view("<u8").reshape(-1, _PREFIX_BYTES // 8).T
    )
    return reduce(combine, words64[1:], mix64(words64[0]))


def _read_blocks(spark: SparkSession, path: str, kind: str = "suffixes") -> DataFrame:
    return (
        spark.read.schema(f"{_BLOCK_SCHEMA}, kind string")
        .parquet(path)
        .filter(col("kind") == kind)
        .drop("kind")
    )


def _iter_entries(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[np.ndarray]:
    """Yield the index entries for a partition's documents in arrays of bounded size."""
    buffer, entry_count = [], 0
    for chunk in iter_chunks(batches):
        texts = Texts.of(chunk["text"])
        for prefixes, starts in find_anchors(
            texts, full_spans(np.maximum(texts.lengths - min_bytes + 1, 0)), min_bytes
        ):
            keys = [chunk[name].to_numpy()[starts.row] for name in KEY]
            buffer.append(
                np.rec.fromarrays(
                    [prefixes, *keys, starts.start, starts.end], dtype=_ENTRY
                )
            )
            entry_count += len(prefixes)
            if entry_count >= _RUN_ENTRIES:
                yield np.concatenate(buffer)
                buffer, entry_count = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _sorted_runs(
    batches: Iterator[pa.RecordBatch], shards: int, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Sort and deduplicate entries before the shuffle, so a hot prefix sends only one entry per run to its shard."""
    for entries in _iter_entries(batches, min_bytes):
        run, matches = _suffix_array(entries)
        matches = _merge_adjacent_matches(matches)
        yield _pack_blocks(run, prefix_hashes(run["prefix"]) % shards, _NEW)
        yield _pack_blocks(
            matches, mix64(matches["doc_key"].astype(np.uint64)) % shards, _MATCH
        )


def _scan_and_merge(
    blocks: pa.Table, level_count: int, first_merged_level: int
) -> pa.Table:
    """Scan one shard of a new batch against all levels, then merge it with ``first_merged_level`` and newer levels."""

    def read_level(level: int) -> np.ndarray:
        return _unpack_blocks(
            blocks.filter(pc.field("level") == level)
            .sort_by("block")["entries"]
            .combine_chunks()
        )

    new_entries, batch_matches = _suffix_array(read_level(_NEW))
    match_arrays = [read_level(_MATCH), batch_matches]
    levels_to_merge = []
    is_matched = np.zeros(len(new_entries), bool)
    # Scan newest first: if a newer level has a prefix, its matches in older levels were reported when it was added.
    for level in reversed(range(level_count)):
        old_entries = read_level(level)
        new_idx, old_idx = _common_prefixes(
            new_entries["prefix"], old_entries["prefix"]
        )
        match_arrays.append(old_entries[old_idx[~is_matched[new_idx]]])
        is_matched[new_idx] = True
        if level >= first_merged_level:
            levels_to_merge.append(old_entries)
    match_arrays.append(new_entries[is_matched])
    new_entries["end"][is_matched] = new_entries["start"][is_matched]
    merged = _suffix_array(np.concatenate([*levels_to_merge, new_entries]))[0]
    matches = _merge_adjacent_matches(np.concatenate(match_arrays))
    shard_id = blocks["shard"][0].as_py()
    outputs = ((merged, _NEW), (matches, _MATCH))
    return pa.Table.from_batches(
        [
            _pack_blocks(entries, np.full(len(entries), shard_id), level)
            for entries, level in outputs
        ]
    )


def _suffix_array(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one entry per prefix in byte order, and all entries with a duplicate prefix.

    Presorted runs are merged rather than sorted again.
    """
    entries = entries.take(np.argsort(entries["prefix"], kind="stable"))
    run_starts, run_lengths = find_runs(entries["prefix"])
    distinct_entries = entries.take(run_starts)
    is_duplicate = run_lengths > 1
    distinct_entries["end"][is_duplicate] = distinct_entries["start"][is_duplicate]
    return distinct_entries, entries.compress(np.repeat(is_duplicate, run_lengths))


def _common_prefixes(
    new_prefixes: np.ndarray, old_prefixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge-join two sorted arrays of distinct prefixes and return the matching indices in each."""
    combined = np.concatenate([new_prefixes, old_prefixes])
    order = np.argsort(combined, kind="stable")
    duplicate_idx = np.flatnonzero(~run_start_mask(combined[order]))
    return order[duplicate_idx - 1], order[duplicate_idx] - len(new_prefixes)


def _merge_adjacent_matches(matches: np.ndarray) -> np.ndarray:
    """Merge adjacent matches within each document, dropping empty ranges and clearing the prefixes."""
    matches = matches.take(np.lexsort([matches[name] for name in KEY]))
    is_doc_start = run_start_mask(*(matches[name] for name in KEY))
    spans = Spans(
        np.cumsum(is_doc_start) - 1, matches["start"], matches["end"]
    ).merged()
    merged = matches.take(np.flatnonzero(is_doc_start)[spans.row])
    merged["prefix"], merged["start"], merged["end"] = b"", spans.start, spans.end
    return merged


def _pack_blocks(
    entries: np.ndarray, shard_ids: np.ndarray, level: int
) -> pa.RecordBatch:
    """Pack entries into rows of a few kilobytes, numbered sequentially within each shard."""
    order = np.argsort(shard_ids, kind="stable")
    run_starts, run_lengths = find_runs(shard_ids[order])
    run_idx, block_ids = expand_runs(-(-run_lengths // _BLOCK_ENTRIES))
    block_starts = run_starts[run_idx] + block_ids * _BLOCK_ENTRIES
    packed = Texts(
        entries.take(order).view(np.uint8),
        np.append(block_starts, len(entries)) * _ENTRY.itemsize,
    )
    return pa.record_batch(
        {
            "shard": shard_ids[order[block_starts]].astype(np.int32),
            "block": block_ids.astype(np.int32),
            "entries": packed.to_arrow(),
            "level": np.full(len(block_ids), level, np.int32),
        }
    )


def _unpack_blocks(blocks: pa.Array) -> np.ndarray:
    return Texts.of(blocks).data.view(_ENTRY)


def _list_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches = _merge_adjacent_matches(_unpack_blocks(batch["entries"]))
        yield pa.record_batch(
            {name: matches[name].astype(np.int64) for name in (*KEY, "start", "end")}
        )

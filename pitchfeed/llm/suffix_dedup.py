"""Remove every long byte substring that occurs more than once in a corpus.

Documents are added to a :class:`~pitchfeed.llm.suffix_index.SuffixIndex` in batches, and its merge scans report
candidate duplicates for exact verification. Substrings with the same anchor overlap, so they are shuffled as one text
*segment* and grouped with the other segments that share its prefix. Verification returns the *unique* substrings.
Each has exactly one position, so a very common passage is aggregated before the shuffle and never joined back.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    length,
    lit,
    md5,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    unhex,
    xxhash64,
)

from pitchfeed.llm.documents import KEY, KEY_SCHEMA, select_keyed_texts
from pitchfeed.llm.hashing import sliding_uint64, mix64, window_hashes
from pitchfeed.llm.ranges import SPANS_TYPE, Spans, expand_runs, find_runs, full_spans
from pitchfeed.llm.steps import store, store_with_count
from pitchfeed.llm.suffix_index import (
    BYTES_PER_SHARD,
    SuffixIndex,
    find_anchors,
    prefix_hashes,
)
from pitchfeed.llm.texts import Texts, iter_chunks
from pitchfeed.operators.groups import broadcast_if_small
from pitchfeed.session import get_parallelism

# Maximum number of segments per prefix that a task compares in memory (about 1.5 MB of text).
MAX_GROUP_SEGMENTS = 5000

_POSITION_KEY = [*KEY, "start"]


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, batches: int = 4
) -> DataFrame:
    """Remove repeated byte substrings, returning ``doc_id, n_bytes, removed, kept`` for each input row.

    Text is processed as UTF-8 bytes. A byte is removed if it is part of a substring of length ``min_bytes`` that also
    starts at another position, in any row, overlapping or not. All occurrences are removed, including the first.
    ``removed`` lists the maximal removed spans as ``start, end``. ``kept`` is the remaining text as binary, because a
    span may end mid-character. The number of ``batches`` used to index the corpus affects only performance.

    Null text is treated as empty. IDs do not affect matching and may be null or duplicated. A duplicate row counts as
    a second occurrence of its text. Other columns are ignored. Empty input gives empty output.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    index = SuffixIndex(
        max(get_parallelism(docs.sparkSession), total_bytes // BYTES_PER_SHARD),
        min_bytes,
    )
    matches_by_batch = []
    for batch_id in range(batches):
        index, matches = index.add(
            docs.filter(pmod(xxhash64("doc_id"), lit(batches)) == batch_id)
        )
        matches_by_batch.append(matches)
    return remove_verified_repeats(
        docs, reduce(DataFrame.union, matches_by_batch), min_bytes
    )


def remove_verified_repeats(
    docs: DataFrame,
    matches: DataFrame,
    min_bytes: int = 200,
    max_group: int = MAX_GROUP_SEGMENTS,
) -> DataFrame:
    """Verify all ``matches`` reported by an index of ``docs`` and remove the confirmed duplicates from the texts."""
    texts = select_keyed_texts(docs)
    candidate_spans = store(_collect_spans(matches, "suspect"), "suspect-strings")
    segments = texts.join(candidate_spans, KEY).mapInArrow(
        partial(_extract_segments, min_bytes=min_bytes),
        f"{KEY_SCHEMA}, start bigint, prefix bigint, copies bigint, text binary",
    )
    unique_spans = _find_unique_substrings(
        store(segments, "segments"), min_bytes, max_group
    )
    verified_spans = store(
        candidate_spans.join(_collect_spans(unique_spans, "unique"), KEY, "left"),
        "checked-strings",
    )
    schema = f"doc_id bigint, n_bytes bigint, removed {SPANS_TYPE}, kept binary"
    return texts.join(verified_spans, KEY, "left").mapInArrow(
        partial(_remove_repeated_spans, min_bytes=min_bytes), schema
    )


def _collect_spans(spans: DataFrame, output_col: str) -> DataFrame:
    return spans.groupBy(*KEY).agg(
        collect_set(struct("start", "end")).alias(output_col)
    )


def _find_unique_substrings(
    segments: DataFrame, min_bytes: int, max_group: int
) -> DataFrame:
    """Return ``KEY, start, end`` ranges of start offsets for substrings that occur only once across ``segments``."""

    def compare_by_prefix(df: DataFrame) -> DataFrame:
        partitioned = df.repartition("prefix").sortWithinPartitions("prefix")
        return partitioned.mapInArrow(
            partial(_compare_substrings, min_bytes=min_bytes),
            f"{KEY_SCHEMA}, start bigint, end bigint",
        )

    prefix_counts = segments.groupBy("prefix").count()
    skewed_prefixes, skewed_count = store_with_count(
        prefix_counts.filter(col("count") > max_group).select("prefix"),
        "crowded-prefixes",
    )
    if not skewed_count:
        return compare_by_prefix(segments)
    skewed_prefixes = broadcast_if_small(skewed_prefixes)
    regular_segments, skewed_segments = (
        segments.join(skewed_prefixes, "prefix", how)
        for how in ("left_anti", "left_semi")
    )
    return compare_by_prefix(regular_segments).union(
        _find_unique_in_skewed_groups(skewed_segments, min_bytes)
    )


def _find_unique_in_skewed_groups(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Find unique substrings in groups too large for one task by shuffling each substring as a 128-bit digest."""
    aggregations = [
        F.sum("copies").alias("copies"),
        *[F.min(name).alias(name) for name in _POSITION_KEY],
    ]
    distinct_segments = (
        segments.groupBy("text")
        .agg(*aggregations)
        .repartition(get_parallelism(segments.sparkSession), "text")
    )
    offset = col("offset")
    substrings = distinct_segments.withColumn(
        "offset", explode(sequence(lit(0), length("text") - min_bytes))
    ).withColumns(
        {
            "start": col("start") + offset,
            "digest": unhex(md5(substring("text", offset + 1, min_bytes))),
        }
    )
    unique_substrings = (
        substrings.groupBy("digest").agg(*aggregations).filter(col("copies") == 1)
    )
    return unique_substrings.select(*_POSITION_KEY, (col("start") + 1).alias("end"))


def _extract_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = Texts.of(chunk["text"])
        for prefixes, starts in find_anchors(
            texts, Spans.from_lists(chunk["suspect"]).merged(), min_bytes
        ):
            segments = {
                **{name: chunk[name].take(starts.row) for name in KEY},
                "start": starts.start,
                "prefix": prefix_hashes(prefixes).view(np.int64),
                "copies": np.ones(len(prefixes), np.int64),
                "text": texts.cut(
                    starts._replace(end=starts.end + min_bytes - 1)
                ).to_arrow(),
            }
            yield _deduplicate_segments(pa.record_batch(segments))


def _deduplicate_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate segments by text, keeping first occurrences in order and summing ``copies``."""
    text_ids = segments["text"].dictionary_encode().indices.to_numpy()
    copies = np.bincount(text_ids, segments["copies"].to_numpy()).astype(np.int64)
    deduplicated = segments.take(np.unique(text_ids, return_index=True)[1])
    return deduplicated.set_column(
        deduplicated.schema.get_field_index("copies"), "copies", pa.array(copies)
    )


def _rebatch_by_prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments so that no prefix group is split across batches. The input must be sorted by prefix."""
    buffer = []
    for chunk in iter_chunks(batches):
        last_group_start = find_runs(chunk["prefix"].to_numpy())[0][-1]
        if last_group_start:
            yield pa.concat_batches([*buffer, chunk.slice(0, last_group_start)])
            buffer = []
        buffer.append(chunk.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)


def _compare_substrings(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield ranges of start offsets for unique substrings, comparing by anchor prefix and 64-bit hash."""
    for batch in _rebatch_by_prefix(batches):
        segments = _deduplicate_segments(batch)
        group_sizes = find_runs(segments["prefix"].to_numpy())[1]
        segments = segments.filter(
            np.repeat(group_sizes > 1, group_sizes)
            | (segments["copies"].to_numpy() == 1)
        )
        texts = Texts.of(segments["text"])
        segment_idx, offset = expand_runs(texts.lengths - min_bytes + 1)
        hashes = window_hashes(mix64(sliding_uint64(texts.data)), min_bytes, covered=8)[
            texts.bounds[segment_idx] + offset
        ]
        order = np.argsort(hashes)
        run_starts, run_lengths = find_runs(
            hashes[order], segments["prefix"].to_numpy()[segment_idx[order]]
        )
        is_unique = np.zeros(len(hashes), bool)
        is_unique[order[run_starts[run_lengths == 1]]] = True
        is_unique &= segments["copies"].to_numpy()[segment_idx] == 1
        run_starts, run_lengths = find_runs(segment_idx, is_unique)
        run_starts, run_lengths = (
            run_starts[is_unique[run_starts]],
            run_lengths[is_unique[run_starts]],
        )
        positions = segments.select(_POSITION_KEY).take(segment_idx[run_starts])
        start = positions["start"].to_numpy() + offset[run_starts]
        yield pa.record_batch(
            [*positions.select(KEY).columns, start, start + run_lengths],
            [*KEY, "start", "end"],
        )


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = Texts.of(chunk["text"])
        repeated_starts = Spans.from_lists(chunk["suspect"]).minus(
            Spans.from_lists(chunk["unique"])
        )
        removed = repeated_starts._replace(
            end=repeated_starts.end + min_bytes - 1
        ).merged()
        remaining_text = texts.only(full_spans(texts.lengths).minus(removed))
        columns = [
            chunk["doc_id"],
            texts.lengths,
            removed.to_lists(len(chunk)),
            remaining_text.to_arrow(),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])

"""Deduplicate passages across documents by window doubling, keeping the copy in the earliest document.

A 50-word window can only repeat if its 25-word subwindows do, and those only if their 13-word subwindows do. Each
level therefore counts windows of one length across the corpus, and only the spans where they repeat are materialized
and checked at twice that length. Iteration stops at the full window length, or as soon as no candidates remain.
Longer duplicates need no further level, since full windows cover them.

Below the full length, a window is represented by its minimizer: the subwindow with the lowest hash. Equal windows have
equal minimizers, so no duplicate is missed, and adjacent windows usually share a minimizer, so the first level
shuffles about one hash per twenty words.

Each level joins every document to its *cleared* hashes, which rule out a window as a duplicate. Each cleared hash
belongs to exactly one document, so even a passage shared by a third of the corpus is aggregated before the shuffle and
never joined back.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from pitchfeed.llm.documents import (
    KEY,
    KEY_SCHEMA,
    select_keyed_texts,
    join_list_columns,
)
from pitchfeed.llm.hashing import combine, window_hashes, window_minima
from pitchfeed.llm.ranges import (
    SPANS_TYPE,
    Spans,
    run_offsets,
    expand_runs,
    flatten,
    find_runs,
    full_spans,
)
from pitchfeed.llm.steps import store_with_count
from pitchfeed.llm.texts import NOT_SPACE, Texts, Words, iter_chunks


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shortest: int = 8
) -> DataFrame:
    """Remove passages found in earlier documents, returning ``doc_id, n_words, removed, text`` for each input row.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of a sequence of
    ``window`` words that also occurs in a document with a smaller ``doc_id``. ``removed`` lists those words as
    ``start, end`` spans, and ``text`` is the remaining text with its original spacing. Full windows are compared by
    128-bit hashes. First-level windows have at least ``shortest`` words, which affects only performance.

    Null text has no words and stays null. Duplicates within a single document are kept. Rows with the same ID count
    as one document, so they are not deduplicated against each other, and each gets its own output row. Rows with a
    null ID are excluded from comparison and left unchanged. Other columns are ignored. Empty input gives empty output.
    """
    texts = select_keyed_texts(docs)
    candidates = texts.filter(col("doc_id").isNotNull()).select(*KEY, "text")
    for length in level_lengths(window, shortest):
        candidates, candidate_count = _level(candidates, length, window)
        if not candidate_count:
            break
    removed = candidates.select(*KEY, "spans").distinct()
    schema = f"doc_id bigint, n_words bigint, removed {SPANS_TYPE}, text binary"
    return (
        join_list_columns(texts, removed)
        .mapInArrow(_remove_spans, schema)
        .withColumn("text", col("text").cast("string"))
    )


def level_lengths(window: int, shortest: int) -> list[int]:
    """Return each level's window length, doubling up to ``window``. Halves of an odd length overlap by one word."""
    if min(window, shortest) < 1:
        raise ValueError("windows must have at least one word")
    lengths = [window]
    while shortest <= (half := (lengths[0] + 1) // 2) < lengths[0]:
        lengths.insert(0, half)
    return lengths


def _level(candidates: DataFrame, length: int, window: int) -> tuple[DataFrame, int]:
    """Filter candidates to windows that may still be duplicates at ``length``, and return them with the row count."""
    list_probes = partial(_list_probes, length=length, window=window)
    probes = candidates.mapInArrow(
        list_probes, "doc_key bigint, hash bigint, second_hash bigint"
    )
    docs_by_hash = probes.groupBy("hash", "second_hash").agg(
        F.min("doc_key").alias("first"), F.max("doc_key").alias("last")
    )
    if length < window:
        # The first document with a shared subwindow must stay a candidate so that later ones can match against it.
        docs_by_hash = docs_by_hash.filter(col("first") == col("last"))
    cleared_hashes = docs_by_hash.groupBy(col("first").alias("doc_key")).agg(
        collect_list("hash").alias("cleared")
    )
    joined = join_list_columns(candidates, cleared_hashes, ["doc_key"])
    keep_repeated = partial(_keep_repeated, length=length, window=window)
    return store_with_count(
        joined.mapInArrow(
            keep_repeated, f"{KEY_SCHEMA}, spans {SPANS_TYPE}, text binary"
        ),
        "candidates",
    )


class _Probes(NamedTuple):
    """Runs of consecutive full windows sharing a minimizer hash, as word spans in the candidate and the document."""

    hashes: np.ndarray
    in_candidate: Spans
    in_document: Spans


def _build_probes(
    chunk: pa.RecordBatch, words: Words, hashes: np.ndarray, length: int, window: int
) -> _Probes:
    """Build the probes for a chunk. Each candidate's text is either a whole document or its concatenated ``spans``."""
    spans = (
        Spans.from_lists(chunk["spans"])
        if "spans" in chunk.schema.names
        else full_spans(words.counts)
    )
    span_lengths = spans.end - spans.start
    span_idx, offset = expand_runs(np.maximum(span_lengths - window + 1, 0))
    first_word = run_offsets(span_lengths)[span_idx] + offset
    minimizers = window_minima(window_hashes(hashes, length), window - length + 1)[
        first_word
    ]
    run_starts, run_lengths = find_runs(span_idx, minimizers)
    row = spans.row[span_idx[run_starts]]
    word_counts = run_lengths + window - 1
    candidate_start = first_word[run_starts] - words.bounds[row]
    doc_start = spans.start[span_idx[run_starts]] + offset[run_starts]
    return _Probes(
        minimizers[run_starts],
        Spans(row, candidate_start, candidate_start + word_counts),
        Spans(row, doc_start, doc_start + word_counts),
    )


def _list_probes(
    batches: Iterator[pa.RecordBatch], length: int, window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Texts.of(chunk["text"]).words(NOT_SPACE)
        hashes = words.hashes()
        probes = _build_probes(chunk, words, hashes, length, window)
        row, start, _ = probes.in_candidate
        # A collision below the full length only keeps a candidate one level longer, so 64 bits are enough there.
        second_hashes = np.zeros_like(probes.hashes)
        if length == window:
            second_hashes = window_hashes(combine(hashes, 1), window)[
                words.bounds[row] + start
            ]
        columns = [
            chunk["doc_key"].take(row),
            probes.hashes.view(np.int64),
            second_hashes.view(np.int64),
        ]
        yield pa.record_batch(columns, ["doc_key", "hash", "second_hash"])


def _keep_repeated(
    batches: Iterator[pa.RecordBatch], length: int, window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Texts.of(chunk["text"]).words(NOT_SPACE)
        probes = _build_probes(chunk, words, words.hashes(), length, window)
        cleared_row, cleared_hashes = flatten(chunk["cleared"])
        cleared_keys = pa.array(
            combine(cleared_hashes.to_numpy().view(np.uint64), cleared_row)
        )
        probe_keys = pa.array(combine(probes.hashes, probes.in_candidate.row))
        is_repeated = ~pc.is_in(probe_keys, cleared_keys).to_numpy(zero_copy_only=False)
        spans = probes.in_document.select(is_repeated).merged()
        text = words.texts.only(
            words.in_bytes(probes.in_candidate.select(is_repeated).merged())
        )
        result = chunk.select(KEY).append_column("spans", spans.to_lists(len(chunk)))
        yield result.append_column("text", text.to_arrow()).take(np.unique(spans.row))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = Texts.of(chunk["text"])
        removed = Spans.from_lists(chunk["spans"])
        words = texts.words(NOT_SPACE)
        remaining_text = texts.only(
            full_spans(texts.lengths).minus(words.in_bytes(removed))
        ).to_arrow()
        text = pc.if_else(chunk["text"].is_valid(), remaining_text, None)
        columns = [chunk["doc_id"], words.counts, removed.to_lists(len(chunk)), text]
        yield pa.record_batch(columns, ["doc_id", "n_words", "removed", "text"])

"""Detect benchmark contamination in documents using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of word shingles. Any document span that contains enough of them must contain
one of the rarest few: the window's *prefix*. Benchmark shingle frequencies are therefore computed over the whole
corpus, and only prefixes are joined with the documents. Each candidate is checked to ensure the window fits within the
document, then verified word by word.

The corpus is scanned twice and full texts are never shuffled. A size-capped Bloom filter prunes nearly all shingles
before the joins. If a benchmark saturates the filter, shuffle volume grows but the result is unchanged.
"""

import string
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    floor,
    get,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    translate,
    zip_with,
)

from pitchfeed.llm.documents import (
    KEY,
    KEY_SCHEMA,
    to_keyed_rows,
    select_keyed_texts,
    restore_columns,
)
from pitchfeed.llm.hashing import window_hashes
from pitchfeed.llm.ranges import SPANS_TYPE, Spans, run_offsets, expand_runs
from pitchfeed.llm.steps import store
from pitchfeed.llm.texts import ALPHANUMERIC, Texts, Words, iter_chunks
from pitchfeed.operators.columns import evaluate_once
from pitchfeed.operators.groups import broadcast_if_small, salted_join

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_MAX_FILTER_CELLS = 2**22
_FILTER_SHIFTS = (40, 46, 52, 58)
_PLACES_PER_BATCH = 20_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle_words: int = 4,
    containment: float = 1.0,
) -> DataFrame:
    """Match ``docs`` against ``benchmark(item_id, text)``. Return ``doc_id, KEY, n_words, spans, item_ids`` per row.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. Each item is split into
    sliding windows of ``window`` words; a shorter item is a single window. A window matches a document span of equal
    length if at least a ``containment`` fraction of its shingles appear at the same offsets, so the default requires
    an exact match. ``spans`` covers all matched words in the document, and ``item_ids`` lists the matched items, sorted.

    Texts that are null or have no words never match. Items with the same id are treated as one, and an item with a
    null id contributes to ``spans`` but not ``item_ids``. Every document row gets a result, even if its id is null or
    duplicated. Other columns are ignored. An empty benchmark yields no matches, and empty ``docs`` yields no rows.
    """
    if not 0 < containment <= 1 or not 0 < shingle_words <= window:
        raise ValueError(
            "containment must be in (0, 1], and shingle_words between 1 and window"
        )
    texts = select_keyed_texts(docs)
    shingles = _explode_shingles(
        store(_benchmark_windows(benchmark, window, shingle_words), "item-windows"),
        containment,
    )
    widths = [row["width"] for row in shingles.select("width").distinct().collect()]
    prefixes = store(
        _select_prefix_shingles(
            shingles, _count_corpus_shingles(texts, shingles, widths)
        ),
        "prefixes",
    )

    probe = partial(
        _probe_documents,
        bloom=_build_bloom_filter(prefixes),
        widths=widths,
        window=window,
    )
    schema = f"doc_id bigint, {KEY_SCHEMA}, n_words bigint, shingle bigint, position bigint, lead bigint, near binary"
    probed = store(texts.mapInArrow(probe, schema), "probed-documents")
    matches = _aggregate_matches(
        _verify_candidates(probed.filter(col("shingle").isNotNull()), prefixes)
    )

    joined = probed.filter(col("shingle").isNull()).join(matches, KEY, "left")
    array_columns = [
        coalesce(name, array()).alias(name) for name in ("spans", "item_ids")
    ]
    return joined.select("doc_id", *KEY, "n_words", *array_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the rows of ``docs`` with no match from :func:`find_contamination`, preserving all columns."""
    contaminated = (
        find_contamination(docs, benchmark, **options)
        .filter(size("spans") > 0)
        .select(*KEY)
    )
    clean = to_keyed_rows(docs).join(
        broadcast_if_small(store(contaminated.distinct(), "contaminated")),
        KEY,
        "left_anti",
    )
    return clean.select(*restore_columns(docs))


def _tokenize(text: str) -> Column:
    lowered = translate(
        col(text).cast("string"), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowered, lit(WORD), 0)


def _benchmark_windows(
    benchmark: DataFrame, window: int, shingle_words: int
) -> DataFrame:
    """Return ``item_id, window, shingles`` per window, where the ``window`` column holds its space-separated words."""
    schema = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, text binary, shingles array<bigint>"
    items = benchmark.select("item_id", col("text").cast("string"))
    windows = items.mapInArrow(
        partial(_extract_windows, window=window, shingle_words=shingle_words), schema
    )
    return windows.select(
        "item_id", array_join(_tokenize("text"), " ").alias("window"), "shingles"
    )


def _explode_shingles(windows: DataFrame, containment: float) -> DataFrame:
    """Explode windows to one row per shingle. ``missing`` is the number of mismatched shingles a window allows."""
    n_words = size(split("window", " "))
    n_shingles = size("shingles")
    return windows.select(
        "item_id",
        "window",
        n_words.alias("length"),
        (n_words - n_shingles + 1).alias("width"),
        least(floor(n_shingles * (1 - containment) + 1e-9), n_shingles - 1).alias(
            "missing"
        ),
        posexplode("shingles").alias("offset", "shingle"),
    )


def _count_corpus_shingles(
    texts: DataFrame, shingles: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Compute the corpus frequency of each benchmark shingle."""
    count_shingles = partial(_count, bloom=_build_bloom_filter(shingles), widths=widths)
    counts = texts.select("text").mapInArrow(
        count_shingles, "shingle bigint, frequency bigint"
    )
    return counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each window's ``missing + 1`` rarest shingles, then drop those absent from the corpus, which cannot match."""
    joined = salted_join(
        shingles, frequencies, "shingle", "left", spread_by="window"
    ).fillna(0, "frequency")
    windows = joined.groupBy("window", "length", "width", "missing").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        sort_array(collect_set(struct("frequency", "shingle", "offset"))).alias(
            "rarest_first"
        ),
    )
    prefixes = windows.select(
        "*", inline(F.slice("rarest_first", 1, col("missing").cast("int") + 1))
    )
    return prefixes.filter(col("frequency") > 0).drop("rarest_first", "frequency")


def _verify_candidates(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``KEY, start, length, item_ids`` for each verified match of a window in a document."""
    joined = salted_join(candidates, prefixes, "shingle", spread_by="doc_key")
    start = col("position") - col("offset")
    is_long_enough = col("length") <= col("n_words")
    in_bounds = joined.filter(
        is_long_enough & start.between(0, col("n_words") - col("length"))
    )
    doc_words = F.slice(
        _tokenize("near"), (col("lead") - col("offset") + 1).cast("int"), col("length")
    )
    compared = evaluate_once(
        in_bounds,
        "same",
        zip_with(doc_words, split("window", " "), lambda x, y: x == y),
    )
    mismatches = F.filter(
        sequence(lit(1), col("length") - col("width") + 1),
        lambda shingle_start: array_contains(
            F.slice("same", shingle_start, col("width")), False
        ),
    )
    matches = compared.filter(size(mismatches) <= col("missing"))
    return matches.select(*KEY, start.alias("start"), "length", "item_ids")


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Merge matches into one ``KEY, spans, item_ids`` row per contaminated document."""

    def collect_union(arrays: Column) -> Column:
        return sort_array(array_distinct(flatten(collect_set(arrays))))

    def find_boundaries(step: int) -> Column:
        return F.filter(
            "hit",
            lambda position, index: ~get("hit", index + step).eqNullSafe(
                position + step
            ),
        )

    positions = sequence("start", col("start") + col("length") - 1)
    grouped = matches.groupBy(*KEY).agg(
        collect_union(positions).alias("hit"),
        collect_union(col("item_ids")).alias("item_ids"),
    )
    spans = zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(first, last + 1),
    ).cast(SPANS_TYPE)
    return evaluate_once(grouped, "hit", col("hit")).select(
        *KEY, spans.alias("spans"), "item_ids"
    )


def _build_bloom_filter(shingles: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of at most 32 MiB in Spark. Each ``shingle`` sets four bits in one 64-bit cell."""
    cells = np.zeros(
        min(2 ** shingles.count().bit_length(), _MAX_FILTER_CELLS), np.int64
    )
    masks = [
        expr(f"shiftleft(1L, int(shiftrightunsigned(shingle, {shift}) & 63))")
        for shift in _FILTER_SHIFTS
    ]
    by_cell = shingles.groupBy(col("shingle").bitwiseAND(len(cells) - 1).alias("cell"))
    cell_bits = by_cell.agg(
        bit_or(reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)).alias("bits")
    ).toArrow()
    cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return cells.view(np.uint64)


def _query_bloom_filter(shingles: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the shingles that pass the Bloom filter, which may include false positives."""
    indices = np.arange(len(shingles))
    for shift in _FILTER_SHIFTS:
        is_set = (
            (
                bloom[shingles.view(np.int64) & (len(bloom) - 1)]
                >> ((shingles >> shift) & 63)
            )
            & 1
        ).astype(bool)
        indices = indices[is_set]
        shingles = shingles[is_set]
    return indices


def _tokenize_chunk(chunk: pa.RecordBatch) -> Words:
    return Texts.of(chunk["text"]).lowered().words(ALPHANUMERIC)


def _iter_bloom_hits(
    words: Words, bloom: np.ndarray, widths: Sequence[int]
) -> Iterator[tuple[np.ndarray, Spans]]:
    """Yield the shingles of each width that pass the Bloom filter, with their word spans, in bounded batches."""
    hashes = words.hashes()
    for width in widths:
        shingles = window_hashes(hashes, width)
        hits = _query_bloom_filter(shingles, bloom)
        for offset in range(0, len(hits), _PLACES_PER_BATCH):
            starts = hits[offset : offset + _PLACES_PER_BATCH]
            row = np.searchsorted(words.bounds, starts, side="right") - 1
            position = starts - words.bounds[row]
            in_bounds = starts + width <= words.bounds[row + 1]
            yield shingles[starts[in_bounds]].view(np.int64), Spans(
                row, position, position + width
            ).select(in_bounds)


def _extract_windows(
    batches: Iterator[pa.RecordBatch], window: int, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = _tokenize_chunk(chunk)
        hashes = words.hashes()
        lengths = np.minimum(words.counts, window)
        for width in range(1, shingle_words + 1):
            row, start = expand_runs(
                np.where(
                    np.minimum(lengths, shingle_words) == width,
                    words.counts - lengths + 1,
                    0,
                )
            )
            counts = lengths[row] - width + 1
            window_index, offset = expand_runs(counts)
            shingles = window_hashes(hashes, width)[
                (words.bounds[row] + start)[window_index] + offset
            ].view(np.int64)
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"].take(row),
                    "text": words.texts.cut(
                        words.in_bytes(Spans(row, start, start + lengths[row]))
                    ).to_arrow(),
                    "shingles": pa.ListArray.from_arrays(
                        run_offsets(counts).astype(np.int32), shingles
                    ),
                }
            )


def _count(
    batches: Iterator[pa.RecordBatch], bloom: np.ndarray, widths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        for shingles, _ in _iter_bloom_hits(_tokenize_chunk(chunk), bloom, widths):
            yield pa.record_batch(
                list(np.unique(shingles, return_counts=True)), ["shingle", "frequency"]
            )


def _probe_documents(
    batches: Iterator[pa.RecordBatch],
    bloom: np.ndarray,
    widths: Sequence[int],
    window: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document with a null ``shingle``, plus one row per Bloom filter hit with its context in ``near``.

    The context covers any window that could contain the shingle. ``lead`` is the number of context words before it.
    """
    names = ["doc_id", *KEY, "n_words", "shingle", "position", "lead", "near"]
    for chunk in iter_chunks(batches):
        words = _tokenize_chunk(chunk)
        rows = chunk.select(["doc_id", *KEY]).append_column(
            "n_words", pa.array(words.counts)
        )
        null_columns = [
            pa.nulls(len(rows), dtype)
            for dtype in (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        ]
        yield pa.record_batch([*rows.columns, *null_columns], names)
        for shingles, (row, start, end) in _iter_bloom_hits(words, bloom, widths):
            context_spans = Spans(
                row,
                np.maximum(end - window, 0),
                np.minimum(start + window, words.counts[row]),
            )
            context = words.texts.cut(words.in_bytes(context_spans)).to_arrow()
            yield pa.record_batch(
                [
                    *rows.take(row).columns,
                    shingles,
                    start,
                    start - context_spans.start,
                    context,
                ],
                names,
            )

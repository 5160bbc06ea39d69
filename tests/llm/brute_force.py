"""Brute-force reference implementations of the operators, over lists of ``(id, text)``."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def sliding_windows(items, length):
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def positions_to_spans(positions):
    runs = [
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return [(run[0][1], run[-1][1] + 1) for run in runs]


def contamination(docs, items, window=10):
    """Return ``(doc_id, n_words, spans, item_ids)`` for each document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for ngram in sliding_windows(words, min(window, len(words))) if words else []:
            item_ids_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for doc_id, text in docs:
        words = plain_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(words),
                positions_to_spans(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return results


def find_repeated_passages(docs, window=50):
    """Return ``(doc_id, n_words, spans, remaining_words)`` for each document."""
    min_doc_id_by_ngram = {}
    for doc_id, text in docs:
        for ngram in (
            sliding_windows(spaced_words(text), window) if doc_id is not None else []
        ):
            min_doc_id_by_ngram[ngram] = min(
                min_doc_id_by_ngram.get(ngram, doc_id), doc_id
            )
    results = []
    for doc_id, text in docs:
        words, removed_positions = spaced_words(text), set()
        for start, ngram in enumerate(sliding_windows(words, window)):
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + window))
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append(
            (doc_id, len(words), positions_to_spans(removed_positions), remaining_words)
        )
    return results


def find_repeated_bytes(docs, length=200):
    """Return ``(doc_id, n_bytes, spans, remaining_bytes)`` for each document."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        data[offset : offset + length]
        for _, data in encoded_docs
        for offset in range(len(data) - length + 1)
    )
    results = []
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if counts[data[offset : offset + length]] > 1:
                duplicate_mask[offset : offset + length] = b"\1" * length
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                positions_to_spans(
                    offset
                    for offset, is_duplicate in enumerate(duplicate_mask)
                    if is_duplicate
                ),
                remaining_bytes,
            )
        )
    return results


def boilerplate(docs, min_sites):
    """Return ``(doc_id, n_lines, n_removed, text)`` for each ``(doc_id, text, site)``."""
    sites_by_line = defaultdict(set)
    for _, text, site in docs:
        for line in (text or "").encode().split(b"\n"):
            if line.strip() and site is not None:
                sites_by_line[line.strip()].add(site)
    results = []
    for doc_id, text, _ in docs:
        lines = [] if text is None else text.split("\n")
        remaining_lines = [
            line
            for line in lines
            if len(sites_by_line[line.encode().strip()]) < min_sites
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(remaining_lines),
                None if text is None else "\n".join(remaining_lines),
            )
        )
    return results


def shingle_counts(text, length=5):
    words = spaced_words(lower_ascii(text))
    return Counter(sliding_windows(words, min(length, len(words))) if words else [])


def probability_jaccard(left, right):
    union = left.keys() | right.keys()
    weight_pair_counts = Counter((left[shingle], right[shingle]) for shingle in union)
    return sum(
        count_i
        / sum(
            count_j * max(x_j / x_i, y_j / y_i)
            for (x_j, y_j), count_j in weight_pair_counts.items()
        )
        for (x_i, y_i), count_i in weight_pair_counts.items()
        if x_i and y_i
    )


def cluster_near_duplicates(docs, threshold=0.8):
    """Return the smallest id in each document's cluster, using all-pairs comparison."""
    shingles = {text: shingle_counts(text) for _, text in docs if text is not None}
    clusters = {text: {text} for text in shingles}
    for left, right in combinations(shingles, 2):
        if clusters[left] is clusters[right] or shingles[left].keys().isdisjoint(
            shingles[right]
        ):
            continue
        if probability_jaccard(shingles[left], shingles[right]) >= threshold - 1e-9:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    ids_by_text = defaultdict(list)
    for doc_id, text in docs:
        ids_by_text[text] += [doc_id] if doc_id is not None else []
    return [
        (
            doc_id,
            (
                doc_id
                if text is None
                else min(
                    (i for member in clusters[text] for i in ids_by_text[member]),
                    default=None,
                )
            ),
        )
        for doc_id, text in docs
    ]


def compute_top_k_scores(vectors, is_query, k, scale=64):
    """Return the top ``k`` ``(query_id, rank, vec_id, score)`` rows per query by exhaustive inner-product search."""
    quantized_vectors = [
        (vec_id, tuple(math.floor(scale * x) for x in vector))
        for vec_id, vector in vectors
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = []
    for query_id, query in {row for row in quantized_vectors if is_query(row[0])}:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), i)
            for i, vector in quantized_vectors
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def compute_mix_targets(sizes, weights, budget, max_repeats):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    targets, uncapped_sources = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source)
    }
    while uncapped_sources:
        rate = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        capped_sources = {
            source
            for source in uncapped_sources
            if rate * weights[source] > max_repeats * sizes[source]
        }
        if not capped_sources:
            return targets | {
                source: rate * weights[source] for source in uncapped_sources
            }
        targets |= {
            source: float(max_repeats * sizes[source]) for source in capped_sources
        }
        uncapped_sources -= capped_sources
    return targets

"""Cluster near-duplicate documents: ProbMinHash signatures, LSH banding, exact verification, connected components.

Exact duplicates are collapsed first. Two texts are candidates if they match in all registers of some band, which puts
them in the same *bucket*. A bucket may hold a third of the corpus, so its pairs are never enumerated. Each member is
compared with the bucket's *pivot*, which resolves a large group of near duplicates in linear time. A pivot's candidates
are compared with each other only if they still span several clusters. That step uses matrix products on bounded-size
tiles and skips pairs within the largest cluster. No edge that could merge two clusters is skipped.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from pitchfeed.llm.documents import (
    KEY,
    KEY_SCHEMA,
    deduplicate_by_key,
    select_keyed_texts,
    restore_columns,
)
from pitchfeed.llm.hashing import combine, mix64
from pitchfeed.llm.prob_minhash import (
    Shingles,
    probability_jaccard,
    signatures,
    similarity_bounds,
)
from pitchfeed.llm.ranges import run_offsets
from pitchfeed.llm.steps import store, store_with_count
from pitchfeed.llm.texts import Texts, iter_chunks
from pitchfeed.operators.graphs import find_connected_components
from pitchfeed.operators.groups import broadcast_if_small, salted_join
from pitchfeed.workspace import delete_materialized

_ROUNDING = 1e-9
# Approximate number of texts in each of a tile's two blocks. Blocks hold fewer if the texts are unusually long.
_BLOCK_TEXTS = 500
_USUAL_TEXT_BYTES = 4096


class SimilarityConfig(NamedTuple):
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair at the threshold shares no bucket with probability ``(1 - threshold ** band_registers) ** bands``. This false
    negative rate is 6 in 100,000 by default, and 3 in 10 million at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign every row of ``docs`` to a near-duplicate cluster, returning ``doc_id, KEY, class_id, leads``.

    Two documents share an edge if their texts are equal, or if the probability Jaccard similarity of their
    count-weighted word shingles meets the threshold. A cluster is a connected component. ``class_id`` is its smallest
    ``doc_id``, and ``leads`` flags that document as canonical; if several texts share that id, only one is flagged.

    A null text forms its own cluster. A text with no words matches only exact duplicates, and one shorter than a
    shingle matches only the same words. Duplicate rows get identical results. Null ids sort last, so ``class_id`` is
    null only if no member has an id. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_keyed_texts(docs)
    signature_fn = partial(_compute_signatures, similarity=similarity)
    schema = f"doc_id bigint, {KEY_SCHEMA}, digest binary, buckets array<bigint>"
    hashed_docs = store(
        texts.withColumn("digest", _digest()).mapInArrow(signature_fn, schema),
        "signatures",
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", *KEY)
    distinct = hashed_docs.groupBy("digest").agg(
        F.min(sort_key).alias("first"), first("buckets").alias("buckets")
    )
    nodes = store(
        distinct.withColumn("node", monotonically_increasing_id()), "distinct-texts"
    )

    clusters = _cluster_candidates(nodes, texts, similarity)
    clustered = store(
        clusters.join(nodes.select("node", "digest", "first"), "node"), "linked-texts"
    )
    canonical = clustered.groupBy("class").agg(F.min("first").alias("leader"))
    assignments = salted_join(clustered, canonical, "class", spread_by="node").select(
        "digest", "leader"
    )
    by_digest = nodes.join(assignments, "digest", "left").select(
        "digest", coalesce("leader", "first").alias("leader")
    )
    assigned_docs = salted_join(
        hashed_docs.drop("buckets"), by_digest, "digest", spread_by="doc_key"
    )
    is_canonical = col("leader").eqNullSafe(sort_key)
    return assigned_docs.select(
        "doc_id",
        *KEY,
        col("leader.doc_id").alias("class_id"),
        is_canonical.alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the canonical row of each cluster from :func:`near_duplicate_classes`, with all columns of ``docs``."""
    canonical_keys = (
        near_duplicate_classes(docs, similarity).filter("leads").select(*KEY).distinct()
    )
    return (
        deduplicate_by_key(docs)
        .join(canonical_keys, KEY, "left_semi")
        .select(*restore_columns(docs))
    )


def _digest() -> Column:
    """Return a 128-bit content hash. A null text uses its shorter document key, so it never matches another text."""
    return coalesce(substring(unhex(sha2("text", 256)), 1, 16), unhex(F.hex("doc_key")))


def _cluster_candidates(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node, class`` for the distinct texts that share a bucket with another text."""
    entries = nodes.select("node", "first.text_key", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        min_by("node", "text_key").alias("pivot"), count("*").alias("members")
    )
    members = salted_join(
        entries, buckets.filter(col("members") > 1), "bucket", spread_by="node"
    )
    members = store(members.select("pivot", "node").distinct(), "candidates")
    keys = nodes.select("node", "first.*").select("node", *KEY)
    member_keys = store(
        keys.join(members.select("node").distinct(), "node"), "candidate-keys"
    )
    node_texts = store(
        texts.join(broadcast_if_small(member_keys), KEY)
        .select("node", "text")
        .distinct(),
        "candidate-texts",
    )

    candidates = members.filter(col("node") != col("pivot"))
    clusters = _merge_classes(
        member_keys.select("node", "node"),
        _links_to_pivots(candidates, node_texts, similarity),
    )
    unresolved, unresolved_count = store_with_count(
        _filter_multi_class_pivots(candidates, clusters), "unsettled"
    )
    if unresolved_count:
        clusters = _merge_classes(
            clusters, _links_among_partners(unresolved, node_texts, similarity)
        )
    delete_materialized(node_texts)
    return clusters


def _merge_classes(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the clusters connected by ``edges``, returning ``node, class``."""
    merged = find_connected_components(
        clusters.toDF("member", "node"), store(edges, "links")
    )
    return store(merged.select("member", "component").toDF("node", "class"), "classes")


def _links_to_pivots(
    candidates: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = salted_join(
        candidates, node_texts.toDF("pivot", "other"), "pivot", spread_by="node"
    ).join(node_texts, "node")
    candidate_edges = pairs.select("node", "pivot", "text", "other").toDF(
        "src", "dst", "text", "other"
    )
    return candidate_edges.mapInArrow(
        partial(_verify_pairs, similarity=similarity), "src bigint, dst bigint"
    )


def _filter_multi_class_pivots(candidates: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return ``pivot, node, class`` for the pivots whose candidates span more than one cluster."""
    pivots = (
        candidates.join(clusters, "node")
        .groupBy("pivot")
        .agg((F.min("class") != F.max("class")).alias("mixed"))
    )
    return salted_join(
        candidates, pivots.filter("mixed"), "pivot", "left_semi", spread_by="node"
    ).join(clusters, "node")


def _links_among_partners(
    candidates: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Hash each pivot's candidates into blocks, largest cluster last, and compare the other blocks with all blocks."""
    node_texts = node_texts.join(candidates.select("node").distinct(), "node")
    size = greatest(octet_length("text"), lit(_USUAL_TEXT_BYTES))
    block_bytes = _BLOCK_TEXTS * _USUAL_TEXT_BYTES
    eligible = node_texts.select("node", size.alias("bulk")).join(
        _find_prunable_nodes(node_texts, similarity), "node", "left_anti"
    )
    candidates = store(candidates.join(eligible, "node"), "unsettled")
    cluster_sizes = candidates.groupBy("pivot", "class").agg(
        F.sum("bulk").alias("bulk")
    )
    layouts = cluster_sizes.groupBy("pivot").agg(
        max_by("class", struct("bulk", "class")).alias("largest"),
        ceil((F.sum("bulk") - F.max("bulk")) / block_bytes).alias("first_blocks"),
        ceil(F.max("bulk") / block_bytes).alias("last_blocks"),
    )
    n_first = col("first_blocks")
    n_last = col("last_blocks")
    in_largest = col("class") == col("largest")
    block = when(in_largest, n_first + pmod(xxhash64("node"), n_last)).otherwise(
        pmod(xxhash64("node"), n_first)
    )
    assigned = salted_join(
        candidates, layouts.filter(n_first > 0), "pivot", spread_by="node"
    ).withColumn("block", block)
    other_block = explode(
        sequence(lit(0), when(in_largest, n_first).otherwise(n_first + n_last) - 1)
    )
    replicated = assigned.join(node_texts, "node").select(
        "pivot", "class", "block", "text", other_block.alias("met")
    )
    tiles = replicated.withColumns(
        {"low": least("block", "met"), "high": greatest("block", "met")}
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, similarity)

    return tiles.groupBy("pivot", "low", "high").applyInArrow(
        find_edges, "src bigint, dst bigint"
    )


def _find_prunable_nodes(
    node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find nodes that cannot match any other because too much of their weight is in shingles unique to them.

    Similarity is bounded by the shared fraction of either text's weight. This prunes buckets of otherwise unrelated
    pages that share a template, without any pairwise comparisons.
    """
    weight_fn = partial(
        _compute_shingle_weights, shingle_words=similarity.shingle_words
    )
    shingles = node_texts.mapInArrow(
        weight_fn, "shingle bigint, holders bigint, node bigint, share double"
    )
    aggregations = [
        F.sum("holders").alias("holders"),
        F.min("node").alias("node"),
        F.min("share").alias("share"),
    ]
    unshared_shingles = (
        shingles.groupBy("shingle").agg(*aggregations).filter(col("holders") == 1)
    )
    unshared_weights = unshared_shingles.groupBy("node").agg(
        F.sum("share").alias("share")
    )
    return unshared_weights.filter(
        col("share") > 1 - similarity.threshold + 2 * _ROUNDING
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    _, shingle_words, bands, band_registers = similarity
    for chunk in iter_chunks(batches):
        shingles = Shingles.of(Texts.of(chunk["text"]), shingle_words)
        has_words = np.diff(shingles.bounds) > 0
        registers = signatures(shingles, bands * band_registers)[has_words].reshape(
            -1, band_registers, bands
        )
        buckets = reduce(
            combine,
            registers.transpose(1, 0, 2),
            mix64(np.arange(1, bands + 1, dtype=np.uint64)),
        )
        bucket_lists = pa.ListArray.from_arrays(
            run_offsets(has_words * bands).astype(np.int32),
            buckets.ravel().view(np.int64),
        )
        yield chunk.drop_columns("text").append_column("buckets", bucket_lists)


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", "other"):
        left, right = (
            Shingles.of(Texts.of(chunk[name]), similarity.shingle_words)
            for name in ("text", "other")
        )
        scores = np.array(
            [
                probability_jaccard(left.at(row), right.at(row))
                for row in range(len(chunk))
            ]
        )
        yield chunk.select(["src", "dst"]).filter(
            scores >= similarity.threshold - _ROUNDING
        )


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Find edges between a tile's two blocks, verifying only cross-cluster pairs whose bound meets the threshold."""
    shingles = Shingles.of(
        Texts.of(tile["text"].combine_chunks()), similarity.shingle_words
    )
    left_mask, right_mask = (
        tile["block"].to_numpy() == tile[side][0].as_py() for side in ("low", "high")
    )
    candidate_mask = (
        similarity_bounds(shingles, left_mask, right_mask)
        >= similarity.threshold - 2 * _ROUNDING
    )
    clusters = tile["class"].to_numpy().copy()
    edges = []
    for left, is_candidate in zip(np.flatnonzero(left_mask), candidate_mask):
        pending = np.flatnonzero(right_mask)[is_candidate]
        while len(pending := pending[clusters[pending] != clusters[left]]):
            right, pending = pending[0], pending[1:]
            if (
                probability_jaccard(shingles.at(left), shingles.at(right))
                >= similarity.threshold - _ROUNDING
            ):
                edges.append((clusters[left], clusters[right]))
                clusters[clusters == clusters[right]] = clusters[left]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["src", "dst"])


def _compute_shingle_weights(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Per chunk, yield each distinct shingle's document frequency, a node containing it, and its weight share there."""
    for chunk in iter_chunks(batches):
        shingles = Shingles.of(Texts.of(chunk["text"]), shingle_words)
        hashes, first_idx, doc_freq = np.unique(
            shingles.hashes, return_index=True, return_counts=True
        )
        row = shingles.rows[first_idx]
        weight_share = (
            shingles.weights[first_idx]
            / np.bincount(shingles.rows, shingles.weights)[row]
        )
        columns = [
            hashes.view(np.int64),
            doc_freq,
            chunk["node"].take(row),
            weight_share,
        ]
        yield pa.record_batch(columns, ["shingle", "holders", "node", "share"])

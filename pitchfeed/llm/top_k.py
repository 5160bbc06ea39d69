"""Exact top-k inner product search using the no-random-access (NRA) algorithm (Fagin, Lotem and Naor, 2001).

Each dimension has a list of candidates sorted by descending component magnitude. All lists are scanned to the same
depth. The components seen so far give each candidate a partial score, and the lists' current values give upper and
lower bounds on the remainder. A query stops scanning once no other candidate's upper bound reaches the lower bounds
of its top k. Exact scores are then computed only for those k.

Candidates are partitioned into shards and queries into blocks, both of bounded size. Each task searches one shard for
one block, and the per-shard results are merged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from pitchfeed.llm.ranges import expand_runs
from pitchfeed.llm.steps import store_with_count
from pitchfeed.operators.groups import get_top_n_per_group
from pitchfeed.session import get_parallelism

# Number of vector components per shard or block, and of query-candidate score bounds held in memory at once.
TILE_COMPONENTS = 2**21
_BOUNDS_PER_BATCH = 2**20
_MIN_SHARD_ROWS = 4096
_LONG = np.iinfo(np.int64)


def quantize_vectors(
    vectors: DataFrame,
    scale: float = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Quantize each component to ``floor(scale * x)`` and return ``vec_id, vector``.

    Rows are dropped if their ID or vector is null, or if any component is null or non-finite.
    """
    doubles = col(vector_col).cast("array<double>")
    valid_vectors = vectors.filter(
        col(id_col).isNotNull() & forall(doubles, lambda x: F.abs(x) < float("inf"))
    )
    quantized = transform(doubles, lambda x: floor(x * scale))
    return valid_vectors.select(
        col(id_col).cast("bigint").alias("vec_id"), quantized.alias("vector")
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs must match the output of :func:`quantize_vectors`. Ties go to the smaller ``vec_id``, and candidates
    with the query's own ID are excluded. Shorter vectors are zero-padded. Scores are exact but clipped to the int64
    range. Each copy of a duplicate candidate gets its own rank, whereas duplicate queries are deduplicated. Different
    queries with the same ID share one ranking. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, query_count = store_with_count(
        queries.select("vec_id", "vector").distinct(), "queries"
    )
    copies = least(count("*"), lit(k)).alias("copies")
    candidates, candidate_count = store_with_count(
        candidates.groupBy("vec_id", "vector").agg(copies), "candidates"
    )
    dimensions = max(candidates.agg(F.max(size("vector"))).first()[0] or 1, 1)
    tile_rows = max(tile_components // dimensions, 1)
    block_count = query_count // tile_rows + 1
    shard_count = max(
        candidate_count // tile_rows + 1,
        min(
            get_parallelism(queries.sparkSession) // block_count,
            candidate_count // _MIN_SHARD_ROWS,
        ),
    )

    def hash_to_bucket(bucket_count: int) -> Column:
        return pmod(xxhash64("vec_id", "vector"), lit(bucket_count)).cast("int")

    def explode_buckets(bucket_count: int) -> Column:
        return explode(sequence(lit(0), lit(bucket_count - 1)))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard.sort_by("vec_id"), k, dimensions)

    grouped_queries = (
        queries.withColumn("block", hash_to_bucket(block_count))
        .withColumn("shard", explode_buckets(shard_count))
        .groupBy("block", "shard")
    )
    grouped_candidates = (
        candidates.withColumn("shard", hash_to_bucket(shard_count))
        .withColumn("block", explode_buckets(block_count))
        .groupBy("block", "shard")
    )
    shard_top_k = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    global_top_k = get_top_n_per_group(
        shard_top_k, ["query_id"], [desc("score"), "vec_id"], k
    )
    return global_top_k.select(
        "query_id", col("place").alias("rank"), "vec_id", "score"
    )


class SortedLists:
    """Per-dimension sorted candidate lists, with seen components and bounds on the rest precomputed at several depths.

    All queries use the same scan order, so the lists are scanned once and the score bounds at each depth take two
    matrix products.
    """

    def __init__(self, candidates: np.ndarray, depth_count: int = 4):
        self.candidates = candidates
        candidate_count, dimensions = candidates.shape
        sorted_idx = np.argsort(-np.abs(candidates), axis=0, kind="stable")
        seen = np.zeros(candidates.shape, bool)
        dim_idx = np.arange(dimensions)
        self.readings, depth = [], 0
        for unseen_count in [
            candidate_count >> shift for shift in range(1, depth_count)
        ] + [0]:
            seen[sorted_idx[depth : candidate_count - unseen_count], dim_idx] = True
            depth = candidate_count - unseen_count
            frontier = np.abs(candidates[sorted_idx[depth - 1], dim_idx])
            self.readings.append(((candidates * seen).T, (frontier * ~seen).T))

    def best(
        self, queries: np.ndarray, eligible: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield paired query and top-k candidate indices for the queries that finish at each scanned depth.

        Ties go to the lower candidate index.
        """
        active_idx = np.arange(len(queries))
        k = min(k, len(self.candidates))
        for seen_values, unseen_bounds in self.readings:
            partial_scores = np.where(
                eligible[active_idx],
                _clip_to_int64(queries[active_idx] @ seen_values),
                -np.inf,
            )
            error_bounds = np.abs(queries[active_idx]) @ unseen_bounds
            lower_bounds = partial_scores - error_bounds
            threshold = np.partition(lower_bounds, -k, axis=1)[:, -k, None]
            candidate_mask = (partial_scores + error_bounds >= threshold) & eligible[
                active_idx
            ]
            is_done = np.count_nonzero(candidate_mask, axis=1) <= k
            if not unseen_bounds.any():
                is_tied = lower_bounds[~is_done] == threshold[~is_done]
                remaining_slots = k - np.count_nonzero(
                    candidate_mask[~is_done] & ~is_tied, axis=1, keepdims=True
                )
                candidate_mask[~is_done] &= ~is_tied | (
                    np.cumsum(is_tied, axis=1) <= remaining_slots
                )
                is_done[:] = True
            query_idx, candidate_idx = np.nonzero(candidate_mask[is_done])
            yield active_idx[is_done][query_idx], candidate_idx
            active_idx = active_idx[~is_done]
            if not len(active_idx):
                return


def _search_tile(block: pa.Table, shard: pa.Table, k: int, dimensions: int) -> pa.Table:
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    copies = shard["copies"].to_numpy()
    results = [np.zeros((3, 0), np.int64)]
    if len(block) and len(shard):
        queries, candidates = _cast_to_exact_dtype(
            _to_padded_matrix(block, dimensions), _to_padded_matrix(shard, dimensions)
        )
        sorted_lists = SortedLists(candidates, 1 if candidates.dtype == object else 4)
        batch_size = _BOUNDS_PER_BATCH // len(candidate_ids) + 1
        for start in range(0, len(queries), batch_size):
            for query_idx, candidate_idx in sorted_lists.best(
                queries[start : start + batch_size],
                query_ids[start : start + batch_size, None] != candidate_ids,
                k,
            ):
                scores = _clip_to_int64(
                    (queries[start + query_idx] * candidates[candidate_idx]).sum(axis=1)
                ).astype(np.int64)
                results.append(
                    np.repeat(
                        [
                            query_ids[start + query_idx],
                            candidate_ids[candidate_idx],
                            scores,
                        ],
                        copies[candidate_idx],
                        axis=1,
                    )
                )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _to_padded_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    """Convert vectors to a matrix, zero-padded or truncated to the candidates' ``dimensions``.

    Truncation is safe because a query's extra components would only be multiplied by zero.
    """
    vectors = table["vector"].combine_chunks()
    row_idx, col_idx = expand_runs(vectors.value_lengths().to_numpy())
    matrix = np.zeros((len(table), dimensions), np.int64)
    in_bounds = col_idx < dimensions
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return matrix


def _cast_to_exact_dtype(
    queries: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to the fastest dtype that represents every partial sum and bound exactly."""
    max_magnitude = (
        2
        * np.abs(queries.astype(float)).sum(axis=1).max()
        * np.abs(candidates.astype(float)).max()
    )
    dtype = (
        np.float32
        if max_magnitude < 2**24
        else np.float64 if max_magnitude < 2**53 else object
    )
    return queries.astype(dtype), candidates.astype(dtype)


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, _LONG.min, _LONG.max) if scores.dtype == object else scores

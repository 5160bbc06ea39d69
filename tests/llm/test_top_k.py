"""Tests for exact top-k search against brute-force pairwise scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest

from pitchfeed.llm.top_k import SortedLists, quantize_vectors, top_inner_products
from tests.llm import brute_force
from tests.llm.corpus import to_multiset


def search(spark, vectors, k, **options):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in vectors], schema)
    )
    quantized_df = quantize_vectors(
        df.selectExpr("*", "'own' AS vector", "'own' AS score")
    )
    return to_multiset(
        top_inner_products(
            quantized_df.filter("vec_id % 5 = 0"), quantized_df, k, **options
        )
    )


def compute_expected_top_k(vectors, k):
    return to_multiset(
        brute_force.compute_top_k_scores(vectors, lambda vec_id: vec_id % 5 == 0, k)
    )


@pytest.mark.parametrize(
    ("spread", "tile_components"), [(0.3, 2**21), (0.01, 200), (1e4, 500), (5e6, 2**21)]
)
def test_scores_match_brute_force_across_magnitudes_and_tile_sizes(
    spark, spread, tile_components
):
    vectors = list(
        enumerate(np.random.default_rng(0).normal(0, spread, (300, 8)).tolist(), -50)
    )
    assert search(
        spark, vectors, 7, tile_components=tile_components
    ) == compute_expected_top_k(vectors, 7)


def test_ties_between_duplicate_vectors_are_broken_by_id(spark):
    embeddings = np.random.default_rng(1).normal(0, 0.2, (240, 6)).tolist()
    vectors = [
        (vec_id, embedding if vec_id % 3 else [0.5] * 6)
        for vec_id, embedding in enumerate(embeddings)
    ]
    assert search(spark, vectors, 20, tile_components=400) == compute_expected_top_k(
        vectors, 20
    )


def test_drops_invalid_vectors_pads_short_ones_and_handles_fewer_than_k_candidates(
    spark,
):
    invalid_vectors = [
        (5, None),
        (10, [1.0, None]),
        (15, [math.nan, 1.0]),
        (6, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    valid_vectors = [
        (0, [1.0, -0.01]),
        (0, [1.0, -0.01]),
        (20, []),
        (1, [0.5]),
        (2, [0.1, 0.2, 0.3]),
        *[(3, [9.0, 9.0])] * 3,
    ]
    for k in (2, 20):
        assert search(
            spark, invalid_vectors + valid_vectors, k
        ) == compute_expected_top_k(valid_vectors, k)


def test_scores_are_clamped_to_int64_range(spark):
    actual = search(spark, [(0, [1e30]), (1, [-1e30]), (2, [1e30]), (3, [0.0])], 3)
    assert actual == to_multiset(
        [(0, 1, 2, 2**63 - 1), (0, 2, 3, 0), (0, 3, 1, -(2**63))]
    )


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, vectors):
    assert not search(spark, vectors, 3)


def test_scan_stops_early_when_no_unseen_candidate_can_enter_top_k():
    candidates = np.random.default_rng(2).integers(-3, 4, (1000, 4)).astype(float)
    candidates[[17, 400]] = 100
    results = list(
        SortedLists(candidates).best(np.ones((1, 4)), np.ones((1, 1000), bool), 2)
    )
    assert [top_indices.tolist() for _, top_indices in results] == [[17, 400]]

"""Tests for boilerplate removal against a brute-force count of distinct sites per line."""

import pytest
from pyspark.sql.functions import hll_sketch_estimate, hll_union_agg

from pitchfeed.llm.line_dedup import (
    line_digests,
    remove_boilerplate,
    site_sketches,
    filter_boilerplate,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    to_multiset,
    documents,
    make_edge_case_documents,
)
from tests.support import fail_first_task_attempt, rows


def make_site_documents(spark, docs):
    return documents(
        spark, [(doc_id, text, None, site, -1) for doc_id, text, site in docs]
    )


def assert_equals_brute_force(df, docs, min_sites, **options):
    cleaned_df = remove_boilerplate(df, min_sites=min_sites, **options).select(
        "doc_id", "n_lines", "n_removed", "text"
    )
    assert to_multiset(cleaned_df) == to_multiset(
        brute_force.boilerplate(docs, min_sites)
    )


def test_removes_lines_by_distinct_site_count_not_occurrence_count(spark):
    docs = [
        (1, "Home\nfirst\n\n Share this\r\nlast\n", "a"),
        (2, "Home\n\nHome", "a"),
        (3, "Share this\n ", ""),
        (4, "Home\nShare this\nshare this", None),
        (5, "", "b"),
    ]
    df = make_site_documents(spark, docs)
    cleaned_df = filter_boilerplate(df, min_sites=2)
    assert cleaned_df.dtypes == df.dtypes
    assert rows(cleaned_df, "doc_id", "text", "n_chars") == [
        (1, "Home\nfirst\n\nlast\n", 17),
        (2, "Home\n\nHome", -1),
        (4, "Home\nshare this", 15),
        (5, "", -1),
    ]
    assert set(rows(cleaned_df, *CONFLICTING_COLUMNS)) == set(
        rows(df, *CONFLICTING_COLUMNS)
    )


@pytest.mark.parametrize("precision", [6, 12])
def test_counts_near_threshold_are_exact_regardless_of_sketch_precision(
    spark, precision
):
    site_counts = [5, *range(290, 311), 1500]
    docs = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            f"site{site}",
        )
        for site in range(1500)
    ]
    assert_equals_brute_force(
        make_site_documents(spark, docs), docs, 300, precision=precision
    )


def test_edge_cases_match_brute_force_with_task_retries(spark):
    texts = make_edge_case_documents() + [(1, "menu\nown\n" * 30_000), (2, "menu")]
    docs = [
        (doc_id, text, [None, "a", "b", "c"][i % 4])
        for i, (doc_id, text) in enumerate(texts, 2)
    ]
    assert_equals_brute_force(
        fail_first_task_attempt(make_site_documents(spark, docs)), docs, 2
    )


def test_sketches_from_two_crawls_can_be_merged(spark):
    first_df, second_df = (
        site_sketches(
            line_digests(make_site_documents(spark, [(1, "menu", s) for s in sites]))
        )
        for sites in ("abc", "cd")
    )
    merged_df = (
        first_df.union(second_df)
        .groupBy("line")
        .agg(hll_sketch_estimate(hll_union_agg("sites")).alias("sites"))
    )
    assert rows(merged_df, "sites") == [(4,)]


def test_empty_input_returns_no_rows(spark):
    assert not to_multiset(remove_boilerplate(make_site_documents(spark, [])))

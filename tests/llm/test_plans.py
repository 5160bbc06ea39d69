"""Tests for the corpus plans on sample tables, checked against SQL, brute force or held-out labels."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pitchfeed.llm import plans
from tests.llm import brute_force
from tests.llm.corpus import to_multiset
from tests.support import capture_physical_plans, rows

WITH_SQL = [
    plans.benchmark_contamination,
    plans.nearest_embeddings,
    plans.repeated_passages,
    plans.boilerplate_lines,
]


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.01"


def read(data_dir, table_name, *columns):
    return rows(pq.read_table(f"{data_dir}/{table_name}.parquet"), *columns)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def collect_held_out_predictions(result_df, prediction_col, labels_by_id):
    """Return ``(label, prediction)`` pairs for the labelled held-out documents."""
    predictions = rows(result_df, "doc_id", "held_out", prediction_col)
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, _ in predictions)
    return [
        (labels_by_id[doc_id], prediction)
        for doc_id, held_out, prediction in predictions
        if held_out and doc_id in labels_by_id
    ]


@pytest.mark.parametrize("plan", WITH_SQL)
def test_plan_matches_reference_sql(spark, sample, plan):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark", "embeddings"):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{sample}/{table_name}.parquet'"
            )
        expected = pa.table(conn.sql(getattr(plans, f"{plan.__name__.upper()}_SQL")))
    actual = plan(spark, sample).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_repeated_bytes_match_brute_force(spark, sample):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in brute_force.find_repeated_bytes(
            read(sample, "documents", "doc_id", "text")
        )
    ]
    assert to_multiset(plans.repeated_bytes(spark, sample)) == to_multiset(expected)


def test_near_duplicates_match_brute_force(spark, sample):
    expected = brute_force.cluster_near_duplicates(
        read(sample, "documents", "doc_id", "text")
    )
    assert to_multiset(plans.near_duplicates(spark, sample)) == to_multiset(
        [(doc_id, cluster_id, doc_id == cluster_id) for doc_id, cluster_id in expected]
    )


def test_held_out_language_accuracy_meets_threshold(spark, sample):
    labels_by_id = dict(read(sample, "documents", "doc_id", "lang"))
    predictions = collect_held_out_predictions(
        plans.document_languages(spark, sample), "lang_pred", labels_by_id
    )
    assert np.mean([y_true == y_pred for y_true, y_pred in predictions]) >= 0.98


@pytest.mark.parametrize(
    ("plan", "column", "label", "zeros_right", "ones_right"),
    [
        (plans.toxicity_scores, "predicted", "toxic", 0.99, 0.9),
        (plans.quality_grades, "keep", "quality", 0.95, 0.99),
    ],
)
def test_held_out_recall_meets_threshold_for_each_class(
    spark, data_root, plan, column, label, zeros_right, ones_right
):
    data_dir = f"{data_root}/sf0.1"
    predictions = collect_held_out_predictions(
        plan(spark, data_dir), column, dict(read(data_dir, "labels", "doc_id", label))
    )
    for class_label, min_recall in enumerate([zeros_right, ones_right]):
        assert (
            np.mean(
                [
                    y_pred == class_label
                    for y_true, y_pred in predictions
                    if y_true == class_label
                ]
            )
            >= min_recall
        )


@pytest.mark.parametrize(
    "plan", [plans.document_languages, plans.toxicity_scores, plans.quality_grades]
)
def test_held_out_labels_and_sources_do_not_leak_into_predictions(
    spark, data_root, tmp_path, plan
):
    data_dir = f"{data_root}/sf0.001"
    for table_name, overrides in [
        ("documents", {"lang": "xx", "source": None}),
        ("labels", {"quality": 0, "toxic": 1}),
    ]:
        original_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        modified_rows = [
            row | overrides if is_held_out(row["doc_id"]) else row
            for row in original_table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(modified_rows[::-1], original_table.schema),
            tmp_path / f"{table_name}.parquet",
        )
    assert to_multiset(plan(spark, str(tmp_path))) == to_multiset(plan(spark, data_dir))


@pytest.mark.parametrize("plan", [plans.source_mix, plans.boilerplate_lines])
def test_mixing_and_line_dedup_avoid_python_udfs_and_single_partition_bottlenecks(
    spark, sample, plan, monkeypatch
):
    range_aggregate_pattern = (
        r"Exchange SinglePartition.*\n.*Aggregate\(keys=\[_range#\d+\]"
    )
    physical_plans = re.sub(
        range_aggregate_pattern,
        "",
        capture_physical_plans(lambda: plan(spark, sample), monkeypatch),
    )
    assert not re.search(
        "Python|Pandas|Arrow|RDD|SinglePartition|CartesianProduct|NestedLoop",
        physical_plans,
    )

"""Tests that validate each corpus pipeline stage's output against its input."""

from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from pitchfeed.llm.plans import read_table
from pitchfeed.llm.steps import store
from tests.llm import brute_force
from tests.llm.corpus import to_multiset, documents, make_edge_case_documents
from tests.support import rows


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def stages(spark, sample):
    """Return each stage's input and output for the sample data plus edge-case rows and conflicting column names."""
    stage_dfs = [
        documents(
            spark,
            rows(read_table(spark, sample, "documents")) + make_edge_case_documents(),
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], sample), name))
    return dict(
        zip(dict(corpus_pipeline.STAGES), pairwise(df.toArrow() for df in stage_dfs))
    )


def texts(table):
    return rows(table, "doc_id", "text")


def test_all_stages_except_last_preserve_schema_and_modify_data(stages):
    for input_table, output_table in list(stages.values())[:-1]:
        assert (output_table.schema.names, output_table.schema.types) == (
            input_table.schema.names,
            input_table.schema.types,
        )
        assert to_multiset(output_table) != to_multiset(input_table)


def test_quality_classifier_drops_low_quality_and_keeps_good_documents(
    spark, sample, stages
):
    input_table, output_table = stages["quality_classifier"]
    output_ids = set(output_table["doc_id"].to_pylist())
    labels = rows(read_table(spark, sample, "labels"), "doc_id", "quality")
    assert to_multiset(output_table) <= to_multiset(input_table)
    assert sum(
        (doc_id in output_ids) != quality for doc_id, quality in labels
    ) <= 0.01 * len(labels)
    assert output_ids.isdisjoint(range(-5, 0))


def test_line_dedup_removes_boilerplate(stages):
    input_table, output_table = stages["line_dedup"]
    cleaned = brute_force.boilerplate(rows(input_table, "doc_id", "text", "source"), 10)
    assert to_multiset(texts(output_table)) == to_multiset(
        [(doc_id, text) for doc_id, _, _, text in cleaned if text.strip()]
    )


def test_near_dedup_keeps_one_document_per_cluster(stages):
    input_table, output_table = stages["minhash_near_dedup"]
    representative_ids = {
        cluster_id
        for _, cluster_id in brute_force.cluster_near_duplicates(texts(input_table))
    }
    assert to_multiset(output_table) <= to_multiset(input_table)
    assert set(output_table["doc_id"].to_pylist()) == representative_ids
    assert len(set(output_table["text"].to_pylist())) == len(output_table)


def test_decontamination_drops_exactly_the_contaminated_documents(
    spark, sample, stages
):
    input_table, output_table = stages["benchmark_decontamination"]
    contamination = brute_force.contamination(
        texts(input_table), rows(read_table(spark, sample, "benchmark"))
    )
    assert texts(output_table) == [
        row
        for row, (_, _, spans, _) in zip(texts(input_table), contamination)
        if not spans
    ]


def test_source_mixing_upsamples_input_to_150_percent_of_word_count(stages):
    input_table, output_table = stages["source_mixing"]
    input_word_counts = Counter()
    output_word_counts = Counter()
    for counts, table in [
        (input_word_counts, input_table),
        (output_word_counts, output_table),
    ]:
        for doc_id, text in texts(table):
            counts[doc_id] += len(brute_force.spaced_words(text))
    assert output_word_counts.total() == pytest.approx(
        1.5 * input_word_counts.total(), abs=11
    )
    assert output_word_counts <= input_word_counts + input_word_counts


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_every_stage_handles_unfiltered_edge_cases(spark, sample, stage):
    result_df = stage(spark, documents(spark, make_edge_case_documents()), sample)
    assert (
        {-10}
        <= {doc_id for (doc_id,) in rows(result_df, "doc_id")}
        <= dict(make_edge_case_documents()).keys()
    )


def test_empty_input_returns_no_rows(spark, sample, tmp_path):
    for table_name in ("documents", "labels", "benchmark"):
        read_table(spark, sample, table_name).limit(0).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

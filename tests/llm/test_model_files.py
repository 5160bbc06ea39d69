"""Exact save/load round-trip tests for models and indexes. Languages and labels are synthetic."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from pitchfeed.llm.language_id import fit_language_network, identify_languages
from pitchfeed.llm.model_files import load_model, save_model
from pitchfeed.llm.quality import OrdinalModel, fit_quality_model, filter_by_quality
from pitchfeed.llm.suffix_index import SuffixIndex
from pitchfeed.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import TextGenerator, to_multiset, documents
from tests.support import rows


@pytest.mark.parametrize(
    ("fit", "apply"),
    [
        (
            lambda docs_df, labels_df, steps: fit_language_network(
                docs_df, steps=steps
            ),
            identify_languages,
        ),
        (fit_toxicity_model, score_toxicity),
        (
            fit_quality_model,
            lambda docs_df, model: filter_by_quality(docs_df, model, min_grade=1),
        ),
    ],
    ids=["language", "toxicity", "quality"],
)
def test_loaded_model_returns_same_predictions(spark, table_path, fit, apply):
    generator = TextGenerator(0)
    syllables = [["ka", "to"], ["λα", "μι"]]
    docs_df = documents(
        spark,
        [(n, generator.prose(20, syllables[n % 2]), f"lang{n % 2}") for n in range(80)],
    )
    model = fit(
        docs_df,
        docs_df.selectExpr("doc_id", "doc_id % 2 AS toxic", "doc_id % 2 AS grade"),
        steps=20,
    )
    save_model(spark, model, table_path)
    loaded = load_model(spark, type(model), table_path)
    np.testing.assert_equal(loaded._asdict(), model._asdict())
    assert to_multiset(apply(docs_df, loaded)) == to_multiset(apply(docs_df, model))


def test_loaded_index_matches_new_batch_against_indexed_documents(
    spark, table_path, tmp_path
):
    passage = "".join(TextGenerator(1).choices("abcdefgh", k=200))
    index, _ = SuffixIndex(shards=2).add(
        documents(spark, [(1, passage)]), str(tmp_path / "level")
    )
    save_model(spark, index, table_path)
    loaded = load_model(spark, SuffixIndex, table_path)
    assert loaded == index
    assert rows(
        loaded.add(documents(spark, [(2, passage)]))[1], "doc_key", "start", "end"
    ) == [(1, 0, 1), (2, 0, 1)]


def test_save_rejects_existing_path_and_load_rejects_wrong_model_type(
    spark, table_path
):
    save_model(spark, SuffixIndex(shards=2), table_path)
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, SuffixIndex(shards=3), table_path)
    with pytest.raises(ValueError, match="no OrdinalModel"):
        load_model(spark, OrdinalModel, table_path)

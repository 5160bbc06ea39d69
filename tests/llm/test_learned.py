"""Tests for the language, toxicity and quality models and their training sampler. All test data is synthetic."""

from collections import Counter

import numpy as np
import pytest

from pitchfeed.llm import language_id
from pitchfeed.llm.language_id import fit_language_network, identify_languages
from pitchfeed.llm.quality import fit_quality_model, predict_grade, filter_by_quality
from pitchfeed.llm.toxicity import fit_toxicity_model, score_toxicity
from pitchfeed.llm.training import SampleLimits, labelled_sample
from tests.llm.corpus import (
    TextGenerator,
    to_multiset,
    documents,
    make_edge_case_documents,
)
from tests.support import make_df, fail_first_task_attempt, rows

# The first two languages share an alphabet, so only character order distinguishes them.
LANGUAGES = {
    "ab": ["ka", "to", "mi"],
    "ba": ["ak", "ot", "im"],
    "el": ["λα", "μι", "το"],
}


def labels(spark, pairs, label_col="label"):
    return make_df(spark, pairs, f"doc_id bigint, {label_col} bigint")


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = [(doc_id, f"text {doc_id:05}") for doc_id in range(5000)]
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id < 30)) for doc_id in range(5000)]
        + [(9999, 2), (None, 2), (1, None)],
    )
    sample, repartitioned_sample = (
        labelled_sample(documents(spark, docs, n), labels_df, SampleLimits(rows=200))
        for n in (1, 7)
    )
    assert sample.texts == repartitioned_sample.texts
    assert (sample.classes, Counter(sample.labels.tolist())) == (
        [0, 1],
        {0: 170, 1: 30},
    )
    assert sample.stands_for.sum() == pytest.approx(5000)

    docs[0] = (0, "x" * 10_000)
    assert (
        len(
            labelled_sample(
                documents(spark, docs), labels_df, SampleLimits(200, text_bytes=500)
            ).labels
        )
        == 50
    )


@pytest.fixture(scope="module")
def network(spark):
    generator = TextGenerator(0)
    docs = [
        (n, generator.prose(30, LANGUAGES[lang]), lang)
        for n, lang in enumerate(["ab", "ba", "ab", "el"] * 40)
    ]
    docs += [(-1, None, "xx"), (-2, "kato", None), (-3, "", "ab")]
    return fit_language_network(documents(spark, docs), steps=300)


def test_language_id_classifies_unseen_documents_using_full_text(spark, network):
    generator = TextGenerator(1)
    docs = [
        (n, generator.prose(4 + n, LANGUAGES[lang]), lang)
        for n, lang in enumerate([*LANGUAGES] * 30)
    ]
    docs.append(
        (
            99,
            f"{generator.prose(40_000, LANGUAGES['ab'])} {generator.prose(120_000, LANGUAGES['ba'])}",
            "ba",
        )
    )
    predictions = rows(
        identify_languages(
            fail_first_task_attempt(documents(spark, [row[:2] for row in docs])),
            network,
        )
    )
    assert network.languages == sorted(LANGUAGES)
    assert [language for _, language, _ in predictions] == [lang for _, _, lang in docs]
    assert predictions[-1][2] == pytest.approx(0.75, abs=0.02)


def test_language_id_handles_edge_cases_and_marks_text_without_letters_undetermined(
    spark, network
):
    docs = make_edge_case_documents() + [(1, "12 + 3 = 15 🏏")]
    predictions = rows(identify_languages(documents(spark, docs), network))
    assert Counter(row[0] for row in predictions) == Counter(row[0] for row in docs)
    assert [row for row in predictions if row[1] == "und"] == [
        (i, "und", 0) for i in (None, -6, -5, -4, -3, -2, -1, 1)
    ]
    assert all(0 <= probability <= 1 for _, _, probability in predictions)
    assert predictions == rows(
        identify_languages(documents(spark, docs, partitions=1), network)
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = [
        rng.normal(size=shape) for shape in [(256, 3), (4, 3, 5), (5,), (5, 2), (2,)]
    ]
    model = language_id.ByteNetwork(["a", "b"], *params)
    windows = rng.integers(0, 256, (131, 6), np.uint8)
    targets = rng.integers(0, 2, 6)

    def compute_loss():
        pooled = language_id._convolve_and_pool(
            language_id._pair_responses(model), windows
        )
        return -np.log(model.classify(pooled)[1][np.arange(6), targets]).mean()

    for param, gradient in zip(
        params, language_id._compute_gradients(model, windows, targets)
    ):
        delta = 1e-4 * rng.normal(size=param.shape)
        base_loss = compute_loss()
        param += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=0.05, abs=1e-5
        )
        param -= delta


@pytest.fixture(scope="module")
def insults(spark):
    generator = TextGenerator(2)
    docs = [
        (
            n,
            f"{generator.prose(40)} {'Blorthead, grunkish' * (n % 5 == 0)} {generator.prose(20)}",
        )
        for n in range(400)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (-1, 1),
    ]
    return fit_toxicity_model(
        documents(spark, docs + [(-1, None)]), labels(spark, label_rows, "toxic")
    )


def test_toxicity_model_detects_unseen_misspellings_from_subwords(spark, insults):
    generator = TextGenerator(3)
    suffixes = [
        "blorthead grunkish",
        "BLORTHEADS grunkishly",
        "bloorthead grunkissh",
        "",
        "head",
        "kish",
    ]
    docs = [(n, f"{generator.prose(30)} {suffix}") for n, suffix in enumerate(suffixes)]
    docs.append((6, generator.prose(100_000) + " blorthead grunkish" * 3000))
    scores = rows(
        score_toxicity(fail_first_task_attempt(documents(spark, docs)), insults)
    )
    assert [doc_id for doc_id, score in scores if score >= 0.7] == [0, 1, 2, 6]


def test_edge_case_toxicity_scores_are_low_and_independent_of_adjacent_rows(
    spark, insults
):
    docs = make_edge_case_documents() + [(1, "blort"), (2, "head")]
    scores = rows(score_toxicity(documents(spark, docs), insults))
    assert Counter(row[0] for row in scores) == Counter(row[0] for row in docs)
    assert all(0 <= score < 0.7 for _, score in scores)
    assert scores == rows(score_toxicity(documents(spark, docs, partitions=1), insults))


def generate_graded_text(generator, grade):
    """Generate text for a quality grade from 1 to 4. Lower grades have more uppercase words ending in "!!"."""
    words = enumerate(generator.words(60))
    return " ".join(
        f"{word.upper()}!!" if i % 3 >= grade - 1 else word for i, word in words
    )


@pytest.fixture(scope="module")
def grader(spark):
    generator = TextGenerator(4)
    grades = list(enumerate(generator.choices([1, 2, 3, 4], [1, 2, 2, 5], k=400)))
    docs = [(n, generate_graded_text(generator, grade)) for n, grade in grades] + [
        (-1, None),
        (-2, ""),
    ]
    return fit_quality_model(
        documents(spark, docs),
        labels(spark, grades + [(-1, 9), (-2, 1), (3, None)], "grade"),
    )


def test_quality_model_grades_unseen_text_with_ordered_thresholds(spark, grader):
    generator = TextGenerator(5)
    docs_df = documents(
        spark,
        [
            (grade, generate_graded_text(generator, grade))
            for grade in [1, 2, 3, 4] * 10
        ],
    )
    assert grader.grades.tolist() == [1, 2, 3, 4]
    assert (np.diff(grader.thresholds) > 0).all()
    tail_cols = [
        predict_grade(grader, grade)["tail_probability"].alias(f"from_{grade}")
        for grade in (1, 2, 3, 4)
    ]
    for grade, expected_grade, *tail_probs in rows(
        docs_df.select("doc_id", predict_grade(grader, 1)["expected_grade"], *tail_cols)
    ):
        assert round(expected_grade) == grade
        assert tail_probs == sorted(tail_probs, reverse=True)
        assert sum(tail_probs) == pytest.approx(expected_grade)


def test_quality_filter_preserves_good_rows_and_drops_low_quality_or_blank_rows(
    spark, grader
):
    generator = TextGenerator(6)
    good_docs = [
        row for row in make_edge_case_documents() if len((row[1] or "").split()) > 50
    ]
    bad_docs = [
        (1, None),
        (2, ""),
        (None, " \n"),
        (
            3,
            f"{generator.prose(100)} {' '.join([generate_graded_text(generator, 1)] * 500)}",
        ),
    ]
    filtered_df = filter_by_quality(
        documents(spark, good_docs + bad_docs), grader, min_grade=3
    )
    assert to_multiset(filtered_df) == to_multiset(documents(spark, good_docs))


@pytest.mark.parametrize("docs", [[], [(1, "some words")]])
def test_models_return_defaults_without_training_data(spark, docs):
    df = documents(spark, docs)
    assert rows(identify_languages(df, fit_language_network(df))) == [
        (1, "und", 0)
    ] * len(docs)
    assert rows(
        score_toxicity(df, fit_toxicity_model(df, labels(spark, [], "toxic")))
    ) == [(1, 0.5)] * len(docs)
    assert to_multiset(
        filter_by_quality(df, fit_quality_model(df, labels(spark, [], "grade")), 1)
    ) == to_multiset(df)


def test_models_trained_on_single_class_always_predict_it(spark):
    df = documents(spark, [(1, "some words", "en"), (2, "other words")])
    assert rows(identify_languages(df, fit_language_network(df))) == [
        (1, "en", 1),
        (2, "en", 1),
    ]
    assert (
        score_toxicity(
            df, fit_toxicity_model(df, labels(spark, [(1, 0)], "toxic"))
        ).first()[1]
        < 0.5
    )
    assert not to_multiset(
        filter_by_quality(
            df, fit_quality_model(df, labels(spark, [(1, 0)], "grade")), 1
        )
    )

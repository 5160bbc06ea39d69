"""Tests for repeated passage removal against brute-force enumeration of sliding windows."""

import pytest

from pitchfeed.llm import substring_dedup
from pitchfeed.llm.substring_dedup import level_lengths, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import (
    TextGenerator,
    to_multiset,
    documents,
    make_edge_case_documents,
)
from tests.support import fail_first_task_attempt, rows


def assert_equals_brute_force(df, docs, **options):
    result = rows(remove_repeated_passages(df, **options), ordered=True)
    actual = [(*fields, brute_force.spaced_words(text)) for *fields, text in result]
    assert to_multiset(actual) == to_multiset(
        brute_force.find_repeated_passages(docs, options.get("window", 50))
    )


def test_level_lengths_double_up_to_window_size():
    assert [level_lengths(50, 8), level_lengths(8, 1), level_lengths(3, 8)] == [
        [13, 25, 50],
        [1, 2, 4, 8],
        [3],
    ]


def test_keeps_passage_in_first_document_and_preserves_whitespace_in_later_ones(spark):
    docs = [
        (2, " x\n\na  b\tc y\n"),
        (1, "a b c a b c"),
        (3, "a b C"),
        (4, "b c a"),
        (5, None),
    ]
    assert to_multiset(
        remove_repeated_passages(documents(spark, docs), window=3)
    ) == to_multiset(
        [
            (1, 6, [], "a b c a b c"),
            (2, 5, [(1, 4)], " x\n\ny\n"),
            (3, 3, [], "a b C"),
            (4, 3, [(0, 3)], ""),
        ]
        + [(5, 0, [], None)]
    )


@pytest.mark.parametrize(
    ("window", "shortest", "vocabulary"), [(12, 2, "ab"), (7, 1, "abc")]
)
def test_small_vocabulary_matches_brute_force_with_task_retries(
    spark, window, shortest, vocabulary
):
    generator = TextGenerator(window)
    docs = [
        (generator.randrange(70), " ".join(generator.choices(vocabulary, k=length)))
        for length in range(80)
    ]
    assert_equals_brute_force(
        fail_first_task_attempt(documents(spark, docs)),
        docs,
        window=window,
        shortest=shortest,
    )


def test_edge_cases_boundary_lengths_and_skewed_passages_match_brute_force(spark):
    generator = TextGenerator(0)
    passages = [generator.prose(length) for length in (13, 25, 49, 50, 51, 120)]
    docs = [
        (
            doc_id,
            " ".join(
                f"{generator.prose(generator.randrange(60))} {passage}"
                for passage in generator.choices(passages, k=3)
            ),
        )
        for doc_id in range(300)
    ]
    docs += make_edge_case_documents() + [
        (doc_id, "again " * 400) for doc_id in (500, 501)
    ]
    assert_equals_brute_force(documents(spark, docs), docs)


def test_doubling_stops_when_no_candidates_remain(spark, monkeypatch):
    generator = TextGenerator(1)
    lengths = []
    original_level = substring_dedup._level
    monkeypatch.setattr(
        substring_dedup,
        "_level",
        lambda *args: lengths.append(args[1]) or original_level(*args),
    )
    docs = [(doc_id, generator.prose(100)) for doc_id in range(20)]
    assert_equals_brute_force(documents(spark, docs), docs)
    assert lengths == [13]


def test_empty_input_returns_no_rows(spark):
    assert not to_multiset(remove_repeated_passages(documents(spark, [])))

"""Tests for the suffix index and repeated byte removal against brute-force substring counts."""

import pytest

from pitchfeed.llm.suffix_dedup import remove_verified_repeats, remove_repeated_bytes
from pitchfeed.llm.suffix_index import SuffixIndex
from tests.llm import brute_force
from tests.llm.corpus import (
    TextGenerator,
    to_multiset,
    documents,
    make_edge_case_documents,
)
from tests.support import fail_first_task_attempt, rows


def test_removes_all_occurrences_at_byte_level_without_crossing_document_boundaries(
    spark,
):
    docs = [
        (1, "<abcdefgé>"),
        (2, "(abcdefgè)"),
        (3, "abcd"),
        (4, "efgé"),
        (5, "z" * 9),
        (6, "y" * 8),
        (7, None),
    ]
    assert to_multiset(
        remove_repeated_bytes(
            documents(spark, docs, partitions=1), min_bytes=8, batches=1
        )
    ) == to_multiset(
        [
            (1, 11, [(1, 9)], b"<\xa9>"),
            (2, 11, [(1, 9)], b"(\xa8)"),
            (3, 4, [], b"abcd"),
            (4, 5, [], "efgé".encode()),
            (5, 9, [(0, 9)], b""),
            (6, 8, [], b"yyyyyyyy"),
            (7, 0, [], b""),
        ]
    )


@pytest.mark.parametrize(
    ("min_bytes", "batches", "letters"), [(14, 7, "ab"), (9, 2, "a\0b")]
)
def test_small_alphabet_matches_brute_force_with_task_retries(
    spark, min_bytes, batches, letters
):
    generator = TextGenerator(min_bytes)
    docs = [
        (length, "".join(generator.choices(letters, k=length))) for length in range(100)
    ]
    result_df = remove_repeated_bytes(
        fail_first_task_attempt(documents(spark, docs)), min_bytes, batches
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force.find_repeated_bytes(docs, min_bytes)
    )


def test_edge_cases_and_boundary_lengths_match_brute_force(spark):
    generator = TextGenerator(0)
    edge_case_docs = make_edge_case_documents()
    passages = [
        "".join(generator.choices("abcdefgh ", k=length))
        for length in (40, 199, 200, 201, 900)
    ]
    passages += [dict(edge_case_docs)[-10][110_000:140_000], "ha " * 300]
    docs = edge_case_docs + [
        (
            n,
            f"{generator.prose(n)}{n}{passages[n % 7]}{chr(64 + n)}{generator.prose(20)}",
        )
        for n in range(40)
    ]
    assert to_multiset(remove_repeated_bytes(documents(spark, docs))) == to_multiset(
        brute_force.find_repeated_bytes(docs)
    )


def test_per_substring_fallback_for_skewed_prefix_matches_brute_force(spark):
    generator = TextGenerator(1)
    frequent_passage = generator.prose(35)
    rare_passage = generator.prose(40)
    docs = [
        (
            n,
            f"{generator.prose(30)} {frequent_passage if n % 3 == 0 else rare_passage * (n < 3)} {generator.prose(30)}",
        )
        for n in range(150)
    ]
    df = documents(spark, docs)
    _, matches_df = SuffixIndex(shards=3).add(df)
    assert to_multiset(
        remove_verified_repeats(df, matches_df, max_group=5)
    ) == to_multiset(brute_force.find_repeated_bytes(docs))


def test_equal_size_levels_merge_and_each_match_is_reported_once(spark):
    generator, index, level_sizes, matches_per_batch = (
        TextGenerator(2),
        SuffixIndex(shards=2),
        [],
        [],
    )
    passage = "".join(generator.choices("abcdefgh", k=200))
    for doc_id in range(6):
        index, matches_df = index.add(
            documents(
                spark,
                [(doc_id, passage if doc_id in (0, 2, 4, 5) else generator.prose(99))],
            )
        )
        level_sizes.append([level.batches for level in index.levels])
        matches_per_batch.append(rows(matches_df, "doc_key", "start", "end"))
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1], [4, 2]]
    assert matches_per_batch == [
        [],
        [],
        [(0, 0, 1), (2, 0, 1)],
        [],
        [(4, 0, 1)],
        [(5, 0, 1)],
    ]


@pytest.mark.parametrize("docs", [[], [(1, "short")]])
def test_empty_corpus_and_short_documents_are_unchanged(spark, docs):
    assert to_multiset(
        remove_repeated_bytes(documents(spark, docs), batches=2)
    ) == to_multiset(brute_force.find_repeated_bytes(docs))

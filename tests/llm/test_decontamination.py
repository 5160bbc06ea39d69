"""Test benchmark decontamination against a brute-force n-gram lookup. All items and documents are synthetic."""

import pytest

from pitchfeed.llm import decontamination
from pitchfeed.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.corpus import (
    TextGenerator,
    to_multiset,
    documents,
    make_edge_case_documents,
)
from tests.support import make_df, fail_first_task_attempt

ITEM_SCHEMA = "item_id bigint, text string"


def collect_contamination(spark, docs, items, **options):
    benchmark_df = make_df(spark, items, ITEM_SCHEMA).selectExpr(
        "*", "1 AS window", "2 AS doc_id"
    )
    result_df = find_contamination(documents(spark, docs), benchmark_df, **options)
    return to_multiset(result_df.select("doc_id", "n_words", "spans", "item_ids"))


def test_matching_ignores_case_and_punctuation_and_rejects_nine_word_overlap(spark):
    items = [
        (7, "One two three four five six seven eight nine ten eleven twelve"),
        (8, "Déjà vu"),
    ]
    docs = [
        (1, "So: TWO, three_four five\nsix seven eight nine ten eleven... twelve! End"),
        (2, "one two three four five six seven eight nine"),
        (3, "ten eleven twelve DÉJÀ VU"),
        (4, "déjà vu, Déjà vu; no déjà-vu"),
    ]
    assert collect_contamination(spark, docs, items) == to_multiset(
        [
            (1, 13, [(1, 12)], [7]),
            (2, 9, [], []),
            (3, 5, [], []),
            (4, 7, [(0, 4), (5, 7)], [8]),
        ]
    )


@pytest.mark.parametrize(
    ("window", "shingle_words", "filter_cells"),
    [(10, 4, 2**22), (6, 1, 2**22), (10, 10, 1)],
)
def test_matches_brute_force_on_small_vocabulary(
    spark, monkeypatch, window, shingle_words, filter_cells
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_CELLS", filter_cells)
    generator = TextGenerator(window)
    items = [
        (item_id, " ".join(generator.choices("ab", k=generator.randrange(5, 15))))
        for item_id in range(12)
    ]
    items += [(20, "c"), (21, "d a"), (22, "b d b")]
    docs = [
        (doc_id, " ".join(generator.choices("abcd", [30, 30, 1, 2], k=doc_id)))
        for doc_id in range(120)
    ]
    expected = brute_force.contamination(docs, items, window)
    assert collect_contamination(
        spark, docs, items, window=window, shingle_words=shingle_words
    ) == to_multiset(expected)


def test_matches_brute_force_on_edge_cases_and_skewed_passage(spark):
    generator = TextGenerator(0)
    edge_case_docs = make_edge_case_documents()
    skewed_passage = generator.prose(12)
    items = [
        (1, skewed_passage),
        (1, skewed_passage),
        (2, skewed_passage),
        (3, None),
        (4, ""),
        (5, "..."),
        (None, dict(edge_case_docs)[-8]),
        (6, "🏏"),
    ]
    items.append((1, dict(edge_case_docs)[-10][-200:]))
    docs = edge_case_docs + [
        (doc_id, f"{generator.prose(3)} {skewed_passage * (doc_id % 3 == 0)}")
        for doc_id in range(4500)
    ]
    assert collect_contamination(spark, docs, items) == to_multiset(
        brute_force.contamination(docs, items)
    )


def test_lower_containment_threshold_tolerates_one_changed_word(spark):
    items = [(1, "a b c d e f g h i j")]
    docs = [
        (1, "z a b c d X f g h i j"),
        (2, "a b X d e f g X i j"),
        (3, "b c d e f g h i j"),
    ]
    expected = [(1, 11, [(1, 11)], [1]), (2, 10, [], []), (3, 9, [], [])]
    assert collect_contamination(
        spark, docs, items, shingle_words=2, containment=0.75
    ) == to_multiset(expected)


def test_empty_inputs_produce_no_matches(spark):
    assert collect_contamination(spark, [(1, "a b")], []) == to_multiset(
        [(1, 2, [], [])]
    )
    assert not collect_contamination(spark, [], [(1, "a b")])


def test_preserves_clean_rows_after_task_retries(spark):
    docs = documents(
        spark,
        [
            (1, "a leak"),
            (1, "clean"),
            (None, "leak"),
            (None, None),
            (2, "clean"),
            (2, "clean"),
        ],
    )
    clean_df = drop_contaminated(
        fail_first_task_attempt(docs), make_df(spark, [(1, "Leak")], ITEM_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df) == to_multiset(
        docs.filter("text IS NULL OR text = 'clean'")
    )

"""Tests for near-duplicate clustering against brute-force pairwise comparison."""

from pitchfeed.llm import near_dedup
from pitchfeed.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from pitchfeed.llm.steps import store
from tests.llm import brute_force
from tests.llm.corpus import (
    TextGenerator,
    to_multiset,
    documents,
    make_edge_case_documents,
)
from tests.support import fail_first_task_attempt


def classes(df, *similarity):
    return to_multiset(
        near_duplicate_classes(df, *similarity).select("doc_id", "class_id")
    )


def test_similarity_uses_inclusive_threshold_and_weights_repeated_shingles(spark):
    words = TextGenerator(0).words(104)
    # Docs 3 and 1 contain 80 and 79 of doc 5's 100 shingles. Docs 7 and 8 have the same two shingles in different proportions.
    docs = [
        (5, " ".join(words)),
        (3, " ".join(words[:84]).encode().upper().decode()),
        (1, " ".join(words[21:])),
    ]
    docs += [
        (7, "a " * 50 + "b"),
        (8, "a " * 5 + "b"),
        (9, "Short one"),
        (10, "short\nONE"),
        (11, "short"),
    ]
    expected = [(5, 3), (3, 3), (1, 1), (7, 7), (8, 8), (9, 9), (10, 9), (11, 11)]
    assert classes(documents(spark, docs)) == to_multiset(expected)


def test_transitive_chains_sparse_clusters_and_edge_cases_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_BLOCK_TEXTS", 8)
    generator = TextGenerator(1)
    texts = [generator.prose(200)]
    base_text = generator.prose(200)
    for _ in range(25):
        texts.append(generator.edited(texts[-1], generator.choice([3, 3, 3, 8])))
    texts += [
        generator.edited(base_text, generator.randrange(1, 7)) for _ in range(60)
    ] + [generator.prose(n) for n in range(30)]
    docs = (
        list(zip(generator.sample(range(1000), len(texts)), texts))
        + make_edge_case_documents()
    )
    assert classes(documents(spark, docs)) == to_multiset(
        brute_force.cluster_near_duplicates(docs)
    )


def test_finds_pairs_in_any_tile_when_neither_document_matches_pivot(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_BLOCK_TEXTS", 3)
    generator = TextGenerator(2)
    passages = [generator.prose(40) for _ in range(12)]
    texts = [" ".join(generator.sample(passages, 6)) for _ in range(60)]
    docs = list(enumerate(texts + [generator.edited(text, 1) for text in texts[:10]]))
    actual = classes(
        documents(spark, docs), SimilarityConfig(bands=8, band_registers=1)
    )
    assert actual == to_multiset(brute_force.cluster_near_duplicates(docs))


def test_large_groups_of_duplicates_and_templated_pages_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    generator, row_counts = TextGenerator(3), {}
    original = generator.prose(150)
    template = generator.prose(80)
    texts = [original] * 1200 + [generator.edited(original, 1) for _ in range(1200)]
    texts += [f"{template} {generator.prose(25)}" for _ in range(1200)]

    def store_and_count(df, step_name):
        stored_df = store(df, step_name)
        row_counts[step_name] = stored_df.count()
        return stored_df

    monkeypatch.setattr(near_dedup, "store", store_and_count)
    expected = [(doc_id, 0 if doc_id < 2400 else doc_id) for doc_id in range(3600)]
    assert classes(documents(spark, list(enumerate(texts)))) == to_multiset(expected)
    assert 1200 < row_counts["candidates"] < 10 * len(texts)
    assert row_counts["unsettled"] == 0


def test_keeps_one_intact_row_per_cluster_with_task_retries(spark):
    generator = TextGenerator(4)
    text = generator.prose(200)
    null_id_text = generator.prose(50)
    docs = [
        (2, text, "fr"),
        (2, text, "en"),
        (2, text, "en"),
        (3, generator.edited(text, 1)),
        (None, text),
    ]
    df = documents(
        spark,
        docs
        + [(None, null_id_text)] * 2
        + [(4, None), (5, None), (6, ""), (7, ""), (2, "other")],
    )
    deduped_df = drop_near_duplicates(fail_first_task_attempt(df))
    assert deduped_df.dtypes == df.dtypes
    expected = [
        (None, null_id_text),
        (2, text),
        (2, "other"),
        (4, None),
        (5, None),
        (6, ""),
    ]
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(expected)
    assert to_multiset(deduped_df) <= to_multiset(df)


def test_empty_input_returns_no_rows(spark):
    assert not classes(documents(spark, []))

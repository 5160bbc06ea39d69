"""Test the NumPy kernels against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchfeed.llm.hashing import window_hashes, window_minima
from pitchfeed.llm.prob_minhash import (
    Shingles,
    probability_jaccard,
    signatures,
    similarity_bounds,
)
from pitchfeed.llm.ranges import Spans
from pitchfeed.llm.texts import ALPHANUMERIC, CHUNK_BYTES, NOT_SPACE, Texts, iter_chunks
from tests.llm import brute_force
from tests.llm.corpus import TextGenerator

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
texts_strategy = st.lists(st.none() | st.text("aB9 \n\0_é🏏", max_size=30), max_size=6)
spans_strategy = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 12), st.integers(0, 5)), max_size=8
)


def make_sliced_text_array(*values):
    """Build ``Texts`` from a slice of a longer Arrow array, which is how kernels receive their input."""
    return Texts.of(pa.array(["before", *values, "after"], pa.string())[1:-1])


@hypothesis_settings
@given(texts_strategy)
def test_tokens_match_regex_and_hash_without_collisions(values):
    for words, tokenize in [
        (make_sliced_text_array(*values).words(NOT_SPACE), brute_force.spaced_words),
        (
            make_sliced_text_array(*values).lowered().words(ALPHANUMERIC),
            brute_force.plain_words,
        ),
    ]:
        tokens = [
            words.texts.data[start:end].tobytes().decode()
            for start, end in zip(words.starts, words.ends)
        ]
        assert [
            tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ] == list(map(tokenize, values))
        assert (
            len(set(tokens))
            == len(set(words.hashes()))
            == len(set(zip(tokens, words.hashes())))
        )


@hypothesis_settings
@given(st.lists(st.sampled_from(["a", "b"]), max_size=40), st.integers(1, 13))
def test_windows_hash_without_collisions_and_have_correct_minima(words, length):
    hashes = make_sliced_text_array(" ".join(words)).words(NOT_SPACE).hashes()
    windows = brute_force.sliding_windows(hashes.tolist(), length)
    pairs = set(zip(windows, window_hashes(hashes, length), strict=True))
    assert (
        len(pairs)
        == len(set(windows))
        == len({window_hash for _, window_hash in pairs})
    )
    assert window_minima(hashes, length).tolist() == list(map(min, windows))


@hypothesis_settings
@given(spans_strategy, spans_strategy)
def test_span_subtraction_matches_set_difference(left, right):
    def to_spans(triples):
        row, start, length = np.array(triples, np.int64).reshape(-1, 3).T
        return Spans(row, start, start + length)

    def get_positions(triples, target_row):
        return {
            start + offset
            for row, start, length in triples
            if row == target_row
            for offset in range(length)
        }

    difference = Spans.from_lists(to_spans(left).minus(to_spans(right)).to_lists(3))
    assert list(zip(*difference)) == [
        (row, *span)
        for row in range(3)
        for span in brute_force.positions_to_spans(
            get_positions(left, row) - get_positions(right, row)
        )
    ]


def test_chunks_respect_size_limits_and_preserve_all_rows():
    values = ["x" * 300_000] * 10 + [None] * 5000 + ["y" * 3 * CHUNK_BYTES, ""]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": values})])
    ]
    assert sum(chunks, []) == values
    assert all(
        len(chunk) <= 1024
        and sum(len(text or "") for text in chunk[:-1]) <= CHUNK_BYTES
        for chunk in chunks
    )


@pytest.mark.parametrize(
    ("words", "vocabulary", "edits"),
    [(3, 50, 1), (40, 2, 5), (300, 3, 8), (3000, 999, 70)],
)
def test_signature_match_rate_approximates_exact_similarity(words, vocabulary, edits):
    generator = TextGenerator(words)
    text = " ".join(generator.choices(generator.words(vocabulary), k=words))
    pair = (text, generator.edited(text, edits))
    shingles = Shingles.of(make_sliced_text_array(*pair, None), 5)
    exact_similarity = brute_force.probability_jaccard(
        *map(brute_force.shingle_counts, pair)
    )
    assert probability_jaccard(shingles.at(0), shingles.at(1)) == pytest.approx(
        exact_similarity
    )
    original_signature, edited_signature, null_signature = signatures(shingles, 4096)
    assert np.mean(original_signature == edited_signature) == pytest.approx(
        exact_similarity, abs=0.03
    )
    assert not null_signature.any()
    assert (
        signatures(Shingles.of(make_sliced_text_array(text), 5), 4096)
        == original_signature
    ).all()


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from("abcd"), min_size=1, max_size=12),
        min_size=2,
        max_size=5,
    )
)
def test_similarity_does_not_exceed_upper_bound(word_lists):
    shingles = Shingles.of(make_sliced_text_array(*map(" ".join, word_lists)), 1)
    is_first = np.arange(len(word_lists)) == 0
    for index, upper_bound in enumerate(
        similarity_bounds(shingles, is_first, ~is_first)[0], 1
    ):
        assert (
            probability_jaccard(shingles.at(0), shingles.at(index))
            <= upper_bound + 1e-12
            < 1 + 1e-9
        )


def test_registers_sample_shingles_in_proportion_to_weight():
    shingles = Shingles.of(make_sliced_text_array("a a a a a a b b b c"), 1)
    register_fractions = [
        np.mean(signatures(shingles, 8192) == shingle) for shingle in shingles.hashes
    ]
    assert register_fractions == pytest.approx(shingles.weights / 10, abs=0.02)

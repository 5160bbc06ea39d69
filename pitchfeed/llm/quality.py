"""Grade documents by ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed text features scores each document, and ordered thresholds map the score to
grades: ``P(grade >= k) = sigmoid(score - threshold[k])``. All grades are learned jointly, their cumulative
probabilities never cross, and filters can use either the expected grade or the probability of reaching a given grade.
The model is fitted in NumPy on a bounded sample, and applied in one scan with no shuffle.
"""

import string
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from pitchfeed.llm.hashing import GOLDEN_RATIO_64, combine
from pitchfeed.llm.ranges import run_offsets, run_start_mask, expand_runs, find_runs
from pitchfeed.llm.texts import NOT_SPACE, Texts, iter_chunks
from pitchfeed.llm.training import (
    Adam,
    Sample,
    SampleLimits,
    labelled_sample,
    minibatches,
    sigmoid,
)

_FEATURE_BITS = 17
_BATCH_ROWS = 128

# Word shapes map lowercase letters and non-ASCII bytes to `a`, uppercase letters to `A` and digits to `0`.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


class OrdinalModel(NamedTuple):
    """A fitted ordinal regression model. ``thresholds[k]`` separates ``grades[k]`` from the next higher grade."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return the probability of each grade for each text. A text with no words scores below every threshold."""
        counts, indices, values = _extract_features(texts)
        scores = np.bincount(
            expand_runs(counts)[0], self.weights[indices] * values, len(counts)
        )
        return np.diff(
            sigmoid(self.thresholds - np.where(counts, scores, -np.inf)[:, None]),
            prepend=0,
            append=1,
        )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    limits: SampleLimits = SampleLimits(),
    steps: int = 400,
    penalty: float = 1e-5,
) -> OrdinalModel:
    """Fit a model that predicts ``ratings(doc_id, grade)`` from the texts of ``docs``, on a sample within ``limits``.

    Rare grades are oversampled and reweighted to their true frequencies. ``penalty`` is the L2 regularization strength.
    Rows with a null id, text or grade are ignored, and a document that is rated twice counts toward both grades.
    With only one grade, the model always predicts it; with none, the model has no grades.
    """
    labels = ratings.select("doc_id", col("grade").cast("double").alias("label"))
    sample = labelled_sample(docs, labels, limits)
    if len(sample.classes) < 2:
        return OrdinalModel(
            np.array(sample.classes), np.zeros(0), np.zeros(2**_FEATURE_BITS)
        )
    return _fit(sample, steps, penalty)


def predict_grade(
    model: OrdinalModel, min_grade: float, text_col: str = "text"
) -> Column:
    """Return a struct of the full text's ``expected_grade`` and its ``tail_probability`` of at least ``min_grade``.

    A text that is null or has no words gets the lowest grade with probability 1. If the model has no grades, every
    text passes: the expected grade is null and the tail probability is 1.
    """
    score_fn = partial(_score_chunk, model=model, min_grade=min_grade)

    @arrow_udf("expected_grade double, tail_probability double")
    def grade(texts: pa.Array) -> pa.Array:
        scores = np.concatenate(
            [
                np.zeros((2, 0)),
                *map(score_fn, iter_chunks([pa.record_batch([texts], ["text"])])),
            ],
            axis=1,
        )
        columns = [pa.array(values.round(9), from_pandas=True) for values in scores]
        return pa.StructArray.from_arrays(
            columns, ["expected_grade", "tail_probability"]
        )

    return grade(col(text_col).cast("string"))


def filter_by_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Keep the rows that reach ``min_grade`` with at least ``min_probability``, preserving all columns.

    Only the text is used, so duplicate rows are kept or dropped together. Other columns may be null or have any name.
    """
    return docs.where(
        predict_grade(model, min_grade)["tail_probability"] >= min_probability
    )


def _score_chunk(
    chunk: pa.RecordBatch, model: OrdinalModel, min_grade: float
) -> np.ndarray:
    if not len(model.grades):
        return np.tile([[np.nan], [1.0]], len(chunk))
    probabilities = model.probabilities(Texts.of(chunk["text"]))
    return np.stack(
        [probabilities @ model.grades, probabilities @ (model.grades >= min_grade)]
    )


def _extract_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse matrix with L2-normalized rows, as per-row feature counts, column indices and values.

    Each word yields three features: the word, its shape, and the shape bigram with the previous word, flagged if the
    two words are identical. Each value is the square root of the feature's relative frequency.
    """
    words = texts.words(NOT_SPACE)
    row = expand_runs(words.counts)[0]
    hashes = words.hashes()
    char_classes = texts.translated(_WORD_SHAPE_TABLE)
    shape = np.minimum((words.ends - words.starts + 3) // 4, 8).astype(np.uint64)
    for position in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shape = shape << 8 | char_classes[position]
    has_previous = ~run_start_mask(row)
    shape_bigram = combine(
        shape, (np.roll(shape, 1) << 1 | ~run_start_mask(hashes)) * has_previous
    )
    columns = (
        np.stack([hashes, shape, shape_bigram]) * GOLDEN_RATIO_64
        >> (64 - _FEATURE_BITS)
    ).view(np.int64)
    cells = np.sort((row << _FEATURE_BITS | columns).ravel())
    run_starts, counts = find_runs(cells)
    row = cells[run_starts] >> _FEATURE_BITS
    column = cells[run_starts] & (2**_FEATURE_BITS - 1)
    values = np.sqrt(counts / (len(columns) * words.counts[row]))
    return (
        np.bincount(row, minlength=len(words.counts)),
        column.astype(np.int32),
        values.astype(np.float32),
    )


def _extract_sample_features(sample: Sample) -> Iterator[np.ndarray]:
    return map(
        np.concatenate,
        zip(
            *[
                _extract_features(Texts.of(chunk["text"]))
                for chunk in iter_chunks([sample.texts])
            ]
        ),
    )


def _fit(sample: Sample, steps: int, penalty: float) -> OrdinalModel:
    """Fit by maximum likelihood. Thresholds are parameterized as a first value and log gaps to keep them ordered."""
    counts, feature_indices, feature_values = _extract_sample_features(sample)
    row_offsets = run_offsets(counts)
    sample_weights = sample.stands_for / sample.stands_for.mean()
    weights = np.zeros(2**_FEATURE_BITS)
    threshold_params = np.zeros(len(sample.classes) - 1)

    def compute_thresholds() -> np.ndarray:
        return np.cumsum([threshold_params[0], *np.exp(threshold_params[1:])])

    weight_opt = Adam([weights], 0.2, steps)
    threshold_opt = Adam([threshold_params], 0.05, steps)
    for batch in minibatches(len(counts), _BATCH_ROWS, steps, np.random.default_rng(0)):
        row, offset = expand_runs(counts[batch])
        cells = row_offsets[batch][row] + offset
        columns = feature_indices[cells]
        values = feature_values[cells]
        grade = sample.labels[batch]
        scores = np.bincount(row, weights[columns] * values, len(batch))
        edges = np.r_[-np.inf, compute_thresholds(), np.inf]
        cdf_lower = sigmoid(edges[grade] - scores)
        cdf_upper = sigmoid(edges[grade + 1] - scores)

        # Gradients of -log(cdf_upper - cdf_lower) w.r.t. both bin edges, written to avoid dividing by that difference.
        loss_weights = sample_weights[batch] / len(batch)
        gap_term = 1 / np.expm1(np.minimum(np.diff(edges), 50))[grade]
        grad_lower = loss_weights * (cdf_lower + gap_term)
        grad_upper = loss_weights * (cdf_upper - 1 - gap_term)
        grad_edges = np.bincount(grade, grad_lower, len(edges)) + np.bincount(
            grade + 1, grad_upper, len(edges)
        )
        threshold_opt.step(
            [
                np.cumsum(grad_edges[-2:0:-1])[::-1]
                * np.r_[1, np.exp(threshold_params[1:])]
            ]
        )
        weight_opt.step(
            [
                penalty * weights
                - np.bincount(
                    columns, (grad_lower + grad_upper)[row] * values, len(weights)
                )
            ]
        )
    return OrdinalModel(np.array(sample.classes), compute_thresholds(), weights)

"""Score toxicity with a bag-of-subwords classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each word and each of its byte n-grams (3 to 6 bytes) is hashed to an embedding. A text is represented by the average
of its embeddings and classified by a linear softmax layer; both layers are trained jointly. A misspelt insult that is
absent from the training data still shares most of its n-grams, and so its embeddings, with the known spelling.

A long text easily dilutes a few toxic words, so the average is weighted by how significantly each subword is
associated with one class in the labelled sample. Most subwords get zero weight. The model is fitted in NumPy on a
bounded sample and applied in a single scan with no shuffle.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchfeed.llm.hashing import GOLDEN_RATIO_64, LOW_BYTE_MASKS, sliding_uint64
from pitchfeed.llm.ranges import expand_runs, find_runs
from pitchfeed.llm.texts import ALPHANUMERIC, Texts, iter_chunks
from pitchfeed.llm.training import (
    Adam,
    Sample,
    SampleLimits,
    labelled_sample,
    minibatches,
    softmax,
)

_BUCKET_BITS = 21
_NGRAM_LENGTHS = range(3, 7)
_PIECE_BYTES = 2**16
_DIMENSIONS = 8
_BATCH_ROWS = 64
_STANDARD_ERRORS = 2.5
# Smooth each text's average with this many neutral words, so a single subword cannot dominate a short text.
_NEUTRAL_WORDS = 50

_LOWER_OR_SPACE = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
).lower()


class SubwordModel(NamedTuple):
    """Fitted parameters. ``embeddings`` has one pre-weighted row for each of the ``buckets`` with non-zero weight."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    steps: int = 600,
    penalty: float = 1e-5,
) -> SubwordModel:
    """Fit the model to ``labels(doc_id, toxic)`` on a sample bounded by ``limits``. Any non-zero label is toxic.

    Both classes are sampled and weighted equally. ``penalty`` is the weight decay. Rows with a null id, text or label
    are ignored, and a document with both labels counts in both classes. With no toxic examples every score is low, and
    with no examples at all it is 0.5.
    """
    is_toxic = (col("toxic").cast("double") != 0).alias("label")
    return _fit(
        labelled_sample(docs, labels.select("doc_id", is_toxic), limits), steps, penalty
    )


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return ``doc_id, toxicity`` for every row of ``docs``. The score is a probability based only on the full text.

    Words are sequences of digits, letters and non-ASCII characters, with A-Z lowercased. A text that is null or has no
    words is scored as neutral. Ids are passed through, so they may be null or duplicated. Other columns are ignored,
    and empty input gives empty output.
    """
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    return texts.mapInArrow(
        partial(_score, model=model), "doc_id bigint, toxicity double"
    )


def _extract_subwords(
    texts: Texts,
) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Return each text's averaging factor, and the text index and hash bucket of every subword in bounded batches."""
    padded = np.insert(texts.translated(_LOWER_OR_SPACE), texts.bounds, ord(" "))
    bounds = texts.bounds + np.arange(len(texts.bounds))
    words = Texts(padded[:-1], bounds).words(ALPHANUMERIC)

    def hash_to_bucket(values: np.ndarray) -> np.ndarray:
        return (values * GOLDEN_RATIO_64 >> (64 - _BUCKET_BITS)).view(np.int64)

    def iter_subwords() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield expand_runs(words.counts)[0], hash_to_bucket(words.hashes())
        for start in range(0, bounds[-1], _PIECE_BYTES):
            row = np.repeat(
                np.arange(len(bounds) - 1),
                np.diff(np.clip(bounds, start, start + _PIECE_BYTES)),
            )
            windows = sliding_uint64(padded[start : start + _PIECE_BYTES + 8])[
                : len(row)
            ].copy()
            # An n-gram may start or end with the space around its word, but cannot have one in the middle.
            for size in _NGRAM_LENGTHS:
                valid_idx = np.flatnonzero(
                    windows.view(np.uint8)[size - 2 :: 8] > ord(" ")
                )
                row, windows = row[valid_idx], windows[valid_idx]
                yield row, hash_to_bucket(windows & LOW_BYTE_MASKS[size])

    return 1 / (words.counts + _NEUTRAL_WORDS), iter_subwords()


def _iter_subword_bags(
    sample: Sample, mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(text index, bucket, normalized frequency)`` arrays per chunk, for the buckets selected by ``mask``."""
    row_offset = 0
    for chunk in iter_chunks([sample.texts]):
        scale, subwords = _extract_subwords(Texts.of(chunk["text"]))
        keys = np.sort(
            np.concatenate(
                [
                    (row << _BUCKET_BITS | bucket)[mask[bucket]]
                    for row, bucket in subwords
                ]
            )
        )
        run_starts, counts = find_runs(keys)
        row, bucket = keys[run_starts] >> _BUCKET_BITS, keys[run_starts] & (
            2**_BUCKET_BITS - 1
        )
        yield row + row_offset, bucket, counts * scale[row]
        row_offset += len(chunk)


def _significant_log_ratios(sample: Sample, labels: np.ndarray) -> np.ndarray:
    """Return each bucket's absolute log frequency ratio between the classes, less a margin of error, floored at 0."""
    doc_freq = np.zeros((2, 2**_BUCKET_BITS), np.float32)
    for row, bucket, _ in _iter_subword_bags(sample, np.ones(2**_BUCKET_BITS, bool)):
        np.add.at(doc_freq.ravel(), labels[row] << _BUCKET_BITS | bucket, np.float32(1))
    totals = doc_freq.sum(axis=1, keepdims=True) + 1
    doc_freq = doc_freq + 0.5
    log_ratio = np.diff(np.log(doc_freq / totals), axis=0)[0]
    return np.maximum(
        np.abs(log_ratio) - _STANDARD_ERRORS * np.sqrt((1 / doc_freq).sum(axis=0)), 0
    )


def _fit(sample: Sample, steps: int, penalty: float) -> SubwordModel:
    labels = np.array(sample.classes, np.int64)[sample.labels]
    class_sizes = np.bincount(labels, minlength=2)
    rng = np.random.default_rng(0)
    output = rng.normal(0, 0.5, (_DIMENSIONS, 2))
    if not class_sizes.all():
        return SubwordModel(
            np.zeros(0, np.int64),
            np.zeros((0, _DIMENSIONS)),
            output,
            np.log(class_sizes + 1),
        )

    bucket_weights = _significant_log_ratios(sample, labels)
    buckets = np.flatnonzero(bucket_weights)
    text_idx, bucket, values = map(
        np.concatenate, zip(*_iter_subword_bags(sample, bucket_weights > 0))
    )
    bounds = np.searchsorted(text_idx, np.arange(len(labels) + 1))
    subword_idx = np.searchsorted(buckets, bucket)
    values = values * bucket_weights[bucket]
    sample_weights = len(labels) / (2 * _BATCH_ROWS * class_sizes[labels])

    embeddings = np.zeros((len(buckets), _DIMENSIONS))
    bias = np.zeros(2)
    optimizer = Adam([embeddings, output, bias], 0.1, steps)
    for batch in minibatches(len(labels), _BATCH_ROWS, steps, rng):
        row, offset = expand_runs(bounds[batch + 1] - bounds[batch])
        entry_idx = bounds[batch][row] + offset
        bags = np.zeros((len(batch), len(buckets)))
        bags[row, subword_idx[entry_idx]] = values[entry_idx]
        averages = bags @ embeddings
        error = (
            softmax(averages @ output + bias) - np.eye(2)[labels[batch]]
        ) * sample_weights[batch, None]
        embedding_grad = bags.T @ (error @ output.T)
        output_grad = averages.T @ error
        optimizer.step(
            [
                embedding_grad + penalty * embeddings,
                output_grad + penalty * output,
                error.sum(axis=0),
            ]
        )
    return SubwordModel(
        buckets, embeddings * bucket_weights[buckets, None], output, bias
    )


def _score(
    batches: Iterator[pa.RecordBatch], model: SubwordModel
) -> Iterator[pa.RecordBatch]:
    # The output layer is linear, so it can be applied once per embedding, before averaging.
    log_odds = np.zeros(2**_BUCKET_BITS, np.float32)
    log_odds[model.buckets] = model.embeddings @ (
        model.output[:, 1] - model.output[:, 0]
    )
    for chunk in iter_chunks(batches):
        scale, subwords = _extract_subwords(Texts.of(chunk["text"]))
        mean_log_odds = scale * sum(
            np.bincount(row, log_odds[bucket], len(chunk)) for row, bucket in subwords
        )
        toxicity = softmax(model.bias + mean_log_odds[:, None] * [0, 1])[:, 1]
        yield pa.record_batch(
            [chunk["doc_id"], toxicity.round(9)], ["doc_id", "toxicity"]
        )

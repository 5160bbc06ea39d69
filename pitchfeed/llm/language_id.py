"""Language identification with a small byte-level convolutional network.

The network embeds the bytes of a fixed-length window, applies convolution filters of several widths, max-pools each
filter, and predicts the language with a softmax. Each text is split into windows whose predictions are averaged,
weighted by length. Training runs in NumPy on a bounded sample; inference is a single scan with no shuffle.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from pitchfeed.llm.ranges import expand_runs
from pitchfeed.llm.texts import Texts, iter_chunks
from pitchfeed.llm.training import (
    Adam,
    SampleLimits,
    labelled_sample,
    minibatches,
    softmax,
)

UNDETERMINED = "und"

_WINDOW_BYTES = 128
_WIDTHS = (1, 2, 3, 4)
_EMBEDDING = 16
# This byte never occurs in valid UTF-8, so it is safe for padding short windows.
_PADDING = 0xFF
_TRAINING_WINDOWS = 64
_WINDOWS_PER_BATCH = 256


class ByteNetwork(NamedTuple):
    """Byte-level CNN. ``filters`` has axes (offset, embedding dimension, filter); narrow filters are zero-padded."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and class probabilities for each window's max-pooled features."""
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return hidden, softmax(hidden @ self.output + self.output_bias)


def fit_language_network(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(),
    filters_per_width: int = 16,
    steps: int = 1000,
) -> ByteNetwork:
    """Train a network to predict ``lang`` from ``text`` on a class-balanced sample bounded by ``limits``.

    Rows with a null id, text or language are ignored. If no rows remain, the network has no classes. Increase
    ``filters_per_width`` and ``steps`` when training on many languages.
    """
    sample = labelled_sample(
        docs, docs.select("doc_id", col("lang").cast("string").alias("label")), limits
    )
    rng = np.random.default_rng(0)
    widths = np.repeat(_WIDTHS, filters_per_width)
    width_mask = (np.arange(max(_WIDTHS))[:, None] < widths)[:, None, :]

    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    network = ByteNetwork(
        sample.classes,
        init_weights(0.5, 256, _EMBEDDING),
        init_weights(0.1, max(_WIDTHS), _EMBEDDING, len(widths)) * width_mask,
        init_weights(0, len(widths)),
        init_weights(0.1, len(widths), len(sample.classes)),
        init_weights(0, len(sample.classes)),
    )
    if len(sample.classes) > 1:
        texts = Texts.of(sample.texts["text"])
        optimizer = Adam(list(network[1:]), 0.02, steps)
        for rows in minibatches(len(sample.labels), _TRAINING_WINDOWS, steps, rng):
            # Also train on short windows, since short texts have no full-length window at inference time.
            size = _WINDOW_BYTES >> rng.integers(4)
            starts = texts.bounds[rows] + rng.integers(
                np.maximum(texts.lengths[rows] - size, 0) + 1
            )
            windows = _windows(
                texts.data,
                starts,
                np.minimum(starts + size, texts.bounds[rows + 1]),
                size,
            )
            gradients = _compute_gradients(network, windows, sample.labels[rows])
            gradients[1] *= width_mask
            optimizer.step(gradients)
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return ``doc_id, language, probability`` for every row of ``docs``, predicted solely from its full text.

    Texts that are null or contain no letters are labelled ``und`` with probability 0, as are all texts if the network
    has no classes. Ties resolve to the first language in sort order. Ids are passed through and may be null or
    duplicated. Other columns are ignored, and empty input yields no rows.
    """
    text = col("text").cast("string")
    texts = docs.select(
        col("doc_id").cast("bigint"), when(text.rlike(r"\p{L}"), text).alias("text")
    )
    schema = "doc_id bigint, language string, probability double"
    return texts.mapInArrow(partial(_predict_languages, network=network), schema)


def _windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Build a (position, window) byte matrix, padded from ``ends`` so the widest filter fits at the last position."""
    indices = starts + np.arange(size + max(_WIDTHS) - 1)[:, None]
    windows = np.full(indices.shape, _PADDING, np.uint8)
    if len(data):
        np.copyto(windows, data.take(indices, mode="clip"), where=indices < ends)
    return windows


def _compute_gradients(
    network: ByteNetwork, windows: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return mean cross-entropy gradients in network parameter order. Only each filter's argmax position contributes."""
    max_width, _, n_filters = network.filters.shape
    responses = network.embedding @ network.filters
    size = len(windows) - max_width + 1
    activations = sum(
        responses[offset].take(windows[offset : offset + size], axis=0)
        for offset in range(max_width)
    )
    max_positions = activations.argmax(axis=0)
    hidden, d_logits = network.classify(activations.max(axis=0))
    d_logits[np.arange(len(labels)), labels] -= 1
    d_logits /= len(labels)
    d_pooled = (d_logits @ network.output.T) * (hidden > 0)

    d_responses = np.zeros_like(responses)
    window_index = np.arange(len(labels))[:, None]
    for offset in range(max_width):
        np.add.at(
            d_responses[offset],
            (windows[max_positions + offset, window_index], np.arange(n_filters)),
            d_pooled,
        )
    d_embedding = (d_responses @ network.filters.transpose(0, 2, 1)).sum(axis=0)
    return [
        d_embedding,
        network.embedding.T @ d_responses,
        d_pooled.sum(axis=0),
        hidden.T @ d_logits,
        d_logits.sum(axis=0),
    ]


def _pair_responses(network: ByteNetwork) -> np.ndarray:
    """Precompute filter responses for every byte pair at each even offset, halving the number of lookups."""
    responses = network.embedding @ network.filters
    return (responses[::2, :, None] + responses[1::2, None, :]).reshape(
        len(responses) // 2, 256 * 256, -1
    )


def _convolve_and_pool(pair_responses: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Apply convolution and max pooling one position at a time to keep the activations in the CPU cache."""
    pairs = windows[:-1].astype(np.intp) << 8 | windows[1:]
    pooled = np.full((windows.shape[1], pair_responses.shape[2]), -np.inf, np.float32)
    for position in range(_WINDOW_BYTES):
        activations = pair_responses[0].take(pairs[position], axis=0)
        for pair in range(1, len(pair_responses)):
            activations += pair_responses[pair].take(pairs[position + 2 * pair], axis=0)
        np.maximum(pooled, activations, out=pooled)
    return pooled


def _predict_languages(
    batches: Iterator[pa.RecordBatch], network: ByteNetwork
) -> Iterator[pa.RecordBatch]:
    pair_responses = _pair_responses(network)
    labels = pa.array([UNDETERMINED, *network.languages])
    for chunk in iter_chunks(batches):
        texts = Texts.of(chunk["text"])
        scores = np.zeros((len(chunk), len(labels)))
        row, window_index = expand_runs(-(-texts.lengths // _WINDOW_BYTES))
        starts = texts.bounds[row] + window_index * _WINDOW_BYTES
        ends = np.minimum(starts + _WINDOW_BYTES, texts.bounds[row + 1])
        weights = (ends - starts) / texts.lengths[row]
        for offset in range(
            0, len(row) if network.languages else 0, _WINDOWS_PER_BATCH
        ):
            batch = slice(offset, offset + _WINDOWS_PER_BATCH)
            pooled = _convolve_and_pool(
                pair_responses,
                _windows(texts.data, starts[batch], ends[batch], _WINDOW_BYTES),
            )
            np.add.at(
                scores[:, 1:],
                row[batch],
                network.classify(pooled.astype(float))[1] * weights[batch, None],
            )
        columns = [
            chunk["doc_id"],
            labels.take(scores.argmax(axis=1)),
            scores.max(axis=1).round(9),
        ]
        yield pa.record_batch(columns, ["doc_id", "language", "probability"])

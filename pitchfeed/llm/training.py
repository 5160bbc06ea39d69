"""Shared training utilities: bounded sampling of labelled documents and NumPy model-fitting helpers."""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, desc, lit, pmod, xxhash64

from pitchfeed.llm.steps import store
from pitchfeed.workspace import cached

_HASH_RANGE = 2**40


class SampleLimits(NamedTuple):
    """Upper bounds on a training sample's document count and total text size in bytes."""

    rows: int = 6000
    text_bytes: int = 24 * 2**20


class Sample(NamedTuple):
    """Full texts, their label indices into the sorted ``classes``, and their sampling weights (``stands_for``)."""

    texts: pa.RecordBatch
    labels: np.ndarray
    classes: list
    stands_for: np.ndarray


def is_held_out(folds: int = 3, fold: int = 1) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``. Null for a null id."""
    return crc32(col("doc_id").cast("string")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, limits: SampleLimits) -> Sample:
    """Draw a class-balanced sample of the documents that have a text and a row in ``labels(doc_id, label)``.

    Sampling is hash-based, so the sample and its order depend only on the labelled rows, not on their partitioning.
    Null ids and null labels are skipped. If an id has several texts, the first in sort order is used. An id with two
    different labels counts in both classes.
    """
    texts = docs.filter(col("text").isNotNull()).select(
        "doc_id", col("text").cast("string")
    )
    valid = (
        labels.select("doc_id", "label")
        .dropna()
        .distinct()
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    class_sizes = store(
        valid.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .limit(limits.rows),
        "classes",
    )
    size_by_label = dict(class_sizes.collect())

    # Approximate each row's rank in a random ordering of its class, so capping the rank caps the rows per class.
    approx_rank = (
        pmod(xxhash64("doc_id"), lit(_HASH_RANGE)) / _HASH_RANGE * col("count")
    )
    candidates = valid.join(broadcast(class_sizes), "label").withColumn(
        "turn", approx_rank
    )
    candidates = candidates.filter(
        col("turn") <= _per_class_quota(sorted(size_by_label.values()), 2 * limits.rows)
    )
    sampled_ids = broadcast(
        candidates.orderBy("turn", "doc_id", "label").limit(limits.rows)
    )
    sampled = (
        texts.join(sampled_ids, "doc_id")
        .groupBy("turn", "doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    with cached(sampled):
        table = _limit_to_byte_budget(sampled, limits.text_bytes)

    sample_labels = table["label"].to_pylist()
    sample_counts = Counter(sample_labels)
    label_to_index = {label: index for index, label in enumerate(sorted(sample_counts))}
    return Sample(
        pa.record_batch([table["text"].combine_chunks()], ["text"]),
        np.array([label_to_index[label] for label in sample_labels], np.int64),
        list(label_to_index),
        np.array(
            [size_by_label[label] / sample_counts[label] for label in sample_labels]
        ),
    )


def _per_class_quota(ascending_sizes: list[int], row_budget: int) -> float:
    """Return the per-class row cap that yields ``row_budget`` rows in total, or infinity if all rows fit."""
    for num_exhausted, size in enumerate(ascending_sizes):
        if size * (len(ascending_sizes) - num_exhausted) > row_budget:
            return row_budget / (len(ascending_sizes) - num_exhausted)
        row_budget -= size
    return float("inf")


def _limit_to_byte_budget(sampled: DataFrame, budget: int) -> pa.Table:
    """Collect rows in sampling order, skipping any whose text exceeds the remaining byte budget."""
    sort_cols = ["turn", "doc_id", "label"]
    key_expr = "xxhash64(doc_id, label)"
    skipped_keys = []
    for *_, key, size in sorted(
        sampled.selectExpr(*sort_cols, key_expr, "octet_length(text)").collect()
    ):
        if size > budget:
            skipped_keys.append(f"{key}L")
        else:
            budget -= size
    within_budget = (
        sampled.filter(f"{key_expr} NOT IN ({', '.join(skipped_keys)})")
        if skipped_keys
        else sampled
    )
    return within_budget.toArrow().sort_by(
        [(column, "ascending") for column in sort_cols]
    )


def minibatches(
    num_rows: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Return an iterator of row indices for each training step, reshuffling the rows every epoch."""
    epochs = [
        rng.permutation(num_rows) for _ in range(-(-batch_size * steps // num_rows))
    ]
    return iter(np.concatenate(epochs)[: batch_size * steps].reshape(steps, batch_size))


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) whose learning rate decays linearly to zero over ``steps``."""

    def __init__(self, parameters: list[np.ndarray], rate: float, steps: int):
        self.state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self.rate, self.steps, self.done = rate, steps, 0

    def step(self, gradients: list[np.ndarray]) -> None:
        rate = self.rate * (1 - self.done / self.steps)
        self.done += 1
        rate *= (1 - 0.999**self.done) ** 0.5 / (1 - 0.9**self.done)
        for (param, first_moment, second_moment), gradient in zip(
            self.state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)

"""Helpers for keying documents and joining operator results back to them.

A ``doc_id`` may be null or duplicated, so results are joined on the composite ``KEY``: the id plus a hash of the text.
Rows with the same id and text share the same results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, lit, struct, when, xxhash64

from pitchfeed.session import get_shuffle_partitions

KEY = ["doc_key", "text_key"]
KEY_SCHEMA = "doc_key bigint, text_key bigint"

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def key_columns() -> list[Column]:
    """Return the non-null ``KEY`` columns. A null id falls back to a second hash of the text."""
    return [
        coalesce(col("doc_id").cast("bigint"), xxhash64(lit(1), "text")).alias(
            "doc_key"
        ),
        xxhash64("text").alias("text_key"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``KEY`` and ``text``."""
    return docs.select(
        col("doc_id").cast("bigint"), *key_columns(), col("text").cast("string")
    )


def to_keyed_rows(docs: DataFrame, **extra_keys: Column) -> DataFrame:
    """Add ``KEY`` and rename all input columns but ``text`` by position, to avoid collisions with operator columns."""
    return docs.select(*key_columns(), *extra_keys.values(), "*").toDF(
        *KEY, *extra_keys, *_positional_column_names(docs)
    )


def deduplicate_by_key(docs: DataFrame, **extra_keys: Column) -> DataFrame:
    """Deterministically keep one :func:`to_keyed_rows` row per key. Duplicates are pruned before the shuffle."""
    tiebreaker = struct(
        *[name for name in _positional_column_names(docs) if name != "text"]
    ).cast("string")
    row_number = F.row_number().over(
        Window.partitionBy(*KEY, *extra_keys).orderBy(tiebreaker)
    )
    return (
        to_keyed_rows(docs, **extra_keys)
        .withColumn("place", row_number)
        .filter(col("place") == 1)
        .drop("place")
    )


def restore_columns(
    docs: DataFrame, text_changed: Column | None = None, added: Sequence[str] = ()
) -> list[Column]:
    """Undo the renaming by :func:`to_keyed_rows` and append the ``added`` columns, replacing any of the same name.

    If there is an ``n_chars`` column, it is recomputed for rows where ``text_changed`` is true.
    """
    columns = {
        name: col(alias)
        for name, alias in zip(docs.columns, _positional_column_names(docs))
        if name.lower() not in added
    }
    if text_changed is not None and "n_chars" in columns:
        length = F.length("text").try_cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(text_changed, length).otherwise(columns["n_chars"])
    return [*(column.alias(name) for name, column in columns.items()), *map(col, added)]


def join_list_columns(
    docs: DataFrame, results: DataFrame, on: Sequence[str] = KEY, how: str = "left"
) -> DataFrame:
    """Join array-valued ``results`` to ``docs`` using a sort-merge join, which can spill on both sides.

    The arrays compress so well that their stored or shuffled size is unreliable for choosing a broadcast. The coalesce
    discards their known partitioning, because Spark only splits skewed keys when a join shuffles both sides.
    """
    return docs.join(
        results.coalesce(get_shuffle_partitions(docs.sparkSession)).hint("merge"),
        list(on),
        how,
    )


def total_span_length(spans: str) -> Column:
    """Return the total number of words or bytes in an array of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _positional_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name == "text" else f"_{index}"
        for index, name in enumerate(docs.columns)
    ]

"""Encode and decode message payloads. All functions support both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, when

from pitchfeed.functions import payloads
from pitchfeed.functions.times import parse_time
from pitchfeed.operators.columns import evaluate_once
from pitchfeed.schemas import POST_FIELDS, ROUTED_POST_SCHEMA


def decode(messages: DataFrame, fields: Sequence[str] = POST_FIELDS) -> DataFrame:
    """Parse the given top-level fields of ``payload`` into string columns and add a ``readable`` flag.

    A payload is readable if it is a single complete UTF-8 JSON object; otherwise all its fields are null. Missing
    fields, JSON nulls and unquoted ``NaN`` become null. Request only the fields you need, as the rest are skipped.
    """
    payload, post = col("payload"), col("_post")
    needs_exact_parse = payloads.may_be_inexact(
        payload, [post[name] for name in fields]
    )
    parsed = (
        messages.withColumn("_envelope", payloads.parse_json_fast(payload, fields))
        .withColumn("_post", payloads.unwrap_envelope(col("_envelope"), payload))
        .withColumn(
            "_post",
            when(
                needs_exact_parse, payloads.parse_json_exact(payload, fields)
            ).otherwise(post),
        )
    )
    return evaluate_once(parsed, "_post", post).select(
        *messages.columns, post.isNotNull().alias("readable"), "_post.*"
    )


def decode_readable_posts(
    messages: DataFrame, fields: Sequence[str] = POST_FIELDS
) -> DataFrame:
    """Apply :func:`decode` and keep only the readable messages."""
    return decode(messages, fields).filter("readable").drop("readable")


def encode_raw_payload() -> Column:
    """Serialize the 13 post fields for the raw topic."""
    return payloads.to_message(*POST_FIELDS)


def encode_routed_payload() -> Column:
    """Serialize the 13 post fields, followed by the event time as ``timestamp``, for the derived topics."""
    return payloads.to_message(*POST_FIELDS, parse_time().alias("timestamp"))


def decode_trusted(messages: DataFrame, schema: str) -> DataFrame:
    """Add the ``schema`` fields from messages encoded by this pipeline, at half the cost of :func:`decode`."""
    return messages.select(
        "*", inline(array(payloads.from_message(col("payload"), schema)))
    )


def decode_routed(messages: DataFrame) -> DataFrame:
    """Decode payloads produced by :func:`encode_routed_payload`."""
    return decode_trusted(messages, ROUTED_POST_SCHEMA)


def decode_windows(messages: DataFrame) -> DataFrame:
    """Decode window-count messages into columns. Unreadable messages have a null ``start_time``.

    ``count`` is null unless it is a 64-bit integer, and ``usernames`` is null unless it is a list.
    """
    typed = payloads.parse_typed_fields(
        col("payload"), "count bigint, usernames array<string>"
    )
    decoded = evaluate_once(
        decode(messages, ("start_time", "end_time")),
        "_typed",
        when(col("readable"), typed),
    )
    usernames = payloads.parse_exact_strings(
        col("payload"), "usernames", col("_typed.usernames")
    )
    return decoded.select(
        *messages.columns,
        "start_time",
        "end_time",
        "_typed.count",
        usernames.alias("usernames")
    )

"""Data quality checks on raw posts and payloads before loading."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    trim,
    unhex,
    when,
    zeroifnull,
)

from pitchfeed.functions.fields import parse_count
from pitchfeed.functions.literals import create_small_df
from pitchfeed.functions.payloads import json_field_types
from pitchfeed.functions.tags import is_tag_list
from pitchfeed.functions.times import to_utc_date, epoch_seconds
from pitchfeed.operators.messages import decode_readable_posts
from pitchfeed.schemas import POST_FIELDS

_DIGEST_BYTES = 32
# Types in order of preference, each with its flag in a value's bitmask of compatible types.
_TYPE_BITS = {"boolean": 1, "long": 2, "double": 4, "timestamp": 8}
_FIELD_RULES: dict[tuple[str, ...], Callable[[Column], Column]] = {
    ("date", "user_created"): lambda value: epoch_seconds(value).isNotNull(),
    ("user_followers", "user_friends", "user_favourites"): lambda value: parse_count(
        value
    ).isNotNull(),
    ("user_verified", "is_retweet"): lambda value: lower(trim(value)).isin(
        "true", "false"
    ),
    ("hashtags",): is_tag_list,
}


def profile_fields(posts: DataFrame) -> DataFrame:
    """Return the null, blank, distinct and invalid value counts and the maximum length for each post field."""
    value = col("value")
    violations = [
        when(col("field").isin(*fields), ~rule(value))
        for fields, rule in _FIELD_RULES.items()
    ]
    # Group long strings by their hash to avoid shuffling the full text.
    value_key = when(
        octet_length(value) < _DIGEST_BYTES, value.cast("binary")
    ).otherwise(unhex(sha2(value, 256)))
    value_stats = (
        posts.unpivot([], list(POST_FIELDS), "field", "value")
        .groupBy("field", value_key.alias("short_form"))
        .agg(
            count("*").alias("cells"),
            count_if(trim(value) == "").alias("blank"),
            count_if(value.isNotNull() & coalesce(*violations)).alias("invalid"),
            F.max(length(value)).cast("long").alias("length"),
        )
    )
    all_fields = create_small_df(
        posts.sparkSession, [{"field": name} for name in POST_FIELDS], "field string"
    )
    return (
        value_stats.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            zeroifnull(F.sum(when(col("short_form").isNull(), col("cells")))).alias(
                "null_values"
            ),
            zeroifnull(F.sum("blank")).alias("blank_values"),
            count("short_form").alias("distinct_values"),
            F.max("length").alias("max_length"),
            zeroifnull(F.sum("invalid")).alias("invalid_values"),
        )
    )


def infer_types(records: DataFrame, file_names: DataFrame) -> DataFrame:
    """Return the non-null count and the narrowest type compatible with all values, per file and field.

    ``file_names`` lists every file, so that files without records are also reported.
    """
    cell = col("cell")
    type_mask = (
        when(
            cell.rlike(r"\A-?[0-9]{1,18}\z"), _TYPE_BITS["long"] | _TYPE_BITS["double"]
        )
        .when(cell.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z"), _TYPE_BITS["double"])
        .when(cell.rlike(r"\A(?i:true|false)\z"), _TYPE_BITS["boolean"])
        .when(epoch_seconds(cell).isNotNull(), _TYPE_BITS["timestamp"])
        .otherwise(0)
    )
    field_stats = (
        records.select("file_name", *POST_FIELDS)
        .unionByName(file_names, allowMissingColumns=True)
        .unpivot("file_name", list(POST_FIELDS), "field", "cell")
        .groupBy("file_name", "field")
        .agg(
            count(cell).alias("filled"),
            bit_and(when(cell.isNotNull(), type_mask)).alias("all_fit"),
        )
    )
    candidates = [
        when(col("all_fit").bitwiseAND(bit) > 0, name)
        for name, bit in _TYPE_BITS.items()
    ]
    inferred_type = coalesce(*candidates, lit("string")).alias("inferred_type")
    return field_stats.select("file_name", "field", "filled", inferred_type)


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count readable messages by arrival date, JSON field and JSON type.

    ``declared`` is false for fields that the jobs ignore because they are not among the 13 post fields.
    """
    readable = decode_readable_posts(messages, POST_FIELDS[:1])
    field_types = explode(json_field_types(col("payload"))).alias("member", "json_type")
    daily_counts = (
        readable.select(to_utc_date("received_at").alias("day"), field_types)
        .groupBy("day", "member", "json_type")
        .agg(count("*").alias("messages"))
    )
    return daily_counts.withColumn("declared", col("member").isin(*POST_FIELDS))

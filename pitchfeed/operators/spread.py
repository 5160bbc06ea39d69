"""Content propagation metrics: retweets and copied text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lower

from pitchfeed.functions.fields import fingerprint, is_verified
from pitchfeed.functions.tags import names_any_team
from pitchfeed.functions.text import (
    is_retweet,
    has_retweet_prefix,
    retweeted_author,
    retweeted_text,
    slogan,
)
from pitchfeed.operators.columns import evaluate_once


def count_retweets_per_original(archive: DataFrame) -> DataFrame:
    """Count retweets and distinct retweeters per original author and text, with the original's row ID if archived."""
    retweet_counts = (
        archive.filter(is_retweet())
        .groupBy(
            retweeted_author().alias("original_author"),
            retweeted_text().alias("original_text"),
        )
        .agg(
            count("*").alias("retweets"),
            count_distinct("user_name").alias("retweeters"),
            count_if(is_verified()).alias("verified_retweets"),
        )
    )
    # Any post may be an original, so join on a hash to reduce shuffle size. The join key is unique on both sides.
    originals = archive.groupBy(
        fingerprint(lower("user_name"), "text").alias("post")
    ).agg(F.min("row_id").alias("original_row_id"))
    keyed_counts = retweet_counts.withColumn(
        "post", fingerprint("original_author", "original_text")
    )
    return keyed_counts.join(originals, "post", "left").drop("post")


def find_copied_texts(archive: DataFrame, min_authors: int = 3) -> DataFrame:
    """Find non-retweet texts posted by at least ``min_authors`` distinct authors, ignoring case and spacing."""
    non_retweets = evaluate_once(
        archive.filter(~has_retweet_prefix()), "slogan", slogan()
    )
    text_counts = (
        non_retweets.filter(col("slogan") != "")
        .groupBy("slogan")
        .agg(
            count_distinct("user_name").alias("authors"),
            count("*").alias("posts"),
            count_if(names_any_team()).alias("team_posts"),
            F.min("row_id").alias("first_row_id"),
        )
    )
    return text_counts.filter(col("authors") >= min_authors)

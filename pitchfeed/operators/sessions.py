"""Author sessions and latest profiles, built from aggregations that a stream can update incrementally."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    struct,
    unix_seconds,
    window,
)

from pitchfeed.functions.times import MINUTE
from pitchfeed.operators.columns import with_author, with_event_time

SESSION_GAP_SECONDS = 30 * MINUTE
PROFILE_FIELDS = (
    "user_location",
    "user_description",
    "user_followers",
    "user_verified",
)


def aggregate_activity_slots(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return each author's first and last post times and post count per ``slot`` of ``gap_seconds``.

    Posts in the same slot always belong to the same session, so these aggregates are enough to sessionize them.
    Spark's ``session_window`` would instead shuffle all of a high-volume author's posts to a single task.
    """
    return (
        with_author(events)
        .groupBy("user_name", window("event_time", f"{gap_seconds} seconds"))
        .agg(
            F.min("event_time").alias("first_post"),
            F.max("event_time").alias("last_post"),
            count("*").alias("posts"),
        )
        .select(
            "user_name",
            col("window.start").alias("slot"),
            "first_post",
            "last_post",
            "posts",
        )
    )


def merge_slots_into_sessions(
    slots: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge the output of :func:`aggregate_activity_slots` into sessions.

    Window partitions stay small: an author has at most a few dozen slots per day, regardless of post volume.
    """
    author_window = Window.partitionBy("user_name").orderBy("slot")
    idle_seconds = unix_seconds("first_post") - unix_seconds(
        lag("last_post").over(author_window)
    )
    return (
        slots.withColumn("after_long_pause", idle_seconds > gap_seconds)
        .withColumn("session", count_if("after_long_pause").over(author_window))
        .groupBy("user_name", "session")
        .agg(
            F.min("first_post").alias("first_post"),
            F.max("last_post").alias("last_post"),
            F.sum("posts").alias("posts"),
        )
        .drop("session")
    )


def get_latest_profiles(posts: DataFrame) -> DataFrame:
    """Return each author's post count and latest profile by event time, breaking ties on ``msg_id``."""
    latest_post = F.max(struct("event_time", "msg_id", *PROFILE_FIELDS)).alias("newest")
    authors = (
        with_event_time(with_author(posts))
        .groupBy("user_name")
        .agg(latest_post, count("*").alias("posts"))
    )
    profile_cols = [col("newest")[name].alias(name) for name in PROFILE_FIELDS]
    return authors.select(
        "user_name", col("newest.event_time").alias("last_seen"), *profile_cols, "posts"
    )

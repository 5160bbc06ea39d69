"""Batch and streaming aggregations of verified posts over 10-second tumbling event-time windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    flatten,
    max_by,
    min_by,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
    window,
)

from pitchfeed.functions.fields import is_verified
from pitchfeed.functions.payloads import may_contain_true
from pitchfeed.functions.times import DAY, format_time
from pitchfeed.operators.columns import with_event_time
from pitchfeed.operators.messages import decode_windows, decode_readable_posts

# Window duration and watermark delay for out-of-order posts.
WINDOW_SECONDS = 10
LATENESS_SECONDS = 60
# Offset from the day before 0001-01-01 to the Unix epoch. Using whole days preserves window alignment.
SECONDS_BEFORE_1970 = 719_163 * DAY


def filter_verified_events(posts: DataFrame) -> DataFrame:
    """Return verified posts that have an ``event_time``."""
    return with_event_time(posts.filter(is_verified()))


def decode_verified_events(messages: DataFrame) -> DataFrame:
    """Decode raw messages and return ``msg_id, user_name, event_time`` for verified posts.

    Most posts are unverified, so a prefilter on the raw payload avoids parsing them.
    """
    candidates = messages.filter(may_contain_true(col("payload")))
    posts = decode_readable_posts(candidates, ("user_name", "user_verified", "date"))
    return filter_verified_events(posts).select("msg_id", "user_name", "event_time")


def with_shifted_watermark(events: DataFrame) -> DataFrame:
    """Shift event times past the Unix epoch, where Spark's watermark starts, and apply the watermark.

    Use :func:`with_unshifted_windows` to reverse the shift after aggregation.
    """
    shifted = events.withColumn(
        "event_time", _shift_timestamp("event_time", SECONDS_BEFORE_1970)
    )
    return shifted.withWatermark("event_time", f"{LATENESS_SECONDS} seconds")


def with_unshifted_windows(counts: DataFrame) -> DataFrame:
    bounds = [
        _shift_timestamp(f"window.{bound}", -SECONDS_BEFORE_1970).alias(bound)
        for bound in ("start", "end")
    ]
    return counts.withColumn("window", struct(*bounds))


def event_window() -> Column:
    return window("event_time", f"{WINDOW_SECONDS} seconds")


def count_by_window_and_author(events: DataFrame) -> DataFrame:
    """Count ``posts`` per ``window`` and ``user_name``, the grain of both the shuffle and the streaming state.

    Grouping by author distributes a hot window across tasks and reduces a high-volume author to one row per window.
    """
    return events.groupBy(event_window(), "user_name").agg(count("*").alias("posts"))


def summarise_windows(counts: DataFrame) -> DataFrame:
    """Roll up counts per window and author into ``start_time, end_time, count, usernames``.

    ``usernames`` is sorted and has one entry per post. Posts with a null user name are counted but not listed.
    A window's names are collected only in this final step, because the output row must list them all.
    """
    author_entry = when(col("user_name").isNotNull(), struct("user_name", "posts"))
    windows = counts.groupBy("window").agg(
        F.sum("posts").alias("count"),
        sort_array(collect_list(author_entry)).alias("authors"),
    )
    name_arrays = transform(
        "authors",
        lambda author: array_repeat(author["user_name"], author["posts"].cast("int")),
    )
    return windows.select(
        format_time("window.start").alias("start_time"),
        format_time("window.end").alias("end_time"),
        "count",
        flatten(name_arrays).alias("usernames"),
    )


def summarise_verified_windows(posts: DataFrame) -> DataFrame:
    """Summarise each window that contains a verified post, ordered by start time."""
    return summarise_windows(
        count_by_window_and_author(filter_verified_events(posts))
    ).orderBy("start_time")


def summarise_window_revisions(window_messages: DataFrame) -> DataFrame:
    """Summarise the messages and count revisions published for each window on the window-count topic.

    ``settled_at`` is when the last count first arrived. A ``peak_count`` above ``last_count`` indicates lost
    streaming state.
    """
    revisions = (
        decode_windows(window_messages)
        .dropna(subset=["start_time", "count"])
        .groupBy("start_time", "count")
        .agg(
            count("*").alias("messages"),
            F.min("msg_id").alias("first_id"),
            F.max("msg_id").alias("last_id"),
            F.min("received_at").alias("received_at"),
        )
    )
    return revisions.groupBy("start_time").agg(
        F.sum("messages").alias("messages"),
        count("*").alias("distinct_counts"),
        min_by("count", "first_id").alias("first_count"),
        max_by("count", "last_id").alias("last_count"),
        F.max("count").alias("peak_count"),
        max_by("received_at", "last_id").alias("settled_at"),
    )


def _shift_timestamp(timestamp_col: str, seconds: int) -> Column:
    return timestamp_seconds(unix_seconds(timestamp_col) + seconds)

"""Topic health metrics: offset gaps, missing posts, arrival delays, late posts and partition load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    octet_length,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from pitchfeed.functions.fields import fingerprint
from pitchfeed.functions.times import DAY, HOUR, MINUTE, to_utc_date, period_start
from pitchfeed.operators.columns import with_event_time
from pitchfeed.operators.folds import last_of, max_of
from pitchfeed.operators.messages import decode_readable_posts
from pitchfeed.operators.ordered import with_preceding_aggregates
from pitchfeed.operators.windows import (
    LATENESS_SECONDS,
    WINDOW_SECONDS,
    decode_verified_events,
)
from pitchfeed.schemas import POST_KEY_FIELDS
from pitchfeed.workspace import materialize, materialize_with_metrics

CANDIDATE_LATENESS_LIMITS = (10, MINUTE, 5 * MINUTE, HOUR, 6 * HOUR, DAY)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return one row per range of missing offsets between consecutive messages in a partition."""
    with_previous = with_preceding_aggregates(
        messages.select("partition_no", "msg_offset", "msg_id", "received_at"),
        by=["partition_no"],
        order=["msg_offset", "msg_id"],
        offset_before=max_of(col("msg_offset")),
        received_before=last_of(col("received_at")),
    )
    gaps = with_previous.select(
        "partition_no",
        (col("offset_before") + 1).alias("first_missing"),
        (col("msg_offset") - 1).alias("last_missing"),
        (col("msg_offset") - col("offset_before") - 1).alias("missing"),
        "received_before",
        col("received_at").alias("received_after"),
    )
    return gaps.filter(col("missing") > 0)


def find_late_posts(messages: DataFrame) -> DataFrame:
    """Return verified posts that arrived after the watermark had reached the end of their window."""
    late_posts = _with_max_prior_event_time(messages).filter(
        _seconds_past_window_end() >= LATENESS_SECONDS
    )
    return late_posts.withColumn(
        "seconds_behind", unix_seconds("newest_seen") - unix_seconds("event_time")
    )


def count_drops_by_lateness_limit(
    messages: DataFrame, limits: Sequence[int] = CANDIDATE_LATENESS_LIMITS
) -> DataFrame:
    """For each lateness limit in seconds, count the verified posts it could drop and the affected windows."""
    window_counts = (
        _with_max_prior_event_time(messages)
        .withColumn("overdue", _seconds_past_window_end())
        .withColumn("limit_seconds", explode(lit(list(limits))))
        .groupBy("limit_seconds", period_start("event_time", WINDOW_SECONDS))
        .agg(
            count("*").alias("posts"),
            count_if(col("overdue") >= col("limit_seconds")).alias("late"),
        )
    )
    return window_counts.groupBy("limit_seconds").agg(
        F.sum("posts").alias("posts"),
        F.sum("late").alias("late_posts"),
        (F.sum("late") / F.sum("posts")).alias("late_share"),
        count_if(col("late") > 0).alias("short_windows"),
    )


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Compute message count, payload bytes, share of topic messages and peak minute per ``topic`` and partition."""
    per_minute = messages.groupBy(
        "topic", "partition_no", period_start("received_at", MINUTE).alias("minute")
    ).agg(
        count("*").alias("messages"),
        F.sum(zeroifnull(octet_length("payload"))).alias("payload_bytes"),
    )
    partitions = per_minute.groupBy("topic", "partition_no").agg(
        F.sum("messages").alias("messages"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.max("messages").alias("peak_messages"),
        max_by("minute", struct("messages", -unix_seconds("minute"))).alias(
            "peak_minute"
        ),
    )
    return partitions.withColumn(
        "topic_share",
        col("messages") / F.sum("messages").over(Window.partitionBy("topic")),
    )


def compute_arrival_delays(messages: DataFrame) -> DataFrame:
    """Compute exact percentiles of the delay from event time to arrival, in seconds, per arrival hour.

    Percentiles come from a histogram, so each hour's task processes one row per distinct delay rather than per post.
    """
    histogram = (
        with_event_time(decode_readable_posts(messages, ("date",)))
        .groupBy(
            period_start("received_at", HOUR).alias("hour_start"),
            (unix_seconds("received_at") - unix_seconds("event_time")).alias("delay"),
        )
        .agg(count("*").alias("posts"))
    )
    by_hour = Window.partitionBy("hour_start")
    cumulative_counts = histogram.withColumns(
        {
            "posts_so_far": F.sum("posts").over(by_hour.orderBy("delay")),
            "hour_posts": F.sum("posts").over(by_hour),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("posts_so_far") * 100 >= col("hour_posts") * percent, col("delay"))
        )

    return cumulative_counts.groupBy("hour_start").agg(
        F.sum("posts").alias("posts"),
        F.sum(when(col("delay") > LATENESS_SECONDS, col("posts")).otherwise(0)).alias(
            "over_limit"
        ),
        percentile(50).alias("p50_delay"),
        percentile(99).alias("p99_delay"),
        F.max("delay").alias("max_delay"),
    )


def reconcile(archive: DataFrame, messages: DataFrame) -> DataFrame:
    """Count matched, archive-only and topic-only posts per event date, along with duplicates in each source."""

    def select_post_keys(posts: DataFrame, in_archive: bool) -> DataFrame:
        return with_event_time(posts).select(
            to_utc_date("event_time").alias("day"),
            fingerprint(*POST_KEY_FIELDS).alias("post"),
            lit(in_archive).alias("in_archive"),
        )

    source_counts = (
        select_post_keys(archive, True)
        .unionByName(
            select_post_keys(decode_readable_posts(messages, POST_KEY_FIELDS), False)
        )
        .groupBy("day", "post")
        .agg(
            count_if("in_archive").alias("archived"),
            count_if(~col("in_archive")).alias("sent"),
        )
    )
    archive_count = col("archived")
    topic_count = col("sent")
    return source_counts.groupBy("day").agg(
        count_if((archive_count > 0) & (topic_count > 0)).alias("in_both"),
        count_if(topic_count == 0).alias("archive_only"),
        count_if(archive_count == 0).alias("topic_only"),
        (F.sum(archive_count) - count_if(archive_count > 0)).alias("archive_repeats"),
        (F.sum(topic_count) - count_if(topic_count > 0)).alias("topic_repeats"),
    )


def find_posts_missing_from_topic(
    archive: DataFrame, messages: DataFrame, skip_expired: bool = False
) -> DataFrame:
    """Return the latest archive row for each post missing from the topic, matching posts by fingerprint.

    Set ``skip_expired`` if the topic's retention policy deletes old messages, to ignore rows before the first
    retained post. The cutoff uses archive order, since post dates can be arbitrary or missing.
    """
    post_key = fingerprint(*POST_KEY_FIELDS).alias("post")
    topic_keys = decode_readable_posts(messages, POST_KEY_FIELDS).select(
        post_key, lit(True).alias("sent")
    )
    all_keys = archive.select(post_key, "row_id").unionByName(
        topic_keys, allowMissingColumns=True
    )
    latest_rows = all_keys.groupBy("post").agg(
        F.max("row_id").alias("row_id"), (count("sent") > 0).alias("sent")
    )
    latest_rows, metrics = materialize_with_metrics(
        latest_rows.drop("post"),
        "posts-sent",
        first_row_id=F.min(when(col("sent"), col("row_id"))),
    )
    if skip_expired and metrics["first_row_id"] is not None:
        archive = archive.filter(col("row_id") >= metrics["first_row_id"])
    return archive.join(latest_rows.filter(~col("sent")), "row_id", "left_semi")


def _with_max_prior_event_time(messages: DataFrame) -> DataFrame:
    """Return verified posts, each with the maximum event time among those that arrived before it."""
    events = materialize(decode_verified_events(messages), "verified-arrivals")
    return with_preceding_aggregates(
        events, order=["msg_id"], newest_seen=max_of(col("event_time"))
    )


def _seconds_past_window_end() -> Column:
    """Return the seconds from the end of the post's window to the maximum event time seen before it arrived."""
    window_end = (
        unix_seconds(period_start("event_time", WINDOW_SECONDS)) + WINDOW_SECONDS
    )
    return unix_seconds("newest_seen") - window_end

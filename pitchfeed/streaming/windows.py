"""Streaming counts of verified posts per 10-second window, and consumers of the window-count topic.

The three writers trade completeness against state size. Snapshots count every post and retain all state; closed
windows and live counts evict a window's state once the watermark has passed it.
"""

import itertools
import logging
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    flatten,
    lit,
    sort_array,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from pitchfeed.functions.payloads import to_message
from pitchfeed.functions.times import epoch_seconds, period_number
from pitchfeed.operators import windows
from pitchfeed.operators.groups import broadcast_if_small, get_latest_per_key
from pitchfeed.operators.messages import decode_trusted, decode_windows
from pitchfeed.schemas import WINDOW_SCHEMA, WINDOW_FIELDS, WINDOW_TOPIC
from pitchfeed.sinks.console import log_latest_rows, write_transcript
from pitchfeed.sinks.folders import FolderTable
from pitchfeed.sinks.keyed import KeyedTable, open_latest_version_table
from pitchfeed.sources.brokers import Broker, FolderBroker
from pitchfeed.streaming.runner import (
    CALENDAR_PARTITIONS,
    StreamOptions,
    parse_batch_id,
    create_counts_table,
    start_foreach_batch_query,
    await_termination,
)
from pitchfeed.workspace import cached

log = logging.getLogger(__name__)

# A snapshot message id packs the snapshot number above the window index (counted from year 1), which fits in 35 bits.
_WINDOW_BITS = 35
_STORED_MESSAGE_SCHEMA = "start_time string, payload string, batch bigint"


class LateDataReport(NamedTuple):
    """The number of verified posts read in one run, and how many were dropped as late data."""

    posts_seen: int
    posts_dropped: int


def start_window_snapshots(
    messages: DataFrame, broker: Broker, options: StreamOptions
) -> StreamingQuery:
    """After every micro-batch, publish a snapshot of all windows to the window-count topic, in time order.

    Serialized window messages are stored with the checkpoint, and each batch rebuilds only the windows it affects.
    """
    spark = messages.sparkSession
    state_table = open_latest_version_table(
        spark,
        f"{options.checkpoint}/windows",
        _STORED_MESSAGE_SCHEMA,
        ["start_time"],
        "batch",
    )
    snapshot_numbers = itertools.count(
        (broker.last_msg_id(WINDOW_TOPIC) >> _WINDOW_BITS) + 1
    )

    def publish_snapshot(events: DataFrame, batch_label: str) -> None:
        _merge_window_summaries(
            state_table,
            windows.summarise_windows(windows.count_by_window_and_author(events)),
            batch_label,
        )
        snapshot = _to_topic_messages(
            state_table.read(), next(snapshot_numbers), col("payload")
        )
        broker.send(WINDOW_TOPIC, snapshot.orderBy("msg_id"), batch_label)

    return start_foreach_batch_query(
        windows.decode_verified_events(messages),
        "window-snapshots",
        options,
        publish_snapshot,
    )


def start_closed_windows(
    messages: DataFrame, broker: Broker, options: StreamOptions
) -> StreamingQuery:
    """Publish each window once, after the watermark passes it, so per-batch work does not grow with history."""

    def publish_batch(closed_windows: DataFrame, batch_label: str) -> None:
        with cached(
            _to_topic_messages(
                windows.summarise_windows(closed_windows), 0, to_message(*WINDOW_FIELDS)
            )
        ) as window_messages:
            broker.send(WINDOW_TOPIC, window_messages.orderBy("msg_id"), batch_label)

    return start_foreach_batch_query(
        _aggregate_watermarked_counts(messages),
        "closed-window-messages",
        options,
        publish_batch,
    )


def read_latest_snapshot(broker: FolderBroker) -> DataFrame:
    """Return the windows in the latest snapshot published by :func:`start_window_snapshots`."""
    min_msg_id = broker.last_msg_id(WINDOW_TOPIC) >> _WINDOW_BITS << _WINDOW_BITS
    return decode_trusted(
        broker.read(WINDOW_TOPIC).filter(col("msg_id") >= min_msg_id), WINDOW_SCHEMA
    ).select(*WINDOW_FIELDS)


def run_closed_windows(
    messages: DataFrame, path: str, options: StreamOptions
) -> DataFrame:
    """Append each window to the table at ``path`` once, after the watermark passes it."""
    table = FolderTable(messages.sparkSession, path, WINDOW_SCHEMA)

    def append_batch(closed_windows: DataFrame, batch_label: str) -> None:
        table.append(windows.summarise_windows(closed_windows), batch_label)

    await_termination(
        [
            start_foreach_batch_query(
                _aggregate_watermarked_counts(messages),
                "closed-windows",
                options,
                append_batch,
            )
        ],
        options,
    )
    return table.read()


def run_live_counts(
    messages: DataFrame, path: str, options: StreamOptions
) -> tuple[DataFrame, LateDataReport]:
    """Upsert running ``window_start, count`` rows into the table at ``path``, dropping late posts."""
    events = windows.decode_verified_events(messages).observe(
        "events", count(lit(1)).alias("posts")
    )
    shifted_counts = (
        windows.with_shifted_watermark(events).groupBy(windows.event_window()).count()
    )
    counts = windows.with_unshifted_windows(shifted_counts).select(
        col("window.start").alias("window_start"), "count"
    )
    table = create_counts_table(counts, path, ["window_start"], "count")

    def get_total_count() -> int:
        return table.read().agg(F.sum("count")).first()[0] or 0

    metrics: Counter[str] = Counter()

    def accumulate_metrics(progress: StreamingQueryProgress) -> None:
        if "events" in progress.observedMetrics:
            metrics.update(progress.observedMetrics["events"].asDict())

    # Spark's built-in metric counts dropped partial aggregates. Posts read minus posts counted is exact.
    initial_count = get_total_count()
    query = start_foreach_batch_query(
        counts,
        "live-window-counts",
        options,
        table.upsert,
        "update",
        CALENDAR_PARTITIONS,
    )
    await_termination([query], options, accumulate_metrics)
    report = LateDataReport(
        metrics["posts"], metrics["posts"] - (get_total_count() - initial_count)
    )
    log.info(
        "dropped %d of %d verified posts as late",
        report.posts_dropped,
        report.posts_seen,
    )
    return table.read(), report


def run_window_consumer(
    messages: DataFrame, path: str, options: StreamOptions, show: int = 0
) -> DataFrame:
    """Decode window-count messages into the table at ``path``, skipping invalid ones.

    Each window is also written as a line to ``<path>/_shown`` on arrival. After each batch, log the number of
    skipped messages and a preview of the latest ``show`` windows.
    """
    table = FolderTable(messages.sparkSession, path, f"msg_id bigint, {WINDOW_SCHEMA}")
    is_valid = col("start_time").isNotNull()

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df):
            table.append(batch_df.filter(is_valid), batch_label)
            write_transcript(batch_df.filter(is_valid), f"{path}/_shown", batch_label)
            log.info(
                "skipped %d bad window messages", batch_df.filter(~is_valid).count()
            )
            log_latest_rows(batch_df.filter(is_valid), show)

    decoded_df = decode_windows(messages).select("msg_id", *WINDOW_FIELDS)
    await_termination(
        [
            start_foreach_batch_query(
                decoded_df, "window-consumer", options, write_batch
            )
        ],
        options,
    )
    return table.read()


def run_current_windows(
    messages: DataFrame, path: str, options: StreamOptions
) -> DataFrame:
    """Upsert each window's latest valid message, by ``msg_id``, into the table at ``path``."""
    table = open_latest_version_table(
        messages.sparkSession,
        path,
        f"{WINDOW_SCHEMA}, msg_id bigint",
        ["start_time"],
        "msg_id",
    )

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        table.upsert(
            get_latest_per_key(batch_df, ["start_time"], ["msg_id"]), batch_label
        )

    valid_df = (
        decode_windows(messages)
        .select("msg_id", *WINDOW_FIELDS)
        .dropna(subset=["start_time", "count"])
    )
    await_termination(
        [start_foreach_batch_query(valid_df, "current-windows", options, upsert_batch)],
        options,
    )
    return table.read()


def _aggregate_watermarked_counts(messages: DataFrame) -> DataFrame:
    watermarked_df = windows.with_shifted_watermark(
        windows.decode_verified_events(messages)
    )
    return windows.with_unshifted_windows(
        windows.count_by_window_and_author(watermarked_df)
    )


def _merge_window_summaries(
    state_table: KeyedTable, updates_df: DataFrame, batch_label: str
) -> None:
    """Merge a batch's window summaries into the stored messages idempotently, skipping windows it already updated."""

    def encode_summaries(summaries: DataFrame) -> DataFrame:
        return summaries.select(
            "start_time", to_message(*WINDOW_FIELDS).alias("payload"), "batch"
        )

    updates_df = updates_df.withColumn("batch", lit(parse_batch_id(batch_label)))
    if not state_table.exists():
        state_table.upsert(encode_summaries(updates_df), batch_label)
        return
    with cached(updates_df):
        updated_keys = broadcast_if_small(updates_df.select("start_time"))
        existing_df = state_table.read_some(
            lambda df: df.join(updated_keys, "start_time", "left_semi")
        ).drop("start_time")
        by_window = updates_df.union(
            decode_trusted(existing_df, WINDOW_SCHEMA).select(*updates_df.columns)
        ).groupBy("start_time", "end_time")
        merged_df = by_window.agg(
            F.sum("count").alias("count"),
            sort_array(flatten(collect_list("usernames"))).alias("usernames"),
            F.max("batch").alias("batch"),
            count_if(col("batch") == parse_batch_id(batch_label)).alias("deliveries"),
        )
        state_table.upsert(
            encode_summaries(merged_df.filter(col("deliveries") == 1)), batch_label
        )


def _to_topic_messages(
    df: DataFrame, snapshot_number: int, payload: Column
) -> DataFrame:
    """Build ``msg_id, key, payload`` rows for the window-count topic."""
    window_index = period_number(
        epoch_seconds("start_time") + windows.SECONDS_BEFORE_1970,
        windows.WINDOW_SECONDS,
    )
    return df.select(
        window_index + (snapshot_number << _WINDOW_BITS), "start_time", payload
    ).toDF("msg_id", "key", "payload")

"""Tests for the streaming job, its topics and its three window aggregation modes."""

import json
import logging
import re
import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import current_timestamp, lit, monotonically_increasing_id

from pitchfeed.operators.messages import decode
from pitchfeed.schemas import (
    GEO_TOPIC,
    QUARANTINE_TOPIC,
    TEAM_TOPIC,
    VERIFIED_TOPIC,
    WINDOW_TOPIC,
)
from pitchfeed.session import BATCH_BYTES_SETTING
from pitchfeed.sources.brokers import (
    FolderBroker,
    KafkaBroker,
    from_kafka_records,
    open_broker,
    to_kafka_records,
)
from pitchfeed.streaming import windows
from pitchfeed.streaming.router import run_stream_job, start_stream_job
from pitchfeed.streaming.runner import StreamOptions, await_termination
from tests.support import at, crashing, make_df, make_timestamp, rows, verified


def read_user_names(broker, topic):
    return [name for (name,) in rows(decode(broker.read(topic)), "user_name")]


def read_snapshot_rows(broker):
    return rows(
        windows.read_latest_snapshot(broker), "start_time", "count", "usernames"
    )


def test_routes_posts_to_matching_topics_exactly_once_despite_crash(
    feed, broker, options
):
    all_topics_post = verified(
        "all", "10:00:01", user_location="Delhi", hashtags="['CSK']"
    )
    run_stream_job(
        feed.send(
            all_topics_post, {"user_name": "nowhere", "hashtags": "rcb"}, b"\xff"
        ),
        broker,
        options,
    )
    with crashing(options) as crash_options:
        run_stream_job(
            feed.send(verified("late", "09:00:00"), verified(None, "10:00:09")),
            broker,
            crash_options,
        )
    run_stream_job(feed.send(all_topics_post), broker, options)

    assert read_user_names(broker, VERIFIED_TOPIC) == [None, "all", "all", "late"]
    assert (
        read_user_names(broker, GEO_TOPIC)
        == read_user_names(broker, TEAM_TOPIC)
        == ["all", "all"]
    )
    assert rows(broker.read(QUARANTINE_TOPIC), "msg_id", "payload") == [(3, b"\xff")]
    assert read_snapshot_rows(broker) == [
        (at("09:00:00"), 1, ["late"]),
        (at("10:00:00"), 3, ["all", "all"]),
    ]
    assert broker.read(WINDOW_TOPIC).count() == 1 + 2 + 2


def test_logs_each_batch_once_with_input_and_state_row_counts(
    feed, broker, options, caplog
):
    caplog.set_level(logging.INFO, "pitchfeed")
    messages_df = feed.send(verified("a", "10:00:00"), verified("b", "10:00:00"))
    run_stream_job(messages_df, broker, options, closed_windows=True)
    logged_batches = re.findall(
        r"batch (\d+): (\d+) rows in .* (\d+) rows of state", caplog.text
    )
    assert sorted(logged_batches) == [("0", "2", "0"), ("0", "2", "2"), ("1", "0", "2")]


def test_job_terminates_when_any_query_stops(feed, broker, options):
    interval_options = replace(options, interval="1 second")
    queries = start_stream_job(feed.stream(), broker, interval_options)
    queries[0].stop()
    await_termination(queries, interval_options)
    assert not any(query.isActive for query in queries)


def test_snapshot_is_written_in_start_time_order(
    feed, broker, options, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    event_times = [f"10:{minute:02}:00" for minute in range(40)]
    messages_df = feed.send(
        *[verified("a", event_time) for event_time in reversed(event_times)]
    )
    await_termination(
        [windows.start_window_snapshots(messages_df, broker, options)], options
    )
    files = sorted(Path(tmp_path, "topics", WINDOW_TOPIC).rglob("*.parquet"))
    payloads = [
        payload
        for file in files
        for payload in pq.read_table(file)["payload"].to_pylist()
    ]
    assert len(files) > 1
    assert [json.loads(payload)["start_time"] for payload in payloads] == [
        at(event_time) for event_time in event_times
    ]


def test_snapshots_from_new_checkpoint_supersede_earlier_snapshots(
    feed, broker, tmp_path
):
    for checkpoint, name in [("old", "a"), ("old", "b"), ("new", "c")]:
        options = StreamOptions(str(tmp_path / checkpoint))
        await_termination(
            [
                windows.start_window_snapshots(
                    feed.send(verified(name, "10:00:00")), broker, options
                )
            ],
            options,
        )
    assert read_snapshot_rows(broker) == [(at("10:00:00"), 3, ["a", "b", "c"])]


def test_window_is_written_once_after_watermark_passes(feed, table_path, options):
    def collect_closed_windows(messages_df):
        return rows(
            windows.run_closed_windows(messages_df, table_path, options),
            "start_time",
            "usernames",
        )

    first_window = [(at("10:00:00"), ["a", "b"])]
    assert (
        collect_closed_windows(
            feed.send(verified("b", "10:00:09"), verified("c", "10:01:09"))
        )
        == []
    )
    assert (
        collect_closed_windows(
            feed.send(verified("a", "10:00:00"), verified("d", "10:01:10"))
        )
        == first_window
    )
    assert collect_closed_windows(feed.stream()) == first_window
    assert collect_closed_windows(
        feed.send(verified("too late", "10:00:05"), verified("e", "10:02:10"))
    ) == [
        *first_window,
        (at("10:01:00"), ["c"]),
    ]


def test_batch_recomputes_only_affected_windows(spark, feed, broker, options):
    run_stream_job(
        feed.send(*[verified("b", f"10:{minute}:00") for minute in range(10, 40)]),
        broker,
        options,
    )
    run_stream_job(feed.send(verified("a", "10:20:05")), broker, options)
    recomputed_df = spark.read.parquet(
        f"{options.checkpoint}/windows/_changes-1/generation=1"
    )
    assert rows(recomputed_df, "start_time") == [(at("10:20:00"),)]
    assert len(read_snapshot_rows(broker)) == 30
    assert read_snapshot_rows(broker)[10] == (at("10:20:00"), 2, ["a", "b"])


def test_replaying_first_snapshot_after_crash_does_not_double_count(
    feed, broker, options
):
    with crashing(options) as crash_options:
        await_termination(
            [
                windows.start_window_snapshots(
                    feed.send(verified("a", "10:00:00")), broker, crash_options
                )
            ],
            crash_options,
        )
    await_termination(
        [
            windows.start_window_snapshots(
                feed.send(verified("b", "10:00:01")), broker, options
            )
        ],
        options,
    )
    assert read_snapshot_rows(broker) == [(at("10:00:00"), 2, ["a", "b"])]


def test_closed_windows_mode_publishes_each_window_once(feed, broker, options):
    for event_time in ("10:00:00", "10:01:10", "10:02:20"):
        run_stream_job(
            feed.send(verified("a", event_time)), broker, options, closed_windows=True
        )
    assert read_snapshot_rows(broker) == [
        (at("10:00:00"), 1, ["a"]),
        (at("10:01:10"), 1, ["a"]),
    ]


def test_large_unclosed_hashtag_list_does_not_stall_stream(feed, broker, options):
    unclosed_tags = "[rcb" * 25_000
    started_at = time.monotonic()
    posts = [
        {"user_name": "open", "hashtags": unclosed_tags},
        {"user_name": "closed", "hashtags": f"{unclosed_tags}]"},
    ]
    run_stream_job(feed.send(*posts), broker, options)
    assert read_user_names(broker, TEAM_TOPIC) == ["closed"]
    assert time.monotonic() - started_at < 60


def test_initial_watermark_does_not_drop_pre_epoch_posts(feed, tmp_path, options):
    dates = ["0001-01-01 00:00:00", "1969-12-31 23:59:45", at("10:00:00")]
    messages_df = feed.send(*[verified("a", "", date=date) for date in dates])
    closed_windows_df = windows.run_closed_windows(
        messages_df, str(tmp_path / "closed"), options
    )
    assert rows(closed_windows_df, "start_time", "count") == [
        ("0001-01-01 00:00:00", 1),
        ("1969-12-31 23:59:40", 1),
    ]
    counts_df, report = windows.run_live_counts(
        messages_df, str(tmp_path / "live"), options
    )
    assert (make_timestamp("23:59:40", "1969-12-31"), 1) in rows(counts_df)
    assert report == windows.LateDataReport(posts_seen=3, posts_dropped=0)


def test_live_counts_drop_only_late_posts_and_report_them(feed, table_path, options):
    windows.run_live_counts(
        feed.send(verified("a", "10:00:01"), verified("a", "10:05:00")),
        table_path,
        options,
    )
    new_posts = [verified("late", "10:00:02")] * 2 + [
        verified("in time", "10:04:00"),
        verified("a", "10:05:09"),
    ]
    counts_df, report = windows.run_live_counts(
        feed.send(*new_posts), table_path, options
    )
    assert rows(counts_df) == [
        (make_timestamp("10:00:00"), 1),
        (make_timestamp("10:04:00"), 1),
        (make_timestamp("10:05:00"), 2),
    ]
    assert report == windows.LateDataReport(posts_seen=4, posts_dropped=2)


def test_window_consumer_outputs_all_windows_and_skips_invalid_messages(
    feed, table_path, options, caplog
):
    caplog.set_level(logging.INFO, "pitchfeed")
    window = {
        "start_time": at("10:00:00"),
        "end_time": at("10:00:10"),
        "count": 1,
        "usernames": ["asha"],
    }
    stored_df = windows.run_window_consumer(
        feed.send("{", {"count": 1}, *[window] * 50), table_path, options, show=2
    )
    assert rows(stored_df, "msg_id") == [(msg_id,) for msg_id in range(3, 53)]
    lines = [
        line
        for file in Path(table_path).glob("_shown/*/*.txt")
        for line in file.read_text().splitlines()
    ]
    formatted_window = f"start_time: {at('10:00:00')} | end_time: {at('10:00:10')} | count: 1 | usernames: [asha]"
    assert lines == [
        f"msg_id: {msg_id} | {formatted_window}" for msg_id in range(3, 53)
    ]
    assert "skipped 2 bad window messages" in caplog.text
    assert caplog.text.count(formatted_window) == 2


def test_stale_message_does_not_overwrite_newer_window(feed, table_path, options):
    windows.run_current_windows(
        feed.send({"start_time": "a", "count": 1}, msg_id=50), table_path, options
    )
    current_df = windows.run_current_windows(
        feed.send({"start_time": "a", "count": 9}, msg_id=7), table_path, options
    )
    assert rows(current_df, "start_time", "count", "msg_id") == [("a", 1, 50)]


@pytest.mark.parametrize(("at_once", "batches"), [(False, 2), (True, 1)])
def test_backlog_is_read_in_bounded_batches(
    spark, broker, options, configure, at_once, batches
):
    configure({BATCH_BYTES_SETTING: "1"})
    for msg_id in (1, 2):
        broker.publish(
            make_df(
                spark,
                [("topic", msg_id, "{}")],
                "topic string, msg_id bigint, payload string",
            )
        )
    writer = (
        broker.stream("topic", at_once)
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=options.checkpoint)
    query.awaitTermination()
    assert len(query.recentProgress) == batches


def test_kafka_reads_from_earliest_offset_in_bounded_batches(
    spark, configure, table_path
):
    configure({BATCH_BYTES_SETTING: "51200"})
    kafka = open_broker(spark, "kafka://one:9092,two:9092")
    assert isinstance(kafka, KafkaBroker)
    assert isinstance(open_broker(spark, table_path), FolderBroker)
    assert (
        kafka.read_options("posts", at_once=False).items()
        >= {
            "kafka.bootstrap.servers": "one:9092,two:9092",
            "subscribe": "posts",
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": "100",
        }.items()
    )


def test_kafka_url_supports_topic_prefix_and_client_settings(spark):
    options = open_broker(
        spark, "kafka://one:9093/trial.?security.protocol=SSL"
    ).read_options("posts")
    assert (options["subscribe"], options["kafka.security.protocol"]) == (
        "trial.posts",
        "SSL",
    )
    outgoing_df = make_df(
        spark, [("posts", 1, "{}")], "topic string, msg_id bigint, payload string"
    )
    assert rows(to_kafka_records(outgoing_df, "trial."), "topic", "value") == [
        ("trial.posts", b"{}")
    ]


def test_kafka_records_map_to_messages_and_back(spark):
    records = [
        (0, 1, make_timestamp("10:00:00"), b"b"),
        (1, 0, make_timestamp("10:00:00"), b"c"),
        (0, 0, make_timestamp("10:00:00"), b"a"),
    ]
    schema = "partition bigint, offset bigint, timestamp timestamp, value binary"
    null_headers = lit(None).cast("array<struct<key: string, value: binary>>")
    received_df = from_kafka_records(
        make_df(spark, records, schema).withColumn("headers", null_headers)
    )
    assert [
        row[1:] for row in rows(received_df, "msg_id", "partition_no", "payload")
    ] == [(0, b"a"), (1, b"c"), (0, b"b")]
    outgoing_df = make_df(
        spark,
        [("posts", 1, "k", "{}")],
        "topic string, msg_id bigint, key string, payload string",
    )
    assert rows(to_kafka_records(outgoing_df), "topic", "key", "value") == [
        ("posts", "k", b"{}")
    ]


class FakeKafkaBroker(KafkaBroker):
    """Fake broker with three partitions per topic that records writes in order instead of sending them."""

    def __init__(self, spark):
        super().__init__(spark, "nowhere:9092")
        self.writes = []

    def partition_count(self, topic):
        return 3

    def publish(self, messages, label=None):
        kafka_metadata = {
            "offset": monotonically_increasing_id(),
            "timestamp": current_timestamp(),
        }
        received_df = from_kafka_records(
            to_kafka_records(messages).withColumns(kafka_metadata)
        )
        self.writes.append(rows(received_df, "partition_no", "msg_id", ordered=True))


def test_kafka_send_writes_consecutive_ranges_in_order_and_preserves_message_ids(
    spark, configure
):
    configure({BATCH_BYTES_SETTING: "51200"})
    kafka = FakeKafkaBroker(spark)
    kafka.send(
        "posts",
        spark.range(250).repartition(5).selectExpr("id AS msg_id", "'{}' AS payload"),
    )
    assert len(kafka.writes) == 3
    assert [
        msg_id for write in kafka.writes for msg_id in sorted(row[1] for row in write)
    ] == list(range(250))
    for partition in range(3):
        ids = [
            msg_id
            for write in kafka.writes
            for partition_no, msg_id in write
            if partition_no == partition
        ]
        assert ids and ids == sorted(ids)


def test_kafka_starts_from_consumer_group_offsets(spark):
    options = FakeKafkaBroker(spark).read_options("posts", starts={1: 40})
    assert json.loads(options["startingOffsets"]) == {
        "posts": {"0": -2, "1": 40, "2": -2}
    }

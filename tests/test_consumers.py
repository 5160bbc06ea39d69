"""Tests for the consumers and streaming file ingestion: output rows, rejected messages and recovery."""

import logging
import os
import time

import pytest

from pitchfeed.operators.routes import GEO_CONSUMER, TEAM_CONSUMER, VERIFIED_CONSUMER
from pitchfeed.schemas import POST_FIELDS, VERIFIED_TOPIC
from pitchfeed.sinks import tables
from pitchfeed.sources.exports import WHOLE_FILE_SETTING
from pitchfeed.sources.tables import read_table
from pitchfeed.streaming.consumers import ConsumerGroupOffsets, run_consumer
from pitchfeed.streaming.export_ingest import read_ledger, run_export_ingest
from pitchfeed.streaming.runner import StreamOptions
from tests.awkward import to_csv
from tests.support import crashing, make_df, get_physical_plan, rows

COMMIT_SCHEMA = (
    "group_name string, topic string, partition_no bigint, next_offset bigint"
)


def make_post(name, **fields):
    return {"user_name": name, "text": "words"} | fields


def test_team_consumer_rejects_invalid_messages_with_reason(
    feed, store, options, caplog
):
    caplog.set_level(logging.INFO, "pitchfeed")
    messages_df = feed.send(
        make_post("stored", hashtags="['IPL', 'GoRCB']", text=""),
        "{",
        make_post("a", hashtags="['RCB'"),
        make_post("b", hashtags="['MI']"),
        make_post(None, hashtags="['CSK']", text=None),
        make_post("c", hashtags="['CSK']", text=None),
    )
    report = run_consumer(TEAM_CONSUMER, messages_df, store, options, show=5)

    reasons = ["bad_payload", "bad_list", "no_team_tag", "no_user_name", "no_text"]
    assert rows(store.read(tables.TEAM_MENTIONS), "user_name", "text", "hashtags") == [
        ("stored", "", "[GoRCB]")
    ]
    rejected = rows(store.read(tables.REJECTED_MESSAGES), "msg_id", "reason", "payload")
    assert [row[:2] for row in rejected] == list(enumerate(reasons, 2))
    assert rejected[0][2] == b"{"
    assert (report.stored, report.skipped) == (1, dict.fromkeys(reasons, 1))
    assert min(report.cost) > 0
    assert "hashtags: [GoRCB]" in caplog.text


def test_geo_consumer_resumes_without_data_loss_or_duplicates(feed, store, options):
    delhi = make_post("d", user_location="Delhi")
    mumbai = make_post("m", user_location="Mumbai")
    run_consumer(GEO_CONSUMER, feed.send(delhi), store, options)
    with crashing(options) as crash_options:
        run_consumer(
            GEO_CONSUMER,
            feed.send(mumbai, make_post("p", user_location="Pune")),
            store,
            crash_options,
        )
    report = run_consumer(GEO_CONSUMER, feed.send(delhi), store, options)

    stored = rows(store.read(tables.GEO_LOCATION), "id", "user_name")
    assert [name for _, name in stored] == ["d", "m", "d"]
    assert (report.stored, report.city_totals) == (1, {"Delhi": 2, "Mumbai": 1})
    assert rows(store.read(tables.REJECTED_MESSAGES), "reason") == [("no_city",)]


def test_consumer_group_resumes_from_latest_commit_and_commits_past_invalid_messages(
    spark, feed, store, tmp_path
):
    for next_offset in (3, 2):
        store.append(
            tables.GROUP_OFFSETS,
            make_df(
                spark, [("readers", VERIFIED_TOPIC, 0, next_offset)], COMMIT_SCHEMA
            ),
        )
    feed.send(
        make_post("read before"), make_post("rewound to", user_verified=" true"), "bad"
    )
    feed.send(make_post("uncommitted partition", user_verified="TRUE"), partition_no=1)

    for checkpoint in ("first", "second"):
        run_consumer(
            VERIFIED_CONSUMER,
            feed.stream(),
            store,
            StreamOptions(str(tmp_path / checkpoint)),
            "readers",
        )
        assert rows(
            store.read(tables.VERIFIED_TWEETS), "user_name", "user_verified"
        ) == [
            ("rewound to", False),
            ("uncommitted partition", True),
        ]
    assert rows(store.read(tables.GROUP_OFFSETS), "partition_no", "next_offset") == [
        (0, 2),
        (0, 3),
        (0, 4),
        (1, 5),
    ]


def test_group_offset_filter_is_pushed_down_to_scan(
    spark, store, awkward_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    store.append(
        tables.GROUP_OFFSETS,
        make_df(spark, [("readers", VERIFIED_TOPIC, 0, 40)], COMMIT_SCHEMA),
    )
    unread_df = ConsumerGroupOffsets(store, "readers", VERIFIED_TOPIC).unread(
        read_table(spark, awkward_dir, "topic_messages")
    )
    assert "GreaterThanOrEqual(msg_offset,40)" in get_physical_plan(unread_df)


def test_transcript_lists_each_stored_post_once_with_date_and_running_totals(
    feed, store, options, tmp_path
):
    delhi = make_post("d", user_location="Delhi", date="now")
    mumbai = make_post("m", user_location="Mumbai", text="a\nb")
    transcript_dir = tmp_path / "transcript"
    with crashing(options) as crash_options:
        run_consumer(
            GEO_CONSUMER,
            feed.send(*[delhi] * 30),
            store,
            crash_options,
            transcript=str(transcript_dir),
        )
    run_consumer(
        GEO_CONSUMER,
        feed.send(make_post("nowhere"), mumbai),
        store,
        options,
        transcript=str(transcript_dir),
    )

    lines = [
        line
        for file in transcript_dir.glob("*/*.txt")
        for line in file.read_text().splitlines()
    ]
    delhi_template = "msg_id: {0} | date: now | user_name: d | text: words | city: Delhi | delhi_count: {0} | mumbai_count: 0"
    mumbai_line = "msg_id: 32 | date: null | user_name: m | text: a b | city: Mumbai | delhi_count: 30 | mumbai_count: 1"
    assert sorted(lines) == sorted(
        [*map(delhi_template.format, range(1, 31)), mumbai_line]
    )


@pytest.mark.parametrize("whole_bytes", ["1000", "10"])
def test_export_ingest_loads_each_file_once_regardless_of_age(
    spark, store, options, tmp_path, configure, whole_bytes
):
    configure({WHOLE_FILE_SETTING: whole_bytes})
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    content = to_csv(
        [
            [make_post("a", user_verified="True").get(name) for name in POST_FIELDS],
            ["b"],
        ]
    )
    (export_dir / "first.csv").write_text(content)
    with crashing(options) as crash_options:
        run_export_ingest(spark, str(export_dir), store, crash_options)
    run_export_ingest(spark, str(export_dir), store, options)
    (export_dir / "same again.csv").write_text(content)
    one_month_ago = time.time() - 30 * 86400
    os.utime(export_dir / "same again.csv", (one_month_ago, one_month_ago))
    for _ in range(2):
        run_export_ingest(spark, str(export_dir), store, options)

    assert rows(read_ledger(store)) == [
        ("first.csv", 2, 1, 0, 0),
        ("same again.csv", 2, 1, 0, 0),
    ]
    assert rows(store.read(tables.VERIFIED_TWEETS_BATCH), "user_name") == [
        ("a",),
        ("a",),
    ]

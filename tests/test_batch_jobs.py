"""Tests for the batch job, the publisher and table maintenance."""

import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest

from pitchfeed.jobs import maintenance, publisher
from pitchfeed.jobs.batch_load import LoadCounts, load_posts, run_batch_job
from pitchfeed.jobs.publisher import publish_archive, replay_archive, republish_missing
from pitchfeed.metrics import CostMeter
from pitchfeed.operators.messages import decode
from pitchfeed.schemas import POST_SCHEMA, POST_FIELDS, RAW_TOPIC
from pitchfeed.settings import InvalidSettingError, MissingSettingsError
from pitchfeed.sinks import tables
from pitchfeed.sinks.folders import FolderTable
from pitchfeed.sinks.jdbc import open_store
from pitchfeed.sources.tables import SCHEMAS
from tests.awkward import to_csv
from tests.support import (
    archive,
    at,
    make_df,
    fail_first_task_attempt,
    make_messages_df,
    make_timestamp,
    rows,
    verified,
)

POSTS = [
    verified(
        "all",
        "10:00:00",
        user_verified=" TRUE ",
        user_location="Delhi",
        hashtags="rcb",
        text=None,
    ),
    {
        "user_name": None,
        "user_verified": "yes",
        "user_location": "Mumbai",
        "text": 'a,\n"b"',
    },
    {"user_name": "flagless", "hashtags": "['CSK']"},
    {"user_name": "rejected", "user_verified": "unknown", "hashtags": "['CSK']"},
    {"user_name": "unselected", "user_verified": "unknown"},
]


def make_export_records_df(spark, *files):
    records = [
        post | {"file_id": file_id, "record_no": record_no}
        for file_id, posts in files
        for record_no, post in enumerate(posts, 1)
    ]
    return make_df(spark, records, f"file_id bigint, record_no bigint, {POST_SCHEMA}")


@pytest.mark.parametrize("kind", ["folder", "database"])
def test_batch_job_loads_three_tables_and_records_metrics(spark, tmp_path, kind):
    export_path = tmp_path / "posts.csv"
    export_path.write_text(
        to_csv([[post.get(name) for name in POST_FIELDS] for post in POSTS])
    )
    target = (
        str(tmp_path / "store")
        if kind == "folder"
        else f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    )
    counts, cost = run_batch_job(spark, str(export_path), target)

    store = open_store(spark, target)
    assert counts == LoadCounts(
        rows_read=5,
        verified_rows=1,
        geo_rows=2,
        team_rows=3,
        bad_date_rows=4,
        rejected_rows=1,
    )
    assert rows(
        store.read_together(tables.BATCH_TABLES),
        "table_name",
        "user_name",
        "text",
        "user_verified",
    ) == [
        ("geo_tweets_batch", None, 'a,\n"b"', True),
        ("geo_tweets_batch", "all", None, True),
        ("team_tweets_batch", "all", None, True),
        ("team_tweets_batch", "flagless", None, None),
        ("verified_tweets_batch", "all", None, True),
    ]
    assert rows(store.read(tables.REJECTED_RECORDS), "user_name", "reason") == [
        ("rejected", "bad_user_verified")
    ]
    assert rows(store.read(tables.BATCH_METRICS), *cost._fields) == [cost]
    assert min(cost) > 0


def test_second_load_appends(spark, store):
    for _ in range(2):
        load_posts(archive(spark, POSTS[:1]), store)
    assert set(
        store.row_counts([*tables.BATCH_TABLES, tables.BATCH_METRICS]).values()
    ) == {2}


def test_task_retries_do_not_duplicate_rows_or_counts(spark, store):
    counts, _ = load_posts(
        fail_first_task_attempt(archive(spark, POSTS * 100).repartition(3)), store
    )
    ids = rows(store.read(tables.GEO_TWEETS_BATCH), "id")
    assert (counts.rows_read, counts.geo_rows, counts.rejected_rows) == (500, 200, 100)
    assert len(ids) == len(set(ids)) == 200


def test_load_scans_input_once(spark, store):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    posts_df = archive(spark, POSTS)
    load_posts(posts_df.mapInArrow(count_rows, posts_df.schema), store)
    assert rows_scanned.value == len(POSTS)


def test_batch_job_writes_nothing_when_settings_are_missing(spark, tmp_path):
    with pytest.raises(MissingSettingsError, match="input_folder"):
        run_batch_job(spark, None, str(tmp_path / "store"))
    assert not list(tmp_path.iterdir())


def test_second_publish_continues_message_id_sequence(spark, broker):
    publish_archive(
        archive(spark, [{"row_id": 9, "text": "NaN"}, {"row_id": -2, "text": ""}]),
        broker,
    )
    publish_archive(archive(spark, [{}]), broker)
    assert rows(decode(broker.read(RAW_TOPIC)), "msg_id", "readable", "text") == [
        (1, True, ""),
        (2, True, "NaN"),
        (3, True, None),
    ]


def test_republish_sends_latest_version_of_missing_posts_once(spark, broker):
    sent = verified("sent", "10:00:00")
    missing = verified(None, "10:00:00")
    expired = verified("expired", "09:59:59")
    posts_df = archive(
        spark, [expired, sent, missing, missing | {"user_followers": "2"}]
    )
    publish_archive(archive(spark, [sent | {"user_followers": "1"}]), broker)
    for _ in range(2):
        republish_missing(
            posts_df, broker.read(RAW_TOPIC), broker, since=at("10:00:00")
        )
        topic_rows = rows(
            decode(broker.read(RAW_TOPIC)), "msg_id", "user_name", "user_followers"
        )
        assert topic_rows == [(1, "sent", "1"), (2, None, "2")]


@pytest.mark.parametrize(
    "start",
    [{"since": at("10:00:00")}, {"older_expired": True}],
    ids=["since", "older expired"],
)
def test_republish_finds_missing_posts_by_archive_order_regardless_of_date(
    spark, broker, start
):
    expired = {"user_name": "expired", "date": "never"}
    sent = verified("sent", "10:00:00")
    missing = [
        {"user_name": "bad date", "date": "never"},
        verified("collected late", "08:00:00"),
    ]
    republish_missing(
        archive(spark, [expired, sent, *missing]),
        make_messages_df(spark, [sent]),
        broker,
        **start,
    )
    assert rows(decode(broker.read(RAW_TOPIC)), "msg_id", "user_name") == [
        (1, "bad date"),
        (2, "collected late"),
    ]


def test_republish_rejects_invalid_start_time(spark, broker):
    with pytest.raises(InvalidSettingError, match="not '2022-04-21'"):
        republish_missing(
            archive(spark, []), make_messages_df(spark, []), broker, since="2022-04-21"
        )


def test_cost_meter_counts_each_task_since_creation_once(spark):
    meter = CostMeter(spark)
    assert meter.read_tasks() == (0, 0)
    spark.range(200_000).selectExpr("sha2(string(id), 256)").distinct().count()
    usage = meter.read_tasks()
    assert usage.cpu_seconds > 0.01 and usage.memory_bytes > 2**20
    assert meter.read_tasks() == usage


def test_cost_meter_skips_evicted_stage(spark):
    meter = CostMeter(spark)
    meter._count(2**31 - 1)
    assert meter.read_tasks() == (0, 0)


def test_replay_is_rate_limited_and_publishes_all_posts(spark, broker, monkeypatch):
    delays = []
    monkeypatch.setattr(
        publisher,
        "time",
        SimpleNamespace(sleep=delays.append, monotonic=lambda: sum(delays)),
    )
    posts_df = archive(spark, [{"row_id": -i, "text": str(i)} for i in range(5)])
    replay_archive(posts_df, broker, per_second=0.5, seconds_between=4)
    sent = rows(decode(broker.read(RAW_TOPIC)), "msg_id", "text", "received_at")
    assert [row[:2] for row in sent] == [
        (1, "4"),
        (2, "3"),
        (3, "2"),
        (4, "1"),
        (5, "0"),
    ]
    assert sent[0][2] == sent[1][2] < sent[2][2] == sent[3][2] < sent[4][2]
    assert delays == [0, 4, 4]


def test_typed_archive_is_partitioned_by_date_and_overwritten_on_rerun(
    spark, table_path
):
    posts_df = archive(spark, [{"date": at("23:59:59")}, {"date": "never"}])
    maintenance.write_typed_archive(posts_df, table_path)
    assert rows(
        maintenance.write_typed_archive(posts_df, table_path), "row_id", "event_time"
    ) == [
        (1, make_timestamp("23:59:59")),
        (2, None),
    ]
    assert list(Path(table_path).glob("generation=2/*/event_date=2022-05-01"))


def test_location_deduplication_is_idempotent(spark, table_path):
    stored = [
        (5, "a", "x", "Delhi", make_timestamp("10:00:00")),
        (2, "a", "x", "Delhi", None),
        (3, "A", "x", "Delhi", None),
    ]
    deduped_df = maintenance.write_deduplicated_locations(
        make_df(spark, stored, SCHEMAS["stored_geo_posts"]), table_path
    )
    assert rows(deduped_df) == [
        (2, "a", "x", "Delhi", None, 2),
        (3, "A", "x", "Delhi", None, 1),
    ]
    assert rows(
        maintenance.write_deduplicated_locations(deduped_df, table_path)
    ) == rows(deduped_df)


def test_malformed_messages_are_quarantined_with_raw_payload(spark, table_path):
    maintenance.write_parsed_messages(
        make_messages_df(spark, [{"text": "a"}, b"\xff{", None]), table_path
    )
    quarantine = FolderTable(
        spark, f"{table_path}/quarantine", "msg_id bigint, payload binary"
    )
    assert rows(quarantine.read()) == [(2, b"\xff{"), (3, None)]


def test_city_posts_with_null_user_name_or_text_are_rejected(spark, store):
    posts = [
        {"user_name": "a", "text": "", "user_location": "new delhi"},
        {"user_name": "b", "user_location": "Mumbai"},
        {"text": "x", "user_location": "Mumbai"},
        {"user_name": "c", "text": "x", "user_location": "Pune"},
    ]
    assert maintenance.append_city_posts(archive(spark, posts), store) == 2
    assert rows(store.read(tables.GEO_LOCATION), "user_name", "text", "location") == [
        ("a", "", "Delhi")
    ]
    assert rows(store.read(tables.REJECTED_RECORDS), "reason") == [
        ("no_text",),
        ("no_user_name",),
    ]


def test_merging_same_or_older_exports_is_noop(spark, table_path):
    def make_post(name, followers):
        return {"user_name": name, "user_followers": followers}

    merged = maintenance.MergedArchive(spark, table_path)
    merged.merge_archive(
        archive(
            spark,
            [
                make_post("kept", "1"),
                make_post("kept", "2"),
                make_post("updated", "3"),
                make_post(None, "4"),
            ],
        )
    )
    older = (1, [make_post("updated", "5")])
    newer = (
        2,
        [make_post("updated", "6"), make_post("updated", None), make_post("", "7")],
    )
    for files in ([older, newer], [older, newer], [older]):
        merged.merge_exports(make_export_records_df(spark, *files))
        assert rows(merged.read(), "user_name", "user_followers", "origin") == [
            (None, "4", "archive"),
            ("", "7", "export"),
            ("kept", "2", "archive"),
            ("updated", None, "both"),
        ]


def test_backfill_does_not_double_count_posts(spark, table_path):
    existing = verified("a", "10:00:01")
    untouched = verified("a", "09:00:00")
    count_store = maintenance.WindowCountStore(spark, table_path)
    count_store.open_with(archive(spark, [existing, existing, untouched]))
    for _ in range(2):
        count_store.backfill(
            archive(
                spark, [existing, verified(None, "10:00:09"), verified("a", "10:00:10")]
            )
        )
        assert rows(count_store.read()) == [
            (make_timestamp("09:00:00"), 1, 1),
            (make_timestamp("10:00:00"), 1, 2),
            (make_timestamp("10:00:10"), 0, 1),
        ]

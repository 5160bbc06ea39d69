"""Streaming jobs that maintain tables from a topic, tested across restarts, crashes and late-arriving posts."""

import logging
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pitchfeed.streaming import live_tables, post_flows
from tests.support import FakeTopic, at, crashing, make_timestamp, rows, verified


def test_city_totals_recover_after_crash(feed, table_path, options):
    feed.send({"user_location": "Delhi"}, {"user_location": "Mumbai"})
    with crashing(options) as failing_options:
        live_tables.run_city_totals(feed.stream(), table_path, failing_options)
    feed.send(verified("a", "10:00:00", user_location="delhi"))
    totals = live_tables.run_city_totals(feed.stream(), table_path, options)
    assert rows(totals) == [("Delhi", 2, 1), ("Mumbai", 1, 0)]


def test_city_totals_use_two_state_partitions_and_restore_session_config(
    spark, feed, table_path, options
):
    original_conf = spark.conf.getAll
    live_tables.run_city_totals(
        feed.send({"user_location": "Delhi"}), table_path, options
    )
    assert len(list(Path(options.checkpoint).glob("city-totals/state/0/[0-9]*"))) == 2
    assert spark.conf.getAll == original_conf


def test_running_totals_recover_after_crash(feed, table_path, options):
    delhi = {"user_location": "Delhi"}
    mumbai = {"user_location": "Mumbai"}
    with crashing(options) as failing_options:
        post_flows.run_running_totals(
            feed.send(delhi, mumbai), table_path, failing_options
        )
    feed.send({"user_location": "Pune"})
    totals = post_flows.run_running_totals(
        feed.send(mumbai, delhi), table_path, options
    )
    assert rows(totals) == [
        (1, "Delhi", 1, 0),
        (2, "Mumbai", 1, 1),
        (4, "Mumbai", 1, 2),
        (5, "Delhi", 2, 2),
    ]


def test_late_post_is_counted_without_overwriting_profile(feed, table_path, options):
    first_post = verified("a", "10:00:00", user_location="Delhi")
    latest_post = verified("a", "10:00:00")
    with crashing(options) as failing_options:
        live_tables.run_author_profiles(
            feed.send(first_post, latest_post), table_path, failing_options
        )
    profiles = live_tables.run_author_profiles(
        feed.send(first_post | {"date": at("09:00:00")}), table_path, options
    )
    assert rows(profiles, "user_name", "last_seen", "user_location", "posts") == [
        ("a", make_timestamp("10:00:00"), None, 3)
    ]


def test_late_post_merges_two_sessions(feed, table_path, options):
    def run_sessions(*event_times):
        messages = feed.send(*[verified("a", event_time) for event_time in event_times])
        return rows(
            live_tables.run_author_sessions(messages, table_path, options),
            "first_post",
            "posts",
        )

    session_starts = ("10:00:00", "11:00:00", "11:30:01")
    assert run_sessions(*session_starts) == [
        (make_timestamp(event_time), 1) for event_time in session_starts
    ]
    assert run_sessions("10:30:00") == [
        (make_timestamp("10:00:00"), 3),
        (make_timestamp("11:30:01"), 1),
    ]


def test_late_post_updates_trending_tags_for_next_hour(feed, table_path, options):
    def run_trending(event_time, hashtags):
        messages = feed.send(verified("a", event_time, hashtags=hashtags))
        return rows(live_tables.run_trending_tags(messages, table_path, options))

    run_trending("11:00:00", "['b', 'A', 'a']")
    assert run_trending("10:59:59", "['b']") == [
        (make_timestamp("10:00:00"), 1, "b", 1, 0),
        (make_timestamp("11:00:00"), 1, "a", 1, 0),
        (make_timestamp("11:00:00"), 2, "b", 1, 1),
    ]


def test_hourly_distinct_authors_are_estimated_across_batches(
    feed, table_path, options
):
    for author_ids in (range(6000), range(3000, 9000)):
        messages = feed.send(
            *[verified(f"fan{i}", "10:30:00") for i in author_ids],
            verified(None, "11:00:00"),
        )
        hourly_df = live_tables.run_verified_authors(messages, table_path, options)
    assert rows(hourly_df) == [
        (make_timestamp("10:00:00"), 12_000, pytest.approx(9000, rel=0.05)),
        (make_timestamp("11:00:00"), 2, 0),
    ]


def test_deduplicates_across_restarts_regardless_of_json_formatting(
    feed, table_path, options
):
    post_flows.run_distinct_posts(
        feed.send({"text": "é", "user_friends": 12}, {}), table_path, options
    )
    duplicates = ['{"user_friends":"12", "lang": "fr", "text":"é"}', '{"text": NaN}']
    feed.send(*duplicates, {"text": "é", "user_friends": 12.0})
    distinct_df = post_flows.run_distinct_posts(feed.stream(), table_path, options)
    assert rows(distinct_df, "text", "user_friends") == [
        (None, None),
        ("é", "12"),
        ("é", "12.0"),
    ]


def test_deduplication_keeps_one_state_row_per_distinct_post(
    feed, table_path, options, caplog
):
    caplog.set_level(logging.INFO, "pitchfeed")
    post_flows.run_distinct_posts(
        feed.send(*[{"text": "resent"}] * 500, {"text": "other"}), table_path, options
    )
    assert " 2 rows of state" in caplog.text


def test_late_post_triggers_burst_after_crash(feed, table_path, options):
    team_post = verified("a", "10:00:05", hashtags="rcb")
    with crashing(options) as failing_options:
        live_tables.run_team_bursts(
            feed.send(team_post, team_post), table_path, failing_options
        )
    assert (
        rows(
            live_tables.run_team_bursts(
                feed.send(team_post | {"date": at("23:00:00")}), table_path, options
            )
        )
        == []
    )
    bursts = live_tables.run_team_bursts(feed.send(team_post), table_path, options)
    assert rows(bursts, "team", "burst_start", "posts") == [
        ("RCB", make_timestamp("10:00:00"), 3)
    ]


def corrupt_day_partition(base_dir, day):
    """Corrupt the Parquet files in a day partition so that any job that reads it fails."""
    files = list(
        Path(base_dir).rglob(
            f"day={(make_timestamp('00:00:00', day) - datetime(1970, 1, 1)).days}/*/*.parquet"
        )
    )
    assert files
    for file in files:
        file.write_bytes(b"spoilt")


def test_trending_tags_prune_day_partitions(feed, table_path, options):
    def run_trending(*dates):
        messages = feed.send(*[{"date": date, "hashtags": "['a']"} for date in dates])
        return rows(
            live_tables.run_trending_tags(messages, table_path, options),
            "posts",
            "previous_posts",
        )

    run_trending(at("10:00:00", "2022-04-01"), at("23:59:59", "2022-04-30"))
    corrupt_day_partition(table_path, "2022-04-01")
    assert run_trending(at("00:00:00"), at("00:00:00")) == [(1, 0), (1, 0), (2, 1)]


def test_stream_join_prunes_day_partitions_and_recovers_after_crash(
    spark, feed, tmp_path, table_path, options
):
    post = verified("a", "10:00:00", user_location="Delhi")
    team_feed = FakeTopic(spark, tmp_path / "team")
    feed.send(post, received_at=make_timestamp("10:00:00", "2022-04-01"))
    feed.send(*[post] * 1500, received_at=make_timestamp("23:59:30", "2022-04-30"))
    post_flows.run_city_team_pairs(
        feed.stream(), team_feed.stream(), table_path, options
    )
    corrupt_day_partition(options.checkpoint, "2022-04-01")
    team_feed.send(post, post, received_at=make_timestamp("00:00:30"))
    with crashing(options) as failing_options:
        post_flows.run_city_team_pairs(
            feed.stream(), team_feed.stream(), table_path, failing_options
        )
    pairs = post_flows.run_city_team_pairs(
        feed.stream(), team_feed.stream(), table_path, options
    )
    assert rows(pairs, "geo_msg_id", "team_msg_id") == [
        (geo_id, team_id) for geo_id in range(2, 1502) for team_id in (1, 2)
    ]


def test_stream_join_matches_across_batches_within_one_minute(
    spark, feed, tmp_path, table_path, options
):
    post = verified("a", "10:00:00", user_location="Delhi")
    team_feed = FakeTopic(spark, tmp_path / "team")
    run_join = partial(post_flows.run_city_team_pairs, path=table_path, options=options)
    feed.send(post, received_at=make_timestamp("12:00:00"))
    for arrival_time in ("11:58:59", "11:59:00"):
        team_feed.send(post, received_at=make_timestamp(arrival_time))
    run_join(feed.stream(), team_feed.stream())
    for arrival_time in ("12:01:00", "12:01:01"):
        team_feed.send(
            post,
            post | {"text": "other words"},
            received_at=make_timestamp(arrival_time),
        )
    pairs = run_join(feed.stream(), team_feed.stream())
    assert rows(pairs, "geo_msg_id", "team_msg_id", "city") == [
        (1, 2, "Delhi"),
        (1, 3, "Delhi"),
    ]


@pytest.mark.parametrize(
    ("job", "rows_per_post"),
    [
        (live_tables.run_team_sliding_counts, 5),
        (live_tables.run_verified_authors, 1),
        (live_tables.run_author_sessions, 1),
        (live_tables.run_trending_tags, 1),
    ],
)
def test_expired_windows_remain_in_table_and_ignore_late_posts(
    feed, table_path, options, job, rows_per_post
):
    old_post, new_post = (
        verified("a", event_time, hashtags="['RCB']")
        for event_time in ("08:00:00", "12:00:00")
    )
    for _ in range(2):
        table = job(
            feed.send(old_post, new_post), table_path, options, max_disorder="1 hour"
        )
    assert rows(table, "posts") == [(1,)] * rows_per_post + [(2,)] * rows_per_post


def test_deduplication_state_expires_after_watermark(feed, table_path, options):
    for text, arrival_time in [
        ("resent", "10:00:00"),
        ("resent", "10:05:00"),
        ("other", "11:00:00"),
        ("resent", "11:01:00"),
    ]:
        messages = feed.send({"text": text}, received_at=make_timestamp(arrival_time))
        distinct_df = post_flows.run_distinct_posts(
            messages, table_path, options, max_disorder="10 minutes"
        )
    assert rows(distinct_df, "text") == [("other",), ("resent",), ("resent",)]

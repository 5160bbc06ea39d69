"""Test each report against hand-calculated results on small inputs. All posts and names are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from pitchfeed.plans.catalog import discover_plans
from pitchfeed.schemas import (
    GEO_TOPIC,
    POST_FIELDS,
    RAW_TOPIC,
    TEAM_TOPIC,
    VERIFIED_TOPIC,
)
from tests.awkward import to_csv, write_tables
from tests.support import (
    assert_same_rows,
    at,
    make_message,
    make_timestamp,
    rows,
    verified,
)

MAY_1 = date(2022, 5, 1)
EXAMPLES = {}


def register_example(name, expected, columns=(), **tables):
    EXAMPLES[name] = (tables, columns, expected)


def make_post(name=None, clock="10:00:00", day="2022-05-01", **fields):
    return {
        "user_name": name,
        "date": clock and at(clock, day),
        "text": "words",
    } | fields


def numbered(*posts):
    return [{"row_id": row_id} | post for row_id, post in enumerate(posts, 1)]


def topic(*payloads, **columns):
    return [
        make_message(msg_id, payload, **columns)
        for msg_id, payload in enumerate(payloads, 1)
    ]


def make_message_at_offset(msg_id, partition, offset, clock, payload=None):
    return make_message(
        msg_id,
        payload,
        topic=GEO_TOPIC,
        partition_no=partition,
        msg_offset=offset,
        received_at=make_timestamp(clock),
    )


BACKLOG = [
    make_message_at_offset(1, 0, 10, "10:00:00", "ab"),
    make_message_at_offset(2, 0, 11, "10:00:59"),
    make_message_at_offset(3, 0, 15, "10:01:00", "é"),
    make_message_at_offset(4, 1, 7, "10:03:00"),
    make_message_at_offset(5, 0, 16, "10:01:59"),
]
COMMITS = [
    (1, "readers", GEO_TOPIC, 0, 16, make_timestamp("10:02:00")),
    (2, "readers", GEO_TOPIC, 0, 11, make_timestamp("10:05:00")),
    (3, "readers", GEO_TOPIC, 0, 11, make_timestamp("10:06:00")),
    (4, "done", GEO_TOPIC, 1, 8, make_timestamp("10:03:30")),
]
CONSUMER_LAG_TABLES = {"topic_messages": BACKLOG, "group_offsets": COMMITS}
register_example(
    "consumer_lag",
    [
        ("done", GEO_TOPIC, 0, None, 4, make_timestamp("10:00:00")),
        ("done", GEO_TOPIC, 1, 8, 0, None),
        ("readers", GEO_TOPIC, 0, 11, 3, make_timestamp("10:00:59")),
        ("readers", GEO_TOPIC, 1, None, 1, make_timestamp("10:03:00")),
    ],
    **CONSUMER_LAG_TABLES,
)
register_example(
    "consumer_rewinds",
    [(2, 16, 11, 2)],
    ["commit_id", "from_offset", "next_offset", "messages_again"],
    **CONSUMER_LAG_TABLES,
)
register_example(
    "consumer_reading_delay",
    [
        ("done", GEO_TOPIC, MAY_1, 1, 1, 30.0, 30),
        ("readers", GEO_TOPIC, MAY_1, 4, 3, (120 + 61 + 60) / 3, 120),
    ],
    **CONSUMER_LAG_TABLES,
)
register_example(
    "topic_offset_gaps",
    [(0, 12, 14, 3, make_timestamp("10:00:59"), make_timestamp("10:01:00"))],
    raw_messages=BACKLOG,
)
register_example(
    "topic_partition_load",
    [
        (GEO_TOPIC, 0, 4, 4, 2, make_timestamp("10:00:00"), 0.8),
        (GEO_TOPIC, 1, 1, 0, 1, make_timestamp("10:03:00"), 0.2),
        (RAW_TOPIC, 0, 1, 2, 1, make_timestamp("10:00:00"), 1.0),
    ],
    topic_messages=BACKLOG,
    raw_messages=BACKLOG[:1],
)

VERIFIED_DELHI_POST = verified("a", "10:00:00", user_location="Delhi")
register_example(
    "topic_routing_audit",
    [
        (GEO_TOPIC, 4, 1, 1, 1, 0),
        (TEAM_TOPIC, 0, 0, 0, 0, 0),
        (VERIFIED_TOPIC, 0, 0, 0, 0, 1),
    ],
    topic_messages=topic(
        VERIFIED_DELHI_POST,
        VERIFIED_DELHI_POST,
        make_post(user_location="Pune"),
        "{",
        topic=GEO_TOPIC,
    ),
)
register_example(
    "window_count_revisions",
    [("w", 4, 3, 1, 2, 3, make_timestamp("10:00:03"))],
    window_messages=[
        make_message(
            second,
            {"start_time": "w", "count": count},
            received_at=make_timestamp(f"10:00:0{second}"),
        )
        for second, count in enumerate([1, 3, 2, 2, None], 1)
    ],
)

# When the last two posts arrive, the max verified event time is 10:01:10: exactly 60s and 50s past their window ends.
OUT_OF_ORDER_MESSAGES = topic(
    verified("first", "10:01:10"),
    make_post("crowd", "11:00:00"),
    verified(None, "10:00:09"),
    verified("b", "10:00:10"),
)
register_example(
    "late_verified_posts",
    [(3, None, make_timestamp("10:00:09"), make_timestamp("10:01:10"), 61)],
    raw_messages=OUT_OF_ORDER_MESSAGES,
)
register_example(
    "lateness_limit_losses",
    [
        (10, 3, 2, 2 / 3, 2),
        (60, 3, 1, 1 / 3, 1),
        *[(limit, 3, 0, 0.0, 0) for limit in (300, 3600, 21600, 86400)],
    ],
    raw_messages=OUT_OF_ORDER_MESSAGES,
)
register_example(
    "payload_member_drift",
    [
        (MAY_1, "lang", "array", 1, False),
        (MAY_1, "text", "null", 2, True),
        (MAY_1, "text", "number", 1, True),
    ],
    raw_messages=topic(
        '{"text": NaN}',
        {"text": None, "lang": [{"text": "a"}]},
        {"text": 1.5},
        '{"text": "cut',
    ),
)
register_example(
    "arrival_delay_by_hour",
    [(make_timestamp("12:00:00"), 4, 1, 0, 61, 61)],
    raw_messages=topic(
        *[
            make_post(clock=event_time)
            for event_time in ("12:00:05", "12:00:00", "11:59:00", "11:58:59", None)
        ]
    ),
)
register_example(
    "archive_topic_reconcile",
    [(MAY_1, 1, 1, 1, 1, 2)],
    tweets=numbered(
        make_post(), make_post(), make_post("kept"), make_post("undated", None)
    ),
    raw_messages=topic(make_post(), *[make_post("Kept")] * 3, "{"),
)

EXPECTED_FIELD_PROFILES = {
    "user_name": (1, 2, 2, 1, 0),
    "user_friends": (0, 1, 3, 4, 2),
    "date": (1, 0, 2, 19, 1),
    "text": (1, 0, 1, 2, 0),
}
register_example(
    "field_quality_profile",
    [
        (field, *EXPECTED_FIELD_PROFILES.get(field, (3, 0, 0, None, 0)))
        for field in POST_FIELDS
    ],
    tweets=numbered(
        make_post("", user_friends="12.0", text="é🏏"),
        make_post(" ", day="2022-02-30", user_friends="-1", text="é🏏"),
        {"user_friends": ""},
    ),
)
EXPECTED_INFERRED_TYPES = [
    (2, "boolean"),
    (2, "long"),
    (2, "double"),
    (1, "timestamp"),
    (2, "string"),
    *[(0, "string")] * 8,
]
register_example(
    "csv_type_inference",
    [
        ("a.csv", field, *inferred)
        for field, inferred in zip(POST_FIELDS, EXPECTED_INFERRED_TYPES)
    ],
    tweet_files=[
        (
            1,
            "a.csv",
            to_csv(
                [
                    ["TRUE", -1, 1, at("10:00:00"), 1],
                    ["false", "9" * 18, "9" * 19, "", " 1"],
                ]
            ),
        )
    ],
)

register_example(
    "author_status_history",
    [
        (
            "a",
            1,
            "Delhi",
            False,
            make_timestamp("09:00:00"),
            make_timestamp("10:00:00"),
            2,
        ),
        (
            "a",
            2,
            "Other",
            True,
            make_timestamp("10:00:00"),
            make_timestamp("10:00:00"),
            1,
        ),
        ("a", 3, "Delhi", False, make_timestamp("10:00:00"), None, 1),
    ],
    tweets=numbered(
        make_post("a", user_location="Delhi"),
        verified("a", "10:00:00"),
        make_post("a", user_location="new delhi"),
        make_post("a", "09:00:00", user_location="Delhi"),
        make_post("a", None),
        make_post(None),
    ),
)
register_example(
    "author_allegiance",
    [("a", 2, 1, 1, "RCB", 2), ("b", 0, 0, 1, "split", 0)],
    tweets=numbered(
        *[
            make_post("a", hashtags=tags)
            for tags in ("RCB", "rcb csk", "csk", None, "ArcBall")
        ],
        make_post("b", hashtags="rcbcsk"),
        make_post(None, hashtags="rcb"),
    ),
)
register_example(
    "top_verified_authors",
    [(MAY_1, 1, "B", 2, 2, 0.4), (MAY_1, 2, "a", 2, 1, 0.4)],
    tweets=numbered(
        *[verified("a", event_time) for event_time in ("10:00:00", "10:00:09")],
        *[verified("B", event_time) for event_time in ("10:00:09", "10:00:10")],
        verified(None, "23:59:59"),
        make_post("crowd"),
    ),
)
register_example(
    "follower_growth",
    [("a", 10, 4, 30, -6, -12.0), ("b", 1, 2, 2, 1, None)],
    tweets=numbered(
        make_post("a", "12:00:00", user_followers="4"),
        verified("a", "06:00:00", user_followers="30.0"),
        make_post("a", "00:00:00", user_followers="10"),
        make_post("a", "23:00:00", user_followers="3.4K"),
        *[verified("b", "10:00:00", user_followers=count) for count in "12"],
        verified("c", "10:00:00"),
        make_post("c", user_followers="5"),
    ),
)
register_example(
    "weekly_fan_retention",
    [
        ("RCB", date(2022, 4, 25), 0, 2, 2, 1.0),
        ("RCB", date(2022, 4, 25), 2, 1, 2, 0.5),
        ("CSK", date(2022, 5, 9), 0, 1, 1, 1.0),
    ],
    tweets=numbered(
        *[
            make_post(name, "23:59:59", hashtags="rcb")
            for name in ("a", "a", "b", None)
        ],
        make_post("a", "00:00:00", "2022-05-09", hashtags="rcb csk"),
    ),
)
register_example(
    "shared_user_names",
    [("a", 2, 3, 2 / 3)],
    tweets=numbered(
        *[
            make_post("a", user_created=created)
            for created in (at("01:00:00"), at("01:00:00"), at("02:00:00"), "long ago")
        ],
        *[make_post("b", user_created=created) for created in (at("01:00:00"), None)],
    ),
)
register_example(
    "rapid_posters",
    [("a", 4, 3, make_timestamp("10:00:30"))],
    tweets=numbered(
        *[
            make_post("a", event_time)
            for event_time in ("10:00:30", "10:01:00", "10:01:29", "10:01:30")
        ],
        *[
            make_post("b", event_time)
            for event_time in ("10:00:00", "10:00:00", "10:01:00")
        ],
        *[make_post(None)] * 3,
    ),
)

# Three posts exactly meet the burst threshold (5x the mean) when the previous 30 windows total 18 posts, but not 21.
BURST_POSTS = [
    make_post(clock=event_time, hashtags="rcb")
    for event_time, count in [
        ("09:00:00", 2),
        ("10:00:09", 18),
        ("10:00:10", 3),
        ("10:05:00", 3),
        ("10:05:10", 3),
    ]
    for _ in range(count)
]
EXPECTED_BURSTS = [
    (
        "RCB",
        make_timestamp("10:00:00"),
        make_timestamp("10:00:20"),
        21,
        18,
        make_timestamp("10:00:00"),
    ),
    (
        "RCB",
        make_timestamp("10:05:10"),
        make_timestamp("10:05:20"),
        3,
        3,
        make_timestamp("10:05:10"),
    ),
]
register_example(
    "stream_team_bursts", EXPECTED_BURSTS, raw_messages=topic(*reversed(BURST_POSTS))
)

register_example(
    "top_team_tags_by_city",
    [
        (MAY_1, "Delhi", 1, "rcb", 2, 1),
        (MAY_1, "Delhi", 2, " rcb", 1, 0),
        (MAY_1, "Delhi", 3, "gocsk", 1, 1),
    ],
    tweets=numbered(
        make_post(
            "a", user_location="Delhi", hashtags="['RCB', 'rcb', 'GoCSK', 'IPL']"
        ),
        make_post(None, user_location="Delhi", hashtags="['RCB', ' RCB',]"),
        make_post("b", user_location="Delhi", hashtags="['RCB'"),
        make_post("c", hashtags="['RCB']"),
    ),
)
register_example(
    "tag_team_leaning",
    [
        ("csk", True, 0.0, 1.0),
        ("ipl", False, 2 / 3, 1 / 3),
        ("rcb", True, 1.0, 0.0),
        ("rcbvcsk", True, 0.5, 0.5),
        ("solo", False, 0.0, 0.0),
    ],
    tweets=numbered(
        *[
            make_post(hashtags=tags)
            for tags in ("['IPL', 'RCB']", "['ipl', 'rcb', '']", "['IPL', 'CSK']")
        ],
        *[make_post(hashtags=tags) for tags in ("['solo']", "['RCBvCSK']")],
    ),
)
register_example(
    "retweet_reach",
    [("asha", "six!", 3, 1, 1, 1), ("b", "RT @asha: six!", 1, 1, 0, None)],
    tweets=numbered(
        *[make_post("Asha", text="six!")] * 2,
        verified("b", "10:00:00", text="RT @ASHA: six!"),
        *[make_post(name, text="RT @Asha: six!") for name in ("b", None)],
        make_post("c", text="RT @b: RT @asha: six!"),
        make_post("d", text="RT @asha:six!"),
    ),
)
register_example(
    "copied_text_campaigns",
    [("go team", 3, 4, 1, 2)],
    tweets=numbered(
        make_post("z", text="RT @a: go team"),
        make_post("a", text=" GO\n team", hashtags="rcb"),
        *[make_post(name, text="go team") for name in ("A", "", None)],
        *[make_post(name, text="only two") for name in ("a", "a", "b", None)],
        *[make_post(name, text=" ") for name in "abc"],
    ),
)

UNEVEN_POSTS = numbered(
    make_post("a", user_verified=" true ", hashtags="rcb"),
    make_post(None, user_verified=" true ", user_location="Delhi", hashtags="[rcb]"),
    make_post("b", None, user_location="Mumbai", hashtags="['CSK']"),
    make_post("c"),
)
register_example(
    "batch_stream_rule_gap",
    [
        (1, "team", "no_brackets"),
        (1, "verified", "stored_false"),
        (2, "geo", "missing_field"),
        (2, "team", "bad_list"),
        (2, "verified", "missing_field"),
    ],
    tweets=UNEVEN_POSTS,
)
register_example(
    "batch_stream_cost_comparison",
    [("batch", 4, 2, 2, 3), ("streaming", 4, 1, 1, 1)],
    ["route", "rows_read", "verified_rows", "geo_rows", "team_rows"],
    tweets=UNEVEN_POSTS,
)
register_example(
    "run_metrics",
    [(4, 2, 2, 3, 1, 3)],
    [
        "rows_read",
        "verified_rows",
        "geo_rows",
        "team_rows",
        "bad_date_rows",
        "history_rows",
    ],
    tweets=UNEVEN_POSTS,
    batch_metrics=[{"id": 1}, {"id": 7}],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the plans concurrently, since small jobs spend most of their time waiting to be scheduled."""
    plans = discover_plans()
    input_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), EXAMPLES[name][0])
        for name in EXAMPLES
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda plan_name: plans[plan_name]
                .run(spark, input_dirs[plan_name])
                .toArrow(),
                name,
            )
            for name in EXAMPLES
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_expected_rows(name, results):
    _, columns, expected = EXAMPLES[name]
    assert_same_rows(rows(results[name].result(), *columns), expected)


def test_appended_geo_posts_are_flagged_and_get_higher_ids_than_existing_rows(
    spark, tmp_path
):
    existing_rows = [
        (90, "old", "x", "Delhi", None),
        (-3, "older", "y", "Mumbai", None),
    ]
    input_dir = write_tables(
        tmp_path,
        {"stored_geo_posts": existing_rows, "tweets": UNEVEN_POSTS + UNEVEN_POSTS},
    )
    stored_rows = rows(discover_plans()["geo_table_append"].run(spark, input_dir))
    assert stored_rows[:2] == [
        (-3, "older", "y", "Mumbai", False),
        (90, "old", "x", "Delhi", False),
    ]
    assert [row[1:] for row in stored_rows[2:]] == [("b", "words", "Mumbai", True)] * 2
    assert 90 < stored_rows[2][0] < stored_rows[3][0]


def test_live_counts_are_bounded_by_on_time_and_total_counts(spark, awkward_dir):
    def run_plan(name):
        return discover_plans()[name].run(spark, awkward_dir)

    live_counts = {
        str(start): count for start, count in rows(run_plan("stream_windows_late_drop"))
    }
    total_counts = dict(rows(run_plan("stream_window_job"), "start_time", "count"))
    late_window_starts = [
        f"{str(event_time)[:-1]}0"
        for (event_time,) in rows(run_plan("late_verified_posts"), "event_time")
    ]
    assert live_counts.keys() <= total_counts.keys()
    assert all(
        total - late_window_starts.count(start) <= live_counts.get(start, 0) <= total
        for start, total in total_counts.items()
    )
    assert sum(live_counts.values()) < sum(total_counts.values())

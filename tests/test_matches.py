"""Schedule inference and the match report, checked against hand-computed results. All posts are synthetic."""

from datetime import date

import pytest

from pitchfeed.jobs.match_report import report_matches
from pitchfeed.operators.matches import explode_team_pairs, infer_schedule
from pitchfeed.sources.tables import SCHEMAS
from tests.support import archive, at, make_df, make_timestamp, rows, verified


def make_watchlist_df(spark, *more_teams):
    terms = [
        ("team", label, None) for label in ("RCB", "RCB", "CSK", "MI", *more_teams)
    ] + [("city", "Delhi", "delhi")]
    return make_df(
        spark,
        [(term_id, *term) for term_id, term in enumerate(terms)],
        SCHEMAS["watch_terms"],
    )


@pytest.mark.parametrize("more_teams", [0])
def test_team_pair_requires_two_distinct_teams_separated_by_vs(spark, more_teams):
    tags = [
        "['rcbVScsk', 'CSKvsRCB']",
        "RCBvsMIvsCSK",
        "['RCBvsX', 'YvsCSK']",
        "RCBvsRCB",
        "RCBvsDelhi",
        None,
    ]
    posts = archive(spark, [{"hashtags": text} for text in tags])
    pairs = explode_team_pairs(
        posts, make_watchlist_df(spark, *[f"T{i}" for i in range(more_teams)])
    )
    assert rows(pairs, "row_id", "team_a", "team_b") == [
        (1, "CSK", "RCB"),
        (2, "CSK", "MI"),
        (2, "MI", "RCB"),
    ]


def test_match_day_is_first_day_of_local_peak_reaching_ten_percent_of_max(spark):
    daily_counts = {1: 3, 2: 20, 3: 20, 4: 5, 6: 2, 8: 1}
    times = [
        at("12:00:00", f"1969-12-0{day}")
        for day, count in daily_counts.items()
        for _ in range(count)
    ] + ["soon"] * 99
    posts = archive(spark, [{"date": time, "hashtags": "MIvsCSK"} for time in times])
    assert rows(infer_schedule(posts, make_watchlist_df(spark))) == [
        (date(1969, 12, 2), "CSK", "MI", 20, make_timestamp("09:00:00", "1969-12-02")),
        (date(1969, 12, 6), "CSK", "MI", 2, make_timestamp("09:00:00", "1969-12-06")),
    ]


def test_match_window_spans_midnight_and_counts_all_posts_before_its_end(
    spark, table_path
):
    times = [at("23:10:00"), at("23:10:09"), at("01:59:59", "2022-05-02")]
    tagged_posts = [
        {"user_name": "fan", "date": time, "hashtags": "['RCBvsCSK']"} for time in times
    ]
    other_posts = [
        verified("early", "21:59:59"),
        verified("Fan", "22:00:00"),
        {"date": at("22:00:09")},
    ]
    other_posts.append({"user_name": "late", "date": at("02:00:00", "2022-05-02")})
    report = report_matches(
        archive(spark, tagged_posts + other_posts), make_watchlist_df(spark), table_path
    )
    start = make_timestamp("22:00:00")
    assert rows(report) == [
        (date(2022, 5, 1), "CSK", "RCB", 2, start, 5, 2, 1, start, 2)
    ]
    assert rows(spark.read.parquet(table_path), "play_start", "team_a", "team_b") == [
        (start, "CSK", "RCB")
    ]

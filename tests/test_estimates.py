"""Tests comparing sketches and samples with exact results on inputs large enough to trigger approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pitchfeed.operators import sketches
from pitchfeed.operators.archive import sample_by_city
from pitchfeed.workspace import materialize
from tests.support import archive, at, rows


def generate_posts_df(spark, count, **column_exprs):
    """Generate ``count`` posts with columns defined by SQL expressions over ``row_id``."""
    return (
        spark.range(count)
        .toDF("row_id")
        .withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})
    )


def approx_count(expected, tolerance_base=None):
    return pytest.approx(expected, abs=max(0.05 * (tolerance_base or expected), 2))


def test_rolling_reach_is_estimated_from_compact_sketches(spark):
    days = [0, 1, 2, 8, 9]
    posts_per_day = 30_000
    new_authors_per_day = 10_000
    posts_df = generate_posts_df(
        spark,
        len(days) * posts_per_day,
        day=f"array{tuple(days)}[row_id % {len(days)}]",
        user_name=f"string(day * {new_authors_per_day} + row_id div {len(days)})",
        date="concat(date '2022-04-01' + day, ' 23:59:59')",
        hashtags="'rcb'",
    )
    sketches_df = materialize(sketches.build_daily_team_sketches(posts_df), "summaries")
    assert all(len(sketch) < 17_000 for (sketch,) in rows(sketches_df, "authors"))

    def count_distinct_authors(*window_days):
        return len(
            {
                day * new_authors_per_day + i
                for day in window_days
                for i in range(posts_per_day)
            }
        )

    assert rows(sketches.estimate_rolling_reach(sketches_df)) == [
        (
            "RCB",
            date(2022, 4, 1) + timedelta(day),
            posts_per_day,
            approx_count(posts_per_day),
            approx_count(
                count_distinct_authors(
                    *[window_day for window_day in days if day - 7 < window_day <= day]
                )
            ),
        )
        for day in days
    ]


def test_reach_counts_empty_user_name_and_excludes_null(spark):
    posts = [
        {"user_name": name, "date": at("10:00:00"), "hashtags": "csk"}
        for name in ("", "", "a", "A", None)
    ]
    reach_df = sketches.estimate_rolling_reach(
        sketches.build_daily_team_sketches(archive(spark, posts))
    )
    assert rows(reach_df) == [("CSK", date(2022, 5, 1), 4, 3, 3)]


def test_finds_frequent_tags_in_long_tailed_distribution(spark):
    count = 100_000
    common_tag_expr = "CASE WHEN row_id < 30000 THEN 'Hot' WHEN row_id < 31000 THEN 'just' WHEN row_id < 31790 THEN 'under' END"
    posts_df = generate_posts_df(
        spark,
        count,
        hashtags=f"""format_string('["own%d", "%s"]', row_id, coalesce({common_tag_expr}, concat('x', row_id)))""",
    )
    total_tags = 2 * count
    assert rows(sketches.estimate_frequent_tags(posts_df)) == [
        ("hot", pytest.approx(30_000, abs=0.001 * total_tags), total_tags),
        ("just", pytest.approx(1000, abs=0.001 * total_tags), total_tags),
    ]


def test_quantiles_are_input_values_within_rank_tolerance(spark):
    posts_df = generate_posts_df(
        spark,
        200_000,
        user_followers="if(row_id % 50 = 1, 'n/a', string(bigint(exp(pmod(hash(row_id), 100000) / 6000))))",
        user_location="if(row_id < 3, 'Delhi', NULL)",
        user_verified="string(NULL)",
    )
    estimates = rows(sketches.estimate_follower_quantiles(posts_df))
    assert [row[:3] for row in estimates] == [
        ("Delhi", False, 2),
        ("Other", False, 195_998),
    ]
    for city, _, count, *quantiles in estimates:
        city_df = posts_df.filter(col("user_location").isNull() == (city == "Other"))
        sorted_values = sorted(
            int(value)
            for (value,) in rows(city_df, "user_followers", ordered=True)
            if value != "n/a"
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(sorted_values, value) + 1
            max_rank = bisect_right(sorted_values, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_city_sample_is_stratified_unbiased_and_deterministic(spark):
    location_expr = (
        "CASE WHEN row_id % 1000 = 0 THEN 'Delhi' WHEN row_id % 2 = 0 THEN 'Mumbai' END"
    )
    posts_df = generate_posts_df(
        spark,
        20_000,
        user_location=location_expr,
        user_name="'same'",
        text="string(NULL)",
    )
    sample = rows(sample_by_city(posts_df), "row_id", "city", "weight")
    assert sample == rows(
        sample_by_city(posts_df.repartition(7)), "row_id", "city", "weight"
    )
    assert len({row_id for row_id, _, _ in sample}) == len(sample)
    assert Counter(row[1:] for row in sample) == {
        ("Delhi", 1.0): 20,
        ("Mumbai", 19.96): 500,
        ("Other", 20.0): 500,
    }
    for city in ("Mumbai", "Other"):
        assert (
            200
            <= sum(
                row_id < 10_000
                for row_id, sampled_city, _ in sample
                if sampled_city == city
            )
            <= 300
        )

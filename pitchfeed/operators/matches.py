"""Infer the match schedule from hashtags such as ``RCBvsCSK`` and compute audience metrics for each match.

Posts are pre-aggregated to hourly counts before grouping by team pair, so group sizes are bounded by the time range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    date_from_unix_date,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    lower,
    max_by,
    sequence,
    stack,
    struct,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
    zeroifnull,
)

from pitchfeed.functions.fields import is_verified
from pitchfeed.functions.times import DAY, HOUR, period_number
from pitchfeed.operators.columns import with_event_time
from pitchfeed.operators.groups import broadcast_if_small
from pitchfeed.operators.watchlist import Watchlist
from pitchfeed.operators.windows import WINDOW_SECONDS

PLAY_HOURS = 4

_TEAM_PAIR_COLUMNS = ["team_a", "team_b"]
_VERSUS = "vs"
_BEFORE, _AFTER = 0, 1


def infer_schedule(
    posts: DataFrame,
    terms: DataFrame,
    play_hours: int = PLAY_HOURS,
    peak_ratio: int = 10,
) -> DataFrame:
    """Return ``day, team_a, team_b, pair_posts, play_start`` for matches between watchlist teams.

    A day is a match day for a pair if its post count is above the previous day's, at least the next day's, and at
    least ``1 / peak_ratio`` of the pair's daily maximum. Play starts at the whole hour of that day with the most posts
    for the pair in the following ``play_hours``; ties go to the earliest. Posts without a valid date are excluded.
    """
    pair_mentions = with_event_time(
        explode_team_pairs(posts.select("date", "hashtags"), terms)
    )
    hourly_counts = pair_mentions.groupBy(
        *_TEAM_PAIR_COLUMNS, _period_index("event_time", HOUR).alias("hour")
    ).count()
    hour = col("hour")
    start = col("start")
    pair_posts = col("pair_posts")
    candidate_starts = (
        hourly_counts.withColumn(
            "start", explode(sequence(hour - (play_hours - 1), hour))
        )
        .groupBy(*_TEAM_PAIR_COLUMNS, "start")
        .agg(
            F.sum("count").alias("in_play"),
            F.sum(when(start == hour, col("count")).otherwise(0)).alias("own"),
        )
    )
    daily_counts = candidate_starts.groupBy(
        *_TEAM_PAIR_COLUMNS, period_number(start * HOUR, DAY).alias("day")
    ).agg(
        F.sum("own").alias("pair_posts"),
        max_by(start, struct("in_play", -start)).alias("start"),
    )
    window = Window.partitionBy(*_TEAM_PAIR_COLUMNS)
    prev_count, next_count = (
        zeroifnull(F.sum(pair_posts).over(window.orderBy("day").rangeBetween(n, n)))
        for n in (-1, 1)
    )
    is_peak = (
        (pair_posts > prev_count)
        & (pair_posts >= next_count)
        & (pair_posts * peak_ratio >= F.max(pair_posts).over(window))
    )
    day = date_from_unix_date(col("day").cast("int"))
    play_start = timestamp_seconds(start * HOUR)
    match_days = daily_counts.withColumn("plays", is_peak).filter("plays")
    return match_days.select(
        day.alias("day"),
        *_TEAM_PAIR_COLUMNS,
        "pair_posts",
        play_start.alias("play_start")
    )


def explode_team_pairs(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per post and pair of team labels joined by ``vs`` in its hashtags, ignoring case and order.

    Labels before and after ``vs`` are looked up separately to avoid a cross join of the watchlist with itself.
    """
    label, versus = col("label"), lit(_VERSUS)
    patterns = stack(
        lit(2), lit(_BEFORE), concat(label, versus), lit(_AFTER), concat(versus, label)
    )
    vs_terms = (
        terms.select("kind", "label")
        .distinct()
        .select("*", patterns.alias("term_id", "term"))
    )
    matched = Watchlist(vs_terms, "team").search(
        posts.filter(lower("hashtags").contains(_VERSUS)), col("hashtags")
    )

    def get_labels(side: int) -> Column:
        return F.filter("hits", lambda hit: hit["term_id"] == side)["label"]

    def build_pairs(left: Column) -> Column:
        def is_opponent(right: Column) -> Column:
            return (right != left) & col("searched").contains(
                lower(concat(left, versus, right))
            )

        def sort_pair(right: Column) -> Column:
            return struct(
                least(left, right).alias("team_a"),
                greatest(left, right).alias("team_b"),
            )

        return transform(F.filter(get_labels(_AFTER), is_opponent), sort_pair)

    return matched.select(
        *posts.columns,
        inline(array_distinct(flatten(transform(get_labels(_BEFORE), build_pairs))))
    )


def with_audience_metrics(
    schedule: DataFrame, posts: DataFrame, play_hours: int = PLAY_HOURS
) -> DataFrame:
    """Add counts of all posts, authors and verified posts during play, and the peak 10-second window (earliest on ties).

    Each ``play_start`` is a whole hour, so posts are joined by hour and matches with the same start are aggregated
    once. ``schedule`` is read several times, so materialize it first.
    """
    first_hour = _period_index("play_start", HOUR)
    hours = explode(sequence(first_hour, first_hour + (play_hours - 1)))
    match_hours = schedule.select("play_start").distinct().withColumn("hour", hours)
    events = with_event_time(posts).select(
        _period_index("event_time", HOUR).alias("hour"),
        _period_index("event_time", WINDOW_SECONDS).alias("window"),
        "user_name",
        is_verified().alias("verified"),
    )
    by_window = ["play_start", "window"]
    by_author = ["play_start", "user_name"]
    grouped_counts = (
        events.join(broadcast_if_small(match_hours), "hour")
        .groupingSets([by_window, by_author], "play_start", "window", "user_name")
        .agg(count("*").alias("posts"), count_if("verified").alias("verified_posts"))
    )

    def when_window_row(value: Column) -> Column:
        return when(col("window").isNotNull(), value)

    peak_window = max_by("window", when_window_row(struct("posts", -col("window"))))
    metrics = grouped_counts.groupBy("play_start").agg(
        F.sum(when_window_row(col("posts"))).alias("posts"),
        count("user_name").alias("authors"),
        F.sum(when_window_row(col("verified_posts"))).alias("verified_posts"),
        timestamp_seconds(peak_window * WINDOW_SECONDS).alias("peak_start"),
        F.max(when_window_row(col("posts"))).alias("peak_posts"),
    )
    return schedule.join(metrics, "play_start", "left").select(
        *schedule.columns, *metrics.columns[1:]
    )


def _period_index(time_col: str, length: int) -> Column:
    return period_number(unix_seconds(time_col), length)

"""Post volume per team, broken down by time and audience.

There are only two teams, so to avoid skew, posts are always pre-aggregated per second, window or hour
before grouping by team alone.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    max_by,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from pitchfeed.functions.fields import is_verified
from pitchfeed.functions.places import city_or_other
from pitchfeed.functions.tags import team_class
from pitchfeed.functions.times import DAY, HOUR, MINUTE, period_number
from pitchfeed.operators.columns import explode_teams, with_event_time
from pitchfeed.operators.folds import sum_of
from pitchfeed.operators.groups import salt
from pitchfeed.operators.ordered import with_range_sums, with_preceding_aggregates
from pitchfeed.operators.windows import WINDOW_SECONDS, event_window
from pitchfeed.workspace import materialize

_HOURS_PER_DAY = DAY // HOUR


def build_audience_cube(posts: DataFrame) -> DataFrame:
    """Count posts and distinct authors by city, team and status, with subtotals labelled ``all``."""
    dimensions = {
        "city": city_or_other(),
        "team": team_class(),
        "status": when(is_verified(), "verified").otherwise("unverified"),
    }
    # The cube expands each row into eight, so pre-aggregate to one row per author and dimension combination.
    cube = (
        posts.withColumns(dimensions)
        .groupBy(*dimensions, "user_name")
        .agg(F.count("*").alias("posts"))
        .cube(*dimensions)
        .agg(
            F.sum("posts").alias("posts"), count_distinct("user_name").alias("authors")
        )
    )
    return cube.fillna("all", list(dimensions))


def compute_hourly_share(posts: DataFrame) -> DataFrame:
    """Compute team post counts, RCB's share and running totals for all 24 hours of each day with a team post."""
    sparse_counts = (
        with_event_time(explode_teams(posts))
        .groupBy(period_number(unix_seconds("event_time"), HOUR).alias("busy_hour"))
        .agg(
            count_if(col("team") == "RCB").alias("rcb"),
            count_if(col("team") == "CSK").alias("csk"),
        )
    )
    day_start_hour = period_number(col("busy_hour"), _HOURS_PER_DAY) * _HOURS_PER_DAY
    is_same_hour = col("hour") == col("busy_hour")
    dense_counts = (
        sparse_counts.withColumn(
            "hour",
            explode(sequence(day_start_hour, day_start_hour + _HOURS_PER_DAY - 1)),
        )
        .groupBy("hour")
        .agg(
            *[
                F.sum(when(is_same_hour, col(team)).otherwise(0)).alias(f"{team}_posts")
                for team in ("rcb", "csk")
            ]
        )
    )
    rcb, csk = col("rcb_posts"), col("csk_posts")
    with_prior_totals = with_preceding_aggregates(
        materialize(dense_counts, "team-hours"),
        order=["hour"],
        rcb_before=sum_of(rcb),
        csk_before=sum_of(csk),
    )
    return with_prior_totals.select(
        timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
        rcb,
        csk,
        try_divide(rcb, rcb + csk).alias("rcb_share"),
        (col("rcb_before") + rcb).alias("rcb_total"),
        (col("csk_before") + csk).alias("csk_total"),
    )


def count_team_posts_by_window(events: DataFrame) -> DataFrame:
    """Count ``posts`` per ``team`` and 10-second ``window`` (indexed from the Unix epoch), in batch or streaming."""
    counts = (
        explode_teams(events)
        .groupBy("team", event_window())
        .agg(F.count("*").alias("posts"))
    )
    return counts.withColumn(
        "window", period_number(unix_seconds("window.start"), WINDOW_SECONDS)
    )


def detect_bursts(
    counts: DataFrame, min_posts: int = 3, factor: int = 5, baseline_windows: int = 30
) -> DataFrame:
    """Find each team's runs of consecutive spike windows in the output of :func:`count_team_posts_by_window`.

    A window is a spike if it has at least ``min_posts`` posts and at least ``factor`` times the mean of the
    preceding ``baseline_windows`` windows, including empty ones.
    """
    with_baseline = with_range_sums(
        counts,
        by=["team"],
        position="window",
        value="posts",
        before=(-baseline_windows, -1),
    )
    count, window = col("posts"), col("window")
    spikes = with_baseline.filter(
        (count >= min_posts) & (count * baseline_windows >= col("before") * factor)
    )
    # Only spike windows are sorted per team, so partition size is bounded by the time range, not by post volume.
    run_id = window - row_number().over(Window.partitionBy("team").orderBy(window))
    runs = spikes.withColumn("run", run_id).groupBy("team", "run")
    return runs.agg(
        timestamp_seconds(F.min(window) * WINDOW_SECONDS).alias("burst_start"),
        timestamp_seconds((F.max(window) + 1) * WINDOW_SECONDS).alias("burst_end"),
        F.sum(count).alias("posts"),
        F.max(count).alias("peak_posts"),
        timestamp_seconds(
            max_by(window, struct(count, -window)) * WINDOW_SECONDS
        ).alias("peak_start"),
    ).drop("run")


def count_posts_around_verified(archive: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """For each verified post and team, count that team's unverified posts within ``seconds`` before and after it.

    To avoid a range self-join, unverified posts are counted per second, summed over the ranges around each second,
    and equi-joined to the verified posts.
    """
    verified = col("verified")
    events = with_event_time(explode_teams(archive)).select(
        "row_id",
        "team",
        unix_seconds("event_time").alias("second"),
        is_verified().alias("verified"),
        salt(archive, "row_id").alias("salt"),
    )
    # Salt the join to split hot keys: each second's sums are replicated for every salt its verified posts use.
    per_second = events.groupBy("team", "second").agg(
        count_if(~verified).alias("crowd"),
        collect_set(when(verified, col("salt"))).alias("salts"),
    )
    salted_sums = with_range_sums(
        per_second,
        by=["team"],
        position="second",
        value="crowd",
        crowd_before=(-seconds, -1),
        crowd_after=(1, seconds),
    ).withColumn("salt", explode("salts"))
    return (
        events.filter(verified)
        .join(salted_sums, ["team", "second", "salt"])
        .select(
            "row_id",
            "team",
            timestamp_seconds("second").alias("event_time"),
            "crowd_before",
            "crowd_after",
        )
    )


def count_by_sliding_window(
    events: DataFrame, length: str = "5 minutes", slide: str = "1 minute"
) -> DataFrame:
    """Count total and verified posts per team and sliding ``event_time`` window, in batch or streaming."""
    counts = (
        explode_teams(events)
        .withColumn("verified", is_verified())
        .groupBy(F.window("event_time", length, slide), "team")
        .agg(F.count("*").alias("posts"), count_if("verified").alias("verified_posts"))
    )
    start = col("window.start").alias("window_start")
    end = col("window.end").alias("window_end")
    return counts.select(start, "team", end, "posts", "verified_posts")

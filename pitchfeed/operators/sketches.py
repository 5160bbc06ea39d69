"""Approximate aggregations using mergeable sketches, where exact results would shuffle every author or tag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    window,
    xxhash64,
)

from pitchfeed.functions.fields import is_verified, parse_count
from pitchfeed.functions.places import city_or_other
from pitchfeed.functions.tags import tag_set
from pitchfeed.functions.times import to_utc_date
from pitchfeed.operators.columns import (
    evaluate_once,
    explode_teams,
    with_author,
    with_event_time,
)
from pitchfeed.operators.groups import salt, task_bucket
from pitchfeed.operators.watchlist import Watchlist, per_watched_team
from pitchfeed.workspace import materialize_with_count

# 2^14 buckets give distinct counts a standard error of 0.8%; low cardinalities are nearly exact.
_DISTINCT_PRECISION = 14
# Rank error is below 0.05% of the row count.
_QUANTILE_PRECISION = 8000
# Frequency error is below 0.03% of total tag occurrences.
_MAX_TRACKED_TAGS = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_TEAMS_PER_BLOCK = 64


def _author_hash() -> Column:
    """Hash non-null user names, because the sketches would otherwise ignore empty strings."""
    return when(col("user_name").isNotNull(), xxhash64("user_name"))


def build_daily_team_sketches(posts: DataFrame) -> DataFrame:
    """Count ``posts`` with an author and build an HLL sketch of ``authors`` (up to about 16 KB) per team and day."""
    return (
        with_event_time(explode_teams(with_author(posts)))
        .groupBy("team", to_utc_date("event_time").alias("day"))
        .agg(
            count("*").alias("posts"),
            hll_sketch_agg(_author_hash(), _DISTINCT_PRECISION).alias("authors"),
        )
    )


def estimate_rolling_reach(daily_sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each team's distinct authors per day and over the trailing ``days`` days, including that day.

    Requires only the output of :func:`build_daily_team_sketches`.
    """
    is_current_day = col("days_later") == 0
    reach = (
        daily_sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(days - 1)))
        )
        .groupBy("team", date_add("day", col("days_later")).alias("day"))
        .agg(
            F.max(when(is_current_day, col("posts"))).alias("posts"),
            F.max(when(is_current_day, hll_sketch_estimate("authors"))).alias(
                "day_authors"
            ),
            hll_sketch_estimate(hll_union_agg("authors")).alias("week_authors"),
        )
    )
    return reach.filter(col("posts").isNotNull())


def estimate_hourly_authors(events: DataFrame) -> DataFrame:
    """Count ``posts`` and estimate distinct ``authors`` per hour of ``event_time``, in batch or streaming."""
    authors = hll_sketch_estimate(hll_sketch_agg(_author_hash(), _DISTINCT_PRECISION))
    hourly = events.groupBy(window("event_time", "1 hour")).agg(
        count("*").alias("posts"), authors.alias("authors")
    )
    return hourly.select(col("window.start").alias("hour_start"), "posts", "authors")


def estimate_frequent_tags(posts: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return tags whose estimated ``uses`` are at least ``min_share`` of the exact ``total_uses``.

    The default is guaranteed to include every tag with a share of at least 0.5% and none below 0.4%.
    """
    max_tracked = lit(_MAX_TRACKED_TAGS)
    sketch = call_function("approx_top_k_accumulate", col("tag"), max_tracked)
    partial_sketches = (
        posts.select(explode(tag_set()).alias("tag"))
        .groupBy(task_bucket())
        .agg(sketch.alias("sketch"), count("*").alias("uses"))
    )
    # Group by a constant so that input without tags yields no rows instead of an empty sketch.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("uses").alias("total_uses"),
    )
    top_tags = merged.select(
        inline(
            call_function("approx_top_k_estimate", col("sketch"), max_tracked)
        ).alias("tag", "uses"),
        "total_uses",
    )
    return top_tags.filter(col("uses") >= col("total_uses") * min_share)


def estimate_follower_quantiles(posts: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile follower counts per city and verified status."""
    parsed = evaluate_once(posts, "followers", parse_count("user_followers")).filter(
        col("followers").isNotNull()
    )
    sketches = (
        parsed.groupBy(
            city_or_other().alias("city"),
            is_verified().alias("verified"),
            task_bucket(),
        )
        .agg(
            count("*").alias("posts"),
            kll_sketch_agg_bigint("followers", _QUANTILE_PRECISION).alias("sketch"),
        )
        .groupBy("city", "verified")
        .agg(
            F.sum("posts").alias("posts"),
            kll_merge_agg_bigint("sketch", _QUANTILE_PRECISION).alias("sketch"),
        )
    )
    quantiles = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(rank))
        for name, rank in _QUANTILES.items()
    }
    return sketches.withColumns(quantiles).drop("sketch")


def estimate_audience_overlaps(posts: DataFrame, teams: Watchlist) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of watchlist teams that have authors.

    Posts are first aggregated into one materialized Theta sketch per team. Teams are then split into blocks and each
    pair of blocks is joined once, which parallelizes a watchlist of any size without shuffling sketches per team pair.
    """
    audiences, team_count = materialize_with_count(
        per_watched_team(
            with_author(posts).select("user_name", "hashtags"), teams, col("hashtags")
        )
        .groupBy("team", task_bucket())
        .agg(theta_sketch_agg(_author_hash(), _DISTINCT_PRECISION).alias("audience"))
        .groupBy("team")
        .agg(theta_union_agg("audience", _DISTINCT_PRECISION).alias("audience")),
        "audiences",
    )
    max_block = team_count // _TEAMS_PER_BLOCK
    block = salt(audiences, "team", max_block + 1)
    left = audiences.select("*", block, explode(sequence(block, lit(max_block)))).toDF(
        "one", "ours", "low", "high"
    )
    right = audiences.select("*", block, explode(sequence(lit(0), block))).toDF(
        "other", "theirs", "high", "low"
    )
    pairs = left.join(right, ["low", "high"]).filter(
        "if(low = high, one < other, one <> other)"
    )
    return pairs.select(
        least("one", "other").alias("team_a"),
        greatest("one", "other").alias("team_b"),
        theta_sketch_estimate(theta_union("ours", "theirs", _DISTINCT_PRECISION)).alias(
            "either_authors"
        ),
        theta_sketch_estimate(theta_intersection("ours", "theirs")).alias(
            "shared_authors"
        ),
    )

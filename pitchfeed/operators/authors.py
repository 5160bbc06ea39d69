"""Author-level analytics on the post archive. The data may be heavily skewed towards a single account."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    grouping,
    max_by,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from pitchfeed.functions.fields import is_verified, parse_count
from pitchfeed.functions.places import city_or_other
from pitchfeed.functions.tags import names_any_team, extract_single_team
from pitchfeed.functions.times import (
    DAY,
    MINUTE,
    to_utc_date,
    epoch_seconds,
    start_of_week,
    period_start,
)
from pitchfeed.operators.columns import (
    evaluate_once,
    explode_teams,
    with_author,
    with_event_time,
)
from pitchfeed.operators.folds import last_of, row_count
from pitchfeed.operators.groups import get_top_n_per_group
from pitchfeed.operators.ordered import with_range_sums, with_preceding_aggregates
from pitchfeed.operators.windows import WINDOW_SECONDS, filter_verified_events
from pitchfeed.workspace import materialize

PROFILE_COUNTS = ("followers", "friends", "favourites")


def team_affinities(archive: DataFrame) -> DataFrame:
    """Return each author's single-team and both-team post counts, preferred team and number of team switches."""
    team = col("team")
    team_posts = (
        with_author(archive)
        .filter(names_any_team())
        .select("user_name", "row_id", extract_single_team().alias("team"))
    )
    with_previous_team = with_preceding_aggregates(
        materialize(team_posts, "team-posts"),
        by=["user_name"],
        order=["row_id"],
        team_before=last_of(team),
    )
    rcb_count = count_if(team == "RCB")
    csk_count = count_if(team == "CSK")
    return with_previous_team.groupBy("user_name").agg(
        rcb_count.alias("rcb_only"),
        csk_count.alias("csk_only"),
        count_if(team.isNull()).alias("both_teams"),
        when(rcb_count > csk_count, "RCB")
        .when(csk_count > rcb_count, "CSK")
        .otherwise("split")
        .alias("side"),
        count_if(team != col("team_before")).alias("switches"),
    )


def status_periods(archive: DataFrame) -> DataFrame:
    """Build a versioned history (SCD Type 2) of each author's city and verified status."""
    statuses = with_event_time(with_author(archive)).select(
        "user_name",
        unix_seconds("event_time").alias("second"),
        "row_id",
        struct(city_or_other().alias("city"), is_verified().alias("verified")).alias(
            "status"
        ),
    )
    statuses = materialize(statuses, "author-statuses")
    with_previous_status = with_preceding_aggregates(
        statuses,
        by=["user_name"],
        order=["second", "row_id"],
        status_before=last_of(col("status")),
        post_no=row_count(),
    )
    # A period spans two consecutive boundaries. A sentinel boundary after the last post closes the final period.
    changes = with_previous_status.filter(
        ~col("status").eqNullSafe(col("status_before"))
    ).drop("row_id", "status_before")
    sentinels = statuses.groupBy("user_name").agg(count("*").alias("post_no"))
    boundaries = with_preceding_aggregates(
        materialize(
            changes.unionByName(sentinels, allowMissingColumns=True),
            "status-boundaries",
        ),
        by=["user_name"],
        order=["post_no"],
        start=last_of(struct("post_no", "second", "status")),
        version=row_count(),
    )
    return boundaries.filter(col("version") > 0).select(
        "user_name",
        "version",
        "start.status.*",
        timestamp_seconds("start.second").alias("valid_from"),
        timestamp_seconds("second").alias("valid_to"),
        (col("post_no") - col("start.post_no")).alias("posts"),
    )


def follower_changes(archive: DataFrame) -> DataFrame:
    """Return first, last and peak follower counts and the gain per day for authors who were ever verified."""
    with_followers = evaluate_once(
        with_event_time(with_author(archive)),
        "followers",
        parse_count("user_followers"),
    )
    observation = struct(
        unix_seconds("event_time").alias("second"), "row_id", "followers"
    )
    authors = (
        with_followers.filter(col("followers").isNotNull())
        .groupBy("user_name")
        .agg(
            F.min(observation).alias("first"),
            F.max(observation).alias("last"),
            F.max("followers").alias("peak_followers"),
            bool_or(is_verified()).alias("ever_verified"),
        )
    )
    gain = col("last.followers") - col("first.followers")
    elapsed_seconds = col("last.second") - col("first.second")
    return authors.filter("ever_verified").select(
        "user_name",
        col("first.followers").alias("first_followers"),
        col("last.followers").alias("last_followers"),
        "peak_followers",
        gain.alias("gain"),
        try_divide(gain.cast("double") * DAY, elapsed_seconds).alias("gain_per_day"),
    )


def most_active_verified(archive: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's most active verified authors, with their share of that day's verified posts."""
    window_counts = (
        filter_verified_events(archive)
        .groupBy(
            period_start("event_time", WINDOW_SECONDS).alias("window_start"),
            "user_name",
        )
        .agg(count("*").alias("posts"))
        .withColumn("day", to_utc_date("window_start"))
    )
    # Rank the daily total row ahead of the author rows to avoid a second pass and a join.
    daily_counts = window_counts.groupingSets(
        [["day", "user_name"], ["day"]], "day", "user_name"
    ).agg(
        F.sum("posts").alias("posts"),
        count("*").alias("active_windows"),
        (grouping("user_name") == 1).alias("is_total"),
    )
    candidates = daily_counts.filter(col("is_total") | col("user_name").isNotNull())
    ranked = get_top_n_per_group(
        candidates, ["day"], [desc("is_total"), desc("posts"), "user_name"], top_n + 1
    )
    with_share = ranked.withColumn(
        "share", col("posts") / F.max("posts").over(Window.partitionBy("day"))
    )
    return with_share.filter(~col("is_total")).select(
        "day",
        (col("place") - 1).alias("place"),
        "user_name",
        "posts",
        "active_windows",
        "share",
    )


def fan_retention(archive: DataFrame) -> DataFrame:
    """Compute weekly author retention per team, with cohorts defined by the week of the first post for that team."""
    # collect_set is safe under skew: its size is bounded by the number of weeks, not the number of posts.
    author_weeks = (
        with_event_time(explode_teams(with_author(archive)))
        .groupBy("team", "user_name")
        .agg(collect_set(start_of_week(to_utc_date("event_time"))).alias("weeks"))
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    cohorts = (
        author_weeks.select(
            "team",
            array_min("weeks").alias("cohort_week"),
            explode("weeks").alias("week"),
        )
        .groupBy("team", "cohort_week", weeks_later)
        .agg(count("*").alias("active_authors"))
        .withColumn(
            "cohort_size",
            F.max("active_authors").over(Window.partitionBy("team", "cohort_week")),
        )
    )
    return cohorts.withColumn("retention", col("active_authors") / col("cohort_size"))


def find_shared_names(archive: DataFrame) -> DataFrame:
    """Find names used by multiple accounts (distinguished by creation time), with the top account's share of posts."""
    accounts = (
        with_author(archive)
        .groupBy("user_name", epoch_seconds("user_created").alias("created"))
        .count()
    )
    known_account_posts = when(col("created").isNotNull(), col("count"))
    name_stats = accounts.groupBy("user_name").agg(
        count("created").alias("accounts"),
        F.sum(known_account_posts).alias("posts"),
        (F.max(known_account_posts) / F.sum(known_account_posts)).alias(
            "main_account_share"
        ),
    )
    return name_stats.filter(col("accounts") > 1)


def find_posting_bursts(
    archive: DataFrame, min_posts: int = 3, window_seconds: int = MINUTE
) -> DataFrame:
    """Find authors with at least ``min_posts`` posts within ``window_seconds``, and their earliest peak window.

    The window slides by one second, so a burst that crosses a tumbling window boundary is counted in full.
    """
    counts_per_second = (
        with_event_time(with_author(archive))
        .groupBy("user_name", unix_seconds("event_time").alias("second"))
        .count()
    )
    window_counts = with_range_sums(
        counts_per_second,
        by=["user_name"],
        position="second",
        value="count",
        span=(0, window_seconds - 1),
    )
    peaks = window_counts.groupBy("user_name").agg(
        F.sum("count").alias("posts"),
        F.max("span").alias("peak_posts"),
        timestamp_seconds(max_by("second", struct("span", -col("second")))).alias(
            "peak_start"
        ),
    )
    return peaks.filter(col("peak_posts") >= min_posts)


def latest_profiles(archive: DataFrame) -> DataFrame:
    """Return ``user_name, row_id, verified`` and profile counts from each author's last row with all counts valid."""
    counts = struct(
        *[parse_count(f"user_{name}").alias(name) for name in PROFILE_COUNTS]
    )
    valid_profiles = (
        evaluate_once(with_author(archive), "counts", counts)
        .select("user_name", "row_id", is_verified().alias("verified"), "counts.*")
        .dropna(subset=list(PROFILE_COUNTS))
    )
    latest_values = [
        max_by(name, "row_id").alias(name) for name in ("verified", *PROFILE_COUNTS)
    ]
    return valid_profiles.groupBy("user_name").agg(
        F.max("row_id").alias("row_id"), *latest_values
    )

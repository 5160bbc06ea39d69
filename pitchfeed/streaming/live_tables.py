"""Tables updated incrementally from the raw topic. Each job writes its changes after every batch and returns the table.

By default no job drops late posts, so results do not depend on batch boundaries. State is one small row per result
key, and partial aggregation keeps a hot key from overloading one task. Jobs keyed by time accept a watermark delay,
``max_disorder``, such as ``"3 days"``: older periods are then evicted from state and are final in the table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from pitchfeed.functions.places import CITIES
from pitchfeed.functions.times import HOUR
from pitchfeed.operators import sessions, teams
from pitchfeed.operators.cities import city_totals
from pitchfeed.operators.columns import with_event_time
from pitchfeed.operators.groups import broadcast_if_small
from pitchfeed.operators.hashtags import count_tags_by_hour, rank_trending_tags
from pitchfeed.operators.messages import decode_readable_posts
from pitchfeed.operators.sketches import estimate_hourly_authors
from pitchfeed.operators.windows import decode_verified_events
from pitchfeed.sinks.days import DayPartitionedTable
from pitchfeed.sinks.keyed import open_latest_version_table
from pitchfeed.streaming.runner import (
    CALENDAR_PARTITIONS,
    StreamOptions,
    parse_batch_id,
    with_optional_watermark,
    start_foreach_batch_query,
    upsert_stream,
    await_termination,
)
from pitchfeed.workspace import cached

_LEADERBOARD_SCHEMA = "hour_start timestamp, place int, tag string, posts bigint, previous_posts bigint, batch bigint"


def run_city_totals(
    messages: DataFrame, path: str, options: StreamOptions
) -> DataFrame:
    """Count total and verified posts per city for Delhi and Mumbai."""
    totals = city_totals(
        decode_readable_posts(messages, ("user_location", "user_verified"))
    )
    return upsert_stream(
        totals, "city-totals", path, options, ["city"], max_partitions=len(CITIES)
    )


def run_team_sliding_counts(
    messages: DataFrame,
    path: str,
    options: StreamOptions,
    max_disorder: str | None = None,
) -> DataFrame:
    """Count each team's posts in five-minute windows that slide every minute."""
    counts = teams.count_by_sliding_window(
        _decode_events(messages, ("user_verified", "hashtags"), max_disorder)
    )
    return upsert_stream(
        counts,
        "team-sliding-counts",
        path,
        options,
        ["window_start", "team"],
        CALENDAR_PARTITIONS,
    )


def run_team_bursts(
    messages: DataFrame,
    path: str,
    options: StreamOptions,
    max_disorder: str | None = None,
) -> DataFrame:
    """Detect periods in which a team's post count spikes relative to the previous five minutes.

    The table stores counts per team and window, and bursts are detected at read time. A late post therefore
    updates only one count, even when it starts, extends or invalidates a burst.
    """
    counts = teams.count_team_posts_by_window(
        _decode_events(messages, ("hashtags",), max_disorder)
    )
    return teams.detect_bursts(
        upsert_stream(
            counts,
            "team-bursts",
            path,
            options,
            ["team", "window"],
            CALENDAR_PARTITIONS,
        )
    )


def run_verified_authors(
    messages: DataFrame,
    path: str,
    options: StreamOptions,
    max_disorder: str | None = None,
) -> DataFrame:
    """Count verified posts and estimate distinct authors per hour. Each hour's state is a bounded-size sketch."""
    hourly_counts = estimate_hourly_authors(
        with_optional_watermark(
            decode_verified_events(messages), "event_time", max_disorder
        )
    )
    return upsert_stream(
        hourly_counts,
        "verified-authors",
        path,
        options,
        ["hour_start"],
        CALENDAR_PARTITIONS,
    )


def run_author_profiles(
    messages: DataFrame, path: str, options: StreamOptions
) -> DataFrame:
    """Maintain the latest profile for each author. A late post is counted but never overwrites a newer profile."""
    profiles = sessions.get_latest_profiles(
        decode_readable_posts(messages, ("user_name", "date", *sessions.PROFILE_FIELDS))
    )
    return upsert_stream(profiles, "author-profiles", path, options, ["user_name"])


def run_author_sessions(
    messages: DataFrame,
    path: str,
    options: StreamOptions,
    max_disorder: str | None = None,
) -> DataFrame:
    """Sessionize posts by author, including sessions that are still open.

    The table stores half-hour activity slots, which are merged into sessions at read time. A late post
    therefore updates only one slot, even when it bridges two sessions.
    """
    slots = sessions.aggregate_activity_slots(
        _decode_events(messages, ("user_name",), max_disorder)
    )
    return sessions.merge_slots_into_sessions(
        upsert_stream(slots, "author-sessions", path, options, ["user_name", "slot"])
    )


def run_trending_tags(
    messages: DataFrame,
    path: str,
    options: StreamOptions,
    max_disorder: str | None = None,
) -> DataFrame:
    """Rank the top five tags per hour, with their counts from the previous hour.

    Counts are partitioned by day. After a batch, only the updated hours and the hour following each are re-ranked,
    and only the partitions they need are read.
    """
    counts = count_tags_by_hour(_decode_events(messages, ("hashtags",), max_disorder))
    counts_table = DayPartitionedTable(counts, f"{path}/counts", "hour_start")
    leaderboard = open_latest_version_table(
        messages.sparkSession,
        f"{path}/board",
        _LEADERBOARD_SCHEMA,
        ["hour_start", "place"],
        "batch",
    )

    def refresh_leaderboard(updated_counts: DataFrame, batch_label: str) -> None:
        with cached(updated_counts):
            if days := counts_table.append(updated_counts, batch_label):
                hours = broadcast_if_small(_expand_to_adjacent_hours(updated_counts))
                count_versions = counts_table.read_around(days, HOUR).join(
                    hours, "hour_start", "left_semi"
                )
                latest_counts = count_versions.groupBy("hour_start", "tag").agg(
                    F.max("posts").alias("posts")
                )
                ranked = rank_trending_tags(latest_counts).join(
                    hours.filter("rank_again"), "hour_start", "left_semi"
                )
                leaderboard.upsert(
                    ranked.withColumn("batch", lit(parse_batch_id(batch_label))),
                    batch_label,
                )

    await_termination(
        [
            start_foreach_batch_query(
                counts, "trending-tags", options, refresh_leaderboard, "update"
            )
        ],
        options,
    )
    return leaderboard.read().drop("batch")


def _decode_events(
    messages: DataFrame, fields: Sequence[str], max_disorder: str | None
) -> DataFrame:
    """Decode ``fields`` and ``event_time`` for posts that have an event time, with an optional watermark."""
    events = with_event_time(decode_readable_posts(messages, ("date", *fields))).select(
        "event_time", *fields
    )
    return with_optional_watermark(events, "event_time", max_disorder)


def _expand_to_adjacent_hours(updated_counts: DataFrame) -> DataFrame:
    """Return the updated and adjacent hours. ``rank_again`` is false for those needed only for previous-hour counts."""
    shift = col("shift")
    return (
        updated_counts.withColumn("shift", explode(lit([-HOUR, 0, HOUR])))
        .groupBy(
            timestamp_seconds(unix_seconds("hour_start") + shift).alias("hour_start")
        )
        .agg(bool_or(shift >= 0).alias("rank_again"))
    )

"""Streaming jobs that consume the raw or derived topics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitchfeed.operators.watchlist import Watchlist
from pitchfeed.plans import sql
from pitchfeed.plans.scratch import new_stream_options, new_broker, new_table_path
from pitchfeed.schemas import GEO_TOPIC, RAW_TOPIC, TEAM_TOPIC
from pitchfeed.sources.replay import split_into_batches
from pitchfeed.sources.tables import read_table, stream_backlog, stream_table
from pitchfeed.streaming import live_tables, post_flows, windows
from pitchfeed.streaming.runner import StreamOptions, await_termination

_EVENTS_SQL = f"(SELECT * FROM {sql.RAW_POSTS} WHERE event_time IS NOT NULL)"


def stream_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish verified post counts and author names for all 10-second windows after every micro-batch."""
    broker = new_broker(spark)
    options = new_stream_options(spark)
    messages = stream_table(spark, data_dir, "raw_messages")
    await_termination(
        [windows.start_window_snapshots(messages, broker, options)], options
    )
    return windows.read_latest_snapshot(broker)


STREAM_WINDOW_JOB_SQL = sql.window_summaries(sql.RAW_POSTS)


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each 10-second window of verified posts once, after the one-minute watermark passes its end."""
    messages = stream_table(spark, data_dir, "raw_messages", at_once=True)
    return windows.run_closed_windows(
        messages, new_table_path(spark), new_stream_options(spark)
    )


STREAM_CLOSED_WINDOWS_SQL = f"""
WITH posts AS (SELECT * FROM {_EVENTS_SQL} WHERE verified),
closed AS (
    SELECT * FROM posts
    WHERE {sql.WINDOW_START} + INTERVAL 10 SECOND <= (SELECT max(event_time) FROM posts) - INTERVAL 60 SECOND)
{sql.window_summaries("closed")}"""


def stream_windows_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live window counts with bounded state while replaying the raw topic in four batches."""
    broker = new_broker(spark)
    path = new_table_path(spark)
    options = new_stream_options(spark)
    for batch in split_into_batches(
        read_table(spark, data_dir, "raw_messages"), "msg_id", 4
    ):
        broker.send(RAW_TOPIC, batch)
        counts, _ = windows.run_live_counts(
            broker.stream(RAW_TOPIC, at_once=True), path, options
        )
    return counts


def stream_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running post counts for Delhi and Mumbai directly from the raw topic."""
    return _run_on_raw_stream(spark, data_dir, live_tables.run_city_totals)


STREAM_CITY_TOTALS_SQL = f"""
SELECT city, count(*) AS posts, count(*) FILTER (verified) AS verified_posts
FROM {sql.RAW_POSTS} WHERE city IS NOT NULL GROUP BY city"""


def stream_dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts from the raw topic, since the producer may resend them."""
    return _run_on_raw_stream(spark, data_dir, post_flows.run_distinct_posts)


STREAM_DEDUP_POSTS_SQL = f"SELECT DISTINCT {sql.FIELDS} FROM {sql.RAW_POSTS}"


def stream_team_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per team in five-minute windows that slide every minute."""
    return _run_on_raw_stream(spark, data_dir, live_tables.run_team_sliding_counts)


STREAM_TEAM_SLIDING_COUNTS_SQL = f"""
WITH placed AS (
    SELECT team, verified, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM (SELECT *, unnest(teams) AS team FROM {_EVENTS_SQL}))
SELECT window_start, team, window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS posts, count(*) FILTER (verified) AS verified_posts
FROM placed GROUP BY window_start, team"""


def stream_team_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of team posts on the raw topic, to spot match events without waiting for the archive."""
    return _run_on_raw_stream(spark, data_dir, live_tables.run_team_bursts)


STREAM_TEAM_BURSTS_SQL = sql.team_bursts(sql.RAW_POSTS)


def stream_trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top five hashtags per hour, with their counts from the previous hour."""
    return _run_on_raw_stream(spark, data_dir, live_tables.run_trending_tags)


STREAM_TRENDING_TAGS_SQL = f"""
WITH counts AS (
    SELECT hour_start, tag, count(*) AS posts
    FROM (SELECT date_trunc('hour', event_time) AS hour_start, unnest(tag_set) AS tag FROM {_EVENTS_SQL})
    GROUP BY ALL)
SELECT this.hour_start,
    row_number() OVER (PARTITION BY this.hour_start ORDER BY this.posts DESC, this.tag)::INT AS place,
    this.tag, this.posts, coalesce(earlier.posts, 0) AS previous_posts
FROM counts this
LEFT JOIN counts earlier ON earlier.tag = this.tag AND earlier.hour_start = this.hour_start - INTERVAL 1 HOUR
QUALIFY place <= 5"""


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each author's posts from the raw topic into sessions with a 30-minute inactivity gap."""
    return _run_on_raw_stream(spark, data_dir, live_tables.run_author_sessions)


STREAM_AUTHOR_SESSIONS_SQL = f"""
WITH paced AS (
    SELECT user_name, event_time,
        epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY user_name ORDER BY event_time)) AS pause
    FROM {_EVENTS_SQL} WHERE user_name IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_name ORDER BY event_time) AS session_no
    FROM paced)
SELECT user_name, min(event_time) AS first_post, max(event_time) AS last_post, count(*) AS posts
FROM numbered GROUP BY user_name, session_no"""


def stream_author_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each author's latest profile from the raw topic into a table."""
    return _run_on_raw_stream(spark, data_dir, live_tables.run_author_profiles)


STREAM_AUTHOR_PROFILE_UPSERT_SQL = f"""
SELECT user_name, event_time AS last_seen, user_location, user_description, user_followers, user_verified,
    count(*) OVER (PARTITION BY user_name) AS posts
FROM {_EVENTS_SQL} WHERE user_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY event_time DESC, msg_id DESC) = 1"""


def stream_approx_verified_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct verified authors per hour without keeping unbounded lists of names."""
    return _run_on_raw_stream(spark, data_dir, live_tables.run_verified_authors)


def stream_geo_team_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stream-stream join of the location and team topics to match team posts to cities."""
    geo, team = (
        stream_backlog(spark, data_dir, topic) for topic in (GEO_TOPIC, TEAM_TOPIC)
    )
    return post_flows.run_city_team_pairs(
        geo, team, new_table_path(spark), new_stream_options(spark)
    )


STREAM_GEO_TEAM_JOIN_SQL = f"""
WITH posts AS (SELECT * FROM {sql.TOPIC_POSTS})
SELECT geo.msg_id AS geo_msg_id, team.msg_id AS team_msg_id, user_name, geo.city, team.hashtags
FROM posts geo JOIN posts team USING (user_name, date, text)
WHERE geo.topic = 'GeoLocation' AND team.topic = 'TeamSpecific' AND geo.city IS NOT NULL
    AND abs(epoch_us(geo.received_at) - epoch_us(team.received_at)) <= 60000000"""


def stream_watchlist_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route raw posts to every watchlist team that matches their hashtags."""
    teams = Watchlist(read_table(spark, data_dir, "watch_terms"), "team")
    messages = stream_table(spark, data_dir, "raw_messages")
    return post_flows.run_watchlist_routing(
        messages, teams, new_table_path(spark), new_stream_options(spark)
    )


STREAM_WATCHLIST_ROUTING_SQL = f"""
WITH uses AS (
    SELECT msg_id, user_name, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place FROM {sql.RAW_POSTS}),
named AS (
    SELECT DISTINCT uses.*, label AS team
    FROM uses JOIN watch_terms ON kind = 'team' AND term <> '' AND contains(lower(tag), lower(term)))
SELECT msg_id, team, user_name, list(tag ORDER BY place) AS team_tags FROM named GROUP BY ALL"""


def _run_on_raw_stream(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, str, StreamOptions], DataFrame],
) -> DataFrame:
    return job(
        stream_table(spark, data_dir, "raw_messages"),
        new_table_path(spark),
        new_stream_options(spark),
    )

"""Plans for the streaming route: the publisher, stream job and consumers, individually and end to end."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring_index

from pitchfeed.functions.times import to_utc_date, parse_time
from pitchfeed.jobs import streaming_route
from pitchfeed.jobs.maintenance import write_parsed_messages
from pitchfeed.jobs.publisher import publish_archive, republish_missing
from pitchfeed.operators import routes
from pitchfeed.operators.messages import (
    decode_trusted,
    decode_routed,
    encode_routed_payload,
)
from pitchfeed.plans import sql
from pitchfeed.plans.scratch import (
    create_export_folder,
    new_stream_options,
    new_broker,
    new_store,
    new_table_path,
)
from pitchfeed.schemas import (
    POST_SCHEMA,
    POST_FIELDS,
    POST_TOPICS,
    RAW_TOPIC,
    WINDOW_TOPIC,
)
from pitchfeed.sinks.tables import STREAM_TABLES
from pitchfeed.sources.brokers import Broker
from pitchfeed.sources.exports import read_exports
from pitchfeed.sources.tables import read_table, stream_table
from pitchfeed.streaming.archiver import open_archive, run_archiver
from pitchfeed.streaming.router import run_stream_job
from pitchfeed.streaming.windows import read_latest_snapshot

_ROUTED_SQL = f"""
SELECT *, unnest([topic FOR topic IN [
    if(verified, 'VerifiedUserCheck', NULL),
    if(city IS NOT NULL, 'GeoLocation', NULL),
    if(bracketed_team, 'TeamSpecific', NULL)] IF topic IS NOT NULL]) AS topic
FROM {sql.RAW_POSTS}"""


def archive_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every archived post to the raw topic in archive order, and read the topic back."""
    broker = new_broker(spark)
    publish_archive(read_table(spark, data_dir, "tweets"), broker)
    return _read_raw_topic(broker)


ARCHIVE_PUBLISH_JOB_SQL = (
    f"SELECT row_number() OVER (ORDER BY row_id) AS position, {sql.FIELDS} FROM tweets"
)


def lost_posts_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish and return archived posts missing from the raw topic, starting at its oldest retained message."""
    broker = new_broker(spark)
    published_df = read_table(spark, data_dir, "raw_messages")
    republish_missing(
        read_table(spark, data_dir, "tweets"), published_df, broker, older_expired=True
    )
    return _read_raw_topic(broker)


LOST_POSTS_REPUBLISH_SQL = f"""
WITH newest AS (
    SELECT *, to_json([user_name, date, text]) IN (SELECT to_json([user_name, date, text]) FROM {sql.RAW_POSTS}) AS sent
    FROM tweets QUALIFY row_id = max(row_id) OVER (PARTITION BY user_name, date, text))
SELECT row_number() OVER (ORDER BY row_id) AS position, {sql.FIELDS} FROM newest
WHERE NOT sent AND row_id >= coalesce((SELECT min(row_id) FROM newest WHERE sent), row_id)"""


def topic_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append unarchived posts from the raw topic to a copy of the archive, and return the appended rows."""
    archive = open_archive(new_table_path(spark), read_table(spark, data_dir, "tweets"))
    messages_df = stream_table(spark, data_dir, "raw_messages", at_once=True)
    return run_archiver(
        messages_df, archive, new_table_path(spark), new_stream_options(spark)
    ).filter("msg_id IS NOT NULL")


TOPIC_ARCHIVE_JOB_SQL = f"""
WITH firsts AS (SELECT * FROM {sql.RAW_POSTS} QUALIFY msg_id = min(msg_id) OVER (PARTITION BY user_name, date, text))
SELECT msg_id, (SELECT coalesce(max(row_id), 0) FROM tweets) + row_number() OVER (ORDER BY msg_id) AS row_id,
    {sql.FIELDS}
FROM firsts WHERE to_json([user_name, date, text]) NOT IN (SELECT to_json([user_name, date, text]) FROM tweets)"""


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode archived posts in the derived topics' message format to backfill their consumers."""
    return read_table(spark, data_dir, "tweets").select(
        "row_id", encode_routed_payload().alias("message")
    )


_MEMBERS_SQL = ", ".join(
    f"""'"{name}":' || to_json({name})::VARCHAR""" for name in POST_FIELDS
)
MESSAGE_ENCODE_SQL = f"""
SELECT row_id,
    '{{' || concat_ws(',', {_MEMBERS_SQL}, strftime(event_time, '"timestamp":"%Y-%m-%dT%H:%M:%S.000Z"')) || '}}'
    AS message
FROM {sql.ARCHIVE}"""


def message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored raw messages into posts with event time, flagging and quarantining malformed payloads."""
    return write_parsed_messages(
        read_table(spark, data_dir, "raw_messages"), new_table_path(spark)
    )


MESSAGE_PARSE_SQL = f"""
SELECT msg_id, readable, {sql.FIELDS}, event_time AS timestamp FROM {sql.decode_messages("raw_messages")}"""


def stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route raw messages to the verified, location, team and window topics, and read back the three post topics."""
    broker = new_broker(spark)
    run_stream_job(
        stream_table(spark, data_dir, "raw_messages"), broker, new_stream_options(spark)
    )
    return decode_routed(_read_post_topics(broker)).select(
        "topic", *POST_FIELDS, "timestamp"
    )


STREAM_JOB_SQL = (
    f"SELECT topic, {sql.FIELDS}, event_time AS timestamp FROM ({_ROUTED_SQL})"
)


def stream_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the stream job after a graceful stop and after a crash, then count its outputs per topic and day."""
    broker = streaming_route.run_recovery_drill(
        read_table(spark, data_dir, "raw_messages")
    )
    day = coalesce(to_utc_date(parse_time()).cast("string"), lit("unknown"))
    posts_df = decode_trusted(_read_post_topics(broker), "date string").select(
        "topic", day.alias("day"), lit(1).alias("count")
    )
    windows_df = read_latest_snapshot(broker).select(
        lit(WINDOW_TOPIC), substring_index("start_time", " ", 1), "count"
    )
    return (
        posts_df.union(windows_df)
        .groupBy("topic", "day")
        .agg(F.sum("count").alias("posts"))
    )


STREAM_RESTART_JOB_SQL = f"""
WITH counted AS (
    SELECT topic, coalesce(strftime(event_time, '%Y-%m-%d'), 'unknown') AS day, count(*) AS posts
    FROM ({_ROUTED_SQL}) GROUP BY ALL)
SELECT * FROM counted
UNION ALL
SELECT 'VerifiedUserWindowedCount', day, posts FROM counted WHERE topic = 'VerifiedUserCheck' AND day <> 'unknown'"""


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into the three stream tables via the raw topic, router and consumers."""
    store = new_store(spark)
    streaming_route.run_streaming_route(
        read_exports(spark, create_export_folder(spark, data_dir)), store
    )
    stored_df = store.read_together(STREAM_TABLES)
    return stored_df.select(
        "table_name", "user_name", "text", "user_verified", "location", "hashtags"
    )


END_TO_END_JOB_SQL = f"""
WITH complete AS (SELECT * FROM {sql.RECORDS} WHERE user_name IS NOT NULL AND text IS NOT NULL)
SELECT 'verified_tweets' AS table_name, user_name, text, strictly_verified AS user_verified,
    NULL AS location, NULL AS hashtags
FROM complete WHERE verified
UNION ALL
SELECT 'geo_location', user_name, text, NULL, city, NULL FROM complete WHERE city IS NOT NULL
UNION ALL
SELECT 'team_mentions', user_name, text, NULL, NULL, {sql.TEAM_TAGS_TEXT}
FROM complete WHERE bracketed_team AND len(team_tags) > 0"""


def batch_stream_cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive through the batch route and the streaming route, and compare rows and cost."""
    return streaming_route.compare_routes(read_table(spark, data_dir, "tweets"))


def batch_stream_rule_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts the batch filters select but the streaming route drops or stores differently, with the reason."""
    return routes.find_route_differences(read_table(spark, data_dir, "tweets"))


BATCH_STREAM_RULE_GAP_SQL = f"""
WITH posts AS (SELECT * FROM {sql.ARCHIVE}),
selected AS (
    SELECT *, 'verified' AS route FROM posts WHERE verified
    UNION ALL SELECT *, 'geo' FROM posts WHERE city IS NOT NULL
    UNION ALL SELECT *, 'team' FROM posts WHERE rcb OR csk)
SELECT row_id, route,
    CASE WHEN route = 'team' AND NOT bracketed_team THEN 'no_brackets'
         WHEN route = 'team' AND tags IS NULL THEN 'bad_list'
         WHEN user_name IS NULL OR text IS NULL THEN 'missing_field'
         WHEN route = 'verified' AND length(user_verified) > 4 THEN 'stored_false' END AS reason
FROM selected WHERE reason IS NOT NULL"""


def _read_raw_topic(broker: Broker) -> DataFrame:
    return decode_trusted(broker.read(RAW_TOPIC), POST_SCHEMA).select(
        col("msg_id").alias("position"), *POST_FIELDS
    )


def _read_post_topics(broker: Broker) -> DataFrame:
    return reduce(
        DataFrame.union,
        [broker.read(topic).withColumn("topic", lit(topic)) for topic in POST_TOPICS],
    )

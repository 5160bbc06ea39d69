"""Consumer plans that process the stored backlog of the derived topics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchfeed.operators import routes
from pitchfeed.operators.cities import located_messages, running_city_totals
from pitchfeed.plans import sql
from pitchfeed.plans.scratch import (
    new_stream_options,
    new_broker,
    new_store,
    new_table_path,
)
from pitchfeed.schemas import GEO_TOPIC, TEAM_TOPIC
from pitchfeed.sinks.tables import (
    GROUP_OFFSETS,
    REJECTED_MESSAGES,
    VERIFIED_TWEETS,
    with_message_position,
)
from pitchfeed.sources.replay import split_into_batches
from pitchfeed.sources.tables import read_table, stream_backlog, stream_table
from pitchfeed.streaming.consumers import VERIFIED_GROUP, run_consumer
from pitchfeed.streaming.display import run_display
from pitchfeed.streaming.post_flows import run_running_totals
from pitchfeed.streaming.windows import run_current_windows, run_window_consumer
from pitchfeed.workspace import materialize

_COMPLETE_POSTS_SQL = f"(SELECT * FROM {sql.TOPIC_POSTS} WHERE user_name IS NOT NULL AND text IS NOT NULL)"


def verified_consumer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the verified topic's posts in ``verified_tweets``."""
    return _consume_backlog(spark, data_dir, routes.VERIFIED_CONSUMER)


VERIFIED_CONSUMER_JOB_SQL = f"""
SELECT user_name, strictly_verified AS user_verified, text
FROM {_COMPLETE_POSTS_SQL} WHERE topic = 'VerifiedUserCheck'"""


def geo_consumer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the location topic's posts Delhi or Mumbai and store them in ``geo_location``."""
    return _consume_backlog(spark, data_dir, routes.GEO_CONSUMER)


GEO_CONSUMER_JOB_SQL = f"""
SELECT user_name, text, city AS location
FROM {_COMPLETE_POSTS_SQL} WHERE topic = 'GeoLocation' AND city IS NOT NULL"""


def team_consumer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the team topic's posts with their RCB and CSK hashtags in ``team_mentions``."""
    return _consume_backlog(spark, data_dir, routes.TEAM_CONSUMER)


TEAM_CONSUMER_JOB_SQL = f"""
SELECT user_name, text, {sql.TEAM_TAGS_TEXT} AS hashtags
FROM {_COMPLETE_POSTS_SQL} WHERE topic = 'TeamSpecific' AND len(team_tags) > 0"""


def consumer_display_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display posts accepted by the verified, location and team consumers in order, with consumer-specific fields."""
    messages = stream_table(spark, data_dir, "topic_messages", at_once=True)
    return run_display(messages, new_table_path(spark), new_stream_options(spark))


CONSUMER_DISPLAY_JOB_SQL = f"""
WITH shown AS (
    SELECT *, if(topic = 'GeoLocation', city, NULL) AS location FROM {sql.TOPIC_POSTS}
    WHERE topic = 'VerifiedUserCheck' OR location IS NOT NULL OR (topic = 'TeamSpecific' AND len(team_tags) > 0))
SELECT msg_id, topic, user_name, text, if(topic = 'VerifiedUserCheck', NULL, date) AS date,
    if(topic = 'VerifiedUserCheck', strictly_verified, NULL) AS user_verified, location,
    if(location IS NULL, NULL, count(*) FILTER (location = 'Delhi') OVER (ORDER BY msg_id)) AS delhi_count,
    if(location IS NULL, NULL, count(*) FILTER (location = 'Mumbai') OVER (ORDER BY msg_id)) AS mumbai_count,
    if(topic = 'TeamSpecific', {sql.TEAM_TAGS_TEXT}, NULL) AS hashtags
FROM shown"""


def verified_consumer_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the verified consumer from its group's committed offsets, storing only unconsumed messages."""
    commits = read_table(spark, data_dir, "group_offsets")
    store = new_store(spark)
    store.restore(
        GROUP_OFFSETS,
        commits.withColumnsRenamed({"commit_id": "id", "committed_at": "timestamp"}),
    )
    consumer = replace(
        routes.VERIFIED_CONSUMER, table=with_message_position(VERIFIED_TWEETS)
    )
    messages = stream_backlog(spark, data_dir, consumer.topic)
    run_consumer(
        consumer, messages, store, new_stream_options(spark), group=VERIFIED_GROUP
    )
    return store.read(consumer.table).select(
        "partition_no", "msg_offset", *VERIFIED_TWEETS.columns
    )


VERIFIED_CONSUMER_RESUME_SQL = f"""
WITH starts AS (
    SELECT partition_no, arg_max(next_offset, commit_id) AS next_offset FROM group_offsets
    WHERE group_name = 'verified_tweets_group' AND topic = 'VerifiedUserCheck' GROUP BY 1)
SELECT partition_no, msg_offset, user_name, strictly_verified AS user_verified, text
FROM {_COMPLETE_POSTS_SQL} LEFT JOIN starts USING (partition_no)
WHERE topic = 'VerifiedUserCheck' AND msg_offset >= coalesce(next_offset, msg_offset)"""


def consumer_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every message that its consumer cannot store, with the rejection reason."""
    store = new_store(spark)
    store.append(
        REJECTED_MESSAGES,
        routes.find_rejected_messages(read_table(spark, data_dir, "topic_messages")),
    )
    return store.read(REJECTED_MESSAGES).select("msg_id", "topic", "reason")


CONSUMER_REJECTS_SQL = f"""
SELECT msg_id, topic,
    CASE WHEN NOT readable THEN 'bad_payload'
         WHEN topic = 'GeoLocation' AND city IS NULL THEN 'no_city'
         WHEN topic = 'TeamSpecific' AND tags IS NULL THEN 'bad_list'
         WHEN topic = 'TeamSpecific' AND len(team_tags) = 0 THEN 'no_team_tag'
         WHEN user_name IS NULL THEN 'no_user_name'
         WHEN text IS NULL THEN 'no_text' END AS reason
FROM {sql.decode_messages("topic_messages")}
WHERE topic IN ('VerifiedUserCheck', 'GeoLocation', 'TeamSpecific') AND reason IS NOT NULL"""


def team_rejects_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover team mentions from messages that the team consumer rejects for a malformed hashtag list."""
    return routes.recover_team_mentions(_read_backlog(spark, data_dir, TEAM_TOPIC))


TEAM_REJECTS_SALVAGE_SQL = rf"""
WITH broken AS (
    SELECT msg_id, user_name, text,
        [word FOR word IN regexp_extract_all(hashtags, '[\pL\pM\pN_]+') IF regexp_matches(lower(word), 'rcb|csk')]
        AS team_tags
    FROM {_COMPLETE_POSTS_SQL} WHERE topic = 'TeamSpecific' AND tags IS NULL)
SELECT msg_id, user_name, text, {sql.TEAM_TAGS_TEXT} AS hashtags FROM broken WHERE len(team_tags) > 0"""


def running_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running Delhi and Mumbai totals after each message on the location topic."""
    city_messages = located_messages(_read_backlog(spark, data_dir, GEO_TOPIC))
    return running_city_totals(materialize(city_messages, "located-messages"))


RUNNING_CITY_COUNTS_SQL = f"""
SELECT msg_id, city,
    count(*) FILTER (city = 'Delhi') OVER (ORDER BY msg_id) AS delhi_count,
    count(*) FILTER (city = 'Mumbai') OVER (ORDER BY msg_id) AS mumbai_count
FROM {sql.TOPIC_POSTS} WHERE topic = 'GeoLocation' AND city IS NOT NULL"""


def stream_running_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running city totals by streaming the topic in two batches, restarting the query between them."""
    broker = new_broker(spark)
    path = new_table_path(spark)
    options = new_stream_options(spark)
    for batch in split_into_batches(
        _read_backlog(spark, data_dir, GEO_TOPIC), "msg_id", 2
    ):
        broker.send(GEO_TOPIC, batch)
        totals = run_running_totals(
            broker.stream(GEO_TOPIC, at_once=True), path, options
        )
    return totals


STREAM_RUNNING_CITY_COUNTS_SQL = RUNNING_CITY_COUNTS_SQL


def window_consumer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and display every message on the window-count topic."""
    messages = stream_table(spark, data_dir, "window_messages")
    return run_window_consumer(
        messages, new_table_path(spark), new_stream_options(spark)
    )


WINDOW_CONSUMER_JOB_SQL = (
    f"SELECT msg_id, start_time, end_time, count, usernames FROM {sql.WINDOWS}"
)


def window_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest row per window from a topic that republishes all windows in every snapshot."""
    messages = stream_table(spark, data_dir, "window_messages")
    return run_current_windows(
        messages, new_table_path(spark), new_stream_options(spark)
    )


WINDOW_SNAPSHOT_UPSERT_SQL = f"""
SELECT start_time, end_time, count, usernames, msg_id FROM {sql.WINDOWS}
WHERE count IS NOT NULL QUALIFY msg_id = max(msg_id) OVER (PARTITION BY start_time)"""


def _read_backlog(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages").filter(col("topic") == topic)


def _consume_backlog(
    spark: SparkSession, data_dir: str, consumer: routes.Consumer
) -> DataFrame:
    store = new_store(spark)
    run_consumer(
        consumer,
        stream_backlog(spark, data_dir, consumer.topic),
        store,
        new_stream_options(spark),
    )
    return store.read(consumer.table).select(*consumer.table.columns)

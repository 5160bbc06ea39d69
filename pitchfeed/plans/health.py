"""Data quality and message delivery checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pitchfeed.operators import consumer_groups, quality, routes, topic_health, windows
from pitchfeed.plans import sql
from pitchfeed.schemas import POST_FIELDS, POST_TOPICS, RAW_TOPIC
from pitchfeed.sources.exports import parse_exports
from pitchfeed.sources.tables import read_table

_FIELD_NAMES_SQL = f"unnest({list(POST_FIELDS)})"
_NEWEST_SEEN_SQL = f"""(
SELECT msg_id, user_name, event_time,
    max(event_time) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
FROM {sql.RAW_POSTS} WHERE verified AND event_time IS NOT NULL)"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag on every partition of the topics it consumes."""
    return consumer_groups.compute_consumer_lag(
        *_read_messages_and_commits(spark, data_dir)
    )


CONSUMER_LAG_SQL = f"""
WITH positions AS (
    SELECT group_name, topic, partition_no, arg_max(next_offset, commit_id) AS next_offset
    FROM group_offsets GROUP BY ALL),
judged AS (
    SELECT *, next_offset IS NULL OR msg_offset >= next_offset AS is_unread
    FROM topic_messages
    JOIN (SELECT DISTINCT group_name, topic FROM group_offsets) USING (topic)
    LEFT JOIN positions USING (group_name, topic, partition_no))
SELECT group_name, topic, partition_no, next_offset, count(*) FILTER (is_unread) AS unread,
    min({sql.to_utc("received_at")}) FILTER (is_unread) AS oldest_unread
FROM judged GROUP BY ALL"""


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumer group offset rewinds and count the messages reprocessed and stored again after each."""
    return consumer_groups.find_offset_rewinds(
        *_read_messages_and_commits(spark, data_dir)
    )


CONSUMER_REWINDS_SQL = f"""
WITH moves AS (
    SELECT commit_id, group_name, topic, partition_no, next_offset, {sql.to_utc("committed_at")} AS committed_at,
        lag(next_offset) OVER (PARTITION BY group_name, topic, partition_no ORDER BY commit_id) AS from_offset
    FROM group_offsets QUALIFY next_offset < from_offset)
SELECT *, (
    SELECT count(*) FROM topic_messages sent
    WHERE sent.topic = moves.topic AND sent.partition_no = moves.partition_no
        AND msg_offset >= next_offset AND msg_offset < from_offset) AS messages_again
FROM moves"""


def consumer_reading_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from message arrival to offset commit, per consumer group, topic and day."""
    return consumer_groups.compute_consumption_delays(
        *_read_messages_and_commits(spark, data_dir)
    )


CONSUMER_READING_DELAY_SQL = f"""
WITH awaited AS (
    SELECT group_name, topic, {sql.to_utc("received_at")} AS arrival,
        min({sql.to_utc("committed_at")}) FILTER (next_offset > msg_offset) AS passed_at,
        date_diff('second', date_trunc('second', arrival), date_trunc('second', passed_at)) AS waited
    FROM topic_messages JOIN group_offsets USING (topic, partition_no) GROUP BY group_name, topic, msg_id, arrival)
SELECT group_name, topic, arrival::DATE AS day, count(*) AS messages, count(waited) AS committed,
    avg(waited) AS mean_seconds, max(waited) AS max_seconds
FROM awaited GROUP BY ALL"""


def topic_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each derived topic against the routing rules, counting misrouted, duplicate and missing posts."""
    return routes.count_routing_errors(read_table(spark, data_dir, "topic_messages"))


TOPIC_ROUTING_AUDIT_SQL = f"""
WITH judged AS (
    SELECT *, unnest({list(POST_TOPICS)}) AS audited, unnest([verified, city IS NOT NULL, bracketed_team]) AS fits
    FROM {sql.decode_messages("topic_messages")} WHERE topic IN {POST_TOPICS})
SELECT audited AS topic, count(*) FILTER (here) AS messages, count(*) FILTER (here AND NOT readable) AS unreadable,
    count(*) FILTER (here AND readable AND NOT fits) AS strays,
    count(*) FILTER (here AND fits) - count(DISTINCT post) FILTER (here AND fits) AS resends,
    count(DISTINCT post) FILTER (fits) - count(DISTINCT post) FILTER (here AND fits) AS missing_posts
FROM (SELECT *, topic = audited AS here, [{sql.FIELDS}] AS post FROM judged) GROUP BY audited"""


def window_count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how often each window was published, how its count changed, and when its final count first appeared."""
    return windows.summarise_window_revisions(
        read_table(spark, data_dir, "window_messages")
    )


WINDOW_COUNT_REVISIONS_SQL = f"""
WITH sent AS (
    SELECT *, arg_max(count, msg_id) OVER (PARTITION BY start_time) AS last_count
    FROM {sql.WINDOWS} WHERE count IS NOT NULL)
SELECT start_time, count(*) AS messages, count(DISTINCT count) AS distinct_counts,
    arg_min(count, msg_id) AS first_count, last_count, max(count) AS peak_count,
    min(received_at) FILTER (count = last_count) AS settled_at
FROM sent GROUP BY start_time, last_count"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the raw topic, which the streaming job silently skips."""
    return topic_health.find_offset_gaps(read_table(spark, data_dir, "raw_messages"))


TOPIC_OFFSET_GAPS_SQL = f"""
SELECT partition_no, lag(msg_offset) OVER along + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER along - 1 AS missing,
    lag({sql.to_utc("received_at")}) OVER along AS received_before, {sql.to_utc("received_at")} AS received_after
FROM raw_messages WINDOW along AS (PARTITION BY partition_no ORDER BY msg_offset, msg_id) QUALIFY missing > 0"""


def late_verified_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late verified posts that the one-minute watermark could drop from the window counts."""
    return topic_health.find_late_posts(read_table(spark, data_dir, "raw_messages"))


LATE_VERIFIED_POSTS_SQL = f"""
SELECT *, date_diff('second', event_time, newest_seen) AS seconds_behind FROM {_NEWEST_SEEN_SQL}
WHERE {sql.WINDOW_START} + INTERVAL 10 SECOND <= newest_seen - INTERVAL 60 SECOND"""


def lateness_limit_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts that the window aggregation would drop at watermark delays from ten seconds to one day."""
    return topic_health.count_drops_by_lateness_limit(
        read_table(spark, data_dir, "raw_messages")
    )


LATENESS_LIMIT_LOSSES_SQL = f"""
WITH judged AS (
    SELECT *, {sql.WINDOW_START} + INTERVAL 10 SECOND <= newest_seen - to_seconds(limit_seconds) AS late
    FROM (SELECT *, unnest([10, 60, 300, 3600, 21600, 86400]) AS limit_seconds FROM {_NEWEST_SEEN_SQL}))
SELECT limit_seconds, count(*) AS posts, count(*) FILTER (late) AS late_posts, late_posts / posts AS late_share,
    count(DISTINCT {sql.WINDOW_START}) FILTER (late) AS short_windows
FROM judged GROUP BY limit_seconds"""


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure partition skew and peak throughput per partition for the raw and derived topics."""
    raw = read_table(spark, data_dir, "raw_messages").withColumn(
        "topic", lit(RAW_TOPIC)
    )
    return topic_health.compute_partition_load(
        raw.unionByName(read_table(spark, data_dir, "topic_messages"))
    )


TOPIC_PARTITION_LOAD_SQL = f"""
WITH minutes AS (
    SELECT topic, partition_no, date_trunc('minute', {sql.to_utc("received_at")}) AS minute, count(*) AS n,
        coalesce(sum(octet_length(payload)), 0) AS size
    FROM (SELECT *, 'ipl_raw' AS topic FROM raw_messages UNION ALL BY NAME FROM topic_messages) GROUP BY ALL)
SELECT topic, partition_no, sum(n)::BIGINT AS messages, sum(size)::BIGINT AS payload_bytes, max(n) AS peak_messages,
    first(minute ORDER BY n DESC, minute) AS peak_minute,
    sum(n) / sum(sum(n)) OVER (PARTITION BY topic) AS topic_share
FROM minutes GROUP BY topic, partition_no"""


def payload_member_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw topic's payload fields and their JSON types per day, to detect producer schema drift."""
    return quality.detect_schema_drift(read_table(spark, data_dir, "raw_messages"))


PAYLOAD_MEMBER_DRIFT_SQL = f"""
WITH members AS (
    SELECT received_at::DATE AS day, key AS member,
        CASE WHEN type = 'NULL' OR value::VARCHAR = 'NaN' THEN 'null' WHEN type = 'VARCHAR' THEN 'string'
             WHEN type IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type) ELSE 'number' END AS json_type
    FROM {sql.with_json_body("raw_messages")}, json_each(body))
SELECT *, count(*) AS messages, member IN {POST_FIELDS} AS declared FROM members GROUP BY ALL"""


def arrival_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly latency from event time to arrival on the raw topic, to help choose a watermark delay."""
    return topic_health.compute_arrival_delays(
        read_table(spark, data_dir, "raw_messages")
    )


ARRIVAL_DELAY_BY_HOUR_SQL = f"""
WITH delays AS (
    SELECT date_trunc('hour', received_at) AS hour_start,
        date_diff('second', event_time, date_trunc('second', received_at)) AS delay
    FROM {sql.RAW_POSTS} WHERE event_time IS NOT NULL)
SELECT hour_start, count(*) AS posts, count(*) FILTER (delay > 60) AS over_limit,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_delay,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay,
    max(delay) AS max_delay
FROM delays GROUP BY hour_start"""


def archive_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw topic with the archive, counting matched, missing and duplicate posts per day."""
    archive, messages = (
        read_table(spark, data_dir, name) for name in ("tweets", "raw_messages")
    )
    return topic_health.reconcile(archive, messages)


ARCHIVE_TOPIC_RECONCILE_SQL = f"""
WITH copies AS (
    SELECT user_name, event_time, text, count(*) FILTER (archived) AS kept, count(*) FILTER (NOT archived) AS sent
    FROM (SELECT user_name, event_time, text, true AS archived FROM {sql.ARCHIVE}
          UNION ALL SELECT user_name, event_time, text, false FROM {sql.RAW_POSTS})
    WHERE event_time IS NOT NULL GROUP BY ALL)
SELECT event_time::DATE AS day, count(*) FILTER (kept > 0 AND sent > 0) AS in_both,
    count(*) FILTER (sent = 0) AS archive_only, count(*) FILTER (kept = 0) AS topic_only,
    sum(greatest(kept - 1, 0))::BIGINT AS archive_repeats, sum(greatest(sent - 1, 0))::BIGINT AS topic_repeats
FROM copies GROUP BY 1"""


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and malformed values in each of the archive's 13 post fields."""
    return quality.profile_fields(read_table(spark, data_dir, "tweets"))


FIELD_QUALITY_PROFILE_SQL = f"""
WITH cells AS (SELECT row_id, {_FIELD_NAMES_SQL} AS field, unnest([{sql.FIELDS}]) AS cell FROM tweets)
SELECT field, count(row_id) - count(cell) AS null_values,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_values,
    count(DISTINCT cell) AS distinct_values, max(length(cell)) AS max_length,
    count(cell) FILTER (CASE
        WHEN field IN ('date', 'user_created') THEN {sql.parse_time("cell")} IS NULL
        WHEN field IN ('user_followers', 'user_friends', 'user_favourites') THEN {sql.parse_count("cell")} IS NULL
        WHEN field IN ('user_verified', 'is_retweet') THEN NOT regexp_full_match(lower(cell), ' *(true|false) *')
        WHEN field = 'hashtags' THEN NOT {sql.is_list("cell")} END) AS invalid_values
FROM (SELECT {_FIELD_NAMES_SQL} AS field) LEFT JOIN cells USING (field) GROUP BY field"""


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per export file, showing where malformed values would change an inferred schema."""
    files = read_table(spark, data_dir, "tweet_files")
    return quality.infer_types(parse_exports(files), files.select("file_name"))


CSV_TYPE_INFERENCE_SQL = rf"""
WITH cells AS (SELECT file_name, {_FIELD_NAMES_SQL} AS field, unnest([{sql.FIELDS}]) AS cell FROM {sql.RECORDS})
SELECT file_name, field, count(cell) AS filled,
    CASE WHEN count(cell) = 0 THEN 'string'
         WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
         WHEN bool_and(regexp_full_match(cell, '-?[0-9]{{1,18}}')) THEN 'long'
         WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
         WHEN bool_and({sql.parse_time("cell")} IS NOT NULL) THEN 'timestamp'
         ELSE 'string' END AS inferred_type
FROM (SELECT DISTINCT file_name, {_FIELD_NAMES_SQL} AS field FROM tweet_files)
LEFT JOIN (SELECT * FROM cells WHERE cell IS NOT NULL) USING (file_name, field)
GROUP BY file_name, field"""


def _read_messages_and_commits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "topic_messages"), read_table(
        spark, data_dir, "group_offsets"
    )

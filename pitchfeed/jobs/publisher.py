"""Publish posts to the raw topic, one JSON message per post, without filtering or transformation."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from pitchfeed.functions.times import parse_time
from pitchfeed.operators.messages import encode_raw_payload
from pitchfeed.operators.ordered import with_row_number
from pitchfeed.operators.topic_health import find_posts_missing_from_topic
from pitchfeed.schemas import POST_FIELDS, RAW_TOPIC
from pitchfeed.settings import InvalidSettingError
from pitchfeed.sources.brokers import Broker
from pitchfeed.sources.exports import pack_small_files
from pitchfeed.workspace import materialize, materialize_with_count


def publish_archive(archive: DataFrame, broker: Broker, topic: str = RAW_TOPIC) -> None:
    """Publish in ``row_id`` order, assigning consecutive message ids after the topic's last id."""
    broker.send(topic, _numbered_messages(archive, broker.last_msg_id(topic)))


def publish_records(records: DataFrame, broker: Broker, topic: str = RAW_TOPIC) -> None:
    """Publish records without a shuffle, preserving order within each partition."""
    msg_id = monotonically_increasing_id() + (broker.last_msg_id(topic) + 1)
    with pack_small_files(records.sparkSession):
        broker.send(
            topic,
            records.select(
                msg_id.alias("msg_id"), encode_raw_payload().alias("payload")
            ),
        )


def republish_missing(
    archive: DataFrame,
    sent: DataFrame,
    broker: Broker,
    since: str | None = None,
    older_expired: bool = False,
) -> None:
    """Publish the archived posts missing from the ``sent`` messages, once each and in archive order.

    For a topic with limited retention, start at the first retained post (``older_expired``) or the first post at or
    after ``since``, a timestamp in the post date format. All subsequent rows are considered, regardless of date.
    """
    if since is not None:
        start_time = parse_time(lit(since))
        if archive.sparkSession.range(1).filter(start_time.isNotNull()).isEmpty():
            raise InvalidSettingError(
                f"since must be a time written like '2022-04-21 00:00:00', not {since!r}"
            )
        first_row_id = (
            archive.filter(parse_time() >= start_time).agg(F.min("row_id")).first()[0]
        )
        archive = archive.filter(col("row_id") >= first_row_id)
    publish_archive(
        materialize(
            find_posts_missing_from_topic(archive, sent, older_expired), "lost-posts"
        ),
        broker,
    )


def replay_archive(
    archive: DataFrame,
    broker: Broker,
    per_second: float,
    seconds_between: float = 5,
    topic: str = RAW_TOPIC,
) -> None:
    """Simulate match-day traffic by publishing in ``row_id`` order, throttled to ``per_second`` messages per second.

    Messages are sorted and materialized first, so each batch is a range scan that benefits from data skipping.
    """
    if per_second <= 0:
        raise ValueError("per_second must be above 0")
    first_id = broker.last_msg_id(topic) + 1
    numbered = _numbered_messages(archive, first_id - 1)
    messages, count = materialize_with_count(
        numbered.sortWithinPartitions("msg_id"), "replay"
    )
    batch_size = max(int(per_second * seconds_between), 1)
    start_time = time.monotonic()
    for offset in range(0, count, batch_size):
        time.sleep(max(start_time + offset / per_second - time.monotonic(), 0))
        broker.send(
            topic,
            messages.filter(
                col("msg_id").between(
                    first_id + offset, first_id + offset + batch_size - 1
                )
            ),
        )


def records_to_archive(records: DataFrame) -> DataFrame:
    """Materialize records read directly from files as an archive whose ``row_id`` preserves order within each file."""
    return materialize(
        records.select(monotonically_increasing_id().alias("row_id"), *POST_FIELDS),
        "archive",
    )


def _numbered_messages(archive: DataFrame, last_id: int) -> DataFrame:
    numbered = with_row_number(archive, "row_id")
    return numbered.select(
        (col("position") + last_id).alias("msg_id"),
        encode_raw_payload().alias("payload"),
    )

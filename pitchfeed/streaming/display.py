"""Display every post accepted by the verified, location and team consumers, whether or not it can be stored."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when, zeroifnull

from pitchfeed.operators.cities import RUNNING_TOTAL_COLUMNS, running_city_totals
from pitchfeed.operators.columns import evaluate_once
from pitchfeed.operators.messages import decode
from pitchfeed.operators.routes import CONSUMERS, REJECT_REASONS
from pitchfeed.schemas import GEO_TOPIC, POST_TOPICS, TEAM_TOPIC, VERIFIED_TOPIC
from pitchfeed.sinks.console import write_transcript
from pitchfeed.sinks.folders import FolderTable
from pitchfeed.streaming.runner import (
    StreamOptions,
    parse_batch_id,
    start_foreach_batch_query,
    await_termination,
)
from pitchfeed.workspace import cached, delete_materialized, materialize_with_metrics

log = logging.getLogger(__name__)

_SHOWN_SCHEMA = (
    "msg_id bigint, topic string, user_name string, text string, date string, user_verified boolean, "
    "location string, delhi_count bigint, mumbai_count bigint, hashtags string"
)
_SKIPPED_SCHEMA = "msg_id bigint, topic string, reason string"
# Topic-specific columns displayed after a post's author and text.
_DETAIL_COLUMNS_BY_TOPIC = {
    VERIFIED_TOPIC: ["user_verified"],
    GEO_TOPIC: ["date", "location", *RUNNING_TOTAL_COLUMNS],
    TEAM_TOPIC: ["date", "hashtags"],
}


def run_display(messages: DataFrame, path: str, options: StreamOptions) -> DataFrame:
    """Display posts from a stream with a ``topic`` column, and return the table of all displayed posts at ``path``.

    Each batch writes one line per post under ``<path>/_shown/<topic>/``, where files sorted by name are in ``msg_id``
    order. City posts include running totals for both cities, ordered by batch and then by ``msg_id``. Messages that
    are malformed or invalid for their topic are counted in the log and written to the table ``<path>/_skipped``.
    Restarting with the same ``options`` resumes without losing or duplicating lines.
    """
    spark = messages.sparkSession
    shown_table = FolderTable(spark, path, _SHOWN_SCHEMA)
    skipped_table = FolderTable(spark, f"{path}/_skipped", _SKIPPED_SCHEMA)
    totals = (
        shown_table.read()
        .agg(*[zeroifnull(F.max(name)).alias(name) for name in RUNNING_TOTAL_COLUMNS])
        .first()
        .asDict()
    )

    def display_batch(batch_df: DataFrame, batch_label: str) -> None:
        # This table is written last, so any batch in it is complete and already included in the totals.
        if shown_table.has_load(batch_label):
            return
        validated, counts = materialize_with_metrics(
            batch_df, "display", **_batch_count_metrics()
        )
        with cached(
            _with_running_totals(validated.filter("reason IS NULL"), totals)
        ) as posts:
            for topic in filter(counts.get, POST_TOPICS):
                lines = posts.filter(col("topic") == topic).select(
                    "msg_id", "user_name", "text", *_DETAIL_COLUMNS_BY_TOPIC[topic]
                )
                sortable_label = f"{parse_batch_id(batch_label):010}-{batch_label}"
                write_transcript(
                    lines.repartitionByRange("msg_id"),
                    f"{path}/_shown/{topic}",
                    sortable_label,
                )
            if reasons := [
                f"{counts[reason]} as {reason}"
                for reason in REJECT_REASONS
                if counts[reason]
            ]:
                log.info("messages skipped: %s", ", ".join(reasons))
                skipped_table.append(
                    validated.filter("reason IS NOT NULL"), batch_label
                )
            shown_table.append(posts, batch_label)
        totals.update({name: total + counts[name] for name, total in totals.items()})
        delete_materialized(validated)

    await_termination(
        [
            start_foreach_batch_query(
                _with_details_and_skip_reason(messages),
                "display",
                options,
                display_batch,
            )
        ],
        options,
    )
    return shown_table.read()


def _with_details_and_skip_reason(messages: DataFrame) -> DataFrame:
    """Decode messages, adding topic-specific detail columns and a ``reason`` for those to be skipped."""
    topic = col("topic")
    fields = ("user_name", "text", "date", *[consumer.field for consumer in CONSUMERS])
    posts = decode(messages.filter(topic.isin(*POST_TOPICS)), fields)
    reject_reasons = [
        when(topic == consumer.topic, consumer.objection()) for consumer in CONSUMERS
    ]
    validated = evaluate_once(
        posts,
        "reason",
        coalesce(when(~col("readable"), "bad_payload"), *reject_reasons),
    )
    details = [
        when(topic == consumer.topic, consumer.value()).alias(consumer.column)
        for consumer in CONSUMERS
    ]
    date = when(topic != VERIFIED_TOPIC, col("date")).alias("date")
    return validated.select(
        "msg_id", "topic", "reason", "user_name", "text", date, *details
    )


def _batch_count_metrics() -> dict[str, Column]:
    """Build aggregates that count a batch's displayed posts by topic and by city, and skipped messages by reason."""
    predicates = {
        topic: (col("topic") == topic) & col("reason").isNull() for topic in POST_TOPICS
    }
    predicates |= {
        name: col("location") == city for name, city in RUNNING_TOTAL_COLUMNS.items()
    }
    predicates |= {reason: col("reason") == reason for reason in REJECT_REASONS}
    return {name: count_if(predicate) for name, predicate in predicates.items()}


def _with_running_totals(posts: DataFrame, prior_totals: dict[str, int]) -> DataFrame:
    is_geo_topic = col("topic") == GEO_TOPIC
    batch_totals = running_city_totals(
        posts.filter(is_geo_topic).withColumn("city", col("location"))
    ).drop("city")
    cumulative_totals = batch_totals.withColumns(
        {name: col(name) + total for name, total in prior_totals.items()}
    )
    return cumulative_totals.unionByName(
        posts.filter(~is_geo_topic), allowMissingColumns=True
    )

"""Route posts to the verified-author, city and team topics, and define what each consumer stores."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    size,
    stack,
    struct,
    when,
)

from pitchfeed.functions.fields import fingerprint, is_exactly_true, is_verified
from pitchfeed.functions.places import city_of, names_city
from pitchfeed.functions.tags import (
    is_tag_list,
    names_any_team,
    names_team_in_brackets,
    salvaged_team_tags_text,
    team_tags_text,
)
from pitchfeed.operators.columns import evaluate_once
from pitchfeed.operators.messages import (
    decode,
    decode_readable_posts,
    encode_routed_payload,
)
from pitchfeed.schemas import (
    GEO_TOPIC,
    POST_FIELDS,
    POST_TOPICS,
    QUARANTINE_TOPIC,
    TEAM_TOPIC,
    VERIFIED_TOPIC,
)
from pitchfeed.sinks.tables import GEO_LOCATION, TEAM_MENTIONS, VERIFIED_TWEETS, Table

# Reasons a consumer may reject a message, in evaluation order.
REJECT_REASONS = (
    "bad_payload",
    "no_city",
    "bad_list",
    "no_team_tag",
    "no_user_name",
    "no_text",
)


def topic_predicates() -> dict[str, Column]:
    """Return the routing predicate for each post topic. The predicates never evaluate to null."""
    return {
        VERIFIED_TOPIC: is_verified(),
        GEO_TOPIC: names_city(),
        TEAM_TOPIC: names_team_in_brackets(),
    }


def route_messages(messages: DataFrame) -> DataFrame:
    """Route raw messages, returning one ``topic, msg_id, payload`` row per matching topic.

    Unreadable messages go to the quarantine topic with their original bytes. Each message is parsed once
    and encoded at most once, regardless of how many topics it matches.
    """
    rules = topic_predicates() | {QUARANTINE_TOPIC: ~col("readable")}
    topics = array_remove(
        array(*[when(rule, topic).otherwise("") for topic, rule in rules.items()]), ""
    )
    routed = evaluate_once(decode(messages), "topics", topics).filter(
        size("topics") > 0
    )
    payload = when(col("readable"), encode_routed_payload().cast("binary")).otherwise(
        col("payload")
    )
    return routed.withColumn("payload", payload).select(
        explode("topics").alias("topic"), "msg_id", "payload"
    )


@dataclass(frozen=True)
class Consumer:
    """Mapping and validation rules for loading one topic's posts into one table.

    Besides ``user_name`` and ``text``, a consumer reads one ``field`` and stores ``value()`` in ``column``.
    ``objection()`` returns the consumer-specific reject reason, or null if there is none.
    """

    topic: str
    table: Table
    field: str
    column: str
    value: Callable[[], Column]
    objection: Callable[[], Column]

    def reason(self) -> Column:
        """Return the first applicable reject reason, or null if the post is valid."""
        missing = [
            when(col(name).isNull(), f"no_{name}")
            for name in self.table.required
            if name != self.column
        ]
        return coalesce(self.objection(), *missing)

    def judge_posts(self, posts: DataFrame) -> DataFrame:
        """Validate posts, adding the reject ``reason`` and the consumer's output column."""
        return posts.withColumns({"reason": self.reason(), self.column: self.value()})

    def judge_messages(self, messages: DataFrame, *extra_fields: str) -> DataFrame:
        """Decode and validate messages. Unreadable messages get the reason ``bad_payload``."""
        validated = self.judge_posts(
            decode(messages, ("user_name", "text", self.field, *extra_fields))
        )
        return validated.withColumn("reason", _reason_or_bad_payload(col("reason")))


def _team_reject_reason() -> Column:
    # A valid list has no letters between its elements, so the whole string can be searched without parsing it.
    return when(~is_tag_list(), "bad_list").when(~names_any_team(), "no_team_tag")


def _reason_or_bad_payload(reason: Column) -> Column:
    return when(col("readable"), reason).otherwise("bad_payload")


VERIFIED_CONSUMER = Consumer(
    topic=VERIFIED_TOPIC,
    table=VERIFIED_TWEETS,
    field="user_verified",
    column="user_verified",
    value=lambda: is_exactly_true("user_verified"),
    objection=lambda: lit(None).cast("string"),
)
GEO_CONSUMER = Consumer(
    topic=GEO_TOPIC,
    table=GEO_LOCATION,
    field="user_location",
    column="location",
    value=city_of,
    objection=lambda: when(~names_city(), "no_city"),
)
TEAM_CONSUMER = Consumer(
    topic=TEAM_TOPIC,
    table=TEAM_MENTIONS,
    field="hashtags",
    column="hashtags",
    value=team_tags_text,
    objection=_team_reject_reason,
)
CONSUMERS = (VERIFIED_CONSUMER, GEO_CONSUMER, TEAM_CONSUMER)


def find_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the backlog messages rejected by their topic's consumer. Requires a ``topic`` column."""
    consumed = messages.filter(
        col("topic").isin([consumer.topic for consumer in CONSUMERS])
    )
    posts = decode(
        consumed, ("user_name", "text", *[consumer.field for consumer in CONSUMERS])
    )
    reason = coalesce(
        *[
            when(col("topic") == consumer.topic, consumer.reason())
            for consumer in CONSUMERS
        ]
    )
    validated = evaluate_once(posts, "reason", _reason_or_bad_payload(reason))
    return validated.filter(col("reason").isNotNull()).select(
        "msg_id", "topic", "reason", "payload"
    )


def recover_team_mentions(messages: DataFrame) -> DataFrame:
    """Recover ``team_mentions`` rows from team messages rejected only for a malformed tag list."""
    posts = decode_readable_posts(messages, ("user_name", "text", "hashtags")).dropna(
        subset=["user_name", "text"]
    )
    malformed = posts.filter(names_any_team() & ~is_tag_list())
    return malformed.select(
        "msg_id", "user_name", "text", salvaged_team_tags_text().alias("hashtags")
    )


def find_route_differences(posts: DataFrame) -> DataFrame:
    """Return ``row_id, route, reason`` for posts that the batch job keeps but streaming drops or changes."""
    missing_field = when(
        col("user_name").isNull() | col("text").isNull(), "missing_field"
    )
    stored_false = when(~is_exactly_true("user_verified"), "stored_false")
    malformed_tags = when(~names_team_in_brackets(), "no_brackets").when(
        ~is_tag_list(), "bad_list"
    )
    reasons = {
        "verified": when(is_verified(), coalesce(missing_field, stored_false)),
        "geo": when(missing_field.isNotNull() & names_city(), missing_field),
        "team": when(names_any_team(), coalesce(malformed_tags, missing_field)),
    }
    routes = [
        struct(lit(name).alias("route"), reason.alias("reason"))
        for name, reason in reasons.items()
    ]
    return posts.select("row_id", inline(array(*routes))).filter(
        col("reason").isNotNull()
    )


def count_routing_errors(messages: DataFrame) -> DataFrame:
    """Count total, unreadable, misrouted and duplicate messages for each post topic in a backlog.

    ``strays`` counts misrouted messages, and ``resends`` counts exact duplicates of correctly routed posts.
    ``missing_posts`` counts posts that belong on the topic but appear only on the other two.
    """
    posts = decode(messages.filter(col("topic").isin(*POST_TOPICS)))
    topic_flags = [
        predicate.alias(f"fits_{topic}")
        for topic, predicate in topic_predicates().items()
    ]
    copy_counts = posts.groupBy(
        "readable", fingerprint(*POST_FIELDS), *topic_flags
    ).agg(*[count_if(col("topic") == topic).alias(topic) for topic in POST_TOPICS])
    stack_args = [
        arg for topic in POST_TOPICS for arg in (lit(topic), topic, f"fits_{topic}")
    ]
    by_topic = copy_counts.select(
        "readable",
        stack(lit(len(POST_TOPICS)), *stack_args).alias("topic", "copies", "fits"),
    )
    readable = col("readable")
    copies = col("copies")
    matches_topic = col("fits")
    return by_topic.groupBy("topic").agg(
        F.sum(copies).alias("messages"),
        F.sum(when(~readable, copies).otherwise(0)).alias("unreadable"),
        F.sum(when(readable & ~matches_topic, copies).otherwise(0)).alias("strays"),
        F.sum(when(matches_topic & (copies > 0), copies - 1).otherwise(0)).alias(
            "resends"
        ),
        count_if(matches_topic & (copies == 0)).alias("missing_posts"),
    )

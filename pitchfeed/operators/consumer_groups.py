"""Consumer group metrics from the commit log: committed offsets, lag, rewinds and consumption delay.

A commit's ``next_offset`` is the first offset the group has not read. To avoid a range join between commits and the
messages they cover, the two are unioned and ordered by offset, and aggregates are computed over the preceding rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    lit,
    max_by,
    stack,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from pitchfeed.functions.times import to_utc_date
from pitchfeed.operators.folds import last_of, min_of, sum_of
from pitchfeed.operators.groups import broadcast_if_small
from pitchfeed.operators.ordered import with_preceding_aggregates
from pitchfeed.workspace import materialize

_PARTITION_KEY = ["topic", "partition_no"]
_GROUP_PARTITION_KEY = ["group_name", *_PARTITION_KEY]
_OFFSET_SORT_COLUMNS = ["offset", "is_message", "id"]


def get_committed_offsets(
    commits: DataFrame, order_column: str = "commit_id"
) -> DataFrame:
    """Return each group's latest committed ``next_offset`` per topic partition, even if that commit is a rewind."""
    return commits.groupBy(*_GROUP_PARTITION_KEY).agg(
        max_by("next_offset", order_column).alias("next_offset")
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Count each group's unread messages on every partition of the topics it has committed offsets for."""
    backlog = struct(
        count("*").alias("unread"), F.min("received_at").alias("oldest_unread")
    )

    committed_offsets = materialize(get_committed_offsets(commits), "group-positions")
    full_backlog = messages.groupBy(*_PARTITION_KEY).agg(backlog.alias("whole"))
    remaining_backlog = (
        messages.join(broadcast_if_small(committed_offsets), _PARTITION_KEY)
        .filter(col("msg_offset") >= col("next_offset"))
        .groupBy(*_GROUP_PARTITION_KEY)
        .agg(backlog.alias("remaining"))
    )
    group_partitions = full_backlog.join(
        committed_offsets.select("group_name", "topic").distinct(), "topic"
    )
    lag = when(col("next_offset").isNull(), col("whole")).otherwise(col("remaining"))
    return (
        group_partitions.join(committed_offsets, _GROUP_PARTITION_KEY, "left")
        .join(remaining_backlog, _GROUP_PARTITION_KEY, "left")
        .select(
            *_GROUP_PARTITION_KEY,
            "next_offset",
            zeroifnull(lag["unread"]).alias("unread"),
            lag["oldest_unread"].alias("oldest_unread"),
        )
    )


def find_offset_rewinds(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Find commits that rewind a group from its previous offset (``from_offset``) and count the messages replayed."""
    with_previous_offset = with_preceding_aggregates(
        commits,
        by=_GROUP_PARTITION_KEY,
        order=["commit_id"],
        from_offset=last_of(col("next_offset")),
    )
    rewinds = materialize(
        with_previous_offset.filter(col("next_offset") < col("from_offset")), "rewinds"
    )
    signed_offsets = stack(lit(2), "from_offset", lit(1), "next_offset", lit(-1)).alias(
        "offset", "sign"
    )
    events = _union_messages_and_commits(
        messages.select(*_PARTITION_KEY, "msg_offset", "msg_id"),
        rewinds.select("*", signed_offsets),
    )
    running_counts = with_preceding_aggregates(
        events,
        by=_PARTITION_KEY,
        order=_OFFSET_SORT_COLUMNS,
        messages_below=sum_of(col("is_message")),
    )
    bounds_by_rewind = running_counts.filter(col("is_message") == 0).groupBy(
        *rewinds.columns
    )
    return bounds_by_rewind.agg(
        F.sum(col("sign") * col("messages_below")).alias("messages_again")
    )


def compute_consumption_delays(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the delay from message arrival to the first commit past its offset, per group, topic and arrival day.

    Only partitions the group has committed on are included. ``committed`` counts the messages covered by any commit.
    """
    group_partitions = broadcast_if_small(
        commits.select(*_GROUP_PARTITION_KEY).distinct()
    )
    group_messages = messages.join(group_partitions, _PARTITION_KEY).select(
        *_GROUP_PARTITION_KEY, "msg_offset", "msg_id", "received_at"
    )
    events = _union_messages_and_commits(
        group_messages, commits.withColumnRenamed("next_offset", "offset")
    )
    reversed_events = events.withColumns(
        {name: bitwise_not(name) for name in _OFFSET_SORT_COLUMNS}
    )
    with_commit_time = with_preceding_aggregates(
        reversed_events,
        by=_GROUP_PARTITION_KEY,
        order=_OFFSET_SORT_COLUMNS,
        passed_at=min_of(col("committed_at")),
    )
    delay_seconds = unix_seconds("passed_at") - unix_seconds("received_at")
    return (
        with_commit_time.dropna(subset="received_at")
        .groupBy("group_name", "topic", to_utc_date("received_at").alias("day"))
        .agg(
            count("*").alias("messages"),
            count("passed_at").alias("committed"),
            avg(delay_seconds).alias("mean_seconds"),
            F.max(delay_seconds).alias("max_seconds"),
        )
    )


def _union_messages_and_commits(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Union messages and commits with a shared ``offset`` column. At equal offsets, commits sort before messages."""
    message_events = messages.withColumnsRenamed(
        {"msg_offset": "offset", "msg_id": "id"}
    ).withColumn("is_message", lit(1))
    commit_events = commits.withColumns({"id": col("commit_id"), "is_message": lit(0)})
    return message_events.unionByName(commit_events, allowMissingColumns=True)

"""Schema definitions for the stored tables."""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


@dataclass(frozen=True)
class Table:
    """A table's name and the columns that a job supplies.

    The store adds a unique, increasing ``id`` if ``numbered``, and the insertion ``timestamp`` if ``stamped``.
    """

    name: str
    columns: dict[str, str]
    required: tuple[str, ...] = ()
    numbered: bool = True
    stamped: bool = True

    @property
    def stored_columns(self) -> dict[str, str]:
        id_column = {"id": "bigint"} if self.numbered else {}
        timestamp_column = {"timestamp": "timestamp"} if self.stamped else {}
        return id_column | self.columns | timestamp_column

    def missing_value(self) -> Column:
        """Return ``no_<column>`` for a row's first null required column, or null if the row is valid."""
        reasons = [when(col(name).isNull(), f"no_{name}") for name in self.required]
        return coalesce(*reasons, lit(None).cast("string"))


# Populated by the consumers.
VERIFIED_TWEETS = Table(
    "verified_tweets",
    {"user_name": "string", "user_verified": "boolean", "text": "string"},
    required=("user_name", "user_verified", "text"),
)
GEO_LOCATION = Table(
    "geo_location",
    {"user_name": "string", "text": "string", "location": "string"},
    required=("user_name", "text", "location"),
)
TEAM_MENTIONS = Table(
    "team_mentions",
    {"user_name": "string", "text": "string", "hashtags": "string"},
    required=("user_name", "text", "hashtags"),
)

# Populated by the batch job.
VERIFIED_TWEETS_BATCH = Table(
    "verified_tweets_batch",
    {"user_name": "string", "text": "string", "user_verified": "boolean"},
    stamped=False,
)
GEO_TWEETS_BATCH = Table(
    "geo_tweets_batch",
    {
        "user_name": "string",
        "text": "string",
        "user_location": "string",
        "user_verified": "boolean",
    },
    stamped=False,
)
TEAM_TWEETS_BATCH = Table(
    "team_tweets_batch",
    {
        "user_name": "string",
        "text": "string",
        "hashtags": "string",
        "user_verified": "boolean",
    },
    stamped=False,
)
BATCH_METRICS = Table(
    "batch_metrics",
    {"execution_time": "double", "cpu_percent": "double", "memory_usage_mb": "double"},
)

STREAM_TABLES = (VERIFIED_TWEETS, GEO_LOCATION, TEAM_MENTIONS)
BATCH_TABLES = (VERIFIED_TWEETS_BATCH, GEO_TWEETS_BATCH, TEAM_TWEETS_BATCH)
RESULT_TABLES = STREAM_TABLES + BATCH_TABLES

# Dead-letter tables for rejected rows. Several jobs append concurrently, so no ids are generated.
REJECTED_RECORDS = Table(
    "rejected_records",
    dict.fromkeys(
        [
            "reason",
            "user_name",
            "text",
            "user_location",
            "hashtags",
            "verified_as_written",
        ],
        "string",
    ),
    numbered=False,
)
REJECTED_MESSAGES = Table(
    "rejected_messages",
    {"msg_id": "bigint", "topic": "string", "reason": "string", "payload": "binary"},
    numbered=False,
)

# Commit log of consumer group offsets. Ids reflect commit order.
GROUP_OFFSETS = Table(
    "group_offsets",
    {
        "group_name": "string",
        "topic": "string",
        "partition_no": "bigint",
        "next_offset": "bigint",
    },
)


def with_message_position(table: Table) -> Table:
    """Return a copy of the table definition with columns for the source message's partition and offset."""
    return replace(
        table,
        columns=table.columns | {"partition_no": "bigint", "msg_offset": "bigint"},
    )

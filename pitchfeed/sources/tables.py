"""Readers for the Parquet tables in a data folder, each a file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from pitchfeed.schemas import MESSAGE_SCHEMA, POST_SCHEMA
from pitchfeed.sources.file_streams import create_file_stream_reader

SCHEMAS = {
    "tweets": f"row_id bigint, {POST_SCHEMA}",
    "tweet_files": "file_id bigint, file_name string, content string",
    "raw_messages": MESSAGE_SCHEMA,
    "topic_messages": f"topic string, {MESSAGE_SCHEMA}",
    "window_messages": "msg_id bigint, received_at timestamp, payload binary",
    "group_offsets": (
        "commit_id bigint, group_name string, topic string, partition_no bigint, next_offset bigint, "
        "committed_at timestamp"
    ),
    "stored_geo_posts": "id bigint, user_name string, text string, location string, timestamp timestamp",
    "batch_metrics": (
        "id bigint, execution_time double, cpu_percent double, memory_usage_mb double, timestamp timestamp"
    ),
    "watch_terms": "term_id bigint, kind string, label string, term string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, at_once: bool = False
) -> DataFrame:
    """Stream the table in place, reading existing files first and then new files as they arrive."""
    # A file stream requires a directory or a glob. The braces form a glob that also matches a single file.
    return create_file_stream_reader(spark, SCHEMAS[name], at_once).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def stream_backlog(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Stream one topic's messages from the ``topic_messages`` table."""
    messages = stream_table(spark, data_dir, "topic_messages")
    return messages.filter(messages["topic"] == topic).drop("topic")

"""Kafka and folder-backed message brokers with a common interface."""

import json
import uuid
from collections.abc import Mapping
from contextlib import closing
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    current_timestamp,
    get,
    lit,
    pmod,
    shiftleft,
    struct,
    xxhash64,
)

from pitchfeed import filesystem
from pitchfeed.schemas import MESSAGE_SCHEMA
from pitchfeed.session import (
    limit_listing_parallelism,
    get_bytes_per_batch,
    get_parallelism,
)
from pitchfeed.sources.file_streams import create_file_stream_reader
from pitchfeed.sources.replay import split_into_batches
from pitchfeed.workspace import delete_materialized, materialize_with_count

_KAFKA_PARTITION_BITS = 16
_TYPICAL_MESSAGE_BYTES = 512
_MSG_ID_HEADER = "msg_id"
# Kafka's sentinel value for the earliest offset.
_EARLIEST_OFFSET = -2


class Broker(Protocol):
    """Message broker interface. Messages are read as ``msg_id, partition_no, msg_offset, received_at, payload``."""

    def read(self, topic: str) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(
        self, topic: str, at_once: bool = False, starts: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Stream the topic from its earliest message, skipping offsets that are no longer available.

        A backlog is read in bounded micro-batches unless ``at_once`` is set. ``starts`` is a hint for sources without
        filter pushdown: it maps each partition to the offset before which the caller will drop all messages anyway.
        """

    def send(self, topic: str, messages: DataFrame, label: str | None = None) -> None:
        """Send ``msg_id, payload`` rows to one topic in ``msg_id`` order. ``label`` identifies a retried batch."""

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Like :meth:`send`, but route each message by its ``topic`` column, in a single pass."""

    def last_msg_id(self, topic: str) -> int:
        """Return the topic's highest ``msg_id``, after which a publisher resumes numbering."""


class FolderBroker:
    """Broker with one folder per topic and one subfolder of Parquet files per published batch.

    A topic has one logical partition, ordered by ``msg_id``, and any number of files to read in parallel.
    A batch is committed to a topic with a single rename, and writes are idempotent by label.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    def read(self, topic: str) -> DataFrame:
        with limit_listing_parallelism(self._spark):
            return self._spark.read.schema(MESSAGE_SCHEMA).parquet(
                self._folder(topic), recursiveFileLookup=True
            )

    def stream(
        self, topic: str, at_once: bool = False, starts: Mapping[int, int] | None = None
    ) -> DataFrame:
        with limit_listing_parallelism(self._spark):
            return create_file_stream_reader(
                self._spark, MESSAGE_SCHEMA, at_once
            ).parquet(self._folder(topic), recursiveFileLookup=True)

    def send(self, topic: str, messages: DataFrame, label: str | None = None) -> None:
        with filesystem.staging_folder(self._spark, self._root) as staging_dir:
            staged_path = f"{staging_dir}/messages"
            _with_message_metadata(messages).write.parquet(staged_path)
            filesystem.move_if_absent(
                self._spark,
                staged_path,
                f"{self._root}/{topic}/{label or uuid.uuid4().hex}",
            )

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        label = label or uuid.uuid4().hex
        sorted_messages = _with_message_metadata(
            messages, "topic"
        ).sortWithinPartitions("topic", "msg_id")
        with filesystem.staging_folder(self._spark, self._root) as staging_dir:
            staged_path = f"{staging_dir}/messages"
            sorted_messages.write.partitionBy("topic").parquet(staged_path)
            for partition_dir in filesystem.list_child_names(
                self._spark, staged_path, "topic="
            ):
                target = f"{self._root}/{partition_dir.removeprefix('topic=')}/{label}"
                filesystem.move_if_absent(
                    self._spark, f"{staged_path}/{partition_dir}", target
                )

    def last_msg_id(self, topic: str) -> int:
        if not filesystem.has_children(self._spark, self._folder(topic)):
            return 0
        return self.read(topic).agg(F.max("msg_id")).first()[0] or 0

    def _folder(self, topic: str) -> str:
        """Return the topic's folder, creating it on first use so that a consumer can start before its publisher."""
        folder = f"{self._root}/{topic}"
        filesystem.make_folder(self._spark, folder)
        return folder


class KafkaBroker:
    """Kafka-backed broker. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Kafka orders messages within a partition only, so each carries its ``msg_id`` in a header. Spark's Kafka writer is
    not transactional, so delivery is at-least-once: a batch retried after a crash is sent twice.

    ``prefix`` is prepended to every topic name. Changing it switches to fresh topics without deleting the old ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        options: Mapping[str, str] | None = None,
        prefix: str = "",
    ) -> None:
        self._spark = spark
        self._prefix = prefix
        self._connection = {"kafka.bootstrap.servers": servers, **(options or {})}

    def read_options(
        self, topic: str, at_once: bool = True, starts: Mapping[int, int] | None = None
    ) -> dict[str, str]:
        """Build the source options. ``minPartitions`` parallelizes reads of single-partition or skewed topics."""
        options = {
            "subscribe": self._prefix + topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            "minPartitions": str(get_parallelism(self._spark)),
        }
        if starts:
            offsets = {
                partition: starts.get(partition, _EARLIEST_OFFSET)
                for partition in range(self.partition_count(topic))
            }
            options["startingOffsets"] = json.dumps({self._prefix + topic: offsets})
        if not at_once:
            options["maxOffsetsPerTrigger"] = str(self._messages_per_batch())
        return options | self._connection

    def read(self, topic: str) -> DataFrame:
        return from_kafka_records(
            self._spark.read.load(format="kafka", **self.read_options(topic))
        )

    def stream(
        self, topic: str, at_once: bool = False, starts: Mapping[int, int] | None = None
    ) -> DataFrame:
        options = self.read_options(topic, at_once, starts)
        return from_kafka_records(
            self._spark.readStream.load(format="kafka", **options)
        )

    def send(self, topic: str, messages: DataFrame, label: str | None = None) -> None:
        """Send consecutive ``msg_id`` ranges sequentially, with one task writing each partition to preserve order."""
        outbox, count = materialize_with_count(
            messages.withColumn("topic", lit(topic)), "outbox"
        )
        partition_key = "key" if "key" in messages.columns else "msg_id"
        partition = pmod(
            xxhash64(partition_key), lit(max(self.partition_count(topic), 1))
        ).cast("int")
        for batch in split_into_batches(
            outbox, "msg_id", count // self._messages_per_batch() + 1
        ):
            partitioned_batch = batch.withColumn("partition", partition).repartition(
                "partition"
            )
            self.publish(partitioned_batch.sortWithinPartitions("msg_id"))
        delete_materialized(outbox)

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        to_kafka_records(messages, self._prefix).write.save(
            format="kafka", **self._connection
        )

    def last_msg_id(self, topic: str) -> int:
        return (
            self.partition_count(topic)
            and self.read(topic).agg(F.max("msg_id")).first()[0]
        ) or 0

    def partition_count(self, topic: str) -> int:
        """Return the partition count reported by the connector's Kafka client, or 0 if the topic does not exist."""
        kafka = self._spark._jvm.org.apache.kafka
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        settings = {
            name.removeprefix("kafka."): value
            for name, value in self._connection.items()
        }
        with closing(
            kafka.clients.consumer.KafkaConsumer(settings, deserializer, deserializer)
        ) as client:
            return len(client.partitionsFor(self._prefix + topic))

    def _messages_per_batch(self) -> int:
        return max(get_bytes_per_batch(self._spark) // _TYPICAL_MESSAGE_BYTES, 1)


def _with_message_metadata(messages: DataFrame, *extra_columns: str) -> DataFrame:
    return messages.select(
        *extra_columns,
        "msg_id",
        lit(0).cast("long").alias("partition_no"),
        col("msg_id").alias("msg_offset"),
        current_timestamp().alias("received_at"),
        col("payload").cast("binary"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Without a ``msg_id`` header, use an id that increases per partition."""
    header = get(F.filter("headers", lambda header: header["key"] == _MSG_ID_HEADER), 0)
    fallback_id = shiftleft("offset", _KAFKA_PARTITION_BITS) + col("partition")
    return records.select(
        coalesce(header["value"].cast("string").try_cast("long"), fallback_id).alias(
            "msg_id"
        ),
        col("partition").cast("long").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("received_at"),
        col("value").alias("payload"),
    )


def to_kafka_records(messages: DataFrame, prefix: str = "") -> DataFrame:
    """Convert messages to Kafka records, routed by the optional ``partition`` column or else by ``key``."""
    routing_columns = [
        name for name in ("partition", "key") if name in messages.columns
    ]
    msg_id_header = struct(
        lit(_MSG_ID_HEADER), col("msg_id").cast("string").cast("binary")
    )
    return messages.select(
        concat(lit(prefix), "topic").alias("topic"),
        *routing_columns,
        col("payload").cast("binary").alias("value"),
        array(msg_id_header.cast("struct<key: string, value: binary>")).alias(
            "headers"
        ),
    )


def open_broker(spark: SparkSession, address: str) -> Broker:
    """Open a Kafka broker for ``kafka://host:port[,host:port][/prefix][?client.setting=value]``, else a folder one."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderBroker(spark, address)
    client_settings = {f"kafka.{name}": value for name, value in parse_qsl(url.query)}
    return KafkaBroker(spark, url.netloc, client_settings, url.path.strip("/"))

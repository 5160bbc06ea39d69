"""Archive posts that arrive only on a topic, before the topic's retention period expires."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count_if, lit, pmod, when

from pitchfeed.functions.fields import fingerprint
from pitchfeed.functions.times import DAY, epoch_seconds, period_number
from pitchfeed.operators.groups import broadcast_if_small
from pitchfeed.operators.messages import decode
from pitchfeed.operators.ordered import with_row_number
from pitchfeed.schemas import POST_SCHEMA, POST_FIELDS, POST_KEY_FIELDS
from pitchfeed.sinks.folders import FolderTable
from pitchfeed.streaming.runner import (
    StreamOptions,
    start_foreach_batch_query,
    await_termination,
)
from pitchfeed.workspace import (
    delete_materialized,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

_ARCHIVE_SCHEMA = f"msg_id bigint, row_id bigint, {POST_SCHEMA}"
_UNREADABLE_SCHEMA = "msg_id bigint, payload binary"
# Days map to buckets round-robin, bounding the partition count even with outlier dates. Undated posts get an extra one.
_NUM_BUCKETS = 512


def open_archive(path: str, initial_posts: DataFrame) -> FolderTable:
    """Open the archive at ``path``. If it does not exist, seed it from ``initial_posts`` with a null ``msg_id``."""
    archive = FolderTable(initial_posts.sparkSession, path, _ARCHIVE_SCHEMA)
    if not archive.exists():
        archive.replace(initial_posts.withColumn("msg_id", lit(None)))
    return archive


def run_archiver(
    messages: DataFrame,
    archive: FolderTable,
    dead_letter_path: str,
    options: StreamOptions,
) -> DataFrame:
    """Append the first occurrence of each post not yet archived, and return the archive when the job ends.

    Posts are deduplicated by author, date and text, with no time limit. New rows continue the ``row_id`` sequence in
    batch order, then by ``msg_id`` within a batch. Unreadable payloads are written unchanged to ``dead_letter_path``.
    Neither a restart nor replaying the topic with a new checkpoint creates duplicate posts. While a checkpoint is in
    use, no other job may write to the archive.

    The query keeps no streaming state. Digests of archived posts are stored alongside the checkpoint, bucketed by day
    (the ``shelf`` column), and each micro-batch reads only the buckets for its own days.
    """
    spark = messages.sparkSession
    dead_letter_table = FolderTable(spark, dead_letter_path, _UNREADABLE_SCHEMA)
    digest_index = FolderTable(
        spark,
        f"{options.checkpoint}/known-posts",
        "digest binary, shelf int",
        partition_by=["shelf"],
    )
    if not digest_index.exists():
        digest_index.replace(
            archive.read()
            .select(*_dedup_key_columns())
            .distinct()
            .hint("rebalance", "shelf")
        )
    last_row_id = archive.read().agg(F.max("row_id")).first()[0] or 0

    def archive_batch(batch: DataFrame, label: str) -> None:
        nonlocal last_row_id
        # Digests are committed last. Until then, a retried batch finds the same new posts as the first attempt.
        if digest_index.has_load(label):
            return
        metric_exprs = {
            "shelves": collect_set("shelf"),
            "unreadable": count_if(~col("readable")),
        }
        incoming_posts, metrics = materialize_with_metrics(
            batch, "arrivals", **metric_exprs
        )
        if metrics["unreadable"]:
            dead_letter_table.append(incoming_posts.filter("NOT readable"), label)
        archived_digests = digest_index.read().filter(
            col("shelf").isin(list(metrics["shelves"]))
        )
        new_posts, count = _deduplicate_new_posts(
            incoming_posts.filter("readable"), archived_digests
        )
        if count:
            numbered_posts = with_row_number(new_posts, "msg_id").withColumn(
                "row_id", col("position") + last_row_id
            )
            if archive.append(numbered_posts, label):
                last_row_id += count
            digest_index.append(
                new_posts.select("digest", "shelf").hint("rebalance", "shelf"), label
            )
        log.info(
            "%d posts archived, %d unreadable payloads set aside",
            count,
            metrics["unreadable"],
        )
        delete_materialized(incoming_posts, new_posts)

    unreadable_payload = when(~col("readable"), col("payload")).alias("payload")
    posts = decode(messages).select(
        "msg_id", "readable", unreadable_payload, *POST_FIELDS, *_dedup_key_columns()
    )
    await_termination(
        [start_foreach_batch_query(posts, "archiver", options, archive_batch)], options
    )
    return archive.read()


def _dedup_key_columns() -> list[Column]:
    bucket = coalesce(
        pmod(period_number(epoch_seconds(), DAY), lit(_NUM_BUCKETS)), lit(_NUM_BUCKETS)
    )
    return [
        fingerprint(*POST_KEY_FIELDS).alias("digest"),
        bucket.cast("int").alias("shelf"),
    ]


def _deduplicate_new_posts(
    posts: DataFrame, archived_digests: DataFrame
) -> tuple[DataFrame, int]:
    """Materialize and count new posts, comparing only digests and ids and dropping duplicates before the shuffle."""
    first_ids = materialize(
        posts.groupBy("digest").agg(F.min("msg_id").alias("msg_id")), "first-arrivals"
    )
    matched_digests = archived_digests.join(
        broadcast_if_small(first_ids.select("digest")), "digest", "left_semi"
    )
    new_posts = posts.join(
        first_ids.join(matched_digests, "digest", "left_anti"),
        ["digest", "msg_id"],
        "left_semi",
    )
    # A publisher that retries a batch after a crash sends the same id twice, so distinct() is still needed.
    result = materialize_with_count(
        new_posts.select("msg_id", "digest", "shelf", *POST_FIELDS).distinct(),
        "new-posts",
    )
    delete_materialized(first_ids)
    return result

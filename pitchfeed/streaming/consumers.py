"""Consumers that write posts from the verified, location and team topics to their tables."""

import logging
from collections import Counter
from collections.abc import Callable
from contextlib import nullcontext
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from pitchfeed.functions.places import CITIES
from pitchfeed.metrics import CostMeter, RunCost
from pitchfeed.operators.cities import RUNNING_TOTAL_COLUMNS, running_city_totals
from pitchfeed.operators.consumer_groups import get_committed_offsets
from pitchfeed.operators.routes import REJECT_REASONS, Consumer
from pitchfeed.sinks.console import log_latest_rows, write_transcript
from pitchfeed.sinks.stores import Store
from pitchfeed.sinks.tables import GROUP_OFFSETS, REJECTED_MESSAGES
from pitchfeed.streaming.runner import (
    StreamOptions,
    start_foreach_batch_query,
    start_queries,
    await_termination,
)
from pitchfeed.workspace import cached

log = logging.getLogger(__name__)

# The consumer group under which the verified consumer commits its offsets.
VERIFIED_GROUP = "verified_tweets_group"


class ConsumerReport(NamedTuple):
    """Run summary: posts stored, messages skipped by reason, the table's city totals (if any), and cost."""

    stored: int
    skipped: dict[str, int]
    city_totals: dict[str, int]
    cost: RunCost

    def __str__(self) -> str:
        skipped = [
            f"{count} skipped as {reason}" for reason, count in self.skipped.items()
        ]
        totals = [f"{city} now at {count}" for city, count in self.city_totals.items()]
        return (
            ", ".join([f"{self.stored} stored", *skipped, *totals]) + f" ({self.cost})"
        )


class ConsumerGroupOffsets:
    """A consumer group's offsets for one topic, backed by the store's commit log."""

    def __init__(self, store: Store, group: str, topic: str) -> None:
        self._store = store
        self._group = group
        self._topic = topic

    def starts(self) -> dict[int, int]:
        """Return each partition's next offset from the group's latest commit, omitting partitions without one."""
        group_topic_filter = (col("group_name") == self._group) & (
            col("topic") == self._topic
        )
        offsets = get_committed_offsets(
            self._store.read(GROUP_OFFSETS).filter(group_topic_filter), "id"
        )
        return dict(offsets.select("partition_no", "next_offset").dropna().collect())

    def unread(self, messages: DataFrame) -> DataFrame:
        """Filter to offsets from :meth:`starts` onward with predicate pushdown. Other partitions are read in full."""
        partition = col("partition_no")
        predicates = [
            ~partition.eqNullSafe(p) | (col("msg_offset") >= offset)
            for p, offset in self.starts().items()
        ]
        return messages.filter(_all_of(predicates))

    def commit(self, batch_df: DataFrame, batch_label: str) -> None:
        """Commit offsets past every message in the batch, including skipped ones."""
        next_offsets = batch_df.groupBy("partition_no").agg(
            (F.max("msg_offset") + 1).alias("next_offset")
        )
        commits = next_offsets.withColumns(
            {"group_name": lit(self._group), "topic": lit(self._topic)}
        )
        self._store.append(GROUP_OFFSETS, commits, batch_label)


class ConsumerRun:
    """A consumer run that writes each batch exactly once and tracks row counts.

    Posts, rejects and counts all come from a single pass over the batch. It is cached only to commit offsets for a
    ``group`` or to display posts: ``transcript`` is a directory that receives all posts as text files, and ``show`` is
    the number of latest posts to log. Displayed posts include their date and, if they have a city, running city totals.
    """

    def __init__(
        self,
        consumer: Consumer,
        messages: DataFrame,
        store: Store,
        group: str | None = None,
        show: int = 0,
        transcript: str | None = None,
    ) -> None:
        self._consumer = consumer
        self._messages = messages
        self._store = store
        self._meter = CostMeter(messages.sparkSession)
        self._stored = 0
        self._skipped: Counter[str] = Counter()
        self._cities = CITIES if "location" in consumer.table.columns else ()
        self._city_totals: Counter[str] = Counter()
        if self._cities and store.exists(consumer.table):
            self._city_totals.update(
                dict(store.read(consumer.table).groupBy("location").count().collect())
            )

        self._follow_ups: list[Callable[[DataFrame, str], None]] = []
        if group:
            offsets = ConsumerGroupOffsets(store, group, consumer.topic)
            self._messages = offsets.unread(messages)
            self._follow_ups.append(offsets.commit)
        self._only_shown = ["date"] if show or transcript else []
        if self._only_shown:
            self._follow_ups.append(
                partial(self._show, count=show, transcript=transcript)
            )

    def start(self, options: StreamOptions) -> StreamingQuery:
        table = self._consumer.table
        reason = col("reason")
        validated = self._consumer.judge_messages(
            self._messages, *self._only_shown
        ).select(
            *dict.fromkeys(
                [
                    "msg_id",
                    "partition_no",
                    "msg_offset",
                    "reason",
                    *self._only_shown,
                    *table.columns,
                ]
            ),
            lit(self._consumer.topic).alias("topic"),
            when(reason.isNotNull(), col("payload")).alias("payload"),
        )
        return start_foreach_batch_query(
            validated, table.name, options, self._take_batch
        )

    def report(self) -> ConsumerReport:
        return ConsumerReport(
            self._stored,
            dict(self._skipped),
            dict(self._city_totals),
            self._meter.read(),
        )

    def _take_batch(self, batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df) if self._follow_ups else nullcontext():
            self._store_and_count(batch_df, batch_label)
            for callback in self._follow_ups:
                callback(batch_df, batch_label)
        log.info("%s so far: %s", self._consumer.table.name, self.report())

    def _show(
        self, batch_df: DataFrame, batch_label: str, count: int, transcript: str | None
    ) -> None:
        posts = batch_df.filter("reason IS NULL").select(
            "msg_id", *self._only_shown, *self._consumer.table.columns
        )
        if self._cities:
            prior_totals = self._city_totals - Counter(
                dict(posts.groupBy("location").count().collect())
            )
            batch_totals = running_city_totals(
                posts.withColumnRenamed("location", "city")
            )
            posts = batch_totals.withColumns(
                {
                    name: col(name) + prior_totals[city]
                    for name, city in RUNNING_TOTAL_COLUMNS.items()
                }
            )
        if transcript:
            write_transcript(posts, transcript, batch_label)
        log_latest_rows(posts, count)

    def _store_and_count(self, batch_df: DataFrame, batch_label: str) -> None:
        table = self._consumer.table
        reason = col("reason")
        predicates = {"stored": reason.isNull()} | {
            name: reason == name for name in REJECT_REASONS
        }
        predicates |= {
            city: reason.isNull() & (col("location") == city) for city in self._cities
        }
        observation = Observation()
        observed = batch_df.observe(
            observation,
            *[
                count_if(predicate).alias(name)
                for name, predicate in predicates.items()
            ],
        )
        is_new = self._store.append_or_reject(
            table, REJECTED_MESSAGES, observed, batch_label
        )

        counts = observation.get
        if is_new[table.name]:
            self._stored += counts["stored"]
            self._city_totals += Counter({city: counts[city] for city in self._cities})
        if is_new[REJECTED_MESSAGES.name]:
            self._skipped += Counter({name: counts[name] for name in REJECT_REASONS})


def run_consumers(
    runs: list[ConsumerRun], options: StreamOptions
) -> list[ConsumerReport]:
    """Run consumers concurrently and return their reports. Reports are logged even if a consumer fails."""
    try:
        await_termination(
            start_queries([partial(run.start, options) for run in runs]), options
        )
    finally:
        reports = [run.report() for run in runs]
        for report in reports:
            log.info("consumer stopped: %s", report)
    return reports


def run_consumer(
    consumer: Consumer,
    messages: DataFrame,
    store: Store,
    options: StreamOptions,
    group: str | None = None,
    show: int = 0,
    transcript: str | None = None,
) -> ConsumerReport:
    """Store the posts from the consumer's topic, starting at the earliest offsets or those committed by ``group``.

    Messages that cannot be stored go to the reject table with a reason. After a stop or a crash, restarting with
    the same ``options`` resumes without losing or duplicating messages.
    """
    return run_consumers(
        [ConsumerRun(consumer, messages, store, group, show, transcript)], options
    )[0]


def _all_of(predicates: list[Column]) -> Column:
    """AND the predicates as a balanced tree, since a chain over thousands of partitions would be too deep to plan."""
    if len(predicates) < 2:
        return predicates[0] if predicates else lit(True)
    return _all_of(predicates[::2]) & _all_of(predicates[1::2])

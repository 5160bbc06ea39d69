"""Shared helpers for starting streaming queries and awaiting their termination."""

import logging
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitchfeed.session import (
    is_local_mode,
    session_defaults,
    session_settings,
    get_shuffle_partitions,
)
from pitchfeed.sinks.folders import FolderTable
from pitchfeed.sinks.keyed import KeyedTable, open_latest_version_table
from pitchfeed.streaming.progress import BatchProgressTracker, BatchCallback, describe

log = logging.getLogger(__name__)

# Enough partitions for state keyed mainly by time, which grows with the time range rather than post volume.
CALENDAR_PARTITIONS = 64

_POLL_SECONDS = 0.2
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Keep state on disk rather than on the executor heap, and upload only the changelog after each batch.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Spark's default checkpoint file manager spawns several processes per file rename on a local disk.
_LOCAL_MODE_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    ``checkpoint`` is the shared directory for offsets and state; reuse it to resume.
    With a trigger ``interval`` such as ``"10 seconds"`` the job runs until stopped; otherwise it processes the
    available data and exits. Setting ``stop`` ends it early. ``after_batch`` is called with the query's ``name`` after
    a batch is written and before it is committed to the checkpoint.
    """

    checkpoint: str
    interval: str | None = None
    stop: threading.Event = field(default_factory=threading.Event)
    after_batch: Callable[[str], None] | None = None


def start_foreach_batch_query(
    df: DataFrame,
    name: str,
    options: StreamOptions,
    write_fn: Callable[[DataFrame, str], object],
    output_mode: str = "append",
    max_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_fn(batch_df, batch_label)`` for every micro-batch.

    A batch replayed after a crash has the same label, which sinks use as an idempotency key. The label includes
    the checkpoint's query ID, so labels from a new checkpoint never collide with old ones.

    Every state partition, even an empty one, is loaded and saved for every batch. Queries with low-cardinality
    keys should therefore set ``max_partitions``.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_fn(batch_df, f"{query_id}-{batch_id}")
        if options.after_batch:
            options.after_batch(name)

    checkpoint = f"{options.checkpoint}/{name}"
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _stream_settings(df.sparkSession, max_partitions):
        # Use the checkpoint path as the name, which must be unique among a session's active queries.
        return writer.start(queryName=checkpoint, checkpointLocation=checkpoint)


def with_optional_watermark(
    df: DataFrame, time_column: str, max_disorder: str | None
) -> DataFrame:
    """Set a watermark on ``time_column`` so that downstream operators can evict state and drop late rows.

    ``max_disorder`` is the watermark delay, such as ``"10 minutes"``. Without it, state is retained indefinitely.
    """
    return df.withWatermark(time_column, max_disorder) if max_disorder else df


def start_queries(
    query_starters: Sequence[Callable[[], StreamingQuery]],
) -> list[StreamingQuery]:
    """Start all of a job's queries. If one fails to start, stop those already started."""
    with ExitStack() as cleanup_stack:
        queries = []
        for start_query in query_starters:
            queries.append(start_query())
            cleanup_stack.callback(queries[-1].stop)
        cleanup_stack.pop_all()
    return queries


def parse_batch_id(batch_label: str) -> int:
    """Extract the zero-based batch ID from a label generated by :func:`start_foreach_batch_query`."""
    return int(batch_label.rpartition("-")[2])


def await_termination(
    queries: Sequence[StreamingQuery],
    options: StreamOptions,
    on_batch: BatchCallback | None = None,
) -> None:
    """Block until the job ends, then stop any queries that are still active.

    Any query failure ends the job and is raised. With a trigger interval, the job also ends if any query stops cleanly.
    Each completed batch's progress report is logged and passed to ``on_batch``.
    """
    track_progress = on_batch is not None or log.isEnabledFor(logging.INFO)
    active_queries, tracker = list(queries), BatchProgressTracker(
        queries if track_progress else []
    )
    try:
        while (
            active_queries
            and not options.stop.is_set()
            and (len(active_queries) == len(queries) or not options.interval)
        ):
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
            for progress in tracker.take_new():
                log.info("%s", describe(progress))
                if on_batch:
                    on_batch(progress)
    finally:
        for query in active_queries:
            query.stop()


def append_stream(
    df: DataFrame, name: str, path: str, options: StreamOptions
) -> DataFrame:
    """Append a stream to the table at ``path`` with exactly-once semantics. Return the table when the job ends."""
    table = FolderTable(df.sparkSession, path, df.schema)
    await_termination(
        [start_foreach_batch_query(df, name, options, table.append)], options
    )
    return table.read()


def create_counts_table(
    counts: DataFrame, path: str, keys: Sequence[str], version_column: str = "posts"
) -> KeyedTable:
    """Create a table for a streaming aggregate. ``version_column`` only increases, so it identifies the latest row."""
    return open_latest_version_table(
        counts.sparkSession, path, counts.schema, keys, version_column
    )


def upsert_stream(
    counts: DataFrame,
    name: str,
    path: str,
    options: StreamOptions,
    keys: Sequence[str],
    max_partitions: int | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate's updated rows into the table at ``path`` after every batch.

    The aggregate must have a ``posts`` column. Return the table when the job ends.
    """
    table = create_counts_table(counts, path, keys)
    await_termination(
        [
            start_foreach_batch_query(
                counts, name, options, table.upsert, "update", max_partitions
            )
        ],
        options,
    )
    return table.read()


@contextmanager
def _stream_settings(spark: SparkSession, max_partitions: int | None) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs while a query starts and copies them."""
    defaults = _STATE_DEFAULTS | (_LOCAL_MODE_DEFAULTS if is_local_mode(spark) else {})
    with _query_start_lock, session_defaults(spark, defaults):
        with session_settings(
            spark,
            {
                _PARTITIONS_SETTING: str(
                    _get_state_partition_count(spark, max_partitions)
                )
            },
        ):
            yield


def _get_state_partition_count(spark: SparkSession, max_partitions: int | None) -> int:
    """Return the number of state partitions, capped at ``max_partitions``.

    AQE does not coalesce a stateful query's partitions, so local mode defaults to one per core instead of 200.
    On a cluster, set ``spark.sql.shuffle.partitions`` before the first run, since the count cannot change afterwards.
    """
    num_partitions = get_shuffle_partitions(spark)
    if is_local_mode(spark) and spark.conf.get(_PARTITIONS_SETTING, None) is None:
        num_partitions = spark.sparkContext.defaultParallelism
    return min(num_partitions, max_partitions or num_partitions)

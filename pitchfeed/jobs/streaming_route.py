"""The whole streaming route in one go, a recovery drill for it, and its cost beside the batch route."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from pitchfeed.functions.literals import create_small_df
from pitchfeed.jobs.batch_load import load_posts
from pitchfeed.jobs.publisher import publish_records
from pitchfeed.metrics import CostMeter
from pitchfeed.operators.archive import first_rows
from pitchfeed.operators.routes import CONSUMERS
from pitchfeed.schemas import RAW_TOPIC
from pitchfeed.sinks.stores import FolderStore, Store
from pitchfeed.sinks.tables import BATCH_TABLES, STREAM_TABLES, Table
from pitchfeed.sources.brokers import FolderBroker
from pitchfeed.sources.replay import split_into_batches
from pitchfeed.streaming.consumers import ConsumerRun, run_consumers
from pitchfeed.streaming.router import run_stream_job, start_stream_job
from pitchfeed.streaming.runner import StreamOptions
from pitchfeed.workspace import materialize, make_unique_path

_COST_COLUMNS = (
    "route string, rows_read bigint, verified_rows bigint, geo_rows bigint, team_rows bigint, "
    "execution_time double, cpu_percent double, memory_usage_mb double, rows_per_second double"
)


class PlannedCrash(RuntimeError):
    """The failure that the recovery drill causes on purpose."""


def run_streaming_route(posts: DataFrame, store: Store) -> FolderBroker:
    """Publish ``posts``, route them, and store them in the three stream tables, which are emptied first.

    Topics and stream positions start empty, in a new folder. The returned broker holds the topics.
    """
    broker, options = _create_scratch_topics(posts.sparkSession)
    store.reset(STREAM_TABLES)
    publish_records(posts, broker)
    run_stream_job(broker.stream(RAW_TOPIC), broker, options)
    run_consumers(
        [ConsumerRun(each, broker.stream(each.topic), store) for each in CONSUMERS],
        options,
    )
    return broker


def run_recovery_drill(messages: DataFrame) -> FolderBroker:
    """Feed stored raw messages to the stream job in three runs, and return the topics that it wrote.

    The first run stops cleanly. In the second, every output fails after its batch is written and before its
    position is saved. The third resumes. The topics should equal those of one uninterrupted run.
    """
    broker, options = _create_scratch_topics(messages.sparkSession)
    parts = split_into_batches(messages, "msg_id", 3)
    for number, run in enumerate((run_stream_job, _run_until_crash, run_stream_job)):
        if number < len(parts):
            broker.send(RAW_TOPIC, parts[number])
        run(broker.stream(RAW_TOPIC), broker, options)
    return broker


def compare_routes(posts: DataFrame) -> DataFrame:
    """Run the same archived posts through both routes into scratch stores. Per route: rows stored and cost.

    The streaming figure includes publishing, routing, window counts and the consumers. Each route first runs
    unmeasured on a trial slice, so that neither pays for compiling what the other then uses.
    """
    spark = posts.sparkSession
    rows_read = posts.count()
    trial = materialize(first_rows(posts), "trial-posts")

    def measure(
        route: str, run: Callable[[DataFrame, Store], object], tables: Sequence[Table]
    ) -> dict:
        run(trial, FolderStore(spark, make_unique_path(spark, "warm-up")))
        store = FolderStore(spark, make_unique_path(spark, f"{route}-route"))
        meter = CostMeter(spark)
        run(posts, store)
        cost = meter.read()
        stored = dict(
            zip(
                ("verified_rows", "geo_rows", "team_rows"),
                store.row_counts(tables).values(),
            )
        )
        speed = rows_read / cost.execution_time
        return {
            "route": route,
            "rows_read": rows_read,
            **stored,
            **cost._asdict(),
            "rows_per_second": speed,
        }

    routes = [
        measure("batch", load_posts, BATCH_TABLES),
        measure("streaming", run_streaming_route, STREAM_TABLES),
    ]
    return create_small_df(spark, routes, _COST_COLUMNS)


def _create_scratch_topics(spark: SparkSession) -> tuple[FolderBroker, StreamOptions]:
    folder = make_unique_path(spark, "streaming-route")
    return FolderBroker(spark, f"{folder}/topics"), StreamOptions(f"{folder}/positions")


def _run_until_crash(
    messages: DataFrame, broker: FolderBroker, options: StreamOptions
) -> None:
    def crash(output: str) -> None:
        raise PlannedCrash(f"{output} stops before saving its position")

    queries = start_stream_job(messages, broker, replace(options, after_batch=crash))
    try:
        for query in queries:
            try:
                query.awaitTermination()
            except StreamingQueryException as failure:
                if PlannedCrash.__name__ not in str(failure):
                    raise
    finally:
        for query in queries:
            query.stop()

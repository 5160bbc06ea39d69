"""The stream job: route the raw topic to the verified, location and team topics, and publish window counts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pitchfeed.operators.routes import route_messages
from pitchfeed.sources.brokers import Broker
from pitchfeed.streaming.runner import (
    StreamOptions,
    start_foreach_batch_query,
    start_queries,
    await_termination,
)
from pitchfeed.streaming.windows import start_closed_windows, start_window_snapshots


def start_stream_job(
    messages: DataFrame,
    broker: Broker,
    options: StreamOptions,
    closed_windows: bool = False,
) -> list[StreamingQuery]:
    """Start the routing and window count queries on a stream of raw messages.

    The three post topics and the quarantine share one stateless query that needs no shuffle or cache. A separate query
    publishes counts for all windows after every batch or, with ``closed_windows``, once per window as it closes.
    """
    start_window_query = (
        start_closed_windows if closed_windows else start_window_snapshots
    )
    return start_queries(
        [
            lambda: start_foreach_batch_query(
                route_messages(messages), "routing", options, broker.publish
            ),
            lambda: start_window_query(messages, broker, options),
        ]
    )


def run_stream_job(
    messages: DataFrame,
    broker: Broker,
    options: StreamOptions,
    closed_windows: bool = False,
) -> None:
    """Run the stream job until its input is exhausted or any of its queries stops."""
    await_termination(
        start_stream_job(messages, broker, options, closed_windows), options
    )

"""Command-line interface with one subcommand per job."""

import argparse
import logging
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pitchfeed.jobs.batch_load import run_batch_job
from pitchfeed.jobs.match_report import report_matches
from pitchfeed.jobs.publisher import (
    records_to_archive,
    publish_archive,
    publish_records,
    replay_archive,
    republish_missing,
)
from pitchfeed.jobs.streaming_route import run_streaming_route
from pitchfeed.operators import routes
from pitchfeed.operators.archive import first_records, first_rows
from pitchfeed.plans.catalog import discover_plans
from pitchfeed.schemas import (
    GEO_TOPIC,
    POST_TOPICS,
    RAW_TOPIC,
    TEAM_TOPIC,
    WINDOW_TOPIC,
)
from pitchfeed.session import build_session, limit_listing_parallelism
from pitchfeed.settings import InvalidSettingError
from pitchfeed.sinks.jdbc import open_store
from pitchfeed.sinks.tables import BATCH_METRICS, RESULT_TABLES
from pitchfeed.sources.brokers import open_broker
from pitchfeed.sources.exports import read_exports
from pitchfeed.streaming import live_tables, post_flows, windows
from pitchfeed.streaming.archiver import open_archive, run_archiver
from pitchfeed.streaming.consumers import ConsumerGroupOffsets, run_consumer
from pitchfeed.streaming.display import run_display
from pitchfeed.streaming.export_ingest import run_export_ingest
from pitchfeed.streaming.router import run_stream_job
from pitchfeed.streaming.runner import StreamOptions

log = logging.getLogger(__name__)


class _LiveTableJob(NamedTuple):
    """A ``follow`` job. The backlog is read in a single batch if ``needs_order`` is set or state is bounded."""

    job: Callable[..., object]
    topic: str = RAW_TOPIC
    needs_order: bool = False
    can_forget: bool = False


_CONSUMERS = {
    "verified": routes.VERIFIED_CONSUMER,
    "geo": routes.GEO_CONSUMER,
    "team": routes.TEAM_CONSUMER,
}
_LIVE_TABLES = {
    "author-profiles": _LiveTableJob(live_tables.run_author_profiles),
    "author-sessions": _LiveTableJob(live_tables.run_author_sessions, can_forget=True),
    "city-totals": _LiveTableJob(live_tables.run_city_totals),
    "closed-windows": _LiveTableJob(windows.run_closed_windows, needs_order=True),
    "current-windows": _LiveTableJob(windows.run_current_windows, WINDOW_TOPIC),
    "distinct-posts": _LiveTableJob(post_flows.run_distinct_posts, can_forget=True),
    "running-totals": _LiveTableJob(
        post_flows.run_running_totals, GEO_TOPIC, needs_order=True
    ),
    "team-bursts": _LiveTableJob(live_tables.run_team_bursts, can_forget=True),
    "team-counts": _LiveTableJob(live_tables.run_team_sliding_counts, can_forget=True),
    "trending-tags": _LiveTableJob(live_tables.run_trending_tags, can_forget=True),
    "verified-authors": _LiveTableJob(
        live_tables.run_verified_authors, can_forget=True
    ),
    "window-counts": _LiveTableJob(windows.run_live_counts, needs_order=True),
}
_ARGUMENTS = {
    "--exports": {"required": True, "help": "CSV export, or folder of them"},
    "--archive": {
        "required": True,
        "help": "Parquet table of row_id and the 13 post fields",
    },
    "--target": {
        "required": True,
        "help": "folder, JDBC URL, or 'postgres' to use the POSTGRES_* variables",
    },
    "--broker": {
        "required": True,
        "help": "kafka://host:port[/topic-prefix], or a folder that holds the topics",
    },
    "--checkpoint": {
        "required": True,
        "help": "shared folder for positions and state; reuse it to resume",
    },
    "--table": {"required": True, "help": "folder of the table to keep"},
    "--data": {"required": True, "help": "folder of Parquet tables"},
    "--terms": {
        "required": True,
        "help": "Parquet watch list of term_id, kind, label and term",
    },
    "--topic": {
        "default": RAW_TOPIC,
        "help": "topic of posts to read; by default the raw one",
    },
    "--interval": {
        "help": "keep running with a batch this often, such as '10 seconds'"
    },
    "--first": {
        "type": int,
        "metavar": "N",
        "help": "trial run on the first N posts only",
    },
    "--rate": {
        "type": float,
        "metavar": "N",
        "help": "send at most N messages a second, in order",
    },
    "--since": {
        "metavar": "TIME",
        "help": "start at the first post of this UTC time, like '2022-04-21 00:00:00'",
    },
    "--older-expired": {
        "action": "store_true",
        "help": "start at the first post that the topic still has",
    },
    "--closed-windows": {
        "action": "store_true",
        "help": "publish each window once, a minute after its end",
    },
    "--transcript": {
        "metavar": "FOLDER",
        "help": "write a line of text for every stored post to this folder",
    },
    "--show": {
        "type": int,
        "metavar": "N",
        "default": 20,
        "help": "log each batch's newest N rows as a preview",
    },
    "--max-disorder": {
        "help": "bound the state: forget what lies this far back, such as '10 minutes'"
    },
    "--group": {
        "help": "start from this consumer group's committed offsets, and commit new ones"
    },
    "--output": {
        "help": "new folder for the whole result; without it the first rows are shown"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return the exit code."""
    parser = _parser()
    arguments = parser.parse_args(argv)
    if (
        arguments.command == "follow"
        and arguments.max_disorder
        and not _LIVE_TABLES[arguments.live_table].can_forget
    ):
        parser.error(f"--max-disorder does not apply to {arguments.live_table}")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pitchfeed").setLevel(logging.INFO)
    if arguments.command == "plans":
        for name, plan in sorted(discover_plans().items()):
            print(f"{name}: {plan.purpose}")
        return 0
    spark = build_session(f"pitchfeed {arguments.command}")
    is_stream = "checkpoint" in arguments
    try:
        with limit_listing_parallelism(spark), (
            _stop_on_signals(arguments.stop) if is_stream else nullcontext()
        ):
            arguments.job(spark, arguments)
    except InvalidSettingError as error:
        log.error("%s", error)
        return 2
    except KeyboardInterrupt:
        log.info("stopped")
        return 130
    return 0


def _run_batch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load CSV exports into the three batch tables and log the run's cost."""
    run_batch_job(spark, arguments.exports, arguments.target, arguments.first)


def _watch_exports(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Watch a folder and ingest each new CSV export once."""
    run_export_ingest(
        spark,
        arguments.exports,
        open_store(spark, arguments.target),
        _stream_options(arguments),
    )


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish records from CSV exports to the raw topic."""
    broker = open_broker(spark, arguments.broker)
    if arguments.rate is None:
        publish_records(_read_exports(spark, arguments), broker)
    else:
        replay_archive(
            records_to_archive(_read_exports(spark, arguments, in_order=True)),
            broker,
            arguments.rate,
        )


def _publish_archive(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish archived posts to the raw topic, in archive order."""
    archive = spark.read.parquet(arguments.archive)
    broker = open_broker(spark, arguments.broker)
    if arguments.first is not None:
        archive = first_rows(archive, arguments.first).drop("position")
    if arguments.rate is None:
        publish_archive(archive, broker)
    else:
        replay_archive(archive, broker, arguments.rate)


def _republish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Republish archived posts that are missing from the raw topic."""
    archive = spark.read.parquet(arguments.archive)
    broker = open_broker(spark, arguments.broker)
    republish_missing(
        archive,
        broker.read(RAW_TOPIC),
        broker,
        arguments.since,
        arguments.older_expired,
    )


def _maintain_archive(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Seed a table from an archive and append posts from a topic that are not yet archived."""
    archive = open_archive(arguments.table, spark.read.parquet(arguments.archive))
    messages = open_broker(spark, arguments.broker).stream(
        arguments.topic, at_once=True
    )
    run_archiver(
        messages, archive, f"{arguments.table}/_unreadable", _stream_options(arguments)
    )


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Route the raw topic to the verified, location, team and window-count topics."""
    broker = open_broker(spark, arguments.broker)
    messages = broker.stream(RAW_TOPIC, at_once=arguments.closed_windows)
    run_stream_job(
        messages, broker, _stream_options(arguments), arguments.closed_windows
    )


def _consume(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Store the posts of one derived topic in its table."""
    consumer = _CONSUMERS[arguments.consumer]
    store = open_store(spark, arguments.target)
    group = arguments.group
    options = _stream_options(arguments)
    starting_offsets = (
        ConsumerGroupOffsets(store, group, consumer.topic).starts() if group else None
    )
    messages = open_broker(spark, arguments.broker).stream(
        consumer.topic, starts=starting_offsets
    )
    run_consumer(
        consumer, messages, store, options, group, arguments.show, arguments.transcript
    )


def _show_posts(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show every post of the verified, location and team topics, in order."""
    broker = open_broker(spark, arguments.broker)
    streams = [
        broker.stream(topic, at_once=True).withColumn("topic", lit(topic))
        for topic in POST_TOPICS
    ]
    run_display(
        reduce(DataFrame.union, streams), arguments.table, _stream_options(arguments)
    )


def _show_windows(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Decode, store and show the messages of the window-count topic."""
    messages = open_broker(spark, arguments.broker).stream(WINDOW_TOPIC)
    windows.run_window_consumer(
        messages, arguments.table, _stream_options(arguments), arguments.show
    )


def _maintain_live_table(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Keep one of the live tables up to date."""
    spec = _LIVE_TABLES[arguments.live_table]
    state_kwargs = (
        {"max_disorder": arguments.max_disorder} if arguments.max_disorder else {}
    )
    messages = open_broker(spark, arguments.broker).stream(
        spec.topic, at_once=spec.needs_order or bool(state_kwargs)
    )
    spec.job(messages, arguments.table, _stream_options(arguments), **state_kwargs)


def _join_topics(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Join the location and team topics, to see which team posts come from which city."""
    geo_df, team_df = map(
        open_broker(spark, arguments.broker).stream, (GEO_TOPIC, TEAM_TOPIC)
    )
    post_flows.run_city_team_pairs(
        geo_df, team_df, arguments.table, _stream_options(arguments)
    )


def _run_end_to_end(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Truncate the three stream tables, then run the publisher, stream job and consumers on CSV exports."""
    store = open_store(spark, arguments.target)
    run_streaming_route(_read_exports(spark, arguments), store)


def _report_matches(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Infer the match schedule from an archive, store it in a table, and report each match's audience."""
    posts = spark.read.parquet(arguments.archive)
    terms = spark.read.parquet(arguments.terms)
    _write_or_show(report_matches(posts, terms, arguments.table), arguments)


def _reset_tables(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Create missing tables and truncate the six result tables, keeping the run history."""
    open_store(spark, arguments.target).reset()


def _show_status(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Check the connection to the target and print row counts for its seven tables."""
    store = open_store(spark, arguments.target)
    print(f"connected to: {store.describe()}")
    for name, row_count in store.row_counts((*RESULT_TABLES, BATCH_METRICS)).items():
        print(f"{name}: {row_count}")


def _run_plan(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a named plan on a folder of Parquet tables."""
    _write_or_show(
        discover_plans()[arguments.plan].run(spark, arguments.data), arguments
    )


def _write_or_show(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def _read_exports(
    spark: SparkSession, arguments: argparse.Namespace, in_order: bool = False
) -> DataFrame:
    if arguments.first is not None:
        return first_records(
            read_exports(spark, arguments.exports, in_order=True), arguments.first
        )
    return read_exports(spark, arguments.exports, in_order)


def _stream_options(arguments: argparse.Namespace) -> StreamOptions:
    return StreamOptions(arguments.checkpoint, arguments.interval, arguments.stop)


@contextmanager
def _stop_on_signals(stop: threading.Event) -> Iterator[None]:
    """Set ``stop`` on Ctrl-C or a scheduler's SIGTERM so that a stream can shut down gracefully."""
    old_handlers = {
        sig: signal.signal(sig, lambda *_: stop.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pitchfeed", description="Batch and streaming analytics for posts."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add(name: str, job: Callable, *flags: str) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job, stop=threading.Event())
        for flag in flags:
            command.add_argument(flag, **_ARGUMENTS[flag])
        return command

    stream_flags = ("--checkpoint", "--interval")
    add("batch", _run_batch, "--exports", "--target", "--first")
    add("watch", _watch_exports, "--exports", "--target", *stream_flags)
    add("publish", _publish, "--exports", "--broker", "--first", "--rate")
    add(
        "publish-archive",
        _publish_archive,
        "--archive",
        "--broker",
        "--first",
        "--rate",
    )
    add("republish", _republish, "--archive", "--broker", "--since", "--older-expired")
    add(
        "keep-archive",
        _maintain_archive,
        "--archive",
        "--broker",
        "--topic",
        "--table",
        *stream_flags,
    )
    add("stream", _run_stream, "--broker", *stream_flags, "--closed-windows")
    consume = add(
        "consume",
        _consume,
        "--broker",
        "--target",
        *stream_flags,
        "--group",
        "--show",
        "--transcript",
    )
    consume.add_argument("consumer", choices=_CONSUMERS)
    add("show-posts", _show_posts, "--broker", "--table", *stream_flags)
    add("show-windows", _show_windows, "--broker", "--table", *stream_flags, "--show")
    follow = add(
        "follow",
        _maintain_live_table,
        "--broker",
        "--table",
        *stream_flags,
        "--max-disorder",
    )
    follow.add_argument("live_table", choices=_LIVE_TABLES)
    add("pair", _join_topics, "--broker", "--table", *stream_flags)
    add("end-to-end", _run_end_to_end, "--exports", "--target", "--first")
    add("matches", _report_matches, "--archive", "--terms", "--table", "--output")
    add("reset", _reset_tables, "--target")
    add("status", _show_status, "--target")
    add("run", _run_plan, "--data", "--output").add_argument(
        "plan", choices=sorted(discover_plans()), metavar="plan"
    )
    commands.add_parser("plans", help="List the named plans.")
    return parser

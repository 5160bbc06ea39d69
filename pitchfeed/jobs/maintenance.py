"""Table maintenance jobs: type casting, deduplication, appends, upserts and backfills."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from pitchfeed.functions.fields import fingerprint
from pitchfeed.functions.times import parse_time, period_start
from pitchfeed.operators import archive as archive_rules
from pitchfeed.operators.cities import with_city
from pitchfeed.operators.messages import decode
from pitchfeed.operators.windows import WINDOW_SECONDS, filter_verified_events
from pitchfeed.schemas import POST_SCHEMA, POST_FIELDS, POST_KEY_FIELDS
from pitchfeed.sinks.folders import FolderTable
from pitchfeed.sinks.keyed import KeyedTable
from pitchfeed.sinks.stores import Store
from pitchfeed.sinks.tables import GEO_LOCATION, REJECTED_RECORDS
from pitchfeed.workspace import materialize

log = logging.getLogger(__name__)


def write_typed_archive(archive: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the typed archive, partitioned by ``event_date``, and return it."""
    typed = archive_rules.to_typed_posts(archive)
    table = FolderTable(
        archive.sparkSession, path, typed.schema, partition_by=["event_date"]
    )
    # Rebalance to split large match-day partitions across files and avoid small files on low-volume days.
    table.replace(typed.hint("rebalance", "event_date"))
    return table.read()


def write_deduplicated_locations(locations: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the deduplicated location rows, and return it."""
    deduplicated = archive_rules.deduplicate_locations(locations)
    table = FolderTable(locations.sparkSession, path, deduplicated.schema)
    table.replace(deduplicated)
    return table.read()


def write_parsed_messages(messages: DataFrame, path: str) -> DataFrame:
    """Write one post row per message to ``<path>/posts``, and return the rows.

    Malformed messages are also written to ``<path>/quarantine`` with their raw payload. They are read back from the
    posts table to avoid parsing any payload twice.
    """
    parsed = decode(messages).select(
        "msg_id",
        "readable",
        *POST_FIELDS,
        parse_time().alias("timestamp"),
        when(~col("readable"), col("payload")).alias("payload"),
    )
    spark = messages.sparkSession
    posts_table = FolderTable(spark, f"{path}/posts", parsed.schema)
    posts_table.replace(parsed)
    stored = posts_table.read()
    FolderTable(spark, f"{path}/quarantine", "msg_id bigint, payload binary").replace(
        stored.filter("NOT readable")
    )
    return stored.drop("payload")


def append_city_posts(posts: DataFrame, store: Store) -> int:
    """Append Delhi and Mumbai posts to ``geo_location``. Return the number rejected for a missing name or text."""
    city_posts = with_city(posts).withColumnsRenamed(
        {"city": "location", "user_verified": "verified_as_written"}
    )
    validated = city_posts.withColumn("reason", GEO_LOCATION.missing_value()).select(
        "location", *REJECTED_RECORDS.columns
    )
    metrics = Observation()
    store.append_or_reject(
        GEO_LOCATION,
        REJECTED_RECORDS,
        validated.observe(metrics, count("reason").alias("rows")),
    )
    rejected_count = metrics.get["rows"]
    if rejected_count:
        log.info("skipped %d city posts that lack a name or a text", rejected_count)
    return rejected_count


class MergedArchive:
    """An archive table holding the latest version of each post."""

    _SCHEMA = f"{POST_SCHEMA}, version struct<exported: boolean, delivery: bigint, place: bigint>, archived boolean"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._posts = KeyedTable(
            spark, path, self._SCHEMA, POST_KEY_FIELDS, archive_rules.merge_versions
        )

    def merge_archive(self, archive: DataFrame) -> None:
        self._posts.upsert(
            archive_rules.merge_versions(archive_rules.archive_versions(archive))
        )

    def merge_exports(self, records: DataFrame) -> None:
        """Upsert posts from export records with ``file_id`` and ``record_no`` columns.

        Only the exports are read and written. Reprocessing the same files, or older ones, causes no data loss.
        """
        self._posts.upsert(
            archive_rules.merge_versions(archive_rules.export_versions(records))
        )

    def read(self) -> DataFrame:
        return archive_rules.with_origin(self._posts.read())


class WindowCountStore:
    """Persisted counts of distinct verified posts per window, with backfill support for late-arriving posts.

    A digest of every counted post is stored alongside the counts to prevent double counting.
    """

    _SCHEMA = "window_start timestamp, count_before bigint, count_after bigint"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._counted = FolderTable(
            spark, f"{path}/counted_posts", "window_start timestamp, post binary"
        )
        self._windows = KeyedTable(
            spark,
            f"{path}/windows",
            self._SCHEMA,
            ["window_start"],
            _max_counts_per_window,
        )

    def open_with(self, archive: DataFrame) -> None:
        """Initialize the counts from the archive, keeping them as the ``count_before`` baseline."""
        self._counted.replace(_verified_digests(archive))
        counts = _count_per_window(self._counted.read())
        self._windows.upsert(counts.withColumn("count_before", col("count_after")))

    def backfill(self, posts: DataFrame) -> None:
        """Append digests of unseen posts and recompute the count of every window present in ``posts``.

        Recomputing instead of incrementing makes this idempotent, so a retry completes an interrupted run.
        """
        incoming = materialize(_verified_digests(posts), "late-posts")
        self._counted.append(
            incoming.join(self._counted.read(), incoming.columns, "left_anti")
        )
        affected_windows = incoming.select("window_start").distinct()
        counts = _count_per_window(self._counted.read()).join(
            affected_windows, "window_start", "left_semi"
        )
        self._windows.upsert(counts.withColumn("count_before", lit(0)))

    def read(self) -> DataFrame:
        return self._windows.read()


def _verified_digests(posts: DataFrame) -> DataFrame:
    window_start = period_start("event_time", WINDOW_SECONDS).alias("window_start")
    return (
        filter_verified_events(posts)
        .select(window_start, fingerprint(*POST_KEY_FIELDS).alias("post"))
        .distinct()
    )


def _count_per_window(digests: DataFrame) -> DataFrame:
    return digests.groupBy("window_start").agg(count("*").alias("count_after"))


def _max_counts_per_window(versions: DataFrame) -> DataFrame:
    return versions.groupBy("window_start").agg(
        *[F.max(name).alias(name) for name in ("count_before", "count_after")]
    )

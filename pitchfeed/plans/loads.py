"""Ingestion and table maintenance jobs for the CSV exports and the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchfeed.functions.literals import create_small_df
from pitchfeed.jobs import maintenance
from pitchfeed.jobs.batch_load import load_posts, run_batch_job
from pitchfeed.plans import sql
from pitchfeed.plans.scratch import (
    create_export_folder,
    new_stream_options,
    new_store,
    new_table_path,
)
from pitchfeed.sinks.stores import FolderStore
from pitchfeed.sinks.tables import (
    BATCH_METRICS,
    BATCH_TABLES,
    GEO_LOCATION,
    RESULT_TABLES,
)
from pitchfeed.sources.exports import parse_exports, read_exports, unpack_exports
from pitchfeed.sources.replay import split_into_batches
from pitchfeed.sources.tables import read_table
from pitchfeed.streaming.export_ingest import read_ledger, run_export_ingest
from pitchfeed.workspace import make_unique_path


def csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV export records with the declared post schema, preserving multi-line posts."""
    return read_exports(spark, create_export_folder(spark, data_dir, keep_names=True))


CSV_READ_SQL = f"SELECT file_name, {sql.FIELDS} FROM {sql.RECORDS}"


def batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into the verified, location and team tables, and log the run's resource usage."""
    store_path = make_unique_path(spark, "store")
    store = FolderStore(spark, store_path)
    store.restore(BATCH_METRICS, read_table(spark, data_dir, "batch_metrics"))
    run_batch_job(spark, create_export_folder(spark, data_dir), store_path)
    stored_posts = store.read_together(BATCH_TABLES)
    return stored_posts.select(
        "table_name", "user_name", "text", "user_location", "hashtags", "user_verified"
    )


BATCH_JOB_SQL = f"""
WITH accepted AS (SELECT * FROM {sql.RECORDS} WHERE NOT bad_flag)
SELECT 'verified_tweets_batch' AS table_name, user_name, text, NULL AS user_location, NULL AS hashtags,
    flag AS user_verified
FROM accepted WHERE verified
UNION ALL
SELECT 'geo_tweets_batch', user_name, text, user_location, NULL, flag FROM accepted WHERE city IS NOT NULL
UNION ALL
SELECT 'team_tweets_batch', user_name, text, NULL, hashtags, flag FROM accepted WHERE rcb OR csk"""


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into the three batch tables, log the run, and return its row counts and resource usage."""
    store = new_store(spark)
    store.restore(BATCH_METRICS, read_table(spark, data_dir, "batch_metrics"))
    counts, usage = load_posts(read_table(spark, data_dir, "tweets"), store)
    return create_small_df(
        spark,
        [
            {
                **counts._asdict(),
                "history_rows": store.read(BATCH_METRICS).count(),
                **usage._asdict(),
            }
        ],
        "rows_read bigint, verified_rows bigint, geo_rows bigint, team_rows bigint, bad_date_rows bigint, "
        "history_rows bigint, execution_time double, cpu_percent double, memory_usage_mb double",
    )


def reset_and_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a populated store, reload the archive, and return row counts for all seven tables at each step."""
    tables = (*RESULT_TABLES, BATCH_METRICS)
    store = new_store(spark)
    store.restore(GEO_LOCATION, read_table(spark, data_dir, "stored_geo_posts"))
    store.restore(BATCH_METRICS, read_table(spark, data_dir, "batch_metrics"))
    counts = {"rows_before": store.row_counts(tables)}
    store.reset()
    counts["rows_after_reset"] = store.row_counts(tables)
    load_posts(read_table(spark, data_dir, "tweets"), store)
    counts["rows_after_load"] = store.row_counts(tables)
    rows = [
        {"table_name": table.name} | {step: counts[step][table.name] for step in counts}
        for table in tables
    ]
    return create_small_df(
        spark,
        rows,
        ", ".join(["table_name string", *[f"{step} bigint" for step in counts]]),
    )


RESET_AND_RELOAD_JOB_SQL = f"""
WITH accepted AS (SELECT * FROM {sql.ARCHIVE} WHERE NOT bad_flag)
SELECT 'batch_metrics' AS table_name, count(*) AS rows_before, count(*) AS rows_after_reset,
    count(*) + 1 AS rows_after_load
FROM batch_metrics
UNION ALL SELECT 'geo_location', count(*), 0, 0 FROM stored_geo_posts
UNION ALL SELECT 'verified_tweets', 0, 0, 0
UNION ALL SELECT 'team_mentions', 0, 0, 0
UNION ALL SELECT 'verified_tweets_batch', 0, 0, count(*) FROM accepted WHERE verified
UNION ALL SELECT 'geo_tweets_batch', 0, 0, count(*) FROM accepted WHERE city IS NOT NULL
UNION ALL SELECT 'team_tweets_batch', 0, 0, count(*) FROM accepted WHERE rcb OR csk"""


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports in two batches, restarting the stream in between, and return the ingestion ledger."""
    folder = make_unique_path(spark, "exports")
    store = new_store(spark)
    options = new_stream_options(spark)
    for files in split_into_batches(
        read_table(spark, data_dir, "tweet_files"), "file_id", 2
    ):
        unpack_exports(files, folder)
        run_export_ingest(spark, folder, store, options)
    return read_ledger(store)


STREAM_EXPORT_INGEST_SQL = f"""
SELECT file_name, count(*) AS records, count(*) FILTER (verified) AS verified_records,
    count(city) AS geo_records, count(*) FILTER (rcb OR csk) AS team_records
FROM {sql.RECORDS} GROUP BY file_name"""


def typed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive with typed columns, city and tag list, partitioned by date."""
    return maintenance.write_typed_archive(
        read_table(spark, data_dir, "tweets"), new_table_path(spark)
    )


TYPED_ARCHIVE_SQL = f"""
SELECT row_id, user_name, text, event_time, event_time::DATE AS event_date,
    {sql.parse_time("user_created")} AS account_created,
    followers, {sql.parse_count("user_friends")} AS friends, {sql.parse_count("user_favourites")} AS favourites,
    verified, coalesce(regexp_full_match(lower(is_retweet), ' *true *'), false) AS retweet, city, tags
FROM {sql.ARCHIVE}"""


def geo_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archive's city posts to a populated location table, assigning new IDs."""
    existing_posts = read_table(spark, data_dir, "stored_geo_posts")
    store = new_store(spark)
    store.restore(GEO_LOCATION, existing_posts)
    last_id = store.last_id(GEO_LOCATION)
    maintenance.append_city_posts(read_table(spark, data_dir, "tweets"), store)
    return (
        store.read(GEO_LOCATION)
        .drop("timestamp")
        .withColumn("added", col("id") > last_id)
    )


def stored_duplicates_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the location table without the duplicates caused by consumer restarts."""
    return maintenance.write_deduplicated_locations(
        read_table(spark, data_dir, "stored_geo_posts"), new_table_path(spark)
    )


STORED_DUPLICATES_CLEANUP_SQL = f"""
SELECT id, user_name, text, location, {sql.to_utc("timestamp")} AS timestamp, count(*) OVER same AS copies
FROM stored_geo_posts WINDOW same AS (PARTITION BY user_name, text, location) QUALIFY id = min(id) OVER same"""


def export_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports into the archive, keeping only the latest version of each post."""
    merged = maintenance.MergedArchive(spark, new_table_path(spark))
    merged.merge_archive(read_table(spark, data_dir, "tweets"))
    merged.merge_exports(parse_exports(read_table(spark, data_dir, "tweet_files")))
    return merged.read()


EXPORT_UPSERT_SQL = f"""
WITH versions AS (
    SELECT {sql.FIELDS}, 0 AS exported, 0 AS file_id, row_id AS place FROM tweets
    UNION ALL SELECT {sql.FIELDS}, 1, file_id, record_no FROM {sql.RECORDS})
SELECT {sql.FIELDS},
    CASE WHEN exported = 0 THEN 'archive' WHEN min(exported) OVER post = 1 THEN 'export' ELSE 'both' END AS origin
FROM versions WINDOW post AS (PARTITION BY user_name, date, text)
QUALIFY row_number() OVER (post ORDER BY exported DESC, file_id DESC, place DESC) = 1"""


def window_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archive's stored window counts with posts from the exports."""
    count_store = maintenance.WindowCountStore(spark, new_table_path(spark))
    count_store.open_with(read_table(spark, data_dir, "tweets"))
    count_store.backfill(parse_exports(read_table(spark, data_dir, "tweet_files")))
    return count_store.read()


WINDOW_COUNTS_BACKFILL_SQL = f"""
WITH posts AS (
    SELECT user_name, text, event_time, verified, true AS archived FROM {sql.ARCHIVE}
    UNION ALL SELECT user_name, text, event_time, verified, false FROM {sql.RECORDS})
SELECT {sql.WINDOW_START} AS window_start, count(*) FILTER (archived) AS count_before, count(*) AS count_after
FROM (SELECT user_name, text, event_time, bool_or(archived) AS archived
      FROM posts WHERE verified AND event_time IS NOT NULL GROUP BY ALL)
GROUP BY 1"""

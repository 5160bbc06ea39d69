"""SparkSession setup for the CLI, plus configuration and job sizing helpers for any session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# These settings do not affect results, so the library also works with an externally created session.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
BATCH_BYTES_SETTING = "spark.pitchfeed.bytesPerBatch"
BLOCK_ROWS_SETTING = "spark.pitchfeed.minRowsPerBlock"
_BATCH_BYTES_PER_TASK = 512 * 2**20
_DEFAULT_MIN_BLOCK_ROWS = 500
_MAX_LISTING_TASKS = 1000


def build_session(app_name: str = "pitchfeed") -> SparkSession:
    """Return a session for the jobs. Master, memory and partition counts come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like :func:`session_settings`, but apply only the settings that are not already set."""
    missing_settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    return session_settings(spark, missing_settings)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the number of file listing tasks. By default, Spark starts one task per path."""
    num_tasks = str(min(get_parallelism(spark), _MAX_LISTING_TASKS))
    return session_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count that saturates the cluster. The core count alone is too low while executors register."""
    return max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def get_bytes_per_batch(spark: SparkSession) -> int:
    """Return the micro-batch size limit, which bounds how much of a backlog is cached or reprocessed after a crash."""
    return int(
        spark.conf.get(BATCH_BYTES_SETTING, None)
        or get_parallelism(spark) * _BATCH_BYTES_PER_TASK
    )


def get_min_rows_per_block(spark: SparkSession) -> int:
    """Return the minimum number of rows per block when partitioning an ordered computation."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, None) or _DEFAULT_MIN_BLOCK_ROWS)

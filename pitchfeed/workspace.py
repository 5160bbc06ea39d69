"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Everything that must outlive an executor goes there: intermediate tables, stream positions and the
outputs of named plans. It is grouped by application id, so that it can be expired application by application.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from pitchfeed import filesystem
from pitchfeed.session import is_local_mode
from pitchfeed.settings import MissingSettingsError

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local_mode(spark):
        raise MissingSettingsError([_CHECKPOINT_DIR_SETTING])
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitchfeed-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/pitchfeed/{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to the checkpoint directory as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner accurate
    size statistics, and lets downstream joins split skewed partitions.
    """
    spark = rows.sparkSession
    path = make_unique_path(spark, prefix)
    rows.write.parquet(path, compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete :func:`materialize` outputs that will not be read again, such as those of an earlier iteration."""
    for df in dfs:
        filesystem.remove_folder(df.sparkSession, _materialized_paths.pop(df))


def materialize_with_metrics(
    rows: DataFrame, prefix: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return materialize(observed_df, prefix), observation.get


def materialize_with_count(rows: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(
        rows, prefix, rows_written=count(lit(1))
    )
    return materialized_df, metrics["rows_written"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block, then unpersist. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

"""Shared Spark helpers for materializing tables and computing running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, spark_partition_id, zeroifnull

from pitchfeed.session import session_defaults
from pitchfeed.workspace import materialize

# Once a table is written to shared storage, its upstream shuffle files are never read again.
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_COMPRESSION = "zstd"


def write_table(df: DataFrame, path: str) -> None:
    """Write a new zstd-compressed Parquet table and let Spark clean up the upstream shuffle files."""
    with session_defaults(df.sparkSession, _WRITE_CONF):
        df.write.parquet(path, compression=_COMPRESSION)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage and read it back, so executor loss does not recompute upstream stages."""
    with session_defaults(df.sparkSession, _WRITE_CONF):
        return materialize(df, label, _COMPRESSION)


def store_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` with :func:`store` and also return its row count."""
    observation = Observation()
    stored_df = store(df.observe(observation, count(lit(1)).alias("rows")), label)
    return stored_df, observation.get["rows"]


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    order: Sequence[Column | str],
    by: Sequence[str] = ()
) -> DataFrame:
    """Add a column with the sum of ``value`` over preceding rows in each ``by`` group. ``by`` must not be null.

    Rows are range-partitioned to balance partitions regardless of group size, then materialized to fix the partition
    boundaries. At most one group carries over from the previous partition, so the broadcast has at most one row per
    partition.
    """
    partitioned_df = store(
        df.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    keys = [*by, "_range"]
    frame = (Window.unboundedPreceding, -1)
    preceding_partitions = Window.partitionBy(*by).orderBy("_range").rowsBetween(*frame)
    preceding_rows = Window.partitionBy(*keys).orderBy(*order).rowsBetween(*frame)
    totals_df = partitioned_df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    offsets_df = totals_df.select(
        *keys, F.sum("_total").over(preceding_partitions).alias("_carried")
    ).dropna(subset="_carried")
    return (
        partitioned_df.withColumn("_inside", F.sum(value).over(preceding_rows))
        .join(broadcast(offsets_df), keys, "left")
        .select(
            *df.columns,
            (zeroifnull("_carried") + zeroifnull("_inside")).alias(output_col)
        )
    )

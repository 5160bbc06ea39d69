"""Aggregation, ranking and join helpers that stay parallel under data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pitchfeed.operators.folds import Fold
from pitchfeed.session import get_shuffle_partitions

BROADCAST_ROW_LIMIT = 100_000
_TASK_BUCKETS = 256
_SAMPLES_PER_PARTITION = 100
_MIN_HOT_KEY_ROWS = 1000


def salt(rows: DataFrame, column: str, num_salts: int | None = None) -> Column:
    """Return a deterministic salt below ``num_salts``, which defaults to the number of shuffle partitions."""
    return pmod(
        xxhash64(column), lit(num_salts or get_shuffle_partitions(rows.sparkSession))
    )


def task_bucket() -> Column:
    """Return an extra grouping key for two-stage aggregation over low-cardinality keys.

    Without it, one reducer would have to merge a partial result from every task of the scan.
    """
    return spark_partition_id() % _TASK_BUCKETS


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the highest version. Partial aggregation drops older rows before the shuffle."""
    payload = struct(*[name for name in rows.columns if name not in keys])
    latest = rows.groupBy(*keys).agg(
        max_by(payload, struct(*version_columns)).alias("_newest")
    )
    return latest.select(*keys, "_newest.*").select(*rows.columns)


def get_top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based rank in ``place``.

    For limits under 1,000, Spark applies the limit within each partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= limit)


def with_group_totals(
    rows: DataFrame, by: str, spread_by: str, **folds: Fold
) -> DataFrame:
    """Add aggregates over each ``by`` group to its rows, like a window but without shuffling a group to one task.

    Groups are salted by a hash of ``spread_by``. Only the partial aggregates are merged, and the result is
    joined back to each salt. ``by`` must not be null, and ``rows`` is scanned twice.
    """
    salted = rows.withColumn("_salt", salt(rows, spread_by))
    partials = salted.groupBy(by, "_salt").agg(
        *[fold.aggregate(fold.value).alias(name) for name, fold in folds.items()]
    )
    group_window = Window.partitionBy(by)
    totals = partials.withColumns(
        {
            name: fold.aggregate(col(name)).over(group_window)
            for name, fold in folds.items()
        }
    )
    return salted.join(totals, [by, "_salt"]).select(*rows.columns, *folds)


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Count ``rows`` and add a broadcast hint if there are at most ``limit``. Assumes narrow rows."""
    return broadcast(rows) if rows.count() <= limit else rows


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: str, how: str = "inner", *, spread_by: str
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key ``on``, to ``lookup``.

    Rows with a hot key are salted by ``spread_by``, and matching lookup rows are replicated to every salt. Hot keys
    are detected by sampling, so ``rows`` should be cheap to scan. The sample affects only how work is distributed.
    """
    hot_keys, num_salts = _find_hot_keys(rows.select(xxhash64(on).alias("value")))
    if not hot_keys:
        return rows.join(lookup, on, how)
    salts_per_key = (
        when(xxhash64(on).isin(hot_keys), num_salts).otherwise(1).cast("bigint")
    )
    salted = rows.withColumn("_salt", pmod(xxhash64(spread_by), salts_per_key))
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted.join(replicated, [on, "_salt"], how).drop("_salt")


def _find_hot_keys(keys: DataFrame) -> tuple[list[int], int]:
    """Return keys larger than an average partition (hence fewer keys than partitions) and the number of salts."""
    num_partitions = get_shuffle_partitions(keys.sparkSession)
    total_rows = keys.count()
    if total_rows <= _MIN_HOT_KEY_ROWS:
        return [], 1
    sample_fraction = min(1.0, _SAMPLES_PER_PARTITION * num_partitions / total_rows)
    samples_per_partition = sample_fraction * total_rows / num_partitions
    key_counts = keys.sample(sample_fraction, seed=0).groupBy("value").count()
    hot_key_counts = dict(
        key_counts.filter(
            col("count")
            > max(samples_per_partition, sample_fraction * _MIN_HOT_KEY_ROWS)
        ).collect()
    )
    return list(hot_key_counts), min(
        num_partitions,
        int(4 * max(hot_key_counts.values(), default=0) / samples_per_partition),
    )

"""Ordered window calculations for groups too large for a single task.

A window over a whole topic, or over one very active author, sorts all those rows in a single task. These operators
range-partition the rows into blocks of similar size. Windows run within each block, and the results are combined
with the aggregates of the preceding blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    floor,
    get,
    lit,
    max_by,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from pitchfeed.functions.literals import nested_literal
from pitchfeed.operators.folds import Fold, row_count
from pitchfeed.session import get_min_rows_per_block, get_shuffle_partitions

_BLOCKS_PER_PARTITION = 4
_MAX_BLOCKS = 20_000
_SAMPLES_PER_BLOCK = 25


def with_preceding_aggregates(
    rows: DataFrame, *, order: Sequence[str], by: Sequence[str] = (), **folds: Fold
) -> DataFrame:
    """Add a column for each fold, aggregated over all strictly preceding rows in the same ``by`` group.

    ``order`` names integer columns that together are unique within a group. The ``order`` and ``by`` columns must be
    non-null. ``rows`` is read several times, so materialize it first if it is expensive to compute.
    """
    group_hash = xxhash64(*by) if by else lit(0)
    sort_key = array("_group", *order)
    keyed = rows.withColumn("_group", group_hash)
    block_count = min(
        _BLOCKS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession), _MAX_BLOCKS
    )
    boundaries = compute_range_boundaries(
        keyed, sort_key, block_count, get_min_rows_per_block(rows.sparkSession)
    )
    block_rows = _with_block_id(keyed, sort_key, boundaries)

    # Only groups containing a range boundary can span blocks, so there are at most two partial aggregates per block.
    boundary_groups = ", ".join(
        f"{group_hash}L"
        for group_hash in {boundary[0] for boundary in boundaries} or {0}
    )
    partial_aggregates = (
        block_rows.filter(f"_group IN ({boundary_groups})")
        .groupBy(*by, "_block")
        .agg(
            *[
                _partial_aggregate(fold, sort_key).alias(name)
                for name, fold in folds.items()
            ]
        )
    )
    prior_blocks = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = partial_aggregates.select(
        *by,
        "_block",
        *[
            fold.aggregate(col(name)).over(prior_blocks).alias(f"_carried_{name}")
            for name, fold in folds.items()
        ],
    )

    prior_rows = (
        Window.partitionBy(*by, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    windowed = block_rows.withColumns(
        {
            name: fold.aggregate(fold.value).over(prior_rows)
            for name, fold in folds.items()
        }
    )
    totals = [
        fold.combine(col(f"_carried_{name}"), col(name)).alias(name)
        for name, fold in folds.items()
    ]
    return windowed.join(broadcast(prefix_aggregates), [*by, "_block"], "left").select(
        *rows.columns, *totals
    )


def with_row_number(rows: DataFrame, order: str) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number ordered by the unique integer column ``order``."""
    counted = with_preceding_aggregates(rows, order=[order], position=row_count())
    return counted.withColumn("position", col("position") + 1)


def with_range_sums(
    rows: DataFrame,
    *,
    by: Sequence[str],
    position: str,
    value: str,
    **frames: tuple[int, int],
) -> DataFrame:
    """For each ``(low, high)`` range frame, add the sum of ``value`` from ``position + low`` to ``position + high``.

    ``rows`` must have at most one row per group and integer position. Positions are split into fixed-size blocks, and
    rows near a boundary are replicated to the adjacent block so that each block can be summed independently.
    """
    max_offset = max(abs(bound) for frame in frames.values() for bound in frame)
    pos = col(position)

    def get_block_id(row_position: Column) -> Column:
        return floor(row_position / (64 * max_offset))

    replicated = rows.withColumn(
        "_block",
        explode(
            sequence(get_block_id(pos - max_offset), get_block_id(pos + max_offset))
        ),
    )
    block_window = Window.partitionBy(*by, "_block").orderBy(position)
    sums = {
        name: zeroifnull(F.sum(value).over(block_window.rangeBetween(*frame)))
        for name, frame in frames.items()
    }
    return (
        replicated.withColumns(sums)
        .filter(col("_block") == get_block_id(pos))
        .drop("_block")
    )


def compute_range_boundaries(
    rows: DataFrame, key: Column, block_count: int, min_rows: int = 1
) -> list[tuple[int, ...]]:
    """Return ascending values of ``key``, an integer array, that split ``rows`` into blocks of similar size.

    Fewer than ``block_count`` blocks are used if each would have under ``min_rows`` rows. Boundaries are estimated by
    sampling a few rows per block, which affects only load balancing, never results.
    """
    total_rows = max(rows.count(), 1)
    block_count = min(block_count, max(total_rows // min_rows, 2))
    fraction = min(1.0, block_count * _SAMPLES_PER_BLOCK / total_rows)
    sampled_keys = sorted(
        {tuple(row[0]) for row in rows.sample(fraction, seed=0).select(key).collect()}
    )
    if not sampled_keys:
        return []
    return sorted(
        {
            sampled_keys[len(sampled_keys) * block // block_count]
            for block in range(block_count)
        }
    )[1:]


def _with_block_id(
    rows: DataFrame, key: Column, boundaries: list[tuple[int, ...]]
) -> DataFrame:
    """Add ``_block``, the number of boundaries at or below ``key``, by a binary search that sets one bit per step."""
    block = col("_block")
    rows = rows.withColumn("_block", lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = nested_literal(
            boundaries[2**bit - 1 :: 2 ** (bit + 1)], "array<array<bigint>>"
        )
        in_upper_half = (get(midpoints, block) <= key).eqNullSafe(True)
        rows = rows.withColumn("_block", 2 * block + in_upper_half.cast("int"))
    return rows


def _partial_aggregate(fold: Fold, key: Column) -> Column:
    if fold.needs_order:
        return max_by(fold.value, when(fold.value.isNotNull(), key))
    return fold.aggregate(fold.value)

"""Replay stored rows as a sequence of batches, for jobs whose behaviour depends on arrival order."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from pitchfeed.operators.ordered import compute_range_boundaries


def split_into_batches(df: DataFrame, order_by: str, count: int) -> list[DataFrame]:
    """Split ``df`` into ``count`` consecutive, similar-sized ranges of the integer column ``order_by``.

    Fewer batches are returned only if the column has fewer distinct values. Each range filter is pushed down to
    the scan, so a table stored in arrival order is read roughly once in total.
    """
    boundaries = [
        boundary[0] for boundary in compute_range_boundaries(df, array(order_by), count)
    ]
    if not boundaries:
        return [df]
    sort_key = col(order_by)
    inner_ranges = [
        (sort_key >= low) & (sort_key < high) for low, high in pairwise(boundaries)
    ]
    return [
        df.filter(predicate)
        for predicate in [
            sort_key < boundaries[0],
            *inner_ranges,
            sort_key >= boundaries[-1],
        ]
    ]

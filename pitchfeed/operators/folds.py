"""Aggregates with mergeable partial results, so a large group can be split across tasks."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, last, least, lit, zeroifnull


class Fold(NamedTuple):
    """``aggregate`` reduces values or partial results; ``combine`` merges an earlier result with a later one."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    needs_order: bool = False


def sum_of(value: Column) -> Fold:
    return Fold(value, F.sum, lambda acc, x: zeroifnull(acc) + zeroifnull(x))


def row_count() -> Fold:
    return sum_of(lit(1))


def min_of(value: Column) -> Fold:
    return Fold(value, F.min, least)


def max_of(value: Column) -> Fold:
    return Fold(value, F.max, greatest)


def last_of(value: Column) -> Fold:
    """Return a fold that selects the last non-null value."""
    return Fold(
        value,
        lambda values: last(values, ignorenulls=True),
        lambda acc, x: coalesce(x, acc),
        needs_order=True,
    )

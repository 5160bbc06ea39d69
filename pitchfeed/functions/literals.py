"""Embed small Python values in a query plan as literals."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a nested value, avoiding the JVM call that ``F.lit`` makes per element."""
    return from_json(lit(json.dumps(value)), data_type)


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows without starting Python workers."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )

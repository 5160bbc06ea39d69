"""Common preprocessing transformations shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from pitchfeed.functions.tags import extract_teams
from pitchfeed.functions.times import parse_time


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column from an expensive expression, evaluating it only once per row.

    After a plain ``withColumn``, the optimizer inlines the expression into every filter that uses the column.
    It cannot push those filters through a generator, and exploding a one-element array preserves the rows.
    """
    return df.withColumn(name, explode(array(expr)))


def with_event_time(posts: DataFrame) -> DataFrame:
    """Parse ``date`` into ``event_time``, dropping posts without a valid date."""
    return evaluate_once(posts, "event_time", parse_time()).filter(
        col("event_time").isNotNull()
    )


def with_author(posts: DataFrame) -> DataFrame:
    """Filter to posts with a non-null ``user_name``."""
    return posts.filter(col("user_name").isNotNull())


def explode_teams(posts: DataFrame) -> DataFrame:
    """Explode each post into one row per matching ``team`` (zero, one or two rows)."""
    return posts.withColumn("team", explode(extract_teams()))

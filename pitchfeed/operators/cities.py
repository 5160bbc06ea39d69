"""Posts by city: labels, totals and running totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lower,
    when,
)

from pitchfeed.functions.fields import is_verified
from pitchfeed.functions.places import CITIES, city_of, names_city
from pitchfeed.operators.columns import evaluate_once
from pitchfeed.operators.folds import sum_of
from pitchfeed.operators.messages import decode_readable_posts
from pitchfeed.operators.ordered import with_preceding_aggregates

RUNNING_TOTAL_COLUMNS = {f"{city.lower()}_count": city for city in CITIES}


def with_city(posts: DataFrame) -> DataFrame:
    """Filter to posts from Delhi or Mumbai and add a ``city`` column."""
    return evaluate_once(posts, "city", city_of()).filter(col("city").isNotNull())


def city_totals(posts: DataFrame) -> DataFrame:
    """Count ``posts`` and ``verified_posts`` per ``city`` for a batch or streaming DataFrame."""
    return (
        with_city(posts)
        .groupBy("city")
        .agg(count("*").alias("posts"), count_if(is_verified()).alias("verified_posts"))
    )


def located_messages(messages: DataFrame) -> DataFrame:
    """Return ``msg_id, city`` for messages whose post location matches a city."""
    return with_city(decode_readable_posts(messages, ("user_location",))).select(
        "msg_id", "city"
    )


def running_city_totals(df: DataFrame, order_column: str = "msg_id") -> DataFrame:
    """Add inclusive running totals for both cities. ``df`` is scanned several times, so materialize or cache it."""
    city_indicators = {
        name: (col("city") == city).cast("long")
        for name, city in RUNNING_TOTAL_COLUMNS.items()
    }
    preceding_totals = with_preceding_aggregates(
        df,
        order=[order_column],
        **{name: sum_of(value) for name, value in city_indicators.items()},
    )
    return preceding_totals.withColumns(
        {name: col(name) + value for name, value in city_indicators.items()}
    )


def find_near_miss_locations(posts: DataFrame) -> DataFrame:
    """Count posts and authors for unmatched locations that contain a city name, such as ``mumbaikar``."""
    location = lower("user_location")
    substring_match = coalesce(
        *[when(location.contains(city.lower()), city) for city in CITIES]
    )
    near_misses = posts.filter(substring_match.isNotNull() & ~names_city())
    return near_misses.groupBy(
        location.alias("location"), substring_match.alias("resembles")
    ).agg(count("*").alias("posts"), count_distinct("user_name").alias("authors"))

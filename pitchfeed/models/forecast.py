"""Hourly post volume forecast, backtested on the archive's last week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    lit,
    map_from_entries,
    percentile,
    pmod,
    sequence,
    size,
    struct,
    timestamp_seconds,
    try_element_at,
    unix_seconds,
    weekday,
    zeroifnull,
)

from pitchfeed.functions.times import HOUR, period_number
from pitchfeed.operators.columns import with_event_time
from pitchfeed.workspace import materialize_with_metrics

_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 7 * _HOURS_PER_DAY


def backtest_last_week(posts: DataFrame) -> DataFrame:
    """Return ``hour_start, actual, forecast`` for the seven days ending on the day of the latest post.

    Each hour's forecast is the weighted median of the same hour on all earlier days of the same type (weekday or
    weekend), so one big match does not skew the baseline. A day's weight is the square of its number of hours with
    posts: a day with only a few scattered posts indicates a gap in data collection and is not representative.
    """
    hour = col("hour")
    hourly, latest = materialize_with_metrics(
        with_event_time(posts)
        .groupBy(period_number(unix_seconds("event_time"), HOUR).alias("hour"))
        .agg(count("*").alias("actual")),
        "hourly-volume",
        hour=F.max(hour),
    )
    start = end = 0
    if latest["hour"] is not None:
        end = (latest["hour"] // _HOURS_PER_DAY + 1) * _HOURS_PER_DAY
        start = end - _HOURS_PER_WEEK
    test_week = _with_calendar(
        posts.sparkSession.range(start, end, numPartitions=1).toDF("hour")
    )
    return (
        test_week.join(hourly.filter(hour >= start), "hour", "left")
        .join(
            _forecast_hourly_medians(hourly.filter(hour < start)),
            ["weekend", "hour_of_day"],
            "left",
        )
        .select(
            timestamp_seconds(hour * HOUR).alias("hour_start"),
            zeroifnull("actual").alias("actual"),
            zeroifnull("forecast").alias("forecast"),
        )
    )


def _forecast_hourly_medians(history: DataFrame) -> DataFrame:
    days = (
        _with_calendar(history)
        .groupBy("day", "weekend")
        .agg(
            map_from_entries(collect_list(struct("hour_of_day", "actual"))).alias(
                "posts"
            )
        )
    )
    hourly_grid = days.withColumn(
        "hour_of_day", explode(sequence(lit(0), lit(_HOURS_PER_DAY - 1)))
    )
    post_count = zeroifnull(try_element_at("posts", "hour_of_day"))
    weight = size("posts") * size("posts")
    return hourly_grid.groupBy("weekend", "hour_of_day").agg(
        percentile(post_count, 0.5, weight).alias("forecast")
    )


def _with_calendar(hours: DataFrame) -> DataFrame:
    day = date_from_unix_date(period_number(col("hour"), _HOURS_PER_DAY).cast("int"))
    hour_of_day = pmod("hour", lit(_HOURS_PER_DAY)).cast("int")
    return hours.withColumns(
        {"day": day, "weekend": weekday(day) >= 5, "hour_of_day": hour_of_day}
    )

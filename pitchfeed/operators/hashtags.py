"""Hashtag counts, rankings and co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    timestamp_seconds,
    unix_seconds,
    window,
    zeroifnull,
)

from pitchfeed.functions.tags import names_any_team, tag_set
from pitchfeed.functions.times import HOUR, to_utc_date
from pitchfeed.operators.cities import with_city
from pitchfeed.operators.columns import evaluate_once, with_event_time
from pitchfeed.operators.groups import get_top_n_per_group
from pitchfeed.session import get_shuffle_partitions
from pitchfeed.workspace import materialize, materialize_with_metrics


def rank_team_tags(posts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most used team tags per day and city, with post and distinct author counts."""
    post_tags = with_event_time(with_city(posts.filter(names_any_team()))).withColumn(
        "tag", explode(tag_set())
    )
    tag_counts = (
        post_tags.filter(names_any_team("tag"))
        .groupBy(to_utc_date("event_time").alias("day"), "city", "tag")
        .agg(count("*").alias("posts"), count_distinct("user_name").alias("authors"))
    )
    top_tags = get_top_n_per_group(
        tag_counts, ["day", "city"], [desc("posts"), "tag"], top_n
    )
    return top_tags.select("day", "city", "place", "tag", "posts", "authors")


def count_tags_by_hour(events: DataFrame) -> DataFrame:
    """Return ``hour_start, tag, posts`` per hourly ``event_time`` window for a batch or streaming DataFrame."""
    tag_counts = (
        events.withColumn("tag", explode(tag_set()))
        .groupBy(window("event_time", "1 hour"), "tag")
        .count()
    )
    return tag_counts.select("window.start", "tag", "count").toDF(
        "hour_start", "tag", "posts"
    )


def rank_trending_tags(hourly_counts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each hour's top tags and their previous-hour counts, given the output of :func:`count_tags_by_hour`."""
    top_tags = get_top_n_per_group(
        hourly_counts, ["hour_start"], [desc("posts"), "tag"], top_n
    )
    previous_counts = hourly_counts.select(
        timestamp_seconds(unix_seconds("hour_start") + HOUR).alias("hour_start"),
        "tag",
        col("posts").alias("previous_posts"),
    )
    trending_tags = top_tags.join(
        previous_counts, ["hour_start", "tag"], "left"
    ).fillna(0, ["previous_posts"])
    return trending_tags.select("hour_start", "place", "tag", "posts", "previous_posts")


def compute_tag_cooccurrence(posts: DataFrame, tags_per_task: int = 64) -> DataFrame:
    """Return each co-occurring tag pair with its joint and individual post counts and its lift.

    Pairs are generated within a post's tag set, and only once per distinct set, however many posts share it.
    """
    tag_sets, metrics = materialize_with_metrics(
        count_tag_sets(posts), "tag-sets", tagged=zeroifnull(F.sum("posts"))
    )
    exploded_tags = tag_sets.select(explode("tags").alias("tag"), "posts")
    tag_counts = materialize(
        exploded_tags.groupBy("tag").agg(F.sum("posts").alias("posts")), "tag-counts"
    )
    pair_counts = (
        _explode_tag_pairs(tag_sets, tags_per_task)
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("posts").alias("posts"))
    )
    lift = (
        col("posts")
        * float(metrics["tagged"])
        / (col("posts_a").cast("double") * col("posts_b"))
    )
    return (
        pair_counts.join(tag_counts.toDF("tag_a", "posts_a"), "tag_a")
        .join(tag_counts.toDF("tag_b", "posts_b"), "tag_b")
        .select("tag_a", "tag_b", "posts", "posts_a", "posts_b", lift.alias("lift"))
    )


def count_tag_sets(posts: DataFrame) -> DataFrame:
    """Count ``posts`` for each distinct, non-empty, sorted set of ``tags``."""
    tagged_posts = evaluate_once(posts, "tags", sort_array(tag_set())).filter(
        size("tags") > 0
    )
    return tagged_posts.groupBy("tags").agg(count("*").alias("posts"))


def _explode_tag_pairs(tag_sets: DataFrame, tags_per_task: int) -> DataFrame:
    """Explode each set into ``tag_a, tag_b, posts`` rows. Large sets are chunked and repartitioned across tasks."""
    num_tags = size("tags")
    small_sets = tag_sets.filter(num_tags <= tags_per_task).withColumn("start", lit(1))
    large_set_chunks = (
        tag_sets.filter(num_tags > tags_per_task)
        .withColumn("start", explode(sequence(lit(1), num_tags, lit(tags_per_task))))
        .repartition(get_shuffle_partitions(tag_sets.sparkSession), "start", "tags")
    )
    with_tag_a = small_sets.unionByName(large_set_chunks).select(
        "*",
        posexplode(F.slice("tags", col("start"), tags_per_task)).alias(
            "offset", "tag_a"
        ),
    )
    following_tags = F.slice("tags", col("start") + col("offset") + 1, num_tags)
    return with_tag_a.select("tag_a", explode(following_tags).alias("tag_b"), "posts")

"""Basic filters, labels and window counts over the archive."""

from pyspark.sql import DataFrame, SparkSession

from pitchfeed.functions.fields import is_verified
from pitchfeed.functions.places import names_city
from pitchfeed.functions.tags import (
    is_tag_list,
    names_any_team,
    names_team_in_brackets,
    team_tags_text,
)
from pitchfeed.operators import archive, cities, windows
from pitchfeed.plans import sql
from pitchfeed.sources.tables import read_table


def verified_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate verified posts and their authors per 10-second window over the whole archive."""
    return windows.summarise_verified_windows(read_table(spark, data_dir, "tweets"))


VERIFIED_WINDOW_COUNTS_SQL = f"{sql.window_summaries(sql.ARCHIVE)} ORDER BY start_time"


def filter_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts by verified authors."""
    return read_table(spark, data_dir, "tweets").filter(is_verified())


FILTER_VERIFIED_SQL = f"SELECT row_id, {sql.FIELDS} FROM {sql.ARCHIVE} WHERE verified"


def filter_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts whose author's location matches Delhi or Mumbai."""
    return read_table(spark, data_dir, "tweets").filter(names_city())


FILTER_GEO_SQL = (
    f"SELECT row_id, {sql.FIELDS} FROM {sql.ARCHIVE} WHERE city IS NOT NULL"
)


def filter_team_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts matching the batch job's team filter: RCB or CSK anywhere in the hashtags."""
    return read_table(spark, data_dir, "tweets").filter(names_any_team())


FILTER_TEAM_ANY_SQL = f"SELECT row_id, {sql.FIELDS} FROM {sql.ARCHIVE} WHERE rcb OR csk"


def filter_team_bracketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts matching the streaming job's team filter: RCB or CSK between brackets in the hashtags."""
    return read_table(spark, data_dir, "tweets").filter(names_team_in_brackets())


FILTER_TEAM_BRACKETED_SQL = (
    f"SELECT row_id, {sql.FIELDS} FROM {sql.ARCHIVE} WHERE bracketed_team"
)


def geo_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts from Delhi and Mumbai, each labelled with its city."""
    return cities.with_city(read_table(spark, data_dir, "tweets")).select(
        "row_id", "user_name", "text", "city"
    )


GEO_CLASSIFY_SQL = (
    f"SELECT row_id, user_name, text, city FROM {sql.ARCHIVE} WHERE city IS NOT NULL"
)


def city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's total and verified posts per city for Delhi and Mumbai."""
    return cities.city_totals(read_table(spark, data_dir, "tweets"))


CITY_COUNTS_SQL = f"""
SELECT city, count(*) AS posts, count(*) FILTER (verified) AS verified_posts
FROM {sql.ARCHIVE} WHERE city IS NOT NULL GROUP BY city"""


def team_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the RCB and CSK hashtags from each post whose tag list contains at least one."""
    team_posts = read_table(spark, data_dir, "tweets").filter(
        names_any_team() & is_tag_list()
    )
    return team_posts.select("row_id", team_tags_text().alias("hashtags"))


TEAM_TAGS_SQL = f"""
SELECT row_id, {sql.TEAM_TAGS_TEXT} AS hashtags
FROM {sql.ARCHIVE} WHERE len(team_tags) > 0"""


def first_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's first 1,500 posts as a sample for test runs."""
    return archive.first_rows(read_table(spark, data_dir, "tweets"))


FIRST_POSTS_SQL = f"""
SELECT row_id, row_number() OVER (ORDER BY row_id) AS position, {sql.FIELDS}
FROM tweets ORDER BY row_id LIMIT 1500"""


def balanced_city_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of 500 posts each from Delhi, Mumbai and elsewhere."""
    return archive.sample_by_city(read_table(spark, data_dir, "tweets"))

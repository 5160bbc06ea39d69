"""Estimates from sketches and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from pitchfeed.models import forecast, profiles, team_classifier, themes
from pitchfeed.operators import sketches
from pitchfeed.operators.watchlist import Watchlist
from pitchfeed.sources.tables import read_table
from pitchfeed.workspace import materialize


def approx_rolling_team_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day distinct authors per team from materialized daily sketches."""
    daily_sketches = sketches.build_daily_team_sketches(
        read_table(spark, data_dir, "tweets")
    )
    return sketches.estimate_rolling_reach(
        materialize(daily_sketches, "daily-team-summaries")
    )


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent hashtags (heavy hitters) without counting the long tail."""
    return sketches.estimate_frequent_tags(read_table(spark, data_dir, "tweets"))


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate follower count quantiles across posts, by city and verified status."""
    return sketches.estimate_follower_quantiles(read_table(spark, data_dir, "tweets"))


def approx_fan_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of authors shared by each pair of teams on the watchlist."""
    teams = Watchlist(read_table(spark, data_dir, "watch_terms"), "team")
    return sketches.estimate_audience_overlaps(
        read_table(spark, data_dir, "tweets"), teams
    )


def team_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each post's team from its text, using a classifier trained on posts with a team hashtag."""
    predictions, _ = team_classifier.predict_teams(
        read_table(spark, data_dir, "tweets")
    )
    return predictions


def verified_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each author's probability of being verified from their profile, to find notable unverified accounts."""
    scores, _ = profiles.predict_verified_probability(
        read_table(spark, data_dir, "tweets")
    )
    return scores


def author_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors into four segments by their follower, friend and favourite counts."""
    return profiles.segment_authors(read_table(spark, data_dir, "tweets"))


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the hourly post volume forecast against the last week's actuals, to help size the streaming job."""
    return forecast.backtest_last_week(read_table(spark, data_dir, "tweets"))


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract themes from posts and compare them by team and city."""
    return themes.find_themes(read_table(spark, data_dir, "tweets"))

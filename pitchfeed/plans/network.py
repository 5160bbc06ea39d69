"""Reports on the mention graph."""

from pyspark.sql import DataFrame, SparkSession

from pitchfeed.operators import mentions
from pitchfeed.sources.tables import read_table


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by influence, based on the mentions and retweets they receive."""
    return mentions.compute_influence(
        mentions.build_mention_network(read_table(spark, data_dir, "tweets"))
    )


def mention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mention graph, to identify isolated groups of accounts."""
    return mentions.find_connected_groups(
        mentions.build_mention_network(read_table(spark, data_dir, "tweets"))
    )


def hops_from_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of hops from a verified author to each account in the mention graph."""
    return mentions.compute_distance_from_verified(
        mentions.build_mention_network(read_table(spark, data_dir, "tweets"))
    )


def fan_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the mention graph and report the dominant team and city of each."""
    return mentions.profile_communities(read_table(spark, data_dir, "tweets"))

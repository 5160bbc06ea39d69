"""Build and analyse the mention graph. Accounts are lower-cased author names and the names they mention."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    monotonically_increasing_id,
    try_divide,
    when,
)

from pitchfeed.functions.fields import is_verified
from pitchfeed.functions.places import CITIES, city_of
from pitchfeed.functions.tags import TEAMS, extract_single_team
from pitchfeed.functions.text import mentions
from pitchfeed.operators import graphs
from pitchfeed.operators.columns import with_author
from pitchfeed.operators.communities import find_communities
from pitchfeed.operators.folds import min_of, row_count, sum_of
from pitchfeed.operators.groups import with_group_totals
from pitchfeed.workspace import materialize


class MentionNetwork(NamedTuple):
    accounts: DataFrame
    verified: DataFrame
    edges: DataFrame


def build_mention_network(posts: DataFrame) -> MentionNetwork:
    """Build accounts (``node``) and distinct edges from author (``src``) to mentioned account (``dst``) in one scan."""
    # Add a self-loop for every author, so that authors who mention nobody are retained.
    author_mentions = with_author(posts).select(
        lower("user_name").alias("src"),
        is_verified().alias("verified"),
        explode(
            array_append(mentions(coalesce("text", lit(""))), col("user_name"))
        ).alias("name"),
    )
    pairs = author_mentions.groupBy("src", lower("name").alias("dst")).agg(
        bool_or("verified").alias("verified")
    )
    pairs = materialize(pairs, "mentions")
    is_self_loop = col("src") == col("dst")
    return MentionNetwork(
        accounts=pairs.select(col("dst").alias("node")).distinct(),
        verified=pairs.filter(is_self_loop & col("verified")).select(
            col("src").alias("node")
        ),
        edges=pairs.filter(~is_self_loop).select("src", "dst"),
    )


def compute_influence(network: MentionNetwork, iterations: int = 20) -> DataFrame:
    """Return each account's PageRank and the number of accounts that mention it."""
    accounts = materialize(network.accounts, "accounts")
    return graphs.compute_page_rank(accounts, network.edges, iterations).toDF(
        "account", "influence", "mentioned_by"
    )


def find_connected_groups(network: MentionNetwork) -> DataFrame:
    """Return each account with the name (minimum account name) and size of its connected component."""
    account_ids = materialize(
        network.accounts.withColumn("number", monotonically_increasing_id()), "accounts"
    )
    edges = materialize(
        graphs.relabel_edges(network.edges, account_ids), "numbered-edges"
    )
    components = graphs.find_connected_components(
        account_ids.toDF("account", "node"), edges
    )
    aggregates = {"group_name": min_of(col("account")), "group_size": row_count()}
    enriched = with_group_totals(
        materialize(components, "components"), "component", "node", **aggregates
    )
    return enriched.select("account", *aggregates)


def compute_distance_from_verified(network: MentionNetwork) -> DataFrame:
    """Return each account's hop count from the nearest verified author, and that author; null if unreachable."""
    distances = graphs.find_nearest_origins(network.verified, network.edges)
    return network.accounts.join(distances, "node", "left").toDF(
        "account", "hops", "nearest_verified"
    )


def profile_communities(posts: DataFrame) -> DataFrame:
    """Return each account that mentions or is mentioned, with its community and that community's profile.

    A community is labelled with its minimum account name. Its main team and city are chosen by majority vote, with
    one vote per member regardless of post count. Shares exclude members with no team or city, respectively.
    """
    members = find_communities(build_mention_network(posts).edges)
    attributes = {"team": (extract_single_team(), TEAMS), "city": (city_of(), CITIES)}
    post_counts = [
        count_if(col(attr) == label).alias(label)
        for attr, (_, options) in attributes.items()
        for label in options
    ]
    author_profiles = (
        with_author(posts)
        .withColumns({attr: value for attr, (value, _) in attributes.items()})
        .groupBy(lower("user_name").alias("node"))
        .agg(*post_counts)
        .select(
            "node",
            *[
                _majority_label(options).alias(attr)
                for attr, (_, options) in attributes.items()
            ],
        )
    )
    votes = {
        label: sum_of(col(attr).eqNullSafe(label).cast("long"))
        for attr, (_, options) in attributes.items()
        for label in options
    }
    enriched = with_group_totals(
        materialize(members.join(author_profiles, "node", "left"), "community-members"),
        "community",
        "node",
        name=min_of(col("node")),
        community_size=row_count(),
        **votes,
    )
    return enriched.select(
        col("node").alias("account"),
        col("name").alias("community"),
        "community_size",
        _majority_label(TEAMS).alias("main_team"),
        _majority_share(TEAMS).alias("team_share"),
        _majority_label(CITIES).alias("main_city"),
        _majority_share(CITIES).alias("city_share"),
    )


def _majority_label(options: tuple[str, str]) -> Column:
    """Return the name of the greater of two count columns, or null on a tie."""
    first, second = options
    return when(col(first) > col(second), first).when(col(second) > col(first), second)


def _majority_share(options: tuple[str, str]) -> Column:
    first, second = options
    return try_divide(greatest(first, second), col(first) + col(second))

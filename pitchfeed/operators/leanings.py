"""Hashtag team affinity, computed by label propagation from team tags to the tags that co-occur with them.

Tags that name a team are anchors with fixed scores; all others are unanchored. Tag pairs are never enumerated: within
a tag list, the sum of a tag's neighbour scores is the list total minus its own score. Each iteration therefore
processes one row per tag and distinct list.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    try_divide,
    when,
    zeroifnull,
)

from pitchfeed.functions.tags import names_any_team, mentions_team
from pitchfeed.operators.hashtags import count_tag_sets
from pitchfeed.operators.links import laid_out
from pitchfeed.workspace import materialize, materialize_with_count

_SCORE_COLUMNS = {"RCB": "rcb_score", "CSK": "csk_score"}
_CHECKPOINT_INTERVAL = 5


def compute_team_affinity(posts: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each tag's team affinity as ``tag, anchored, rcb_score, csk_score``.

    Unanchored tags start at 0. Each iteration sets them all to their neighbours' mean score, weighted by shared posts.
    """
    tag_sets = materialize(count_tag_sets(posts), "tag-sets")
    edges, edge_count = materialize_with_count(
        _build_unanchored_edges(tag_sets), "tag-memberships"
    )
    with laid_out(edges, edge_count) as join_to_edges:
        scored_edges = edges.withColumns(
            dict.fromkeys(_SCORE_COLUMNS.values(), lit(0.0))
        )
        for iteration in range(1, iterations + 1):
            scores = _average_neighbour_scores(scored_edges)
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores, "tag-scores")
            scored_edges = join_to_edges(scores)
    unanchored_tags = scores.withColumnRenamed("src", "tag").withColumn(
        "anchored", lit(False)
    )
    return _get_anchor_tags(tag_sets).unionByName(unanchored_tags)


def _anchor_score(team: str, tag: Column | str) -> Column:
    """Return 1 if the tag names only this team, 0.5 if it names both teams, and 0 otherwise."""
    team_count = sum(
        mentions_team(candidate, tag).cast("double") for candidate in _SCORE_COLUMNS
    )
    return when(mentions_team(team, tag), 1 / team_count).otherwise(0.0)


def _get_anchor_tags(tag_sets: DataFrame) -> DataFrame:
    tags = (
        tag_sets.select(explode("tags").alias("tag"))
        .filter(names_any_team("tag"))
        .distinct()
    )
    scores = {
        score_col: _anchor_score(team, "tag")
        for team, score_col in _SCORE_COLUMNS.items()
    }
    return tags.withColumns({"anchored": lit(True), **scores})


def _build_unanchored_edges(tag_sets: DataFrame) -> DataFrame:
    """Build an edge from each unanchored tag (``src``) to each distinct unanchored tag set containing it (``dst``).

    Anchor scores are constant, so lists that differ only in their anchors are merged. Each edge has the ``posts``
    count of those lists, the total ``weight`` of the tag's neighbours in them, and their ``anchored_`` score totals.
    Materialize the result, because the set IDs are regenerated on every evaluation.
    """

    def sum_anchor_scores(team: str) -> Column:
        score_per_post = aggregate(
            "tags", lit(0.0), lambda acc, tag: acc + _anchor_score(team, tag)
        )
        return F.sum(col("posts") * score_per_post)

    unanchored_sets = tag_sets.groupBy(
        F.filter("tags", lambda tag: ~names_any_team(tag)).alias("free")
    ).agg(
        F.sum("posts").alias("posts"),
        F.sum(col("posts") * (size("tags") - 1)).alias("weight"),
        *[
            sum_anchor_scores(team).alias(f"anchored_{score_col}")
            for team, score_col in _SCORE_COLUMNS.items()
        ],
    )
    sets_with_ids = unanchored_sets.withColumn("dst", monotonically_increasing_id())
    return sets_with_ids.withColumn("src", explode("free")).drop("free")


def _average_neighbour_scores(scored_edges: DataFrame) -> DataFrame:
    """Run one iteration: compute each tag's next scores from edges holding the current scores."""
    set_window = Window.partitionBy("dst")
    contributions = {
        name: col("posts") * (F.sum(name).over(set_window) - col(name))
        + col(f"anchored_{name}")
        for name in _SCORE_COLUMNS.values()
    }
    means = [
        zeroifnull(try_divide(F.sum(name), F.sum("weight"))).alias(name)
        for name in contributions
    ]
    return scored_edges.withColumns(contributions).groupBy("src").agg(*means)

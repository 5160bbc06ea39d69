"""Tests for code paths that only large inputs reach, and physical plan properties that must hold at any scale."""

import re
from itertools import combinations

import pytest

from pitchfeed.operators import routes
from pitchfeed.operators.hashtags import compute_tag_cooccurrence
from pitchfeed.operators.messages import decode
from pitchfeed.plans.catalog import discover_plans
from pitchfeed.sources.tables import read_table
from tests.support import archive, get_physical_plan, capture_physical_plans, rows

REPORT_PLANS = [
    name
    for name, plan in discover_plans().items()
    if plan.sql
    and plan.run.__module__.rpartition(".")[2]
    in ("health", "authors", "audience", "content")
]
# Single-partition exchanges are allowed only for bounded data: one row for each of a fixed number of blocks,
# or a graph that a count has shown to be small.
BOUNDED_SINGLE_PARTITION_PATTERN = re.compile(
    r"Exchange SinglePartition(.*\n.*Aggregate\(keys?=\[_block#\d+\]|, REPARTITION_BY_NUM)"
)


def test_long_tag_list_split_across_tasks_yields_each_pair_once(spark):
    tags = [f"tag{i:02}" for i in range(30)]
    pairs_df = compute_tag_cooccurrence(
        archive(spark, [{"hashtags": str(tags)}] * 2), tags_per_task=7
    )
    assert rows(pairs_df, "tag_a", "tag_b", "posts") == [
        (*pair, 2) for pair in combinations(tags, 2)
    ]


@pytest.mark.parametrize(
    "name",
    [
        *REPORT_PLANS,
        "verified_window_counts",
        "running_city_counts",
        "balanced_city_sample",
    ],
)
def test_reports_avoid_unbounded_single_partitions_cross_joins_and_python_udfs(
    spark, awkward_dir, name, monkeypatch
):
    plans = capture_physical_plans(
        lambda: discover_plans()[name].run(spark, awkward_dir), monkeypatch
    )
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|EvalPython",
        BOUNDED_SINGLE_PARTITION_PATTERN.sub("", plans),
    )


def test_routing_avoids_shuffle_and_serializes_once(spark, awkward_dir):
    messages_df = read_table(spark, awkward_dir, "raw_messages")
    plan = get_physical_plan(routes.route_messages(messages_df))
    assert "Exchange" not in plan
    assert (
        plan.count("StructsToJson")
        == get_physical_plan(decode(messages_df)).count("StructsToJson") + 1
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "verified_window_counts",
            "ReadSchema: struct<user_name:string,user_verified:string,date:string>",
        ),
        (
            "city_counts",
            "ReadSchema: struct<user_location:string,user_verified:string>",
        ),
        ("first_posts", "LessThanOrEqual(row_id"),
    ],
)
def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, awkward_dir, name, expected
):
    assert expected in get_physical_plan(discover_plans()[name].run(spark, awkward_dir))

"""Ordered and grouped aggregations, which must match a plain Python reference regardless of partitioning."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, desc

from pitchfeed.operators.folds import last_of, max_of, min_of, row_count, sum_of
from pitchfeed.operators.groups import (
    broadcast_if_small,
    get_latest_per_key,
    get_top_n_per_group,
    with_group_totals,
)
from pitchfeed.operators.ordered import (
    compute_range_boundaries,
    with_range_sums,
    with_row_number,
    with_preceding_aggregates,
)
from pitchfeed.session import BLOCK_ROWS_SETTING
from pitchfeed.sources.replay import split_into_batches
from tests.support import assert_same_rows, make_df, rows

SCHEMA = "name string, place bigint, value bigint"


@pytest.fixture(scope="module")
def records():
    """Return unsorted rows with gaps in the sort key, many nulls, and a hot key holding about half the rows."""
    rng = random.Random(0)
    return [
        (
            rng.choice(["hot", f"name{rng.randrange(40)}"]),
            place,
            rng.choice([None, None, *range(-3, 50, 26)]),
        )
        for place in rng.sample(range(-5000, 5000), 3000)
    ]


@pytest.mark.parametrize("partitions", [1, 50])
def test_preceding_aggregates_match_reference(spark, configure, records, partitions):
    configure({"spark.sql.shuffle.partitions": partitions, BLOCK_ROWS_SETTING: 1})
    value_col = col("value")
    aggs = {
        "count": row_count(),
        "total": sum_of(value_col),
        "greatest": max_of(value_col),
        "last": last_of(value_col),
    }
    result = with_preceding_aggregates(
        make_df(spark, records, SCHEMA), by=["name"], order=["place"], **aggs
    )

    expected, preceding = [], defaultdict(list)
    for name, place, value in sorted(records, key=lambda record: record[1]):
        non_null = [x for x in preceding[name] if x is not None]
        last = non_null[-1] if non_null else None
        expected.append(
            (
                name,
                place,
                value,
                len(preceding[name]),
                sum(non_null),
                max(non_null, default=None),
                last,
            )
        )
        preceding[name].append(value)
    assert_same_rows(rows(result), expected)


def test_row_numbers_are_consecutive(spark, records):
    numbered = rows(
        with_row_number(make_df(spark, records, SCHEMA), "place"), "place", "position"
    )
    assert [position for _, position in numbered] == list(range(1, len(records) + 1))


def test_range_partitions_are_balanced_with_skewed_key(spark, records):
    bounds = compute_range_boundaries(
        make_df(spark, records, SCHEMA),
        array((col("name") == "hot").cast("long"), "place"),
        12,
    )
    sizes = Counter(
        sum(bound <= (name == "hot", place) for bound in bounds)
        for name, place, _ in records
    )
    assert len(sizes) == 12
    assert max(sizes.values()) < 2 * len(records) / 12


def test_range_sums_span_block_boundaries(spark, records):
    result = with_range_sums(
        make_df(spark, records, SCHEMA),
        by=["name"],
        position="place",
        value="value",
        before=(-7, -1),
        after=(1, 20),
    )
    values = {(name, place): value or 0 for name, place, value in records}

    def sum_range(name, start, end):
        return sum(values.get((name, place), 0) for place in range(start, end + 1))

    expected = [
        (
            name,
            pos,
            value,
            sum_range(name, pos - 7, pos - 1),
            sum_range(name, pos + 1, pos + 20),
        )
        for name, pos, value in records
    ]
    assert_same_rows(rows(result), expected)


def test_group_totals_are_added_to_every_row(spark, records):
    aggs = {"size": row_count(), "first": min_of(col("place"))}
    result = with_group_totals(make_df(spark, records, SCHEMA), "name", "place", **aggs)
    places = defaultdict(list)
    for name, place, _ in records:
        places[name].append(place)
    assert_same_rows(
        rows(result),
        [
            (*record, len(places[record[0]]), min(places[record[0]]))
            for record in records
        ],
    )


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    versions = make_df(
        spark, [("a", 1, 5), ("a", 2, None), (None, 7, 1), (None, 3, 2)], SCHEMA
    )
    assert rows(get_latest_per_key(versions, ["name"], ["place"])) == [
        (None, 7, 1),
        ("a", 2, None),
    ]


def test_top_n_per_group_assigns_unique_ranks(spark):
    scores = make_df(
        spark,
        [("a", 1, 5), ("a", 2, 5), ("a", 3, 1), ("b", 4, 0)],
        "name string, id bigint, value bigint",
    )
    top_df = get_top_n_per_group(scores, ["name"], [desc("value"), desc("id")], 2)
    assert rows(top_df, "name", "place", "id") == [
        ("a", 1, 2),
        ("a", 2, 1),
        ("b", 1, 4),
    ]


def test_broadcasts_only_when_row_count_is_within_limit(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, limit=9) is df
    assert broadcast_if_small(df, limit=10) is not df


@pytest.mark.parametrize("size", [0, 1, 2, 4, 3000])
def test_batches_cover_all_rows_in_order(spark, records, size):
    batches = [
        rows(batch, "place")
        for batch in split_into_batches(
            make_df(spark, records[:size], SCHEMA), "place", 4
        )
    ]
    assert len(batches) == max(min(size, 4), 1)
    assert [place for batch in batches for (place,) in batch] == sorted(
        place for _, place, _ in records[:size]
    )

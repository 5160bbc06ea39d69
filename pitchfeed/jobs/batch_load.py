"""Batch job that loads verified, city and team posts into their three tables and logs run metrics."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    when,
)

from pitchfeed.functions.fields import database_boolean, is_verified
from pitchfeed.functions.literals import create_small_df
from pitchfeed.functions.places import names_city
from pitchfeed.functions.tags import names_any_team
from pitchfeed.functions.times import epoch_seconds
from pitchfeed.metrics import CostMeter, RunCost
from pitchfeed.operators.archive import first_records
from pitchfeed.settings import require_settings
from pitchfeed.sinks import tables
from pitchfeed.sinks.jdbc import open_store
from pitchfeed.sinks.stores import Store
from pitchfeed.sources.exports import pack_small_files, read_exports

log = logging.getLogger(__name__)

SELECTIONS = {
    "verified": (is_verified, tables.VERIFIED_TWEETS_BATCH),
    "geo": (names_city, tables.GEO_TWEETS_BATCH),
    "team": (names_any_team, tables.TEAM_TWEETS_BATCH),
}
_STORED_FIELDS = ("user_name", "text", "user_location", "hashtags", "user_verified")


class LoadCounts(NamedTuple):
    """Row counts for a load. Rejected rows still count toward every selection they match."""

    rows_read: int
    verified_rows: int
    geo_rows: int
    team_rows: int
    bad_date_rows: int
    rejected_rows: int


class LoadReport(NamedTuple):
    counts: LoadCounts
    cost: RunCost


def run_batch_job(
    spark: SparkSession,
    input_folder: str | None,
    target: str | None,
    limit: int | None = None,
) -> LoadReport:
    """Load the CSV exports under ``input_folder`` into ``target``: a folder, a JDBC URL or ``postgres``.

    All records are loaded by default. Set ``limit`` to load only the first N for a trial run.
    """
    require_settings(input_folder=input_folder, target=target)
    store = open_store(spark, target)
    if limit is None:
        posts = read_exports(spark, input_folder)
    else:
        posts = first_records(read_exports(spark, input_folder, in_order=True), limit)
    with pack_small_files(spark):
        return load_posts(posts, store)


def load_posts(posts: DataFrame, store: Store) -> LoadReport:
    """Append the three selections of ``posts`` to the store and record the run's cost in the metrics table."""
    spark = posts.sparkSession
    meter = CostMeter(spark)
    counts = write_selections(add_selection_flags(posts), store)
    cost = meter.read()
    schema = ", ".join(f"{name} double" for name in RunCost._fields)
    store.append(tables.BATCH_METRICS, create_small_df(spark, [cost._asdict()], schema))
    log.info("batch load finished in %s: %s", cost, counts)
    return LoadReport(counts, cost)


def add_selection_flags(posts: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols`` and the stored fields, adding one flag per selection and a ``bad_date`` flag."""
    flags = [predicate().alias(name) for name, (predicate, _) in SELECTIONS.items()]
    return posts.select(
        *extra_cols, *_STORED_FIELDS, *flags, epoch_seconds().isNull().alias("bad_date")
    )


def write_selections(
    flagged_df: DataFrame, store: Store, label: str | None = None
) -> LoadCounts:
    """Append rows from :func:`add_selection_flags` to their tables and count them in a single pass.

    Selected rows with a non-null ``user_verified`` that is not a valid boolean go to the reject table instead.
    """
    flags = {
        "verified_as_written": col("user_verified"),
        "user_verified": database_boolean("user_verified"),
    }
    is_rejected = (
        greatest(*SELECTIONS)
        & col("user_verified").isNull()
        & col("verified_as_written").isNotNull()
    )
    count_exprs = [
        count(lit(1)),
        *map(count_if, [*SELECTIONS, "bad_date", is_rejected]),
    ]
    destinations = [
        when(col(name) & ~is_rejected, table.name)
        for name, (_, table) in SELECTIONS.items()
    ]

    observation = Observation()
    routed_df = (
        flagged_df.withColumns(flags | {"reason": lit("bad_user_verified")})
        .observe(
            observation,
            *[expr.alias(name) for name, expr in zip(LoadCounts._fields, count_exprs)],
        )
        .withColumn(
            "table_name",
            explode(
                array(*destinations, when(is_rejected, tables.REJECTED_RECORDS.name))
            ),
        )
        .dropna(subset="table_name")
    )
    store.append_each([*tables.BATCH_TABLES, tables.REJECTED_RECORDS], routed_df, label)
    counts = LoadCounts(**observation.get)
    if counts.rejected_rows:
        log.info(
            "skipped %d records whose user_verified is no boolean", counts.rejected_rows
        )
    return counts

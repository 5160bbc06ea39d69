"""Post-level streaming jobs: deduplication, running totals, stream joins and watchlist routing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    struct,
    unix_micros,
    zeroifnull,
)

from pitchfeed.functions.fields import fingerprint
from pitchfeed.functions.times import MINUTE, period_number
from pitchfeed.operators.cities import (
    RUNNING_TOTAL_COLUMNS,
    located_messages,
    running_city_totals,
    with_city,
)
from pitchfeed.operators.groups import broadcast_if_small, salted_join
from pitchfeed.operators.messages import decode_readable_posts
from pitchfeed.operators.watchlist import Watchlist, route_to_watched_teams
from pitchfeed.schemas import POST_FIELDS, POST_KEY_FIELDS
from pitchfeed.sinks.days import DayPartitionedTable
from pitchfeed.sinks.folders import FolderTable
from pitchfeed.streaming.runner import (
    StreamOptions,
    append_stream,
    parse_batch_id,
    with_optional_watermark,
    start_foreach_batch_query,
    await_termination,
)
from pitchfeed.workspace import cached

_JOINED_PAIRS_SCHEMA = "geo_msg_id bigint, team_msg_id bigint, user_name string, city string, hashtags string"
_ROUTED_SCHEMA = "msg_id bigint, team string, user_name string, team_tags array<string>, route string"


def run_distinct_posts(
    messages: DataFrame,
    path: str,
    options: StreamOptions,
    max_disorder: str | None = None,
) -> DataFrame:
    """Append the first occurrence of each post to the table at ``path``, however far apart its duplicates arrive.

    State holds one digest per post rather than its text. Each Arrow batch is deduplicated before the only shuffle,
    so a frequently resent post does not send all its duplicates to one task. If duplicates always arrive within
    a known delay, pass it as ``max_disorder`` to retain digests for only that long.
    """

    # A streaming aggregate would also work, but would keep every post's fields in state indefinitely.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(
                    batch["digest"].dictionary_encode().indices, return_index=True
                )[1]
            )

    posts = decode_readable_posts(messages).select(
        *POST_FIELDS, "received_at", fingerprint(*POST_FIELDS).alias("digest")
    )
    locally_deduped = with_optional_watermark(
        posts.mapInArrow(deduplicate_batches, posts.schema), "received_at", max_disorder
    )
    drop_duplicates = (
        locally_deduped.dropDuplicatesWithinWatermark
        if max_disorder
        else locally_deduped.dropDuplicates
    )
    return append_stream(
        drop_duplicates(["digest"]).select(*POST_FIELDS),
        "distinct-posts",
        path,
        options,
    )


def run_running_totals(
    messages: DataFrame, path: str, options: StreamOptions
) -> DataFrame:
    """Append each city post's ``msg_id`` and the running totals for both cities to the table at ``path``.

    Posts are ordered by batch and then by ``msg_id``. Totals are restored after a restart.
    """
    columns = [
        "msg_id bigint",
        "city string",
        *[f"{name} bigint" for name in RUNNING_TOTAL_COLUMNS],
    ]
    table = FolderTable(messages.sparkSession, path, ", ".join(columns))
    max_exprs = [zeroifnull(F.max(name)).alias(name) for name in RUNNING_TOTAL_COLUMNS]
    totals = table.read().agg(*max_exprs).first().asDict()

    def append_batch(batch_df: DataFrame, batch_label: str) -> None:
        observation = Observation()
        cumulative_exprs = {name: col(name) + total for name, total in totals.items()}
        with cached(batch_df):
            cumulative_totals = running_city_totals(batch_df).withColumns(
                cumulative_exprs
            )
            if table.append(
                cumulative_totals.observe(observation, *max_exprs), batch_label
            ):
                totals.update(
                    {
                        name: max(totals[name], total)
                        for name, total in observation.get.items()
                    }
                )

    await_termination(
        [
            start_foreach_batch_query(
                located_messages(messages), "running-totals", options, append_batch
            )
        ],
        options,
    )
    return table.read()


def run_city_team_pairs(
    geo_messages: DataFrame,
    team_messages: DataFrame,
    path: str,
    options: StreamOptions,
    within_seconds: int = MINUTE,
) -> DataFrame:
    """Append each pair of location and team messages for the same post that arrived at most ``within_seconds`` apart.

    No pairs are lost regardless of read order, and no streaming state is used. Messages are buffered in a table under
    the checkpoint directory, partitioned by day. Each batch joins only to rows matching its post keys and time range.
    """

    def decode_with_join_key(messages: DataFrame, field: str) -> DataFrame:
        posts = decode_readable_posts(messages, (*POST_KEY_FIELDS, field)).dropna(
            subset=[*POST_KEY_FIELDS, "received_at"]
        )
        return posts.withColumns(
            {
                "post": fingerprint(*POST_KEY_FIELDS),
                "micros": unix_micros("received_at"),
            }
        )

    common_columns = ["post", "received_at", "micros", "msg_id"]
    geo = with_city(decode_with_join_key(geo_messages, "user_location")).select(
        *common_columns, "city"
    )
    team = decode_with_join_key(team_messages, "hashtags").select(
        *common_columns, "user_name", "hashtags"
    )
    combined = geo.unionByName(team, allowMissingColumns=True)
    buffer_table = DayPartitionedTable(
        combined.withColumn("batch", lit(0)),
        f"{options.checkpoint}/arrivals",
        "received_at",
    )
    pairs_table = FolderTable(combined.sparkSession, path, _JOINED_PAIRS_SCHEMA)
    tolerance_micros = within_seconds * 10**6

    def join_batch(batch_df: DataFrame, batch_label: str) -> None:
        is_new = col("batch") == parse_batch_id(batch_label)
        micros = col("micros")
        if days := buffer_table.append(
            batch_df.withColumn("batch", lit(parse_batch_id(batch_label))), batch_label
        ):
            buffered = buffer_table.read_around(days, within_seconds)
            min_micros, max_micros = (
                buffered.filter(is_new).agg(F.min(micros), F.max(micros)).first()
            )
            post_keys = broadcast_if_small(
                buffered.filter(is_new).select("post").distinct()
            )
            candidates = buffered.filter(
                micros.between(
                    min_micros - tolerance_micros, max_micros + tolerance_micros
                )
            ).join(post_keys, "post", "left_semi")
            pairs_table.append(
                _find_nearby_pairs(
                    candidates.withColumn("is_new", is_new), tolerance_micros
                ),
                batch_label,
            )

    await_termination(
        [start_foreach_batch_query(combined, "city-team-pairs", options, join_batch)],
        options,
    )
    return pairs_table.read()


def run_watchlist_routing(
    messages: DataFrame, watchlist: Watchlist, path: str, options: StreamOptions
) -> DataFrame:
    """Append each post once per watchlist team that its tags match, with one ``route`` partition per team."""
    # Keep the team as a data column too, since partition paths cannot distinguish an empty string from null.
    table = FolderTable(
        messages.sparkSession, path, _ROUTED_SCHEMA, partition_by=["route"]
    )

    def append_batch(batch_df: DataFrame, batch_label: str) -> None:
        table.append(
            route_to_watched_teams(batch_df, watchlist).withColumn(
                "route", col("team")
            ),
            batch_label,
        )

    posts = decode_readable_posts(messages, ("user_name", "hashtags")).select(
        "msg_id", "user_name", "hashtags"
    )
    await_termination(
        [start_foreach_batch_query(posts, "watchlist-routing", options, append_batch)],
        options,
    )
    return table.read().drop("route")


def _find_nearby_pairs(candidates: DataFrame, tolerance_micros: int) -> DataFrame:
    """Return pairs within the tolerance that include a new message. Joins on post and time bucket, salting hot keys."""

    def build_join_key(offset_micros: int) -> Column:
        return struct(
            "post",
            period_number(
                col("micros") + offset_micros, 4 * tolerance_micros + 1
            ).alias("period"),
        )

    geo = (
        candidates.filter(col("city").isNotNull())
        .select(
            explode(
                array_distinct(
                    array(
                        build_join_key(-tolerance_micros),
                        build_join_key(tolerance_micros),
                    )
                )
            ),
            "msg_id",
            "micros",
            "is_new",
            "city",
        )
        .toDF("slot", "geo_msg_id", "then", "was_new", "city")
    )
    team = (
        candidates.filter(col("city").isNull())
        .withColumn("slot", build_join_key(0))
        .drop("city")
    )
    joined = salted_join(geo, team, "slot", spread_by="geo_msg_id")
    matched = joined.filter(
        (F.abs(col("micros") - col("then")) <= tolerance_micros)
        & (col("is_new") | col("was_new"))
    )
    return matched.withColumnRenamed("msg_id", "team_msg_id")

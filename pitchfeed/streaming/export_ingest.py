"""Watch a directory of CSV exports and ingest each file once, using the same logic as the batch job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from pitchfeed.jobs.batch_load import SELECTIONS, add_selection_flags, write_selections
from pitchfeed.session import limit_listing_parallelism
from pitchfeed.sinks.stores import Store
from pitchfeed.sinks.tables import Table
from pitchfeed.sources.exports import (
    pack_small_files,
    parse_posts_from_lines,
    stream_large_exports,
    stream_small_exports,
)
from pitchfeed.streaming.runner import (
    StreamOptions,
    start_foreach_batch_query,
    start_queries,
    await_termination,
)
from pitchfeed.workspace import cached

_COUNT_COLUMNS = ("records", *[f"{name}_records" for name in SELECTIONS])
EXPORT_LEDGER = Table(
    "export_ledger",
    {"file_name": "string"} | dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    numbered=False,
)


def run_export_ingest(
    spark: SparkSession, input_dir: str, store: Store, options: StreamOptions
) -> None:
    """Append records from new files to the three batch tables, and per-file counts to the ledger."""

    def load_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df):
            write_selections(batch_df, store, batch_label)
            counts = batch_df.groupBy("file_name").agg(
                count("*"), *[count_if(name) for name in SELECTIONS]
            )
            store.append(
                EXPORT_LEDGER, counts.toDF(*EXPORT_LEDGER.columns), batch_label
            )

    def load_large_exports(lines: DataFrame, batch_label: str) -> None:
        if not lines.isEmpty():
            load_batch(
                add_selection_flags(parse_posts_from_lines(lines), "file_name"),
                batch_label,
            )

    records = add_selection_flags(stream_small_exports(spark, input_dir), "file_name")
    lines = stream_large_exports(spark, input_dir)
    query_starters = [
        lambda: start_foreach_batch_query(
            records, "export-ingest", options, load_batch
        ),
        lambda: start_foreach_batch_query(
            lines, "large-export-ingest", options, load_large_exports
        ),
    ]
    with pack_small_files(spark), limit_listing_parallelism(spark):
        await_termination(start_queries(query_starters), options)


def read_ledger(store: Store) -> DataFrame:
    """Return the total ingested record counts per file name."""
    return (
        store.read(EXPORT_LEDGER)
        .groupBy("file_name")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
    )

"""Unique scratch paths in the shared workspace for plan outputs. Plans never write to the data directory."""

from pyspark.sql import SparkSession

from pitchfeed.sinks.stores import FolderStore
from pitchfeed.sources.brokers import FolderBroker
from pitchfeed.sources.exports import unpack_exports
from pitchfeed.sources.tables import read_table
from pitchfeed.streaming.runner import StreamOptions
from pitchfeed.workspace import make_unique_path


def new_store(spark: SparkSession) -> FolderStore:
    return FolderStore(spark, make_unique_path(spark, "store"))


def new_broker(spark: SparkSession) -> FolderBroker:
    return FolderBroker(spark, make_unique_path(spark, "topics"))


def new_table_path(spark: SparkSession) -> str:
    return make_unique_path(spark, "table")


def new_stream_options(spark: SparkSession) -> StreamOptions:
    """Return options for a stream that starts with an empty checkpoint, processes all available data, and stops."""
    return StreamOptions(make_unique_path(spark, "positions"))


def create_export_folder(
    spark: SparkSession, data_dir: str, keep_names: bool = False
) -> str:
    """Write the exports in the ``tweet_files`` table as files in a new folder and return its path."""
    folder = make_unique_path(spark, "exports")
    files = read_table(spark, data_dir, "tweet_files")
    unpack_exports(files if keep_names else files.drop("file_name"), folder)
    return folder

"""Shared reader configuration for streaming file sources."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from pitchfeed.session import get_bytes_per_batch

# By default Spark ignores files a week older than the newest, which can skip files that were moved or copied in late.
_MAX_FILE_AGE = "1000000d"


def create_file_stream_reader(
    spark: SparkSession, schema: str, at_once: bool = False
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age and processes a backlog in bounded micro-batches.

    Files that arrive together are read in no particular order, which a job with a lateness threshold would
    mistake for late data. Such jobs set ``at_once`` to read the entire backlog in one micro-batch.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader
        if at_once
        else reader.option("maxBytesPerTrigger", get_bytes_per_batch(spark))
    )

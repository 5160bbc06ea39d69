"""Console sink for monitoring a stream: writes all rows to text files and logs a preview."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, format_string, regexp_replace

from pitchfeed import filesystem

log = logging.getLogger(__name__)


def write_transcript(df: DataFrame, folder: str, label: str) -> None:
    """Write one line per row to ``<folder>/<label>/`` from the executors, unless that batch already exists."""
    spark = df.sparkSession
    with filesystem.staging_folder(spark, folder) as staging:
        df.sortWithinPartitions("msg_id").select(_format_row(df)).write.text(
            f"{staging}/lines"
        )
        filesystem.move_if_absent(spark, f"{staging}/lines", f"{folder}/{label}")


def log_latest_rows(df: DataFrame, count: int) -> None:
    """Log a preview of the ``count`` rows with the highest ``msg_id``, oldest first."""
    for (line,) in reversed(
        df.orderBy(desc("msg_id")).select(_format_row(df)).take(count) if count else []
    ):
        log.info("%s", line)


def _format_row(df: DataFrame) -> Column:
    template = " | ".join(f"{name}: %s" for name in df.columns)
    return regexp_replace(
        format_string(template, *[df[name].cast("string") for name in df.columns]),
        r"\R",
        " ",
    )

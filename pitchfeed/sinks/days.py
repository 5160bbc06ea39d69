"""A Parquet table partitioned by day, so each micro-batch reads only the partitions it needs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_seconds

from pitchfeed import filesystem
from pitchfeed.functions.times import DAY, period_number
from pitchfeed.session import limit_listing_parallelism


class DayPartitionedTable:
    """A table with the schema of ``rows`` in ``<path>/day=<n>/<label>/``, where ``n`` is the epoch day of ``time_col``.

    Unneeded partitions are never listed or scanned, however long the stream has run. Old data can be expired by
    deleting partition folders.
    """

    def __init__(self, rows: DataFrame, path: str, time_col: str) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._path = path
        self._time = time_col

    def append(self, rows: DataFrame, label: str) -> list[int]:
        """Append ``rows``, skipping partitions that already have ``label``. Return all epoch days in ``rows``."""
        dated_df = rows.withColumn("day", period_number(unix_seconds(self._time), DAY))
        with filesystem.staging_folder(self._spark, self._path) as staging:
            dated_df.write.partitionBy("day").parquet(f"{staging}/rows")
            partitions = filesystem.list_child_names(
                self._spark, f"{staging}/rows", "day="
            )
            for partition in partitions:
                filesystem.move_if_absent(
                    self._spark,
                    f"{staging}/rows/{partition}",
                    f"{self._path}/{partition}/{label}",
                )
        return [int(partition.removeprefix("day=")) for partition in partitions]

    def read_around(self, days: Iterable[int], margin_seconds: int) -> DataFrame:
        """Read the existing partitions for ``days`` and for any days within ``margin_seconds`` of them."""
        margin_days = -(-margin_seconds // DAY)
        folders = {
            f"{self._path}/day={day + offset}"
            for day in days
            for offset in range(-margin_days, margin_days + 1)
        }
        existing_folders = [
            folder
            for folder in sorted(folders)
            if filesystem.exists(self._spark, folder)
        ]
        with limit_listing_parallelism(self._spark):
            return self._spark.read.schema(self._schema).parquet(
                *existing_folders, recursiveFileLookup=True
            )

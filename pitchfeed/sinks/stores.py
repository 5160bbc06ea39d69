"""Storage for the declared tables: the common store interface and its Parquet folder implementation."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import suppress
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from pitchfeed import filesystem
from pitchfeed.sinks.folders import FolderTable
from pitchfeed.sinks.tables import BATCH_METRICS, RESULT_TABLES, Table
from pitchfeed.workspace import cached

_LAST_ID_PREFIX = "_last_id-"
_MAX_ID_RETRIES = 4


class IdConflictError(OSError):
    """Raised when a concurrent writer reserves a table's next ids first. No rows are committed."""


class Store(ABC):
    """Common interface to the tables of one storage target, either a folder or a database."""

    @abstractmethod
    def describe(self) -> str:
        """Return the store's type and location. Raise if it is unreachable."""

    @abstractmethod
    def exists(self, table: Table) -> bool: ...

    @abstractmethod
    def create(self, table: Table) -> None:
        """Create the table with its declared schema. The table must not already exist."""

    @abstractmethod
    def clear(self, table: Table) -> None:
        """Truncate the table. Previously assigned ids are not reused."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame: ...

    @abstractmethod
    def append(self, table: Table, df: DataFrame, label: str | None = None) -> bool:
        """Append ``df`` atomically, creating the table if needed.

        ``label`` is an idempotency key: if it was already used for this table, append nothing and return False.
        """

    def append_each(
        self, tables: Sequence[Table], df: DataFrame, label: str | None = None
    ) -> dict[str, bool]:
        """Route each row to the table in its ``table_name`` column, computing ``df`` only once.

        Each table is written as in :meth:`append`. Return, by table name, whether the write was new.
        """
        with cached(df):
            # Populating the cache in a separate action also completes any Observation on the DataFrame.
            df.count()
            table_dfs = {
                table.name: df.filter(col("table_name") == table.name)
                for table in tables
            }
            return {
                table.name: self.append(table, table_dfs[table.name], label)
                for table in tables
            }

    def append_or_reject(
        self,
        table: Table,
        rejects_table: Table,
        df: DataFrame,
        label: str | None = None,
    ) -> dict[str, bool]:
        """Route rows with a ``reason`` to ``rejects_table`` and the rest to ``table``, via :meth:`append_each`."""
        destination = when(col("reason").isNull(), table.name).otherwise(
            rejects_table.name
        )
        return self.append_each(
            [rejects_table, table], df.withColumn("table_name", destination), label
        )

    def reset(self, tables: Sequence[Table] = (*RESULT_TABLES, BATCH_METRICS)) -> None:
        """Create missing tables and truncate existing ones, preserving the run history in ``BATCH_METRICS``."""
        for table in tables:
            if not self.exists(table):
                self.create(table)
            elif table != BATCH_METRICS:
                self.clear(table)

    def read_together(self, tables: Sequence[Table]) -> DataFrame:
        """Union the tables by column name, adding ``table_name`` and filling missing columns with null."""
        table_dfs = [
            self.read(table).select(lit(table.name).alias("table_name"), "*")
            for table in tables
        ]
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            table_dfs,
        )

    def row_counts(self, tables: Sequence[Table]) -> dict[str, int]:
        """Return row counts by table name, with 0 for a missing table."""
        existing = [table for table in tables if self.exists(table)]
        counts = (
            self.read_together(existing).groupBy("table_name").count().collect()
            if existing
            else []
        )
        return {table.name: 0 for table in tables} | dict(counts)


class FolderStore(Store):
    """Store with one Parquet folder per table under ``root``. On an id conflict, the losing writer retries."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    def describe(self) -> str:
        return f"Parquet tables in {self._root}"

    def exists(self, table: Table) -> bool:
        return self._open(table).exists()

    def create(self, table: Table) -> None:
        self._open(table).clear()

    def clear(self, table: Table) -> None:
        self._open(table).clear()

    def read(self, table: Table) -> DataFrame:
        return self._open(table).read()

    def append(self, table: Table, df: DataFrame, label: str | None = None) -> bool:
        return self.append_each(
            [table], df.withColumn("table_name", lit(table.name)), label
        )[table.name]

    def append_each(
        self, tables: Sequence[Table], df: DataFrame, label: str | None = None
    ) -> dict[str, bool]:
        """Write all tables in a single pass, without caching or shuffling.

        Files written together share one schema. Columns that do not belong to a file's table are null.
        """
        for _ in range(_MAX_ID_RETRIES):
            with suppress(IdConflictError):
                return self._write_new(tables, df, label)
        return self._write_new(tables, df, label)

    def restore(self, table: Table, df: DataFrame) -> None:
        """Append rows from another store, preserving their ids and insertion timestamps."""
        self._write(
            [table],
            df.withColumn("table_name", lit(table.name)),
            {table.name: self.last_id(table)},
        )

    def last_id(self, table: Table) -> int:
        """Return the id high-water mark: no existing id exceeds it, and all newly appended ids will."""
        markers = filesystem.list_child_names(
            self._spark, f"{self._root}/{table.name}", _LAST_ID_PREFIX
        )
        if not markers:
            filesystem.make_folder(self._spark, self._mark(table.name, 0))
        return max(
            (int(marker.removeprefix(_LAST_ID_PREFIX)) for marker in markers), default=0
        )

    def _write_new(
        self, tables: Sequence[Table], df: DataFrame, label: str | None
    ) -> dict[str, bool]:
        last_ids = {
            table.name: self.last_id(table) for table in tables if table.numbered
        }
        generated = {
            "id": _generate_ids_after(max(last_ids.values(), default=0)),
            "timestamp": current_timestamp(),
        }
        return self._write(tables, df.withColumns(generated), last_ids, label)

    def _write(
        self,
        tables: Sequence[Table],
        df: DataFrame,
        last_ids: dict[str, int],
        label: str | None = None,
    ) -> dict[str, bool]:
        """Stage the rows and reserve their ids before committing, so that a crash only leaves a gap in the ids."""
        id_observation = Observation()
        output_df = _select_declared_columns(df, tables)
        if last_ids:
            output_df = output_df.observe(id_observation, F.max("id").alias("greatest"))
        with filesystem.staging_folder(self._spark, self._root) as staging_dir:
            staged_paths = {
                table.name: f"{staging_dir}/rows/table_name={table.name}"
                for table in tables
            }
            if len(tables) == 1:
                output_df.drop("table_name").write.parquet(staged_paths[tables[0].name])
            else:
                output_df.write.partitionBy("table_name").parquet(f"{staging_dir}/rows")
            for name, last_id in last_ids.items():
                self._claim_ids(name, last_id, id_observation.get["greatest"] or 0)
            return {
                table.name: self._adopt(table, staged_paths[table.name], label)
                for table in tables
            }

    def _adopt(self, table: Table, staged_path: str, label: str | None) -> bool:
        """Commit the staged files. An empty partition has no folder and never counts as a duplicate write."""
        return not filesystem.exists(self._spark, staged_path) or self._open(
            table
        ).adopt(staged_path, label)

    def _claim_ids(self, table_name: str, last_id: int, max_id: int) -> None:
        """Reserve ids by renaming the table's id marker, which avoids scanning for the max id on every append.

        If a concurrent writer has already advanced the marker, the rename fails and nothing is committed.
        """
        if max_id > last_id:
            old = self._mark(table_name, last_id)
            new = self._mark(table_name, max_id)
            if not (
                filesystem.exists(self._spark, old)
                and filesystem.move_if_absent(self._spark, old, new)
            ):
                raise IdConflictError(f"another job is appending to {table_name}")

    def _mark(self, table_name: str, last_id: int) -> str:
        return f"{self._root}/{table_name}/{_LAST_ID_PREFIX}{last_id}"

    def _open(self, table: Table) -> FolderTable:
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in table.stored_columns.items()
        )
        return FolderTable(self._spark, f"{self._root}/{table.name}", schema)


def _select_declared_columns(df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Select ``table_name`` and all declared columns, setting those not in a row's target table to null."""
    columns = []
    for name, data_type in dict(
        column for table in tables for column in table.stored_columns.items()
    ).items():
        owners = [table.name for table in tables if name in table.stored_columns]
        value = (
            col(name)
            if len(owners) == len(tables)
            else when(col("table_name").isin(owners), col(name))
        )
        columns.append(value.cast(data_type).alias(name))
    return df.select("table_name", *columns)


def _generate_ids_after(last_id: int) -> Column:
    """Generate unique ids above ``last_id``, increasing within each partition, without a shuffle or a count.

    A square-shell pairing function maps (partition, row) to an id, so the id range scales with the append's size.
    Plain ``monotonically_increasing_id`` uses 2^33 ids per partition, so a long-running stream would run out.
    """
    partition_id = spark_partition_id().cast("long")
    row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    shell = greatest(partition_id, row_index)
    return shell * shell + shell + row_index - partition_id + (last_id + 1)

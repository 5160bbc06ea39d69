"""Parquet tables with appends and overwrites that are safe across job failures and retries.

A table is stored in ``<path>/generation=<n>/load=<label>/``. Each load is staged and then committed by an atomic
rename, so readers never see a partial load. Overwriting a table creates a new generation; older generations remain
available to active readers until the retention policy removes them.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pitchfeed import filesystem
from pitchfeed.session import limit_listing_parallelism

_GENERATION_PREFIX = "generation="
_LOAD_PREFIX = "load="
_BASE_LOAD = f"{_LOAD_PREFIX}base"


class FolderTable:
    """A folder-backed table that supports concurrent appends but only one overwrite at a time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = list(partition_by)

    def generation(self) -> int:
        """Return the current generation number: 0 before the first write, incremented by each overwrite."""
        names = filesystem.list_child_names(self._spark, self._path, _GENERATION_PREFIX)
        return max(
            (int(name.removeprefix(_GENERATION_PREFIX)) for name in names), default=0
        )

    def exists(self) -> bool:
        return self.generation() > 0

    def load_count(self) -> int:
        return len(
            filesystem.list_child_names(
                self._spark, self._folder(self.generation()), _LOAD_PREFIX
            )
        )

    def has_load(self, label: str) -> bool:
        return filesystem.exists(
            self._spark, f"{self._folder(self.generation())}/{_LOAD_PREFIX}{label}"
        )

    def size_in_bytes(self) -> int:
        return filesystem.size_in_bytes(self._spark, self._folder(self.generation()))

    def read(self) -> DataFrame:
        """Return a snapshot that is unaffected by later writes. It is empty if the table has never been written."""
        folder = self._folder(self.generation())
        if not filesystem.has_children(self._spark, folder):
            return self._no_rows()
        with limit_listing_parallelism(self._spark):
            return (
                self._spark.read.schema(self._schema)
                .parquet(folder)
                .select(*self._schema.names)
            )

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        """Append ``df`` unless a load with this label already exists. Return whether it was appended.

        ``df`` is always evaluated, because a replayed micro-batch must still update its streaming state.
        """
        with filesystem.staging_folder(self._spark, self._path) as staging:
            self._write(df, f"{staging}/rows")
            return self.adopt(f"{staging}/rows", label)

    def adopt(self, staged_path: str, label: str | None = None) -> bool:
        """Like :meth:`append`, but commit a folder of Parquet files just staged on the same file system."""
        load_name = _LOAD_PREFIX + (label or f"single-{uuid.uuid4().hex}")
        return filesystem.move_if_absent(
            self._spark,
            staged_path,
            f"{self._folder(max(self.generation(), 1))}/{load_name}",
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from this table."""
        self._start_generation(lambda folder: self._write(df, f"{folder}/{_BASE_LOAD}"))

    def clear(self) -> None:
        """Truncate the table, creating it if it does not exist."""
        self._start_generation(
            lambda folder: filesystem.make_folder(self._spark, folder)
        )

    def _start_generation(self, write_generation: Callable[[str], None]) -> None:
        """Stage a new generation and commit it by renaming its whole folder, so a crash cannot leave it empty."""
        target = self._folder(self.generation() + 1)
        with filesystem.staging_folder(self._spark, self._path) as staging:
            write_generation(f"{staging}/next")
            if not filesystem.move_if_absent(self._spark, f"{staging}/next", target):
                raise OSError(f"another job has replaced the table at {self._path}")

    def _write(self, df: DataFrame, folder: str) -> None:
        typed_df = df.select(
            *[col(field.name).cast(field.dataType) for field in self._schema]
        )
        typed_df.write.parquet(folder, partitionBy=self._partition_by)

    def _folder(self, generation: int) -> str:
        return f"{self._path}/{_GENERATION_PREFIX}{generation}"

    def _no_rows(self) -> DataFrame:
        columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in self._schema
        ]
        return self._spark.range(0, numPartitions=1).select(*columns)

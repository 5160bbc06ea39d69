"""A Parquet table with one row per key that supports upserts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.types import StructType

from pitchfeed.operators.groups import get_latest_per_key
from pitchfeed.sinks.folders import FolderTable

# The change set is considered small while its size is below this fraction of the base table's.
_SMALL_CHANGE_RATIO = 1 / 2
# Maximum number of changed keys to broadcast, at eight bytes per key hash.
_MAX_BROADCAST_KEYS = 2_000_000


class KeyedTable:
    """A merge-on-read table whose upserts are idempotent and write only the changed rows, regardless of table size.

    ``merge`` reduces the stored versions to one row per value of ``keys`` and must be unaffected by duplicate
    versions. Changes are compacted every ``compact_after`` upserts. A small change set is compacted on its own, so
    small batches never trigger a rewrite of a large table; a larger one is merged into the base table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        compact_after: int = 32,
    ) -> None:
        self._base = FolderTable(spark, path, schema)
        self._open_changes = lambda: FolderTable(
            spark, f"{path}/_changes-{self._base.generation()}", schema
        )
        self._keys = keys
        self._merge = merge
        self._compact_after = compact_after

    def exists(self) -> bool:
        return self._base.exists()

    def read(self) -> DataFrame:
        """Return the current rows, avoiding a shuffle of unchanged rows when the change set is small."""
        changes = self._open_changes()
        if (
            changes.exists()
            and self._are_few(changes)
            and changes.read().count() <= _MAX_BROADCAST_KEYS
        ):
            return self._merge_changed_keys(self._base.read(), changes.read())
        return self.read_some(lambda df: df)

    def read_some(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the current rows for the keys selected by ``key_filter``, without shuffling the other rows."""
        base_df = self._base.read()
        changes = self._open_changes()
        return (
            self._merge(key_filter(base_df.union(changes.read())))
            if changes.exists()
            else key_filter(base_df)
        )

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert ``df``, which must contain at most one row per key."""
        if not self._base.exists():
            self._base.replace(df)
            return
        changes = self._open_changes()
        changes.append(df, label)
        if changes.load_count() < self._compact_after:
            return
        if self._are_few(changes):
            changes.replace(self._merge(changes.read()))
        else:
            self._base.replace(self.read())

    def _are_few(self, changes: FolderTable) -> bool:
        return (
            changes.size_in_bytes() < _SMALL_CHANGE_RATIO * self._base.size_in_bytes()
        )

    def _merge_changed_keys(
        self, base_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        """Merge changes into the base rows with matching key hashes. Rows matched by a hash collision are unchanged."""
        key_hash = xxhash64(*self._keys)
        changed_hashes_df = broadcast(changes_df.select(key_hash.alias("_changed")))
        matched_df, unmatched_df = (
            base_df.join(changed_hashes_df, key_hash == col("_changed"), how)
            for how in ("semi", "anti")
        )
        return unmatched_df.unionByName(self._merge(matched_df.unionByName(changes_df)))


def open_latest_version_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    keys: Sequence[str],
    version_col: str,
) -> KeyedTable:
    """Open a table that keeps the entire row with the highest ``version_col`` for each key."""
    return KeyedTable(
        spark,
        path,
        schema,
        keys,
        lambda df: get_latest_per_key(df, keys, [version_col]),
    )

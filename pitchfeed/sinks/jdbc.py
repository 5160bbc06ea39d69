"""A JDBC-backed store, and factory functions for opening a JDBC or folder store."""

import os
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, replace

from pitchfeed.settings import require_settings
from pitchfeed.sinks.stores import FolderStore, Store
from pitchfeed.sinks.tables import Table

# Environment variables for the PostgreSQL connection.
POSTGRES_SETTINGS = (
    "POSTGRES_DB",
    "POSTGRES_USER",
    "POSTGRES_PASSWORD",
    "POSTGRES_HOST",
    "POSTGRES_PORT",
)


class _Dialect(NamedTuple):
    jdbc_class: str
    column_types: dict[str, str]


_DIALECTS = {
    "postgresql": _Dialect(
        "org.postgresql.Driver",
        {"string": "TEXT", "binary": "BYTEA", "double": "DOUBLE PRECISION"},
    ),
    "derby": _Dialect(
        "org.apache.derby.jdbc.EmbeddedDriver", {"string": "CLOB", "binary": "BLOB"}
    ),
}

_FINISHED_LOADS = Table(
    "finished_loads",
    {"load": "VARCHAR(400) PRIMARY KEY"},
    numbered=False,
    stamped=False,
)


class JdbcStore(Store):
    """A store backed by PostgreSQL or Derby. The database generates row IDs and insertion timestamps.

    Tasks write to a staging table over at most ``connections`` connections. A single transaction then inserts the
    rows into the target table and records the label, so task retries and replayed batches do not create duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 16,
    ) -> None:
        dialect_name = url.split(":")[1]
        if dialect_name not in _DIALECTS:
            raise ValueError(
                f"unsupported database {dialect_name!r}; use one of: {', '.join(_DIALECTS)}"
            )
        self._spark = spark
        self._url = url
        self._dialect = _DIALECTS[dialect_name]
        self._properties = {"driver": self._dialect.jdbc_class, **(properties or {})}
        self._connections = connections
        self._creating = threading.Lock()

    def describe(self) -> str:
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            return f"{metadata.getDatabaseProductName()} {metadata.getDatabaseProductVersion()}"

    def exists(self, table: Table) -> bool:
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            name = (
                table.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.name
            )
            return metadata.getTables(None, connection.getSchema(), name, None).next()

    def create(self, table: Table) -> None:
        columns = [
            f'"{name}" {self._dialect.column_types.get(data_type, data_type)}'
            + " NOT NULL" * (name in table.required)
            for name, data_type in table.columns.items()
        ]
        if table.numbered:
            columns.insert(
                0, '"id" BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY'
            )
        if table.stamped:
            columns.append('"timestamp" TIMESTAMP DEFAULT CURRENT_TIMESTAMP')
        self._execute(f"CREATE TABLE {table.name} ({', '.join(columns)})")

    def clear(self, table: Table) -> None:
        self._execute(f"TRUNCATE TABLE {table.name}")

    def read(self, table: Table) -> DataFrame:
        """Read the table, in parallel by ID range if it has an ``id`` column."""
        self._ensure(table)
        partition_options = {}
        if table.numbered:
            with self._transaction() as connection:
                bounds = connection.createStatement().executeQuery(
                    f'SELECT MIN("id"), MAX("id") FROM {table.name}'
                )
                bounds.next()
                partition_options = {
                    "column": "id",
                    "lowerBound": bounds.getLong(1),
                    "upperBound": bounds.getLong(2),
                }
        return self._spark.read.jdbc(
            self._url,
            table.name,
            numPartitions=self._connections,
            properties=self._properties,
            **partition_options,
        )

    def append(self, table: Table, df: DataFrame, label: str | None = None) -> bool:
        self._ensure(table, _FINISHED_LOADS)
        staging = Table(
            f"staging_{uuid.uuid4().hex}",
            table.columns | {"row_key": "bigint"},
            stamped=False,
        )
        self.create(staging)
        try:
            # Use repartition because coalesce would also reduce upstream parallelism.
            # Sorting keeps row keys deterministic across task retries.
            sorted_df = (
                _replace_nul_chars(df, table)
                .repartition(self._connections)
                .sortWithinPartitions(*table.columns)
            )
            writer = sorted_df.withColumn(
                "row_key", monotonically_increasing_id()
            ).write
            writer.jdbc(
                self._url, staging.name, mode="append", properties=self._properties
            )
            return self._move_rows(
                staging, table, f"{table.name}/{label or staging.name}"
            )
        finally:
            self._execute(f"DROP TABLE {staging.name}")

    def _move_rows(self, staging: Table, table: Table, load_id: str) -> bool:
        columns = ", ".join(f'"{name}"' for name in table.columns)
        with self._transaction() as connection:
            lookup_stmt = connection.prepareStatement(
                f'SELECT 1 FROM {_FINISHED_LOADS.name} WHERE "load" = ?'
            )
            lookup_stmt.setString(1, load_id)
            if lookup_stmt.executeQuery().next():
                return False
            insert_stmt = connection.prepareStatement(
                f"INSERT INTO {_FINISHED_LOADS.name} VALUES (?)"
            )
            insert_stmt.setString(1, load_id)
            insert_stmt.executeUpdate()
            connection.createStatement().executeUpdate(
                f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {staging.name} "
                f'WHERE "id" IN (SELECT MIN("id") FROM {staging.name} GROUP BY "row_key")'
            )
        return True

    def _ensure(self, *tables: Table) -> None:
        with self._creating:
            for table in tables:
                try:
                    if not self.exists(table):
                        self.create(table)
                except Py4JJavaError:
                    # A concurrent job may have created the table first.
                    if not self.exists(table):
                        raise

    def _execute(self, statement: str) -> None:
        with self._transaction() as connection:
            connection.createStatement().execute(statement)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a connection, committing on success and rolling back on error."""
        jvm = self._spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = getattr(jvm, self._dialect.jdbc_class)().connect(
            self._url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _replace_nul_chars(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns, replacing NUL with U+FFFD in strings. PostgreSQL rejects any batch containing NUL."""
    string_cols = [
        name for name, data_type in table.columns.items() if data_type == "string"
    ]
    cleaned_df = df.withColumns(
        {name: replace(name, lit("\0"), lit("\ufffd")) for name in string_cols}
    )
    return cleaned_df.select(*table.columns)


def open_postgres_store(
    spark: SparkSession, environment: Mapping[str, str]
) -> JdbcStore:
    """Open the PostgreSQL store configured by the ``POSTGRES_*`` variables. All five are required."""
    require_settings(**{name: environment.get(name) for name in POSTGRES_SETTINGS})
    url = "jdbc:postgresql://{POSTGRES_HOST}:{POSTGRES_PORT}/{POSTGRES_DB}".format_map(
        environment
    )
    credentials = {
        "user": environment["POSTGRES_USER"],
        "password": environment["POSTGRES_PASSWORD"],
    }
    return JdbcStore(spark, url, credentials | {"reWriteBatchedInserts": "true"})


def open_store(spark: SparkSession, target: str) -> Store:
    """Open the store for ``target``: ``postgres`` (configured from the environment), a JDBC URL or a folder path."""
    if target == "postgres":
        return open_postgres_store(spark, os.environ)
    if target.startswith("jdbc:"):
        return JdbcStore(spark, target)
    return FolderStore(spark, target)

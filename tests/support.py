"""Shared test helpers for building small inputs and comparing results."""

import json
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from pitchfeed.schemas import MESSAGE_SCHEMA
from pitchfeed.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(time_of_day, day="2022-05-01"):
    """Return a timestamp string in the format used by posts."""
    return f"{day} {time_of_day}"


def make_timestamp(time_of_day, day="2022-05-01"):
    """Return a datetime for comparison with collected results."""
    return datetime.fromisoformat(at(time_of_day, day))


def make_arrow_table(records, schema):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark, records, schema):
    return spark.createDataFrame(make_arrow_table(records, schema))


def archive(spark, posts):
    """Build an archive DataFrame from post dicts. ``row_id`` defaults to the post's 1-based position."""
    return make_df(
        spark,
        [{"row_id": row_id} | post for row_id, post in enumerate(posts, 1)],
        SCHEMAS["tweets"],
    )


def make_message(msg_id, payload, **columns):
    """Build a message record from a bytes, string or dict payload. Dicts are serialized as JSON."""
    if isinstance(payload, dict):
        payload = json.dumps(payload)
    if isinstance(payload, str):
        payload = payload.encode()
    defaults = {
        "partition_no": 0,
        "msg_offset": msg_id,
        "received_at": make_timestamp("12:00:00"),
    }
    return {"msg_id": msg_id, "payload": payload} | defaults | columns


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        [make_message(msg_id, payload) for msg_id, payload in enumerate(payloads, 1)],
        MESSAGE_SCHEMA,
    )


class FakeTopic:
    """A Parquet-backed fake topic that tests publish to one batch at a time."""

    def __init__(self, spark, path):
        self._spark = spark
        self._folder = Path(path)
        self._folder.mkdir()
        self._sent = 0

    def send(self, *payloads, **columns):
        batch = [
            make_message(self._sent + i, payload) | columns
            for i, payload in enumerate(payloads, 1)
        ]
        self._sent += len(batch)
        pq.write_table(
            make_arrow_table(batch, MESSAGE_SCHEMA),
            self._folder / f"{self._sent}.parquet",
        )
        return self.stream()

    def stream(self):
        return self._spark.readStream.schema(MESSAGE_SCHEMA).parquet(str(self._folder))


def verified(name, time_of_day, **fields):
    """Build a post by the verified user ``name`` at the given time of day."""
    return {
        "user_name": name,
        "user_verified": "True",
        "date": at(time_of_day),
        "text": "words",
    } | fields


@contextmanager
def crashing(options):
    """Yield options that fail the job between its first batch write and checkpoint commit, and expect that failure."""

    def crash(output):
        raise RuntimeError(f"planned crash of {output}")

    with pytest.raises(StreamingQueryException, match="planned crash"):
        yield replace(options, after_batch=crash)


def fail_first_task_attempt(df):
    """Pass rows through unchanged, but fail each task's first attempt after it has emitted all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planned loss of a task")

    return df.mapInArrow(yield_then_fail, df.schema)


def evaluate(spark, column, values, input_col="value"):
    """Evaluate the ``column`` expression on each string and return the results in input order."""
    input_df = make_df(
        spark, list(enumerate(values)), f"place bigint, {input_col} string"
    )
    return [result for _, result in rows(input_df.select("place", column))]


def rows(result, *columns, ordered=False):
    """Collect a DataFrame or Arrow table as tuples with naive UTC timestamps, sorted unless ``ordered`` is set."""
    if columns:
        result = result.select(list(columns))
    table = result if isinstance(result, pa.Table) else result.toArrow()
    records = [
        tuple(map(_normalize_value, row))
        for row in zip(*[column.to_pylist() for column in table.columns])
    ]
    return records if ordered else sorted(records, key=_sort_key)


def run_sql(query, data_dir):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(conn.sql(query))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and allowing a small relative tolerance for floats."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def capture_physical_plans(build_df, monkeypatch):
    """Return the physical plans of every intermediate Parquet write in ``build_df()`` and of its result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    plans.append(get_physical_plan(build_df()))
    return "\n".join(plans)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row):
    return [
        (value is not None, repr(value) if isinstance(value, list) else value)
        for value in row
    ]

"""Tests for stores and folder tables. The JDBC store uses in-memory Derby, embedded in the Spark process."""

import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, spark_partition_id

from pitchfeed import filesystem
from pitchfeed.operators.groups import get_latest_per_key
from pitchfeed.settings import MissingSettingsError
from pitchfeed.sinks.folders import FolderTable
from pitchfeed.sinks.jdbc import JdbcStore, open_store, open_postgres_store
from pitchfeed.sinks.keyed import KeyedTable
from pitchfeed.sinks.stores import FolderStore
from pitchfeed.sinks.tables import (
    BATCH_METRICS,
    GEO_LOCATION,
    REJECTED_MESSAGES,
    RESULT_TABLES,
)
from pitchfeed.sources.tables import SCHEMAS
from tests.support import make_df, make_timestamp, get_physical_plan, rows

KEY_VALUE_SCHEMA = "key string, value bigint"
GEO_POST_SCHEMA = "user_name string, text string, location string"
REJECT_SCHEMA = "msg_id bigint, topic string, reason string, payload binary"


@pytest.fixture
def database(spark):
    return JdbcStore(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
    )


@pytest.fixture(params=["store", "database"])
def any_store(request):
    return request.getfixturevalue(request.param)


def make_geo_posts_df(spark, *user_names):
    return make_df(
        spark, [(name, "it's\n🏏", "Delhi") for name in user_names], GEO_POST_SCHEMA
    )


def greatest_values(versions):
    return get_latest_per_key(versions, ["key"], ["value"])


def inject_failure(df):
    return df.filter(assert_true(spark_partition_id() < 0).isNull())


def test_append_assigns_increasing_ids_and_insert_timestamps(spark, any_store):
    any_store.append(
        GEO_LOCATION, make_geo_posts_df(spark, "a", "a", "b").repartition(2)
    )
    any_store.append(GEO_LOCATION, make_geo_posts_df(spark, "c"))
    stored_rows = rows(any_store.read(GEO_LOCATION))
    assert len({row[0] for row in stored_rows}) == 4
    assert stored_rows[-1][1:4] == ("c", "it's\n🏏", "Delhi")
    assert all(row[4] is not None for row in stored_rows)


def test_append_is_idempotent_per_batch_label(spark, any_store):
    assert any_store.append(GEO_LOCATION, make_geo_posts_df(spark, "a"), "batch-0")
    assert not any_store.append(GEO_LOCATION, make_geo_posts_df(spark, "a"), "batch-0")
    assert any_store.append(GEO_LOCATION, make_geo_posts_df(spark, "a"), "batch-1")
    assert any_store.row_counts([GEO_LOCATION]) == {"geo_location": 2}


def test_failed_append_writes_nothing_and_can_be_retried(spark, any_store):
    partially_failing_df = make_geo_posts_df(spark, "a").union(
        inject_failure(make_geo_posts_df(spark, "b").repartition(1))
    )
    with pytest.raises(PySparkException):
        any_store.append(GEO_LOCATION, partially_failing_df, "batch-0")
    assert rows(any_store.read(GEO_LOCATION)) == []
    assert any_store.append(GEO_LOCATION, make_geo_posts_df(spark, "a"), "batch-0")


def test_append_or_reject_routes_rows_idempotently_with_separate_schemas(
    spark, any_store
):
    valid_row = ("a", "x", "Delhi", 1, "t", None, b"{}")
    invalid_row = ("b", None, "Delhi", 2, "t", "no_text", b"")
    mixed_df = make_df(
        spark, [valid_row, invalid_row], f"{GEO_POST_SCHEMA}, {REJECT_SCHEMA}"
    )
    outcomes = [
        any_store.append_or_reject(GEO_LOCATION, REJECTED_MESSAGES, mixed_df, "batch-0")
        for _ in range(2)
    ]
    assert [set(outcome.values()) for outcome in outcomes] == [{True}, {False}]
    assert rows(any_store.read(GEO_LOCATION), *GEO_LOCATION.columns) == [
        ("a", "x", "Delhi")
    ]
    assert rows(any_store.read(REJECTED_MESSAGES), *REJECTED_MESSAGES.columns) == [
        (2, "t", "no_text", b"")
    ]
    assert any_store.read(GEO_LOCATION).columns == list(GEO_LOCATION.stored_columns)


def test_describe_identifies_storage_backend(any_store):
    assert any_store.describe().startswith(("Parquet tables in /", "Apache Derby 10."))


def test_reset_clears_results_keeps_metrics_and_does_not_reuse_ids(spark, any_store):
    any_store.append(GEO_LOCATION, make_geo_posts_df(spark, "a"))
    any_store.append(
        BATCH_METRICS,
        spark.range(1).withColumns(dict.fromkeys(BATCH_METRICS.columns, lit(1.5))),
    )
    [(old_id,)] = rows(any_store.read(GEO_LOCATION), "id")
    any_store.reset()
    any_store.reset()
    for table in RESULT_TABLES:
        assert any_store.exists(table)
        assert any_store.read(table).columns == list(table.stored_columns)
    assert any_store.row_counts([GEO_LOCATION, BATCH_METRICS]) == {
        "geo_location": 0,
        "batch_metrics": 1,
    }
    any_store.append(GEO_LOCATION, make_geo_posts_df(spark, "b"))
    assert rows(any_store.read(GEO_LOCATION), "id") > [(old_id,)]


def test_rejected_payload_bytes_are_preserved(spark, any_store):
    rejected_row = (1, "topic", "bad_payload", b"\xff\x00")
    any_store.append(REJECTED_MESSAGES, make_df(spark, [rejected_row], REJECT_SCHEMA))
    assert rows(any_store.read(REJECTED_MESSAGES), *REJECTED_MESSAGES.columns) == [
        rejected_row
    ]


def test_concurrent_appends_assign_unique_ids(spark, store):
    store.append(GEO_LOCATION, make_geo_posts_df(spark, "first"))
    with ThreadPoolExecutor() as pool:
        assert all(
            pool.map(
                lambda name: store.append(GEO_LOCATION, make_geo_posts_df(spark, name)),
                "abc",
            )
        )
    user_names_by_id = dict(rows(store.read(GEO_LOCATION), "id", "user_name"))
    assert sorted(user_names_by_id.values()) == ["a", "b", "c", "first"]


def test_jdbc_append_replaces_nul_characters(spark, database):
    database.append(GEO_LOCATION, make_geo_posts_df(spark, "a\0b"))
    assert rows(database.read(GEO_LOCATION), "user_name") == [("a\ufffdb",)]


def test_restore_preserves_ids_and_later_appends_get_higher_ids(spark, store):
    original_rows = [
        (-4, "a", "x", "Delhi", None),
        (70, "b", "y", "Mumbai", make_timestamp("10:00:00")),
    ]
    store.restore(
        GEO_LOCATION, make_df(spark, original_rows, SCHEMAS["stored_geo_posts"])
    )
    store.append(GEO_LOCATION, make_geo_posts_df(spark, "c"))
    *restored_rows, appended_row = rows(store.read(GEO_LOCATION))
    assert restored_rows == original_rows
    assert appended_row[0] > 70


def test_error_lists_missing_database_settings(spark):
    # Dummy connection settings for this test.
    environment = {
        "POSTGRES_DB": "posts",
        "POSTGRES_USER": "loader",
        "POSTGRES_HOST": "db",
        "POSTGRES_PORT": "",
    }
    with pytest.raises(MissingSettingsError, match="POSTGRES_PASSWORD, POSTGRES_PORT$"):
        open_postgres_store(spark, environment)


def test_open_store_selects_backend_from_target(spark, table_path):
    assert isinstance(open_store(spark, table_path), FolderStore)
    assert isinstance(open_store(spark, "jdbc:derby:memory:unused"), JdbcStore)
    with pytest.raises(ValueError, match="unsupported database 'other'"):
        open_store(spark, "jdbc:other:posts")


def test_replace_accepts_rows_derived_from_same_table(spark, table_path):
    table = FolderTable(spark, table_path, KEY_VALUE_SCHEMA)
    table.append(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    original_df = table.read()
    table.replace(original_df.withColumn("value", col("value") + 1))
    assert rows(table.read()) == [("a", 2)]
    assert rows(original_df) == [("a", 1)]


def test_failed_replace_preserves_existing_rows(spark, table_path, monkeypatch):
    table = FolderTable(spark, table_path, KEY_VALUE_SCHEMA)
    table.append(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))

    def crash_before_renaming(spark, source, target):
        Path(target).parent.mkdir(exist_ok=True)
        raise OSError("planned crash")

    monkeypatch.setattr(filesystem, "move_if_absent", crash_before_renaming)
    with pytest.raises(OSError, match="planned crash"):
        table.replace(make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    assert rows(table.read()) == [("a", 1)]
    assert [entry.name for entry in Path(table_path).iterdir()] == ["generation=1"]


def test_upserts_survive_compaction_and_batch_replay(spark, table_path):
    table = KeyedTable(
        spark, table_path, KEY_VALUE_SCHEMA, ["key"], greatest_values, compact_after=2
    )
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("a", 1), ("b", 1)]]
    for i, batch in enumerate(batches):
        table.upsert(make_df(spark, batch, KEY_VALUE_SCHEMA), f"batch-{i % 3}")
    assert rows(table.read()) == [("a", 2), ("b", 1), ("c", 1)]
    assert Path(table_path, "generation=2").exists()


def test_small_upserts_do_not_rewrite_or_shuffle_large_table(spark, table_path):
    table = KeyedTable(
        spark, table_path, KEY_VALUE_SCHEMA, ["key"], greatest_values, compact_after=2
    )
    table.upsert(
        make_df(
            spark,
            [(None, 0), *[(f"key{i}", 0) for i in range(20_000)]],
            KEY_VALUE_SCHEMA,
        )
    )
    table.upsert(
        make_df(spark, [("new", 1), ("key7", 1), ("key8", -1)], KEY_VALUE_SCHEMA)
    )
    table.upsert(make_df(spark, [("new", 2), (None, 2)], KEY_VALUE_SCHEMA))

    current_df = table.read()
    assert rows(current_df.filter("value <> 0")) == [(None, 2), ("key7", 1), ("new", 2)]
    assert current_df.count() == 20_002
    assert re.search("BroadcastHashJoin.*LeftAnti", get_physical_plan(current_df))
    assert not Path(table_path, "generation=2").exists()


def test_small_upserts_are_compacted_without_full_rewrite(spark, table_path):
    table = KeyedTable(
        spark, table_path, KEY_VALUE_SCHEMA, ["key"], greatest_values, compact_after=3
    )
    table.upsert(
        make_df(spark, [(f"key{i}", 0) for i in range(20_000)], KEY_VALUE_SCHEMA)
    )
    for i in range(1, 10):
        table.upsert(make_df(spark, [(f"key{i % 2}", i)], KEY_VALUE_SCHEMA))
    assert rows(table.read().filter("value > 0")) == [("key0", 8), ("key1", 9)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    assert not Path(table_path, "generation=2").exists()

"""Tests for caching intermediate results and materializing them in the shared checkpoint directory."""

import pytest

from pitchfeed import filesystem, workspace
from pitchfeed.settings import MissingSettingsError
from tests.support import rows


class FakeClusterSession:
    """Fake SparkSession for a cluster with no checkpoint directory configured."""

    master = "yarn"

    def __init__(self):
        self.sparkContext = self
        self.conf = {}

    def getCheckpointDir(self):
        return None


def test_materialize_truncates_lineage_using_session_checkpoint_dir(spark):
    materialized_df, count = workspace.materialize_with_count(spark.range(3), "numbers")
    assert (rows(materialized_df), count) == ([(0,), (1,), (2,)], 3)
    checkpoint_dir = workspace.get_checkpoint_dir(spark).removeprefix("file:")
    assert materialized_df.inputFiles() and all(
        f"{checkpoint_dir}/pitchfeed/" in path for path in materialized_df.inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(MissingSettingsError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(FakeClusterSession())


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), workspace.cached(df):
        assert df.is_cached
        raise ZeroDivisionError
    assert not df.is_cached


def test_delete_materialized_only_deletes_workspace_tables(spark, tmp_path):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    [file, *_] = materialized_df.inputFiles()
    with pytest.raises(KeyError):
        workspace.delete_materialized(spark.read.parquet(file))
    assert filesystem.exists(spark, file)
    workspace.delete_materialized(materialized_df)
    assert not filesystem.exists(spark, file)

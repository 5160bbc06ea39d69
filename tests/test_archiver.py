"""Tests for appending new posts from a topic to the archive. All posts and malformed payloads are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from pitchfeed.sinks.folders import FolderTable
from pitchfeed.streaming.archiver import open_archive, run_archiver
from pitchfeed.streaming.runner import StreamOptions
from tests.support import archive, crashing, rows, verified

OLD, NEW, LATER = (verified(name, "10:00:00") for name in ("old", "new", "later"))


@pytest.fixture
def keep(spark, table_path, tmp_path):
    def run(messages_df, options):
        table = open_archive(
            table_path, archive(spark, [OLD | {"row_id": 70, "source": "archived"}])
        )
        archived_df = run_archiver(
            messages_df, table, str(tmp_path / "unreadable"), options
        )
        return rows(archived_df, "row_id", "msg_id", "user_name", "source")

    return run


def test_appends_only_first_message_for_each_new_post(
    spark, keep, feed, options, tmp_path
):
    messages_df = feed.send(
        OLD,
        NEW | {"source": "first"},
        b"\xff{",
        NEW,
        {},
        {"user_name": ""},
        {"text": None},
        None,
    )
    expected = [
        (70, None, "old", "archived"),
        (71, 2, "new", "first"),
        (72, 5, None, None),
        (73, 6, "", None),
    ]
    assert keep(messages_df, options) == expected
    assert rows(
        spark.read.parquet(str(tmp_path / "unreadable")), "msg_id", "payload"
    ) == [(3, b"\xff{"), (8, None)]
    assert keep(messages_df, StreamOptions(str(tmp_path / "again"))) == expected


def test_crash_after_batch_does_not_lose_or_duplicate_posts(keep, feed, options):
    with crashing(options) as failing_options:
        keep(feed.send(NEW, NEW, msg_id=1), failing_options)
    assert keep(feed.send(NEW, LATER), options)[1:] == [
        (71, 1, "new", None),
        (72, 4, "later", None),
    ]


def test_crash_between_archive_and_digest_writes_does_not_lose_or_duplicate_posts(
    keep, feed, options, monkeypatch
):
    original_append = FolderTable.append

    def append_and_crash(*args):
        original_append(*args)
        raise RuntimeError("planned crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned crash"
    ):
        patch.setattr(FolderTable, "append", append_and_crash)
        keep(feed.send(NEW), options)
    assert keep(feed.send(NEW, LATER), options)[1:] == [
        (71, 1, "new", None),
        (72, 3, "later", None),
    ]

"""End-to-end CLI tests, from CSV exports to output tables."""

import os
import shlex
import signal

import pytest

from pitchfeed import cli
from pitchfeed.schemas import POST_FIELDS
from pitchfeed.sinks.jdbc import POSTGRES_SETTINGS
from pitchfeed.sinks.tables import GEO_LOCATION
from tests.awkward import to_csv
from tests.support import rows, verified


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns the exit code and stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    posts = [
        verified(name, "10:00:00", user_location="Delhi") for name in ("a", "b", "c")
    ]
    (tmp_path / "posts.csv").write_text(
        to_csv([[post.get(name) for name in POST_FIELDS] for post in posts])
    )

    def run_command(command):
        return (
            cli.main([arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]),
            capsys.readouterr().out,
        )

    return run_command


def test_streaming_pipeline_runs_as_separate_commands(spark, run, store, tmp_path):
    run("publish --exports ~/posts.csv --broker ~/topics --first 2 --rate 1000")
    run("stream --broker ~/topics --checkpoint ~/stream")
    run("consume geo --broker ~/topics --target ~/store --checkpoint ~/geo")
    run("follow city-totals --broker ~/topics --table ~/totals --checkpoint ~/follow")
    assert rows(store.read(GEO_LOCATION), "user_name", "location") == [
        ("a", "Delhi"),
        ("b", "Delhi"),
    ]
    assert rows(spark.read.parquet(str(tmp_path / "totals")), "city", "posts") == [
        ("Delhi", 2)
    ]


def test_displays_and_archives_posts_then_builds_match_report(
    spark, run, awkward_dir, tmp_path
):
    run("publish --exports ~/posts.csv --broker ~/topics")
    run("stream --broker ~/topics --checkpoint ~/stream")
    run("show-posts --broker ~/topics --table ~/shown --checkpoint ~/display")
    run(
        f"keep-archive --archive {awkward_dir}/tweets.parquet --broker ~/topics --table ~/kept --checkpoint ~/keeper"
    )
    run(
        f"matches --archive ~/kept --terms {awkward_dir}/watch_terms.parquet --table ~/schedule --output ~/report"
    )
    display_df, archive_df, report_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("shown", "kept", "report")
    )
    assert rows(display_df.groupBy("topic").count()) == [
        ("GeoLocation", 3),
        ("VerifiedUserCheck", 3),
    ]
    assert rows(archive_df.filter("msg_id IS NOT NULL"), "user_name") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert ("CSK", "MI") in rows(report_df, "team_a", "team_b")


def test_status_reports_loaded_rows_until_reset(run):
    run("batch --exports ~/posts.csv --target ~/store")
    assert "geo_tweets_batch: 3" in run("status --target ~/store")[1]
    run("reset --target ~/store")
    exit_code, output = run("status --target ~/store")
    assert exit_code == 0
    assert "geo_tweets_batch: 0" in output and "batch_metrics: 1" in output


def test_missing_setting_is_logged_and_fails_command(run, monkeypatch, caplog):
    for name in POSTGRES_SETTINGS:
        monkeypatch.delenv(name, raising=False)
    assert run("batch --exports ~/posts.csv --target postgres")[0] == 2
    assert "POSTGRES_HOST" in caplog.text


def test_plans_are_listed_and_run_by_name(run, awkward_dir):
    assert "city_counts: The archive's posts" in run("plans")[1]
    assert "Mumbai" in run(f"run city_counts --data {awkward_dir}")[1]


@pytest.mark.parametrize("signal_number", [signal.SIGINT, signal.SIGTERM])
def test_signal_stops_consumer_gracefully_and_logs_report(
    spark, run, caplog, signal_number
):
    def send_signal_after_first_batch(record):
        if "so far" in record.getMessage():
            os.kill(os.getpid(), signal_number)
        return True

    run("publish --exports ~/posts.csv --broker ~/topics")
    run("stream --broker ~/topics --checkpoint ~/stream")
    with caplog.filtering(send_signal_after_first_batch):
        exit_code, _ = run(
            "consume geo --broker ~/topics --target ~/store --checkpoint ~/geo --interval '1 second'"
        )
    assert exit_code == 0
    assert "consumer stopped: 3 stored, Delhi now at 3" in caplog.text
    assert not spark.streams.active

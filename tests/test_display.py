"""Tests for the display of the three post topics. All posts are synthetic."""

from pathlib import Path

from pyspark.sql.functions import col, get, lit

from pitchfeed.schemas import GEO_TOPIC, POST_TOPICS, TEAM_TOPIC, VERIFIED_TOPIC
from pitchfeed.streaming.display import run_display
from tests.support import crashing, rows


def send(feed, topic, *payloads):
    """Send payloads to a topic and return the stream. All topics share one feed, with one partition per topic."""
    stream_df = feed.send(*payloads, partition_no=POST_TOPICS.index(topic))
    return stream_df.withColumn(
        "topic", get(lit(list(POST_TOPICS)), col("partition_no").cast("int"))
    )


def read_output_lines(table_path, topic):
    files = sorted(Path(table_path, "_shown", topic).glob("*/*.txt"))
    return [line for file in files for line in file.read_text().splitlines()]


def test_displays_topic_specific_fields_and_records_skipped_messages(
    spark, feed, table_path, options
):
    post = {
        "user_name": "a",
        "text": "x" * 9000,
        "date": "now",
        "user_location": "Delhi",
        "hashtags": "['GoRCB', 'b']",
    }
    send(
        feed,
        VERIFIED_TOPIC,
        post | {"user_verified": "TRUE"},
        {"user_verified": " true"},
        b"\xff",
    )
    send(feed, GEO_TOPIC, post, {"user_location": "mumbaikar"})
    messages_df = send(
        feed, TEAM_TOPIC, post, {"hashtags": "['RCB'"}, {"hashtags": "['MI']"}
    )
    assert rows(run_display(messages_df, table_path, options)) == [
        (1, VERIFIED_TOPIC, "a", post["text"], None, True, None, None, None, None),
        (2, VERIFIED_TOPIC, None, None, None, False, None, None, None, None),
        (4, GEO_TOPIC, "a", post["text"], "now", None, "Delhi", 1, 0, None),
        (6, TEAM_TOPIC, "a", post["text"], "now", None, None, None, None, "[GoRCB]"),
    ]
    expected_line = f"msg_id: 6 | user_name: a | text: {post['text']} | date: now | hashtags: [GoRCB]"
    assert read_output_lines(table_path, TEAM_TOPIC) == [expected_line]
    skipped = rows(spark.read.parquet(f"{table_path}/_skipped"), "msg_id", "reason")
    assert skipped == [
        (3, "bad_payload"),
        (5, "no_city"),
        (7, "bad_list"),
        (8, "no_team_tag"),
    ]


def test_preserves_line_order_and_running_totals_after_crash(
    feed, table_path, options, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    delhi = {"user_location": "New Delhi"}
    mumbai = {"user_location": "Mumbai"}
    with crashing(options) as crash_options:
        run_display(
            send(feed, GEO_TOPIC, *[delhi, mumbai] * 20), table_path, crash_options
        )
    display_df = run_display(
        send(feed, GEO_TOPIC, *[delhi, mumbai] * 5), table_path, options
    )

    expected = [(msg_id, (msg_id + 1) // 2, msg_id // 2) for msg_id in range(1, 51)]
    assert rows(display_df, "msg_id", "delhi_count", "mumbai_count") == expected
    tokenized_lines = [
        line.split() for line in read_output_lines(table_path, GEO_TOPIC)
    ]
    assert [
        (int(tokens[1]), int(tokens[-4]), int(tokens[-1])) for tokens in tokenized_lines
    ] == expected

"""Tests for the CSV readers on synthetic files, some malformed, using Python's csv module as a reference."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from pitchfeed.operators.archive import first_records
from pitchfeed.schemas import POST_SCHEMA, POST_FIELDS
from pitchfeed.sinks.folders import FolderTable
from pitchfeed.sources import exports
from pitchfeed.sources.exports import (
    WHOLE_FILE_SETTING,
    parse_exports,
    read_exports,
    unpack_exports,
)
from pitchfeed.streaming.runner import start_foreach_batch_query, await_termination
from tests.awkward import FILE_NAMES, to_csv
from tests.support import assert_same_rows, make_df, get_physical_plan, rows

FILE_SCHEMA = "file_name string, content string"
SPLIT_READ_CONF = {
    WHOLE_FILE_SETTING: "0",
    "spark.sql.files.maxPartitionBytes": "37",
    "spark.sql.files.maxPartitionNum": "8",
}


@pytest.fixture(
    params=["files", "files in parts", "table", "stream", "stream in parts"]
)
def read(request, spark, tmp_path, configure, options, table_path):
    def read_via_stream(export_dir):
        table = FolderTable(spark, table_path, f"file_name string, {POST_SCHEMA}")
        small_files_df = exports.stream_small_exports(spark, export_dir)
        large_files_df = exports.stream_large_exports(spark, export_dir)
        queries = [
            start_foreach_batch_query(small_files_df, "small", options, table.append),
            start_foreach_batch_query(
                large_files_df,
                "large",
                options,
                lambda lines_df, _: table.append(
                    exports.parse_posts_from_lines(lines_df)
                ),
            ),
        ]
        await_termination(queries, options)
        return table.read()

    def read_records(contents):
        if request.param == "table":
            return parse_exports(make_df(spark, contents.items(), FILE_SCHEMA))
        export_dir = tmp_path / "exports"
        export_dir.mkdir()
        for name, content in contents.items():
            (export_dir / name).write_bytes(content.encode())
        configure(SPLIT_READ_CONF if "parts" in request.param else {})
        return (
            read_via_stream(str(export_dir))
            if "stream" in request.param
            else read_exports(spark, str(export_dir))
        )

    return read_records


def parse_with_csv_module(contents):
    return [
        (name, *[cell or None for cell in (cells + [""] * 13)[:13]])
        for name, content in contents.items()
        for cells in list(
            filter(
                None,
                csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline="")),
            )
        )[1:]
    ]


def test_preserves_raw_field_values(read):
    content = 'header\r\n"a,""b""\r\nc\\", NaN ,"",12.0\r\n\r\n#x,"ends\r",null\n\nlast'
    assert rows(read({"a.csv": content}), *POST_FIELDS[:5]) == [
        ("#x", "ends\r", "null", None, None),
        ('a,"b"\r\nc\\', " NaN ", None, "12.0", None),
        ("last", None, None, None, None),
    ]


def test_matches_csv_module_on_random_files(read):
    rng = random.Random(0)

    def make_random_record():
        tokens = ['"', ",", "\n", "\r\n", "\\", " ", "é", "a", "#"]
        return [
            "".join(rng.choices(tokens, k=rng.randrange(4)))
            for _ in range(rng.randrange(2, 16))
        ]

    contents = {
        f"{n}.csv": to_csv(
            [make_random_record() for _ in range(60)], rng.choice(["\n", "\r\n"])
        )
        for n in range(6)
    }
    assert_same_rows(
        rows(read(contents), "file_name", *POST_FIELDS), parse_with_csv_module(contents)
    )


def test_matches_csv_module_on_unescaped_quotes_quoted_carriage_returns_and_leading_blank_lines(
    read,
):
    contents = {
        "inches.csv": 'h\na,6" tall\nb,plain\nc,5" tall\n',
        "inches and lines.csv": 'h\n1" a,"x\n\n"",\n2"" y",3" b\n4"" c,"\n"\nlast\n',
        "returns.csv": 'h\r\n"ends\r",,\r\n"ends\r"\na,"\r"\r\nplain\r\n"ends\r"',
        "blank first.csv": "\r\n" * 40 + "\nuser_name\r\nasha\r\n",
        "marked.csv": '\ufeff"user\nname"\nasha',
    }
    assert_same_rows(
        rows(read(contents), "file_name", *POST_FIELDS), parse_with_csv_module(contents)
    )


def test_whole_file_and_split_reads_match_on_malformed_csv(spark, tmp_path, configure):
    rng = random.Random(1)
    for i in range(30):
        (tmp_path / f"{i}.csv").write_bytes(
            "".join(rng.choices('"",,\n\n\rab ', k=300)).encode()
        )
    whole_file_rows = rows(read_exports(spark, str(tmp_path)))
    configure(SPLIT_READ_CONF)
    assert len(whole_file_rows) > 500
    assert rows(read_exports(spark, str(tmp_path))) == whole_file_rows


def test_small_files_avoid_shuffle_and_table_is_scanned_once(
    spark, tmp_path, awkward_dir
):
    (tmp_path / "a.csv").write_text("h\nasha")
    assert "Exchange" not in get_physical_plan(read_exports(spark, str(tmp_path)))
    assert (
        get_physical_plan(
            parse_exports(spark.read.parquet(f"{awkward_dir}/tweet_files.parquet"))
        ).count("FileScan")
        == 1
    )


def test_malformed_or_empty_file_does_not_affect_other_files(read):
    contents = {
        "broken.csv": 'h\n"never closed,x\ny',
        "empty.csv": "",
        "header.csv": "h\n",
        "good.csv": "h\nasha\n",
    }
    records_df = read(contents).filter("file_name <> 'broken.csv'")
    assert rows(records_df, "file_name", "user_name") == [("good.csv", "asha")]


def test_only_large_files_are_split_across_partitions(spark, tmp_path, configure):
    configure({WHOLE_FILE_SETTING: "10000"})
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    for name, count in [("large.csv", 20_000), ("small.csv", 500)]:
        (tmp_path / name).write_text(
            to_csv([[i, "two\nlines" * (i % 9 == 0)] for i in range(count)])
        )
    records_df = read_exports(spark, str(tmp_path)).withColumn(
        "task", spark_partition_id()
    )
    file_stats_df = records_df.groupBy("file_name").agg(
        F.count("*"), count_distinct("task") > 1
    )
    assert rows(file_stats_df) == [
        ("large.csv", 20_000, True),
        ("small.csv", 500, False),
    ]


def test_unpack_exports_preserves_file_names(spark, table_path):
    unpack_exports(
        make_df(spark, [(name, "h\nasha") for name in FILE_NAMES], FILE_SCHEMA),
        table_path,
    )
    assert rows(read_exports(spark, table_path), "file_name") == sorted(
        (name,) for name in FILE_NAMES
    )


@pytest.mark.parametrize("settings", [{}, SPLIT_READ_CONF], ids=["whole", "in parts"])
def test_first_records_follows_file_order(spark, tmp_path, configure, settings):
    configure(settings)
    (tmp_path / "b.csv").write_text(to_csv([[f"b{n}"] for n in range(50)]))
    (tmp_path / "a.csv").write_text(to_csv([["z"], ["y"]]))
    head_df = first_records(read_exports(spark, str(tmp_path), in_order=True), 4)
    assert rows(head_df, "user_name", ordered=True) == [
        ("z",),
        ("y",),
        ("b0",),
        ("b1",),
    ]

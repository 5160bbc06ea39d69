"""Readers for CSV exports: a header followed by records with the 13 post fields, mapped by position.

Quoted fields may contain commas, line breaks and doubled quotes; a backslash is a literal. Empty and missing
fields are null, extra fields and blank lines are ignored, and values are neither trimmed nor cast.

Spark's multi-line CSV reader rewrites or keeps carriage returns heuristically. All readers here therefore split records
with the grammar in :mod:`~pitchfeed.sources.csv_records` before parsing fields, so results do not depend on file size.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_csv,
    inline,
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from pitchfeed.schemas import POST_SCHEMA
from pitchfeed.session import limit_listing_parallelism, session_defaults
from pitchfeed.sources.csv_records import (
    assemble_records_from_lines,
    split_into_records,
)
from pitchfeed.sources.file_streams import create_file_stream_reader

WHOLE_FILE_SETTING = "spark.pitchfeed.maxWholeFileBytes"

_CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"', "mode": "PERMISSIVE"}
_NAME_FOLDER = "export"
_DEFAULT_MAX_WHOLE_FILE_BYTES = 64 * 2**20


def read_exports(spark: SparkSession, folder: str, in_order: bool = False) -> DataFrame:
    """Read all records under ``folder`` as ``file_name`` and the 13 post fields.

    Files that fit in a task's memory need no shuffle. Larger files are split across tasks, and their record
    order is preserved only if ``in_order`` is set.
    """
    with limit_listing_parallelism(spark):
        files = _read_small_files(spark, spark.read, folder)
        lines = _read_large_files(spark, spark.read, folder)
    records = split_into_records(files)
    if not lines.isEmpty():
        large_file_records = assemble_records_from_lines(lines)
        records = records.union(
            large_file_records.orderBy("path", "record_no")
            if in_order
            else large_file_records
        )
    return _posts(records)


def stream_small_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_exports`, but stream the small files, reading each once. Files must appear atomically."""
    with limit_listing_parallelism(spark):
        return _posts(
            split_into_records(
                _read_small_files(
                    spark, create_file_stream_reader(spark, "value string"), folder
                )
            )
        )


def stream_large_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of large files. Each micro-batch holds complete files, for :func:`parse_posts_from_lines`."""
    with limit_listing_parallelism(spark):
        return _read_large_files(
            spark, create_file_stream_reader(spark, "value string"), folder
        )


def parse_posts_from_lines(lines: DataFrame) -> DataFrame:
    return _posts(assemble_records_from_lines(lines))


def pack_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Lower the file open cost so that a task reads up to a thousand small exports and writes their output together.

    Spark's default open cost would limit each task to 32 files.
    """
    return session_defaults(spark, {"spark.sql.files.openCostInBytes": "128k"})


def parse_exports(files: DataFrame) -> DataFrame:
    """Parse the exports in the ``content`` column without writing them to disk first.

    The result has the other columns of ``files``, ``record_no`` (from 1 in each file) and the 13 fields. Export
    sizes are heavily skewed, so records are rebalanced before their fields are parsed.
    """
    records = split_into_records(files).filter(col("record_no") > 0).hint("rebalance")
    return records.select("*", _parse_csv_fields()).drop("record")


def unpack_exports(files: DataFrame, folder: str) -> None:
    """Write each ``content`` value to a new file under ``folder``. The readers recover its ``file_name``, if any."""
    # Spark generates its own file names, so the export's name is encoded in the partition folder. The leading
    # dash distinguishes an empty name from a null one.
    partition_columns = (
        {_NAME_FOLDER: concat(lit("-"), "file_name")}
        if "file_name" in files.columns
        else {}
    )
    writer = _repartition_for_parallelism(
        files.withColumns(partition_columns).select(*partition_columns, "content")
    ).write.mode("append")
    writer.partitionBy(*partition_columns).option("maxRecordsPerFile", 1).text(folder)


def _read_small_files(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    files = reader.text(folder, wholetext=True, recursiveFileLookup=True).filter(
        _fits_in_memory(spark)
    )
    return files.selectExpr("_metadata.file_path AS path", "value AS content")


def _read_large_files(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    lines = reader.text(folder, lineSep="\n", recursiveFileLookup=True).filter(
        ~_fits_in_memory(spark)
    )
    return lines.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS part",
        "value AS line",
    )


def _fits_in_memory(spark: SparkSession) -> Column:
    return col("_metadata.file_size") <= int(
        spark.conf.get(WHOLE_FILE_SETTING, None) or _DEFAULT_MAX_WHOLE_FILE_BYTES
    )


def _repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core: exports that fit in one partition can still be costly to process."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def _posts(records: DataFrame) -> DataFrame:
    return records.filter(col("record_no") > 0).select(
        _file_name("path"), _parse_csv_fields()
    )


def _parse_csv_fields() -> Column:
    return inline(array(from_csv("record", POST_SCHEMA, _CSV_OPTIONS)))


def _file_name(path_column: str) -> Column:
    path = substring_index(path_column, "/", -2)
    prefix = f"{_NAME_FOLDER}=-"
    folder_name = substr(substring_index(path, "/", 1), lit(len(prefix) + 1))
    # Paths are URI-encoded. Partition values were already escaped before that, so decode them twice.
    unpacked_name = _percent_decode(_percent_decode(folder_name))
    basename = _percent_decode(substring_index(path, "/", -1))
    return (
        when(path.startswith(prefix), unpacked_name)
        .otherwise(basename)
        .alias("file_name")
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))

"""CSV record boundary detection, using the same grammar for whole files and for lines read in parallel.

A record ends at the first line feed outside a quoted field. Only a quote at the start of a field opens one, and inside
it a doubled quote is a literal quote. A carriage return before that line feed is part of the line ending, and blank
lines are skipped. Records are numbered from 0 in each file, so the header is record 0.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)

_OPEN_QUOTED_FIELD_PATTERN = r'(?<![^,\n])"(?:[^"]++|"")*+'
_RECORD_PATTERN = rf'(?!\r?(?:\n|\z))(?:[^"\n]++|{_OPEN_QUOTED_FIELD_PATTERN}"?+|")++'
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:[^"]++|{_OPEN_QUOTED_FIELD_PATTERN}"|(?<=[^,])")*+"'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def split_into_records(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into ``record_no, record`` rows, keeping the other columns."""
    content = col("content")
    without_bom = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    records = posexplode(
        regexp_extract_all(without_bom, lit(_RECORD_PATTERN), 0)
    ).alias("record_no", "record")
    # Only an unterminated quoted field captures the file's trailing line feed.
    return (
        files.select("*", records)
        .drop("content")
        .withColumn(
            "record",
            _strip_trailing_char(_strip_trailing_char(col("record"), "\n"), "\r"),
        )
    )


def assemble_records_from_lines(lines: DataFrame) -> DataFrame:
    """Assemble ``path, part, line`` rows into ``path, record_no, record`` rows.

    The input must come directly from a file scan, which may split files anywhere. Whether a line ends inside a quoted
    field depends on whether it starts in one, so each split (``part``) is evaluated for both initial quote states.
    Only the two end states are then propagated through the file to resolve each split's actual initial state.
    """
    line = col("line")
    lines = lines.withColumns(
        {
            "place": monotonically_increasing_id(),
            "blank": line.isin("", "\r"),
            "from_outside": line.rlike(_ENDS_IN_QUOTES_PATTERN),
            "from_inside": concat(lit('"'), line).rlike(_ENDS_IN_QUOTES_PATTERN),
        }
    )
    split_window = Window.partitionBy("path", "part").orderBy("place")
    file_window = Window.partitionBy("path").orderBy("part")
    preceding = (Window.unboundedPreceding, -1)
    lines = _accumulate_quote_state(lines, split_window)
    states = ("from_outside", "from_inside")

    def resolve(prefix: str = "") -> Column:
        return when(col("starts_inside"), col(f"{prefix}from_inside")).otherwise(
            col(f"{prefix}from_outside")
        )

    split_summaries = lines.groupBy("path", "part").agg(
        *[max_by(state, "place").alias(state) for state in states],
        *[
            count_if(~col(state) & ~col("blank")).alias(f"records_{state}")
            for state in states
        ],
    )
    splits = (
        _accumulate_quote_state(split_summaries, file_window)
        .withColumn(
            "starts_inside", lag("from_outside", default=False).over(file_window)
        )
        .withColumn(
            "records_before",
            zeroifnull(
                F.sum(resolve("records_")).over(file_window.rowsBetween(*preceding))
            ),
        )
        .select("path", "part", "starts_inside", "records_before")
    )
    record_no = col("records_before") + count_if(~resolve()).over(
        split_window.rowsBetween(*preceding)
    )
    joined_lines = lines.join(splits.hint("shuffle_hash"), ["path", "part"])
    numbered_lines = joined_lines.filter(resolve() | ~col("blank")).withColumn(
        "record_no", record_no
    )
    sorted_lines = sort_array(collect_list(struct("part", "place", "line")))["line"]
    records = numbered_lines.groupBy("path", "record_no").agg(
        array_join(sorted_lines, "\n").alias("record")
    )
    return records.withColumn("record", _strip_trailing_char(col("record"), "\r"))


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's ``from_outside, from_inside`` transition with the cumulative quote state through that row.

    A transition preserves, toggles or overwrites the state, so only the last overwrite and later toggles matter.
    """
    from_outside, from_inside, flipped, last_overwrite = map(
        col, ("from_outside", "from_inside", "flipped", "setting")
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        transitions.withColumn(
            "flipped",
            count_if(from_outside & ~from_inside).over(running_window) % 2 == 1,
        )
        .withColumn(
            "setting",
            last(when(from_outside == from_inside, from_outside != flipped), True).over(
                running_window
            ),
        )
        .withColumn("from_outside", coalesce(last_overwrite, lit(False)) != flipped)
        .withColumn("from_inside", coalesce(last_overwrite, lit(True)) != flipped)
    )


def _strip_trailing_char(text: Column, char: str) -> Column:
    return when(text.endswith(char), left(text, length(text) - 1)).otherwise(text)

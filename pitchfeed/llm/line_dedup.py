"""Remove boilerplate: lines that appear on many distinct sites, such as licence notices and share buttons.

Line frequency alone is not enough, because a single site may repeat its heading on every page. Instead, distinct sites
per line are estimated with HyperLogLog sketches. With partial aggregation, even a line that appears on every page
shuffles only one small sketch per task. Exact counts are computed only for lines whose estimate is too close to the
threshold to be reliable. All logic uses native Spark expressions, and lines are shuffled as 128-bit digests.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    sequence,
    split,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
)

from pitchfeed.llm.documents import (
    KEY,
    key_columns,
    to_keyed_rows,
    restore_columns,
    join_list_columns,
)
from pitchfeed.llm.steps import store
from pitchfeed.operators.columns import evaluate_once
from pitchfeed.operators.groups import salted_join

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame, site_col: str = "source", min_sites: int = 10, precision: int = 12
) -> DataFrame:
    """Remove boilerplate from each text and add ``n_lines, n_removed``, replacing any columns of the same name.

    Lines are split on line feeds and trimmed for comparison. A line is removed from all documents if it appears under
    at least ``min_sites`` distinct values of ``site_col``. The remaining lines keep their content and order. Other
    columns are passed through regardless of name; ``n_chars`` is recomputed if any lines were removed.

    Blank lines are always kept. A null text has zero lines and stays null. Null sites are not counted, but their
    documents are still cleaned. Every row gets a result, even if its id is null or duplicated; empty input yields no rows.
    """
    columns = restore_columns(
        docs, col("n_removed") > 0, added=["n_lines", "n_removed"]
    )
    return _remove_boilerplate_lines(docs, site_col, min_sites, precision).select(
        *columns
    )


def filter_boilerplate(
    docs: DataFrame, site_col: str = "source", min_sites: int = 10, precision: int = 12
) -> DataFrame:
    """Clean ``docs`` like :func:`remove_boilerplate`, but add no columns and drop boilerplate-only documents."""
    changed = col("n_removed") > 0
    remaining = _remove_boilerplate_lines(docs, site_col, min_sites, precision).filter(
        ~changed | (_trim_whitespace("text") != "")
    )
    return remaining.select(*restore_columns(docs, changed))


def line_digests(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return ``KEY, site, number, line`` for each non-blank line, where ``line`` is the MD5 of the trimmed line."""
    site_name = col(site_col).cast("string").alias("site")
    texts = docs.select(*key_columns(), site_name, "text")
    lines = texts.select(
        *KEY, "site", posexplode(_split_lines("text")).alias("number", "line")
    )
    return lines.filter(_trim_whitespace("line") != "").withColumn(
        "line", unhex(md5(_trim_whitespace("line")))
    )


def site_sketches(lines: DataFrame, precision: int = 12) -> DataFrame:
    """Return ``line, sites``: HLL sketches of ``2 ** precision`` registers, mergeable across crawls by ``hll_union_agg``."""
    # Hash the sites first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("site"), precision)
    return (
        lines.filter(col("site").isNotNull()).groupBy("line").agg(sketch.alias("sites"))
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, precision: int = 12
) -> DataFrame:
    """Return each ``line`` on at least ``min_sites`` sites, counting exactly within six standard errors of that limit."""
    margin = 1 + min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**precision)
    estimate = col("estimate")
    estimates = site_sketches(lines, precision).select(
        "line", hll_sketch_estimate("sites").alias("estimate")
    )
    candidates = store(
        estimates.filter(estimate >= min_sites - margin), "site-estimates"
    )
    confident = candidates.filter(estimate > min_sites + margin)
    borderline = candidates.filter(estimate <= min_sites + margin)
    occurrences = salted_join(
        lines, borderline, "line", "left_semi", spread_by="doc_key"
    )
    exact_counts = occurrences.groupBy("line").agg(
        count_distinct("site").alias("sites")
    )
    return confident.select("line").union(
        exact_counts.filter(col("sites") >= min_sites).select("line")
    )


def _remove_boilerplate_lines(
    docs: DataFrame, site_col: str, min_sites: int, precision: int
) -> DataFrame:
    """Remove boilerplate by collecting only its line indices per document, so texts are shuffled once, unexploded."""
    lines = store(line_digests(docs, site_col), "lines")
    boilerplate = find_boilerplate_lines(lines, min_sites, precision)
    matched_lines = salted_join(
        lines.drop("site"), boilerplate, "line", "left_semi", spread_by="doc_key"
    )
    drop_indices = matched_lines.groupBy(*KEY).agg(
        collect_set("number").alias("dropped")
    )

    joined = evaluate_once(
        join_list_columns(to_keyed_rows(docs), drop_indices),
        "lines",
        _split_lines("text"),
    )
    keep_indices = array_except(sequence(lit(0), array_size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(keep_indices, lambda index: get("lines", index)), "\n"
    )
    counts = {"n_lines": array_size("lines"), "n_removed": array_size("dropped")}
    with_counts = joined.withColumns(
        {name: zeroifnull(count).cast("bigint") for name, count in counts.items()}
    )
    return evaluate_once(with_counts, "text", coalesce(cleaned_text, "text"))


def _split_lines(text_col: str) -> Column:
    return split(text_col, "\n")


def _trim_whitespace(text_col: str) -> Column:
    return btrim(text_col, lit(_WHITE_SPACE))

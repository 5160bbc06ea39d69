"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables, and
processes the full output of the previous stage. All but the last preserve the columns of ``docs``. See each
operator's docstring for its handling of nulls, ties and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pitchfeed.llm.decontamination import drop_contaminated
from pitchfeed.llm.line_dedup import filter_boilerplate
from pitchfeed.llm.mixing import materialize_mix
from pitchfeed.llm.near_dedup import drop_near_duplicates
from pitchfeed.llm.plans import READABLE, RECIPE, read_ratings, read_table
from pitchfeed.llm.quality import fit_quality_model, filter_by_quality
from pitchfeed.llm.steps import store
from pitchfeed.session import build_session


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality, including null and blank texts. Keep all if no text is labeled."""
    return filter_by_quality(
        docs, fit_quality_model(docs, read_ratings(spark, sf_dir)), READABLE
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources, and drop documents that contain only such lines."""
    return filter_boilerplate(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest document id per cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return training text chunks, whose order is given by ``slot`` and ``offset``. Skip documents with no words."""
    return materialize_mix(docs, RECIPE)


STAGES = [
    ("quality_classifier", select_by_quality),
    ("line_dedup", strip_boilerplate),
    ("minhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn documents into a training mix.")
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the mix, in training order")
    folders = parser.parse_args()
    run(build_session("corpus pipeline"), folders.data).orderBy(
        "slot", "offset"
    ).write.parquet(folders.output)

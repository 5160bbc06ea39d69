"""Test joining operator results back to document rows."""

from pyspark.sql.functions import collect_set, create_map, lit, rand, sha2

from pitchfeed.llm.documents import (
    KEY,
    to_keyed_rows,
    restore_columns,
    join_list_columns,
)
from tests.llm.corpus import to_multiset, documents
from tests.support import get_physical_plan


def test_columns_with_arbitrary_names_round_trip(spark):
    docs = documents(spark, [(1, "a"), (None, None)]).withColumn(
        "a.b c", create_map(lit("key"), lit(1))
    )
    restored_df = to_keyed_rows(docs).select(*restore_columns(docs))
    assert restored_df.dtypes == docs.dtypes
    assert to_multiset(restored_df) == to_multiset(docs)


def test_hot_key_triggers_adaptive_skew_join(spark, configure):
    aqe_settings = {
        "advisoryPartitionSizeInBytes": "10k",
        "skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    configure(
        {f"spark.sql.adaptive.{name}": size for name, size in aqe_settings.items()}
    )
    configure({"spark.sql.shuffle.partitions": "40"})
    docs = spark.range(30_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'a' AS text"
    )
    keyed_df = to_keyed_rows(docs.withColumn("bulk", sha2(rand(0).cast("string"), 256)))
    joined_df = join_list_columns(
        keyed_df, keyed_df.groupBy(*KEY).agg(collect_set("text").alias("found"))
    )
    assert [row["found"] for row in joined_df.collect()] == [["a"]] * 30_000
    assert "skew=true" in get_physical_plan(joined_df)

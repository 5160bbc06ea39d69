"""Pre-partitioned, cached edges for iterative message-passing algorithms."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, when

from pitchfeed.operators.groups import salt
from pitchfeed.session import get_shuffle_partitions
from pitchfeed.workspace import cached

# Fewer edges than this are not worth splitting across tasks, whether for one source or for the whole graph.
MIN_HUB_EDGES = 50_000

Attach = Callable[..., DataFrame]


@contextmanager
def laid_out(
    edges: DataFrame, edge_count: int, min_hub_edges: int = MIN_HUB_EDGES
) -> Iterator[Attach]:
    """Yield ``join_to_edges(values, how="inner")``, which joins one row per ``src`` to the ``src, dst`` edges.

    The edges are partitioned, sorted and cached once, so each call shuffles only the values. ``edges`` should be
    materialized, because partitions are recomputed from it if an executor is lost. To avoid skew, the edges of a hub
    (a source with more edges than the average partition) are salted and its value is replicated for each salt.
    """
    partitions = min(
        get_shuffle_partitions(edges.sparkSession), edge_count // min_hub_edges + 1
    )
    hubs = (
        find_hubs(edges, max(min_hub_edges, edge_count / partitions))
        if edge_count > min_hub_edges
        else []
    )
    is_hub = col("src").isin(hubs)
    join_keys = ["src", "_shard"] if hubs else ["src"]
    if hubs:
        edges = edges.withColumn(
            "_shard",
            when(is_hub, salt(edges, "dst", partitions)).otherwise(0).cast("int"),
        )
    edges = edges.repartition(partitions, *join_keys).sortWithinPartitions(*join_keys)

    def join_to_edges(values: DataFrame, how: str = "inner") -> DataFrame:
        if hubs:
            last_shard = when(is_hub, partitions - 1).otherwise(0)
            values = values.withColumn("_shard", explode(sequence(lit(0), last_shard)))
        return edges.join(values, join_keys, how).drop("_shard")

    with cached(edges):
        yield join_to_edges


def find_hubs(edges: DataFrame, threshold: float) -> list:
    """Return the sources with more than ``threshold`` edges.

    If the threshold is the average partition size, there are fewer hubs than partitions.
    """
    return [
        row["src"]
        for row in edges.groupBy("src")
        .count()
        .filter(col("count") > threshold)
        .collect()
    ]

"""Graph algorithms over a table of ``node`` values and a table of distinct ``src, dst`` edges.

Both tables should be materialized, as they are scanned more than once. Each iteration's state is checkpointed to
shared storage, which truncates lineage and limits recomputation after an executor failure to one iteration.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
    zeroifnull,
)

from pitchfeed.operators.links import laid_out
from pitchfeed.workspace import (
    delete_materialized,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_PRUNE_INTERVAL_LEVELS = 4
# A batch of this size uses about 100 MB of memory per task.
MAX_EDGES_PER_BATCH = 1_000_000


def compute_page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank as ``node, rank, in_degree``. The rank of dangling nodes is redistributed to all nodes.

    Each rank is a uniform ``base`` plus an ``inflow`` along edges. The weights of incoming base contributions are
    summed once, and only transit nodes (those with both incoming and outgoing edges) propagate inflow. All but the
    last iteration therefore need only the edges between transit nodes, typically a small part of a social graph.
    """
    node_count = max(nodes.count(), 1)
    src_nodes, src_count = materialize_with_count(
        edges.groupBy("src").agg((damping / count("*")).alias("share")), "senders"
    )
    weighted_edges = materialize(edges.join(src_nodes, "src"), "shares")
    incoming_weights = weighted_edges.groupBy(col("dst").alias("src")).agg(
        F.sum("share").alias("intake")
    )
    transit_nodes = materialize(
        incoming_weights.join(src_nodes, "src", "left_semi"), "relays"
    )
    edges_to_transit = weighted_edges.join(
        transit_nodes.toDF("dst", "intake"), "dst", "left_semi"
    )

    def compute_next_base(base: float, transit_inflow: float) -> float:
        """Compute the next base rank. Ranks sum to 1, so any rank not propagated along edges is split evenly."""
        return (1 - damping * (base * src_count + transit_inflow)) / node_count

    base, inflows, transit_inflow = (
        1 / node_count,
        transit_nodes.select("src", lit(0.0).alias("inflow")),
        0.0,
    )
    with laid_out(
        *materialize_with_count(
            edges_to_transit.join(transit_nodes, "src", "left_semi"), "relay-edges"
        )
    ) as join_edges:
        superseded = []
        for _ in range(iterations - 1):
            base_contributions = transit_nodes.select(
                "src", (base * col("intake")).alias("flow")
            )
            contributions = base_contributions.union(
                join_edges(inflows).select("dst", col("inflow") * col("share"))
            )
            inflows, metrics = materialize_with_metrics(
                contributions.groupBy("src").agg(F.sum("flow").alias("inflow")),
                "inflows",
                inflow=F.sum("inflow"),
            )
            delete_materialized(*superseded)
            base, transit_inflow, superseded = (
                compute_next_base(base, transit_inflow),
                metrics["inflow"] or 0.0,
                [inflows],
            )

    final_inflows = (
        weighted_edges.join(inflows, "src", "left")
        .groupBy(col("dst").alias("node"))
        .agg(
            F.sum((base + zeroifnull("inflow")) * col("share")).alias("inflow"),
            count("*").alias("in_degree"),
        )
    )
    return nodes.join(final_inflows, "node", "left").select(
        "node",
        (compute_next_base(base, transit_inflow) + zeroifnull("inflow")).alias("rank"),
        zeroifnull("in_degree").alias("in_degree"),
    )


def find_nearest_origins(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node, hops, origin`` for every node reachable from ``origins``.

    Runs a multi-source breadth-first search with no depth limit. Ties go to the smallest origin. The first few
    levels reach most nodes, so edges into visited nodes are pruned periodically, which lets the remaining long
    paths be traversed without rescanning the whole graph.
    """
    frontier, frontier_size = materialize_with_count(
        origins.select("node", lit(0).alias("hops"), col("node").alias("origin")),
        "frontier",
    )
    levels = [frontier]
    edge_count = edges.count()
    superseded = []
    while frontier_size and edge_count:
        recently_visited = frontier
        with laid_out(edges, edge_count) as join_edges:
            for _ in range(_PRUNE_INTERVAL_LEVELS):
                neighbours = (
                    join_edges(frontier.select(col("node").alias("src"), "origin"))
                    .groupBy(col("dst").alias("node"))
                    .agg(
                        lit(len(levels)).alias("hops"), F.min("origin").alias("origin")
                    )
                )
                frontier, frontier_size = materialize_with_count(
                    neighbours.join(recently_visited, "node", "left_anti"), "frontier"
                )
                if not frontier_size:
                    break
                levels.append(frontier)
                recently_visited = recently_visited.union(frontier)
        if frontier_size:
            remaining_edges = edges.join(
                recently_visited.withColumnRenamed("node", "dst"), "dst", "left_anti"
            )
            edges, edge_count = materialize_with_count(remaining_edges, "edges-ahead")
            delete_materialized(*superseded)
            superseded = [edges]
    return reduce(DataFrame.union, levels)


def find_connected_components(
    nodes: DataFrame, edges: DataFrame, edges_at_once: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Add ``component``, the ID of an arbitrary member, to nodes with 64-bit integer IDs. Edges are undirected.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each node merges into the lowest-hash node it is
    connected to within a bounded batch of edges; the candidates always include its neighbours. The graph shrinks by
    at least a constant factor per iteration, so even a long chain converges in a logarithmic number of iterations,
    and a hub's neighbours never have to be collected in one task.
    """
    merges = []
    superseded = []
    edge_count = edges.count()
    while edge_count or not merges:
        coalesced_edges = edges.coalesce(edge_count // edges_at_once + 1)
        merges.append(
            materialize(
                _assign_components_by_min_hash(
                    coalesced_edges, len(merges), edges_at_once
                ),
                "merges",
            )
        )
        relabelled = relabel_edges(edges, merges[-1])
        undirected = relabelled.select(
            least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
        )
        edges, edge_count = materialize_with_count(
            undirected.distinct(), "contracted-edges"
        )
        delete_materialized(*superseded)
        superseded = [edges]
    return nodes.join(resolve_merges(merges), "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in a single scan."""
    reverse = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(struct("src", "dst"), reverse)))


def relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints using a materialized mapping of old to new IDs, and drop self-loops."""
    relabelled = edges.join(mapping.toDF("src", "new_src"), "src").join(
        mapping.toDF("dst", "new_dst"), "dst"
    )
    without_self_loops = relabelled.filter(col("new_src") != col("new_dst")).drop(
        "src", "dst"
    )
    return without_self_loops.withColumnsRenamed({"new_src": "src", "new_dst": "dst"})


def resolve_merges(merges: list[DataFrame]) -> DataFrame:
    """Compose successive two-column ID mappings to get the final ID of each node in the first mapping.

    Later mappings are smaller, so composing in reverse order joins the largest one only once.
    """
    resolved = merges[-1]
    for merge in reversed(merges[:-1]):
        joined = merge.toDF("node", "via").join(
            resolved.toDF("via", "end"), "via", "left"
        )
        resolved = joined.select("node", coalesce("end", "via"))
    return resolved.toDF(*merges[0].columns)


def _assign_components_by_min_hash(
    edges: DataFrame, seed: int, edges_at_once: int
) -> DataFrame:
    def find_local_components(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        """Run union-find on nodes indexed in hash order, linking higher roots to lower ones until convergence."""
        src, dst, *hashes = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        nodes, first_idx, endpoints = np.unique(
            np.concatenate([src, dst]), return_index=True, return_inverse=True
        )
        hash_order = np.argsort(np.concatenate(hashes)[first_idx])
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        root = np.arange(len(nodes))
        while (
            endpoints := root[endpoints[:, root[endpoints[0]] != root[endpoints[1]]]]
        ).size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
        return pa.record_batch(
            [nodes[hash_order], nodes[hash_order[root]]], ["node", "reached"]
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_at_once:
                yield find_local_components(buffer)
                buffer = []
        if buffer:
            yield find_local_components(buffer)

    hashed_edges = edges.select(
        "src",
        "dst",
        *[
            xxhash64(endpoint, lit(seed)).alias(f"{endpoint}_lot")
            for endpoint in ("src", "dst")
        ],
    )
    local_components = hashed_edges.mapInArrow(
        process_partition, "node bigint, reached bigint"
    )
    return local_components.groupBy("node").agg(
        min_by("reached", xxhash64("reached", lit(seed))).alias("component")
    )

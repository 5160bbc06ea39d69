"""Community detection by parallel Louvain modularity optimization (Blondel et al., 2008).

The volume of a node or community is its total edge weight. A candidate move is scored as the ``weight`` of the edges
between the node and the community minus a ``cost``: the expected weight of those edges under the null model.
"""

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from pitchfeed.operators.graphs import (
    MAX_EDGES_PER_BATCH,
    add_reverse_edges,
    resolve_merges,
    relabel_edges,
)
from pitchfeed.operators.groups import salted_join
from pitchfeed.operators.link_blocks import (
    Arrays,
    LinkBlocks,
    in_blocks,
    pack_messages,
    explode_messages,
)
from pitchfeed.workspace import (
    cached,
    delete_materialized,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_MEMBER_COLUMNS = ("node", "volume", "community")
_CANDIDATE_MOVES_SCHEMA = (
    "block int, node array<bigint>, volume array<bigint>, community array<bigint>, is_own array<boolean>, "
    "weight array<bigint>, cost array<double>, modularity double"
)
_UNASSIGNED = -1


def find_communities(
    edges: DataFrame,
    min_gain: float = 0.002,
    links_per_block: int = MAX_EDGES_PER_BATCH,
) -> DataFrame:
    """Return ``node, community`` for every node in the materialized ``src, dst`` edges, treated as undirected.

    Each sweep moves nodes to the neighbouring community with the highest modularity gain. Once the gain falls below
    ``min_gain``, communities are contracted into the nodes of a smaller graph. The algorithm stops when a whole level
    gains less than ``min_gain``. Unlike label propagation, this penalizes community size, so one heavily mentioned
    account cannot absorb the whole graph. ``links_per_block`` controls task size and does not affect the result.
    """
    # Assign node IDs in hash order so that comparing IDs breaks ties pseudo-randomly but deterministically.
    degrees = (
        add_reverse_edges(edges)
        .groupBy(col("src").alias("name"))
        .agg(F.count("*").alias("volume"))
    )
    indexed_nodes = degrees.orderBy(xxhash64("name"), "name").withColumn(
        "node", monotonically_increasing_id()
    )
    nodes, metrics = materialize_with_metrics(
        indexed_nodes, "nodes", volume=F.sum("volume")
    )
    node_names = nodes.select("name", "node")
    indexed_edges = edges.join(node_names.toDF("src", "one"), "src").join(
        node_names.toDF("dst", "other"), "dst"
    )
    links = add_reverse_edges(
        indexed_edges.select("one", "other").toDF("src", "dst")
    ).withColumn("weight", lit(1))
    levels, superseded, gain = [], [], min_gain
    while gain >= min_gain:
        materialized_links, link_count = materialize_with_count(links, "links")
        delete_materialized(*superseded)
        if not link_count:
            break
        if levels:
            volumes = (
                levels[-1]
                .groupBy(col("community").alias("node"))
                .agg(F.sum("volume").alias("volume"))
            )
            linked_nodes = volumes.join(
                materialized_links.select(col("dst").alias("node")).distinct(), "node"
            )
            nodes = materialize(linked_nodes.join(node_names, "node"), "nodes")
        with in_blocks(nodes, materialized_links, link_count, links_per_block) as graph:
            assignments, gain = _optimize_modularity(
                nodes, graph, metrics["volume"], min_gain
            )
        levels.append(
            materialize(explode_messages(assignments, *_MEMBER_COLUMNS), "level")
        )
        contracted_links = relabel_edges(materialized_links, levels[-1].drop("volume"))
        links = contracted_links.groupBy("src", "dst").agg(
            F.sum("weight").alias("weight")
        )
        superseded = [materialized_links, assignments]
    if not levels:
        return node_names.select("name", "name").toDF("node", "community")
    communities = materialize(
        resolve_merges([level.drop("volume") for level in levels]).join(
            node_names, "node"
        ),
        "communities",
    )
    named_communities = salted_join(
        communities,
        node_names.toDF("community_name", "community"),
        "community",
        spread_by="node",
    )
    return named_communities.select("name", "community_name").toDF("node", "community")


def _optimize_modularity(
    nodes: DataFrame, graph: LinkBlocks, total_volume: int, min_gain: float
) -> tuple[DataFrame, float]:
    """Return the best community assignments found and their modularity gain. Covering all nodes takes two sweeps."""
    assignments = materialize(
        graph.sent_home(
            nodes.withColumn("community", col("node")).select(*_MEMBER_COLUMNS)
        ),
        "members",
    )
    best_assignments, best_scores = assignments, []
    for sweep in count():
        next_assignments, metrics = _sweep(assignments, graph, total_volume, sweep)
        if not best_scores or metrics["modularity"] > best_scores[-1]:
            best_assignments, assignments = assignments, best_assignments
        if assignments is not best_assignments:
            delete_materialized(assignments)
        best_scores.append(max([metrics["modularity"], *best_scores]))
        if sweep >= 2 and best_scores[-1] - best_scores[-3] < min_gain:
            delete_materialized(next_assignments)
            return best_assignments, best_scores[-1] - best_scores[0]
        assignments = next_assignments


def _sweep(
    assignments: DataFrame, graph: LinkBlocks, total_volume: int, sweep: int
) -> tuple[DataFrame, dict]:
    """Return the next ``node, volume, community`` as materialized packed messages, and the pre-move ``modularity``.

    If all nodes moved at once, neighbours would oscillate between communities. In the first sweep a node may only
    join one with a higher volume (ties broken by ID). Later sweeps alternate between random halves of the nodes.
    """
    if sweep == 0:
        volumes = assignments.select(
            "block", col("community").alias("key"), col("volume").alias("total")
        )
        may_move = array_repeat(lit(True), size("node"))
    else:
        volumes = graph.group_totals(assignments, "community", "volume")
        may_move = transform(
            "name",
            lambda name: (xxhash64(name, lit((sweep + 1) // 2)) > 0)
            == (sweep % 2 == 1),
        )
    select_moves = _make_move_selector(
        graph.block_count, graph.hubs, total_volume, only_heavier=sweep == 0
    )
    candidates = graph.visit(
        assignments,
        "community",
        volumes,
        select_moves,
        _CANDIDATE_MOVES_SCHEMA,
        may_move=may_move,
    )
    is_unassigned = col("block") == _UNASSIGNED
    next_assignments = candidates.filter(~is_unassigned).select(
        "block", *_MEMBER_COLUMNS, "modularity"
    )
    if not graph.hubs:
        return materialize_with_metrics(
            next_assignments, "members", modularity=F.sum("modularity")
        )
    with cached(candidates):
        next_assignments = next_assignments.unionByName(
            _assign_hub_communities(
                candidates.filter(is_unassigned), graph.block_count, total_volume
            )
        )
        return materialize_with_metrics(
            next_assignments, "members", modularity=F.sum("modularity")
        )


def _make_move_selector(
    block_count: int, hubs: list[int], total_volume: int, only_heavier: bool
) -> Callable[..., pa.RecordBatch]:
    def select_moves(
        block: Arrays, endpoint_communities: np.ndarray, endpoint_volumes: np.ndarray
    ) -> pa.RecordBatch:
        """Select each node's best move. Emit all candidates for hubs, whose edges are split across blocks."""
        communities, labels = np.unique(endpoint_communities, return_inverse=True)
        community_volumes = np.empty_like(communities)
        community_volumes[labels] = endpoint_volumes
        own_labels = labels[block["position"]]
        candidate_labels = labels[block["src"]]
        dst = block["dst"]
        is_eligible = block["may_move"][dst] | (candidate_labels == own_labels[dst])
        # A node's current community is always a candidate, even if the node has no edge into it.
        pair_keys = np.append(dst[is_eligible], np.arange(len(own_labels))) * len(
            communities
        ) + np.append(candidate_labels[is_eligible], own_labels)
        sort_order = np.argsort(pair_keys)
        pair_starts = np.flatnonzero(np.diff(pair_keys[sort_order], prepend=-1))
        weight = np.add.reduceat(
            np.append(block["weight"][is_eligible], np.zeros_like(own_labels))[
                sort_order
            ],
            pair_starts,
        )
        node_idx, candidate_labels = np.divmod(
            pair_keys[sort_order[pair_starts]], len(communities)
        )

        is_own = candidate_labels == own_labels[node_idx]
        volume = block["volume"][node_idx]
        others_volume = community_volumes[candidate_labels] - is_own * volume
        cost = volume / total_volume * others_volume
        gain = weight - cost
        if only_heavier:
            is_heavier = (others_volume > volume) | (
                (others_volume == volume) & (candidate_labels > own_labels[node_idx])
            )
            gain[~(is_own | is_heavier)] = -np.inf
        node_starts = np.flatnonzero(np.diff(node_idx, prepend=-1))
        is_max_gain = gain == np.maximum.reduceat(gain, node_starts)[node_idx]
        best_labels = np.where(
            is_max_gain[is_own],
            own_labels,
            np.maximum.reduceat(
                np.where(is_max_gain, candidate_labels, -1), node_starts
            ),
        )

        is_hub = np.isin(block["node"], hubs)
        selected = np.flatnonzero(
            np.where(
                is_hub[node_idx],
                np.isfinite(gain),
                candidate_labels == best_labels[node_idx],
            )
        )
        node_ids = block["node"][node_idx[selected]]
        columns = [
            node_ids,
            volume[selected],
            communities[candidate_labels[selected]],
            is_own[selected],
            weight[selected],
            cost[selected],
        ]
        candidates = pa.record_batch(
            columns, [*_MEMBER_COLUMNS, "is_own", "weight", "cost"]
        )
        messages = pack_messages(
            candidates,
            np.where(is_hub[node_idx[selected]], _UNASSIGNED, node_ids % block_count),
        )
        # Omit each node's internal (self-loop) term: it is constant across all assignments within a level.
        modularity = gain[is_own][~is_hub].sum() / total_volume
        return messages.append_column(
            "modularity",
            pa.array(modularity * (messages["block"].to_numpy() != _UNASSIGNED)),
        )

    return select_moves


def _assign_hub_communities(
    messages: DataFrame, block_count: int, total_volume: int
) -> DataFrame:
    """Sum weights across blocks and pick each hub's best community. Ties favour the current one, then highest ID."""
    partials = explode_messages(messages, *_MEMBER_COLUMNS, "is_own", "weight", "cost")
    candidates = partials.groupBy(*_MEMBER_COLUMNS, "is_own").agg(
        (F.sum("weight") - F.max("cost")).alias("gain")
    )
    assignments = candidates.groupBy("node", "volume").agg(
        max_by("community", struct("gain", "is_own", "community")).alias("community"),
        F.sum(when(col("is_own"), col("gain") / total_volume)).alias("modularity"),
    )
    block_id = (col("node") % block_count).cast("int")
    return assignments.select(
        block_id.alias("block"),
        *[array(name).alias(name) for name in _MEMBER_COLUMNS],
        "modularity"
    )

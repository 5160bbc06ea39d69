"""Mention graph algorithms, checked against brute-force reference implementations. All accounts are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    regexp_replace,
    spark_partition_id,
    xxhash64,
)

from pitchfeed.operators import mentions
from pitchfeed.operators.communities import find_communities
from pitchfeed.operators.graphs import add_reverse_edges, find_connected_components
from pitchfeed.operators.link_blocks import in_blocks
from pitchfeed.operators.links import laid_out
from pitchfeed.sources.tables import read_table
from tests.support import archive, assert_same_rows, make_df, rows

EDGE_CASE_POSTS = [
    {"user_name": None, "text": "@never_named", "user_verified": "True"},
    {"user_name": "Alone", "text": None},
    {"user_name": "", "text": "RT @Alone2: write to me@mail.example"},
    {"user_name": "Mirror", "text": "@mirror @MIRROR", "user_verified": " TRUE "},
    {"user_name": "mirror", "text": "@Link0"},
    {"user_name": "राहुल 🏏", "text": "@island @island"},
]


@pytest.fixture(scope="module")
def posts():
    """Return posts forming a random graph around one hub, a long chain, and edge cases."""
    rng = random.Random(0)
    hub_posts = [
        {
            "user_name": f"Fan{rng.randrange(60)}",
            "text": " ".join(
                rng.choice(["@hub", f"@fan{rng.randrange(90)}", "hello"])
                for _ in range(2)
            ),
            "user_verified": rng.choices(["True", "False", None], [1, 20, 2])[0],
        }
        for _ in range(120)
    ]
    chain_posts = [
        {"user_name": f"link{i}", "text": f"@link{i + 1}"} for i in range(10)
    ]
    return hub_posts + chain_posts + EDGE_CASE_POSTS * 2


@pytest.fixture(scope="module")
def network(spark, posts):
    return mentions.build_mention_network(archive(spark, posts))


def build_adjacency_list(posts):
    adjacency = {}
    for post in posts:
        if post["user_name"] is not None:
            author = post["user_name"].lower()
            mentioned = {
                name.lower()
                for name in re.findall(r"(?<!\w)@(\w+)", post["text"] or "", re.ASCII)
            }
            adjacency.setdefault(author, set()).update(mentioned - {author})
            for name in mentioned:
                adjacency.setdefault(name, set())
    return adjacency


def compute_shortest_distances(source, adjacency):
    distances, queue = {source: 0}, [source]
    for account in queue:
        for target in adjacency[account] - distances.keys():
            distances[target] = distances[account] + 1
            queue.append(target)
    return distances


def compute_reference_communities(edges, node_hashes, min_gain):
    """Run Louvain node by node in Python. ``node_hashes`` holds each node's hash, then one per pair of sweeps."""
    edge_weights = Counter([*edges, *[(dst, src) for src, dst in edges]])
    volumes, total_volume = Counter(
        endpoint for edge in edges for endpoint in edge
    ), 2 * len(edges)
    communities, level_gain = {node: node for node in volumes}, min_gain
    while edge_weights and level_gain >= min_gain:
        assignments = [{node: node for node in volumes}]
        scores = []
        for sweep in count():
            assignment, community_volumes, next_assignment, score = (
                assignments[-1],
                Counter(),
                {},
                0,
            )
            community_weights = {
                node: Counter({assignment[node]: 0}) for node in volumes
            }
            for (src, dst), weight in edge_weights.items():
                community_weights[dst][assignment[src]] += weight
            for node, volume in volumes.items():
                community_volumes[assignment[node]] += volume
            for node, volume in volumes.items():
                candidates = []
                for community, weight in community_weights[node].items():
                    is_current = community == assignment[node]
                    gain = weight - volume / total_volume * (
                        community_volumes[community] - is_current * volume
                    )
                    is_larger = (
                        community_volumes[community],
                        node_hashes[community][0],
                    ) > (volume, node_hashes[node][0])
                    is_active = (node_hashes[node][(sweep + 1) // 2] > 0) == (
                        sweep % 2 == 1
                    )
                    if is_current or (is_active if sweep else is_larger):
                        candidates.append(
                            (gain, is_current, node_hashes[community][0], community)
                        )
                    score += is_current * gain / total_volume
                next_assignment[node] = max(candidates)[-1]
            assignments.append(next_assignment)
            scores.append(score)
            if sweep >= 2 and max(scores) - max(scores[:-2]) < min_gain:
                break
        best, level_gain = (
            assignments[scores.index(max(scores))],
            max(scores) - scores[0],
        )
        communities = {node: best[community] for node, community in communities.items()}
        volumes = Counter(best[node] for node in volumes.elements())
        edge_weights = Counter(
            (best[src], best[dst])
            for src, dst in edge_weights.elements()
            if best[src] != best[dst]
        )
    return communities


def test_influence_matches_reference_pagerank(posts, network):
    adjacency = build_adjacency_list(posts)
    ranks = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(20):
        dangling_mass = sum(
            rank for account, rank in ranks.items() if not adjacency[account]
        )
        next_ranks = dict.fromkeys(
            adjacency, (0.15 + 0.85 * dangling_mass) / len(adjacency)
        )
        for account, targets in adjacency.items():
            for target in targets:
                next_ranks[target] += 0.85 * ranks[account] / len(targets)
        ranks = next_ranks
    in_degrees = Counter(target for targets in adjacency.values() for target in targets)
    expected = [(account, rank, in_degrees[account]) for account, rank in ranks.items()]
    assert_same_rows(rows(mentions.compute_influence(network)), expected)


def test_connected_groups_match_reference_bfs(posts, network):
    adjacency = build_adjacency_list(posts)
    neighbours = {
        node: targets | {src for src in adjacency if node in adjacency[src]}
        for node, targets in adjacency.items()
    }
    components = {
        account: compute_shortest_distances(account, neighbours)
        for account in adjacency
    }
    expected = [
        (account, min(component), len(component))
        for account, component in components.items()
    ]
    assert_same_rows(rows(mentions.find_connected_groups(network)), expected)


def test_connected_components_handle_long_chains_and_hub_with_few_edges_per_task(spark):
    edges = [(node, node + 1) for node in range(900) if node % 300 != 299] + [
        (-1, -leaf) for leaf in range(2, 300)
    ]
    random.Random(0).shuffle(edges)
    edges_df = make_df(spark, edges, "src bigint, dst bigint")
    result = rows(
        find_connected_components(
            spark.range(-299, 901).toDF("node"), edges_df, edges_at_once=1
        )
    )
    assert len(result) == 1200
    assert (
        len({component for _, component in result})
        == len({(node // 300, label) for node, label in result})
        == 5
    )


def test_ring_of_cliques_converges_to_one_community_per_clique(spark):
    edges = [
        (5 * clique + i, 5 * clique + j)
        for clique in range(8)
        for i, j in combinations(range(5), 2)
    ]
    edges += [(5 * clique, (5 * clique + 6) % 40) for clique in range(8)]
    result = rows(find_communities(make_df(spark, edges, "src bigint, dst bigint")))
    assert (
        len({community for _, community in result})
        == len({(node // 5, label) for node, label in result})
        == 8
    )


@pytest.mark.parametrize(
    "links_per_block",
    [10_000, 400, 90],
    ids=["one block", "whole hubs", "divided hubs"],
)
def test_communities_match_reference_regardless_of_edge_partitioning(
    spark, links_per_block
):
    rng = random.Random(0)
    edges = {tuple(f"fan{i}" for i in rng.sample(range(150), 2)) for _ in range(250)}
    edges |= {
        (f"fan{i}", hub)
        for hub in ("star", "club")
        for i in rng.sample(range(170), 110)
    }
    edges = sorted(
        edges | {("star", "club"), ("club", "star"), ("", "राहुल 🏏"), ("fan1", "fan1")}
    )
    edges_df = make_df(spark, edges, "src string, dst string")
    hashes = array(
        xxhash64("node"),
        *[xxhash64("node", lit(sweep_pair)) for sweep_pair in range(1, 30)],
    )
    node_hashes = dict(
        edges_df.select(explode(array("src", "dst")).alias("node"))
        .select("node", hashes)
        .collect()
    )
    result = rows(find_communities(edges_df, 0.002, links_per_block))
    assert_same_rows(
        result, list(compute_reference_communities(edges, node_hashes, 0.002).items())
    )


def test_edge_partitioning_splits_hubs_and_allows_empty_blocks(spark):
    for leaves, links_per_block, expected_max_size in [
        (range(1, 201), 100, 100),
        (range(6, 25, 6), 1, 2),
    ]:
        nodes_df = make_df(
            spark,
            [(node, 1, node) for node in (0, *leaves)],
            "node bigint, volume bigint, name bigint",
        )
        star_df = make_df(
            spark, [(0, leaf) for leaf in leaves], "src bigint, dst bigint"
        )
        edges_df = add_reverse_edges(star_df).withColumn("weight", lit(1))
        with in_blocks(nodes_df, edges_df, 2 * len(leaves), links_per_block) as graph:
            sizes = [size for (size,) in rows(graph.blocks.select(F.size("src")))]
        assert (
            graph.hubs == [0]
            and sum(sizes) == 2 * len(leaves)
            and max(sizes) == expected_max_size
        )
    result = dict(
        rows(
            find_communities(
                make_df(spark, [(1, 2), (3, 4)], "src bigint, dst bigint"),
                links_per_block=1,
            )
        )
    )
    assert result[1] == result[2] != result[3] == result[4]


def test_community_sweeps_do_not_reshuffle_edges(spark):
    rng = random.Random(0)
    edges = sorted({tuple(rng.sample(range(1500), 2)) for _ in range(5000)})
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    result = rows(find_communities(make_df(spark, edges, "src bigint, dst bigint")))
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
    new_stages = [
        stage
        for stage in map(stages.apply, range(stages.size()))
        if stage.stageId() >= first_stage_id
    ]
    assert len(result) == len({endpoint for edge in edges for endpoint in edge})
    assert (
        len(edges)
        < sum(stage.shuffleWriteRecords() for stage in new_stages)
        < 20 * len(edges)
    )


def test_distance_from_verified_matches_reference_bfs(posts, network):
    adjacency = build_adjacency_list(posts)
    verified_posts = [
        post
        for post in posts
        if (post.get("user_verified") or "").strip().lower() == "true"
    ]
    paths = defaultdict(list)
    for source in {
        post["user_name"].lower()
        for post in verified_posts
        if post["user_name"] is not None
    }:
        for account, hops in compute_shortest_distances(source, adjacency).items():
            paths[account].append((hops, source))
    expected = [
        (account, *min(paths[account], default=(None, None))) for account in adjacency
    ]
    assert ("link10", 11, "mirror") in expected
    assert_same_rows(rows(mentions.compute_distance_from_verified(network)), expected)


def test_cliques_sharing_a_hub_remain_separate_communities(spark):
    clique_attributes = {
        "red": ("['RCB']", "Delhi"),
        "gold": ("['CSK']", "Mumbai"),
        "plain": (None, None),
    }
    posts = [
        {
            "user_name": f"{clique}{i}",
            "text": f"@{clique}{j} @star",
            "hashtags": tags,
            "user_location": city,
        }
        for clique, (tags, city) in clique_attributes.items()
        for i, j in combinations(range(9), 2)
    ]
    profiles_df = mentions.profile_communities(archive(spark, posts)).filter(
        col("account") != "star"
    )
    cliques_df = profiles_df.select(
        regexp_replace("account", "[0-9]", ""), "community", "main_team", "main_city"
    )
    assert set(rows(cliques_df)) == {
        ("gold", "gold0", "CSK", "Mumbai"),
        ("plain", "plain0", None, None),
        ("red", "red0", "RCB", "Delhi"),
    }


def test_communities_meet_modularity_threshold_on_sample_data(spark, data_root):
    edges_df = mentions.build_mention_network(
        read_table(spark, f"{data_root}/sf0.01", "tweets")
    ).edges
    communities = dict(rows(find_communities(edges_df)))
    community_edges = [
        (communities[src], communities[dst]) for src, dst in rows(edges_df)
    ]
    volumes = Counter(endpoint for edge in community_edges for endpoint in edge)
    null_model_fraction = sum(
        (volume / (2 * len(community_edges))) ** 2 for volume in volumes.values()
    )
    assert (
        sum(src == dst for src, dst in community_edges) / len(community_edges)
        - null_model_fraction
        >= 0.35
    )


@pytest.mark.parametrize("min_hub_edges", [10, 70])
def test_hub_edges_span_partitions_and_join_to_hub_value(spark, min_hub_edges):
    edges = [("hub", f"fan{i}") for i in range(200)] + [("a", "b"), ("unvalued", "b")]
    values_df = make_df(
        spark, [("hub", 1), ("a", 2), ("unlinked", 3)], "src string, value bigint"
    )
    with laid_out(
        make_df(spark, edges, "src string, dst string"), len(edges), min_hub_edges
    ) as join_values:
        joined = rows(
            join_values(values_df, "left").select(
                "src", "dst", "value", spark_partition_id()
            )
        )
    assert [row[:3] for row in joined] == sorted(
        (src, dst, {"hub": 1, "a": 2}.get(src)) for src, dst in edges
    )
    assert len({partition for src, _, _, partition in joined if src == "hub"}) > 1

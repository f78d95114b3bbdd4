"""Test PageRank against a dense linear solve and shortest paths against Floyd-Warshall."""

import itertools
import random

import numpy as np
import pytest

from tests.comparing import assert_rows, connect_duckdb
from triplake.operators import graphs
from triplake.plans.models import jobs
from triplake.sources.literals import create_literal_df

EDGE_SCHEMA = "source bigint, target bigint, weight bigint"
INTERZONE_TRIPS_SQL = """
    FROM (SELECT *, epoch(tpep_dropoff_datetime - tpep_pickup_datetime)::BIGINT AS seconds
          FROM yellow_trips)
    WHERE pulocationid IN (SELECT locationid FROM zones)
      AND dolocationid IN (SELECT locationid FROM zones)
"""


def reference_pagerank(nodes, edges, damping=0.85):
    node_index = {node: i for i, node in enumerate(nodes)}
    num_nodes = len(nodes)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_nodes) - damping * transition_matrix.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return dict(zip(nodes, scores, strict=True))


def floyd_warshall(edges):
    min_costs = {(source, target): (weight, 1) for source, target, weight in edges}
    for via in {source for source, _ in min_costs}:
        incoming = [(a, cost) for (a, b), cost in min_costs.items() if b == via]
        outgoing = [(b, cost) for (a, b), cost in min_costs.items() if a == via]
        for (a, in_cost), (b, out_cost) in itertools.product(incoming, outgoing):
            path_cost = (in_cost[0] + out_cost[0], in_cost[1] + out_cost[1])
            min_costs[a, b] = min(path_cost, min_costs.get((a, b), path_cost))
    return [(a, b, *cost) for (a, b), cost in min_costs.items() if a != b]


def random_edges(seed, nodes, count):
    rng = random.Random(seed)
    pairs = rng.sample(
        list(itertools.product(range(nodes - 3), range(nodes - 1))), count
    )
    return [(*pair, rng.randint(1, 4)) for pair in pairs]


@pytest.mark.parametrize("damping", [0.85, 0.5])
def test_pagerank_with_self_loops_and_dangling_and_isolated_nodes(spark, damping):
    nodes_df = spark.range(12).toDF("node")
    edges = random_edges(1, nodes=12, count=30)
    scores_df = graphs.pagerank(
        nodes_df, create_literal_df(spark, edges, EDGE_SCHEMA), damping
    )
    expected = reference_pagerank(range(12), edges, damping)
    assert dict(scores_df.collect()) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("size", [0, 4])
def test_pagerank_without_edges(spark, size):
    scores_df = graphs.pagerank(
        spark.range(size).toDF("node"), create_literal_df(spark, [], EDGE_SCHEMA)
    )
    assert_rows(scores_df, [(node, 0.25) for node in range(size)])


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(1, 2, 5), (2, 3, 5), (1, 3, 10), (3, 3, 1)],
        [(node, (node + 1) % 9, 1) for node in range(9)],
        random_edges(2, nodes=14, count=35),
    ],
    ids=["empty", "tie", "ring", "random"],
)
def test_shortest_paths(spark, edges):
    assert_rows(
        graphs.shortest_paths(create_literal_df(spark, edges, EDGE_SCHEMA)),
        floyd_warshall(edges),
    )


def test_zone_flow_rank(spark, small_data):
    with connect_duckdb(small_data) as db:
        zones = [row[0] for row in db.sql("SELECT locationid FROM zones").fetchall()]
        flows = db.sql(
            f"SELECT pulocationid, dolocationid, count(*) {INTERZONE_TRIPS_SQL} GROUP BY 1, 2"
        )
        expected = reference_pagerank(zones, flows.fetchall())
    scores_df = jobs.zone_flow_rank(spark, small_data).select("locationid", "score")
    assert dict(scores_df.collect()) == pytest.approx(expected, abs=1e-11)


def test_zone_travel_times(spark, small_data):
    with connect_duckdb(small_data) as db:
        edges = db.sql(
            f"""SELECT pulocationid, dolocationid, list_sort(list(seconds))[(count(*) + 1) // 2]
                {INTERZONE_TRIPS_SQL} AND pulocationid <> dolocationid AND seconds BETWEEN 60 AND 10800
                GROUP BY 1, 2 HAVING count(*) >= 3"""
        ).fetchall()
    assert edges
    assert_rows(jobs.zone_travel_times(spark, small_data), floyd_warshall(edges))

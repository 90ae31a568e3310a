import random

import numpy as np
import pytest

from footfall.operators import graphs
from footfall.session import session_settings
from tests.support import make_df, collect_sorted_rows


def bfs_depths(edges, origin):
    depths, queue = {origin: 0}, [origin]
    for node in queue:
        for source, target in edges:
            if source == node and target not in depths:
                depths[target] = depths[node] + 1
                queue.append(target)
    return depths


def make_graph(spark, num_nodes, edges, schema="source string, target string"):
    nodes_df = make_df(
        spark, [(str(node),) for node in range(num_nodes)], "node string"
    )
    return nodes_df, make_df(spark, edges, schema)


@pytest.mark.parametrize("length, budget", [(400, graphs.ROUTE_BUDGET), (26, 0)])
def test_shortest_distances_match_bfs_on_paginated_list(spark, length, budget):
    rng = random.Random(length)
    pairs = {(page, page + 1) for page in range(length)}
    pairs |= {(page + 1, page) for page in range(length)}
    pairs |= {(page, page + 3) for page in rng.sample(range(length - 3), length // 10)}
    pairs |= {(length + 1, length + 2), (length + 2, length + 1), (length + 2, length)}
    edges = [(str(source), str(target)) for source, target in pairs]
    expected = bfs_depths(edges, "0")

    actual = dict(
        collect_sorted_rows(
            graphs.shortest_distances(
                *make_graph(spark, length + 4, edges), "0", budget
            )
        )
    )
    assert actual == {str(node): expected.get(str(node)) for node in range(length + 4)}


def test_missing_origin_leaves_all_nodes_unreachable(spark):
    distances_df = graphs.shortest_distances(
        *make_graph(spark, 2, [("0", "1")]), "home"
    )
    assert collect_sorted_rows(distances_df) == [("0", None), ("1", None)]


def test_page_rank_without_broadcast_matches_power_iteration(spark, monkeypatch):
    monkeypatch.setattr(graphs, "is_small", lambda df: False)
    monkeypatch.setattr(graphs, "HUB_EDGES", 1)
    edges = [("0", "1", 0.25), ("0", "2", 0.75), ("1", "0", 1.0), ("3", "2", 1.0)]
    transition_matrix = np.array(
        [[0, 0.25, 0.75, 0, 0], np.eye(5)[0], [0.2] * 5, np.eye(5)[2], [0.2] * 5]
    )
    expected = np.full(5, 0.2)
    for _ in range(4):
        expected = 0.15 / 5 + 0.85 * expected @ transition_matrix

    nodes_df, edges_df = make_graph(
        spark, 5, edges, "source string, target string, share double"
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            graphs.page_rank(nodes_df, edges_df, iterations=4)
        )
    ]
    assert scores == pytest.approx(expected)


def test_partitioned_edges_are_not_reshuffled_and_hubs_span_partitions(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(graphs, "HUB_EDGES", 10)
    nodes_df, edges_df = make_graph(
        spark, 200, [("0", str(target)) for target in range(200)]
    )
    edges = graphs.Edges(edges_df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = edges.leaving(nodes_df, few=False)
        joined_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert collect_sorted_rows(joined_df, "source", "target") == collect_sorted_rows(
        edges_df
    )
    assert edges.layout.selectExpr("spark_partition_id()").distinct().count() > 4


def test_each_bfs_level_checkpoints_only_new_nodes(spark, monkeypatch):
    row_counts = []
    original_checkpoint = graphs.checkpointed

    def checkpoint_and_count(df):
        checkpointed_df = original_checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(graphs, "checkpointed", checkpoint_and_count)
    graphs.shortest_distances(
        *make_graph(spark, 4, ["01", "02", "10", "12", "23", "30"]), "0"
    )
    assert row_counts == [2, 1, 0]

"""Tests comparing the connected components and PageRank queries with single-machine reference implementations."""

from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pytest

from tests.support import frame, collect_sorted_rows, select_rows
from tillhouse.operators import graphs
from tillhouse.queries.traffic import device_user_identity, sku_browse_rank


@pytest.fixture(params=["sf0.01", "hostile"])
def folder(request, data_root, hostile_folder):
    return hostile_folder if request.param == "hostile" else data_root / request.param


def test_device_user_identity_matches_bfs_connected_components(spark, folder):
    neighbours = defaultdict(set)
    for mid, uid in select_rows(
        folder, "-- uses: log_records\nSELECT DISTINCT mid, uid FROM log_records"
    ):
        linked_nodes = {("device", mid), ("user", uid)} - {("user", None)}
        for node in linked_nodes:
            neighbours[node] |= linked_nodes

    expected = []
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - component
        kind_counts = Counter(kind for kind, _ in component)
        expected += [
            (*node, min(component)[1], kind_counts["device"], kind_counts["user"])
            for node in component
        ]
    assert collect_sorted_rows(device_user_identity(spark, str(folder))) == sorted(
        expected
    )


def test_browse_rank_matches_stationary_distribution(spark, folder):
    edges_sql = """
        -- uses: distinct_views
        SELECT lag(if(page_id = 'good_detail', item, NULL)) OVER (PARTITION BY mid ORDER BY ts, seq) AS source, item
        FROM distinct_views
        QUALIFY page_id = 'good_detail' AND from_page = 'good_detail' AND source != item
    """
    edges = select_rows(folder, edges_sql)
    skus = sorted({sku for edge in edges for sku in edge})
    weights = np.zeros((len(skus), len(skus)))
    for source, target in edges:
        weights[skus.index(source), skus.index(target)] += 1
    transition_matrix = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected_scores = np.linalg.solve(
        np.eye(len(skus)) - 0.85 * transition_matrix.T,
        np.full(len(skus), 0.15 / len(skus)),
    )

    ranked_rows = collect_sorted_rows(sku_browse_rank(spark, str(folder)))
    assert [row[:3] for row in ranked_rows] == list(
        zip(skus, weights.sum(axis=0), weights.sum(axis=1))
    )
    assert [row[3] for row in ranked_rows] == pytest.approx(expected_scores, abs=1e-10)


def test_page_rank_converges_quickly_with_closed_cycles(spark, monkeypatch):
    edges = [
        (0, 1, 1),
        (1, 2, 1),
        (2, 1, 1),
        (0, 3, 2),
        (3, 4, 1),
        (4, 5, 1),
        (5, 3, 1),
    ]
    transition_matrix = np.zeros((6, 6))
    for source, target, weight in edges:
        transition_matrix[source, target] = weight
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected_scores = np.linalg.solve(
        np.eye(6) - 0.85 * transition_matrix.T, np.full(6, 0.15 / 6)
    )

    step_spy = Mock(wraps=graphs._step)
    monkeypatch.setattr(graphs, "_step", step_spy)
    ranked_rows = collect_sorted_rows(
        graphs.page_rank(frame(spark, "source int, target int, weight bigint", edges)),
        "node",
        "score",
    )
    assert [score for _, score in ranked_rows] == pytest.approx(
        expected_scores, abs=1e-10
    )
    assert step_spy.call_count <= 16

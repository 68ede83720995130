"""Tests for PageRank over cliques: score correctness and per-iteration cost."""

import numpy as np
import pytest

from phaselens.analysis.contention import compute_contention_pagerank
from phaselens.operators.page_rank import page_rank
from tests.compare import assert_same_rows, inspected_plans
from tests.made_up import create_dataframe, make_phase


@pytest.mark.parametrize("iterations", [0, 5])
def test_sharded_scores_match_power_iteration(spark, iterations):
    rng = np.random.default_rng(0)
    node_ids = np.array([-(2**63), *range(-5, 23), 2**63 - 1])
    cliques = [
        np.sort(rng.choice(30, size, replace=False))
        for size in [30, *rng.integers(2, 6, 30)]
    ]
    weights = rng.integers(1, 10**6, len(cliques)).tolist()
    adjacency = np.zeros((30, 30))
    scores = np.full(30, 1 / 30)
    for clique, weight in zip(cliques, weights):
        adjacency[np.ix_(clique, clique)] += weight
    np.fill_diagonal(adjacency, 0)
    for _ in range(iterations):
        scores = 0.15 / 30 + 0.85 * adjacency @ (scores / adjacency.sum(axis=1))
    rows = [
        (node_ids[clique].tolist(), weight) for clique, weight in zip(cliques, weights)
    ]
    result = page_rank(
        create_dataframe(spark, rows, "nodes array<bigint>, weight bigint"),
        iterations,
        0.85,
        shard_seats=25,
    )
    assert_same_rows(result.collect(), list(zip(node_ids.tolist(), scores.tolist())))


def test_extra_iterations_add_no_joins_when_jobs_exceed_broadcast_threshold(
    large_data_spark,
):
    phases = create_dataframe(
        large_data_spark,
        [make_phase(0, 1 + job, jobs=[job, job + 1, 99]) for job in range(20)],
    )

    def count_joins(iterations: int) -> int:
        plans = []
        with inspected_plans(plans.append):
            assert sum(
                row.score
                for row in compute_contention_pagerank(phases, iterations).collect()
            ) == pytest.approx(1)
        return "".join(plans).count("Join")

    assert count_joins(3) == count_joins(1)

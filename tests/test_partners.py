"""Tests for PartnerGraph on traces whose job lists are spread across the full job ID range."""

from phaselens.analysis.partners import PartnerGraph
from tests.compare import assert_same_rows
from tests.made_up import create_dataframe, make_phase


def test_job_groups_with_sparse_ids_are_not_exploded_into_individual_pairs(spark):
    job_groups = [range(first_job, 3000, 10) for first_job in range(10)]
    graph = PartnerGraph(
        create_dataframe(spark, [make_phase(0, 7, jobs=group) for group in job_groups]),
        block_jobs=10,
    )
    assert (
        graph.tiled_crowds().count() < sum(len(group) ** 2 for group in job_groups) / 50
    )
    expected = [
        (job, rank, partner, 1, 7)
        for group in job_groups
        for job in group
        for rank, partner in enumerate(
            [other_job for other_job in group[:4] if other_job != job][:3], start=1
        )
    ]
    assert_same_rows(graph.top_partners().collect(), expected)


def test_job_groups_sharing_a_hot_key_are_distributed_across_tiles(spark):
    graph = PartnerGraph(
        create_dataframe(
            spark, [make_phase(0, job, jobs=[0, job]) for job in range(1, 801)]
        ),
        block_jobs=20,
    )
    assert (
        max(
            tile["count"]
            for tile in graph.tiled_crowds().groupBy("row", "column").count().collect()
        )
        < 200
    )
    assert_same_rows(
        graph.partner_counts().collect(),
        [(0, 800), *((job, 1) for job in range(1, 801))],
    )

"""Test that batching respects size limits and group boundaries."""

import numpy as np

from phaselens.llm.batches import map_batches, map_groups, values


def test_map_batches_respects_max_bytes_without_splitting_rows(spark):
    df = spark.range(100, numPartitions=1).selectExpr(
        "repeat('x', if(id = 50, 5000, 100)) AS text"
    )
    sizes_df = map_batches(
        df,
        lambda batch: ([len(batch)], [batch.nbytes]),
        "n int, size int",
        max_bytes=1000,
    )
    batches = sizes_df.collect()
    assert sum(batch.n for batch in batches) == 100
    assert [batch.n for batch in batches if batch.size > 1000] == [1]


def test_map_groups_does_not_split_groups_across_batches(spark):
    def count_by_group(batch):
        groups, counts = np.unique(values(batch["root"]), return_counts=True)
        return groups, counts, [len(batch)] * len(groups)

    df = spark.range(10_000).selectExpr("bigint(sqrt(id)) AS root")
    group_counts = sorted(
        map_groups(
            df,
            "root",
            count_by_group,
            "root bigint, n bigint, in_batch int",
            max_bytes=800,
        ).collect()
    )
    assert [(row.root, row.n) for row in group_counts] == [
        (root, 2 * root + 1) for root in range(100)
    ]
    assert max(row.in_batch for row in group_counts) < 400

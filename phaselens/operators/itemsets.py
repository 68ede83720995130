"""Frequent itemset mining over a small universe of items, with transactions encoded as weighted bitmasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

_TAIL_BITS = 16


def frequent_masks(itemsets_df: DataFrame, min_weight: int) -> DataFrame:
    """Return every non-empty `mask` whose supersets in `itemsets_df` have a total `weight` of at least `min_weight`.

    The search is partitioned by the *head* of a result mask, its bits above the lowest 16. For each head,
    Spark aggregates the itemsets that contain it, which leaves at most 65,536 tails. A task then computes
    the superset sums of all tails at once. The cost is independent of the number of transactions and of
    the size of the frequent itemsets, but doubles with each additional item.
    """
    n_tails = 1 << _TAIL_BITS

    def sum_over_supersets(group: pa.Table) -> pa.Table:
        support = np.zeros(n_tails, np.int64)
        support[group["tail"].to_numpy()] = group["weight"].to_numpy()
        for bit in range(_TAIL_BITS):
            halves = support.reshape(-1, 2, 1 << bit)
            halves[:, 0] += halves[:, 1]
        tails = np.flatnonzero(support >= max(min_weight, 1))
        masks = group["head"][0].as_py() * n_tails + tails
        return pa.table({"mask": masks.astype(np.int32), "weight": support[tails]})

    split_df = itemsets_df.selectExpr(
        f"mask >> {_TAIL_BITS} AS high", f"mask & {n_tails - 1} AS tail", "weight"
    )
    return (
        split_df.withColumn("head", expr("explode(sequence(0, high))"))
        .filter("head & high = head")
        .groupBy("head", "tail")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("head")
        .applyInArrow(sum_over_supersets, "mask int, weight bigint")
        .filter("mask != 0")
    )

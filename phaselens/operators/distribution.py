"""Histograms with explicit bucket edges and optional exact summary statistics.

Bucket i holds the values in [edges[i], edges[i + 1]), and the last bucket includes its upper edge.
Out-of-range values are not assigned to a bucket.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from phaselens.operators.order_statistics import quartile_summary
from phaselens.operators.running import Aggregations

STATISTICS = ("min_value", "max_value", "mean", "median", "q1", "q3")


def bucket_index(value_column: str, edges: Sequence[float]) -> Column:
    """Return the value's bucket index, or null if it is out of range."""
    bounds = _bucket_bounds(edges)
    inner_cases = " ".join(
        f"WHEN {value_column} < {hi} THEN {bucket}"
        for bucket, (_, hi) in enumerate(bounds[:-1])
    )
    last_case = f"WHEN {value_column} <= {bounds[-1][1]} THEN {len(bounds) - 1}"
    return expr(
        f"CASE WHEN {value_column} < {bounds[0][0]} THEN null {inner_cases} {last_case} END AS bucket"
    )


def explode_buckets(edges: Sequence[float]) -> Column:
    """Return a generator column that emits one (bucket, lo, hi) row per bucket."""
    buckets = (
        f"({bucket} AS bucket, {lo} AS lo, {hi} AS hi)"
        for bucket, (lo, hi) in enumerate(_bucket_bounds(edges))
    )
    return expr(f"inline(array({', '.join(buckets)}))")


def histogram(
    df: DataFrame, value_column: str, edges: Sequence[float], keys: Sequence[str] = ()
) -> DataFrame:
    """Return `bucket_count` and `bucket_sum` per input key and bucket, including empty buckets."""
    bucket_stats = expr(
        f"(count(*) AS n, sum(if(bucket IS NULL, 0, {value_column})) AS total) AS contents"
    )
    aggregated = (
        df.select(*keys, value_column, bucket_index(value_column, edges))
        .groupBy(*keys, "bucket")
        .agg(bucket_stats)
    )
    stats_by_bucket = expr(
        "map_from_entries(collect_list((coalesce(bucket, -1), contents))) AS filled"
    )
    buckets = (
        aggregated.groupBy(*keys)
        .agg(stats_by_bucket)
        .select("*", explode_buckets(edges))
    )
    return buckets.selectExpr(
        "*",
        "coalesce(filled[bucket].n, 0) AS bucket_count",
        "coalesce(filled[bucket].total, 0) AS bucket_sum",
    ).drop("filled")


def distribution(
    df: DataFrame,
    value_column: str,
    edges: Sequence[float],
    keys: Sequence[str] = (),
    folds: Aggregations | None = None,
    weight: str = "1",
) -> DataFrame:
    """Return `bucket_count` per input key and bucket, with the key's `quartile_summary` repeated on each row.

    The statistics cover all values, including out-of-range ones, and are computed in the same passes
    over the data as the counts. `weight` is each row's frequency weight.
    """
    folds = folds or {}
    count_columns = [f"in_bucket_{bucket}" for bucket in range(len(edges) - 1)]
    bucketed = df.select("*", bucket_index(value_column, edges)).selectExpr(
        "*",
        *(
            f"if(bucket = {bucket}, {weight}, 0) AS {name}"
            for bucket, name in enumerate(count_columns)
        ),
    )
    summary = quartile_summary(
        bucketed,
        value_column,
        keys,
        {**dict.fromkeys(count_columns, "sum"), **folds},
        weight,
    )
    bucket_count = (
        f"coalesce(array({', '.join(count_columns)})[bucket], 0) AS bucket_count"
    )
    statistics = (f"double({name}) AS {name}" for name in STATISTICS)
    buckets = summary.select("*", explode_buckets(edges))
    return buckets.selectExpr(
        *keys, "bucket", "lo", "hi", bucket_count, "n", *statistics, *folds
    )


def _bucket_bounds(edges: Sequence[float]) -> list[tuple[str, str]]:
    """Validate the edges and return each bucket's bounds as SQL literals."""
    if len(edges) < 2:
        raise ValueError("a histogram needs at least two edges")
    if not all(map(math.isfinite, edges)) or any(
        lo >= hi for lo, hi in pairwise(edges)
    ):
        raise ValueError(f"histogram edges must be finite and increase: {list(edges)}")
    return list(pairwise(f"{float(edge)!r}D" for edge in edges))

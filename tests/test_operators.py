"""Tests for the generic operators against pure Python reference results."""

import itertools
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from phaselens.analysis.jobs import burst_rhythm, duration_profiles
from phaselens.operators.components import connected_components
from phaselens.operators.distribution import distribution, histogram
from phaselens.operators.itemsets import frequent_masks
from phaselens.operators.joins import lookup_join
from phaselens.operators.order_statistics import order_statistics, quartile_summary
from phaselens.operators.ranking import top_k, top_k_with_ties
from phaselens.operators.running import (
    with_row_index,
    with_running_aggregates,
    with_running_aggregates_by_band,
)
from tests.compare import assert_same_rows, inspected_plans
from tests.made_up import create_dataframe, make_phase


def get_max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_quartiles_use_nearest_rank_plus_one_and_are_null_when_out_of_range(spark):
    groups = {
        "eight": range(1, 9),
        "one": [5],
        "two": [5, 7],
        None: [5, 7, 9],
        "none": [None],
    }
    df = create_dataframe(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, value int",
    )
    assert_same_rows(
        quartile_summary(df, "value", ["key"])
        .select("key", "n", "median", "q1", "q3")
        .collect(),
        [
            ("eight", 8, 4.5, 3, 7),
            ("one", 1, 5.0, None, None),
            ("two", 2, 6.0, 7, None),
            (None, 3, 7.0, 7, None),
            ("none", 0, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    "kind, max_values_per_task", [("bigint", 1 << 20), ("bigint", 8), ("double", 8)]
)
def test_order_statistics_match_sorted_list(spark, kind, max_values_per_task):
    rng = random.Random(1)
    convert = int if kind == "bigint" else float
    groups = {
        "spread": [
            convert(rng.choice([-1, 1]) * 10 ** rng.uniform(0, 12)) for _ in range(500)
        ],
        "clustered": [convert(10**12 + rng.randrange(300)) for _ in range(500)],
        "extreme": [
            convert(limit - offset)
            for limit in (2**63 - 1, 50 - 2**63)
            for offset in range(50)
        ],
        None: [convert(1000 + rng.randrange(3)) for _ in range(99)],
    }
    df = create_dataframe(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        f"key string, value {kind}",
    )
    ranks = {
        "first": "1",
        "third": "n div 3",
        "next": "n div 3 + 1",
        "last": "n",
        "beyond": "n + 1",
        "zero": "0",
    }
    result = order_statistics(
        df, "value", ranks, ["key"], max_values_per_task=max_values_per_task
    )
    expected = [
        (
            key,
            min(values),
            *sorted(values)[len(values) // 3 - 1 :][:2],
            max(values),
            None,
            None,
        )
        for key, values in groups.items()
    ]
    assert Counter(map(tuple, result.select("key", *ranks).collect())) == Counter(
        expected
    )


@pytest.mark.parametrize("null_key_size", [3, 300])
def test_sorting_small_groups_matches_banded_order_statistics(spark, null_key_size):
    rng = random.Random(4)
    sizes = {
        None: null_key_size,
        -1: 400,
        **{size: size for size in (0, 1, 2, 3, 4, 5, 49, 50, 51)},
    }
    groups = {
        key: [None, *(rng.randrange(-99, 999) for _ in range(size))]
        for key, size in sizes.items()
    }
    df = create_dataframe(
        spark,
        [(key, value, 1) for key in groups for value in groups[key]],
        "key int, value int, seen int",
    )
    ranks = {
        "first": "1",
        "third": "n div 3",
        "last": "n",
        "beyond": "n + 1",
        "zero": "0",
    }
    banded_result = order_statistics(df, "value", ranks, ["key"], {"seen": "sum"})
    many_keys_result = order_statistics(
        df,
        "value",
        ranks,
        ["key"],
        {"seen": "sum"},
        max_values_per_task=50,
        many_keys=True,
    )
    assert many_keys_result.dtypes == banded_result.dtypes
    assert_same_rows(many_keys_result.collect(), banded_result.collect())


@pytest.mark.parametrize("per_job", [duration_profiles, burst_rhythm])
def test_small_jobs_skip_per_band_aggregation(spark, per_job):
    phases = create_dataframe(
        spark, [make_phase(0, 2**power, jobs=range(30)) for power in range(20)]
    )
    plans = []
    with inspected_plans(plans.append):
        assert len(per_job(phases).collect()) == 30
    assert "_band#" not in "".join(plans)


def test_buckets_are_half_open_except_the_last(spark):
    values = [-1, 0, 9, 10, 10, 99, 1000, 1001]
    df = create_dataframe(
        spark, [(value,) for value in [*values, None]], "value bigint"
    )
    edges = [0, 10, 100, 500, 1000]
    assert_same_rows(
        histogram(df, "value", edges).collect(),
        [
            (0, 0.0, 10.0, 2, 9),
            (1, 10.0, 100.0, 3, 119),
            (2, 100.0, 500.0, 0, 0),
            (3, 500.0, 1000.0, 1, 1000),
        ],
    )
    assert_same_rows(
        distribution(df, "value", edges)
        .select("bucket", "bucket_count", "n", "mean", "max_value")
        .collect(),
        [
            (bucket, count, 8, statistics.fmean(values), 1001.0)
            for bucket, count in enumerate([2, 3, 0, 1])
        ],
    )


@pytest.mark.parametrize("edges", [[], [1], [1, 1], [1, 3, 2], [0, float("nan")]])
def test_histogram_rejects_invalid_edges(spark, edges):
    with pytest.raises(ValueError, match="edges"):
        histogram(spark.range(1), "id", edges)


def test_running_aggregates_continue_across_bands(large_data_spark):
    rng = random.Random(2)
    values = [rng.randrange(-50, 50) for _ in range(400)]
    df = create_dataframe(
        large_data_spark,
        list(zip(range(400), values, values)),
        "id int, a bigint, b bigint",
    )
    aggregates = {"a": "sum", "b": "max"}
    expected = [
        (
            row_id,
            sum(values[:row_id]),
            sum(values),
            max(values[:row_id], default=None),
            max(values),
        )
        for row_id in range(400)
    ]
    for result in (
        with_running_aggregates(df, aggregates, ["id"]),
        with_running_aggregates_by_band(df, aggregates, ["id"], expr("id div 17")),
    ):
        assert_same_rows(
            result.select("id", "a_before", "a_total", "b_before", "b_total").collect(),
            expected,
        )


def test_running_last_returns_previous_row_value_across_bands(large_data_spark):
    df = large_data_spark.range(400).repartition(5)
    result = with_running_aggregates(
        df, {"value": "last"}, ["id"], derived=[expr("id * 37 % 101 AS value")]
    )
    expected = [(0, None)] + [(row_id + 1, row_id * 37 % 101) for row_id in range(399)]
    assert_same_rows(result.select("id", "value_before").collect(), expected)


def test_skewed_sort_key_is_split_across_bands_with_contiguous_row_index(
    large_data_spark,
):
    df = large_data_spark.range(8000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 4001, id) AS value"
    )
    assert (
        get_max_partition_size(
            with_running_aggregates(df, {"value": "sum"}, ["value"]).filter(
                "value_before >= 0"
            )
        )
        < 2000
    )
    sorted_values = sorted(row.value for row in df.collect())
    expected = [(value, index, 8000) for index, value in enumerate(sorted_values)]
    assert_same_rows(with_row_index(df, ["value"]).collect(), expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_on_large_table_distributes_hot_key_and_matches_plain_join(
    large_data_spark, how
):
    df = large_data_spark.range(24_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 6, nullif(id, 7)) AS key", "id"
    )
    lookup_df = large_data_spark.range(0, 24_000, 3).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS tag"
    )
    joined_rows = (
        lookup_join(df, lookup_df, ["key"], how)
        .withColumn("partition", spark_partition_id())
        .collect()
    )
    assert_same_rows(
        [row[:-1] for row in joined_rows], df.join(lookup_df, "key", how).collect()
    )
    assert max(Counter(row.partition for row in joined_rows).values()) < 0.45 * len(
        joined_rows
    )


def test_top_k_truncates_ties_and_top_k_with_ties_keeps_them(spark):
    df = create_dataframe(
        spark, [(1, 9), (2, 9), (3, 5), (5, 4), (4, 4), (6, 1)], "id int, score int"
    )
    assert_same_rows(
        top_k(df, [desc("score"), "id"], 4).collect(),
        [(1, 9, 1), (2, 9, 2), (3, 5, 3), (4, 4, 4)],
    )
    assert_same_rows(
        top_k_with_ties(df, "score", 3).select("id", "rank", "is_tie").collect(),
        [(1, 1, True), (2, 1, True), (3, 2, False), (4, 3, True), (5, 3, True)],
    )


def test_frequent_masks_match_brute_force_subset_counts(spark):
    rng = random.Random(3)
    bits = [1 << item for item in (0, 1, 5, 15, 16, 17, 20, 21)]
    baskets = [rng.sample(bits, rng.randrange(7)) for _ in range(300)]
    subsets = (
        subset
        for basket in baskets
        for size in range(1, 7)
        for subset in itertools.combinations(basket, size)
    )
    support = Counter(map(sum, subsets))
    itemsets = create_dataframe(
        spark, list(Counter(map(sum, baskets)).items()), "mask int, weight bigint"
    )
    assert_same_rows(
        frequent_masks(itemsets, 20).collect(),
        [entry for entry in support.items() if entry[1] >= 20],
    )


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    edges = (
        [(node, node + 1) for node in range(599)]
        + [(2000, leaf) for leaf in range(1000, 1300)]
        + [(5000, 5000)]
    )
    expected = [(node, 0, 600) for node in range(600)] + [
        (node, 1000, 301) for node in (*range(1000, 1300), 2000)
    ]
    components = connected_components(
        create_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert_same_rows(components.collect(), [*expected, (5000, 5000, 1)])

"""Exact order statistics, computed without sorting any large group.

The first pass builds a histogram over narrow log-scale bands to locate the band that contains each
target rank. The second pass aggregates only the values in those bands, typically a few percent. A band
with too many distinct values for one task is first subdivided and counted again.

Banding does not reduce a small group, which has about as many bands as values. For high-cardinality keys,
small groups are therefore sorted individually, with the partition count scaled to their total size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.types import IntegralType

from phaselens.operators.joins import lookup_join
from phaselens.operators.running import Aggregations
from phaselens.operators.staging import materialize_with_metrics

Ranks = Mapping[str, str]
"""Maps each output column to a SQL expression for its 1-based rank, in terms of the group size `n`."""

MEDIAN_RANKS = {"lower_middle": "(n + 1) div 2", "upper_middle": "n div 2 + 1"}

# The first values past 25% and 75% of the data: 0-based positions ceil(n/4) and ceil(3n/4).
QUARTILE_RANKS = {"q1": "(n + 3) div 4 + 1", "q3": "(3 * n + 3) div 4 + 1"}

MAX_VALUES_PER_TASK = 1 << 20
SMALL_GROUP_ROWS = 1 << 14

_CELL_AGGREGATES = (
    "sum(if(_value IS NULL, 0, _weight)) AS _size",
    "min(_value) AS _lo",
    "max(_value) AS _hi",
)


def magnitude_band(value_col: str) -> Column:
    """Return a log-scale band index that is non-decreasing in the value, with bands about 1.6% wide."""
    return F.expr(f"floor(64 * signum({value_col}) * log1p(abs(double({value_col}))))")


def median() -> Column:
    """Return the median, computed from the `MEDIAN_RANKS` columns."""
    return F.expr("(double(lower_middle) + double(upper_middle)) / 2")


def quartile_summary(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    aggs: Aggregations | None = None,
    weight: str = "1",
    many_keys: bool = False,
) -> DataFrame:
    """Compute the exact n, min_value, max_value, mean, median, q1 and q3 per key.

    Quartiles follow `QUARTILE_RANKS`, one rank above the nearest-rank definition. For the
    values 1 to 8 they are 3 and 7. They are null in groups too small to have that rank.
    """
    stats_df = order_statistics(
        df,
        value_col,
        MEDIAN_RANKS | QUARTILE_RANKS,
        keys,
        aggs,
        weight,
        many_keys=many_keys,
    )
    stat_cols = (
        "n",
        "min_value",
        "max_value",
        "mean",
        median().alias("median"),
        *QUARTILE_RANKS,
    )
    return stats_df.select(*keys, *stat_cols, *(aggs or ()))


def order_statistics(
    df: DataFrame,
    value_col: str,
    ranks: Ranks,
    keys: Sequence[str] = (),
    aggs: Aggregations | None = None,
    weight: str = "1",
    max_values_per_task: int = MAX_VALUES_PER_TASK,
    many_keys: bool = False,
) -> DataFrame:
    """Compute n, min_value, max_value, mean and the value at each of `ranks` for a numeric column, per key.

    Null values are skipped, and a rank outside 1 to n gives null. `aggs` lists additional columns to
    aggregate over all rows of a key. `weight` is a SQL expression for the number of values a row represents.
    Without keys the result always has exactly one row. `df` is read twice, so materialize it if it is expensive.

    Set `many_keys` if key cardinality grows with the input. It does not support `weight` and reads `df` two more times.
    """
    aggs = aggs or {}
    if many_keys:
        if not keys or weight != "1":
            raise ValueError("many_keys needs keys and takes no weight")
        return _order_statistics_by_group_size(
            df, value_col, ranks, keys, aggs, max_values_per_task
        )

    values_df = df.selectExpr(
        *keys, *aggs, f"{value_col} AS _value", f"{weight} AS _weight"
    )
    values_df = values_df.withColumn("_band", magnitude_band("_value"))
    # In a range `r`, the target value has rank `_rank` among the `_size` values from `_lo` to `_hi`.
    is_integral = isinstance(df.schema[value_col].dataType, IntegralType)
    n_candidates_expr = (
        "least(r._size, r._hi - r._lo + 1)"
        if is_integral
        else "if(r._lo = r._hi, 1, r._size)"
    )
    groups_df, n_ranges, max_candidates = materialize_with_metrics(
        _locate(values_df, ranks, keys, aggs),
        "sum(size(filter(_ranges, r -> r._lo < r._hi)))",
        f"coalesce(max(array_max(transform(_ranges, r -> {n_candidates_expr}))), 1)",
    )
    lower_bounds = {name: f"_ranges[{slot}]._lo" for slot, name in enumerate(ranks)}
    if max_candidates == 1:
        return groups_df.selectExpr(
            *keys,
            "_summary.*",
            *(f"{expr} AS {name}" for name, expr in lower_bounds.items()),
        )

    ranges_df = groups_df.selectExpr(*keys, "posexplode(_ranges) AS (_slot, r)").filter(
        "r._lo < r._hi"
    )
    while max_candidates > max_values_per_task:
        bucket_expr = (
            f"floor(try_divide(_value - r._lo, r._hi - r._lo) * {max_values_per_task})"
        )
        narrowed_df = _narrow_ranges(values_df, ranges_df, n_ranges, keys, bucket_expr)
        ranges_df, max_candidates = materialize_with_metrics(
            narrowed_df, f"max({n_candidates_expr})"
        )
    combined_df = groups_df.unionByName(
        _narrow_ranges(values_df, ranges_df, n_ranges, keys, "_value"),
        allowMissingColumns=True,
    )
    summary_exprs = (
        f"max(_summary.{name}) AS {name}"
        for name in ("n", "min_value", "max_value", "mean", *aggs)
    )
    rank_value_exprs = (
        f"max(if(_slot = {slot}, r._lo, {lower_bounds[name]})) AS {name}"
        for slot, name in enumerate(ranks)
    )
    return (
        combined_df.groupBy(*keys)
        .agg(_summary_struct([*summary_exprs, *rank_value_exprs]))
        .selectExpr(*keys, "_summary.*")
    )


def _order_statistics_by_group_size(
    df: DataFrame,
    value_col: str,
    ranks: Ranks,
    keys: Sequence[str],
    aggs: Aggregations,
    max_values_per_task: int,
) -> DataFrame:
    """Compute `order_statistics` by sorting small groups and banding large ones."""
    is_large = f"_rows > {min(SMALL_GROUP_ROWS, max_values_per_task):d}"
    group_sizes_df, n_large_groups, n_small_group_rows = materialize_with_metrics(
        df.groupBy(*keys).agg(count("*").alias("_rows")),
        f"count_if({is_large})",
        f"coalesce(sum(if({is_large}, 0, _rows)), 0)",
    )
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        -(-n_small_group_rows // max_values_per_task),
    )
    if not n_large_groups:
        return _order_statistics_by_sorting(
            df, value_col, ranks, keys, aggs, n_partitions
        )

    # Wrap the keys in a struct to make the join null-safe.
    join_key = struct(*keys).alias("_key")
    large_keys_df = group_sizes_df.filter(is_large).select(join_key)
    small_df, large_df = (
        lookup_join(
            df.select("*", join_key), large_keys_df, ["_key"], how, n_large_groups
        )
        for how in ("anti", "semi")
    )
    large_stats_df = order_statistics(
        large_df, value_col, ranks, keys, aggs, max_values_per_task=max_values_per_task
    )
    return _order_statistics_by_sorting(
        small_df, value_col, ranks, keys, aggs, n_partitions
    ).unionByName(large_stats_df)


def _order_statistics_by_sorting(
    df: DataFrame,
    value_col: str,
    ranks: Ranks,
    keys: Sequence[str],
    aggs: Aggregations,
    n_partitions: int,
) -> DataFrame:
    """Compute `order_statistics` for groups small enough to collect into one sorted array each."""
    values_df = df.selectExpr(*keys, *aggs, f"{value_col} AS _value").repartition(
        n_partitions, *keys
    )
    extra_exprs = (f"{agg}({name}) AS {name}" for name, agg in aggs.items())
    group_exprs = (
        "count(_value) AS n",
        "avg(double(_value)) AS mean",
        "sort_array(collect_list(_value)) AS _values",
    )
    groups_df = (
        values_df.groupBy(*keys)
        .agg(_summary_struct([*group_exprs, *extra_exprs]))
        .selectExpr(*keys, "_summary.*")
    )

    def value_at_rank(name: str, rank: str) -> str:
        return f"if(({rank}) >= 1 AND ({rank}) <= n, get(_values, int({rank}) - 1), null) AS {name}"

    summary_exprs = (
        "n",
        value_at_rank("min_value", "1"),
        value_at_rank("max_value", "n"),
        "mean",
        *aggs,
    )
    return groups_df.selectExpr(
        *keys,
        *summary_exprs,
        *(value_at_rank(name, rank) for name, rank in ranks.items()),
    )


def _locate(
    values_df: DataFrame, ranks: Ranks, keys: Sequence[str], aggs: Aggregations
) -> DataFrame:
    """Return one row per key with its `_summary` and, in `_ranges`, the band that contains each rank."""
    extra_exprs = [f"{agg}({name}) AS {name}" for name, agg in aggs.items()]
    band_exprs = [
        *_CELL_AGGREGATES,
        "sum(double(_value) * _weight) AS _sum",
        *extra_exprs,
    ]
    bands_df = values_df.groupBy(*keys, "_band").agg(_summary_struct(band_exprs))
    window_spec = (
        f"PARTITION BY {', '.join(keys)} ORDER BY _band" if keys else "ORDER BY _band"
    )
    cumulative_df = bands_df.selectExpr(
        *keys,
        "_band",
        "_summary.*",
        f"sum(_summary._size) OVER ({window_spec}) - _summary._size AS _before",
        f"sum(_summary._size) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS n",
    )
    range_exprs = (
        f"max(if({rank_in_band} >= 1 AND {rank_in_band} <= _size, (_band, _lo, _hi, _size, {rank_in_band} AS _rank), null))"
        for rank_in_band in (f"({rank}) - _before" for rank in ranks.values())
    )
    summary_exprs = (
        "coalesce(sum(_size), 0) AS n",
        "min(_lo) AS min_value",
        "max(_hi) AS max_value",
        "try_divide(sum(_sum), sum(_size)) AS mean",
    )
    return cumulative_df.groupBy(*keys).agg(
        _summary_struct([*summary_exprs, *extra_exprs]),
        F.expr(f"array({', '.join(range_exprs)}) AS _ranges"),
    )


def _narrow_ranges(
    values_df: DataFrame,
    ranges_df: DataFrame,
    n_ranges: int,
    keys: Sequence[str],
    bucket_expr: str,
) -> DataFrame:
    """Count the values of each range by `bucket_expr`, and narrow the range to the bucket that contains its rank."""
    # Wrap the keys in a struct to make the join null-safe.
    keyed_ranges_df = ranges_df.selectExpr(
        f"struct({', '.join([*keys, 'r._band'])}) AS _place", "_slot", "r"
    )
    keyed_values_df = values_df.selectExpr(
        f"struct({', '.join([*keys, '_band'])}) AS _place", "_value", "_weight"
    )
    in_range_df = lookup_join(
        keyed_values_df, keyed_ranges_df, ["_place"], table_rows=n_ranges
    ).filter("_value >= r._lo AND _value <= r._hi")
    buckets = in_range_df.groupBy(
        "_place", "_slot", F.expr("r._rank AS _rank"), F.expr(f"{bucket_expr} AS _cell")
    )
    offset_expr = "sum(_size) OVER (PARTITION BY _place, _slot ORDER BY _cell) - _size"
    range_expr = (
        f"(_place._band, _lo, _hi, _size, _rank - ({offset_expr}) AS _rank) AS r"
    )
    narrowed_df = buckets.agg(*map(F.expr, _CELL_AGGREGATES)).selectExpr(
        *(f"_place.{key}" for key in keys), "_slot", range_expr
    )
    return narrowed_df.filter("r._rank >= 1 AND r._rank <= r._size")


def _summary_struct(aggregates: Sequence[str]) -> Column:
    return F.expr(f"struct({', '.join(aggregates)}) AS _summary")

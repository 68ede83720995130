"""Running aggregates over ordered rows, without a single-partition sort.

The rows are split into contiguous ranges of the sort order, called bands. Each band is scanned independently
and combined with the totals of the preceding bands. Only these per-band totals are gathered in one partition.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from phaselens.operators.staging import partitions_for, materialize

BAND = "band"

Aggregations = Mapping[str, str]
"""Maps each column name to its aggregate function: 'sum', 'min' or 'max'.

`with_running_aggregates` and `with_running_aggregates_presorted` work on sorted bands, so they also
accept 'last' for a column without nulls.
"""

Order = Sequence[Column | str]

_COMBINE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
    "last": "coalesce({}, {})",
}


def aggregate_columns(aggs: Aggregations) -> list[Column]:
    """Build the aggregate expressions for `aggs`, each aliased to its input column name."""
    return [expr(f"{agg}({name}) AS {name}") for name, agg in aggs.items()]


def with_running_aggregates(
    df: DataFrame, aggs: Aggregations, order_by: Order, derived: Sequence[Column] = ()
) -> DataFrame:
    """Add `<name>_before`, the aggregate of all preceding rows, and `<name>_total`, the aggregate of all rows.

    With no preceding rows, the sum is 0 and the minimum and maximum are null. Bands are evenly sized,
    so this suits any input. The rows are shuffled once, and the output is sorted with one `band` per partition.
    `derived` columns are added after that shuffle, and can be aggregated like any other column.
    """
    return with_running_aggregates_presorted(
        materialize(_assign_range_bands(df, order_by)).select("*", *derived), aggs
    )


def with_running_aggregates_presorted(
    banded_df: DataFrame, aggs: Aggregations
) -> DataFrame:
    """Add running aggregates to rows still partitioned and sorted by `with_running_aggregates`, without reshuffling them."""
    # There is at most one band per shuffle partition, which bounds the broadcast size.
    prefixes_df = broadcast(band_prefix_aggregates(banded_df, aggs))
    scanned_df = banded_df.withColumn(
        "_before", _scan_partition(banded_df, aggs)
    ).select(*banded_df.columns, "_before.*")
    return _apply_band_prefixes(scanned_df, prefixes_df, aggs, keys=())


def with_running_aggregates_by_band(
    df: DataFrame,
    aggs: Aggregations,
    order_by: Order,
    band: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the columns of `with_running_aggregates` lazily and per non-null key, using caller-defined bands.

    `band` must be non-decreasing in the sort order, and must bound both the rows per band and the bands per key.
    """
    banded_df = df.withColumn(BAND, coalesce(band, lit(0)))
    preceding_window = (
        Window.partitionBy(*keys, BAND)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    in_band_cols = {
        f"{name}_before": expr(f"{agg}({name})").over(preceding_window)
        for name, agg in aggs.items()
    }
    return _apply_band_prefixes(
        banded_df.withColumns(in_band_cols),
        band_prefix_aggregates(banded_df, aggs, keys),
        aggs,
        keys,
    )


def with_row_index(df: DataFrame, order_by: Order) -> DataFrame:
    """Add each row's 0-based `position` in the sort order, and the total row count as `n_rows`."""
    with_ids_df = materialize(
        _assign_range_bands(df, order_by).withColumn(
            "_serial", monotonically_increasing_id()
        )
    )
    bands_df = with_ids_df.groupBy(BAND).agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    offsets_df = bands_df.selectExpr(
        BAND,
        f"sum(_rows) OVER (ORDER BY {BAND}) - _rows - _first AS _shift",
        "sum(_rows) OVER () AS n_rows",
    )
    joined_df = with_ids_df.join(broadcast(offsets_df), BAND)
    return joined_df.select(*df.columns, expr("_serial + _shift AS position"), "n_rows")


def band_prefix_aggregates(
    banded_df: DataFrame, aggs: Aggregations, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per band with `<name>_carry`, the aggregate of the preceding bands, and `<name>_total`."""
    band_window = Window.partitionBy(*keys).orderBy(BAND)
    frames = {
        "carry": band_window.rowsBetween(Window.unboundedPreceding, -1),
        "total": band_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    window_cols = (
        expr(f"{agg}({name})").over(frame).alias(f"{name}_{suffix}")
        for name, agg in aggs.items()
        for suffix, frame in frames.items()
    )
    return (
        banded_df.groupBy(*keys, BAND)
        .agg(*aggregate_columns(aggs))
        .select(*keys, BAND, *window_cols)
    )


def _assign_range_bands(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort the rows, with at most one band per shuffle partition. Ties are split by source partition."""
    # Without an explicit count, Spark would coalesce partitions by compressed size and put all duplicates of a row back together.
    tagged_df = df.withColumn(BAND, spark_partition_id())
    sorted_df = tagged_df.repartitionByRange(
        partitions_for(df), *order_by, BAND
    ).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(BAND, spark_partition_id())


def _scan_partition(df: DataFrame, aggs: Aggregations) -> Column:
    """Return a struct of aggregates over the partition's preceding rows, avoiding a window's extra shuffle and sort."""
    names = [f"{name}_before" for name in aggs]
    types = [df.schema[name].dataType.simpleString() for name in aggs]

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        acc = dict.fromkeys(aggs)
        for batch in batches:
            columns = []
            for name, agg in aggs.items():
                values = batch.field(name)
                values = pa.concat_arrays([pa.array([acc[name]], values.type), values])
                if agg != "last":
                    values = getattr(pc, f"cumulative_{agg}")(values, skip_nulls=True)
                running_values = pc.fill_null_forward(values)
                acc[name] = running_values[-1].as_py()
                columns.append(running_values[:-1])
            yield pa.StructArray.from_arrays(columns, names)

    schema = ", ".join(map(" ".join, zip(names, types)))
    # Each result depends on the preceding rows, so mark the UDF nondeterministic to prevent filter pushdown.
    return arrow_udf(scan, schema).asNondeterministic()(struct(*aggs))


def _apply_band_prefixes(
    scanned_df: DataFrame,
    prefixes_df: DataFrame,
    aggs: Aggregations,
    keys: Sequence[str],
) -> DataFrame:
    combined_cols = {
        f"{name}_before": expr(
            _COMBINE_TEMPLATES[agg].format(f"{name}_before", f"{name}_carry")
        )
        for name, agg in aggs.items()
    }
    joined_df = scanned_df.join(prefixes_df, [*keys, BAND])
    return joined_df.withColumns(combined_cols).drop(
        *(f"{name}_carry" for name in aggs)
    )

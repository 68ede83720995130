"""Skew-aware joins between a large DataFrame with hot keys and a lookup table with few rows per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr

from phaselens.operators.staging import materialize, materialize_with_metrics

BROADCAST_ROWS_SETTING = "spark.phaselens.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

_HOT_KEY_SAMPLE_FRACTION = 0.01


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    table_rows: int | None = None,
) -> DataFrame:
    """Join `df` to a narrow lookup table without sending all rows of a join key to one task.

    `how` is an inner, left, left semi or left anti join. `lookup_df` is materialized and counted, unless the
    caller passes an upper bound on its row count as `table_rows`. It is broadcast if it has at most
    `spark.phaselens.broadcastRows` rows. Larger tables use a shuffle join with the hot keys salted.
    """
    if table_rows is None:
        lookup_df, table_rows = materialize_with_metrics(lookup_df, "count(*)")
    return prepare_lookup_join(df, keys, how, table_rows)(lookup_df)


def chained_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, table_rows: int
) -> DataFrame:
    """Run `lookup_join` on the output of other joins, materializing it first if hot key detection would rerun them."""
    return lookup_join(
        df if _fits_broadcast(df, table_rows) else materialize(df),
        lookup_df,
        keys,
        how,
        table_rows,
    )


def prepare_lookup_join(
    df: DataFrame, keys: Sequence[str], how: str, table_rows: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins `df` to a lookup table like `lookup_join`, for reuse across several tables."""
    keys = list(keys)
    if _fits_broadcast(df, table_rows):
        return lambda lookup_df: df.join(broadcast(lookup_df), keys, how)

    hot_keys_df = broadcast(_find_hot_keys(df, keys))

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            input_df.join(hot_keys_df, keys, "left")
            .withColumn("_salt", expr(salt_expr))
            .drop("_shares")
        )

    def salted_join(lookup_df: DataFrame) -> DataFrame:
        salted_df = add_salt(df, "spark_partition_id() % coalesce(_shares, 1)")
        replicated_df = add_salt(
            lookup_df, "explode(sequence(0, coalesce(_shares, 1) - 1))"
        )
        return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
            "_salt"
        )

    return salted_join


def _fits_broadcast(df: DataFrame, table_rows: int) -> bool:
    return table_rows <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that would fill more than half a shuffle partition, with their salt bucket count as `_shares`.

    There are at most two hot keys per partition. Sampling only decides which keys are salted; all rows are joined.
    """
    n_half_partitions = 2 * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts_df = (
        df.select(keys)
        .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(keys)
        .agg(count("*").alias("_rows"))
    )
    counts_df, sample_size = materialize_with_metrics(
        counts_df, "coalesce(sum(_rows), 1)"
    )
    return counts_df.select(
        *keys, expr(f"ceil(_rows * {n_half_partitions} / {sample_size}) AS _shares")
    ).filter("_shares > 1")

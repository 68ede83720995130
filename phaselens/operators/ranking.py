"""Top-k selection and deduplication by key.

For k up to `spark.sql.optimizer.windowGroupLimitThreshold`, 1,000 by default, each task keeps only
its local top k before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, max_by, row_number, struct

from phaselens.operators.joins import lookup_join


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows, overall or per key, with a 1-based `rank`. `order_by` should break all ties."""
    ranked_df = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(f"rank <= {k:d}")


def top_k_with_ties(
    df: DataFrame, score_col: str, k: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return all rows with one of the `k` highest distinct scores, adding a dense `rank` and `is_tie`.

    Distinct scores are ranked separately and joined back, so any number of tied rows stays distributed.
    `df` is read twice, and its keys and scores must not be null.
    """
    scores_df = df.groupBy(*keys, score_col).agg(expr("count(*) > 1 AS is_tie"))
    return lookup_join(
        df, top_k(scores_df, [desc(score_col)], k, keys), [*keys, score_col]
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], sequence_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `sequence_col`. Tied rows must be exact duplicates."""
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(max_by(struct(*value_cols), sequence_col).alias("_row"))
        .select(*keys, "_row.*")
    )

"""Sets of known patterns encoded as bitmasks, where bit p represents pattern p.

A mask is a cheap grouping key with at most 2**22 distinct values regardless of trace size, and it lets
a single aggregation compute a sum for every pattern without exploding the rows first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from phaselens.schema import KNOWN_PATTERNS, PATTERN_COUNT


def pattern_mask() -> Column:
    """Encode a phase's known patterns as a bitmask column named `mask`."""
    set_bit_sql = f"(mask, id) -> if(id >= 0 AND id < {PATTERN_COUNT}, mask | shiftleft(1, id), mask)"
    return expr(f"coalesce(aggregate(patterns, 0, {set_bit_sql}), 0) AS mask")


def mask_patterns(mask_col: str = "mask") -> Column:
    """Decode a bitmask into an array of pattern ids in ascending order."""
    return expr(
        f"filter(sequence(0, {PATTERN_COUNT - 1}), id -> getbit({mask_col}, id) = 1)"
    )


def is_known(pattern_col: str = "pattern") -> Column:
    """Check whether the id is in the range of known patterns."""
    return expr(f"{pattern_col} >= 0 AND {pattern_col} < {PATTERN_COUNT}")


def sum_per_pattern(value_sql: str, mask_col: str = "mask") -> Column:
    """Aggregate to an array whose element p sums `value_sql` over the rows whose mask contains pattern p."""
    sum_exprs = (
        f"coalesce(sum(if({mask_col} & {1 << pattern} != 0, {value_sql}, 0)), 0)"
        for pattern in KNOWN_PATTERNS
    )
    return expr(f"array({', '.join(sum_exprs)})")


def explode_mask_bits(
    df: DataFrame, output_col: str = "pattern", n_bits: int = PATTERN_COUNT
) -> DataFrame:
    """Explode each row into one row per set bit of its `mask`, with the bit index in `output_col`."""
    return df.selectExpr(
        "*", f"explode(sequence(0, {n_bits - 1})) AS {output_col}"
    ).filter(f"getbit(mask, {output_col}) = 1")

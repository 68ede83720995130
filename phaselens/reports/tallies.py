"""The aggregates that the reports are computed from.

No report needs individual phases. Each needs one *tally*: the sum of `amount` over phases, grouped by
`key` and `value`. All tallies share a schema, so a single aggregation computes any number of them,
and each task partially aggregates its partition before anything is shuffled or stored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, lit, when

from phaselens.functions import phase
from phaselens.functions.pattern_set import pattern_mask


@dataclass(frozen=True)
class Tally:
    """A grouped sum over phases, defined by SQL expressions on the phase columns and `_derived_columns`."""

    name: str
    applies: str
    keys: str = "array(0)"
    """An array expression of grouping keys. The amount is added once per element."""
    value: str = "0"
    amount: str = "1"
    details: tuple[str, ...] = ()
    """Additional grouping columns for this tally."""


DURATIONS = Tally(
    "durations", applies="active OR idle", keys="array(idle)", value="duration"
)
SINGLE_PATTERNS = Tally(
    "single_patterns",
    applies="single",
    keys="array(array_max(patterns))",
    value="duration",
)
PATTERN_COUNTS = Tally("pattern_counts", applies="active", value="npatterns")
JOB_COUNTS = Tally("job_counts", applies="active", value="njobs")
JOB_TIME = Tally(
    "job_time",
    applies="active AND duration IS NOT NULL",
    keys="jobs",
    amount="duration",
)
IDLE_TIME = Tally("idle_time", applies="idle", amount="duration")
PATTERN_TIME = Tally(
    "pattern_time",
    applies="active",
    keys="array(mask)",
    value="lists_one",
    amount="duration",
)


def compute_tallies(
    df: DataFrame, tallies: Sequence[Tally], is_phase: Column | None = None
) -> DataFrame:
    """Aggregate to (tally, key, value, amount) plus detail columns. Pass `is_phase` if not all rows are phases."""
    struct_exprs = (
        f"""({index} AS tally, cast(if({tally.applies}, {tally.keys}, null) AS array<bigint>) AS keys,
            bigint({tally.value}) AS value, bigint({tally.amount}) AS amount)"""
        for index, tally in enumerate(tallies)
    )
    detail_cols = sorted({name for tally in tallies for name in tally.details})

    def nullify_if_unused(detail_col: str) -> Column:
        tally_indices = [
            index for index, tally in enumerate(tallies) if detail_col in tally.details
        ]
        return when(col("tally").isin(tally_indices), col(detail_col)).alias(detail_col)

    return (
        df.withColumns(_derived_columns(lit(True) if is_phase is None else is_phase))
        .selectExpr(*detail_cols, f"inline(array({', '.join(struct_exprs)}))")
        .withColumn("key", explode("keys"))
        .groupBy("tally", "key", "value", *map(nullify_if_unused, detail_cols))
        .agg(F.sum("amount").alias("amount"))
        .withColumn("tally", get(lit([tally.name for tally in tallies]), "tally"))
    )


def _derived_columns(is_phase: Column) -> dict[str, Column]:
    """Return the derived columns shared by the tallies, so each is computed once. Spark prunes unused ones."""
    return {
        "idle": phase.is_idle(),
        "active": is_phase & phase.is_active(),
        "lists_one": phase.has_one_pattern_entry(),
        "single": phase.is_single_pattern(),
        "mask": pattern_mask(),
    }

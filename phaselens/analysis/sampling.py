"""Stratified sampling for small test inputs that, unlike the head or tail, represent the whole trace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct, xxhash64

from phaselens.functions import phase
from phaselens.functions.instants import utc_day
from phaselens.operators.joins import lookup_join
from phaselens.operators.ranking import top_k
from phaselens.schema import PHASE_KEY

_SAMPLING_UNIT_COLUMNS = ("state", *PHASE_KEY)
_STRATUM_COLUMNS = ("state", "day")


def sample_by_day(phases: DataFrame, per_stratum: int = 50, seed: int = 0) -> DataFrame:
    """Uniformly sample up to `per_stratum` distinct phases from each (state, day) stratum.

    The result has all phase columns plus `state`, `day`, `stratum_size` and a sampling `weight` for
    extrapolating to the full trace. Sampling uses a hash of the key, so it depends on the seed but not
    on row order. Rows with the same state and key are deduplicated by keeping the one that sorts last.
    """
    phases_with_state = phases.select(phase.state(), "*")
    sampling_units = (
        phases_with_state.select(*_SAMPLING_UNIT_COLUMNS)
        .distinct()
        .withColumn("day", utc_day("start_us"))
    )
    sampled_keys = top_k(
        sampling_units,
        [xxhash64(lit(seed), *_SAMPLING_UNIT_COLUMNS), *PHASE_KEY],
        per_stratum,
        _STRATUM_COLUMNS,
    ).drop("rank")
    stratum_sizes = sampling_units.groupBy(*_STRATUM_COLUMNS).agg(
        count("*").alias("stratum_size"),
        expr(f"count(*) / least(count(*), {per_stratum:d}) AS weight"),
    )
    weighted_keys = sampled_keys.join(stratum_sizes, list(_STRATUM_COLUMNS))
    non_key_struct = struct(*(name for name in phases.columns if name not in PHASE_KEY))
    sampled_phases = (
        lookup_join(phases_with_state, weighted_keys, _SAMPLING_UNIT_COLUMNS)
        .groupBy(*_SAMPLING_UNIT_COLUMNS, "day", "stratum_size", "weight")
        .agg(F.max(non_key_struct).alias("rest"))
    )
    return sampled_phases.select("*", "rest.*").drop("rest")

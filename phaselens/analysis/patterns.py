"""Access pattern analysis: time shares, co-occurrence, frequent itemsets and transitions."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_overlap,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    expr,
    max_by,
    pmod,
    row_number,
    sort_array,
    struct,
    unix_date,
    when,
)

from phaselens.functions import phase
from phaselens.functions.instants import utc_month, utc_week
from phaselens.functions.pattern_set import (
    explode_mask_bits,
    mask_patterns,
    pattern_mask,
    sum_per_pattern,
)
from phaselens.operators.itemsets import frequent_masks
from phaselens.operators.joins import lookup_join
from phaselens.operators.running import aggregate_columns, with_row_index
from phaselens.operators.staging import partitions_for_files, materialize_with_metrics
from phaselens.schema import IDLE, PATTERN_COUNT, PHASE_KEY

_IDLE_BIT = PATTERN_COUNT
_N_STATES = PATTERN_COUNT + 1


def compute_pattern_time_totals(phases: DataFrame) -> DataFrame:
    """Return one row with the total `active_duration` and each known pattern's `present` and `alone` durations.

    This uses a single aggregation, so `phases` may be a streaming DataFrame.
    """
    is_alone = phase.has_one_pattern_entry().alias("is_alone")
    return compute_mask_time_totals(
        phases.filter(phase.is_active()).select("duration", pattern_mask(), is_alone)
    )


def compute_mask_time_totals(masks: DataFrame) -> DataFrame:
    """Compute the same totals as `compute_pattern_time_totals` from active (mask, is_alone, duration) rows."""
    return masks.selectExpr(
        "duration", "mask", "if(is_alone, mask, 0) AS alone_mask"
    ).agg(
        expr("coalesce(sum(duration), 0) AS active_duration"),
        sum_per_pattern("duration").alias("present"),
        sum_per_pattern("duration", "alone_mask").alias("alone"),
    )


def unpivot_pattern_times(totals: DataFrame) -> DataFrame:
    """Unpivot the output of `compute_pattern_time_totals` to one row per known pattern."""
    return totals.selectExpr(
        "posexplode(alone) AS (pattern, alone_duration)", "present", "active_duration"
    ).selectExpr(
        "pattern",
        "alone_duration",
        "present[pattern] - alone_duration AS concurrent_duration",
        "active_duration",
    )


def compute_pattern_times(phases: DataFrame) -> DataFrame:
    """Compute each known pattern's alone and concurrent durations, along with the total active duration.

    Patterns that never occur are included. A phase counts once per pattern and once in the total.
    Whether a pattern is alone is determined by the `patterns` array, not by `npatterns`.
    """
    return unpivot_pattern_times(compute_pattern_time_totals(phases))


def get_phases_with_pattern(phases: DataFrame, pattern: int) -> DataFrame:
    """Return the phases containing `pattern`, with their mode (alone or concurrent) and their other patterns."""
    other_patterns = phase.join_with_commas(
        array_remove(phase.sorted_distinct("patterns"), pattern)
    ).alias("other_patterns")
    matching_phases = phases.filter(phase.has_pattern(pattern))
    return matching_phases.select(
        *PHASE_KEY, "duration", "npatterns", "njobs", phase.mode(), other_patterns
    )


def compute_weekly_trend(phases: DataFrame) -> DataFrame:
    """Compute each known pattern's weekly share of active time, its weekly rank and its previous week's share."""
    weekly_totals = (
        phases.filter(phase.is_active_with_duration())
        .select(utc_week("start_us").alias("week"), "duration", pattern_mask())
        .groupBy("week")
        .agg(
            F.sum("duration").alias("week_duration"),
            sum_per_pattern("duration").alias("times"),
        )
    )
    shares = weekly_totals.selectExpr(
        "week", "posexplode(times) AS (pattern, total_duration)", "week_duration"
    )
    shares = shares.withColumn(
        "pct_time", phase.percent("total_duration", "week_duration")
    ).drop("week_duration")
    previous_week_window = (
        Window.partitionBy("pattern").orderBy(unix_date("week")).rangeBetween(-7, -7)
    )
    return shares.select(
        "*",
        dense_rank()
        .over(Window.partitionBy("week").orderBy(desc("total_duration")))
        .alias("rank"),
        F.max("pct_time").over(previous_week_window).alias("previous_pct"),
    )


def compute_cooccurrence(phases: DataFrame) -> DataFrame:
    """Compute the time-weighted Jaccard index and lift for each pair of co-occurring known patterns."""
    mask_totals = (
        phases.filter(phase.is_active_with_duration())
        .select("duration", pattern_mask())
        .groupBy("mask")
        .agg(count("*").alias("n"), F.sum("duration").alias("duration"))
    )
    # Build one co-occurrence matrix row per pattern. Setting an extra bit in every mask adds a final row
    # of marginal totals: each pattern's duration and the duration of all phases.
    matrix = (
        explode_mask_bits(
            mask_totals.withColumn("mask", expr(f"mask | {1 << PATTERN_COUNT}")),
            "pattern_a",
            PATTERN_COUNT + 1,
        )
        .groupBy("pattern_a")
        .agg(
            sum_per_pattern("n").alias("counts"),
            sum_per_pattern("duration").alias("times"),
            F.sum("duration").alias("time"),
        )
    )
    marginal_totals = max_by(struct("times", "time"), "pattern_a").over(
        Window.partitionBy()
    )
    pairs = matrix.withColumn("overall", marginal_totals).selectExpr(
        "*", "posexplode(counts) AS (pattern_b, n_phases)"
    )
    return pairs.filter("pattern_a < pattern_b AND n_phases > 0").selectExpr(
        "pattern_a",
        "pattern_b",
        "n_phases",
        "times[pattern_b] AS shared_duration",
        "times[pattern_b] / (time - times[pattern_b] + overall.times[pattern_b]) AS jaccard",
        "(times[pattern_b] / time) * (overall.time / overall.times[pattern_b]) AS lift",
    )


def rank_pattern_sets(phases: DataFrame) -> DataFrame:
    """Rank each distinct set of pattern ids, including unknown ids, by total active duration."""
    pattern_sets = (
        phases.filter(phase.is_active_with_duration())
        .groupBy(phase.sorted_distinct("patterns").alias("ids"))
        .agg(count("*").alias("n_phases"), F.sum("duration").alias("total_duration"))
    )
    pattern_sets, n_sets, active_duration = materialize_with_metrics(
        pattern_sets, "count(*)", "coalesce(sum(total_duration), 0)"
    )
    duration_ranks = with_row_index(
        pattern_sets.select("total_duration").distinct(), [desc("total_duration")]
    )
    return lookup_join(
        pattern_sets, duration_ranks, ["total_duration"], table_rows=n_sets
    ).select(
        phase.join_with_commas("ids").alias("patterns"),
        "n_phases",
        "total_duration",
        phase.percent("total_duration", str(active_duration)).alias("pct_time"),
        expr("position + 1 AS rank"),
    )


def mine_frequent_itemsets(
    phases: DataFrame, inverse_min_support: int = 100
) -> DataFrame:
    """Find all sets of known patterns whose support among active phases is at least 1 / `inverse_min_support`."""
    itemsets, n_active = _find_frequent_masks(phases, inverse_min_support)
    return itemsets.select(
        phase.join_with_commas(mask_patterns()).alias("patterns"),
        expr("bit_count(mask) AS set_size"),
        expr("weight AS n_phases"),
        expr(f"try_divide(weight, {n_active}) AS support"),
    )


def mine_association_rules(
    phases: DataFrame, inverse_min_support: int = 100, min_confidence_pct: int = 80
) -> DataFrame:
    """Find association rules `given` -> `pattern` with a confidence of at least `min_confidence_pct` percent.

    Rules are generated from frequent itemsets only. `lift` is the rule's confidence divided by the support of `pattern`.
    """
    itemsets, n_active = _find_frequent_masks(phases, inverse_min_support)
    itemsets, n_itemsets = materialize_with_metrics(itemsets, "count(*)")
    rules = explode_mask_bits(itemsets).selectExpr(
        "pattern", "weight", "1 << pattern AS implied", "mask - (1 << pattern) AS given"
    )
    for rule_side in ("given", "implied"):
        rules = lookup_join(
            rules,
            itemsets.toDF(rule_side, f"n_{rule_side}"),
            [rule_side],
            table_rows=n_itemsets,
        )
    return rules.filter(f"100 * weight >= {min_confidence_pct:d} * n_given").select(
        phase.join_with_commas(mask_patterns("given")).alias("given"),
        "pattern",
        expr("weight AS n_phases"),
        expr("weight / n_given AS confidence"),
        expr(f"weight / n_given * {n_active} / n_implied AS lift"),
    )


def count_transitions(phases: DataFrame) -> DataFrame:
    """Count state transitions between adjacent phases, where one starts exactly when the other ends.

    Rows with the same start and end are merged into one phase. Its states are its known patterns, or
    only -1 if any of its rows is idle.
    """
    phase_masks = phases.filter(phase.has_positive_span()).select(
        *PHASE_KEY, pattern_mask(), phase.is_idle().alias("idle")
    )
    n_partitions = partitions_for_files(phases)
    state_mask = expr(f"if(any(idle), {1 << _IDLE_BIT}, bit_or(mask)) AS mask")
    # Store the partition id as a column so that grouping by `part` needs no further shuffle.
    with_partition_id = phase_masks.select(
        pmod(F.hash(*PHASE_KEY), n_partitions).alias("part"), "*"
    )
    merged_phases = (
        with_partition_id.repartitionById(n_partitions, "part")
        .groupBy("part", *PHASE_KEY)
        .agg(state_mask)
    )
    boundaries = (
        _edges(merged_phases)
        .repartition(n_partitions, "instant")
        .sortWithinPartitions("instant")
    )

    # Attach per-state start counts to each end event and multiply counts, avoiding a pairwise join of adjacent phases.
    start_counts = _sum_per_state(
        "if(is_end, 0, n_phases)", Window.partitionBy("instant")
    )
    end_events = boundaries.withColumn("starting", start_counts).filter("is_end")
    sums_sql = ", ".join(
        f"sum(n_phases * starting[{target}])" for target in range(_N_STATES)
    )
    transition_counts = (
        explode_mask_bits(end_events, "source", _N_STATES)
        .groupBy("source")
        .agg(expr(f"array({sums_sql}) AS counts"))
        .selectExpr("source", "posexplode(counts) AS (target, n_transitions)")
        .filter("n_transitions > 0")
    )
    return transition_counts.selectExpr(
        f"if(source = {_IDLE_BIT}, {IDLE}, source) AS from_pattern",
        f"if(target = {_IDLE_BIT}, {IDLE}, target) AS to_pattern",
        "n_transitions",
        "n_transitions / sum(n_transitions) OVER (PARTITION BY source) AS share",
    )


def compute_read_write_mix(phases: DataFrame, io_patterns: DataFrame) -> DataFrame:
    """Break down monthly active time into read-only, write-only, both or neither, using the pattern catalog."""

    def has_direction(direction: str) -> Column:
        pattern_ids = io_patterns.filter(col("direction") == direction).agg(
            collect_set("pattern_id")
        )
        return arrays_overlap("patterns", pattern_ids.scalar())

    has_reads = has_direction("read")
    has_writes = has_direction("write")
    mix = (
        when(has_reads & has_writes, "both")
        .when(has_reads, "read_only")
        .when(has_writes, "write_only")
        .otherwise("neither")
    )
    monthly_totals = (
        phases.filter(phase.is_active_with_duration())
        .groupBy(
            utc_month("start_us").alias("month"),
            sort_array("patterns").alias("patterns"),
        )
        .agg(count("*").alias("n_phases"), F.sum("duration").alias("total_duration"))
        .withColumn("mix", mix)
        .groupBy("month", "mix")
        .agg(*aggregate_columns({"n_phases": "sum", "total_duration": "sum"}))
    )
    month_duration_sql = "sum(total_duration) OVER (PARTITION BY month)"
    return monthly_totals.withColumn(
        "pct_time", phase.percent("total_duration", month_duration_sql)
    )


def _find_frequent_masks(
    phases: DataFrame, inverse_min_support: int
) -> tuple[DataFrame, int]:
    """Return the frequent itemsets as (mask, weight) rows, and the number of active phases."""
    mask_counts = (
        phases.filter(phase.is_active())
        .select(pattern_mask())
        .groupBy("mask")
        .agg(count("*").alias("weight"))
    )
    mask_counts, n_active = materialize_with_metrics(
        mask_counts, "coalesce(sum(weight), 0)"
    )
    return (
        frequent_masks(mask_counts, min_weight=-(-n_active // inverse_min_support)),
        n_active,
    )


def _edges(merged_phases: DataFrame) -> DataFrame:
    """Return phase start and end events, each representing `n_phases` phases for every state in its `mask`.

    Each (is_end, instant, part) group emits at most `_N_STATES` rows.
    """
    boundaries = merged_phases.selectExpr(
        "part", "mask", "stack(2, false, start_us, true, end_us) AS (is_end, instant)"
    )
    group_keys = "is_end", "instant", "part"
    ordered_window = Window.partitionBy(*group_keys).orderBy("mask")
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    indexed_boundaries = boundaries.sortWithinPartitions(*group_keys, "mask").select(
        "*",
        (row_number().over(ordered_window) - 1).alias("place"),
        (count("*").over(group_window) > _N_STATES).alias("is_crowded"),
        _sum_per_state("1", group_window).alias("counts"),
    )
    # In a group with more rows than states, the row at index s carries the count for state s, so the rest can be dropped.
    return indexed_boundaries.filter(f"place < {_N_STATES}").selectExpr(
        "is_end",
        "if(is_crowded, counts[place], 1) AS n_phases",
        "if(is_crowded, 1 << place, mask) AS mask",
        "instant",
    )


def _sum_per_state(value_sql: str, window: WindowSpec) -> Column:
    """Return an array whose element s sums `value_sql` over the window rows whose `mask` contains state s.

    Sort the rows for the window first, or Spark sorts them only after adding a column for every state.
    """
    state_sums = (
        expr(f"sum(if(mask & {1 << state} != 0, {value_sql}, 0))")
        for state in range(_N_STATES)
    )
    return array(*(state_sum.over(window) for state_sum in state_sums))

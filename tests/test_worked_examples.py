"""Tests for the analyses, using small synthetic traces with hand-computed expected results."""

from datetime import UTC, date, datetime, timedelta

import pytest

from phaselens.analysis import contention, durations, jobs, load, patterns, timeline
from phaselens.functions.instants import DAY, HOUR, SECOND
from phaselens.plans import building_blocks
from phaselens.schema import BATCH_JOB_SCHEMA
from tests.compare import assert_same_rows
from tests.made_up import create_dataframe, make_phase, write_tables


def run(job_id: int, start: int | None, end: int | None, **extra_fields) -> dict:
    started_at, ended_at = (
        epoch_us and datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=epoch_us)
        for epoch_us in (start, end)
    )
    return {
        "job_id": job_id,
        "started_at": started_at,
        "ended_at": ended_at,
        **extra_fields,
    }


def test_duration_aggregates_include_states_without_phases(spark, tmp_path, empty_dir):
    data_dir = write_tables(
        tmp_path,
        phases=[
            make_phase(0, 2),
            make_phase(2, 6),
            make_phase(6, 7, [-1], duration=None),
        ],
    )
    empty_stats = (0, None, None, None)
    assert_same_rows(
        building_blocks.duration_totals(spark, data_dir).collect(),
        [("active", 6), ("idle", 0)],
    )
    assert_same_rows(
        building_blocks.duration_totals(spark, empty_dir).collect(),
        [("active", 0), ("idle", 0)],
    )
    summaries = (
        building_blocks.duration_summary(spark, folder).collect()
        for folder in (data_dir, empty_dir)
    )
    assert_same_rows(
        next(summaries), [("active", 2, 2, 4, 3.0), ("idle", *empty_stats)]
    )
    assert_same_rows(
        next(summaries), [("active", *empty_stats), ("idle", *empty_stats)]
    )


def test_gap_of_exactly_one_second_does_not_split_burst(spark):
    intervals_sec = [(0, 5), (1, 2), (6, 7), (10, 11), (10, 11), (30, 31)]
    phases = [
        make_phase(start * SECOND, end * SECOND) for start, end in intervals_sec
    ] + [make_phase(8 * SECOND, 9 * SECOND, [-1])]
    phases += [
        make_phase(0, 1, jobs=[11, 12]),
        make_phase(SECOND + 2, SECOND + 5, jobs=[11]),
    ]
    expected = [
        (10, 3, 7 * SECOND, 15.0 * SECOND),
        (11, 2, 3, SECOND + 2.0),
        (12, 1, 1, None),
    ]
    assert_same_rows(
        jobs.burst_rhythm(create_dataframe(spark, phases)).collect(), expected
    )


def test_busy_periods_merge_adjacent_and_nested_phases(large_data_spark):
    phases = [
        make_phase(0, 100),
        *(make_phase(start, start + 1, jobs=[11, -1]) for start in range(0, 90, 3)),
        make_phase(100, 101),
    ]
    phases += [
        make_phase(101, 102, [-1]),
        make_phase(102, 103, jobs=None, njobs=None),
        make_phase(103, 103),
        make_phase(105, 104),
    ]
    periods_df = timeline.busy_periods(create_dataframe(large_data_spark, phases))
    assert_same_rows(periods_df.collect(), [(0, 101, 32, 2, 2), (102, 103, 1, 0, None)])


def test_drift_is_kolmogorov_smirnov_statistic_of_durations(spark):
    old_df = create_dataframe(
        spark,
        [make_phase(0, duration) for duration in (1, 2, 2, 9)]
        + [make_phase(0, 5, [-1])],
    )
    new_df = create_dataframe(
        spark, [make_phase(0, duration) for duration in (2, 3, 3, 4, 20)]
    )
    assert_same_rows(
        durations.compute_drift(old_df, new_df).collect(),
        [("active", 4, 5, 3 / 4 - 1 / 5, 2.0, 3.0)],
    )


def test_time_slices_order_by_time_then_active_before_idle(spark):
    phases = [
        make_phase(9, 19),
        make_phase(4, 8, [-1]),
        make_phase(4, 8),
        make_phase(1, 3),
        make_phase(0, 1, [-1]),
        make_phase(0, 0, duration=None),
    ]
    slices_df = durations.summarize_time_slices(
        create_dataframe(spark, phases), n_slices=2
    )
    assert_same_rows(
        slices_df.collect(), [(0, 3, 1, 0, 6, 1, 2.0), (1, 2, 1, 4, 10, 4, 7.0)]
    )


def test_daily_anomaly_requires_five_prior_days_and_deviation_above_five_mads(spark):
    daily_counts = {1: 1, 2: 2, 3: 3, 5: 4, 6: 5, 9: 8, 10: 12}
    phases = [
        make_phase((day - 1) * DAY, day * DAY)
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    anomaly_stats = [(None, None, False)] * 5 + [(3.0, 1.0, False), (3.5, 1.5, True)]
    expected = [
        (date(1970, 1, day), daily_counts[day], *stats)
        for day, stats in zip(daily_counts, anomaly_stats)
    ]
    assert_same_rows(
        load.detect_daily_anomalies(create_dataframe(spark, phases)).collect(), expected
    )


def test_job_run_interval_includes_start_and_excludes_end(spark):
    batch_jobs = [run(1, 10, 20, nodes=4)] * 2 + [
        run(2, 15, None),
        run(3, None, 30, nodes=8),
        run(4, 12, 11, nodes=16),
    ]
    idle_df = create_dataframe(
        spark, [make_phase(start, 40, [-1]) for start in (9, 10, 19, 20, 20)]
    )
    running_df = timeline.count_running_jobs_when_idle(
        idle_df, create_dataframe(spark, batch_jobs, BATCH_JOB_SCHEMA)
    )
    assert_same_rows(
        running_df.collect(),
        [(9, 40, 0, 0), (10, 40, 1, 4), (19, 40, 2, 4), (20, 40, 1, 0)],
    )


def test_pagerank_of_hub_with_two_partners(spark):
    # Each iteration sets the hub's rank to 0.05 + 0.85 * (1 - rank), scaling its offset from the limit 0.9 / 1.85 by -0.85.
    def compute_hub_rank(iterations: int) -> float:
        return 0.9 / 1.85 + (-0.85) ** iterations * (1 / 3 - 0.9 / 1.85)

    phases_df = create_dataframe(
        spark,
        [
            make_phase(0, 1, jobs=[1, 2]),
            make_phase(0, 3, jobs=[1, 3, -1]),
            make_phase(0, 9, jobs=[4]),
        ],
    )
    expected = [
        (1, 2, compute_hub_rank(20)),
        (2, 1, 0.05 + 0.85 * compute_hub_rank(19) / 4),
        (3, 1, 0.05 + 0.85 * compute_hub_rank(19) * 3 / 4),
    ]
    assert_same_rows(
        contention.compute_contention_pagerank(phases_df).collect(), expected
    )


def test_wall_clock_time_counts_overlaps_once_and_prioritizes_active_state(spark):
    intervals_hours = [(20, 26, [1]), (21, 23, [2]), (25, 28, [-1]), (30, 31, [1])]
    phases_df = create_dataframe(
        spark,
        [
            make_phase(start * HOUR, end * HOUR, pattern_ids)
            for start, end, pattern_ids in intervals_hours
        ],
    )
    coverage_df = load.compute_daily_coverage(phases_df).select(
        "day", "active_us", "idle_us", "unrecorded_us"
    )
    expected = [
        (date(1970, 1, 1), 4 * HOUR, 0, 20 * HOUR),
        (date(1970, 1, 2), 3 * HOUR, 2 * HOUR, 19 * HOUR),
    ]
    assert_same_rows(coverage_df.collect(), expected)

    longest_intervals = {"active": (20, 26), "idle": (26, 28), "unrecorded": (28, 30)}
    expected = [
        (state, 1, start * HOUR, end * HOUR, (end - start) * HOUR)
        for state, (start, end) in longest_intervals.items()
    ]
    assert_same_rows(
        timeline.get_longest_state_intervals(phases_df, k=1).collect(), expected
    )


def test_association_rules_require_eighty_percent_confidence(spark):
    phases = [
        make_phase(0, 1, pattern_ids)
        for pattern_ids in [[1, 2]] * 4 + [[1]] + [[2]] * 2 + [[3]] * 3 + [[-1]]
    ]
    assert_same_rows(
        patterns.mine_association_rules(create_dataframe(spark, phases)).collect(),
        [("1", 2, 4, 0.8, 0.8 / 0.6)],
    )


def test_application_profiles_use_only_single_job_phases(spark):
    phases = [
        make_phase(0, 6, [1, 2], [1]),
        make_phase(0, 2, [1], [2, -1]),
        make_phase(0, 50, [3], [1, 2]),
        make_phase(0, 9, [4], [3]),
    ]
    batch_jobs_df = create_dataframe(
        spark,
        [{"job_id": 1, "app": "solver"}, {"job_id": 2, "app": "solver"}, {"job_id": 3}],
        BATCH_JOB_SCHEMA,
    )
    profiles_df = jobs.build_application_profiles(
        create_dataframe(spark, phases), batch_jobs_df
    )
    assert_same_rows(
        profiles_df.collect(), [("solver", 1, 2, 8, 100.0), ("solver", 2, 1, 6, 75.0)]
    )


def test_transitions_merge_duplicate_keys_and_ignore_nulls_and_unknown_patterns(spark):
    phases = [
        make_phase(0, 1, [1, None, 1]),
        make_phase(0, 1, [2, 99]),
        make_phase(1, 2, [3]),
        make_phase(1, 2, None),
        make_phase(1, 9, []),
    ]
    phases += [
        make_phase(2, 3, [4]),
        make_phase(2, 3, [-1]),
        make_phase(3, 4, [99]),
        make_phase(4, 5, [5]),
        make_phase(6, 7, [6]),
    ]
    phases += [
        make_phase(1, 1),
        make_phase(2, 1),
        make_phase(0, 1, start_us=None),
        make_phase(1, 2, end_us=None),
    ]
    expected = [(1, 3, 1, 1.0), (2, 3, 1, 1.0), (3, -1, 1, 1.0)]
    assert_same_rows(
        patterns.count_transitions(create_dataframe(spark, phases * 2)).collect(),
        expected,
    )
    assert patterns.count_transitions(create_dataframe(spark, [])).isEmpty()


@pytest.mark.parametrize("n", [22, 23, 24, 60])
def test_transitions_count_all_phase_pairs_at_shared_boundary(spark, n):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    phases = [make_phase(-duration, 0, [0, 21]) for duration in range(1, n)] + [
        make_phase(-n, 0, [-1])
    ]
    phases += [make_phase(0, duration, [-1]) for duration in range(1, n)] + [
        make_phase(0, n, [7])
    ]
    expected = [
        (source, target, n_source * n_target, n_target / n)
        for source, n_source in {0: n - 1, 21: n - 1, -1: 1}.items()
        for target, n_target in {-1: n - 1, 7: 1}.items()
    ]
    assert_same_rows(
        patterns.count_transitions(create_dataframe(session, phases)).collect(),
        expected,
    )


@pytest.mark.parametrize("copies", [1, 2, 200])
def test_gaps_and_overlaps_deduplicate_intervals_across_range_partitions(spark, copies):
    session, max_long = spark.newSession(), 2**63 - 1
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    intervals = [(0, 10), (10, 20), (12, 20)] * copies + [
        (12, 15),
        (12, 15),
        (25, 30),
        (25, max_long),
        (40, 41),
    ]
    intervals += [(22, 22), (24, 21), (None, 23), (23, None)]
    phases_df = create_dataframe(
        session, intervals, "start_us bigint, end_us bigint"
    ).repartition(16)
    assert_same_rows(
        timeline.find_gaps_and_overlaps(phases_df).collect(),
        [
            (12, 15, 20, "overlap", 3),
            (12, 20, 20, "overlap", 8),
            (25, 30, 20, "gap", 5),
            (25, max_long, 30, "overlap", 5),
            (40, 41, max_long, "overlap", 1),
        ],
    )
    assert timeline.find_gaps_and_overlaps(phases_df.limit(0)).isEmpty()

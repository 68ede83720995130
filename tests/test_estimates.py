"""Test sketch estimates and stratified samples against exact counts."""

import bisect
import itertools
import math
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from phaselens.analysis import sketches
from phaselens.analysis.sampling import sample_by_day
from phaselens.functions.instants import DAY, SECOND
from phaselens.plans import analysis
from phaselens.schema import KNOWN_PATTERNS, PHASE_SCHEMA
from phaselens.sources.tables import read_phases
from tests.compare import assert_same_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def enriched_phases(data_dir):
    """Yield each stored phase row with its state, known patterns and known jobs."""
    for row in pq.read_table(f"{data_dir}/phases.parquet").to_pylist():
        patterns = set(row["patterns"] or ())
        state = "idle" if -1 in patterns else "active"
        yield row, state, patterns & set(KNOWN_PATTERNS), set(row["jobs"] or ()) - {
            None,
            -1,
        }


def assert_rank_within_tolerance(estimates, durations):
    assert {(row.pattern, row.percent) for row in estimates} == set(
        itertools.product(durations, (25, 50, 75, 90, 99))
    )
    for row in estimates:
        values = durations[row.pattern]
        lower_rank = bisect.bisect_left(values, row.duration)
        upper_rank = bisect.bisect_right(values, row.duration)
        assert row.n == len(values) and lower_rank < upper_rank
        assert (
            lower_rank <= (row.percent / 100 + 0.001) * row.n + 1
            and upper_rank >= (row.percent / 100 - 0.001) * row.n - 1
        )


def assert_heavy_hitters(estimates, exact_counts, one_in):
    total = exact_counts.total()
    assert {row.job_id for row in estimates} >= {
        job for job, count in exact_counts.items() if count > total / one_in
    }
    for row in estimates:
        assert row.n_total == total and exact_counts[row.job_id] >= total / one_in / 2
        assert 0 <= exact_counts[row.job_id] - row.n_phases <= total / one_in / 2


def test_quantiles_are_observed_durations_within_rank_tolerance(spark, data_dir):
    durations = defaultdict(list)
    for row, state, patterns, _ in enriched_phases(data_dir):
        if row["duration"] is not None:
            for pattern in patterns if state == "active" else [-1]:
                bisect.insort(durations[pattern], row["duration"])
    assert_rank_within_tolerance(
        analysis.approx_duration_quantiles(spark, data_dir).collect(), durations
    )


def test_quantile_error_is_bounded_when_input_exceeds_sketch_capacity(spark):
    phases_df = spark.range(1_000_003, numPartitions=5)
    phases_df = phases_df.selectExpr(
        "id * 7919 % 1000003 AS duration", "array(4) AS patterns"
    )
    assert_rank_within_tolerance(
        sketches.estimate_duration_quantiles(phases_df).collect(), {4: range(1_000_003)}
    )


def test_stored_sketches_estimate_distinct_jobs_for_selected_months(
    spark, data_dir, tmp_path
):
    estimates = analysis.approx_distinct_jobs(
        spark, data_dir, str(tmp_path / "sketches")
    ).collect()
    selected_months = sorted({row.period for row in estimates})[:2]
    sketches_df = spark.read.parquet(str(tmp_path / "sketches"))
    merged_df = sketches.estimate_distinct_jobs(
        sketches_df.filter(sketches_df.period.isin(selected_months))
    ).filter("period = 'all'")
    estimates += merged_df.replace("all", "chosen").collect()

    n_phases = Counter()
    distinct_jobs = defaultdict(set)
    for row, state, patterns, jobs in enriched_phases(data_dir):
        month = datetime.fromtimestamp(row["start_us"] // SECOND, UTC).strftime("%Y-%m")
        for pattern in patterns if state == "active" and jobs else ():
            for period in (
                (month, "all", "chosen") if month in selected_months else (month, "all")
            ):
                n_phases[pattern, period] += 1
                distinct_jobs[pattern, period] |= jobs
    assert {(row.pattern, row.period): row.n_phases for row in estimates} == n_phases
    for row in estimates:
        assert row.n_jobs == pytest.approx(
            len(distinct_jobs[row.pattern, row.period]), rel=0.05, abs=2
        )


def test_finds_all_heavy_hitter_jobs(spark, data_dir):
    exact_counts = Counter(
        job
        for _, state, _, jobs in enriched_phases(data_dir)
        if state == "active"
        for job in jobs
    )
    assert_heavy_hitters(
        analysis.approx_heavy_jobs(spark, data_dir).collect(), exact_counts, one_in=2000
    )


def test_heavy_hitter_error_is_bounded_when_jobs_outnumber_counters(spark):
    phases_df = spark.range(1, 90_001, numPartitions=3)
    phases_df = phases_df.selectExpr(
        "array(1) AS patterns", "array(id, -2 - 90000 div id) AS jobs"
    )
    exact_counts = Counter(
        job for row_id in range(1, 90_001) for job in (row_id, -2 - 90_000 // row_id)
    )
    assert_heavy_hitters(
        sketches.find_heavy_hitter_jobs(phases_df, one_in=100).collect(),
        exact_counts,
        one_in=100,
    )


def test_stratified_sample_is_uniform_weighted_and_preserves_source_rows(
    spark, data_dir, tmp_path
):
    sample = analysis.sample_phases_by_day(
        spark, data_dir, str(tmp_path / "sample")
    ).collect()
    strata = defaultdict(set)
    for row, state, _, _ in enriched_phases(data_dir):
        strata[state, row["start_us"] // DAY].add((row["start_us"], row["end_us"]))
    strata = {stratum: sorted(phase_keys) for stratum, phase_keys in strata.items()}

    sample_counts = Counter((row.state, row.start_us // DAY) for row in set(sample))
    assert sample_counts == {
        stratum: min(50, len(phase_keys)) for stratum, phase_keys in strata.items()
    } and sample_counts.total() == len(sample)
    relative_ranks = []
    for row in sample:
        phase_keys = strata[row.state, row.start_us // DAY]
        assert (row.stratum_size, row.weight) == (
            len(phase_keys),
            len(phase_keys) / min(50, len(phase_keys)),
        )
        relative_ranks.append(
            (phase_keys.index((row.start_us, row.end_us)) + 0.5) / len(phase_keys)
        )
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(
        0.5, abs=2 / math.sqrt(len(relative_ranks))
    )

    stored_rows = pq.read_table(
        tmp_path / "sample", columns=PHASE_SCHEMA.names
    ).to_pylist()
    assert set(map(repr, stored_rows)) <= {
        repr(row) for row, *_ in enriched_phases(data_dir)
    }


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    phases_df = read_phases(spark, awkward_dir)
    sample = sample_by_day(phases_df, per_stratum=3).collect()
    assert_same_rows(
        sample_by_day(phases_df.repartition(5, "njobs"), per_stratum=3).collect(),
        sample,
    )
    reseeded_sample = sample_by_day(phases_df, per_stratum=3, seed=1).collect()
    assert {row.end_us for row in reseeded_sample} != {row.end_us for row in sample}

"""Scalability tests for the query plan and result properties that much larger traces depend on."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from phaselens.analysis import jobs, load, patterns, sketches
from phaselens.analysis.partners import PartnerGraph
from phaselens.functions.instants import DAY, MINUTE
from phaselens.plans import named_queries
from phaselens.plans.specification import specification
from phaselens.reports.catalog import REPORTS
from phaselens.reports.tallies import compute_tallies
from phaselens.sources.tables import read_phase_lines, read_phases
from phaselens.streaming.ingest import TraceIngest
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    executed_plan,
    inspected_plans,
)
from tests.made_up import create_dataframe, make_phase


def get_scanned_columns(df) -> list[list[str]]:
    """Execute the DataFrame and return the columns read by each Parquet scan in its plan."""
    df.collect()
    return [
        re.findall(r"(\w+)#", scan)
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", executed_plan(df))
    ]


@pytest.mark.parametrize(
    "name, columns",
    [
        ("time_per_pattern", ["duration", "patterns"]),
        ("time_per_job", ["duration", "patterns", "jobs"]),
        ("pattern_cooccurrence", ["duration", "patterns"]),
        ("pattern_transitions", ["start_us", "end_us", "patterns"]),
        ("daily_utilization", ["start_us", "end_us", "patterns"]),
        ("weekday_hour_load", ["start_us", "duration", "patterns", "jobs"]),
    ],
)
def test_query_uses_single_scan_with_column_pruning(spark, small_dir, name, columns):
    assert get_scanned_columns(named_queries()[name](spark, small_dir)) == [columns]


@pytest.mark.parametrize(
    "reports, columns",
    [
        (["5"], ["duration", "patterns"]),
        (["6b"], ["duration", "patterns"]),
        (["4b"], ["duration", "patterns", "jobs"]),
        (list(REPORTS), ["duration", "patterns", "npatterns", "jobs", "njobs"]),
    ],
)
def test_reports_share_single_scan_with_column_pruning(
    spark, small_dir, reports, columns
):
    tallies_df = compute_tallies(
        read_phases(spark, small_dir), [REPORTS[report].tally for report in reports]
    )
    assert get_scanned_columns(tallies_df) == [columns]


@pytest.mark.parametrize(
    "name", ["export_phases_with_patterns", "exported_phase_text", "load_trace"]
)
def test_export_and_load_scan_text_once_without_shuffle(spark, small_dir, name):
    plans = []
    with inspected_plans(plans.append):
        named_queries()[name](spark, small_dir).collect()
    assert "".join(plans).count("line:string>") == 1 and "Exchange" not in "".join(
        plans
    )


def test_ingest_scans_micro_batch_once(spark, small_dir, tmp_path):
    plans = []
    with inspected_plans(plans.append):
        TraceIngest(spark, str(tmp_path)).write_batch(
            read_phase_lines(spark, small_dir), 0
        )
    assert "".join(plans).count("FileScan") == 1


def test_full_trace_is_read_back_only_for_summary_and_validation(spark, small_dir):
    plans = []
    with inspected_plans(plans.append):
        named_queries()["build_full_trace"](spark, small_dir).collect()
    output_scans = [
        scan
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", "".join(plans))
        if "source#" in scan
    ]
    assert len(output_scans) == 2 and not any("jobs#" in scan for scan in output_scans)


def test_busy_periods_shuffle_unaggregated_phases_once(spark, small_dir):
    plans = []
    with inspected_plans(plans.append):
        named_queries()["busy_periods"](spark, small_dir).collect()
    shuffles = re.findall(r"- Exchange (\w+).*\n(.*)", "".join(plans))
    assert [
        partitioning for partitioning, child in shuffles if "Aggregate" not in child
    ] == ["rangepartitioning"]


def test_gaps_and_overlaps_shuffle_intervals_once(spark, small_dir):
    plans = []
    with inspected_plans(plans.append):
        named_queries()["timeline_gaps_and_overlaps"](spark, small_dir).collect()
    assert re.findall(r"- Exchange (\w+)\(start_us", "".join(plans)) == [
        "rangepartitioning"
    ]


def test_job_sketches_use_one_scan_and_one_shuffle(spark, small_dir):
    sketches_df = sketches.build_monthly_job_sketches(read_phases(spark, small_dir))
    assert get_scanned_columns(sketches_df) == [["start_us", "patterns", "jobs"]]
    assert executed_plan(sketches_df).count("Exchange") == 1


def test_top_jobs_query_avoids_full_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in executed_plan(
        jobs.get_top_jobs(jobs.compute_job_totals(read_phases(spark, small_dir)))
    )


def test_partner_graph_is_exact_with_billions_of_job_pairs(spark):
    phases = [
        make_phase(0, 5, jobs=range(60_000)),
        make_phase(0, 3, jobs=range(40_000, 90_000)),
        make_phase(0, 1, jobs=[7, 89_999]),
    ]
    graph = PartnerGraph(create_dataframe(spark, phases))
    job_filter = col("job_id").isin(0, 7, 40_001, 89_999)
    expected_counts = [(0, 59_999), (7, 60_000), (40_001, 89_999), (89_999, 50_000)]
    expected_top_partners = [
        (0, 1, 1, 1, 5),
        (7, 1, 0, 1, 5),
        (40_001, 1, 40_000, 2, 8),
        (89_999, 1, 40_000, 1, 3),
    ]
    assert_same_rows(
        graph.partner_counts().filter(job_filter).collect(), expected_counts
    )
    assert_same_rows(
        graph.top_partners(k=1).filter(job_filter).collect(), expected_top_partners
    )


def test_partners_match_matrix_product_for_overlapping_job_lists(spark):
    rng, n_jobs = np.random.default_rng(0), 4000
    membership = rng.random((20, n_jobs)) < 0.5
    durations = rng.integers(1, 50, 20)
    phases = [
        make_phase(0, int(duration), jobs=np.flatnonzero(job_mask).tolist())
        for job_mask, duration in zip(membership, durations)
    ]
    shared_time = (membership.T * durations.astype(np.float32)) @ membership.astype(
        np.float32
    )
    np.fill_diagonal(shared_time, 0)
    expected = [
        (
            job,
            rank,
            partner,
            int((membership[:, job] & membership[:, partner]).sum()),
            int(shared_time[job, partner]),
        )
        for job, top_partners in enumerate(
            np.argsort(-shared_time.astype(np.int16), kind="stable")[:, :3].tolist()
        )
        for rank, partner in enumerate(top_partners, start=1)
    ]
    graph = PartnerGraph(create_dataframe(spark, phases))
    assert_same_rows(graph.top_partners().collect(), expected)
    assert_same_rows(
        graph.partner_counts().collect(),
        list(enumerate((shared_time > 0).sum(axis=1).tolist())),
    )
    shuffle_volume = (
        graph.tiled_crowds()
        .selectExpr("count(*)", "sum(size(jobs) + size(partners))")
        .first()
    )
    assert tuple(shuffle_volume) == (4 * len(phases), 4 * membership.sum())


def test_partners_are_independent_of_block_and_arrow_batch_size(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    graph = PartnerGraph(read_phases(session, awkward_dir), block_jobs=45)
    counts_sql = (
        f"SELECT job_id, n_partners FROM ({specification('job_contention_rank')})"
    )
    assert_matches_sql(
        graph.top_partners(), specification("job_top_partners"), awkward_dir
    )
    assert_matches_sql(graph.partner_counts(), counts_sql, awkward_dir)


def test_transitions_at_same_timestamp_multiply_counts_without_enumerating_pairs(spark):
    phases_df = spark.range(-100_000, 100_001).selectExpr(
        "least(id, 0) AS start_us", "greatest(id, 0) AS end_us"
    )
    result_df = patterns.count_transitions(
        phases_df.withColumn("patterns", expr("array(if(end_us = 0, 3, -1))"))
    )
    assert_same_rows(result_df.collect(), [(3, -1, 100_000**2, 1.0)])


def test_transitions_shuffle_phases_and_edges_once_each(spark, small_dir):
    result_df = patterns.count_transitions(read_phases(spark, small_dir))
    result_df.collect()
    plan = executed_plan(result_df)
    assert re.findall(r"- Exchange \w+\(\D*?(\w+)#", plan) == [
        "source",
        "instant",
        "part",
    ]
    assert "ReusedExchange" not in plan and "Broadcast" not in plan


def test_skewed_timestamp_yields_one_row_per_state_per_partition(spark):
    merged_df = spark.range(1, 5001).selectExpr(
        "id % 2 AS part", "0L AS start_us", "id AS end_us", "int(id) AS mask"
    )
    assert patterns._edges(merged_df).filter("instant = 0").count() == 2 * 23


def test_transition_partitions_scale_with_input_size_regardless_of_session_config(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")

    def count_shuffle_partitions(n_phases: int) -> int:
        folder = str(tmp_path / str(n_phases))
        # The synthetic day labels only pad the file size.
        columns = (
            "id AS start_us",
            "id + 1 AS end_us",
            "array(2) AS patterns",
            "array(sha2(string(id), 512)) AS days",
        )
        session.range(n_phases).selectExpr(*columns).write.parquet(folder)
        result_df = patterns.count_transitions(session.read.parquet(folder))
        assert_same_rows(result_df.collect(), [(2, 2, n_phases - 1, 1.0)])
        return min(
            map(
                int,
                re.findall(
                    r"hashpartitioning\(instant#\w+, (\d+)\)", executed_plan(result_df)
                ),
            )
        )

    assert count_shuffle_partitions(210_000) >= 3 * count_shuffle_partitions(70_000)


def test_peak_windows_do_not_explode_year_long_phases_into_minutes(spark):
    columns = (
        "0L AS start_us",
        f"{365 * DAY} AS end_us",
        "array(1) AS patterns",
        "2 AS njobs",
    )
    phases_df = spark.range(100_000).selectExpr(*columns)
    expected = [
        (minute + 1, minute * MINUTE, 200_000 * 5 * MINUTE, 200_000.0)
        for minute in range(20)
    ]
    assert_same_rows(load.find_peak_windows(phases_df).collect(), expected)

"""Tests that table loads, merges and refreshes are idempotent and recover from failures. Uses synthetic data."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from phaselens.analysis.jobs import compute_job_totals
from phaselens.functions.instants import DAY
from phaselens.maintenance.audits import audit_files, audit_phases
from phaselens.maintenance.feed import (
    JobTotals,
    MergedTrace,
    apply_feed,
    latest_changes,
)
from phaselens.maintenance.loading import TraceStore, write_combined_trace
from phaselens.maintenance.repair import quarantined_phases, repair_phases
from phaselens.reports.catalog import REPORTS
from phaselens.schema import CHANGE_SCHEMA, TRACE_LINE_SCHEMA
from phaselens.sources.partitioned import KeyedTable
from phaselens.sources.tables import read_phase_feed, read_phases
from phaselens.sources.trace_text import (
    MalformedTraceError,
    parse_phases,
    read_trace_files,
)
from phaselens.sources.versioned import VersionedTable
from tests.compare import assert_same_rows
from tests.made_up import (
    HEADER,
    make_change,
    create_dataframe,
    build_trace_line_records,
    make_phase,
)

FIRST = "0;10;10;-1;0;-1;0;d;1"
SECOND = "10;30;20;1,2;2;5,6;2;d;1"


def create_trace_lines_df(spark, **files):
    return create_dataframe(spark, build_trace_line_records(**files), TRACE_LINE_SCHEMA)


def test_version_is_written_once_and_not_visible_until_committed(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "odd [name] {1}"), "id bigint")
    assert table.read().isEmpty()
    table.write(0, spark.range(2))
    table.write(0, spark.range(9))
    Path(table.path(1)).mkdir()
    Path(table.path(1), "part-0.parquet").write_text("left by a stopped write")
    assert table.versions() == [0]
    assert table.append(spark.range(5, 6)) == 1
    assert_same_rows(table.read().collect(), [(0,), (1,), (5,)])
    assert_same_rows(table.latest().collect(), [(5,)])


def test_next_version_does_not_list_directories(spark, tmp_path, monkeypatch):
    monkeypatch.delattr("phaselens.sources.folders.matching")
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for version in range(20):
        assert table.next_version() == version
        Path(table.path(version)).mkdir()
        Path(table.path(version), table.marker).touch()


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key int, value int", ["key"])
    expected = {}
    for version, changes in enumerate(
        [{1: 1, 2: 2}, {1: None, 3: 3}, {2: 5}, {1: 7, 9: None}, {3: None}]
    ):
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.apply(
            version,
            create_dataframe(spark, rows, "key int, value int, deleted boolean"),
        )
        expected |= changes
        assert_same_rows(
            table.read().collect(),
            [entry for entry in expected.items() if entry[1] is not None],
        )
    assert {Path(file).parts[-3] for file in table.read().inputFiles()} == {
        "version=3",
        "version=4",
    }
    assert_same_rows(table.read(before=3).collect(), [(2, 5), (3, 3)])


def test_incremental_load_appends_only_new_lines(spark, tmp_path):
    store = TraceStore(spark, str(tmp_path))
    store.load(create_trace_lines_df(spark, a=[HEADER, FIRST, "0;1"]))
    store.load(create_trace_lines_df(spark, a=[HEADER, FIRST, "0;1"]))
    store.load(
        create_trace_lines_df(
            spark, a=[HEADER, FIRST, "0;1", SECOND], b=[FIRST, "x" + FIRST]
        )
    )
    assert_same_rows(
        store.phases.read().select("file_name", "line_no", "jobs").collect(),
        [("a", 2, [-1]), ("a", 4, [5, 6]), ("b", 1, [-1])],
    )
    assert_same_rows(
        store.quarantine.read().collect(),
        [("a", 3, "0;1", "short"), ("b", 2, "x" + FIRST, "bad_number")],
    )


def test_strict_loading_and_auditing_fail_on_a_malformed_line(spark, tmp_path):
    lines = create_trace_lines_df(spark, a=[FIRST, "0;1"])
    with pytest.raises(MalformedTraceError, match="a, line 2"):
        audit_files(lines, strict=True)
    with pytest.raises(MalformedTraceError, match="a, line 2"):
        TraceStore(spark, str(tmp_path)).load(lines, strict=True)
    assert not list(tmp_path.iterdir())


def test_combined_trace_is_written_as_text_readable_by_reports(spark, tmp_path):
    lines = create_trace_lines_df(
        spark,
        a=[FIRST, SECOND],
        b=[FIRST.replace(";10;-1", ";11;-1"), "010;30;20;01,,2;2;5,6,;2;e;1"],
    )
    combined = write_combined_trace(lines, str(tmp_path / "trace"))
    assert_same_rows(
        combined.collect(),
        [(0, 10, "a", 1, 10, 2, True), (10, 30, "a", 2, 20, 2, False)],
    )
    written_lines = read_trace_files(spark, str(tmp_path / "trace"), numbered=False)
    assert sorted(row.line for row in written_lines.collect()) == [FIRST, SECOND]
    assert REPORTS["5"].result(parse_phases(written_lines)).first()[0] == 10


def test_repair_fixes_all_audit_violations(spark, awkward_dir):
    phases = read_phases(spark, awkward_dir)
    assert all(row.violations for row in audit_phases(phases).collect())
    assert not any(
        row.violations for row in audit_phases(repair_phases(phases)).collect()
    )


def test_repair_accounts_for_every_row(spark):
    quarantined_by_reason = {
        "reversed_interval": make_phase(9, 8),
        "superseded": make_phase(0, 1, jobs=[11]),
        "unknown_pattern": make_phase(1, 2, [1, 99]),
        "work_while_idle": make_phase(2, 3, [-1, 3]),
    }
    phases = create_dataframe(
        spark,
        [
            make_phase(0, 1, jobs=[10, 11]),
            make_phase(0, 1, jobs=[11, None, 10], duration=7),
            *quarantined_by_reason.values(),
        ],
    )
    repaired = repair_phases(phases)
    assert_same_rows(
        repaired.select(
            "start_us", "duration", "patterns", "jobs", "source_rows"
        ).collect(),
        [(0, 1, [1], [10, 11], 3), (1, 1, [1], [10], 1), (2, 1, [-1], [-1], 1)],
    )
    original_rows = create_dataframe(
        spark, list(quarantined_by_reason.values())
    ).collect()
    assert_same_rows(
        quarantined_phases(phases, repaired).collect(),
        [(*row, reason) for row, reason in zip(original_rows, quarantined_by_reason)],
    )


def test_failed_merge_preserves_previous_version_and_can_be_retried(spark, tmp_path):
    trace = MergedTrace(spark, str(tmp_path))
    phases = create_dataframe(
        spark, [make_phase(0, 1), make_phase(0, 1), make_phase(1, 2), make_phase(2, 3)]
    )
    trace.merge(phases, create_dataframe(spark, [], CHANGE_SCHEMA))
    changes = [
        make_change(2, "delete", make_phase(1, 2)),
        make_change(1, "upsert", make_phase(1, 2)),
        make_change(4, "UPSERT", make_phase(0, 1)),
    ]
    feed = create_dataframe(
        spark,
        [*changes, make_change(3, "upsert", make_phase(2, 3, duration=None))] * 2,
        CHANGE_SCHEMA,
    )

    failing_trace = MergedTrace(spark, str(tmp_path))
    error_expr = expr("if(start_us = 2, raise_error('disk full'), 1)")
    failing_trace.rows.replace = lambda version, df, *args: trace.rows.replace(
        version, df.withColumn("ndays", error_expr), *args
    )
    with pytest.raises(PySparkException, match="disk full"):
        failing_trace.merge(phases, feed)
    assert_same_rows(trace.read().collect(), phases.collect())

    for _ in range(2):
        trace.merge(phases, feed)
        assert_same_rows(
            trace.read().select("start_us", "duration").collect(),
            [(0, 1), (0, 1), (2, None)],
        )
        assert [row.change_id for row in trace.set_aside.read().collect()] == [4]


def test_merge_rewrites_only_affected_partitions_and_can_empty_them(spark, tmp_path):
    trace = MergedTrace(spark, str(tmp_path), days_per_part=1)
    phases = create_dataframe(
        spark, [make_phase(day * DAY, day * DAY + 1) for day in (-1, 0, 1)]
    )
    trace.merge(phases, create_dataframe(spark, [], CHANGE_SCHEMA))
    trace.merge(
        phases,
        create_dataframe(
            spark, [make_change(1, "delete", make_phase(-DAY, 1 - DAY))], CHANGE_SCHEMA
        ),
    )
    assert [
        partition_dir.name for partition_dir in Path(trace.rows.path(1)).glob("part=*")
    ] == ["part=-1"]
    assert_same_rows(trace.read().select("start_us").collect(), [(0,), (DAY,)])


def test_out_of_order_feed_merges_match_single_merge(spark, awkward_dir, tmp_path):
    phases = read_phases(spark, awkward_dir)
    feed = read_phase_feed(spark, awkward_dir)
    trace = MergedTrace(spark, str(tmp_path))
    for remainder, base_phases in enumerate([phases, None, phases]):
        trace.merge(base_phases, feed.filter(f"change_id % 3 = {remainder}"))
    assert_same_rows(trace.read().collect(), apply_feed(phases, feed).collect())


def test_refreshed_totals_match_full_recompute_despite_failures_and_overlapping_feeds(
    spark, awkward_dir, tmp_path
):
    phases = read_phases(spark, awkward_dir)
    feed = read_phase_feed(spark, awkward_dir)
    expected = (
        compute_job_totals(apply_feed(phases, feed))
        .filter("total_duration != 0")
        .collect()
    )
    totals = JobTotals(spark, str(tmp_path))
    first_batch = feed.filter("change_id % 3 = 0")
    totals.refresh(phases, first_batch)
    # Simulate a refresh that fails after logging its changes but before updating the totals.
    totals.log.apply(
        totals.log.next_version(), latest_changes(feed.filter("change_id % 3 = 1"))
    )

    totals.refresh(apply_feed(phases, first_batch), feed.filter("change_id % 3 != 1"))
    assert_same_rows(totals.read().filter("total_duration != 0").collect(), expected)

    assert totals.refresh(phases, feed).isEmpty()
    assert_same_rows(totals.read().filter("total_duration != 0").collect(), expected)


def test_second_merge_reflects_inserts_and_deletes_in_base_trace(spark, tmp_path):
    trace = MergedTrace(spark, str(tmp_path), days_per_part=1)
    first, second, third, late_arrival = (
        make_phase(start, start + 1) for start in (0, DAY, 2 * DAY, 5)
    )
    trace.merge(
        create_dataframe(spark, [first, second, third]),
        create_dataframe(spark, [make_change(1, "delete", first)], CHANGE_SCHEMA),
    )
    trace.merge(
        create_dataframe(
            spark, [first, second, late_arrival, make_phase(9 * DAY, 9 * DAY)]
        ),
        create_dataframe(spark, [], CHANGE_SCHEMA),
    )
    assert_same_rows(
        trace.read().select("start_us").collect(), [(5,), (DAY,), (9 * DAY,)]
    )
    assert {
        partition_dir.name for partition_dir in Path(trace.rows.path(1)).glob("part=*")
    } == {"part=0", "part=9"}


def test_totals_reflect_inserts_and_deletes_in_base_trace(spark, tmp_path):
    totals = JobTotals(spark, str(tmp_path))
    totals.refresh(
        create_dataframe(spark, [make_phase(0, 1), make_phase(1, 3, jobs=[11])]),
        create_dataframe(spark, [], CHANGE_SCHEMA),
    )
    new_phase = make_phase(100, 200)
    changed_totals = totals.refresh(
        create_dataframe(spark, [make_phase(0, 1), new_phase]),
        create_dataframe(spark, [make_change(1, "delete", new_phase)], CHANGE_SCHEMA),
    )
    assert_same_rows(changed_totals.collect(), [(10, 101, 1, -100)])
    assert_same_rows(totals.read().collect(), [(10, 1)])

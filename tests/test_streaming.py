"""Tests for streaming jobs under late data, duplicate delivery and crashes, using synthetic input."""

import random

import pytest

from phaselens.functions.instants import DAY, HOUR, MINUTE
from phaselens.schema import CHANGE_SCHEMA, PHASE_SCHEMA
from phaselens.sources.versioned import Versions
from phaselens.streaming.ingest import FeedUpsert, TraceFileIngest
from phaselens.streaming.monitors import HourlyActivity, TopJobs
from phaselens.streaming.sessions import JobSessions
from phaselens.streaming.sources import watch_folder, watch_trace_files
from tests.compare import assert_same_rows
from tests.made_up import (
    HEADER,
    generate_edge_case_tables,
    make_change,
    create_dataframe,
    make_phase,
    write_parquet,
    write_tables,
)


def write_and_process_batch(job, input_dir, rows, schema=PHASE_SCHEMA):
    """Write the rows to a new input file and run the job until all available data is processed."""
    write_parquet(input_dir / f"{len(list(input_dir.glob('*')))}.parquet", rows, schema)
    job.start(watch_folder(job.spark, str(input_dir), schema)).awaitTermination()


def test_trace_file_ingest_preserves_line_numbers(spark, tmp_path):
    job = TraceFileIngest(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, lines in {
        "a.csv": [HEADER, "0;5;5;1;1;7;1;d;1"],
        "b.csv": ["5;9", "", "9;10;1;-1;0;-1;0;d;1"],
    }.items():
        (input_dir / name).write_text("\n".join(lines))
        job.start(watch_trace_files(spark, str(input_dir))).awaitTermination()
    assert_same_rows(
        job.store.phases.read().select("line_no", "start_us").collect(),
        [(2, 0), (3, 9)],
    )
    assert_same_rows(
        job.store.quarantine.read().drop("file_name").collect(), [(1, "5;9", "short")]
    )


def test_late_phase_merges_two_sessions(spark, tmp_path):
    job = JobSessions(spark, str(tmp_path / "job"))
    write_and_process_batch(
        job,
        tmp_path / "inbox",
        [make_phase(start, start + 1) for start in (0, 2 * MINUTE, 3 * MINUTE + 1)],
    )
    assert job.result().count() == 3
    write_and_process_batch(job, tmp_path / "inbox", [make_phase(MINUTE, MINUTE + 1)])
    assert_same_rows(
        job.result().collect(),
        [(10, 0, 2 * MINUTE, 3, 3), (10, 3 * MINUTE + 1, 3 * MINUTE + 1, 1, 1)],
    )


def test_stale_upsert_does_not_restore_deleted_row(spark, tmp_path):
    job = FeedUpsert(spark, str(tmp_path / "job"))
    write_and_process_batch(
        job,
        tmp_path / "inbox",
        [
            make_change(5, "delete", make_phase(0, 1)),
            make_change(9, "probe", make_phase(0, 1)),
        ],
        CHANGE_SCHEMA,
    )
    write_and_process_batch(
        job,
        tmp_path / "inbox",
        [
            make_change(4, "upsert", make_phase(0, 1)),
            make_change(3, "upsert", make_phase(1, 2)),
        ],
        CHANGE_SCHEMA,
    )
    write_and_process_batch(
        job,
        tmp_path / "inbox",
        [make_change(9, "probe", make_phase(0, 1))] * 2,
        CHANGE_SCHEMA,
    )
    assert [row.asDict() for row in job.result().collect()] == [
        {"change_id": 3, **make_phase(1, 2, [1], [10])}
    ]
    assert [row.op for row in job.set_aside.read().collect()] == ["probe"]


def test_hourly_activity_includes_late_phases_and_ignores_duplicates(spark, tmp_path):
    job = HourlyActivity(spark, str(tmp_path / "job"))
    write_and_process_batch(
        job,
        tmp_path / "inbox",
        [make_phase(0, 5), make_phase(900 * HOUR, 900 * HOUR + 1)],
    )
    write_and_process_batch(job, tmp_path / "inbox", [make_phase(0, 5, duration=None)])
    write_and_process_batch(
        job, tmp_path / "inbox", [make_phase(0, 5), make_phase(5, 12)]
    )
    assert_same_rows(
        job.result().collect(),
        [(0, "active", 2, 12, 7), (900 * HOUR, "active", 1, 1, 1)],
    )


def test_top_k_evicts_job_when_its_total_decreases(spark, tmp_path):
    job = TopJobs(spark, str(tmp_path / "job"), k=1)
    write_and_process_batch(
        job,
        tmp_path / "inbox",
        [make_phase(0, 9, jobs=[1]), make_phase(0, 5, jobs=[2])],
    )
    assert_same_rows(job.result().collect(), [(1, 1, 9)])
    write_and_process_batch(job, tmp_path / "inbox", [make_phase(9, 1, jobs=[1])])
    assert_same_rows(job.result().collect(), [(1, 2, 5)])


def test_top_k_stays_exact_when_reserve_is_exhausted(spark, tmp_path):
    rng, totals, job = (
        random.Random(3),
        {},
        TopJobs(spark, str(tmp_path), k=2, reserve=1),
    )
    for batch_id, job_ids in enumerate([range(9), None, [8], None, range(4)]):
        ranked_ids = sorted(totals, key=lambda job_id: (-totals[job_id], job_id))
        updates = (
            {job_id: rng.randrange(4) for job_id in job_ids}
            if job_ids
            else dict.fromkeys(ranked_ids[:2], -batch_id)
        )
        job.write_batch(
            create_dataframe(
                spark, list(updates.items()), "job_id bigint, total_duration bigint"
            ),
            batch_id,
        )
        totals = {**totals, **updates}
        expected = sorted(totals.items(), key=lambda entry: (-entry[1], entry[0]))[:2]
        assert [row[1:] for row in sorted(job.result().collect())] == expected


def test_session_spans_day_and_partition_boundaries(spark, tmp_path):
    job = JobSessions(spark, str(tmp_path / "job"), days_per_part=1)
    write_and_process_batch(
        job,
        tmp_path / "inbox",
        [
            make_phase(start, start + 1)
            for start in (DAY - 1, DAY + 2 * MINUTE - 1, 2 * DAY)
        ],
    )
    write_and_process_batch(
        job, tmp_path / "inbox", [make_phase(DAY + MINUTE - 1, DAY + MINUTE)]
    )
    assert_same_rows(
        job.result().collect(),
        [(10, DAY - 1, DAY + 2 * MINUTE - 1, 3, 3), (10, 2 * DAY, 2 * DAY, 1, 1)],
    )


@pytest.mark.parametrize("job_type", [HourlyActivity, JobSessions])
def test_batch_reads_are_bounded_and_late_row_reads_only_its_partition(
    spark, tmp_path, monkeypatch, job_type
):
    job = job_type(spark, str(tmp_path), days_per_part=1)
    read_folders = Versions._read_folders
    read_paths = []
    monkeypatch.setattr(
        Versions,
        "_read_folders",
        lambda self, paths: read_paths.extend(paths) or read_folders(self, paths),
    )
    batches = [
        [0, DAY, 2 * DAY],
        *([3 * DAY + hour * HOUR] for hour in range(7)),
        [0, 4 * DAY],
    ]
    for batch_id, start_times in enumerate(batches):
        read_paths.clear()
        job.write_batch(
            job.prepare(
                create_dataframe(
                    spark, [make_phase(start, start + 1) for start in start_times]
                )
            ),
            batch_id,
        )
        segment_paths = {path for path in read_paths if "part=" in path}
        assert len(segment_paths) <= 3
    assert [path.rpartition("/")[2] for path in segment_paths] == ["part=0"]
    assert job.result().count() == 11

"""Tests for publishing, slicing and archiving the trace, including failures and reruns. Uses synthetic data."""

import json
from datetime import date

import pytest

from phaselens.functions.instants import DAY
from phaselens.maintenance import publishing
from phaselens.maintenance.archive import TraceArchive
from phaselens.maintenance.publishing import FullTrace, ReconciliationError
from phaselens.maintenance.slicing import write_slices
from phaselens.schema import CHANGE_SCHEMA, TRACE_LINE_SCHEMA
from tests.compare import assert_same_rows, executed_plan
from tests.made_up import (
    HEADER,
    make_change,
    create_dataframe,
    build_trace_line_records,
    make_phase,
)


def test_version_is_published_only_after_reconciliation_passes(
    spark, tmp_path, monkeypatch
):
    stored_phases = [
        make_phase(0, 1),
        make_phase(1, 2),
        make_phase(2, 3),
        make_phase(DAY, DAY + 5, [-1]),
        make_phase(DAY, DAY + 5, duration=None),
    ]
    lines = create_dataframe(
        spark,
        build_trace_line_records(
            b=["1;2;70;1;1;5;1;d;1"], a=["junk", "1;2;7;1;1;5;1;d;1"]
        ),
        TRACE_LINE_SCHEMA,
    )
    changes = [
        make_change(1, "upsert", make_phase(0, 1, duration=30)),
        make_change(2, "delete", make_phase(2, 3)),
    ]
    feed = create_dataframe(
        spark, [*changes, make_change(3, "probe", make_phase(0, 1))], CHANGE_SCHEMA
    )
    trace = FullTrace(spark, str(tmp_path))
    assert_same_rows(
        trace.publish(create_dataframe(spark, stored_phases), lines, feed).collect(),
        [
            (date(1970, 1, 1), 7, 1, 1, 0, 1, 4, 37, 0),
            (date(1970, 1, 2), 2, 0, 0, 1, 0, 1, 0, 5),
        ],
    )
    quarantine = spark.read.schema("reason string").parquet(
        f"{trace.path(0)}/quarantine/*"
    )
    assert_same_rows(quarantine.collect(), [("short",), ("unknown_op",)])
    assert "PartitionFilters: [isnotnull(day" in executed_plan(
        trace.read(date(1970, 1, 2))
    )

    published_rows = [(30, "feed"), (7, "text"), (5, "store")]
    extended_phases = create_dataframe(spark, [*stored_phases, make_phase(9, 11)])
    with monkeypatch.context() as patch, pytest.raises(
        ReconciliationError, match="1970-01-01"
    ):
        original_account = publishing._account
        patch.setattr(
            publishing,
            "_account",
            lambda df: original_account(df.filter("start_us != 9")),
        )
        trace.publish(extended_phases, lines, feed)
    assert_same_rows(
        trace.read().select("duration", "source").collect(), published_rows
    )
    trace.publish(extended_phases, lines, feed)
    assert_same_rows(
        trace.read().select("duration", "source").collect(),
        [*published_rows, (2, "store")],
    )


@pytest.mark.parametrize(
    "fault",
    [lambda df: df.filter("start_us != 9"), lambda df: df.replace(2, 3, "duration")],
    ids=["lost", "changed"],
)
def test_version_is_not_published_if_phases_are_corrupted_during_write(
    spark, tmp_path, monkeypatch, fault
):
    trace = FullTrace(spark, str(tmp_path))
    original_staged_table = publishing.staged_table
    monkeypatch.setattr(
        publishing,
        "staged_table",
        lambda df, *args: original_staged_table(fault(df), *args),
    )
    with pytest.raises(ReconciliationError, match="lost or changed"):
        trace.publish(
            create_dataframe(spark, [make_phase(0, 1), make_phase(9, 11)]),
            create_dataframe(spark, [], TRACE_LINE_SCHEMA),
            create_dataframe(spark, [], CHANGE_SCHEMA),
        )
    assert trace.read().isEmpty()


def test_reconciliation_handles_null_keys_duplicates_and_delete_only_days(
    spark, tmp_path
):
    stored_phases = [
        make_phase(0, 4, start_us=None),
        make_phase(-5, -9, None, None, duration=None),
        make_phase(DAY, DAY + 1),
    ] * 2
    lines = create_dataframe(spark, [], TRACE_LINE_SCHEMA)
    feed = create_dataframe(
        spark, [make_change(1, "delete", make_phase(DAY, DAY + 1))] * 2, CHANGE_SCHEMA
    )
    trace = FullTrace(spark, str(tmp_path / "trace[1]"))
    assert_same_rows(
        trace.publish(create_dataframe(spark, stored_phases), lines, feed).collect(),
        [
            (None, 2, 0, 0, 1, 0, 1, 4, 0),
            (date(1969, 12, 31), 2, 0, 0, 1, 0, 1, 0, 0),
            (date(1970, 1, 2), 4, 0, 0, 0, 1, 3, 0, 0),
        ],
    )
    assert_same_rows(
        trace.read().drop("source", "day").collect(),
        create_dataframe(spark, stored_phases[:2]).collect(),
    )

    reconciliation = trace.publish(create_dataframe(spark, []), lines, feed)
    assert_same_rows(
        reconciliation.collect(), [(date(1970, 1, 2), 2, 0, 0, 0, 1, 1, 0, 0)]
    )
    assert trace.read().isEmpty()


def test_slices_contain_valid_lines_in_time_order(large_data_spark, tmp_path):
    valid_lines = [f"{start};{start + 1};1;1;1;5;1;é;1" for start in range(100, 400)]
    records = build_trace_line_records(
        odd=[HEADER, *valid_lines[::-2], ""], even=[*valid_lines[::2], "junk"]
    )
    lines = create_dataframe(large_data_spark, records, TRACE_LINE_SCHEMA)
    output_dir = tmp_path / "slices"
    slices = sorted(write_slices(lines, str(output_dir), slice_bytes=2500).collect())
    assert [tuple(row) for row in slices] == [
        (0, 109, 2507, 100, 208, "even", 1),
        (1, 109, 2507, 209, 317, "odd", 97),
        (2, 82, 1886, 318, 399, "even", 110),
    ]
    assert (
        "".join(
            file.read_text() for file in sorted(output_dir.glob("slice=*/part-*"))
        ).splitlines()
        == valid_lines
    )
    assert json.loads((output_dir / "_summary.json").read_text()) == {"n_malformed": 1}
    with pytest.raises(FileExistsError):
        write_slices(lines, str(output_dir), slice_bytes=5 << 30)
    with pytest.raises(ValueError, match="positive"):
        write_slices(lines, str(tmp_path / "other"), slice_bytes=0)


def test_incremental_archiving_preserves_rows_and_totals_after_failure(
    spark, tmp_path, monkeypatch
):
    end_times = [DAY, DAY, 40 * DAY, 40 * DAY + 1, 90 * DAY]
    phases = create_dataframe(spark, [make_phase(end - 2, end) for end in end_times])
    archive = TraceArchive(spark, str(tmp_path))

    def get_active_totals() -> tuple:
        return tuple(archive.totals().filter("kind = 'active'").first()[2:])

    for _ in range(2):
        archive.retire(DAY, phases)
    assert archive.live.next_version() == 1 and get_active_totals() == (4, 6, 10)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(archive.summaries, "write", lambda *_: 1 / 0)
        archive.retire(40 * DAY)
    assert get_active_totals() == (4, 6, 10)
    archive.retire(50 * DAY)
    assert get_active_totals() == (8, 2, 10)
    assert_same_rows(
        archive.archive.read().union(archive.live_phases()).collect(), phases.collect()
    )
    assert all("version=0" in file for file in archive.live_phases().inputFiles())
    assert not any("/archive/" in file for file in archive.totals().inputFiles())
    with pytest.raises(ValueError, match="different trace"):
        archive.retire(60 * DAY, phases.distinct())

"""Tests for the report job, using a synthetic trace with hand-computed expected results."""

import json
from pathlib import Path

import pytest

from phaselens.plans.reports import run_all_reports
from phaselens.reports.catalog import QUESTIONS, REPORTS
from phaselens.reports.runner import (
    SUMMARY_FILE,
    ReportOptions,
    answer_questions,
    quarantine_table,
)
from phaselens.schema import TRACE_LINE_SCHEMA
from phaselens.sources.trace_text import MalformedTraceError, parse_phases
from tests.compare import assert_same_rows
from tests.made_up import (
    HEADER,
    create_dataframe,
    build_trace_line_records,
    make_phase,
    write_tables,
)

TRACE = """\
0;100;100;-1;0;-1;0;0;1
100;1100;1000;1;1;10;1;0;1
1100;6100;5000;1;1;10,11;2;0;1
6100;6150;50;1;1;11;1;0;1
6150;31150;25000;1;1;12;1;0;1
31150;31150;0;-1;0;-1;0;0;1
31150;33150;2000;2;1;10;1;0;1
33150;41150;8000;1,2,3,4;4;10,12;2;0;1
41150;42050;900;-1;0;-1;0;0;1
42050;46050;4000;4,3,2,01,21;5;13,14;2;0;1
46050;49050;3000;11,12,13,14;4;15;1;0;1
49050;51000;1950;1,2,3;3;20,21,22,23,24,25,26,27,28,29;10;0;1
51000;20000051000;20000000000;-1;0;-1;0;0;1
20000051000;40000051001;20000000001;-1;0;-1;0;0;1""".splitlines()

LINES = build_trace_line_records(
    head=[HEADER, *TRACE[:9], "", "cut;off"], tail=[*TRACE[9:11], HEADER, *TRACE[11:]]
)
EXPORT_FOLDER = "7_phases_with_patterns_1_2_3_4"


def read_output_lines(folder: Path) -> list[str]:
    (file,) = folder.glob("part-*")
    return file.read_text().splitlines()


@pytest.fixture
def lines(spark):
    return create_dataframe(spark, LINES, TRACE_LINE_SCHEMA)


@pytest.fixture(scope="module")
def full_run(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("reports")
    data_dir = write_tables(tmp_path_factory.mktemp("data"), phase_lines=LINES)
    return root, {
        row.report: row for row in run_all_reports(spark, data_dir, str(root)).collect()
    }


def test_full_run_writes_eleven_report_folders_with_expected_counts(full_run):
    root, outputs = full_run
    n_phases = {report: 9 for report in ("1a", "2", "3", "4a", "4b", "6a", "6b")} | {
        "1b": 5,
        "5": 5,
        "1c": 5,
        "7": 2,
    }
    assert {report: row.n_phases for report, row in outputs.items()} == n_phases
    assert {row.folder for row in outputs.values()} == {
        folder.name for folder in root.glob("[!_.]*")
    }
    for row in outputs.values():
        assert row.n_lines == sum(
            len(file.read_text().splitlines())
            for file in (root / row.folder).glob("part-*")
        )
        assert (
            json.loads((root / row.folder / SUMMARY_FILE).read_text())["n_malformed"]
            == 1
        )


@pytest.mark.parametrize(
    "report, heading, figures, counts",
    [
        (
            "1a",
            "9 of 14 phases",
            "50 2000 3000 8000 25000 5555.555555556",
            {1: 1, 3: 5, 4: 2, 6: 1},
        ),
        (
            "1b",
            "5 of 14 phases",
            "0 900 900 20000000001 20000000001 8000000200.2",
            {0: 1, 2: 2, 14: 1},
        ),
        (
            "1c",
            "pattern 1: 4 phases",
            "50 1000 3000 25000 25000 7762.5",
            {1: 1, 3: 1, 4: 1, 6: 1},
        ),
        (
            "1c",
            "pattern 2: 1 phases",
            "2000 undefined 2000 undefined 2000 2000",
            {3: 1},
        ),
        ("2", "9 phases", "1 1 1 4 5 2.333333333", {1: 5, 3: 1, 4: 2, 5: 1}),
        ("3", "9 phases", "1 1 1 2 10 2.333333333", {0: 8, 1: 1}),
        (
            "4a",
            "16 jobs",
            "1950 1950 1950 4000 33000 5284.375",
            {3: 13, 4: 1, 5: 1, 6: 1},
        ),
    ],
)
def test_distribution_reports(full_run, report, heading, figures, counts):
    root, outputs = full_run
    report_lines = read_output_lines(root / outputs[report].folder)
    values = [
        line.split(": ")[1]
        for line in report_lines[report_lines.index(heading) + 1 :][:21]
    ]
    assert values[:6] == figures.split()
    assert {
        bucket: int(count) for bucket, count in enumerate(values[6:]) if count != "0"
    } == counts


def test_ranking_and_share_reports(full_run):
    root, outputs = full_run
    report_lines = {
        report: read_output_lines(root / outputs[report].folder)[1:]
        for report in ("4b", "5", "6a", "6b")
    }
    assert report_lines["4b"][0::3] == [
        "1. job 12: 33000",
        "4. job 13: 4000",
        "7. job 20: 1950",
        "10. job 23: 1950",
    ]
    assert report_lines["5"] == ["idle: 40000001001"]
    assert report_lines["6a"][2] == "pattern 1 alone: 31050 of 50000 (62.1 %)"
    assert report_lines["6a"][3] == "pattern 1 concurrent: 13950 of 50000 (27.9 %)"
    assert len(report_lines["6a"]) == 44
    assert report_lines["6b"][0::5] == [
        "1. pattern 1: 90 %",
        "6. tied patterns 11,12,13,14: 6 %",
    ]


def test_single_file_export_preserves_raw_fields_and_order(lines, tmp_path):
    answer_questions(
        lines,
        ["7"],
        str(tmp_path),
        ReportOptions(patterns=(1, 2, 3, 4), single_file=True),
    )
    assert read_output_lines(tmp_path / EXPORT_FOLDER) == [
        "(33150/41150,8000/1,2,3,4/4/10,12/2/0/1)",
        "(42050/46050,4000/4,3,2,01,21/5/13,14/2/0/1)",
    ]


def test_export_and_quarantine_keep_duplicates_without_line_numbers(spark, tmp_path):
    lines_df = create_dataframe(
        spark,
        [("trace", None, line) for line in [TRACE[7], "junk"] * 20],
        TRACE_LINE_SCHEMA,
    ).coalesce(2)
    output = answer_questions(
        lines_df, ["7"], str(tmp_path), ReportOptions(patterns=(1, 2, 3, 4))
    ).first()
    assert (
        output.n_lines
        == output.n_phases
        == quarantine_table(spark, str(tmp_path)).read().count()
        == 20
    )


def test_invalid_lines_are_quarantined_with_reason(spark, tmp_path):
    miscounted_line = "0;5;5;1,2;1;10;1;0;1"
    lines_df = create_dataframe(
        spark,
        build_trace_line_records(trace=[HEADER, TRACE[1], miscounted_line, "0;5"]),
        TRACE_LINE_SCHEMA,
    )
    assert answer_questions(lines_df, ["1c"], str(tmp_path)).first().n_phases == 1
    assert_same_rows(
        quarantine_table(spark, str(tmp_path)).read().collect(),
        [
            ("trace", 3, miscounted_line, "miscounted_patterns"),
            ("trace", 4, "0;5", "short"),
        ],
    )


@pytest.mark.parametrize(
    "questions, options, error, message",
    [
        (
            ["5", "8"],
            ReportOptions(),
            ValueError,
            "'8'; valid questions are 1a, 1b, 1c, 2, 3, 4, 5, 6, 7",
        ),
        ([], ReportOptions(), ValueError, "no question"),
        (list(QUESTIONS), ReportOptions(patterns=(1, 2, 3)), ValueError, "exactly 4"),
        (["5"], ReportOptions(strict=True), MalformedTraceError, "head, line 12"),
    ],
)
def test_failed_validation_writes_no_output(
    lines, tmp_path, questions, options, error, message
):
    with pytest.raises(error, match=message):
        answer_questions(lines, questions, str(tmp_path), options)
    assert not list(tmp_path.iterdir())


def test_existing_output_folder_is_not_overwritten(lines, tmp_path):
    (tmp_path / "6b_top_patterns").mkdir()
    with pytest.raises(FileExistsError, match="6b_top_patterns"):
        answer_questions(lines, ["5", "6"], str(tmp_path))
    assert [folder.name for folder in tmp_path.iterdir()] == ["6b_top_patterns"]


def test_resume_skips_completed_reports_and_reruns_incomplete_reports(lines, tmp_path):
    answer_questions(lines, ["5"], str(tmp_path))
    mtimes_before = {
        file: file.stat().st_mtime_ns
        for file in (tmp_path / "5_total_idle_time").iterdir()
    }
    (tmp_path / "6b_top_patterns").mkdir()
    (tmp_path / "6b_top_patterns" / "part-00000").write_text("half a li")

    outputs_df = answer_questions(
        lines, ["5", "6"], str(tmp_path), ReportOptions(resume=True)
    )

    assert_same_rows(
        outputs_df.select("report", "n_lines").collect(),
        [("5", 2), ("6a", 45), ("6b", 8)],
    )
    assert {
        file: file.stat().st_mtime_ns
        for file in (tmp_path / "5_total_idle_time").iterdir()
    } == mtimes_before
    assert [read_output_lines(folder) for folder in tmp_path.glob(".unfinished-*")] == [
        ["half a li"]
    ]


def test_resumed_run_matches_uninterrupted_run(spark, tmp_path):
    lines_df = create_dataframe(
        spark,
        [*LINES, *build_trace_line_records(miscounted=["0;5;5;1,2;1;10;1;0;1"])],
        TRACE_LINE_SCHEMA,
    )
    options = ReportOptions(patterns=(1, 2, 3, 4), resume=True)
    results = []
    for root, partial_runs in {
        tmp_path / "whole": [],
        tmp_path / "stopped": [["7"], ["5"]],
    }.items():
        for questions in [*partial_runs, ["1c", "5", "7"]]:
            answer_questions(lines_df, questions, str(root), options)
        metadata = {
            file.relative_to(root).parts[0]: json.loads(file.read_text())
            for file in root.rglob("_*.json")
        }
        results.append(
            (metadata, sorted(quarantine_table(spark, str(root)).read().collect()))
        )
    metadata, quarantined_rows = results[0]
    assert results[0] == results[1] and len(quarantined_rows) == 2
    assert [metadata[name]["n_set_aside"] for name in sorted(metadata)[:3]] == [2, 1, 1]


@pytest.mark.parametrize("question", ["5", "6", "7"])
def test_resume_rejects_different_trace(spark, lines, tmp_path, question):
    answer_questions(lines, ["5"], str(tmp_path))
    paths_before = set(tmp_path.rglob("*"))
    modified_df = lines.replace(TRACE[0], TRACE[0].replace("100", "101"))
    with pytest.raises(ValueError, match="different trace"):
        answer_questions(
            modified_df,
            [question],
            str(tmp_path),
            ReportOptions(patterns=(1, 2, 3, 4), resume=True),
        )
    assert set(tmp_path.rglob("*")) == paths_before


def test_pattern_ties_use_exact_durations_not_summed_percentages(spark):
    phases_df = create_dataframe(
        spark,
        [
            make_phase(0, 1, [1]),
            make_phase(0, 2, [1, 2]),
            make_phase(0, 1, [2, 3]),
            make_phase(0, 2, [4]),
        ],
    )
    assert tuple(REPORTS["6b"].result(phases_df).filter("rank = 1").first()) == (
        1,
        "1,2",
        True,
        50.0,
    )


def test_shares_are_null_without_active_time(lines):
    shares_df = REPORTS["6a"].result(parse_phases(lines).filter("npatterns = 0"))
    assert_same_rows(
        shares_df.collect(), [(pattern, 0, 0, 0, None, None) for pattern in range(22)]
    )

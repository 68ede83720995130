"""Test the CLI on a small synthetic trace file."""

import pytest

from phaselens.cli import main
from phaselens.schema import PHASE_SCHEMA
from tests.made_up import HEADER, make_phase, write_parquet


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("phaselens.cli.build_session", lambda: spark)


@pytest.fixture
def trace(tmp_path):
    path = tmp_path / "trace.csv"
    path.write_text(
        "\n".join(
            [
                HEADER,
                "0;7;7;-1;0;-1;0;d;1",
                "7;9",
                "0;7;7;-1;0;-1;0;d;1",
                "7;9;2;4,3,2,1;4;5;1;d;1",
            ]
        )
    )
    return str(path)


def test_report_requires_resume_when_output_exists(trace, tmp_path, capsys):
    command = [
        *"report 5 7 --patterns 4 3 2 1".split(),
        "--input",
        trace,
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(command) == 0
    assert "7_phases_with_patterns_4_3_2_1" in capsys.readouterr().out
    assert (
        next((tmp_path / "out" / "5_total_idle_time").glob("part-*"))
        .read_text()
        .endswith("idle: 14\n")
    )
    assert main(command) == 1
    assert "refusing to overwrite" in capsys.readouterr().err
    assert main([*command, "--resume"]) == 0


@pytest.mark.parametrize(
    "question, message",
    [("1d", "valid questions are 1a, 1b"), ("7", "exactly 4 pattern ids")],
)
def test_validates_arguments_before_reading_input(tmp_path, capsys, question, message):
    assert (
        main(
            [
                "report",
                question,
                "--input",
                str(tmp_path / "missing"),
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert message in capsys.readouterr().err


def test_strict_audit_reports_file_and_line(trace, capsys):
    assert main(["audit", "--input", trace]) == 0
    assert main(["audit", "--strict", "--input", trace]) == 1
    assert "trace.csv, line 3" in capsys.readouterr().err


def test_saved_audit_includes_all_input_files(spark, tmp_path):
    for index in range(60):
        (tmp_path / f"{index}.csv").write_text(HEADER)
    assert (
        main(
            [
                "audit",
                "--input",
                str(tmp_path / "*.csv"),
                "--save",
                str(tmp_path / "audit"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 60


def test_combine_then_load(spark, trace, tmp_path):
    assert main(["combine", "--input", trace, "--output", str(tmp_path / "text")]) == 0
    assert (
        main(
            [
                "load",
                "--input",
                str(tmp_path / "text"),
                "--output",
                str(tmp_path / "store"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "store" / "phases")).count() == 2


def test_stream_resumes_after_restart(tmp_path, capsys):
    for index, duration in enumerate([1200, 34]):
        write_parquet(
            tmp_path / "inbox" / f"{index}.parquet",
            [make_phase(0, duration)],
            PHASE_SCHEMA,
        )
        assert (
            main(
                [
                    "stream",
                    "top_jobs",
                    "--watch",
                    str(tmp_path / "inbox"),
                    "--output",
                    str(tmp_path / "job"),
                ]
            )
            == 0
        )
    assert "|1234 " in capsys.readouterr().out


def test_named_queries_can_be_listed_and_saved(spark, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "weekday_hour_load" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "weekday_hour_load",
                "--data",
                small_dir,
                "--save",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 168

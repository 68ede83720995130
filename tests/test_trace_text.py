"""Tests for reading and parsing trace text. All input lines, including malformed ones, are synthetic."""

import gzip
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from phaselens.functions.trace_line import format_trace_line
from phaselens.schema import ORIGIN_SCHEMA, TRACE_LINE_SCHEMA
from phaselens.sources import trace_text
from phaselens.sources.tables import read_phase_lines
from tests.compare import assert_same_rows
from tests.made_up import HEADER, create_dataframe, build_trace_line_records

VALID_LINE = "0;10;10;1,2;2;5;1;d;1"


def create_trace_lines_df(spark, lines):
    return create_dataframe(
        spark, build_trace_line_records(trace=lines), TRACE_LINE_SCHEMA
    )


def get_line_kinds(spark, lines):
    return [
        row.kind
        for row in sorted(
            trace_text.classify_lines(create_trace_lines_df(spark, lines)).collect()
        )
    ]


def expected_kind(line):
    if line is None or not line.strip(" "):
        return "blank"
    fields = line.split(";")
    if fields[3:4] == ["phases"]:
        return "header"
    if len(fields) < 9:
        return "short"
    tokens_by_bits = {
        63: [*fields[:3], *filter(None, fields[5].split(","))],
        31: [*fields[4:9:2], *filter(None, fields[3].split(","))],
    }
    for bits, tokens in tokens_by_bits.items():
        if not all(
            re.fullmatch("-?[0-9]+", token) and -(2**bits) <= int(token) < 2**bits
            for token in tokens
        ):
            return "bad_number"
    return "phase"


def test_classifies_each_line_kind(spark):
    cases = {
        None: "blank",
        "": "blank",
        "   ": "blank",
        "\t": "short",
        HEADER: "header",
        ";;;phases": "header",
        "phases": "short",
        "0;10;10;1;1;5;1;d": "short",
        ";;;;;;;;": "bad_number",
        "0;10;1.5;1;1;5;1;d;1": "bad_number",
        VALID_LINE: "phase",
        VALID_LINE + ";anything; at all": "phase",
        VALID_LINE + "\n": "bad_number",
        "0;10;10;;0;,,;0;;0": "phase",
    }
    assert get_line_kinds(spark, list(cases)) == list(cases.values())


def test_accepts_numbers_only_within_integer_type_bounds(spark):
    boundary_values = [
        2**bits + sign * 10**power
        for bits in (31, 63)
        for sign in (-1, 0, 1)
        for power in range(20)
    ]
    tokens = [
        f"{sign}{zeros}{abs(number)}"
        for number in boundary_values
        for sign in ("", "-")
        for zeros in ("", "0" * 25)
    ]
    lines = [
        line
        for token in tokens
        for line in (
            f"{token};1;1;1;1;{token};1;d;1",
            f"1;1;1;2,{token},3;1;1;1;d;{token}",
        )
    ]
    assert get_line_kinds(spark, lines) == list(map(expected_kind, lines))


FIELD_STRATEGY = st.one_of(
    *[st.integers(-2, 30).map(str)] * 8,
    st.text("01-,+ .é", max_size=4),
    st.just("phases"),
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(FIELD_STRATEGY, min_size=8, max_size=11).map(";".join),
        min_size=20,
        max_size=60,
    )
)
def test_line_classification_matches_reference_implementation(spark, lines):
    assert get_line_kinds(spark, lines) == list(map(expected_kind, lines))


def test_parsing_casts_fields_and_drops_empty_list_entries(spark):
    lines_df = create_trace_lines_df(
        spark, [HEADER, "-01;002;-0;01,,11,;2;,4300000000;1;,07,x;1;more"]
    )
    (row,) = trace_text.parse_phases(lines_df).collect()
    assert tuple(row) == (
        "trace",
        2,
        -1,
        2,
        0,
        [1, 11],
        2,
        [4300000000],
        1,
        ["07", "x"],
        1,
    )


def test_parses_long_lists_without_truncation(spark):
    jobs = ",".join(map(str, range(200_000)))
    lines = [
        f"0;1;1;1;1;{jobs};1;d;1",
        f"0;1;1;1;1;{jobs},{2**63 - 1};1;d;1",
        f"0;1;1;1;1;{jobs},x;1;d;1",
    ]
    sizes = (
        trace_text.parse_phases(create_trace_lines_df(spark, lines))
        .selectExpr("size(jobs)")
        .collect()
    )
    assert_same_rows(sizes, [(200_000,), (200_001,)])


def test_format_and_parse_round_trip(spark, small_dir):
    phases_df = trace_text.parse_phases(read_phase_lines(spark, small_dir))
    reparsed_df = trace_text.parse_phases(
        phases_df.select(*ORIGIN_SCHEMA.names, format_trace_line())
    )
    assert_same_rows(reparsed_df.collect(), phases_df.collect())


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    lines = [
        "" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 2001)
    ]
    (tmp_path / "plain.csv").write_text("\r\n".join(lines))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        rows = trace_text.read_trace_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (name, line_no, line)
        for name in ("plain.csv", "packed.csv.gz")
        for line_no, line in enumerate(lines, 1)
    ]
    assert_same_rows(
        [(row.file_name.split("/")[-1], row.line_no, row.line) for row in rows],
        expected,
    )


def test_strict_mode_reports_first_malformed_line(spark):
    trace_text.require_well_formed(
        trace_text.classify_lines(
            create_trace_lines_df(spark, [HEADER, "", VALID_LINE])
        )
    )
    with pytest.raises(trace_text.MalformedTraceError, match="trace, line 2: short"):
        trace_text.require_well_formed(
            trace_text.classify_lines(
                create_trace_lines_df(spark, [VALID_LINE, "0;1", "x" + VALID_LINE])
            )
        )

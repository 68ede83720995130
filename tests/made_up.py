"""Synthetic test data, including deliberately corrupted rows and text."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phaselens import schema
from phaselens.functions.instants import DAY, HOUR, MINUTE, SECOND

HEADER = "start;end;duration;phases;nphases;jobs;njobs;days;ndays"

SCHEMAS = {
    "phase_lines": schema.TRACE_LINE_SCHEMA,
    "phases": schema.PHASE_SCHEMA,
    "phase_feed": schema.CHANGE_SCHEMA,
    "batch_jobs": schema.BATCH_JOB_SCHEMA,
    "io_patterns": schema.IO_PATTERN_SCHEMA,
    "pattern_searches": schema.PATTERN_SEARCH_SCHEMA,
}


def make_phase(
    start_us: int, end_us: int, patterns=(1,), jobs=(10,), **overrides
) -> dict:
    """Build an internally consistent phase record, then apply `overrides`."""
    row = {
        "start_us": start_us,
        "end_us": end_us,
        "duration": end_us - start_us,
        "patterns": patterns,
        "jobs": jobs,
    }
    return (
        row
        | {
            "npatterns": len(patterns or ()),
            "njobs": len(jobs or ()),
            "days": ["0"],
            "ndays": 1,
        }
        | overrides
    )


def make_change(change_id: int, op: str | None, row: dict) -> dict:
    return {"change_id": change_id, "op": op, **row}


def build_trace_line_records(**files: list) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def create_dataframe(
    spark: SparkSession,
    rows: list,
    table_schema: StructType | str = schema.PHASE_SCHEMA,
) -> DataFrame:
    """Create a DataFrame from a list of dicts or tuples."""
    table_schema = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    return spark.createDataFrame(_to_arrow_table(rows, table_schema), table_schema)


def write_parquet(path: Path, rows: list, table_schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, table_schema), path)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    for name, table_schema in SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), table_schema)
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate a few hundred phases and related tables with ties, boundary values, hot keys and invalid records."""
    rng = random.Random(seed)
    phases = _generate_phases(rng)
    directions = ["read", "write", "READ", None]
    targets = [
        None,
        [],
        [None],
        [1],
        [1, 1, None],
        [-1],
        [-1, 3],
        [1, 2, 3, 4],
        [65],
        [1, 65],
        [99],
        [22, 2],
        [20],
    ]
    return {
        "phases": phases,
        "phase_lines": _generate_trace_lines(rng, _generate_phases(rng)),
        "phase_feed": _generate_feed(rng, phases),
        "batch_jobs": _generate_jobs(rng, phases),
        "io_patterns": [
            {"pattern_id": pattern_id, "direction": directions[pattern_id % 4]}
            for pattern_id in (*range(1, 22), 65, 2**32 + 4)
        ],
        "pattern_searches": [
            {"search_id": search_id, "targets": target_ids}
            for search_id, target_ids in enumerate(targets * 2)
        ],
    }


def _to_arrow_table(rows: list, table_schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(table_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table_schema))


def _micros_to_datetime(timestamp_us: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=timestamp_us)


def _generate_phase(rng: random.Random, start_us: int, end_us: int) -> dict:
    edge_case_patterns = [
        None,
        [],
        [None],
        [None, 1],
        [3, 3],
        [3, -1],
        [-1, None],
        [-1, -1],
        [22, 2],
        [99],
        [-5],
        [1, 65],
    ]
    typical_patterns = [
        [-1],
        [-1],
        [1],
        [2],
        [4, 3, 2, 1],
        rng.sample([*range(20), 21], rng.randint(1, 5)),
    ]
    jobs = rng.sample(range(2**32, 2**32 + 60), rng.choice([1, 1, 1, 2, 2, 3]))
    jobs += rng.choice([[], [], [], [7], [7], [7, 7], [-1], [None]])
    if rng.random() < 0.12:
        jobs = rng.choice(
            [None, [], [-1], [None], rng.sample(range(2**32 + 40, 2**32 + 100), 30)]
        )
    row = make_phase(
        start_us,
        end_us,
        rng.choice(edge_case_patterns if rng.random() < 0.2 else typical_patterns),
        jobs,
    )
    for column, values in {
        "duration": (0, -7, 100),
        "npatterns": (0, 1, 22, 255),
        "njobs": (0, -3, 100_000),
    }.items():
        if rng.random() < 0.08:
            row[column] = rng.choice([None, *values])
    return row | {"days": rng.choice([["0"]] * 9 + [None, [], ["1", None]])}


def _generate_phases(rng: random.Random) -> list[dict]:
    durations = [
        -5,
        0,
        1,
        100,
        1000,
        99_999,
        100_000,
        SECOND,
        SECOND,
        MINUTE,
        10 * MINUTE,
    ]
    rare_durations = [20_000 * SECOND, 20_000 * SECOND + 1, HOUR, 2 * DAY]
    gaps = [0] * 8 + [-1, 1, SECOND, SECOND + 1, MINUTE - SECOND, HOUR]
    rows = []
    for day in (-9, -1, 0, 1, 2, 3, 4, 7, 11, 25, 30, 31, 32, 33, 34, 35, 36, 60):
        start_us = day * DAY - rng.choice([0, SECOND, 2 * MINUTE])
        for _ in range(90 if day == 33 else rng.randint(8, 16)):
            duration = rng.choice(rare_durations if rng.random() < 0.03 else durations)
            rows += [
                _generate_phase(rng, start_us, start_us + duration)
                for _ in range(rng.choice([1] * 9 + [2]))
            ]
            start_us += min(duration, HOUR) + rng.choice(gaps)
    rows += [
        _generate_phase(rng, 3 * DAY, 3 * DAY + duration) for duration in range(1, 40)
    ]
    rows += [
        _generate_phase(rng, 3 * DAY - duration, 3 * DAY) for duration in range(1, 20)
    ]
    rows += [
        make_phase(5 * DAY, 5 * DAY + 10, jobs=[7, *range(2**32 + 80, 2**32 + 380)])
    ]
    rows += (
        rng.sample(rows, 20)
        + [make_phase(DAY, DAY + SECOND, [1, 2, 3, 4], [7, 2**32])] * 60
    )
    rng.shuffle(rows)
    return rows


def _generate_trace_lines(rng: random.Random, phases: list[dict]) -> list[dict]:
    def format_field(value) -> str:
        return (
            ",".join(map(format_field, value))
            if isinstance(value, (list, tuple))
            else "" if value is None else str(value)
        )

    lines = [
        ";".join(format_field(row[name]) for name in schema.PHASE_SCHEMA.names)
        for row in phases
    ]
    lines += [
        None,
        "",
        "  ",
        "\t",
        HEADER,
        ";;;phases",
        "phases",
        ";;;;;;;;",
        ";;;;;;;",
        "1;2;1;1;1;5;1;0",
    ]
    lines += [
        "01;002;1;01,,2,03,4,;4;,05;1;a,,b;1;extra;1",
        "1;2;1;1,2,3,4;4;5;1;0;1;",
        '-0;9;9;-01;1;;0;"é;0',
    ]
    for bad_int in (
        "+1",
        " 1",
        "1 ",
        "1.0",
        "1e3",
        "-",
        "--1",
        "1-",
        "１",
        "2147483648",
        "9223372036854775808",
    ):
        lines += [f"1;2;1;1;{bad_int};5;1;0;1", f"1;2;1;1,{bad_int};1;5;1;0;1"]
        lines += [f"1;2;1;1;1;5,{bad_int};1;0;1", f"1;2;1;1;1;5;1;0;{bad_int}"]
    rng.shuffle(lines)
    files = {
        "b.csv": lines[:300],
        "B.csv": lines[280:400],
        "é.csv": lines[390:],
        "empty.csv": [HEADER, ""],
    }
    return build_trace_line_records(**files, junk=["not a trace"])


def _generate_feed(rng: random.Random, phases: list[dict]) -> list[dict]:
    keys = [(row["start_us"], row["end_us"]) for row in rng.sample(phases, 30)] + [
        (start_us, start_us + 5) for start_us in range(8)
    ]
    feed = []
    for change_id in rng.sample(range(1000), 110):
        row = _generate_phase(rng, *rng.choice(keys))
        delay = rng.choice([None, -5, HOUR, HOUR + 1, DAY, DAY + 1])
        row["received_at"] = (
            None if delay is None else _micros_to_datetime(row["end_us"] + delay)
        )
        feed.append(
            make_change(
                change_id,
                rng.choice(["upsert"] * 5 + ["delete"] * 3 + ["DELETE", "probe", None]),
                row,
            )
        )
    return feed + rng.choices(feed, k=40)


def _generate_jobs(rng: random.Random, phases: list[dict]) -> list[dict]:
    timestamps = [None] * 60 + [
        _micros_to_datetime(row[column])
        for row in phases
        for column in schema.PHASE_KEY
    ]
    jobs = [
        {
            "job_id": job_id,
            "user_name": rng.choice(["u1", "u2", None]),
            "project": rng.choice(["alpha", "ALPHA", "alpha ", None]),
            "queue": rng.choice(["short", None]),
            "app": rng.choice(["solver", "mesher", None]),
            "nodes": rng.choice([None, 0, 1, 64]),
            "wall_limit_s": rng.choice([None, 0, 3600]),
            "submitted_at": datetime(2025, rng.choice([4, 5]), 1, tzinfo=UTC),
            "started_at": rng.choice(timestamps),
            "ended_at": rng.choice(timestamps),
        }
        for job_id in (-1, 7, 8, *range(2**32 + 10, 2**32 + 90))
    ]
    return jobs + rng.choices(jobs, k=20)

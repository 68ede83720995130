"""Expressions for parsing, validating and formatting trace lines in a column named `line`.

A line contains the nine fields of `schema.PHASE_SCHEMA` in order, semicolon-delimited, with no quoting or
padding. Arrays are comma-separated. Empty array elements and fields after the ninth are ignored.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    rlike,
    split,
    when,
)
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType

from phaselens.functions.phase import join_with_commas
from phaselens.schema import PHASE_SCHEMA, PHASE_KEY

BLANK = "blank"
HEADER = "header"
SHORT = "short"
BAD_NUMBER = "bad_number"
WELL_FORMED = "phase"
MALFORMED = (SHORT, BAD_NUMBER)

# Value of the `patterns` field that identifies a header line.
HEADER_MARKER = "phases"

_MAX_VALUE_BY_TYPE = {IntegerType(): 2**31 - 1, LongType(): 2**63 - 1}


def classify_line() -> Column:
    """Classify the line as well-formed, blank, a header, too short, or containing an unparseable number."""
    # Nearly every line matches the fast-path regex, so the exact range check only runs on the rest.
    is_well_formed = rlike(
        "line", lit(_build_line_regex(_build_short_integer_regex))
    ) | rlike("line", lit(_build_line_regex(_build_bounded_integer_regex)))
    return (
        when(is_well_formed, WELL_FORMED)
        .when(expr("line IS NULL OR trim(line) = ''"), BLANK)
        .when(raw_field("patterns") == HEADER_MARKER, HEADER)
        .when(raw_field(PHASE_SCHEMA.names[-1]).isNull(), SHORT)
        .otherwise(BAD_NUMBER)
    )


def raw_field(name: str) -> Column:
    """Extract a field as a raw string, or null if the line has too few fields."""
    return expr(_build_field_sql(name, "line"))


def typed_field(name: str, line: str = "line") -> Column:
    """Extract a field from a well-formed line and cast it to its schema type. `line` is a SQL expression for the text."""
    data_type = PHASE_SCHEMA[name].dataType
    field_sql = _build_field_sql(name, line)
    if isinstance(data_type, ArrayType):
        field_sql = f"array_remove(split({field_sql}, ','), '')"
    return expr(f"try_cast({field_sql} AS {data_type.simpleString()}) AS {name}")


def format_export_line() -> Column:
    """Format a well-formed line as `(start/end,duration/patterns/npatterns/jobs/njobs/days/ndays)`."""
    start, end, *other_fields = map(raw_field, PHASE_SCHEMA.names)
    return concat(
        lit("("),
        concat_ws("/", start, end),
        lit(","),
        concat_ws("/", *other_fields),
        lit(")"),
    )


def parse_export_key() -> list[Column]:
    """Parse the phase's start and end timestamps from an exported line."""
    tokens = split("line", "[(/,]", len(PHASE_KEY) + 2)
    return [
        tokens[index].cast("bigint").alias(name)
        for index, name in enumerate(PHASE_KEY, start=1)
    ]


def format_trace_line() -> Column:
    """Serialize typed phase columns to a trace line. Nulls become empty fields."""
    string_fields = (
        (
            join_with_commas(field.name)
            if isinstance(field.dataType, ArrayType)
            else col(field.name).cast("string")
        )
        for field in PHASE_SCHEMA
    )
    return array_join(array(*string_fields), ";", "").alias("line")


def _build_field_sql(name: str, line: str) -> str:
    return f"get(split({line}, ';', {len(PHASE_SCHEMA) + 1}), {PHASE_SCHEMA.names.index(name)})"


def _build_line_regex(build_integer_regex: Callable[[int], str]) -> str:
    return (
        r"\A"
        + ";".join(
            _build_field_regex(field.dataType, build_integer_regex)
            for field in PHASE_SCHEMA
        )
        + r"(?:;|\z)"
    )


def _build_field_regex(
    data_type: DataType, build_integer_regex: Callable[[int], str]
) -> str:
    if not isinstance(data_type, ArrayType):
        return build_integer_regex(_MAX_VALUE_BY_TYPE[data_type])
    if data_type.elementType not in _MAX_VALUE_BY_TYPE:
        return "[^;]*"
    element_regex = (
        f"(?:{build_integer_regex(_MAX_VALUE_BY_TYPE[data_type.elementType])})?"
    )
    # Use a possessive quantifier to avoid a stack overflow on long arrays.
    return f"{element_regex}(?:,{element_regex})*+"


def _build_short_integer_regex(largest: int) -> str:
    """Build a regex matching integers with too few digits to overflow."""
    return rf"-?\d{{1,{len(str(largest)) - 1}}}"


def _build_bounded_integer_regex(largest: int) -> str:
    """Build a regex matching exactly the integers in [-largest - 1, largest], with any number of leading zeros."""
    digits = str(largest)
    below_max_regexes = [
        rf"{digits[:index]}[0-{int(digit) - 1}]\d{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    magnitude_regex = "|".join(
        [rf"\d{{1,{len(digits) - 1}}}", *below_max_regexes, digits]
    )
    return rf"(?>(?:-?0*(?:{magnitude_regex})|-0*{largest + 1})(?!\d))"

"""Predicates and projections over the columns of a phase.

Null arrays are treated as empty and null elements are ignored, so array predicates never return null.
"""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array_join, col, expr, when

from phaselens.schema import IDLE, NO_JOB

STATES = ("active", "idle")


def has_pattern(pattern: int) -> Column:
    """Check whether `patterns` contains the given pattern."""
    return expr(f"array_contains(patterns, {pattern:d}) <=> true")


def has_all_patterns(targets: Iterable[int]) -> Column:
    """Check whether `patterns` contains every target, in any order. Additional patterns are allowed."""
    required_patterns = sorted(set(targets))
    if not required_patterns:
        raise ValueError("give at least one pattern to search for")
    return reduce(and_, map(has_pattern, required_patterns))


def is_idle() -> Column:
    """Check whether the phase has the idle marker, which takes precedence over any other pattern ids."""
    return has_pattern(IDLE)


def is_active() -> Column:
    """Check that the phase is not marked idle. Phases with no patterns count as active."""
    return ~is_idle()


def is_active_with_duration() -> Column:
    """Check whether the phase is active and has a positive recorded duration that can be used as a weight."""
    return is_active() & expr("duration > 0")


def has_positive_span() -> Column:
    """Check whether the phase ends after it starts, so that its interval is non-empty."""
    return expr("end_us > start_us")


def state() -> Column:
    """Return the `state` column: 'idle' or 'active'."""
    return when(is_idle(), "idle").otherwise("active").alias("state")


def has_one_pattern_entry() -> Column:
    """Check whether `patterns` has exactly one element. Duplicate ids count separately."""
    # `array_compact` would be simpler, but it disables whole-stage codegen for the entire operator.
    occurs_once_sql = (
        "size(patterns) - size(array_remove(patterns, array_max(patterns))) = 1"
    )
    return expr(
        f"(array_min(patterns) = array_max(patterns) AND {occurs_once_sql}) IS TRUE"
    )


def has_pattern_count_one() -> Column:
    """Check whether `npatterns` is 1, regardless of the contents of `patterns`."""
    return expr("npatterns = 1")


def is_single_pattern() -> Column:
    """Check whether `npatterns` is 1 and `patterns` has exactly one element."""
    return has_pattern_count_one() & has_one_pattern_entry()


def is_miscounted_single_pattern() -> Column:
    """Check whether `npatterns` is 1 but `patterns` disagrees, so the phase can't be attributed to one pattern."""
    return has_pattern_count_one() & ~has_one_pattern_entry()


def has_pattern_alone(pattern: int) -> Column:
    """Check whether the given pattern is the only element of `patterns`."""
    return has_pattern(pattern) & has_one_pattern_entry()


def has_pattern_among_others(pattern: int) -> Column:
    """Check whether the given pattern is one of several elements of `patterns`."""
    return has_pattern(pattern) & ~has_one_pattern_entry()


def mode() -> Column:
    """Return the `mode` column: 'alone' if `patterns` has one element, otherwise 'concurrent'."""
    return when(has_one_pattern_entry(), "alone").otherwise("concurrent").alias("mode")


def sorted_distinct(column: str) -> Column:
    """Return the distinct non-null elements of an array in ascending order."""
    return expr(f"sort_array(array_except(coalesce({column}, array()), array(null)))")


def known_jobs() -> Column:
    """Return the phase's distinct job ids, excluding the placeholder for an unknown job."""
    return expr(f"array_except(coalesce(jobs, array()), array({NO_JOB}L, null))")


def join_with_commas(ids: Column | str) -> Column:
    """Join an array into a comma-separated string, preserving order and skipping nulls. A null array returns null."""
    column = col(ids) if isinstance(ids, str) else ids
    return array_join(column.cast("array<string>"), ",")


def percent(numerator: str, denominator: str) -> Column:
    """Return one SQL expression as a percentage of another, or null if the denominator is 0."""
    return expr(f"try_divide({numerator}, {denominator}) * 100")

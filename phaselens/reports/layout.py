"""Text formatting for reports. Each layout converts one result row into an array of lines."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_STATISTIC_LABELS = {
    "min_value": "minimum",
    "q1": "first quartile",
    "median": "median",
    "q3": "third quartile",
    "max_value": "maximum",
    "mean": "mean",
}


def profile(heading: str, *columns: str) -> Column:
    """Format one line per bucket, preceding the first with a heading built from `columns` and summary statistics."""
    header_lines = [_format_string_sql(heading, *columns)]
    header_lines += [
        _format_string_sql(f"  {label}: %s", _format_number_sql(name))
        for name, label in _STATISTIC_LABELS.items()
    ]
    bucket_line = _format_string_sql(
        "  from %s to %s: %d",
        _format_number_sql("lo"),
        _format_number_sql("hi"),
        "bucket_count",
    )
    return expr(
        f"array_append(if(bucket = 0, array({', '.join(header_lines)}), array()), {bucket_line})"
    )


def ranked_job() -> Column:
    """Format a job's rank and access time."""
    return _format_single_line("%d. job %d: %d", "rank", "job_id", "total_duration")


def idle_total() -> Column:
    """Format the total idle time."""
    return _format_single_line("idle: %d", "total_idle_duration")


def pattern_share() -> Column:
    """Format a pattern's share of active time, both alone and concurrent with other patterns."""
    lines = (
        _format_string_sql(
            f"pattern %d {mode}: %d of %d (%s %%)",
            "pattern",
            f"{mode}_duration",
            "active_duration",
            _format_number_sql(f"pct_{mode}"),
        )
        for mode in ("alone", "concurrent")
    )
    return expr(f"array({', '.join(lines)})")


def ranked_patterns() -> Column:
    """Format a rank, the patterns at that rank and their share of active time."""
    label_sql = "if(is_tie, 'tied patterns', 'pattern')"
    return _format_single_line(
        "%d. %s %s: %s %%",
        "rank",
        label_sql,
        "patterns",
        _format_number_sql("pct_total"),
    )


def _format_single_line(template: str, *arguments: str) -> Column:
    return expr(f"array({_format_string_sql(template, *arguments)})")


def _format_string_sql(template: str, *arguments: str) -> str:
    return f"format_string('{template}', {', '.join(arguments)})"


def _format_number_sql(column: str) -> str:
    return f"coalesce(format_number({column}, '0.#########'), 'undefined')"

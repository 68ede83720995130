"""UTC calendar arithmetic on timestamps in epoch microseconds.

Everything is integer arithmetic, so results do not depend on the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, trunc, weekday

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_index(timestamp_us: str, length: int) -> Column:
    """Return the index of the `length`-microsecond period containing the timestamp, negative before 1970."""
    return expr(
        f"({timestamp_us}) div {length} - if(({timestamp_us}) % {length} < 0, 1, 0)"
    )


def period_start(timestamp_us: str, length: int) -> Column:
    """Floor the timestamp to the start of its `length`-microsecond period."""
    return expr(f"({timestamp_us}) - pmod({timestamp_us}, {length})")


def utc_day(timestamp_us: str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(period_index(timestamp_us, DAY))


def utc_hour(timestamp_us: str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return expr(f"int(pmod({timestamp_us}, {DAY}) div {HOUR})")


def utc_weekday(timestamp_us: str) -> Column:
    """Return the UTC day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_day(timestamp_us)) + 1


def utc_week(timestamp_us: str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_day(timestamp_us), "week")


def utc_month(timestamp_us: str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp_us), "month")


def to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)

"""Timestamp arithmetic that is independent of the session time zone.

``timestamp_diff``, ``date_trunc`` and ``lit(datetime)`` all convert to timezone-aware timestamps,
which shifts results around DST transitions. These helpers use ``timestamp_ntz`` throughout.
"""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    make_dt_interval,
    month,
    to_date,
    trunc,
    unix_micros,
    year,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, used to timestamp loads and runs."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def resolve_reporting_date(as_of: date | None) -> date:
    """Return ``as_of``, defaulting to the current UTC date."""
    return as_of or utc_now().date()


def timestamp_literal(value: date | datetime | None) -> Column:
    """A ``timestamp_ntz`` constant. A date stands for its midnight."""
    return lit(value.isoformat() if value else None).cast("timestamp_ntz")


def to_utc(timestamp: Column | str) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    epoch_seconds = unix_micros(timestamp).cast("decimal(20,0)") / 1_000_000
    return timestamp_literal(EPOCH) + make_dt_interval(secs=epoch_seconds)


def batch_timestamp() -> Column:
    """Return the UTC start time of the query or streaming micro-batch."""
    return to_utc(current_timestamp())


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (col(end) - col(start)).cast("bigint")


def days_between(start: str, end: str) -> Column:
    """Return the fractional days from ``start`` to ``end``, using 86,400 seconds per day."""
    seconds = (col(end) - col(start)).cast("decimal(18,6)")
    return seconds.cast("double") / SECONDS_PER_DAY


def day_start(column: str) -> Column:
    """The start of a time's day, still a ``timestamp_ntz``."""
    return to_date(column).cast("timestamp_ntz")


def month_start(column: str) -> Column:
    """Truncate a timestamp to the first day of its month, as a date."""
    return trunc(to_date(column), "month")


def month_index(column: str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return (year(column) * 12 + month(column)).cast("bigint")

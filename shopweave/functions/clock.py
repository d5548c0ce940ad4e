"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``timestampdiff`` and ``date_format`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These expressions avoid that shift.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_day(timestamp_col: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of the month."""
    return F.trunc(to_day(timestamp_col), "month")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the start of the hour."""
    return to_day(timestamp_col).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp_col)
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the difference between two timestamp columns in whole seconds."""
    return (F.col(end_col) - F.col(start_col)).cast("bigint")


def timestamp_or_now(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp``, or the current session time, as ``timestamp_ntz`` in whole seconds."""
    if timestamp is None:
        return F.date_trunc("second", F.current_timestamp()).cast("timestamp_ntz")
    return F.lit(timestamp.isoformat(" ", "seconds")).cast("timestamp_ntz")

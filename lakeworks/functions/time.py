"""Time conversions used across the feeds.

Shop and purchase times are epoch microseconds, sensor payloads carry epoch
seconds (sometimes in exponent notation) or ISO text. All days and hours are
UTC; the session zone is pinned by the jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def from_micros(col: str | Column) -> Column:
    """Epoch microseconds (bigint) to a timestamp."""
    return F.timestamp_micros(F.col(col) if isinstance(col, str) else col)


def from_seconds(col: str | Column) -> Column:
    """Epoch seconds, integral or fractional, to a timestamp.

    Fractional seconds are kept to the microsecond; text that is not a
    number gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    micros = F.round(c.try_cast("double") * F.lit(1_000_000)).try_cast("long")
    return F.timestamp_micros(micros)


def parse_iso_utc(col: str | Column) -> Column:
    """ISO-8601 text such as ``2024-11-04T00:36:00.000Z`` to a timestamp; bad text gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c)


# Weekday labels, Monday first, as reported by the weekday report.
WEEKDAY_LABELS = ["1-Mon", "2-Tue", "3-Wed", "4-Thu", "5-Fri", "6-Sat", "7-Sun"]


def weekday_label(day: str | Column) -> Column:
    """``1-Mon`` .. ``7-Sun`` for a date; ``UNKNOWN`` when the date is null."""
    d = F.col(day) if isinstance(day, str) else day
    idx = F.weekday(d)  # 0 = Monday
    label = F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), idx + 1)
    return F.coalesce(label, F.lit("UNKNOWN"))

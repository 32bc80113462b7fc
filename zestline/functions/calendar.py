"""Calendar helpers that keep TIMESTAMP_NTZ wall-clock values independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate(unit: str, ts: Column | str) -> Column:
    """Start of the calendar ``unit`` (year, quarter, month or week) holding ``ts``.

    Weeks start on Monday. Works on the date part, so the result is an exact
    midnight TIMESTAMP_NTZ whatever the session time zone; NULL stays NULL.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(col), unit).cast("timestamp_ntz")


def day_start(ts: Column | str) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(col).cast("timestamp_ntz")

"""Deduplication operators.

Both are hash aggregations, not windows: Spark combines duplicates map-side
before the shuffle, so a tuple delivered many times (a hot group) shrinks to
one row per task before it moves, and no group is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_last(df: DataFrame, subset: list[str], order: Column | list[str], carry: list[str]) -> DataFrame:
    """One row per distinct ``subset`` tuple: the row that is greatest in ``order``.

    ``order`` is a column or a list of column names; listed ones move only once
    when they are kept too. ``carry`` are the other columns to keep, taken from that row. NULLs in
    ``subset`` group together; NULLs in ``order`` sort lowest. Rows tied in
    ``order`` are equal in every kept column, so which one wins does not matter.
    """
    listed = order if isinstance(order, list) else []
    place = F.struct(*listed) if listed else order
    best = F.max(F.struct(place.alias("_order"), *[F.col(c) for c in carry if c not in listed])).alias("_best")
    out = df.groupBy(*subset).agg(best)
    return out.select(*subset, *[F.col(f"_best._order.{c}" if c in listed else f"_best.{c}").alias(c) for c in carry])


def distinct_rows(df: DataFrame, cols: list[str], greatest: str | None = None) -> DataFrame:
    """Rows equal in ``cols`` collapse to one; optionally keep the greatest ``greatest`` value."""
    if greatest is None:
        return df.select(*cols).distinct()
    return df.groupBy(*cols).agg(F.max(greatest).alias(greatest))

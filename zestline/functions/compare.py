"""Row comparisons used by history and identity jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs_null_safe(left: str, right: str, cols: list[str]) -> Column:
    """True when any of ``cols`` differs between two aliased sides; NULL to a value is a change."""
    return reduce(lambda a, b: a | b, [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


def differs_plain(left: str, right: str, cols: list[str]) -> Column:
    """SQL ``!=`` over ``cols`` joined by OR; a comparison with NULL is not a difference."""
    return F.coalesce(
        reduce(lambda a, b: a | b, [F.col(f"{left}.{c}") != F.col(f"{right}.{c}") for c in cols]),
        F.lit(False),
    )


def name_key(col: Column | str) -> Column:
    """Name with outer white space removed and lower-cased, for matching names across ids."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))

"""Declared data checks (not-null and unique) and their report.

Checks count failures with aggregations and never stop a load; a check
passes when it has no failure.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str  # "not_null" or "unique"


def not_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` held by more than one row, with their row count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n_records"))
            .where(F.col("n_records") > 1))


def table_failures(df: DataFrame, table: str, checks: list[Check]) -> DataFrame:
    """One row (table, column, check, failures) for each check of one table, all from one pass over it.

    Every checked column of a row becomes a (column, missing, value) row. Rows equal in
    these are counted before they are shuffled. Values count only where they must be
    unique; a column that must merely be filled has two groups.
    """
    unknown = {c.kind for c in checks} - {"not_null", "unique"}
    if unknown:
        raise ValueError(f"unknown check kinds {sorted(unknown)}")
    unique = {c.column for c in checks if c.kind == "unique"}
    cells = [F.struct(F.lit(name).alias("column"), F.col(name).isNull().alias("missing"),
                      (F.col(name).cast("string") if name in unique else F.lit(None).cast("string")).alias("value"))
             for name in sorted({c.column for c in checks})]
    counted = df.select(F.inline(F.array(*cells))).groupBy("column", "missing", "value").agg(F.count("*").alias("n"))
    failed = {"not_null": F.when(F.col("missing"), F.col("n")), "unique": F.when(~F.col("missing") & (F.col("n") > 1), 1)}
    # One sum for each check and no grouping, so that a table without rows is reported too.
    totals = counted.agg(*[F.sum(F.when(F.col("column") == c.column, failed[c.kind])).alias(f"check{i}") for i, c in enumerate(checks)])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table"), F.lit(c.column).alias("column"), F.lit(c.kind).alias("check"),
                 F.coalesce(F.col(f"check{i}"), F.lit(0)).cast("bigint").alias("failures")) for i, c in enumerate(checks)])))


def check_report(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Every check's failures and whether it passed, as one DataFrame; each table is read once."""
    names = dict.fromkeys(c.table for c in checks)
    parts = [table_failures(tables[name], name, [c for c in checks if c.table == name]) for name in names]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failures") == 0)

"""Profiling jobs over a delivered table (the sales bronze table by default)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zestline.jobs.inputs import Inputs
from zestline.operators import profiling

DEFAULT_TABLE = "salestransactions_bronze"


def profile_numeric(spark: SparkSession, root: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of each numeric column."""
    return profiling.profile_numeric(Inputs(spark, root).table(table))


def profile_text(spark: SparkSession, root: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """count, distinct values, commonest value and its frequency of each text column."""
    return profiling.profile_text(Inputs(spark, root).table(table))


def profile_schema(spark: SparkSession, root: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """Type, row count and non-null count of each column."""
    return profiling.profile_schema(Inputs(spark, root).table(table))


def null_percent(spark: SparkSession, root: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """Percentage of missing values per column."""
    return profiling.null_percent(Inputs(spark, root).table(table))


def profile_quantiles_approx(spark: SparkSession, root: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """Approximate quartiles of each numeric column."""
    return profiling.profile_quantiles_approx(Inputs(spark, root).table(table))

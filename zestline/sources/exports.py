"""One very large delivery file, read by many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line, source_row): the lines of a text file and their positions, 0 for the first.

    Spark reads the file in splits. Lines are numbered within their split, and a small
    table with the number of lines of each split tells where its numbers start.
    So no line is moved to be numbered, and the number of tasks changes nothing.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_block_start").alias("split"),
                                         F.monotonically_increasing_id().alias("at"))
    splits = lines.groupBy("split").agg(F.min("at").alias("first"), F.count("*").alias("lines"))
    earlier = Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(F.broadcast(starts), "split").select("line", (F.col("at") + F.col("shift")).alias("source_row"))


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, empty if there is none."""
    found = spark.read.text(path).where("_metadata.file_block_start = 0").first()
    return found.value if found else ""

"""Odd deliveries must not stop a load, and a delivery day may come in pieces."""

from __future__ import annotations

import datetime
import tempfile

from pyspark.sql import functions as F

from zestline.operators.components import connected_components
from zestline.plans.cleaning import clean
from zestline.sources.tables import Lake

LINEAGE = ("20240105", "20240105", "1", "f.csv", 1)


def unfinished(frame, path):
    """Write data files without Spark's mark of a finished write, as a crash leaves them."""
    frame.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)


def test_what_a_crashed_write_leaves_is_ignored(spark, lake_dir):
    lake = Lake(spark, lake_dir)
    unfinished(spark.range(9), f"{lake_dir}/silver/t/v=1")
    assert lake.read("silver", "t") is None and not lake.exists("silver", "t")
    assert lake.append(spark.range(2), "silver", "t").count() == 2
    unfinished(spark.range(5), f"{lake_dir}/silver/t/add=3")
    assert lake.append(spark.range(1), "silver", "t").count() == 3
    unfinished(spark.range(5), f"{lake_dir}/silver/t/v=5")
    assert lake.read("silver", "t").count() == 3
    assert lake.write(spark.range(7), "silver", "t").count() == 7


def test_only_touched_parts_are_written(spark, lake_dir):
    lake = Lake(spark, lake_dir)
    union = lambda stored, new: stored.unionByName(new)
    part = F.col("id") % 8
    lake.merge_parts(spark.range(80), "silver", "t", "bucket_of_8", part, union)
    before = lake.parts("silver", "t")
    assert lake.merge_parts(spark.createDataFrame([(3,), (11,), (4,)], "id long"), "silver", "t", "bucket_of_8", part, union).count() == 83
    after = lake.parts("silver", "t")
    assert {name for name in after if after[name] != before[name]} == {"bucket_of_8=3", "bucket_of_8=4"}
    assert lake.read("silver", "t").columns == ["id"]


def test_rules_hold_for_their_own_dataset_only(spark):
    ratings = spark.createDataFrame([(1, "a", 5, *LINEAGE), (1, "a", 4, *LINEAGE)],
                                    "provider_id long, name string, rating long, load_date string, generation_date string, "
                                    "batch_number string, source_file string, source_row long")
    assert clean(ratings, "providerratings_bronze").count() == 2


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(1000).select(F.col("id").alias("customer"), F.explode(F.array("id", F.col("id") + 1)).alias("name"))
    found = connected_components(edges, "customer", "name").select("component", "component_size").distinct().collect()
    assert [tuple(row) for row in found] == [(0, 1000)]

"""Laws of the cleaning and load jobs, and the shape of the physical plans."""

from __future__ import annotations

import os

import pytest

from compare import diff
from zestline.jobs import analysis, customers, reports
from zestline.jobs.inputs import Inputs
from zestline.plans.cleaning import clean
from zestline.plans.customers import customer_history

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, SCALE)


@pytest.mark.parametrize("dataset", ["salestransactions", "customers", "provider", "ingredients", "recipes"])
def test_cleaning_ignores_partitioning_and_repeated_deliveries(spark, folder, dataset):
    bronze = Inputs(spark, folder).bronze(dataset)
    base = clean(bronze, f"{dataset}_bronze").toPandas()
    shuffled = clean(bronze.repartition(7), f"{dataset}_bronze").toPandas()
    doubled = clean(bronze.unionByName(bronze).coalesce(3), f"{dataset}_bronze").toPandas()
    assert diff(shuffled, base) is None
    assert diff(doubled, base) is None


def test_history_laws(spark, folder):
    hist = Inputs(spark, folder).history().toPandas()
    current = hist[hist.is_current]
    assert current.customer_id.is_unique
    for _, rows in hist.sort_values("valid_from").groupby("customer_id"):
        starts, ends = list(rows.valid_from), list(rows.valid_to)
        assert all(ends[i] == starts[i + 1] for i in range(len(starts) - 1))
        assert rows.is_current.tolist() == [False] * (len(rows) - 1) + [True]


def test_history_rerun_with_same_deliveries_changes_nothing(spark, folder):
    cleaned = Inputs(spark, folder).clean("customers")
    once = customer_history(cleaned).toPandas()
    twice = customer_history(cleaned.unionByName(cleaned)).toPandas()
    assert diff(once, twice) is None


def test_literal_history_has_customers_with_several_current_rows(spark, folder):
    assert customers.current_customer_uniqueness(spark, folder).count() > 0
    hist = Inputs(spark, folder).history()
    assert hist.where("is_current").groupBy("customer_id").count().where("count > 1").count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    reports.aggregated_sales_transactions, reports.customer_sales, reports.sales_transactions_with_costs,
    reports.aggregated_sales_profits, reports.flavour_relations, reports.sales_improvement_yoy,
    reports.top_consumers_potential_clients, customers.sales_with_customer_as_of,
    analysis.flavour_frequent_itemsets, analysis.revenue_fanout_check,
])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, folder, job):
    plan = _plan(job(spark, folder))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan, bad


def test_sales_scan_reads_only_the_columns_a_report_needs(spark, folder):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    df = reports.aggregated_sales_transactions(spark, folder)
    scans = [line for line in _plan(df).splitlines() if "salestransactions_bronze" in line and "ReadSchema" in line]
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert scans
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert "amount_dollar" in schema and "source_file" not in schema and "source_row" not in schema


def test_failed_replace_keeps_the_previous_version(spark, lake_dir):
    from pyspark.sql import functions as F

    from zestline.sources.tables import Lake

    lake = Lake(spark, lake_dir)
    good = spark.range(5).withColumn("v", F.col("id") * 2)
    lake.write(good, "silver", "t")
    # A made-up failing write: the cast of a non-number raises under ANSI mode.
    bad = spark.range(5).withColumn("v", F.lit("x").cast("int"))
    with pytest.raises(Exception):
        lake.write(bad, "silver", "t")
    assert sorted(r.v for r in lake.read("silver", "t").collect()) == [0, 2, 4, 6, 8]
    replaced = lake.write(lake.read("silver", "t").withColumn("v", F.col("v") + 1), "silver", "t")
    assert sorted(r.v for r in replaced.collect()) == [1, 3, 5, 7, 9]

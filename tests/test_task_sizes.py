"""Work on sales is dealt over more tasks as the sales grow. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from zestline.jobs import reports
from zestline.jobs.inputs import Inputs
from zestline.sources import tables


@pytest.fixture
def sales_dir(spark, tmp_path, monkeypatch):
    """1,000 sale lines of one customer, each delivered twice, and tasks for 50 lines."""
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 50)
    lines = spark.range(2000).selectExpr(
        "id % 1000 AS transaction_id", "1L AS customer_id", "id % 1000 % 7 AS flavour_id", "2L AS quantity_liters",
        "date_format(timestamp'2024-01-01' + make_interval(0, 0, 0, 0, id % 500), 'yyyy-MM-dd HH:mm:ss') AS transaction_date",
        "'NL' AS country", "'Delft' AS town", "'1' AS postal_code", "1.5D AS amount_dollar",
        "if(id < 1000, '20250101', '20250102') AS load_date", "'20250101' AS generation_date", "'1' AS batch_number",
        "'made_up.csv' AS source_file", "id AS source_row")
    lines.write.parquet(f"{tmp_path}/salestransactions_bronze.parquet")
    return str(tmp_path)


def test_one_customers_sales_are_shared_among_tasks(spark, sales_dir):
    held = [row["count"] for row in Inputs(spark, sales_dir).sales_by_basket().groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 1000
    assert len(held) > 30 and max(held) < 100


def test_baskets_are_dealt_over_more_tasks_as_sales_grow(spark, sales_dir):
    pairs = reports.flavour_relations(spark, sales_dir)
    assert "hashpartitioning(customer_id#" in (plan := pairs._jdf.queryExecution().executedPlan().toString())
    assert ", 40), REPARTITION_BY_NUM" in plan
    assert sum(row.total_pair_count for row in pairs.collect()) == 1000  # 500 baskets of two sales

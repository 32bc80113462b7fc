"""Sales reports read and move the delivered lines no more often than they must."""

from __future__ import annotations

import re

import pytest

from zestline.plans import insights, signals
from zestline.plans.cleaning import clean

SCHEMA = ("transaction_id long, customer_id long, flavour_id long, quantity_liters long, transaction_date string, country string, "
          "town string, postal_code string, amount_dollar double, load_date string, generation_date string, batch_number string, "
          "source_file string, source_row long")


@pytest.fixture
def bronze(spark):
    def line(number, day, amount, load_date, row):
        return number, 7, 1, 2, day, "NL", "Delft", "1", amount, load_date, load_date, "1", f"{load_date}.csv", row

    return spark.createDataFrame([
        line(1, "2024-01-01", 5.0, "20240105", 0), line(1, "2024-01-01", 6.0, "20240301", 0),
        line(2, "2024-01-03", 5.0, "20240105", 1), line(2, "2024-01-03", 5.0, "20240105", 2),
        line(None, "2024-01-03", 9.0, "20240105", 3), line(None, "2024-01-03", 9.0, "20240301", 1)], SCHEMA)


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_corrections_are_found_in_lines_as_delivered(bronze):
    found = insights.corrected_sales(bronze)
    assert sorted((r.transaction_id or 0, r.amount_dollar, r.source_file, r.source_row) for r in found.collect()) == [
        (0, 9.0, "20240301.csv", 1), (1, 6.0, "20240301.csv", 0), (2, 5.0, "20240105.csv", 2)]


def test_lapsing_customers_need_sales_cleaned_once(spark, bronze):
    names = spark.createDataFrame([(7, "Ann")], "customer_id long, name string")
    found = signals.lapsing_customers(clean(bronze, "salestransactions_bronze"), names, bronze)
    assert [(r.name, r.purchase_days, r.longest_gap, r.silent_days, r.dollars) for r in found.collect()] == [("Ann", 2, 2, 58, 25.0)]
    assert plan(found).count("Aggregate [transaction_id") == 1


def test_reconciling_moves_load_date_and_file_once(bronze):
    found = signals.reconcile_deliveries(bronze)
    assert sorted((r.source_file, r.lines, r.counted, r.repeated, r.replaced) for r in found.collect()) == [
        ("20240105.csv", 4, 2, 1, 1), ("20240301.csv", 2, 2, 0, 0)]
    assert not re.search(r"max\((named_)?struct\(load_date", plan(found).split("Window", 1)[1])

"""Cleaning for storage gives the rows of plain cleaning without sorting them. All rows are made up."""

from __future__ import annotations

from zestline.plans.cleaning import clean, clean_to_store

SCHEMA = ("transaction_id long, customer_id long, flavour_id long, quantity_liters long, transaction_date string, country string, "
          "town string, postal_code string, amount_dollar double, load_date string, generation_date string, batch_number string, "
          "source_file string, source_row long")


def test_the_latest_delivery_is_kept_without_sorting(spark):
    def line(number, load_date, batch, file, row, amount=5.0):
        return number, 7, None, 2, "2024-01-01", None, "Delft", "1", amount, load_date, "soon", batch, file, row

    bronze = spark.createDataFrame([
        line(1, "20240105", "9", "b.csv", 8), line(1, "20240105", "10", "a.csv", 1), line(1, "20240104", "11", "c.csv", 1),
        line(2, "2024-01-05", "x", "a.csv", 1), line(2, "20240105", "1", "a.csv", 2), line(2, None, "5", "z.csv", 2),
        line(None, None, None, None, None), line(None, None, None, None, None), line(None, None, None, None, None, 6.0)], SCHEMA)
    kept = clean_to_store(bronze, "salestransactions_bronze")
    plain = clean(bronze, "salestransactions_bronze")
    assert kept.dtypes == plain.dtypes
    assert sorted(map(str, kept.collect())) == sorted(map(str, plain.collect()))
    assert [(row.batch_number, row.source_file) for row in kept.where("transaction_id = 1").collect()] == [(10, "a.csv")]
    assert "SortAggregate" not in kept._jdf.queryExecution().executedPlan().toString()

"""Sales files delivered again are found by content, comparing no more lines than needed."""

from __future__ import annotations

from zestline.plans.checks import resent_deliveries

SCHEMA = ("transaction_id long, customer_id long, flavour_id long, quantity_liters long, transaction_date string, country string, "
          "town string, postal_code string, amount_dollar double, load_date string, source_file string, source_row long")


def test_only_files_with_equal_content_are_compared(spark):
    def file(load_date, name, ids):
        return [(i, 1, 2, 3, None, "NL", "Delft", "1", 1.0, load_date, name, row) for row, i in enumerate(ids)]

    lines = (file("20240101", "a", [1, 2, 2]) + file("20240101", "a", [1, 2, 2])  # appended twice
             + file("20240102", "b", [2, 1, 2]) + file("20240103", "c", [2, 1, 2]) + file("20240103", "d", [1, 1, 2]))
    found = resent_deliveries(spark.createDataFrame(lines, SCHEMA))
    assert sorted(map(tuple, found.collect())) == [
        ("20240101", "a", "20240102", "b", 3), ("20240101", "a", "20240103", "c", 3), ("20240102", "b", "20240103", "c", 3)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()  # the other files' lines are left out first

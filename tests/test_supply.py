"""Hand-worked cases for supply, retention and correction reports, and the laws of cleaning and lasting lakes."""

from __future__ import annotations

import datetime as dt

import pytest
from zestline.jobs.inputs import Inputs
from zestline.operators import profiling
from zestline.plans import insights, supply
from zestline.plans.cleaning import clean_dataset
from zestline.plans.datasets import DATASETS

SALES = "customer_id long, flavour_id long, quantity_liters long, transaction_date timestamp_ntz, amount_dollar double"


def day(month: int, number: int = 1) -> dt.datetime:
    return dt.datetime(2024, month, number)


def rows(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_batches_follow_the_scarcest_counted_ingredient(spark):
    recipes = spark.createDataFrame(
        [(1, 7, 10), (1, 7, 10), (1, 8, 5), (1, 9, 1), (2, 9, 4), (3, 7, 0), (None, 7, 1)],
        "flavour_id long, ingredient_id long, quantity_grams long")
    stocks = spark.createDataFrame(
        [(7, day(1), 900), (7, day(2), 30), (7, day(2), 25), (7, day(2), None), (8, day(1), 20)],
        "ingredient_id long, load_date timestamp_ntz, quantity_grams long")
    assert rows(supply.producible_batches(recipes, stocks)) == {(1, 3, 1, 2, 7), (2, 1, 1, None, None)}


def test_recall_counts_each_sale_once(spark):
    links = spark.createDataFrame([(1, 7), (1, 7), (1, 8), (None, 7), (2, None)],
                                  "raw_material_type_id long, ingredient_id long")
    recipes = spark.createDataFrame([(10, 7), (10, 8), (11, 8), (12, None)], "flavour_id long, ingredient_id long")
    sales = spark.createDataFrame(
        [(5, 10, 2, day(1), 1.0), (5, 11, 3, day(3), 1.0), (None, 10, None, None, 1.0), (5, 12, 9, day(1), 1.0)], SALES)
    customers = spark.createDataFrame([(5, "Ada")], "customer_id long, name string")
    assert rows(supply.recall_trace(links, recipes, sales, customers)) == {
        (1, 5, "Ada", 2, 5, day(1), day(3)), (1, None, None, 1, None, None, None)}


def test_exposure_uses_last_prices_and_suppliers(spark):
    lineage = "load_date string, generation_date string, batch_number string, source_file string, source_row long"
    first, second = ("20240101", "20240101", "1", "a", 1), ("20240102", "20240102", "1", "b", 1)
    ingredients = spark.createDataFrame(
        [(7, 1, 9.0, *first), (7, 2, 0.5, *second), (8, None, 1.0, *first), (9, 2, None, *first)],
        f"ingredient_id long, provider_id long, cost_per_gram double, {lineage}")
    providers = spark.createDataFrame([(2, "old", *first), (2, "new", *second)], f"provider_id long, name string, {lineage}")
    recipes = spark.createDataFrame([(10, 7), (10, 7), (10, 9)], "flavour_id long, ingredient_id long")
    sales = spark.createDataFrame([(5, 10, 4, day(1), 30.0), (5, None, 1, day(1), 10.0)], SALES)
    assert rows(supply.supplier_exposure(providers, ingredients, recipes, sales)) == {
        (2, "new", 2, 1, 30.0, 0.75, 4.0), (None, None, 1, 0, 0.0, 0.0, 0.0)}


def test_retention_counts_returning_customers(spark):
    sales = spark.createDataFrame(
        [(1, 1, 1, day(1, 5), 1.0), (1, 1, 1, day(1, 9), 1.0), (1, 1, 1, day(4), 1.0), (2, 1, 1, day(1), 1.0),
         (3, 1, 1, day(2), 1.0), (None, 1, 1, day(3), 1.0), (4, 1, 1, None, 1.0)], SALES)
    assert rows(insights.customer_retention(sales)) == {
        (day(1), day(1), 0, 2, 2, 1.0), (day(1), day(2), 1, 2, 0, 0.0), (day(1), day(4), 3, 2, 1, 0.5),
        (day(2), day(2), 0, 1, 1, 1.0), (day(2), day(4), 2, 1, 0, 0.0)}


def test_a_correction_replaces_the_sale_in_its_new_month(spark):
    sales = spark.createDataFrame(
        [(1, day(1), 10.0, day(1), 1), (1, day(2), 12.0, day(2), 1), (None, day(1), 5.0, day(1), 2), (2, day(2), 3.0, day(1), 3),
         (2, day(2), None, day(1), 4)],
        "transaction_id long, transaction_date timestamp_ntz, amount_dollar double, load_date timestamp_ntz, source_row long"
    ).selectExpr("*", "load_date generation_date", "1L batch_number", "'f' source_file")
    corrected = insights.corrected_sales(sales)
    assert rows(insights.revenue_after_corrections(sales, corrected)) == {
        (day(1), 2, 15.0, 1, 5.0), (day(2), 3, 15.0, 2, 12.0)}


@pytest.mark.parametrize("dataset", DATASETS)
def test_cleaning_twice_equals_cleaning_once(spark, data_dir, dataset):
    once = Inputs(spark, f"{data_dir}/sf0.001").clean(dataset)
    twice = clean_dataset(once, dataset)
    assert twice.columns == once.columns
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_quartiles_do_not_depend_on_shuffle_reuse(spark, data_dir):
    sales = Inputs(spark, f"{data_dir}/sf0.01").bronze("salestransactions")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = {r["column"]: (r.p25, r.p50, r.p75) for r in profiling.profile_numeric(sales).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    for column, quartiles in found.items():
        exact = sales.selectExpr(f"percentile({column}, array(0.25, 0.5, 0.75))").first()[0]
        assert quartiles == pytest.approx(tuple(exact))

"""Hand-worked cases for the gold reports, upsert, history, checks and profiles."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from zestline.operators import profiling
from zestline.operators.history import apply_run, build_history, upsert
from zestline.operators.quality import Check, check_report, repeated_values
from zestline.plans.customers import apply_customer_run, customer_history, customer_history_literal

SALES_SCHEMA = ("transaction_id bigint, customer_id bigint, flavour_id bigint, quantity_liters bigint, "
                "transaction_date timestamp_ntz, country string, town string, postal_code string, "
                "amount_dollar double")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture()
def small(spark):
    day1, day2 = ts("2024-12-31 00:00:00"), ts("2025-01-01 00:00:00")
    loc = ("Italy", "Rome", "00100")
    sales = spark.createDataFrame([
        (1, 1, 10, 2, day1, *loc, 100.0),
        (2, 1, 10, 4, day1, *loc, 50.0),
        (3, 1, 20, 1, day1, *loc, 30.0),
        (4, 1, 10, 3, day2, *loc, 150.0),
        (5, 2, 10, 9, day2, *loc, 90.0),
    ], SALES_SCHEMA)
    customers = spark.createDataFrame(
        [(1, "One", "A", "X"), (2, "Two", "B", "Y"), (3, "Three", "C", "Z")],
        "customer_id bigint, name string, location_city string, location_country string")
    recipes = spark.createDataFrame([(10, 100), (10, 101), (20, 999)], "flavour_id bigint, ingredient_id bigint")
    ingredients = spark.createDataFrame([(100, 2.0), (101, 3.0)], "ingredient_id bigint, cost_per_gram double")
    return sales, customers, recipes, ingredients


def test_upsert_replaces_keys_and_keeps_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k bigint, v string")
    source = spark.createDataFrame([(2, "c"), (2, "d"), (None, "n")], "k bigint, v string")
    got = sorted(((r.k if r.k is not None else -1), r.v) for r in upsert(target, source, "k").collect())
    assert got == [(-1, "n"), (-1, "n"), (1, "a"), (2, "c"), (2, "d")]


HIST = ("customer_id bigint, name string, location_city string, location_country string, "
        "load_date timestamp_ntz, generation_date timestamp_ntz, batch_number bigint, source_file string, "
        "source_row bigint")


def _delivery(spark, day: str, name: str, city):
    return spark.createDataFrame([(1, name, city, "X", ts(day), ts(day), 1, f"Customers_{day[:10]}.csv", 1)], HIST)


def test_history_three_runs(spark):
    a = _delivery(spark, "2024-01-01 00:00:00", "A", "Rome")
    b = _delivery(spark, "2024-02-01 00:00:00", "A", None)
    run1 = apply_customer_run(None, a, F.lit(ts("2024-01-01 00:00:00")))
    run2 = apply_customer_run(run1, b, F.lit(ts("2024-02-01 00:00:00")))
    run3 = apply_customer_run(run2, b, F.lit(ts("2024-02-01 00:00:00")))
    batch = customer_history(a.unionByName(b))
    for result in (run2, run3, batch):
        rows = sorted(result.collect(), key=lambda r: r.valid_from)
        assert [(r.location_city, r.valid_from, r.valid_to, r.is_current) for r in rows] == [
            ("Rome", ts("2024-01-01 00:00:00"), ts("2024-02-01 00:00:00"), False),
            (None, ts("2024-02-01 00:00:00"), None, True)]


def test_literal_history_keeps_its_defects(spark):
    a = _delivery(spark, "2023-01-01 00:00:00", "A", "Rome")
    b = _delivery(spark, "2024-02-01 00:00:00", "B", "Rome")
    rows = customer_history_literal(a, a.unionByName(b)).collect()
    current = sorted(r.name for r in rows if r.is_current)
    expired = sorted(r.name for r in rows if not r.is_current)
    assert current == ["A", "B"] and expired == ["A"]


def test_history_opens_on_null_changes_only_when_null_safe(spark):
    rows = spark.createDataFrame([
        (5, "N", "Rome", "X", ts("2024-01-01 00:00:00"), None, 1, "f1", 1),
        (5, "N", None, "X", ts("2024-01-02 00:00:00"), None, 1, "f2", 1),
        (5, "N", None, "X", ts("2024-01-03 00:00:00"), None, 1, "f3", 1),
    ], HIST)
    hist = build_history(rows, "customer_id", ["name", "location_city", "location_country"], "load_date",
                         ["generation_date", "batch_number", "source_file", "source_row"],
                         ["load_date", "generation_date", "batch_number", "source_file"])
    assert hist.count() == 2
    assert apply_run(None, rows.limit(1), "customer_id", ["name"], ["source_row"],
                     ["load_date"], F.lit(ts("2024-01-01 00:00:00"))).count() == 1


def test_checks_count_planted_faults(spark):
    keys = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k bigint")
    report = {(r.check, r.failures) for r in check_report(
        {"t": keys}, [Check("t", "k", "not_null"), Check("t", "k", "unique")]).collect()}
    assert report == {("not_null", 2), ("unique", 1)}
    assert [(r.k, r.n_records) for r in repeated_values(keys, "k").collect()] == [(1, 3)]


def test_all_checks_of_a_table_come_from_one_pass(spark, lake_dir):
    spark.createDataFrame([(1, "a"), (1, None), (None, "a"), (2, "b")], "k bigint, name string").write.parquet(f"{lake_dir}/t")
    table = spark.read.parquet(f"{lake_dir}/t")
    wanted = [Check("t", "k", "not_null"), Check("t", "k", "unique"), Check("t", "name", "not_null"), Check("t", "name", "unique")]
    report = check_report({"t": table}, wanted)
    assert [(r.column, r.check, r.failures, r.passed) for r in report.collect()] == [
        ("k", "not_null", 1, False), ("k", "unique", 1, False), ("name", "not_null", 1, False), ("name", "unique", 1, False)]
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1
    # A table without rows is reported as passing.
    assert [(r.failures, r.passed) for r in check_report({"t": table.limit(0)}, wanted).collect()] == [(0, True)] * 4
    with pytest.raises(ValueError):
        check_report({"t": table}, [Check("t", "k", "positive")])


def test_profiles_of_a_small_column(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "v bigint")
    p = profiling.profile_numeric(df).collect()[0]
    assert (p["count"], p.mean, p.p25, p.p50, p.p75) == (4, 2.5, 1.75, 2.5, 3.25)
    assert profiling.null_percent(df).collect()[0].null_pct == 20.0


def test_text_profile_breaks_ties_by_smallest_value(spark):
    # Made-up values: two tied commonest values, one with an accent.
    df = spark.createDataFrame([("b",), ("é",), ("b",), ("é",), (None,), ("a",)], "t string")
    p = profiling.profile_text(df).collect()[0]
    assert (p["count"], p.unique, p.top, p.freq) == (5, 3, "b", 2)

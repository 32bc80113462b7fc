"""Bronze to pre-silver: typing and deduplication of one delivered dataset.

``clean(bronze, table_name)`` types the lineage, applies the rules
of its dataset, then collapses repeated lines. One lazy plan
per dataset with a single shuffle (the dedup aggregation).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zestline.functions.parsing import ARRIVAL_COLUMNS, parse_sale_time, parse_text_columns, typed_lineage
from zestline.operators.dedup import distinct_rows, keep_last
from zestline.plans.datasets import LINEAGE_TEXT, ROW_COLUMN, bronze_name, rules_for


def clean(bronze: DataFrame, table_name: str, with_row: bool = False, last_by: list[str] | None = None) -> DataFrame:
    """Clean one bronze table (named ``<dataset>_bronze``) into its pre-silver rows.

    Cleaning rows that are clean already changes nothing. ``with_row`` keeps the
    line number too where a dataset keeps the latest delivery of each row;
    ``last_by`` names other columns to keep the latest delivery of.
    """
    rules = rules_for(table_name)
    df = typed_lineage(bronze)
    for rule in rules:
        if rule.parse_sale_time and "transaction_date" in df.columns:
            df = parse_text_columns(df, {"transaction_date": parse_sale_time})
        fills = {c: v for c, v in rule.fill_text.items() if c in df.columns}
        if fills:
            df = df.fillna(fills)
        if rule.drop:
            df = df.drop(*rule.drop)
    business = [c for c in df.columns if c not in LINEAGE_TEXT and c != ROW_COLUMN]
    subset = last_by or next((list(r.keep_last_by) for r in rules if r.keep_last_by), None)
    if subset is not None:
        subset = [c for c in subset if c in df.columns]
        others = [c for c in business if c not in subset]
        if ROW_COLUMN not in df.columns:
            df = df.withColumn(ROW_COLUMN, F.lit(None).cast("bigint"))
        lineage = LINEAGE_TEXT + [ROW_COLUMN] * with_row
        kept = keep_last(df, subset, ARRIVAL_COLUMNS, others + lineage)
        return kept.select(*business, *lineage)
    if any(r.keep_greatest_row for r in rules):
        return distinct_rows(df, business + LINEAGE_TEXT, greatest=ROW_COLUMN)
    return distinct_rows(df, business + LINEAGE_TEXT)


def clean_to_store(bronze: DataFrame, table_name: str) -> DataFrame:
    """The rows of :func:`clean`, lineage included, for large bronze tables whose cleaned rows are stored.

    Where nothing but the lineage differs between deliveries of a row, delivered files are
    numbered in arrival order and each row carries that number: one long is compared in
    place of four texts, so no task sorts its rows. Every task gets the list of files.
    """
    business = [c for c in bronze.columns if c not in LINEAGE_TEXT and c != ROW_COLUMN]
    if not any(set(rule.keep_last_by) >= set(business) for rule in rules_for(table_name)):
        return clean(bronze, table_name)
    given = {c: f"given_{c}" for c in LINEAGE_TEXT}
    files = typed_lineage(bronze.select(*LINEAGE_TEXT).distinct().withColumns({new: F.col(c) for c, new in given.items()}))
    files = files.withColumn("file_number", F.row_number().over(Window.orderBy(*LINEAGE_TEXT)))
    same_file = reduce(and_, [bronze[c].eqNullSafe(F.col(new)) for c, new in given.items()])
    rows = bronze.join(F.broadcast(files.select(*given.values(), "file_number")), same_file).select(*business, "file_number")
    if "transaction_date" in business:
        rows = parse_text_columns(rows, {"transaction_date": parse_sale_time})
    latest = rows.groupBy(*business).agg(F.max("file_number").alias("file_number"))
    return latest.join(F.broadcast(files.select("file_number", *LINEAGE_TEXT)), "file_number").select(*business, *LINEAGE_TEXT)


def clean_dataset(bronze: DataFrame, dataset: str) -> DataFrame:
    return clean(bronze, bronze_name(dataset))


def sales_lines(clean_sales: DataFrame) -> DataFrame:
    """The nine business columns of cleaned sales (the silver sales fact's payload)."""
    return clean_sales.select(
        "transaction_id", "customer_id", "flavour_id", "quantity_liters", "transaction_date",
        "country", "town", "postal_code", "amount_dollar")


def before_load(bronze: DataFrame, load_date_text: str) -> DataFrame:
    """Bronze rows delivered before a load date (text comparison, as folders sort)."""
    return bronze.where(F.col("load_date") < F.lit(load_date_text))

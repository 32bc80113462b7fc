"""Data checks and audits over bronze and silver tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zestline.functions.parsing import parse_batch, parse_sale_time
from zestline.operators.quality import Check, check_report, not_null_rows, repeated_values
from zestline.plans.datasets import DATASET_KEYS, SALES_COLUMNS
from zestline.session import ensure_checkpoint_dir

# The declared checks: a not-null check on the key of every silver table and a
# unique check on the supplier and sales keys.
DECLARED_CHECKS = [Check(t, k, "not_null") for t, k in DATASET_KEYS.items()] + [
    Check("provider", "provider_id", "unique"),
    Check("salestransactions", "transaction_id", "unique"),
]

# References between datasets (child table, column, parent table, column).
RELATIONS = [
    ("salestransactions", "customer_id", "customers", "customer_id"),
    ("salestransactions", "flavour_id", "recipes", "flavour_id"),
    ("recipes", "ingredient_id", "ingredients", "ingredient_id"),
    ("ingredients", "provider_id", "provider", "provider_id"),
    ("stocks", "ingredient_id", "ingredients", "ingredient_id"),
    ("ingredientsrawmaterial", "ingredient_id", "ingredients", "ingredient_id"),
    ("ingredientsrawmaterial", "raw_material_type_id", "rawmaterialtype", "raw_material_type_id"),
]


def run_checks(silver: dict[str, DataFrame], checks: list[Check] = DECLARED_CHECKS) -> DataFrame:
    """The check report (table, column, check, failures, passed) over the silver tables."""
    return check_report(silver, checks)


def not_null_failures(silver: dict[str, DataFrame], checks: list[Check] = DECLARED_CHECKS) -> DataFrame:
    """Every silver row failing a not-null check, with its file and load date."""
    parts = [not_null_rows(silver[c.table], c.column).select(
        F.lit(c.table).alias("table"), F.lit(c.column).alias("column"), "source_file", "load_date")
        for c in checks if c.kind == "not_null"]
    return reduce(DataFrame.unionByName, parts)


def unique_failures(silver: dict[str, DataFrame], checks: list[Check] = DECLARED_CHECKS) -> DataFrame:
    """Key values held by more than one row where a unique check applies."""
    parts = [repeated_values(silver[c.table], c.column).select(
        F.lit(c.table).alias("table"), F.lit(c.column).alias("column"),
        F.col(c.column).cast("bigint").alias("value"), "n_records")
        for c in checks if c.kind == "unique"]
    return reduce(DataFrame.unionByName, parts)


def orphan_references(cleaned: dict[str, DataFrame], relations=RELATIONS) -> DataFrame:
    """Per relation: child rows with a reference, those matching no parent row, and their distinct values."""
    parts = []
    for child, col, parent, pcol in relations:
        refs = cleaned[child].select(F.col(col).alias("v")).where(F.col("v").isNotNull())
        parents = cleaned[parent].select(F.col(pcol).alias("v")).where(F.col("v").isNotNull()).distinct()
        flagged = refs.join(parents.withColumn("_found", F.lit(True)), "v", "left")
        parts.append(flagged.agg(
            F.count("*").alias("child_rows"),
            F.count_if(F.col("_found").isNull()).alias("orphan_rows"),
            F.count_distinct(F.when(F.col("_found").isNull(), F.col("v"))).alias("orphan_keys"),
        ).select(F.lit(f"{child}.{col}").alias("relation"), "child_rows", "orphan_rows", "orphan_keys"))
    return reduce(DataFrame.unionByName, parts)


def quarantine_reasons(bronze_sales: DataFrame) -> DataFrame:
    """Bronze sales lines with the sorted list of reasons they cannot be used (empty when fine)."""
    reasons = F.array_compact(F.array(
        F.when(F.col("amount_dollar").isNull(), F.lit("missing_amount")),
        F.when(F.col("customer_id").isNull(), F.lit("missing_customer")),
        F.when(F.col("transaction_id").isNull(), F.lit("missing_id")),
        F.when(parse_sale_time("transaction_date").isNull(), F.lit("bad_date")),
        F.when(F.coalesce(F.col("quantity_liters") <= 0, F.lit(True)), F.lit("bad_quantity")),
    ))
    return bronze_sales.withColumn("reasons", F.array_sort(reasons))


def sales_quarantine(bronze_sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bronze sales into (usable rows unchanged, quarantined rows with reasons)."""
    flagged = quarantine_reasons(bronze_sales)
    usable = flagged.where(F.size("reasons") == 0).drop("reasons")
    quarantined = flagged.where(F.size("reasons") > 0).select(
        "load_date", "source_file", "source_row", "transaction_id", "reasons")
    return usable, quarantined


def current_customer_uniqueness(history: DataFrame) -> DataFrame:
    """Customers with more than one current row, and how many distinct versions those rows hold."""
    current = history.where(F.col("is_current") & F.col("customer_id").isNotNull())
    return current.groupBy("customer_id").agg(
        F.count("*").alias("current_rows"),
        F.count_distinct(F.struct("name", "location_city", "location_country")).alias("distinct_versions"),
    ).where(F.col("current_rows") > 1)


def bronze_inventory(name: str, bronze: DataFrame) -> DataFrame:
    """Rows, deliveries, load-date range and re-appended deliveries of one bronze table."""
    per_file = bronze.groupBy("load_date", "source_file").agg(
        F.count("*").alias("n"), F.count_distinct("source_row").alias("distinct_rows"))
    return per_file.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("*").alias("files"),
        F.min("load_date").alias("first_load"),
        F.max("load_date").alias("last_load"),
        F.count_if(F.col("n") > F.col("distinct_rows")).alias("reloaded_files"),
    ).select(F.lit(name).alias("table_name"), "*")


def arrival_order_text() -> list:
    """Arrival order over bronze text lineage: folder, generation text, numeric batch, file, line."""
    return [F.col("load_date"), F.col("generation_date"), parse_batch("batch_number"), F.col("source_file"),
            F.col("source_row")]


def resent_deliveries(bronze_sales: DataFrame) -> DataFrame:
    """Pairs of different sales deliveries with the same multiset of lines.

    A delivery is (load_date, source_file); a delivery appended twice counts
    each line once. Deliveries are grouped by an order-independent content
    fingerprint (line count plus sums of two line hashes), and each candidate
    pair is then confirmed exactly by matching line counts value by value. Only
    the lines of candidates are compared, so all others move once.
    """
    delivery = ["load_date", "source_file"]

    def lines(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*delivery, "source_row").agg(F.min(F.struct(*SALES_COLUMNS)).alias("line"))

    hashed = lines(bronze_sales).select(*delivery, "line", F.xxhash64("line").cast("decimal(38,0)").alias("h1"),
                          F.hash("line").cast("decimal(38,0)").alias("h2"))
    prints = hashed.groupBy(*delivery).agg(F.count("*").alias("rows"), F.sum("h1").alias("h1"),
                                           F.sum("h2").alias("h2"))
    alike = prints.groupBy("rows", "h1", "h2").agg(F.collect_list(F.struct(*delivery)).alias("alike")).where(F.size("alike") > 1)
    ensure_checkpoint_dir(bronze_sales.sparkSession)
    candidates = alike.select("rows", "alike", F.inline("alike").alias("first_load", "first_file")) \
        .select("rows", "first_load", "first_file", F.inline("alike").alias("second_load", "second_file")) \
        .where("struct(first_load, first_file) < struct(second_load, second_file)").checkpoint()  # used twice, a row a pair
    named = candidates.select("first_load", "first_file").union(candidates.select("second_load", "second_file")).toDF(*delivery).distinct()
    compared = bronze_sales.join(F.broadcast(named), delivery, "left_semi")  # one row a delivery
    counted = lines(compared).groupBy(*delivery, "line").agg(F.count("*").alias("k"))
    c1 = counted.select(F.col("load_date").alias("first_load"), F.col("source_file").alias("first_file"),
                        F.col("line"), F.col("k").alias("k1"))
    c2 = counted.select(F.col("load_date").alias("second_load"), F.col("source_file").alias("second_file"),
                        F.col("line"), F.col("k").alias("k2"))
    matched = (candidates.join(c1, ["first_load", "first_file"])
               .join(c2, ["second_load", "second_file", "line"])
               .where(F.col("k1") == F.col("k2"))
               .groupBy("first_load", "first_file", "second_load", "second_file", "rows")
               .agg(F.sum("k1").alias("matched")))
    return matched.where(F.col("matched") == F.col("rows")).select(
        "first_load", "first_file", "second_load", "second_file", "rows")

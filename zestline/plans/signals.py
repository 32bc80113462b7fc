"""What sales staff should look at: customers who stay away, prices that are off, deliveries that changed the figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zestline.functions.calendar import day_start, truncate
from zestline.functions.parsing import arrival_struct, parse_sale_time, typed_lineage
from zestline.operators.profiling import quantiles_by_key
from zestline.plans.datasets import SALES_COLUMNS

# A price is an outlier when it is further from the usual price than this many times the usual distance.
OUTLIER_SPREADS = 5


def lapsing_customers(sales: DataFrame, current_customers: DataFrame, bronze: DataFrame) -> DataFrame:
    """Customers who have been silent for longer than ever before.

    Several sales on one calendar day are one purchase day. Today is the newest
    load date of the sales, so an old table gives the answer of its time. It is
    read from ``bronze``, the lines as delivered: cleaning keeps each sale's newest
    delivery, so both have the same newest date. The window per customer holds one
    row a day, however much a customer buys.
    """
    today = typed_lineage(bronze).agg(F.to_date(F.max("load_date"))).scalar()
    days = sales.where("customer_id is not null and transaction_date is not null") \
        .groupBy("customer_id", F.to_date("transaction_date").alias("day")).agg(F.sum("amount_dollar").alias("dollars"))
    gap = F.date_diff("day", F.lag("day").over(Window.partitionBy("customer_id").orderBy("day")))
    found = days.withColumn("gap", gap).groupBy("customer_id").agg(
        F.count("*").alias("purchase_days"), F.max("day").alias("last_day"), F.median("gap").alias("usual_gap"),
        F.max("gap").cast("bigint").alias("longest_gap"), F.sum("dollars").alias("dollars"))
    found = found.withColumn("silent_days", F.date_diff(today, "last_day").cast("bigint")).where("silent_days > longest_gap")
    return found.join(current_customers.select("customer_id", "name"), "customer_id", "left").select(
        "customer_id", "name", "purchase_days", day_start("last_day").alias("last_purchase"), "usual_gap", "longest_gap",
        "silent_days", "dollars")


def sale_price_outliers(sales: DataFrame, spreads: float = OUTLIER_SPREADS) -> DataFrame:
    """Sales whose price per liter is far from what their flavour usually costs.

    The usual price is the flavour's median, and the spread the median distance from
    it, so neither is moved by the outliers themselves. Where half of all prices
    are equal the spread is 0, and every other price counts. Medians are exact and
    never hold all sales of a flavour.
    """
    priced = sales.where("flavour_id is not null and amount_dollar is not null and quantity_liters > 0") \
        .withColumn("price_per_liter", F.col("amount_dollar") / F.col("quantity_liters"))

    def medians(rows: DataFrame, value: Column, name: str) -> DataFrame:
        found = quantiles_by_key(rows.select(F.col("flavour_id").alias("column"), value.alias("v")), [0.5])
        return found.select(F.col("column").alias("flavour_id"), F.col("value").alias(name))

    judged = priced.join(medians(priced, F.col("price_per_liter"), "usual_price"), "flavour_id")
    distance = F.abs(F.col("price_per_liter") - F.col("usual_price"))
    judged = judged.join(medians(judged, distance, "spread"), "flavour_id")
    return judged.where(distance > spreads * F.col("spread")).select(
        "transaction_id", "customer_id", "flavour_id", "transaction_date", "quantity_liters", "amount_dollar",
        "price_per_liter", "usual_price", "spread")


def reconcile_deliveries(bronze: DataFrame) -> DataFrame:
    """Account for every delivered sales line, file by file.

    A line counts in the file that delivered it last; its other copies are repeated
    (same file) or replaced (by another file). Copies are counted by file first,
    so the window per sale line holds one row for each file that has it. Load date
    and file lie only in the arrival from then on, which keeps those rows small.
    """
    typed = typed_lineage(bronze).withColumn("transaction_date", parse_sale_time("transaction_date"))
    copies = typed.groupBy(*SALES_COLUMNS, "load_date", "source_file").agg(
        F.count("*").alias("lines"), F.max(F.struct("generation_date", "batch_number", "source_row")).alias("newest"))
    copies = copies.select("*", "newest.*").select(*SALES_COLUMNS, "lines", arrival_struct().alias("arrival"))
    last = F.col("arrival") == F.max("arrival").over(Window.partitionBy(*SALES_COLUMNS))
    judged = copies.withColumn("counted", F.coalesce(last, F.lit(False)).cast("bigint"))
    zero = F.lit(0.0)
    return judged.groupBy(F.col("arrival.load_date").alias("load_date"), F.col("arrival.source_file").alias("source_file")).agg(
        F.sum("lines").alias("lines"), F.sum("counted").alias("counted"),
        F.sum(F.when(F.col("counted") == 1, F.col("lines") - 1).otherwise(0)).alias("repeated"),
        F.sum(F.when(F.col("counted") == 0, F.col("lines")).otherwise(0)).alias("replaced"),
        F.coalesce(F.sum(F.col("amount_dollar") * F.col("lines")), zero).alias("delivered_amount"),
        F.coalesce(F.sum(F.when(F.col("counted") == 1, F.col("amount_dollar"))), zero).alias("counted_amount"))


def revenue_development(bronze: DataFrame) -> DataFrame:
    """How each sales month's revenue grew with later deliveries.

    A sale is known from the month of its first delivery on, so one pass that finds
    that month replaces cleaning the table anew for every month. What follows
    works on a table of months.
    """
    typed = typed_lineage(bronze).where("load_date is not null").withColumn("transaction_date", parse_sale_time("transaction_date")) \
        .withColumn("month", truncate("month", "load_date"))
    firsts = typed.groupBy(*SALES_COLUMNS).agg(F.min("month").alias("first_month")).where("transaction_date is not null")
    grown = firsts.groupBy("first_month", truncate("month", "transaction_date").alias("sale_month")).agg(
        F.count("*").alias("sales"), F.sum("amount_dollar").alias("revenue"))
    months = typed.agg(F.collect_set("month")).scalar()  # the calendar months with a delivery
    known = grown.withColumn("months", months).withColumn("known_month", F.explode("months")).where("known_month >= first_month") \
        .groupBy("known_month", "sale_month").agg(F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"))
    latest = F.max_by("revenue", "known_month").over(Window.partitionBy("sale_month"))
    since = (F.year("known_month") - F.year("sale_month")) * 12 + F.month("known_month") - F.month("sale_month")
    return known.select("known_month", "sale_month", since.cast("int").alias("months_since"), "sales", "revenue",
                        F.when(latest != 0, F.col("revenue") / latest).alias("completeness"))

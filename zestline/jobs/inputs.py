"""Access to the delivered tables of one folder, and their cleaned forms.

Jobs build one lazy plan from these; Spark reuses identical shuffle stages
when a cleaned table feeds several branches of that plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zestline.functions.parsing import parse_sale_time, parse_text_columns
from zestline.plans.cleaning import clean_dataset, sales_lines
from zestline.plans.customers import customer_history, current_customers
from zestline.session import lasting_lake_dir
from zestline.sources.tables import Lake, list_tables, read_table, spread


class Inputs:
    """The tables in ``root`` (``<name>.parquet``) seen as bronze, cleaned and silver."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def bronze(self, dataset: str) -> DataFrame:
        return self.table(f"{dataset}_bronze")

    def bronze_datasets(self) -> list[str]:
        return [n[: -len("_bronze")] for n in list_tables(self.root, "_bronze")]

    def clean(self, dataset: str) -> DataFrame:
        return clean_dataset(self.bronze(dataset), dataset)

    def sales(self) -> DataFrame:
        return self.clean("salestransactions")

    def delivered_sales(self) -> DataFrame:
        """Every delivered sale line, typed; lines that were delivered again are still repeated."""
        return parse_text_columns(self.bronze("salestransactions"), {"transaction_date": parse_sale_time})

    def sales_by_basket(self) -> DataFrame:
        """The distinct sale lines, dealt over tasks by customer and time of sale, with a bounded number for each task."""
        delivered = spread(self.delivered_sales(), "customer_id", "transaction_date")
        return sales_lines(clean_dataset(delivered, "salestransactions"))

    def history(self) -> DataFrame:
        return customer_history(self.clean("customers"))

    def current_customers(self) -> DataFrame:
        return current_customers(self.history())


def lake_for(spark: SparkSession, lake: Lake | str | None, purpose: str) -> Lake:
    """The lake a job writes to: the one given, else the session's lasting lake, else a fresh one for this run."""
    if isinstance(lake, Lake):
        return lake
    if isinstance(lake, str):
        return Lake(spark, lake)
    lasting = lasting_lake_dir(spark)
    return Lake(spark, lasting) if lasting else Lake.fresh(spark, purpose)

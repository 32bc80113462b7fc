"""Customer dimension jobs: history, the literal two-run model, and history queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zestline.jobs.inputs import Inputs, lake_for
from zestline.operators.components import connected_components
from zestline.functions.compare import name_key
from zestline.plans import insights
from zestline.plans.checks import current_customer_uniqueness as multiple_current_rows
from zestline.plans.cleaning import before_load, clean_dataset
from zestline.plans.customers import LITERAL_SPLIT_LOAD_DATE, customer_history_literal
from zestline.plans.pipeline import update_customers_silver
from zestline.sources.bronze import BronzeStore


def customer_history_scd2(spark: SparkSession, root: str, lake=None) -> DataFrame:
    """Sound type-2 customer history; written as the customers silver table."""
    history = Inputs(spark, root).history()
    return lake_for(spark, lake, "customers").write(history, "silver", "customers")


def update_customer_history(spark: SparkSession, root: str, lake=None) -> DataFrame:
    """Apply newly listed customer files to the stored customer history; returns the stored table."""
    out = lake_for(spark, lake, "customers")
    return update_customers_silver(out, BronzeStore(spark, root, out), Inputs(spark, root).table("landing_files"))


def _literal(spark: SparkSession, root: str) -> DataFrame:
    bronze = Inputs(spark, root).bronze("customers")
    first = clean_dataset(before_load(bronze, LITERAL_SPLIT_LOAD_DATE), "customers")
    second = clean_dataset(bronze, "customers")
    return customer_history_literal(first, second)


def customer_history_scd2_literal(spark: SparkSession, root: str) -> DataFrame:
    """The literal two-run customer model with its defects, for comparison with the sound history."""
    return _literal(spark, root)


def current_customer_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Customers with several current rows in the literal model's history."""
    return multiple_current_rows(_literal(spark, root))


def customers_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Customer attributes as known at the default instant."""
    return insights.customers_as_of(Inputs(spark, root).history())


def sales_with_customer_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each sale with the customer version valid when it happened."""
    inputs = Inputs(spark, root)
    return insights.sales_with_customer_as_of(inputs.sales(), inputs.history())


def customer_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each customer change with the columns that changed."""
    return insights.customer_changes(Inputs(spark, root).history())


def customer_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Names shared by several current customer ids."""
    return insights.customer_name_collisions(Inputs(spark, root).current_customers())


def customer_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each current customer's whole purchase history in one row."""
    inputs = Inputs(spark, root)
    return insights.customer_lifetime_summary(inputs.current_customers(), inputs.sales())


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids linked through shared names, closed transitively."""
    cleaned = Inputs(spark, root).clean("customers").where(
        F.col("customer_id").isNotNull() & F.col("name").isNotNull())
    edges = cleaned.select("customer_id", name_key("name").alias("name_key"))
    comps = connected_components(edges, "customer_id", "name_key")
    return comps.select("customer_id", F.col("component").alias("cluster_id"),
                        F.col("component_size").alias("cluster_size"))

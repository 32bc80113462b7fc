"""Gold report jobs: each reads the delivered tables of a folder and returns one report.

The reports are computed from the cleaned tables in one plan; nothing is
written, as gold reports are views over silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zestline.jobs.inputs import Inputs
from zestline.plans import gold
from zestline.plans.cleaning import sales_lines
from zestline.sources.tables import tasks_for


def _customer_sales(inputs: Inputs) -> DataFrame:
    aggregated = gold.aggregated_sales_transactions(sales_lines(inputs.sales()))
    return gold.customer_sales(inputs.current_customers(), aggregated)


def _costed(inputs: Inputs) -> DataFrame:
    return gold.sales_transactions_with_costs(
        sales_lines(inputs.sales()), inputs.clean("recipes"), inputs.clean("ingredients"))


def aggregated_sales_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Liters and dollars per customer, flavour, calendar year and sale location."""
    return gold.aggregated_sales_transactions(sales_lines(Inputs(spark, root).sales()))


def customer_sales(spark: SparkSession, root: str) -> DataFrame:
    """Current customers with their yearly sales per flavour and location."""
    return _customer_sales(Inputs(spark, root))


def sales_transactions_with_costs(spark: SparkSession, root: str) -> DataFrame:
    """Sales expanded by recipe rows and priced."""
    return _costed(Inputs(spark, root))


def aggregated_sales_profits(spark: SparkSession, root: str) -> DataFrame:
    """Sales, cost and profit by flavour, customer, location and calendar periods."""
    return gold.aggregated_sales_profits(_costed(Inputs(spark, root)))


def flavour_relations(spark: SparkSession, root: str) -> DataFrame:
    """Flavour pairs bought together, most frequent first."""
    sales = Inputs(spark, root).delivered_sales()
    return gold.flavour_relations(sales, tasks=tasks_for(sales))


def flavour_relations_approx(spark: SparkSession, root: str) -> DataFrame:
    """Flavour pairs with sketched distinct counts, for very large inputs."""
    sales = Inputs(spark, root).delivered_sales()
    return gold.flavour_relations_approx(sales, tasks=tasks_for(sales))


def sales_improvement_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Each current customer's dollars per flavour and country against the year before."""
    return gold.sales_improvement_yoy(_customer_sales(Inputs(spark, root)))


def top_consumers_potential_clients(spark: SparkSession, root: str) -> DataFrame:
    """Customer sales rows labelled against their flavour's mean liters."""
    return gold.top_consumers_potential_clients(_customer_sales(Inputs(spark, root)))

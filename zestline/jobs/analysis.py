"""Sales and catalogue analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zestline.jobs.inputs import Inputs, lake_for
from zestline.operators.itemsets import frequent_itemsets
from zestline.plans import insights, segments, signals, supply
from zestline.plans.checks import orphan_references as orphan_counts
from zestline.plans.datasets import DATASETS

# Baskets (one customer at one timestamp) per thousand that must contain an itemset.
ITEMSET_SUPPORT_PER_THOUSAND = 1.0


def ingredient_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Ingredients delivered with more than one price."""
    return insights.ingredient_price_changes(Inputs(spark, root).clean("ingredients"))


def flavour_recipe_cost(spark: SparkSession, root: str) -> DataFrame:
    """Batch cost of each flavour's recipe at the latest prices."""
    inputs = Inputs(spark, root)
    return insights.flavour_recipe_cost(inputs.clean("recipes"), inputs.clean("ingredients"))


def late_arriving_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery day, sales that arrived more than a week late."""
    return insights.late_arriving_sales(Inputs(spark, root).sales())


def transaction_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids with more than one sale tuple after cleaning."""
    return insights.transaction_id_conflicts(Inputs(spark, root).sales())


def top_flavours_by_country(spark: SparkSession, root: str) -> DataFrame:
    """The five highest-revenue flavours per sale country."""
    return insights.top_flavours_by_country(Inputs(spark, root).sales())


def monthly_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and liters by country and month with subtotals and a total."""
    return insights.monthly_revenue_rollup(Inputs(spark, root).sales())


def revenue_fanout_check(spark: SparkSession, root: str) -> DataFrame:
    """How much recipe fan-out inflates revenue in the costed sales, per flavour."""
    inputs = Inputs(spark, root)
    return insights.revenue_fanout(inputs.sales(), inputs.clean("recipes"), inputs.clean("ingredients"))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """References between cleaned datasets that find no parent row."""
    inputs = Inputs(spark, root)
    return orphan_counts({d: inputs.clean(d) for d in DATASETS})


def distinct_buyers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per flavour and year."""
    return insights.distinct_buyers_approx(Inputs(spark, root).sales())


def flavour_demand_trend(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line trend of each flavour's yearly liters and next year's projection."""
    return insights.flavour_demand_trend(Inputs(spark, root).sales())


def flavour_frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Flavour pairs and triples bought together in at least one basket in a thousand."""
    return frequent_itemsets(Inputs(spark, root).sales(), ["customer_id", "transaction_date"], "flavour_id",
                             per_thousand=ITEMSET_SUPPORT_PER_THOUSAND)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Current customers clustered into consumption segments."""
    inputs = Inputs(spark, root)
    return segments.customer_segments(inputs.sales_by_basket(), customers=inputs.current_customers())


def flavour_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Flavours to offer each current customer, from customers with similar tastes."""
    inputs = Inputs(spark, root)
    return segments.flavour_recommendations(inputs.sales_by_basket(), customers=inputs.current_customers())


def customer_retention_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers still buying, by month of first purchase."""
    return insights.customer_retention(Inputs(spark, root).sales())


def revenue_after_corrections(spark: SparkSession, root: str, lake=None) -> DataFrame:
    """Store the sales with corrections applied and compare each month's revenue with the reported one."""
    out = lake_for(spark, lake, "corrections")
    inputs = Inputs(spark, root)
    corrected = out.write(insights.corrected_sales(inputs.bronze("salestransactions")), "silver", "corrected_sales")
    return insights.revenue_after_corrections(inputs.sales(), corrected)


def flavour_producible_batches(spark: SparkSession, root: str) -> DataFrame:
    """Recipe batches per flavour that the latest stock counts allow."""
    inputs = Inputs(spark, root)
    return supply.producible_batches(inputs.clean("recipes"), inputs.clean("stocks"))


def raw_material_recall_trace(spark: SparkSession, root: str) -> DataFrame:
    """Customers reached by each raw material type."""
    inputs = Inputs(spark, root)
    return supply.recall_trace(inputs.clean("ingredientsrawmaterial"), inputs.clean("recipes"), inputs.sales(),
                               inputs.current_customers())


def supplier_cost_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and recipe cost that depend on each supplier."""
    inputs = Inputs(spark, root)
    return supply.supplier_exposure(inputs.bronze("provider"), inputs.bronze("ingredients"), inputs.clean("recipes"),
                                    inputs.sales())


def reconcile_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered sales line accounted for, file by file."""
    return signals.reconcile_deliveries(Inputs(spark, root).bronze("salestransactions"))


def revenue_development(spark: SparkSession, root: str) -> DataFrame:
    """How each sales month's revenue grew with later deliveries."""
    return signals.revenue_development(Inputs(spark, root).bronze("salestransactions"))


def lapsing_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers who have been silent for longer than ever before."""
    inputs = Inputs(spark, root)
    return signals.lapsing_customers(inputs.sales(), inputs.current_customers(), inputs.bronze("salestransactions"))


def sale_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose price per liter is far from what the flavour usually costs."""
    return signals.sale_price_outliers(Inputs(spark, root).sales())

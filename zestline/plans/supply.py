"""Reports along the supply chain: suppliers, raw materials, stock and the sales that depend on them.

Links and recipe rows are reduced to distinct pairs or per-pair sums, and sales
to one row per flavour (and customer), before they are joined; so a flavour
with very many sales joins as few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zestline.functions.parsing import arrival_struct, typed_lineage
from zestline.operators.dedup import keep_last


def latest_rows(bronze: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The last delivered row of each non-null ``key``."""
    return keep_last(typed_lineage(bronze).where(F.col(key).isNotNull()), [key], arrival_struct(), columns)


def producible_batches(recipes: DataFrame, stocks: DataFrame) -> DataFrame:
    """Recipe batches of each flavour that the latest stock counts allow, and the ingredient that runs out first.

    Every flavour is judged alone, as if it had all the stock. Ingredients
    without a count are reported and do not limit a flavour.
    """
    counts = stocks.groupBy("ingredient_id", "load_date").agg(F.sum("quantity_grams").alias("grams"))
    latest = counts.groupBy("ingredient_id").agg(F.max(F.struct("load_date", "grams")).getField("grams").alias("grams"))
    needs = (recipes.where("flavour_id is not null and ingredient_id is not null")
             .groupBy("flavour_id", "ingredient_id").agg(F.sum("quantity_grams").alias("need")).where("need > 0"))
    batches = F.col("grams") / F.col("need")
    scarcest = F.min(F.when(F.col("grams").isNotNull(), F.struct(batches.alias("batches"), "ingredient_id")))
    return needs.join(latest, "ingredient_id", "left").groupBy("flavour_id").agg(
        F.count("*").alias("ingredients"), F.count_if(F.col("grams").isNull()).alias("uncounted"),
        scarcest.alias("scarcest"),
    ).select("flavour_id", "ingredients", "uncounted", F.floor("scarcest.batches").cast("bigint").alias("batches"),
             F.col("scarcest.ingredient_id").alias("limiting_ingredient_id"))


def recall_trace(links: DataFrame, recipes: DataFrame, sales: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Customers who bought flavours made with each raw material type, through ingredients and recipes."""
    flavours = (links.select("raw_material_type_id", "ingredient_id").where("raw_material_type_id is not null").distinct()
                .join(recipes.select("flavour_id", "ingredient_id").distinct(), "ingredient_id")
                .select("raw_material_type_id", "flavour_id").distinct())
    bought = sales.groupBy("customer_id", "flavour_id").agg(
        F.sum("quantity_liters").alias("liters"), F.min("transaction_date").alias("first_sale"),
        F.max("transaction_date").alias("last_sale"))
    reached = bought.join(flavours, "flavour_id").groupBy("raw_material_type_id", "customer_id").agg(
        F.count("*").alias("flavours"), F.sum("liters").alias("liters"),
        F.min("first_sale").alias("first_sale"), F.max("last_sale").alias("last_sale"))
    names = current_customers.select("customer_id", F.col("name").alias("customer_name"))
    return reached.join(names, "customer_id", "left").select(
        "raw_material_type_id", "customer_id", "customer_name", "flavours", "liters", "first_sale", "last_sale")


def supplier_exposure(providers: DataFrame, ingredients: DataFrame, recipes: DataFrame, sales: DataFrame) -> DataFrame:
    """Revenue and recipe cost that depend on each supplier.

    ``providers`` and ``ingredients`` are bronze tables, whose last delivered
    rows count; ``recipes`` and ``sales`` are clean. Ingredients without a
    supplier form one row. Costs are dollars per gram times liters, as in the
    costed sales report. A flavour counts fully for each of its suppliers, so
    shares may add up to more than 1.
    """
    supplied = latest_rows(ingredients, "ingredient_id", ["provider_id", "cost_per_gram"])
    lines = recipes.where("flavour_id is not null").groupBy("flavour_id", "ingredient_id").agg(
        F.count("*").alias("lines"))
    sold = sales.groupBy("flavour_id").agg(
        F.sum("amount_dollar").alias("revenue"), F.sum("quantity_liters").alias("liters"))
    per_flavour = supplied.join(lines, "ingredient_id").groupBy("provider_id", "flavour_id").agg(
        F.sum(F.col("cost_per_gram") * F.col("lines")).alias("cost_per_liter"))
    dependent = per_flavour.join(sold, "flavour_id", "left").groupBy(F.col("provider_id").alias("supplier")).agg(
        F.count("*").alias("flavours"), F.sum("revenue").alias("revenue"),
        F.sum(F.col("cost_per_liter") * F.col("liters")).alias("recipe_cost"))
    counts = supplied.groupBy("provider_id").agg(F.count("*").alias("ingredients"))
    names = latest_rows(providers, "provider_id", ["name"])
    total = sold.agg(F.sum("revenue")).scalar()
    revenue = F.coalesce("revenue", F.lit(0.0))
    return (counts.join(dependent, F.col("provider_id").eqNullSafe(F.col("supplier")), "left")
            .join(names, "provider_id", "left")
            .select("provider_id", "name", "ingredients", F.coalesce("flavours", F.lit(0)).cast("bigint").alias("flavours"),
                    revenue.alias("revenue"), F.try_divide(revenue, total).alias("revenue_share"),
                    F.coalesce("recipe_cost", F.lit(0.0)).alias("recipe_cost")))

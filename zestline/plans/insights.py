"""Further analyses of sales, customers and the catalogue.

Each function takes cleaned tables (or the customer history) and returns a
report DataFrame. Aggregations run before joins, and joins are equi-joins on
keys whose skew adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zestline.functions.calendar import truncate
from zestline.functions.compare import name_key
from zestline.plans.cleaning import clean
from zestline.plans.datasets import CUSTOMER_TRACKED

# Instant at which customers_as_of reconstructs the customer dimension by default.
DEFAULT_AS_OF = "2024-06-30 23:59:59"
# Sales that reach the load more than this many days after the sale count as late.
LATE_AFTER_DAYS = 7


def customers_as_of(history: DataFrame, instant: str = DEFAULT_AS_OF) -> DataFrame:
    """Each customer's attributes as known at ``instant`` (the version valid then)."""
    t = F.lit(instant).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return history.where(valid).select("customer_id", *CUSTOMER_TRACKED, "valid_from")


def sales_with_customer_as_of(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Point-in-time join: each sale with the customer version valid at the moment of sale.

    An equi-join on customer id with the validity interval as a residual; a
    customer has at most one version per delivery day, so the residual checks
    a bounded number of versions per sale.
    """
    s = sales.select("transaction_id", "customer_id", "transaction_date", "amount_dollar").alias("s")
    h = history.select("customer_id", "name", "location_city", "location_country", "valid_from",
                       "valid_to").alias("h")
    cond = ((F.col("s.customer_id") == F.col("h.customer_id"))
            & (F.col("h.valid_from") <= F.col("s.transaction_date"))
            & (F.col("h.valid_to").isNull() | (F.col("s.transaction_date") < F.col("h.valid_to"))))
    return s.join(h, cond, "left").select(
        "s.transaction_id", "s.customer_id", "s.transaction_date", "s.amount_dollar",
        F.col("h.name").alias("customer_name"), F.col("h.location_city").alias("customer_city"),
        F.col("h.location_country").alias("customer_country"))


def customer_changes(history: DataFrame) -> DataFrame:
    """Each new version of a customer with the tracked columns that changed, NULL changes included."""
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    prev = {c: F.lag(c).over(w) for c in CUSTOMER_TRACKED}
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(prev[c]), F.lit(c)) for c in CUSTOMER_TRACKED]))
    rows = history.select("customer_id", "valid_from", has_prev.alias("_has_prev"),
                          changed.alias("changed_columns"))
    return rows.where("_has_prev").select("customer_id", F.col("valid_from").alias("changed_at"),
                                          "changed_columns")


def customer_name_collisions(current: DataFrame) -> DataFrame:
    """Names held by more than one current customer id."""
    keyed = current.where(F.col("name").isNotNull() & F.col("customer_id").isNotNull()).select(
        name_key("name").alias("name_key"), "customer_id").distinct()
    grouped = keyed.groupBy("name_key").agg(F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
                                             F.count("*").alias("n_ids"))
    return grouped.where(F.col("n_ids") > 1)


def customer_lifetime_summary(current: DataFrame, sales: DataFrame) -> DataFrame:
    """Each current customer's purchase history in one row; customers without sales get zero counts."""
    per_customer = sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
        F.sum("amount_dollar").alias("total_dollars"),
        F.sum("quantity_liters").alias("total_liters"),
        F.count_distinct("flavour_id").alias("flavours"),
        F.count_distinct("transaction_date").alias("baskets"),
    )
    joined = current.select("customer_id", "name").join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id", "name", "first_purchase", "last_purchase", "total_dollars", "total_liters",
        F.coalesce("flavours", F.lit(0)).alias("flavours"), F.coalesce("baskets", F.lit(0)).alias("baskets"))


def ingredient_price_changes(ingredients: DataFrame) -> DataFrame:
    """Ingredients delivered with more than one price: first and latest price and the change."""
    priced = ingredients.where(F.col("ingredient_id").isNotNull() & F.col("cost_per_gram").isNotNull())
    order = F.struct("load_date", "generation_date", "batch_number", "source_file", "cost_per_gram")
    agg = priced.groupBy("ingredient_id").agg(
        F.count_distinct("cost_per_gram").alias("n_prices"),
        F.min(order).getField("cost_per_gram").alias("first_cost"),
        F.max(order).getField("cost_per_gram").alias("last_cost"),
    ).where(F.col("n_prices") > 1)
    pct = F.when(F.col("first_cost") != 0,
                 F.lit(100.0) * (F.col("last_cost") - F.col("first_cost")) / F.col("first_cost"))
    return agg.select("ingredient_id", "n_prices", "first_cost", "last_cost", pct.alias("pct_change"))


def latest_ingredient_prices(ingredients: DataFrame) -> DataFrame:
    """The latest delivered row per ingredient id, in arrival order."""
    order = F.struct("load_date", "generation_date", "batch_number", "source_file",
                     F.col("cost_per_gram").alias("cost"))
    return ingredients.where(F.col("ingredient_id").isNotNull()).groupBy("ingredient_id").agg(
        F.max(order).getField("cost").alias("cost_per_gram"))


def flavour_recipe_cost(recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Cost of one batch of each flavour's recipe at the latest ingredient prices."""
    prices = latest_ingredient_prices(ingredients)
    rows = recipes.where(F.col("flavour_id").isNotNull()).select("flavour_id", "ingredient_id", "quantity_grams")
    joined = rows.join(prices, "ingredient_id", "left")
    unpriced = F.col("cost_per_gram").isNull()
    return joined.groupBy("flavour_id").agg(
        F.count("*").alias("recipe_rows"),
        F.count_if(unpriced).alias("unpriced_rows"),
        F.sum(F.when(~unpriced, F.col("quantity_grams") * F.col("cost_per_gram"))).alias("batch_cost"),
    )


def late_arriving_sales(sales: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per delivery day: rows, rows that arrived more than a week late, undated rows, largest lag."""
    lag = F.date_diff(F.to_date("load_date"), F.to_date("transaction_date"))
    rows = sales.where(F.col("load_date").isNotNull()).select("load_date", lag.alias("lag_days"))
    return rows.groupBy("load_date").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("lag_days") > late_after_days).alias("late_rows"),
        F.count_if(F.col("lag_days").isNull()).alias("unknown_date_rows"),
        F.max("lag_days").cast("bigint").alias("max_lag_days"),
    )


def transaction_id_conflicts(sales: DataFrame) -> DataFrame:
    """Transaction ids carrying more than one distinct sale tuple after cleaning."""
    grouped = sales.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count("*").alias("versions"),
        F.count_distinct("amount_dollar").alias("distinct_amounts"),
        F.min("load_date").alias("first_load"),
        F.max("load_date").alias("last_load"),
        F.array_sort(F.collect_set("amount_dollar")).alias("amounts"),
    )
    return grouped.where(F.col("versions") > 1)


def top_flavours_by_country(sales: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` highest-revenue flavours in each sale country (a top-k report)."""
    revenue = sales.where(F.col("country").isNotNull() & F.col("flavour_id").isNotNull()).groupBy(
        "country", "flavour_id").agg(F.sum("amount_dollar").alias("revenue"))
    w = Window.partitionBy("country").orderBy(F.col("revenue").desc_nulls_last(), F.col("flavour_id").asc())
    ranked = revenue.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("country", "rank", "flavour_id", "revenue")


def monthly_revenue_rollup(sales: DataFrame) -> DataFrame:
    """Revenue and liters by country and month, with country subtotals and a grand total."""
    rolled = sales.select("country", truncate("month", "transaction_date").alias("month"),
                          "amount_dollar", "quantity_liters").rollup("country", "month").agg(
        F.grouping_id().alias("_gid"),
        F.sum("amount_dollar").alias("revenue"),
        F.sum("quantity_liters").alias("liters"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "country", "month", "revenue", "liters")


def revenue_fanout(sales: DataFrame, recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Revenue per flavour in the sales and in the costed sales report, and their ratio.

    The costed report repeats a sale once per recipe-ingredient match, so its
    revenue is the sales revenue times that match count (at least 1). The
    count is taken from the small catalogue tables; sales are never expanded.
    """
    matches = (
        recipes.select("flavour_id", "ingredient_id").where(F.col("flavour_id").isNotNull())
        .join(ingredients.select("ingredient_id").where(F.col("ingredient_id").isNotNull()).groupBy(
            "ingredient_id").agg(F.count("*").alias("n_ing")), "ingredient_id", "left")
        .groupBy("flavour_id").agg(F.sum(F.coalesce("n_ing", F.lit(1))).alias("fanout"))
    )
    revenue = sales.groupBy("flavour_id").agg(F.sum("amount_dollar").alias("sales_revenue"))
    joined = revenue.join(matches, "flavour_id", "left")
    fanout = F.coalesce("fanout", F.lit(1))
    costed = F.col("sales_revenue") * fanout
    ratio = F.when(F.col("sales_revenue") != 0, fanout.cast("double"))
    return joined.select("flavour_id", "sales_revenue", costed.alias("costed_revenue"), ratio.alias("ratio"))


def distinct_buyers_approx(sales: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per flavour and calendar year, from mergeable HLL sketches."""
    rows = sales.where(F.col("flavour_id").isNotNull() & F.col("customer_id").isNotNull()
                       & F.col("transaction_date").isNotNull())
    return rows.groupBy("flavour_id", truncate("year", "transaction_date").alias("year")).agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k))).cast("bigint").alias("buyers"),
        F.count("*").alias("rows"),
    )


def flavour_demand_trend(sales: DataFrame) -> DataFrame:
    """Least-squares line through each flavour's yearly liters, projected one year ahead."""
    points = sales.where(F.col("flavour_id").isNotNull() & F.col("transaction_date").isNotNull()).groupBy(
        "flavour_id", F.year("transaction_date").alias("x")).agg(
        F.coalesce(F.sum("quantity_liters"), F.lit(0)).cast("double").alias("y"))
    fitted = points.groupBy("flavour_id").agg(
        F.count("*").alias("points"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.max("x").alias("_last"),
    ).where(F.col("points") >= 2)
    return fitted.select("flavour_id", "points", "slope", "intercept",
                         (F.col("intercept") + F.col("slope") * (F.col("_last") + 1)).alias("forecast"))


def customer_retention(sales: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers who buy in that and every later month with any sales."""
    bought = sales.where("customer_id is not null and transaction_date is not null").select(
        "customer_id", truncate("month", "transaction_date").alias("month")).distinct()
    first = bought.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = bought.join(first, "customer_id").groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_customers"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    months = bought.select("month").distinct()
    grid = (sizes.withColumn("last", months.agg(F.max("month")).scalar())
            .withColumn("month", F.explode(F.expr("sequence(cohort_month, last, interval 1 month)")))
            .join(months, "month", "left_semi"))
    since = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month"))
    count = F.coalesce("active_customers", F.lit(0)).cast("bigint")
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", since.cast("int").alias("months_since"), "cohort_size",
        count.alias("active_customers"), (count / F.col("cohort_size")).alias("retention"))


def corrected_sales(sales: DataFrame) -> DataFrame:
    """One row per transaction id, its last delivery; sales without an id all stay.

    ``sales`` are delivered or clean sales with their line number. An id's last
    delivery is also the last of its own line, so ids need no cleaning first.
    """
    last = clean(sales.where("transaction_id is not null"), "salestransactions_bronze", with_row=True, last_by=["transaction_id"])
    return last.unionByName(clean(sales.where("transaction_id is null"), "salestransactions_bronze", with_row=True))


def revenue_after_corrections(sales: DataFrame, corrected: DataFrame) -> DataFrame:
    """Each month's revenue as reported, where corrected sales count beside the originals, and as corrected."""
    month = truncate("month", "transaction_date").alias("month")
    both = sales.select(month, "amount_dollar", F.lit(False).alias("final")).unionByName(
        corrected.select(month, "amount_dollar", F.lit(True).alias("final")))
    reported, final = ~F.col("final"), F.col("final")
    return both.groupBy("month").agg(
        F.count_if(reported).alias("reported_rows"),
        F.sum(F.when(reported, F.col("amount_dollar"))).alias("reported_revenue"),
        F.count_if(final).alias("corrected_rows"),
        F.sum(F.when(final, F.col("amount_dollar"))).alias("corrected_revenue"))

"""Frequent pairs and triples of items in baskets (Apriori, two levels).

Baskets are first reduced to their distinct frequent items. Pairs are counted
from each basket's item combinations; a basket's distinct items are bounded
by the item catalogue, not by its row count, so a hot basket costs at most
the catalogue's pairs. Triples are only counted for candidates whose three
sub-pairs are all frequent (the Apriori property), by looking each candidate
up in the baskets that hold its first two items.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_itemsets(rows: DataFrame, basket: list[str], item: str, min_count: int | None = None,
                      per_thousand: float = 1.0) -> DataFrame:
    """Sets of 2 or 3 distinct items contained in at least ``min_count`` baskets.

    With ``min_count`` unset it is ``max(2, ceil(baskets * per_thousand / 1000))``.
    Returns (items sorted ascending, size, support_count, support).
    """
    keep = F.lit(True)
    for c in basket + [item]:
        keep = keep & F.col(c).isNotNull()
    pairs_of = rows.where(keep).select(*basket, F.col(item).alias("item")).distinct()
    baskets = pairs_of.select(*basket).distinct().count()
    if baskets == 0:
        schema = "items array<bigint>, size int, support_count bigint, support double"
        return rows.sparkSession.createDataFrame([], schema)
    if min_count is None:
        min_count = max(2, math.ceil(baskets * per_thousand / 1000.0))

    singles = pairs_of.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    kept = pairs_of.join(singles.select("item"), "item")
    carts = kept.groupBy(*basket).agg(F.array_sort(F.collect_list("item")).alias("items"))
    carts = carts.where(F.size("items") >= 2)

    pair_expr = "flatten(transform(items, (a, i) -> transform(slice(items, i + 2, size(items)), b -> array(a, b))))"
    pairs = (carts.select(F.explode(F.expr(pair_expr)).alias("items"))
             .groupBy("items").agg(F.count("*").alias("support_count"))
             .where(F.col("support_count") >= min_count))

    p1 = pairs.select(F.col("items")[0].alias("a"), F.col("items")[1].alias("b"))
    p2 = pairs.select(F.col("items")[0].alias("a"), F.col("items")[1].alias("c"))
    p3 = pairs.select(F.col("items")[0].alias("b"), F.col("items")[1].alias("c"))
    candidates = p1.join(p2, "a").where(F.col("b") < F.col("c")).join(p3, ["b", "c"])

    # Baskets holding a and b, from the exploded pair rows, then test c.
    basket_pairs = carts.select(*basket, "items", F.explode(F.expr(pair_expr)).alias("ab")).select(
        *basket, "items", F.col("ab")[0].alias("a"), F.col("ab")[1].alias("b"))
    triples = (basket_pairs.join(candidates, ["a", "b"])
               .where(F.array_contains("items", F.col("c")))
               .groupBy("a", "b", "c").agg(F.count("*").alias("support_count"))
               .where(F.col("support_count") >= min_count)
               .select(F.array("a", "b", "c").alias("items"), "support_count"))

    out = pairs.withColumn("size", F.lit(2)).unionByName(triples.withColumn("size", F.lit(3)))
    return out.select(F.col("items").cast("array<bigint>").alias("items"), F.col("size").cast("int"),
                      "support_count", (F.col("support_count") / F.lit(float(baskets))).alias("support"))

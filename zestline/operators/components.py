"""Connected components of a graph by randomised contraction.

Each round gives every node a fresh random order (a hash of the node and the
round) and folds it into the first of itself and its neighbours; links inside a
folded group disappear. A constant share of the nodes is folded in each round
whatever the graph's shape, so the rounds grow with the logarithm of its size,
also for one long chain. Rounds end when no link is left. Lineage is cut with
reliable checkpoints, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zestline.session import ensure_checkpoint_dir

LINKS_A_TASK = 200_000


def linked_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every node that has a link with the smallest node it can reach.

    ``left`` and ``right`` hold nodes of one kind; links count both ways. NULL
    ends and links of a node to itself are ignored. Returns (node, component).
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b").distinct().checkpoint()
    folds: list[DataFrame] = []
    while left_over := links.count():
        tasks = 1 + left_over // LINKS_A_TASK  # links dwindle from round to round
        links = links.coalesce(tasks)
        order = lambda node: F.struct(F.xxhash64(F.lit(len(folds)), node).alias("draw"), F.col(node).alias("node"))
        ends = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        firsts = ends.groupBy("a").agg(F.min(order("b")).alias("near"))
        fold = firsts.select(F.col("a").alias("node"), F.least(F.col("near"), order("a"))["node"].alias("into"))
        folds.append(fold)
        links = links.join(fold.select(F.col("node").alias("a"), F.col("into").alias("left_into")), "a").coalesce(tasks) \
            .join(fold.select(F.col("node").alias("b"), F.col("into").alias("right_into")), "b") \
            .where("left_into <> right_into") \
            .select(F.least("left_into", "right_into").alias("a"), F.greatest("left_into", "right_into").alias("b")) \
            .coalesce(tasks).distinct().coalesce(tasks).checkpoint()
    if not folds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    reached = folds.pop()
    while folds:
        later = reached.select(F.col("node").alias("into"), F.col("into").alias("last"))
        reached = folds.pop().join(later, "into", "left").select("node", F.coalesce("last", "into").alias("into"))
    reached = reached.checkpoint()
    smallest = reached.groupBy("into").agg(F.min("node").alias("least"))
    return reached.join(smallest, "into").select("node", F.least("least", "into").alias("component"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every left node with the smallest left node in its component.

    ``edges`` links nodes of two kinds, such as customers and their names; left
    nodes that share a right node belong together. NULL ends are ignored.
    Returns (left, component, component_size).
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct().checkpoint()
    first = links.groupBy(right).agg(F.min(left).alias("_first"))
    joined = linked_components(links.join(first, right).select(left, "_first"), left, "_first")
    labels = links.select(left).distinct().join(joined.withColumnRenamed("node", left), left, "left") \
        .select(left, F.coalesce("component", left).alias("component"))
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select(left, "component", "component_size")

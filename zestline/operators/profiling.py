"""Column profiles of any table, as DataFrames.

Each profile is one aggregation pass over the table (all columns at once),
then a small unpivot of the per-column results; no column is collected to the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zestline.session import ensure_checkpoint_dir

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOATING = (T.FloatType, T.DoubleType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _unpivot(df: DataFrame, columns: list[str], stats: list[str]) -> DataFrame:
    """One aggregated row with ``<i>__<stat>`` fields to one row per column."""
    rows = [F.struct(F.lit(c).alias("column"), *[F.col(f"{i}__{s}").alias(s) for s in stats])
            for i, c in enumerate(columns)]
    return df.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _value(df: DataFrame, name: str):
    """A numeric column as DOUBLE with NaN treated as missing."""
    col = F.col(f"`{name}`").cast("double")
    if isinstance(df.schema[name].dataType, FLOATING):
        col = F.when(~F.isnan(col), col)
    return col


def exact_quantiles(df: DataFrame, columns: list[str], qs=(0.25, 0.5, 0.75)) -> DataFrame:
    """Linearly interpolated quantiles of several numeric columns; returns (column, q, value)."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), _value(df, c).alias("v")) for c in columns])).alias("p")).select("p.*")
    return quantiles_by_key(pairs, qs)


def quantiles_by_key(pairs: DataFrame, qs) -> DataFrame:
    """Linearly interpolated quantiles of ``v`` for each value of ``column``, exact and distributed.

    Values are counted per (column, value), range-partitioned and ranked with
    per-partition running counts plus offsets from a small table of
    partition totals; the two ranks around ``(count - 1) * q`` are then
    looked up. The partitioned counts are checkpointed, since range bounds come
    from a sample: totals and running counts must see the same partitions.
    Nothing holds all values of a key: a value repeated a third of all rows is
    one counted row. Returns (column, q, value).
    """
    counted = pairs.where(F.col("v").isNotNull()).groupBy("column", "v").agg(F.count("*").alias("n"))
    ensure_checkpoint_dir(pairs.sparkSession)
    ranged = counted.repartitionByRange("column", "v").withColumn("pid", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("pid", "column").agg(F.sum("n").alias("t"))
    before = Window.partitionBy("column").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("pid", "column", F.coalesce(F.sum("t").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("pid", "column").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranks = ranged.join(offsets, ["pid", "column"]).select(
        "column", "v", (F.col("offset") + F.coalesce(F.sum("n").over(within), F.lit(0))).alias("start"),
        "n")
    sizes = ranged.groupBy("column").agg(F.sum("n").alias("count"))
    wanted = sizes.select("column", "count", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
    wanted = wanted.select("column", "q", ((F.col("count") - 1) * F.col("q")).alias("pos"))
    wanted = wanted.select("column", "q", "pos", F.floor("pos").cast("bigint").alias("k0"))
    wanted = wanted.withColumn("k1", F.col("k0") + 1)
    hit0 = F.col("start") <= F.col("k0")
    lo = wanted.join(ranks, "column").where(hit0 & (F.col("k0") < F.col("start") + F.col("n"))).select(
        "column", "q", "pos", "k0", "k1", F.col("v").alias("v0"))
    hi = wanted.join(ranks, "column").where(
        (F.col("start") <= F.col("k1")) & (F.col("k1") < F.col("start") + F.col("n"))).select(
        "column", "q", F.col("v").alias("v1"))
    both = lo.join(hi, ["column", "q"], "left")
    frac = F.col("pos") - F.col("k0")
    value = F.when(F.col("v1").isNull() | (frac == 0), F.col("v0")).otherwise(
        F.col("v0") + (F.col("v1") - F.col("v0")) * frac)
    return both.select("column", "q", value.alias("value"))


def profile_numeric(df: DataFrame) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column.

    Moments come from one aggregation over all columns; the quartiles from
    :func:`exact_quantiles`, so no column is ever gathered in one buffer.
    """
    cols = numeric_columns(df)
    stats = ["count", "mean", "std", "min", "max"]
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, count bigint, mean double, std double, "
                                               "min double, p25 double, p50 double, p75 double, max double")
    aggs = []
    for i, c in enumerate(cols):
        v = _value(df, c)
        aggs += [F.count(v).alias(f"{i}__count"), F.avg(v).alias(f"{i}__mean"),
                 F.stddev_samp(v).alias(f"{i}__std"), F.min(v).alias(f"{i}__min"), F.max(v).alias(f"{i}__max")]
    moments = _unpivot(df.agg(*aggs), cols, stats)
    quarts = exact_quantiles(df, cols).groupBy("column").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("value"))
    quarts = quarts.select("column", *[F.col(f"`{q}`").alias(n) for q, n in
                                       [("0.25", "p25"), ("0.5", "p50"), ("0.75", "p75")]])
    return moments.join(quarts, "column", "left").select(
        "column", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def profile_quantiles_approx(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per numeric column from mergeable quantile summaries.

    Each reported quartile is an actual value whose rank is within
    ``1/accuracy`` of the exact rank; no column is sorted.
    """
    cols = numeric_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, count bigint, p25 double, p50 double, p75 double")
    aggs = []
    for i, c in enumerate(cols):
        v = _value(df, c)
        aggs += [F.count(v).alias(f"{i}__count"),
                 F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"{i}__q")]
    one = df.agg(*aggs).select(*[x for i in range(len(cols)) for x in (
        F.col(f"{i}__count"), F.col(f"{i}__q")[0].alias(f"{i}__p25"),
        F.col(f"{i}__q")[1].alias(f"{i}__p50"), F.col(f"{i}__q")[2].alias(f"{i}__p75"))])
    return _unpivot(one, cols, ["count", "p25", "p50", "p75"])


def profile_text(df: DataFrame) -> DataFrame:
    """count, distinct values, commonest value (ties: smallest) and its frequency per text column.

    Values are counted per (column, value) with a partial aggregation, so a
    column's commonest value is found without gathering the column anywhere.
    """
    cols = text_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, count bigint, unique bigint, top string, freq bigint")
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("value")) for c in cols])).alias("p")).select("p.*")
    counts = pairs.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count("*").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").cast("binary").alias("bytes"),
                          F.col("value").alias("value")))
    per_col = counts.groupBy("column").agg(
        F.sum("n").alias("count"), F.count("*").alias("unique"), best.alias("b"))
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "pos int, column string")
    out = names.join(per_col, "column", "left")
    return out.orderBy("pos").select(
        "column", F.coalesce("count", F.lit(0)).alias("count"), F.coalesce("unique", F.lit(0)).alias("unique"),
        F.col("b.value").alias("top"), (-F.col("b.neg")).alias("freq"))


def profile_schema(df: DataFrame) -> DataFrame:
    """Position, name, type, row count and non-null count of every column."""
    fields = df.schema.fields
    one = df.agg(F.count("*").alias("rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"{i}__non_null")
                                             for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(i + 1).cast("bigint").alias("position"), F.lit(f.name).alias("column"),
                     F.lit(f.dataType.simpleString()).alias("type"), F.col("rows").alias("rows"),
                     F.col(f"{i}__non_null").alias("non_null")) for i, f in enumerate(fields)]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def null_percent(df: DataFrame) -> DataFrame:
    """Percentage of missing values (NULL, or NaN in a floating column) per column."""
    fields = df.schema.fields
    aggs = [F.count("*").alias("rows")]
    for i, f in enumerate(fields):
        col = F.col(f"`{f.name}`")
        missing = col.isNull()
        if isinstance(f.dataType, FLOATING):
            missing = missing | F.isnan(col)
        aggs.append(F.count_if(missing).alias(f"{i}__missing"))
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column"),
                     F.when(F.col("rows") > 0, F.lit(100.0) * F.col(f"{i}__missing") / F.col("rows"))
                     .alias("null_pct")) for i, f in enumerate(fields)]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def head_in_order(df: DataFrame, order, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-k: each task keeps its own best ``n``)."""
    return df.orderBy(*order).limit(n)

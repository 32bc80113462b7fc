"""Type-2 history (slowly changing dimension) and keyed upsert.

``build_history`` replays every delivery run at once with two windows per key;
``apply_run`` applies one run to a stored history (the incremental form used by
the pipeline and the streaming job); ``literal_history`` reproduces the
literal two-run model including its defects, for comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zestline.functions.compare import differs_null_safe, differs_plain
from zestline.operators.dedup import keep_last

HISTORY_COLUMNS = ["valid_from", "valid_to", "is_current"]


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Delete target rows whose ``key`` occurs in ``source``, then insert every source row.

    NULL keys never match, so NULL-key target rows stay next to their source
    copies and duplicate source keys are all inserted. The anti join reads only
    the distinct source keys, which Spark reduces map-side before shuffling.
    """
    source_keys = source.select(key).where(F.col(key).isNotNull()).distinct()
    kept = target.join(source_keys, on=key, how="left_anti")
    return kept.unionByName(source.select(*target.columns))


def _run_snapshots(deliveries: DataFrame, key: str, run: str, order: list[str], values: list[str]) -> DataFrame:
    """Last delivered row per key and run, in ``order`` (NULL lowest)."""
    ordered = F.struct(*[F.col(c) for c in order])
    return keep_last(deliveries, [key, run], ordered, values)


def build_history(deliveries: DataFrame, key: str, tracked: list[str], run: str,
                  order: list[str], lineage: list[str]) -> DataFrame:
    """Sound type-2 history from every delivered row.

    Each distinct ``run`` value is one run, in ascending order, stamped with its
    own value. In a run a key's source row is its last row in ``order``; keys
    absent from a run keep their state. A run opens a version when the key is
    new or a ``tracked`` column differs null-safely from the current version;
    opening closes the previous version at the run's stamp.

    Rows with a NULL key or run are not history and are left out. The window
    per key holds at most one row per run, whatever the delivery volume.
    """
    values = [c for c in tracked + lineage if c not in (key, run)]
    rows = deliveries.where(F.col(key).isNotNull() & F.col(run).isNotNull())
    snaps = _run_snapshots(rows, key, run, order, values)
    by_key = Window.partitionBy(key).orderBy(run)
    state = F.struct(*[F.col(c) for c in tracked])
    prev = F.lag(state).over(by_key)
    opened = snaps.withColumn("_opens", prev.isNull() | ~prev.eqNullSafe(state)).where("_opens")
    out = opened.withColumns({
        "valid_from": F.col(run).cast("timestamp_ntz"),
        "valid_to": F.lead(F.col(run)).over(by_key).cast("timestamp_ntz"),
    }).withColumn("is_current", F.col("valid_to").isNull())
    return out.select(key, *tracked, *lineage, *HISTORY_COLUMNS)


def apply_run(history: DataFrame | None, batch: DataFrame, key: str, tracked: list[str],
              order: list[str], lineage: list[str], as_of: Column) -> DataFrame:
    """Apply one delivery run to a stored history and return the new history.

    Same rules as :func:`build_history` for a single run stamped ``as_of``.
    Applying a run whose rows all match the current versions changes nothing.
    """
    values = [c for c in tracked + lineage if c != key]
    rows = batch.where(F.col(key).isNotNull())
    src = keep_last(rows, [key], F.struct(*[F.col(c) for c in order]), values)
    opened = src.select(key, *tracked, *lineage).withColumns({
        "valid_from": as_of.cast("timestamp_ntz"),
        "valid_to": F.lit(None).cast("timestamp_ntz"),
        "is_current": F.lit(True),
    })
    if history is None:
        return opened
    current = history.where("is_current").alias("h")
    s = src.alias("s")
    joined = s.join(current, on=F.col(f"s.{key}") == F.col(f"h.{key}"), how="left")
    opens = joined.where(F.col(f"h.{key}").isNull() | differs_null_safe("s", "h", tracked))
    changed_keys = opens.where(F.col(f"h.{key}").isNotNull()).select(F.col(f"s.{key}").alias(key))
    new_rows = opens.select(*[F.col(f"s.{c}").alias(c) for c in [key, *tracked, *lineage]]).withColumns({
        "valid_from": as_of.cast("timestamp_ntz"),
        "valid_to": F.lit(None).cast("timestamp_ntz"),
        "is_current": F.lit(True),
    })
    flagged = history.join(changed_keys.withColumn("_closes", F.lit(True)), on=key, how="left")
    closes = F.col("is_current") & F.col("_closes").isNotNull()
    updated = flagged.withColumns({
        "valid_to": F.when(closes, as_of.cast("timestamp_ntz")).otherwise(F.col("valid_to")),
        "is_current": F.when(closes, F.lit(False)).otherwise(F.col("is_current")),
    }).select(*history.columns)
    return updated.unionByName(new_rows.select(*history.columns))


def literal_history(first: DataFrame, second: DataFrame, key: str, tracked: list[str],
                    lineage: list[str], t1: Column, t2: Column) -> DataFrame:
    """The literal two-run customer model, defects kept.

    Run 1 marks every source row current at ``t1``. Run 2 re-emits every
    current row with ``valid_from`` reset to ``t2`` (E), an expired copy per
    differing source row (X, plain ``!=`` so NULL changes are missed), and a
    new current row per differing match or unmatched source row (N). The keyed
    replace then deletes run-1 rows whose key is in E, X or N and inserts all
    three, copies kept.
    """
    cols = [key, *tracked, *lineage]
    ts = "timestamp_ntz"
    r1 = first.select(*cols).withColumns({
        "valid_from": t1.cast(ts), "valid_to": F.lit(None).cast(ts), "is_current": F.lit(True)})
    e = r1.where("is_current").withColumn("valid_from", t2.cast(ts))
    ea, sa = e.alias("e"), second.select(*cols).alias("s")
    x = ea.join(sa, F.col(f"e.{key}") == F.col(f"s.{key}")).where(differs_plain("e", "s", tracked)).select(
        *[F.col(f"e.{c}").alias(c) for c in cols]).withColumns({
            "valid_from": t2.cast(ts), "valid_to": t2.cast(ts), "is_current": F.lit(False)})
    n = sa.join(ea, F.col(f"s.{key}") == F.col(f"e.{key}"), "left").where(
        F.col(f"e.{key}").isNull() | differs_plain("e", "s", tracked)).select(
        *[F.col(f"s.{c}").alias(c) for c in cols]).withColumns({
            "valid_from": t2.cast(ts), "valid_to": F.lit(None).cast(ts), "is_current": F.lit(True)})
    batch = e.unionByName(x).unionByName(n)
    keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    kept = r1.join(keys, on=key, how="left_anti")
    return kept.unionByName(batch)

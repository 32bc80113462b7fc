"""Queries without reference SQL, checked against brute force, exact answers or bounds."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from zestline.jobs import analysis, customers, profiles, reports
from zestline.jobs.inputs import Inputs
from zestline.functions.compare import name_key
from zestline.operators.components import connected_components

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, SCALE)


def test_flavour_relations_approx_within_bounds(spark, folder):
    exact = {(r.flavour_id1, r.flavour_id2): r for r in reports.flavour_relations(spark, folder).collect()}
    approx = reports.flavour_relations_approx(spark, folder).collect()
    assert len(approx) == len(exact)
    counts = [r.total_pair_count for r in approx]
    assert counts == sorted(counts, reverse=True)
    for r in approx:
        e = exact[(r.flavour_id1, r.flavour_id2)]
        assert r.total_pair_count == e.total_pair_count
        for c in ["unique_customers", "unique_countries", "unique_towns", "unique_postal_codes"]:
            want, got = e[c], r[c]
            if want <= 10:
                assert got == want, (c, want, got)
            else:
                assert abs(got - want) <= 0.1 * want, (c, want, got)


def test_distinct_buyers_within_five_percent(spark, folder):
    sales = Inputs(spark, folder).sales()
    exact = {(r.flavour_id, r.year): (r.n, r.rows) for r in sales.where(
        F.col("flavour_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
    ).groupBy("flavour_id", F.trunc(F.to_date("transaction_date"), "year").cast("timestamp_ntz").alias("year")).agg(
        F.count_distinct("customer_id").alias("n"), F.count("*").alias("rows")).collect()}
    got = analysis.distinct_buyers_approx(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        n, rows = exact[(r.flavour_id, r.year)]
        assert r.rows == rows
        assert r.buyers == n if n <= 10 else abs(r.buyers - n) <= 0.05 * n


def test_approximate_quartiles_are_values_near_the_rank(spark, folder):
    table = spark.read.parquet(os.path.join(folder, "salestransactions_bronze.parquet"))
    got = {r.column: r for r in profiles.profile_quantiles_approx(spark, folder).collect()}
    for column, r in got.items():
        values = np.sort(np.array([v[0] for v in table.select(column).where(F.col(column).isNotNull())
                                   .collect()], dtype=float))
        assert r["count"] == len(values)
        for q, value in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            lo = np.searchsorted(values, value, side="left")
            hi = np.searchsorted(values, value, side="right")
            assert hi > lo, (column, q, value)
            target = q * len(values)
            assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values), (column, q)


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_identity_clusters_match_union_find(spark, folder):
    cleaned = Inputs(spark, folder).clean("customers").where(
        F.col("customer_id").isNotNull() & F.col("name").isNotNull())
    rows = cleaned.select("customer_id", name_key("name").alias("k")).distinct().collect()
    first_by_key = {}
    pairs = []
    for r in rows:
        pairs.append((r.customer_id, r.customer_id))
        if r.k in first_by_key:
            pairs.append((first_by_key[r.k], r.customer_id))
        else:
            first_by_key[r.k] = r.customer_id
    roots = _union_find(pairs)
    sizes = pd.Series(list(roots.values())).value_counts().to_dict()
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in customers.customer_identity_clusters(
        spark, folder).collect()}
    assert got == {c: (root, sizes[root]) for c, root in roots.items()}


def test_components_chain_through_shared_names(spark):
    # Made-up links: 1-a, 2-a, 2-b, 3-b, 4-c; 5 has no name link.
    edges = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, None)],
                                  "id bigint, k string")
    got = {r.id: (r.component, r.component_size) for r in connected_components(edges, "id", "k").collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_segments_assign_every_buyer_to_its_nearest_centre(spark, folder):
    seg = analysis.customer_segments(spark, folder).toPandas()
    sold = Inputs(spark, folder).sales().select("customer_id").where("customer_id is not null").distinct()
    buyers = sold.join(Inputs(spark, folder).current_customers(), "customer_id", "left_semi")
    assert buyers.count() < sold.count()  # some sales name customers without a record
    assert set(seg.customer_id) == {row.customer_id for row in buyers.collect()} and seg.customer_id.is_unique
    features = ["total_dollars", "total_liters", "baskets", "flavours", "top_flavour_share"]
    x = seg[features].to_numpy(dtype=float)
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0, ddof=1) > 0, x.std(axis=0, ddof=1), 1)
    centres = np.vstack([z[seg.segment.to_numpy() == s].mean(axis=0) for s in sorted(seg.segment.unique())])
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    labels = np.searchsorted(sorted(seg.segment.unique()), seg.segment.to_numpy())
    assert (nearest == labels).mean() >= 0.97
    spend = seg.groupby("segment").total_dollars.mean()
    assert list(spend.index) == sorted(spend.index) and spend.is_monotonic_increasing


def test_recommendations_are_new_ranked_flavours(spark, folder):
    recs = analysis.flavour_recommendations(spark, folder).toPandas()
    bought = Inputs(spark, folder).sales().where(
        F.col("customer_id").isNotNull() & F.col("flavour_id").isNotNull()).select(
        "customer_id", "flavour_id").distinct().toPandas()
    overlap = recs.merge(bought, on=["customer_id", "flavour_id"])
    assert overlap.empty
    current = {row.customer_id for row in Inputs(spark, folder).current_customers().select("customer_id").collect()}
    assert set(recs.customer_id) <= current
    assert recs.groupby("customer_id")["rank"].apply(lambda r: sorted(r) == list(range(1, len(r) + 1))).all()
    assert (recs.groupby("customer_id").size() <= 5).all()
    ordered = recs.sort_values(["customer_id", "rank"])
    assert (ordered.groupby("customer_id").score.apply(lambda s: s.is_monotonic_decreasing)).all()


def test_demand_trend_matches_numpy_fit(spark, folder):
    got = {r.flavour_id: r for r in analysis.flavour_demand_trend(spark, folder).collect()}
    sales = Inputs(spark, folder).sales().where(
        F.col("flavour_id").isNotNull() & F.col("transaction_date").isNotNull())
    points = sales.groupBy("flavour_id", F.year("transaction_date").alias("x")).agg(
        F.coalesce(F.sum("quantity_liters"), F.lit(0)).alias("y")).toPandas()
    for flavour, grp in points.groupby("flavour_id"):
        if len(grp) < 2:
            assert flavour not in got
            continue
        slope, intercept = np.polyfit(grp.x.astype(float), grp.y.astype(float), 1)
        r = got[flavour]
        assert math.isclose(r.slope, slope, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(r.forecast, intercept + slope * (grp.x.max() + 1), rel_tol=1e-6, abs_tol=1e-4)

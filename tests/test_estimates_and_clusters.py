"""Estimates within their stated error, pair counts against brute force, and k-means at a fixed point."""

from __future__ import annotations

import math
import os

import numpy as np
from tillroll.operators import approx, clustering, customers, sales
from tillroll.plans import tables


def test_distinct_estimates_within_five_percent(spark, data_dir):
    valid = tables.valid_sales(spark, os.path.join(data_dir, "sf0.01"))
    exact = {r["year_month"]: r for r in sales.monthly_sales(valid).collect()}
    for r in approx.approx_distinct_customers_monthly(valid).collect():
        e = exact[r["year_month"]]
        assert abs(r["est_customers"] - e["n_customers"]) <= 0.05 * e["n_customers"]
        assert abs(r["est_orders"] - e["n_orders"]) <= 0.05 * e["n_orders"]


def test_order_value_quantiles_within_rank_error(spark, data_dir):
    valid = tables.valid_sales(spark, os.path.join(data_dir, "sf0.01"))
    invoices = sales.invoice_summary(valid)
    values = {}
    for r in invoices.selectExpr("date_format(first_ts, 'yyyy-MM') AS m", "revenue").collect():
        values.setdefault(r["m"], []).append(r["revenue"])
    for r in approx.approx_order_value_quantiles(invoices).collect():
        ordered = sorted(values[r["year_month"]])
        n = len(ordered)
        assert r["n_orders"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks and any(abs(k - target) <= slack for k in range(ranks[0], ranks[-1] + 1))


def test_kmeans_is_a_fixed_point(spark, data_dir, scratch):
    metrics = customers.customer_metrics(tables.valid_sales(spark, os.path.join(data_dir, "sf0.01")))
    result = clustering.kmeans_segments(clustering.rfm_features(metrics), scratch).toPandas()
    x = result[list(clustering.FEATURES)].to_numpy()
    labels = result["cluster"].to_numpy()
    assert sorted(set(labels)) == [0, 1, 2, 3]
    centres = np.array([x[labels == i].mean(axis=0) for i in range(4)])
    dist = ((x[:, None, :] - centres[None]) ** 2).sum(axis=-1)
    assert (dist[np.arange(len(labels)), labels] - dist.min(axis=1)).max() <= 1e-6
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9)

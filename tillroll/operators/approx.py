"""Sketch-based estimates for histories too large for exact distinct counts.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) and quantiles
the Greenwald-Khanna summary behind ``percentile_approx``. Both merge
partial sketches map-side, so a month or country holding most of the lines
still shuffles one small sketch per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import country_key, product_key, year_month_of
from tillroll.schema import TOTAL

# Binary logarithm of a distinct-count sketch's buckets: 2**13 give a standard error of about 1%.
LG_BUCKETS = 13
# Accuracy of the quantile summary: rank error about 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def _estimate(values: str | Column, lg_buckets: int) -> Column:
    """Estimated number of distinct non-NULL values, 0 if there are none."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(values, F.lit(lg_buckets))), F.lit(0)).cast("double")


def approx_distinct_customers_monthly(sales: DataFrame, lg_buckets: int = LG_BUCKETS) -> DataFrame:
    """Per month: exact lines and estimated distinct customers and orders."""
    return sales.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("n_lines"),
        _estimate("customer_id", lg_buckets).alias("est_customers"),
        _estimate("invoice", lg_buckets).alias("est_orders"),
    )


def approx_order_value_quantiles(invoices: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month of each order's first time: orders and estimated median, p90 and p99 order value."""
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    agg = invoices.groupBy(year_month_of("first_ts").alias("year_month")).agg(
        F.count(F.lit(1)).alias("n_orders"), q.alias("_q")
    )
    return agg.select(
        "year_month",
        "n_orders",
        *[F.col("_q")[i].cast(TOTAL).alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_country_distincts(sales: DataFrame, lg_buckets: int = LG_BUCKETS) -> DataFrame:
    """Per country key: exact lines and estimated distinct customers, products and orders."""
    return sales.groupBy(country_key().alias("country")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        _estimate("customer_id", lg_buckets).alias("est_customers"),
        _estimate(product_key(), lg_buckets).alias("est_products"),
        _estimate("invoice", lg_buckets).alias("est_orders"),
    )

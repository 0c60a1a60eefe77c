"""Cancellations and returns, read from the deduplicated lines.

Valid sales are a subset of the distinct lines, so each report here is one
aggregation over the distinct lines with rule flags: the cancelled part and
the sold part of a group are summed side by side, with no join. Tracing single
cancellations to sales orders both in one window per customer and product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    breaks_any_rule,
    country_key,
    invoice_key,
    is_cancelled,
    product_key,
    revenue_of,
    year_month_of,
)
from tillroll.schema import LINE_FIELDS, REVENUE, TOTAL


def _is_valid() -> F.Column:
    return ~breaks_any_rule()


def _cancelled(prefix: str) -> F.Column:
    return F.coalesce(is_cancelled(prefix), F.lit(False))


def _reversed_value() -> F.Column:
    """Minus quantity times price; NULL when either is NULL, so sums skip it."""
    return -revenue_of()


def cancellation_rates(lines: DataFrame, prefix: str = "C") -> DataFrame:
    """Per country key: distinct lines, cancelled lines and their share, value reversed and value sold."""
    cancelled = _cancelled(prefix)
    agg = lines.groupBy(country_key().alias("country")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(cancelled).alias("n_cancelled"),
        F.sum(F.when(cancelled, _reversed_value())).alias("_cancelled"),
        F.sum(F.when(_is_valid(), revenue_of())).alias("_sold"),
    )
    return agg.select(
        "country",
        "n_lines",
        "n_cancelled",
        (F.col("n_cancelled") / F.col("n_lines")).alias("cancel_share"),
        F.coalesce(F.col("_cancelled"), F.lit(0)).cast(TOTAL).alias("cancelled_value"),
        F.coalesce(F.col("_sold"), F.lit(0)).cast(TOTAL).alias("sold_value"),
    )


def returns_by_product(lines: DataFrame, fee_codes: DataFrame, prefix: str = "C") -> DataFrame:
    """Per merchandise product with a cancellation: cancelled lines, units returned and sold, return rate."""
    fees = fee_codes.select(F.upper(F.col("stock_code")).alias("_fee")).dropDuplicates()
    keyed = lines.filter(F.col("stock_code").isNotNull()).withColumn("_product", product_key())
    merch = keyed.join(fees, keyed["_product"] == fees["_fee"], "left_anti")
    cancelled = _cancelled(prefix)
    agg = merch.groupBy(F.col("_product").alias("stock_code")).agg(
        F.count_if(cancelled).alias("n_cancel_lines"),
        F.sum(F.when(cancelled, -F.col("quantity"))).alias("_returned"),
        F.sum(F.when(_is_valid(), F.col("quantity"))).alias("_sold"),
    )
    sold = F.coalesce(F.col("_sold"), F.lit(0)).cast("bigint")
    return agg.filter(F.col("n_cancel_lines") > 0).select(
        "stock_code",
        "n_cancel_lines",
        F.coalesce(F.col("_returned"), F.lit(0)).cast("bigint").alias("units_returned"),
        sold.alias("units_sold"),
        F.when(sold != 0, F.coalesce(F.col("_returned"), F.lit(0)).cast("double") / sold.cast("double")).alias(
            "return_rate"
        ),
    )


def cancelled_value_monthly(lines: DataFrame, prefix: str = "C") -> DataFrame:
    """Per month with cancellations: cancelling invoices, value reversed, valid revenue and their ratio."""
    cancelled = _cancelled(prefix)
    agg = (
        lines.filter(F.col("invoice_ts").isNotNull())
        .groupBy(year_month_of().alias("year_month"))
        .agg(
            F.count_distinct(F.when(cancelled, invoice_key())).alias("n_cancel_invoices"),
            F.sum(F.when(cancelled, _reversed_value())).alias("_cancelled"),
            F.sum(F.when(_is_valid(), revenue_of())).alias("_revenue"),
        )
        .filter(F.col("n_cancel_invoices") > 0)
    )
    revenue = F.col("_revenue").cast(TOTAL)
    value = F.coalesce(F.col("_cancelled"), F.lit(0)).cast(TOTAL)
    return agg.select(
        "year_month",
        "n_cancel_invoices",
        value.alias("cancelled_value"),
        revenue.alias("revenue"),
        F.when(revenue != 0, value.cast("double") / revenue.cast("double")).alias("cancel_ratio"),
    )


def _traceable() -> F.Column:
    return F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("invoice_ts").isNotNull()


def _with_purchase(lines: DataFrame) -> DataFrame:
    """Add ``_product`` and ``_lone``, which with the customer tell purchases apart.

    Lines lacking a customer, code or time match nothing and are spread by their content. Both are stored as
    columns, so that all windows over :data:`_PURCHASE` share one shuffle.
    """
    return lines.withColumns({"_product": product_key(), "_lone": F.when(~_traceable(), F.xxhash64(*LINE_FIELDS))})


_PURCHASE = ("customer_id", "_product", "_lone")


def trace_cancellations(lines: DataFrame, prefix: str = "C") -> DataFrame:
    """Each cancelled line with the customer's latest purchase of the product up to then, if there is one.

    ``lines`` are distinct lines. Sales and cancellations of a customer and product are put in one
    order of time, sales first, and every cancellation looks back to the sale before it: one shuffle
    and no join, and a customer with many lines is spread by product. Of sales at the same time the
    one with the smallest invoice counts.
    """
    cancelled = _cancelled(prefix)
    rows = _with_purchase(lines.filter(cancelled | (_is_valid() & _traceable()))).withColumn("_cancelled", cancelled)
    sale = F.when(~F.col("_cancelled"), F.struct("invoice", "invoice_ts"))
    order = Window.partitionBy(*_PURCHASE).orderBy("invoice_ts", "_cancelled", F.col("invoice").desc())
    back = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumn("_sale", F.last(sale, ignorenulls=True).over(back))
        .filter("_cancelled")
        .select(
            *LINE_FIELDS,
            F.col("_sale.invoice").alias("sale_invoice"),
            F.col("_sale.invoice_ts").alias("sale_ts"),
            F.datediff("invoice_ts", "_sale.invoice_ts").alias("days_to_cancel"),
        )
    )


def net_sales_lines(lines: DataFrame, prefix: str = "C") -> DataFrame:
    """Valid sales with the units that later cancellations took back.

    A cancellation takes its units from the customer's latest sale of the product that has some left,
    so open units behave like a stack: sales raise its height, cancellations lower it, not below zero.
    A sale loses what lies between its top and the lowest height after it. Running sums and minimums
    give these heights without going through the lines one by one; the lowest height after a sale is a running
    minimum from the latest line back, so the work stays in proportion to the lines. Of sales at the same time, the one
    with the higher price, quantity, invoice, code, description and country is on top.
    """
    returned = _cancelled(prefix) & (F.col("quantity") < 0) & _traceable()
    rows = _with_purchase(lines.filter(_is_valid() | returned)).withColumn("_returned", returned)
    order = ["invoice_ts", "_returned", "unit_price", "quantity", "invoice", "stock_code", "description", "country"]
    purchase = Window.partitionBy(*_PURCHASE)
    so_far = purchase.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Cancellations beyond all open units reverse nothing: the height starts again from zero there.
    level = F.sum(F.col("quantity").cast("bigint")).over(so_far)
    later = purchase.orderBy(*(F.desc(column) for column in order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    heights = rows.withColumn("_level", level).withColumn("_height", F.col("_level") - F.least(F.lit(0), F.min("_level").over(so_far)))
    taken = F.least(F.col("quantity"), F.col("_height") - F.min("_height").over(later)).cast("int")
    net = F.col("quantity") - F.col("returned_units")
    return (
        heights.withColumn("returned_units", taken)
        .filter("NOT _returned")
        .select(*LINE_FIELDS, "returned_units", net.alias("net_quantity"), (net * F.col("unit_price")).cast(REVENUE).alias("net_revenue"))
    )

"""Sales summaries over valid sales: KPIs, trends, markets, products and rankings.

Every summary reports the standard measures of a group:

* ``revenue`` -- exact sum of line revenue, widened to DECIMAL(38,3);
* ``n_orders`` -- distinct invoices;
* ``n_customers`` -- distinct non-NULL customer ids.

Two distinct counts in one aggregate make Spark expand each input row once per
distinct column. To keep that expansion small, lines are first collapsed to one
row per (group, invoice, customer) with partial aggregation on the map side;
orders hold many lines, so the expansion then runs on a fraction of the rows.
Hot groups (one country holds most sales) are absorbed by the partial
aggregation, so no key is ever repartitioned or windowed raw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import country_key, product_key, to_decimal_total
from tillroll.operators.spreading import spread, tasks_for

MEASURES: tuple[str, ...] = ("revenue", "n_orders", "n_customers")


def _lines_in(sales: DataFrame) -> Column:
    """How many sale lines a row stands for: one, or what :func:`order_rows` has counted."""
    return F.col("n_lines") if "n_lines" in sales.columns else F.lit(1)


def order_rows(sales: DataFrame) -> DataFrame:
    """Valid sales with the lines of an order and date added up, for reports that don't look at products.

    The rows carry the columns of valid sales, except product and price, and ``n_lines``; every such
    report gives the same result over them. One pass over the lines then serves many reports.
    """
    keys = ["invoice", "customer_id", "year_month", "weekday", "hour"]
    return sales.groupBy(*keys, country_key().alias("country"), F.to_date("invoice_ts").alias("_date")).agg(
        F.min("invoice_ts").alias("invoice_ts"),
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("n_lines"),
    ).drop("_date")


def standard_measures(sales: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Revenue, orders and customers per group of the columns ``keys``.

    ``extra`` holds additional aggregate columns over the order-level rows
    (``revenue``, ``units``, ``n_lines``, ``first_ts`` and ``last_ts`` per group, invoice and
    customer); those that no report asks for are not computed.
    """
    per_order = sales.groupBy(*keys, "invoice", "customer_id").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.sum(_lines_in(sales)).alias("n_lines"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )
    return per_order.groupBy(*keys).agg(
        to_decimal_total(F.sum("revenue")).alias("revenue"),
        F.count_distinct("invoice").alias("n_orders"),
        F.count_distinct("customer_id").alias("n_customers"),
        *extra,
    )


def sales_kpis(sales: DataFrame) -> DataFrame:
    """One row: revenue, orders, customers and average order value.

    An empty input still gives one row: zero revenue and counts, NULL average.
    """
    per_order = sales.groupBy("invoice", "customer_id").agg(F.sum("revenue").alias("revenue"))
    agg = per_order.agg(
        to_decimal_total(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue"),
        F.count_distinct("invoice").alias("n_orders"),
        F.count_distinct("customer_id").alias("n_customers"),
    )
    return agg.select(
        "revenue",
        "n_orders",
        "n_customers",
        F.try_divide(F.col("revenue").cast("double"), F.col("n_orders").cast("double")).alias("avg_order_value"),
    )


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Standard measures per 'yyyy-MM' month with sales."""
    return standard_measures(sales, ["year_month"])


def country_sales(sales: DataFrame) -> DataFrame:
    """Standard measures per country, surrounding white space removed, case kept."""
    return standard_measures(sales.withColumn("country", country_key()), ["country"])


def weekday_sales(sales: DataFrame) -> DataFrame:
    """Standard measures per ISO weekday (Monday 1 to Sunday 7)."""
    return standard_measures(sales, ["weekday"])


def hourly_sales(sales: DataFrame) -> DataFrame:
    """Standard measures per hour of the day, 0 to 23."""
    return standard_measures(sales, ["hour"])


def product_sales(merchandise: DataFrame, n_lines: int | None = None) -> DataFrame:
    """Per product code (trimmed, upper-cased): a stable label, units and standard measures.

    The label is the smallest non-NULL stored description, so reruns agree. An order seldom holds a product
    twice, so for a large history, of about ``n_lines`` lines, they are shuffled before they are combined.
    """
    # The text is a key here, as only numbers can be aggregated without sorting the lines.
    keys = ["stock_code", "invoice", "customer_id", "description"]
    keyed = merchandise.withColumn("stock_code", product_key()).select(*keys, "revenue", "quantity")
    per_order = spread(keyed, tasks_for(merchandise.sparkSession, n_lines or 0), *keys).groupBy(*keys).agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units")
    )
    return per_order.groupBy("stock_code").agg(
        F.min("description").alias("description"),
        F.sum("units").cast("bigint").alias("units"),
        to_decimal_total(F.sum("revenue")).alias("revenue"),
        F.count_distinct("invoice").alias("n_orders"),
        F.count_distinct("customer_id").alias("n_customers"),
    )


def with_revenue_share(summary: DataFrame, few: bool = False) -> DataFrame:
    """Add ``revenue_share``: each row's revenue over the sum of all rows, as a double.

    A summary of ``few`` rows (countries, segments) gets its total from a window over all of them, which
    spares computing it twice. For others, such as customers, a window would pull every row into one
    task; their total is a subquery, so ``summary`` should be read from a stored table.
    """
    revenue = F.sum("revenue")
    total = revenue.over(Window.partitionBy(F.lit(0))) if few else summary.select(revenue).scalar()
    return summary.withColumn(
        "revenue_share", F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    )


def country_revenue_share(sales: DataFrame) -> DataFrame:
    """Each country's revenue and its share of all valid revenue."""
    return with_revenue_share(country_sales(sales), few=True).select("country", "revenue", "revenue_share")


def _is_partial(start: str | None = None, end: str | None = None, known_partial: Sequence[str] = ()) -> Column:
    """Whether a month reaches beyond [start, end], over rows of all months with ``first_date`` and ``last_date``."""
    months = Window.partitionBy(F.lit(0))
    first = F.to_date(F.lit(start)) if start is not None else F.min("first_date").over(months)
    last = F.to_date(F.lit(end)) if end is not None else F.max("last_date").over(months)
    month_first = F.to_date(F.concat(F.col("year_month"), F.lit("-01")))
    partial = (month_first < first) | (F.last_day(month_first) > last)
    if known_partial:
        partial = partial | F.col("year_month").isin(list(known_partial))
    return F.coalesce(partial, F.lit(False))


def month_completeness(
    sales: DataFrame,
    start: str | None = None,
    end: str | None = None,
    known_partial: Sequence[str] = (),
) -> DataFrame:
    """Per month with sales: first and last sale dates, trading days and ``is_partial``.

    A month is partial when it is not wholly inside [start, end] (by default the
    first and last sale dates of the data) or is listed in ``known_partial``.
    The data's bounds are taken over the per-month rows, which are as few as the calendar has months.
    """
    dated = sales.select("year_month", F.to_date("invoice_ts").alias("sale_date"))
    per_month = dated.groupBy("year_month").agg(
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.count_distinct("sale_date").alias("n_trading_days"),
    )
    return per_month.withColumn("is_partial", _is_partial(start, end, known_partial)).select(
        "year_month", "first_date", "last_date", "n_trading_days", "is_partial"
    )


def customer_coverage(sales: DataFrame) -> DataFrame:
    """Lines and revenue with and without a customer id, with revenue shares."""
    summary = (
        sales.groupBy(F.col("customer_id").isNotNull().alias("is_identified"))
        .agg(F.sum(_lines_in(sales)).alias("n_lines"), to_decimal_total(F.sum("revenue")).alias("revenue"))
    )
    return with_revenue_share(summary, few=True)


def monthly_change(monthly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add change and growth of each measure against the previous calendar month.

    The row before counts only if it is the previous month, so a gap gives NULL. ``keys`` adds grouping
    columns (such as country); a group has one row per month of the calendar at most.
    """
    measures = [m for m in MEASURES if m in monthly.columns]
    order = Window.partitionBy(*(keys or [F.lit(0)])).orderBy("year_month")
    month = F.to_date(F.concat("year_month", F.lit("-01")))
    follows = F.add_months(F.lag(month).over(order), 1) == month
    before = {m: F.when(F.col("_follows"), F.col(f"_prev_{m}")) for m in measures}
    out = [*keys, "year_month", *measures]
    for m in measures:
        change = F.col(m) - before[m]
        out.append(change.cast(monthly.schema[m].dataType).alias(f"{m}_change"))
        out.append(F.when(before[m] != 0, change.cast("double") / before[m].cast("double")).alias(f"{m}_growth"))
    return monthly.withColumns({"_follows": follows, **{f"_prev_{m}": F.lag(m).over(order) for m in measures}}).select(*out)


def top_k(summary: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.

    The limit runs first (a top-k sort that keeps k rows per partition), so
    the ranking window only ever sees k rows.
    """
    head = summary.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_months(sales: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue months, flagged when only partly covered."""
    dates = [F.to_date(F.min("first_ts")).alias("first_date"), F.to_date(F.max("last_ts")).alias("last_date")]
    months = standard_measures(sales, ["year_month"], extra=dates).withColumn("is_partial", _is_partial())
    return top_k(months, [F.col("revenue").desc(), F.col("year_month").asc()], k).select(
        "rank", "year_month", "revenue", "n_orders", "n_customers", "is_partial"
    ).orderBy("rank")


def top_markets(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue countries with their share of all valid revenue."""
    shared = with_revenue_share(country_sales(sales), few=True)
    ranked = top_k(shared, [F.col("revenue").desc(), F.col("country").asc_nulls_last()], k)
    return ranked.select("rank", "country", "revenue", "n_orders", "n_customers", "revenue_share").orderBy("rank")


def top_products(merchandise: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue merchandise products."""
    return top_of(product_sales(merchandise), k)


def top_of(products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue rows of :func:`product_sales`."""
    ranked = top_k(products, [F.col("revenue").desc(), F.col("stock_code").asc()], k)
    return ranked.select(
        "rank", "stock_code", "description", "units", "revenue", "n_orders", "n_customers"
    ).orderBy("rank")


def country_monthly_sales(sales: DataFrame) -> DataFrame:
    """Standard measures per country key and month."""
    return standard_measures(sales.withColumn("country", country_key()), ["country", "year_month"])


def country_monthly_change(country_monthly: DataFrame) -> DataFrame:
    """Revenue change and growth of each country against its previous calendar month."""
    revenue_only = country_monthly.select("country", "year_month", "revenue")
    return monthly_change(revenue_only, keys=["country"])


def product_monthly_sales(merchandise: DataFrame) -> DataFrame:
    """Units, revenue and orders per merchandise product and month."""
    keyed = merchandise.withColumn("stock_code", product_key())
    per_order = keyed.groupBy("stock_code", "year_month", "invoice").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units")
    )
    return per_order.groupBy("stock_code", "year_month").agg(
        F.sum("units").cast("bigint").alias("units"),
        to_decimal_total(F.sum("revenue")).alias("revenue"),
        F.count(F.lit(1)).alias("n_orders"),
    )


def weekday_hour_sales(sales: DataFrame) -> DataFrame:
    """Revenue, orders and lines per (ISO weekday, hour) pair with sales."""
    per_order = sales.groupBy("weekday", "hour", "invoice").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("n_lines")
    )
    return per_order.groupBy("weekday", "hour").agg(
        to_decimal_total(F.sum("revenue")).alias("revenue"),
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("n_lines").alias("n_lines"),
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Standard measures and line count per calendar day with sales."""
    dated = sales.withColumn("sale_date", F.to_date("invoice_ts"))
    return standard_measures(dated, ["sale_date"], extra=[F.sum("n_lines").alias("n_lines")])


def invoice_summary(sales: DataFrame) -> DataFrame:
    """One row per invoice: first time, customer, country, lines, products, units and value."""
    return sales.groupBy("invoice").agg(
        F.min("invoice_ts").alias("first_ts"),
        F.min("customer_id").alias("customer_id"),
        F.min(country_key()).alias("country"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(product_key()).alias("n_products"),
        F.sum("quantity").cast("bigint").alias("units"),
        to_decimal_total(F.sum("revenue")).alias("revenue"),
    )


# Order value bands in pounds, tried in order: (name, condition on ``revenue``).
VALUE_BANDS = (
    ("under 50", "revenue < 50"),
    ("50-200", "revenue >= 50 AND revenue < 200"),
    ("200-1000", "revenue >= 200 AND revenue <= 1000"),
    ("over 1000", "revenue > 1000"),
)


def invoice_value_bands(invoices: DataFrame) -> DataFrame:
    """Orders and their value per band of order value, over the rows of :func:`invoice_summary`; every band is listed."""
    bands = [
        F.struct(
            F.lit(name).alias("band"),
            F.count_if(F.expr(within)).alias("n_orders"),
            to_decimal_total(F.coalesce(F.sum(F.expr(f"CASE WHEN {within} THEN revenue END")), F.lit(0))).alias("revenue"),
        )
        for name, within in VALUE_BANDS
    ]
    return invoices.agg(F.array(*bands).alias("bands")).select(F.inline("bands"))


def basket_stats_monthly(sales: DataFrame) -> DataFrame:
    """Per month: orders, and lines, units and value per order."""
    per_order = sales.groupBy("year_month", "invoice").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    agg = per_order.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("n_lines").alias("_lines"),
        F.sum("units").alias("_units"),
        to_decimal_total(F.sum("revenue")).alias("_revenue"),
    )
    n = F.col("n_orders").cast("double")
    return agg.select(
        "year_month",
        "n_orders",
        (F.col("_lines").cast("double") / n).alias("avg_lines_per_order"),
        (F.col("_units").cast("double") / n).alias("avg_units_per_order"),
        (F.col("_revenue").cast("double") / n).alias("avg_order_value"),
    )


def coverage_by_country(sales: DataFrame) -> DataFrame:
    """Per country key: lines, identified lines, revenue and the identified share of revenue."""
    identified = F.col("customer_id").isNotNull()
    agg = sales.groupBy(country_key().alias("country")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(identified).alias("n_identified_lines"),
        to_decimal_total(F.sum("revenue")).alias("revenue"),
        to_decimal_total(F.sum(F.when(identified, F.col("revenue")).otherwise(F.lit(0)))).alias("_identified"),
    )
    share = F.when(F.col("revenue") != 0, F.col("_identified").cast("double") / F.col("revenue").cast("double"))
    return agg.select("country", "n_lines", "n_identified_lines", "revenue", share.alias("identified_share"))


def cumulative_monthly_revenue(monthly: DataFrame) -> DataFrame:
    """Running revenue over all months and within each calendar year.

    The input holds one row per calendar month, so the ordered window runs over
    a few rows per year of history however large the sales table is.
    """
    by_month = Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, 0)
    by_year = (
        Window.partitionBy(F.substring("year_month", 1, 4))
        .orderBy("year_month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return monthly.select(
        "year_month",
        "revenue",
        to_decimal_total(F.sum("revenue").over(by_month)).alias("running_revenue"),
        to_decimal_total(F.sum("revenue").over(by_year)).alias("ytd_revenue"),
    )


def rolling_7day_revenue(daily: DataFrame, days: int = 7) -> DataFrame:
    """Revenue of the trailing ``days`` calendar days ending at each day with sales.

    The input has one row per calendar day, so the ordered window runs over few rows however many sales there are.
    """
    trailing = Window.orderBy(F.unix_date("sale_date")).rangeBetween(1 - days, 0)
    return daily.select(
        "sale_date",
        "revenue",
        to_decimal_total(F.sum("revenue").over(trailing)).alias("rolling_revenue"),
        F.count(F.lit(1)).over(trailing).cast("int").alias("n_days_with_sales"),
    )

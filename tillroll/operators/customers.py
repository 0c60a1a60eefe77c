"""Customer reports over identified valid sales.

Lines are always collapsed to one row per customer (or per customer and
invoice, month or day) with partial aggregation before anything is joined or
windowed, so a customer holding a large share of all lines costs one row per
map task in the shuffle. Windows partitioned by customer only ever see that
customer's months or sale days, which the calendar bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import country_key, to_decimal_total
from tillroll.operators.ordering import with_count_below, with_running_sum
from tillroll.operators.sales import top_k, with_revenue_share
from tillroll.schema import DEFAULT_TIERS


def _month_index(year_month: str) -> F.Column:
    """'yyyy-MM' as a month count, so month differences are integer subtraction."""
    return F.substring(year_month, 1, 4).cast("int") * 12 + F.substring(year_month, 6, 2).cast("int")


def customer_metrics(sales: DataFrame, as_of: str | None = None) -> DataFrame:
    """Per identified customer: last purchase date, days since it, orders and revenue.

    ``as_of`` defaults to the last sale date of all valid sales, identified or
    not; an explicit date drops later sales first.
    """
    if as_of is not None:
        sales = sales.filter(F.to_date("invoice_ts") <= F.to_date(F.lit(as_of)))
    return metrics_of(customer_totals(sales), as_of)


def customer_totals(sales: DataFrame) -> DataFrame:
    """Per customer, all sales without one being one row: last purchase date, orders and revenue."""
    per_order = sales.groupBy("customer_id", "invoice").agg(
        F.to_date(F.max("invoice_ts")).alias("_last"), F.sum("revenue").alias("revenue")
    )
    return per_order.groupBy("customer_id").agg(
        F.max("_last").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("n_orders"),
        to_decimal_total(F.sum("revenue")).alias("revenue"),
    )


def metrics_of(totals: DataFrame, as_of: str | None = None) -> DataFrame:
    """Customer metrics from :func:`customer_totals`, which is read twice: a stored table spares reading the sales again."""
    reference = F.to_date(F.lit(as_of)) if as_of is not None else totals.select(F.max("last_purchase_date")).scalar()
    return totals.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "last_purchase_date",
        F.datediff(reference, F.col("last_purchase_date")).alias("recency_days"),
        "n_orders",
        "revenue",
    )


def segment_column(tiers: Sequence[tuple[str, int | None]] = DEFAULT_TIERS) -> F.Column:
    """The first tier whose day limit the customer's recency does not exceed; a None limit matches all."""
    expr = None
    fallback = None
    for name, limit in tiers:
        if limit is None:
            fallback = F.lit(name)
            break
        cond = F.col("recency_days") <= limit
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    if expr is None:
        return fallback
    return expr.otherwise(fallback) if fallback is not None else expr


def segment_customers(
    metrics: DataFrame, tiers: Sequence[tuple[str, int | None]] = DEFAULT_TIERS
) -> DataFrame:
    """Add ``segment`` to each customer's metrics: active, at_risk or dormant by default."""
    return metrics.withColumn("segment", segment_column(tiers))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Customers and revenue per segment with the share of identified revenue."""
    summary = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_customers"), to_decimal_total(F.sum("revenue")).alias("revenue")
    )
    return with_revenue_share(summary, few=True)


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 by quintile of all customers.

    A score is 1 + floor(5 b / n) where b counts customers strictly below
    (above, for recency) the customer; ties share a score.
    """
    ranked = (
        metrics.withColumn("_neg_recency", -F.col("recency_days"))
        .transform(lambda d: with_count_below(d, "revenue", "_b_m"))
        .transform(lambda d: with_count_below(d, "n_orders", "_b_f"))
        .transform(lambda d: with_count_below(d, "_neg_recency", "_b_r"))
    )
    n = metrics.select(F.count(F.lit(1))).scalar()

    def score(b: str) -> F.Column:
        return (F.lit(1) + F.floor(F.lit(5) * F.col(b) / n)).cast("int")

    return ranked.select(
        "customer_id",
        "recency_days",
        "n_orders",
        "revenue",
        score("_b_r").alias("r_score"),
        score("_b_f").alias("f_score"),
        score("_b_m").alias("m_score"),
    ).withColumn("rfm", F.concat_ws("", "r_score", "f_score", "m_score"))


def _customer_months(identified: DataFrame) -> DataFrame:
    """One row per customer and month bought, with that month's revenue and the first month."""
    per_month = identified.groupBy("customer_id", "year_month").agg(F.sum("revenue").alias("revenue"))
    first = Window.partitionBy("customer_id")
    return per_month.withColumn("first_month", F.min("year_month").over(first))


def monthly_new_customers(identified: DataFrame) -> DataFrame:
    """Per month: buying customers split into new and returning, with each group's revenue."""
    is_new = F.col("year_month") == F.col("first_month")
    agg = _customer_months(identified).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(is_new).alias("n_new"),
        to_decimal_total(F.sum(F.when(is_new, F.col("revenue")).otherwise(F.lit(0)))).alias("new_revenue"),
        to_decimal_total(F.sum(F.when(~is_new, F.col("revenue")).otherwise(F.lit(0)))).alias("returning_revenue"),
    )
    return agg.select(
        "year_month",
        "n_customers",
        "n_new",
        (F.col("n_customers") - F.col("n_new")).alias("n_returning"),
        "new_revenue",
        "returning_revenue",
    )


def cohort_retention(identified: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort buying again 0, 1, 2, ... calendar months later."""
    months = _customer_months(identified).select(
        "customer_id",
        F.col("first_month").alias("cohort_month"),
        (_month_index("year_month") - _month_index("first_month")).cast("int").alias("month_offset"),
    )
    active = months.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("n_active"))
    sizes = active.filter(F.col("month_offset") == 0).select(
        "cohort_month", F.col("n_active").alias("cohort_size")
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "n_active",
        (F.col("n_active") / F.col("cohort_size")).alias("retention"),
    )


def customer_order_gaps(identified: DataFrame) -> DataFrame:
    """Mean, shortest and longest calendar-day gap between consecutive orders per customer.

    The mean of consecutive gaps telescopes to (last - first) / (orders - 1).
    The shortest is 0 when two orders share a date; otherwise it and the
    longest come from consecutive distinct order dates, at most one row per
    customer and calendar day.
    """
    orders = identified.groupBy("customer_id", "invoice").agg(F.to_date(F.min("invoice_ts")).alias("order_date"))
    days = orders.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("_orders_that_day"))
    step = F.datediff("order_date", F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date")))
    gaps = days.withColumn("_gap", step).groupBy("customer_id").agg(
        F.sum("_orders_that_day").alias("n_orders"),
        F.count(F.lit(1)).alias("_n_days"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
        F.min("_gap").alias("_min_step"),
        F.max("_gap").alias("_max_step"),
    )
    several = F.col("n_orders") > 1
    same_day = F.col("n_orders") > F.col("_n_days")
    return gaps.select(
        "customer_id",
        "n_orders",
        F.when(several, F.datediff("_last", "_first") / (F.col("n_orders") - 1)).alias("mean_gap_days"),
        F.when(several, F.when(same_day, F.lit(0)).otherwise(F.col("_min_step"))).cast("int").alias("min_gap_days"),
        F.when(several, F.coalesce(F.col("_max_step"), F.lit(0))).cast("int").alias("max_gap_days"),
    )


def customer_revenue_concentration(metrics: DataFrame) -> DataFrame:
    """Share of identified revenue held by the top 1% and 10% of customers, and how many make half and 80%."""
    order = [F.col("revenue").desc(), F.col("customer_id").asc()]
    running = with_running_sum(
        metrics.select("customer_id", "revenue"), "revenue", order, F.col("revenue"), descending=True
    )
    totals = metrics.select(F.struct(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("t"))).scalar()
    n, total = totals["n"], totals["t"]
    agg = running.agg(
        F.sum(F.when(F.col("running_rows") <= F.ceil(n * 0.01), F.col("revenue"))).alias("_top1"),
        F.sum(F.when(F.col("running_rows") <= F.ceil(n * 0.1), F.col("revenue"))).alias("_top10"),
        F.min(F.when(F.col("running_sum") * 2 >= total, F.col("running_rows"))).alias("_half"),
        F.min(F.when(F.col("running_sum") * 5 >= total * 4, F.col("running_rows"))).alias("_p80"),
    )
    t = total.cast("double")
    return agg.select(
        n.alias("n_customers"),
        F.when(t != 0, F.coalesce(F.col("_top1"), F.lit(0)).cast("double") / t).alias("top_1pct_share"),
        F.when(t != 0, F.coalesce(F.col("_top10"), F.lit(0)).cast("double") / t).alias("top_10pct_share"),
        F.coalesce(F.col("_half"), F.lit(0)).cast("bigint").alias("n_for_half"),
        F.coalesce(F.col("_p80"), F.lit(0)).cast("bigint").alias("n_for_80pct"),
    )


def top_customers(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue customers with their share of identified revenue."""
    shared = with_revenue_share(metrics)
    ranked = top_k(shared, [F.col("revenue").desc(), F.col("customer_id").asc()], k)
    return ranked.select(
        "rank", "customer_id", "revenue", "n_orders", "last_purchase_date", "revenue_share"
    ).orderBy("rank")


def customer_countries(sales: DataFrame) -> DataFrame:
    """Per customer, NULL included, and country key bought in: last purchase date and revenue."""
    return sales.groupBy("customer_id", country_key().alias("country")).agg(
        F.to_date(F.max("invoice_ts")).alias("last_purchase_date"), F.sum("revenue").alias("revenue")
    )


def segment_country_summary(totals: DataFrame, tiers: Sequence[tuple[str, int | None]] = DEFAULT_TIERS) -> DataFrame:
    """Customers and revenue per segment and country key; a customer counts in each country it buys in.

    ``totals`` are the rows of :func:`customer_countries`, read twice: pass a stored table.
    """
    last = F.max("last_purchase_date").over(Window.partitionBy("customer_id"))
    as_of = totals.select(F.max("last_purchase_date")).scalar()
    tagged = totals.filter(F.col("customer_id").isNotNull()).withColumn("recency_days", F.datediff(as_of, last))
    return tagged.groupBy(segment_column(tiers).alias("segment"), "country").agg(
        F.count(F.lit(1)).alias("n_customers"), to_decimal_total(F.sum("revenue")).alias("revenue")
    )


def segment_transitions(days: DataFrame, tiers: Sequence[tuple[str, int | None]] = DEFAULT_TIERS) -> DataFrame:
    """Per month end, how many customers moved from one activity segment to another since the month end before.

    ``days`` has one row per ``customer_id`` (NULL included) and ``sale_date``; it is read twice, so pass a
    stored table. A customer's segment at a month end follows from the last purchase up to then: each
    month with purchases counts for the month ends up to the next such month. The calendar bounds the
    rows of a customer.
    """
    month = F.trunc("sale_date", "MM")
    bounds = days.select(F.max("sale_date").alias("last"))
    last_end = F.when(F.last_day("last") == F.col("last"), F.col("last")).otherwise(F.date_sub(F.trunc("last", "MM"), 1))
    latest = days.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", month.alias("month")).agg(F.max("sale_date").alias("bought"))
    by_customer = Window.partitionBy("customer_id")
    until = F.least(
        F.add_months(F.lead("month").over(by_customer.orderBy("month")), -1), F.trunc(bounds.select(last_end).scalar(), "MM")
    )
    ends = (
        latest.withColumn("_until", until)
        .filter(F.col("month") <= F.col("_until"))
        .select("customer_id", "bought", F.explode(F.sequence("month", "_until", F.expr("interval 1 month"))).alias("month"))
        .withColumn("month_end", F.last_day("month"))
        .withColumn("recency_days", F.datediff("month_end", "bought"))
        .withColumn("to_segment", segment_column(tiers))
    )
    moves = ends.withColumn("from_segment", F.lag("to_segment").over(by_customer.orderBy("month_end"))).filter("from_segment IS NOT NULL")
    return moves.groupBy("month_end", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("n_customers"))


def sale_days(sales: DataFrame) -> DataFrame:
    """One row per customer, NULL included, and calendar day with a valid sale."""
    return sales.select("customer_id", F.to_date("invoice_ts").alias("sale_date")).distinct()


def revenue_change_drivers(sales: DataFrame) -> DataFrame:
    """Split each month's revenue change from the previous calendar month by what its customers did.

    Lines are first summed per customer and month. A customer's month adds to the change of that month
    and, as revenue that is gone or compared, to that of the next one; both entries come from the same
    row and its neighbours, so the history is read once. Only months whose previous month has sales too
    are listed, and the parts add up exactly.
    """
    months = sales.groupBy("customer_id", "year_month").agg(F.sum("revenue").alias("revenue")).withColumn("m", _month_index("year_month"))
    # All sales without customer are one group of a few months.
    order = Window.partitionBy("customer_id").orderBy("m")
    months = months.withColumns(
        {"before": F.lag("m").over(order), "revenue_before": F.lag("revenue").over(order), "after": F.lead("m").over(order)}
    )
    revenue, none = F.col("revenue"), F.lit(0)
    known, stayed = F.col("customer_id").isNotNull(), F.col("before") == F.col("m") - 1
    change = revenue - F.col("revenue_before")

    def entry(month: F.Column, amount: F.Column, **parts: F.Column) -> F.Column:
        sums = [to_decimal_total(F.coalesce(parts.get(name, none), none)).alias(name) for name in CHANGE_PARTS]
        return F.struct(month.alias("m"), to_decimal_total(amount).alias("revenue_change"), *sums)

    now = entry(
        F.col("m"),
        revenue,
        new_customers=F.when(known & F.col("before").isNull(), revenue),
        came_back=F.when(known & (F.col("before") < F.col("m") - 1), revenue),
        spent_more=F.when(known & stayed & (change > 0), change),
        spent_less=F.when(known & stayed & (change < 0), change),
        no_customer=F.when(~known, revenue),
    )
    gone = F.coalesce(F.col("after") != F.col("m") + 1, F.lit(True))
    then = entry(F.col("m") + 1, -revenue, left_customers=F.when(known & gone, -revenue), no_customer=F.when(~known, -revenue))
    flagged = [F.struct(F.lit(is_now).alias("now"), e.alias("e")) for is_now, e in ((True, now), (False, then))]
    agg = months.select(F.inline(F.array(*flagged))).groupBy("e.m").agg(
        *(to_decimal_total(F.sum(f"e.{name}")).alias(name) for name in ("revenue_change", *CHANGE_PARTS)),
        F.count_if("now").alias("_now"),
        F.count_if(~F.col("now")).alias("_then"),
    )
    month = F.format_string("%04d-%02d", F.floor((F.col("m") - 1) / 12), (F.col("m") - 1) % 12 + 1)
    return agg.filter("_now > 0 AND _then > 0").select(month.alias("year_month"), "revenue_change", *CHANGE_PARTS)


# How a month's revenue can differ from the month before, in report order.
CHANGE_PARTS = ("new_customers", "came_back", "spent_more", "spent_less", "left_customers", "no_customer")

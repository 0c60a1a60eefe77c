"""Ready-to-run reports over a folder of input tables.

Each function takes a session and the folder holding the input tables
(``order_lines.parquet``, ``fee_codes.parquet``, ...) and returns a lazy
DataFrame; nothing is collected. Reports share their inputs through the
loaders in :mod:`tillroll.plans.tables`, so every report reads the raw
history with the declared schema and cleans it the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import posixpath

from tillroll.operators import approx, cancellations, cleaning, clustering, customers, feed, products, quality, returning, sales
from tillroll.plans import customer_store, pipelines
from tillroll.plans import tables as T
from tillroll.plans.versions import publish
from tillroll.plans.workspace import materialize, output_dir, run_dir
from tillroll.streaming import feed_stream
from tillroll.sources import csv_exports, workbooks
from tillroll.sources.order_lines import schema_check as _schema_check


# Sources and checks on the raw history.


def read_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    return T.raw_lines(spark, tables)


def schema_check(spark: SparkSession, tables: str) -> DataFrame:
    return _schema_check(spark, T.table_path(tables, "order_lines"))


def dataset_overview(spark: SparkSession, tables: str) -> DataFrame:
    return quality.dataset_overview(T.raw_lines(spark, tables))


def missing_values(spark: SparkSession, tables: str) -> DataFrame:
    return quality.missing_values(T.raw_lines(spark, tables))


def duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    return quality.duplicate_report(T.raw_lines(spark, tables))


def distinct_lines(spark: SparkSession, tables: str) -> DataFrame:
    return T.deduplicated(spark, tables)


def anomaly_counts(spark: SparkSession, tables: str) -> DataFrame:
    return quality.anomaly_counts(T.distinct(spark, tables))


def cleaning_ledger(spark: SparkSession, tables: str) -> DataFrame:
    return quality.cleaning_ledger(T.raw_lines(spark, tables))


def repair_invoice_fields(spark: SparkSession, tables: str) -> DataFrame:
    """The distinct lines with missing customers, times and countries restored, as stored in a table of their own."""
    distinct = materialize(T.distinct(spark, tables), "distinct_lines")
    return materialize(cleaning.repair_invoice_fields(distinct), "repaired_lines")


def near_duplicate_lines(spark: SparkSession, tables: str) -> DataFrame:
    return quality.near_duplicate_lines(T.distinct(spark, tables))


def description_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    return quality.description_conflicts(T.distinct(spark, tables))


def invoice_consistency(spark: SparkSession, tables: str) -> DataFrame:
    return quality.invoice_consistency(T.distinct(spark, tables))


def country_variants(spark: SparkSession, tables: str) -> DataFrame:
    return quality.country_variants(T.raw_lines(spark, tables))


# Flags and filters.


def flag_cancelled(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.flag_cancelled(T.distinct(spark, tables))


def flag_non_positive_quantity(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.flag_non_positive_quantity(T.distinct(spark, tables))


def flag_non_positive_price(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.flag_non_positive_price(T.distinct(spark, tables))


def merchandise_lines(spark: SparkSession, tables: str) -> DataFrame:
    return T.merchandise(spark, tables)


def identified_lines(spark: SparkSession, tables: str) -> DataFrame:
    return T.identified(spark, tables)


# Sales summaries.


def sales_kpis(spark: SparkSession, tables: str) -> DataFrame:
    return sales.sales_kpis(T.valid_sales(spark, tables))


def monthly_sales(spark: SparkSession, tables: str) -> DataFrame:
    return sales.monthly_sales(T.valid_sales(spark, tables))


def country_sales(spark: SparkSession, tables: str) -> DataFrame:
    return sales.country_sales(T.valid_sales(spark, tables))


def product_sales(spark: SparkSession, tables: str) -> DataFrame:
    return sales.product_sales(T.merchandise(spark, tables))


def weekday_sales(spark: SparkSession, tables: str) -> DataFrame:
    return sales.weekday_sales(T.valid_sales(spark, tables))


def hourly_sales(spark: SparkSession, tables: str) -> DataFrame:
    return sales.hourly_sales(T.valid_sales(spark, tables))


def monthly_change(spark: SparkSession, tables: str) -> DataFrame:
    return sales.monthly_change(sales.monthly_sales(T.valid_sales(spark, tables)))


def country_revenue_share(spark: SparkSession, tables: str) -> DataFrame:
    return sales.country_revenue_share(T.valid_sales(spark, tables))


def customer_coverage(spark: SparkSession, tables: str) -> DataFrame:
    return sales.customer_coverage(T.valid_sales(spark, tables))


def month_completeness(spark: SparkSession, tables: str) -> DataFrame:
    return sales.month_completeness(T.valid_sales(spark, tables))


def top_months(spark: SparkSession, tables: str) -> DataFrame:
    return sales.top_months(T.valid_sales(spark, tables))


def top_markets(spark: SparkSession, tables: str) -> DataFrame:
    return sales.top_markets(T.valid_sales(spark, tables))


def top_products(spark: SparkSession, tables: str) -> DataFrame:
    return sales.top_products(T.merchandise(spark, tables))


def country_monthly_sales(spark: SparkSession, tables: str) -> DataFrame:
    return sales.country_monthly_sales(T.valid_sales(spark, tables))


def country_monthly_change(spark: SparkSession, tables: str) -> DataFrame:
    return sales.country_monthly_change(sales.country_monthly_sales(T.valid_sales(spark, tables)))


def product_monthly_sales(spark: SparkSession, tables: str) -> DataFrame:
    return sales.product_monthly_sales(T.merchandise(spark, tables))


def weekday_hour_sales(spark: SparkSession, tables: str) -> DataFrame:
    return sales.weekday_hour_sales(T.valid_sales(spark, tables))


def daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    return sales.daily_sales(T.valid_sales(spark, tables))


def invoice_summary(spark: SparkSession, tables: str) -> DataFrame:
    return sales.invoice_summary(T.valid_sales(spark, tables))


def invoice_value_bands(spark: SparkSession, tables: str) -> DataFrame:
    return sales.invoice_value_bands(sales.invoice_summary(T.valid_sales(spark, tables)))


def basket_stats_monthly(spark: SparkSession, tables: str) -> DataFrame:
    return sales.basket_stats_monthly(T.valid_sales(spark, tables))


def coverage_by_country(spark: SparkSession, tables: str) -> DataFrame:
    return sales.coverage_by_country(T.valid_sales(spark, tables))


def cumulative_monthly_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return sales.cumulative_monthly_revenue(sales.monthly_sales(T.valid_sales(spark, tables)))


def rolling_7day_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return sales.rolling_7day_revenue(sales.daily_sales(T.valid_sales(spark, tables)))


# Products.


def price_variation(spark: SparkSession, tables: str) -> DataFrame:
    return products.price_variation(T.merchandise(spark, tables))


def product_catalog(spark: SparkSession, tables: str) -> DataFrame:
    return products.product_catalog(T.merchandise(spark, tables))


def abc_products(spark: SparkSession, tables: str) -> DataFrame:
    return products.abc_products(materialize(sales.product_sales(T.merchandise(spark, tables)), "product_sales"))


def top_products_by_country(spark: SparkSession, tables: str) -> DataFrame:
    return products.top_products_by_country(T.merchandise(spark, tables))


def _baskets(spark: SparkSession, tables: str) -> DataFrame:
    """Invoice, customer and product of all merchandise lines, stored once for jobs that read them several times."""
    columns = ["invoice", "customer_id", "stock_code"]
    return materialize(T.merchandise(spark, tables, columns).select(*columns).distinct(), "baskets")


def co_purchased_pairs(spark: SparkSession, tables: str) -> DataFrame:
    baskets = _baskets(spark, tables)
    return products.co_purchased_pairs(baskets, n_lines=baskets.count())


def recommend_products(spark: SparkSession, tables: str) -> DataFrame:
    baskets = _baskets(spark, tables)
    return products.recommend_products(baskets, materialize(products.co_purchased_pairs(baskets, n_lines=baskets.count()), "pairs"))


def country_product_mix(spark: SparkSession, tables: str) -> DataFrame:
    return products.country_product_mix(T.merchandise(spark, tables))


# Cancellations and returns.


def cancellation_rates(spark: SparkSession, tables: str) -> DataFrame:
    return cancellations.cancellation_rates(T.distinct(spark, tables))


def returns_by_product(spark: SparkSession, tables: str) -> DataFrame:
    return cancellations.returns_by_product(T.distinct(spark, tables), T.fee_codes(spark, tables))


def trace_cancellations(spark: SparkSession, tables: str) -> DataFrame:
    return cancellations.trace_cancellations(T.distinct(spark, tables))


def net_sales_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The valid sales net of cancelled units, as stored in a table of their own."""
    return materialize(cancellations.net_sales_lines(T.distinct(spark, tables)), "net_sales")


def cancelled_value_monthly(spark: SparkSession, tables: str) -> DataFrame:
    return cancellations.cancelled_value_monthly(T.distinct(spark, tables))


# Customers.


def customer_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Metrics of each customer; the history is read once and its totals per customer are stored."""
    return customers.metrics_of(materialize(customers.customer_totals(T.valid_sales(spark, tables)), "customer_totals"))


def _segments(spark: SparkSession, tables: str) -> DataFrame:
    return customers.segment_customers(customer_metrics(spark, tables))


def segment_customers(spark: SparkSession, tables: str) -> DataFrame:
    return _segments(spark, tables)


def segment_summary(spark: SparkSession, tables: str) -> DataFrame:
    return customers.segment_summary(_segments(spark, tables))


def customer_segment_transitions(spark: SparkSession, tables: str) -> DataFrame:
    return customers.segment_transitions(materialize(customers.sale_days(T.valid_sales(spark, tables)), "sale_days"))


def revenue_change_drivers(spark: SparkSession, tables: str) -> DataFrame:
    return customers.revenue_change_drivers(T.valid_sales(spark, tables))


def rfm_scores(spark: SparkSession, tables: str) -> DataFrame:
    metrics = customer_metrics(spark, tables)
    return customers.rfm_scores(metrics)


def predict_returning_customers(spark: SparkSession, tables: str) -> DataFrame:
    return returning.returning_customers(materialize(returning.customer_days(T.valid_sales(spark, tables)), "customer_days"))


def monthly_new_customers(spark: SparkSession, tables: str) -> DataFrame:
    return customers.monthly_new_customers(T.identified(spark, tables))


def cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    return customers.cohort_retention(T.identified(spark, tables))


def customer_order_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return customers.customer_order_gaps(T.identified(spark, tables))


def customer_revenue_concentration(spark: SparkSession, tables: str) -> DataFrame:
    metrics = customer_metrics(spark, tables)
    return customers.customer_revenue_concentration(metrics)


def top_customers(spark: SparkSession, tables: str) -> DataFrame:
    return customers.top_customers(customer_metrics(spark, tables))


def segment_country_summary(spark: SparkSession, tables: str) -> DataFrame:
    return customers.segment_country_summary(materialize(customers.customer_countries(T.valid_sales(spark, tables)), "customer_countries"))


# Estimates.


def approx_distinct_customers_monthly(spark: SparkSession, tables: str) -> DataFrame:
    return approx.approx_distinct_customers_monthly(T.valid_sales(spark, tables))


def approx_order_value_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return approx.approx_order_value_quantiles(sales.invoice_summary(T.valid_sales(spark, tables)))


def approx_country_distincts(spark: SparkSession, tables: str) -> DataFrame:
    return approx.approx_country_distincts(T.valid_sales(spark, tables))


# Writing jobs: data check, cleaning, month refresh and the dashboard summary.


def check_raw_lines(spark: SparkSession, tables: str) -> DataFrame:
    return pipelines.check_raw_lines(spark, tables)


def clean_raw_lines(spark: SparkSession, tables: str) -> DataFrame:
    return pipelines.clean_raw_lines(spark, tables)


def anomalous_lines(spark: SparkSession, tables: str) -> DataFrame:
    return pipelines.anomalous_lines(spark, tables)


def refresh_month_partition(spark: SparkSession, tables: str) -> DataFrame:
    return pipelines.refresh_month_partition(spark, tables)


def business_summary_report(spark: SparkSession, tables: str) -> DataFrame:
    return pipelines.business_summary_report(spark, tables)


# The till feed.


def feed_redelivery_report(spark: SparkSession, tables: str) -> DataFrame:
    return feed.redelivery_report(T.line_feed(spark, tables))


def _feed_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The feed, stored as one file or as a folder of files; a stream's source must be a folder."""
    path = T.table_path(tables, "line_feed")
    if all(posixpath.basename(file) == posixpath.basename(path) for file in spark.read.parquet(path).inputFiles()):
        return feed_stream.read_feed(spark, posixpath.dirname(path), pattern=posixpath.basename(path))
    return feed_stream.read_feed(spark, path)


def stream_clean_feed(spark: SparkSession, tables: str) -> DataFrame:
    out = run_dir(spark, "stream_clean_feed")
    feed_stream.clean_feed(_feed_stream(spark, tables), out)
    return (
        spark.read.schema(feed_stream.FEED_SALES_SCHEMA)
        .parquet(posixpath.join(out, "sales"))
        .select(*[f.name for f in feed_stream.FEED_SALES_SCHEMA.fields if f.name != "batch_id"])
    )


def stream_anomalous_lines(spark: SparkSession, tables: str) -> DataFrame:
    out = run_dir(spark, "stream_anomalous_lines")
    feed_stream.anomalous_lines(_feed_stream(spark, tables), out)
    return spark.read.parquet(posixpath.join(out, "quarantine")).drop("batch_id")


def stream_monthly_revenue(spark: SparkSession, tables: str) -> DataFrame:
    out = run_dir(spark, "stream_monthly_revenue")
    feed_stream.monthly_revenue(_feed_stream(spark, tables), out)
    return feed_stream.current_months(spark, out)


def stream_customer_last_purchase(spark: SparkSession, tables: str) -> DataFrame:
    out = run_dir(spark, "stream_customer_last_purchase")
    feed_stream.customer_last_purchase(_feed_stream(spark, tables), out)
    return spark.read.parquet(posixpath.join(out, "customers")).select(
        "customer_id", "first_purchase_ts", "last_purchase_ts", "n_orders", "n_lines", "revenue"
    )


def stream_late_lines(spark: SparkSession, tables: str) -> DataFrame:
    out = run_dir(spark, "stream_late_lines")
    feed_stream.late_lines(_feed_stream(spark, tables), out)
    return spark.read.parquet(posixpath.join(out, "late")).drop("batch_id")


def stream_windowed_hourly_revenue(spark: SparkSession, tables: str) -> DataFrame:
    out = run_dir(spark, "stream_windowed_hourly_revenue")
    feed_stream.windowed_hourly_revenue(_feed_stream(spark, tables), out)
    return spark.read.parquet(posixpath.join(out, "hourly"))


# Branch CSV exports.


def ingest_csv_exports(spark: SparkSession, tables: str) -> DataFrame:
    paths = csv_exports.ingest(T.csv_lines(spark, tables), run_dir(spark, "csv_ingest"))
    return spark.read.parquet(paths["lines"])


def csv_export_rejects(spark: SparkSession, tables: str) -> DataFrame:
    paths = csv_exports.ingest(T.csv_lines(spark, tables), run_dir(spark, "csv_ingest"))
    return spark.read.parquet(paths["rejects"])


def csv_file_inventory(spark: SparkSession, tables: str) -> DataFrame:
    return csv_exports.file_inventory(csv_exports.classify(T.csv_lines(spark, tables)))


# Spreadsheet exports.


def ingest_workbooks(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(workbooks.ingest(T.workbook_files(spark, tables), run_dir(spark, "workbooks")))


def consolidate_line_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The valid sales of the stored history, branch exports, workbooks and till feed together, as stored."""
    history, exports, files, messages = (read(spark, tables) for read in (T.raw_lines, T.csv_lines, T.workbook_files, T.line_feed))
    sources = {
        "history": history,
        "csv": csv_exports.parsed_lines(csv_exports.classify(exports)),
        "workbook": workbooks.workbook_lines(files),
        "feed": feed.first_deliveries(messages),
    }
    # Each stored row gives one line at most, and a workbook one line for some 40 bytes.
    n_lines = history.count() + exports.count() + messages.count() + (files.agg({"length": "sum"}).first()[0] or 0) // 40
    folder = publish(spark, output_dir(spark, "consolidated", tables), lambda new: pipelines.consolidate(sources, new, n_lines))
    return spark.read.parquet(posixpath.join(folder, "sales"))


def workbook_inventory(spark: SparkSession, tables: str) -> DataFrame:
    return workbooks.workbook_inventory(T.workbook_files(spark, tables))


def rfm_kmeans_segments(spark: SparkSession, tables: str) -> DataFrame:
    metrics = customer_metrics(spark, tables)
    return clustering.kmeans_segments(clustering.rfm_features(metrics), run_dir(spark, "rfm_kmeans"))


def upsert_customer_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Store customers of the history, then merge the feed's valid sales in twice (the second is a no-op).

    Every step reads the history's orders and the feed's sales, so both are stored first.
    """
    store = run_dir(spark, "customer_store")
    history = materialize(sales.order_rows(T.valid_sales(spark, tables)), "orders")
    customer_store.create(customers.segment_customers(customers.customer_metrics(history)), store)
    feed_sales = feed.feed_sales(feed.first_deliveries(T.line_feed(spark, tables)))
    batch = materialize(feed_sales.select("event_id", "customer_id", "invoice", "invoice_ts", "revenue"), "feed_sales")
    customer_store.apply_batch(spark, store, history, batch)
    return customer_store.apply_batch(spark, store, history, batch)

"""Physical plans: filters reach the scan, summaries stay in the JVM, rankings use top-k."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cancellations, cleaning, sales, spreading
from tillroll.plans import jobs, tables
from tillroll.schema import LINE_SCHEMA


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_reaches_the_scan(spark, data_dir):
    raw = tables.raw_lines(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(raw.filter(F.col("invoice_ts") >= F.lit("2023-11-01").cast("timestamp_ntz")).select("invoice"))
    assert "PushedFilters: [IsNotNull(invoice_ts), GreaterThanOrEqual(invoice_ts" in plan


def test_summaries_run_without_python(spark, data_dir):
    valid = tables.valid_sales(spark, os.path.join(data_dir, "sf0.001"))
    for df in (sales.monthly_sales(valid), sales.country_sales(valid), sales.sales_kpis(valid)):
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_top_products_uses_top_k(spark, data_dir):
    merch = tables.merchandise(spark, os.path.join(data_dir, "sf0.001"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(sales.top_products(merch))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "report",
    [
        "top_months", "month_completeness", "monthly_change", "country_monthly_change", "rolling_7day_revenue", "country_revenue_share",
        "top_markets", "customer_coverage", "revenue_change_drivers", "trace_cancellations", "cumulative_monthly_revenue",
    ],
)
def test_the_history_is_read_once(spark, data_dir, report):
    assert plan_of(getattr(jobs, report)(spark, os.path.join(data_dir, "sf0.001"))).count("FileScan parquet") == 1


def test_lines_are_combined_only_after_the_shuffle(spark, data_dir):
    raw = tables.raw_lines(spark, os.path.join(data_dir, "sf0.001"))
    for df in (cleaning.drop_exact_duplicates(raw), cleaning.distinct_lines(raw), cleaning.pool_sources({"a": raw, "b": raw})):
        plan = plan_of(df)
        assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")


@pytest.fixture()
def small_tasks(monkeypatch):
    """Tasks take 1000 lines each, so that a small history needs more of them than the session's 8."""
    monkeypatch.setattr(spreading.tasks_for, "__defaults__", (1000,))


def test_more_lines_take_more_tasks(spark, small_tasks):
    once = spark.range(20_000).select(*(F.col("id").cast(f.dataType).alias(f.name) if f.name != "invoice_ts" else F.lit(None).cast(f.dataType).alias(f.name) for f in LINE_SCHEMA))
    raw = once.union(once)
    for df in (cleaning.drop_exact_duplicates(raw), cleaning.distinct_lines(raw), cleaning.pool_sources({"a": once, "b": once})):
        assert "_BY_NUM" in plan_of(df) and df.count() == 20_000
        assert df.select(F.spark_partition_id()).distinct().count() == 40
    assert cleaning.drop_exact_duplicates(once.limit(100)).rdd.getNumPartitions() <= 8


def test_products_of_a_large_history_are_shuffled_before_they_are_combined(spark, data_dir):
    merchandise = tables.merchandise(spark, os.path.join(data_dir, "sf0.001"))
    large = sales.product_sales(merchandise, 50 * spreading.LINES_PER_TASK)
    assert "50), REPARTITION_BY_NUM" in plan_of(large)
    assert sorted(large.collect()) == sorted(sales.product_sales(merchandise).collect())


def test_merging_customers_reads_the_history_once(spark, data_dir, monkeypatch):
    reads = []
    monkeypatch.setattr(jobs.customer_store, "apply_batch", lambda spark, store, *tables: reads.extend(tables))
    jobs.upsert_customer_metrics(spark, os.path.join(data_dir, "sf0.001"))
    assert reads and not any("Exchange" in plan_of(df) for df in reads)


def test_repair_deals_a_large_history_to_more_tasks(spark, data_dir, small_tasks):
    lines = tables.raw_lines(spark, os.path.join(data_dir, "sf0.01"))
    repaired = cleaning.repair_invoice_fields(lines)
    assert f", {-(-lines.count() // 1000)}), REPARTITION_BY_NUM" in plan_of(repaired)
    assert repaired.count() == lines.count()


def test_tasks_keep_their_size_in_sessions_with_many_partitions(spark, small_tasks):
    raw = spark.range(40_000).select(*(F.col("id").cast(f.dataType).alias(f.name) if f.name != "invoice_ts" else F.timestamp_seconds("id").cast(f.dataType).alias(f.name) for f in LINE_SCHEMA))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        for df in (cleaning.drop_exact_duplicates(raw), cleaning.distinct_lines(raw)):
            assert df.select(F.spark_partition_id()).distinct().count() == 40
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_net_sales_shuffle_purchases_once(spark, data_dir):
    plan = plan_of(cancellations.net_sales_lines(tables.raw_lines(spark, os.path.join(data_dir, "sf0.001"))))
    assert plan.count("Exchange") == 1 and "unboundedfollowing" not in plan

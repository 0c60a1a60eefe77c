"""Data checks on the raw line history, run before and alongside cleaning.

Most checks are one aggregation. Those that need exact repeats start from
``distinct_lines`` (one shuffle on all eight columns before any
combining), and then read counts weighted by ``n_copies`` instead of
touching the raw rows again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    breaks_any_rule,
    canonical_text,
    country_key,
    invoice_key,
    product_key,
    rule_columns,
)
from tillroll.operators.cleaning import distinct_lines
from tillroll.schema import LINE_FIELDS


def _unpivot(one_row: DataFrame, names: list[str], key: str, value: str) -> DataFrame:
    """Turn a one-row table of counts into one row per count, in ``names`` order."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return one_row.selectExpr(f"stack({len(names)}, {pairs}) as ({key}, {value})")


def dataset_overview(raw: DataFrame) -> DataFrame:
    """One row: stored lines, first and last time, and distinct trimmed countries."""
    return raw.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.count_distinct(country_key()).alias("n_countries"),
    )


def missing_values(raw: DataFrame) -> DataFrame:
    """One row per source column: NULL count and its share of all stored lines.

    ``raw`` may also be the output of ``distinct_lines``, whose rows count as often as they were stored.
    """
    copies = F.col("n_copies") if "n_copies" in raw.columns else F.lit(1)
    counts = raw.agg(
        F.coalesce(F.sum(copies), F.lit(0)).alias("_n"),
        *[F.coalesce(F.sum(F.when(F.col(c).isNull(), copies)), F.lit(0)).alias(c) for c in LINE_FIELDS],
    )
    pairs = ", ".join(f"'{n}', `{n}`" for n in LINE_FIELDS)
    long = counts.selectExpr(f"stack({len(LINE_FIELDS)}, {pairs}) as (column_name, n_missing)", "_n")
    return long.select(
        "column_name",
        F.col("n_missing").cast("bigint").alias("n_missing"),
        F.when(F.col("_n") > 0, F.col("n_missing") / F.col("_n")).alias("missing_share"),
    )


def duplicate_summary(distinct: DataFrame) -> DataFrame:
    """From ``distinct_lines`` output: repeated groups and their surplus copies."""
    return distinct.agg(
        F.count_if(F.col("n_copies") > 1).alias("n_groups"),
        F.coalesce(F.sum(F.col("n_copies") - 1), F.lit(0)).cast("bigint").alias("n_surplus"),
    )


def duplicate_report(raw: DataFrame) -> DataFrame:
    """One row: groups of two or more identical lines and the surplus copies they hold."""
    return duplicate_summary(distinct_lines(raw))


def anomaly_counts(lines: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Per rule, the distinct lines breaking it; rules overlap, zeros are kept."""
    rules = rules or rule_columns()
    counts = lines.agg(*[F.count_if(pred).alias(name) for name, pred in rules.items()])
    return _unpivot(counts, list(rules), "reason", "n_lines").select(
        "reason", F.col("n_lines").cast("bigint").alias("n_lines")
    )


def cleaning_ledger(raw: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """One row: stored lines = surplus copies + anomalous lines + valid sales."""
    broken = breaks_any_rule(rules)
    return distinct_lines(raw).agg(
        F.coalesce(F.sum("n_copies"), F.lit(0)).cast("bigint").alias("n_raw"),
        F.coalesce(F.sum(F.col("n_copies") - 1), F.lit(0)).cast("bigint").alias("n_duplicate"),
        F.count_if(broken).alias("n_anomalous"),
        F.count_if(~broken).alias("n_valid"),
    )


def raw_profile(distinct: DataFrame) -> DataFrame:
    """One row profiling the raw history: size, span, countries, repeats, gaps and customers.

    ``distinct`` is the output of ``distinct_lines``, so the raw table is shuffled once for all figures.
    """
    any_null = F.lit(False)
    for c in LINE_FIELDS:
        any_null = any_null | F.col(c).isNull()
    return distinct.agg(
        F.coalesce(F.sum("n_copies"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.count_distinct(country_key()).alias("n_countries"),
        F.count_if(F.col("n_copies") > 1).alias("n_duplicate_groups"),
        F.coalesce(F.sum(F.col("n_copies") - 1), F.lit(0)).cast("bigint").alias("n_surplus_copies"),
        F.coalesce(F.sum(F.when(any_null, F.col("n_copies")).otherwise(F.lit(0))), F.lit(0))
        .cast("bigint")
        .alias("n_lines_with_null"),
        F.count_distinct("customer_id").alias("n_customers"),
    )


def near_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Groups of distinct lines equal in all columns but quantity, with the quantity range."""
    keys = [c for c in LINE_FIELDS if c != "quantity"]
    return (
        lines.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_variants"),
            F.min("quantity").alias("min_quantity"),
            F.max("quantity").alias("max_quantity"),
        )
        .filter(F.col("n_variants") >= 2)
    )


def description_conflicts(lines: DataFrame) -> DataFrame:
    """Products stored under several descriptions, with how many differ beyond case and blanks."""
    described = lines.filter(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
    return (
        described.groupBy(product_key().alias("stock_code"), "description")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .groupBy("stock_code")
        .agg(
            F.count(F.lit(1)).alias("n_descriptions"),
            F.count_distinct(canonical_text("description", case="upper")).alias("n_normalized"),
            F.sum("n_lines").alias("n_lines"),
        )
        .filter(F.col("n_descriptions") >= 2)
    )


def invoice_consistency(lines: DataFrame) -> DataFrame:
    """Invoices whose distinct lines disagree on customer, country or time."""
    return (
        lines.filter(F.col("invoice").isNotNull())
        .groupBy(invoice_key().alias("invoice"), "customer_id", country_key().alias("country"), "invoice_ts")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .groupBy("invoice")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.count_distinct("country").alias("n_countries"),
            F.count_distinct("invoice_ts").alias("n_timestamps"),
        )
        .filter((F.col("n_customers") > 1) | (F.col("n_countries") > 1) | (F.col("n_timestamps") > 1))
    )


def country_variants(raw: DataFrame) -> DataFrame:
    """Canonical country names stored under two or more spellings, with their stored rows."""
    return (
        raw.filter(F.col("country").isNotNull())
        .groupBy(canonical_text("country", case="lower").alias("canonical"))
        .agg(F.count_distinct("country").alias("n_spellings"), F.count(F.lit(1)).alias("n_lines"))
        .filter(F.col("n_spellings") >= 2)
    )

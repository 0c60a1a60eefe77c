"""Running sums and ranks over a global order without a single-task window.

A window with an ``ORDER BY`` but no ``PARTITION BY`` moves every row into one
task. For the few reports that need a position in a global order (cumulative
shares of products or customers, quintile scores), rows are instead split into
value ranges whose bounds come from an approximate quantile pass. Each range
is ordered in its own task; the totals of all earlier ranges, one small row
per range, are added back as an offset. Equal values always fall in the same
range, so ties are handled exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_range"
_OFFSET_SUM = "_offset_sum"
_OFFSET_ROWS = "_offset_rows"


def _range_bounds(df: DataFrame, key: Column, n_ranges: int) -> list[float]:
    """Distinct interior bounds splitting ``key`` into about ``n_ranges`` ranges."""
    if n_ranges <= 1:
        return []
    probe = df.select(key.cast("double").alias("_k")).filter(F.col("_k").isNotNull())
    probs = [i / n_ranges for i in range(1, n_ranges)]
    bounds = probe.approxQuantile("_k", probs, 0.5 / n_ranges)
    return sorted(set(bounds))


def _bucket_of(key: Column, bounds: Sequence[float]) -> Column:
    """Index of the range holding ``key``: the number of bounds strictly below it."""
    if not bounds:
        return F.lit(0)
    as_double = key.cast("double")
    return F.size(F.filter(F.array(*[F.lit(float(b)) for b in bounds]), lambda b: b < as_double))


def _default_ranges(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def with_running_sum(
    df: DataFrame,
    value: str,
    order: Sequence[Column],
    range_key: Column,
    descending: bool,
    out: str = "running_sum",
    n_ranges: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over this row and every row before it in ``order``.

    ``order`` must be a total order whose leading key is ``range_key`` (ascending
    unless ``descending``). Also adds ``running_rows``, the row's 1-based position.
    """
    n = n_ranges or _default_ranges(df)
    bounds = _range_bounds(df, range_key, n)
    key = -range_key.cast("double") if descending else range_key.cast("double")
    neg_bounds = sorted(-b for b in bounds) if descending else bounds
    bucketed = df.withColumn(_BUCKET, _bucket_of(key, neg_bounds))
    totals = bucketed.groupBy(_BUCKET).agg(
        F.sum(value).alias("_range_sum"), F.count(F.lit(1)).alias("_range_rows")
    )
    # One row per range: a tiny window gives each range the totals of the ranges before it.
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _BUCKET,
        F.coalesce(F.sum("_range_sum").over(before), F.lit(0)).alias(_OFFSET_SUM),
        F.coalesce(F.sum("_range_rows").over(before), F.lit(0)).alias(_OFFSET_ROWS),
    )
    within = Window.partitionBy(_BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        bucketed.join(F.broadcast(offsets), _BUCKET)
        .withColumn(out, F.col(_OFFSET_SUM) + F.sum(value).over(within))
        .withColumn("running_rows", F.col(_OFFSET_ROWS) + F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*order)))
        .drop(_BUCKET, _OFFSET_SUM, _OFFSET_ROWS)
    )


def with_count_below(df: DataFrame, value: str, out: str, n_ranges: int | None = None) -> DataFrame:
    """Add ``out``: how many rows have a strictly smaller ``value`` (NULL values are not counted).

    Rows are first reduced to one per distinct value with its count, so a value
    shared by a large part of the rows is a single row in the ordering step.
    """
    per_value = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    n = n_ranges or _default_ranges(df)
    bounds = _range_bounds(per_value, F.col(value), n)
    bucketed = per_value.withColumn(_BUCKET, _bucket_of(F.col(value), bounds))
    totals = bucketed.groupBy(_BUCKET).agg(F.sum("_n").alias("_range_rows"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_BUCKET, F.coalesce(F.sum("_range_rows").over(before), F.lit(0)).alias(_OFFSET_ROWS))
    within = Window.partitionBy(_BUCKET).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = (
        bucketed.join(F.broadcast(offsets), _BUCKET)
        .select(value, (F.col(_OFFSET_ROWS) + F.coalesce(F.sum("_n").over(within), F.lit(0))).alias(out))
    )
    return df.join(below, value, "left")

"""How likely each customer is to buy again soon, learned from the order history.

A logistic regression looks at customers as they stood at several earlier dates
and at who bought in the days after each; it is then applied to how they stand at
the date asked for. Nothing that happened after that date plays a part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("recency", "tenure", "days_bought", "recent_days_bought", "spent", "overdue")
# Training dates lie one horizon before the date asked for, and up to this many such steps of 30 days earlier.
TRAINING_DATES = 4


def customer_days(sales: DataFrame) -> DataFrame:
    """One row per customer, NULL included, and day with sales: its revenue."""
    return sales.groupBy("customer_id", F.to_date("invoice_ts").alias("day")).agg(F.sum("revenue").cast("double").alias("revenue"))


def _standing(days: DataFrame, at: dt.date, horizon: int) -> DataFrame:
    """Every customer known at the date ``at``: features from sales up to then, and ``returned`` within ``horizon`` days."""
    day, until = F.lit(at), F.date_add(F.lit(at), horizon)
    past = F.col("day") <= day
    agg = days.filter(F.col("customer_id").isNotNull() & (F.col("day") <= until)).groupBy("customer_id").agg(
        F.datediff(day, F.max(F.when(past, F.col("day")))).alias("r"),
        F.datediff(day, F.min(F.when(past, F.col("day")))).alias("t"),
        F.count_if(past).alias("n"),
        F.count_if(past & (F.col("day") > F.date_sub(day, horizon))).alias("recent"),
        F.coalesce(F.sum(F.when(past, F.col("revenue"))), F.lit(0.0)).alias("s"),
        F.bool_or(~past).alias("returned"),
    )
    # A customer is overdue when silent for longer than the usual time between purchases.
    usual = (F.col("t") - F.col("r") + horizon) / F.col("n")
    return agg.filter("n > 0").select(
        "customer_id",
        "returned",
        F.log1p("r").alias("recency"),
        F.log1p("t").alias("tenure"),
        F.log1p("n").alias("days_bought"),
        F.log1p("recent").alias("recent_days_bought"),
        F.log1p(F.greatest("s", F.lit(0.0))).alias("spent"),
        F.log1p(F.col("r") / usual).alias("overdue"),
    )


def returning_customers(days: DataFrame, as_of: dt.date | None = None, horizon: int = 90) -> DataFrame:
    """``customer_id, probability, came_back`` of every customer with a sale up to ``as_of``.

    ``days`` are the rows of :func:`customer_days`, read several times: pass a stored table. ``as_of``
    defaults to ``horizon`` days before the last sale. ``came_back`` is NULL for customers not seen again
    while the history does not cover the whole horizon. If the history before ``as_of`` shows no one
    returning, or no one staying away, the probability halves with every ``horizon`` days of silence.
    """
    last = days.agg(F.max("day")).first()[0]
    if last is None:
        return days.select("customer_id", F.lit(0.5).alias("probability"), F.lit(None).cast("boolean").alias("came_back"))
    as_of = as_of or last - dt.timedelta(days=horizon)
    # Later sales are cut off before anything is learned.
    known = days.filter(F.col("day") <= F.lit(as_of))
    past = None
    for step in range(TRAINING_DATES):
        rows = _standing(known, as_of - dt.timedelta(days=horizon + 30 * step), horizon)
        past = rows if past is None else past.unionByName(rows)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    training = vectors.transform(past).select("features", F.col("returned").cast("double").alias("label"))
    now = _standing(days, as_of, horizon)
    if training.select("label").distinct().count() == 2:
        model = LogisticRegression(maxIter=50, regParam=0.001).fit(training)
        scored = model.transform(vectors.transform(now)).withColumn("chance", vector_to_array("probability")[1])
    else:
        scored = now.withColumn("chance", F.pow(F.lit(0.5), F.expm1("recency") / horizon))
    covered = last >= as_of + dt.timedelta(days=horizon)
    came_back = F.when(F.col("returned"), F.lit(True)).otherwise(F.lit(False if covered else None).cast("boolean"))
    return scored.select("customer_id", F.col("chance").alias("probability"), came_back.alias("came_back"))

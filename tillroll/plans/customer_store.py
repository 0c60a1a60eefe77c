"""A stored per-customer table kept current by merging batches of new sales.

The store holds one row per identified customer (last purchase date, days
since it, orders, revenue and activity segment). A batch of new valid sales is
merged in without rereading the history's lines: per-customer figures of the
batch are added to the stored ones, except that an order already counted in
the stored sales is not counted again. Every customer's recency and segment
are then refreshed against the new reference date, the last sale date of
history and batch together.

Each merge writes a new version of the table and records the batch's
fingerprint in a ledger next to it, so applying the same batch again is
recognised and changes nothing. Versions are never rewritten in place.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import to_decimal_total
from tillroll.operators.customers import segment_column

_LEDGER = "ledger"
_VERSIONS = "versions"
_ORDERS = "orders"


def _ledger(spark: SparkSession, store: str) -> DataFrame | None:
    path = posixpath.join(store, _LEDGER)
    try:
        return spark.read.parquet(path)
    except Exception:  # no ledger yet: an empty store
        return None


def create(customers: DataFrame, store: str) -> str:
    """Start a store at ``store`` from a segmented customer table; returns the version path."""
    spark = customers.sparkSession
    version = posixpath.join(store, _VERSIONS, "base")
    customers.write.mode("overwrite").parquet(version)
    spark.createDataFrame([("base", version, 0)], "fingerprint STRING, path STRING, seq INT").write.mode(
        "overwrite"
    ).parquet(posixpath.join(store, _LEDGER))
    return version


def current(spark: SparkSession, store: str) -> DataFrame:
    """The latest version of the stored customer table."""
    ledger = _ledger(spark, store)
    latest = ledger.orderBy(F.col("seq").desc()).first()
    return spark.read.parquet(latest["path"])


def fingerprint(batch: DataFrame, key: str = "event_id") -> str:
    """A content fingerprint of a batch: its size and an order-free hash sum of its keys."""
    row = batch.agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.xxhash64(key).cast("decimal(38,0)")), F.lit(0)).alias("h")
    ).first()
    return f"{row['n']}:{row['h']}"


def merge(stored: DataFrame, stored_sales: DataFrame, batch: DataFrame) -> DataFrame:
    """The customer table after adding ``batch`` (valid sales) to ``stored``.

    ``stored_sales`` are the valid sales behind ``stored``; only their
    (customer, invoice) pairs are read, to avoid counting an order twice.
    """
    as_of = F.greatest(
        stored.select(F.max(F.date_add("last_purchase_date", F.col("recency_days")))).scalar(),
        batch.select(F.max(F.to_date("invoice_ts"))).scalar(),
    )

    identified = batch.filter(F.col("customer_id").isNotNull())
    per_order = identified.groupBy("customer_id", "invoice").agg(
        F.max(F.to_date("invoice_ts")).alias("_last"), F.sum("revenue").alias("_revenue")
    )
    known = stored_sales.select("customer_id", "invoice").join(
        per_order.select("customer_id", "invoice"), ["customer_id", "invoice"], "left_semi"
    ).distinct().withColumn("_known", F.lit(True))
    flagged = per_order.join(known, ["customer_id", "invoice"], "left")
    delta = flagged.groupBy("customer_id").agg(
        F.max("_last").alias("_last"),
        F.count_if(F.col("_known").isNull()).alias("_new_orders"),
        F.sum("_revenue").alias("_revenue"),
    )
    joined = stored.join(delta, "customer_id", "full_outer")
    last = F.greatest("last_purchase_date", "_last")
    merged = joined.select(
        "customer_id",
        last.alias("last_purchase_date"),
        F.datediff(as_of, last).alias("recency_days"),
        (F.coalesce("n_orders", F.lit(0)) + F.coalesce("_new_orders", F.lit(0))).cast("bigint").alias("n_orders"),
        to_decimal_total(F.coalesce("revenue", F.lit(0)) + F.coalesce("_revenue", F.lit(0))).alias("revenue"),
    )
    return merged.withColumn("segment", segment_column())


def apply_batch(spark: SparkSession, store: str, stored_sales: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the store unless its fingerprint is already in the ledger; returns the current table.

    ``stored_sales`` are the sales that the store was created from. The orders of every merged batch are
    kept beside the versions, so that one which continues in a later batch is counted once.
    """
    ledger = _ledger(spark, store)
    mark = fingerprint(batch)
    if ledger.filter(F.col("fingerprint") == mark).limit(1).count() > 0:
        return current(spark, store)
    seq = ledger.agg(F.max("seq")).first()[0] + 1
    name = uuid.uuid4().hex
    version = posixpath.join(store, _VERSIONS, name)
    merged = ledger.filter("seq > 0").select("path").collect()
    counted = stored_sales.select("customer_id", "invoice")
    if merged:
        counted = counted.unionByName(spark.read.parquet(*(posixpath.join(store, _ORDERS, posixpath.basename(m["path"])) for m in merged)))
    orders = batch.filter(F.col("customer_id").isNotNull()).select("customer_id", "invoice").distinct()
    orders.write.mode("overwrite").parquet(posixpath.join(store, _ORDERS, name))
    merge(current(spark, store), counted, batch).write.mode("overwrite").parquet(version)
    entry = spark.createDataFrame([(mark, version, seq)], "fingerprint STRING, path STRING, seq INT")
    entry.write.mode("append").parquet(posixpath.join(store, _LEDGER))
    return spark.read.parquet(version)

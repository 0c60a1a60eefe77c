"""Continuous jobs over the live till feed.

The feed lands as Parquet files in a folder; each job reads it with
``readStream`` under the declared schema and keeps its results up to date
batch by batch. All jobs share two rules:

* **each event once, at its earliest arrival.** A streaming aggregation keyed
  by ``event_id`` keeps, per event, its earliest copy and the timestamps of the
  first and the latest micro-batch that delivered it (``current_timestamp()``
  is the batch's own, fixed time in a stream, and is replayed unchanged after
  a restart). In update mode each batch sees the events it touched; those
  whose first and latest batch are this batch are new, and are the only ones
  passed on. Everything runs in the JVM state store. Redeliveries weeks later
  are still recognised, because the state never expires; that is the price of
  never counting an event twice.
* **restart without loss or duplicates.** Every output is written by
  ``foreachBatch`` into a folder named after the batch id, replaced on replay,
  so a batch re-run after a crash overwrites its own output.

Distinct counts stay exact across batches. Per month, the orders and customers
already seen are streaming state, and a batch adds only new ones. Per customer,
the buckets a batch touches are recomputed from their stored order rows.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.columns import to_decimal_total
from tillroll.operators.feed import feed_anomalies, feed_sales, late_events
from tillroll.operators.cleaning import with_reasons, with_sale_fields
from tillroll.schema import FEED_SCHEMA, LINE_FIELDS, REVENUE, TOTAL

# Stored valid feed sales: event, earliest arrival, line, analysis fields and the batch that wrote it.
FEED_SALES_SCHEMA = T.StructType(
    list(FEED_SCHEMA.fields)
    + [
        T.StructField("revenue", REVENUE),
        T.StructField("year_month", T.StringType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

# What the monthly table needs of a valid feed sale.
MONTH_LINES_SCHEMA = T.StructType(
    [FEED_SALES_SCHEMA[name] for name in ("event_id", "year_month", "invoice", "customer_id", "revenue")]
)

# The stored monthly table of the feed.
MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("year_month", T.StringType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("revenue", TOTAL),
        T.StructField("n_orders", T.LongType()),
        T.StructField("n_customers", T.LongType()),
    ]
)

# Number of hash buckets the per-customer tables are partitioned into.
CUSTOMER_BUCKETS = 64


def read_feed(spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """The feed files of ``folder`` matching ``pattern`` as a stream, under the declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Per event: earliest arrival, the line of that copy, and the first and latest batch times.

    Meant for ``outputMode("update")``; pass each micro-batch through
    :func:`new_events` to keep the events seen for the first time.
    """
    stamped = feed.withColumn("_batch_time", F.current_timestamp())
    return stamped.groupBy("event_id").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.min_by(F.struct(*LINE_FIELDS), "arrived_at").alias("_line"),
        F.min("_batch_time").alias("_first_batch"),
        F.max("_batch_time").alias("_last_batch"),
    )


def new_events(updates: DataFrame) -> DataFrame:
    """Events of an update batch that no earlier batch delivered, as flat feed rows."""
    return updates.filter(F.col("_first_batch") == F.col("_last_batch")).select("event_id", "arrived_at", "_line.*")


def _each_new_batch(feed: DataFrame, write) -> object:
    """A stream writer calling ``write(events, batch_id)`` with the new events of each micro-batch."""
    return (
        first_deliveries(feed)
        .writeStream.outputMode("update")
        .foreachBatch(lambda updates, batch_id: write(new_events(updates), batch_id))
    )


def _run(writer, checkpoint: str, path: str | None = None, once: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start(path) if path is not None else writer.start()
    if once:
        query.awaitTermination()
    return query


def _write_by(df: DataFrame, root: str, key: str, batch_id: int) -> None:
    """Write one batch under ``root/<key>=<value>/batch_id=<batch_id>``, replacing only those folders.

    A replayed batch rewrites exactly the folders it wrote before; readers of
    one key value list only that value's folder.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key, "batch_id")
        .parquet(root)
    )


def _read_keys(spark: SparkSession, root: str, key: str, values: list) -> DataFrame:
    """The stored rows of the given key values only, listing just their folders."""
    return spark.read.option("basePath", root).parquet(*[posixpath.join(root, f"{key}={v}") for v in values])


def _batch_folder(root: str, batch_id: int) -> str:
    return posixpath.join(root, f"batch_id={batch_id}")


def _stage(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write a micro-batch once and read it back, so several outputs share one computation."""
    path = _batch_folder(posixpath.join(root, "_staging"), batch_id)
    batch.write.mode("overwrite").parquet(path)
    return batch.sparkSession.read.parquet(path)


def clean_feed(feed: DataFrame, out: str, once: bool = True) -> StreamingQuery:
    """Append valid feed sales to ``out/sales`` and rule breakers to ``out/quarantine``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        events = _stage(with_reasons(batch), out, batch_id)
        bad = events.filter(F.size("reasons") > 0).select("event_id", "arrived_at", *LINE_FIELDS, "reasons")
        bad.write.mode("overwrite").parquet(_batch_folder(posixpath.join(out, "quarantine"), batch_id))
        good = events.filter(F.size("reasons") == 0).drop("reasons")
        sales = with_sale_fields(good, keep=("event_id", "arrived_at"))
        _write_by(sales, posixpath.join(out, "sales"), "year_month", batch_id)

    return _run(_each_new_batch(feed, write), posixpath.join(out, "_checkpoint"), once=once)


def monthly_revenue(feed: DataFrame, out: str, once: bool = True) -> StreamingQuery:
    """Keep the table that :func:`current_months` reads (one row per invoice month) current as feed batches arrive.

    Two queries work in a row. The first stores each event's valid line once. The second follows
    those lines and keeps, in its streaming state, every line, order and customer of every month it
    has seen; a batch adds the ones that are new to the totals of the batch before. So a batch reads
    its own lines and one row per month, however many lines are stored, late lines count in their own
    month, and an invoice that spans batches is one order.
    """
    lines_root = posixpath.join(out, "lines")
    monthly_root = posixpath.join(out, "monthly")

    def store(events: DataFrame, batch_id: int) -> None:
        lines = feed_sales(events).select(*[f.name for f in MONTH_LINES_SCHEMA])
        lines.write.mode("overwrite").parquet(posixpath.join(lines_root, f"part-{batch_id}"))

    def add(seen: DataFrame, batch_id: int) -> None:
        is_kind = {name: F.col("kind") == name for name in ("line", "order", "customer")}
        totals = seen.filter("first_batch = last_batch").groupBy("year_month").agg(
            F.count_if(is_kind["line"]).alias("n_lines"),
            F.sum(F.when(is_kind["line"], F.col("revenue"))).alias("revenue"),
            F.count_if(is_kind["order"]).alias("n_orders"),
            F.count_if(is_kind["customer"]).alias("n_customers"),
        )
        if batch_id:
            before = seen.sparkSession.read.schema(MONTHLY_SCHEMA).parquet(_batch_folder(monthly_root, batch_id - 1))
            totals = totals.unionByName(before)
        measures = [F.sum(name).alias(name) for name in ("n_lines", "n_orders", "n_customers")]
        months = totals.groupBy("year_month").agg(*measures, to_decimal_total(F.sum("revenue")).alias("revenue"))
        months.coalesce(1).write.mode("overwrite").parquet(_batch_folder(monthly_root, batch_id))

    _run(_each_new_batch(feed, store), posixpath.join(out, "_checkpoint"), once=once)
    lines = feed.sparkSession.readStream.schema(MONTH_LINES_SCHEMA).parquet(posixpath.join(lines_root, "*"))
    kinds = (("line", F.col("event_id").cast("string")), ("order", F.col("invoice")), ("customer", F.col("customer_id")))
    keys = F.array(*[F.struct(F.lit(kind).alias("kind"), key.alias("key")) for kind, key in kinds])
    # A batch of lines stored again after a crash repeats its events, which are then no longer new.
    seen = (
        lines.select("year_month", "revenue", F.inline(keys), F.current_timestamp().alias("batch_time"))
        .filter("key IS NOT NULL")
        .groupBy("year_month", "kind", "key")
        .agg(F.max("revenue").alias("revenue"), F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch"))
    )
    writer = seen.writeStream.outputMode("update").foreachBatch(add)
    return _run(writer, posixpath.join(out, "_monthly_checkpoint"), once=once)


def current_months(spark: SparkSession, out: str) -> DataFrame:
    """The monthly table under ``out`` as of the latest finished batch of :func:`monthly_revenue`."""
    versions = spark.read.schema(T.StructType([*MONTHLY_SCHEMA, T.StructField("batch_id", T.LongType())])).parquet(
        posixpath.join(out, "monthly")
    )
    # Every batch stores all months, so each month's latest row is its current one.
    latest = versions.groupBy("year_month").agg(F.max_by(F.struct(*MONTHLY_SCHEMA.names), "batch_id").alias("month"))
    return latest.select("month.*")


def _customer_bucket() -> F.Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_BUCKETS)).cast("int")


def customer_last_purchase(feed: DataFrame, out: str, once: bool = True) -> StreamingQuery:
    """Keep ``out/customers`` (one row per identified customer) current as batches arrive.

    Customers are spread over hash buckets. A batch stores, per bucket, one row
    per (customer, invoice) it delivered -- lines, revenue, first and last time
    -- then recomputes and replaces only the buckets it touched from those
    order rows, so a customer's figures never depend on arrival order and an
    invoice split across batches is still one order. Order rows are a fraction
    of the lines, which keeps the recomputation small.
    """
    orders_root = posixpath.join(out, "orders")
    customers_path = posixpath.join(out, "customers")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        orders = (
            feed_sales(batch)
            .filter(F.col("customer_id").isNotNull())
            .groupBy(_customer_bucket().alias("bucket"), "customer_id", "invoice")
            .agg(
                F.min("invoice_ts").alias("first_ts"),
                F.max("invoice_ts").alias("last_ts"),
                F.count(F.lit(1)).alias("n_lines"),
                F.sum("revenue").alias("revenue"),
            )
        )
        staged = _stage(orders, out, batch_id)
        # One task per bucket writes it, so a batch adds one file per bucket, not one per task and bucket.
        _write_by(staged.repartition("bucket"), orders_root, "bucket", batch_id)
        # At most CUSTOMER_BUCKETS values.
        touched = [r[0] for r in staged.select("bucket").distinct().collect()]
        if not touched:
            return
        stored = _read_keys(spark, orders_root, "bucket", touched)
        per_order = stored.groupBy("bucket", "customer_id", "invoice").agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("revenue").alias("revenue"),
        )
        customers = per_order.groupBy("bucket", "customer_id").agg(
            F.min("first_ts").alias("first_purchase_ts"),
            F.max("last_ts").alias("last_purchase_ts"),
            F.count(F.lit(1)).alias("n_orders"),
            F.sum("n_lines").alias("n_lines"),
            to_decimal_total(F.sum("revenue")).alias("revenue"),
        )
        (
            customers.repartition("bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(customers_path)
        )

    return _run(_each_new_batch(feed, write), posixpath.join(out, "_checkpoint"), once=once)


def late_lines(feed: DataFrame, out: str, lateness_hours: int = 24, once: bool = True) -> StreamingQuery:
    """Append events landing more than ``lateness_hours`` after their invoice time to ``out/late``."""

    def write(events: DataFrame, batch_id: int) -> None:
        late = late_events(events, lateness_hours)
        late.write.mode("overwrite").parquet(_batch_folder(posixpath.join(out, "late"), batch_id))

    return _run(_each_new_batch(feed, write), posixpath.join(out, "_checkpoint"), once=once)


def anomalous_lines(feed: DataFrame, out: str, once: bool = True) -> StreamingQuery:
    """Append rule-breaking events, each once with its reasons, to ``out/quarantine``."""

    def write(events: DataFrame, batch_id: int) -> None:
        bad = feed_anomalies(events)
        bad.write.mode("overwrite").parquet(_batch_folder(posixpath.join(out, "quarantine"), batch_id))

    return _run(_each_new_batch(feed, write), posixpath.join(out, "_checkpoint"), once=once)


def windowed_hourly_revenue(feed: DataFrame, out: str, lateness_hours: int = 2, once: bool = True) -> StreamingQuery:
    """Revenue per hour of invoice time, appended to ``out/hourly`` once the hour closes.

    The watermark trails the latest invoice time by ``lateness_hours``; an hour
    is emitted when the watermark passes its end, and lines arriving after that
    are left out of it by design. Redeliveries are dropped while their hour is
    open (copies share the invoice time), which bounds the state by the
    lateness window instead of the whole history. Shop times carry no zone; they
    are counted as if in UTC, both ways, so no session time zone moves an hour.
    """
    bound = f"{lateness_hours} hours"
    deduplicated = (
        feed.filter(F.col("invoice_ts").isNotNull())
        .withColumn("invoice_ts", F.timestamp_seconds(F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', invoice_ts)")))
        .withWatermark("invoice_ts", bound)
        .dropDuplicatesWithinWatermark(["event_id"])
    )
    valid = with_reasons(deduplicated).filter(F.size("reasons") == 0)
    hourly = valid.groupBy(F.window("invoice_ts", "1 hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        to_decimal_total(F.sum(F.col("quantity") * F.col("unit_price"))).alias("revenue"),
    )
    result = hourly.select(
        F.expr("timestampadd(SECOND, unix_seconds(hour.start), TIMESTAMP_NTZ '1970-01-01 00:00:00')").alias("hour_start"),
        F.expr("timestampadd(SECOND, unix_seconds(hour.end), TIMESTAMP_NTZ '1970-01-01 00:00:00')").alias("hour_end"),
        "n_lines",
        "units",
        "revenue",
    )
    writer = result.writeStream.format("parquet").outputMode("append")
    return _run(writer, posixpath.join(out, "_checkpoint"), posixpath.join(out, "hourly"), once=once)

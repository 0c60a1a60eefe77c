"""The live till feed: one message per delivered line, redelivered at least once.

A message is identified by ``event_id``; a redelivery repeats the id with a
later ``arrived_at``. Every report counts an event once, at its earliest
arrival, and otherwise cleans its line exactly like the stored history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import with_reasons, with_sale_fields
from tillroll.schema import LINE_FIELDS


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per event_id: its earliest ``arrived_at`` and the line of that delivery.

    ``min_by`` picks the earliest copy in a partial aggregation, so an event
    redelivered many times still shuffles one row per map task.
    """
    line = F.struct(*LINE_FIELDS)
    return (
        feed.groupBy("event_id")
        .agg(F.min("arrived_at").alias("arrived_at"), F.min_by(line, "arrived_at").alias("_line"))
        .select("event_id", "arrived_at", "_line.*")
    )


def feed_sales(events: DataFrame) -> DataFrame:
    """Events whose line breaks no cleaning rule, with revenue, month, weekday and hour."""
    valid = with_reasons(events).filter(F.size("reasons") == 0)
    return with_sale_fields(valid, keep=("event_id", "arrived_at"))


def feed_anomalies(events: DataFrame) -> DataFrame:
    """Events whose line breaks a rule, each once, with every broken rule in rule order."""
    return with_reasons(events).filter(F.size("reasons") > 0).select("event_id", "arrived_at", *LINE_FIELDS, "reasons")


def late_events(events: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """Events that landed more than ``lateness_hours`` after their invoice time.

    Times carry no zone, so differences are plain clock differences; the
    lateness is whole seconds, rounded down.
    """
    late = events.filter(
        F.col("invoice_ts").isNotNull()
        & (F.col("arrived_at") > F.col("invoice_ts") + F.make_dt_interval(hours=F.lit(lateness_hours)))
    )
    seconds = F.timestamp_diff("SECOND", F.col("invoice_ts"), F.col("arrived_at"))
    return late.select(
        "event_id",
        "arrived_at",
        "invoice_ts",
        seconds.cast("bigint").alias("lateness_seconds"),
        "invoice",
        "stock_code",
        "customer_id",
        "country",
    )


def redelivery_report(feed: DataFrame) -> DataFrame:
    """One row measuring at-least-once delivery of the feed.

    Messages are first reduced to one row per event and distinct line version,
    then to one row per event; both steps combine map-side.
    """
    versions = feed.groupBy("event_id", *LINE_FIELDS).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("arrived_at").alias("_first"),
        F.max("arrived_at").alias("_last"),
    )
    per_event = versions.groupBy("event_id").agg(
        F.sum("_copies").alias("_copies"),
        F.count(F.lit(1)).alias("_versions"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    gap = F.timestamp_diff("SECOND", F.col("_first"), F.col("_last"))
    agg = per_event.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("n_messages"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("_copies") > 1).alias("n_redelivered_events"),
        F.count_if(F.col("_versions") > 1).alias("n_conflicting_events"),
        F.coalesce(F.max(gap), F.lit(0)).cast("bigint").alias("max_redelivery_seconds"),
    )
    return agg.select(
        "n_messages",
        "n_events",
        "n_redelivered_events",
        (F.col("n_messages") - F.col("n_events")).alias("n_surplus_messages"),
        "n_conflicting_events",
        "max_redelivery_seconds",
    )

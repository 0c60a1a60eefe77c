"""Stream jobs over a feed landing in two files, stopped and restarted between them.

Each job's final output must equal the batch definition over all messages:
every event once, at its earliest arrival, and nothing lost or doubled by the
restart.
"""

from __future__ import annotations

import datetime as dt
import os
import posixpath
from decimal import Decimal as D

import pyarrow.parquet as pq

from table_rows import assert_rows_equal
from tillroll.operators import feed
from tillroll.schema import FEED_SCHEMA
from tillroll.streaming import feed_stream


def t(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2023, 12, day, hour, minute)


def msg(event, arrived, invoice, qty, price, customer, ts):
    return (event, arrived, invoice, "X1", "MUG", qty, ts, D(price), customer, "UK")


# Made-up feed messages, in arrival order within each file.
FIRST = [
    msg(1, t(8, 10, 1), "900", 2, "1.500", "c1", t(8, 10)),
    msg(2, t(8, 10, 2), "900", 1, "2.000", "c1", t(8, 10)),
    msg(3, t(8, 11), "C901", -1, "2.000", "c2", t(8, 9)),  # cancellation
    msg(4, t(9, 12), "902", 3, "1.000", None, t(1, 8)),  # a week late
    msg(5, t(9, 12, 5), "903", 1, "0.000", "c2", t(9, 12)),  # zero price
    msg(6, t(9, 12, 5), "903", 1, "3.000", "c2", t(9, 12)),
    msg(6, t(9, 12, 5), "903", 1, "3.000", "c2", t(9, 12)),  # written twice, same arrival
]
SECOND = [
    msg(2, t(10, 9), "900", 1, "2.000", "c1", t(8, 10)),  # redelivered two days later
    msg(7, t(10, 9, 30), "904", 5, "1.000", "c1", t(10, 9)),
    msg(8, t(10, 9, 45), "900", 1, "4.000", "c1", None),  # no invoice time
    msg(9, t(11, 9), "905", 2, "1.250", "c3", dt.datetime(2000, 1, 1)),  # reset till date
    msg(9, t(10, 23), "905", 2, "1.250", "c3", dt.datetime(2000, 1, 1)),  # earlier copy later in file
]


def land(spark, folder: str, name: str, rows) -> None:
    """Land one Parquet file, as a till gateway would."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(spark.createDataFrame(rows, FEED_SCHEMA).toArrow(), os.path.join(folder, f"{name}.parquet"))


def run_twice(spark, scratch, job):
    """Land the first file, run, land the second, run again from the same checkpoint; return the output root."""
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    land(spark, landing, "part-1", FIRST)
    job(feed_stream.read_feed(spark, landing, pattern="*.parquet"), out)
    land(spark, landing, "part-2", SECOND)
    job(feed_stream.read_feed(spark, landing, pattern="*.parquet"), out)
    return out


def batch_events(spark):
    return feed.first_deliveries(spark.createDataFrame(FIRST + SECOND, FEED_SCHEMA))


def test_clean_feed_survives_restart(spark, scratch):
    out = run_twice(spark, scratch, feed_stream.clean_feed)
    stored = spark.read.schema(feed_stream.FEED_SALES_SCHEMA).parquet(posixpath.join(out, "sales")).drop("batch_id")
    want = feed.feed_sales(batch_events(spark))
    assert_rows_equal([tuple(r) for r in stored.select(*want.columns).collect()], [tuple(r) for r in want.collect()])
    quarantine = spark.read.parquet(posixpath.join(out, "quarantine")).drop("batch_id")
    assert sorted(r["event_id"] for r in quarantine.collect()) == [3, 5, 8]
    assert stored.count() + quarantine.count() == 9


def test_monthly_revenue_counts_each_event_once(spark, scratch):
    out = run_twice(spark, scratch, feed_stream.monthly_revenue)
    got = feed_stream.current_months(spark, out)
    got = {r["year_month"]: (r["n_lines"], r["revenue"], r["n_orders"], r["n_customers"]) for r in got.collect()}
    assert got == {"2023-12": (5, D("16.000"), 4, 2), "2000-01": (1, D("2.500"), 1, 1)}


def test_monthly_revenue_survives_lines_stored_twice_and_an_empty_feed(spark, scratch):
    out = run_twice(spark, scratch, feed_stream.monthly_revenue)
    want = sorted(map(tuple, feed_stream.current_months(spark, out).collect()))
    # As after a crash between storing a batch and committing it: the same lines under new file names.
    stored = spark.read.schema(feed_stream.MONTH_LINES_SCHEMA).parquet(posixpath.join(out, "lines", "*"))
    stored.write.parquet(posixpath.join(out, "lines", "part-again"))
    landing = os.path.join(scratch, "landing")
    land(spark, landing, "part-3", [])
    feed_stream.monthly_revenue(feed_stream.read_feed(spark, landing), out)
    assert sorted(map(tuple, feed_stream.current_months(spark, out).collect())) == want

    land(spark, os.path.join(scratch, "quiet"), "part-1", [])
    out = os.path.join(scratch, "quiet-out")
    feed_stream.monthly_revenue(feed_stream.read_feed(spark, os.path.join(scratch, "quiet")), out)
    assert feed_stream.current_months(spark, out).count() == 0


def test_customer_last_purchase_ignores_arrival_order(spark, scratch):
    out = run_twice(spark, scratch, feed_stream.customer_last_purchase)
    got = spark.read.parquet(posixpath.join(out, "customers"))
    got = {r["customer_id"]: (r["last_purchase_ts"], r["n_orders"], r["n_lines"], r["revenue"]) for r in got.collect()}
    assert got == {
        "c1": (t(10, 9), 2, 3, D("10.000")),
        "c2": (t(9, 12), 1, 1, D("3.000")),
        "c3": (dt.datetime(2000, 1, 1), 1, 1, D("2.500")),
    }


def test_late_lines_use_earliest_arrival(spark, scratch):
    out = run_twice(spark, scratch, feed_stream.late_lines)
    got = {r["event_id"]: r["lateness_seconds"] for r in spark.read.parquet(posixpath.join(out, "late")).collect()}
    want = {r["event_id"]: r["lateness_seconds"] for r in feed.late_events(batch_events(spark)).collect()}
    assert got == want
    assert set(got) == {4, 9}
    assert got[4] == int((t(9, 12) - t(1, 8)).total_seconds())


def test_anomalies_quarantined_once(spark, scratch):
    out = run_twice(spark, scratch, feed_stream.anomalous_lines)
    got = spark.read.parquet(posixpath.join(out, "quarantine"))
    assert sorted((r["event_id"], tuple(r["reasons"])) for r in got.collect()) == [
        (3, ("cancelled", "non_positive_quantity")),
        (5, ("non_positive_price",)),
        (8, ("missing_required",)),
    ]


def test_windowed_hourly_revenue_emits_closed_hours(spark, scratch):
    out = run_twice(spark, scratch, feed_stream.windowed_hourly_revenue)
    got = spark.read.parquet(posixpath.join(out, "hourly")).orderBy("hour_start").collect()
    # Hours closed by the watermark (latest invoice time minus two hours); late lines are left out.
    starts = [r["hour_start"] for r in got]
    assert starts == sorted(set(starts))
    assert all(r["hour_end"] - r["hour_start"] == dt.timedelta(hours=1) for r in got)
    assert t(8, 10) in starts
    first = next(r for r in got if r["hour_start"] == t(8, 10))
    assert (first["n_lines"], first["revenue"]) == (2, D("5.000"))

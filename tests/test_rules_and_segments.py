"""Cleaning rules, boundaries and ties on hand-written order lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, customers, quality, sales
from tillroll.schema import LINE_SCHEMA


def ts(day: str, hour: int = 10) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


# Made-up lines: invoice, code, description, quantity, time, price, customer, country.
LINES = [
    ("1001", "A1", "MUG", 2, ts("2023-01-02"), D("1.500"), "7", "France"),
    ("1001", "A1", "MUG", 2, ts("2023-01-02"), D("1.500"), "7", "France"),  # exact copy
    ("1001", "A1", "MUG", 3, ts("2023-01-02"), D("1.500"), "7", "France"),  # quantity differs: kept
    ("c1002", "A1", "MUG", -2, ts("2023-01-03"), D("1.500"), "7", "France "),  # cancelled, lower case
    (" C1003", "B2", None, 1, ts("2023-01-03"), D("2.000"), None, None),  # cancelled, padded
    ("A1004", "B2", "BOWL", 1, ts("2023-01-04"), D("-5.000"), None, "France"),  # adjustment, negative price
    ("1005", "B2", "BOWL", 0, ts("2023-01-05"), D("2.000"), "8", "France"),  # zero quantity
    ("1006", "B2", "BOWL", 1, ts("2023-01-05"), D("0.000"), "8", "France"),  # zero price
    ("1007", "B2", "BOWL", 1, ts("2023-01-05"), D("0.001"), "8", "France"),  # sub-penny price: valid
    (None, "B2", "BOWL", 1, ts("2023-01-05"), D("2.000"), "8", "France"),  # missing invoice
    ("1008", "B2", "BOWL", None, ts("2023-01-05"), D("2.000"), "8", "France"),  # missing quantity
    ("1009", "B2", "BOWL", 1, None, D("2.000"), "8", "France"),  # missing time
    ("C1010", "B2", "BOWL", -1, None, None, "8", "France"),  # cancelled and missing two values
    (None, None, None, None, None, None, None, None),  # empty line
    (None, None, None, None, None, None, None, None),  # and its copy
    ("1011", "B2", "BOWL", 4, ts("2023-03-01"), D("2.000"), "", "Spain"),  # blank customer is a customer
]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(LINES, LINE_SCHEMA)


def reasons_by_invoice(df):
    return {(r["invoice"], r["quantity"]): list(r["reasons"]) for r in df.collect()}


def test_reasons_in_rule_order_and_each_line_once(raw):
    distinct = cleaning.drop_exact_duplicates(raw)
    got = reasons_by_invoice(cleaning.anomalous_lines(distinct))
    assert got[("c1002", -2)] == ["cancelled", "non_positive_quantity"]
    assert got[(" C1003", 1)] == ["cancelled"]
    assert got[("A1004", 1)] == ["non_positive_price"]
    assert got[("1005", 0)] == ["non_positive_quantity"]
    assert got[("1006", 1)] == ["non_positive_price"]
    assert got[(None, 1)] == ["missing_required"]
    assert got[("1008", None)] == ["missing_required"]
    assert got[("1009", 1)] == ["missing_required"]
    assert got[("C1010", -1)] == ["cancelled", "non_positive_quantity", "missing_required"]
    assert got[(None, None)] == ["missing_required"]
    assert len(got) == 10


def test_valid_sales_and_ledger_balance(raw):
    valid = cleaning.clean(raw)
    keys = sorted((r["invoice"], r["quantity"]) for r in valid.collect())
    assert keys == [("1001", 2), ("1001", 3), ("1007", 1), ("1011", 4)]
    ledger = quality.cleaning_ledger(raw).first().asDict()
    assert ledger == {"n_raw": 16, "n_duplicate": 2, "n_anomalous": 10, "n_valid": 4}
    assert ledger["n_duplicate"] + ledger["n_anomalous"] + ledger["n_valid"] == ledger["n_raw"]


def test_flags_keep_null_for_null_values(raw):
    flags = cleaning.flag_non_positive_price(cleaning.flag_cancelled(cleaning.drop_exact_duplicates(raw)))
    rows = {(r["invoice"], r["quantity"]): (r["is_cancelled"], r["is_non_positive_price"]) for r in flags.collect()}
    assert rows[(None, None)] == (None, None)
    assert rows[("A1004", 1)] == (False, True)
    assert rows[("1007", 1)] == (False, False)


def test_derived_fields(raw):
    row = cleaning.clean(raw).filter(F.col("invoice") == "1011").first()
    assert row["revenue"] == D("8.000")
    assert (row["year_month"], row["weekday"], row["hour"]) == ("2023-03", 3, 10)


def test_kpis_on_empty_input(spark, raw):
    empty = cleaning.clean(raw).limit(0)
    row = sales.sales_kpis(empty).first()
    assert (row["revenue"], row["n_orders"], row["n_customers"], row["avg_order_value"]) == (0, 0, 0, None)


def sale(customer: str, day: str, invoice: str, revenue: str = "1.000"):
    return (invoice, "X", "THING", 1, ts(day), D(revenue), customer, "UK")


def test_segment_boundaries(spark):
    # As of 2023-07-01: 90 days before is 2023-04-02, 91 is 04-01, 180 is 01-02, 181 is 01-01.
    rows = [
        sale("r90", "2023-04-02", "1"),
        sale("r91", "2023-04-01", "2"),
        sale("r180", "2023-01-02", "3"),
        sale("r181", "2023-01-01", "4"),
        sale(None, "2023-07-01", "5"),  # anonymous sale sets the reference date
    ]
    valid = cleaning.clean(spark.createDataFrame(rows, LINE_SCHEMA))
    seg = customers.segment_customers(customers.customer_metrics(valid))
    got = {r["customer_id"]: (r["recency_days"], r["segment"]) for r in seg.collect()}
    assert got == {"r90": (90, "active"), "r91": (91, "at_risk"), "r180": (180, "at_risk"), "r181": (181, "dormant")}


def test_monthly_change_uses_calendar_month_not_previous_row(spark):
    rows = [sale("1", "2023-01-10", "1", "10.000"), sale("1", "2023-02-10", "2", "15.000"), sale("2", "2023-04-10", "3", "5.000")]
    monthly = sales.monthly_sales(cleaning.clean(spark.createDataFrame(rows, LINE_SCHEMA)))
    change = {r["year_month"]: (r["revenue_change"], r["revenue_growth"]) for r in sales.monthly_change(monthly).collect()}
    assert change == {"2023-01": (None, None), "2023-02": (D("5.000"), 0.5), "2023-04": (None, None)}


def test_top_products_ties_go_to_lower_code(spark, raw):
    rows = [
        ("1", "B", "b", 1, ts("2023-01-02"), D("5.000"), None, "UK"),
        ("2", "A", "a", 1, ts("2023-01-02"), D("5.000"), None, "UK"),
        ("3", "C", "c", 1, ts("2023-01-02"), D("9.000"), None, "UK"),
    ]
    valid = cleaning.clean(spark.createDataFrame(rows, LINE_SCHEMA))
    top = sales.top_products(valid, k=2).collect()
    assert [(r["rank"], r["stock_code"]) for r in top] == [(1, "C"), (2, "A")]


def test_rfm_scores_match_brute_force(spark):
    rows = [sale(str(c), f"2023-0{1 + c % 6}-1{c % 9}", f"{c}-{i}", f"{(c * 7) % 5 + 1}.000") for c in range(23) for i in range(c % 4 + 1)]
    metrics = customers.customer_metrics(cleaning.clean(spark.createDataFrame(rows, LINE_SCHEMA)))
    m = {r["customer_id"]: r for r in metrics.collect()}
    n = len(m)

    def score(values, c, larger=False):
        b = sum(1 for v in values.values() if (v > values[c] if larger else v < values[c]))
        return 1 + (5 * b) // n

    rec = {c: r["recency_days"] for c, r in m.items()}
    freq = {c: r["n_orders"] for c, r in m.items()}
    mon = {c: r["revenue"] for c, r in m.items()}
    got = {r["customer_id"]: (r["r_score"], r["f_score"], r["m_score"], r["rfm"]) for r in customers.rfm_scores(metrics).collect()}
    for c in m:
        want = (score(rec, c, larger=True), score(freq, c), score(mon, c))
        assert got[c][:3] == want
        assert got[c][3] == "".join(map(str, want))


def test_fields_ignore_session_time_zone(spark):
    # 02:30 on this day does not exist in New York; zone-less times must not shift.
    rows = [("1", "X", "THING", 1, dt.datetime(2023, 3, 12, 2, 30), D("1.000"), None, "US")]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = cleaning.clean(spark.createDataFrame(rows, LINE_SCHEMA)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row["invoice_ts"], row["year_month"], row["weekday"], row["hour"]) == (
        dt.datetime(2023, 3, 12, 2, 30),
        "2023-03",
        7,
        2,
    )

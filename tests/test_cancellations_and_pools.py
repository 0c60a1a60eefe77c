"""Net sales, traced cancellations and pooled sources against line-by-line versions written here."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

from tillroll.operators import cancellations, cleaning
from tillroll.plans import jobs
from tillroll.plans import tables as T
from tillroll.schema import LINE_FIELDS, LINE_SCHEMA


def random_lines(seed: int, n: int = 1500) -> list[tuple]:
    """Made-up sales and cancellations of few customers and products, with many equal times and missing keys."""
    r = random.Random(seed)
    start = dt.datetime(2023, 1, 1)
    lines = {
        (
            f"{r.choice('CCx')}{r.randrange(40)}" if r.random() < 0.5 else str(r.randrange(40)), r.choice(["A", "a ", "B", None]), r.choice(["d", None]),
            r.choice([-9, -3, -1, 1, 2, 5]), start + dt.timedelta(hours=r.randrange(60)) if r.random() < 0.97 else None,
            Decimal(r.choice([1, 2])).quantize(Decimal("0.001")), r.choice(["1", "2", None]), r.choice(["UK", None]),
        )
        for _ in range(n)
    }
    return [line for line in lines if line[0].upper().startswith("C") or line[3] > 0]


def order(line):
    """Ascending place among sales of equal time; missing values first."""
    return tuple((v is not None, v if v is not None else 0) for v in (line[5], line[3], line[0], line[1], line[2], line[7]))


def test_net_sales_settle_returns_one_by_one(spark):
    lines = random_lines(1)
    left, sales = {}, defaultdict(list)
    for line in lines:
        if not line[0].startswith("C") and line[3] > 0 and line[4]:
            left[line] = line[3]
            sales[line[6], (line[1] or "").strip().upper()].append(line)
    returns = [x for x in lines if x[0].startswith("C") and x[3] < 0 and x[4] and x[6] and x[1]]
    for back in sorted(returns, key=lambda x: x[4]):
        units = -back[3]
        for sale in sorted((s for s in sales[back[6], back[1].strip().upper()] if s[4] <= back[4]), key=lambda s: (s[4], order(s)), reverse=True):
            taken = min(units, left[sale])
            left[sale] -= taken
            units -= taken
    got = cancellations.net_sales_lines(spark.createDataFrame(lines, LINE_SCHEMA).repartition(7)).collect()
    assert {tuple(r)[:8]: (r.returned_units, r.net_quantity, r.net_revenue) for r in got} == {
        s: (s[3] - n, n, n * s[5]) for s, n in left.items()
    }
    assert len(got) == len(left) and any(n == 0 for n in left.values()) and any(0 < n < s[3] for s, n in left.items())


def test_one_customer_is_spread_by_product(spark):
    rows = [(f"{'C' if n % 3 == 0 else ''}{n}", f"P{n % 50}", None, 1, dt.datetime(2023, 1, 1) + dt.timedelta(minutes=n), Decimal(1), "1", None) for n in range(3000)]
    traced = cancellations.trace_cancellations(spark.createDataFrame(rows, LINE_SCHEMA))
    plan = traced._jdf.queryExecution().toString()
    assert "hashpartitioning(customer_id" in plan and "_product" in plan and "Join" not in plan
    assert traced.count() == 1000 and traced.filter("sale_invoice IS NOT NULL AND days_to_cancel >= 0").count() > 900


def test_pooled_sources_hold_each_line_once(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    events = {}
    for r in T.line_feed(spark, tables).collect():
        if r.event_id not in events or r.arrived_at < events[r.event_id].arrived_at:
            events[r.event_id] = r
    held = defaultdict(set)
    for name, rows in {
        "history": T.raw_lines(spark, tables).collect(), "csv": jobs.ingest_csv_exports(spark, tables).collect(),
        "workbook": jobs.ingest_workbooks(spark, tables).collect(), "feed": events.values(),
    }.items():
        for r in rows:
            held[tuple(r[f] for f in LINE_FIELDS)].add(name)
    valid = cleaning.valid_sales(spark.createDataFrame(list(held), LINE_SCHEMA)).collect()
    want = Counter((*r, tuple(n for n in ("history", "csv", "workbook", "feed") if n in held[tuple(r)[:8]])) for r in valid)
    got = Counter((*tuple(r)[:-1], tuple(r.sources)) for r in jobs.consolidate_line_sources(spark, tables).collect())
    assert got == want and len({x[-1] for x in got}) >= 4


def test_loading_a_source_twice_changes_nothing(spark):
    lines = spark.createDataFrame(random_lines(2, 200), LINE_SCHEMA)
    once = cleaning.pool_sources({"history": lines, "feed": lines.limit(50)})
    twice = cleaning.pool_sources({"history": lines.union(lines), "feed": lines.limit(50).union(lines.limit(50))})
    assert Counter(map(str, once.collect())) == Counter(map(str, twice.collect())) and once.count() == lines.count()

"""The chance of another purchase: it ranks held-out customers well and ignores what comes after its date."""

from __future__ import annotations

import datetime as dt
import random

from tillroll.operators.returning import returning_customers

SCHEMA = "customer_id string, day date, revenue double"
START = dt.date(2023, 1, 1)


def made_up_days(n: int = 600) -> list[tuple]:
    """Made-up customers, each with a pace of their own, of whom many stop buying at some point."""
    r = random.Random(5)
    rows = []
    for customer in range(n):
        pace, day, end = r.choice([10, 25, 60, 200]), r.randrange(200), r.choice([150, 260, 400, 400])
        while day < min(end, 365):
            rows.append((str(customer), START + dt.timedelta(days=day), 10.0))
            day += 1 + int(r.expovariate(1 / pace))
    return rows + [(None, START + dt.timedelta(days=365), 1.0)]


def test_ranks_returning_customers_and_ignores_the_future(spark):
    rows = made_up_days()
    as_of = START + dt.timedelta(days=365 - 90)
    got = {r.customer_id: r for r in returning_customers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {c for c, day, _ in rows if c and day <= as_of}
    assert {c for c, r in got.items() if r.came_back} == {c for c, day, _ in rows if c in got and day > as_of}
    back, away = ([r.probability for r in got.values() if r.came_back is x] for x in (True, False))
    wins = sum((b > a) + (b == a) / 2 for b in back for a in away) / len(back) / len(away)
    assert len(back) > 100 and len(away) > 100 and wins > 0.75
    cut = spark.createDataFrame([row for row in rows if row[1] <= as_of], SCHEMA)
    for r in returning_customers(cut, as_of).collect():
        assert abs(r.probability - got[r.customer_id].probability) < 1e-6 and r.came_back is None


def test_little_history_still_gives_every_customer_a_chance(spark):
    got = returning_customers(spark.createDataFrame([("1", START, 5.0), ("2", START - dt.timedelta(days=90), 5.0)], SCHEMA), START).collect()
    assert {r.customer_id: (round(r.probability, 6), r.came_back) for r in got} == {"1": (1.0, None), "2": (0.5, None)}
    assert returning_customers(spark.createDataFrame([], SCHEMA)).count() == 0

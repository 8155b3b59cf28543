"""Survival of waits, shared customers from sketches, and periods above the credit limit."""

import datetime as dt
import random

import pytest

from shoplens.operators.buyers import customer_overlap, customer_sketches, reorder_survival
from shoplens.operators.exposure import credit_exposure_periods
from shoplens.plans import analytics, reports
from shoplens.schemas import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS
from shoplens.sources.tables import read_table

DAY, T0 = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1)


def orders(spark, rows):
    """``rows`` is (order, customer, day, status, amount, arrived on day)."""
    return spark.createDataFrame([(o, DAY + dt.timedelta(day), None, status, c, amount, None, T0 + dt.timedelta(arrived)) for o, c, day, status, amount, arrived in rows], ORDERS)


def test_survival_counts_those_still_waiting(spark):
    # Made-up customers: 1 orders on days 0, 2 and 5 (twice), 2 on days 0 and 2, 3 on day 8 alone.
    days = [(1, 0), (1, 2), (1, 5), (1, 5), (2, 0), (2, 2), (3, 8), (None, 30)]
    feed = orders(spark, [(i, c, day, None, 1.0, 0) for i, (c, day) in enumerate(days)])
    got = [tuple(r) for r in reorder_survival(feed).orderBy("days").collect()]
    # Waits: 2, 3 and an open 3 of customer 1; 2 and an open 6 of customer 2; an open 0 of customer 3.
    assert [r[:3] for r in got] == [(2, 5, 2), (3, 3, 1)]
    assert [r[3] for r in got] == pytest.approx([3 / 5, 3 / 5 * 2 / 3])
    assert reorder_survival(feed.limit(0)).collect() == []


def test_sketches_estimate_shared_customers(spark, sf001, tmp_path):
    got = {tuple(r)[:3]: r.shared_customers for r in reports.customer_overlap(spark, sf001, str(tmp_path / "few")).collect()}
    assert sum(kind == "month" for kind, *_ in got) == 24 * 23 // 2 and sum(kind == "category" for kind, *_ in got) == 6 * 5 // 2
    current = {}
    for r in read_table(spark, sf001, "shop_orders").orderBy("ingestedAt").collect():
        current[r.orderNumber] = r
    months = {}
    for r in current.values():
        if r.customerNumber is not None and r.orderDate:
            months.setdefault(f"{r.orderDate:%Y-%m}", set()).add(r.customerNumber)
    assert {(a, b): n for (kind, a, b), n in got.items() if kind == "month"} == {(a, b): len(months[a] & months[b]) for a in months for b in months if a < b}


def test_sketches_of_many_customers_stay_close(spark, tmp_path):
    buyers = spark.range(900_000).selectExpr("id AS orderNumber", "date_add(DATE'2024-01-01', CAST(id % 2 AS INT) * 31) AS orderDate", "id % 700000 AS customerNumber")
    feed = buyers.selectExpr("*", "TIMESTAMP'2024-01-01' AS ingestedAt")
    none = spark.createDataFrame([], ORDER_LINES), spark.createDataFrame([], PRODUCTS)
    customer_sketches(feed, *none).write.parquet(str(tmp_path / "many"))
    (pair,) = customer_overlap(spark, str(tmp_path / "many")).collect()
    parts = [{i % 700_000 for i in range(odd, 900_000, 2)} for odd in (0, 1)]
    assert abs(pair.shared_customers - len(parts[0] & parts[1])) <= 0.01 * len(parts[0] | parts[1])


def plain_periods(rows, limits):
    """Exposure replayed moment by moment."""
    current, lasting, found = {}, {}, []
    for moment in sorted({r[5] for r in rows}):
        current |= {r[0]: r for r in rows if r[5] == moment}
        for customer, limit in limits.items():
            total = round(sum(r[4] or 0 for r in current.values() if r[1] == customer and r[3] in ("Pending", "Processing")), 2)
            if limit is not None and total > limit:
                began, peak = lasting.get(customer, (moment, 0))
                lasting[customer] = began, max(peak, total)
            elif customer in lasting:
                began, peak = lasting.pop(customer)
                found.append((customer, began, moment, peak))
    return sorted(found + [(c, began, None, peak) for c, (began, peak) in lasting.items()], key=str)


def test_periods_above_the_limit_equal_a_replay(spark):
    rng = random.Random(6)
    rows = [(rng.randrange(40), rng.choice([1, 1, 2, 3, None]), 0, rng.choice(["Pending", "Processing", "Shipped", "pending"]), rng.choice([None, 0.1, 99.99, 250.0]), day) for day in range(120)]
    rows += [(100 + i, 2, 0, status, 900.0, 50 + 9 * i) for i, status in enumerate(["Pending"] * 3)]
    limits = {1: 400.0, 2: 900.0, 3: None}
    register = spark.createDataFrame([(c, *[None] * 8, limit, None) for c, limit in limits.items()] * 2, CUSTOMERS)
    feed = orders(spark, rows + rows[::3])
    got = [(r.customerNumber, (r.breached_at - T0).days, r.cleared_at and (r.cleared_at - T0).days, r.peak_exposure) for r in credit_exposure_periods(feed, register).collect()]
    assert sorted(got, key=str) == plain_periods(rows, limits) and len(got) > 3


def test_lasting_periods_are_the_current_breaches(spark, sf001):
    customers, feed = (read_table(spark, sf001, t) for t in ("customers", "shop_orders"))
    lasting = credit_exposure_periods(feed, customers).where("cleared_at IS NULL").select("customerNumber").collect()
    assert sorted(lasting) == sorted(analytics.credit_limit_breaches(spark, sf001).select("customerNumber").collect()) and lasting

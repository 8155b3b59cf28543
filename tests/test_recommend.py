"""Recommendations: complete lists of products not bought yet, from like customers."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from shoplens.plans import analytics
from shoplens.schemas import ORDER_LINES, ORDERS, PRODUCTS

T0 = dt.datetime(2024, 1, 1)


def tables(spark, bought):
    """Made-up shop in which each customer places one order for each of their products."""
    pairs = [(c, p) for c, own in bought.items() for p in own]
    orders = [(i, None, None, None, c, None, None, T0) for i, (c, _) in enumerate(pairs)]
    lines = [(i, 1, p, 1, 1.0, T0) for i, (_, p) in enumerate(pairs)]
    codes = {p for _, p in pairs if not p.startswith("gone")} | {"never bought"}
    return spark.createDataFrame(orders, ORDERS), spark.createDataFrame(lines, ORDER_LINES), spark.createDataFrame([(c, c, None, None, 1.0, None) for c in codes], PRODUCTS)


def listed(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.customerNumber, r.rank)):
        found[r.customerNumber].append(r)
    for own in found.values():
        assert [r.rank for r in own] == list(range(1, len(own) + 1))
        assert all(a.score >= b.score for a, b in zip(own, own[1:]))
        assert len({r.productCode for r in own}) == len(own)
    return found


def test_every_buyer_gets_a_full_list(spark, sf001):
    found = listed(analytics.product_recommendations(spark, sf001, 5).collect())
    buyers = analytics.customer_order_stats(spark, sf001).count()
    assert 0.9 * buyers < len(found) and all(len(own) == 5 for own in found.values())

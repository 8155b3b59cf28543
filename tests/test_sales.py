"""Price moves, unusual days and buying rules on small made-up shops."""

import datetime as dt
import itertools
import random
import re

from pyspark.sql import functions as F

from shoplens.operators.lines import basket_product_pairs
from shoplens.operators.sales import dated_sales, price_changes, purchase_rules, sales_anomalies
from shoplens.schemas import ORDER_LINES, ORDERS
from shoplens.session import spread, written_table

DAY, T0 = dt.date(2023, 1, 2), dt.datetime(2023, 1, 1)


def shop(spark, sales):
    """``sales`` is (order, line, product, day, units, price); each order has one day."""
    orders = {order: (order, DAY + dt.timedelta(day), None, None, 1, 1.0, None, T0) for order, _, _, day, *_ in sales}
    lines = [(order, line, product, units, price, T0) for order, line, product, _, units, price in sales]
    return spark.createDataFrame(lines, ORDER_LINES), spark.createDataFrame(list(orders.values()), ORDERS)


def test_last_price_is_that_of_an_earlier_day(spark):
    rng = random.Random(2)
    sales = [(o, line, rng.choice("ABC"), o % 13, 1, rng.choice([None, 0.1, 0.3, 7.25])) for o in range(60) for line in (1, 2)]
    lines, orders = shop(spark, sales)
    got = price_changes(lines.union(lines), orders).collect()
    priced = [s for s in sales if s[5] is not None]
    assert len(got) == len(priced)
    for r in got:
        earlier = [(day, o, line, price) for o, line, p, day, _, price in priced if p == r.productCode and DAY + dt.timedelta(day) < r.orderDate]
        day, _, _, price = max(earlier, default=(None,) * 4)
        assert r.previous_price == price and r.previous_date == (None if day is None else DAY + dt.timedelta(day))
        assert r.price_change == (None if day is None else round(r.priceEach - price, 2))


def test_only_days_far_off_stand_out(spark):
    weeks, rng = 30, random.Random(7)
    figures = {"steady": [40, 3, 0, 100, 7, 12, 1], "peak": [40, 3, 0, 100, 7, 12, 1], "missed": [90] * 7}
    sales, order = [], itertools.count()
    for product, by_weekday in figures.items():
        for day in range(7 * weeks):
            units = by_weekday[day % 7]
            units = round(units * rng.uniform(0.92, 1.08)) if units >= 40 else units
            if product == "peak" and day == 7 * 20 + 1:
                units = 30
            if product == "missed" and day == 7 * 20 + 1:
                units = 2
            sales.append((next(order), 1, product, day, units, 1.0))
    sales += [(next(order), 1, "rare", day, 500, 1.0) for day in (3, 50, 51, 140)]
    got = [tuple(r) for r in sales_anomalies(*shop(spark, sales)).orderBy("productCode").collect()]
    unusual = DAY + dt.timedelta(141)
    assert [r[:3] for r in got] == [("missed", unusual, 2), ("peak", unusual, 30)] and got[1][3] == 3.0
    assert sales_anomalies(*(t.limit(0) for t in shop(spark, sales))).collect() == []


def test_rules_equal_direct_counting(spark):
    rng = random.Random(4)
    baskets = [{p for p in "ABCDEFG" if rng.random() < 0.45} | ({"A", "B", "C"} if i % 3 else set()) for i in range(50)]
    rows = [(i, n, p, 1, 1.0, T0) for i, basket in enumerate(baskets) for n, p in enumerate([*basket, *basket, None])]
    baskets = [b for b in baskets if b]
    holding = lambda items: sum(items <= b for b in baskets)
    want = set()
    for size in range(1, 7):
        for antecedent in map(set, itertools.combinations("ABCDEFG", size)):
            for other in set("ABCDEFG") - antecedent:
                both = holding(antecedent | {other})
                if both >= 5 and both / holding(antecedent) >= 0.2:
                    confidence = both / holding(antecedent)
                    want.add((tuple(sorted(antecedent)), other, both, round(confidence, 12), round(confidence * len(baskets) / holding({other}), 12)))
    lines = spark.createDataFrame(rows, ORDER_LINES)
    got = purchase_rules(lines, 5, 0.2).collect()
    assert {(tuple(r.antecedent), r.consequent, r.order_count, round(r.confidence, 12), round(r.lift, 12)) for r in got} == want
    assert len(got) == len(want) and max(len(r.antecedent) for r in got) > 2
    assert purchase_rules(lines.limit(0)).collect() == []


def test_rules_are_found_by_joins_that_can_spill(spark):
    baskets = [(order, n, product, 1, 1.0, T0) for order in range(9) for n, product in enumerate("ABCDE")]
    rules = purchase_rules(spark.createDataFrame(baskets, ORDER_LINES))
    assert rules.count() == 5 * (2**4 - 1)
    plan = rules._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" in plan and "ExistingRDD" not in plan


def test_lines_of_a_task_are_not_held_in_hash_tables(spark):
    lines, orders = shop(spark, [(o, n, "A", o, 1, 1.0) for o in range(4) for n in (1, 2)])
    sales = dated_sales(lines.union(lines), orders, "priceEach")
    assert sales.count() == 8
    plan = sales._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan and len(re.findall(r"Window \[", plan)) == 2


def test_tasks_that_pair_products_read_a_set_number_of_rows(spark):
    table = written_table(spark, spark.range(4000), "numbers")
    assert spread(table, "id", rows=100).select(F.spark_partition_id()).distinct().count() == 41
    lines, _ = shop(spark, [(o, n, p, 0, 1, 1.0) for o in range(6) for n, p in enumerate("AB")])
    pairs = basket_product_pairs(lines)
    assert [tuple(r) for r in pairs.collect()] == [("A", "B", 6)]
    assert "REPARTITION_BY_NUM" in pairs._jdf.queryExecution().executedPlan().toString()

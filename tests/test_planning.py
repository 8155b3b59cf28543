"""Order history, firms, sales warehouse, forecasts and column inference."""

import datetime as dt

from pyspark.sql import functions as F

from shoplens.operators.customers import customer_lifetime_value
from shoplens.operators.graph import customer_master, master_numbers
from shoplens.operators.lines import stock_reorder_plan
from shoplens.operators.upsert import merge_into_history
from shoplens.plans import reports
from shoplens.plans.sql import reference_sql
from shoplens.schemas import CUSTOMERS, LANDING_LINES, ORDER_LINES, ORDERS, PRODUCTS
from shoplens.sources.landing import infer_csv_columns
from shoplens.sources.tables import read_table
from tests.compare import assert_same_rows

SQL = reference_sql()
DAY = dt.date(2023, 1, 1)
T0 = dt.datetime(2023, 1, 1)


def order(number, day, customer=1, amount=10.0, status="Shipped", arrived=0):
    return number, DAY + dt.timedelta(day), None, status, customer, amount, "PayPal", T0 + dt.timedelta(arrived)


def test_history_is_the_same_for_batches_in_any_order(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "shop_orders")
    for batch in (2, 0, 1):
        history = merge_into_history(spark, str(tmp_path), feed.where(F.pmod(F.xxhash64("ingestedAt"), F.lit(3)) == batch))
    assert_same_rows(history, sf001, SQL["order_version_history"])


def test_late_row_reopens_a_version(spark, tmp_path):
    rows = [order(1, 0, status=s, arrived=t) for t, s in ((0, "Pending"), (4, "Pending"), (2, "Shipped"))]
    merge_into_history(spark, str(tmp_path), spark.createDataFrame(rows[:2], ORDERS))
    history = merge_into_history(spark, str(tmp_path), spark.createDataFrame(rows[2:], ORDERS)).orderBy("valid_from").collect()
    assert [(r.status, r.is_current) for r in history] == [("Pending", False), ("Shipped", False), ("Pending", True)]


def test_warehouse_facts_keep_every_line_and_match_their_dimensions(spark, sf001, scratch):
    facts = reports.sales_warehouse_load(spark, sf001, scratch)
    assert_same_rows(facts, sf001, SQL["sales_warehouse_load"])
    for table, key in (("customers", "customerNumber"), ("products", "productCode"), ("dates", "orderDate")):
        keys = spark.read.parquet(f"{scratch}/{table}").select(key)
        assert keys.count() == keys.distinct().count()
        assert facts.where(F.col(key).isNotNull()).join(keys, key, "left_anti").count() == 0


def test_master_record_combines_a_firms_registrations(spark):
    # Made-up firms: 1 and 2 share name and city, 3 is alone and never ordered.
    rows = [(1, "Acme", None, "Oslo", None), (2, "ACME", "123", "Oslo", "SMB"), (2, "ACME", "123", "Oslo", "SMB"), (3, "Other", None, None, None)]
    customers = spark.createDataFrame([(n, name, None, None, phone, None, city, None, None, None, seg) for n, name, phone, city, seg in rows], CUSTOMERS)
    orders = spark.createDataFrame([order(1, 0, 1, 0.1), order(2, 0, 2, 0.2), order(3, 0, 2, None), order(4, 0, 9)], ORDERS)
    got = customer_master(customers, orders, master_numbers(customers)).orderBy("customerNumber").collect()
    assert [tuple(r) for r in got] == [(1, 2, "Acme", "123", None, "SMB", 3, 0.3), (3, 1, "Other", None, None, None, 0, None)]


def test_lifetime_value_follows_count_and_recency(spark, sf001):
    got = customer_lifetime_value(read_table(spark, sf001, "shop_orders")).collect()
    latest = max(r.last_order_date for r in got)
    assert all(0 <= r.expected_orders < float("inf") for r in got)
    assert all(r.expected_orders > 0 for r in got if r.last_order_date == latest)
    # Made-up customers alike but for their last order.
    days = {1: (0, 10, 50), 2: (0, 10, 300), 3: (0, 10, 700)}
    rows = [order(10 * c + i, day, c) for c, when in days.items() for i, day in enumerate(when)]
    expected = [r.expected_orders for r in customer_lifetime_value(spark.createDataFrame(rows, ORDERS)).orderBy("customerNumber").collect()]
    assert expected == sorted(expected) and expected[0] < expected[2]


def test_steady_sales_are_forecast_to_go_on(spark):
    orders = spark.createDataFrame([order(i, i) for i in range(730)], ORDERS)
    lines = spark.createDataFrame([(i, 1, "P1", 4, 1.0, T0) for i in range(730)], ORDER_LINES)
    products = spark.createDataFrame([("P1", "One", None, 20, 1.0, 2.0), ("P2", "Two", None, None, 1.0, 2.0)], PRODUCTS)
    one, two = stock_reorder_plan(products, lines, orders).orderBy("productCode").collect()
    assert abs(one.expected_units - 120) < 1e-6 and one.units_sold == 2920 and one.reorder_units in (100, 101)
    assert (two.units_sold, two.expected_units, two.reorder_units) == (0, 0.0, 0)


def test_column_types_are_inferred_per_file(spark):
    # Made-up files: mixed types, quotes, missing and surplus fields, a repeated header.
    texts = ["id, price ,day,note,big", '1,2,2024-02-29," x ",99999999999999999999', "-7,2.5,2024-01-01,,1,extra", "", "3", "id, price ,day,note,big"]
    rows = [("a.csv", i + 1, t) for i, t in enumerate(texts)] + [("b.csv", 1, "only"), ("c.txt", 1, "no")]
    got = infer_csv_columns(spark.createDataFrame(rows, LANDING_LINES)).orderBy("file_path", "position").collect()
    assert [tuple(r) for r in got] == [
        ("a.csv", 1, "id", "bigint", 3), ("a.csv", 2, "price", "double", 2), ("a.csv", 3, "day", "date", 2),
        ("a.csv", 4, "note", "string", 1), ("a.csv", 5, "big", "double", 2), ("b.csv", 1, "only", "string", 0),
    ]

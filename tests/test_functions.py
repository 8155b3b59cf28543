"""Column functions and order operators on small hand-made rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions.keys import name_key, phone_key
from shoplens.functions.money import cents, half_up_quotient, mean_half_up
from shoplens.operators import orders as ords
from shoplens.operators import customers as cust
from shoplens.operators.lines import (
    avg_order_value_from_lines,
    enriched_order_lines,
    line_revenue_total,
    revenue_by_product,
)
from shoplens.operators.quality import duplicate_keys
from shoplens.schemas import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS

T0 = dt.datetime(2024, 12, 31, 12, 0, 0)

# Made-up orders at the classification boundaries (one version each).
EDGE_ORDERS = [
    (1, dt.date(2024, 5, 31), None, "Shipped", 1, 999.99, "PayPal", T0),
    (2, dt.date(2024, 6, 1), None, "Shipped", 1, 1000.00, "PayPal", T0),
    (3, dt.date(2023, 6, 15), None, "Pending", 2, 2000.00, "PayPal", T0),
    (4, dt.date(2024, 6, 2), None, "Processing", 2, 2000.50, "PayPal", T0),
    (5, dt.date(2024, 7, 1), None, "Shipped", 3, 3000.00, "PayPal", T0),
    (6, dt.date(2024, 7, 1), None, "Cancelled", 99, 5000.00, "PayPal", T0),
    (7, None, None, None, None, None, None, T0),
    (123456, dt.date(2024, 12, 31), None, "Shipped", 3, 5000.01, "PayPal", T0),
]


@pytest.fixture()
def edge_orders(spark):
    return spark.createDataFrame(EDGE_ORDERS, ORDERS)


def by_id(rows, col):
    return {r.orderNumber: r[col] for r in rows}


def test_size_priority_flag_and_rounding(edge_orders):
    size = by_id(ords.order_size_labels(edge_orders).collect(), "orderSize")
    prio = by_id(ords.order_priority_labels(edge_orders).collect(), "priority")
    large = by_id(ords.large_order_flags(edge_orders).collect(), "isLargeOrder")
    assert [size[i] for i in (1, 2, 3, 4, 5, 6, 7, 123456)] == ["Small", "Medium", "Medium", "Medium", "Medium", "Large", "Large", "Large"]
    assert [prio[i] for i in (1, 2, 3, 4, 5, 6, 7, 123456)] == ["Low", "Low", "Low", "Medium", "Medium", "Medium", "Low", "High"]
    assert [large[i] for i in (1, 2, 3, 4, 5, 6, 7, 123456)] == [False, False, False, False, False, True, None, True]
    shipped = by_id(ords.processed_shipped_orders(edge_orders).collect(), "amountRounded")
    assert shipped == {1: 1000.0, 2: 1000.0, 5: 3000.0, 123456: 5000.0}


def test_recent_top_orders_inclusive_start_and_wide_codes(edge_orders):
    rows = ords.recent_top_orders(edge_orders).collect()
    assert [r.orderNumber for r in rows] == [123456, 5, 4, 2]
    assert rows[0].orderCode == "ORDER-123456"


def test_order_codes_pad_but_never_cut(spark):
    df = spark.createDataFrame([(42,), (123456,), (1000000001,)], "orderNumber long")
    from shoplens.functions.labels import order_code

    got = [r.c for r in df.select(order_code(F.col("orderNumber")).alias("c")).orderBy("c").collect()]
    assert got == ["ORDER-00042", "ORDER-1000000001", "ORDER-123456"]


def test_months_pool_years_and_keep_null(edge_orders):
    got = {r.orderMonth: r["count"] for r in ords.orders_by_month(edge_orders).collect()}
    assert got == {5: 1, 6: 3, 7: 2, 12: 1, None: 1}


def test_latest_version_wins(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [
        (1, dt.date(2024, 1, 1), None, "Pending", 1, 10.0, "PayPal", T0),
        (1, dt.date(2024, 1, 1), None, "Shipped", 1, 10.0, "PayPal", later),
        (1, dt.date(2024, 1, 1), None, "Shipped", 1, 10.0, "PayPal", later),
        (2, dt.date(2024, 1, 2), None, "pending", 2, 20.0, "PayPal", T0),
    ]
    got = {r.status: r["count"] for r in ords.orders_by_status(spark.createDataFrame(rows, ORDERS)).collect()}
    assert got == {"Shipped": 1, "pending": 1}


def test_exact_cents_and_half_up_means(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (2981.43,), (-2.5,), (None,)], "x double")
    assert [r.c for r in df.select(cents("x").alias("c")).collect()] == [10, 20, 298143, -250, None]
    q = spark.createDataFrame([(1, 2), (3, 2), (-3, 2), (5, 0), (10**15 + 1, 2)], "a long, b long")
    assert [r.q for r in q.select(half_up_quotient("a", "b").alias("q")).collect()] == [1, 2, -2, None, 500000000000001]
    m = spark.createDataFrame([(100501, 100)], "s long, n long").select(mean_half_up("s", "n").alias("m")).first().m
    assert m == 10.05


def test_duplicate_keys_count_null_once(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "k long")
    row = duplicate_keys(df, "k", "t").first()
    assert (row.total_rows, row.distinct_keys, row.duplicates) == (5, 3, 2)


def test_line_revenue_with_orphans_and_namesakes(spark, edge_orders):
    customers = spark.createDataFrame(
        [(i, f"Firm {i}", None, None, None, None, None, None, "X", 1000.0, "SMB") for i in (1, 2, 3)], CUSTOMERS
    )
    products = spark.createDataFrame(
        [("a", "Lamp", "Home", 1, 1.0, 2.0), ("b", "Lamp", "Home", 1, 1.0, 2.0), ("c", "Desk", "Home", 1, 1.0, 2.0)], PRODUCTS
    )
    lines = spark.createDataFrame(
        [(1, 1, "a", 1, 10.0, T0), (1, 2, "b", 1, 20.0, T0), (2, 1, "c", 1, 5.0, T0), (6, 1, "c", 1, 7.0, T0), (3, 1, "z", 1, 9.0, T0),
         (1, 1, "a", 1, 10.0, T0)],
        ORDER_LINES,
    )
    assert enriched_order_lines(lines, products, edge_orders, customers).count() == 3
    assert line_revenue_total(lines, products, edge_orders, customers).first().totalRevenue == 35.0
    assert avg_order_value_from_lines(lines, products, edge_orders, customers).first().avgOrderValue == 17.5
    got = {r.productName: r.revenue for r in revenue_by_product(lines, products, edge_orders, customers).collect()}
    assert got == {"Lamp": 30.0, "Desk": 5.0}


def test_orders_with_customers_drop_orphans(spark, edge_orders):
    customers = spark.createDataFrame(
        [(i, f"Firm {i}", None, None, None, None, None, None, "X", 1000.0, "SMB") for i in (1, 2, 3)], CUSTOMERS
    )
    rev = {r.country: r.order_count for r in cust.revenue_by_country(customers, edge_orders).collect()}
    assert rev == {"X": 6}


def test_empty_input_gives_zero_counts_and_null_measures(spark):
    empty = spark.createDataFrame([], ORDERS)
    stats = ords.order_amount_stats(empty).first()
    assert stats.order_count == 0 and stats.avg_amount is None and stats.total_revenue is None
    no_customers = spark.createDataFrame([], CUSTOMERS)
    share = {r.Metric: r.Value for r in cust.segment_share(no_customers).collect()}
    assert share == {"Total Customers": 0.0, "Enterprise Customers": 0.0, "Enterprise Percentage": None}


def test_matching_keys(spark):
    # Made-up names and phone numbers.
    df = spark.createDataFrame(
        [("  acme   Trading ", "(555) 123-4567 x89"), ("ACME TRADING", "+1-555-123-4567"), ("Straße", "12345")],
        "name string, phone string",
    )
    rows = df.select(name_key(F.col("name")).alias("n"), phone_key(F.col("phone")).alias("p")).collect()
    assert [r.n for r in rows] == ["ACME TRADING", "ACME TRADING", "STRASSE"]
    assert [r.p for r in rows] == ["5551234567", "5551234567", None]


def test_stratified_sample_is_repeatable_and_partition_free(spark):
    rows = [(i, dt.date(2024, 1, 1), None, "Shipped" if i % 3 else None, 1, 1.0, "PayPal", T0) for i in range(20000)]
    df = spark.createDataFrame(rows, ORDERS)
    a = {r.orderNumber for r in ords.stratified_order_sample(df.repartition(3), 0.1, 7).collect()}
    b = {r.orderNumber for r in ords.stratified_order_sample(df.repartition(11), 0.1, 7).collect()}
    assert a == b
    for status_is_null in (False, True):
        n = sum(1 for r in rows if (r[3] is None) == status_is_null)
        kept = sum(1 for i in a if (rows[i][3] is None) == status_is_null)
        assert abs(kept - n * 0.1) <= 4 * (n * 0.1 * 0.9) ** 0.5

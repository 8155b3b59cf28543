"""Headline metric rows ``(Metric, Value)`` for the whole shop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.money import from_cents, mean_half_up, mean_unrounded, sum_cents
from shoplens.operators.dedup import current_order_records
from shoplens.operators.lines import order_values_from_lines
from shoplens.operators.metrics import metric_rows

ENGLISH_LABELS = ("Total Customers", "Total Products", "Total Orders")
# Labels of the French edition of the count summary (customers, products, orders).
FRENCH_LABELS = ("Nombre total de clients", "Nombre total de produits", "Nombre total de commandes")


def _distinct_count(df: DataFrame, key: str) -> DataFrame:
    """One row ``n``: distinct values of ``key`` (reduced per key first, so exact at any size)."""
    return df.select(key).distinct().agg(F.count(F.lit(1)).alias("n"))


def summary_counts(
    customers: DataFrame, products: DataFrame, shop_orders: DataFrame, labels: tuple[str, str, str] = ENGLISH_LABELS
) -> DataFrame:
    """Customers (distinct numbers), products (rows) and orders (distinct numbers)."""
    customers_n = metric_rows(_distinct_count(customers, "customerNumber"), [(labels[0], "n")])
    products_n = metric_rows(products.agg(F.count(F.lit(1)).alias("n")), [(labels[1], "n")])
    orders_n = metric_rows(_distinct_count(shop_orders, "orderNumber"), [(labels[2], "n")])
    return customers_n.unionByName(products_n).unionByName(orders_n)


def _revenue_from_orders(shop_orders: DataFrame, rounded: bool) -> DataFrame:
    one = current_order_records(shop_orders).agg(
        sum_cents("totalAmount").alias("_s"), F.count("totalAmount").alias("_n")
    )
    mean = mean_half_up("_s", "_n") if rounded else mean_unrounded("_s", "_n")
    return metric_rows(
        one.select((F.col("_s").cast("double") / 100).alias("rev"), mean.alias("avg")),
        [("Total Revenue", "rev"), ("Average Order Value", "avg")],
    )


def summary_from_orders(customers: DataFrame, products: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Counts plus revenue and average order value from recorded amounts, at 2 places."""
    return summary_counts(customers, products, shop_orders).unionByName(_revenue_from_orders(shop_orders, True))


def summary_from_lines(
    customers: DataFrame, products: DataFrame, shop_orders: DataFrame, order_lines: DataFrame | None
) -> DataFrame:
    """Counts plus revenue and average order value from order lines, unrounded.

    Without an order-lines table (``None``) the two measures fall back to the
    recorded order amounts; an empty table still counts as present.
    """
    counts = summary_counts(customers, products, shop_orders)
    if order_lines is None:
        return counts.unionByName(_revenue_from_orders(shop_orders, False))
    values = order_values_from_lines(order_lines, products, shop_orders, customers)
    both = values.agg(F.sum("value_cents").alias("_s"), F.count("value_cents").alias("_n")).select(
        from_cents("_s").alias("rev"), mean_unrounded("_s", "_n").alias("avg")
    )
    return counts.unionByName(metric_rows(both, [("Total Revenue", "rev"), ("Average Order Value", "avg")]))

"""Collapsing the raw feeds to one row per business key.

The order feed re-sends orders with a later ``ingestedAt`` and a newer status,
and every table carries exact repeats.  These operators give the versions the
business questions are asked of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.schemas import ORDER_COLUMNS


def latest_per_key(df: DataFrame, key: str | list[str], version_col: str) -> DataFrame:
    """Per key, the row with the greatest ``version_col`` (rows tied there must be identical).

    Planned as ``row_number() = 1``: Spark applies a partial group limit before
    the shuffle, so superseded versions are dropped map-side and each key's
    rows meet in one task only after that reduction.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version_col).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def current_orders(shop_orders: DataFrame) -> DataFrame:
    """One row per orderNumber: its latest arrival in the feed, all eight columns."""
    return latest_per_key(shop_orders, "orderNumber", "ingestedAt")


def current_order_records(shop_orders: DataFrame) -> DataFrame:
    """Current orders with the seven business columns (``ingestedAt`` dropped)."""
    return current_orders(shop_orders).select(*ORDER_COLUMNS)


def distinct_customers(customers: DataFrame, *columns: str) -> DataFrame:
    """One row per customerNumber, with it and ``columns`` (all columns if none are named).

    Rows sharing a customerNumber are identical, so a distinct over the key and the wanted
    columns is enough; the others are then neither read nor shuffled.
    """
    return (customers.select("customerNumber", *columns) if columns else customers).distinct()


def distinct_lines(order_lines: DataFrame, *columns: str) -> DataFrame:
    """One row per (orderNumber, orderLineNumber), with them and ``columns`` (all if none are named).

    Repeated lines are identical copies.  Lines are shuffled by order alone and sorted by order
    first, which also serves a join or grouping by order that follows.  ``distinct`` would hold
    all lines of a task in two hash tables besides that sort, several times the memory.
    """
    lines = order_lines.select("orderNumber", "orderLineNumber", *columns) if columns else order_lines
    return first_of_equal(lines.repartition("orderNumber"), "orderNumber", "orderLineNumber")


def first_of_equal(df: DataFrame, *leading: str) -> DataFrame:
    """``df`` without repeated rows, found by a sort that starts with the ``leading`` columns."""
    columns = [*leading, *(c for c in df.columns if c not in leading)]
    same = Window.partitionBy(*columns).orderBy(columns[0])
    return df.withColumn("_copy", F.row_number().over(same)).where("_copy = 1").drop("_copy")

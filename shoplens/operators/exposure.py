"""When customers' open orders rose above their credit limit, and when they fell back.

Every version of an order changes the sum of its customer's open orders at the moment it
arrives.  Running sums are taken per day first and then within each day, so that a
customer with very many orders is spread over as many tasks as there are days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import cents, from_cents
from shoplens.operators.dedup import distinct_customers
from shoplens.session import written_table


def running_sum(rows: DataFrame, key: str, at: str, value: Column, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` up to and including each, per ``key`` in order of the timestamp ``at``.

    No two rows may share both.
    """
    rows = rows.withColumn("_value", value).withColumn("_day", F.unix_date(F.to_date(at)))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, "_day").agg(F.sum("_value").alias("_total")).select(key, "_day", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    so_far = F.sum("_value").over(Window.partitionBy(key, "_day").orderBy(at))
    return rows.withColumn("_so_far", so_far).join(days, [key, "_day"]).withColumn(name, F.col("_before") + F.col("_so_far")).drop("_day", "_value", "_before", "_so_far")


def exposure_changes(shop_orders: DataFrame, open_statuses: tuple[str, ...]) -> DataFrame:
    """``customerNumber, at, change``: by how many cents each customer's open orders changed at each moment."""
    counted = F.when(F.col("status").isin(*open_statuses), F.coalesce(cents("totalAmount"), F.lit(0))).otherwise(0)
    rows = shop_orders.select("orderNumber", "ingestedAt", F.struct("customerNumber", counted.alias("cents")).alias("now")).repartition("orderNumber").distinct()
    before = F.lag("now").over(Window.partitionBy("orderNumber").orderBy("ingestedAt"))
    gone = F.struct("before.customerNumber", (-F.col("before.cents")).alias("cents"))
    moves = rows.withColumn("before", before).select(F.col("ingestedAt").alias("at"), F.explode(F.array("now", gone)).alias("move"))
    moves = moves.where("move.customerNumber IS NOT NULL AND move.cents <> 0")
    return moves.groupBy("move.customerNumber", "at").agg(F.sum("move.cents").alias("change")).where("change <> 0")


def credit_exposure_periods(
    shop_orders: DataFrame, customers: DataFrame, open_statuses: tuple[str, ...] = ("Pending", "Processing")
) -> DataFrame:
    """``customerNumber, breached_at, cleared_at, peak_exposure`` of every unbroken period above the credit limit.

    An order counts as its latest row at any time.  ``cleared_at`` is NULL while a period lasts.
    Customers without a limit, and orders without a registered customer, have no periods.
    """
    limits = distinct_customers(customers, "creditLimit").where("creditLimit IS NOT NULL").select("customerNumber", cents("creditLimit").alias("limit"))
    changes = written_table(shop_orders.sparkSession, exposure_changes(shop_orders, open_statuses).join(limits, "customerNumber"), "exposure-changes")
    exposure = running_sum(changes, "customerNumber", "at", F.col("change"), "exposure")
    above, was_above = F.col("exposure") > F.col("limit"), F.col("exposure") - F.col("change") > F.col("limit")
    relevant = exposure.where(above | was_above).withColumn("begins", (above & ~was_above).cast("long"))
    numbered = running_sum(relevant, "customerNumber", "at", F.col("begins"), "period")
    periods = numbered.groupBy("customerNumber", "period").agg(
        F.min("at").alias("breached_at"), F.max(F.when(~above, F.col("at"))).alias("cleared_at"), F.max("exposure").alias("peak")
    )
    return periods.select("customerNumber", "breached_at", "cleared_at", from_cents("peak").alias("peak_exposure"))

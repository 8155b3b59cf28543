"""When customers come back, and which months and categories share them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.dedup import current_orders

# Sketches of up to 2**18 values (2 MB) keep the error of a shared count near 0.2% of both groups together.
SKETCH_SIZE = 18
SKETCHES = "kind string, name string, customers binary"


def reorder_survival(shop_orders: DataFrame) -> DataFrame:
    """``days, at_risk, reordered, still_waiting``: the share of waits for a next order that outlast so many days.

    Every day on which a customer ordered begins a wait; the last one is open and counts up to the
    latest order of all (Kaplan-Meier estimate).
    """
    days = current_orders(shop_orders).where("customerNumber IS NOT NULL AND orderDate IS NOT NULL").select("customerNumber", "orderDate").distinct()
    following = F.lead("orderDate").over(Window.partitionBy("customerNumber").orderBy("orderDate"))
    latest = days.agg(F.max("orderDate")).scalar()
    waits = days.withColumn("next", following).select(F.datediff(F.coalesce("next", latest), "orderDate").alias("days"), F.col("next").isNotNull().alias("ended"))
    lengths = waits.groupBy("days").agg(F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("reordered"))
    # One row per number of days from here on.
    at_risk = F.sum("waits").over(Window.orderBy(F.desc("days")))
    events = lengths.withColumn("at_risk", at_risk).where("reordered > 0")
    outlasted = F.exp(F.sum(F.log1p(-F.col("reordered") / F.col("at_risk"))).over(Window.orderBy("days")))
    return events.select("days", "at_risk", "reordered", F.when(F.col("reordered") == F.col("at_risk"), 0.0).otherwise(outlasted).alias("still_waiting"))


def customer_sketches(shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """``kind, name, customers``: a theta sketch of the customers of every month and product category."""
    orders = current_orders(shop_orders).where("customerNumber IS NOT NULL").select("orderNumber", "orderDate", "customerNumber")
    months = orders.where("orderDate IS NOT NULL").select(F.lit("month").alias("kind"), F.date_format("orderDate", "yyyy-MM").alias("name"), "customerNumber")
    sold = order_lines.select("orderNumber", "productCode").distinct().join(products.where("productCategory IS NOT NULL").select("productCode", "productCategory"), "productCode")
    categories = orders.join(sold, "orderNumber").select(F.lit("category").alias("kind"), F.col("productCategory").alias("name"), "customerNumber")
    return months.unionByName(categories).groupBy("kind", "name").agg(F.theta_sketch_agg("customerNumber", SKETCH_SIZE).alias("customers"))


def customer_overlap(spark: SparkSession, stored: str) -> DataFrame:
    """``kind, group_a, group_b, shared_customers`` of any two months or categories, from stored sketches alone."""
    sketches = spark.read.schema(SKETCHES).parquet(stored)
    a = sketches.select("kind", F.col("name").alias("group_a"), F.col("customers").alias("a"))
    b = sketches.select("kind", F.col("name").alias("group_b"), F.col("customers").alias("b"))
    shared = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return a.join(b, "kind").where("group_a < group_b").select("kind", "group_a", "group_b", shared.cast("long").alias("shared_customers"))

"""A table of daily sales that follows orders, corrections and late lines as they arrive.

Every batch of arrivals is stored first.  Days on which an order of the batch lies, or ever lay, are
then worked out anew from all that is stored, and only their partitions are written.  So the
order of batches doesn't matter, and a batch that is run again, or was cut short, ends up the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.money import cents, from_cents
from shoplens.operators.dedup import current_orders, first_of_equal
from shoplens.schemas import ORDER_LINES, ORDERS
from shoplens.session import written_table
from shoplens.sources.storage import finished_folders, path_exists

DAILY = "productCategory string, status string, order_count long, units long, sales_value double, orderDate date"


def sales_by_day(shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """``productCategory, status, order_count, units, sales_value, orderDate`` of current orders that have lines.

    Lines learn their category first.  One sort by order and category then finds repeated lines, tells
    which line is an order's first of a category, and serves the join with orders.  A grouping by order
    and category would hold nearly as many rows as there are lines.
    """
    orders = current_orders(shop_orders).where("orderDate IS NOT NULL").select("orderNumber", "orderDate", "status")
    lines = order_lines.select("orderNumber", "orderLineNumber", "productCode", "quantityOrdered", "priceEach")
    lines = lines.join(products.select("productCode", "productCategory"), "productCode", "left").repartition("orderNumber")
    lines = first_of_equal(lines, "orderNumber", "productCategory", "orderLineNumber")
    of_category = Window.partitionBy("orderNumber", "productCategory").orderBy("orderLineNumber")
    days = (
        lines.withColumn("_first", F.row_number().over(of_category) == 1)
        .join(orders, "orderNumber")
        .groupBy("orderDate", "productCategory", "status")
        .agg(F.count_if("_first").alias("order_count"), F.sum("quantityOrdered").alias("units"), F.sum(F.col("quantityOrdered") * cents("priceEach")).alias("value"))
    )
    return days.select("productCategory", "status", "order_count", "units", from_cents("value").alias("sales_value"), "orderDate")


def read_daily_sales(spark: SparkSession, table: str) -> DataFrame:
    """``orderDate, productCategory, status, order_count, units, sales_value`` as of the last batch."""
    if not path_exists(spark, f"{table}/daily"):
        days = spark.createDataFrame([], DAILY)
    else:
        days = spark.read.schema(DAILY).parquet(f"{table}/daily").where("order_count > 0")
    return days.select("orderDate", "productCategory", "status", "order_count", "units", "sales_value")


def refresh_daily_sales(
    spark: SparkSession, table: str, batch: int, shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Take in one batch of order and line rows, either of which may be empty, and return the table."""
    stored = {}
    for name, rows, schema in (("orders", shop_orders, ORDERS), ("lines", order_lines, ORDER_LINES)):
        rows.select(*schema.fieldNames()).write.mode("overwrite").parquet(f"{table}/{name}/n={batch}")
        paths = [f"{table}/{name}/{found}" for found in finished_folders(spark, f"{table}/{name}", "n=*")]
        stored[name] = spark.read.schema(schema).parquet(*paths), spark.read.schema(schema).parquet(f"{table}/{name}/n={batch}")
    (orders, new_orders), (lines, new_lines) = stored["orders"], stored["lines"]
    touched = new_orders.select("orderNumber").union(new_lines.select("orderNumber")).distinct()
    days = written_table(spark, orders.join(touched, "orderNumber", "left_semi").where("orderDate IS NOT NULL").select("orderDate").distinct(), "touched-days")
    # An order that ever lay on one of these days may have left it or come to it.
    near = written_table(spark, orders.join(days, "orderDate", "left_semi").select("orderNumber").distinct(), "orders-of-touched-days")
    sales = sales_by_day(orders.join(near, "orderNumber", "left_semi"), lines.join(near, "orderNumber", "left_semi"), products)
    # A partition is only replaced if it gets a row, so each day has one that counts nothing.
    blank = days.select(*[F.lit(0 if c == "order_count" else None).cast(t).alias(c) for c, t in (f.split() for f in DAILY.split(", ")[:-1])], "orderDate")
    changed = sales.join(days, "orderDate", "left_semi").select(*blank.columns).unionByName(blank)
    changed.repartition("orderDate").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("orderDate").parquet(f"{table}/daily")
    return read_daily_sales(spark, table)

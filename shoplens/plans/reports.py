"""Jobs that write report folders or tables and return what they wrote, read back.

Each job takes an output folder; without one it uses a fresh folder under the
session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import secrets
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators import buyers
from shoplens.operators import customers as cust
from shoplens.operators import lines as ln
from shoplens.operators import orders as ords
from shoplens.operators import products as prod
from shoplens.operators import quality
from shoplens.operators import summary
from shoplens.operators.cleanup import CATEGORICAL, clean_values, with_clean_values
from shoplens.operators.daily_sales import refresh_daily_sales
from shoplens.operators.dedup import current_order_records, current_orders, distinct_customers
from shoplens.operators.graph import customer_master as combine_firms
from shoplens.operators.graph import master_numbers
from shoplens.operators.masking import masked
from shoplens.operators.metrics import report_rows
from shoplens.operators.upsert import merge_into_current, merge_into_history
from shoplens.schemas import CUSTOMERS, ORDER_RECORD
from shoplens.session import fresh_work_dir, written_table
from shoplens.sources import files
from shoplens.sources.landing import latest_landed_orders, parse_landed_orders
from shoplens.sources.tables import Shop

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("measure", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def _materialize(df: DataFrame) -> DataFrame:
    """Compute a (small) result once and cut its lineage in the shared checkpoint folder."""
    return df.checkpoint(eager=True)


# --- exploration ----------------------------------------------------------------


def exploration_components(
    customers: DataFrame,
    products: DataFrame,
    shop_orders: DataFrame,
    order_lines: DataFrame | None = None,
    current: DataFrame | None = None,
) -> list[tuple[str, DataFrame, list[str]]]:
    """The profile's results as (name, result, key columns).

    Row counts cover the order lines too when that table is given.  ``current``
    may hold the feed already reduced to current orders (eight columns); the
    quality checks still read the feed as stored.
    """
    orders = shop_orders if current is None else current
    row_count_tables = {"customers": customers, "products": products, "shop_orders": shop_orders}
    if order_lines is not None:
        row_count_tables["order_lines"] = order_lines
    return [
        ("table_row_counts", quality.table_row_counts(row_count_tables), ["table_name"]),
        ("column_null_profile", quality.column_null_profile({"customers": customers, "shop_orders": shop_orders}), ["table_name", "column_name"]),
        ("duplicate_key_check", quality.duplicate_key_check(customers, shop_orders), ["table_name"]),
        ("customers_by_segment", cust.customers_by_segment(customers), ["customerSegment"]),
        ("top_countries", cust.top_countries(customers), ["country"]),
        ("orders_by_status", ords.orders_by_status(orders), ["status"]),
        ("orders_by_payment", ords.orders_by_payment(orders), ["paymentMethod"]),
        ("products_by_category", prod.products_by_category(products), ["productCategory"]),
        ("order_amount_stats", ords.order_amount_stats(orders), []),
        ("credit_by_segment", cust.credit_by_segment(customers), ["customerSegment"]),
        ("product_price_stats", prod.product_price_stats(products), []),
        ("summary_from_orders", summary.summary_from_orders(customers, products, orders), ["Metric"]),
        ("top_country_by_credit", cust.top_country_by_credit(customers), ["country"]),
        ("most_common_status", ords.most_common_status(orders), ["status"]),
        ("top_category_by_stock", prod.top_category_by_stock(products), ["productCategory"]),
        ("enterprise_share", cust.segment_share(customers, "Enterprise"), ["Metric"]),
        ("orders_by_month", ords.orders_by_month(orders), ["orderMonth"]),
    ]


def exploration_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Profile customers, products and orders in one run.

    Returns every profile result restated as (report, key, measure, value) rows
    and writes the order-based summary as one headered CSV file under
    ``out_dir/summary``.  The feed is reduced to current orders once and
    checkpointed to the shared folder; the other components read only the
    columns they need, and the small result is materialized once.
    """
    shop = Shop(spark, folder)
    out = out_dir or fresh_work_dir(spark, "exploration_report")
    current = current_orders(shop.orders).checkpoint()  # stays dealt out by order, which spares later shuffles
    parts = exploration_components(shop.customers, shop.products, shop.orders, shop.optional_lines(), current)
    summary_df = dict((n, d) for n, d, _ in parts)["summary_from_orders"]
    files.write_csv(summary_df, f"{out}/summary", header=True, single_file=True)
    return _materialize(_union([report_rows(df, name, keys) for name, df, keys in parts]))


# --- analysis export --------------------------------------------------------------


def analysis_components(shop: Shop) -> list[tuple[str, DataFrame, list[str]]]:
    """The exported analysis reports as (folder name, result, key columns)."""
    customers, products, lines = shop.customers, shop.products, shop.optional_lines()
    orders = current_orders(shop.orders).checkpoint()
    parts = [
        ("summary", summary.summary_from_lines(customers, products, orders, lines), ["Metric"]),
        ("clients_by_segment", cust.customers_by_segment(customers), ["customerSegment"]),
        ("top_countries", cust.customers_by_country(customers), ["country"]),
        ("orders_by_status", ords.orders_by_status(orders), ["status"]),
        ("orders_by_payment", ords.orders_by_payment(orders), ["paymentMethod"]),
        ("products_by_category", prod.products_by_category(products), ["productCategory"]),
    ]
    if lines is not None:
        parts.append(("revenue_by_product", ln.revenue_by_product(lines, products, orders, customers), ["productName"]))
    else:
        parts[0] = ("summary", summary.summary_counts(customers, products, orders), ["Metric"])
    parts += [
        ("q1_top_country_credit", cust.top_country_by_credit(customers), ["country"]),
        ("q2_most_common_status", ords.most_common_status(orders), ["status"]),
        ("q3_category_most_stock", prod.top_category_by_stock(products), ["productCategory"]),
        ("q4_enterprise_percentage", cust.segment_share(customers, "Enterprise"), ["Metric"]),
        ("q5_orders_by_month", ords.orders_by_month(orders), ["orderMonth"]),
    ]
    return parts


def analysis_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write one headerless CSV folder per analysis report and return them read back as report rows.

    Without an order-lines table the revenue-by-product report is not written
    and the summary holds only the count metrics.
    """
    shop = Shop(spark, folder)
    out = out_dir or fresh_work_dir(spark, "analysis_export")
    parts = analysis_components(shop)
    # The reports are independent small jobs: submitting them from several
    # threads lets the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda part: files.write_csv(part[1], f"{out}/{part[0]}"), parts))
    return _union(
        [report_rows(files.read_csv(spark, f"{out}/{name}", df.schema), name, keys) for name, df, keys in parts]
    )


# --- order transformation run -----------------------------------------------------


def order_processing_report(spark: SparkSession, folder: str) -> DataFrame:
    """High-value count, size buckets, shipped orders with rounded amount and priority,
    and the most expensive recent orders with their codes, as
    (section, key, measure, value, label) rows."""
    orders = Shop(spark, folder).orders
    high = ords.high_value_orders(orders).agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("high_value_orders").alias("section"), F.lit(None).cast("string").alias("key"),
        F.lit("count").alias("measure"), "value", F.lit(None).cast("string").alias("label"))
    sizes = ords.order_size_distribution(orders).select(
        F.lit("order_size_distribution").alias("section"), F.col("orderSize").alias("key"),
        F.lit("count").alias("measure"), F.col("count").cast("double").alias("value"), F.lit(None).cast("string").alias("label"))
    shipped = ords.processed_shipped_orders(orders).select(
        F.lit("processed_shipped_orders").alias("section"), F.col("orderNumber").cast("string").alias("key"),
        F.lit("amountRounded").alias("measure"), F.col("amountRounded").alias("value"), F.col("priority").alias("label"))
    recent = ords.recent_top_orders(orders).select(
        F.lit("recent_top_orders").alias("section"), F.col("orderNumber").cast("string").alias("key"),
        F.lit("totalAmount").alias("measure"), F.col("totalAmount").alias("value"), F.col("orderCode").alias("label"))
    return high.unionByName(sizes).unionByName(shipped).unionByName(recent)


# --- exports ----------------------------------------------------------------------


def monthly_orders_summary_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Short exploration: orders per month (years pooled) and a French-labelled count summary.

    Both are written as headerless CSV (``out_dir/orders_by_month`` and
    ``out_dir/summary``); the summary is returned, read back.
    """
    shop = Shop(spark, folder)
    out = out_dir or fresh_work_dir(spark, "monthly_orders_summary")
    files.write_csv(ords.orders_by_month(shop.orders), f"{out}/orders_by_month")
    counts = summary.summary_counts(shop.customers, shop.products, shop.orders, summary.FRENCH_LABELS)
    files.write_csv(counts, f"{out}/summary")
    return files.read_csv(spark, f"{out}/summary", counts.schema)


def country_customer_export(spark: SparkSession, folder: str, country: str = "USA", out_dir: str | None = None) -> DataFrame:
    """Write one country's customers to a single headered CSV file; return it read back."""
    out = out_dir or fresh_work_dir(spark, "country_customer_export")
    selected = distinct_customers(Shop(spark, folder).customers).where(F.col("country") == F.lit(country))
    files.write_csv(selected, out, header=True, single_file=True)
    return files.read_csv(spark, out, CUSTOMERS, header=True)


def customers_parquet_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Convert the customer table, repeats included, to an unpartitioned Parquet folder."""
    out = out_dir or fresh_work_dir(spark, "customers_parquet")
    files.write_parquet(Shop(spark, folder).customers, out)
    return spark.read.schema(CUSTOMERS).parquet(out)


# --- ingestion ----------------------------------------------------------------------


def landing_orders_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate landed order rows, quarantine bad ones and upsert good ones into current orders.

    Writes ``out_dir/quarantine`` (file_path, line_number, line, reason) and
    ``out_dir/current_orders``; returns the current orders read back.  The
    result depends only on the inputs, so a rerun writes the same table.
    """
    shop = Shop(spark, folder)
    out = out_dir or fresh_work_dir(spark, "landing_orders_ingest")
    parsed = written_table(spark, parse_landed_orders(shop.landing), "landed-orders")
    files.write_parquet(parsed.where(F.col("reason").isNotNull()).select("file_path", "line_number", "line", "reason"), f"{out}/quarantine")
    landed = latest_landed_orders(parsed)
    current = current_order_records(shop.orders).join(landed.select("orderNumber"), "orderNumber", "left_anti")
    files.write_parquet(current.unionByName(landed), f"{out}/current_orders")
    return spark.read.schema(ORDER_RECORD).parquet(f"{out}/current_orders")


def orders_latest_upsert(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Merge the order feed into the maintained current-orders table and return the table."""
    table = table_dir or fresh_work_dir(spark, "current_orders")
    return merge_into_current(spark, table, Shop(spark, folder).orders)


def order_version_history(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Merge the order feed into the maintained history of order versions and return the history."""
    return merge_into_history(spark, table_dir or fresh_work_dir(spark, "order_history"), Shop(spark, folder).orders)


def customer_master(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One record per firm; ``out_dir/master_numbers`` maps every customer number to its firm's."""
    shop = Shop(spark, folder)
    out = out_dir or fresh_work_dir(spark, "customer_master")
    masters = master_numbers(shop.customers)
    files.write_parquet(masters, f"{out}/master_numbers")
    return combine_firms(shop.customers, shop.orders, spark.read.schema(masters.schema).parquet(f"{out}/master_numbers"))


def customer_overlap(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store a sketch of the customers of every month and category in ``out_dir``; compare them from there."""
    shop = Shop(spark, folder)
    out = out_dir or fresh_work_dir(spark, "customer_sketches")
    files.write_parquet(buyers.customer_sketches(shop.orders, shop.lines, shop.products), out)
    return buyers.customer_overlap(spark, out)


def daily_sales_refresh(spark: SparkSession, folder: str, table_dir: str | None = None, batch: int = 0) -> DataFrame:
    """Take the rows in ``folder`` into the maintained table of daily sales as one batch, and return the table."""
    shop = Shop(spark, folder)
    return refresh_daily_sales(spark, table_dir or fresh_work_dir(spark, "daily_sales"), batch, shop.orders, shop.lines, shop.products)


def shop_value_cleanup(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write cleaned ``customers``, ``products`` and ``shop_orders`` below ``out_dir``; return what became of each value."""
    shop = Shop(spark, folder)
    out = out_dir or fresh_work_dir(spark, "clean_tables")
    tables = {name: shop.table(name) for name in CATEGORICAL}
    values = written_table(spark, clean_values(tables), "clean-values")
    for name, table in tables.items():
        files.write_parquet(with_clean_values(table, name, values), f"{out}/{name}.parquet")
    return values


def shop_data_masking(spark: SparkSession, folder: str, secret: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write masked ``customers`` and ``shop_orders`` below ``out_dir`` and return the customers.

    The same ``secret`` gives the same masks again; without one, a new random one is used and forgotten.
    """
    shop = Shop(spark, folder)
    out, secret = out_dir or fresh_work_dir(spark, "masked_tables"), secret or secrets.token_hex(32)
    for name in ("customers", "shop_orders"):
        files.write_parquet(masked(shop.table(name), secret), f"{out}/{name}.parquet")
    return spark.read.schema(CUSTOMERS).parquet(f"{out}/customers.parquet")


def sales_warehouse_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write ``customers``, ``products``, ``dates`` and ``sales`` below ``out_dir`` and return the sales facts.

    Every reference of a fact is in its dimension once, or NULL.
    """
    shop = Shop(spark, folder)
    out = out_dir or fresh_work_dir(spark, "sales_warehouse")
    span = shop.orders.agg(F.min("orderDate").alias("first"), F.max("orderDate").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("orderDate"))
    files.write_parquet(distinct_customers(shop.customers), f"{out}/customers")
    files.write_parquet(shop.products, f"{out}/products")
    files.write_parquet(days.select("orderDate", F.year("orderDate").alias("year"), F.month("orderDate").alias("month"), F.dayofweek("orderDate").alias("weekday")), f"{out}/dates")
    facts = ln.sales_facts(shop.lines, shop.orders, shop.customers, shop.products)
    files.write_parquet(facts, f"{out}/sales")
    return spark.read.schema(facts.schema).parquet(f"{out}/sales")

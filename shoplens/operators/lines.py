"""Operators over order lines joined to products, orders and customers.

Join plan.  An *enriched* line must match a product, a current order and a
registered customer.  Row-level results join in that order and leave skewed
partitions (one product can sit on a tenth of all lines, one customer can place
a large share of orders) to adaptive execution, which splits an oversized
partition of the line side and repeats the matching dimension rows.  Aggregate
results avoid the problem altogether: lines are joined to orders on
orderNumber (no hot key), reduced per productCode with map-side combine, and
only then matched to the catalogue - one row per product on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import order_month, order_year
from shoplens.functions.money import cents, from_cents, mean_unrounded, sum_cents
from shoplens.operators.dedup import current_order_records, distinct_customers, distinct_lines
from shoplens.operators.frequency import rank_within
from shoplens.session import spread, written_table


def valid_orders(shop_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Current orders whose customerNumber is registered: (orderNumber, orderDate, status, customerNumber)."""
    registered = customers.select("customerNumber").distinct()
    return (
        current_order_records(shop_orders)
        .where(F.col("customerNumber").isNotNull())
        .select("orderNumber", "orderDate", "status", "customerNumber")
        .join(registered, "customerNumber", "left_semi")
    )


def enriched_order_lines(
    order_lines: DataFrame, products: DataFrame, shop_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Each distinct line with its product, current order and customer; unmatched lines drop out."""
    lines = distinct_lines(order_lines, "productCode", "quantityOrdered", "priceEach")
    orders = current_order_records(shop_orders).select("orderNumber", "orderDate", "status", "customerNumber")
    catalogue = products.select("productCode", "productName", "productCategory")
    register = distinct_customers(customers, "customerName", "country")
    return (
        lines.join(orders, "orderNumber", "inner")
        .join(catalogue, "productCode", "inner")
        .join(register, "customerNumber", "inner")
        .select(
            "orderNumber",
            "orderLineNumber",
            "productCode",
            "quantityOrdered",
            "priceEach",
            "productName",
            "productCategory",
            "orderDate",
            "status",
            "customerNumber",
            "customerName",
            "country",
        )
    )


def _lines_of_valid_orders(order_lines: DataFrame, shop_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct lines with a non-NULL productCode whose order is current and registered."""
    return (
        distinct_lines(order_lines, "productCode", "quantityOrdered", "priceEach")
        .where(F.col("productCode").isNotNull())
        .select("orderNumber", "productCode", "quantityOrdered", "priceEach")
        .join(valid_orders(shop_orders, customers).select("orderNumber"), "orderNumber", "left_semi")
    )


def _catalogued(df: DataFrame, products: DataFrame) -> DataFrame:
    return df.join(products.select("productCode").distinct(), "productCode", "left_semi")


def line_revenue_total(
    order_lines: DataFrame, products: DataFrame, shop_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Sum of unit prices over enriched lines (one unit per line, as the shop counts it)."""
    per_product = (
        _lines_of_valid_orders(order_lines, shop_orders, customers)
        .groupBy("productCode")
        .agg(sum_cents("priceEach").alias("_cents"))
    )
    return _catalogued(per_product, products).agg(F.sum("_cents").alias("_cents")).select(
        from_cents("_cents").alias("totalRevenue")
    )


def order_values_from_lines(
    order_lines: DataFrame, products: DataFrame, shop_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Per order with enriched lines: the exact sum of its line prices in cents (NULL if none priced)."""
    lines = _catalogued(_lines_of_valid_orders(order_lines, shop_orders, customers), products)
    return lines.groupBy("orderNumber").agg(sum_cents("priceEach").alias("value_cents"))


def avg_order_value_from_lines(
    order_lines: DataFrame, products: DataFrame, shop_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    values = order_values_from_lines(order_lines, products, shop_orders, customers)
    return values.agg(F.sum("value_cents").alias("_s"), F.count("value_cents").alias("_n")).select(
        mean_unrounded("_s", "_n").alias("avgOrderValue")
    )


def revenue_by_product(
    order_lines: DataFrame, products: DataFrame, shop_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Line revenue per product name (namesakes merge), largest first."""
    per_product = (
        _lines_of_valid_orders(order_lines, shop_orders, customers)
        .groupBy("productCode")
        .agg(sum_cents("priceEach").alias("_cents"))
    )
    return (
        per_product.join(products.select("productCode", "productName"), "productCode", "inner")
        .groupBy("productName")
        .agg(F.sum("_cents").alias("_cents"))
        .select("productName", from_cents("_cents").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("productName").asc_nulls_last())
    )


def revenue_by_category_month(order_lines: DataFrame, products: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Units and sales value (quantity x price) per category and order month."""
    orders = current_order_records(shop_orders).select(
        "orderNumber",
        order_year(F.col("orderDate")).alias("orderYear"),
        order_month(F.col("orderDate")).alias("orderMonth"),
    )
    per_product_month = (
        distinct_lines(order_lines, "productCode", "quantityOrdered", "priceEach")
        .where(F.col("productCode").isNotNull())
        .join(orders, "orderNumber", "inner")
        .groupBy("productCode", "orderYear", "orderMonth")
        .agg(
            F.sum(F.col("quantityOrdered").cast("long")).alias("_units"),
            F.sum(F.col("quantityOrdered").cast("long") * cents("priceEach")).alias("_cents"),
        )
    )
    return (
        per_product_month.join(products.select("productCode", "productCategory"), "productCode", "inner")
        .groupBy("productCategory", "orderYear", "orderMonth")
        .agg(F.sum("_units").alias("units"), F.sum("_cents").alias("_cents"))
        .select("productCategory", "orderYear", "orderMonth", "units", from_cents("_cents").alias("sales_value"))
        .orderBy(F.col("productCategory").asc_nulls_last(), F.col("orderYear").asc_nulls_last(), F.col("orderMonth").asc_nulls_last())
    )


def order_total_reconciliation(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Each current order with lines: recorded total against the sum of quantity x price."""
    per_order = (
        distinct_lines(order_lines, "quantityOrdered", "priceEach")
        .groupBy("orderNumber")
        .agg(
            F.coalesce(F.sum(F.col("quantityOrdered").cast("long") * cents("priceEach")), F.lit(0)).alias("_line_cents"),
            F.count_if(F.col("priceEach").isNull()).alias("missing_prices"),
        )
    )
    return (
        current_order_records(shop_orders)
        .select("orderNumber", "totalAmount")
        .join(per_order, "orderNumber", "inner")
        .select(
            "orderNumber",
            F.col("totalAmount").alias("recorded_total"),
            from_cents("_line_cents").alias("line_total"),
            "missing_prices",
            (cents("totalAmount") == F.col("_line_cents")).alias("matches"),
        )
    )


def top_products_per_category(order_lines: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The k best-selling products of each category by line revenue (quantity x price)."""
    per_product = (
        distinct_lines(order_lines, "productCode", "quantityOrdered", "priceEach")
        .where(F.col("productCode").isNotNull())
        .groupBy("productCode")
        .agg(
            F.sum(F.col("quantityOrdered").cast("long")).alias("units"),
            F.sum(F.col("quantityOrdered").cast("long") * cents("priceEach")).alias("_cents"),
        )
        .join(products.select("productCode", "productName", "productCategory"), "productCode", "inner")
    )
    ranked = rank_within(
        per_product, "productCategory", [F.col("_cents").desc_nulls_last(), F.col("productCode").asc()], k
    )
    return ranked.select(
        "productCategory",
        F.col("rank").cast("int").alias("rank"),
        "productCode",
        "productName",
        "units",
        from_cents("_cents").alias("revenue"),
    ).orderBy(F.col("productCategory").asc_nulls_last(), "rank")


def basket_product_pairs(order_lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Unordered product pairs bought in the same order, with the number of such orders.

    A pair can only reach ``min_orders`` if both its products do, so baskets
    are first cut to products on at least ``min_orders`` orders (an exact
    pruning step); pairs are then formed by a self-join on orderNumber with
    ``product_a < product_b``, counted and filtered.
    """
    baskets = (
        order_lines.where(F.col("productCode").isNotNull()).select("orderNumber", "productCode").distinct()
    )
    frequent = (
        baskets.groupBy("productCode")
        .agg(F.count(F.lit(1)).alias("_orders"))
        .where(F.col("_orders") >= F.lit(min_orders))
        .select("productCode")
    )
    kept = written_table(order_lines.sparkSession, baskets.join(frequent, "productCode", "left_semi"), "pruned-baskets")
    kept = spread(kept, "orderNumber")
    a = kept.select("orderNumber", F.col("productCode").alias("product_a"))
    b = kept.select("orderNumber", F.col("productCode").alias("product_b"))
    return (
        a.join(b, "orderNumber", "inner")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .where(F.col("order_count") >= F.lit(min_orders))
        .orderBy(F.col("order_count").desc(), "product_a", "product_b")
    )


def approx_top_products(order_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of order lines, with their line counts.

    One pass of per-code counting with map-side combine: a product on a large
    share of lines adds one partial count per task to the shuffle.  The
    counts are exact, which is within any approximation bound; the threshold
    compares each count with the total as a scalar subquery.
    """
    coded = order_lines.where(F.col("productCode").isNotNull())
    counts = coded.groupBy("productCode").agg(F.count(F.lit(1)).alias("line_count"))
    total = counts.agg(F.sum("line_count")).scalar()
    return (
        counts.where(F.col("line_count").cast("double") >= total.cast("double") * F.lit(float(min_share)))
        .select("productCode", "line_count")
        .orderBy(F.col("line_count").desc(), "productCode")
    )


def product_abc_classes(products: DataFrame, order_lines: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Every product's sales, its rank by them, and class A, B or C by the share of all better ones.

    Running totals over the whole catalogue would gather it in one task.  Products are dealt out
    by ranges of revenue instead; each range adds the totals of the ranges before it.
    """
    sales = (
        distinct_lines(order_lines, "productCode", "quantityOrdered", "priceEach")
        .groupBy("productCode")
        .agg(F.sum(F.col("quantityOrdered") * cents("priceEach")).alias("_sold"))
    )
    revenue = products.select("productCode").join(sales, "productCode", "left").select("productCode", F.coalesce("_sold", F.lit(0)).alias("_cents"))
    order = [F.col("_cents").desc(), F.col("productCode")]
    ranges = written_table(
        products.sparkSession, revenue.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "product-revenue"
    )
    sums = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.sum("_cents").alias("_sum"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = sums.select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_ranks"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_sum").over(Window.partitionBy(F.lit(1))).alias("_total"),
    )
    within = Window.partitionBy("_range").orderBy(*order)
    summed = F.col("_before") + F.sum("_cents").over(within.rowsBetween(Window.unboundedPreceding, 0))
    better = (F.col("_summed") - F.col("_cents")).cast("double")
    return (
        ranges.join(offsets, "_range")
        .withColumns({"_summed": summed, "rank": F.col("_ranks") + F.row_number().over(within)})
        .select(
            "productCode", from_cents("_cents").alias("revenue"), "rank",
            F.try_divide(F.col("_summed").cast("double"), F.col("_total").cast("double")).alias("cumulative_share"),
            F.when(F.col("_cents") == 0, "C").when(better < F.col("_total") * F.lit(a_share), "A")
            .when(better < F.col("_total") * F.lit(b_share), "B").otherwise("C").alias("abc_class"),
        )
    )


def stock_reorder_plan(
    products: DataFrame, order_lines: DataFrame, shop_orders: DataFrame, horizon_days: int = 30, half_life_days: float = 90.0
) -> DataFrame:
    """Units each product should sell in the ``horizon_days`` after the latest order date, and units to reorder.

    The forecast is a mean of daily sales in which a day counts half as much as one
    ``half_life_days`` later, so it follows the recent trend.
    """
    orders = current_order_records(shop_orders).where("orderDate IS NOT NULL").select("orderNumber", "orderDate")
    daily = written_table(
        products.sparkSession,
        distinct_lines(order_lines, "productCode", "quantityOrdered").join(orders, "orderNumber")
        .groupBy("productCode", "orderDate").agg(F.sum(F.col("quantityOrdered").cast("long")).alias("units")),
        "daily-units",
    )
    span = shop_orders.agg(F.min("orderDate").alias("first"), F.max("orderDate").alias("last"))
    first, last = span.select("first").scalar(), span.select("last").scalar()
    fade = 0.5 ** (1 / half_life_days)
    weights = (1 - F.pow(F.lit(fade), F.datediff(last, first) + 1)) / (1 - fade)  # of all days together
    sold = daily.groupBy("productCode").agg(
        F.sum("units").alias("units_sold"), F.sum(F.col("units") * F.pow(F.lit(fade), F.datediff(last, "orderDate"))).alias("_faded")
    )
    expected = F.coalesce(F.col("_faded") / weights * F.lit(horizon_days), F.lit(0.0))
    return (
        products.select("productCode", "quantityInStock").join(sold, "productCode", "left")
        .select("productCode", "quantityInStock", F.coalesce("units_sold", F.lit(0)).alias("units_sold"), expected.alias("expected_units"))
        .withColumn("reorder_units", F.greatest(F.ceil("expected_units") - F.coalesce("quantityInStock", F.lit(0)), F.lit(0)).cast("long"))
    )


def sales_facts(order_lines: DataFrame, shop_orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct line with its current order's date, status and customer; unknown references become NULL."""
    register = customers.select(F.col("customerNumber").alias("_known")).distinct()
    orders = current_order_records(shop_orders).select("orderNumber", "orderDate", "status", "customerNumber")
    orders = orders.join(register, F.col("customerNumber") == F.col("_known"), "left").select("orderNumber", "orderDate", "status", F.col("_known").alias("customerNumber"))
    catalogue = products.select(F.col("productCode").alias("_code"))
    lines = distinct_lines(order_lines, "productCode", "quantityOrdered", "priceEach")
    return (
        lines.join(orders, "orderNumber", "left")
        .join(catalogue, F.col("productCode") == F.col("_code"), "left")
        .select(
            "orderNumber", "orderLineNumber", "orderDate", "status", "customerNumber", F.col("_code").alias("productCode"),
            "quantityOrdered", "priceEach", from_cents(F.col("quantityOrdered") * cents("priceEach")).alias("sales_value"),
        )
    )

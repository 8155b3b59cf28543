"""Price moves, unusual days and buying rules of products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import cents, from_cents
from shoplens.operators.dedup import current_orders, distinct_lines
from shoplens.session import spread, written_table


def dated_sales(order_lines: DataFrame, shop_orders: DataFrame, *columns: str) -> DataFrame:
    """Distinct order lines with a product code and the date of their current order."""
    orders = current_orders(shop_orders).where("orderDate IS NOT NULL").select("orderNumber", "orderDate")
    return distinct_lines(order_lines, "productCode", *columns).where("productCode IS NOT NULL").join(orders, "orderNumber")


def price_changes(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Every priced sale beside the last price of the same product on an earlier day.

    A product's days are brought down to one closing price each, so only as many rows as days meet
    to find the one before; sales then look it up by product and day, which spreads a best seller.
    """
    sales = dated_sales(order_lines, shop_orders, "priceEach").where("priceEach IS NOT NULL")
    closing = sales.groupBy("productCode", "orderDate").agg(F.max_by("priceEach", F.struct("orderNumber", "orderLineNumber")).alias("price"))
    by_day = Window.partitionBy("productCode").orderBy("orderDate")
    before = closing.select("productCode", "orderDate", F.lag("orderDate").over(by_day).alias("previous_date"), F.lag("price").over(by_day).alias("previous_price"))
    return sales.join(before, ["productCode", "orderDate"]).select(
        "orderNumber", "orderLineNumber", "productCode", "orderDate", "priceEach", "previous_date", "previous_price",
        from_cents(cents("priceEach") - cents("previous_price")).alias("price_change"),
    )


def _median(values: Column) -> Column:
    ordered, count = F.array_sort(values), F.size(values)
    middle = lambda at: F.get(ordered, F.floor(at).cast("int"))
    return (middle((count - 1) / 2) + middle(count / 2)) / 2


def sales_anomalies(order_lines: DataFrame, shop_orders: DataFrame, factor: float = 3.0, min_units: int = 10) -> DataFrame:
    """``productCode, orderDate, units, expected_units``: days far off what the product sells on that weekday.

    Usual is the median of that weekday from the product's first sale to the last of any, days without
    sales included.  A day is far off if it differs by more than ``min_units`` and six times the usual
    deviation, and sold ``factor`` times as much as usual on days with sales, or as little.  Products
    that never vary on a weekday have no days with too few.
    """
    days = dated_sales(order_lines, shop_orders, "quantityOrdered").groupBy("productCode", "orderDate").agg(F.sum("quantityOrdered").alias("units"))
    latest = days.agg(F.max("orderDate")).scalar()
    sold = days.groupBy("productCode", F.weekday("orderDate").alias("weekday")).agg(
        F.map_from_entries(F.collect_list(F.struct("orderDate", "units"))).alias("sold"), F.min("orderDate").alias("first")
    )
    first = F.min("first").over(Window.partitionBy("productCode"))
    start = F.date_add(first, F.pmod(F.col("weekday") - F.weekday(first), F.lit(7)).cast("int"))
    # One row per product and weekday, with an entry for every week.
    weeks = sold.withColumn("start", start).withColumn("week", F.sequence("start", latest, F.expr("INTERVAL 7 DAYS")))
    weeks = weeks.withColumn("history", F.transform("week", lambda d: F.struct(d.alias("orderDate"), F.coalesce(F.try_element_at("sold", d), F.lit(0)).alias("units"))))
    usual = weeks.select("productCode", "history", _median(F.col("history.units")).alias("expected"), _median(F.filter("history.units", lambda u: u > 0)).alias("typical"))
    usual = usual.withColumn("deviation", 1.4826 * _median(F.transform("history.units", lambda u: F.abs(u - F.col("expected")))))

    def far_off(day: Column) -> Column:
        away = F.abs(day["units"] - F.col("expected")) > F.greatest(F.lit(float(min_units)), 6 * F.col("deviation"))
        more = day["units"] > factor * F.greatest("expected", "typical")
        fewer = (F.col("deviation") > 0) & (factor * day["units"] < F.col("expected"))
        return away & (more | fewer)

    return usual.select("productCode", F.explode(F.filter("history", far_off)).alias("day"), "expected").select(
        "productCode", "day.orderDate", "day.units", F.col("expected").alias("expected_units")
    )


def purchase_rules(order_lines: DataFrame, min_orders: int = 5, min_confidence: float = 0.2) -> DataFrame:
    """``antecedent, consequent, order_count, confidence, lift`` of products that others in a basket make likely.

    Frequent sets grow by one product a round, without upper limit.  A basket's sets of the next size
    join two of its frequent ones that differ in the last product alone, so every step is a join or a
    count that Spark spreads by basket or set, and that can spill.
    """
    spark = order_lines.sparkSession
    baskets = order_lines.where("productCode IS NOT NULL").select("orderNumber", F.array("productCode").alias("items")).distinct()
    held = written_table(spark, baskets, "baskets")
    total = held.select("orderNumber").distinct().count()
    counts = None
    while True:
        frequent = held.groupBy("items").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
        frequent = written_table(spark, frequent, "frequent-sets")
        counts = frequent if counts is None else counts.unionByName(frequent)
        if frequent.isEmpty():
            break
        kept = written_table(spark, held.join(frequent, "items", "left_semi"), "baskets-with-frequent-sets")
        held = written_table(spark, _longer_sets(kept), "baskets-with-longer-sets")

    rules = counts.where(F.size("items") > 1).select(F.explode("items").alias("consequent"), "items", F.col("orders").alias("order_count"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "order_count")
    rules = rules.join(counts.select(F.col("items").alias("antecedent"), "orders"), "antecedent")
    rules = rules.withColumn("confidence", F.col("order_count") / F.col("orders")).where(F.col("confidence") >= min_confidence)
    alone = counts.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("orders").alias("own"))
    return rules.join(alone, "consequent").select(
        "antecedent", "consequent", "order_count", "confidence", (F.col("confidence") / (F.col("own") / F.lit(total))).alias("lift")
    )


def _longer_sets(held: DataFrame) -> DataFrame:
    """``orderNumber, items``: each basket's sets with one product more than those in ``held``, all of one size."""
    split = held.select("orderNumber", F.expr("slice(items, 1, size(items) - 1)").alias("start"), F.element_at("items", -1).alias("last"))
    split = spread(split, "orderNumber", "start")
    more = split.select("orderNumber", "start", F.col("last").alias("next"))
    longer = split.join(more, ["orderNumber", "start"]).where(F.col("last") < F.col("next"))
    return longer.select("orderNumber", F.concat("start", F.array("last", "next")).alias("items"))

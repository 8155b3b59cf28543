"""Operators over the order feed.

Unless stated otherwise an operator takes the raw ``shop_orders`` feed and works
on current orders (latest version per orderNumber).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import labels
from shoplens.functions.dates import MICROS_PER_DAY, micros_since_day_start, order_month, order_year
from shoplens.functions.money import from_cents, mean_half_up, mean_unrounded, round_money, sum_cents
from shoplens.operators.dedup import current_order_records
from shoplens.operators.frequency import frequency
from shoplens.schemas import ORDER_COLUMNS

ORDER_STATUSES = ("Shipped", "Processing", "Delivered", "Cancelled", "Pending")
PAYMENT_METHODS = ("Credit Card", "PayPal", "Bank Transfer", "Debit Card")


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


# --- filters and projections -------------------------------------------------


def high_value_orders(shop_orders: DataFrame, above: float = 5000) -> DataFrame:
    """Current orders with totalAmount strictly above ``above`` (NULL is out)."""
    return current_order_records(shop_orders).where(F.col("totalAmount") > F.lit(above))


def orders_since(shop_orders: DataFrame, start: str | dt.date = "2024-06-01") -> DataFrame:
    """Current orders placed on or after ``start`` (NULL dates are out)."""
    return current_order_records(shop_orders).where(F.col("orderDate") >= F.lit(_as_date(start)))


def order_summary_projection(shop_orders: DataFrame) -> DataFrame:
    """Slim listing: id, date, amount, status."""
    return current_order_records(shop_orders).select(
        F.col("orderNumber").alias("id"),
        F.col("orderDate").alias("date"),
        F.col("totalAmount").alias("amount"),
        "status",
    )


def order_size_labels(shop_orders: DataFrame, medium_from: float = 1000, large_from: float = 5000) -> DataFrame:
    return current_order_records(shop_orders).withColumn(
        "orderSize", labels.order_size(F.col("totalAmount"), medium_from, large_from)
    )


def order_priority_labels(shop_orders: DataFrame, medium_above: float = 2000, high_above: float = 5000) -> DataFrame:
    return current_order_records(shop_orders).withColumn(
        "priority", labels.order_priority(F.col("totalAmount"), medium_above, high_above)
    )


def large_order_flags(shop_orders: DataFrame, above: float = 3000) -> DataFrame:
    return current_order_records(shop_orders).withColumn(
        "isLargeOrder", labels.large_order_flag(F.col("totalAmount"), above)
    )


def order_codes(shop_orders: DataFrame) -> DataFrame:
    """Printable code per distinct orderNumber of the feed."""
    return (
        shop_orders.select("orderNumber")
        .distinct()
        .withColumn("orderCode", labels.order_code(F.col("orderNumber")))
    )


def processed_shipped_orders(
    shop_orders: DataFrame, status: str = "Shipped", medium_above: float = 2000, high_above: float = 5000
) -> DataFrame:
    """Orders of one status with the amount rounded to whole units and a priority label.

    The priority is computed from the unrounded amount.
    """
    return (
        current_order_records(shop_orders)
        .where(F.col("status") == F.lit(status))
        .select(
            "orderNumber",
            "orderDate",
            round_money(F.col("totalAmount"), 0).alias("amountRounded"),
            labels.order_priority(F.col("totalAmount"), medium_above, high_above).alias("priority"),
            "status",
        )
    )


def top_orders(shop_orders: DataFrame, k: int = 10) -> DataFrame:
    """The k most expensive current orders; ties to the smaller orderNumber, NULL amounts last."""
    return (
        current_order_records(shop_orders)
        .orderBy(F.col("totalAmount").desc_nulls_last(), F.col("orderNumber").asc())
        .limit(k)
    )


def recent_top_orders(
    shop_orders: DataFrame,
    start: str | dt.date = "2024-06-01",
    statuses: Iterable[str] = ("Processing", "Shipped"),
    large_above: float = 3000,
    k: int = 10,
) -> DataFrame:
    """Most expensive recent orders in chosen statuses, flagged and coded."""
    return (
        current_order_records(shop_orders)
        .where((F.col("orderDate") >= F.lit(_as_date(start))) & F.col("status").isin(list(statuses)))
        .orderBy(F.col("totalAmount").desc_nulls_last(), F.col("orderNumber").asc())
        .limit(k)
        .withColumn("isLargeOrder", labels.large_order_flag(F.col("totalAmount"), large_above))
        .withColumn("orderCode", labels.order_code(F.col("orderNumber")))
    )


def orders_preview(shop_orders: DataFrame, n: int = 5) -> DataFrame:
    """First n feed rows by (orderNumber, ingestedAt): repeatable on every run."""
    return shop_orders.orderBy("orderNumber", "ingestedAt").limit(n)


# --- frequencies -------------------------------------------------------------


def orders_by_status(shop_orders: DataFrame) -> DataFrame:
    return frequency(current_order_records(shop_orders), "status")


def orders_by_payment(shop_orders: DataFrame) -> DataFrame:
    return frequency(current_order_records(shop_orders), "paymentMethod")


def most_common_status(shop_orders: DataFrame, k: int = 1) -> DataFrame:
    return orders_by_status(shop_orders).limit(k)


def order_size_distribution(shop_orders: DataFrame, medium_from: float = 1000, large_from: float = 5000) -> DataFrame:
    return (
        order_size_labels(shop_orders, medium_from, large_from)
        .groupBy("orderSize")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("orderSize")
    )


def orders_by_month(shop_orders: DataFrame) -> DataFrame:
    """Orders per month number with years pooled; NULL dates form the last group."""
    return (
        current_order_records(shop_orders)
        .groupBy(order_month(F.col("orderDate")).alias("orderMonth"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("orderMonth").asc_nulls_last())
    )


def orders_by_year_month(shop_orders: DataFrame) -> DataFrame:
    return (
        current_order_records(shop_orders)
        .groupBy(
            order_year(F.col("orderDate")).alias("orderYear"),
            order_month(F.col("orderDate")).alias("orderMonth"),
        )
        .agg(F.count(F.lit(1)).alias("order_count"), sum_cents("totalAmount").alias("_cents"))
        .select("orderYear", "orderMonth", "order_count", from_cents("_cents").alias("revenue"))
        .orderBy(F.col("orderYear").asc_nulls_last(), F.col("orderMonth").asc_nulls_last())
    )


def order_count_rollup(shop_orders: DataFrame) -> DataFrame:
    """Counts and revenue per (year, month), per year and overall, in one aggregation.

    ``rollup`` computes all three levels from one shuffle; ``grouping_id``
    tells a NULL produced by the rollup from a NULL order date.  An empty row added
    to the few rolled-up ones keeps the overall level when there are no orders.
    """
    gid = F.grouping_id()
    return (
        current_order_records(shop_orders)
        .withColumn("orderYear", order_year(F.col("orderDate")))
        .withColumn("orderMonth", order_month(F.col("orderDate")))
        .rollup("orderYear", "orderMonth")
        .agg(F.count(F.lit(1)).alias("order_count"), sum_cents("totalAmount").alias("_cents"), gid.alias("_gid"))
        .union(shop_orders.sparkSession.range(1).selectExpr("int(null)", "int(null)", "0L", "bigint(null)", "3L"))
        .groupBy("orderYear", "orderMonth", "_gid")
        .agg(F.sum("order_count").alias("order_count"), F.sum("_cents").alias("_cents"))
        .select(
            F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int").alias("level"),
            "orderYear",
            "orderMonth",
            "order_count",
            from_cents("_cents").alias("revenue"),
        )
        .orderBy("level", F.col("orderYear").asc_nulls_last(), F.col("orderMonth").asc_nulls_last())
    )


# --- statistics --------------------------------------------------------------


def order_amount_stats(shop_orders: DataFrame) -> DataFrame:
    """Count, min, max, mean and total of order amounts (mean and total at 2 places)."""
    return (
        current_order_records(shop_orders)
        .agg(
            F.count("totalAmount").alias("order_count"),
            F.min("totalAmount").alias("min_amount"),
            F.max("totalAmount").alias("max_amount"),
            sum_cents("totalAmount").alias("_cents"),
        )
        .select(
            "order_count",
            "min_amount",
            "max_amount",
            mean_half_up("_cents", "order_count").alias("avg_amount"),
            from_cents("_cents").alias("total_revenue"),
        )
    )


def order_totals(shop_orders: DataFrame) -> DataFrame:
    """Total recorded revenue and average order value, unrounded."""
    return (
        current_order_records(shop_orders)
        .agg(sum_cents("totalAmount").alias("_cents"), F.count("totalAmount").alias("_n"))
        .select(
            from_cents("_cents").alias("totalRevenue"),
            mean_unrounded("_cents", "_n").alias("avgOrderValue"),
        )
    )


def order_amount_quantiles(
    shop_orders: DataFrame, probabilities: Iterable[float] = (0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of order amounts from one mergeable quantile sketch.

    With ``accuracy`` 10,000 the rank error is at most 1/10,000 of the count.
    """
    probs = [float(p) for p in probabilities]
    return (
        current_order_records(shop_orders)
        .agg(F.percentile_approx("totalAmount", probs, accuracy).alias("_q"))
        .select(F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("_i", "p"), "_q")
        .select("p", F.col("_q")[F.col("_i")].alias("amount"))
        .orderBy("p")
    )


def cancelled_share_by_payment(shop_orders: DataFrame, cancelled: str = "Cancelled") -> DataFrame:
    return (
        current_order_records(shop_orders)
        .groupBy("paymentMethod")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count_if(F.col("status") == F.lit(cancelled)).alias("cancelled"),
        )
        .withColumn("cancelled_share", F.col("cancelled").cast("double") / F.col("order_count"))
        .orderBy(F.col("paymentMethod").asc_nulls_last())
    )


def running_monthly_revenue(shop_orders: DataFrame) -> DataFrame:
    """Monthly revenue and its running total in calendar order.

    The running sum runs over the monthly aggregate (one row per calendar
    month), so its single ordered window stays small at any data size.
    """
    monthly = (
        current_order_records(shop_orders)
        .where(F.col("orderDate").isNotNull())
        .groupBy(order_year(F.col("orderDate")).alias("orderYear"), order_month(F.col("orderDate")).alias("orderMonth"))
        .agg(F.coalesce(sum_cents("totalAmount"), F.lit(0)).alias("_cents"))
    )
    w = Window.orderBy("orderYear", "orderMonth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        monthly.withColumn("_running", F.sum("_cents").over(w))
        .select(
            "orderYear",
            "orderMonth",
            from_cents("_cents").alias("revenue"),
            from_cents("_running").alias("cumulative_revenue"),
        )
        .orderBy("orderYear", "orderMonth")
    )


def stratified_order_sample(
    shop_orders: DataFrame, fractions: float | dict[str | None, float] = 0.1, seed: int = 42
) -> DataFrame:
    """Keep each current order independently with its status stratum's fraction.

    The draw is a hash of (seed, orderNumber) rather than a random stream, so
    the same seed gives the same rows under any partitioning.  ``fractions`` is
    one fraction for every status or a mapping per status (key ``None`` for
    NULL); statuses missing from a mapping are not sampled.
    """
    orders = current_order_records(shop_orders)
    draw = (F.pmod(F.xxhash64(F.lit(int(seed)), F.col("orderNumber")), F.lit(1 << 53)).cast("double")) / F.lit(
        float(1 << 53)
    )
    if isinstance(fractions, dict):
        frac = F.lit(0.0)
        expr = None
        for status, f in fractions.items():
            cond = F.col("status").isNull() if status is None else F.col("status") == F.lit(status)
            expr = F.when(cond, F.lit(float(f))) if expr is None else expr.when(cond, F.lit(float(f)))
        frac = expr.otherwise(F.lit(0.0)) if expr is not None else frac
    else:
        frac = F.lit(float(fractions))
    return orders.where(draw < frac)


def late_order_arrivals(shop_orders: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per order month, feed rows and those that arrived more than ``late_after_days`` late."""
    delay = micros_since_day_start(F.col("ingestedAt"), F.col("orderDate"))
    return (
        shop_orders.where(F.col("orderDate").isNotNull())
        .withColumn("_delay", delay)
        .groupBy(order_year(F.col("orderDate")).alias("orderYear"), order_month(F.col("orderDate")).alias("orderMonth"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_delay") > F.lit(late_after_days * MICROS_PER_DAY)).alias("late_rows"),
            F.max("_delay").alias("_max_delay"),
        )
        .select(
            "orderYear",
            "orderMonth",
            "rows",
            "late_rows",
            F.floor(F.col("_max_delay") / F.lit(MICROS_PER_DAY)).cast("long").alias("max_delay_days"),
        )
        .orderBy("orderYear", "orderMonth")
    )


def order_column_domains(shop_orders: DataFrame) -> DataFrame:
    """Distinct stored values of status and paymentMethod, NULL included, as (column_name, value)."""
    return (
        shop_orders.select(
            F.explode(
                F.array(
                    F.struct(F.lit("status").alias("column_name"), F.col("status").alias("value")),
                    F.struct(F.lit("paymentMethod").alias("column_name"), F.col("paymentMethod").alias("value")),
                )
            ).alias("_kv")
        )
        .select("_kv.column_name", "_kv.value")
        .distinct()
        .orderBy("column_name", F.col("value").asc_nulls_last())
    )




def approx_customers_per_month(shop_orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct ordering customers per calendar month.

    Each month keeps a mergeable HyperLogLog sketch (relative error about
    1.04 / sqrt(2^lg_config_k), under 1% here; small months are counted
    exactly by the sketch's coupon mode).  Sketches combine map-side, so a very
    active customer costs nothing extra in the shuffle.
    """
    return (
        current_order_records(shop_orders)
        .where(F.col("orderDate").isNotNull())
        .groupBy(order_year(F.col("orderDate")).alias("orderYear"), order_month(F.col("orderDate")).alias("orderMonth"))
        .agg(F.hll_sketch_agg("customerNumber", lg_config_k).alias("_sketch"))
        .select("orderYear", "orderMonth", F.hll_sketch_estimate("_sketch").cast("long").alias("customers"))
        .orderBy("orderYear", "orderMonth")
    )


def payment_method_trend(shop_orders: DataFrame) -> DataFrame:
    """Per calendar month, each payment method's order count and share of the month's orders.

    Orders without an order date are left out; NULL payment methods form a
    group of their own.  The share's window runs over one month's few rows.
    """
    per_method = (
        current_order_records(shop_orders)
        .where(F.col("orderDate").isNotNull())
        .groupBy(
            order_year(F.col("orderDate")).alias("orderYear"),
            order_month(F.col("orderDate")).alias("orderMonth"),
            "paymentMethod",
        )
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    month_total = F.sum("order_count").over(Window.partitionBy("orderYear", "orderMonth"))
    return per_method.withColumn("share", F.col("order_count").cast("double") / month_total).orderBy(
        "orderYear", "orderMonth", F.col("paymentMethod").asc_nulls_last()
    )


def fulfilment_delay(shop_orders: DataFrame) -> DataFrame:
    """Days from each order's date to its first version that arrived as Shipped or Delivered.

    All versions count, so one grouping by order finds both the first such arrival and
    the date of the latest version.  Orders never seen as fulfilled are left out.
    """
    fulfilled = F.when(F.col("status").isin("Shipped", "Delivered"), F.col("ingestedAt"))
    return (
        shop_orders.groupBy("orderNumber")
        .agg(F.max_by("orderDate", "ingestedAt").alias("orderDate"), F.min(fulfilled).alias("fulfilled_at"))
        .where(F.col("fulfilled_at").isNotNull())
        .withColumn("delay_days", F.datediff(F.to_date("fulfilled_at"), "orderDate"))
    )


def order_versions(shop_orders: DataFrame) -> DataFrame:
    """Each order's versions with the period in which they were current.

    A row opens a version when it is the order's first or changes a business column;
    a version ends where the order's next one begins.
    """
    by_order = Window.partitionBy("orderNumber").orderBy("ingestedAt")
    values = F.struct(*[c for c in ORDER_COLUMNS if c != "orderNumber"])
    rows = shop_orders.select(*ORDER_COLUMNS, "ingestedAt").repartition("orderNumber").distinct()
    opening = rows.withColumn("_before", F.lag(values).over(by_order)).where(~values.eqNullSafe(F.col("_before")))
    valid_to = F.lead("ingestedAt").over(by_order)
    return opening.select(
        *ORDER_COLUMNS, F.col("ingestedAt").alias("valid_from"), valid_to.alias("valid_to"), valid_to.isNull().alias("is_current")
    )

"""Operators over the customer register, alone or with orders.

Customer-level order measures are pre-aggregated per customerNumber before any
join with the register: the aggregation combines map-side, so a customer who
places a large share of all orders adds one row per task to the shuffle, and
the join that follows matches one row per customer on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.labels import upper_name
from shoplens.functions.money import cents, from_cents, mean_half_up, mean_unrounded, round_money, sum_cents
from shoplens.operators.dedup import current_order_records, distinct_customers
from shoplens.operators.frequency import frequency, rank_within, top_groups
from shoplens.operators.metrics import metric_rows
from shoplens.operators.orders import ORDER_STATUSES
from shoplens.session import written_table


def customers_by_segment(customers: DataFrame) -> DataFrame:
    return frequency(distinct_customers(customers, "customerSegment"), "customerSegment")


def customers_by_country(customers: DataFrame) -> DataFrame:
    return frequency(distinct_customers(customers, "country"), "country")


def top_countries(customers: DataFrame, k: int = 10) -> DataFrame:
    return customers_by_country(customers).limit(k)


def top_country_by_credit(customers: DataFrame, k: int = 1) -> DataFrame:
    """Countries with the highest summed credit limit (exact to the cent)."""
    return top_groups(distinct_customers(customers, "country", "creditLimit"), "country", sum_cents("creditLimit"), "_cents", k).select(
        "country", from_cents("_cents").alias("totalCreditLimit")
    )


def credit_by_segment(customers: DataFrame) -> DataFrame:
    """Per segment: customers with a limit, their mean and maximum limit at 2 places."""
    return (
        distinct_customers(customers, "customerSegment", "creditLimit")
        .groupBy("customerSegment")
        .agg(
            F.count("creditLimit").alias("count"),
            sum_cents("creditLimit").alias("_cents"),
            F.max("creditLimit").alias("_max"),
        )
        .select(
            "customerSegment",
            "count",
            mean_half_up("_cents", "count").alias("avg_credit"),
            round_money("_max", 2).alias("max_credit"),
        )
        .orderBy(F.col("avg_credit").desc_nulls_last(), F.col("customerSegment").asc_nulls_last())
    )


def segment_share(customers: DataFrame, segment: str = "Enterprise") -> DataFrame:
    """Metric rows: all customers, customers of ``segment`` and their percentage."""
    one_row = distinct_customers(customers, "customerSegment").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("customerSegment") == F.lit(segment)).alias("matching"),
    )
    one_row = one_row.select(
        F.col("total").cast("double").alias("total"),
        F.col("matching").cast("double").alias("matching"),
        (F.try_divide(F.col("matching").cast("double"), F.col("total").cast("double")) * F.lit(100.0)).alias("pct"),
    )
    return metric_rows(
        one_row,
        [("Total Customers", "total"), (f"{segment} Customers", "matching"), (f"{segment} Percentage", "pct")],
    )


def segment_contact_list(customers: DataFrame, segment: str = "Enterprise") -> DataFrame:
    """Contact list of one segment with the company name upper-cased."""
    return (
        distinct_customers(customers, "customerSegment", "customerName", "phone", "city", "country")
        .where(F.col("customerSegment") == F.lit(segment))
        .select("customerName", "phone", "city", "country", upper_name(F.col("customerName")).alias("customerNameUpper"))
    )


def customers_without_orders(customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Registered customers whose number appears on no order version."""
    ordering = shop_orders.where(F.col("customerNumber").isNotNull()).select("customerNumber").distinct()
    return (
        distinct_customers(customers, "customerName", "country")
        .join(ordering, "customerNumber", "left_anti")
    )


def customer_order_totals(shop_orders: DataFrame, current: bool = False) -> DataFrame:
    """Per non-NULL customerNumber of current orders: order count, spend cents, priced orders, dates.

    ``current`` tells that ``shop_orders`` holds current orders already.
    """
    return (
        (shop_orders if current else current_order_records(shop_orders))
        .where(F.col("customerNumber").isNotNull())
        .groupBy("customerNumber")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            sum_cents("totalAmount").alias("spend_cents"),
            F.count("totalAmount").alias("priced_orders"),
            F.min("orderDate").alias("first_order_date"),
            F.max("orderDate").alias("last_order_date"),
        )
    )


def customer_order_stats(shop_orders: DataFrame) -> DataFrame:
    return customer_order_totals(shop_orders).select(
        "customerNumber",
        "order_count",
        from_cents("spend_cents").alias("total_spend"),
        mean_unrounded("spend_cents", "priced_orders").alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
    )


def repeat_customer_rate(shop_orders: DataFrame) -> DataFrame:
    return (
        customer_order_totals(shop_orders)
        .agg(
            F.count(F.lit(1)).alias("customers_with_orders"),
            F.count_if(F.col("order_count") >= 2).alias("repeat_customers"),
        )
        .withColumn(
            "repeat_rate",
            F.try_divide(F.col("repeat_customers").cast("double"), F.col("customers_with_orders").cast("double")),
        )
    )


def customer_cohort_retention(shop_orders: DataFrame) -> DataFrame:
    """Cohorts by month of first order and their active members in each later month.

    Orders are first reduced to distinct (customer, month) pairs; a customer's
    months are bounded by the calendar, so grouping them per customer is cheap
    and needs no join back to the orders.
    """
    months = (
        current_order_records(shop_orders)
        .where(F.col("customerNumber").isNotNull() & F.col("orderDate").isNotNull())
        .groupBy("customerNumber")
        .agg(F.collect_set(F.trunc("orderDate", "month")).alias("_months"))
    )
    activity = months.select(
        F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("_month")
    ).select(
        "cohort_month",
        F.months_between("_month", "cohort_month").cast("int").alias("months_since"),
    )
    counts = activity.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = counts.where("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").orderBy("cohort_month", "months_since")


def _customer_facts(customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Per-customer order totals matched to the register (unmatched customers drop out)."""
    return customer_order_totals(shop_orders).join(distinct_customers(customers, "customerName", "country"), "customerNumber", "inner")


def revenue_by_country(customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    return (
        _customer_facts(customers, shop_orders)
        .groupBy("country")
        .agg(F.sum("order_count").alias("order_count"), F.sum("spend_cents").alias("_cents"))
        .select("country", "order_count", from_cents("_cents").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("country").asc_nulls_last())
    )


def top_customers_per_country(customers: DataFrame, shop_orders: DataFrame, k: int = 5) -> DataFrame:
    """The k biggest-spending customers of each country, ranked 1..k."""
    facts = _customer_facts(customers, shop_orders).withColumn(
        "_spend", F.coalesce(F.col("spend_cents"), F.lit(0))
    )
    ranked = rank_within(facts, "country", [F.col("_spend").desc(), F.col("customerNumber").asc()], k)
    return ranked.select(
        "country",
        F.col("rank").cast("int").alias("rank"),
        "customerNumber",
        "customerName",
        "order_count",
        from_cents("_spend").alias("spend"),
    ).orderBy(F.col("country").asc_nulls_last(), "rank")


def segment_status_matrix(customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Orders per customer segment and status; ``other_status`` holds other spellings and NULL."""
    known = F.col("status").isin(list(ORDER_STATUSES))
    per_customer = (
        current_order_records(shop_orders)
        .where(F.col("customerNumber").isNotNull())
        .groupBy("customerNumber")
        .agg(
            *[F.count_if(F.col("status") == F.lit(s)).alias(s) for s in ORDER_STATUSES],
            F.count_if(F.coalesce(~known, F.lit(True))).alias("other_status"),
        )
    )
    segments = distinct_customers(customers, "customerSegment")
    columns = list(ORDER_STATUSES) + ["other_status"]
    return (
        per_customer.join(segments, "customerNumber", "inner")
        .groupBy("customerSegment")
        .agg(*[F.sum(c).alias(c) for c in columns])
        .orderBy(F.col("customerSegment").asc_nulls_last())
    )


def orders_with_customers(shop_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each current order with its registered customer's details; other orders drop out.

    A row-level join on customerNumber: when one customer holds a large share
    of orders, adaptive execution splits that partition of the order side.
    """
    orders = current_order_records(shop_orders).where(F.col("customerNumber").isNotNull())
    return orders.join(distinct_customers(customers), "customerNumber", "inner").select(
        "customerNumber",
        "orderNumber",
        "orderDate",
        "requiredDate",
        "status",
        "totalAmount",
        "paymentMethod",
        "customerName",
        "contactFirstName",
        "contactLastName",
        "phone",
        "addressLine1",
        "city",
        "state",
        "country",
        "creditLimit",
        "customerSegment",
    )


def credit_limit_breaches(
    customers: DataFrame, shop_orders: DataFrame, open_statuses: tuple[str, ...] = ("Pending", "Processing")
) -> DataFrame:
    """Customers whose open current orders add up to more than their credit limit."""
    open_orders = (
        current_order_records(shop_orders)
        .where(F.col("status").isin(*open_statuses))
        .groupBy("customerNumber")
        .agg(F.count(F.lit(1)).alias("open_orders"), F.coalesce(sum_cents("totalAmount"), F.lit(0)).alias("_cents"))
    )
    return (
        distinct_customers(customers, "customerName", "creditLimit")
        .join(open_orders, "customerNumber")
        .where(F.col("_cents") > cents("creditLimit"))
        .select(
            "customerNumber", "customerName", "creditLimit", "open_orders",
            from_cents("_cents").alias("open_amount"), from_cents(F.col("_cents") - cents("creditLimit")).alias("excess"),
        )
    )


def customer_lifetime_value(shop_orders: DataFrame, horizon_days: int = 365, prior_days: float = 60.0) -> DataFrame:
    """Orders and spend to expect of each customer in the ``horizon_days`` after the latest order date.

    A customer orders at their rate so far (``prior_days`` tempers the rate of new ones) for as
    long as they stay.  The longer their silence compared with the time they were active, and
    the more orders would have fallen into it, the likelier they have left.
    """
    totals = written_table(
        shop_orders.sparkSession, customer_order_totals(current_order_records(shop_orders).where("orderDate IS NOT NULL"), current=True), "customer-totals"
    )
    latest = totals.agg(F.max("last_order_date")).scalar()
    orders = F.col("order_count").cast("double")
    observed = F.datediff(latest, "first_order_date") + F.lit(prior_days)
    active = F.datediff("last_order_date", "first_order_date") + F.lit(prior_days)
    stayed = 1 / (1 + F.pow(observed / active, orders) / (orders + 1))
    return totals.select(
        "customerNumber", "order_count", "first_order_date", "last_order_date",
        mean_unrounded("spend_cents", "priced_orders").alias("avg_order_value"),
        (F.lit(float(horizon_days)) * orders / observed * stayed).alias("expected_orders"),
    ).withColumn("projected_spend", F.col("expected_orders") * F.col("avg_order_value"))

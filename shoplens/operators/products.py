"""Operators over the product catalogue (all rows as stored; productCode is unique)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.money import cents, from_cents, mean_half_up, mean_unrounded, round_money, sum_cents
from shoplens.operators.frequency import frequency, top_groups


def products_by_category(products: DataFrame) -> DataFrame:
    return frequency(products, "productCategory")


def top_category_by_stock(products: DataFrame, k: int = 1) -> DataFrame:
    return top_groups(products, "productCategory", F.sum("quantityInStock"), "totalStock", k)


def product_price_stats(products: DataFrame) -> DataFrame:
    """Min, max and mean of cost and list price, each rounded half up to 2 places."""
    return products.agg(
        F.min("buyPrice").alias("_min_b"),
        F.max("buyPrice").alias("_max_b"),
        sum_cents("buyPrice").alias("_sum_b"),
        F.count("buyPrice").alias("_n_b"),
        F.min("MSRP").alias("_min_m"),
        F.max("MSRP").alias("_max_m"),
        sum_cents("MSRP").alias("_sum_m"),
        F.count("MSRP").alias("_n_m"),
    ).select(
        round_money("_min_b").alias("min_buyPrice"),
        round_money("_max_b").alias("max_buyPrice"),
        mean_half_up("_sum_b", "_n_b").alias("avg_buyPrice"),
        round_money("_min_m").alias("min_MSRP"),
        round_money("_max_m").alias("max_MSRP"),
        mean_half_up("_sum_m", "_n_m").alias("avg_MSRP"),
    )


def product_price_totals(products: DataFrame) -> DataFrame:
    """Exact sums and unrounded means of cost and list price, not weighted by stock."""
    return products.agg(
        sum_cents("buyPrice").alias("_sum_b"),
        F.count("buyPrice").alias("_n_b"),
        sum_cents("MSRP").alias("_sum_m"),
        F.count("MSRP").alias("_n_m"),
    ).select(
        from_cents("_sum_b").alias("totalBuyPrice"),
        mean_unrounded("_sum_b", "_n_b").alias("avgBuyPrice"),
        from_cents("_sum_m").alias("totalMSRP"),
        mean_unrounded("_sum_m", "_n_m").alias("avgMSRP"),
    )


def product_stock_value(products: DataFrame) -> DataFrame:
    """Units in stock and stock value at cost and at list price per category."""
    qty = F.col("quantityInStock").cast("long")
    return (
        products.groupBy("productCategory")
        .agg(
            F.sum("quantityInStock").cast("long").alias("units"),
            F.sum(qty * cents("buyPrice")).alias("_cost"),
            F.sum(qty * cents("MSRP")).alias("_list"),
        )
        .select(
            "productCategory",
            "units",
            from_cents("_cost").alias("value_at_cost"),
            from_cents("_list").alias("value_at_list"),
        )
        .orderBy(F.col("productCategory").asc_nulls_last())
    )


def product_margin_by_category(products: DataFrame) -> DataFrame:
    """Mean markup (list / cost) and mean margin (list - cost) per category."""
    priced = F.col("buyPrice").isNotNull() & (F.col("buyPrice") > 0) & F.col("MSRP").isNotNull()
    return (
        products.groupBy("productCategory")
        .agg(
            F.count_if(priced).alias("priced"),
            F.sum(F.when(priced, F.col("MSRP") / F.col("buyPrice"))).alias("_ratio_sum"),
            F.sum(F.when(priced, cents("MSRP") - cents("buyPrice"))).alias("_margin_cents"),
        )
        .select(
            "productCategory",
            "priced",
            F.try_divide(F.col("_ratio_sum"), F.col("priced").cast("double")).alias("avg_markup"),
            mean_unrounded("_margin_cents", "priced").alias("avg_margin"),
        )
        .orderBy(F.col("productCategory").asc_nulls_last())
    )


def product_namesakes(products: DataFrame) -> DataFrame:
    """Names carried by two or more product codes, with the codes sorted."""
    return (
        products.groupBy("productName")
        .agg(F.count(F.lit(1)).alias("product_count"), F.array_sort(F.collect_list("productCode")).alias("productCodes"))
        .where(F.col("product_count") >= 2)
        .orderBy(F.col("productName").asc_nulls_last())
    )


def products_never_ordered(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Catalogue products whose code is on no order line (exact text)."""
    ordered = order_lines.where(F.col("productCode").isNotNull()).select("productCode").distinct()
    return (
        products.select("productCode", "productName", "productCategory")
        .join(ordered, "productCode", "left_anti")
        .orderBy("productCode")
    )

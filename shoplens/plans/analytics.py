"""Read-only analytical jobs over the shop tables in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import customers as cust
from shoplens.operators import lines as ln
from shoplens.operators import orders as ords
from shoplens.operators import products as prod
from shoplens.operators import buyers, quality, recommend, sales
from shoplens.operators import summary
from shoplens.sources import landing
from shoplens.sources.tables import Shop


# --- customers -----------------------------------------------------------------


def customers_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return cust.customers_by_segment(Shop(spark, folder).customers)


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return cust.customers_by_country(Shop(spark, folder).customers)


def top_countries(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return cust.top_countries(Shop(spark, folder).customers, k)


def top_country_by_credit(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    return cust.top_country_by_credit(Shop(spark, folder).customers, k)


def credit_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return cust.credit_by_segment(Shop(spark, folder).customers)


def enterprise_share(spark: SparkSession, folder: str, segment: str = "Enterprise") -> DataFrame:
    return cust.segment_share(Shop(spark, folder).customers, segment)


def segment_contact_list(spark: SparkSession, folder: str, segment: str = "Enterprise") -> DataFrame:
    return cust.segment_contact_list(Shop(spark, folder).customers, segment)


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop(spark, folder)
    return cust.customers_without_orders(shop.customers, shop.orders)


def customer_order_stats(spark: SparkSession, folder: str) -> DataFrame:
    return cust.customer_order_stats(Shop(spark, folder).orders)


def repeat_customer_rate(spark: SparkSession, folder: str) -> DataFrame:
    return cust.repeat_customer_rate(Shop(spark, folder).orders)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cust.customer_cohort_retention(Shop(spark, folder).orders)


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop(spark, folder)
    return cust.revenue_by_country(shop.customers, shop.orders)


def top_customers_per_country(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    shop = Shop(spark, folder)
    return cust.top_customers_per_country(shop.customers, shop.orders, k)


def orders_with_customers(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop(spark, folder)
    return cust.orders_with_customers(shop.orders, shop.customers)


def segment_status_matrix(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop(spark, folder)
    return cust.segment_status_matrix(shop.customers, shop.orders)


# --- orders --------------------------------------------------------------------


def orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return ords.orders_by_status(Shop(spark, folder).orders)


def orders_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    return ords.orders_by_payment(Shop(spark, folder).orders)


def most_common_status(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    return ords.most_common_status(Shop(spark, folder).orders, k)


def order_size_distribution(spark: SparkSession, folder: str, medium_from: float = 1000, large_from: float = 5000) -> DataFrame:
    return ords.order_size_distribution(Shop(spark, folder).orders, medium_from, large_from)


def orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return ords.orders_by_month(Shop(spark, folder).orders)


def orders_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    return ords.orders_by_year_month(Shop(spark, folder).orders)


def order_count_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return ords.order_count_rollup(Shop(spark, folder).orders)


def high_value_orders(spark: SparkSession, folder: str, above: float = 5000) -> DataFrame:
    return ords.high_value_orders(Shop(spark, folder).orders, above)


def orders_since(spark: SparkSession, folder: str, start: str = "2024-06-01") -> DataFrame:
    return ords.orders_since(Shop(spark, folder).orders, start)


def order_summary_projection(spark: SparkSession, folder: str) -> DataFrame:
    return ords.order_summary_projection(Shop(spark, folder).orders)


def order_size_labels(spark: SparkSession, folder: str, medium_from: float = 1000, large_from: float = 5000) -> DataFrame:
    return ords.order_size_labels(Shop(spark, folder).orders, medium_from, large_from)


def order_priority_labels(spark: SparkSession, folder: str, medium_above: float = 2000, high_above: float = 5000) -> DataFrame:
    return ords.order_priority_labels(Shop(spark, folder).orders, medium_above, high_above)


def large_order_flags(spark: SparkSession, folder: str, above: float = 3000) -> DataFrame:
    return ords.large_order_flags(Shop(spark, folder).orders, above)


def order_codes(spark: SparkSession, folder: str) -> DataFrame:
    return ords.order_codes(Shop(spark, folder).orders)


def processed_shipped_orders(spark: SparkSession, folder: str, status: str = "Shipped") -> DataFrame:
    return ords.processed_shipped_orders(Shop(spark, folder).orders, status)


def top_orders(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return ords.top_orders(Shop(spark, folder).orders, k)


def recent_top_orders(spark: SparkSession, folder: str, start: str = "2024-06-01", k: int = 10) -> DataFrame:
    return ords.recent_top_orders(Shop(spark, folder).orders, start=start, k=k)


def orders_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return ords.orders_preview(Shop(spark, folder).orders, n)


def order_amount_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ords.order_amount_stats(Shop(spark, folder).orders)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ords.order_totals(Shop(spark, folder).orders)


def order_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ords.order_amount_quantiles(Shop(spark, folder).orders)


def cancelled_share_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    return ords.cancelled_share_by_payment(Shop(spark, folder).orders)


def running_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return ords.running_monthly_revenue(Shop(spark, folder).orders)


def stratified_order_sample(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return ords.stratified_order_sample(Shop(spark, folder).orders, fraction, seed)


def late_order_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return ords.late_order_arrivals(Shop(spark, folder).orders)


def order_column_domains(spark: SparkSession, folder: str) -> DataFrame:
    return ords.order_column_domains(Shop(spark, folder).orders)


# --- products ------------------------------------------------------------------


def products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return prod.products_by_category(Shop(spark, folder).products)


def top_category_by_stock(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    return prod.top_category_by_stock(Shop(spark, folder).products, k)


def product_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    return prod.product_price_stats(Shop(spark, folder).products)


def product_price_totals(spark: SparkSession, folder: str) -> DataFrame:
    return prod.product_price_totals(Shop(spark, folder).products)


def product_stock_value(spark: SparkSession, folder: str) -> DataFrame:
    return prod.product_stock_value(Shop(spark, folder).products)


def product_margin_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return prod.product_margin_by_category(Shop(spark, folder).products)


def product_namesakes(spark: SparkSession, folder: str) -> DataFrame:
    return prod.product_namesakes(Shop(spark, folder).products)


def products_never_ordered(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop(spark, folder)
    return prod.products_never_ordered(shop.products, shop.lines)


# --- order lines ---------------------------------------------------------------


def enriched_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop(spark, folder)
    return ln.enriched_order_lines(shop.lines, shop.products, shop.orders, shop.customers)


def line_revenue_total(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop(spark, folder)
    return ln.line_revenue_total(shop.lines, shop.products, shop.orders, shop.customers)


def avg_order_value_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop(spark, folder)
    return ln.avg_order_value_from_lines(shop.lines, shop.products, shop.orders, shop.customers)


def revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop(spark, folder)
    return ln.revenue_by_product(shop.lines, shop.products, shop.orders, shop.customers)


def revenue_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop(spark, folder)
    return ln.revenue_by_category_month(shop.lines, shop.products, shop.orders)


def order_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop(spark, folder)
    return ln.order_total_reconciliation(shop.orders, shop.lines)


def top_products_per_category(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    shop = Shop(spark, folder)
    return ln.top_products_per_category(shop.lines, shop.products, k)


def basket_product_pairs(spark: SparkSession, folder: str, min_orders: int = 5) -> DataFrame:
    return ln.basket_product_pairs(Shop(spark, folder).lines, min_orders)


def approx_top_products(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    return ln.approx_top_products(Shop(spark, folder).lines, min_share)


# --- data quality --------------------------------------------------------------


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop(spark, folder)
    return quality.table_row_counts(
        {"customers": shop.customers, "products": shop.products, "shop_orders": shop.orders, "order_lines": shop.lines}
    )


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop(spark, folder)
    return quality.column_null_profile({"customers": shop.customers, "shop_orders": shop.orders})


def duplicate_key_check(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop(spark, folder)
    return quality.duplicate_key_check(shop.customers, shop.orders)


def orphan_key_report(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop(spark, folder)
    return quality.orphan_key_report(shop.customers, shop.products, shop.orders, shop.lines)


def approx_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return ords.approx_customers_per_month(Shop(spark, folder).orders)


# --- summaries -----------------------------------------------------------------


def summary_counts(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop(spark, folder)
    return summary.summary_counts(shop.customers, shop.products, shop.orders)


def summary_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop(spark, folder)
    return summary.summary_from_orders(shop.customers, shop.products, shop.orders)


def summary_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop(spark, folder)
    return summary.summary_from_lines(shop.customers, shop.products, shop.orders, shop.optional_lines())


# --- landed files --------------------------------------------------------------


def order_dates_parsed(spark: SparkSession, folder: str) -> DataFrame:
    return landing.order_dates_parsed(Shop(spark, folder).landing)


def customer_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.operators.graph import customer_duplicate_groups as groups

    return groups(Shop(spark, folder).customers)


def payment_method_trend(spark: SparkSession, folder: str) -> DataFrame:
    return ords.payment_method_trend(Shop(spark, folder).orders)


# --- follow-up and planning --------------------------------------------------------


def fulfilment_delay(spark: SparkSession, folder: str) -> DataFrame:
    return ords.fulfilment_delay(Shop(spark, folder).orders)


def credit_limit_breaches(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop(spark, folder)
    return cust.credit_limit_breaches(shop.customers, shop.orders)


def customer_lifetime_value(spark: SparkSession, folder: str, horizon_days: int = 365) -> DataFrame:
    return cust.customer_lifetime_value(Shop(spark, folder).orders, horizon_days)


def product_abc_classes(spark: SparkSession, folder: str, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    shop = Shop(spark, folder)
    return ln.product_abc_classes(shop.products, shop.lines, a_share, b_share)


def stock_reorder_plan(spark: SparkSession, folder: str, horizon_days: int = 30) -> DataFrame:
    shop = Shop(spark, folder)
    return ln.stock_reorder_plan(shop.products, shop.lines, shop.orders, horizon_days)


def product_recommendations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    shop = Shop(spark, folder)
    return recommend.product_recommendations(shop.orders, shop.lines, shop.products, k)


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop(spark, folder)
    return sales.price_changes(shop.lines, shop.orders)


def purchase_rules(spark: SparkSession, folder: str, min_orders: int = 5, min_confidence: float = 0.2) -> DataFrame:
    return sales.purchase_rules(Shop(spark, folder).lines, min_orders, min_confidence)


def sales_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop(spark, folder)
    return sales.sales_anomalies(shop.lines, shop.orders)


def reorder_survival(spark: SparkSession, folder: str) -> DataFrame:
    return buyers.reorder_survival(Shop(spark, folder).orders)


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    return landing.infer_csv_columns(Shop(spark, folder).landing)

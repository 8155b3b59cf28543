"""Physical plans keep the shapes the jobs are designed for."""

from shoplens.plans import analytics


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_are_pushed_to_the_scan_and_columns_pruned(spark, sf001):
    text = plan(analytics.segment_contact_list(spark, sf001))
    assert "PushedFilters: [IsNotNull(customerSegment), EqualTo(customerSegment,Enterprise)]" in text
    products = plan(analytics.products_by_category(spark, sf001))
    assert "ReadSchema: struct<productCategory:string>" in products


def test_top_k_does_not_sort_everything(spark, sf001):
    text = plan(analytics.top_countries(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_latest_version_is_limited_before_the_shuffle(spark, sf001):
    text = plan(analytics.orders_by_status(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_no_python_evaluation_in_analytic_jobs(spark, sf001):
    for name in ("enriched_order_lines", "revenue_by_product", "top_customers_per_country", "order_count_rollup"):
        text = plan(getattr(analytics, name)(spark, sf001))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_aggregates_combine_map_side_before_joining_dimensions(spark, sf001):
    text = plan(analytics.revenue_by_product(spark, sf001))
    assert "partial_sum" in text


def test_removing_repeats_reads_only_needed_columns(spark, sf001):
    text = plan(analytics.customers_by_segment(spark, sf001))
    assert "ReadSchema: struct<customerNumber:bigint,customerSegment:string>" in text
